"""ETL jobs that build the feature table and load it by append or upsert."""

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import cache
from hashlib import sha256

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from panelprep.operators.ordering import compute_quantile_boundaries, with_row_index
from panelprep.plans.audits import MalformedInputError, malformed_values
from panelprep.plans.countries import country_name
from panelprep.plans.features import PROJECT_KEY, Enricher, deduplicate_changes
from panelprep.plans.indicators import SHARE_INDICATORS
from panelprep.sinks.files import write_parquet
from panelprep.sinks.table import AppendTarget, TableLayout, UpsertTarget
from panelprep.sources.inputs import Inputs, Source, open_inputs
from panelprep.sources.schemas import CHANGE_NO, PROJECT_FIELDS, ROW_NO
from panelprep.workspace import (
    resolve_hadoop_path,
    new_folder,
    create_scratch_folder,
    scratch_scope,
    materialize_summary,
)

log = logging.getLogger(__name__)

RETRIES = 3
FIRST_RETRY_DELAY = 5.0
# Name of the empty marker file written once staged data has been loaded into the target.
LOADED = "_loaded"


def feature_columns_ddl(extended: bool = False) -> str:
    """Return the feature schema as DDL. ``extended`` adds the rural and electricity shares and a numeric amount."""
    string_columns = (
        PROJECT_KEY,
        "countryname_off",
        "countryname",
        "countrycode",
        "sector1",
        "year",
        "year_close",
    )
    columns = [
        *(f"{name} string" for name in string_columns),
        f"totalamt {'bigint' if extended else 'string'}",
        "vvp double, population double, target int",
        *(f"{name} double" for name in SHARE_INDICATORS if extended),
    ]
    return ", ".join(columns)


def feature_layout(extended: bool = False) -> TableLayout:
    """Return the upsert table layout: a serial id plus :func:`feature_columns_ddl`, keyed by project."""
    return TableLayout(
        f"id bigint, {feature_columns_ddl(extended)}", key=(PROJECT_KEY,), serial="id"
    )


def append_features(
    spark: SparkSession, source: Source, target: AppendTarget, strict: bool = False
) -> None:
    """Append all feature rows to ``target`` with a zero-based ``index``, creating the table if needed.

    Appending is not idempotent, so failures are not retried. ``strict`` rejects input with malformed values.
    """
    with _log_load_status(target), scratch_scope():
        inputs = _open_validated_inputs(spark, source, strict)
        counts = _JoinCounts()
        features = counts.watch_panel(Enricher.of(inputs)).features(
            inputs["projects"], ROW_NO
        )
        boundaries = compute_quantile_boundaries(inputs["projects"], ROW_NO)
        indexed = with_row_index(
            features, [ROW_NO, "gdp_row"], "index", cuts=boundaries
        ).drop(ROW_NO, "gdp_row")
        target.append(counts.watch_output(indexed))
        counts.log()


def upsert_features(
    spark: SparkSession,
    source: Source,
    target: UpsertTarget,
    updates: bool = False,
    extended: bool = False,
    strict: bool = False,
    staging: str | None = None,
    retries: int = RETRIES,
    retry_delay: float = FIRST_RETRY_DELAY,
) -> None:
    """Upsert each project's latest feature row into ``target``, creating the table if needed. Idempotent.

    Reads the projects, or their change records if ``updates`` is set. See :func:`feature_columns_ddl` for
    ``extended``. ``strict`` rejects input with malformed values.

    Failures are retried with exponential backoff. The transform output is staged, so a failed load is retried
    without recomputing it; pass a ``staging`` folder to reuse it across processes. Staged data is reused only if
    it was never loaded and was built from the same data and options, so every batch can use the same folder.
    """
    layout = feature_layout(extended)
    order_column = CHANGE_NO if updates else ROW_NO

    @cache
    def stage_features() -> DataFrame:
        inputs = _open_validated_inputs(spark, source, strict, updates)
        records = (
            deduplicate_changes(inputs["project_updates"])
            if updates
            else inputs["projects"]
        )
        enricher = Enricher.of(inputs, extended)
        folder = (
            f"{staging}/features"
            if staging
            else create_scratch_folder(spark, "features")
        )
        if staging:
            input_tables = [
                records.select(order_column, *PROJECT_FIELDS),
                enricher.panel.frame,
                *enricher.countries,
            ]
            pending_marker = f"_pending-{_compute_content_hash(input_tables, updates, extended, enricher.panel.years)}"
            if _has_marker(spark, folder, pending_marker) and not _has_marker(
                spark, folder, LOADED
            ):
                log.info("Loading the finished transform in %s", folder)
                return spark.read.parquet(folder)
        counts = _JoinCounts()
        df = write_parquet(
            counts.watch_output(
                counts.watch_panel(enricher).upsert_rows(records, order_column)
            ),
            folder,
        )
        counts.log()
        if staging:
            _write_marker(spark, folder, pending_marker)
        return df

    def run_upsert() -> None:
        target.create_if_absent(layout)
        target.upsert(stage_features(), layout, order_by=[order_column])
        if staging:
            _write_marker(spark, f"{staging}/features", LOADED)

    with _log_load_status(target), scratch_scope():
        _run_with_retries(run_upsert, retries, retry_delay)


def run_metrics(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the feature rows to ``output`` as Parquet, then log and return the run's data quality metrics."""
    inputs = open_inputs(spark, source)
    output = output or new_folder(spark, "features")
    with scratch_scope():
        enricher = Enricher.of(inputs).materialized()
        features = enricher.features(inputs["projects"], ROW_NO).drop("gdp_row")
        output_df = write_parquet(features, output).drop(ROW_NO)
        metrics = materialize_summary(
            _compute_run_metrics(inputs["projects"], enricher, output_df), "run-metrics"
        )
    log.info("Wrote %s: %s", output, metrics.first().asDict())
    return metrics


def _compute_run_metrics(
    projects: DataFrame, enricher: Enricher, output_df: DataFrame
) -> DataFrame:
    """Compute run metrics from persisted data so that task retries cannot inflate the counts."""
    name_counts = enricher.countries.classify(projects.groupBy(country_name()).count())
    stages = (
        name_counts.select(
            when(col("drop_reason").isNull(), "clean").otherwise("dropped"),
            "countrycode",
            "count",
        )
        .union(
            enricher.panel.frame.select(
                lit("panel"), "countrycode", lit(len(enricher.panel.years))
            )
        )
        .union(output_df.select(lit("output"), lit(None), lit(1)))
        .toDF("stage", "code", "rows")
    )
    stage = col("stage")
    is_null_code = col("code").isNull()
    metric_filters = {
        "input_rows": stage.isin("clean", "dropped"),
        "clean_rows": stage == "clean",
        "panel_rows": stage == "panel",
        "project_null_codes": (stage == "clean") & is_null_code,
        "panel_null_codes": (stage == "panel") & is_null_code,
        "output_rows": stage == "output",
    }
    counts = (
        zeroifnull(F.sum(when(cond, col("rows")))).alias(name)
        for name, cond in metric_filters.items()
    )
    return stages.agg(*counts, lit(len(output_df.columns)).alias("output_columns"))


class _JoinCounts:
    """Logs row and null-code counts for the panel and the join output, using observations to avoid extra scans."""

    def __init__(self) -> None:
        self._panel = Observation()
        self._output = Observation()
        self._counts = count("*").alias("rows"), count_if(
            col("countrycode").isNull()
        ).alias("missing_codes")

    def watch_panel(self, enricher: Enricher) -> Enricher:
        return replace(
            enricher,
            panel=enricher.panel.transform(
                DataFrame.observe, self._panel, *self._counts
            ),
        )

    def watch_output(self, rows: DataFrame) -> DataFrame:
        column_count = len(set(rows.columns) - {ROW_NO, CHANGE_NO})
        return rows.observe(
            self._output, *self._counts, lit(column_count).alias("columns")
        )

    def log(self) -> None:
        log.info("Feature rows: %s", self._output.get)
        try:
            log.info("Panel countries: %s", self._panel.get)
        except Py4JJavaError:
            log.warning(
                "The panel wasn't counted: Spark skipped the join, because one of its sides is empty"
            )


def _open_validated_inputs(
    spark: SparkSession, source: Source, strict: bool, updates: bool = False
) -> Inputs:
    inputs = open_inputs(spark, source)
    if strict:
        malformed_values(spark, inputs, strict=True, updates=updates)
    return inputs


def _compute_content_hash(tables: list[DataFrame], *options: object) -> str:
    """Return a hash of the table contents and options that is independent of row order."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38, 0)")
    checksums = [
        table.select(row_hash.alias("hash")).agg(F.sum("hash")).first()[0]
        for table in tables
    ]
    return sha256(repr((checksums, options)).encode()).hexdigest()


def _has_marker(spark: SparkSession, folder: str, name: str) -> bool:
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{name}")
    return file_system.exists(path)


def _write_marker(spark: SparkSession, folder: str, name: str) -> None:
    file_system, path = resolve_hadoop_path(spark, f"{folder}/{name}")
    file_system.create(path).close()


@contextmanager
def _log_load_status(target: AppendTarget | UpsertTarget) -> Iterator[None]:
    try:
        yield
    except Exception:
        log.error("Load into %s failed", target.name)
        raise
    log.info("Load into %s succeeded", target.name)


def _run_with_retries(
    action: Callable[[], None], retries: int, initial_delay: float
) -> None:
    for attempt in range(retries):
        try:
            return action()
        except MalformedInputError:
            raise
        except Exception as error:
            log.warning("Attempt %d of %d failed: %s", attempt + 1, retries + 1, error)
            time.sleep(initial_delay * 2**attempt)
    return action()
