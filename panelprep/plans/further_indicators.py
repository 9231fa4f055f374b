"""Build project features from downloaded files for any number of additional indicators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, when

from panelprep.operators.asof import BACKWARD, FORWARD, as_of_join
from panelprep.operators.dedup import last_per_key
from panelprep.plans.countries import CountryLookups
from panelprep.plans.features import PROJECT_KEY
from panelprep.plans.indicator_files import JSON_YEARS, indicator_file_load
from panelprep.plans.projects import clean_records
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.table import Table, UpsertTarget
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import ROW_NO, YEARS
from panelprep.workspace import materialize, scratch_scope


def load_downloaded_indicators(
    spark: SparkSession,
    source: Source,
    target: Table | None = None,
    values: UpsertTarget | None = None,
    output: str | None = None,
    years: Sequence[int] = YEARS,
    json_years: Sequence[int] = JSON_YEARS,
) -> DataFrame:
    """Overwrite ``target`` with each project's approval-year values of all downloaded indicators and return its rows.

    The files are first upserted into the long-format table ``values``, so earlier downloads are included. Unreadable
    files are listed as JSON in ``output``. Projects are deduplicated to the latest clean record per id. See
    :func:`with_indicator_values` for the output rows. The job is idempotent.
    """
    inputs = open_inputs(spark, source)
    target = target or Warehouse.scratch(spark).table("project_indicators")
    with scratch_scope():
        indicator_values = indicator_file_load(
            spark, inputs, values, output, json_years
        )
        records = clean_records(inputs["projects"], ROW_NO, CountryLookups.of(inputs))
        records = records.select(
            col("id").alias(PROJECT_KEY), "countrycode", "year", ROW_NO
        )
        projects = materialize(
            last_per_key(records, [PROJECT_KEY], [ROW_NO]).drop(ROW_NO), "projects"
        )
        target.overwrite(with_indicator_values(projects, indicator_values, years))
    return target.read()


def with_indicator_values(
    projects: DataFrame, values: DataFrame, years: Sequence[int] = YEARS
) -> DataFrame:
    """As-of join projects to indicator values on ``countrycode``, returning one row per project and indicator.

    Adds ``indicator_code``, ``value`` and ``source_year``. The value comes from the project's ``year``, falling back
    to the nearest earlier year, then the nearest later one. Values are never filled across countries or indicators.
    A project gets one row with nulls if its country has no values or its year is outside the range of ``years``.
    """
    year = nullif("year", lit("")).try_cast("int")
    left = projects.withColumn("_year", when(year.between(years[0], years[-1]), year))
    right = values.select(
        col("country_code").alias("countrycode"),
        year.alias("_year"),
        "indicator_code",
        "value",
        col("year").alias("source_year"),
    )
    return as_of_join(
        left, right, ["countrycode"], "_year", ["indicator_code"], (BACKWARD, FORWARD)
    ).drop("_year")
