"""Streaming jobs that maintain tables from the change feed.

Late, duplicate and out-of-order changes are handled without data loss. Table contents depend only on which
changes have arrived, not on arrival order, batch sizes or restarts.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from panelprep.functions.numbers import parse_amount
from panelprep.operators.dedup import last_per_key
from panelprep.plans.countries import CountryLookups, country_name
from panelprep.plans.etl import feature_columns_ddl
from panelprep.plans.features import PROJECT_KEY, Enricher, deduplicate_changes
from panelprep.plans.projects import clean_records
from panelprep.sinks.batch_log import BatchLog
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.table import TableLayout
from panelprep.sinks.versioned import VersionedTable
from panelprep.sources.inputs import Inputs
from panelprep.sources.schemas import CHANGE_NO, PROJECT_FIELDS, ROW_NO
from panelprep.streaming.exactly_once import BATCH_NO, ChangeLedger, RunningAggregates
from panelprep.workspace import materialize, scratch_scope


class FeedJob(ABC):
    """Base class for change feed jobs. Each job takes the static inputs and a warehouse, and creates missing tables."""

    NAME: ClassVar[str]

    def __init__(self, warehouse: Warehouse) -> None:
        # The tables depend on the checkpoint's batch IDs, so it is stored and dropped with their database.
        self._checkpoint = f"{warehouse.folder()}/{self.NAME}.checkpoint"

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the job's tables. This is idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, changes_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start processing a stream of changes, resuming from the job's checkpoint.

        The query processes all available data and stops, unless ``every`` sets a trigger interval like ``"1 minute"``.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.apply(batch_df, batch_id)

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = changes_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self._checkpoint).start()


class FeatureHistory(FeedJob):
    """Appends the feature rows for each change exactly once, retaining every version of a project."""

    NAME = "feature_history"
    LAYOUT = TableLayout(
        "change_no bigint, id string, countryname_off string, sector1 string, countrycode string, totalamt string,"
        " year string, year_close string, target int, countryname string, vvp double, population double,"
        f" {BATCH_NO} bigint"
    )

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._enricher = Enricher.of(inputs).materialized()
        self._ledger = ChangeLedger(warehouse.table(f"{self.NAME}_ledger"))
        self._history = BatchLog(warehouse, self.NAME, self.LAYOUT)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._ledger.admit(
            batch_df.select(CHANGE_NO, *PROJECT_FIELDS), batch_id
        )
        self._history.write(
            self._enricher.features(changes_df, CHANGE_NO).withColumn(
                BATCH_NO, lit(batch_id)
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._history.read().drop(BATCH_NO)


class CurrentFeatures(FeedJob):
    """Upserts the latest feature row per project. Initially loaded rows have a null ``change_no`` until updated."""

    NAME = "current_features"

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._enricher = Enricher.of(inputs).materialized()
        layout = TableLayout(
            f"{feature_columns_ddl()}, {CHANGE_NO} bigint",
            key=(PROJECT_KEY,),
            version=CHANGE_NO,
        )
        self._features = VersionedTable(warehouse, self.NAME, layout)
        if self._features.base.read().isEmpty():
            initial_df = self._enricher.latest_features(inputs["projects"], ROW_NO)
            self._features.base.rewrite(initial_df.withColumn(CHANGE_NO, lit(None)))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._features.upsert(
            self._enricher.latest_features(deduplicate_changes(batch_df), CHANGE_NO)
        )

    def read(self) -> DataFrame:
        return self._features.read()


class DailyMetrics(FeedJob):
    """Counts changes per edit date: total, rejected or accepted by cleaning, and late (received on a later date)."""

    NAME = "daily_metrics"
    COUNTS = ("changes", "unresolved", "non_country", "accepted", "late")

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._countries = CountryLookups.of(inputs).materialized()
        self._ledger = ChangeLedger(warehouse.table(f"{self.NAME}_ledger"))
        layout = TableLayout(
            ", ".join(["day date", *(f"{name} bigint" for name in self.COUNTS)]),
            key=("day",),
        )
        self._days = RunningAggregates(
            warehouse, self.NAME, layout, dict.fromkeys(self.COUNTS, "sum")
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        change_date = to_date("changed_at")
        is_late = to_date("received_at") > change_date
        changes_df = batch_df.select(
            CHANGE_NO, country_name(), change_date.alias("day"), is_late.alias("late")
        )
        classified_df = self._countries.apply(
            CountryLookups.classify, self._ledger.admit(changes_df, batch_id)
        )
        drop_reason = col("drop_reason")
        conditions = {
            "changes": lit(True),
            "unresolved": drop_reason.isin("no_name", "unresolved"),
            "non_country": drop_reason == "non_country",
            "accepted": drop_reason.isNull(),
            "late": col("late"),
        }
        daily_df = classified_df.groupBy("day").agg(
            *(count_if(conditions[name]).alias(name) for name in self.COUNTS)
        )
        self._days.add(daily_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()


class UnresolvedCountryNames(FeedJob):
    """Tracks country names in the feed that need review because they match neither the overrides nor the registry."""

    NAME = "unresolved_names"
    FIGURES = {"changes": "sum", "first_change_no": "min", "last_change_no": "max"}

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._countries = CountryLookups.of(inputs, drop_groups=False).materialized()
        self._ledger = ChangeLedger(warehouse.table(f"{self.NAME}_ledger"))
        columns = ", ".join(
            ["countryname string", *(f"{name} bigint" for name in self.FIGURES)]
        )
        layout = TableLayout(columns, key=("countryname",))
        self._names = RunningAggregates(warehouse, self.NAME, layout, self.FIGURES)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes_df = self._ledger.admit(
            batch_df.select(CHANGE_NO, country_name()).dropna(), batch_id
        )
        name_stats_df = changes_df.groupBy("countryname").agg(
            count("*").alias("changes"),
            F.min(CHANGE_NO).alias("first_change_no"),
            F.max(CHANGE_NO).alias("last_change_no"),
        )
        classified_df = self._countries.narrowed_to(name_stats_df).classify(
            name_stats_df
        )
        self._names.add(
            classified_df.where(col("drop_reason") == "unresolved"), batch_id
        )

    def read(self) -> DataFrame:
        return self._names.read()


class CountryTotals(FeedJob):
    """Maintains per-country totals over the latest version of each changed project.

    Each batch retracts the contributions of superseded versions and adds the new ones, avoiding a full recomputation.
    """

    NAME = "country_totals"
    VERSIONS = TableLayout(
        "id string, change_no bigint, countrycode string, target int, amount bigint",
        key=("id",),
        version=CHANGE_NO,
    )
    TOTALS = TableLayout(
        "countrycode string, projects bigint, closed bigint, total_amount decimal(38,0)",
        key=("countrycode",),
    )

    def __init__(self, inputs: Inputs, warehouse: Warehouse) -> None:
        super().__init__(warehouse)
        self._countries = CountryLookups.of(inputs).materialized()
        self._versions = VersionedTable(
            warehouse, f"{self.NAME}_versions", self.VERSIONS
        )
        aggregates = dict.fromkeys(("projects", "closed", "total_amount"), "sum")
        self._totals = RunningAggregates(
            warehouse, self.NAME, self.TOTALS, aggregates, shown="projects > 0"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = clean_records(
            deduplicate_changes(batch_df), CHANGE_NO, self._countries
        )
        versions_df = cleaned_df.withColumn("amount", parse_amount("totalamt")).to(
            self.VERSIONS.schema
        )
        incoming_df = materialize(
            last_per_key(versions_df, ["id"], [CHANGE_NO]), "versions"
        )
        existing_df = self._versions.current_rows(incoming_df)
        latest_df = last_per_key(
            existing_df.unionByName(incoming_df), ["id"], [CHANGE_NO]
        )
        deltas_df = self._shares(latest_df, 1).unionByName(
            self._shares(existing_df, -1)
        )
        # Update the totals first: they skip replayed batches, and a retry needs the old versions until they commit.
        self._totals.add(deltas_df, batch_id)
        self._versions.upsert(incoming_df)

    def read(self) -> DataFrame:
        return self._totals.read().withColumn(
            "total_amount", col("total_amount").try_cast("bigint")
        )

    @staticmethod
    def _shares(versions_df: DataFrame, sign: int) -> DataFrame:
        return versions_df.select(
            "countrycode",
            lit(sign).alias("projects"),
            (sign * col("target")).alias("closed"),
            (sign * coalesce("amount", lit(0))).alias("total_amount"),
        )


FEED_JOBS = {
    job.NAME: job
    for job in (
        FeatureHistory,
        CurrentFeatures,
        DailyMetrics,
        UnresolvedCountryNames,
        CountryTotals,
    )
}
