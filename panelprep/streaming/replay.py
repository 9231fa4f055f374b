"""Replay stored changes through the feed jobs to validate them on historical data before deployment."""

from pyspark.sql import DataFrame, SparkSession

from panelprep.sinks.catalog import Warehouse
from panelprep.sources.inputs import Source, open_inputs
from panelprep.streaming import jobs
from panelprep.streaming.feed import split_by_arrival_time, read_feed
from panelprep.workspace import create_scratch_folder, scratch_scope

DELIVERIES = 3


def replay_changes(
    spark: SparkSession,
    source: Source,
    kind: type[jobs.FeedJob],
    deliveries: int = DELIVERIES,
) -> DataFrame:
    """Replay all stored changes through a job in a scratch warehouse and return its result.

    The stream stops after each delivery and resumes from its checkpoint, simulating a scheduled job.
    """
    inputs = open_inputs(spark, source)
    with scratch_scope():
        feed_dir = create_scratch_folder(spark, "feed")
        job = kind(inputs, Warehouse.scratch(spark))
        for delivery_df in split_by_arrival_time(inputs["project_updates"], deliveries):
            delivery_df.write.parquet(feed_dir, mode="append")
            job.start(read_feed(spark, feed_dir)).awaitTermination()
    return job.read()


def replay_feature_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feature rows for every change; see :class:`~panelprep.streaming.jobs.FeatureHistory`."""
    return replay_changes(spark, source, jobs.FeatureHistory)


def replay_current_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feature table after all changes; see :class:`~panelprep.streaming.jobs.CurrentFeatures`."""
    return replay_changes(spark, source, jobs.CurrentFeatures)


def replay_daily_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed's daily data quality metrics; see :class:`~panelprep.streaming.jobs.DailyMetrics`."""
    return replay_changes(spark, source, jobs.DailyMetrics)


def replay_unresolved_names(spark: SparkSession, source: Source) -> DataFrame:
    """Return the feed's unresolved country names; see :class:`~panelprep.streaming.jobs.UnresolvedCountryNames`."""
    return replay_changes(spark, source, jobs.UnresolvedCountryNames)


def replay_country_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return per-country totals for changed projects; see :class:`~panelprep.streaming.jobs.CountryTotals`."""
    return replay_changes(spark, source, jobs.CountryTotals)
