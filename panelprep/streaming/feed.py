"""The project change feed: a landing directory that receives deliveries of Parquet files."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, unix_seconds

from panelprep.sources.schemas import SCHEMAS

BYTES_PER_BATCH = 64 * 1024**3


def read_feed(
    spark: SparkSession, feed_dir: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Read the change feed as a stream, oldest files first. Backlogs are processed in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS["project_updates"])
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(feed_dir)


def split_by_arrival_time(
    changes_df: DataFrame, num_deliveries: int
) -> Iterator[DataFrame]:
    """Split stored changes into ``num_deliveries`` equal ``received_at`` intervals, oldest first."""
    arrival_ts = unix_seconds(col("received_at").cast("timestamp_ltz"))
    min_ts, max_ts = (
        ts or 0 for ts in changes_df.agg(F.min(arrival_ts), F.max(arrival_ts)).first()
    )
    delivery_index = floor(
        (arrival_ts - min_ts) * num_deliveries / (max_ts - min_ts + 1)
    )
    return (
        changes_df.where(delivery_index == index) for index in range(num_deliveries)
    )
