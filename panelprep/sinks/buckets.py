"""Bucket pruning for bucketed tables, supporting composite keys and any number of key values."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, regexp_extract

from panelprep.functions.columns import quote_identifiers

# Captures the bucket ID that Spark encodes in each file name.
BUCKET_FILE_PATTERN = r".*_(\d+)(?:\..*)?$"


def compute_bucket_id(key_columns: Sequence[str], num_buckets: int) -> Column:
    """Compute the bucket ID that Spark assigns to a row. The types of ``key_columns`` must match the table schema."""
    return pmod(F.hash(*quote_identifiers(key_columns)), lit(num_buckets))


def prune_buckets(df: DataFrame, bucket_ids: Collection[int]) -> DataFrame:
    """Filter a bucketed table scan to ``bucket_ids`` without opening the files of other buckets."""
    bucket_id = regexp_extract(
        df.metadataColumn("_metadata").file_name, BUCKET_FILE_PATTERN, 1
    ).cast("int")
    return df.where(bucket_id.isin(list(bucket_ids)))
