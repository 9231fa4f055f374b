"""Skew-resistant equi-joins for tables where one key has a large fraction of the rows."""

import math
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.workspace import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    get_shuffle_partitions,
)

# Hot keys are split into salt buckets this many times smaller than a partition, so they hash evenly across partitions.
SALT_BUCKETS_PER_PARTITION = 8
# Per-row and per-field overhead of a broadcast hash table, in bytes.
ROW_OVERHEAD, FIELD_OVERHEAD = 64, 16
# Spark applies its broadcast threshold to compressed files. A decoded lookup may use this multiple of the threshold.
MAX_DECODED_SIZE_RATIO = 8
# Maximum number of keys to push down to a scan as an IN filter.
MAX_PUSHDOWN_KEYS = 2_000
# Plan operators that are expensive enough to justify materializing the result.
EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Aggregate|Deduplicate|Join|Window)\b", re.MULTILINE
)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join on ``keys``, without duplicating the key columns."""
    key_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def estimate_source_bytes(frame: DataFrame) -> int:
    """Estimate the stored size of all sources of ``frame`` without running a job. Unknown sizes count as very large."""
    sources = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )


def measure_memory_bytes(frame: DataFrame) -> int:
    """Scan ``frame`` to measure its size as an in-memory hash table, regardless of storage format."""
    return frame.agg(_total_bytes(frame)).first()[0]


def is_source_small(frame: DataFrame) -> bool:
    """Whether :func:`source_bytes` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_source_bytes(frame) <= _get_broadcast_threshold(frame)


def fits_broadcast(frame: DataFrame) -> bool:
    """Return whether ``frame`` is small on disk and decodes to at most ``MAX_DECODED_SIZE_RATIO`` times the threshold.

    A small file may decode or explode into any number of rows, so the in-memory size is measured, then cached by plan
    and source size. Large sources are rejected without running a job.
    """
    if not is_source_small(frame):
        return False
    cache_key = _PlanCacheKey(frame.semanticHash(), estimate_source_bytes(frame), frame)
    return frame.isLocal() or _cached_memory_bytes(
        cache_key
    ) <= MAX_DECODED_SIZE_RATIO * _get_broadcast_threshold(frame)


def should_broadcast_as_filter(frame: DataFrame, target_df: DataFrame) -> bool:
    """Return whether prefiltering is worthwhile: ``target_df`` is large and ``frame`` passes :func:`fits_broadcast`."""
    return not is_source_small(target_df) and fits_broadcast(frame)


def with_join_hint(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``frame`` passes :func:`fits_broadcast`, or a sort-merge hint otherwise.

    Spark's own estimate ignores arrays and exploded rows, so it would broadcast some tables that are far too large.
    """
    return frame.hint("broadcast" if fits_broadcast(frame) else "merge")


def measured_size_fits_broadcast(frame: DataFrame) -> bool:
    """Check :func:`measure_memory_bytes` against the threshold. Use on a few columns of any materialized table."""
    return measure_memory_bytes(frame) <= _get_broadcast_threshold(frame)


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join a large ``table`` on all columns of the materialized ``keys``. Null keys never match.

    Small key sets are also pushed down to the scan, so a table sorted by the key can skip non-matching row groups.
    """
    if not measured_size_fits_broadcast(keys):
        return table.join(keys.hint("merge"), keys.columns, "semi")
    leading_field = keys.schema[0]
    if isinstance(leading_field.dataType, StringType | IntegralType):
        key_values = [row[0] for row in keys.take(MAX_PUSHDOWN_KEYS + 1)]
        if len(key_values) <= MAX_PUSHDOWN_KEYS:
            table = table.where(column(leading_field.name).isin(key_values))
    return table.join(broadcast(keys), keys.columns, "semi")


def look_up(
    facts: DataFrame,
    keys: Sequence[str],
    lookups: Sequence[DataFrame],
    attach: Callable[..., DataFrame],
) -> DataFrame:
    """Apply ``attach(facts, *lookups)`` without shuffling all rows of a hot key to a single task.

    ``attach`` must join and filter only on ``keys`` and pass other columns through. Small lookups are broadcast,
    which avoids shuffling the facts. Otherwise ``attach`` runs on the distinct keys and the result is joined back
    with one salted join, so the facts are shuffled once regardless of the number of lookups.
    """
    lookups, broadcastable = zip(
        *run_concurrently(facts.sparkSession, _prepare_lookup, lookups)
    )
    if all(broadcastable):
        return attach(facts, *lookups)

    salt_counts = _compute_salt_counts(facts, keys).drop("_rows")
    return _salted_join(facts, attach(salt_counts, *lookups), salt_counts, keys)


def look_up_labels(
    facts: DataFrame,
    keys: Sequence[str],
    lookups: Sequence[DataFrame],
    attach: Callable[..., DataFrame],
) -> DataFrame:
    """Like :func:`look_up`, but shuffle fewer facts when ``attach`` adds little data per key, such as a code.

    For large lookups, the result for the distinct keys is materialized and measured. It is broadcast if it is within
    the memory limit of :func:`fits_broadcast`. Otherwise only the most frequent keys are broadcast, and the remaining
    facts are shuffled.
    """
    lookups, broadcastable = zip(
        *run_concurrently(facts.sparkSession, _prepare_lookup, lookups)
    )
    if all(broadcastable):
        return attach(facts, *lookups)

    salt_counts = _compute_salt_counts(facts, keys)
    labels = materialize(attach(salt_counts, *lookups), "labels")
    # Bucket keys by the bit length of their row count, which gives at most 63 buckets.
    frequency_bucket = length(F.bin("_rows"))
    bucket_bytes = dict(
        labels.groupBy(frequency_bucket)
        .agg(_total_bytes(labels.drop("_rows", "_pieces")))
        .collect()
    )
    max_bytes = MAX_DECODED_SIZE_RATIO * _get_broadcast_threshold(facts)
    if sum(bucket_bytes.values()) <= max_bytes:
        return null_safe_join(facts, broadcast(labels.drop("_rows", "_pieces")), keys)

    # Frequent keys are broadcast twice: once for the inner join and once for the anti join.
    cutoffs = [
        cutoff
        for cutoff in bucket_bytes
        if 2 * sum(size for bucket, size in bucket_bytes.items() if bucket >= cutoff)
        <= max_bytes
    ]
    if not cutoffs:
        return _salted_join(
            facts, labels.drop("_rows"), salt_counts.drop("_rows"), keys
        )
    frequent_labels = broadcast(
        labels.where(frequency_bucket >= min(cutoffs)).drop("_rows", "_pieces")
    )
    rare_labels = labels.where(frequency_bucket < min(cutoffs)).drop("_rows")
    rare_matches = _salted_join(
        null_safe_join(facts, frequent_labels, keys, "anti"),
        rare_labels,
        salt_counts.drop("_rows"),
        keys,
    )
    return null_safe_join(facts, frequent_labels, keys).unionByName(rare_matches)


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a :func:`null_safe_join` on facts whose join keys may be skewed."""
    return look_up(
        facts,
        keys,
        [lookup],
        lambda left, right: null_safe_join(left, right, keys, how),
    )


def exclude_listed(frame: DataFrame, name: str, listed: DataFrame) -> DataFrame:
    """Drop rows whose ``name`` value appears in the single-column table ``listed``. Null values are kept."""
    return lookup_join(
        frame, listed.toDF(name).where(column(name).isNotNull()), [name], "anti"
    )


def with_membership_flag(
    frame: DataFrame, name: str, listed: DataFrame, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the ``name`` value appears in the single-column table ``listed``.

    This join does not handle skew. Use it on data with few rows per key or inside :func:`look_up`.
    """
    flagged_keys = listed.toDF(name).distinct().withColumn(flag_col, lit(True))
    return frame.join(flagged_keys, name, "left").withColumn(
        flag_col, column(flag_col).isNotNull()
    )


def join_group_aggregates(
    frame: DataFrame, aggregates: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join ``aggregates`` (one row per group) to ``frame``. An empty ``group_by`` treats the table as one group."""
    if group_by:
        return lookup_join(frame, aggregates, group_by, "left")
    global_aggregates = aggregates.select(struct("*")).scalar()
    return frame.withColumn("_figures", global_aggregates).select(
        *quote_identifiers(frame.columns), "_figures.*"
    )


def _salted_join(
    facts: DataFrame, lookup: DataFrame, salt_counts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join ``facts`` to ``lookup``, splitting each hot key into ``_pieces`` salt buckets."""
    # A key is hot only if it exceeds one salt bucket, so the number of hot keys doesn't grow with the data.
    hot_keys = broadcast(salt_counts.where(col("_pieces") > 1))
    # Salt by partition ID. It reads no columns, so column pruning still applies, and it isn't random, so a retried
    # task routes rows the same way. As a result, a task's rows for one key are never split across salt buckets.
    salt = coalesce(pmod(spark_partition_id(), "_pieces"), lit(0))
    salted_facts = null_safe_join(facts, hot_keys, keys, "left").withColumn(
        "_piece", salt
    )
    all_salts = explode(sequence(lit(0), col("_pieces") - 1))
    lookup = lookup.withColumn("_piece", all_salts)

    # The join sorts by this hash first, which is much cheaper than sorting strings with a common prefix.
    key_hash = xxhash64(*quote_identifiers(keys), "_piece")
    salted_facts, lookup = (
        side.withColumn("_digest", key_hash).drop("_pieces")
        for side in (salted_facts, lookup)
    )
    return null_safe_join(
        salted_facts, lookup.hint("merge"), ["_digest", "_piece", *keys]
    ).drop("_digest", "_piece")


def _prepare_lookup(lookup: DataFrame) -> tuple[DataFrame, bool]:
    """Return ``lookup`` hinted as in :func:`with_join_hint`, and whether the hint is a broadcast.

    An expensive lookup over small sources is materialized and measured in one pass to avoid recomputing it.
    """
    if is_source_small(lookup) and EXPENSIVE_OPERATOR_PATTERN.search(
        lookup._jdf.queryExecution().analyzed().treeString()
    ):
        lookup, metrics = materialize_with_metrics(
            lookup, "lookup", size=_total_bytes(lookup)
        )
        can_broadcast = metrics[
            "size"
        ] <= MAX_DECODED_SIZE_RATIO * _get_broadcast_threshold(lookup)
    else:
        can_broadcast = fits_broadcast(lookup)
    return lookup.hint("broadcast" if can_broadcast else "merge"), can_broadcast


@dataclass(frozen=True)
class _PlanCacheKey:
    """Cache key that compares DataFrames by semantic plan hash and source size."""

    digest: int
    stored_bytes: int
    frame: DataFrame = field(compare=False)


@lru_cache(maxsize=64)
def _cached_memory_bytes(plan: _PlanCacheKey) -> int:
    return measure_memory_bytes(plan.frame)


def _get_broadcast_threshold(frame: DataFrame) -> int:
    return frame.sparkSession._jconf.autoBroadcastJoinThreshold()


def _total_bytes(frame: DataFrame) -> Column:
    field_sizes = (
        _field_bytes(column(schema_field.name), schema_field.dataType)
        for schema_field in frame.schema
    )
    return coalesce(F.sum(sum(field_sizes, lit(ROW_OVERHEAD))), lit(0))


def _field_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a field's size as ``FIELD_OVERHEAD``, which covers fixed-width values, plus variable or nested data."""
    overhead = lit(FIELD_OVERHEAD).cast("long")
    match data_type:
        case StringType() | BinaryType():
            return overhead + zeroifnull(octet_length(value))
        case StructType():
            return sum(
                (
                    _field_bytes(value[subfield.name], subfield.dataType)
                    for subfield in data_type
                ),
                overhead,
            )
        case MapType():
            key_bytes = _field_bytes(map_keys(value), ArrayType(data_type.keyType))
            return key_bytes + _field_bytes(
                map_values(value), ArrayType(data_type.valueType)
            )
        case ArrayType(elementType=NumericType()):
            return overhead * (1 + coalesce(array_size(value), lit(0)))
        case ArrayType():
            array_bytes = aggregate(
                value,
                overhead,
                lambda acc, item: acc + _field_bytes(item, data_type.elementType),
            )
            return coalesce(array_bytes, overhead)
    return overhead


def _compute_salt_counts(facts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each distinct key with its row count (``_rows``) and number of salt buckets (``_pieces``)."""
    counts = facts.groupBy(*quote_identifiers(keys)).agg(count("*").alias("_rows"))
    key_counts, metrics = materialize_with_metrics(
        counts, "key-rows", rows=F.sum("_rows")
    )
    total_rows = metrics["rows"] or 1
    rows_per_bucket = math.ceil(
        total_rows
        / (SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(facts.sparkSession))
    )
    return key_counts.withColumn("_pieces", ceil(col("_rows") / rows_per_bucket))
