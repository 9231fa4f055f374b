"""Tests for joins, lookups and deduplication by key."""

import pytest
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    explode,
    lit,
    rand,
    sequence,
    spark_partition_id,
    when,
)

from panelprep.operators.dedup import first_per_key, last_per_key
from panelprep.operators.joins import (
    exclude_listed,
    fits_broadcast,
    is_source_small,
    lookup_join,
    measure_memory_bytes,
    filter_by_keys,
    join_group_aggregates,
)
from panelprep.operators.merge import describe_changes, upsert_rows
from panelprep.workspace import materialize
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [("a", 1, "x"), ("a", 1, "y"), (None, 3, "z")]),
        ("left", [("a", 1, "x"), ("a", 1, "y"), ("", 2, None), (None, 3, "z")]),
        ("semi", [("a", 1), (None, 3)]),
        ("anti", [("", 2)]),
    ],
)
def test_lookup_join_is_null_safe(frame, either_size, how, expected):
    facts_df = frame("`the.key` string, n int", ("a", 1), ("", 2), (None, 3))
    lookup_df = frame(
        "`the.key` string, found string",
        ("a", "x"),
        ("a", "y"),
        (None, "z"),
        ("unused", "w"),
    )
    assert_rows_equal(lookup_join(facts_df, lookup_df, ["the.key"], how), expected)


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct-rows", "copies"]
)
def test_skewed_key_is_distributed_across_partitions(
    spark, configure, as_if_large, columns
):
    configure("spark.sql.shuffle.partitions", "16")
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5_000)
    facts_df = (
        spark.range(0, 30_000, numPartitions=64)
        .withColumn("key", skewed_key)
        .select(*columns)
    )
    lookup_df = spark.range(5_000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"]).where(
        col("found") == -col("key")
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 30_000
    assert max(partition_sizes) < 2 * 30_000 / 16


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    facts_df = spark.range(10**7)
    lookup_df = materialize(
        spark.range(2_000).withColumn("cells", array_repeat(rand(1), 50)), "lookup"
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(facts_df, lookup_df, ["id"])
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    assert not fits_broadcast(lookup_df)
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(facts_df.limit(100), lookup_df, ["id"])
    )


@pytest.mark.parametrize(
    "cell",
    [
        "repeat('x', 9000)",
        "array(struct(repeat('x', 9000)))",
        "explode(sequence(1, 99))",
    ],
)
def test_lookup_small_on_disk_but_large_in_memory_is_not_broadcast(
    spark, configure, cell
):
    configure("spark.sql.autoBroadcastJoinThreshold", "50kb")
    lookup_df = materialize(
        spark.range(200).coalesce(1).selectExpr("id", f"{cell} AS cell"), "lookup"
    )
    joined_df = lookup_join(spark.range(10**5), lookup_df, ["id"])
    assert is_source_small(lookup_df) and "SortMergeJoin" in get_physical_plan(
        joined_df
    )
    assert joined_df.count() == lookup_df.count()


def test_expensive_lookup_is_computed_once_across_size_check_and_actions(spark):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    joined_df = lookup_join(
        spark.range(500),
        spark.range(100).mapInArrow(count_rows, "id long").distinct(),
        ["id"],
    )
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)
    assert joined_df.count() == len(joined_df.collect()) == row_counter.value == 100


def test_measure_memory_bytes_handles_nested_and_null_values(frame):
    schema = (
        "n int, `a.b` string, items array<struct<t: string>>, pairs map<string, int>"
    )
    # A map is stored as two arrays.
    overhead = 64 + 5 * 16
    assert measure_memory_bytes(frame(schema)) == 0
    assert measure_memory_bytes(frame(schema, (None, None, None, None))) == overhead
    assert measure_memory_bytes(
        frame(schema, (1, "é", [{"t": "abc"}], {"k": 1}))
    ) == overhead + 2 + (32 + 3) + (32 + 1)


@pytest.mark.parametrize("wanted", [0, 30, 2_500])
def test_filter_by_keys_handles_small_and_large_key_sets(spark, either_size, wanted):
    df = materialize(
        spark.range(3_000).selectExpr("string(id) AS id", "id % 2 AS part"), "table"
    )
    keys_df = materialize(
        spark.range(wanted).selectExpr("string(id) AS id", "0L AS part"), "keys"
    )
    assert_rows_equal(
        filter_by_keys(df, keys_df), [(str(key), 0) for key in range(0, wanted, 2)]
    )


def test_filter_by_keys_pushes_down_small_key_set(spark, frame):
    df = materialize(spark.range(3_000), "table")
    assert "PushedFilters: [In(id, [5,7])" in get_physical_plan(
        filter_by_keys(df, frame("id bigint", (5,), (7,)))
    )


def test_source_of_unknown_size_is_not_broadcastable(spark):
    assert not fits_broadcast(spark.createDataFrame([(1,)], "id int"))


def test_exclude_listed_matches_exactly_and_keeps_nulls(frame, either_size):
    names_df = frame("name string", ("a",), ("A",), ("a ",), (None,))
    exclusions_df = frame("listed string", ("a",), ("a",), (None,))
    assert_rows_equal(
        exclude_listed(names_df, "name", exclusions_df), [("A",), ("a ",), (None,)]
    )


def test_global_aggregates_are_added_without_join(frame):
    df = frame("n int", (1,), (3,))
    result_df = join_group_aggregates(df, df.agg(avg("n").alias("mean")), ())
    assert_rows_equal(result_df, [(1, 2.0), (3, 2.0)])
    assert "Join" not in get_physical_plan(result_df)


def test_deduplication_preserves_whole_rows(frame):
    df = frame(
        "key string, seq int, v int",
        ("a", 2, 5),
        ("a", 1, None),
        (None, 4, 1),
        (None, 3, 2),
        ("", 9, 9),
    )
    first_df = first_per_key(df, ["key"], ["seq"], copies=count("*"))
    assert_rows_equal(first_df, [("a", 1, None, 2), (None, 3, 2, 2), ("", 9, 9, 1)])
    assert_rows_equal(
        last_per_key(df, ["key"], ["v"]), [("a", 2, 5), (None, 3, 2), ("", 9, 9)]
    )
    assert_rows_equal(
        first_per_key(df, ["key"]), [("a", 1, None), (None, 3, 2), ("", 9, 9)]
    )


def test_small_upsert_does_not_shuffle_unmatched_target_rows(spark, frame, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1kb")
    target_df = spark.range(1_000).select(
        "id", lit(5).alias("version"), lit("old").alias("text"), -col("id")
    )
    source_df = frame(
        "id bigint, version int, text string",
        (1, 4, "late"),
        (2, 5, "fixed"),
        (-1, 1, "new"),
    )
    merged_df = upsert_rows(
        target_df.toDF(*source_df.columns, "serial"),
        source_df,
        ["id"],
        version="version",
        keep="serial",
    )
    assert "LeftAnti, BuildRight" in get_physical_plan(merged_df)
    unchanged_rows = [(key, 5, "old", -key) for key in range(1_000) if key != 2]
    assert_rows_equal(
        merged_df, [*unchanged_rows, (2, 5, "fixed", -2), (-1, 1, "new", None)]
    )


def test_upsert_does_not_broadcast_rows_exploded_from_small_source(
    spark, frame, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "10kb")
    source_df = frame("n bigint", (5_000,)).select(
        explode(sequence(lit(1), "n")).alias("id"), "n"
    )
    merged_df = upsert_rows(
        spark.range(9_000).withColumn("n", lit(0).cast("bigint")), source_df, ["id"]
    )
    assert is_source_small(source_df) and "Broadcast" not in get_physical_plan(
        merged_df
    )
    assert_rows_equal(merged_df.groupBy("n").count(), [(0, 4_000), (5_000, 5_000)])


def test_describe_changes_distinguishes_null_from_empty_string(frame):
    schema = "key int, b string, a string"
    target_df = frame(schema, (1, None, "x"), (2, None, "x"), (4, "", ""))
    source_df = frame(schema, (1, None, "x"), (2, "", "y"), (3, None, None))
    changes_df = describe_changes(target_df, source_df, ["key"]).select(
        "key", "action", "changed_columns"
    )
    assert_rows_equal(
        changes_df, [(1, "unchanged", ""), (2, "update", "a,b"), (3, "insert", "")]
    )
