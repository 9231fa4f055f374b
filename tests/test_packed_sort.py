"""Tests for the packed sort, which shuffles compressed columns. All test data is synthetic."""

import pytest
from pyspark.sql.functions import spark_partition_id

from panelprep.operators import packed_sort
from panelprep.operators.packed_sort import sort_into_range_partitions
from tests.compare import collect_rows, measure_shuffle_bytes


@pytest.mark.parametrize("ranges", [1, 5])
def test_sorts_rows_and_preserves_values(frame, configure, monkeypatch, ranges):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr(packed_sort, "BUFFER_BYTES", 500)
    # The largest keys are indistinguishable at double precision.
    keys = [None, *range(-20, 20), *range(2**62, 2**62 + 20)]
    texts = [None, "", ' é,\r\n"\0']
    rows = [
        (key, part, text, 0.1 + 0.2)
        for key in keys
        for part, text in zip([None, 1, 2], texts)
        for _ in range(2)
    ]
    unsorted_df = frame(
        "key bigint, part int, `a.b c` string, value double", *rows[::-2], *rows[::2]
    )
    assert (
        collect_rows(sort_into_range_partitions(unsorted_df, ["key", "part"], ranges))
        == rows
    )


def test_preserves_schema_for_empty_input(frame):
    empty_df = frame("key bigint, text string")
    sorted_df = sort_into_range_partitions(empty_df, ["key"], 3)
    assert (sorted_df.schema, sorted_df.count()) == (empty_df.schema, 0)


def test_partitions_are_balanced_for_unevenly_spaced_keys(spark):
    sorted_df = sort_into_range_partitions(
        spark.range(9_000).selectExpr("id * id * id AS key"), ["key"], 9
    )
    partition_sizes = [
        size for _, size in sorted_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 9 and max(partition_sizes) < 1_100


def test_wide_rows_shuffle_under_half_the_bytes_of_repartition_by_range(
    spark, configure
):
    configure("spark.sql.adaptive.enabled", "false")
    wide_df = spark.range(20_000).selectExpr(
        "id", *(f"'Kind ' || hash(id, {i}) % 50 AS c{i}" for i in range(12))
    )
    packed_df = sort_into_range_partitions(wide_df, ["id"], 4)
    baseline_df = wide_df.repartitionByRange(4, "id")
    assert 0 < 2 * measure_shuffle_bytes(packed_df) < measure_shuffle_bytes(baseline_df)
