"""Tests for as-of joins against sparse time series."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from panelprep.operators.asof import BACKWARD, FORWARD, as_of_join
from tests.compare import assert_rows_equal, get_physical_plan


def reference_asof_join(rows, points, directions, tolerance):
    points = [point for point in points if None not in (point[0], point[2])]
    for key, time in rows:
        names = {
            name
            for point_key, name, *_ in points
            if point_key == key and time is not None
        }
        for name in names:
            values = {
                ts: value
                for _, _, ts, value in sorted(
                    point for point in points if point[:2] == (key, name)
                )
            }
            window = [
                ts
                for ts in sorted(values)
                if tolerance is None or abs(ts - time) <= tolerance
            ]
            matches = {
                BACKWARD: [ts for ts in window if ts <= time][-1:],
                FORWARD: [ts for ts in window if ts >= time],
            }
            yield key, time, name, next(
                (values[ts] for direction in directions for ts in matches[direction]),
                None,
            )
        if not names:
            yield key, time, None, None


@pytest.mark.parametrize(
    "directions, tolerance, span",
    [
        ((BACKWARD, FORWARD), None, 4),
        ((BACKWARD,), None, 256),
        ((FORWARD, BACKWARD), 5, 1),
    ],
)
def test_matches_reference_implementation(
    frame, either_size, directions, tolerance, span
):
    rng = random.Random(span)
    times = [*range(-30, 30), None]
    points = [
        (rng.choice([*"abc", None]), rng.choice([*"xy", None]), rng.choice(times), n)
        for n in range(70)
    ]
    rows = [(key, time) for key in [*"aabd", None] for time in [*times, -999, 999]]
    dfs = frame("key string, `at.` int", *rows), frame(
        "key string, name string, `at.` int, value int", *points
    )
    joined_df = as_of_join(*dfs, ["key"], "at.", ["name"], directions, tolerance, span)
    assert_rows_equal(
        joined_df, reference_asof_join(rows, points, directions, tolerance)
    )


def test_handles_empty_right_side_and_rejects_column_conflicts(frame):
    df = frame("key string, at int", ("a", 1))
    assert_rows_equal(
        as_of_join(df, frame("key string, at int, value int"), ["key"], "at"),
        [("a", 1, None)],
    )
    with pytest.raises(ValueError, match="Both tables have"):
        as_of_join(df, df, [], "at")


def test_balances_skewed_key_and_time_without_inlining_series_names(spark, as_if_large):
    left_df = spark.range(8_000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 0, id % 200) AS key", "2000 AS year"
    )
    right_df = spark.range(600).selectExpr(
        "id % 200 AS key", "md5(string(id % 3)) AS name", "1990 AS year", "id"
    )
    joined_df = as_of_join(left_df, right_df, ["key"], "year", ["name"])
    partition_sizes = [
        count for _, count in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 24_000 and max(partition_sizes) < 0.45 * sum(
        partition_sizes
    )
    assert right_df.first().name not in get_physical_plan(
        joined_df
    ) and "NestedLoop" not in get_physical_plan(joined_df)
