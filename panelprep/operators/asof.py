"""As-of join against any number of sparse time series, which need not be known at planning time.

Time is split into fixed-width buckets. The points of a series in each bucket are collected into a sorted array, along
with the nearest point on either side, so an equi-join on key and bucket finds all of a row's candidate matches. This
avoids densifying a series or collecting all of it into one array.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.dedup import last_per_key
from panelprep.operators.joins import look_up
from panelprep.workspace import materialize

BACKWARD, FORWARD = "backward", "forward"
DEFAULT_BUCKET_WIDTH = 256


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    series_cols: Sequence[str] = (),
    directions: Sequence[str] = (BACKWARD,),
    tolerance: int | None = None,
    span: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Join each left row to every series in ``right_df`` with the same ``keys``, adding the matching point's values.

    ``time_col`` is an integer in both tables, and ``series_cols`` identify the series within a key. ``BACKWARD``
    matches the latest point at or before the row's time and ``FORWARD`` the earliest at or after it, within
    ``tolerance``. ``directions`` are tried in order; if none finds a match, the value columns are null.

    A left row appears once, with nulls, if its key has no series or its key or time is null. Points with a null key or
    time are ignored, and points at the same time are deduplicated to the greatest. Skewed keys are supported. Choose
    the bucket width ``span`` so that ``span`` points fit in one row and the time range covers few buckets.
    """
    if not directions or set(directions) - {BACKWARD, FORWARD}:
        raise ValueError(
            f"The directions are {BACKWARD!r} and {FORWARD!r}, not {directions!r}"
        )
    value_cols = [
        name for name in right_df.columns if name not in (*keys, *series_cols, time_col)
    ]
    if conflicting_cols := set(left_df.columns) & {*series_cols, *value_cols}:
        raise ValueError(f"Both tables have the columns {sorted(conflicting_cols)}")

    deduplicated_df = last_per_key(
        right_df.dropna(subset=quote_identifiers([*keys, time_col])),
        [*keys, *series_cols, time_col],
    )
    sorted_points = sort_array(
        collect_list(
            struct(
                column(time_col).cast("long").alias("_time"),
                *quote_identifiers(value_cols),
            )
        )
    )
    bucket = floor(column(time_col) / span)
    buckets_df = deduplicated_df.groupBy(
        *quote_identifiers([*keys, *series_cols]), bucket.alias("_span")
    ).agg(sorted_points.alias("_points"))
    buckets_df = materialize(buckets_df, "series-spans")
    min_bucket, max_bucket = (
        bound or 0 for bound in buckets_df.agg(F.min("_span"), F.max("_span")).first()
    )

    def join_nearest_points(probe_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
        # Out-of-range times have the same candidates as the first or last bucket.
        clamped_bucket = when(
            column(time_col).isNotNull(),
            least(greatest(bucket, lit(min_bucket)), lit(max_bucket)),
        )
        paired_df = probe_df.withColumn("_span", clamped_bucket).join(
            candidates_df, [*keys, "_span"], "left"
        )
        match = coalesce(
            *(
                _find_nearest_point(column(time_col), direction, tolerance)
                for direction in directions
            )
        )
        return paired_df.withColumn("_match", match).drop("_span", "_points")

    joined_df = look_up(
        left_df,
        [*keys, time_col],
        [
            _build_candidate_buckets(
                buckets_df, [*keys, *series_cols], min_bucket, max_bucket
            )
        ],
        join_nearest_points,
    )
    return joined_df.select(
        *quote_identifiers([*left_df.columns, *series_cols]),
        *(col("_match")[name].alias(name) for name in value_cols),
    )


def _build_candidate_buckets(
    buckets_df: DataFrame, series_cols: Sequence[str], min_bucket: int, max_bucket: int
) -> DataFrame:
    """Return one row of candidate points per series and bucket, from ``min_bucket`` to ``max_bucket``."""
    window = Window.partitionBy(*quote_identifiers(series_cols)).orderBy("_span")
    points = col("_points")
    neighbours = {
        "_before": lag(element_at(points, -1)).over(window),
        "_after": lead(points[0]).over(window),
        "_until": coalesce(lead("_span").over(window) - 1, lit(max_bucket)),
    }
    start_bucket = when(col("_before").isNull(), min_bucket).otherwise(col("_span"))
    exploded_df = buckets_df.withColumns(neighbours).withColumn(
        "_covered", explode(sequence(start_bucket, "_until"))
    )
    source_bucket = col("_span")
    points_with_neighbours = concat(array("_before"), points, array("_after"))
    gap_candidates = when(col("_covered") < source_bucket, array(points[0])).otherwise(
        array(element_at(points, -1), "_after")
    )
    candidates = array_compact(
        when(col("_covered") == source_bucket, points_with_neighbours).otherwise(
            gap_candidates
        )
    )
    return exploded_df.select(
        *quote_identifiers(series_cols),
        col("_covered").alias("_span"),
        candidates.alias("_points"),
    )


def _find_nearest_point(time: Column, direction: str, tolerance: int | None) -> Column:
    def is_within_tolerance(point: Column) -> Column:
        distance = (
            time - point["_time"] if direction == BACKWARD else point["_time"] - time
        )
        return distance >= 0 if tolerance is None else distance.between(0, tolerance)

    return try_element_at(
        F.filter("_points", is_within_tolerance),
        lit(-1 if direction == BACKWARD else 1),
    )
