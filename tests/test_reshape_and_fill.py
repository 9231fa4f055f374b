"""Tests for reshaping wide, packed and long tables, row ordering, and missing-value imputation."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from panelprep.operators import impute
from panelprep.operators.ordering import (
    BLOCK_COLUMN,
    compute_quantile_boundaries,
    take_first_rows,
    collect_ordered_chunks,
    sort_into_blocks,
    with_row_index,
)
from panelprep.operators.reshape import (
    build_filled_panel,
    pack_year_columns,
    split_by_years,
    join_shards,
    join_shards_all_matches,
    find_year_columns,
)
from panelprep.plans.indicators import country_series, country_series_chunks
from tests.compare import assert_rows_equal, collect_rows

YEARS = ("2000", "2001", "2002", "2003")
WIDE_SCHEMA = "row_no int, name string, " + ", ".join(
    f"`{year}` double" for year in YEARS
)
CELL_VALUES = st.none() | st.floats(-9, 9)


@pytest.fixture
def three_countries(frame):
    rows = [
        (1, "A", None, 2.0, float("nan"), 4.0),
        (2, "B", 10.0, None, 30.0, None),
        (3, "C", *[None] * 4),
    ]
    return pack_year_columns(frame(WIDE_SCHEMA, *rows), ["name"], "v")


def collect_series_by_name(long_df, value_col="v"):
    series = {}
    for name, _, value in sorted(
        collect_rows(long_df.select("name", "year", value_col))
    ):
        series.setdefault(name, []).append(value)
    return series


def test_year_columns_are_detected_by_name(frame):
    wide_df = frame(
        "`Country Name` string, y2001 string, `1990` double, `Unnamed: 62` string, `19999` int"
    )
    assert list(find_year_columns(wide_df).items()) == [(1990, "1990"), (2001, "y2001")]
    with pytest.raises(ValueError, match="No year columns"):
        pack_year_columns(wide_df.select("Country Name"), [], "v")


def test_unpivot_handles_mixed_string_and_numeric_year_columns(frame):
    wide_df = frame(
        "`Country Name` string, `2001` string, `1990` double",
        ("A", "n/a", 0.1 + 0.2),
        (None, "1e3", None),
    )
    expected = [
        ("A", "1990", 0.1 + 0.2),
        ("A", "2001", None),
        (None, "1990", None),
        (None, "2001", 1000.0),
    ]
    assert_rows_equal(
        pack_year_columns(wide_df, ["Country Name"], "v").to_long(), expected
    )


@given(
    st.dictionaries(
        st.none() | st.text("ab ", max_size=3),
        st.tuples(*[CELL_VALUES] * 4),
        min_size=8,
    )
)
def test_split_and_join_shards_round_trip(frame, values_by_name):
    wide_df = frame(
        WIDE_SCHEMA,
        *(
            (row_no, name, *row)
            for row_no, (name, row) in enumerate(values_by_name.items())
        ),
    )
    id_cols = ["row_no", "name"]
    shards = split_by_years(
        wide_df, id_cols, [range(2000, 2001), range(2001, 2003), range(2003, 2010)]
    )
    joined = join_shards(
        [pack_year_columns(shard, id_cols, "v") for shard in shards], ["name"], "row_no"
    )
    assert_rows_equal(
        joined.to_long(),
        collect_rows(pack_year_columns(wide_df, id_cols, "v").to_long()),
    )


def test_key_missing_from_middle_shard_is_not_joined_to_last_shard(frame):
    def make_shard(year, *rows):
        return pack_year_columns(
            frame(f"row_no int, name string, y{year} double", *rows),
            ["row_no", "name"],
            "v",
        )

    first = make_shard(2000, (1, "whole", 1.0), (2, "broken", 1.0))
    middle = make_shard(2001, (7, "whole", 9.0), (3, "whole", 2.0), (4, "orphan", 2.0))
    last = make_shard(2002, (1, "whole", 3.0), (2, "broken", 3.0))
    joined_df = join_shards([first, middle, last], ["name"], "row_no").to_long()
    assert collect_series_by_name(joined_df) == {
        "whole": [1.0, 2.0, 3.0],
        "broken": [1.0, None, None],
    }
    with pytest.raises(ValueError, match="oldest first"):
        join_shards([middle, first], ["name"], "row_no")


def test_panel_fills_gaps_before_restricting_to_common_years(frame):
    gdp_df = frame(
        "row_no int, name string, y1990 double, y2000 double",
        (5, "A", 1.0, None),
        (6, "B", 1.0, 2.0),
    )
    population_df = frame(
        "row_no int, name string, y2000 double, y2010 double", (1, "A", None, 7.0)
    )
    id_cols = ["row_no", "name"]
    panel = build_filled_panel(
        [
            pack_year_columns(gdp_df, id_cols, "gdp"),
            pack_year_columns(population_df, id_cols, "people"),
        ],
        ["name"],
        "row_no",
    )
    assert_rows_equal(panel.to_long(), [(5, "A", "2000", 1.0, 7.0)])


def test_forward_and_backward_fill_within_row(three_countries):
    forward_filled_df = impute.carry_forward(three_countries)
    assert collect_series_by_name(forward_filled_df) == {
        "A": [None, 2, 2, 4],
        "B": [10, 10, 30, 30],
        "C": [None] * 4,
    }
    assert collect_series_by_name(forward_filled_df, "source_year")["A"] == [
        None,
        "2001",
        "2001",
        "2003",
    ]
    filled_series = collect_series_by_name(three_countries.filled().to_long())
    assert filled_series == {"A": [2, 2, 2, 4], "B": [10, 10, 30, 30], "C": [None] * 4}


def test_ungrouped_backward_fill_uses_values_from_other_rows(
    three_countries, either_size
):
    filled_series = collect_series_by_name(
        impute.fill_backward_across_rows(three_countries, ["name"])
    )
    assert filled_series == {
        "A": [10, 2, 2, 4],
        "B": [10, 10, 30, 30],
        "C": [2, 2, 4, None],
    }


def test_mean_fill(three_countries):
    filled_series = collect_series_by_name(
        impute.fill_mean(three_countries.to_long(), "v", ["name"], "v")
    )
    assert filled_series == {"A": [3, 2, 3, 4], "B": [10, 20, 30, 20], "C": [None] * 4}


def test_long_table_imputation_supports_mixed_column_types(spark):
    readings_df = spark.sql("""
        SELECT TIMESTAMP '2020-01-01 00:00:00Z' AS hour, *
        FROM VALUES (1, 1D, 'on'), (2, double('NaN'), NULL), (3, 3D, 'off') AS readings(at, level, state)
    """)
    filled_df = impute.fill_mean(readings_df, "level", ["hour"], "mean")
    for column in ("level", "state"):
        filled_df = impute.fill_gaps(filled_df, column, ["hour"], ["at"], column)
    assert_rows_equal(
        filled_df.drop("hour"),
        [(1, 1.0, "on", 1.0), (2, 1.0, "on", 2.0), (3, 3.0, "off", 3.0)],
    )


def test_gap_runs(three_countries):
    expected = [
        ("A", 2000, 2000, 1, "leading"),
        ("A", 2002, 2002, 1, "inner"),
        ("B", 2001, 2001, 1, "inner"),
    ]
    expected += [("B", 2003, 2003, 1, "trailing"), ("C", 2000, 2003, 4, "empty")]
    assert_rows_equal(impute.find_gap_runs(three_countries), expected)


@pytest.mark.parametrize(
    "directions", [["forward"], ["backward"], ["forward", "backward"]]
)
@pytest.mark.parametrize("by", [["group"], []])
def test_long_gaps_are_filled_across_blocks(
    frame, configure, as_if_large, by, directions
):
    configure("spark.sql.shuffle.partitions", "12")
    groups = ["a"] * 30 + ["empty"] * 60 + ["hot"] * 200 + [None] * 70
    rows = [
        (group, i, float(i) if i in (7, 150, 151, 260, 330) else None)
        for i, group in enumerate(groups)
    ]

    def get_expected_fill(group, index):
        rows_by_direction = {"forward": rows[index::-1], "backward": rows[index:]}
        candidates = (
            row
            for direction in directions
            for row in rows_by_direction[direction]
            if not by or row[0] == group
        )
        return next((value for _, _, value in candidates if value is not None), None)

    df = frame(
        "group string, at int, v double", *random.Random(1).sample(rows, len(rows))
    )
    filled_df = impute.fill_gaps(df, "v", by, ["at"], "filled", directions)
    assert_rows_equal(
        filled_df,
        [(group, i, value, get_expected_fill(group, i)) for group, i, value in rows],
    )


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_row_index_sorts_by_code_point_with_nulls_last(
    frame, configure, as_if_large, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    names = [
        "",
        " ",
        "Z",
        "a",
        "é",
        "\N{FULLWIDTH TILDE}",
        "😀",
        *(f"n{number}" for number in range(100)),
    ]
    indexed_df = with_row_index(
        frame("name string", (None,), *((name,) for name in names)), ["name"], "index"
    )
    assert_rows_equal(indexed_df, enumerate([*sorted(names), None]))


def test_row_index_restarts_in_each_group(frame, either_size):
    rows = [
        (group, 10 * i) for group, size in [("a", 50), (None, 3)] for i in range(size)
    ]
    indexed_df = with_row_index(
        frame("group string, n int", *rows[::-1]), ["n"], "index", by=["group"]
    )
    assert_rows_equal(indexed_df, [(n // 10, group, n) for group, n in rows])


def test_take_first_rows_adds_position_in_sort_order(frame):
    df = frame(
        "n int, text string", (None, "z"), (9, None), (2, "b"), (30, "c")
    ).repartition(3)
    assert_rows_equal(take_first_rows(df, ["n"], 2), [(0, 2, "b"), (1, 9, None)])
    assert_rows_equal(
        take_first_rows(df, ["n"]).select("position", "n"), enumerate([2, 9, 30, None])
    )


@pytest.mark.parametrize("cuts", [[0], [-9, 2, 3], [1, 2, 3, 5, 2**62], [2**63 - 1]])
def test_row_index_is_independent_of_block_boundaries(frame, cuts):
    numbers = [-(2**62), 0, 2, 2, 3, 7, 2**62, None]
    indexed_df = with_row_index(
        frame("n bigint", *zip(numbers[::-1])), ["n"], "index", cuts=cuts
    )
    assert_rows_equal(indexed_df, list(enumerate(numbers)))


def test_precomputed_boundaries_balance_blocks_and_evaluate_input_once(spark):
    rows_evaluated = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_evaluated.add(len(batch))
            yield batch

    cubes_df = spark.range(4_000).selectExpr("id * id * id AS n")
    blocks_df = sort_into_blocks(
        cubes_df.mapInArrow(count_rows, "n bigint"),
        ["n"],
        compute_quantile_boundaries(cubes_df, "n"),
    )
    assert [
        size for _, size in blocks_df.groupBy(BLOCK_COLUMN).count().collect()
    ] == pytest.approx([1_000] * 4, abs=30)
    assert rows_evaluated.value == 4_000
    assert compute_quantile_boundaries(cubes_df.limit(0), "n") == []


def test_shard_join_keeps_all_matches_until_key_is_missing(frame):
    def make_shard(id_col, year, *names):
        df = frame(
            f"{id_col} int, name string, y{year} int",
            *((i, name, i) for i, name in enumerate(names, 1)),
        )
        return pack_year_columns(df, [id_col, "name"], "v")

    shards = [
        make_shard("a", 2000, None, "gap"),
        make_shard("b", 2001, None, None, "lost"),
        make_shard("c", 2002, None, "gap"),
    ]
    joined_df = (
        join_shards_all_matches(shards, ["name"])
        .to_wide()
        .select("a", "b", "c", "y2000", "y2001", "y2002")
    )
    assert_rows_equal(
        joined_df,
        [
            (1, 1, 1, 1.0, 1.0, 1.0),
            (1, 2, 1, 1.0, 2.0, 1.0),
            (2, None, None, 2.0, None, None),
        ],
    )


def test_skewed_key_is_chunked_across_partitions(spark, as_if_large):
    points_df = spark.range(9_000).selectExpr(
        "if(id < 8000, NULL, id) AS name", "-id AS at", "nullif(id, 5) AS value"
    )
    chunks_df = collect_ordered_chunks(
        points_df, ["name"], ["at"], {"values": "value"}, size=300
    )
    hot_key_chunks = sorted(
        chunks_df.withColumn("task", spark_partition_id())
        .where("name IS NULL")
        .drop("name")
        .collect()
    )
    assert [value for row in hot_key_chunks for value in row["values"]] == [
        n if n != 5 else None for n in range(7_999, -1, -1)
    ]
    assert (len(hot_key_chunks), len({row.task for row in hot_key_chunks})) == (27, 4)


def test_concatenated_chunks_match_country_series(spark, awkward_tables):
    concatenated = {}
    for name, _, _, *arrays in sorted(
        country_series_chunks(spark, awkward_tables, chunk_points=7).collect()
    ):
        concatenated[name] = [
            acc + chunk for acc, chunk in zip(concatenated.get(name, ([], [])), arrays)
        ]
    series_df = country_series(spark, awkward_tables).where("points > 0").drop("points")
    assert_rows_equal(
        series_df, [(name, *arrays) for name, arrays in concatenated.items()]
    )
