"""Tests for column profiling and one-hot encoding."""

import pytest

from panelprep.operators import encode, profile
from panelprep.plans import profiles, projects
from panelprep.sources.files import read_csv, read_json
from tests.compare import assert_rows_equal, collect_rows, run_sql


def test_keeps_column_with_exactly_twenty_percent_nulls(frame):
    rows = [(i, None if i < 2 else "", None if i < 3 else "NA") for i in range(10)]
    df = frame("n int, `two.nulls` string, `three nulls` string", *rows)
    null_profile_df = profile.null_profile(df, df.columns[1:])
    assert_rows_equal(
        null_profile_df,
        [("two.nulls", 1, 2, 20.0, True), ("three nulls", 2, 3, 30.0, False)],
    )
    assert profile.drop_sparse_columns(df, null_profile_df).columns == [
        "n",
        "two.nulls",
    ]


def test_null_counts_as_one_distinct_value(frame):
    df = frame("text string, n int", ("a", 1), ("a", 1), ("", 1), (None, 1))
    assert_rows_equal(
        profile.cardinality(df, df.columns), [("text", 1, 25.0, 3), ("n", 0, 0.0, 1)]
    )
    assert_rows_equal(
        profile.approx_cardinality(df, df.columns), [("text", 1, 3), ("n", 0, 1)]
    )
    assert_rows_equal(profile.approx_cardinality(df.limit(0), ["n"]), [("n", 0, 0)])


def test_approx_column_cardinality_is_within_five_percent(spark, data_root):
    actual = collect_rows(
        profiles.approx_column_cardinality(spark, data_root / "sf0.1")
    )
    count_exprs = ", ".join(
        f"[count(*) - count({name}), count(DISTINCT [{name}])]" for name, _, _ in actual
    )
    (exact,) = collect_rows(
        run_sql(f"SELECT {count_exprs} FROM projects", data_root / "sf0.1")
    )
    assert len(actual) == 17
    assert [row[1:] for row in actual] == [
        (nulls, pytest.approx(distinct, rel=0.05, abs=2)) for nulls, distinct in exact
    ]


def test_one_hot_encoding_distinguishes_similar_categories(frame, either_size):
    df = frame(
        "kind string", ("health",), ("Health",), ("a.b",), ("",), (None,), ("health",)
    )
    categories_df = encode.build_category_index(df, "kind")
    assert_rows_equal(categories_df, enumerate(["", "Health", "a.b", "health"]))
    expected = [
        ("", 1, 0, 0, 0),
        ("Health", 0, 1, 0, 0),
        ("a.b", 0, 0, 1, 0),
        (None, 0, 0, 0, 0),
    ]
    expected += [("health", 0, 0, 0, 1)] * 2

    encoded_df = encode.with_dummy_columns(df, "kind", categories_df)
    assert encoded_df.columns == [
        "kind",
        "kind_0",
        "kind_1_health",
        "kind_2_a_b",
        "kind_3_health",
    ]
    assert_rows_equal(encoded_df, expected)
    assert_rows_equal(
        encode.with_dummy_array(df, "kind", categories_df),
        [(kind, bits) for kind, *bits in expected],
    )


def test_new_rows_are_encoded_with_known_categories(frame):
    categories_df = frame("position bigint, kind string", (0, "a"), (1, "b"))
    new_df = frame("kind string", ("b",), ("unseen",))
    assert_rows_equal(
        encode.with_dummy_array(new_df, "kind", categories_df),
        [("b", [0, 1]), ("unseen", [0, 0])],
    )
    with pytest.raises(ValueError, match="use with_dummy_array"):
        encode.with_dummy_columns(new_df, "kind", categories_df, max_columns=1)


def test_dummy_columns_support_high_cardinality(spark):
    df = spark.range(2_001).selectExpr("string(id) AS kind")
    assert (
        len(
            encode.with_dummy_columns(
                df, "kind", encode.build_category_index(df, "kind")
            ).columns
        )
        == 1 + 2_001
    )


def test_feature_matrix_matches_saved_category_index(spark, awkward_tables, tmp_path):
    matrix_df = projects.sector_feature_matrix(
        spark, awkward_tables, as_columns=True, output=str(tmp_path)
    )
    categories = sorted(
        collect_rows(
            read_json(
                spark, str(tmp_path), "position bigint, sector string", lines=True
            )
        )
    )
    assert len({name.lower() for name in matrix_df.columns}) == 4 + len(categories)
    for _, _, _, sector, *dummies in collect_rows(matrix_df):
        assert dummies == [int(sector == category) for _, category in categories]


def test_saved_projects_exclude_sparse_columns(spark, awkward_tables, tmp_path):
    null_profile_df = projects.prune_sparse_columns(
        spark, awkward_tables, str(tmp_path / "pruned")
    ).orderBy("position")
    retained_cols = [
        "row_no",
        *(row.column_name for row in null_profile_df.collect() if row.kept),
    ]
    pruned_df = read_csv(spark, str(tmp_path / "pruned"), multi_line=True)
    assert "project_abstract" not in retained_cols
    assert (pruned_df.columns, pruned_df.count()) == (
        retained_cols,
        len(run_sql("FROM projects", awkward_tables)),
    )

    staged_df = projects.stage_projects(spark, awkward_tables, str(tmp_path / "staged"))
    saved_df = read_csv(spark, str(tmp_path / "staged"), multi_line=True)
    assert (saved_df.columns, saved_df.count()) == (
        list(dict.fromkeys(retained_cols + staged_df.columns)),
        staged_df.count(),
    )
