"""Tests for quantiles and outlier detection against NumPy and brute-force references."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelprep import workspace
from panelprep.operators import outliers
from panelprep.operators.quantiles import approx_quantiles, quantiles
from panelprep.plans import outlier_studies
from panelprep.plans.indicators_sql import TIDY_INDICATOR
from panelprep.plans.projects_sql import TYPED_PROJECTS
from tests.compare import assert_rows_equal, collect_rows, run_sql

VALUES = st.floats(-1e300, 1e300) | st.integers(-3, 3).map(float)


def make_grouped_df(frame, groups):
    return frame(
        "g string, v double",
        *((group, value) for group, values in groups.items() for value in values),
    )


def exact(groups):
    return [
        (group, len(values), *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
        for group, values in groups.items()
    ]


def assert_near_quantile(actual, values, probability):
    values = np.array(values)
    assert actual in values
    assert (values < actual).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= actual).sum() >= (probability - 0.001) * len(values) - 1


def test_tukey_outliers_exclude_boundary_and_missing_values(frame):
    df = make_grouped_df(
        frame, {"a": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, float("nan")]}
    )
    assert_rows_equal(quantiles(df, "v"), [(6, 2.25, 3.5, 4.75)])
    assert_rows_equal(outliers.tukey_outliers(df, "v"), [("a", 100.0, -1.5, 8.5)])
    assert_rows_equal(
        outliers.compute_box_plot_stats(df, "v"), [(6, 2.25, 3.5, 4.75, 1.0, 5.0, 1)]
    )
    assert outliers.tukey_outliers(
        make_grouped_df(frame, {"a": [1.0, 2.0, 3.0, 4.0, 5.0, 8.5]}), "v"
    ).isEmpty()


@given(
    st.dictionaries(
        st.none() | st.text("ab", max_size=4), st.lists(VALUES, min_size=1), min_size=15
    )
)
def test_quantiles_match_numpy(frame, groups):
    assert_rows_equal(
        quantiles(make_grouped_df(frame, groups), "v", ["g"]), exact(groups)
    )


def test_multi_pass_quantiles_are_exact_for_clustered_values(frame, either_size):
    rng = np.random.default_rng(1)
    groups = {
        "crowded": (1e9 + rng.integers(0, 900, 2_001)).tolist(),
        "tied": [7.0] * 500 + [7.001] * 501,
    }
    actual_df = quantiles(make_grouped_df(frame, groups), "v", ["g"], fan_out=16)
    assert sorted(collect_rows(actual_df)) == exact(groups)


def test_quantiles_are_exact_when_groups_exceed_local_row_limit(frame, monkeypatch):
    monkeypatch.setattr(workspace, "MAX_LOCAL_ROWS", 3)
    groups = {f"g{size}": [1 + i / 1000 for i in range(size)] for size in range(1, 30)}
    assert_rows_equal(
        quantiles(make_grouped_df(frame, groups), "v", ["g"]), exact(groups)
    )


def test_quantiles_treat_weights_as_frequencies(frame):
    counts_df = frame("v int, times bigint", (1, 3 * 10**12), (2, 10**12), (None, 5))
    assert_rows_equal(
        quantiles(counts_df, "v", weight="times"), [(4 * 10**12, 1.0, 1.0, 1.25)]
    )


@pytest.mark.parametrize("max_task_values", [outliers.MAX_TASK_VALUES, 5])
def test_trimming_matches_brute_force(frame, max_task_values):
    def trim_brute_force(values):
        remaining, rounds = np.array(values), 0
        while True:
            q1, q3 = np.quantile(remaining, [0.25, 0.75]).tolist()
            lower = q1 - 1.5 * (q3 - q1)
            upper = q3 + 1.5 * (q3 - q1)
            inliers = remaining[(remaining >= lower) & (remaining <= upper)]
            if len(inliers) == len(remaining):
                return len(values), len(remaining), rounds, lower, upper
            remaining, rounds = inliers, rounds + 1

    heavy_tail = np.random.default_rng(3).lognormal(2, 1, 120).round().tolist()
    groups = {
        None: heavy_tail,
        "even": [*map(float, range(9))],
        "zeros": [0.0] * 9 + [-5.0, 8.0],
        "one": [3.0],
    }
    assert trim_brute_force(heavy_tail)[2] > 1
    actual_df = outliers.trim_until_stable(
        make_grouped_df(frame, groups), "v", ["g"], max_task_values=max_task_values
    )
    assert_rows_equal(
        actual_df,
        [(group, *trim_brute_force(values)) for group, values in groups.items()],
    )


def test_constant_groups_have_no_z_score(frame):
    df = make_grouped_df(
        frame, {"flat": [0.1] * 21, "one": [5.0], "spread": [1.0, 2.0, 3.0]}
    ).repartition(4)
    scores_df = outliers.with_z_score(df, "v", ["g"]).select("g", "z").distinct()
    assert_rows_equal(
        scores_df,
        [
            ("flat", None),
            ("one", None),
            ("spread", -1.0),
            ("spread", 0.0),
            ("spread", 1.0),
        ],
    )


def test_mahalanobis_distance_matches_numpy(frame):
    samples = np.random.default_rng(2).multivariate_normal(
        [1e9, 5], [[1e16, 7e7], [7e7, 1]], 50
    )
    centred = samples - samples.mean(axis=0)
    distances = np.sqrt(
        np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(samples.T)), centred)
    )
    rows = [
        ("cloud", *point, distance)
        for point, distance in zip(samples.tolist(), distances.tolist())
    ]
    rows += [("line", x / 7, 3.3 * x + 0.1, None) for x in range(9)]
    rows += [
        ("pair", 1.0, 2.0, None),
        ("pair", 4.0, 3.0, None),
        *(("flat", x / 1, 0.1, None) for x in range(5)),
    ]
    points_df = frame("g string, x double, y double", *(row[:3] for row in rows))
    assert_rows_equal(
        outliers.with_mahalanobis_distance(points_df, "x", "y", ["g"]), rows
    )


def test_approx_quantiles_preserve_integer_precision(spark):
    values = [10**17 + 3 * i + 1 for i in range(200_000)]
    ((n, *quartiles),) = collect_rows(
        approx_quantiles(spark.range(values[0], values[-1] + 1, 3, 4), "id")
    )
    assert n == len(values)
    for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75)):
        assert_near_quantile(quartile, values, probability)


def test_approx_sector_quartiles(spark, awkward_tables):
    sql = f"SELECT sector, list(amount) FROM ({TYPED_PROJECTS}) WHERE amount IS NOT NULL GROUP BY 1"
    amounts_by_sector = dict(collect_rows(run_sql(sql, awkward_tables)))
    actual = collect_rows(
        outlier_studies.approx_sector_quartiles(spark, awkward_tables)
    )
    assert len(actual) == len(amounts_by_sector)
    for sector, n, *quartiles in actual:
        assert n == len(amounts_by_sector[sector])
        for quartile, probability in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_near_quantile(quartile, amounts_by_sector[sector], probability)


def test_approx_yearly_fences(spark, data_root):
    sql = f"SELECT year, list(vvp) FROM ({TIDY_INDICATOR}) WHERE vvp IS NOT NULL GROUP BY 1"
    values_by_year = dict(collect_rows(run_sql(sql, data_root / "sf0.01")))
    actual = collect_rows(
        outlier_studies.approx_yearly_fences(spark, data_root / "sf0.01")
    )
    assert len(actual) == len(values_by_year)
    for year, n, q1, q3, lower, upper, outlier_count in actual:
        assert_near_quantile(q1, values_by_year[year], 0.25)
        assert_near_quantile(q3, values_by_year[year], 0.75)
        assert (n, lower, upper) == (
            len(values_by_year[year]),
            q1 - 1.5 * (q3 - q1),
            q3 + 1.5 * (q3 - q1),
        )
        assert outlier_count == sum(
            not lower <= value <= upper for value in values_by_year[year]
        )
