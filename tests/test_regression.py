"""Tests for least-squares regression and the closure models against NumPy and held-out data."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit, when

from panelprep.operators import classify, regression
from panelprep.operators.classify import evaluate_predictions, train_classifier
from panelprep.plans import models, outlier_studies, regression_studies
from panelprep.plans.features_sql import LATEST_PROJECTS
from panelprep.plans.indicators_sql import FOUR_INDICATOR_PANEL
from panelprep.sources.inputs import open_inputs
from tests import tables
from tests.compare import assert_rows_equal, collect_rows, run_sql

XY_SCHEMA = "x double, y double"


def fit_reference_line(points):
    x, y = np.array(points).reshape(-1, 2).T
    if len(set(x)) < 2:
        return None, None
    slope = ((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum()
    return float(slope), float(y.mean() - slope * x.mean())


def roc_area(labels, scores):
    positive, negative = (
        np.array(scores)[np.array(labels) == label] for label in (1, 0)
    )
    return float((np.sign(positive[:, None] - negative).mean() + 1) / 2)


def test_line_fits_skip_incomplete_points_and_predict_on_grid(frame):
    points_df = frame(
        XY_SCHEMA, (1, 3), (2, 5), (3, 7), (4, 29), (5, None), (float("nan"), 1)
    )
    subsets = {
        "all": lit(True),
        "some": col("x") != 4,
        "one": col("x") == 1,
        "none": lit(False),
    }
    fits_df = regression.fit_subsets(points_df, "x", "y", subsets).select(
        "model", "n", "slope", "intercept"
    )
    assert_rows_equal(
        fits_df,
        [
            ("all", 4, 8.0, -9.0),
            ("some", 3, 2.0, 1.0),
            ("one", 1, None, None),
            ("none", 0, None, None),
        ],
    )
    grid_df = regression.predict_grid(fits_df.where("model = 'some'"), 1, 2, 3).select(
        "point", "x", "predicted"
    )
    assert_rows_equal(grid_df, [(0, 1.0, 3.0), (1, 1.5, 4.0), (2, 2.0, 5.0)])


def test_detects_zero_variance_despite_rounding_error(frame):
    rows = [("upright", 0.1, y / 3) for y in range(31)] + [
        ("flat", x / 3, 0.1) for x in range(31)
    ]
    fits_df = regression.fit_lines(
        frame(f"g string, {XY_SCHEMA}", *rows).repartition(4), "x", "y", ["g"]
    )
    expected = [("upright", None, None, None), ("flat", 0.0, 0.1, None)]
    assert_rows_equal(fits_df.select("g", "slope", "intercept", "r2"), expected)


@pytest.mark.parametrize(
    "points",
    [
        [(1.0, 2.0), (2.0, 4.5), (2.0, 4.5), (3.0, 5.0), (1e15, 7.0), (2.5, -1e18)],
        [(0.1, 1.0), (0.1, 2.0), (0.1, 4.0), (0.7, 3.0)],
        [(0.1, 1.0), (0.1, 2.0), (0.7, 4.0), (0.7, 3.0)],
        [(1.0, 0.1), (2.0, 0.1), (4.0, 0.1)],
        [(1.0, 1.0)],
    ],
    ids=["giants", "one-other-x", "tied-extremes", "flat", "single"],
)
def test_leave_one_out_matches_refitting(frame, points):
    refits = [
        (*point, *fit_reference_line(points[:i] + points[i + 1 :]))
        for i, point in enumerate(points)
    ]
    assert_rows_equal(
        regression.leave_one_out(frame(XY_SCHEMA, *points), "x", "y"), refits
    )


def test_trimming_stops_at_perfect_fit_or_max_trims(frame):
    inliers = [(x / 7, 3.3 * x / 7 + 0.1) for x in range(60)]
    with_outliers = inliers + [(4.0, 100.0**power) for power in range(1, 5)]
    groups = {
        "perfect": inliers,
        "one": [*inliers, (4.0, 500.0)],
        "stairs": with_outliers,
        "upright": [(1.0, 2.0)] * 2,
    }
    points_df = frame(
        f"g string, {XY_SCHEMA}",
        *((group, *point) for group, rows in groups.items() for point in rows),
    )
    expected = [
        ("perfect", 60, 60, 0, 3.3, 0.1),
        ("one", 61, 60, 1, 3.3, 0.1),
        ("upright", 2, 2, 0, None, None),
    ]
    expected.append(("stairs", 64, 62, 2, *fit_reference_line(with_outliers[:-2])))
    assert_rows_equal(
        regression.fit_trimmed_lines(points_df, "x", "y", ["g"], max_trims=2), expected
    )


def exact_residuals(points):
    """Return the deviations of x from its mean and the OLS residuals, using exact arithmetic."""
    dx, dy = (
        [Fraction(value) - sum(map(Fraction, coords)) / len(coords) for value in coords]
        for coords in zip(*points)
    )
    slope = sum(a * b for a, b in zip(dx, dy)) / sum(a * a for a in dx)
    return dx, [b - slope * a for a, b in zip(dx, dy)]


def make_country_inputs(data_dir, points):
    """Write input tables in which country ``n`` has the population and GDP of point ``n`` in every year."""
    rows = {"gdp_wide": [], "population_1960_1980": []}
    for i, (population, gdp) in enumerate(points):
        rows["gdp_wide"].append(tables.wide(str(i), f"C{i}", y1960=float(gdp)))
        rows["population_1960_1980"].append(
            tables.wide(str(i), f"C{i}", y1960=str(population))
        )
    return tables.write(data_dir, rows)


def test_high_leverage_point_does_not_mask_outlier(spark, tmp_path):
    data_dir = make_country_inputs(
        tmp_path, [(x, x + 60 * (x == 20)) for x in range(40)] + [(10**9, 10**9)]
    )
    trimmed_df = regression_studies.ols_trimmed_refit(spark, data_dir).where(
        "year = '2016'"
    )
    assert_rows_equal(trimmed_df.drop("intercept"), [("2016", 41, 40, 1, 1.0)])
    outliers_df = regression_studies.ols_residual_outliers(spark, data_dir).where(
        "year = '2016'"
    )
    assert_rows_equal(
        outliers_df.select("countryname", "side"), [("20", "high"), ("40", "high")]
    )


def test_collinear_data_with_high_leverage_point_has_no_outliers(spark, tmp_path):
    data_dir = make_country_inputs(
        tmp_path, [(x, 3.3 * x + 0.1) for x in [*range(40), 10**9]]
    )
    assert (
        regression_studies.ols_trimmed_refit(spark, data_dir)
        .where("rounds > 0")
        .isEmpty()
    )
    assert regression_studies.ols_residual_outliers(spark, data_dir).isEmpty()
    assert (
        outlier_studies.bivariate_outliers(spark, data_dir)
        .where("distance IS NOT NULL")
        .isEmpty()
    )


def test_distances_with_high_leverage_point_match_exact_arithmetic(spark, tmp_path):
    points = [(1, 1), (2, 50), (30, 2), (40, 45), (10**9, 10**9)]
    normalized_squares = [
        [value**2 / sum(v**2 for v in values) for value in values]
        for values in exact_residuals(points)
    ]
    expected = [
        float(4 * (x_term + residual_term)) ** 0.5
        for x_term, residual_term in zip(*normalized_squares)
    ]
    actual = sorted(
        collect_rows(
            outlier_studies.bivariate_outliers(
                spark, make_country_inputs(tmp_path, points)
            )
        )
    )
    assert [distance for _, distance, _ in actual] == pytest.approx(expected, rel=1e-7)


def test_fixed_effects_fit_matches_dummy_variable_regression(frame):
    rng = np.random.default_rng(4)
    groups = ["a", "", None, "a", "a"] * 12 + ["lonely"]
    x = rng.integers(1960, 2018, len(groups)).astype(float)
    y = rng.normal(15, 2, len(groups))
    design_matrix = np.column_stack(
        [x, *([group == level for group in groups] for level in set(groups))]
    )
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    rows = list(zip(groups, x.tolist(), y.tolist(), fitted.tolist()))
    points_df = frame(f"g string, {XY_SCHEMA}", *(row[:3] for row in rows))
    assert_rows_equal(
        regression.with_fixed_effects_fit(points_df, "x", "y", ["g"], "fitted"), rows
    )


@pytest.mark.parametrize("second", ["0.3 * a + 7", "0.1D", "cast(NULL AS double)"])
def test_rank_deficient_regression_returns_null_coefficients(spark, second):
    points_df = (
        spark.range(40)
        .selectExpr("sqrt(id) AS a", "sin(id) AS y")
        .withColumn("b", expr(second))
    )
    assert_rows_equal(
        regression.fit_multiple_regression(points_df, ["a", "b"], "y").select(
            "coefficient"
        ),
        [(None,)] * 3,
    )


def test_gdp_multi_regression_matches_numpy(spark, awkward_tables):
    sql = f"""
        SELECT 1.0::DOUBLE, ln(population), rural_percent, electricity_percent, ln(vvp) FROM ({FOUR_INDICATOR_PANEL})
        WHERE vvp > 0 AND population > 0 AND rural_percent + electricity_percent IS NOT NULL
    """
    rows = np.array(collect_rows(run_sql(sql, awkward_tables)))
    coefficients = np.linalg.lstsq(rows[:, :-1], rows[:, -1])[0].tolist()
    terms = ("intercept", "log_population", "rural_percent", "electricity_percent")
    expected = [
        (term, coefficient, len(rows)) for term, coefficient in zip(terms, coefficients)
    ]
    assert_rows_equal(
        regression_studies.gdp_multi_regression(spark, awkward_tables), expected
    )


def test_evaluation_metrics_match_brute_force(frame):
    labels = [1, 0, 1, 0, 1, 0]
    scores = [0.9, 0.9, 0.6, 0.2, 0.4, 0.0]
    log_loss = float(-np.log([0.9, 0.1, 0.6, 0.8, 0.4, 1.0]).mean())
    metrics_df = evaluate_predictions(
        frame("label int, p double", *zip(labels, scores)), "label", ["p"]
    )
    assert_rows_equal(metrics_df, [("p", 6, roc_area(labels, scores), log_loss, 4 / 6)])


def test_roc_auc_distinguishes_nearly_equal_scores(frame, as_if_large):
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 2, 400)
    scores = (rng.integers(0, 150, 400) + 40 * labels) * 1e-8
    metrics_df = evaluate_predictions(
        frame("label int, p double", *zip(labels.tolist(), scores.tolist())),
        "label",
        ["p"],
    )
    assert_rows_equal(metrics_df.select("roc_area"), [(roc_area(labels, scores),)])


def test_classifier_learns_separate_weight_per_category(spark):
    train_df = spark.range(3_000).selectExpr(
        "int(id % 2) AS label", "1.0D AS size", "string(id % 1000) AS kind"
    )
    scored_df = train_classifier(
        train_df, "label", ["size"], ["kind"]
    ).with_probability(train_df, "p")
    assert scored_df.where("abs(p - label) > 0.4").isEmpty()


def test_training_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr(classify, "HOPELESS_ITERATIONS", 1)
    with pytest.raises(ArithmeticError, match="hasn't converged"):
        train_classifier(
            spark.range(50).selectExpr("int(id > 9) AS label", "double(id) AS size"),
            "label",
            ["size"],
        )


def test_classifier_scores_rows_with_unseen_values(frame):
    schema = "label int, size double, never double, kind string"
    train_df = frame(
        schema, *[(1, 2.0, None, "a"), (0, 1.0, None, "b"), (1, None, None, None)] * 5
    )
    unseen_df = frame(schema, (0, None, 5.0, "new"), (0, 1e9, None, None))
    model = train_classifier(train_df, "label", ["size", "never"], ["kind"])
    assert all(
        0 <= row.p <= 1 for row in model.with_probability(unseen_df, "p").collect()
    )
    for condition, rate in {"label = 1": 1.0, "false": 0.5}.items():
        constant_model = train_classifier(
            train_df.where(condition), "label", ["size"], ["kind"]
        )
        assert_rows_equal(
            constant_model.with_probability(unseen_df, "p").select("p"), [(rate,)] * 2
        )


def test_closure_models_rank_held_out_projects(spark, data_root):
    data_dir = data_root / "sf0.01"
    scored_df = models.closure_classifier(spark, data_dir)
    held_out = run_sql(
        f"SELECT row_no, target FROM ({LATEST_PROJECTS}) WHERE row_no % 5 = 0", data_dir
    )
    assert_rows_equal(scored_df.select("row_no", "target"), collect_rows(held_out))
    _, labels, with_sector, without_sector = zip(*collect_rows(scored_df))
    assert roc_area(labels, with_sector) > max(0.68, roc_area(labels, without_sector))
    assert roc_area(labels, without_sector) > 0.60


def test_held_out_labels_do_not_leak_into_training(spark, awkward_tables):
    inputs = dict(open_inputs(spark, awkward_tables))
    expected = collect_rows(models.closure_classifier(spark, inputs).drop("target"))
    masked_closing_date = when(
        col("row_no") % models.TEST_EVERY != 0, col("closingdate")
    )
    inputs["projects"] = inputs["projects"].withColumn(
        "closingdate", masked_closing_date
    )
    assert_rows_equal(models.closure_classifier(spark, inputs).drop("target"), expected)


def test_model_quality_without_projects(spark, empty_tables):
    assert models.closure_model_quality(spark, empty_tables).isEmpty()
