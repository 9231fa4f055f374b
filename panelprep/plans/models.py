"""Train and evaluate the models that consume the feature tables."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, ln, log1p, nullif

from panelprep.functions.numbers import parse_amount
from panelprep.operators.classify import evaluate_predictions, train_classifier
from panelprep.operators.regression import with_fixed_effects_fit
from panelprep.plans.features import Enricher
from panelprep.plans.projects import resolved_projects
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import ROW_NO
from panelprep.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

# Hold out every fifth record for testing. Splitting by row number keeps the split deterministic.
TEST_EVERY = 5
# Maps each closure model's output column to its categorical features.
CLOSURE_MODELS = {"probability": ("sector1",), "probability_without_sector": ()}


def amount_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress log amount on approval year and sector dummies, returning actual and fitted values per staged record."""
    staged_df = resolved_projects(
        open_inputs(spark, source), ROW_NO, "amount", "year", "sector"
    )
    features_df = materialize(
        staged_df.select(ROW_NO, "year", "sector", ln("amount").alias("log_amount")),
        "model-rows",
    )
    valid_df = features_df.dropna(subset=["year", "log_amount"])
    return with_fixed_effects_fit(
        valid_df, "year", "log_amount", ["sector"], "predicted"
    ).drop("year", "sector")


def closure_classifier(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability that each held-out project is closed, with and without the sector feature.

    Both models are logistic regressions trained on the remaining projects. Their test set metrics are logged.
    """
    scored_df = _score_test_set(spark, source)
    for metrics in evaluate_predictions(
        scored_df, "target", list(CLOSURE_MODELS)
    ).collect():
        log.info("Closure model on held-out projects: %s", metrics.asDict())
    return scored_df


def closure_model_quality(spark: SparkSession, source: Source) -> DataFrame:
    """Compare ROC AUC, log loss and accuracy of the :func:`closure_classifier` models with and without the sector."""
    return evaluate_predictions(
        _score_test_set(spark, source), "target", list(CLOSURE_MODELS)
    )


def _score_test_set(spark: SparkSession, source: Source) -> DataFrame:
    inputs = open_inputs(spark, source)
    numeric_features = {
        "approval_year": nullif("year", lit("")).cast("double"),
        "log_amount": log1p(parse_amount("totalamt")),
        "log_gdp": ln("vvp"),
        "log_population": ln("population"),
    }
    projects_df = (
        Enricher.of(inputs)
        .latest_features(inputs["projects"], ROW_NO)
        .withColumns(numeric_features)
    )
    examples_df = materialize(
        projects_df.select(ROW_NO, "target", "sector1", *numeric_features), "examples"
    )
    is_held_out = col(ROW_NO) % TEST_EVERY == 0
    train_df = examples_df.where(~is_held_out)
    test_df = examples_df.where(is_held_out)

    train_model = partial(train_classifier, train_df, "target", list(numeric_features))
    for output_col, model in zip(
        CLOSURE_MODELS,
        run_concurrently(spark, train_model, list(CLOSURE_MODELS.values())),
    ):
        test_df = model.with_probability(test_df, output_col)
    return materialize(test_df.select(ROW_NO, "target", *CLOSURE_MODELS), "scores")
