"""A logistic regression classifier that handles missing values and unseen categories, with evaluation metrics."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    greatest,
    lit,
    ln,
    try_divide,
    when,
)

from panelprep.functions.columns import quote_identifiers, column
from panelprep.operators.ordering import BLOCK_COLUMN, POSITION_COLUMN, sort_into_blocks
from panelprep.workspace import create_scratch_folder

log = logging.getLogger(__name__)

PENALTY = 5e-3
# Training stops when the relative change in loss falls below this value.
TOLERANCE = 1e-6
# The loss is convex, so failing to converge within this many iterations indicates a fault and raises an error.
HOPELESS_ITERATIONS = 10_000


@dataclass(frozen=True)
class Classifier:
    """The result of :func:`train_classifier`. Predicts ``base_rate`` for every row if ``model`` is None."""

    means: Mapping[str, float]
    categories: Sequence[str]
    levels: Sequence[str]
    base_rate: float
    model: LogisticRegressionModel | None = None

    def with_features(self, rows: DataFrame) -> DataFrame:
        """Add a ``_features`` vector of mean-centred numeric features and one-hot encoded ``levels``.

        Numeric nulls are imputed with the training mean and set a missing indicator. Unseen levels encode as zeros.
        """
        feature_exprs = {}
        for i, (name, mean) in enumerate(self.means.items()):
            feature_exprs[f"_centred_{i}"] = coalesce(column(name) - mean, lit(0.0))
            feature_exprs[f"_missing_{i}"] = column(name).isNull().cast("double")
        rows = rows.withColumns(feature_exprs)
        feature_cols = list(feature_exprs)
        if self.levels:
            encoder = CountVectorizerModel.from_vocabulary(
                self.levels, inputCol="_levels", outputCol="_dummies"
            )
            rows = encoder.transform(
                rows.withColumn("_levels", _levels(self.categories))
            ).drop("_levels")
            feature_cols.append("_dummies")
        return (
            VectorAssembler(inputCols=feature_cols, outputCol="_features")
            .transform(rows)
            .drop(*feature_cols)
        )

    def with_probability(self, rows: DataFrame, name: str) -> DataFrame:
        """Add the probability that each row's label is 1."""
        if self.model is None:
            return rows.withColumn(name, lit(self.base_rate))
        scored_df = self.model.transform(self.with_features(rows))
        return scored_df.select(
            *quote_identifiers(rows.columns), vector_to_array("_chances")[1].alias(name)
        )


def train_classifier(
    examples: DataFrame,
    label: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
) -> Classifier:
    """Fit an L2-regularized logistic regression on a 0/1 label, or use the base rate if either class is absent."""
    base_rate, *means = examples.agg(
        *(avg(column(name)) for name in [label, *numbers])
    ).first()
    feature_means = {name: mean or 0.0 for name, mean in zip(numbers, means)}
    untrained = Classifier(
        feature_means, list(categories), [], 0.5 if base_rate is None else base_rate
    )
    if base_rate in (None, 0.0, 1.0):
        return untrained
    if categories:
        # This collects only one row per categorical coefficient to the driver.
        levels = examples.select(explode(_levels(categories))).distinct().collect()
        untrained = replace(untrained, levels=sorted(level for (level,) in levels))
    estimator = LogisticRegression(
        featuresCol="_features",
        labelCol=label,
        probabilityCol="_chances",
        rawPredictionCol="_margins",
        predictionCol="_guess",
        regParam=PENALTY,
        tol=TOLERANCE,
        maxIter=HOPELESS_ITERATIONS,
    )
    model = estimator.fit(untrained.with_features(examples))
    if (iterations := model.summary.totalIterations) >= HOPELESS_ITERATIONS:
        raise ArithmeticError(
            f"The fit of {label} hasn't converged after {iterations} iterations"
        )
    log.info("The fit of %s converged after %d iterations", label, iterations)
    # Save and reload to drop the model's session reference: a session that has observed metrics isn't serializable.
    model_path = create_scratch_folder(examples.sparkSession, "model")
    model.save(model_path)
    return replace(untrained, model=LogisticRegressionModel.load(model_path))


def evaluate_predictions(
    scored_df: DataFrame, label: str, probability_cols: Sequence[str]
) -> DataFrame:
    """Compute ``test_rows``, ``roc_area``, ``log_loss`` and ``accuracy`` per probability column, named in ``model``."""
    is_positive = column(label) == 1
    probability = col("_chance")
    true_class_probability = when(is_positive, probability).otherwise(1 - probability)
    unpivoted_df = scored_df.unpivot(
        quote_identifiers([label]),
        quote_identifiers(probability_cols),
        "model",
        "_chance",
    )
    score_stats_df = unpivoted_df.groupBy("model", "_chance").agg(
        count_if(is_positive).alias("_positive"),
        count_if(~is_positive).alias("_negative"),
        count_if((probability > 0.5) == is_positive).alias("_right"),
        F.sum(-ln(greatest(true_class_probability, lit(1e-15)))).alias("_loss"),
    )

    def count_concordant_pairs(window: Window) -> Column:
        negatives_below = F.sum("_negative").over(window) - col("_negative")
        return col("_positive") * negatives_below.cast("double")

    # For ROC AUC, each positive counts 0.5 per negative with the same score, and 1 per lower-scored negative,
    # whether that is earlier in its own sorted block or in a preceding block.
    concordance = col("_positive") * (col("_negative") / 2) + count_concordant_pairs(
        Window.partitionBy("model", BLOCK_COLUMN).orderBy(POSITION_COLUMN)
    )
    blocks = (
        sort_into_blocks(score_stats_df, ["model", "_chance"])
        .withColumn("_wins", concordance)
        .groupBy("model", BLOCK_COLUMN)
    )
    blocks = blocks.agg(
        *(
            F.sum(name).alias(name)
            for name in ("_positive", "_negative", "_right", "_loss", "_wins")
        )
    )
    blocks = blocks.withColumn(
        "_wins",
        col("_wins")
        + count_concordant_pairs(Window.partitionBy("model").orderBy(BLOCK_COLUMN)),
    )
    num_rows = F.sum("_positive") + F.sum("_negative")
    num_pairs = F.sum("_positive").cast("double") * F.sum("_negative")
    return blocks.groupBy("model").agg(
        num_rows.alias("test_rows"),
        try_divide(F.sum("_wins"), num_pairs).alias("roc_area"),
        (F.sum("_loss") / num_rows).alias("log_loss"),
        (F.sum("_right") / num_rows).alias("accuracy"),
    )


def _levels(categories: Sequence[str]) -> Column:
    """Build an array with a ``name=value`` token per categorical column. A null value becomes just ``name``."""
    return array(
        *(concat_ws("=", lit(name), column(name).cast("string")) for name in categories)
    )
