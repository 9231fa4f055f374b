"""Export raw projects as model input, sparsely encoding categories with a vocabulary fitted on the training set."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    transform,
    when,
)

from panelprep.functions.dates import parse_year
from panelprep.functions.numbers import parse_amount
from panelprep.functions.text import clean_sector
from panelprep.operators import encode
from panelprep.plans.features import Enricher
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.files import write_parquet
from panelprep.sinks.table import Table
from panelprep.sources.inputs import Inputs, Source, open_inputs
from panelprep.sources.schemas import ROW_NO
from panelprep.workspace import materialize, new_folder, scratch_scope

TEST_ONE_IN = 5


def model_input_export(
    spark: SparkSession,
    source: Source,
    target: Table | None = None,
    output: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Overwrite ``target`` with one sparsely encoded training or test row per project, and return it.

    The vocabulary maps each of the :func:`project_categories` in the training set to its ``position`` in code point
    order. It is written to ``output`` as Parquet, and all rows are encoded from the saved copy: ``size`` is the
    vocabulary size, ``indices`` are a row's ascending positions, and ``unseen`` counts out-of-vocabulary categories.

    To encode a later export for an already trained model, pass its ``vocabulary`` directory, which skips fitting.
    ``encode.sparse_vector`` converts the stored columns to a Spark ML vector.
    """
    target = target or Warehouse.scratch(spark).table("model_input")
    with scratch_scope():
        features_df = materialize(model_rows(open_inputs(spark, source)), "model-rows")
        if vocabulary:
            vocab_df = spark.read.parquet(vocabulary)
        else:
            train_df = features_df.where(col("split") == "train").select(
                explode("categories").alias("category")
            )
            vocab_df = write_parquet(
                encode.build_category_index(train_df, "category"),
                output or new_folder(spark, "vocabulary"),
            )
        target.overwrite(
            encode.with_category_indices(
                features_df, "categories", vocab_df, [ROW_NO]
            ).drop("categories")
        )
    return target.read()


def model_rows(inputs: Inputs) -> DataFrame:
    """Return each project's latest record (as in an upsert): label, numeric features, ``split`` and ``categories``."""
    projects_df = inputs["projects"]
    latest_df = Enricher.of(inputs).latest_features(
        projects_df, ROW_NO, "target", "vvp", "population"
    )
    split = when(col(ROW_NO) % TEST_ONE_IN == 0, "test").otherwise("train")
    parsed_df = projects_df.select(
        ROW_NO,
        parse_amount("totalamt").alias("amount"),
        parse_year("boardapprovaldate").alias("year"),
        project_categories().alias("categories"),
    )
    joined_df = parsed_df.join(latest_df.hint("merge"), ROW_NO)
    return joined_df.select(
        ROW_NO,
        split.alias("split"),
        "target",
        "amount",
        "year",
        "vvp",
        "population",
        "categories",
    )


def project_categories() -> Column:
    """Build distinct ``field=value`` strings for the lending instrument, main sector and theme, and all listed sectors.

    Null values are skipped, but empty strings are kept. Values are not trimmed or case-folded.
    """
    values_by_field = {
        "lendinginstr": array("lendinginstr"),
        **{name: array(clean_sector(name)) for name in ("sector1", "theme1")},
        **{
            name: coalesce(F.split(name, ";"), array())
            for name in ("sector", "mjsector")
        },
    }

    def prefix_values(name: str) -> Column:
        return transform(
            values_by_field[name], lambda value: concat(lit(f"{name}="), value)
        )

    return array_distinct(array_compact(concat(*map(prefix_values, values_by_field))))
