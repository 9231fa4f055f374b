"""Resolve country names to standard codes using joins, without trimming, accent stripping or fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, lower

from panelprep.functions.columns import column
from panelprep.operators.joins import with_join_hint


def build_alias_table(
    registry: DataFrame, code_column: str, alias_columns: Sequence[str]
) -> DataFrame:
    """Build an ``(alias, registry_code)`` lookup that maps each distinct lowercased alias to its smallest code."""
    alias = explode(array(*(lower(column(name)) for name in alias_columns))).alias(
        "alias"
    )
    pairs = registry.select(alias, column(code_column)).where(col("alias").isNotNull())
    return pairs.groupBy("alias").agg(F.min(column(code_column)).alias("registry_code"))


def with_registry_code(
    df: DataFrame, name_column: str, aliases: DataFrame
) -> DataFrame:
    """Add ``registry_code`` by matching ``name_column`` to the aliases case-insensitively; null if unmatched."""
    return df.join(
        with_join_hint(aliases), lower(column(name_column)) == col("alias"), "left"
    ).drop("alias")


def with_country_code(
    df: DataFrame, name_column: str, aliases: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Add ``registry_code``, ``override_code`` and ``countrycode``, which is ``''`` if both are null.

    ``overrides`` maps unique, exact names to codes and takes precedence over the registry. These are plain joins:
    pass distinct names, or call this inside :func:`panelprep.operators.joins.look_up`.
    """
    joined = with_registry_code(df, name_column, aliases).join(
        overrides.toDF(name_column, "override_code"), name_column, "left"
    )
    return joined.withColumn(
        "countrycode", coalesce("override_code", "registry_code", lit(""))
    )
