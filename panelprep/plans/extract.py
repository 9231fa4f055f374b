"""Extract step: read the seven datasets required by the transform from their respective sources."""

from collections import ChainMap
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, col, count, lit, size

from panelprep.operators.reshape import pack_year_columns, find_year_columns
from panelprep.plans.audits import count_shard_keys
from panelprep.plans.etl import feature_layout
from panelprep.plans.projects import data_columns
from panelprep.sinks.table import Table
from panelprep.sources.inputs import Inputs, Source, open_inputs, population_tables
from panelprep.sources.schemas import POPULATION_SHARDS
from panelprep.workspace import create_local_dataframe

# Maps each dataset to its input tables.
DATASETS = {
    "projects": ("projects",),
    "gdp": ("gdp_wide",),
    "population": POPULATION_SHARDS,
    "rural": ("rural_wide",),
    "electricity": ("electricity_wide",),
    "overrides": ("name_overrides",),
    "denylist": ("non_countries",),
}


def resolve_dataset_inputs(inputs: Inputs) -> dict[str, tuple[str, ...]]:
    """Resolve ``DATASETS`` against ``inputs``, where population may be one table instead of three shards."""
    return DATASETS | {"population": population_tables(inputs)}


def extract(spark: SparkSession, source: Source) -> Inputs:
    """Open every dataset's inputs, failing fast if one is missing. The result is a valid source for any job."""
    inputs = open_inputs(spark, source)
    tables = {
        name: inputs[name]
        for names in resolve_dataset_inputs(inputs).values()
        for name in names
    }
    return ChainMap(tables, inputs)


def extract_shapes(
    spark: SparkSession, source: Source, target: Table | None = None
) -> DataFrame:
    """Extract each dataset and count its rows, columns, distinct country names and non-null yearly values.

    If ``target`` is given and does not exist, it is created empty for the load step.
    """
    if target:
        target.create_if_absent(feature_layout())
    inputs = extract(spark, source)
    col_counts = [
        (
            dataset,
            len({column for name in names for column in data_columns(inputs[name])}),
        )
        for dataset, names in resolve_dataset_inputs(inputs).items()
    ]
    counts = reduce(
        DataFrame.union,
        (_compute_partial_counts(inputs, dataset) for dataset in DATASETS),
    )
    name_counts = counts.groupBy("dataset", "name").agg(
        F.sum("rows").alias("rows"), F.sum("known").alias("known")
    )
    stats = name_counts.groupBy("dataset").agg(
        F.sum("rows").alias("row_count"),
        count("name").alias("names"),
        F.sum("known").alias("known_cells"),
    )
    shapes = create_local_dataframe(
        spark, col_counts, "dataset string, column_count int"
    ).join(stats, "dataset", "left")
    return shapes.fillna(0).select(
        "dataset", "row_count", "column_count", "names", "known_cells"
    )


def lookup_entries(spark: SparkSession, source: Source) -> DataFrame:
    """Return all entries of the two manually maintained lookup tables: name overrides and the denylist."""
    inputs = open_inputs(spark, source)
    overrides, denylist = (
        inputs[DATASETS[lookup][0]].select(lit(lookup).alias("lookup"), "*")
        for lookup in ("overrides", "denylist")
    )
    return overrides.unionByName(denylist, allowMissingColumns=True)


def _compute_partial_counts(inputs: Inputs, dataset: str) -> DataFrame:
    """Return partial counts as ``(dataset, name, rows, known)`` rows that sum to the dataset's totals."""
    table, *other_shards = (
        inputs[name] for name in resolve_dataset_inputs(inputs)[dataset]
    )
    if other_shards:
        key_counts = count_shard_keys(inputs).where(col("stitched_rows") > 0)
        partial_counts = key_counts.select(
            "country_name", "stitched_rows", "stitched_known"
        )
    elif find_year_columns(table):
        packed_df = pack_year_columns(table, ["country_name"], "cells").frame
        partial_counts = packed_df.select(
            "country_name", lit(1), size(array_compact("cells"))
        )
    else:
        partial_counts = table.select(
            "countryname" if dataset == "projects" else "country_name", lit(1), lit(0)
        )
    return partial_counts.select(lit(dataset), "*").toDF(
        "dataset", "name", "rows", "known"
    )
