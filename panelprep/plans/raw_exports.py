"""Load raw CSV exports, which have multiline fields, a single wide population table and no row numbers."""

from collections import ChainMap
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from panelprep.plans.etl import upsert_features
from panelprep.plans.profiles import AMOUNT_COLUMNS
from panelprep.sinks.table import UpsertTarget
from panelprep.sources.files import read_csv
from panelprep.sources.inputs import (
    EXPORT_NULL_TOKENS,
    Source,
    StoredInputs,
    open_inputs,
)
from panelprep.sources.schemas import PROJECT_FIELDS, UNSHARDED_POPULATION
from panelprep.workspace import run_concurrently, scratch_scope

# Project columns used by the load, plus the amount columns validated in strict mode.
LOADED_COLUMNS = (*PROJECT_FIELDS, *AMOUNT_COLUMNS)


def read_project_export(
    spark: SparkSession, path: str, null_tokens: Sequence[str] = EXPORT_NULL_TOKENS
) -> DataFrame:
    """Read a CSV directory as strings, adding a zero-based ``position`` ordered by file name, then row order."""
    return read_csv(spark, path, null_tokens=null_tokens, position="position")


def upsert_from_exports(
    spark: SparkSession,
    projects: str,
    gdp: str,
    population: str,
    lookups: Source,
    target: UpsertTarget,
    null_tokens: Sequence[str] = EXPORT_NULL_TOKENS,
    **options: Any,
) -> None:
    """Run ``upsert_features`` with ``options`` on three CSV files or directories.

    ``lookups`` supplies the remaining inputs. Row order in each export determines which record is "first" or "last".
    Each indicator covers the years in its own header. Its other columns, such as the unnamed column created by a
    trailing comma, are ignored.
    """
    paths = {"projects": projects, "gdp_wide": gdp, UNSHARDED_POPULATION: population}
    store_configs = {
        name: {"kind": "csv", "path": path, "null_tokens": null_tokens}
        for name, path in paths.items()
    }
    store_configs["projects"]["columns"] = LOADED_COLUMNS
    with scratch_scope():
        exports = dict(
            zip(
                paths,
                run_concurrently(
                    spark, StoredInputs(spark, stores=store_configs).get, list(paths)
                ),
            )
        )
        upsert_features(
            spark, ChainMap(exports, open_inputs(spark, lookups)), target, **options
        )
