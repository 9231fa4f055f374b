"""Migrate an existing feature table to the extended schema."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import get, lit, nullif
from pyspark.sql.types import StructType

from panelprep.functions.numbers import parse_amount
from panelprep.operators.joins import null_safe_join, look_up
from panelprep.plans.etl import feature_layout
from panelprep.plans.indicators import SHARE_INDICATORS, panel_series
from panelprep.sinks.table import UpsertTarget
from panelprep.sources.inputs import Inputs, Source, open_inputs
from panelprep.workspace import scratch_scope

log = logging.getLogger(__name__)


def migrate_features(spark: SparkSession, source: Source, target: UpsertTarget) -> bool:
    """Make the amount in ``target`` numeric and add the rural and electricity shares. Return whether it was migrated.

    Reads only the table itself and the indicators. Every row is preserved, with its serial id and all other values.
    The migration is atomic, so an interrupted run can safely be retried. It is a no-op if the table already has the
    extended schema. Any schema other than the base or extended one raises ``ValueError``.
    """
    existing_df = target.read()
    extended_layout = feature_layout(extended=True)
    if _columns(existing_df.schema) == _columns(extended_layout.schema):
        log.info("%s has the extended schema already", target.name)
        return False
    if _columns(existing_df.schema) != _columns(feature_layout().schema):
        raise ValueError(
            f"{target.name} isn't a feature table: it has the columns {existing_df.schema.toDDL()}"
        )
    with scratch_scope():
        target.migrate(
            _build_extended_rows(existing_df, open_inputs(spark, source)),
            extended_layout,
        )
    log.info("Migrated %s to the extended schema", target.name)
    return True


def _columns(schema: StructType) -> set[str]:
    return {field.simpleString() for field in schema}


def _build_extended_rows(existing_df: DataFrame, inputs: Inputs) -> DataFrame:
    """Parse the amount and look up the shares in the four-indicator panel by exact country name, code and year."""
    panel = panel_series(inputs, SHARE_INDICATORS)
    join_keys = ["countryname", "countrycode"]
    year_index = panel.position_of(nullif("year", lit("")))

    def join_shares(df: DataFrame, shares_df: DataFrame) -> DataFrame:
        share_cols = {name: get(name, year_index) for name in SHARE_INDICATORS}
        return null_safe_join(df, shares_df, join_keys, "left").withColumns(share_cols)

    enriched_df = look_up(
        existing_df,
        [*join_keys, "year"],
        [panel.frame.select(*join_keys, *SHARE_INDICATORS)],
        join_shares,
    )
    return enriched_df.withColumn("totalamt", parse_amount("totalamt"))
