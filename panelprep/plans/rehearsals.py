"""Trial runs of the write jobs, using the real jobs and inputs against a scratch target.

Each run also exercises a step that often fails in production, such as a rerun or an incremental load, and returns
the target's resulting state. Targets are left in the shared directory for inspection.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from panelprep.plans.etl import append_features, feature_layout, upsert_features
from panelprep.plans.exports import export_projects_csv, export_projects_json
from panelprep.plans.features import PROJECT_KEY
from panelprep.plans.migration import migrate_features
from panelprep.sinks.append_log import AppendLog
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.layered import LayeredTable
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import CHANGE_NO, PROJECT_FIELDS
from panelprep.workspace import create_local_dataframe, materialize, new_folder

FEATURE_TABLE = "project_features"


def rehearse_append(spark: SparkSession, source: Source) -> DataFrame:
    """Run the append load twice. The resulting table contains every feature row twice."""
    target = AppendLog(Warehouse.scratch(spark), FEATURE_TABLE)
    for _ in range(2):
        append_features(spark, source, target)
    return target.read()


def rehearse_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Run the upsert load twice. The load is idempotent, so the table contains one row per project."""
    target = LayeredTable(Warehouse.scratch(spark), FEATURE_TABLE)
    for _ in range(2):
        upsert_features(spark, source, target)
    return target.read()


def rehearse_refresh(spark: SparkSession, source: Source) -> DataFrame:
    """Run the initial upsert load, then upsert the incremental project updates."""
    target = LayeredTable(Warehouse.scratch(spark), FEATURE_TABLE)
    upsert_features(spark, source, target)
    upsert_features(spark, source, target, updates=True)
    return target.read()


def rehearse_extended_upsert(spark: SparkSession, source: Source) -> DataFrame:
    """Run the upsert load with all four indicators and a numeric amount."""
    target = LayeredTable(Warehouse.scratch(spark), FEATURE_TABLE)
    upsert_features(spark, source, target, extended=True)
    return target.read()


def rehearse_migration(spark: SparkSession, source: Source) -> DataFrame:
    """Run the upsert load, migrate to the extended schema, then upsert the updates using that schema.

    ``earlier_id`` is a row's serial id before the migration, or null for rows inserted by the updates.
    """
    inputs = open_inputs(spark, source)
    target = LayeredTable(Warehouse.scratch(spark), FEATURE_TABLE)
    upsert_features(spark, inputs, target)
    previous_ids_df = materialize(
        target.read().selectExpr(PROJECT_KEY, "id AS earlier_id"), "earlier-ids"
    )
    migrate_features(spark, inputs, target)
    upsert_features(spark, inputs, target, updates=True, extended=True)
    target_df = target.read()
    return target_df.join(previous_ids_df.hint("merge"), PROJECT_KEY, "left").select(
        *target_df.columns, "earlier_id"
    )


def rehearse_table_lifecycle(spark: SparkSession, source: Source) -> DataFrame:
    """Report the feature table's state after each step: create, load, create again and drop."""
    warehouse = Warehouse.scratch(spark)
    target = warehouse.table(FEATURE_TABLE)
    actions = {
        "create": lambda: target.create_if_absent(feature_layout()),
        "load": lambda: upsert_features(spark, source, target),
        "create_again": lambda: target.create_if_absent(feature_layout()),
        "drop": target.drop,
    }
    states = []
    for step, (name, action) in enumerate(actions.items(), start=1):
        action()
        try:
            target_df = target.read()
            shape = (target_df.count(), len(target_df.columns))
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            shape = (None, None)
        states.append((step, name, FEATURE_TABLE in warehouse.table_names(), *shape))
    return create_local_dataframe(
        spark,
        states,
        "step int, action string, listed boolean, row_count bigint, column_count int",
    )


def rehearse_overwrite(spark: SparkSession, source: Source) -> DataFrame:
    """Write the projects to a table, then overwrite its rows and schema with the project updates."""
    inputs = open_inputs(spark, source)
    target = Warehouse.scratch(spark).table("project_records")
    target.overwrite(inputs["projects"])
    target.overwrite(inputs["project_updates"].select(CHANGE_NO, *PROJECT_FIELDS))
    return target.read()


def rehearse_csv_export(spark: SparkSession, source: Source) -> DataFrame:
    """Run the CSV export twice to the same directory. The output contains each record once."""
    output = new_folder(spark, "projects-csv")
    export_projects_csv(spark, source, output)
    return export_projects_csv(spark, source, output)


def rehearse_json_export(spark: SparkSession, source: Source) -> DataFrame:
    """Run the JSON export twice to the same directory. The output contains each record once."""
    output = new_folder(spark, "projects-json")
    export_projects_json(spark, source, output)
    return export_projects_json(spark, source, output)
