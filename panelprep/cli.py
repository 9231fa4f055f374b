"""The command line: reports, loads, feed jobs and table upkeep."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelprep.plans import etl
from panelprep.plans.audits import MalformedInputError
from panelprep.plans.migration import migrate_features
from panelprep.reports import REPORTS
from panelprep.session import get_session
from panelprep.sinks.append_log import AppendLog
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.files import write_csv, write_json, write_parquet
from panelprep.sinks.jdbc import JdbcTable
from panelprep.sinks.layered import LayeredTable
from panelprep.sinks.table import Table
from panelprep.sources.inputs import SourceError, open_inputs
from panelprep.sources.jdbc import Database
from panelprep.streaming.feed import read_feed
from panelprep.streaming.jobs import FEED_JOBS

WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}
# Read --jdbc-url credentials from the environment to keep them out of process lists and shell history.
CREDENTIAL_ENV_VARS = {"user": "PANELPREP_DB_USER", "password": "PANELPREP_DB_PASSWORD"}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command, exiting with a non-zero status on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelprep").setLevel(logging.INFO)
    try:
        options.run(options)
    except (SourceError, MalformedInputError) as error:
        raise SystemExit(f"panelprep: {error}") from error


def _list_reports(options: argparse.Namespace) -> None:
    for name, report in REPORTS.items():
        parameters = ", ".join(list(inspect.signature(report).parameters)[2:])
        print(f"{name}({parameters})\n    {inspect.getdoc(report).splitlines()[0]}")


def _run_report(options: argparse.Namespace) -> None:
    report = REPORTS[options.name]
    parameters = dict(options.set)
    accepted = list(inspect.signature(report).parameters)[2:]
    provided = [*parameters, "target"] if options.table else list(parameters)
    if unknown := [name for name in provided if name not in accepted]:
        raise SystemExit(
            f"panelprep: {options.name} takes no {unknown[0]}; its parameters are {accepted}"
        )
    spark = _get_hive_session()
    if options.table:
        parameters["target"] = _resolve_target_table(spark, options)
    _output_result(report(spark, options.source, **parameters), options)


def _run_append(options: argparse.Namespace) -> None:
    spark = _get_hive_session()
    target = _resolve_target_table(spark, options)
    if options.load_id and not isinstance(target, AppendLog):
        raise SystemExit(
            f"panelprep: {target.name} keeps no record of its loads, so it takes no --load-id"
        )
    etl.append_features(spark, options.source, target, options.strict)


def _run_upsert(options: argparse.Namespace) -> None:
    spark = _get_hive_session()
    settings = {
        name: getattr(options, name)
        for name in ("updates", "extended", "strict", "staging", "retries")
    }
    etl.upsert_features(
        spark, options.source, _resolve_target_table(spark, options), **settings
    )


def _run_migrate(options: argparse.Namespace) -> None:
    spark = _get_hive_session()
    migrate_features(spark, options.source, _resolve_target_table(spark, options))


def _run_follow(options: argparse.Namespace) -> None:
    spark = _get_hive_session()
    job = FEED_JOBS[options.name](
        open_inputs(spark, options.source), Warehouse.open(spark, options.database)
    )
    job.start(read_feed(spark, options.feed), options.every).awaitTermination()
    _output_result(job.read(), options)


def _list_tables(options: argparse.Namespace) -> None:
    spark = _get_hive_session()
    database = _get_database(options)
    print(
        *(
            database.table_names(spark)
            if database
            else Warehouse(spark, options.database).table_names()
        ),
        sep="\n",
    )


def _show_table(options: argparse.Namespace) -> None:
    _output_result(_resolve_target_table(_get_hive_session(), options).read(), options)


def _drop_table(options: argparse.Namespace) -> None:
    _resolve_target_table(_get_hive_session(), options).drop()


def _get_hive_session() -> SparkSession:
    # Tables must persist across commands, so use a Hive metastore (the cluster's or an embedded one).
    return get_session({"spark.sql.catalogImplementation": "hive"})


def _get_database(options: argparse.Namespace) -> Database | None:
    credentials = {
        name: os.environ[env_var]
        for name, env_var in CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(options.jdbc_url, credentials) if options.jdbc_url else None


def _resolve_target_table(
    spark: SparkSession, options: argparse.Namespace
) -> Table | LayeredTable | AppendLog:
    if database := _get_database(options):
        return JdbcTable(spark, database, options.table, options.split_by)
    warehouse = Warehouse.open(spark, options.database)
    layered_table = LayeredTable(warehouse, options.table, options.buckets)
    plain_table = warehouse.table(options.table)
    append_log = AppendLog(warehouse, options.table, options.load_id)
    default_table = (
        layered_table
        if options.layered
        else append_log if options.run is _run_append else plain_table
    )
    return next(
        (table for table in (layered_table, append_log, plain_table) if table.exists()),
        default_table,
    )


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        WRITERS[options.format](df, options.save)
    else:
        df.show(truncate=40)


def _parse_parameter(text: str) -> tuple[str, object]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    source, output, catalog, jdbc, strict = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    source.add_argument(
        "--source",
        required=True,
        help="a folder of Parquet tables, or a .toml file of stores",
    )
    output.add_argument(
        "--save",
        metavar="FOLDER",
        help="replace this folder with the result instead of showing it",
    )
    output.add_argument(
        "--format", choices=WRITERS, default="parquet", help="the format of --save"
    )
    catalog.add_argument(
        "--database", default="default", help="the database of the Spark catalog"
    )
    jdbc.add_argument(
        "--jdbc-url",
        help=f"use this database instead, with {' and '.join(CREDENTIAL_ENV_VARS.values())}",
    )
    jdbc.add_argument(
        "--split-by",
        metavar="COLUMN",
        help="read the database in parallel ranges of this column",
    )
    strict.add_argument(
        "--strict",
        action="store_true",
        help="fail before loading if any value is malformed",
    )
    table = argparse.ArgumentParser(add_help=False, parents=[catalog, jdbc])
    table.add_argument("--table", required=True)

    parser = argparse.ArgumentParser(prog="panelprep", description=__doc__)
    parser.set_defaults(layered=False, buckets=None, load_id=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list_reports, "list the reports with their parameters")

    report = add_command(
        "report", _run_report, "run a report", source, output, catalog, jdbc
    )
    report.add_argument("name", choices=REPORTS, metavar="NAME")
    report.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
    )
    report.add_argument("--table", help="the target of a report that takes one")

    append = add_command(
        "append",
        _run_append,
        "append the feature rows to a table",
        source,
        table,
        strict,
    )
    append.add_argument(
        "--load-id",
        help="name this load, so that a scheduler's retry of it adds nothing",
    )

    upsert = add_command(
        "upsert",
        _run_upsert,
        "upsert one feature row per project",
        source,
        table,
        strict,
    )
    upsert.add_argument(
        "--updates",
        action="store_true",
        help="load the later changes instead of the projects",
    )
    upsert.add_argument(
        "--extended",
        action="store_true",
        help="all four indicators and a numeric amount",
    )
    upsert.add_argument(
        "--layered",
        action="store_true",
        help="create a table whose upserts write only changed rows",
    )
    upsert.add_argument(
        "--buckets",
        type=int,
        help="of a layered table; a delivery reads only those of its keys",
    )
    upsert.add_argument(
        "--staging",
        metavar="FOLDER",
        help="keep the transform's result here for a restart",
    )
    upsert.add_argument("--retries", type=int, default=etl.RETRIES)

    add_command(
        "migrate",
        _run_migrate,
        "upgrade a loaded table to the schema of --extended",
        source,
        table,
    )

    follow = add_command(
        "follow",
        _run_follow,
        "keep a table current from the change feed",
        source,
        catalog,
        output,
    )
    follow.add_argument("name", choices=FEED_JOBS)
    follow.add_argument(
        "--feed",
        required=True,
        metavar="FOLDER",
        help="where the Parquet deliveries appear",
    )
    follow.add_argument(
        "--every", metavar="INTERVAL", help='keep polling, such as every "1 minute"'
    )

    add_command("tables", _list_tables, "list the tables of a database", catalog, jdbc)
    add_command("show", _show_table, "read a table", table, output)
    add_command("drop", _drop_table, "drop a table with its data", table)
    return parser
