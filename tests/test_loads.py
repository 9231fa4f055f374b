"""End-to-end tests for the ETL loads, including reruns and failure recovery."""

import logging
import re
from collections import Counter
from contextlib import suppress
from dataclasses import dataclass

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, isnull, lit

from panelprep.operators.joins import estimate_source_bytes
from panelprep.operators.ordering import with_row_index
from panelprep.plans import etl, etl_sql, raw_exports, rehearsals
from panelprep.plans.audits import MalformedInputError
from panelprep.plans.exploration import exploration_report
from panelprep.plans.features import Enricher, project_features, upsert_change_report
from panelprep.plans.further_indicators import load_downloaded_indicators
from panelprep.plans.indicator_files import indicator_file_load
from panelprep.plans.indicator_files_sql import INDICATOR_FILE_LOAD
from panelprep.plans.indicators import stitch_year_shards
from panelprep.plans.migration import migrate_features
from panelprep.plans.outlier_studies_sql import BOX_SUMMARY
from panelprep.plans.profiles import sector_closure_rates
from panelprep.plans.raw_exports import upsert_from_exports
from panelprep.plans.regression_studies_sql import OLS_PREDICT_GRID
from panelprep.sinks.catalog import CatalogTable
from panelprep.sinks.files import write_parquet
from panelprep.sinks.jdbc import JdbcTable
from panelprep.sinks.layered import LayeredTable
from panelprep.sinks.table import Table
from panelprep.sources.inputs import open_inputs
from panelprep.sources.schemas import PROJECT_FIELDS
from tests import tables
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)
from tests.tables import make_project, wide


@dataclass
class FlakyTarget:
    """A target table wrapper that fails the first ``failures`` load attempts."""

    table: Table
    failures: int
    loads: int = 0

    def __getattr__(self, name):
        if name in ("upsert", "append"):
            self.loads += 1
            if self.loads <= self.failures:
                raise ConnectionError("the target is away")
        return getattr(self.table, name)


@pytest.fixture(scope="module")
def two_countries(tmp_path_factory):
    rows = {
        "projects": [
            make_project(
                "1",
                "CountryA",
                closingdate="2001-01-01",
                sector1="SectorA",
                totalamt="100",
            ),
            make_project("2", "CountryB", sector1="SectorB", totalamt="200"),
            make_project(
                "3",
                "NonCountry",
                closingdate="2001-01-01",
                sector1="SectorC",
                totalamt="300",
            ),
        ],
        "gdp_wide": [
            wide("CountryA", "CAA", y2000=1.0),
            wide("CountryB", "CBB", y2000=2.0),
        ],
        "population_1960_1980": [wide("CountryA", "CAA"), wide("CountryB", "CBB")],
        "population_1981_2000": [
            wide("CountryA", "CAA", y2000="10"),
            wide("CountryB", "CBB", y2000="20"),
        ],
        "name_overrides": tables.overrides(
            {"CountryA": "CAA", "CountryB": "CBB", "NonCountry": "NON"}
        ),
        "non_countries": [{"country_name": "NonCountry"}],
    }
    return tables.write(tmp_path_factory.mktemp("two-countries"), rows)


def test_builds_features_for_two_countries(spark, two_countries):
    assert_rows_equal(
        project_features(spark, two_countries).drop("row_no"),
        [
            (
                "1",
                "CountryA",
                "SectorA",
                "CAA",
                "100",
                "2000",
                "2001",
                1,
                "CountryA",
                1.0,
                10.0,
            ),
            (
                "2",
                "CountryB",
                "SectorB",
                "CBB",
                "200",
                "2000",
                "",
                0,
                "CountryB",
                2.0,
                20.0,
            ),
        ],
    )


def test_accepts_unsharded_population_table(spark, frame, two_countries):
    inputs = {
        name: df
        for name, df in open_inputs(spark, two_countries).items()
        if "population" not in name
    }
    inputs["population_wide"] = frame(
        "row_no int, country_name string, country_code string, indicator_name string, indicator_code string, y2000 int",
        (1, "CountryA", "CAA", "POP", "POP", 10),
        (2, "CountryB", "CBB", "POP", "POP", 20),
    )
    assert_rows_equal(
        project_features(spark, inputs),
        collect_rows(project_features(spark, two_countries)),
    )


def test_prunes_unused_project_columns_with_large_lookups(
    spark, two_countries, as_if_large
):
    rates_df = sector_closure_rates(spark, two_countries)
    assert (
        "struct<countryname:string,boardapprovaldate:string,closingdate:string,sector1:string>"
        in get_physical_plan(rates_df)
    )
    assert_rows_equal(
        rates_df, [("SectorA", 2000, 1, 1, 1.0), ("SectorB", 2000, 1, 0, 0.0)]
    )


def test_scans_projects_once_without_shuffle_when_lookups_are_small(
    spark, awkward_tables
):
    plan = get_physical_plan(project_features(spark, awkward_tables))
    assert (
        plan.count(
            "struct<row_no:bigint,id:string,countryname:string,boardapprovaldate:string"
        )
        == 1
    )
    for unwanted in (
        "SortMergeJoin",
        "NestedLoop",
        "Cartesian",
        "Python",
        "Window",
        "project_abstract",
    ):
        assert unwanted not in plan


def test_small_batch_prefilters_large_lookups_before_shuffle(
    spark, data_root, configure, tmp_path
):
    inputs = dict(open_inputs(spark, data_root / "sf0.01"))
    inputs["projects"] = write_parquet(
        inputs["projects"].select("row_no", *PROJECT_FIELDS).limit(150), str(tmp_path)
    )
    expected = collect_rows(project_features(spark, inputs))
    configure(
        "spark.sql.autoBroadcastJoinThreshold",
        str(estimate_source_bytes(inputs["projects"])),
    )
    features_df = project_features(spark, inputs)
    assert re.search(r"\[alias#\d+\], LeftSemi", get_physical_plan(features_df))
    assert re.search(r"\[countrycode#\d+\], LeftSemi", get_physical_plan(features_df))
    assert_rows_equal(features_df, expected)


def test_dry_run_report_matches_refresh(spark, awkward_tables, warehouse):
    def count_actions():
        return Counter(
            row.action
            for row in upsert_change_report(spark, awkward_tables, target).collect()
        )

    target = warehouse.table("features")
    etl.upsert_features(spark, awkward_tables, target, extended=True)
    count_before = target.read().count()
    planned_actions = count_actions()
    etl.upsert_features(spark, awkward_tables, target, extended=True, updates=True)
    assert target.read().count() - count_before == planned_actions["insert"] > 0
    assert count_actions() == {"unchanged": planned_actions.total()}


@pytest.mark.parametrize(
    ("rehearsal", "sql"),
    [
        (rehearsals.rehearse_upsert, etl_sql.UPSERTED_FEATURES),
        (rehearsals.rehearse_refresh, etl_sql.REFRESHED_FEATURES),
        (rehearsals.rehearse_extended_upsert, etl_sql.EXTENDED_FEATURES),
    ],
    ids=["rerun", "refresh", "extended"],
)
def test_upserts_keep_one_row_per_project_with_unique_id(
    spark, awkward_tables, rehearsal, sql
):
    stored_df = rehearsal(spark, awkward_tables)
    assert_matches_sql(stored_df.drop("id"), sql, awkward_tables)
    ids = [row[0] for row in collect_rows(stored_df)]
    assert len(set(ids)) == len(ids) and min(ids) > 0


def test_jdbc_table_loads_and_refreshes_like_catalog_table(
    spark, awkward_tables, database
):
    target = JdbcTable(spark, database, "features", split_by="id")
    etl.upsert_features(spark, awkward_tables, target, retries=0)
    ids = set(collect_rows(target.read().select("id", "project_id_alt")))
    etl.upsert_features(spark, awkward_tables, target, updates=True, retries=0)
    assert ids < set(collect_rows(target.read().select("id", "project_id_alt")))
    assert_matches_sql(
        target.read().drop("id"), etl_sql.REFRESHED_FEATURES, awkward_tables
    )


def test_retries_failed_load_without_rerunning_transform(
    spark, two_countries, warehouse, caplog
):
    caplog.set_level(logging.INFO, "panelprep")
    target = FlakyTarget(warehouse.table("features"), failures=3)
    etl.upsert_features(spark, two_countries, target, retry_delay=0)
    assert target.read().count() == 2
    assert caplog.text.count("Feature rows: {'rows': 2, 'missing_codes': 0") == 1
    assert "Panel countries: {'rows': 2, 'missing_codes': 0}" in caplog.text
    assert "succeeded" in caplog.messages[-1]


def test_load_resumes_from_staging_after_retries_are_exhausted(
    spark, two_countries, warehouse, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "panelprep")
    target = FlakyTarget(warehouse.table("features"), failures=4)
    with pytest.raises(ConnectionError):
        etl.upsert_features(
            spark, two_countries, target, staging=str(tmp_path), retry_delay=0
        )
    assert (target.loads, target.read().count()) == (4, 0)
    etl.upsert_features(spark, two_countries, target, staging=str(tmp_path), retries=0)
    assert (caplog.text.count("Feature rows"), target.read().count()) == (1, 2)
    etl.upsert_features(spark, two_countries, target, staging=str(tmp_path), retries=0)
    assert caplog.text.count("Feature rows") == 2


@pytest.mark.parametrize("failures", [0, 1])
def test_loads_new_batch_when_staging_directory_is_reused(
    spark, two_countries, warehouse, tmp_path, failures
):
    inputs = dict(open_inputs(spark, two_countries))
    target = FlakyTarget(warehouse.table("features"), failures)
    with suppress(ConnectionError):
        first_batch = inputs | {"projects": inputs["projects"].where("id = '1'")}
        etl.upsert_features(
            spark, first_batch, target, staging=str(tmp_path), retries=0
        )
    etl.upsert_features(spark, inputs, target, staging=str(tmp_path), retries=0)
    assert target.read().count() == 2


def test_strict_mode_validates_updates_when_enabled(spark, warehouse, tmp_path):
    rows = {
        "project_updates": [
            tables.make_change(7, "1", "CountryA", closingdate="garbage")
        ],
        "name_overrides": tables.overrides({"CountryA": "CAA"}),
    }
    with pytest.raises(
        MalformedInputError,
        match="project_updates.closingdate holds 'garbage' in row 7",
    ):
        etl.upsert_features(
            spark,
            tables.write(tmp_path, rows),
            warehouse.table("features"),
            updates=True,
            strict=True,
        )
    assert warehouse.table("features").read().isEmpty()


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, awkward_tables, warehouse, as_if_large
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor is gone")

    inputs = dict(open_inputs(spark, awkward_tables))
    projects_df = inputs["projects"].select("row_no", *PROJECT_FIELDS)
    inputs["projects"] = projects_df.mapInArrow(fail_first_attempt, projects_df.schema)
    etl.append_features(spark, inputs, warehouse.table("features"))
    single_append_sql = f"SELECT DISTINCT * FROM ({etl_sql.FEATURES_APPENDED_TWICE})"
    assert_matches_sql(
        warehouse.table("features").read(), single_append_sql, awkward_tables
    )


def test_failed_append_is_logged_and_not_retried(
    spark, two_countries, warehouse, caplog
):
    target = FlakyTarget(warehouse.table("features"), failures=1)
    with pytest.raises(ConnectionError):
        etl.append_features(spark, two_countries, target)
    assert target.loads == 1 and "failed" in caplog.messages[-1]


def test_projects_load_without_any_indicators(
    spark, two_countries, empty_tables, warehouse
):
    inputs = {
        **open_inputs(spark, two_countries),
        "gdp_wide": open_inputs(spark, empty_tables)["gdp_wide"],
    }
    etl.upsert_features(spark, inputs, warehouse.table("features"), retries=0)
    assert_rows_equal(
        warehouse.table("features").read().select("project_id_alt", "vvp"),
        [("1", None), ("2", None)],
    )


def test_strict_mode_loads_only_well_formed_input(
    spark, awkward_tables, two_countries, warehouse
):
    target = warehouse.table("features")
    for load in (etl.append_features, etl.upsert_features):
        with pytest.raises(MalformedInputError, match="malformed_values"):
            load(spark, awkward_tables, target, strict=True)
    assert target.read().isEmpty()
    etl.upsert_features(spark, two_countries, target, strict=True)
    assert target.read().count() == 2


def test_indicator_file_load_is_order_independent_and_idempotent(
    spark, awkward_tables, warehouse
):
    files_df = open_inputs(spark, awkward_tables)["indicator_files"]
    is_newer = col("file_id") > 1001
    for batch_filter in (is_newer, ~is_newer, ~is_newer):
        stored_df = indicator_file_load(
            spark,
            {"indicator_files": files_df.where(batch_filter)},
            warehouse.table("values"),
        )
    assert_matches_sql(stored_df, INDICATOR_FILE_LOAD, awkward_tables)


def test_loads_raw_exports_in_file_order(spark, two_countries, warehouse, tmp_path):
    id_header = "Country Name,Country Code,Indicator Name,Indicator Code"
    files = {
        "projects/a b.csv": f'{",".join(PROJECT_FIELDS)},note\n1,CountryA,1999-01-01,,"1,000",Old,"two\nlines"\n',
        "projects/a!b.csv": "countryname,boardapprovaldate,id\nCountryA,2020-01-01,1\nCountryB,NA,NA\nNowhere,,1\n",
        "gdp/1.csv": f"{id_header},2019,2020,\nCountryA,CAA,GDP,GDP,0.1,NA,\n",
        "gdp/2.csv": f"{id_header},2019,2020,\nCountryA,CAA,GDP,GDP,7,7,\n",
        "population/all.csv": f"{id_header},2020,2021,\r\nCountryA,CAA,POP,POP,,1.0E7,\r\n",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    target = LayeredTable(warehouse, "features")
    export_dirs = ("projects", "gdp", "population")
    upsert_from_exports(
        spark,
        *(str(tmp_path / name) for name in export_dirs),
        two_countries,
        target,
        retries=0,
    )
    stored_df = target.read().select(
        "project_id_alt",
        "countrycode",
        "sector1",
        "totalamt",
        "year",
        "vvp",
        "population",
    )
    assert_rows_equal(
        stored_df,
        [("1", "CAA", "", "", "2020", 0.1, 1e7), ("", "CBB", "", "", "", None, None)],
    )


def test_export_load_stages_only_used_or_validated_columns(
    spark, two_countries, warehouse, tmp_path, monkeypatch
):
    indicator_csv = "Country Name,Country Code,Indicator Name,Indicator Code,2020\nCountryA,CAA,Any,ANY,1\n"
    (tmp_path / "projects").write_text(
        f"{','.join(PROJECT_FIELDS)},lendprojectcost,note\n1,CountryA,,,,,much,unused\n"
    )
    (tmp_path / "indicator").write_text(indicator_csv)

    def check_and_upsert(spark, inputs, *args, **kwargs):
        assert "unused" not in str(
            spark.read.parquet(*inputs["projects"].inputFiles()).collect()
        )
        etl.upsert_features(spark, inputs, *args, **kwargs)

    monkeypatch.setattr(raw_exports, "upsert_features", check_and_upsert)
    paths = (str(tmp_path / name) for name in ("projects", "indicator", "indicator"))
    with pytest.raises(MalformedInputError, match="lendprojectcost"):
        upsert_from_exports(
            spark,
            *paths,
            two_countries,
            LayeredTable(warehouse, "features"),
            strict=True,
        )


def test_large_panel_is_shuffled_by_country_code_once(
    spark, two_countries, as_if_large
):
    inputs = open_inputs(spark, two_countries)
    enricher = Enricher.of(inputs).materialized()
    features_df, upsert_df = (
        step(inputs["projects"], "row_no")
        for step in (enricher.features, enricher.upsert_rows)
    )
    assert get_physical_plan(upsert_df).count("Exchange") == get_physical_plan(
        features_df
    ).count("Exchange")


def test_joins_all_downloaded_indicators_to_projects_by_country(
    spark, warehouse, tmp_path, either_size
):
    header = "Country Code,Indicator Code,1970,1990,2010"
    csv_texts = [
        f"{header}\nCAA,roads,1,,3\nCAA,schools,,5,\nCBB,roads,,,9\n",
        f"{header}\nCAA,roads,2,..,\n",
        "",
    ]
    years = {"early": 1960, "between": 2009, "exact": 2010, "late": 2018}
    rows = {
        "indicator_files": [
            {"file_id": i, "file_name": "a.csv", "file_text": text}
            for i, text in enumerate(csv_texts)
        ],
        "name_overrides": tables.overrides({"A": "CAA", "B": "CBB", "C": "CCC"}),
        "projects": [
            *(make_project(name, "A", f"{year}-01-01") for name, year in years.items()),
            *(
                make_project("moved", "A"),
                make_project("moved", "B"),
                make_project("bare", "C"),
                make_project(None, "A", None),
            ),
        ],
    }
    source = tables.write(tmp_path, rows)
    target = warehouse.table("features")
    target.append(spark.range(1))
    stored_df = load_downloaded_indicators(
        spark, source, target, output=f"{tmp_path}/unreadable"
    )
    assert_rows_equal(
        stored_df.drop("countrycode", "year"),
        [
            *[
                ("early", "roads", 2.0, "1970"),
                ("between", "roads", 2.0, "1970"),
                ("exact", "roads", 3.0, "2010"),
            ],
            *((name, "schools", 5.0, "1990") for name in ("early", "between", "exact")),
            ("moved", "roads", 9.0, "2010"),
            *((name, None, None, None) for name in ("late", "bare", "")),
        ],
    )
    assert_rows_equal(
        spark.read.json(f"{tmp_path}/unreadable").select("file_id"), [(2,)]
    )


def test_migrated_table_preserves_ids_and_accepts_next_batch(spark, awkward_tables):
    stored_df = rehearsals.rehearse_migration(spark, awkward_tables)
    actual_df = stored_df.withColumn("is_new", isnull("earlier_id")).drop(
        "id", "earlier_id"
    )
    assert_matches_sql(actual_df, etl_sql.MIGRATED_FEATURES, awkward_tables)
    id_pairs = collect_rows(stored_df.select("id", "earlier_id"))
    assert len(dict(id_pairs)) == len(id_pairs) and all(
        old_id in (None, id) and id > 0 for id, old_id in id_pairs
    )


@pytest.fixture(params=["layered", "catalog", "database"])
def stoppable(request, spark, warehouse, database):
    """Return a target table and the ``monkeypatch.setattr`` arguments that make its final step fail."""

    def simulate_crash(*args):
        raise ConnectionError("the process is gone")

    def crash_before_alter_commit(table, *statements):
        with database.transaction(spark) as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            if statements[0].startswith("ALTER"):
                simulate_crash()

    return {
        "layered": (
            LayeredTable(warehouse, "features"),
            (LayeredTable, "_commit", simulate_crash),
        ),
        "catalog": (
            warehouse.table("features"),
            (CatalogTable, "_drop_listed", simulate_crash),
        ),
        "database": (
            JdbcTable(spark, database, "features"),
            (JdbcTable, "_execute", crash_before_alter_commit),
        ),
    }[request.param]


def test_interrupted_migration_can_be_rerun(
    spark, frame, stoppable, tmp_path, monkeypatch
):
    target, failure_patch = stoppable
    indicators = {
        name: [wide(None, "CAA")]
        for name in ("gdp_wide", "population_1960_1980", "electricity_wide")
    }
    source = tables.write(
        tmp_path, indicators | {"rural_wide": [wide(None, "CAA", y1999=40.0)]}
    )
    amounts = {"2000": "1,5", "": "x"}
    rows = [
        (year, "A", None, "CAA", "", year, "", amount, 1.0, 2.0, 0)
        for year, amount in amounts.items()
    ]
    target.create_if_absent(etl.feature_layout())
    target.upsert(frame(etl.feature_columns_ddl(), *rows), etl.feature_layout())
    rows_before = sorted(collect_rows(target.read()), key=lambda row: row[1])
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(*failure_patch)
        migrate_features(spark, source, target)
    assert_rows_equal(target.read(), rows_before)
    assert [migrate_features(spark, source, target) for _ in range(2)] == [True, False]
    expected = zip(rows_before, [None, 15], [None, 40.0])
    extended_layout = etl.feature_layout(extended=True)
    migrated_df = target.read().to(extended_layout.schema)
    assert_rows_equal(
        migrated_df,
        [(*row[:8], amount, *row[9:], rural, None) for row, amount, rural in expected],
    )
    target.upsert(migrated_df.withColumn("project_id_alt", lit("new")), extended_layout)
    assert target.read().select("id").distinct().count() == 3


def test_exploration_report_writes_all_listed_outputs(spark, awkward_tables, tmp_path):
    inputs = {
        name: df
        for name, df in open_inputs(spark, awkward_tables).items()
        if "population" not in name
    }
    population_df = stitch_year_shards(spark, awkward_tables, wide=True)
    inputs["population_wide"], outputs = (
        with_row_index(population_df, ["row_a", "row_b", "row_c"], "row_no"),
        {},
    )
    for section, name, row_count, column_count in collect_rows(
        exploration_report(spark, inputs, str(tmp_path))
    ):
        outputs[name] = spark.read.parquet(str(tmp_path / section / name))
        assert (outputs[name].count(), len(outputs[name].columns)) == (
            row_count,
            column_count,
        )
    assert_matches_sql(outputs["box_chart"], BOX_SUMMARY, awkward_tables)
    assert_matches_sql(outputs["line_chart"], OLS_PREDICT_GRID, awkward_tables)
    exports = {
        "pruned_projects",
        "staged_projects",
        "project_amounts",
        "sectors",
        "gdp_1960_1980",
        "gdp_2001_2017",
    }
    assert {
        marker.parent.name for marker in tmp_path.glob("exports/*/_SUCCESS")
    } == exports
    compressed = {part.parent.name for part in tmp_path.glob("exports/*/part-*.csv.gz")}
    assert compressed == {"pruned_projects", "staged_projects", "project_amounts"}
