"""Tests for file and database sources. The malformed files are synthetic test data."""

import gzip
import json
import os
import sqlite3
from contextlib import closing
from functools import partial

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import datasource
from pyspark.sql.types import StructType

from panelprep.plans import indicator_files
from panelprep.plans.exports import export_projects_json
from panelprep.plans.extract import extract, extract_shapes
from panelprep.plans.features import project_features
from panelprep.sinks.files import write_csv, write_json
from panelprep.sinks.jdbc import JdbcTable
from panelprep.sources import downloads, files, sqlite
from panelprep.sources.inputs import (
    SourceError,
    StoredInputs,
    conform_to_schema,
    open_inputs,
)
from panelprep.sources.schemas import PROJECT_FIELDS, REGISTRY_FIELDS, SCHEMAS
from panelprep.workspace import scratch_scope
from tests.compare import assert_rows_equal
from tests.tables import TEXTS

HEADERS = ("Country Name", "Country Code", "Indicator Name", "Indicator Code")


def make_sqlite(path, table_ddl, rows):
    with closing(sqlite3.connect(path)) as connection:
        connection.execute(f"CREATE TABLE cells {table_ddl}")
        for row in rows:
            connection.execute(
                f"INSERT INTO cells VALUES ({', '.join('?' * len(row))})", row
            )
        connection.commit()


@given(texts=st.lists(st.none() | st.text() | st.text(',"\\\r\n\t #\0'), min_size=60))
@example(texts=[*TEXTS, '""', "1", "2001-01-01", "x" * 100_000])
def test_strings_round_trip_through_csv_and_json(spark, frame, tmp_path, texts):
    df = frame(
        "a string, n bigint, `b c` string",
        *((text, n, text) for n, text in enumerate(texts)),
    )
    csv_path = str(tmp_path / "csv")
    json_path = str(tmp_path / "json")
    write_csv(df, csv_path)
    write_json(df, json_path)
    csv_df = files.read_csv(spark, csv_path, df.schema, multi_line=True)
    assert_rows_equal(
        csv_df, [(text or None, n, text or None) for n, text in enumerate(texts)]
    )
    assert_rows_equal(
        files.read_json(spark, json_path, df.schema, lines=True), df.collect()
    )


def test_json_export_includes_null_fields(frame, tmp_path):
    write_json(frame("n bigint, text string", (1, None)), str(tmp_path))
    assert [json.loads(part.read_text()) for part in tmp_path.glob("part-*")] == [
        {"n": 1, "text": None}
    ]


def test_projects_json_export_is_compressed_by_default(spark, frame, tmp_path):
    records = [
        {"row_no": row_no, "id": f"P{row_no}", "country": None, "sector": ""}
        for row_no in range(500)
    ]
    projects_df = frame(
        "row_no bigint, id string, country string, sector string",
        *(row.values() for row in records),
    )
    sizes = []
    for options, decode in (({}, gzip.decompress), ({"compression": None}, bytes)):
        assert_rows_equal(
            export_projects_json(
                spark, {"projects": projects_df}, str(tmp_path), **options
            ),
            projects_df.collect(),
        )
        parts = [part.read_bytes() for part in sorted(tmp_path.glob("part-*"))]
        assert [
            json.loads(line) for part in parts for line in decode(part).splitlines()
        ] == records
        sizes.append(sum(map(len, parts)))
    assert 4 * sizes[0] < sizes[1]


def test_csv_export_round_trips_with_default_store_options(spark, frame, tmp_path):
    projects_df = frame(
        "row_no bigint, project_name string", (1, 'two\nlines, "quoted"'), (2, "plain")
    )
    write_csv(projects_df, str(tmp_path))
    inputs = StoredInputs(
        spark, stores={"projects": {"kind": "csv", "path": str(tmp_path)}}
    )
    with scratch_scope():
        assert_rows_equal(inputs["projects"], projects_df.collect())
    assert_rows_equal(inputs["projects"], projects_df.collect())


@pytest.mark.parametrize("multi_line", [True, False])
def test_row_numbers_follow_file_order_regardless_of_file_size(
    spark, tmp_path, configure, multi_line
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    for file_index, ids in enumerate([range(3), range(3, 600), range(600, 650)]):
        (tmp_path / f"part-{file_index}.csv").write_text(
            "\n".join(["id", *map(str, ids)])
        )
    store = {"kind": "csv", "path": str(tmp_path), "multi_line": multi_line}
    rows = sorted(StoredInputs(spark, stores={"projects": store})["projects"].collect())
    assert [int(row.id) for row in rows] == list(range(650))
    assert len({row.row_no for row in rows}) == 650


def test_input_years_are_configurable(spark, frame, tmp_path):
    frame("row_no bigint, y1950 double, y2020 double", (1, 1.0, 2.0)).write.parquet(
        f"{tmp_path}/gdp_wide.parquet"
    )
    inputs = StoredInputs(spark, str(tmp_path), years=[1950, 2020])
    assert_rows_equal(inputs["gdp_wide"].select("y1950", "y2020"), [(1.0, 2.0)])
    files_df = frame(
        SCHEMAS["indicator_files"],
        (1, "a.json", json.dumps([{"Country Code": "A", "2020": 5}])),
    )
    cells_df = indicator_files.json_records_scan(
        spark, {"indicator_files": files_df}, years=[2019, 2020]
    )
    assert_rows_equal(cells_df.select("year", "value"), [("2019", None), ("2020", 5.0)])


def test_csv_columns_are_strings_unless_type_inference_is_enabled(spark, tmp_path):
    (tmp_path / "wide.csv").write_text("Country Name,1960,1961,\nNA,007,1.5,\n")
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path)), [("NA", "007", "1.5", None)]
    )
    assert_rows_equal(
        files.read_csv(spark, str(tmp_path), infer_types=True, null_tokens=["NA"]),
        [(None, 7, 1.5, None)],
    )


def test_csv_read_fails_when_header_does_not_match_schema(spark, tmp_path):
    (tmp_path / "swapped.csv").write_text("b,a\n1,2\n")
    with pytest.raises(Exception, match="swapped.csv"):
        files.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_json_lookup_readers_preserve_names_exactly(spark, tmp_path):
    names = ["a.b", "A.B", "two  spaces ", 'the "one"', "Земля", ""]
    (tmp_path / "map.json").write_text(
        json.dumps({name: "X" for name in names}, indent=1)
    )
    (tmp_path / "list.json").write_text(
        json.dumps({"other": 1, "names": names * 2}, indent=1)
    )
    assert_rows_equal(
        files.read_json_mapping(spark, str(tmp_path / "map.json")),
        [(name, "X") for name in names],
    )
    assert_rows_equal(
        files.read_json_list(spark, str(tmp_path / "list.json"), "names"),
        [(name,) for name in names * 2],
    )
    with pytest.raises(Exception, match="has no list named 'nmes'"):
        files.read_json_list(spark, str(tmp_path / "list.json"), "nmes").collect()


def test_loading_downloads_directory_keeps_latest_values(spark, tmp_path):
    file_contents = {
        "z.csv": '\N{BYTE ORDER MARK}Country Code,Indicator Code,Country Name,1960,1961\r\nA,I,"x, ""y""",1,2\r\n',
        "a.json": '[{"Country Code": "A", "Indicator Code": "I", "1960": 5, "1961": null}]',
        "cut.json": '[{"Country Code": "A", "Indicator Code": "I", "1960": 9},',
    }
    (tmp_path / "in").mkdir()
    for file_index, (name, text) in enumerate(file_contents.items()):
        (tmp_path / "in" / name).write_bytes(text.encode())
        os.utime(tmp_path / "in" / name, (1000 * file_index, 1000 * file_index))
    inputs = StoredInputs(
        spark,
        stores={"indicator_files": {"kind": "downloads", "path": str(tmp_path / "in")}},
    )

    expected_rows = [
        (1, 1, 'x, "y"', "A", None, "I", year, value)
        for year, value in [("1960", "1"), ("1961", "2")]
    ]
    assert_rows_equal(indicator_files.csv_scan_strings(spark, inputs), expected_rows)
    loaded_df = indicator_files.indicator_file_load(
        spark, inputs, output=str(tmp_path / "report")
    )
    assert_rows_equal(
        loaded_df, [("I", "A", "1960", 5.0, 2), ("I", "A", "1961", 2.0, 1)]
    )
    assert_rows_equal(
        files.read_json(
            spark, str(tmp_path / "report"), "file_name string", lines=True
        ),
        [("cut.json",)],
    )


def test_strict_json_parsing_rejects_malformed_files(frame):
    payloads = [
        "[{'1960': 1}]",
        '[{"1960": NaN}]',
        '[{"1960": 1},]',
        '[null, {"1960": 1}]',
        "null",
        "[{}] x",
    ]
    files_df = frame(
        "file_id bigint, file_name string, file_text string",
        *((1, "a.json", text) for text in payloads),
    )
    assert downloads.parse_json_cells(files_df, {}, [1960]).isEmpty()
    assert downloads.unreadable_files(files_df).count() == len(payloads)


def test_sqlite_reads_are_range_partitioned(spark, tmp_path):
    rows = [(n**3 - 500, text, n / 7) for n, text in enumerate(TEXTS * 100)]
    table_ddl = '(id INTEGER PRIMARY KEY, "the ""text""" TEXT, "1981")'
    make_sqlite(tmp_path / "a b.db", table_ddl, rows[:-3])
    make_sqlite(tmp_path / "keyed.db", f"{table_ddl} WITHOUT ROWID", rows[-3:])
    make_sqlite(tmp_path / "none.db", table_ddl, [])
    schema = 'id bigint, `the "text"` string, `1981` double'
    df = sqlite.read_sqlite(
        spark, f"{tmp_path}/*.db", "cells", schema, bytes_per_task=4096
    )
    assert df.rdd.getNumPartitions() > 5
    assert sorted(df.collect()) == rows


def test_sqlite_copy_mode_streams_files_to_tasks(spark, tmp_path):
    make_sqlite(tmp_path / "a 100%.db", "(a)", [("x",), (2,), (None,)])
    assert_rows_equal(
        sqlite.read_sqlite(spark, f"{tmp_path}/*.db", copy=True),
        [("x",), ("2",), (None,)],
    )


def test_filter_is_pushed_down_to_sqlite(spark, tmp_path):
    # The second row deliberately contains invalid UTF-8, so fetching it fails.
    make_sqlite(tmp_path / "a.db", "(id, text)", [(1, "fine"), (2, b"\xff")])
    read = partial(
        sqlite.read_sqlite,
        spark,
        str(tmp_path / "a.db"),
        "cells",
        "id int, text string",
    )
    assert_rows_equal(read(where="id < 2"), [(1, "fine")])
    with pytest.raises(Exception, match="(?i)utf.?8"):
        read(where="id % 2 = 1")


def test_filter_pushdown_keeps_matching_rows_across_storage_classes_and_collations(
    spark, tmp_path
):
    rows = [
        (1, 7, 7),
        (2, "7", "7"),
        (3, "007", "a"),
        (4, 70, "A"),
        (5, None, None),
        (6, 7.5, 7.5),
        (7, 3, b"7"),
    ]
    make_sqlite(tmp_path / "a.db", "(id, n, text COLLATE NOCASE)", rows)
    read = partial(
        sqlite.read_sqlite,
        spark,
        str(tmp_path / "a.db"),
        "cells",
        "id int, n double, text string",
    )
    cases = {
        "n = 7": [1, 2, 3],
        "text IN ('7', 'a')": [1, 2, 3, 7],
        "text > 'B'": [3],
        "n IS NULL": [5],
    }
    for predicate, expected_ids in cases.items():
        assert_rows_equal(read(where=predicate).select("id"), zip(expected_ids))
    unfiltered_df = read()
    assert (
        unfiltered_df.where("id = 1").union(unfiltered_df.where("id = 2")).count() == 2
        and unfiltered_df.count() == 7
    )


def test_filter_pushdown_uses_sqlite_index(tmp_path):
    make_sqlite(tmp_path / "a.db", "(code TEXT UNIQUE, name)", [])
    reader = sqlite.FilterPushdownReader(
        {}, "cells", StructType().add("code", "string")
    )
    predicate, params = reader._translated(datasource.EqualTo(("code",), "AAA"))
    with closing(sqlite3.connect(tmp_path / "a.db")) as connection:
        query_plan = str(
            connection.execute(
                f"EXPLAIN QUERY PLAN SELECT * FROM cells t WHERE {predicate}", params
            ).fetchall()
        )
    assert "USING INDEX" in query_plan and "SCAN" not in query_plan


def test_sqlite_errors_identify_missing_file_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent.db"):
        sqlite.read_sqlite(spark, str(tmp_path / "absent.db"), "cells")
    assert not (tmp_path / "absent.db").exists()
    make_sqlite(tmp_path / "a.db", "(a)", [])
    with pytest.raises(LookupError, match="a.db: no such table: people"):
        sqlite.read_sqlite(spark, str(tmp_path / "a.db"), "people")
    with pytest.raises(Exception, match="a.db: no such column: t.b"):
        sqlite.read_sqlite(spark, str(tmp_path / "a.db"), "cells", "b string").collect()


def test_partitioned_jdbc_read_returns_each_row_exactly_once(spark, frame, database):
    rows = list(
        zip([None, -(2**62), -1, 0, 0, 1, 2, 3, 10**6, 2**62, None], TEXTS, strict=True)
    )
    table = JdbcTable(spark, database, "records", split_by="n")
    table.append(frame("n bigint, text string"))
    assert table.read().isEmpty()
    table.append(frame("n bigint, text string", *rows, (5, "long " * 20_000)))
    assert table.read().rdd.getNumPartitions() == database.max_connections
    assert_rows_equal(table.read(), [*rows, (5, "long " * 20_000)])


def test_config_file_loads_inputs_from_all_store_types(
    spark, frame, warehouse, database, tmp_path, monkeypatch
):
    key = ("Aland", "AAA", "People", "POP")
    key_schema = ", ".join(f"`{header}` string" for header in HEADERS)
    (tmp_path / "projects.csv").write_text(
        "id,countryname,boardapprovaldate,closingdate,totalamt,sector1\n"
        "P1980,Old Aland;x,1980-05-05,,7,Roads!$!1\n"
        "P1981,ALAND,1981-05-05,,7,Roads\n"
        "P2020,aaa,2020-05-05,,7,(Historic)Roads\n"
        "P1,Everywhere,1980-01-01,,,\n"
    )
    (tmp_path / "gdp.csv").write_text(
        f"{','.join(HEADERS)},1980,1981,2020,\nAland,AAA,GDP,GDP,,1.5,2.5,\n"
    )
    (tmp_path / "oldest.json").write_text(
        json.dumps([dict(zip(HEADERS, key)) | {"1980": 10}])
    )
    make_sqlite(
        tmp_path / "middle.db",
        f"({', '.join(map(repr, (*HEADERS, '1981')))})",
        [(*key, "20")],
    )
    JdbcTable(spark, database, "newest").append(
        frame(f"{key_schema}, `2020` double", (*key, 30.0))
    )
    warehouse.table("shares").append(
        frame(f"{key_schema}, `2020` double", (*key, None))
    )
    (tmp_path / "overrides.json").write_text(
        '{"Old Aland": "AAA", "Everywhere": "ALL"}'
    )
    (tmp_path / "groups.json").write_text('{"non_countries": ["Everywhere"]}')
    (tmp_path / "iso.json").write_text(
        '{"3166-1": [{"alpha_3": "AAA", "name": "Aland", "flag": "A"}]}'
    )
    monkeypatch.setenv("RAW", str(tmp_path))
    (tmp_path / "stores.toml").write_text(f"""
        [stores]
        country_registry = {{ kind = "iso_3166", path = "${{RAW}}/iso.json" }}
        projects = {{ kind = "csv", path = "${{RAW}}/projects.csv" }}
        gdp_wide = {{ kind = "csv", path = "${{RAW}}/gdp.csv" }}
        population_1960_1980 = {{ kind = "json", path = "${{RAW}}/oldest.json" }}
        population_1981_2000 = {{ kind = "sqlite", path = "${{RAW}}/middle.db", table = "cells" }}
        population_2001_2017 = {{ kind = "jdbc", url = "{database.url}", table = "newest" }}
        rural_wide = {{ kind = "catalog", table = "{warehouse.name}.shares" }}
        electricity_wide = {{ kind = "catalog", table = "{warehouse.name}.shares" }}
        name_overrides = {{ kind = "json_mapping", path = "${{RAW}}/overrides.json" }}
        non_countries = {{ kind = "json_list", path = "${{RAW}}/groups.json", member = "non_countries" }}
    """)

    inputs = open_inputs(spark, tmp_path / "stores.toml")
    features_df = project_features(spark, inputs).select(
        "id", "sector1", "vvp", "population"
    )
    assert_rows_equal(
        features_df,
        [
            ("P1980", "Roads", 1.5, 10.0),
            ("P1981", "Roads", 1.5, 20.0),
            ("P2020", "Roads", 2.5, 30.0),
        ],
    )
    shapes_df = extract_shapes(spark, inputs, warehouse.table("features"))
    assert_rows_equal(
        shapes_df.where("dataset IN ('gdp', 'population')"),
        [("gdp", 1, 8, 1, 2), ("population", 1, 7, 1, 3)],
    )
    assert len(warehouse.table("features").read().columns) == 12


def test_input_directory_detects_format_of_each_input(spark, frame, tmp_path):
    key = ("Aland", "AAA", "Any", "ANY")
    header = f"{','.join(HEADERS)},1980,1981,"
    (tmp_path / "projects.csv").mkdir()
    (tmp_path / "projects.csv" / "1.csv").write_text(
        f"{','.join(PROJECT_FIELDS)}\nP1,na,1981-05-05,NA,NA,Roads\n"
    )
    (tmp_path / "country_registry.csv").write_text(
        f"{','.join(REGISTRY_FIELDS)}\nAAA,NA,1,Aland,,\n"
    )
    (tmp_path / "gdp_wide.csv").write_text(f"{header}\n{','.join(key)},1.5,NA,\n")
    make_sqlite(
        tmp_path / "population_wide.db",
        f"({', '.join(map(repr, (*HEADERS, '1981')))})",
        [(*key, 20)] * 2,
    )
    (tmp_path / "rural_wide.json").write_text(
        json.dumps([dict(zip(HEADERS, key)) | {"1980": 10}])
    )
    (tmp_path / "electricity_wide.jsonl").write_text(
        json.dumps(dict(zip(HEADERS, key)) | {"1980": None})
    )
    (tmp_path / "name_overrides.json").write_text('{"Old Aland": "AAA"}')
    frame("country_name string", ("Everywhere",)).write.parquet(
        str(tmp_path / "non_countries.parquet")
    )

    inputs = extract(spark, tmp_path)
    features_df = project_features(spark, inputs).select(
        "id", "countrycode", "totalamt", "vvp", "population"
    )
    assert_rows_equal(features_df, [("P1", "AAA", "", 1.5, 20.0)])
    shapes_df = extract_shapes(spark, inputs).where(
        "dataset IN ('population', 'rural')"
    )
    assert_rows_equal(shapes_df, [("population", 2, 5, 1, 2), ("rural", 1, 5, 1, 1)])


def test_store_supports_multiple_null_tokens_and_numbers_rows_by_decoded_file_name(
    spark, tmp_path
):
    for name, code in {
        "a b": "..",
        "a!b": "n/a",
        "a+b": "NA",
        "aé": "x",
        "a~": "y",
    }.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps([{"country": code, "id": name}])
        )
    store = {"kind": "json", "path": str(tmp_path), "null_tokens": ["..", "n/a"]}
    rows = sorted(StoredInputs(spark, stores={"projects": store})["projects"].collect())
    assert [row[1:] for row in rows] == [
        (None, "a b"),
        (None, "a!b"),
        ("NA", "a+b"),
        ("y", "a~"),
        ("x", "aé"),
    ]


def test_conform_to_schema_formats_timestamps_as_iso_strings(spark):
    typed_df = spark.sql("""
        SELECT 1 AS row_no, TIMESTAMP '2018-11-04 09:30:00.5Z' AS boardapprovaldate,
            TIMESTAMP_NTZ '2019-03-10 02:30:00' AS closingdate, 100 AS totalamt
    """)
    assert_rows_equal(
        conform_to_schema(typed_df, SCHEMAS["projects"]),
        [(1, "2018-11-04T09:30:00Z", "2019-03-10T02:30:00Z", "100")],
    )


@pytest.mark.parametrize(
    "store",
    [
        None,
        {"kind": "csv", "path": "/no/such.csv"},
        {"kind": "sqlite", "path": "/no/such.db", "table": "cells"},
        {"kind": "catalog", "table": "no_such_table"},
        {"kind": "jdbc", "url": "jdbc:derby:memory:no_such_database", "table": "cells"},
        {"kind": "papyrus"},
    ],
)
def test_source_error_identifies_missing_input(spark, tmp_path, store):
    with pytest.raises(SourceError, match="'projects'"):
        extract_shapes(
            spark, StoredInputs(spark, str(tmp_path), store and {"projects": store})
        )
