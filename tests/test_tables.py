"""Tests for Spark catalog and JDBC target tables, and for the shared workspace directory."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, upper

from panelprep import workspace
from panelprep.sinks import layered, versioned
from panelprep.sinks.append_log import AppendLog
from panelprep.sinks.buckets import compute_bucket_id
from panelprep.sinks.catalog import CatalogTable, Warehouse
from panelprep.sinks.jdbc import JdbcTable
from panelprep.sinks.layered import LayeredTable
from panelprep.sinks.table import TableLayout
from panelprep.sources.jdbc import Database
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows

LAYOUT = TableLayout(
    "id bigint, key string, text string, value double", key=("key",), serial="id"
)
VERSIONED_LAYOUT = TableLayout(
    "key string, version int, text string", key=("key",), version="version"
)
BATCH_SCHEMA = "key string, text string, value double, seq int"


@pytest.fixture(params=["catalog", "database"])
def table(request, spark, warehouse, database):
    if request.param == "layered":
        return LayeredTable(warehouse, "target")
    if request.param == "log":
        return AppendLog(warehouse, "target")
    return (
        warehouse.table("target")
        if request.param == "catalog"
        else JdbcTable(spark, database, "target")
    )


parametrize_upsert_targets = pytest.mark.parametrize(
    "table", ["catalog", "database", "layered"], indirect=True
)


def stop(*arguments):
    raise ConnectionError("the process is gone")


@parametrize_upsert_targets
def test_upsert_preserves_ids_and_takes_all_columns_from_latest_row(frame, table):
    table.create_if_absent(LAYOUT)
    table.upsert(
        frame(BATCH_SCHEMA, ("a", "x", 1.0, 1), ("b", "y", 2.0, 9)), LAYOUT, ["seq"]
    )
    initial_ids = dict(collect_rows(table.read().select("key", "id")))

    batch_df = frame(
        BATCH_SCHEMA,
        ("b", None, None, 2),
        ("b", "z", 3.0, 1),
        ("", "", 5.0, 3),
        ("A", "w", 6.0, 4),
    )
    table.upsert(batch_df, LAYOUT, ["seq"])
    stored_rows = collect_rows(table.read())
    assert_rows_equal(
        table.read().drop("id"),
        [("a", "x", 1.0), ("b", None, None), ("", "", 5.0), ("A", "w", 6.0)],
    )
    ids = {key: id for id, key, *_ in stored_rows}
    assert initial_ids.items() <= ids.items()
    assert len(set(ids.values())) == 4 and min(ids.values()) > 0

    table.create_if_absent(LAYOUT)
    table.upsert(batch_df, LAYOUT, ["seq"])
    assert_rows_equal(table.read(), stored_rows)


@parametrize_upsert_targets
def test_upsert_ignores_stale_versions(frame, table):
    table.create_if_absent(VERSIONED_LAYOUT)
    table.upsert(
        frame(
            VERSIONED_LAYOUT.columns,
            ("a", 5, "kept"),
            ("b", 5, "old"),
            ("c", None, "old"),
        ),
        VERSIONED_LAYOUT,
    )
    updates_df = frame(
        VERSIONED_LAYOUT.columns,
        ("a", 4, "late"),
        ("b", 5, "fixed"),
        ("c", 2, "new"),
        ("c", 1, "stale"),
    )
    table.upsert(updates_df, VERSIONED_LAYOUT)
    assert_rows_equal(
        table.read(), [("a", 5, "kept"), ("b", 5, "fixed"), ("c", 2, "new")]
    )


@parametrize_upsert_targets
def test_failed_upsert_leaves_table_unchanged(frame, table):
    table.create_if_absent(LAYOUT)
    for value in (1.0, 2.0):
        table.upsert(frame(BATCH_SCHEMA, ("a", "x", value, 1)), LAYOUT)
        with pytest.raises(Exception, match="The key column key is null"):
            table.upsert(
                frame(
                    BATCH_SCHEMA, ("a", "new", 0.0, 1), (None, "", 0.0, 2)
                ).repartition(2),
                LAYOUT,
            )
        assert_rows_equal(table.read().drop("id"), [("a", "x", value)])


def test_small_upsert_does_not_rewrite_base_files(spark, frame, warehouse, either_size):
    table = LayeredTable(warehouse, "target")
    table.create_if_absent(LAYOUT)
    table.upsert(
        frame(BATCH_SCHEMA, *((str(key), "old", 0.0, 1) for key in range(40))), LAYOUT
    )
    base_files = table.layers()[0].table.read().inputFiles()
    initial_ids = dict(collect_rows(table.read().select("key", "id")))
    for text in ("new", "newer", "newer"):
        table.upsert(
            frame(
                BATCH_SCHEMA,
                ("1", text, 0.0, 1),
                ("2", "old", 0.0, 1),
                (text, None, None, 1),
            ),
            LAYOUT,
        )
    base_table, delta_table = (layer.table for layer in table.layers())
    assert base_table.read().inputFiles() == base_files
    assert_rows_equal(
        delta_table.read().select("key", "text"),
        [("1", "newer"), ("new", None), ("newer", None)],
    )
    final_ids = dict(collect_rows(spark.sql(f"SELECT key, id FROM {table.name}")))
    assert (
        initial_ids.items() < final_ids.items()
        and len(set(final_ids.values())) == table.read().count() == 42
    )
    table.drop()
    assert warehouse.table_names() == []


def test_interrupted_compaction_preserves_committed_rows(frame, warehouse, monkeypatch):
    table = LayeredTable(warehouse, "target")
    table.create_if_absent(LAYOUT)
    table.upsert(
        frame(BATCH_SCHEMA, ("a", "old", 0.0, 1), ("b", "old", 0.0, 1)), LAYOUT
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        original_commit = table._commit
        patch.setattr(
            table,
            "_commit",
            lambda layers: stop() if len(layers) == 1 else original_commit(layers),
        )
        table.upsert(frame(BATCH_SCHEMA, ("a", "new", 0.0, 1)), LAYOUT)
    assert_rows_equal(table.read().select("key", "text"), [("a", "new"), ("b", "old")])
    table.upsert(frame(BATCH_SCHEMA, ("a", "newer", 0.0, 1)), LAYOUT)
    assert_rows_equal(
        table.read().select("key", "text"), [("a", "newer"), ("b", "old")]
    )


def make_numbered_rows(spark, keys, text):
    return spark.range(keys.start, keys.stop).selectExpr(
        "string(id) AS key", f"'{text}' AS text", "0D AS value"
    )


def corrupt_other_buckets(table, keys_df):
    """Corrupt the files of every bucket that no key in ``keys_df`` hashes to, so reading them fails."""
    bucket_suffixes = {
        f"_{bucket:05}."
        for (bucket,) in keys_df.select(compute_bucket_id(*table.bucketing())).collect()
    }
    other_files = [
        Path(urlparse(file).path)
        for file in table.read().inputFiles()
        if not any(suffix in file for suffix in bucket_suffixes)
    ]
    for file in other_files:
        file.write_bytes(bytes(file.stat().st_size))
    assert other_files


def test_layer_count_is_bounded_and_reads_do_not_shuffle(spark, warehouse, either_size):
    table = LayeredTable(warehouse, "target", buckets=3)
    expected = {}
    layer_counts = []
    table.create_if_absent(LAYOUT)
    for keys in (range(400), range(390, 440), range(436, 441), range(2), range(60)):
        table.upsert(make_numbered_rows(spark, keys, keys.stop), LAYOUT)
        expected |= {str(key): str(keys.stop) for key in keys}
        layer_counts.append(len(table.layers()))
        assert "Exchange" not in get_physical_plan(table.read())
        assert_rows_equal(table.read().select("key", "text"), expected.items())
    assert layer_counts == [1, 2, 3, 3, 1]
    assert table.read().select("id").distinct().count() == table.layers()[0].rows == 441


def test_small_upsert_prunes_buckets_and_uses_stored_last_id(spark, warehouse):
    table = LayeredTable(warehouse, "target", buckets=16)
    batch_df = make_numbered_rows(spark, range(199, 201), "new")
    table.create_if_absent(LAYOUT)
    table.upsert(make_numbered_rows(spark, range(200), "old"), LAYOUT)
    initial_ids = dict(collect_rows(table.read().select("key", "id")))
    corrupt_other_buckets(table.layers()[0].table, batch_df)
    table.upsert(batch_df.withColumn("key", col("key").cast("int")), LAYOUT)
    delta_ids = dict(collect_rows(table.layers()[1].table.read().select("key", "id")))
    assert delta_ids["199"] == initial_ids["199"] and delta_ids["200"] > max(
        initial_ids.values()
    )


def test_bucket_count_grows_with_base_layer(spark, warehouse, monkeypatch):
    monkeypatch.setattr(layered, "ROWS_PER_BUCKET", 10)
    table = LayeredTable(warehouse, "target", buckets=2)
    table.create_if_absent(LAYOUT)
    for keys in (range(10), range(10, 70), range(0), range(69, 72)):
        table.upsert(make_numbered_rows(spark, keys, keys.stop), LAYOUT)
    assert [(layer.buckets, layer.rows) for layer in table.layers()] == [
        (7, 70),
        (7, 3),
    ]
    assert table.read().count() == 72


def test_upsert_ignores_orphan_files_from_failed_write(spark, warehouse):
    table = LayeredTable(warehouse, "target")
    table.create_if_absent(LAYOUT)
    make_numbered_rows(spark, range(2), "half written").write.parquet(
        f"{warehouse.folder()}/target_layer_1"
    )
    table.upsert(make_numbered_rows(spark, range(1), "whole"), LAYOUT)
    assert_rows_equal(table.read().select("key", "text"), [("0", "whole")])


def test_later_run_does_not_drop_tables_it_did_not_create(spark, warehouse):
    warehouse.table("target_layer_0").append(spark.range(1))
    for text in ("first run", "second run"):
        table = LayeredTable(warehouse, "target")
        table.create_if_absent(LAYOUT)
        table.upsert(make_numbered_rows(spark, range(3), text), LAYOUT)
    table.compact()
    assert table.unused_layers() == [
        warehouse.table(f"target_layer_{number}") for number in (1, 2)
    ]
    table.drop()
    assert warehouse.table_names() == ["target_layer_0"]


def test_current_rows_prunes_buckets(spark, frame, warehouse):
    table = versioned.VersionedTable(warehouse, "things", VERSIONED_LAYOUT, buckets=8)
    keys_df = frame("key string", ("7",))
    table.upsert(
        make_numbered_rows(spark, range(50), "old").withColumn("version", lit(1))
    )
    table.compact()
    corrupt_other_buckets(table.base, keys_df)
    assert_rows_equal(table.current_rows(keys_df), [("7", 1, "old")])


def test_overwrite_interrupted_after_drop_recovers_on_next_call(
    frame, warehouse, monkeypatch
):
    table = warehouse.table("target")
    original_drop = CatalogTable._drop_listed
    table.overwrite(frame("a int", (1,)))
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            CatalogTable, "_drop_listed", lambda self: stop(original_drop(self))
        )
        table.overwrite(frame("b string", ("x",)))
    assert_rows_equal(table.read(), [("x",)])
    assert warehouse.table_names() == ["target"]


def test_postgresql_upsert_uses_on_conflict(spark):
    table = JdbcTable(spark, Database("jdbc:postgresql://unused/db"), "things")
    assert table.upsert_statements(["key", "version"], "staged", VERSIONED_LAYOUT) == [
        'INSERT INTO things ("key", "version") SELECT "key", "version" FROM staged s ON CONFLICT ("key")'
        ' DO UPDATE SET "version" = EXCLUDED."version"'
        ' WHERE things."version" IS NULL OR EXCLUDED."version" >= things."version"'
    ]


@pytest.mark.parametrize("table", ["catalog", "database", "log"], indirect=True)
def test_append_creates_table_and_duplicates_rows_on_rerun(frame, table):
    rows = [(0, ""), (1, None)]
    for _ in range(2):
        table.append(frame("index bigint, `Country Name` string", *rows))
    assert_rows_equal(table.read(), rows * 2)


def test_uncommitted_load_is_not_visible_to_readers(
    spark, frame, warehouse, monkeypatch
):
    log = AppendLog(warehouse, "target")
    for committed_rows in ([], [(1, "a")]):
        with monkeypatch.context() as patch, pytest.raises(ConnectionError):
            patch.setattr(CatalogTable, "add_partition", stop)
            log.append(
                frame("n int, text string", (8, "lost"), (9, "lost")).repartition(2)
            )
        assert_rows_equal(spark.sql(f"TABLE {log.name}"), committed_rows)
        log.append(frame("text string, n int", ("a", 1)))
    assert_rows_equal(spark.sql(f"TABLE {log.name}"), [(1, "a")] * 2)
    warehouse_dir = Path(urlparse(warehouse.folder()).path)
    assert (len(log.loads()), len(list(warehouse_dir.glob("*/*/_SUCCESS")))) == (2, 4)
    log.drop()
    assert warehouse.table_names() == list(warehouse_dir.iterdir()) == []


def test_append_is_idempotent_per_load_id_and_rejects_schema_mismatch(frame, warehouse):
    for day in ("2018-07-01", "2018-07-02", "2018-07-01"):
        AppendLog(warehouse, "target", load_id=day).append(frame("day string", (day,)))
    log = AppendLog(warehouse, "target")
    with pytest.raises(ValueError, match="has the columns"):
        log.append(frame("day string, more int", ("", 1)))
    assert (
        log.loads()
        == sorted(day for (day,) in log.read().collect())
        == ["2018-07-01", "2018-07-02"]
    )


def test_overwrite_replaces_schema_only_on_success(spark, frame, table):
    table.overwrite(frame("a int, b string", (1, "x")))
    table.overwrite(table.read().select(upper("b").alias("c")))
    with pytest.raises(Exception, match="no delivery"):
        table.overwrite(
            spark.range(1).select(raise_error("no delivery").cast("int").alias("d"))
        )
    assert table.read().columns == ["c"]
    assert_rows_equal(table.read(), [("X",)])


def test_overwrite_cleans_up_staging_tables(spark, frame, table, warehouse, database):
    table.overwrite(frame("a int", (1,)))
    with pytest.raises(Exception, match="no delivery"):
        table.overwrite(
            spark.range(1).select(raise_error("no delivery").cast("int").alias("d"))
        )
    assert warehouse.table_names() + database.table_names(spark) == ["target"]
    for _ in range(2):
        table.drop()
    assert not table.exists()


def test_drop_removes_only_target_table_and_its_data(spark, frame, tmp_path):
    warehouse_dir = tmp_path / "it's 100% odd"
    warehouse = Warehouse.open(spark, tmp_path.name, str(warehouse_dir))
    for name in ("target", "target_2"):
        warehouse.table(name).create_if_absent(LAYOUT)
        for key in "ab":
            warehouse.table(name).upsert(
                frame(BATCH_SCHEMA, (key, "x", 1.0, 1)), LAYOUT
            )
    warehouse.table("target").drop()
    assert (
        warehouse.table_names()
        == [table_dir.name for table_dir in warehouse_dir.iterdir()]
        == ["target_2"]
    )
    assert warehouse.table("target_2").read().count() == 2


def test_versioned_table_keeps_latest_version_regardless_of_arrival_order(
    frame, warehouse, monkeypatch
):
    table = versioned.VersionedTable(warehouse, "things", VERSIONED_LAYOUT)
    table.upsert(frame(VERSIONED_LAYOUT.columns, ("a", 2, None), ("b", None, "loaded")))
    assert (table.base.read().count(), table.recent.read().count()) == (0, 2)
    with monkeypatch.context() as patch:
        patch.setattr(versioned, "COMPACTION_BYTES", 0)
        table.upsert(frame(VERSIONED_LAYOUT.columns, ("a", 1, "late"), ("a", 2, None)))
    assert (table.base.read().count(), table.recent.read().count()) == (2, 0)
    table.upsert(frame(VERSIONED_LAYOUT.columns, ("a", 1, "late"), ("b", 1, "changed")))
    for current_df in (table.read(), warehouse.table("things").read()):
        assert_rows_equal(current_df, [("a", 2, None), ("b", 1, "changed")])


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(
        workspace.materialize(spark.range(3), "outside")
    )
    with workspace.scratch_scope():
        scoped_file = get_first_input_file(
            workspace.materialize(spark.range(3), "inside")
        )
    assert scoped_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert unscoped_file.exists() and not scoped_file.parent.exists()


def test_materialize_summary_preserves_keys_in_non_utc_timezone(spark, monkeypatch):
    keys_df = spark.sql("""
        SELECT TIMESTAMP '2018-11-04 06:30:00Z' AS instant, TIMESTAMP_NTZ '2018-11-04 06:30:00' AS moment,
            DATE '2018-11-04' AS day, 1.50BD AS price, X'00FF' AS bytes, array(named_struct('a', 1)) AS nested
    """)
    with monkeypatch.context() as patch:
        patch.setenv("TZ", "EST5EDT,M3.2.0,M11.1.0")
        time.tzset()
        materialized_df = workspace.materialize_summary(keys_df, "keys")
    time.tzset()
    assert collect_rows(materialized_df) == collect_rows(keys_df)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(conf={}, sparkContext=spark_context)
        )
