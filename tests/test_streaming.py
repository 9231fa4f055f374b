"""Tests for streaming jobs: late, duplicate and out-of-order changes, and failure recovery."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, raise_error

from panelprep.sinks.batch_log import BatchLog
from panelprep.sinks.table import TableLayout
from panelprep.sinks.versioned import VersionedTable
from panelprep.sources.inputs import open_inputs
from panelprep.streaming import exactly_once, jobs, jobs_sql
from panelprep.streaming.exactly_once import ChangeLedger, RunningAggregates
from panelprep.streaming.feed import read_feed
from tests import tables
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.tables import make_change, make_project, make_registry_entry, wide

CHANGES = [
    make_change(1, "moves", "Aland", totalamt="1,000", closingdate="2005-01-01"),
    make_change(2, "stays", "Bland", late=20, totalamt="7"),
    make_change(3, "stays", "Bland", day=2, totalamt="unknown"),
    make_change(4, "moves", "Bland", day=2, totalamt="30"),
    make_change(5, "stays", "Nowhere", day=3),
    make_change(6, None, "Bland", day=3, totalamt="5", closingdate="2030-01-01"),
]
# Change 2 arrives after a newer version of its project, and changes 1 and 5 are delivered twice.
DELIVERY_FILTERS = ("change_no IN (1, 3, 5)", "change_no IN (1, 2, 4, 5, 6)")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    rows_by_table = {
        "projects": [
            make_project("moves", "Aland"),
            make_project("untouched", "Aland"),
        ],
        "project_updates": CHANGES,
        "country_registry": [
            make_registry_entry("AAA", "Aland"),
            make_registry_entry("BBB", "Bland"),
        ],
        "gdp_wide": [
            wide("Bland", "BBB", y2000=1.0),
            wide("New Bland", "BBB", y2000=2.0),
        ],
        "population_1960_1980": [
            wide("Bland", "BBB", y1970="10"),
            wide("New Bland", "BBB"),
        ],
    }
    return tables.write(tmp_path_factory.mktemp("feed-tables"), rows_by_table)


@pytest.mark.parametrize(
    ("kind", "sql"),
    [
        (jobs.FeatureHistory, jobs_sql.FEATURE_HISTORY),
        (jobs.CurrentFeatures, jobs_sql.CURRENT_FEATURES),
        (jobs.DailyMetrics, jobs_sql.DAILY_METRICS),
        (jobs.UnresolvedCountryNames, jobs_sql.UNRESOLVED_NAMES),
        (jobs.CountryTotals, jobs_sql.COUNTRY_TOTALS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_replaying_applied_but_uncommitted_batch_is_idempotent(
    spark, folder, warehouse, tmp_path, kind, sql
):
    class CrashingJob(kind):
        def apply(self, batch_df, batch_id):
            super().apply(batch_df, batch_id)
            raise RuntimeError("crashed before the commit")

    inputs = open_inputs(spark, folder)
    feed_path = str(tmp_path / "feed")
    inputs["project_updates"].where(DELIVERY_FILTERS[0]).write.parquet(feed_path)
    with pytest.raises(StreamingQueryException, match="crashed before the commit"):
        CrashingJob(inputs, warehouse).start(
            read_feed(spark, feed_path)
        ).awaitTermination()

    inputs["project_updates"].where(DELIVERY_FILTERS[1]).write.parquet(
        feed_path, mode="append"
    )
    job = kind(inputs, warehouse)
    query = job.start(read_feed(spark, feed_path), every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert_matches_sql(job.read(), sql, folder)


@pytest.mark.parametrize(
    "step",
    [(RunningAggregates, "add"), (VersionedTable, "upsert")],
    ids=["totals", "versions"],
)
def test_totals_reflect_country_change_after_retrying_failed_batch(
    spark, folder, warehouse, monkeypatch, step
):
    def raise_connection_error(*args, **kwargs):
        raise ConnectionError("the warehouse is away")

    inputs = open_inputs(spark, folder)
    first_batch_df, second_batch_df = (
        inputs["project_updates"].where(predicate) for predicate in DELIVERY_FILTERS
    )
    job = jobs.CountryTotals(inputs, warehouse)
    job.apply(first_batch_df, 0)
    assert_rows_equal(job.read(), [("AAA", 1, 1, 1000), ("BBB", 1, 0, 0)])

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(*step, raise_connection_error)
        job.apply(second_batch_df, 1)
    job.apply(second_batch_df, 1)
    assert_rows_equal(warehouse.table("country_totals").read(), [("BBB", 3, 1, 35, 1)])


def make_running_sums(warehouse):
    layout = TableLayout("name string, n bigint", key=("name",))
    return RunningAggregates(warehouse, "sums", layout, {"n": "sum"}, shown="n > 0")


def test_running_aggregates_write_only_keys_in_batch(frame, warehouse):
    sums = make_running_sums(warehouse)
    sums.add(frame("name string, n bigint", ("a", 1), ("b", 2), (None, 3)), 0)
    sums.compact()
    sums.compact()
    base_files = sums.base.read().inputFiles()
    sums.add(frame("name string, n bigint", ("a", -1), (None, 1), (None, 1)), 1)
    assert_rows_equal(sums.read(), [("b", 2), (None, 5)])
    assert_rows_equal(sums.recent.read(), [("a", -1, 1), (None, 2, 1)])
    assert sums.base.read().inputFiles() == base_files


def test_running_aggregates_are_idempotent_on_replay_after_compaction(
    frame, warehouse, monkeypatch
):
    monkeypatch.setattr(exactly_once, "is_compaction_due", lambda base, recent: True)
    batches = [
        (0, [5], [5]),
        (0, [5], [5]),
        (1, [], [5]),
        (2, [-5], []),
        (2, [-5], []),
        (3, [2], [2]),
    ]
    for batch_id, deltas, expected_totals in batches:
        sums = make_running_sums(warehouse)
        sums.add(frame("name string, n bigint", *(("a", n) for n in deltas)), batch_id)
        assert_rows_equal(sums.read(), [("a", n) for n in expected_totals])
    assert_rows_equal(sums.base.read(), [("a", 2, 3)])


def test_running_aggregates_reject_name_collision_with_regular_table(warehouse):
    warehouse.table("sums").create_if_absent(TableLayout("n int"))
    with pytest.raises(ValueError, match="isn't a view of running figures"):
        make_running_sums(warehouse)


def test_batch_log_compacts_old_batches_into_archive_without_duplicates(
    frame, warehouse
):
    log = BatchLog(warehouse, "log", TableLayout("n int"), batches_per_period=2)
    # The second period is empty. Batches 2 and 4, each the first of its period, are replayed.
    batches = [
        (0, [1, 1]),
        (1, [2]),
        (2, []),
        (2, []),
        (3, []),
        (4, [3]),
        (4, [3]),
        (5, [4]),
        (6, [5]),
    ]
    rows_by_batch = {}
    for batch_id, values in batches:
        rows_by_batch[batch_id] = list(zip(values))
        log.write(frame("n int", *rows_by_batch[batch_id]), batch_id)
        assert_rows_equal(log.read(), sum(rows_by_batch.values(), []))
    assert sorted(log.recent.partitions()) == [0, 1]
    assert log.archive.read().select(input_file_name()).distinct().count() == 2


def test_batch_failure_after_archiving_causes_no_data_loss(frame, warehouse):
    log = BatchLog(warehouse, "log", TableLayout("n int"), batches_per_period=1)
    log.write(frame("n int", (1,)), 0)
    failing_df = (
        frame("n int", (2,))
        .repartition(1)
        .select(raise_error("the disk is full").cast("int").alias("n"))
    )
    with pytest.raises(Exception, match="the disk is full"):
        log.write(failing_df, 1)
    assert_rows_equal(log.read(), [(1,)])
    log.write(frame("n int", (2,)), 1)
    assert_rows_equal(log.read(), [(1,), (2,)])


def test_batch_log_rejects_name_collision_with_regular_table(warehouse):
    warehouse.table("log").create_if_absent(TableLayout("n int"))
    with pytest.raises(ValueError, match="isn't a batch log"):
        BatchLog(warehouse, "log", TableLayout("n int"))


def test_ledger_deduplicates_changes_before_and_after_compaction(
    frame, warehouse, monkeypatch
):
    monkeypatch.setattr(exactly_once, "BATCHES_PER_COMPACTION", 3)
    ledger = ChangeLedger(warehouse.table("ledger"))
    batches = [
        (0, [5, 5, 9], [5, 9]),
        (1, [], []),
        (2, [9, 1], [1]),
        (2, [9, 1], [1]),
        (3, [5, 1], []),
    ]
    for batch_id, change_numbers, expected in batches:
        batch_df = frame(
            "change_no bigint", *((change_no,) for change_no in change_numbers)
        )
        assert_rows_equal(
            ledger.admit(batch_df, batch_id), [(change_no,) for change_no in expected]
        )
