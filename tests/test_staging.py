"""Tests for shuffle volume and file output when staging project records. Countries and projects are synthetic."""

import csv
import gzip

import pytest
from pyspark.sql.functions import concat, lit

from panelprep.plans.countries import with_resolved_country
from panelprep.plans.projects import prune_sparse_columns
from panelprep.sinks import files
from panelprep.sources.schemas import REGISTRY_FIELDS
from panelprep.workspace import materialize


def max_shuffle_rows(plan):
    """Return the number of rows written by the largest shuffle in an executed plan."""
    children = plan.children()
    records_written = plan.metrics().get("shuffleRecordsWritten")
    child_max_rows = (
        max_shuffle_rows(children.apply(i)) for i in range(children.size())
    )
    return max(
        [
            records_written.get().value() if records_written.isDefined() else 0,
            *child_max_rows,
        ]
    )


@pytest.mark.parametrize(
    "threshold, most_shuffled", [("32kb", 0), ("1kb", 1_000), ("-1", 20_000)]
)
def test_large_registry_join_avoids_shuffling_frequent_countries(
    spark, frame, configure, threshold, most_shuffled
):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    configure("spark.sql.adaptive.enabled", "false")
    registry_cols = (
        concat(lit(name), "id").alias(name)
        for name in dict.fromkeys(["country_code", *REGISTRY_FIELDS])
    )
    inputs = {
        "country_registry": materialize(
            spark.range(5_000).select(*registry_cols), "registry"
        ),
        "name_overrides": frame("country_name string, country_code string"),
    }
    country_ids = [i % 3 if i >= 900 else i for i in range(19_998)]
    names = [
        *(f"short_name{country_id}" for country_id in country_ids),
        "Nowhere",
        None,
    ]
    resolved_df = with_resolved_country(
        frame("row_no bigint, countryname string", *enumerate(names)), inputs
    )

    expected = [
        (i, f"short_name{country_id}", f"country_code{country_id}")
        for i, country_id in enumerate(country_ids)
    ]
    assert (
        sorted(
            (row.row_no, row.countryname, row.countrycode)
            for row in resolved_df.collect()
        )
        == expected
    )
    assert (
        max_shuffle_rows(resolved_df._jdf.queryExecution().executedPlan())
        <= most_shuffled
    )


def test_compressed_export_is_split_into_files_with_headers(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr(files, "COMPRESSED_FILE_RECORDS", 2)
    projects_df = frame(
        "row_no bigint, id string", (1, 'a\n"b"'), (2, " é "), (3, "NA")
    ).coalesce(1)
    prune_sparse_columns(spark, {"projects": projects_df}, str(tmp_path), files.GZIP)
    file_contents = [
        gzip.decompress(part.read_bytes()).decode()
        for part in sorted(tmp_path.glob("part-*.csv.gz"))
    ]
    assert [
        list(csv.reader(text.splitlines(keepends=True))) for text in file_contents
    ] == [
        [["row_no", "id"], ["1", 'a\n"b"'], ["2", " é "]],
        [["row_no", "id"], ["3", "NA"]],
    ]
