"""Tests for the splittable CSV reader. All input files, including the malformed ones, are synthetic."""

import csv
import gzip
import pickle
import random

import pytest

from panelprep.plans.exports import export_projects_csv
from panelprep.plans.raw_exports import read_project_export
from panelprep.sources import csv_records
from panelprep.sources.files import read_csv
from tests.compare import assert_rows_equal


def write_files(directory, files):
    for name, text in files.items():
        (directory / name).write_bytes(
            gzip.compress(text.encode()) if name.endswith(".gz") else text.encode()
        )
    return str(directory)


def test_reads_files_in_name_order_with_per_file_headers(spark, tmp_path):
    files = {
        "a b.csv": "id,totalamt\nP1,100\nP2,200\n",
        "a!b.csv": "\N{BYTE ORDER MARK}totalamt,ID\r\n300,P3",
        "b.csv": "",
        "c.csv": "id,totalamt\n",
        "z.csv.gz": '\n"note\n1",id\nnew,P4\n',
        "é.csv": "id,totalamt\nP5\n",
    }
    df = read_project_export(spark, write_files(tmp_path, files))
    assert df.columns == ["position", "id", "totalamt", "note\n1"]
    expected = [
        ("P1", "100", None),
        ("P2", "200", None),
        ("P3", "300", None),
        ("P4", None, "new"),
        ("P5", None, None),
    ]
    assert_rows_equal(df, [(position, *row) for position, row in enumerate(expected)])


def test_preserves_values_except_empty_fields_and_null_tokens(spark, tmp_path):
    text = 'a,b,c\r\n"",NA,"NA"\r\n,,\r\n\r\n"x\r\n\r\ny", NA ,\\\r\n"""",say "" hi,"\r"\r\n'
    expected = [
        (None, None, None),
        (None, None, None),
        ("x\r\n\r\ny", " NA ", "\\"),
        ('"', 'say "" hi', "\r"),
    ]
    df = read_project_export(spark, write_files(tmp_path, {"a.csv": text}))
    assert_rows_equal(df, [(position, *row) for position, row in enumerate(expected)])


@pytest.mark.parametrize("split_bytes, line_end", [(97, "\n"), (3_000, "\r\n")])
def test_preserves_records_across_split_boundaries(
    spark, tmp_path, configure, split_bytes, line_end
):
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(split_bytes)
    rows = [
        ["".join(rng.choices('",\n\r x😀', k=rng.choice([0, 1, 3, 9]))) for _ in "abc"]
        for _ in range(200)
    ]
    # Add a multiline field that spans entire splits and whose lines look like CSV records.
    rows[70][1] = "1,2,3\n\n" * 60
    with open(tmp_path / "large.csv", "w", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([list("abc"), *rows])

    df = read_csv(spark, str(tmp_path), position="position")
    assert_rows_equal(
        df,
        [
            (position, *(field or None for field in row))
            for position, row in enumerate(rows)
        ],
    )
    task_files = [file for file in df.inputFiles() if "borders" not in file]
    assert len(task_files) >= max(
        2, (tmp_path / "large.csv").stat().st_size // split_bytes
    )


def test_both_passes_use_fixed_splits_regardless_of_executor_count(spark, configure):
    configure("spark.sql.files.maxPartitionBytes", "999")
    session = csv_records._with_fixed_splits(spark)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "999"
    assert session.conf.get("spark.sql.files.minPartitionNum") and not spark.conf.get(
        "spark.sql.files.minPartitionNum"
    )


def test_broadcast_values_do_not_require_panelprep_on_executors(
    spark, tmp_path, monkeypatch
):
    payloads = []
    broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: payloads.append(value) or broadcast(value),
    )
    assert_rows_equal(
        read_csv(spark, write_files(tmp_path, {"a.csv": "a\n1\n"})), [("1",)]
    )
    assert payloads and b"panelprep" not in pickle.dumps(payloads)


def test_blank_and_duplicate_column_names_are_made_unique(spark, tmp_path):
    df = read_csv(spark, write_files(tmp_path, {"a.csv": "x,X,a.b,\n1,2,3,4\n"}))
    assert df.first().asDict() == {"x0": "1", "X1": "2", "a.b": "3", "_c3": "4"}


@pytest.mark.parametrize(
    "text, problem",
    [
        ('a,b\n1,"cut off\n', "never closed"),
        ('a,b\n1,5" disk\n2,8" disk\n', "stray quote"),
        ("a,b\n1,2\n1,2,3\n", "more fields than its header in record 1"),
    ],
)
def test_malformed_csv_raises_error_with_file_name(spark, tmp_path, text, problem):
    with pytest.raises(Exception, match=f"my export.csv has .*{problem}"):
        read_csv(spark, write_files(tmp_path, {"my export.csv": text}))


def test_raises_when_no_file_has_header(spark, tmp_path):
    with pytest.raises(csv_records.MalformedCsvError, match="no file with a header"):
        read_csv(spark, write_files(tmp_path, {"a.csv": "\n"}))


@pytest.mark.parametrize("split_bytes", [400, 100_000])
def test_lazy_read_reassembles_records_across_batches_and_splits(
    spark, tmp_path, configure, split_bytes
):
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    rows = [
        (str(i), 'a "b",\n\n' * (150 if i == 9 else i % 4) + "c") for i in range(60)
    ]
    for name, file_rows in {"a b.csv": rows[:40], "c.csv": rows[40:]}.items():
        with open(tmp_path / name, "w", newline="") as file:
            csv.writer(file).writerows([("id", "text"), *file_rows])

    df = read_csv(spark, str(tmp_path), position="position", lazy=True)
    assert df.sparkSession is spark
    assert_rows_equal(df, [(position, *row) for position, row in enumerate(rows)])


def test_lazy_read_defers_malformed_record_error_until_action(spark, tmp_path):
    df = read_csv(spark, write_files(tmp_path, {"a.csv": "a,b\n1,2,3\n"}), lazy=True)
    with pytest.raises(Exception, match="a.csv has more fields than its header"):
        df.collect()


def test_column_pruning_materializes_only_selected_columns(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", "40")
    files = {
        "a.csv": 'note,ID,name\n"' + "long\n" * 30 + '",1,"x,\ny"\n',
        "b.csv": "name,other,id\nz,unused,2\n",
    }
    df = read_csv(
        spark,
        write_files(tmp_path, files),
        position="position",
        columns=["name", "id", "absent"],
    )
    assert df.columns == ["position", "ID", "name"]
    assert_rows_equal(df, [(0, "1", "x,\ny"), (1, "2", "z")])
    assert "unused" not in str(spark.read.parquet(*df.inputFiles()).collect())


def test_column_pruning_preserves_existing_position_column_and_types(spark, tmp_path):
    path = write_files(tmp_path, {"a.csv": "a,at,b\n1,7,x\n"})
    assert_rows_equal(
        read_csv(
            spark, path, "a int, at bigint, b string", position="at", columns=["a"]
        ),
        [(1, 7)],
    )


def test_column_pruning_still_validates_full_records(spark, tmp_path):
    with pytest.raises(Exception, match="a.csv has more fields than its header"):
        read_csv(spark, write_files(tmp_path, {"a.csv": "a,b\n1,2,3\n"}), columns=["a"])


def test_export_is_read_directly_from_output_files(spark, frame, tmp_path):
    projects_df = frame(
        "row_no bigint, project_name string", (1, 'two\nlines, "quoted"'), (2, "NA")
    )
    exported_df = export_projects_csv(spark, {"projects": projects_df}, str(tmp_path))
    assert set(exported_df.inputFiles()) == {
        part.as_uri() for part in tmp_path.glob("part-*.csv")
    }
    assert_rows_equal(exported_df, projects_df.collect())
