"""Tests for sparse encoding and the model input export."""

from panelprep.operators import encode
from panelprep.plans.model_input import model_input_export
from tests import tables
from tests.compare import assert_rows_equal, get_physical_plan
from tests.tables import make_project


def test_sparse_vector_matches_dense_array(frame, either_size):
    df = frame("kind string", *zip(["b", "", "B", None, "new", "b"]))
    categories_df = encode.build_category_index(df.where("kind != 'new'"), "kind")
    encoded_df = encode.with_dummy_vector(
        encode.with_dummy_array(df, "kind", categories_df),
        "kind",
        categories_df,
        "vector",
    )
    assert "Python" not in get_physical_plan(encoded_df)
    assert [
        row.vector.toArray().tolist() == row.dummies for row in encoded_df.collect()
    ] == [True] * 6


def test_vector_stays_sparse_at_high_cardinality(spark, frame):
    categories_df = spark.range(200_000).selectExpr(
        "id AS position", "string(id) AS kind"
    )
    vector = (
        encode.with_dummy_vector(frame("kind string", ("7",)), "kind", categories_df)
        .first()
        .dummies
    )
    assert (vector.size, vector.indices.tolist(), vector.values.tolist()) == (
        200_000,
        [7],
        [1.0],
    )


def test_multi_hot_encodes_category_arrays(frame, either_size):
    df = frame(
        "id int, kinds array<string>",
        (1, ["c", "a", "c", None, "x"]),
        (2, []),
        (3, None),
        (4, ["x", "y"]),
    )
    encoded_df = encode.with_category_indices(
        df, "kinds", frame("position long, kind string", *enumerate("abc")), ["id"]
    )
    assert_rows_equal(
        encoded_df.drop("kinds"),
        [(1, 3, [0, 2], 1), (2, 3, [], 0), (3, 3, [], 0), (4, 3, [], 2)],
    )
    assert encoded_df.where("id = 1").select(encode.sparse_vector()).first()[
        0
    ].toArray().tolist() == [1, 0, 1]


def test_vocabulary_is_built_from_training_rows_only_and_can_be_reused(spark, tmp_path):
    def run_export(subdir, projects, **kwargs):
        (tmp_path / subdir).mkdir()
        rows = {"projects": projects, "name_overrides": tables.overrides({"A": "AAA"})}
        stored_df = model_input_export(
            spark, tables.write(tmp_path / subdir, rows), **kwargs
        )
        return stored_df.select("row_no", "split", "size", "indices", "unseen")

    projects = [
        make_project("1", "A", row_no=1, lendinginstr="Replaced"),
        make_project(
            "1",
            "A",
            row_no=2,
            sector="Roads;;Roads",
            theme1="(Historic)Trade!$!50",
            sector1="!$!0",
        ),
        make_project("2", "A", row_no=5, sector="roads;Roads", mjsector="Roads"),
        make_project("3", "Nowhere", row_no=6, sector="Dropped"),
    ]
    vocab_path = str(tmp_path / "vocabulary")
    assert_rows_equal(
        run_export("first", projects, output=vocab_path),
        [(2, "train", 3, [0, 1, 2], 0), (5, "test", 3, [1], 2)],
    )
    assert_rows_equal(
        spark.read.parquet(vocab_path),
        enumerate(["sector=", "sector=Roads", "theme1=Trade"]),
    )
    new_projects = [
        make_project("4", "A", row_no=1, theme1="Trade", lendinginstr="New")
    ]
    assert_rows_equal(
        run_export("later", new_projects, vocabulary=vocab_path),
        [(1, "train", 3, [2], 1)],
    )
