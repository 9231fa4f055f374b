"""End-to-end tests for the five-stage corpus pipeline."""

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from panelprep.llm.encoder import read_tokenizer
from panelprep.llm.packing import assemble_sequences
from panelprep.llm.queries import END_OF_DOCUMENT, PACKING_TOKENIZER
from tests.llm.made_up import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    to_multiset,
    generate_text,
    words,
)

PASSAGE = generate_text(60, seed=7)
CLEAN_DOCS = [(seed, generate_text(150, seed)) for seed in range(100, 200)]
# Synthetic low-quality text, duplicates and a fake credential.
DIRTY_DOCS = [
    (200, " | ".join(words(90, seed=5))),
    (201, CLEAN_DOCS[0][1]),
    (202, CLEAN_DOCS[1][1] + " The end."),
    (203, f"{generate_text(150, seed=203)}\n{PASSAGE}"),
    (204, f"{PASSAGE}\n{generate_text(150, seed=204)}"),
    (205, f"{generate_text(150, seed=205)} password=hunter2hunter2"),
    (206, generate_text(150, seed=206), None),
]


@pytest.fixture
def folder(tmp_path, documents, frame):
    def write_inputs(rows):
        documents(rows).withColumn("n_chars", length("text")).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        labels_df = frame(
            "doc_id long, quality int",
            *((doc_id, 1) for doc_id, _ in CLEAN_DOCS),
            (None, 1),
            (6, None),
        )
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        return str(tmp_path)

    return write_inputs


def test_each_stage_applies_and_preserves_clean_documents(spark, folder):
    data_dir = folder(CLEAN_DOCS + DIRTY_DOCS + EDGE_CASE_ROWS)
    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], data_dir).write.parquet(f"{data_dir}/{name}")
        stage_dfs.append(spark.read.parquet(f"{data_dir}/{name}"))
    for docs_df in stage_dfs[1:-1]:
        assert_extra_columns_preserved(docs_df, stage_dfs[0])
        assert to_multiset(CLEAN_DOCS) <= to_multiset(docs_df.select("doc_id", "text"))
        assert docs_df.where("n_chars != length(text)").isEmpty()

    filtered, deduplicated, passages_removed, masked = (
        dict(df.select("doc_id", "text").collect()) for df in stage_dfs[1:-1]
    )
    assert not {1, 2, 3, 200} & filtered.keys()
    assert filtered.keys() - deduplicated.keys() == {7, 201, 202}
    assert [
        doc_id for doc_id, text in passages_removed.items() if PASSAGE[:60] in text
    ] == [203]
    assert (
        masked[205]
        == passages_removed[205].replace("password=hunter2hunter2", "[SECRET]")
        != passages_removed[205]
    )
    assert to_multiset(
        stage_dfs[-1].where("piece = 0").select("doc_id")
    ) == to_multiset(stage_dfs[-2].select("doc_id"))

    piece_cols = "doc_id", "piece", "start", "length", "ids_crc32"
    assert to_multiset(
        corpus_pipeline.run(spark, data_dir).select(*piece_cols)
    ) == to_multiset(stage_dfs[-1].select(*piece_cols))


def test_assembles_sequences_from_final_stage_output_only(spark, documents, tmp_path):
    texts = dict([*CLEAN_DOCS[:5], (300, generate_text(900, seed=300))])
    _, last_stage = corpus_pipeline.STAGES[-1]
    last_stage(spark, documents(texts.items()), str(tmp_path)).write.parquet(
        f"{tmp_path}/packed"
    )
    packed_df = spark.read.parquet(f"{tmp_path}/packed")

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    token_ids_by_doc = {doc_id: [] for doc_id in texts}
    for row in packed_df.orderBy("piece").collect():
        token_ids_by_doc[row.doc_id].extend(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    tokenizer = Tokenizer.from_str(read_tokenizer(PACKING_TOKENIZER))
    for doc_id, text in texts.items():
        assert token_ids_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            END_OF_DOCUMENT,
        ]


def test_empty_input_returns_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).isEmpty()
