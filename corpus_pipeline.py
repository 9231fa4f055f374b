"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns, including arbitrarily named extra columns, and update ``n_chars`` where the text
changed. Empty input produces empty output. IDs may be null or duplicated.

    spark-submit corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from panelprep.llm.jaccard_join import drop_near_duplicates
from panelprep.llm.quality import drop_low_quality
from panelprep.llm.queries import packed_pieces, read_table, read_trusted_ids
from panelprep.llm.repeated_passages import remove_repeated_passages
from panelprep.llm.secret_scan import mask_secrets
from panelprep.llm.tasks import saved_alone
from panelprep.session import get_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on the trusted documents."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID per group. Texts with no words are always kept."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of 50+ bytes that also occur in a document with a smaller ID. Preserves rows and null texts."""
    return _update_char_count(remove_repeated_passages(docs))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets in the text. Preserves rows and null texts."""
    return _update_char_count(mask_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of 1,024, one row per chunk with its ``ids``. Null text becomes one end token."""
    return packed_pieces(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""

    @saved_alone
    def run_stage(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = run_stage(docs, stage)
    return docs


def _update_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return docs.withColumn("n_chars", coalesce(length, "n_chars"))


if __name__ == "__main__":
    source, output = sys.argv[1:]
    run(get_session(), source).write.parquet(output)
