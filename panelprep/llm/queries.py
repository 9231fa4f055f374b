"""Report queries that run the corpus operators with production settings on a folder of Parquet tables.

Each query takes a Spark session and the folder, which contains ``documents``, ``labels``, ``embeddings``, ``pages``
and ``benchmark``. Long outputs are reported as digests, so that two runs can be compared cheaply.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    sha2,
    size,
    struct,
    to_json,
    transform,
    when,
)

from panelprep.llm import vector_search
from panelprep.llm.chunked_bpe import encode_texts
from panelprep.llm.collocations import mine_collocations
from panelprep.llm.decontamination import count_covered_words, find_contamination
from panelprep.llm.encoder import read_tokenizer
from panelprep.llm.jaccard_join import find_near_duplicate_groups
from panelprep.llm.packing import split_documents, pack_pieces
from panelprep.llm.quality import score_quality
from panelprep.llm.repeated_passages import find_repeated_passages
from panelprep.llm.secret_scan import BASE_KINDS, find_secrets
from panelprep.llm.toxicity import score_toxicity
from panelprep.llm.url_filter import ALLOW, BLOCK, classify_urls
from panelprep.workspace import create_local_dataframe

QUANTIZATION_STEPS = 256
QUERY_STRIDE = 50
NEAREST_K = 5
PACKING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
WORD_TOKENIZER = "word_bpe_49k.json"
FOLDS, HELD_OUT_FOLD = 4, 2
TOXICITY_THRESHOLD = 0.3
TOP_COLLOCATIONS = 2_000
# Each rule is (host, path, verdict).
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ids of documents labelled as good quality."""
    return (
        read_table(spark, folder, "labels").where(col("quality") == 1).select("doc_id")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by inner product, after quantizing to floor(256 * x)."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < math.inf, floor(value * QUANTIZATION_STEPS))

    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.where(col("vec_id") % QUERY_STRIDE == 0)
    return vector_search.search(vector_search.build_index(vectors), queries, NEAREST_K)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group at a Jaccard threshold of 0.8."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents"))


def packing_plan(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return each document piece's position in 1,024-token sequences, with the CRC-32 of its token ids."""
    pieces = split_documents(
        docs, read_tokenizer(PACKING_TOKENIZER, tokenizer_folder), END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def packed_pieces(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Return a :func:`packing_plan` that retains ``ids``, so it can be passed directly to ``assemble_sequences``."""
    pieces = split_documents(
        docs, read_tokenizer(PACKING_TOKENIZER, tokenizer_folder), END_OF_DOCUMENT
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


def packed_documents(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the :func:`packing_plan` for all documents."""
    return packing_plan(read_table(spark, folder, "documents"), tokenizer_folder)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and evidence. Labels in the ``held_out`` quarter aren't trained on."""
    is_held_out = crc32(col("doc_id").cast("string")) % FOLDS == HELD_OUT_FOLD
    train_labels = read_table(spark, folder, "labels").where(~is_held_out)
    scores = score_toxicity(read_table(spark, folder, "documents"), train_labels)
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    evidence = to_json(struct("terms", "neighbours"))
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        evidence.alias("evidence"),
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    tokenizer = read_tokenizer(WORD_TOKENIZER, tokenizer_folder)
    return encode_texts(
        read_table(spark, folder, "documents"), tokenizer, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "n_reused",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page using ``URL_RULES``. Pages that match no rule are allowed."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_table(spark, folder, "pages"), rules)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document's passages of 50+ bytes found in an earlier one, with the SHA-256 of what remains."""
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's perplexity under a model trained on documents labelled good, and whether it is kept."""
    return score_quality(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a SHA-256 of the pattern-based findings."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        sha2(format_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    contamination = find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        count_covered_words(col("spans")).alias("n_hit"),
        size("items").cast("long").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's 2,000 most cohesive bigrams and trigrams that occur at least ten times."""
    return mine_collocations(read_table(spark, folder, "documents"), TOP_COLLOCATIONS)
