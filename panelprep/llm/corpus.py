"""Document keys and text digests for tables whose ids may be null or duplicated."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from panelprep.llm.tasks import save

DIGEST_BYTES = 16


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls replaced by empty strings, and ``extra_cols``."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(text.rlike("[A-Z]"), lowered).otherwise(text)


def text_digest() -> Column:
    """Return a 128-bit hash of the ``text`` column."""
    return substring(
        unhex(sha2(coalesce(col("text").cast("string"), lit("")), 256)), 1, DIGEST_BYTES
    )


def row_key(digest: Column | None = None, id_col: str = "doc_id") -> Column:
    """Build a join key from the text digest and the id, so duplicate texts don't create a hot key."""
    id_bytes = coalesce(col(id_col).cast("long").cast("string"), lit("")).cast("binary")
    return concat(text_digest() if digest is None else digest, id_bytes)


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return :func:`row_key` as ``key``, with all columns nested in a ``row`` struct to avoid name collisions."""
    return docs.select(row_key().alias("key"), struct("*").alias("row"))


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Save and return the distinct texts as ``(node, digest, first_id, n_bytes, text)``; ``node`` is a unique id."""
    by_digest = select_id_and_text(docs, text_digest().alias("digest")).groupBy(
        "digest"
    )
    texts = by_digest.agg(
        F.min("doc_id").alias("first_id"), any_value("text").alias("text")
    )
    derived_cols = {
        "node": monotonically_increasing_id(),
        "n_bytes": octet_length("text"),
    }
    return save(texts.withColumns(derived_cols), "texts")
