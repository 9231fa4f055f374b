"""BPE encoding with chunk-level deduplication across documents, and decoding.

1. Content-defined chunking with a rolling hash splits every text, so a passage is split the same way at any offset.
2. Each chunk that occurs more than once in the corpus is encoded once, and all its occurrences reuse the token ids.
3. A chunk boundary may fall inside a token, so the ids near a chunk's ends may be wrong for the document. The text
   between chunks is encoded together with a margin of each chunk. Margins double until that encoding matches the
   cached one at the splice points, or until they cover the whole chunk.

Token ids are returned as little-endian unsigned 32-bit integers in one binary value, matching the token file format.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, make_valid_utf8, sort_array, struct

from panelprep.llm import arrays
from panelprep.llm.corpus import select_id_and_text, row_key
from panelprep.llm.encoder import ID_TYPE, Encoder, encoder_for, find_word_boundaries
from panelprep.llm.tasks import Columns, map_slices, save, saved_alone

CHUNK_BYTES = 512
HASHED_BYTES = 16


def encode_texts(
    docs: DataFrame,
    tokenizer: str,
    chunk_bytes: int = CHUNK_BYTES,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each row and return ``(doc_id, n_tokens, n_reused, ids)``, plus the decoded text if ``decoded`` is set.

    ``tokenizer`` is a definition from ``read_tokenizer``. The ids match the ``tokenizers`` library's output for the
    whole text, without added special tokens, truncation or padding. ``n_reused`` counts the ids reused from shared
    chunks, whose average size is ``chunk_bytes``. Null and empty texts produce no ids, and malformed UTF-8 is replaced
    with U+FFFD. Rows with a null or duplicate ``doc_id`` are each encoded.
    """

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoder = encoder_for(tokenizer)
        data, bounds, starts, ends, chunks = _unpack_batch(batch)
        cached = arrays.flat(chunks.field("ids"), encoder.narrow_type)
        ids, id_bounds, reused_counts = splice_cached_chunks(
            encoder, data, bounds, starts, ends, *cached
        )
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(id_bounds),
            "n_reused": reused_counts,
            "ids": arrays.to_binary_array(ids, id_bounds),
            "decoded": encoder.decode(ids, id_bounds) if decoded else None,
        }

    texts = select_id_and_text(docs, row_key().alias("key")).withColumn(
        "text", make_valid_utf8("text")
    )
    occurrences = _uses_of_shared_chunks(texts, chunk_bytes)
    encoded_chunks = occurrences.join(
        _encode_chunks(texts, occurrences, tokenizer).hint("merge"), "digest"
    )
    schema = "doc_id long, n_tokens long, n_reused long, ids binary" + (
        ", decoded string" if decoded else ""
    )
    return map_slices(
        _join_chunks(texts, encoded_chunks, "ids", "left"),
        encode_batch,
        schema,
        _get_text_sizes,
    )


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each row's ``ids`` to ``(doc_id, decoded)``, keeping special tokens. Null or empty ids give empty text."""

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids, bounds = arrays.flat(batch["ids"], ID_TYPE)
        return {
            "doc_id": batch["doc_id"],
            "decoded": encoder_for(tokenizer).decode(ids, bounds),
        }

    return map_slices(
        encoded.select(col("doc_id").cast("long"), "ids"),
        decode_batch,
        "doc_id long, decoded string",
        "ids",
    )


def splice_cached_chunks(
    encoder: Encoder,
    data: np.ndarray,
    bounds: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    cached_ids: np.ndarray,
    cached_bounds: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Encode texts, reusing ``cached_ids``, the standalone encodings of the chunks from ``starts`` to ``ends``.

    Returns the token ids, their bounds per text, and the number of ids each text reused from ``cached_ids``.
    """
    cached_ids = cached_ids.astype(ID_TYPE)
    word_bounds = find_word_boundaries(data, bounds)
    first_bound = np.searchsorted(word_bounds, starts, "right")
    last_bound = np.searchsorted(word_bounds, ends) - 1
    margin = np.ones(len(starts), np.int64)
    while True:
        # A chunk's core is the part between its margins. The gaps outside the cores are encoded here.
        active = np.flatnonzero(first_bound + margin < last_bound - margin)
        core_starts = word_bounds[(first_bound + margin)[active]]
        core_ends = word_bounds[(last_bound - margin)[active]]
        gap_starts = np.sort(np.append(bounds[:-1], core_ends))
        gap_ends = np.sort(np.append(bounds[1:], core_starts))
        gap_ids, gap_bounds = encoder.encode(
            *arrays.take_spans(data, gap_starts, gap_ends)
        )
        rows = np.searchsorted(bounds, core_starts, "right") - 1
        next_gap = np.arange(len(active)) + rows + 1

        heads = encoder.encode(*arrays.take_spans(data, starts[active], core_starts))
        tails = encoder.encode(*arrays.take_spans(data, core_ends, ends[active]))
        id_starts = cached_bounds[active]
        id_ends = cached_bounds[active + 1]
        core_id_starts = np.minimum(id_starts + np.diff(heads[1]), id_ends)
        core_id_ends = np.maximum(id_ends - np.diff(tails[1]), core_id_starts)
        valid = _rows_equal_spans(
            heads, cached_ids, id_starts, core_id_starts
        ) & _rows_equal_spans(tails, cached_ids, core_id_ends, id_ends)
        gap_lengths = np.diff(gap_bounds)
        valid &= (id_starts < core_id_starts) & (core_id_ends < id_ends)
        valid &= (gap_lengths[next_gap - 1] > 0) & (gap_lengths[next_gap] > 0)
        splices = gap_bounds[next_gap[valid]]
        valid[valid] = (
            gap_ids[splices - 1] == cached_ids[core_id_starts[valid] - 1]
        ) & (gap_ids[splices] == cached_ids[core_id_ends[valid]])
        if valid.all():
            break
        margin[active[~valid]] *= 2

    core_ids, core_bounds = arrays.take_spans(cached_ids, core_id_starts, core_id_ends)
    reused_counts = np.bincount(
        rows, core_id_ends - core_id_starts, len(bounds) - 1
    ).astype(np.int64)
    first_gaps = np.arange(len(bounds)) + np.searchsorted(rows, np.arange(len(bounds)))
    ids = np.insert(
        gap_ids, np.repeat(gap_bounds[next_gap], np.diff(core_bounds)), core_ids
    )
    return (
        ids,
        gap_bounds[first_gaps] + arrays.lengths_to_bounds(reused_counts),
        reused_counts,
    )


def find_chunk_spans(
    data: np.ndarray, bounds: np.ndarray, chunk_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of chunks long enough to deduplicate. Never splits a UTF-8 character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[HASHED_BYTES:] = (
        arrays.rolling_hashes(data.astype(np.uint32), HASHED_BYTES)
        <= (2**32 - 1) // chunk_bytes
    )
    is_boundary[:-1] &= data & 0xC0 != 0x80
    is_boundary[bounds] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    long_enough = np.diff(chunk_bounds) >= chunk_bytes // 8
    return chunk_bounds[:-1][long_enough], chunk_bounds[1:][long_enough]


@saved_alone
def _uses_of_shared_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Return ``(digest, key, start, end)`` for each occurrence of a chunk that appears more than once."""

    def hash_chunks(batch: pa.RecordBatch) -> Columns:
        data, bounds = arrays.flat(batch["text"])
        starts, ends = find_chunk_spans(data, bounds, chunk_bytes)
        rows = np.searchsorted(bounds, starts, "right") - 1
        return {
            "digest": [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in zip(starts, ends)
            ],
            "key": batch["key"].take(rows),
            "start": starts - bounds[rows],
            "end": ends - bounds[rows],
        }

    occurrences = save(
        map_slices(texts, hash_chunks, "digest binary, key binary, start int, end int"),
        "chunks",
    )
    shared_digests = save(
        occurrences.groupBy("digest").count().where("count > 1").select("digest"),
        "shared",
    )
    return occurrences.join(shared_digests, "digest", "semi")


@saved_alone
def _encode_chunks(texts: DataFrame, uses: DataFrame, tokenizer: str) -> DataFrame:
    """Return ``(digest, ids)`` for each shared chunk, reading its text from one of its occurrences in ``uses``."""

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        encoder = encoder_for(tokenizer)
        data, _, starts, ends, chunks = _unpack_batch(batch)
        ids, id_bounds = encoder.encode(*arrays.take_spans(data, starts, ends))
        return {
            "digest": chunks.field("digest"),
            "ids": arrays.to_binary_array(ids.astype(encoder.narrow_type), id_bounds),
        }

    first_occurrences = uses.groupBy("digest").agg(
        F.min(struct("key", "start", "end")).alias("first")
    )
    source_texts = _join_chunks(
        texts, first_occurrences.select("digest", "first.*"), "digest", "inner"
    ).dropDuplicates(["key"])
    return map_slices(
        source_texts, encode_batch, "digest binary, ids binary", _get_text_sizes
    )


def _join_chunks(texts: DataFrame, uses: DataFrame, field: str, how: str) -> DataFrame:
    """Join each text to its sorted ``chunks``. The text is compressed into ``packed`` before the shuffle."""

    def compress_batch(batch: pa.RecordBatch) -> Columns:
        compress = zstandard.ZstdCompressor(level=1).compress
        compressed = [
            compress(text) for text in batch["text"].cast(pa.binary()).to_pylist()
        ]
        sizes = pc.binary_length(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "key": batch["key"],
            "n_bytes": sizes,
            "packed": compressed,
        }

    sorted_chunks = sort_array(collect_list(struct("start", "end", field))).alias(
        "chunks"
    )
    chunks_by_key = (
        uses.repartition("key")
        .dropDuplicates(["key", "start"])
        .groupBy("key")
        .agg(sorted_chunks)
    )
    compressed_texts = map_slices(
        texts, compress_batch, "doc_id long, key binary, n_bytes int, packed binary"
    )
    return compressed_texts.join(chunks_by_key.hint("merge"), "key", how)


def _unpack_batch(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.StructArray]:
    """Decompress a :func:`_join_chunks` batch into a text buffer, its bounds, chunk starts and ends, and the chunks."""
    decompress = zstandard.ZstdDecompressor().decompress
    data = np.frombuffer(
        b"".join(map(decompress, batch["packed"].to_pylist())), np.uint8
    )
    bounds = arrays.lengths_to_bounds(batch["n_bytes"].to_numpy())
    chunks = batch["chunks"].flatten()
    offsets = np.repeat(
        bounds[:-1], batch["chunks"].value_lengths().fill_null(0).to_numpy()
    )
    return (
        data,
        bounds,
        chunks.field("start").to_numpy() + offsets,
        chunks.field("end").to_numpy() + offsets,
        chunks,
    )


def _get_text_sizes(batch: pa.RecordBatch) -> pa.Array:
    return batch["n_bytes"]


def _rows_equal_spans(
    rows: arrays.RaggedArray, values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    spans = arrays.to_binary_array(*arrays.take_spans(values, starts, ends))
    return pc.equal(arrays.to_binary_array(*rows), spans).to_numpy(zero_copy_only=False)
