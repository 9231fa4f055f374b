"""A ``tokenizers`` wrapper for Spark tasks that caches token ids to avoid re-encoding repeated words."""

import os
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from panelprep.llm import arrays

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000
MAX_CACHED_WORD_LENGTH = 48
WORDS_PER_CALL = 2_000

# Covers every kind of boundary that find_word_boundaries detects.
_PROBE_TEXT = "One of the words, in the end.\nIt's  two\t(e.g. 3,000) é 語 of the\r\n\n last..., and so on "
# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
_IS_SPACE_PENULTIMATE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_tokenizer(filename: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition. ``directory`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )


def find_word_boundaries(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return ``bounds`` plus the offsets where whitespace follows a word, or a period or comma follows a-z."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_punct = (next_bytes == ord(".")) | (next_bytes == ord(","))
    is_boundary[1:-1] = arrays.is_whitespace(next_bytes) & (
        prev_bytes > 0x20
    ) | is_punct & (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
    after_multibyte = np.flatnonzero(is_boundary[1:-1] & (prev_bytes >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_IS_SPACE_PENULTIMATE_BYTE[
        data[after_multibyte - 2]
    ]
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """Encodes without added special tokens, truncation or padding, and keeps special tokens when decoding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        id_count = max(self._tokenizer.get_vocab().values()) + 1
        self._tokens = pa.array(
            map(self._tokenizer.id_to_token, range(id_count)), pa.string()
        )
        self.narrow_type = np.min_scalar_type(id_count - 1)
        self._splits_words = self._splits_at_word_cuts()

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> arrays.RaggedArray:
        """Return the token ids of each text."""
        word_bounds = (
            find_word_boundaries(data, bounds)
            if self._splits_words
            else np.unique(bounds)
        )
        words = arrays.to_binary_array(data, word_bounds).dictionary_encode()
        encoded = self._encode_distinct(
            words.dictionary.cast(pa.large_string()).to_pylist()
        )
        ids, id_bounds = arrays.flat(
            pa.array(encoded, pa.large_binary()).take(words.indices), ID_TYPE
        )
        return ids, id_bounds[np.searchsorted(word_bounds, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode each row of token ids to text."""
        if self._tokenizer.decoder is None:
            return pc.binary_join(
                arrays.to_list_array(self._tokens.take(ids), bounds), " "
            )
        rows = [ids[start:end].tolist() for start, end in pairwise(bounds)]
        return pa.array(
            self._tokenizer.decode_batch(rows, skip_special_tokens=False), pa.string()
        )

    def _encode_distinct(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), WORDS_PER_CALL):
            indices = cache_misses[start : start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                [words[i] for i in indices],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(indices) + 1))
            for i, ids in zip(
                indices,
                arrays.to_binary_array(
                    np.array(encoding.ids, ID_TYPE), bounds
                ).to_pylist(),
            ):
                encoded[i] = ids
                if len(words[i]) <= MAX_CACHED_WORD_LENGTH:
                    self._known[words[i]] = ids
        if len(self._known) > WORD_CACHE_SIZE:
            # Evict the newest entries, since frequent words tend to be cached first.
            while len(self._known) > 0.9 * WORD_CACHE_SIZE:
                self._known.popitem()
        return encoded

    def _splits_at_word_cuts(self) -> bool:
        """Check if the tokenizer splits wherever :func:`find_word_boundaries` does. If not, texts are encoded whole."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def split_words(text: str) -> list[str]:
            data, bounds = arrays.flat(pa.array([text]))
            return (
                arrays.to_binary_array(data, find_word_boundaries(data, bounds))
                .cast(pa.large_string())
                .to_pylist()
            )

        def pre_tokenize(text: str) -> list[str]:
            normalized = normalizer.normalize_str(text) if normalizer else text
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.rstrip or token.single_word or split_words(token.content)[1:]
            for token in added_tokens
        ):
            return False
        return pre_tokenize(_PROBE_TEXT) == [
            piece for word in split_words(_PROBE_TEXT) for piece in pre_tokenize(word)
        ]


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return the per-process encoder, so its word cache is reused across tasks."""
    return Encoder(definition)
