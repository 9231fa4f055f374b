"""Brute-force reference implementations of the operators. Rows are ``(doc_id, text)`` pairs."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache, reduce
from itertools import combinations, groupby


def seniority(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def near_duplicate_groups(
    rows: list[tuple], threshold: Fraction = Fraction(4, 5), width: int = 5
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= threshold * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            for i in merged:
                groups[i] = merged
    min_ids = [min((rows[i][0] for i in group), key=seniority) for group in groups]
    return [
        (doc_id, len(shingle_set), min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    ]


def repeated_passages(rows: list[tuple], length: int = 50) -> list[tuple]:
    """Remove passages seen under a lower id and return ``(doc_id, byte count, removed spans, remaining bytes)``."""
    seen, results = set(), []
    for doc_id, group in groupby(
        sorted(rows, key=lambda row: seniority(row[0])), key=lambda row: row[0]
    ):
        texts = [(text or "").encode() for _, text in group]
        for data in texts:
            mask = bytearray(len(data))
            for i in range(len(data) - length + 1):
                if data[i : i + length] in seen:
                    mask[i : i + length] = b"\1" * length
            spans = tuple(run.span() for run in re.finditer(b"\1+", mask))
            results.append(
                (
                    doc_id,
                    len(data),
                    spans,
                    bytes(byte for byte, masked in zip(data, mask) if not masked),
                )
            )
        seen.update(
            data[i : i + length]
            for data in texts
            for i in range(len(data) - length + 1)
        )
    return results


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    assignment = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", "(?ai)" + assignment, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_entropy(token: str, window: int) -> float:
    return max(
        -sum(
            count / window * math.log2(count / window)
            for count in Counter(token[i : i + window]).values()
        )
        for i in range(len(token) - window + 1)
    )


def min_bin_count(
    lengths: list[int], capacity: int, loads: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(loads)
    first, *rest = lengths
    placements = {
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    }
    return min(
        min_bin_count(rest, capacity, placement)
        for placement in placements
        if max(placement) <= capacity
    )


class KneserNey:
    """Recursive interpolated modified Kneser-Ney model over token ids, with BOS id 1 and EOS id 2."""

    def __init__(
        self, sentences: list[list[int]], order: int, possible_tokens: int
    ) -> None:
        self.order = order
        self.uniform = 1 / possible_tokens
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(
            ngram for sentence in sentences for ngram in self.grams(sentence)
        )
        for size in range(order, 0, -1):
            histogram = Counter(counts.values())
            for count in (1, 2, 3):
                scale = histogram[1] and histogram[1] / (
                    histogram[1] + 2 * histogram[2]
                )
                estimate = (
                    histogram[count]
                    and count
                    - (count + 1) * scale * histogram[count + 1] / histogram[count]
                )
                self.discounts[size, count] = (
                    estimate if 0 < estimate < count else count / 2
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, sentence: list[int]) -> list[tuple]:
        padded = [1] * (self.order - 1) + sentence + [2]
        return [tuple(padded[i : i + self.order]) for i in range(len(sentence) + 1)]

    def probability(self, ngram: tuple) -> float:
        backoff_prob = self.probability(ngram[1:]) if ngram[1:] else self.uniform
        if not (counts := self.followers.get(ngram[:-1])):
            return backoff_prob
        count = counts.get(ngram[-1], 0)
        discount_mass, total = self.masses(ngram[:-1])
        return (
            count
            - self.discounts.get((len(ngram), min(count, 3)), 0)
            + discount_mass * backoff_prob
        ) / total

    @cache
    def masses(self, context: tuple) -> tuple[float, int]:
        counts = self.followers[context].values()
        return sum(
            self.discounts[len(context) + 1, min(count, 3)] for count in counts
        ), sum(counts)

    def perplexity(self, sentence: list[int]) -> float:
        ngrams = self.grams(sentence)
        return math.exp(
            -sum(math.log(self.probability(ngram)) for ngram in ngrams) / len(ngrams)
        )


def contamination(
    rows: list[tuple], items: list[tuple], window: int = 10
) -> list[tuple]:
    """Return ``(doc_id, word count, matched word positions, sorted item ids)`` for each document."""

    def tokenize(text: str | None) -> tuple:
        return tuple(
            re.findall(
                r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                (text or "").encode().lower().decode(),
            )
        )

    ngram_index = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index[words[i : i + window]].add(item_id)
    results = []
    widths = {len(words) for words in ngram_index}
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = [
            range(i, i + width)
            for width in widths
            for i in range(len(words) - width + 1)
        ]
        hits = {
            span: ngram_index[key]
            for span in spans
            if (key := words[span.start : span.stop]) in ngram_index
        }
        matched_ids = sorted(
            {str(item_id) for ids in hits.values() for item_id in ids - {None}}
        )
        results.append(
            (
                doc_id,
                len(words),
                tuple(sorted({i for span in hits for i in span})),
                tuple(matched_ids),
            )
        )
    return results


def find_one_edit_pairs(words: set[str]) -> set[frozenset]:
    pairs, by_pattern = set(), defaultdict(list)
    for word in words:
        for i in range(len(word)):
            by_pattern[word[:i], word[i + 1 :]].append(word)
            if (deletion := word[:i] + word[i + 1 :]) in words:
                pairs.add(frozenset((word, deletion)))
    return pairs | {
        frozenset(pair)
        for bucket in by_pattern.values()
        for pair in combinations(bucket, 2)
    }


def tokenize_words(text: str | None) -> list[str]:
    return re.findall("[A-Za-zÀ-ÿ]+", (text or "").encode().lower().decode())


def find_variant_groups(
    occurrences: list[str], min_length: int = 7, min_count: int = 2, ratio: int = 10
) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = defaultdict(list)
    for left, right in find_one_edit_pairs(set(counts)):
        neighbors[left].append(right)
        neighbors[right].append(left)
    top_neighbor = {
        word: min(candidates, key=lambda w: (-counts[w], w))
        for word, candidates in neighbors.items()
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if counts[parent] >= ratio * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(parents[word]) if word in parents else word

    return [
        (
            w,
            parents.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(parents.get(w)),
        )
        for w, n in counts.items()
    ]


def phrase_counts(rows: list[tuple], max_words: int = 3) -> Counter:
    """Count phrases by ``(lang, words)`` across ``(doc_id, text, lang)`` rows."""
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall("[^ \t]+", segment))
            windows = (
                (i, size)
                for i in range(len(words))
                for size in range(min(max_words, len(words) - i) + 1)
            )
            counts.update(
                ("und" if lang is None else lang, words[i : i + size])
                for i, size in windows
            )
    return counts


def rank_collocations(
    rows: list[tuple], top_k: int, max_words: int = 3, min_count: int = 10
) -> list[tuple]:
    counts = phrase_counts(rows, max_words)
    candidates = {
        key: n for key, n in counts.items() if len(key[1]) > 1 and n >= min_count
    }
    subsumed, scored = set(), defaultdict(list)
    for (lang, words), n in candidates.items():
        nested = {
            (lang, words[start:end])
            for start, end in combinations(range(len(words) + 1), 2)
        } - {(lang, words)}
        subsumed |= {key for key in nested if 100 * n >= 50 * counts[key]}
    for (lang, words), n in candidates.items():
        split_counts = (
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        )
        left, right = min(
            split_counts, key=lambda split: 10**6 * n * n // (split[0] * split[1])
        )
        if (lang, words) not in subsumed:
            scored[lang].append(
                (
                    " ".join(words),
                    n,
                    left,
                    right,
                    counts[lang, ()],
                    10**6 * n * n // (left * right),
                )
            )
    ranked = {
        lang: sorted(group, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, group in scored.items()
    }
    return [
        (lang, rank, *row)
        for lang, group in ranked.items()
        for rank, row in enumerate(group[:top_k], 1)
    ]


def find_nearest_neighbors(
    texts: dict[int, str], labels: dict[int, int], k: int
) -> dict[int, list[tuple]]:
    """Return each text's ``k`` nearest labelled texts as ``(id, label, cosine)``. Labelled texts must be distinct."""
    counts = {
        doc_id: Counter(re.findall(r"[^\W_]+", text.lower()))
        for doc_id, text in texts.items()
    }
    doc_freq, labelled_doc_freq = (
        Counter(word for i in ids for word in counts[i]) for ids in (texts, labels)
    )
    toxic_docs = [counts[i] for i in labels if labels[i]]
    attribution = Counter(word for words in toxic_docs for word in words)
    for _ in range(21):
        toxicity, attribution = {
            word: attribution[word] / (n + 3) for word, n in labelled_doc_freq.items()
        }, Counter()
        for words in toxic_docs:
            toxic_prob = 1 - math.prod(1 - toxicity[word] for word in words)
            attribution.update({word: toxicity[word] / toxic_prob for word in words})
    base_rate = (len(toxic_docs) + 1) / (len(labels) + 2)
    for word, n in labelled_doc_freq.items():
        n_toxic = sum(word in words for words in toxic_docs)
        odds = (
            1e-4
            * (0.9 / base_rate) ** n_toxic
            * (0.1 / (1 - base_rate)) ** (n - n_toxic)
        )
        toxicity[word] = odds / (1 + odds) * math.sqrt(toxicity[word])
    idf = {
        word: 1 + math.log((1 + len(texts)) / (1 + doc_freq[word]))
        for word in labelled_doc_freq
    }

    def to_unit_vector(words: Counter) -> dict:
        vector = {
            w: (1 + math.log(words[w])) * idf[w] * (1 + 300 * toxicity[w])
            for w in words
            if w in idf
        }
        norm = math.hypot(*vector.values())
        return {word: weight / norm for word, weight in vector.items()}

    def find_top_k(vector: dict) -> list[tuple]:
        cosines = {
            i: round(sum(x * vectors[i].get(w, 0) for w, x in vector.items()), 12)
            for i in sorted(labels)
        }
        return [
            (i, labels[i], cosines[i])
            for i in sorted(cosines, key=lambda i: -cosines[i])
            if cosines[i]
        ][:k]

    vectors = {doc_id: to_unit_vector(words) for doc_id, words in counts.items()}
    return {doc_id: find_top_k(vector) for doc_id, vector in vectors.items()}


def order_minhash(text: str, k: int = 8, picks: int = 2, slots: int = 64) -> str:
    # The increment and the two multipliers of the SplitMix64 generator.
    gamma = 0x9E3779B97F4A7C15
    multiplier_1 = 0xBF58476D1CE4E5B9
    multiplier_2 = 0x94D049BB133111EB

    def mix64(value: int) -> int:
        value %= 2**64
        value = (value ^ value >> 30) * multiplier_1 % 2**64
        value = (value ^ value >> 27) * multiplier_2 % 2**64
        return value ^ value >> 31

    code_points = [ord(char) + 1 for char in text] + [0] * (k - len(text))
    occurrences = Counter()
    elements = []
    for i in range(len(code_points) - k + 1):
        kmer = (
            sum(
                code_point * gamma ** (k - j)
                for j, code_point in enumerate(code_points[i : i + k])
            )
            % 2**64
            >> 32
        )
        elements.append(mix64(kmer << 32 | occurrences[kmer]))
        occurrences[kmer] += 1

    def hash_slot(slot: int) -> int:
        multiplier = mix64(slot + 1) | 1
        smallest = sorted(elements, key=lambda element: element * multiplier % 2**32)[
            :picks
        ]
        return reduce(
            lambda acc, element: mix64(acc * gamma + element),
            sorted(smallest, key=elements.index),
            slot,
        )

    return "".join(f"{hash_slot(slot) % 2**32:08x}" for slot in range(slots))
