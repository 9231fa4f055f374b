"""Finding and masking secrets, in built-in functions only and without a shuffle.

Three patterns find secrets of known form. Beyond them, every long token is a candidate: a window slides over each
run of a character class in it, keeping a count per character and the entropy up to date as one character enters and
one leaves. The whole token is a secret if some window is as random as its class allows. The segments of it that the
allow list explains are left out, and only those.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    call_function,
    col,
    concat,
    exists,
    greatest,
    least,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from panelprep.functions.columns import evaluate_once
from panelprep.llm.corpus import select_id_and_text
from panelprep.llm.folds import scan_left

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "entropy")
MASK = "[SECRET]"

# A value assigned to a telling name, an access key id, and a long lower-case hexadecimal number.
ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_VALUE_LENGTH = 6
ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{16,}"
HEX_PATTERN = r"[0-9a-f]{24,}"

ENTROPY_WINDOW = 20
CANDIDATE_PATTERN = rf"[A-Za-z0-9+/_-]{{{ENTROPY_WINDOW},}}={{0,2}}"


class CharacterClass(NamedTuple):
    """A ``run`` that has what it ``needs`` is random if a window of it has at least ``bits`` per character."""

    run: str
    needs: str
    bits: float


# Each limit is about two standard deviations below the entropy of a random window.
_DIGIT_AND_LETTER_PATTERN = r"^(?=.*[0-9])(?=.*[A-Za-z])"
CHARACTER_CLASSES = (
    CharacterClass(r"[0-9A-Fa-f]+", _DIGIT_AND_LETTER_PATTERN, 3.0),
    CharacterClass(r"[a-z0-9]+=*", _DIGIT_AND_LETTER_PATTERN, 3.5),
    CharacterClass(r"[A-Z0-9]+=*", _DIGIT_AND_LETTER_PATTERN, 3.5),
    CharacterClass(CANDIDATE_PATTERN, r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9+=])", 3.75),
)
# A long run of small letters and digits isn't words if it has three numbers, letters without a vowel, or more
# consonants in a row than words do.
_CONSONANT_PATTERN = r"[b-df-hj-np-tv-xz]"
_NON_WORD_PATTERN = (
    rf"(?<![a-z0-9])(?=[a-z0-9]{{{ENTROPY_WINDOW}}})[a-z0-9]*?"
    rf"(?:[0-9][a-z]++[0-9]++[a-z]++[0-9]|(?<![A-Za-z]){_CONSONANT_PATTERN}{{2,}}+(?![a-z])|{_CONSONANT_PATTERN}{{5}})"
)
# Random-looking text that is public: UUIDs, integrity digests, paths or names made of words and numbers, placeholders
# and alphabets.
ALLOW_LIST = (
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-[A-Za-z0-9+/]++",
    rf"^(?!.*?{_NON_WORD_PATTERN})"
    r"[/_-]?(?:(?:[A-Z]?[a-z]{2,}+|[0-9]++|[A-Z]++(?![^/_-])|v[0-9]++)[/_-]*+)++$",
    r"(?i)example|placeholder|changeme|x{6}",
    r"(?i)abcdefgh|01234567",
)


def find_secret_spans(
    text: Column,
    allow_list: Sequence[str] = ALLOW_LIST,
    length: Callable[[Column], Column] = F.length,
) -> Column:
    """An array of ``(kind, start, end)``, with exclusive ends, by start and then as in ``KINDS``.

    Offsets count code points, or bytes if ``length`` is ``octet_length``. Matches of one kind are leftmost and don't
    overlap; an assignment spans name and value. A span of another kind suppresses an ``entropy`` span inside it. The
    regular expressions of ``allow_list`` apply in order, to ``entropy`` candidates only: a match excuses the segments
    between ``/``, ``_`` and ``-`` that it touches.
    """

    def is_long_enough(match: Column) -> Column:
        return (
            F.length(regexp_extract(match.text, ASSIGNMENT_PATTERN, 2))
            >= MIN_ASSIGNED_VALUE_LENGTH
        )

    def is_secret(match: Column, covered_to: Column) -> Column:
        is_random = evaluate_once(
            reduce(_remove_matching_segments, allow_list, match.text), _has_high_entropy
        )
        by_pattern = when(match.kind != KINDS.index("entropy"), True)
        return by_pattern.when(match.end <= covered_to, False).otherwise(is_random)

    def secrets_among(matches: Column) -> Column:
        return evaluate_once(
            _running_max_end(matches),
            lambda reach: F.filter(
                matches, lambda match, at: is_secret(match, reach[at])
            ),
        )

    def named(span: Column) -> Column:
        return struct(
            lit(list(KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    matches = concat(
        F.filter(
            _find_matches(text, ASSIGNMENT_PATTERN, "assign", length), is_long_enough
        ),
        _find_matches(text, ACCESS_KEY_PATTERN, "access", length),
        _find_matches(text, HEX_PATTERN, "hex", length),
        _find_matches(text, CANDIDATE_PATTERN, "entropy", length),
    )
    return transform(evaluate_once(sort_array(matches), secrets_among), named)


def find_secrets(docs: DataFrame, allow_list: Sequence[str] = ALLOW_LIST) -> DataFrame:
    """``(doc_id, spans)`` for each row, null and repeated ids too. Null and empty texts have no spans."""
    return select_id_and_text(docs).select(
        "doc_id", find_secret_spans(col("text"), allow_list).alias("spans")
    )


def mask_secrets(
    docs: DataFrame, mask: str = MASK, allow_list: Sequence[str] = ALLOW_LIST
) -> DataFrame:
    """``docs`` with one ``mask`` in place of each run of overlapping secrets.

    All rows stay, null stays null, and malformed UTF-8 becomes U+FFFD.
    """

    # Cutting by bytes goes straight to an offset; by code points, each cut would walk the text from its start.
    def between(data: Column, spans: Column) -> Column:
        return zip_with(
            _running_max_end(spans),
            array_append(spans["start"], F.length(data)),
            lambda start, end: when(
                start <= end, substring(data, start + 1, end - start).cast("string")
            ),
        )

    def masked(text: Column) -> Column:
        def without(spans: Column) -> Column:
            gaps = evaluate_once(text.cast("binary"), lambda data: between(data, spans))
            return when(size(spans) > 0, array_join(gaps, mask)).otherwise(text)

        return evaluate_once(find_secret_spans(text, allow_list, octet_length), without)

    return docs.withColumn(
        "text", evaluate_once(make_valid_utf8(col("text").cast("string")), masked)
    )


def max_window_entropy(
    token: Column, window: int = ENTROPY_WINDOW, enough: Column | float = math.inf
) -> Column:
    """The highest Shannon entropy, in bits per character, of any ``window`` characters of an ASCII token.

    The token must be at least that long. The entropy is log2(window) - sum(c * log2(c)) / window over the counts c.
    The window stops sliding once it has ``enough`` bits, which spares most of a long encoded blob.
    """
    return evaluate_once(
        token.cast("binary"),
        lambda characters: _scan_entropy_windows(characters, window, enough),
    )


def _scan_entropy_windows(
    characters: Column, window: int, enough: Column | float
) -> Column:
    """The counts of all 128 characters are packed into a few longs, since every step copies them."""
    weight_of = lit([count * math.log2(max(count, 1)) for count in range(window + 1)])
    bits = window.bit_length()
    cells, shifts = zip(
        *((code // (63 // bits), code % (63 // bits) * bits) for code in range(128))
    )
    cell_of = lit(list(cells))
    shift_of = lit(list(shifts))

    def peak(so_far: Column) -> Column:
        return math.log2(window) - so_far.lightest / window

    def state(counts: Column, weight: Column, lightest: Column) -> Column:
        return struct(
            counts.alias("counts"), weight.alias("weight"), lightest.alias("lightest")
        )

    def counted(before: Column, position: Column, change: int) -> Column:
        def update(code: Column) -> Column:
            count = (
                call_function(
                    "shiftright", before.counts[cell_of[code]], shift_of[code]
                )
                % 2**bits
            )
            added = call_function("shiftleft", lit(change).cast("long"), shift_of[code])
            counts = transform(
                before.counts,
                lambda cell, at: cell + when(at == cell_of[code], added).otherwise(0),
            )
            return state(
                counts,
                before.weight + weight_of[count + change] - weight_of[count],
                before.lightest,
            )

        return evaluate_once(
            F.ascii(substring(characters, position, 1).cast("string")), update
        )

    def step(before: Column, position: Column) -> Column:
        def recorded(after: Column) -> Column:
            return state(
                after.counts,
                after.weight,
                when(position >= window, least(after.lightest, after.weight)),
            )

        shortened = when(
            position > window, counted(before, position - window, -1)
        ).otherwise(before)
        moved = evaluate_once(
            evaluate_once(shortened, lambda middle: counted(middle, position, 1)),
            recorded,
        )
        return when(peak(before) >= enough, before).otherwise(moved)

    empty = state(
        array_repeat(lit(0).cast("long"), cells[-1] + 1),
        lit(0.0),
        lit(None).cast("double"),
    )
    return aggregate(sequence(lit(1), F.length(characters)), empty, step, peak)


def _remove_matching_segments(token: Column, pattern: str) -> Column:
    return regexp_replace(
        token, rf"(?<![^/_-])[^/_-]*?(?:{pattern})(?:(?<![/_-])[^/_-]*+)?", " "
    )


def _has_high_entropy(token: Column) -> Column:
    def runs_of(kind: CharacterClass) -> Column:
        runs = regexp_extract_all(token, lit(kind.run), 0)
        scored = F.filter(
            runs, lambda run: (F.length(run) >= ENTROPY_WINDOW) & run.rlike(kind.needs)
        )
        return transform(
            scored, lambda run: struct(run.alias("text"), lit(kind.bits).alias("bits"))
        )

    def is_random(run: Column) -> Column:
        return max_window_entropy(run.text, enough=run.bits) >= run.bits

    return exists(concat(*map(runs_of, CHARACTER_CLASSES)), is_random)


def _running_max_end(spans: Column) -> Column:
    """The farthest end of the spans before each one, and last that of all."""
    return array_prepend(
        scan_left(spans["end"], lit(0), lambda far, end: greatest(far, end)), 0
    )


def _find_matches(
    text: Column, pattern: str, kind: str, length: Callable[[Column], Column]
) -> Column:
    """``(start, kind, end, text)`` of each match. The offsets are the running length of the gaps and the matches."""

    def span(match: Column, end: Column) -> Column:
        start = end - length(match)
        number = lit(KINDS.index(kind))
        return struct(
            start.alias("start"),
            number.alias("kind"),
            end.alias("end"),
            match.alias("text"),
        )

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        ends = scan_left(strides, lit(0), lambda end, stride: end + stride)
        return when(size(matches) > 0, zip_with(matches, ends, span)).otherwise(array())

    return evaluate_once(regexp_extract_all(text, lit(pattern), 0), located)
