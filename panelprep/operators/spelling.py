"""Suggest codes for malformed names, using equi-joins on derived match keys instead of pairwise comparison."""

import unicodedata
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    length,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    struct,
    substring,
    translate,
    trim,
    when,
)

from panelprep.functions.columns import ColumnOrName, quote_identifiers, column
from panelprep.operators.joins import with_join_hint, lookup_join
from panelprep.workspace import materialize

# Ordered from most to least reliable.
MATCH_METHODS = ("respelled", "cut", "state_form")
# Matches prefixes such as "federal republic of " or "kingdom of the " in a normalized name.
STATE_PREFIX_PATTERN = r"\A.*? of (?:the )?"


def _build_accent_table() -> tuple[str, str]:
    """Return accented Latin, Greek and Cyrillic letters and their base letters, as arguments for ``F.translate``."""
    letters = map(chr, [*range(0x00C0, 0x0530), *range(0x1E00, 0x2000)])
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in letters
        if letter.islower()
    }
    accented = [letter for letter in base_letters if base_letters[letter] != letter]
    return "".join(accented), "".join(base_letters[letter] for letter in accented)


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase, strip accents, expand ``&`` to "and", collapse non-alphanumeric runs to one space, and trim."""
    unaccented = regexp_replace(
        translate(lower(column(text)), *_build_accent_table()), r"\p{M}+", ""
    )
    words = regexp_replace(
        replace(unaccented, lit("&"), lit(" and ")), r"[^\p{L}\p{N}]+", " "
    )
    return trim(words)


def suggest_codes(
    names: DataFrame, name_column: str, lookups: Mapping[str, DataFrame], width: int
) -> DataFrame:
    """Add ``suggested_code``, ``method``, ``matched_name``, ``candidates`` and ``matched_in`` to distinct names.

    ``lookups`` maps table names to (name, code) tables, in priority order. The first matching method is used:

    - ``respelled``: equal after normalizing case, accents, spacing and punctuation;
    - ``cut``: same comparison, with the reference name truncated to ``width`` characters;
    - ``state_form``: same comparison, with prefixes such as "Republic of" removed from both names.

    Only the highest-priority table with a match is used. ``candidates`` is its number of matching codes, and a
    code is suggested only when there is exactly one.
    """
    ranked = enumerate(lookups.values())
    tables = (
        table.toDF("_name", "_code").withColumn("_rank", lit(rank))
        for rank, table in ranked
    )
    reference_names = reduce(DataFrame.unionByName, tables).where(col("_code") != "")
    truncated_key = when(
        length("_name") > width, normalize_text(substring("_name", 1, width))
    )
    keyed_names = materialize(
        _with_match_keys(names, name_column, col("_folded")), "name-keys"
    )
    join_keys = keyed_names.select("_method", "_key").dropna()
    candidates = lookup_join(
        _with_match_keys(reference_names, "_name", truncated_key),
        join_keys,
        join_keys.columns,
        "semi",
    )

    # Aggregate to one row per key and table before joining to the names, so common keys don't fan out.
    per_code = candidates.groupBy("_method", "_key", "_rank", "_code").agg(
        F.min("_name").alias("_name")
    )
    per_table = per_code.groupBy("_method", "_key", "_rank").agg(
        count("*").alias("_codes"), F.min(struct("_code", "_name")).alias("_first")
    )
    matches = keyed_names.join(with_join_hint(per_table), ["_method", "_key"], "left")
    best_match = F.min(
        when(col("_codes") > 0, struct("_method", "_rank", "_codes", "_first"))
    )
    return matches.groupBy(*quote_identifiers(names.columns)).agg(
        when(best_match["_codes"] == 1, best_match["_first"]["_code"]).alias(
            "suggested_code"
        ),
        coalesce(
            get(lit(list(MATCH_METHODS)), best_match["_method"]), lit("none")
        ).alias("method"),
        when(best_match["_codes"] == 1, best_match["_first"]["_name"]).alias(
            "matched_name"
        ),
        coalesce(best_match["_codes"], lit(0)).alias("candidates"),
        get(lit(list(lookups)), best_match["_rank"]).alias("matched_in"),
    )


def _with_match_keys(
    df: DataFrame, name_column: str, truncated_key: Column
) -> DataFrame:
    """Explode to one row per name and match method, with its join key. Empty keys become null."""
    keys_by_method = {
        "respelled": col("_folded"),
        "cut": truncated_key,
        "state_form": regexp_replace("_folded", STATE_PREFIX_PATTERN, ""),
    }
    keyed = df.withColumn("_folded", normalize_text(name_column)).select(
        "*",
        posexplode(array(*(keys_by_method[method] for method in MATCH_METHODS))).alias(
            "_method", "_key"
        ),
    )
    return keyed.withColumn("_key", nullif("_key", lit(""))).drop("_folded")
