"""Cleaning functions for the text fields of project records. Values are not trimmed or case-folded."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_replace,
    substr,
    substring_index,
    when,
)

from panelprep.functions.columns import ColumnOrName, column

# Sector markup in the project export, e.g. "(Historic)Roads!$!49!$!TA".
MISSING_SECTOR_SENTINEL = "!$!0"
CODE_SUFFIX_PATTERN = r"(?s)!.+"
HISTORIC_PREFIX = "(Historic)"


def first_token(text: ColumnOrName, separator: str = ";") -> Column:
    """Return the text before the first separator, or the entire text if there is no separator."""
    return substring_index(column(text), separator, 1)


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null or empty. The result is never null."""
    return blank_if_null(text) == ""


def blank_if_null(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(column(text), lit(""))


def sentinel_to_null(text: ColumnOrName, sentinel: str) -> Column:
    """Replace values that exactly match ``sentinel`` with null."""
    return nullif(column(text), lit(sentinel))


def strip_code_suffix(text: ColumnOrName) -> Column:
    """Truncate the text at the first ``!`` that is followed by at least one character."""
    return regexp_replace(column(text), CODE_SUFFIX_PATTERN, "")


def strip_prefix(text: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix``, preserving any whitespace after it."""
    text = column(text)
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def clean_sector(text: ColumnOrName) -> Column:
    """Return the sector name without markup, or null for the export's missing-sector sentinel."""
    return strip_code_suffix(
        strip_prefix(sentinel_to_null(text, MISSING_SECTOR_SENTINEL), HISTORIC_PREFIX)
    )
