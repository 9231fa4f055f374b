"""Strict parsing of ``yyyy-MM-dd`` and ``yyyy-MM-ddTHH:mm:ssZ``. Anything else becomes null."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    length,
    lit,
    substring,
    weekday,
    when,
    year,
)

from panelprep.functions.columns import ColumnOrName, column
from panelprep.functions.text import blank_if_null

DATE_PATTERN = r"\A[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}(?:T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z)?\z"
DATE_LENGTH = len("yyyy-MM-dd")


def parse_date(text: ColumnOrName) -> Column:
    """Parse the text as a UTC date."""
    text = column(text)
    return when(
        text.rlike(DATE_PATTERN), substring(text, 1, DATE_LENGTH).try_cast("date")
    )


def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse the text as a timestamp, treating date-only values as midnight UTC."""
    text = column(text)
    timestamp_str = when(
        length(text) == DATE_LENGTH, concat(text, lit("T00:00:00Z"))
    ).otherwise(text)
    return when(text.rlike(DATE_PATTERN), timestamp_str.try_cast("timestamp_ltz"))


def parse_year(text: ColumnOrName) -> Column:
    """Extract the UTC year from a date string."""
    return year(parse_date(text))


def year_label(text: ColumnOrName) -> Column:
    """Return the year as a four-digit string, or ``''`` if the date is missing or invalid."""
    return blank_if_null(parse_year(text).cast("string"))


def date_features(text: ColumnOrName, prefix: str) -> dict[str, Column]:
    """Return year, day-of-month and weekday (Monday is 0) columns, with names prefixed by ``prefix``."""
    date_col = parse_date(text)
    return {
        f"{prefix}year": year(date_col),
        f"{prefix}day": dayofmonth(date_col),
        f"{prefix}weekday": weekday(date_col),
    }
