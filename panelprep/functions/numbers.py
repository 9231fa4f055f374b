"""Strict parsing of numbers. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, replace, try_divide, when

from panelprep.functions.columns import ColumnOrName, column

AMOUNT_PATTERN = r"\A-?[0-9]{1,18}\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A[+-]?[0-9]++(?:[.][0-9]++)?+(?:[eE][+-]?[0-9]++)?+\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an integer amount with comma separators, such as ``7,100,000``, as a bigint."""
    digits = replace(column(text).cast("string"), lit(","), lit(""))
    return when(digits.rlike(AMOUNT_PATTERN), digits.try_cast("bigint"))


def finite(number: ColumnOrName) -> Column:
    """Cast to double, replacing NaN and infinities with null because Spark does not treat them as missing."""
    value = column(number).try_cast("double")
    return when(F.abs(value) < float("inf"), value)


def parse_number(text: ColumnOrName) -> Column:
    """Parse ASCII digits with an optional sign, fraction and exponent as a finite double."""
    return when(column(text).rlike(NUMBER_PATTERN), finite(text))


def exact_sum(amount: ColumnOrName) -> Column:
    """Sum integer amounts without intermediate overflow. Returns null if the total does not fit in a bigint."""
    return F.sum(column(amount).cast("decimal(28,0)")).try_cast("bigint")


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is zero."""
    return try_divide(column(numerator) * 100.0, column(denominator))
