"""Missing-value imputation for time series stored as arrays, with one element per year and null for missing values.

A wide-format row already contains its entire series, so these functions need no shuffle, sort or window.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    coalesce,
    get,
    greatest,
    left,
    lit,
    octet_length,
    rtrim,
    size,
    transform,
    try_divide,
    when,
)

from panelprep.functions.columns import ColumnOrName, column, evaluate_once

NON_NULL_MARKER = "x"
GAP = " "


def build_null_mask(values: ColumnOrName) -> Column:
    """Build a mask with one character per element, e.g. ``'  xx x'``. String search is faster than array lambdas."""
    return array_join(
        transform(column(values), lambda x: when(x.isNotNull(), NON_NULL_MARKER)),
        "",
        GAP,
    )


def last_known(pattern: Column, position: Column) -> Column:
    """Return the zero-based index of the last non-null element at or before ``position``, or -1 if there is none."""
    return octet_length(rtrim(left(pattern, position + 1))) - 1


def find_next_non_null(pattern: Column, position: Column) -> Column:
    """Return the zero-based index of the first non-null element at or after ``position``, or -1 if there is none."""
    return F.position(lit(NON_NULL_MARKER), pattern, position + 1) - 1


def fill_forward(values: ColumnOrName) -> Column:
    """Forward-fill nulls with the previous non-null value. Leading nulls are left unchanged."""
    return _fill_from_position(column(values), last_known)


def fill_forward_backward(values: ColumnOrName) -> Column:
    """Forward-fill nulls, then backfill leading nulls with the first non-null value."""
    return _fill_from_position(
        column(values),
        lambda mask, i: greatest(last_known(mask, i), find_next_non_null(mask, lit(0))),
    )


def fill_mean(values: ColumnOrName) -> Column:
    """Fill nulls with the mean of the non-null values."""
    non_null = array_compact(column(values))
    mean = try_divide(
        aggregate(non_null, lit(0.0), lambda acc, x: acc + x), size(non_null)
    )
    return evaluate_once(
        mean,
        lambda fill_value: transform(column(values), lambda x: coalesce(x, fill_value)),
    )


def _fill_from_position(
    values: Column, find_source_index: Callable[[Column, Column], Column]
) -> Column:
    """Fill the null at each index ``i`` with the element at ``find_source_index(mask, i)``."""

    def fill(series: Column, mask: Column) -> Column:
        return transform(
            series, lambda x, i: coalesce(x, get(series, find_source_index(mask, i)))
        )

    return evaluate_once(
        values,
        lambda series: evaluate_once(
            build_null_mask(series), lambda mask: fill(series, mask)
        ),
    )
