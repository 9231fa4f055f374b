"""A prefix scan (cumulative fold) over an array, as a column expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    concat,
    element_at,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    size,
    transform,
)

from panelprep.functions.columns import evaluate_once

# Appending copies the array, so results are accumulated in blocks of this size and flattened at the end.
BLOCK_SIZE = 64


def scan_left(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Return the accumulator state after each element of ``items``, starting with ``step(initial, items[0])``."""

    def last(values: Column) -> Column:
        return element_at(values, -1)

    def scan_item(states: Column, item: Column) -> Column:
        return concat(states, array(step(last(states), item)))

    def scan_block(acc: Column, block: Column) -> Column:
        states = aggregate(block, array(last(last(acc))), scan_item)
        return concat(acc, array(F.slice(states, 2, BLOCK_SIZE)))

    def scan_array(items: Column) -> Column:
        def get_block(start: Column) -> Column:
            # A slice would copy the whole array for each block.
            repeated_start = array_repeat(
                start, least(size(items) - start, lit(BLOCK_SIZE))
            )
            return transform(
                repeated_start, lambda start, offset: items[start + offset]
            )

        blocks = transform(
            sequence(lit(0), greatest(size(items) - 1, lit(0)), lit(BLOCK_SIZE)),
            get_block,
        )
        return F.slice(
            flatten(aggregate(blocks, array(array(initial)), scan_block)),
            2,
            size(items),
        )

    return evaluate_once(items, scan_array)
