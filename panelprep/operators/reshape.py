"""Reshape indicator tables between wide (a column per year), packed (an array per measure) and long formats.

Data stays packed for as long as possible. That format has one row per country, so deduplication and joins
shuffle the country's name and code once instead of once per year.
"""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import StringType

from panelprep.functions.columns import ColumnOrName, quote_identifiers, column, quoted
from panelprep.functions.numbers import finite, parse_number
from panelprep.functions.series import fill_forward_backward
from panelprep.operators.dedup import join_first_per_key
from panelprep.operators.joins import lookup_join

YEAR_COLUMN_PATTERN = re.compile(r"y?([1-9][0-9]{3})")


def find_year_columns(wide_df: DataFrame) -> dict[int, str]:
    """Map each year to its column name, such as ``1960`` or ``y1960``, in ascending order."""
    matches = (YEAR_COLUMN_PATTERN.fullmatch(name) for name in wide_df.columns)
    return dict(sorted((int(match[1]), match[0]) for match in matches if match))


def get_raw_cells_and_parser(
    wide_df: DataFrame,
) -> tuple[Column, Callable[[Column], Column]]:
    """Return the year columns as an array of raw values, and a parser that converts one to a number or null."""
    year_columns = find_year_columns(wide_df).values()
    if not year_columns:
        raise ValueError(f"No year columns among {wide_df.columns}")
    has_strings = any(
        isinstance(wide_df.schema[name].dataType, StringType) for name in year_columns
    )
    casts = ", ".join(
        f"cast({quoted(name)} AS {'string' if has_strings else 'double'})"
        for name in year_columns
    )
    return expr(f"array({casts})"), parse_number if has_strings else finite


def year_at(years: Sequence[int], position: ColumnOrName) -> Column:
    """Return the year at the zero-based ``position`` in ``years``."""
    return get(_int_array(years), column(position))


def year_label_at(years: Sequence[int], position: ColumnOrName) -> Column:
    """Return :func:`year_at` as a string."""
    return get(_int_array(years).cast("array<string>"), column(position))


@dataclass(frozen=True)
class Series:
    """A packed table: each of ``measures`` is an array column of ``frame`` with one double per year."""

    frame: DataFrame
    years: tuple[int, ...]
    measures: tuple[str, ...]

    def transform(self, func: Callable[..., DataFrame], *args) -> "Series":
        """Apply ``func(frame, *args)``, which must preserve the measure columns."""
        return replace(self, frame=func(self.frame, *args))

    def filled(self) -> "Series":
        """Forward-fill and then backward-fill nulls within each row."""
        filled_columns = {
            measure: fill_forward_backward(measure) for measure in self.measures
        }
        return replace(self, frame=self.frame.withColumns(filled_columns))

    def only(self, years: Sequence[int]) -> "Series":
        """Filter each measure to the given years."""
        filtered_columns = {
            measure: _select_year_cells(col(measure), self.years, years)
            for measure in self.measures
        }
        return replace(
            self, frame=self.frame.withColumns(filtered_columns), years=tuple(years)
        )

    def position_of(self, year: ColumnOrName) -> Column:
        """Return the array index of a numeric or string year, or null if the series doesn't cover it."""
        index_by_year = {yr: index for index, yr in enumerate(self.years)}
        span = range(self.years[0], self.years[-1] + 1)
        return get(
            _int_array([index_by_year.get(yr) for yr in span]),
            column(year).try_cast("int") - span.start,
        )

    def to_long(self) -> DataFrame:
        """Explode to one row per input row and year, keeping nulls. The year is a string and measures are doubles."""
        id_columns = quote_identifiers(
            name for name in self.frame.columns if name not in self.measures
        )
        year_labels = _int_array(self.years).cast("array<string>")
        exploded = self.frame.select(
            "*", posexplode(year_labels).alias("_position", "year")
        )
        return exploded.select(
            *id_columns,
            "year",
            *(get(name, "_position").alias(name) for name in self.measures),
        )

    def to_wide(self) -> DataFrame:
        """Expand the single measure into one numeric column per year, named like ``y1960``."""
        (measure,) = self.measures
        year_columns = {
            f"y{year}": get(measure, index) for index, year in enumerate(self.years)
        }
        return self.frame.withColumns(year_columns).drop(measure)


def pack_year_columns(
    wide_df: DataFrame, id_columns: Sequence[str], measure: str
) -> Series:
    """Keep ``id_columns`` and pack the year columns, parsed as numbers, into the array column ``measure``."""
    raw_cells, parse = get_raw_cells_and_parser(wide_df)
    packed = wide_df.select(
        *quote_identifiers(id_columns), F.transform(raw_cells, parse).alias(measure)
    )
    return Series(packed, tuple(find_year_columns(wide_df)), (measure,))


def split_by_years(
    wide_df: DataFrame, id_columns: Sequence[str], spans: Sequence[range]
) -> list[DataFrame]:
    """Split a wide table into one shard per year range, each keeping all rows and the ``id_columns``."""
    columns = find_year_columns(wide_df)
    return [
        wide_df.select(
            *quote_identifiers(
                [*id_columns, *(columns[year] for year in columns if year in span)]
            )
        )
        for span in spans
    ]


def join_shards(shards: Sequence[Series], keys: Sequence[str], order_by: str) -> Series:
    """Join the shards of one measure, given oldest first, into one row per key of the first shard.

    Each shard is deduplicated to its first row per key. As with chained left joins, a key missing from one shard
    gets nulls for that shard and all later ones. ``order_by`` keeps its value from the first shard.
    """
    (measure,), years = shards[0].measures, _concat_shard_years(shards)
    shard_dfs = {f"_shard_{index}": shard.frame for index, shard in enumerate(shards)}
    all_matched, arrays = lit(True), []
    for name, shard in zip(shard_dfs, shards):
        all_matched &= col(name).isNotNull()
        arrays.append(when(all_matched, col(name)[measure]).otherwise(_gaps(shard)))

    first_shard = col("_shard_0")
    joined = join_first_per_key(shard_dfs, keys, order_by).where(
        first_shard.isNotNull()
    )
    packed = joined.select(
        first_shard[order_by].alias(order_by),
        *quote_identifiers(keys),
        concat(*arrays).alias(measure),
    )
    return Series(packed, years, (measure,))


def join_shards_all_matches(shards: Sequence[Series], keys: Sequence[str]) -> Series:
    """Like :func:`join_shards` but without deduplication, so duplicate keys fan out to every combination of rows.

    The joins are null-safe. The shards' other columns must have distinct names, and are null from the first
    unmatched shard onward.
    """
    (measure,), years = shards[0].measures, _concat_shard_years(shards)
    shards_by_column = {f"_cells_{index}": shard for index, shard in enumerate(shards)}
    shard_dfs = [
        shard.frame.withColumnRenamed(measure, name)
        for name, shard in shards_by_column.items()
    ]
    joined = reduce(
        lambda acc, df: lookup_join(df, acc, keys, "left"), reversed(shard_dfs)
    )
    values = concat(
        *(coalesce(name, _gaps(shard)) for name, shard in shards_by_column.items())
    )
    return Series(
        joined.withColumn(measure, values).drop(*shards_by_column), years, (measure,)
    )


def build_filled_panel(
    indicators: Sequence[Series], keys: Sequence[str], order_by: str
) -> Series:
    """Join the indicators on their common keys and years, using each one's first row per key with nulls filled.

    Nulls are filled before the years are filtered. ``order_by`` keeps its value from the first indicator.
    """
    by_measure: Mapping[str, Series] = {
        measure: series for series in indicators for measure in series.measures
    }
    years = tuple(
        sorted(set.intersection(*(set(series.years) for series in indicators)))
    )
    if not years:
        raise ValueError("The indicators have no year in common")

    joined = join_first_per_key(
        {name: series.frame for name, series in by_measure.items()}, keys, order_by
    )
    filled_columns = [
        _select_year_cells(
            fill_forward_backward(col(name)[name]), series.years, years
        ).alias(name)
        for name, series in by_measure.items()
    ]
    order_column = col(indicators[0].measures[0])[order_by].alias(order_by)
    panel = joined.dropna(subset=list(by_measure)).select(
        order_column, *quote_identifiers(keys), *filled_columns
    )
    return Series(panel, years, tuple(by_measure))


def _concat_shard_years(shards: Sequence[Series]) -> tuple[int, ...]:
    years = tuple(year for shard in shards for year in shard.years)
    if list(years) != sorted(set(years)):
        raise ValueError("Shards must come oldest first and must not overlap")
    return years


def _gaps(shard: Series) -> Column:
    return array_repeat(lit(None).cast("double"), len(shard.years))


def _select_year_cells(
    cells: Column, years: Sequence[int], selected_years: Sequence[int]
) -> Column:
    if missing := sorted(set(selected_years) - set(years)):
        raise ValueError(f"The series doesn't cover {missing}")
    if tuple(selected_years) == tuple(years):
        return cells
    return F.filter(
        cells,
        lambda _, index: index.isin([years.index(year) for year in selected_years]),
    )


def _int_array(values: Sequence[int | None]) -> Column:
    return expr(
        f"array({', '.join('NULL' if value is None else str(value) for value in values)})"
    )
