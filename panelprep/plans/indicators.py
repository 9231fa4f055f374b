"""Merge, clean and join yearly country indicators into panels.

Functions named ``*_series`` return the packed form that the other jobs build on.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from string import ascii_lowercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_repeat,
    col,
    collect_list,
    flatten,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    transform,
)

from panelprep.operators.dedup import first_per_key
from panelprep.operators.joins import exclude_listed, with_membership_flag
from panelprep.operators.ordering import collect_ordered_chunks, with_row_index
from panelprep.operators.profile import count_missing_cells
from panelprep.operators.reshape import (
    Series,
    build_filled_panel,
    pack_year_columns,
    join_shards,
    join_shards_all_matches,
    year_at,
)
from panelprep.plans.countries import country_groups
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.table import Table
from panelprep.sources.inputs import Inputs, Source, open_inputs, population_tables
from panelprep.sources.schemas import COUNTRY_KEY, INDICATOR_KEY, ROW_NO

# Optional panel measures beyond GDP (vvp) and population, mapped to their input tables.
SHARE_INDICATORS = {
    "rural_percent": "rural_wide",
    "electricity_percent": "electricity_wide",
}
STUDY_YEAR = 2016
CHUNK_POINTS = 1_000


def indicator_series(inputs: Inputs, table: str, measure: str) -> Series:
    """Pack each row of a wide indicator table, keeping its row number, country name and country code."""
    return pack_year_columns(inputs[table], [ROW_NO, *COUNTRY_KEY], measure)


def first_row_per_country(rows: DataFrame) -> DataFrame:
    """Deduplicate by country name and code, keeping the first row. Later duplicates are not used to fill its gaps."""
    return first_per_key(rows, COUNTRY_KEY, [ROW_NO])


def countries_gdp_series(inputs: Inputs) -> Series:
    """Return the GDP series as ``vvp``, excluding country groups. Duplicates are kept."""
    return indicator_series(inputs, "gdp_wide", "vvp").transform(
        exclude_listed, "country_name", country_groups(inputs)
    )


def population_series(inputs: Inputs) -> Series:
    """Build the population series by joining its shards, or from the single table if it is not sharded."""
    shards = [
        pack_year_columns(inputs[shard], [ROW_NO, *INDICATOR_KEY], "population")
        for shard in population_tables(inputs)
    ]
    return join_shards(shards, INDICATOR_KEY, ROW_NO)


def panel_series(
    inputs: Inputs, extra_measures: Mapping[str, str] | None = None
) -> Series:
    """Join gap-filled GDP, population and ``extra_measures`` for the countries present in every indicator."""
    population = population_series(inputs).transform(
        lambda rows: rows.select(ROW_NO, *COUNTRY_KEY, "population")
    )
    extra_series = [
        indicator_series(inputs, table, measure)
        for measure, table in (extra_measures or {}).items()
    ]
    panel = build_filled_panel(
        [countries_gdp_series(inputs), population, *extra_series], COUNTRY_KEY, ROW_NO
    )
    return panel.transform(
        lambda rows: rows.toDF("gdp_row", "countryname", "countrycode", *panel.measures)
    )


def unpivot_years(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot the population shards into one long-format table, converting string values to numbers."""
    inputs = open_inputs(spark, source)
    shards = (
        pack_year_columns(inputs[shard], [ROW_NO, *INDICATOR_KEY], "value").to_long()
        for shard in population_tables(inputs)
    )
    return reduce(DataFrame.unionByName, shards)


def stitched_population(spark: SparkSession, source: Source) -> DataFrame:
    """Return the panels' population input before imputation: all years for each key in the oldest shard."""
    return population_series(open_inputs(spark, source)).to_long()


def stitch_year_shards(
    spark: SparkSession, source: Source, wide: bool = False
) -> DataFrame:
    """Join the population shards, keeping every matching row combination, without imputation or deduplication.

    ``row_a``, ``row_b`` and ``row_c`` are the source row numbers in each shard, oldest first. Yearly values are
    returned in the ``cells`` array, or as one numeric column per year if ``wide`` is set.
    """
    inputs = open_inputs(spark, source)
    tables = {
        f"row_{letter}": inputs[name]
        for letter, name in zip(ascii_lowercase, population_tables(inputs))
    }
    shards = [
        pack_year_columns(
            df.withColumnRenamed(ROW_NO, row_col), [row_col, *INDICATOR_KEY], "cells"
        )
        for row_col, df in tables.items()
    ]
    joined = join_shards_all_matches(shards, INDICATOR_KEY).transform(
        DataFrame.select, *tables, *INDICATOR_KEY, "cells"
    )
    return joined.to_wide() if wide else joined.frame


def tidy_indicator(spark: SparkSession, source: Source) -> DataFrame:
    """Return deduplicated, gap-filled GDP by country and year, excluding country groups."""
    return (
        countries_gdp_series(open_inputs(spark, source))
        .transform(first_row_per_country)
        .filled()
        .to_long()
    )


def indicator_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Return gap-filled GDP and population by country and year."""
    return panel_series(open_inputs(spark, source)).to_long()


def four_indicator_panel(
    spark: SparkSession, source: Source, target: Table | None = None
) -> DataFrame:
    """Overwrite ``target`` with the panel of GDP, population, rural share and electricity access, and return it."""
    target = target or Warehouse.scratch(spark).table("indicator_panel")
    target.overwrite(
        panel_series(open_inputs(spark, source), SHARE_INDICATORS).to_long()
    )
    return target.read()


def year_cross_section(
    spark: SparkSession, source: Source, year: int = STUDY_YEAR
) -> DataFrame:
    """Return gap-filled population and GDP in ``year`` for each country name, with an ``is_country`` flag."""
    inputs = open_inputs(spark, source)

    def fill_and_select_year(series: Series) -> Series:
        # Drop the other years before shuffling by country name.
        named_series = series.transform(
            lambda rows: rows.select(ROW_NO, "country_name", *series.measures).dropna()
        )
        return named_series.filled().only([year])

    measures = [
        fill_and_select_year(population_series(inputs)),
        fill_and_select_year(indicator_series(inputs, "gdp_wide", "gdp")),
    ]
    panel_df = build_filled_panel(measures, ["country_name"], ROW_NO).to_long()
    flagged_df = with_membership_flag(
        panel_df, "country_name", country_groups(inputs), "is_group"
    )
    return flagged_df.select(
        "country_name", "population", "gdp", (~col("is_group")).alias("is_country")
    )


def indicator_countries(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct country name and code pairs in the population shards, indexed in sorted order."""
    inputs = open_inputs(spark, source)
    keys_df = reduce(
        DataFrame.unionByName,
        (inputs[shard].select(*COUNTRY_KEY) for shard in population_tables(inputs)),
    )
    return with_row_index(keys_df.distinct(), COUNTRY_KEY, "position")


def indicator_null_profile(
    spark: SparkSession, source: Source, tables: Sequence[str] = ()
) -> DataFrame:
    """Count missing values per year in the given wide indicator tables (all of them by default)."""
    inputs = open_inputs(spark, source)
    tables = tables or [
        "gdp_wide",
        *population_tables(inputs),
        *SHARE_INDICATORS.values(),
    ]
    profiles = (
        count_missing_cells(inputs[table]).select(lit(table).alias("table_name"), "*")
        for table in tables
    )
    return reduce(DataFrame.unionByName, profiles)


def country_series(spark: SparkSession, source: Source) -> DataFrame:
    """Collect each country name's non-null GDP values and their years into two year-ordered arrays for a line chart.

    Each name becomes one row, so its points must fit in memory. :func:`country_series_chunks` has no such limit.
    """
    gdp = indicator_series(open_inputs(spark, source), "gdp_wide", "cells")
    ordered_cells = sort_array(collect_list(struct(ROW_NO, "cells")))["cells"]
    grouped_df = (
        gdp.frame.dropna(subset="country_name")
        .groupBy("country_name")
        .agg(ordered_cells.alias("rows"))
    )

    year_indices = sequence(lit(0), lit(len(gdp.years) - 1))
    by_year = transform(
        year_indices, lambda i: array_compact(transform("rows", lambda cells: cells[i]))
    )
    years = transform(
        "by_year", lambda values, i: array_repeat(year_at(gdp.years, i), size(values))
    )
    arrays_df = grouped_df.withColumn("by_year", by_year).withColumns(
        {"years": flatten(years), "gdp": flatten("by_year")}
    )
    return arrays_df.select("country_name", size("gdp").alias("points"), "years", "gdp")


def country_series_chunks(
    spark: SparkSession, source: Source, chunk_points: int = CHUNK_POINTS
) -> DataFrame:
    """Return :func:`country_series` in numbered chunks of at most ``chunk_points`` to support series of any length.

    Concatenating a country name's chunks in order gives its full arrays. Names with only null values have no chunks.
    """
    gdp_df = indicator_series(open_inputs(spark, source), "gdp_wide", "value").to_long()
    points_df = gdp_df.dropna(subset=["country_name", "value"]).withColumn(
        "year", col("year").cast("int")
    )
    array_cols = {"years": "year", "gdp": "value"}
    chunks_df = collect_ordered_chunks(
        points_df, ["country_name"], ["year", ROW_NO], array_cols, chunk_points
    )
    return chunks_df.select(
        "country_name", "chunk", size("gdp").alias("points"), *array_cols
    )
