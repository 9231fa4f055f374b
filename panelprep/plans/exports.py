"""Exports to files and tables. Each job reads back and returns its output to expose data loss or corruption."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelprep.functions.numbers import finite
from panelprep.operators.reshape import (
    pack_year_columns,
    split_by_years,
    find_year_columns,
)
from panelprep.sinks.catalog import Warehouse
from panelprep.sinks.files import GZIP, write_csv, write_json
from panelprep.sinks.table import Table
from panelprep.sources.files import read_csv, read_json
from panelprep.sources.inputs import Source, open_inputs
from panelprep.sources.schemas import COUNTRY_KEY, INDICATOR_KEY, ROW_NO, SHARD_YEARS
from panelprep.workspace import new_folder


def export_projects_csv(spark: SparkSession, source: Source, output: str) -> DataFrame:
    """Overwrite ``output`` with all project records as CSV. Null and ``''`` are both read back as null."""
    projects = open_inputs(spark, source)["projects"]
    write_csv(projects, output)
    return read_csv(spark, output, projects.schema, multi_line=True, lazy=True)


def export_projects_json(
    spark: SparkSession, source: Source, output: str, compression: str | None = GZIP
) -> DataFrame:
    """Overwrite ``output`` with all project records as JSON Lines with explicit nulls.

    Every line repeats all column names, so the files are compressed unless ``compression`` is None.
    """
    projects = open_inputs(spark, source)["projects"]
    write_json(projects, output, compression)
    return read_json(spark, output, projects.schema, lines=True)


def split_year_shards(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    target: Table | None = None,
) -> DataFrame:
    """Write GDP as three year-range shards and return their values in long format.

    The oldest shard is written as JSON and the newest as CSV, both in ``output``; the middle one overwrites ``target``.
    """
    gdp = open_inputs(spark, source)["gdp_wide"]
    # JSON and most databases do not support NaN or infinity.
    gdp = gdp.withColumns(
        {name: finite(name) for name in find_year_columns(gdp).values()}
    )
    oldest, middle, newest = split_by_years(gdp, [ROW_NO, *INDICATOR_KEY], SHARD_YEARS)
    shard_names = [f"{years[0]}_{years[-1]}" for years in SHARD_YEARS]
    output = output or new_folder(spark, "gdp-shards")
    json_path = f"{output}/gdp_{shard_names[0]}"
    csv_path = f"{output}/gdp_{shard_names[2]}"
    target = target or Warehouse.scratch(spark).table(f"gdp_{shard_names[1]}")

    write_json(oldest, json_path)
    target.overwrite(middle)
    if not target.exists():
        raise RuntimeError(f"{target.name} isn't listed after it was written")
    write_csv(newest, csv_path)

    stored_shards = (
        read_json(spark, json_path, oldest.schema, lines=True),
        target.read(),
        read_csv(spark, csv_path, newest.schema, multi_line=True),
    )
    unpivoted_shards = (
        pack_year_columns(shard, [ROW_NO, *COUNTRY_KEY], "value")
        .to_long()
        .select(lit(name).alias("shard"), "*")
        for name, shard in zip(shard_names, stored_shards)
    )
    # CSV cannot distinguish '' from null, so normalize '' to null in all shards for consistency.
    return reduce(DataFrame.unionByName, unpivoted_shards).replace(
        "", None, subset=list(COUNTRY_KEY)
    )
