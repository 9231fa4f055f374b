"""DuckDB SQL equivalents of the ``indicators`` plans. These unpivot first and fill gaps with window functions."""

from panelprep.functions.parsing_sql import number
from panelprep.sources.schemas import (
    COUNTRY_KEY,
    INDICATOR_KEY,
    POPULATION_SHARDS,
    WIDE_TABLES,
)


def null_safe_join_condition(left: str, right: str, join_keys: tuple[str, ...]) -> str:
    """Build a null-safe equality condition on ``join_keys``."""
    return " AND ".join(
        f"{left}.{key} IS NOT DISTINCT FROM {right}.{key}" for key in join_keys
    )


def cells(wide_table: str) -> str:
    """Build a query that unpivots a wide table by year, with each cell's ``raw`` string and parsed ``value``."""
    return f"""
SELECT row_no, {", ".join(INDICATOR_KEY)}, header[2:] AS year, raw, {number("raw")} AS value
FROM (SELECT row_no, {", ".join(INDICATOR_KEY)}, COLUMNS('^y[0-9]+$')::VARCHAR FROM {wide_table})
UNPIVOT INCLUDE NULLS (raw FOR header IN (COLUMNS('^y[0-9]+$')))
"""


def first_row_per_key(wide_table: str, key: str = "country_name, country_code") -> str:
    """Build a subquery that deduplicates a wide table by ``key``, keeping the first row."""
    return f"(SELECT * FROM {wide_table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY row_no) = 1)"


def filled_cells(wide_table: str) -> str:
    """Build a query that unpivots a wide table and fills gaps forward, then backward, within each source row."""
    return f"""
SELECT row_no, country_name, country_code, year, coalesce(
    last_value(value IGNORE NULLS) OVER (PARTITION BY row_no ORDER BY year),
    last_value(value IGNORE NULLS) OVER (PARTITION BY row_no ORDER BY year DESC)
) AS value
FROM ({cells(wide_table)})
"""


def countries_only(wide_table: str) -> str:
    """Build a subquery that keeps the first row per country name and code, excluding country groups."""
    return f"(SELECT * FROM {first_row_per_key(wide_table)} ANTI JOIN non_countries USING (country_name))"


# The joined shards, including duplicates, numbered in source row order.
ALL_STITCHED_ROWS = f"""(
SELECT row_number() OVER (ORDER BY a.row_no, b.row_no, c.row_no) AS row_no,
    a.row_no AS row_a, b.row_no AS row_b, c.row_no AS row_c,
    {", ".join(f"a.{name}" for name in INDICATOR_KEY)}, COLUMNS('^y[0-9]+$')
FROM population_1960_1980 a
LEFT JOIN (population_1981_2000 b LEFT JOIN population_2001_2017 c ON {null_safe_join_condition("b", "c", INDICATOR_KEY)})
    ON {null_safe_join_condition("a", "b", INDICATOR_KEY)}
)"""

_FIRST_STITCHED_ROWS = f"""(
SELECT * REPLACE (row_a AS row_no) FROM {first_row_per_key(ALL_STITCHED_ROWS, ", ".join(INDICATOR_KEY))}
)"""

STITCHED_POPULATION = f"SELECT * EXCLUDE (raw) RENAME (value AS population) FROM ({cells(_FIRST_STITCHED_ROWS)})"

STITCH_YEAR_SHARDS = f"""
SELECT row_a, row_b, row_c, {", ".join(INDICATOR_KEY)}, cells
FROM {ALL_STITCHED_ROWS}
JOIN (SELECT row_no, list(value ORDER BY year) AS cells FROM ({cells(ALL_STITCHED_ROWS)}) GROUP BY ALL) USING (row_no)
"""

UNPIVOT_YEARS = "\nUNION ALL\n".join(
    f"SELECT * EXCLUDE (raw) FROM ({cells(shard)})" for shard in POPULATION_SHARDS
)

TIDY_INDICATOR = (
    f"SELECT * RENAME (value AS vvp) FROM ({filled_cells(countries_only('gdp_wide'))})"
)

INDICATOR_PANEL = f"""
SELECT g.row_no AS gdp_row, g.country_name AS countryname, g.country_code AS countrycode, g.year, g.vvp,
    p.value AS population
FROM ({TIDY_INDICATOR}) g
JOIN ({filled_cells(countries_only(ALL_STITCHED_ROWS))}) p ON {null_safe_join_condition("g", "p", (*COUNTRY_KEY, "year"))}
"""

FOUR_INDICATOR_PANEL = f"""
SELECT p.* EXCLUDE (country_name, country_code), r.value AS rural_percent, e.value AS electricity_percent
FROM (SELECT *, countryname AS country_name, countrycode AS country_code FROM ({INDICATOR_PANEL})) p
JOIN ({filled_cells(countries_only("rural_wide"))}) r ON {null_safe_join_condition("p", "r", (*COUNTRY_KEY, "year"))}
JOIN ({filled_cells(countries_only("electricity_wide"))}) e ON {null_safe_join_condition("p", "e", (*COUNTRY_KEY, "year"))}
"""

YEAR_CROSS_SECTION = f"""
SELECT country_name, p.value AS population, g.value AS gdp, country_name NOT IN (FROM non_countries) AS is_country
FROM ({filled_cells(first_row_per_key("gdp_wide", "country_name"))}) g
JOIN ({filled_cells(first_row_per_key(ALL_STITCHED_ROWS, "country_name"))}) p USING (country_name, year)
WHERE year = '2016'
"""

INDICATOR_COUNTRIES = f"""
SELECT row_number() OVER (ORDER BY country_name NULLS LAST, country_code NULLS LAST) - 1 AS position, *
FROM ({" UNION ".join(f"SELECT country_name, country_code FROM {shard}" for shard in POPULATION_SHARDS)})
"""

INDICATOR_NULL_PROFILE = "\nUNION ALL".join(f"""
SELECT '{table}' AS table_name, year, count(row_no) AS row_count, row_count - count(raw) AS null_count,
    row_count - count(value) AS missing_count, 100 * missing_count / nullif(row_count, 0) AS missing_percent
FROM (SELECT column_name[2:] AS year FROM (DESCRIBE {table}) WHERE column_name SIMILAR TO 'y[0-9]+')
LEFT JOIN ({cells(table)}) USING (year)
GROUP BY year""" for table in WIDE_TABLES)

COUNTRY_SERIES = f"""
SELECT country_name, count(value)::INTEGER AS points,
    coalesce(list(year::INTEGER ORDER BY year, row_no) FILTER (value IS NOT NULL), []) AS years,
    coalesce(list(value ORDER BY year, row_no) FILTER (value IS NOT NULL), []) AS gdp
FROM ({cells("gdp_wide")})
WHERE country_name IS NOT NULL
GROUP BY 1
"""

COUNTRY_SERIES_CHUNKS = f"""
SELECT country_name, place // 1000 AS chunk, count(*)::INTEGER AS points, list(year::INTEGER ORDER BY place) AS years,
    list(value ORDER BY place) AS gdp
FROM (
    SELECT *, row_number() OVER (PARTITION BY country_name ORDER BY year, row_no) - 1 AS place
    FROM ({cells("gdp_wide")})
    WHERE country_name IS NOT NULL AND value IS NOT NULL
)
GROUP BY country_name, chunk
"""
