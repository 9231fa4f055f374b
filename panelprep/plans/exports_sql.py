"""DuckDB SQL for the expected round-trip results of the ``exports`` plans."""

from panelprep.plans.indicators_sql import cells

PROJECTS_FROM_CSV = (
    r"""SELECT row_no, nullif(COLUMNS(* EXCLUDE (row_no)), '') AS "\0" FROM projects"""
)

PROJECTS_FROM_JSON = "SELECT * FROM projects"

SPLIT_YEAR_SHARDS = f"""
SELECT CASE WHEN year <= '1980' THEN '1960_1980' WHEN year <= '2000' THEN '1981_2000' ELSE '2001_2017' END AS shard,
    row_no, nullif(country_name, '') AS country_name, nullif(country_code, '') AS country_code, year, value
FROM ({cells("gdp_wide")})
"""
