"""DuckDB SQL equivalents of the reports in ``projects``."""

from panelprep.functions.parsing_sql import (
    amount,
    first_list_item,
    instant,
    sector,
    year_label,
)
from panelprep.plans.countries_sql import records_with_country_codes
from panelprep.sources.schemas import SCHEMAS


def clean_records(table: str, position: str) -> str:
    """Build SQL that cleans and labels the records in ``table``."""
    return f"""
SELECT {position}, coalesce(id, '') AS id, name AS countryname,
    CASE WHEN sector1 IS NULL THEN '' ELSE {sector("sector1")} END AS sector1,
    code AS countrycode, coalesce(totalamt, '') AS totalamt,
    {year_label("boardapprovaldate")} AS year, {year_label("closingdate")} AS year_close,
    (year_close <> '')::INTEGER AS target
FROM ({records_with_country_codes(table)})
WHERE code <> '' AND NOT is_group
"""


CLEAN_PROJECTS = clean_records("projects", "row_no")

TYPED_PROJECTS = f"""
SELECT row_no, {first_list_item("countryname")} AS country,
    {instant("boardapprovaldate")} AS approved_at, {instant("closingdate")} AS closed_at,
    year(approved_at)::INTEGER AS year,
    {amount("totalamt")} AS amount, {amount("lendprojectcost")} AS cost, {sector("sector1")} AS sector
FROM projects
"""

DEDUP_KEEP_FIRST = """
SELECT row_no, id, countryname, boardapprovaldate, closingdate, totalamt, sector1,
    count(*) OVER (PARTITION BY id) AS copies
FROM projects
QUALIFY row_number() OVER (PARTITION BY id ORDER BY row_no) = 1
"""

PRUNE_SPARSE_COLUMNS = "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name, {position} AS position, count(*) - count({name}) AS null_count,
    100 * null_count / nullif(count(*), 0) AS null_percent, 5 * null_count <= count(*) AS kept
FROM projects""" for position, name in enumerate(SCHEMAS["projects"].names[1:], start=1)
)

STAGE_PROJECTS = f"""
SELECT row_no, id, name AS official_country_name, code AS country_code,
    year(approved_at)::INTEGER AS approvalyear, day(approved_at)::INTEGER AS approvalday,
    isodow(approved_at)::INTEGER - 1 AS approvalweekday,
    year(closed_at)::INTEGER AS closingyear, day(closed_at)::INTEGER AS closingday,
    isodow(closed_at)::INTEGER - 1 AS closingweekday
FROM ({records_with_country_codes("projects")}) JOIN ({TYPED_PROJECTS}) USING (row_no)
WHERE code <> ''
"""

SECTOR_FEATURE_MATRIX = f"""
WITH staged AS (
    SELECT row_no, amount AS totalamt, year, sector
    FROM ({TYPED_PROJECTS}) JOIN ({STAGE_PROJECTS}) USING (row_no)
)
SELECT row_no, totalamt, year, sector,
    [(category IS NOT DISTINCT FROM sector)::INTEGER FOR category IN categories] AS dummies
FROM (SELECT *, (SELECT list_sort(list_distinct(list(sector))) FROM staged) AS categories FROM staged)
"""
