"""DuckDB SQL equivalents of the reports in ``profiles``."""

from panelprep.functions.parsing_sql import amount, sector
from panelprep.plans.projects_sql import CLEAN_PROJECTS, STAGE_PROJECTS, TYPED_PROJECTS

HEAD_ROWS = """
SELECT (row_number() OVER (ORDER BY row_no) - 1)::INTEGER AS position,
    row_no, id, boardapprovaldate, board_approval_month, closingdate, totalamt, lendprojectcost
FROM projects
ORDER BY row_no
LIMIT 5
"""

AMOUNT_TOTALS = "\nUNION ALL".join(f"""
SELECT '{name}' AS column_name, count({amount(name)}) AS valid_rows,
    count(*) FILTER (coalesce({name}, '') = '') AS blank_rows,
    count(*) FILTER ({name} <> '' AND {amount(name)} IS NULL) AS malformed_rows,
    try_cast(sum({amount(name)}) AS BIGINT) AS total
FROM projects""" for name in ("totalamt", "lendprojectcost"))

LARGE_PROJECT_COUNTRIES = f"""
SELECT count(*) AS project_rows, count(DISTINCT official_country_name) AS country_names,
    count(DISTINCT country_code) AS country_codes
FROM ({STAGE_PROJECTS}) JOIN ({TYPED_PROJECTS}) USING (row_no)
WHERE amount > 1000000000
"""

SECTOR_VOCABULARY = """
SELECT row_number() OVER (ORDER BY sector1 NULLS LAST) - 1 AS position, sector1, count(*) AS project_rows
FROM projects
GROUP BY sector1
"""

SECTOR_PROFILE = f"""
WITH staged AS (
    SELECT *, {sector("sector1")} AS sector1_clean
    FROM projects SEMI JOIN ({STAGE_PROJECTS}) USING (row_no)
)""" + "\nUNION ALL".join(
    f"""
SELECT '{name}' AS column_name, count(*) - count({name}) AS null_count,
    100 * null_count / nullif(count(*), 0) AS null_percent,
    count(DISTINCT {name}) + least(null_count, 1) AS distinct_values
FROM staged"""
    for name in (
        "project_name",
        "lendinginstr",
        "sector1",
        "sector",
        "mjsector",
        "theme1",
        "sector1_clean",
    )
)

SECTOR_CLOSURE_RATES = f"""
SELECT sector1, nullif(year, '')::INTEGER // 10 * 10 AS decade,
    count(*) AS project_rows, sum(target)::BIGINT AS closed, avg(target) AS closed_share
FROM ({CLEAN_PROJECTS})
GROUP BY 1, 2
"""
