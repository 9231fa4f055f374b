"""DuckDB SQL equivalents of the ``features`` plans."""

from panelprep.functions.parsing_sql import amount
from panelprep.plans.indicators_sql import INDICATOR_PANEL
from panelprep.plans.projects_sql import STAGE_PROJECTS, TYPED_PROJECTS, clean_records

DISTINCT_CHANGES = "(SELECT DISTINCT * FROM project_updates)"
FEATURE_COLUMNS = (
    "countryname_off",
    "countryname",
    "countrycode",
    "sector1",
    "year",
    "year_close",
    "totalamt",
    "vvp",
    "population",
    "target",
)


def feature_rows(table: str, position: str, panel: str = INDICATOR_PANEL) -> str:
    """Build a query that left-joins the cleaned records of ``table`` to ``panel`` on country code and year."""
    return f"""
SELECT r.* RENAME (countryname AS countryname_off), p.* EXCLUDE (countrycode, year)
FROM ({clean_records(table, position)}) r LEFT JOIN ({panel}) p ON p.countrycode = r.countrycode AND p.year = r.year
"""


def latest_feature_rows(table: str, position: str, panel: str = INDICATOR_PANEL) -> str:
    """Build a query that deduplicates :func:`feature_rows`, keeping the latest row for each id."""
    return f"""
SELECT * RENAME (id AS project_id_alt)
FROM ({feature_rows(table, position, panel)})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY {position} DESC, gdp_row DESC) = 1
"""


LATEST_PROJECTS = latest_feature_rows("projects", "row_no")
LATEST_CHANGES = latest_feature_rows(DISTINCT_CHANGES, "change_no")

PROJECT_FEATURES = (
    f"SELECT * EXCLUDE (gdp_row) FROM ({feature_rows('projects', 'row_no')})"
)

PROJECT_AMOUNTS = f"""
SELECT row_no, id, official_country_name AS countryname_x, country_code AS countrycode, amount AS totalamt,
    coalesce(approvalyear::VARCHAR, '') AS year, p.countryname AS countryname_y, vvp AS gdp, population
FROM ({STAGE_PROJECTS})
JOIN ({TYPED_PROJECTS}) USING (row_no)
LEFT JOIN ({INDICATOR_PANEL}) p ON p.countrycode = country_code AND p.year = approvalyear::VARCHAR
"""

COUNTRY_YEAR_PROJECTS = f"SELECT * FROM ({PROJECT_AMOUNTS}) WHERE year = '2017' AND countryname_y = 'Vasthune'"

COUNTRY_YEAR_LENDING = f"""
SELECT countrycode, year, count(*) AS projects, sum(target)::BIGINT AS closed,
    try_cast(sum({amount("totalamt")}) AS BIGINT) AS total_amount, vvp, population,
    total_amount / nullif(vvp, 0) AS share_of_gdp, total_amount / nullif(population, 0) AS amount_per_head
FROM ({LATEST_PROJECTS})
WHERE year <> ''
GROUP BY countrycode, year, vvp, population
"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN later.{name} IS DISTINCT FROM earlier.{name} THEN '{name}' END"
    for name in sorted(FEATURE_COLUMNS)
)

UPSERT_CHANGE_REPORT = f"""
SELECT project_id_alt,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
    CASE WHEN is_new THEN '' ELSE differing END AS changed_columns, change_no
FROM (
    SELECT project_id_alt, change_no, earlier.row_no IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMNS}) AS differing
    FROM ({LATEST_CHANGES}) later LEFT JOIN ({LATEST_PROJECTS}) earlier USING (project_id_alt)
)
"""
