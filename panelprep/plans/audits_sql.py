"""DuckDB SQL reference implementation of ``audits``."""

from panelprep.functions.parsing_sql import amount, instant, year_label
from panelprep.plans.countries_sql import records_with_country_codes
from panelprep.plans.indicators_sql import INDICATOR_PANEL, cells
from panelprep.sources.schemas import INDICATOR_KEY, SCHEMAS

_PARSERS = {
    "boardapprovaldate": instant,
    "closingdate": instant,
    "totalamt": amount,
    "lendprojectcost": amount,
}
_KEY = ", ".join(INDICATOR_KEY)

MALFORMED_VALUES = "\nUNION ALL".join(
    [
        f"""
SELECT 'projects' AS table_name, row_no, '{name}' AS column_name, {name} AS raw_value
FROM projects WHERE {name} <> '' AND {parse(name)} IS NULL"""
        for name, parse in _PARSERS.items()
    ]
    + [
        f"\nSELECT '{shard}', row_no, 'y' || year, raw FROM ({cells(shard)}) WHERE raw <> '' AND value IS NULL"
        for shard in ("population_1960_1980", "population_1981_2000")
    ]
)

DUPLICATE_PROJECT_IDS = f"""
SELECT id, count(*) AS copies, count(DISTINCT [{", ".join(SCHEMAS["projects"].names[1:])}]) AS versions,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no,
    count({instant("closingdate")}) BETWEEN 1 AND count(*) - 1 AS label_conflict
FROM projects
WHERE id IS NOT NULL
GROUP BY id
HAVING count(*) > 1
"""

SHARD_KEY_AUDIT = f"""
SELECT {_KEY},
    count(*) FILTER (shard = 'a') AS rows_a, count(*) FILTER (shard = 'b') AS rows_b,
    count(*) FILTER (shard = 'c') AS rows_c,
    CASE WHEN rows_b = 0 THEN rows_a ELSE rows_a * rows_b * greatest(rows_c, 1) END AS stitched_rows,
    rows_a = 0 OR (rows_b = 0 AND rows_c > 0) AS loses_rows
FROM (
    SELECT {_KEY}, 'a' AS shard FROM population_1960_1980
    UNION ALL SELECT {_KEY}, 'b' FROM population_1981_2000
    UNION ALL SELECT {_KEY}, 'c' FROM population_2001_2017
)
GROUP BY {_KEY}
HAVING NOT (rows_a = 1 AND rows_b = 1 AND rows_c = 1)
"""

JOIN_COVERAGE = f"""
WITH panel AS (
    SELECT countrycode AS code, year, bool_or(vvp IS NOT NULL AND population IS NOT NULL) AS has_both
    FROM ({INDICATOR_PANEL})
    GROUP BY 1, 2
)
SELECT code AS countrycode,
    CASE WHEN name IS NULL THEN 'no_name' WHEN code = '' THEN 'unresolved' WHEN is_group THEN 'non_country'
        WHEN year = '' THEN 'no_year' WHEN year NOT BETWEEN '1960' AND '2017' THEN 'year_out_of_range'
        WHEN has_both IS NULL THEN 'not_in_panel' WHEN has_both THEN 'complete' ELSE 'missing_value'
    END AS outcome,
    count(*) AS project_rows
FROM (SELECT *, {year_label("boardapprovaldate")} AS year FROM ({records_with_country_codes("projects")}))
LEFT JOIN panel USING (code, year)
GROUP BY 1, 2
"""
