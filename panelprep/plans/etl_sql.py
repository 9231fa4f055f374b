"""DuckDB SQL for the expected results of the ``etl`` loads and their ``rehearsals``, excluding serial ids."""

from panelprep.functions.parsing_sql import amount
from panelprep.plans.features_sql import (
    DISTINCT_CHANGES,
    FEATURE_COLUMNS,
    LATEST_CHANGES,
    LATEST_PROJECTS,
    PROJECT_FEATURES,
    feature_rows,
    latest_feature_rows,
)
from panelprep.plans.indicators_sql import (
    FOUR_INDICATOR_PANEL,
    INDICATOR_PANEL,
    null_safe_join_condition,
)
from panelprep.plans.projects_sql import CLEAN_PROJECTS

_STORED_COLUMNS = ", ".join(["project_id_alt", *FEATURE_COLUMNS])

FEATURES_APPENDED_TWICE = f"""
WITH one_run AS (
    SELECT row_number() OVER (ORDER BY row_no, gdp_row) - 1 AS index, * EXCLUDE (row_no, gdp_row)
    FROM ({feature_rows("projects", "row_no")})
)
SELECT * FROM one_run UNION ALL SELECT * FROM one_run
"""

UPSERTED_FEATURES = f"SELECT {_STORED_COLUMNS} FROM ({LATEST_PROJECTS})"

VERSIONED_FEATURES = f"""
WITH changed AS (SELECT {_STORED_COLUMNS}, change_no FROM ({LATEST_CHANGES}))
SELECT * FROM changed
UNION ALL
SELECT {_STORED_COLUMNS}, NULL FROM ({LATEST_PROJECTS}) ANTI JOIN changed USING (project_id_alt)
"""

REFRESHED_FEATURES = f"SELECT {_STORED_COLUMNS} FROM ({VERSIONED_FEATURES})"

EXTENDED_FEATURES = f"""
SELECT * REPLACE ({amount("totalamt")} AS totalamt)
FROM (
    SELECT {_STORED_COLUMNS}, rural_percent, electricity_percent
    FROM ({latest_feature_rows("projects", "row_no", FOUR_INDICATOR_PANEL)})
)
"""

MIGRATED_FEATURES = f"""
WITH loaded AS ({UPSERTED_FEATURES}), changed AS (
    SELECT {_STORED_COLUMNS}, rural_percent, electricity_percent
    FROM ({latest_feature_rows(DISTINCT_CHANGES, "change_no", FOUR_INDICATOR_PANEL)})
), migrated AS (
    SELECT l.*, p.rural_percent, p.electricity_percent
    FROM loaded l LEFT JOIN ({FOUR_INDICATOR_PANEL}) p ON {null_safe_join_condition("l", "p", ("countryname", "countrycode", "year"))}
)
SELECT * REPLACE ({amount("totalamt")} AS totalamt), project_id_alt NOT IN (SELECT project_id_alt FROM loaded) AS is_new
FROM (SELECT * FROM changed UNION ALL SELECT * FROM migrated ANTI JOIN changed USING (project_id_alt))
"""

RUN_METRICS = f"""
WITH clean AS ({CLEAN_PROJECTS}), panel AS ({INDICATOR_PANEL})
SELECT (SELECT count(*) FROM projects) AS input_rows,
    (SELECT count(*) FROM clean) AS clean_rows,
    (SELECT count(*) FROM panel) AS panel_rows,
    (SELECT count(*) FROM clean WHERE countrycode IS NULL) AS project_null_codes,
    (SELECT count(*) FROM panel WHERE countrycode IS NULL) AS panel_null_codes,
    (SELECT count(*) FROM ({PROJECT_FEATURES})) AS output_rows,
    11 AS output_columns
"""

TABLE_LIFECYCLE = f"""
WITH loaded AS (SELECT count(DISTINCT id) AS ids FROM ({CLEAN_PROJECTS}))
SELECT 1 AS step, 'create' AS action, true AS listed, 0::BIGINT AS row_count, 12 AS column_count
UNION ALL SELECT 2, 'load', true, ids, 12 FROM loaded
UNION ALL SELECT 3, 'create_again', true, ids, 12 FROM loaded
UNION ALL SELECT 4, 'drop', false, NULL, NULL
"""

OVERWRITTEN_RECORDS = """
SELECT change_no, id, countryname, boardapprovaldate, closingdate, totalamt, sector1 FROM project_updates
"""
