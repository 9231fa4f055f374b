"""DuckDB reference queries for the expected output of ``jobs`` after all changes have been processed."""

from panelprep.functions.parsing_sql import amount
from panelprep.plans.countries_sql import records_with_country_codes
from panelprep.plans.etl_sql import VERSIONED_FEATURES
from panelprep.plans.features_sql import DISTINCT_CHANGES, feature_rows
from panelprep.plans.projects_sql import clean_records

FEATURE_HISTORY = (
    f"SELECT * EXCLUDE (gdp_row) FROM ({feature_rows(DISTINCT_CHANGES, 'change_no')})"
)

CURRENT_FEATURES = VERSIONED_FEATURES

DAILY_METRICS = f"""
SELECT changed_at::DATE AS day, count(*) AS changes, count(*) FILTER (code = '') AS unresolved,
    count(*) FILTER (code <> '' AND is_group) AS non_country,
    count(*) FILTER (code <> '' AND NOT is_group) AS accepted,
    count(*) FILTER (received_at::DATE > changed_at::DATE) AS late
FROM ({records_with_country_codes(DISTINCT_CHANGES)})
GROUP BY 1
"""

UNRESOLVED_NAMES = f"""
SELECT name AS countryname, count(*) AS changes,
    min(change_no) AS first_change_no, max(change_no) AS last_change_no
FROM ({records_with_country_codes(DISTINCT_CHANGES)})
WHERE code = '' AND name IS NOT NULL
GROUP BY 1
"""

COUNTRY_TOTALS = f"""
SELECT countrycode, count(*) AS projects, sum(target)::BIGINT AS closed,
    try_cast(sum(coalesce({amount("totalamt")}, 0)) AS BIGINT) AS total_amount
FROM (
    SELECT * FROM ({clean_records(DISTINCT_CHANGES, "change_no")})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY change_no DESC) = 1
)
GROUP BY 1
"""
