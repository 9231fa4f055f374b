"""DuckDB SQL equivalent of ``models.amount_regression``."""

from panelprep.plans.projects_sql import SECTOR_FEATURE_MATRIX

AMOUNT_REGRESSION = f"""
SELECT row_no, log_amount,
    level + coalesce(sum(shift * (log_amount - level)) OVER () / nullif(sum(shift * shift) OVER (), 0), 0) * shift
        AS predicted
FROM (
    SELECT row_no, ln(totalamt) AS log_amount, avg(log_amount) OVER (PARTITION BY sector) AS level,
        year - avg(year) OVER (PARTITION BY sector) AS shift
    FROM ({SECTOR_FEATURE_MATRIX})
    WHERE year IS NOT NULL AND totalamt > 0
)
"""
