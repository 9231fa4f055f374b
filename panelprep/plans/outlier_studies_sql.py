"""DuckDB SQL equivalents of the exact (non-approximate) reports in ``outlier_studies``."""

from panelprep.plans.indicators_sql import INDICATOR_PANEL, YEAR_CROSS_SECTION
from panelprep.plans.projects_sql import TYPED_PROJECTS


def with_fences_sql(query: str, value_column: str, partition_by: str) -> str:
    """Build SQL that adds per-group Tukey fences and an ``outside`` flag for ``value_column`` to ``query``."""
    return f"""(
SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    coalesce({value_column} < lower_fence OR {value_column} > upper_fence, false) AS outside
FROM (
    SELECT *, quantile_cont({value_column}::DOUBLE, 0.25) OVER (PARTITION BY {partition_by}) AS q1,
        quantile_cont({value_column}::DOUBLE, 0.75) OVER (PARTITION BY {partition_by}) AS q3
    FROM ({query})
))"""


_STUDY_VALUES = f"""
SELECT unnest(CASE WHEN is_country THEN ['all', 'countries'] ELSE ['all'] END) AS scope, *
FROM (SELECT *, unnest(['population', 'gdp']) AS measure, unnest([population, gdp]) AS value
    FROM ({YEAR_CROSS_SECTION}))
"""
_FENCED_STUDY_VALUES = with_fences_sql(_STUDY_VALUES, "value", "scope, measure")

TUKEY_OUTLIERS = f"""
SELECT scope, measure, country_name, value, lower_fence, upper_fence
FROM {_FENCED_STUDY_VALUES}
WHERE outside AND NOT (scope = 'all' AND measure = 'gdp')
"""

BOX_SUMMARY = f"""
SELECT scope, measure, count(value) AS n, min(q1) AS q1, quantile_cont(value, 0.5) AS median, min(q3) AS q3,
    min(value) FILTER (NOT outside) AS whisker_low, max(value) FILTER (NOT outside) AS whisker_high,
    count(*) FILTER (outside) AS outliers
FROM (VALUES ('all', 'population'), ('all', 'gdp'), ('countries', 'population'), ('countries', 'gdp'))
    boxes(scope, measure)
LEFT JOIN {_FENCED_STUDY_VALUES} USING (scope, measure)
GROUP BY 1, 2
"""

OUTLIERS_INTERSECT = f"""
SELECT country_name, population, gdp FROM {_FENCED_STUDY_VALUES} WHERE outside AND scope = 'countries'
GROUP BY ALL HAVING count(*) = 2
"""

OUTLIERS_EXCEPT = f"""
SELECT country_name, min(measure) AS only_in, population, gdp FROM {_FENCED_STUDY_VALUES} WHERE outside AND scope = 'countries'
GROUP BY ALL HAVING count(*) = 1
"""

CROSS_SECTION_WITHOUT_GIANTS = f"""
SELECT country_name, population, gdp FROM ({YEAR_CROSS_SECTION})
WHERE is_country AND country_name NOT IN ('Kelthavia', 'Orrimandy', 'Vasthune')
"""

BIVARIATE_OUTLIERS = f"""
SELECT country_name,
    CASE WHEN isfinite(slope) AND max(abs(residual)) OVER () > 1e-14 * max(abs(y) + abs(slope * x)) OVER ()
        THEN sqrt((x - avg(x) OVER ()) ** 2 / var_samp(x) OVER () + residual ** 2 / var_samp(residual) OVER ())
    END AS distance,
    coalesce(distance > 3, false) AS is_outlier
FROM (
    SELECT country_name, population AS x, gdp AS y, regr_slope(gdp, population) OVER () AS slope,
        gdp - regr_intercept(gdp, population) OVER () - slope * population AS residual
    FROM ({YEAR_CROSS_SECTION})
    WHERE is_country AND population IS NOT NULL AND gdp IS NOT NULL
)
"""

_PANEL_VALUES = f"""
SELECT *, unnest(['gdp', 'population']) AS measure, unnest([vvp, population]) AS value FROM ({INDICATOR_PANEL})
"""

YEARLY_OUTLIERS = f"""
SELECT gdp_row, countryname, countrycode,
    (count(*) FILTER (measure = 'gdp'))::INTEGER AS gdp_years,
    (count(*) FILTER (measure = 'population'))::INTEGER AS population_years,
    (count(*) - count(DISTINCT year))::INTEGER AS both_years, min(year) AS first_year, max(year) AS last_year
FROM {with_fences_sql(_PANEL_VALUES, "value", "year, measure")}
WHERE outside
GROUP BY 1, 2, 3
"""

AMOUNT_QUARTILES = "\nUNION ALL".join(f"""
SELECT '{measure}' AS measure, count({measure}) AS n, quantile_cont({measure}::DOUBLE, 0.25) AS q1,
    quantile_cont({measure}::DOUBLE, 0.5) AS median, quantile_cont({measure}::DOUBLE, 0.75) AS q3, q3 - q1 AS iqr
FROM ({TYPED_PROJECTS})""" for measure in ("amount", "cost"))

SECTOR_AMOUNT_OUTLIERS = f"""
SELECT row_no, sector, amount, lower_fence, upper_fence
FROM {with_fences_sql(TYPED_PROJECTS, "amount", "sector")}
WHERE outside
"""

TUKEY_TRIM_UNTIL_STABLE = f"""
WITH RECURSIVE remaining AS (
    SELECT sector, amount, 0 AS trims FROM ({TYPED_PROJECTS}) WHERE amount IS NOT NULL
    UNION ALL
    SELECT sector, amount, trims + 1
    FROM {with_fences_sql("SELECT * FROM remaining", "amount", "sector")}
    QUALIFY bool_or(outside) OVER (PARTITION BY sector) AND NOT outside
)
SELECT sector, max(n) AS n_start, min(n) AS n_left, max(trims) AS rounds,
    arg_max(lower_fence, trims) AS lower_fence, arg_max(upper_fence, trims) AS upper_fence
FROM (
    SELECT sector, trims, lower_fence, upper_fence, count(*) AS n
    FROM {with_fences_sql("SELECT * FROM remaining", "amount", "sector, trims")}
    GROUP BY ALL
)
GROUP BY sector
"""

ZSCORE_OUTLIERS = f"""
SELECT row_no, year, amount,
    (amount - avg(amount) OVER in_year) / nullif(stddev_samp(amount) OVER in_year, 0) AS z
FROM ({TYPED_PROJECTS})
WHERE year IS NOT NULL
WINDOW in_year AS (PARTITION BY year)
QUALIFY abs(z) > 3
"""
