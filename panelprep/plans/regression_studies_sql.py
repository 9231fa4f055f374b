"""DuckDB SQL equivalents of the reports in ``regression_studies``."""

from panelprep.plans.indicators_sql import INDICATOR_PANEL, YEAR_CROSS_SECTION
from panelprep.plans.outlier_studies_sql import with_fences_sql

_COUNTRIES = f"""
SELECT country_name, population AS x, gdp AS y FROM ({YEAR_CROSS_SECTION})
WHERE is_country AND x IS NOT NULL AND y IS NOT NULL
"""
_PANEL = f"SELECT *, population AS x, vvp AS y FROM ({INDICATOR_PANEL}) WHERE x IS NOT NULL AND y IS NOT NULL"
_LINE_COEFFICIENTS = """
    CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
    CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept"""
_R2 = "CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_r2(y, x) END AS r2"
# True when a year's largest residual exceeds floating-point rounding error.
_HAS_RESIDUAL_VARIANCE = """
    max(abs(residual)) OVER (PARTITION BY year) > 1e-14 * max(abs(y) + abs(slope * x)) OVER (PARTITION BY year)"""

OLS_REFIT_EXCLUDING = f"""
SELECT model, count(x) AS n, {_LINE_COEFFICIENTS}, intercept + slope * 1e9 AS gdp_at_billion
FROM (VALUES ('all'), ('without_kelthavia')) models(model)
LEFT JOIN ({_COUNTRIES}) ON model = 'all' OR country_name <> 'Kelthavia'
GROUP BY model
"""

OLS_PREDICT_GRID = f"""
SELECT model, point::INTEGER AS point, 1 + point * 1999999999 / 49 AS population,
    intercept + slope * population AS predicted_gdp
FROM (SELECT *, unnest(range(50)) AS point FROM ({OLS_REFIT_EXCLUDING}))
"""

OLS_LEAVE_ONE_OUT = f"""
SELECT country_name,
    CASE WHEN min(x) OVER rest < max(x) OVER rest THEN regr_slope(y, x) OVER rest END AS slope,
    avg(y) OVER rest - slope * avg(x) OVER rest AS intercept, intercept + slope * 1e9 AS gdp_at_billion
FROM ({_COUNTRIES})
WINDOW rest AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
"""

OLS_BY_YEAR = f"SELECT year, count(*) AS n, {_LINE_COEFFICIENTS}, {_R2} FROM ({_PANEL}) GROUP BY year"

_RESIDUALS = f"""
SELECT *, intercept + slope * x AS predicted, y - predicted AS residual
FROM ({_PANEL}) JOIN ({OLS_BY_YEAR}) USING (year)
WHERE n >= 3
QUALIFY {_HAS_RESIDUAL_VARIANCE}
"""

OLS_RESIDUAL_OUTLIERS = f"""
SELECT gdp_row, countryname, year, vvp, predicted, if(residual > upper_fence, 'high', 'low') AS side
FROM {with_fences_sql(_RESIDUALS, "residual", "year")}
WHERE outside
"""

OLS_TRIMMED_REFIT = f"""
WITH RECURSIVE remaining AS (
    SELECT year, x, y, 0 AS trims FROM ({_PANEL})
    UNION ALL
    SELECT year, x, y, trims + 1
    FROM (
        SELECT *, y - intercept - slope * x AS residual,
            abs(residual) > 3 * sqrt(avg(residual * residual) OVER (PARTITION BY year)) AS is_far
        FROM remaining JOIN (SELECT year, {_LINE_COEFFICIENTS} FROM remaining GROUP BY year) USING (year)
        WHERE trims < 5
        QUALIFY {_HAS_RESIDUAL_VARIANCE}
    )
    QUALIFY bool_or(is_far) OVER (PARTITION BY year) AND NOT is_far
)
SELECT year, max(count(*)) OVER (PARTITION BY year) AS n_start, count(*) AS n_left, trims AS rounds, {_LINE_COEFFICIENTS}
FROM remaining
GROUP BY year, trims
QUALIFY trims = max(trims) OVER (PARTITION BY year)
"""
