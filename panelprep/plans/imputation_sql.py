"""DuckDB SQL equivalents of the ``imputation`` plans."""

from panelprep.plans.indicators_sql import cells, countries_only, first_row_per_key

FILL_FORWARD = f"""
SELECT row_no, country_name, country_code, year, last_value(c.value IGNORE NULLS) OVER so_far AS value,
    max(year) FILTER (c.value IS NOT NULL) OVER so_far AS source_year
FROM ({cells(first_row_per_key("electricity_wide"))}) c
WINDOW so_far AS (PARTITION BY row_no ORDER BY year)
"""

FILL_BACKWARD_GLOBAL = f"""
WITH forward AS (
    SELECT *, last_value(value IGNORE NULLS) OVER (PARTITION BY row_no ORDER BY year) AS carried
    FROM ({cells(first_row_per_key("gdp_wide"))})
), backward AS (
    SELECT *, first_value(carried IGNORE NULLS) OVER (
        ORDER BY year, country_name NULLS LAST, country_code NULLS LAST
        ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
    ) AS vvp
    FROM forward
)
SELECT row_no, country_name, country_code, year, vvp,
    CASE WHEN value IS NOT NULL THEN 'known' WHEN carried IS NOT NULL THEN 'forward'
        WHEN vvp IS NOT NULL THEN 'backward' ELSE 'none' END AS filled_by
FROM backward ANTI JOIN non_countries USING (country_name)
"""

IMPUTATION_COMPARISON = f"""
SELECT row_no, country_name, year, value AS gdp,
    coalesce(value, avg(value) OVER (PARTITION BY country_name)) AS gdp_filled,
    coalesce(
        last_value(value IGNORE NULLS) OVER (PARTITION BY country_name ORDER BY year, row_no),
        last_value(value IGNORE NULLS) OVER (PARTITION BY country_name ORDER BY year DESC, row_no DESC)
    ) AS gdp_ff_bf
FROM ({cells("gdp_wide")})
"""

CHOSEN_COUNTRY_FILLS = f"""
SELECT country_name, (row_number() OVER (PARTITION BY country_name ORDER BY year, row_no) - 1)::INTEGER AS position,
    row_no, year, gdp, gdp_filled, gdp_ff_bf
FROM ({IMPUTATION_COMPARISON})
WHERE country_name IN ('Brumessa', 'Orrimandy', 'Vasthune')
"""

INDICATOR_GAP_RUNS = f"""
WITH gaps AS (
    SELECT row_no, country_name, year::INTEGER AS gap_year,
        gap_year - row_number() OVER (PARTITION BY row_no ORDER BY year) AS run
    FROM ({cells(countries_only("gdp_wide"))})
    WHERE value IS NULL
)
SELECT row_no, country_name, min(gap_year) AS first_year, max(gap_year) AS last_year, count(*)::INTEGER AS length,
    CASE WHEN count(*) = 58 THEN 'empty' WHEN first_year = 1960 THEN 'leading'
        WHEN last_year = 2017 THEN 'trailing' ELSE 'inner' END AS kind
FROM gaps
GROUP BY row_no, country_name, run
"""

IMPUTATION_BACKTEST = f"""
WITH estimates AS (
    SELECT year, value,
        avg(value) OVER (
            PARTITION BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS mean,
        coalesce(lag(value) OVER by_year, lead(value) OVER by_year) AS ff_bf
    FROM ({cells(countries_only("gdp_wide"))})
    WHERE value IS NOT NULL
    WINDOW by_year AS (PARTITION BY row_no ORDER BY year)
)
SELECT method, year, count(*) AS cells,
    avg(abs((estimate - value) / value)) AS mean_error, max(abs((estimate - value) / value)) AS max_error
FROM estimates UNPIVOT (estimate FOR method IN (mean, ff_bf))
WHERE value <> 0
GROUP BY 1, 2
"""
