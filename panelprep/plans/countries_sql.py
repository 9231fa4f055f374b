"""DuckDB SQL equivalents of the ``countries`` plans."""

from panelprep.functions.parsing_sql import first_list_item

REGISTRY_ALIASES = """
SELECT lower(spelling) AS spelling, min(country_code) AS registry_code
FROM (
    SELECT country_code,
        unnest([country_code, short_code, numeric_code, short_name, official_name, common_name]) AS spelling
    FROM country_registry
)
GROUP BY 1
"""


def records_with_country_codes(table: str) -> str:
    """Build a query that adds the first listed country name, its codes and a country-group flag to ``table``."""
    return f"""
SELECT r.*, registry_code, o.country_code AS override_code, coalesce(o.country_code, registry_code, '') AS code,
    coalesce(r.name IN (SELECT country_name FROM non_countries), false) AS is_group
FROM (SELECT *, {first_list_item("countryname")} AS name FROM {table}) r
LEFT JOIN ({REGISTRY_ALIASES}) a ON a.spelling = lower(r.name)
LEFT JOIN name_overrides o ON o.country_name = r.name
"""


RESOLVE_COUNTRY_CODE = f"""
SELECT name AS countryname, registry_code, code AS countrycode,
    CASE WHEN override_code IS NOT NULL THEN 'override' WHEN registry_code IS NOT NULL THEN 'registry'
        ELSE 'none' END AS resolved_by,
    count(*) AS project_rows
FROM ({records_with_country_codes("projects")})
WHERE name IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

UNRESOLVED_NAMES = f"""
SELECT countryname, resolved_by = 'override' AS has_override, project_rows
FROM ({RESOLVE_COUNTRY_CODE})
WHERE registry_code IS NULL
"""

UNRESOLVED_IN_INDICATORS = f"""
SELECT countryname, min(country_code) AS country_code
FROM ({UNRESOLVED_NAMES}) JOIN population_1960_1980 ON country_name = countryname
GROUP BY 1
"""

OVERRIDE_AUDIT = f"""
SELECT o.country_name, o.country_code,
    (SELECT count(*) FROM projects WHERE {first_list_item("countryname")} = o.country_name) AS project_rows,
    CASE WHEN registry_code IS NULL THEN 'fills' WHEN registry_code = o.country_code THEN 'redundant'
        ELSE 'corrects' END AS effect,
    EXISTS (FROM gdp_wide g WHERE g.country_code = o.country_code) AS code_in_gdp,
    EXISTS (FROM gdp_wide g JOIN non_countries USING (country_name) WHERE g.country_code = o.country_code)
        AND o.country_name NOT IN (FROM non_countries) AS leaks_group
FROM name_overrides o LEFT JOIN ({REGISTRY_ALIASES}) ON spelling = lower(o.country_name)
"""

COUNTRY_IDENTITY_GROUPS = """
WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT country_name, country_code FROM gdp_wide
        UNION SELECT country_name, country_code FROM population_1960_1980
        UNION SELECT country_name, country_code FROM population_1981_2000
        UNION SELECT country_name, country_code FROM population_2001_2017
        UNION SELECT country_name, country_code FROM name_overrides
        UNION SELECT short_name, country_code FROM country_registry
        UNION SELECT official_name, country_code FROM country_registry
    )
    WHERE country_name <> '' AND country_code <> ''
), reached AS (
    SELECT * FROM links
    UNION
    SELECT r.country_name, onward.country_code
    FROM reached r
    JOIN links back ON back.country_code = r.country_code
    JOIN links onward ON onward.country_name = back.country_name
)
SELECT country_name, group_code, count(*) OVER (PARTITION BY group_code) AS names, codes,
    bool_or(country_name IN (FROM non_countries)) OVER (PARTITION BY group_code) AS denylisted
FROM (SELECT country_name, min(country_code) AS group_code, count(*) AS codes FROM reached GROUP BY 1)
"""
