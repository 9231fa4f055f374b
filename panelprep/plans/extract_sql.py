"""DuckDB SQL equivalents of the ``extract`` plans."""

from panelprep.plans.indicators_sql import ALL_STITCHED_ROWS, cells


def _shape(
    dataset: str, table: str, column_count: int, name_column: str = "country_name"
) -> str:
    non_null_count_sql = (
        f"(SELECT count(value) FROM ({cells(table)}))"
        if column_count > 58
        else "0::BIGINT"
    )
    return f"""
SELECT '{dataset}' AS dataset, count(*) AS row_count, {column_count} AS column_count, count(DISTINCT {name_column}) AS names,
    {non_null_count_sql} AS known_cells
FROM {table}"""


EXTRACT_SHAPES = "\nUNION ALL".join(
    [
        _shape("projects", "projects", 17, "countryname"),
        _shape("gdp", "gdp_wide", 63),
        _shape("population", ALL_STITCHED_ROWS, 62),
        _shape("rural", "rural_wide", 62),
        _shape("electricity", "electricity_wide", 62),
        _shape("overrides", "name_overrides", 2),
        _shape("denylist", "non_countries", 1),
    ]
)

LOOKUP_ENTRIES = """
SELECT 'overrides' AS lookup, country_name, country_code FROM name_overrides
UNION ALL
SELECT 'denylist', country_name, NULL FROM non_countries
"""
