"""Input table names and schemas.

``row_no`` is a record's position in its source. It is unique within a table and defines the order for "first" and
"last". ``change_no`` orders project updates in the same way; rows with the same ``change_no`` are duplicates.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROW_NO = "row_no"
CHANGE_NO = "change_no"

# Maps the key column headers in published indicator files to internal column names.
INDICATOR_HEADERS = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Indicator Name": "indicator_name",
    "Indicator Code": "indicator_code",
}
INDICATOR_KEY = tuple(INDICATOR_HEADERS.values())
COUNTRY_KEY = ("country_name", "country_code")

YEARS = range(1960, 2018)
SHARD_YEARS = (range(1960, 1981), range(1981, 2001), range(2001, 2018))
POPULATION_SHARDS = tuple(f"population_{years[0]}_{years[-1]}" for years in SHARD_YEARS)
# A single population table that can be provided instead of the shards.
UNSHARDED_POPULATION = "population_wide"
WIDE_TABLES = ("gdp_wide", *POPULATION_SHARDS, "rural_wide", "electricity_wide")

# The columns that the load jobs use from project records and project updates.
PROJECT_FIELDS = (
    "id",
    "countryname",
    "boardapprovaldate",
    "closingdate",
    "totalamt",
    "sector1",
)
REGISTRY_FIELDS = (
    "country_code",
    "short_code",
    "numeric_code",
    "short_name",
    "official_name",
    "common_name",
)


def _fields(data_type: DataType, *names: str) -> list[StructField]:
    return [StructField(name, data_type) for name in names]


def _string_fields(*names: str) -> list[StructField]:
    return _fields(StringType(), *names)


def _wide_fields(years: range, cell_type: DataType) -> list[StructField]:
    return (
        _fields(LongType(), ROW_NO)
        + _string_fields(*INDICATOR_KEY)
        + _fields(cell_type, *(f"y{year}" for year in years))
    )


def wide_schemas(years: range) -> dict[str, StructType]:
    """Build the wide indicator schemas for ``years``, adjusting the oldest and newest population shards to match."""
    oldest, middle, newest = POPULATION_SHARDS
    return {
        "gdp_wide": StructType(
            _wide_fields(years, DoubleType()) + _string_fields("unnamed_62")
        ),
        oldest: StructType(
            _wide_fields(range(years.start, SHARD_YEARS[0].stop), StringType())
        ),
        middle: StructType(_wide_fields(SHARD_YEARS[1], StringType())),
        newest: StructType(
            _wide_fields(range(SHARD_YEARS[2].start, years.stop), DoubleType())
        ),
        "rural_wide": StructType(_wide_fields(years, DoubleType())),
        "electricity_wide": StructType(_wide_fields(years, DoubleType())),
    }


SCHEMAS = {
    "projects": StructType(
        _fields(LongType(), ROW_NO)
        + _string_fields(
            "id", "countryname", "country", "project_name", "lendinginstr", "borrower"
        )
        + _string_fields(
            "boardapprovaldate",
            "board_approval_month",
            "closingdate",
            "lendprojectcost",
            "totalamt",
        )
        + _string_fields(
            "sector1", "sector2", "sector", "mjsector", "theme1", "project_abstract"
        )
    ),
    "project_updates": StructType(
        _fields(LongType(), CHANGE_NO)
        + _fields(TimestampNTZType(), "changed_at", "received_at")
        + _string_fields(*PROJECT_FIELDS)
    ),
    **wide_schemas(YEARS),
    "country_registry": StructType(_string_fields(*REGISTRY_FIELDS)),
    "name_overrides": StructType(_string_fields("country_name", "country_code")),
    "non_countries": StructType(_string_fields("country_name")),
    "indicator_files": StructType(
        _fields(LongType(), "file_id") + _string_fields("file_name", "file_text")
    ),
}
OPTIONAL_SCHEMAS = {UNSHARDED_POPULATION: StructType(_wide_fields(YEARS, DoubleType()))}
