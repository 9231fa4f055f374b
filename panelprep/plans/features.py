"""Build the feature table: each project's closed label and its country's indicators for the approval year."""

from collections import ChainMap
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, get, lit, nullif, try_divide

from panelprep.functions.dates import year_label
from panelprep.functions.numbers import exact_sum, parse_amount
from panelprep.operators.dedup import last_per_hashed_key, last_per_key
from panelprep.operators.joins import should_broadcast_as_filter, look_up
from panelprep.operators.merge import describe_changes
from panelprep.operators.reshape import Series
from panelprep.plans.countries import CountryLookups, country_name
from panelprep.plans.indicators import SHARE_INDICATORS, panel_series
from panelprep.plans.projects import label_records
from panelprep.sinks.files import write_csv
from panelprep.sinks.table import Table
from panelprep.sources.inputs import Inputs, Source, open_inputs, population_tables
from panelprep.sources.schemas import CHANGE_NO, PROJECT_FIELDS, ROW_NO
from panelprep.workspace import materialize, new_folder

PROJECT_KEY = "project_id_alt"


@dataclass(frozen=True)
class Enricher:
    """Builds feature rows from project or change records. ``position`` names the ordering column."""

    countries: CountryLookups
    panel: Series
    numeric_amount: bool = False

    @classmethod
    def of(cls, inputs: Inputs, extended: bool = False) -> "Enricher":
        """Create a GDP and population enricher. ``extended`` adds rural and electricity shares and parses amounts."""
        panel = panel_series(inputs, SHARE_INDICATORS if extended else None)
        return cls(CountryLookups.of(inputs), panel, numeric_amount=extended)

    def materialized(self) -> "Enricher":
        """Return a copy with the country lookups and panel materialized for reuse."""
        return replace(
            self,
            countries=self.countries.materialized(),
            panel=self.panel.transform(materialize, "panel"),
        )

    def features(self, records: DataFrame, position: str) -> DataFrame:
        """Return a row per valid-country record and matching panel row. Unmatched records get null measures."""
        return self.with_indicators(label_records(records, position)).select(
            position,
            "id",
            col("countryname").alias("countryname_off"),
            "sector1",
            "countrycode",
            (
                parse_amount("totalamt").alias("totalamt")
                if self.numeric_amount
                else "totalamt"
            ),
            "year",
            "year_close",
            "target",
            col("panel_name").alias("countryname"),
            *self.panel.measures,
            "gdp_row",
        )

    def upsert_rows(self, records: DataFrame, position: str) -> DataFrame:
        """Return each record's :meth:`features` row with the highest ``gdp_row``, renaming id to ``PROJECT_KEY``."""
        # Deduplicate the panel by country code first to avoid join fan-out. The result is already partitioned by
        # the join key, so the join doesn't shuffle it again.
        deduplicated = replace(
            self,
            panel=self.panel.transform(
                last_per_hashed_key, ["countrycode"], ["gdp_row"]
            ),
        )
        return (
            deduplicated.features(records, position)
            .drop("gdp_row")
            .withColumnRenamed("id", PROJECT_KEY)
        )

    def latest_features(
        self, records: DataFrame, position: str, *names: str
    ) -> DataFrame:
        """Return the latest :meth:`upsert_rows` row for each project, which is the row an upsert keeps.

        If ``names`` are given, select only those columns plus the key and the ordering column.
        """
        df = self.upsert_rows(records, position)
        return last_per_key(
            df.select(PROJECT_KEY, position, *names) if names else df,
            [PROJECT_KEY],
            [position],
        )

    def with_indicators(self, rows: DataFrame) -> DataFrame:
        """Resolve ``countryname`` and add the panel's ``gdp_row``, ``panel_name`` and measures for ``year``.

        Rows are joined to the packed panel on country code only, then each measure array is indexed by year.
        This avoids unpivoting the panel, and the name and code lookups run in a single pass.
        """
        countries = self.countries.narrowed_to(rows)
        panel = self.panel.frame
        if should_broadcast_as_filter(rows, panel):
            codes = countries.real_countries(
                rows.select("countryname").distinct()
            ).select("countrycode")
            panel = panel.join(broadcast(codes), "countrycode", "semi")
        panel = panel.withColumnsRenamed(
            {"countryname": "panel_name", "countrycode": "_panel_code"}
        )

        def join_panel(
            df: DataFrame, panel_df: DataFrame, *lookups: DataFrame
        ) -> DataFrame:
            join_condition = (col("countrycode") == col("_panel_code")) & col(
                "_in_panel_years"
            )
            return (
                CountryLookups(*lookups)
                .real_countries(df)
                .join(panel_df, join_condition, "left")
            )

        year_index = self.panel.position_of(nullif("year", lit("")))
        flagged = rows.withColumn("_in_panel_years", year_index.isNotNull())
        joined = look_up(
            flagged, ["countryname", "_in_panel_years"], [panel, *countries], join_panel
        )
        measure_columns = {
            measure: get(measure, year_index) for measure in self.panel.measures
        }
        return joined.withColumns(measure_columns).drop(
            "_in_panel_years", "_panel_code"
        )


def deduplicate_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate change records. Rows that share a ``change_no`` are duplicates, and one change may have many."""
    return changes.select(CHANGE_NO, *PROJECT_FIELDS).distinct()


def project_features(spark: SparkSession, source: Source) -> DataFrame:
    """Return project records for valid countries, with their label and approval-year GDP and population."""
    inputs = open_inputs(spark, source)
    return Enricher.of(inputs).features(inputs["projects"], ROW_NO).drop("gdp_row")


def project_amounts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compression: str | None = None,
) -> DataFrame:
    """Write to CSV and return all staged records with a numeric amount and approval-year GDP and population.

    Unlike :func:`project_features`, this keeps projects for country groups, with null indicators.
    """
    amounts = materialize(
        _build_project_amounts(open_inputs(spark, source)), "project-amounts"
    )
    write_csv(
        amounts, output or new_folder(spark, "project-amounts"), compression=compression
    )
    return amounts


def country_year_projects(
    spark: SparkSession, source: Source, country: str = "Vasthune", year: int = 2017
) -> DataFrame:
    """Spot-check :func:`project_amounts` for one year and country, using its name in the indicator tables."""
    inputs = open_inputs(spark, source)
    # Both filters are pushed down to the scans. Indicator rows for other country names never affect this country.
    filtered_inputs = {
        "projects": inputs["projects"].where(
            col("boardapprovaldate").startswith(str(year))
        )
    }
    for table in ("gdp_wide", *population_tables(inputs)):
        filtered_inputs[table] = inputs[table].where(col("country_name") == country)
    amounts = _build_project_amounts(ChainMap(filtered_inputs, inputs))
    return amounts.where((col("year") == str(year)) & (col("countryname_y") == country))


def country_year_lending(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lending by country and approval year, with GDP and population ratios. Each project counts once."""
    inputs = open_inputs(spark, source)
    projects = (
        Enricher.of(inputs)
        .latest_features(inputs["projects"], ROW_NO)
        .where(col("year") != "")
    )
    lending = projects.groupBy("countrycode", "year").agg(
        count("*").alias("projects"),
        F.sum("target").alias("closed"),
        exact_sum(parse_amount("totalamt")).alias("total_amount"),
        F.max("vvp").alias("vvp"),
        F.max("population").alias("population"),
    )
    return lending.withColumns(
        {
            "share_of_gdp": try_divide("total_amount", "vvp"),
            "amount_per_head": try_divide("total_amount", "population"),
        }
    )


def upsert_change_report(
    spark: SparkSession, source: Source, target: Table | None = None
) -> DataFrame:
    """Dry-run a refresh: report which rows the update batch would insert, update or leave unchanged in ``target``.

    Without a target, the batch is compared with the rows that an initial load of the projects would write.
    """
    inputs = open_inputs(spark, source)
    enricher = Enricher.of(
        inputs,
        extended=bool(target) and set(SHARE_INDICATORS) <= set(target.read().columns),
    )
    existing_df = (
        target.read()
        if target
        else enricher.latest_features(inputs["projects"], ROW_NO)
    )
    updates_df = enricher.latest_features(
        deduplicate_changes(inputs["project_updates"]), CHANGE_NO
    )
    changes = describe_changes(existing_df, updates_df, [PROJECT_KEY])
    return changes.select(PROJECT_KEY, "action", "changed_columns", CHANGE_NO)


def _build_project_amounts(inputs: Inputs) -> DataFrame:
    enricher = Enricher(
        CountryLookups.of(inputs, drop_groups=False), panel_series(inputs)
    )
    records = inputs["projects"].select(
        ROW_NO,
        "id",
        country_name(),
        parse_amount("totalamt").alias("totalamt"),
        year_label("boardapprovaldate").alias("year"),
    )
    renames = {
        "countryname": "countryname_x",
        "panel_name": "countryname_y",
        "vvp": "gdp",
    }
    columns = (
        ROW_NO,
        "id",
        "countryname",
        "countrycode",
        "totalamt",
        "year",
        "panel_name",
        "vvp",
        "population",
    )
    return (
        enricher.with_indicators(records).select(*columns).withColumnsRenamed(renames)
    )
