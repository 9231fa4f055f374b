"""Country code resolution for projects, and reports for maintaining the lookup tables."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    lower,
    when,
)

from panelprep.functions.text import first_token, is_blank
from panelprep.operators.components import find_component_roots
from panelprep.operators.joins import (
    should_broadcast_as_filter,
    look_up,
    look_up_labels,
    lookup_join,
    with_membership_flag,
)
from panelprep.operators.resolve import (
    build_alias_table,
    with_country_code,
    with_registry_code,
)
from panelprep.operators.spelling import suggest_codes
from panelprep.sources.inputs import Inputs, Source, open_inputs, population_tables
from panelprep.sources.schemas import COUNTRY_KEY, REGISTRY_FIELDS
from panelprep.workspace import create_local_dataframe, materialize

# The project export truncates country names to this many characters.
NAME_WIDTH = 40


class CountryLookups(NamedTuple):
    """Lookup tables that resolve a project's country name to a code or a drop reason."""

    aliases: DataFrame
    overrides: DataFrame
    groups: DataFrame

    @classmethod
    def of(cls, inputs: Inputs, drop_groups: bool = True) -> "CountryLookups":
        """Build the lookups. If ``drop_groups`` is false, country groups that have a code are treated as countries."""
        aliases = registry_aliases(inputs)
        groups = (
            country_groups(inputs)
            if drop_groups
            else create_local_dataframe(aliases.sparkSession, [], "name string")
        )
        return cls(aliases, _overrides(inputs), groups)

    def materialized(self) -> "CountryLookups":
        """Return a copy with the aliases materialized for reuse."""
        return self._replace(aliases=materialize(self.aliases, "aliases"))

    def narrowed_to(self, df: DataFrame) -> "CountryLookups":
        """Prefilter the aliases to the names in ``df`` when it is small, to avoid shuffling a large registry."""
        if not should_broadcast_as_filter(df, self.aliases):
            return self
        join_keys = broadcast(df.select(lower("countryname").alias("alias")).distinct())
        return self._replace(aliases=self.aliases.join(join_keys, "alias", "semi"))

    def apply(
        self, func: Callable[["CountryLookups", DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        """Run :meth:`classify` or :meth:`real_countries` on data that may be skewed on ``countryname``."""
        lookups = self.narrowed_to(df)
        return look_up_labels(
            df,
            ["countryname"],
            lookups,
            lambda rows, *hinted: func(CountryLookups(*hinted), rows),
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add ``countrycode`` and ``drop_reason`` (null for a valid country) based on ``countryname``."""
        with_codes = with_country_code(df, "countryname", self.aliases, self.overrides)
        drop_reason = (
            when(col("countryname").isNull(), "no_name")
            .when(col("countrycode") == "", "unresolved")
            .when(col("_is_group"), "non_country")
        )
        flagged = with_membership_flag(
            with_codes, "countryname", self.groups, "_is_group"
        )
        return flagged.select(
            *df.columns, "countrycode", drop_reason.alias("drop_reason")
        )

    def real_countries(self, df: DataFrame) -> DataFrame:
        """Return the rows that have no drop reason under :meth:`classify`, with ``countrycode`` added."""
        with_codes = with_country_code(df, "countryname", self.aliases, self.overrides)
        resolved = with_codes.where(col("countrycode") != "").drop(
            "registry_code", "override_code"
        )
        return resolved.join(self.groups.toDF("countryname"), "countryname", "anti")


def registry_aliases(inputs: Inputs) -> DataFrame:
    """Build the alias table that maps every code and name in the registry to its country code."""
    return build_alias_table(
        inputs["country_registry"], "country_code", REGISTRY_FIELDS
    )


def country_groups(inputs: Inputs) -> DataFrame:
    """Return the names of country groups, such as regions and income bands."""
    return inputs["non_countries"].select("country_name")


def with_name_codes(names: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``registry_code``, ``override_code`` and ``countrycode`` to rows with a distinct ``countryname``."""
    return with_country_code(
        names, "countryname", registry_aliases(inputs), _overrides(inputs)
    )


def with_resolved_country(records: DataFrame, inputs: Inputs) -> DataFrame:
    """Add ``countrycode`` from the cleaned ``countryname`` and drop unresolved records. Country groups are kept."""
    return CountryLookups.of(inputs, drop_groups=False).apply(
        CountryLookups.real_countries, records
    )


def resolve_country_code(spark: SparkSession, source: Source) -> DataFrame:
    """Return each distinct project country name with its code, resolution source and record count."""
    inputs = open_inputs(spark, source)
    resolved_by = (
        when(col("override_code").isNotNull(), "override")
        .when(col("registry_code").isNotNull(), "registry")
        .otherwise("none")
    )
    return _resolve_project_country_names(inputs).select(
        "countryname",
        "registry_code",
        "countrycode",
        resolved_by.alias("resolved_by"),
        "project_rows",
    )


def unresolved_names(spark: SparkSession, source: Source) -> DataFrame:
    """List the names missing from the registry, and whether each already has an override."""
    unmatched = _resolve_project_country_names(open_inputs(spark, source)).where(
        col("registry_code").isNull()
    )
    return unmatched.select(
        "countryname",
        col("override_code").isNotNull().alias("has_override"),
        "project_rows",
    )


def unresolved_in_indicators(spark: SparkSession, source: Source) -> DataFrame:
    """List the names missing from the registry but found in the population indicator, with their smallest code."""
    inputs = open_inputs(spark, source)
    names = with_registry_code(
        _count_projects_by_name(inputs), "countryname", registry_aliases(inputs)
    )
    population_by_name = inputs[population_tables(inputs)[0]].groupBy(
        col("country_name").alias("countryname")
    )
    codes = population_by_name.agg(F.min("country_code").alias("country_code"))
    return codes.join(names.where(col("registry_code").isNull()), "countryname", "semi")


def override_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report each override's usage, its effect on the registry match, and whether it bypasses the group filter."""
    inputs = open_inputs(spark, source)
    groups = country_groups(inputs)
    flagged_gdp = look_up(
        inputs["gdp_wide"].select(*COUNTRY_KEY),
        ["country_name"],
        [groups],
        lambda df, group_names: with_membership_flag(
            df, "country_name", group_names, "is_group"
        ),
    )
    gdp_codes = flagged_gdp.groupBy("country_code").agg(
        F.max("is_group").alias("code_of_group")
    )
    overrides = with_registry_code(
        _overrides(inputs), "country_name", registry_aliases(inputs)
    )
    effect = (
        when(col("registry_code").isNull(), "fills")
        .when(col("registry_code") == col("country_code"), "redundant")
        .otherwise("corrects")
    )
    return (
        with_membership_flag(overrides, "country_name", groups, "is_group")
        .join(
            _count_projects_by_name(inputs).toDF("country_name", "project_rows"),
            "country_name",
            "left",
        )
        .join(gdp_codes, "country_code", "left")
        .select(
            *COUNTRY_KEY,
            coalesce("project_rows", lit(0)).alias("project_rows"),
            effect.alias("effect"),
            col("code_of_group").isNotNull().alias("code_in_gdp"),
            (col("code_of_group").eqNullSafe(True) & ~col("is_group")).alias(
                "leaks_group"
            ),
        )
    )


def suggest_name_overrides(spark: SparkSession, source: Source) -> DataFrame:
    """Suggest a code for each unresolved project country name; null if there is no unique match.

    ``method`` is the match method, ``matched_name`` the reference name, and ``candidates`` the number of tied
    codes. ``matched_in`` is the source table; codes from outside the registry may belong to a country
    group. See :func:`panelprep.operators.spelling.suggest_codes`.
    """
    inputs = open_inputs(spark, source)
    unresolved = (
        _resolve_project_country_names(inputs)
        .where(col("countrycode") == "")
        .select("countryname", "project_rows")
    )
    lookups = {
        "name_overrides": _overrides(inputs),
        "country_registry": _name_code_pairs(
            inputs["country_registry"], *REGISTRY_FIELDS
        ),
        "gdp_wide": _name_code_pairs(inputs["gdp_wide"], *COUNTRY_KEY),
    }
    return suggest_codes(unresolved, "countryname", lookups, NAME_WIDTH)


def country_identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each name to its connected component in the graph of (name, code) pairs.

    Components with several codes indicate renames or code changes; ``denylisted`` flags other spellings of a region.
    """
    inputs = open_inputs(spark, source)
    pairs = _name_code_pairs(inputs["country_registry"], "short_name", "official_name")
    for table in ("name_overrides", "gdp_wide", *population_tables(inputs)):
        pairs = pairs.unionByName(inputs[table].select(*COUNTRY_KEY))
    edges = materialize(
        pairs.where(~is_blank("country_name") & ~is_blank("country_code")).distinct(),
        "links",
    )

    # Link each name's codes to its smallest code. Most names have only one code, so the resulting graph is sparse.
    name_nodes = edges.groupBy("country_name").agg(F.min("country_code").alias("node"))
    roots = find_component_roots(
        lookup_join(edges, name_nodes, ["country_name"]).select("country_code", "node")
    )

    flagged = with_membership_flag(
        name_nodes, "country_name", country_groups(inputs), "is_listed"
    )
    code_nodes = edges.select(col("country_code").alias("node")).distinct()
    members = lookup_join(
        flagged.unionByName(code_nodes, allowMissingColumns=True),
        roots,
        ["node"],
        "left",
    )
    members = materialize(
        members.withColumn("group_code", coalesce("root", "node")), "members"
    )
    is_name = col("country_name").isNotNull()
    group_stats = members.groupBy("group_code").agg(
        count_if(is_name).alias("names"),
        count_if(~is_name).alias("codes"),
        F.max("is_listed").alias("denylisted"),
    )
    return lookup_join(
        members.where(is_name).select("country_name", "group_code"),
        group_stats,
        ["group_code"],
    )


def country_name() -> Column:
    """Extract a project's country, which is the first name in its raw ``countryname``."""
    return first_token("countryname").alias("countryname")


def _overrides(inputs: Inputs) -> DataFrame:
    return inputs["name_overrides"].select(*COUNTRY_KEY)


def _name_code_pairs(table: DataFrame, *name_columns: str) -> DataFrame:
    return table.select(
        explode(array(*name_columns)).alias("country_name"), "country_code"
    )


def _count_projects_by_name(inputs: Inputs) -> DataFrame:
    projects = inputs["projects"].where(col("countryname").isNotNull())
    return projects.groupBy(country_name()).agg(count("*").alias("project_rows"))


def _resolve_project_country_names(inputs: Inputs) -> DataFrame:
    return with_name_codes(_count_projects_by_name(inputs), inputs)
