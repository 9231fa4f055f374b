"""A single job that runs the full exploratory analysis and saves all tables and chart data."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from panelprep.plans import (
    countries,
    exports,
    features,
    imputation,
    indicators,
    outlier_studies,
    profiles,
    projects,
    regression_studies,
)
from panelprep.sinks.files import GZIP, write_parquet
from panelprep.sources.inputs import Inputs, Source, open_inputs, population_tables
from panelprep.workspace import (
    create_local_dataframe,
    new_folder,
    run_concurrently,
    scratch_scope,
)

Datasets = Iterator[tuple[str, DataFrame]]


class _OutputConfig(NamedTuple):
    """Output folder for CSV and JSON exports, and the compression codec for project record exports."""

    folder: str
    compression: str | None


def exploration_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    compression: str | None = GZIP,
) -> DataFrame:
    """Run the analysis and return a manifest of ``(section, dataset, row_count, column_count)``.

    Each dataset is saved as Parquet in ``<output>/<section>/<dataset>``, and CSV and JSON files are written to
    ``<output>/exports``. Project record exports use ``compression``, or are uncompressed if it is None. The
    sections are independent and run concurrently.
    """
    inputs = open_inputs(spark, source)
    output = output or new_folder(spark, "exploration")

    def write_section(section: str) -> list[tuple]:
        entries = []
        with scratch_scope():
            for name, dataset in SECTIONS[section](
                spark, inputs, _OutputConfig(f"{output}/exports", compression)
            ):
                output_df = write_parquet(dataset, f"{output}/{section}/{name}")
                entries.append(
                    (section, name, output_df.count(), len(output_df.columns))
                )
        return entries

    manifest = [
        entry
        for entries in run_concurrently(spark, write_section, list(SECTIONS))
        for entry in entries
    ]
    return create_local_dataframe(
        spark,
        manifest,
        "section string, dataset string, row_count bigint, column_count int",
    )


def _build_profile_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    pruned_path = f"{files.folder}/pruned_projects"
    yield "project_nulls", projects.prune_sparse_columns(
        spark, inputs, pruned_path, files.compression
    )
    yield "first_records", profiles.head_rows(spark, inputs)
    yield "amount_totals", profiles.amount_totals(spark, inputs)
    yield "indicator_nulls", indicators.indicator_null_profile(
        spark, inputs, ["gdp_wide", *population_tables(inputs)]
    )


def _build_shard_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    shard_values = exports.split_year_shards(spark, inputs, files.folder)
    yield "cells_per_shard", shard_values.groupBy("shard").count()
    yield "indicator_countries", indicators.indicator_countries(spark, inputs)


def _build_staging_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    yield "unresolved_names", countries.unresolved_names(spark, inputs)
    yield "unresolved_in_indicators", countries.unresolved_in_indicators(spark, inputs)
    staged_path = f"{files.folder}/staged_projects"
    yield "staged_projects", projects.stage_projects(
        spark, inputs, staged_path, files.compression
    )
    yield "large_project_countries", profiles.large_project_countries(spark, inputs)


def _build_imputation_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    yield "fills", imputation.imputation_comparison(spark, inputs)
    yield "fill_chart", imputation.chosen_country_fills(spark, inputs)


def _build_encoding_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    yield "sector_vocabulary", profiles.sector_vocabulary(spark, inputs)
    yield "sector_profile", profiles.sector_profile(spark, inputs)
    yield "feature_matrix", projects.sector_feature_matrix(
        spark, inputs, output=f"{files.folder}/sectors"
    )


def _build_outlier_and_regression_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    cross_section = outlier_studies.materialize_cross_section(
        spark, inputs, indicators.STUDY_YEAR
    )
    regression_lines = regression_studies.fit_lines_with_and_without(
        cross_section, regression_studies.RICHEST_GIANT
    )
    yield "scatter_chart", cross_section
    yield "scatter_chart_without_giants", outlier_studies.exclude_countries(
        cross_section, outlier_studies.GIANTS
    )
    yield "box_chart", outlier_studies.compute_box_plots(cross_section)
    yield "outliers", outlier_studies.find_tukey_outliers(cross_section)
    yield "outlier_sets", outlier_studies.find_outlier_countries(cross_section)
    yield "lines", regression_lines
    yield "line_chart", regression_studies.build_prediction_grid(regression_lines)


def _build_export_datasets(
    spark: SparkSession, inputs: Inputs, files: _OutputConfig
) -> Datasets:
    amounts_path = f"{files.folder}/project_amounts"
    yield "project_amounts", features.project_amounts(
        spark, inputs, amounts_path, files.compression
    )
    yield "spot_check", features.country_year_projects(spark, inputs)


SECTIONS: dict[str, Callable[[SparkSession, Inputs, _OutputConfig], Datasets]] = {
    "profile": _build_profile_datasets,
    "shards": _build_shard_datasets,
    "staging": _build_staging_datasets,
    "imputation": _build_imputation_datasets,
    "encoding": _build_encoding_datasets,
    "outliers_and_lines": _build_outlier_and_regression_datasets,
    "result": _build_export_datasets,
}
