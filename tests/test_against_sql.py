"""Compare each report that can be expressed in SQL with its reference query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from panelprep.plans import etl_sql, exports_sql
from panelprep.reports import REPORTS
from panelprep.streaming import jobs_sql
from tests.compare import assert_matches_sql
from tests.conftest import LARGE_INPUT_CONF

REFERENCE_SQL = {
    "rehearse_append": etl_sql.FEATURES_APPENDED_TWICE,
    "rehearse_table_lifecycle": etl_sql.TABLE_LIFECYCLE,
    "rehearse_overwrite": etl_sql.OVERWRITTEN_RECORDS,
    "rehearse_csv_export": exports_sql.PROJECTS_FROM_CSV,
    "rehearse_json_export": exports_sql.PROJECTS_FROM_JSON,
    "replay_feature_history": jobs_sql.FEATURE_HISTORY,
    "replay_current_features": jobs_sql.CURRENT_FEATURES,
    "replay_daily_metrics": jobs_sql.DAILY_METRICS,
    "replay_unresolved_names": jobs_sql.UNRESOLVED_NAMES,
    "replay_country_totals": jobs_sql.COUNTRY_TOTALS,
} | {
    name: sql
    for name, report in REPORTS.items()
    if find_spec(f"{report.__module__}_sql")
    if (sql := getattr(import_module(f"{report.__module__}_sql"), name.upper(), None))
}

# These reports have approximate or open-ended results and are tested separately.
QUERIES_WITHOUT_SQL = {
    *(
        "approx_column_cardinality",
        "approx_sector_quartiles",
        "approx_yearly_fences",
        "gdp_multi_regression",
    ),
    *(
        "closure_classifier",
        "closure_model_quality",
        "suggest_name_overrides",
        "exploration_report",
    ),
    *(
        "rehearse_upsert",
        "rehearse_refresh",
        "rehearse_extended_upsert",
        "rehearse_migration",
    ),
}

# One report for each query plan variation triggered by large inputs.
SIZE_DEPENDENT_QUERIES = (
    *(
        "project_features",
        "stage_projects",
        "sector_feature_matrix",
        "override_audit",
        "country_identity_groups",
    ),
    *(
        "imputation_comparison",
        "chosen_country_fills",
        "fill_backward_global",
        "indicator_countries",
    ),
    *(
        "sector_amount_outliers",
        "outliers_except",
        "indicator_file_load",
        "ols_trimmed_refit",
    ),
    *(name for name in REFERENCE_SQL if name.startswith("replay_")),
)

CASES = [
    *(("awkward", name) for name in REFERENCE_SQL),
    *(("large", name) for name in SIZE_DEPENDENT_QUERIES),
    *(("empty", name) for name in REFERENCE_SQL),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_tables, empty_tables):
    """Yield a future per selected case. Cases run concurrently because a serial run would leave most cores idle."""
    large_input_session = spark.newSession()
    for key, value in LARGE_INPUT_CONF.items():
        large_input_session.conf.set(key, value)
    scenarios = {
        "awkward": (spark, awkward_tables),
        "large": (large_input_session, awkward_tables),
        "empty": (spark, empty_tables),
    }

    def run_comparison(scenario, name):
        session, input_dir = scenarios[scenario]
        assert_matches_sql(
            REPORTS[name](session, input_dir), REFERENCE_SQL[name], input_dir
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_report_matches_sql
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["scenario"], case["name"]): pool.submit(run_comparison, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


def test_every_report_has_reference_sql_or_is_exempt():
    assert set(REPORTS) - set(REFERENCE_SQL) == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(("scenario", "name"), CASES)
def test_report_matches_sql(comparisons, scenario, name):
    comparisons[scenario, name].result()
