"""Test the reports on a small synthetic dataset against hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

import pytest

from panelprep.reports import REPORTS
from tests import tables
from tests.compare import assert_rows_equal
from tests.tables import make_change, overrides, make_project, make_registry_entry, wide

ROADS = "Roads!$!49!$!EP"
HEALTH = "(Historic)Health!$!10!$!H"
PROJECT_RECORDS = [
    make_project(
        "P1",
        "Republic of Aland;Rep",
        "2005-03-01",
        closingdate="2009-12-31",
        totalamt="1,000",
        sector1=ROADS,
    ),
    make_project(
        "P2",
        "Old Bland",
        "2016-07-04T00:00:00Z",
        totalamt="2,000,000,000",
        sector1=HEALTH,
    ),
    make_project(
        "P1", "ALAND", "2012-01-01", closingdate="soon", totalamt="3,000", sector1=ROADS
    ),
    make_project(
        "P3",
        "World",
        "2016-01-01",
        closingdate="2020-01-01",
        totalamt="5,000",
        sector1="!$!0",
    ),
    make_project("P4", "Nowhere", "2001-02-29", totalamt="1.5"),
    make_project("P5", None, sector1=""),
    make_project(
        "P6",
        "Cland",
        "2018-05-05",
        closingdate="2030-01-01",
        totalamt="7,000",
        sector1=ROADS,
    ),
]
COUNTRY_CODES = {
    "Aland": "AAA",
    "Bland": "BBB",
    "Cland": "CCC",
    "Dland": "DDD",
    "Kelthavia": "KEL",
    "World": "WLD",
}
CSV_FILES = {
    "first.csv": "Country Name,Country Code,Indicator Name,Indicator Code,1960,1961\nAland,AAA,Goats,G,1.5,7\n",
    "second.json": '[{"Country Code": "AAA", "Indicator Code": "G", "1960": "2e1", "1961": null}]',
    "cut.json": '[{"Country Code": "AAA", "Indicator Code": "G", "1961": 9}, {"Coun',
}
LENDING_TABLES = {
    "projects": [
        record | {"row_no": row_no} for row_no, record in enumerate(PROJECT_RECORDS, 1)
    ],
    "project_updates": [
        make_change(1, None, None) | PROJECT_RECORDS[2],
        make_change(2, None, None, late=3)
        | PROJECT_RECORDS[1]
        | {"closingdate": "2019-01-01"},
        make_change(3, "P9", "Dland"),
        make_change(4, "P6", "Nowhere", day=2),
    ],
    "country_registry": [
        make_registry_entry("AAA", "Aland", official_name="Republic of Aland"),
        *(
            make_registry_entry(COUNTRY_CODES[name], name)
            for name in ("Bland", "Cland", "Dland", "Kelthavia")
        ),
    ],
    "name_overrides": overrides(
        {"Old Bland": "BBB", "Cland": "CCC", "World": "WLD", "Globe": "WLD"}
    ),
    "non_countries": [{"country_name": "World"}],
    "gdp_wide": [
        wide("Aland", "AAA", y2000=1.0, y2010=2.0),
        wide("Bland", "BBB", y2016=4.0),
        wide("Bland", "BBB", y2016=99.0),
        wide("Cland", "CCC", y2016=6.0),
        wide("Dland", "DDD", y2016=8.0),
        wide("Kelthavia", "KEL", y1960=10.0, y2016=180.0),
        wide("World", "WLD", y2016=200.0),
    ],
    "population_1960_1980": [
        wide(
            name,
            COUNTRY_CODES[name],
            y1960="1,2" if name == "Aland" else None,
            y1970=population,
        )
        for name, population in zip(
            COUNTRY_CODES, ["1", "2.0", "3", "4", "4e+01", "50"]
        )
    ],
    # Dland is missing from the middle shard, so joining the shards also drops its latest value.
    "population_1981_2000": [
        wide(name, code) for name, code in COUNTRY_CODES.items() if name != "Dland"
    ],
    "population_2001_2017": [
        wide(name, code, y2010=99.0 if name == "Dland" else None)
        for name, code in COUNTRY_CODES.items()
    ],
    "rural_wide": [wide("Aland", "AAA", y1980=30.0), wide("Bland", "BBB", y1980=60.0)],
    "electricity_wide": [wide("Aland", "AAA", y1990=50.0, y2000=90.0)],
    "indicator_files": [
        {"file_id": file_id, "file_name": name, "file_text": CSV_FILES[name]}
        for file_id, name in enumerate(CSV_FILES, 1)
    ],
}
LOAN_OUTLIER_TABLES = {
    "projects": [
        make_project(None, None, totalamt=amount, sector1=ROADS)
        for amount in ["10"] * 11 + ["900"]
    ]
}
SOURCES = {"lending": LENDING_TABLES, "one_large_loan": LOAN_OUTLIER_TABLES}

# Population and GDP in 2016. The small countries lie on the line GDP = 2 * population.
SMALL_COUNTRIES = [
    ("Aland", 1.0, 2.0),
    ("Bland", 2.0, 4.0),
    ("Cland", 3.0, 6.0),
    ("Dland", 4.0, 8.0),
]
OUTLIER_COUNTRY = ("Kelthavia", 40.0, 180.0)
# Across all five countries, the means are (10, 40) and the centered sums are Sxy = 5,260 and Sxx = 1,130.
REGRESSION_COEFFICIENTS = (5260 / 1130, 40 - 10 * 5260 / 1130)


@dataclass
class ExpectedResult:
    """The expected ``rows`` of a report after filtering by ``where`` and selecting ``columns``."""

    columns: str
    rows: list[tuple]
    where: str = "TRUE"
    options: dict = field(default_factory=dict)
    source: str = "lending"


EXPECTED_PROJECTS = {
    "clean_projects": ExpectedResult(
        "row_no id countryname sector1 countrycode totalamt year year_close target",
        [
            (1, "P1", "Republic of Aland", "Roads", "AAA", "1,000", "2005", "2009", 1),
            (2, "P2", "Old Bland", "Health", "BBB", "2,000,000,000", "2016", "", 0),
            (3, "P1", "ALAND", "Roads", "AAA", "3,000", "2012", "", 0),
            (7, "P6", "Cland", "Roads", "CCC", "7,000", "2018", "2030", 1),
        ],
    ),
    "typed_projects": ExpectedResult(
        "row_no country year amount sector",
        [
            (2, "Old Bland", 2016, 2 * 10**9, "Health"),
            (4, "World", 2016, 5000, None),
            (5, "Nowhere", None, None, None),
        ],
        "row_no IN (2, 4, 5)",
    ),
    "dedup_keep_first": ExpectedResult(
        "id row_no copies", [("P1", 1, 2), ("P2", 2, 1)], "id <= 'P2'"
    ),
    "prune_sparse_columns": ExpectedResult(
        "column_name null_count kept",
        [("id", 0, True), ("countryname", 1, True), ("closingdate", 3, False)],
        "column_name IN ('id', 'countryname', 'closingdate')",
    ),
    "stage_projects": ExpectedResult(
        "row_no country_code",
        [(1, "AAA"), (2, "BBB"), (3, "AAA"), (4, "WLD"), (7, "CCC")],
    ),
    "sector_feature_matrix": ExpectedResult(
        "row_no dummies", [(2, [1, 0]), (3, [0, 1]), (4, [0, 0])], "row_no IN (2, 3, 4)"
    ),
    "head_rows": ExpectedResult(
        "row_no totalamt", [(1, "1,000"), (2, "2,000,000,000")], options={"rows": 2}
    ),
    "amount_totals": ExpectedResult(
        "valid_rows blank_rows malformed_rows total",
        [(5, 1, 1, 2_000_016_000)],
        "column_name = 'totalamt'",
    ),
    "large_project_countries": ExpectedResult(
        "project_rows country_names country_codes", [(5, 5, 4)], options={"above": 0}
    ),
    "sector_vocabulary": ExpectedResult(
        "sector1 project_rows",
        [(ROADS, 3), (HEALTH, 1), ("!$!0", 1), ("", 1), (None, 1)],
    ),
    "sector_profile": ExpectedResult(
        "column_name null_count distinct_values",
        [("sector1", 0, 3), ("sector1_clean", 1, 3)],
        "column_name LIKE 'sector1%'",
    ),
    "sector_closure_rates": ExpectedResult(
        "sector1 decade project_rows closed closed_share",
        [
            ("Roads", 2000, 1, 1, 1.0),
            ("Roads", 2010, 2, 1, 0.5),
            ("Health", 2010, 1, 0, 0.0),
        ],
    ),
}

EXPECTED_FEATURES = {
    "project_features": ExpectedResult(
        "row_no countryname vvp population",
        [
            (1, "Aland", 1.0, 1.0),
            (2, "Bland", 4.0, 2.0),
            (3, "Aland", 2.0, 1.0),
            (7, None, None, None),
        ],
    ),
    "project_amounts": ExpectedResult(
        "countrycode totalamt gdp",
        [("AAA", 3000, 2.0), ("WLD", 5000, None), ("CCC", 7000, None)],
        "row_no > 2",
    ),
    "country_year_projects": ExpectedResult(
        "row_no gdp", [(3, 2.0)], options={"country": "Aland", "year": 2012}
    ),
    "country_year_lending": ExpectedResult(
        "countrycode year closed share_of_gdp amount_per_head",
        [
            ("AAA", "2012", 0, 1500.0, 3000.0),
            ("BBB", "2016", 0, 5e8, 1e9),
            ("CCC", "2018", 1, None, None),
        ],
    ),
    "upsert_change_report": ExpectedResult(
        "project_id_alt action changed_columns",
        [
            ("P1", "unchanged", ""),
            ("P2", "update", "target,year_close"),
            ("P9", "insert", ""),
        ],
    ),
    "replay_feature_history": ExpectedResult(
        "change_no target vvp", [(1, 0, 2.0), (2, 1, 4.0), (3, 0, 8.0)]
    ),
    "replay_current_features": ExpectedResult(
        "project_id_alt change_no", [("P1", 1), ("P2", 2), ("P6", None), ("P9", 3)]
    ),
    "replay_daily_metrics": ExpectedResult(
        "day changes unresolved accepted late",
        [(date(2018, 7, 1), 3, 0, 3, 1), (date(2018, 7, 2), 1, 1, 0, 0)],
    ),
    "replay_unresolved_names": ExpectedResult(
        "countryname changes first_change_no", [("Nowhere", 1, 4)]
    ),
}

EXPECTED_NAMES_AND_AUDITS = {
    "resolve_country_code": ExpectedResult(
        "countryname countrycode resolved_by",
        [
            *(
                ("Republic of Aland", "AAA", "registry"),
                ("ALAND", "AAA", "registry"),
                ("Nowhere", "", "none"),
            ),
            *(
                ("Old Bland", "BBB", "override"),
                ("World", "WLD", "override"),
                ("Cland", "CCC", "override"),
            ),
        ],
    ),
    "unresolved_names": ExpectedResult(
        "countryname has_override",
        [("Old Bland", True), ("World", True), ("Nowhere", False)],
    ),
    "unresolved_in_indicators": ExpectedResult(
        "countryname country_code", [("World", "WLD")]
    ),
    "override_audit": ExpectedResult(
        "country_name project_rows effect leaks_group",
        [
            *(("Old Bland", 1, "fills", False), ("Cland", 1, "redundant", False)),
            *(("World", 1, "fills", False), ("Globe", 0, "fills", True)),
        ],
    ),
    "country_identity_groups": ExpectedResult(
        "country_name group_code names denylisted",
        [
            ("Bland", "BBB", 2, False),
            ("Cland", "CCC", 1, False),
            ("Globe", "WLD", 2, True),
        ],
        "country_name IN ('Bland', 'Cland', 'Globe')",
    ),
    "malformed_values": ExpectedResult(
        "column_name raw_value",
        [
            ("closingdate", "soon"),
            ("boardapprovaldate", "2001-02-29"),
            ("totalamt", "1.5"),
            ("y1960", "1,2"),
        ],
    ),
    "duplicate_project_ids": ExpectedResult(
        "id copies versions first_row_no last_row_no label_conflict",
        [("P1", 2, 2, 1, 3, True)],
    ),
    "shard_key_audit": ExpectedResult(
        "country_code rows_a rows_b rows_c loses_rows", [("DDD", 1, 0, 1, True)]
    ),
    "join_coverage": ExpectedResult(
        "countrycode outcome project_rows",
        [
            *(
                ("AAA", "complete", 2),
                ("BBB", "complete", 1),
                ("CCC", "year_out_of_range", 1),
            ),
            *(("WLD", "non_country", 1), ("", "unresolved", 1), ("", "no_name", 1)),
        ],
    ),
}

EXPECTED_INDICATORS = {
    "unpivot_years": ExpectedResult(
        "year value",
        [("1970", 4.0), ("2010", 99.0)],
        "country_code = 'DDD' AND value > 0",
    ),
    "stitched_population": ExpectedResult(
        "year population", [("1970", 4.0)], "country_code = 'DDD' AND population > 0"
    ),
    "tidy_indicator": ExpectedResult(
        "country_code vvp",
        [("AAA", 1.0), ("BBB", 4.0), ("CCC", 6.0), ("DDD", 8.0), ("KEL", 10.0)],
        "year = 2009",
    ),
    "indicator_panel": ExpectedResult(
        "countryname population vvp", [*SMALL_COUNTRIES, OUTLIER_COUNTRY], "year = 2017"
    ),
    "four_indicator_panel": ExpectedResult(
        "countrycode vvp population rural_percent electricity_percent",
        [("AAA", 1.0, 1.0, 30.0, 50.0)],
        "year = 1960",
    ),
    "year_cross_section": ExpectedResult(
        "country_name population gdp", [("World", 50.0, 200.0)], "NOT is_country"
    ),
    "indicator_countries": ExpectedResult(
        "country_name country_code", list(COUNTRY_CODES.items())
    ),
    "indicator_null_profile": ExpectedResult(
        "year row_count null_count missing_count",
        [("1960", 6, 5, 6), ("1970", 6, 0, 0)],
        "table_name = 'population_1960_1980' AND year IN (1960, 1970)",
    ),
    "country_series": ExpectedResult(
        "country_name points years gdp",
        [
            ("Aland", 2, [2000, 2010], [1.0, 2.0]),
            ("Bland", 2, [2016, 2016], [4.0, 99.0]),
        ],
        "country_name < 'C'",
    ),
    "fill_forward": ExpectedResult(
        "year value source_year",
        [("1989", None, None), ("1999", 50.0, "1990"), ("2017", 90.0, "2000")],
        "year IN (1989, 1999, 2017)",
    ),
    "fill_backward_global": ExpectedResult(
        "country_code vvp filled_by",
        [("AAA", 1.0, "known"), ("BBB", 10.0, "backward"), ("KEL", 10.0, "forward")],
        "year = 2000 AND country_code NOT IN ('CCC', 'DDD')",
    ),
    "imputation_comparison": ExpectedResult(
        "country_name gdp gdp_filled gdp_ff_bf",
        [
            ("Aland", None, 1.5, 2.0),
            ("Bland", None, 51.5, 99.0),
            ("Bland", None, 51.5, 99.0),
        ],
        "year = 2017 AND country_name < 'C'",
    ),
    "chosen_country_fills": ExpectedResult(
        "gdp_filled gdp_ff_bf", [(51.5, 4.0)] * 2, "year = 2015", {"names": ["Bland"]}
    ),
    "indicator_gap_runs": ExpectedResult(
        "first_year last_year length kind",
        [
            (1960, 1999, 40, "leading"),
            (2001, 2009, 9, "inner"),
            (2011, 2017, 7, "trailing"),
        ],
        "country_name = 'Aland'",
    ),
    "imputation_backtest": ExpectedResult(
        "year mean_error",
        [("1960", 17.0), ("2000", 1.0), ("2010", 0.5), ("2016", 170 / 180)],
        "method = 'mean'",
    ),
    "split_year_shards": ExpectedResult(
        "shard year value",
        [
            ("1960_1980", "1960", 10.0),
            ("1981_2000", "2000", 1.0),
            ("2001_2017", "2010", 2.0),
        ],
        "year < 2016 AND value > 0",
    ),
    "csv_scan_strings": ExpectedResult(
        "country_code year cell", [("AAA", "1960", "1.5"), ("AAA", "1961", "7")]
    ),
    "json_records_scan": ExpectedResult(
        "file_id year value", [(2, "1960", 20.0)], "value > 0"
    ),
    "unreadable_indicator_files": ExpectedResult("file_id", [(3,)]),
    "indicator_file_load": ExpectedResult(
        "year value file_id", [("1960", 20.0, 2), ("1961", 7.0, 1)]
    ),
}

EXPECTED_ANALYSES = {
    "tukey_outliers": ExpectedResult(
        "scope measure value lower_fence upper_fence",
        [
            ("countries", "population", 40.0, -1.0, 7.0),
            ("countries", "gdp", 180.0, -2.0, 14.0),
        ],
    ),
    "box_summary": ExpectedResult(
        "scope n q1 median q3 whisker_low whisker_high outliers",
        [
            ("all", 6, 2.25, 3.5, 31.0, 1.0, 50.0, 0),
            ("countries", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
        ],
        "measure = 'population'",
    ),
    "outliers_intersect": ExpectedResult(
        "country_name population gdp", [OUTLIER_COUNTRY]
    ),
    "outliers_except": ExpectedResult(
        "country_name only_in", [("Kelthavia", "population")], options={"year": 2015}
    ),
    "cross_section_without_giants": ExpectedResult(
        "country_name population gdp", SMALL_COUNTRIES
    ),
    # If all but one of n points are equal, the outlier is (n - 1) / sqrt(n) standard deviations from the mean.
    "bivariate_outliers": ExpectedResult(
        "distance", [(4 / math.sqrt(5),)], "country_name = 'Kelthavia'"
    ),
    "zscore_outliers": ExpectedResult(
        "amount z", [(900, 11 / math.sqrt(12))], source="one_large_loan"
    ),
    "yearly_outliers": ExpectedResult(
        "countrycode gdp_years population_years both_years first_year last_year",
        [("KEL", 2, 58, 2, "1960", "2017")],
    ),
    "amount_quartiles": ExpectedResult(
        "measure n q1 median q3 iqr",
        [("amount", 5, 3e3, 5e3, 7e3, 4e3), ("cost", 0, None, None, None, None)],
    ),
    "sector_amount_outliers": ExpectedResult(
        "sector amount upper_fence", [("Roads", 900, 10.0)], source="one_large_loan"
    ),
    "tukey_trim_until_stable": ExpectedResult(
        "n_start n_left upper_fence", [(12, 11, 10.0)], source="one_large_loan"
    ),
    "ols_refit_excluding": ExpectedResult(
        "model n slope intercept",
        [("all", 5, *REGRESSION_COEFFICIENTS), ("without_kelthavia", 4, 2.0, 0.0)],
    ),
    "ols_predict_grid": ExpectedResult(
        "predicted_gdp",
        [(2.0,), (4e9,)],
        "model != 'all' AND round(population) IN (1, 2e9)",
    ),
    "ols_leave_one_out": ExpectedResult(
        "slope intercept gdp_at_billion",
        [(2.0, 0.0, 2e9)],
        "country_name = 'Kelthavia'",
    ),
    "ols_by_year": ExpectedResult(
        "n slope intercept", [(5, *REGRESSION_COEFFICIENTS)], "year = 2016"
    ),
    # With only five points, no residual can reach three times the RMSE, so nothing is trimmed.
    "ols_trimmed_refit": ExpectedResult(
        "slope intercept", [REGRESSION_COEFFICIENTS], "year = 2016"
    ),
}

EXPECTED_RESULTS = (
    EXPECTED_FEATURES
    | EXPECTED_PROJECTS
    | EXPECTED_NAMES_AND_AUDITS
    | EXPECTED_INDICATORS
    | EXPECTED_ANALYSES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected reports concurrently and yield their futures, keyed by report name."""
    source_dirs = {
        name: tables.write(tmp_path_factory.mktemp(name), source_tables)
        for name, source_tables in SOURCES.items()
    }

    def run_report(name):
        expected = EXPECTED_RESULTS[name]
        report_df = REPORTS[name](
            spark, source_dirs[expected.source], **expected.options
        )
        return (
            report_df.where(expected.where).select(*expected.columns.split()).toArrow()
        )

    report_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_report
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_report, name) for name in report_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report(results, name):
    assert_rows_equal(results[name].result(), EXPECTED_RESULTS[name].rows)
