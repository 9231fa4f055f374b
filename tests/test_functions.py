"""Tests for column expressions. The malformed values are synthetic."""

from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelprep.functions import dates, numbers, series, text
from tests.compare import assert_rows_equal, collect_rows

CASES = {
    text.first_token: {
        "A;B;C": "A",
        " A ;B": " A ",
        ";A": "",
        "A": "A",
        "": "",
        None: None,
    },
    text.clean_sector: {
        "!$!0": None,
        "!$!5": "",
        "Hi!": "Hi!",
        "a!\n": "a",
        "(Historic) Roads!$!49!$!EP": " Roads",
        "(Historic)(Historic)Mills": "(Historic)Mills",
        "(Historic)!$!0": "",
        "Old (Historic)": "Old (Historic)",
        None: None,
    },
    numbers.parse_amount: {
        "1,200,000,000": 1_200_000_000,
        "-,5": -5,
        "007": 7,
        "9" * 18: 10**18 - 1,
    }
    | dict.fromkeys(["9" * 19, "+5", " 5", "5\n", "1.0", "abc", "٥", ",", "", None]),
    numbers.parse_number: {
        "1234": 1234.0,
        "-1.5": -1.5,
        "+1.234000e+03": 1234.0,
        "1E-2": 0.01,
    }
    | dict.fromkeys(
        [
            "1,234",
            "..",
            "1.",
            ".5",
            "1e999",
            "NaN",
            "Infinity",
            "1d",
            " 1",
            "1\n",
            "",
            None,
        ]
    ),
    dates.parse_timestamp: {
        "2018-01-01": datetime(2018, 1, 1),
        "2000-02-29T23:59:58Z": datetime(2000, 2, 29, 23, 59, 58),
        "1582-10-10": datetime(1582, 10, 10),
    }
    | dict.fromkeys(
        [
            "2001-02-29",
            "0999-01-01",
            "2010-1-1",
            "2010-01-01\n",
            "2010-01-01T24:00:00Z",
            "TBD",
            None,
        ]
    ),
    dates.year_label: {
        "2018-01-01T00:00:00Z": "2018",
        "2015-02-30T00:00:00Z": "",
        "": "",
        None: "",
    },
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_text_is_parsed_strictly(frame, configure, function, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    df = frame("`a.b` string", *((value,) for value in CASES[function])).repartition(2)
    assert_rows_equal(df.select("*", function("a.b")), CASES[function].items())


def test_date_features_index_weekdays_from_monday(frame):
    df = frame("day string", ("2000-01-01",), ("2018-01-01T00:00:00Z",), ("soon",))
    features_df = df.withColumns(dates.date_features("day", "on_")).select(
        "on_year", "on_day", "on_weekday"
    )
    assert_rows_equal(features_df, [(2000, 1, 5), (2018, 1, 0), (None, None, None)])


def test_exact_sum_avoids_int64_overflow_in_partial_sums(frame):
    large_amount = 10**18 - 1
    df = frame(
        "amount bigint", *[(large_amount,)] * 20, *[(-large_amount,)] * 20, (1,)
    ).coalesce(1)
    assert_rows_equal(df.agg(numbers.exact_sum("amount")), [(1,)])


@given(
    st.lists(
        st.lists(st.none() | st.floats(-1e6, 1e6), min_size=1, max_size=70),
        min_size=30,
        max_size=40,
    )
)
def test_series_imputation_matches_reference_implementation(frame, rows):
    def reference_ffill_bfill(values):
        search_orders = (values[i::-1] + values[i:] for i in range(len(values)))
        return [
            next((value for value in candidates if value is not None), None)
            for candidates in search_orders
        ]

    def reference_mean_fill(values):
        non_null = [value for value in values if value is not None]
        return [
            sum(non_null) / len(non_null) if value is None and non_null else value
            for value in values
        ]

    df = frame("cells array<double>", *((values,) for values in rows))
    filled = collect_rows(
        df.select(series.fill_forward_backward("cells"), series.fill_mean("cells"))
    )
    assert filled == [
        (reference_ffill_bfill(row), pytest.approx(reference_mean_fill(row), abs=1e-6))
        for row in rows
    ]
