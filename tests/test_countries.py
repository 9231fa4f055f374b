"""Tests for country name resolution, grouping and correction. The corrupted names are synthetic."""

import random
import unicodedata

from panelprep.operators.components import find_component_roots
from panelprep.operators.resolve import build_alias_table, with_country_code
from panelprep.operators.spelling import suggest_codes
from panelprep.plans.countries import suggest_name_overrides
from panelprep.sources.inputs import open_inputs
from tests.compare import assert_rows_equal, collect_rows

NAME_CODE_SCHEMA = "name string, code string"


def test_overrides_match_exactly_and_take_precedence_over_registry(frame):
    registry_df = frame(
        NAME_CODE_SCHEMA,
        ("Aland", "AAA"),
        ("Bland", "BBB"),
        ("ALAND", "ZZZ"),
        ("İsle", "III"),
    )
    aliases_df = build_alias_table(registry_df, "code", ["name", "code"])
    expected = {
        "ALAND": "AAA",
        "Bland": "XXX",
        "BLAND": "BBB",
        "zzz": "ZZZ",
        "İSLE": "III",
    }
    expected |= dict.fromkeys(["Cland", "Aland ", "isle", None], "")
    names_df = frame("name string", *((name,) for name in expected))
    resolved_df = with_country_code(
        names_df, "name", aliases_df, frame(NAME_CODE_SCHEMA, ("Bland", "XXX"))
    )
    assert_rows_equal(resolved_df.select("name", "countrycode"), expected.items())


def test_connected_components_of_long_chain_star_and_cycle(frame):
    chain = [f"c{i:03}" for i in random.Random(5).sample(range(150), 150)]
    star = [f"s{i:03}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], node) for node in star),
        ("r1", "r2"),
        ("r2", "r0"),
        ("r0", "r1"),
    ]
    expected = [
        (node, min(nodes))
        for nodes in (chain, star, ["r0", "r1", "r2"])
        for node in sorted(nodes)[1:]
    ]
    assert_rows_equal(
        find_component_roots(frame("a string, b string", *edges, ("alone", "alone"))),
        expected,
    )


def test_suggestions_include_match_method_and_source(frame):
    trusted_df = frame(
        NAME_CODE_SCHEMA,
        ("Île Verte", "IVE"),
        ("Sun & Moon", "SUN"),
        ("Twin", "TW1"),
        ("TWIN", "TW2"),
    )
    others_df = frame(
        NAME_CODE_SCHEMA,
        ("Ile Verte", "OLD"),
        ("Commonwealth of Longland", "LON"),
        ("Marsh", "MAR"),
        ("?", "QQQ"),
    )
    expected = [
        (" ile\N{NO-BREAK SPACE}verte", "IVE", "respelled", "Île Verte", 1, "trusted"),
        (
            "I\N{COMBINING CIRCUMFLEX ACCENT}le-Verte",
            "IVE",
            "respelled",
            "Île Verte",
            1,
            "trusted",
        ),
        ("Sun and Moon", "SUN", "respelled", "Sun & Moon", 1, "trusted"),
        ("COMMONWEALTH OF LONG", "LON", "cut", "Commonwealth of Longland", 1, "others"),
        ("Free State of the Marsh", "MAR", "state_form", "Marsh", 1, "others"),
        ("twin ", None, "respelled", None, 2, "trusted"),
        ("Elsewhere", None, "none", None, 0, None),
        ("", None, "none", None, 0, None),
    ]
    names_df = frame("name string", *(row[:1] for row in expected))
    assert_rows_equal(
        suggest_codes(
            names_df, "name", {"trusted": trusted_df, "others": others_df}, width=20
        ),
        expected,
    )


def test_suggestions_recover_codes_for_corrupted_registry_names(
    spark, frame, data_root
):
    corruptions = (
        lambda name: f" {name.upper()}",
        lambda name: name.replace(" ", "\N{NO-BREAK SPACE}", 1),
        lambda name: unicodedata.normalize("NFD", name) + " ",
        lambda name: unicodedata.normalize("NFD", name)
        .encode("ascii", "ignore")
        .decode()
        .replace(" ", "  "),
        lambda name: name[:40] + " ",
    )
    inputs = dict(open_inputs(spark, data_root / "sf0.01"))
    registry_rows = collect_rows(
        inputs["country_registry"].select("official_name", "country_code").dropna()
    )
    expected = {
        corrupt(name): code for name, code in registry_rows for corrupt in corruptions
    }
    inputs["projects"] = frame(
        "countryname string", *((name,) for name in expected), (registry_rows[0][0],)
    )

    suggested = dict(
        collect_rows(
            suggest_name_overrides(spark, inputs).select(
                "countryname", "suggested_code"
            )
        )
    )
    assert suggested.keys() == expected.keys()
    correct_count = sum(code == expected[name] for name, code in suggested.items())
    incorrect_count = sum(
        code not in (None, expected[name]) for name, code in suggested.items()
    )
    assert correct_count > 0.98 * len(expected)
    assert incorrect_count < 0.005 * len(expected)
