"""Tests for URL rule matching using a sort-and-sweep algorithm."""

import random

from panelprep.llm import queries, queries_sql, url_filter
from panelprep.llm.url_filter import classify_urls
from tests.compare import assert_matches_sql
from tests.llm.made_up import to_multiset

RULES_SCHEMA = "host string, path string, verdict string"


def test_handles_edge_case_urls(frame):
    # Synthetic test URLs.
    expected = {
        "https://WWW.Example.COM/en/a?q#f": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://a.b.example.com/en/": (
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?x=/en/": ("example.com", "", None, "allow"),
        "http://example.net:80/es/": ("example.net:80", "/es/", None, "allow"),
        "://net/fr/\n/http://example.com/en/": (
            "net",
            "/fr/\n/http://example.com/en/",
            "net/fr/",
            "block",
        ),
        "http://É.example.net/es/"
        + "x" * 200_000: ("É.example.net", "/es/" + "x" * 200_000, "net/es/", "block"),
        "example.net/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, "x", "y") for url in expected for page_id in (1, 1, None)]
    pages_df = frame("page_id long, url string, host string, verdict string", *rows)
    rules_df = frame(RULES_SCHEMA, *queries.URL_RULES)
    assert to_multiset(classify_urls(pages_df, rules_df)) == to_multiset(
        (page_id, *expected[url]) for page_id, url, *_ in rows
    )
    assert classify_urls(pages_df.limit(0), rules_df).isEmpty()
    assert set(
        to_multiset(
            classify_urls(pages_df, rules_df.limit(0), "block").select(
                "rule", "verdict"
            )
        )
    ) == {(None, "block")}


def test_handles_conflicting_rules_and_null_fields(frame):
    rules = [
        ("A.test", "/", "allow"),
        ("a.test", "/", "block"),
        ("test", None, "allow"),
        (None, "/", "block"),
    ]
    pages_df = frame(
        "page_id long, url string",
        (1, "x://a.test/"),
        (2, "x://b.test"),
        (3, "x://other/"),
    )
    classified_df = classify_urls(
        pages_df, frame(RULES_SCHEMA, *rules, ("other", "/", None)), "unknown"
    ).drop("host", "path")
    assert to_multiset(classified_df) == to_multiset(
        [(1, "a.test/", "block"), (2, "test", "allow"), (3, None, "unknown")]
    )


def test_nested_rules_apply_across_run_and_partition_boundaries(
    frame, monkeypatch, either_size
):
    monkeypatch.setattr(url_filter, "RUN_LENGTH", 8)
    rng = random.Random(0)

    def generate_host_path(max_length):
        labels = rng.choices(["a", "b", "ab", "a-b"], k=rng.randint(1, max_length))
        return ".".join(labels), "/" + "".join(
            rng.choices("ab/", k=rng.randint(0, max_length))
        )

    rules = {generate_host_path(3): rng.choice(["allow", "block"]) for _ in range(120)}
    host_paths = [generate_host_path(4) for _ in range(500)] + [("a.a", "/a")] * 250

    def find_longest_match(host, path):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return ("".join(best_rule), rules[best_rule]) if best_rule else (None, "allow")

    pages_df = frame(
        "page_id long, url string",
        *(
            (page_id, f"x://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ),
    )
    classified_df = classify_urls(
        pages_df,
        frame(RULES_SCHEMA, *((*rule, verdict) for rule, verdict in rules.items())),
    )
    assert to_multiset(classified_df) == to_multiset(
        (page_id, *host_path, *find_longest_match(*host_path))
        for page_id, host_path in enumerate(host_paths)
    )


def test_report_matches_reference_sql(spark, samples):
    assert_matches_sql(
        queries.url_verdicts(spark, samples), queries_sql.URL_VERDICTS, samples
    )
