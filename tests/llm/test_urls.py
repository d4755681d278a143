import random

import pytest

from playledger.llm import queries
from playledger.llm.urls import fit_url_model, classify_urls
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    generate_text,
    records,
    add_conflicting_columns,
)

LABELLED_SCHEMA = "url string, blocked boolean"

# All URLs in this file are synthetic. Each case maps a URL to its expected (host, path, rule, verdict).
URL_RULE_CASES = {
    "https://a.example.com/fr/1": ("a.example.com", "/fr/1", "com/", "allow"),
    "https://Example.COM/en/1?x=/y#z": (
        "example.com",
        "/en/1",
        "example.com/en/",
        "block",
    ),
    "http://m.www.example.com/en/": (
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
    "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
    "x://net/es/a://b\nc": ("net", "/es/a://b\nc", "net/es/", "block"),
    "http://a.net/fr/"
    + "p" * 50_000: ("a.net", "/fr/" + "p" * 50_000, "net/fr/", "block"),
    "http://a.net/fr": ("a.net", "/fr", None, None),
    "http://example.com?to=/en/": ("example.com", "", None, None),
    "http://example.com:80/en/": ("example.com:80", "/en/", None, None),
    "http://ÉX.org#/a": ("Éx.org", "", None, None),
    "example.com/en/": ("", "", None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


def example(number):
    """Build a labelled URL. Blocked URLs have a numeric host, query parameters or a distinct domain suffix."""
    name, page = generate_text(number, 2).split()
    blocked_urls = [
        f"http://{random.Random(number).getrandbits(40)}.example/{page}",
        f"http://{name}.example/{page}?a=1&b=2&c={number}",
        f"http://{name}.invalid/{page}/{number}",
    ]
    return (
        (blocked_urls[number % 3], True)
        if number % 4 == 0
        else (f"http://{name}.example/{page}/{number}", False)
    )


@pytest.mark.parametrize(
    "labels, modelled",
    [([], "allow"), ([("a", True), (None, False), ("b", None)], "block")],
)
def test_applies_longest_matching_rule_and_falls_back_to_model(spark, labels, modelled):
    pages_df = add_conflicting_columns(
        make_df(spark, "url string", list(zip(URL_RULE_CASES)) * 2),
        "host",
        "verdict",
        "query",
    )
    actual = records(
        classify_urls(
            pages_df,
            fit_url_model(make_df(spark, LABELLED_SCHEMA, labels)),
            queries.URL_RULES,
        )
    )
    expected = [
        (host, path, rule, verdict or modelled)
        for host, path, rule, verdict in URL_RULE_CASES.values()
    ]
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in actual
    ] == expected * 2
    assert_extra_columns_preserved(actual)


def test_tree_ensemble_classifies_unseen_urls(spark):
    edge_case_rows = [(url, False) for url in URL_RULE_CASES]
    model = fit_url_model(
        make_df(
            spark, LABELLED_SCHEMA, [*map(example, range(1000, 2000)), *edge_case_rows]
        ),
        trees=3,
        max_urls=800,
    )
    test_df = add_conflicting_columns(
        make_df(
            spark, LABELLED_SCHEMA, [*map(example, range(2000, 2400)), *edge_case_rows]
        )
    )
    predictions = classify_urls(test_df, model).toPandas()
    assert predictions.block_score.between(0, 1).all() and predictions.rule.isna().all()
    assert ((predictions.verdict == "block") == predictions.blocked).mean() >= 0.97
    assert classify_urls(test_df.where("false"), model).isEmpty()
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(test_df, model, {"com/": "maybe"})


def test_classifies_every_page_with_production_rules(spark):
    pages_df = make_df(
        spark, "page_id bigint, url string", list(enumerate(URL_RULE_CASES))
    )
    classified_df = queries.classify_pages(
        pages_df, make_df(spark, LABELLED_SCHEMA, [])
    )
    expected = [
        (page_id, verdict or "allow")
        for page_id, (*_, verdict) in enumerate(URL_RULE_CASES.values())
    ]
    assert collect_sorted_rows(classified_df, "page_id", "verdict") == expected
