"""Tests for URL rules on hand-written cases and the regression model on held-out hosts. All URLs are synthetic."""

import pytest

from linecycle.llm.queries import URL_RULES, page_verdicts
from linecycle.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from tests.llm.support import (
    collect_by_id,
    get_physical_plan,
    generate_words,
    read_records,
)
from tests.support.results import collect_sorted_rows

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int) -> list[tuple[str, bool]]:
    templates = [("{}.org/news", False)] * 6 + [("{}-library.net/read", False)] * 2
    templates += [("{}-casino.net/news", True), ("{}.org/cheap-pills", True)]
    names = enumerate(generate_words(seed, 400))
    return [
        (f"https://{templates[n % 10][0].format(name)}/{n}", templates[n % 10][1])
        for n, name in names
    ]


@pytest.fixture(scope="module")
def labelled(frame):
    return frame(
        LABELLED_URLS_SCHEMA,
        *generate_labelled_urls(1),
        *generate_labelled_urls(1)[:9],
        (None, True),
        ("https://a.org/", None),
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_url_model(labelled)


def test_parses_urls_and_applies_rules(frame):
    cases = [
        (
            "HTTPS://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("http://example.com?x=/en/", "example.com", "", None, "block"),
        ("http://example.com:80/en/", "example.com:80", "/en/", None, "block"),
        ("x://net/fr/://b.com/", "net", "/fr/://b.com/", "net/fr/", "block"),
        ("http://É.planet/es/\n#", "É.planet", "/es/\n", None, "block"),
        ("example.com/en/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ]
    pages = frame(
        PAGES_SCHEMA, *[(page_id, case[0]) for page_id, case in enumerate(cases)]
    )
    classified_df = classify_urls(pages, UrlModel(None, constant=1.0), URL_RULES).drop(
        "block_score"
    )
    assert collect_sorted_rows(classified_df) == [
        (page_id, *case) for page_id, case in enumerate(cases)
    ]


def test_held_out_accuracy_on_both_classes(frame, model):
    predictions = collect_sorted_rows(
        classify_urls(
            frame(LABELLED_URLS_SCHEMA, *generate_labelled_urls(2)), model
        ).select("blocked", "verdict")
    )
    assert predictions.count((True, "block")) >= 0.95 * 80
    assert predictions.count((False, "allow")) >= 0.95 * 320


def test_handles_null_duplicate_and_long_urls_with_column_collisions(frame, model):
    urls = [None, None, "", "https://a-casino.net/" + "x" * 300_000]
    schema = "url string, features int, probability int, score int, row int, host int"
    classified_df = classify_urls(
        frame(schema, *[(url, 1, 2, 3, 4, 5) for url in urls]), model
    )
    assert classified_df.columns[:5] == [
        "url",
        "features",
        "probability",
        "score",
        "row",
    ]
    assert collect_sorted_rows(classified_df.select(classified_df.columns[1:6])) == [
        (1, 2, 3, 4, "")
    ] * 3 + [(1, 2, 3, 4, "a-casino.net")]
    assert all(
        0 < score < 1
        for (score,) in collect_sorted_rows(classified_df.select("block_score"))
    )


def test_empty_or_single_class_training_data_yields_constant_model(frame):
    assert (
        fit_url_model(frame(LABELLED_URLS_SCHEMA))
        == fit_url_model(frame(LABELLED_URLS_SCHEMA, ("a", False)))
        == UrlModel(None, 0.0)
    )
    assert fit_url_model(frame(LABELLED_URLS_SCHEMA, ("a", True))) == UrlModel(
        None, 1.0
    )


def test_handles_empty_input_and_rejects_invalid_verdict(frame, model):
    assert (
        collect_sorted_rows(classify_urls(frame(PAGES_SCHEMA), model, URL_RULES)) == []
    )
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "com")


def test_query_classifies_every_page_in_jvm_without_shuffle(spark, sample, labelled):
    verdicts = page_verdicts(spark, sample, labelled)
    assert collect_by_id(verdicts, "page_id").keys() == {
        page["page_id"] for page in read_records(sample, "pages")
    }
    assert [
        keyword
        for keyword in ("Exchange", "Python", "html")
        if keyword in get_physical_plan(verdicts)
    ] == []
