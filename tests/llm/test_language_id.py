"""Tests for each language signal and their combination. The three languages and all URLs are synthetic."""

import random

import numpy as np
import pytest

from newsflow.llm.language_id import (
    UNDETERMINED,
    identify_languages,
    train_language_model,
)
from newsflow.session import session_settings
from tests.comparison import collect_column, collect_rows
from tests.llm.samples import (
    LOW_BROADCAST_LIMIT,
    EDGE_CASE_TEXTS,
    with_conflicting_columns,
)
from tests.samples import make_df

SYLLABLES = {
    "de": "sch ung ei ü keit an",
    "en": "th ing er wh ly an",
    "fr": "eau é oi ment qu an",
}


def generate_language_text(language, seed=0, n_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=3)) for _ in range(n_words)
    )


def make_html_page(body="", declared_language=None):
    attribute = f' lang="{declared_language}"' if declared_language else ""
    return f"<html{attribute}><body><p>{body}</p></body></html>"


def make_site_pages(host, language, n_pages):
    return [
        (f"https://{host}/{i}", make_html_page(generate_language_text(language, i)))
        for i in range(n_pages)
    ]


def labelled(spark, rows):
    return with_conflicting_columns(
        make_df(
            spark,
            [{"lang": lang, "text": text} for lang, text in rows],
            "lang string, text string",
        )
    )


def pages(spark, rows):
    page_rows = [
        {"page_id": i or None, "url": url, "html": html}
        for i, (url, html) in enumerate(rows)
    ]
    return with_conflicting_columns(
        make_df(
            spark, page_rows, "page_id bigint, url string, html string"
        ).repartition(3)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (label, generate_language_text(label[:2].lower(), seed))
        for label in ("de", "en", "EN-gb", "fr")
        for seed in range(100, 130)
    ]
    return train_language_model(
        labelled(
            spark,
            [*rows, (None, "unlabelled"), ("", "x"), ("es", None), ("english", "x")],
        )
    )


@pytest.fixture
def identify(spark, model):
    return lambda rows: collect_rows(
        identify_languages(pages(spark, rows), model), "page_id"
    )


def test_long_text_outweighs_markup_host_and_boilerplate(model, identify):
    noise = generate_language_text("en", n_words=500)
    boilerplate = f'<script>var t="</p>{noise}";</script><nav>{noise}</nav><!-- {noise} --><footer>{noise}'
    french_text = generate_language_text("fr").replace("é", "&eacute;")
    row, *_ = identify(
        [
            ("https://a.example.com/", make_html_page(french_text + boilerplate, "en")),
            *make_site_pages("a.example.com", "en", 50),
        ]
    )
    assert model.languages == ("de", "en", "fr")
    assert [
        row[name]
        for name in ("language", "text_language", "declared_language", "host_language")
    ] == ["fr", "fr", "en", "en"]


@pytest.mark.parametrize("settings", [{}, LOW_BROADCAST_LIMIT])
def test_empty_page_falls_back_to_host_then_domain_then_suffix(
    spark, identify, settings
):
    expected_by_url = {
        "HTTP://me@FR.shop.co.zz.:8080/?q=a.b": "fr",
        "https://new.shop.co.zz/": "de",
        "unseen.yy/path": "fr",
        "https://unseen.xx/": "en",
        None: "en",
    }
    known_pages = (
        make_site_pages("fr.shop.co.zz", "fr", 20)
        + make_site_pages("www.shop.co.zz", "de", 50)
        + make_site_pages("other.co.zz", "en", 200)
    )
    known_pages += [
        row for i in range(40) for row in make_site_pages(f"site{i}.yy", "fr", 1)
    ]
    with session_settings(spark, settings):
        rows = identify(
            [(url, make_html_page()) for url in expected_by_url] + known_pages
        )[: len(expected_by_url)]
    assert [(row["language"], row["text_language"]) for row in rows] == [
        (language, None) for language in expected_by_url.values()
    ]
    assert rows[0]["host"] == "fr.shop.co.zz"


def test_posterior_is_product_of_prior_and_likelihoods(model, identify):
    short_page = make_html_page("an", "de")
    row, *_ = identify(
        [
            ("//a.example.com", short_page),
            *make_site_pages("a.example.com", "en", 5),
            *make_site_pages("b.example.com", "fr", 10),
        ]
    )
    domain_prior = (np.array([0, 0, 10]) + 10 / 3) / 20
    host_prior = (np.array([0, 5, 0]) + 10 * domain_prior) / 15
    text_likelihood = np.exp(model.page_scorer()(short_page))
    text_probs = text_likelihood / text_likelihood.sum()
    declared_likelihood = (text_probs + 10 * np.array([0.9, 0.05, 0.05])) / (
        text_probs + 10
    )
    posterior = text_likelihood * declared_likelihood * host_prior
    assert row["confidence"] == pytest.approx(
        posterior.max() / posterior.sum(), abs=1e-5
    )


def test_declared_language_is_weighted_by_reliability_in_crawl(identify):
    meta_tag = '<META content="FR-ca" http-equiv="Content-Language">'
    correct_pages = [
        (None, make_html_page(generate_language_text(language, seed), language))
        for language in SYLLABLES
        for seed in range(30)
    ]
    # Simulate a template that declares every German page as French.
    mislabelled_pages = [
        (None, make_html_page(generate_language_text("de", seed), "fr"))
        for seed in range(300)
    ]
    assert identify([(None, meta_tag), *correct_pages])[0]["language"] == "fr"
    assert (
        identify([(None, meta_tag), *correct_pages, *mislabelled_pages])[0]["language"]
        == "de"
    )


def test_assigns_language_to_edge_case_pages(identify):
    unclosed_tags = "<!--" * 50_000 + "<a " * 50_000
    bodies = [
        *EDGE_CASE_TEXTS,
        unclosed_tags,
        make_html_page("", "xx"),
        make_html_page(generate_language_text("de", n_words=100_000)),
    ]
    rows = identify([(body and body[:50], body) for body in bodies] * 2)
    assert all(
        row["language"] in SYLLABLES and 1 / 3 - 1e-9 <= row["confidence"] <= 1
        for row in rows
    )
    assert [row["language"] for row in rows[: len(bodies)]] == [
        row["language"] for row in rows[len(bodies) :]
    ]
    assert (rows[-2]["declared_language"], rows[-1]["language"]) == ("xx", "de")


def test_tie_resolves_to_first_language(identify):
    (row,) = identify([(None, None)])
    assert (row["language"], row["confidence"]) == ("de", pytest.approx(1 / 3))


def test_empty_tables(spark, identify):
    assert identify([]) == []
    untrained_model = train_language_model(labelled(spark, []))
    assert collect_column(
        identify_languages(
            pages(spark, make_site_pages("a.example", "en", 1)), untrained_model
        ),
        "language",
    ) == [UNDETERMINED]
