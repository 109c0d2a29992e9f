"""Tests URL classification by rules and language-model likelihood ratio. All URLs are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import isnull, xxhash64

from daybook.llm import frames, queries
from daybook.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from tests.llm.support import (
    assert_preserves_conflicting_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, plans_run, get_sample_data_dir

RULES = [Rule(ALLOW, "good.example"), Rule(BLOCK, "bad.example")]


def pages(spark, urls):
    return create_df(spark, "page_id bigint, url string", enumerate(urls))


def generate_urls(rng, words, domain, count):
    def generate_slug():
        return "-".join(rng.choices(words.split(), k=2))

    return [
        f"http://{generate_slug()}.{domain}/{generate_slug()}/{rng.randrange(999)}"
        for _ in range(count)
    ]


def generate_good_and_bad_urls(rng, good_domain, bad_domain, count):
    good_urls = generate_urls(
        rng, "library garden history news school", good_domain, count
    )
    return good_urls + generate_urls(
        rng, "casino pills jackpot bets cheap", bad_domain, count
    )


def extract_char_ngrams(url):
    normalized = "\x02" * 4 + re.sub("[0-9]", "0", url.removeprefix("http://")) + "\x03"
    return [normalized[start : start + 5] for start in range(len(normalized) - 4)]


def fit_markov_model(urls):
    transition_counts = defaultdict(Counter)
    for ngram in (ngram for url in urls for ngram in extract_char_ngrams(url)):
        for start in range(5):
            transition_counts[ngram[start:4]][ngram[4]] += 1

    def log_probability(ngram):
        probability = 1 / 100
        for counts in (
            transition_counts[ngram[start:4]] for start in reversed(range(5))
        ):
            if counts.total() >= 3:
                probability = (counts[ngram[4]] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        return math.log(probability)

    return lambda url: sum(map(log_probability, extract_char_ngrams(url))) / len(
        extract_char_ngrams(url)
    )


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    long_path = "/es/" + "ab1/" * 50_000
    expected = {
        "http://a.com/x": ("a.com", "/x", "com/", ALLOW),
        "HTTP://Blog.EXAMPLE.com/en/1?q#f": (
            "blog.example.com",
            "/en/1",
            "example.com/en/",
            BLOCK,
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", ALLOW),
        "://net/fr/a\nb://c": ("net", "/fr/a\nb://c", "net/fr/", BLOCK),
        f"http://É.net{long_path}": ("É.net", long_path, "net/es/", BLOCK),
        "http://a.com?x=/en/": ("a.com", "", None),
        "http://a.com:80/": ("a.com:80", "/", None),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = with_conflicting_columns(pages(spark, expected))
    classified_df = classify_urls(pages_df.union(pages_df), queries.URL_RULES)
    rows = classified_df.select("url", "host", "path", "rule", "verdict").collect()
    assert len(rows) == 2 * len(expected)
    for url, *actual in rows:
        assert tuple(actual[: len(expected[url])]) == expected[url]
        assert actual[-1] in (ALLOW, BLOCK)
    assert_preserves_conflicting_columns(classified_df)


def test_unmatched_urls_are_classified_by_model_trained_on_rule_matches(
    spark, as_at_scale, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", -1)
    rng = random.Random(0)
    matched_urls = generate_good_and_bad_urls(rng, "good.example", "bad.example", 150)
    unmatched_urls = generate_good_and_bad_urls(rng, "other.test", "other.test", 50)
    classified_df = classify_urls(
        pages(spark, unmatched_urls + matched_urls + matched_urls[:1] * 200), RULES
    )
    rows = sorted(
        classified_df.withColumn("is_spare", xxhash64("url") % 5 == 0).collect()
    )
    assert [row.verdict for row in rows[:100]] == [ALLOW] * 50 + [BLOCK] * 50

    allow_model, block_model = (
        fit_markov_model(
            {r.url for r in rows if r.rule and r.verdict == verdict and not r.is_spare}
        )
        for verdict in (ALLOW, BLOCK)
    )
    expected = [block_model(row.url) - allow_model(row.url) for row in rows]
    assert [row.log_ratio for row in rows] == pytest.approx(expected, abs=1e-4)


def test_masking_rule_text_prevents_label_leakage(spark):
    rules = [Rule(ALLOW, "com", "/"), Rule(BLOCK, "net", "/es/")]
    sites = ["org/es/"] + ["net/es/"] * 50 + ["COM/de/"] * 150
    urls = [f"http://a.{site}x?{i}" for i, site in enumerate(sites)]
    for hide_rules, verdict in [(False, BLOCK), (True, ALLOW)]:
        classified_df = classify_urls(pages(spark, urls), rules, hide_rules=hide_rules)
        assert classified_df.where(isnull("rule")).first().verdict == verdict


def test_falls_back_to_rules_when_training_data_lacks_a_class(spark):
    urls = generate_good_and_bad_urls(random.Random(1), "other.test", "bad.example", 20)
    classified_df = classify_urls(
        pages(spark, urls), [*RULES, Rule(ALLOW, "bad.example")]
    )
    assert to_multiset(classified_df.select("verdict", "block_probability")) == {
        (ALLOW, None): 20,
        (BLOCK, None): 20,
    }
    assert classify_urls(pages(spark, []), []).collect() == []


def test_sample_pages_are_classified_without_python_udfs_or_nested_loop_joins(spark):
    with plans_run(spark) as plans:
        rows = queries.url_verdicts(spark, get_sample_data_dir("sf0.01")).collect()
    assert len({row.page_id for row in rows}) == len(rows) == 250
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))
