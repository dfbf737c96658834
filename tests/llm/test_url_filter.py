"""Tests that matching rules take precedence and character n-gram models match a Python reference. All URLs are synthetic."""

import math
import re
from collections import Counter
from collections.abc import Callable

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from tests.llm.corpus import TextGenerator, conflicting_columns, fold, table
from tests.support import collect_by_key, collect_rows
from thumbtrace.llm.queries import URL_RULES
from thumbtrace.llm.url_filter import UrlRule, classify_urls

EXPECTED_DECISIONS = {
    "http://A.Example.NET/en/x?q=/de/#top": (
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "x://net/": ("net", "/", "net/", "block"),
    "http://a.org/fr/\n://b": ("a.org", "/fr/\n://b", "org/fr/", "allow"),
    "http://example.com/de/"
    + "é" * 20_000: ("example.com", "/de/" + "é" * 20_000, "example.com/de/", "block"),
    "http://a.net": ("a.net", "", None),
    "http://a.net?/": ("a.net", "", None),
    "http://É.net:80/": ("É.net:80", "/", None),
    "http://internet/": ("internet", "/", None),
    "a.net/en/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
}


def fit_reference_scorer(
    pages_df, verdict_by_url: dict[str, str], order: int
) -> Callable[[str], float]:
    """Fit character n-gram models in pure Python and return a function giving a URL's mean log-likelihood ratio."""

    def extract_ngrams(url: str) -> list[str]:
        padded = "\x02" * order + fold(url) + "\x03"
        return [padded[offset : offset + order + 1] for offset in range(len(url) + 1)]

    counts = {verdict: Counter() for verdict in ("allow", "block")}
    for url in {
        row.url for row in pages_df.where(pmod(xxhash64("url"), lit(5)) != 0).collect()
    } & verdict_by_url.keys():
        counts[verdict_by_url[url]].update(
            ngram[start:] for ngram in extract_ngrams(url) for start in range(order + 1)
        )

    def compute_likelihood(verdict: str, ngram: str) -> float:
        if not ngram:
            return 1 / 256
        context_counts = {
            key: count
            for key, count in counts[verdict].items()
            if key[:-1] == ngram[:-1]
        }
        total = sum(context_counts.values()) + len(context_counts)
        retained_probs = {
            key: n / total
            for key, n in context_counts.items()
            if sum(counter[key] for counter in counts.values()) >= 2
        }
        return retained_probs.get(ngram, 0) + (
            1 - sum(retained_probs.values())
        ) * compute_likelihood(verdict, ngram[1:])

    def compute_log_ratio(url: str) -> float:
        log_ratios = [
            math.log(
                compute_likelihood("block", ngram) / compute_likelihood("allow", ngram)
            )
            for ngram in extract_ngrams(url)
        ]
        return sum(log_ratios) / len(log_ratios)

    return compute_log_ratio


def test_applies_longest_matching_rule_and_classifies_every_row(spark):
    urls = [*EXPECTED_DECISIONS] * 2
    rows = collect_rows(
        classify_urls(
            table(spark, url=urls, **conflicting_columns(len(urls), "verdict", "key")),
            URL_RULES,
        )
    )
    assert Counter(row["url"] for row in rows) == Counter(urls)
    for row in rows:
        expected = EXPECTED_DECISIONS[row["url"]]
        assert (row["host"], row["path"], row["rule"], row["verdict"])[
            : len(expected)
        ] == expected
        assert (
            row["verdict"] in ("allow", "block")
            and 0 <= row["block_probability"] <= 1
            and row["key"] == "extra"
        )


def test_unmatched_urls_are_classified_by_ngram_model(spark):
    generator, order = TextGenerator(10), 3
    topics = {
        "allow": ["library", "Recipes", "garden"],
        "block": ["casino", "jackpot", "bets\U0001f642"],
    }
    paths = [
        (verdict, "-".join(generator.choices(topics[verdict], k=6)))
        for verdict in [*topics] * 150
    ]
    matched_urls = {
        f"http://{verdict[0]}.test/{path}": verdict for verdict, path in paths[:240]
    }
    unmatched_urls = {
        f"http://other.test/{path}": verdict for verdict, path in paths[240:]
    }
    pages_df = table(spark, url=[*matched_urls, *matched_urls, *unmatched_urls])

    classified_df = classify_urls(
        pages_df, [UrlRule("allow", "a.test"), UrlRule("block", "b.test")], order
    ).distinct()

    actual = collect_by_key(classified_df, "url", "verdict", "log_ratio")
    assert {
        url: verdict for url, (verdict, _) in actual.items()
    } == matched_urls | unmatched_urls

    reference_scorer = fit_reference_scorer(pages_df, matched_urls, order)
    for url in list(unmatched_urls)[:4]:
        assert actual[url][1] == pytest.approx(reference_scorer(url), abs=1e-6)


def test_learns_rare_word_despite_high_volume_of_other_text(spark):
    matched_urls = {
        f"http://{v[0]}.test/{i}/" + "page/" * 2000: v
        for v in ("allow", "block")
        for i in range(60)
    }
    matched_urls |= {f"http://b.test/{i}/zqxjv": "block" for i in range(6)}
    rare_word_url = "http://other.test/zqxjv"
    unseen_word_url = "http://other.test/vjxqz"
    pages_df = table(spark, url=[*matched_urls, rare_word_url, unseen_word_url])

    log_ratios = collect_by_key(
        classify_urls(
            pages_df, [UrlRule("allow", "a.test"), UrlRule("block", "b.test")]
        ),
        "url",
        "log_ratio",
    )

    assert log_ratios[rare_word_url] > log_ratios[unseen_word_url] + 0.5
    reference_scorer = fit_reference_scorer(pages_df, matched_urls, order=4)
    for url in (rare_word_url, unseen_word_url):
        assert log_ratios[url] == pytest.approx(reference_scorer(url), abs=1e-6)


def test_defaults_to_allow_without_training_data_and_uses_no_python_udfs(spark, capsys):
    classified_df = classify_urls(table(spark, url=["http://a.test/"]), [])
    assert collect_by_key(classified_df, "host", "verdict", "block_probability") == {
        "a.test": ("allow", 0.5)
    }
    classified_df.explain()
    assert not re.search("Python|Pandas|InArrow", capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert not classify_urls(table(spark, url=[]), URL_RULES).collect()
