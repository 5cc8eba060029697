import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from eventmart.llm.queries import URL_RULES, classify_pages
from eventmart.llm.url_filter import (
    count_words,
    fit_classifier,
    classify_urls,
    segment_names,
    tokenize_urls,
)
from tests.llm.corpus import sorted_rows, table

SCHEMA = "page_id long, url string"


@pytest.fixture(scope="module")
def word_counts(spark):
    text = "Cheap pills, lucky casino. Garden news, city library; sussex sussex sus sex www org com shop"
    return count_words(spark.createDataFrame([(text,), (None,)], "text string"))


def test_viterbi_finds_minimum_cost_segmentation(spark):
    rng = random.Random(2)
    counts = {
        "".join(rng.choices("abc", k=rng.randint(1, 4))): rng.randint(1, 500)
        for _ in range(25)
    }
    names = {"".join(rng.choices("abcd", k=rng.randint(1, 10))) for _ in range(60)}

    def compute_cost(words):
        log_total = math.log10(sum(counts.values()) + 1)
        return sum(
            log_total - (math.log10(counts[word]) if word in counts else -len(word))
            for word in words
        )

    def iter_segmentations(name):
        for num_splits in range(len(name)):
            for split_points in itertools.combinations(range(1, len(name)), num_splits):
                yield [
                    name[start:end]
                    for start, end in itertools.pairwise([0, *split_points, len(name)])
                ]

    results = segment_names(
        spark.createDataFrame([(name,) for name in names], "name string"),
        spark.createDataFrame(list(counts.items()), "word string, count long"),
    ).collect()
    assert {"".join(row.words) for row in results} == names
    for name, words in results:
        assert compute_cost(words) == pytest.approx(
            min(map(compute_cost, iter_segmentations(name)))
        )


def test_parses_urls_and_applies_rules(spark, word_counts):
    # Synthetic URLs, each with its expected host, path, rule and verdict.
    cases = [
        (
            "https://WWW.Example.com/en/A?q=/x#y",
            "www.example.com",
            "/en/A",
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
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://net/es/\nx", "net", "/es/\nx", "net/es/", "block"),
        ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
        ("a?b://c#d://e/", "c", "", None, "allow"),
        ("http://" + "x" * 20_000, "x" * 20_000, "", None, "allow"),
        *[(url, "", "", None, "allow") for url in ("example.com/en/", "", None, None)],
    ]
    tokenized_df = tokenize_urls(
        table(spark, [(None, case[0]) for case in cases], SCHEMA), word_counts
    )
    classified_df = classify_urls(
        tokenized_df, URL_RULES, fit_classifier(tokenized_df, F.lit(False))
    )
    assert sorted_rows(
        classified_df.select("host", "path", "rule", "verdict").collect()
    ) == sorted_rows(c[1:] for c in cases)


def test_classifies_unseen_hosts_by_segmented_words(spark, word_counts):
    # Synthetic hosts: negative IDs are blocked examples, positive IDs are allowed, and null IDs are held out.
    labelled = [
        (-1, "cheapcasino"),
        (-1, "luckypills"),
        (1, "gardennews"),
        (1, "citylibrary"),
        (1, "sussexshop"),
    ]
    unseen = [
        (None, host)
        for host in ("cheappills", "luckycasino", "sussexlibrary", "unheardof")
    ]
    pages_df = table(
        spark,
        [(label, f"http://{host}.org/") for label, host in labelled * 5 + unseen],
        SCHEMA,
    )
    tokenized_df = tokenize_urls(pages_df, word_counts)
    classified_df = classify_urls(
        tokenized_df, [], fit_classifier(tokenized_df, F.col("page_id") < 0)
    ).filter("page_id IS NULL")
    assert {
        " ".join(row.host_words): row.verdict for row in classified_df.collect()
    } == {
        "cheap pills org": "block",
        "lucky casino org": "block",
        "sussex library org": "allow",
        "unheardof org": "allow",
    }


def test_empty_input(spark, tmp_path):
    spark.createDataFrame([], f"{SCHEMA}, html string").write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert classify_pages(spark, str(tmp_path)).isEmpty()
