import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm import near_dedup
from eventmart.llm.bag_minhash import Bags
from eventmart.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    random_words,
    with_doc_ids,
)


def shingle_counts(text, shingle_size=5):
    words = (text or "").encode().lower().split()
    return Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(1, len(words) - shingle_size + 1))
    )


def reference_clusters(texts):
    """Cluster texts into connected components using all-pairs weighted Jaccard similarity."""
    shingles = [
        {
            (shingle, i)
            for shingle, count in shingle_counts(text).items()
            for i in range(count)
        }
        for text in texts
    ]
    labels = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap / (len(shingles[a]) + len(shingles[b]) - overlap) >= 0.8:
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return dict(enumerate(labels))


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return words


@pytest.mark.parametrize(
    "counts",
    [
        ((1, 1, 1, 0), (0, 1, 1, 1)),
        ((3,), (4,)),
        ((1000, 5, 1, 0), (700, 6, 0, 90)),
        ((5,) * 4, (7,) * 4),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(counts):
    texts = [
        " ".join(f"w{word} " * count for word, count in enumerate(word_counts))
        for word_counts in counts
    ]
    left, right = Bags.of(pa.array(texts), 1).signatures(20_000)
    assert np.mean(left == right) == pytest.approx(
        np.min(counts, 0).sum() / np.max(counts, 0).sum(), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    texts = pa.array(
        [*EDGE_CASE_TEXTS, " ".join(random_words(random.Random(6), 3000, 3))]
    )
    batched = Bags.of(texts, 5).signatures(120)
    assert np.array_equal(
        batched,
        [Bags.of(texts[i : i + 1], 5).signatures(120)[0] for i in range(len(texts))],
    )


def test_clusters_match_all_pairs_reference(spark):
    rng = random.Random(7)
    base_doc, boilerplate, chain_doc, long_doc = (
        random_words(rng, n) for n in (150, 100, 120, 30_000)
    )
    docs = [apply_random_edits(rng, base_doc, rng.randint(1, 4)) for _ in range(120)]
    docs += [boilerplate + random_words(rng, rng.randint(5, 40)) for _ in range(80)]
    docs += [chain_doc := apply_random_edits(rng, chain_doc, 2) for _ in range(25)]
    docs += [["spam"] * count for count in (20, 23, 40, 400, 480)] + [
        long_doc,
        apply_random_edits(rng, long_doc, 99),
        long_doc[:15_000],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "A",
        "a b",
        *map(" ".join, docs),
        *[" ".join(random_words(rng, 30))] * 300,
    ]
    rng.shuffle(texts)

    clusters = cluster_near_duplicates(
        make_documents_df(
            spark, [*with_doc_ids(texts), (0, texts[0]), (None, texts[0])]
        )
    ).collect()
    assert sorted_rows(clusters) == sorted_rows(
        (i, label, i == label) for i, label in reference_clusters(texts).items()
    )


def test_finds_edges_that_require_later_pivots(spark, monkeypatch):
    """Force a chain of near-duplicates into one LSH bucket, where each edge requires a separate pivot."""
    monkeypatch.setattr(near_dedup, "PIVOTS_PER_PASS", 2)
    monkeypatch.setattr(
        near_dedup,
        "band_keys",
        lambda rows, bands: np.zeros((len(rows), bands), np.uint64),
    )
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words[start : start + 100]) for start in range(0, 56, 8)]
    clusters = cluster_near_duplicates(
        make_documents_df(spark, with_doc_ids(texts)), SimilarityConfig(bands=1)
    ).collect()
    assert {row.class_id for row in clusters} == {0}


def test_keeps_one_unmodified_document_per_cluster(spark):
    docs_df = make_documents_df(
        spark, [(5, "The same"), (3, "the  same"), (4, "another"), (None, "another")]
    )
    assert sorted_rows(drop_near_duplicates(docs_df).collect()) == sorted_rows(
        docs_df.filter("doc_id IS DISTINCT FROM 5").collect()
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(make_documents_df(spark, [])).isEmpty()
