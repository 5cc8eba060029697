import math
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from eventmart.llm.arrays import count_distinct_rows, factorize_rows
from eventmart.llm.elias_fano import EliasFano
from eventmart.llm.language_model import score, tokenize, train
from eventmart.llm.ngram_trie import PROBABILITIES, quantise
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    with_doc_ids,
)

DISCOUNT = 0.8


class ReferenceModel:
    """Dictionary-based reference n-gram model with interpolated absolute discounting."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.events(text):
                for context in contexts:
                    self.followers[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }

    def events(self, text):
        tokens = ["start", *(text or "").encode().lower().split(), "end"]
        for i in range(1, len(tokens)):
            yield [
                tuple(tokens[i - n : i]) for n in range(min(self.order, i + 1))
            ], tokens[i]

    def score(self, text, quantiser=lambda probability: probability):
        log_prob = 0
        for contexts, token in self.events(text):
            probability = 1 / (len(self.followers[()]) + 1)
            for context in filter(self.totals.get, contexts):
                counts = self.followers[context]
                total = self.totals[context]
                discounted = max(counts[token] - DISCOUNT, 0) / total
                backoff = DISCOUNT * len(counts) / total
                probability = quantiser(discounted) + quantiser(backoff) * probability
            log_prob += math.log10(probability)
        return log_prob

    def unigram_figures(self, text):
        counts = [self.followers[()][token] for _, token in self.events(text)]
        smoothed_total = self.totals[()] + 0.1 * (len(self.followers[()]) + 1)
        return (
            len(counts),
            sum(map(bool, counts)),
            sum(math.log10((count + 0.1) / smoothed_total) for count in counts),
        )


def in_one_byte(probability):
    return PROBABILITIES[quantise(np.array(probability))]


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 2**50)),
    st.lists(st.integers(0, 2**51)),
)
@settings(deadline=None, database=None)
def test_elias_fano_indexing_and_search_match_numpy(values, extra_targets):
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(EliasFano.encode(values))
    targets = np.concatenate([values, values + 1, np.array(extra_targets, np.int64)])
    indices, is_equal = sequence.successor(targets)
    assert np.array_equal(sequence[np.arange(len(values))], values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(is_equal, np.isin(targets, values))


@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**63 - 1)] * 3)))
@settings(deadline=None, database=None)
def test_factorize_rows_matches_sorted_set(rows):
    unique_indices, codes = factorize_rows(
        list(np.array(rows, np.int64).reshape(-1, 3).T)
    )
    assert [rows[position] for position in unique_indices] == sorted(set(rows))
    assert [rows[position] for position in unique_indices[codes]] == rows


@given(st.lists(st.tuples(*[st.integers(0, 2) | st.integers(0, 2**31 - 1)] * 3)))
@settings(deadline=None, database=None)
def test_count_distinct_rows_matches_sorted_counter(rows):
    distinct, counts = count_distinct_rows(np.array(rows, np.int32).reshape(-1, 3).T)
    assert list(zip(map(tuple, distinct.T.tolist()), counts, strict=True)) == sorted(
        Counter(rows).items()
    )


def test_elias_fano_sorted_bulk_lookups_have_low_memory_overhead():
    values = np.cumsum(np.random.default_rng(0).integers(1, 5000, 1_000_000))
    sequence = EliasFano(EliasFano.encode(values))
    positions = np.arange(len(values))
    tracemalloc.start()
    try:
        decoded, (indices, is_equal) = sequence[positions], sequence.successor(values)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        np.array_equal(decoded, values)
        and np.array_equal(indices, positions)
        and is_equal.all()
    )
    assert peak_bytes < 2.5 * values.nbytes


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 10_000 << 10, 10_000))
    assert 8 * len(EliasFano.encode(values)) / len(values) < 12.1


@pytest.mark.parametrize(
    ("order", "shard_tokens"), [(3, 400), (4, 10**6), (2, 400), (4, 400)]
)
def test_scores_match_reference_model(spark, order, shard_tokens):
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(random_words(rng, rng.randrange(60), 300)) for _ in range(150)),
    ]
    rows = [
        *with_doc_ids([*texts, "Hot pair w1 hot PAIR w2 " * 700]),
        (None, "w1 w2"),
        (500, "w2 w3"),
        (500, "w2 w3"),
    ]
    is_training = ~(F.col("doc_id") % 7).eqNullSafe(0)
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is None or doc_id % 7], order
    )

    corpus = tokenize(make_documents_df(spark, rows), is_training, block_bytes=3000)
    model = train(corpus, order, DISCOUNT, shard_tokens)
    unseen_rows = [(600, "hot pair unseen w1 w2 hot"), (601, "nothing known")]
    unseen_corpus = tokenize(
        make_documents_df(spark, unseen_rows), F.lit(False), corpus.vocabulary
    )
    scored = score(corpus, model).collect() + score(unseen_corpus, model).collect()

    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows + unseen_rows
    )
    assert (len(model.crown.value.keys) > 1) == (model.shards > 1)
    for row in scored:
        text = dict(rows + unseen_rows)[row.doc_id]
        assert row[1:4] == pytest.approx(reference.unigram_figures(text))
        assert row.score == pytest.approx(reference.score(text, in_one_byte))
        assert row.score == pytest.approx(
            reference.score(text), abs=0.04 * row.n_tokens
        )


@pytest.mark.parametrize("texts", [[], ["some words " * 200_000, None]])
def test_empty_training_set(spark, texts):
    corpus = tokenize(make_documents_df(spark, with_doc_ids(texts)), F.lit(False))
    assert [row[2:] for row in score(corpus, train(corpus)).collect()] == [
        (0, 0, 0)
    ] * len(texts)
