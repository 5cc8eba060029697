import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventmart.llm.language_id import (
    count_ngrams,
    identify_languages,
    keep_known_languages,
    learn_profiles,
    build_text_profiles,
)
from eventmart.llm.queries import identify_document_languages, read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    with_doc_ids,
    physical_plan,
    table,
)

SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (1, "the weather is fine and the children are playing in the garden", "en"),
        (None, "das Wetter ist schön und die Kinder spielen im Garten", "de"),
        (3, None, "fr"),
        (4, "unlabelled", None),
    ]
    return learn_profiles(table(spark, rows, SCHEMA), size=200)


def test_held_out_accuracy(spark, small_dir):
    predictions = (
        identify_document_languages(spark, small_dir)
        .join(read_table(spark, small_dir, "documents"), "doc_id")
        .collect()
    )
    assert (
        np.mean([row.lang_pred == row.lang for row in predictions if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions)


@pytest.mark.parametrize("text", [*EDGE_CASE_TEXTS, "Banana bandana, BANANA!"])
def test_counts_ngrams_of_space_padded_words(text):
    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", (text or "").lower())]
    expected = Counter(
        word[i : i + n]
        for word in words
        for n in range(1, 5)
        for i in range(len(word) - n + 1)
    )
    del expected[" "]
    text_indices, _, counts = count_ngrams(pa.array(["before", text, "after"]))
    assert sorted(counts[text_indices == 1]) == sorted(expected.values())


def test_score_uses_out_of_place_distance(profiles):
    texts = pa.array(["the kinder are in the Garten"])
    text_ngrams = build_text_profiles(texts, 50)[1]
    distances = []
    for language in range(len(profiles.names)):
        language_mask = profiles.language == language
        ranks = dict(
            zip(
                profiles.grams[language_mask], profiles.rank[language_mask], strict=True
            )
        )
        distances.append(
            sum(
                abs(ranks[ngram] - i) if ngram in ranks else 200
                for i, ngram in enumerate(text_ngrams)
            )
        )
    (prediction,) = profiles.nearest(texts, 50).to_pylist()
    assert prediction["lang_pred"] == profiles.names[np.argmin(distances)]
    assert prediction["score"] == pytest.approx(1 - min(distances) / (50 * 200))


def test_handles_edge_case_rows(spark, profiles):
    rows = [
        *with_doc_ids(EDGE_CASE_TEXTS),
        (None, "the " * 500 + "die Kinder spielen " * 50_000),
        (20, "中文"),
        (20, "中文"),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, rows), profiles
    ).select("doc_id", "lang_pred", "score")
    assert physical_plan(predictions_df).count("nearest(") == 1
    results = predictions_df.collect()
    assert len(results) == len(rows)
    assert {row.doc_id for row in results if row.lang_pred == "und"} == {0, 1, 2, 3, 5}
    assert {row.doc_id for row in results if row.score == 0} == {0, 1, 2, 3, 5, 20}
    assert [row.lang_pred for row in results if row.doc_id is None] == ["de"]


def test_filter_keeps_known_language_rows_unchanged(spark, profiles):
    docs_df = make_documents_df(
        spark, with_doc_ids(["the garden", "im Garten", "中文", "123", None])
    )
    assert sorted_rows(
        keep_known_languages(docs_df, profiles).collect()
    ) == sorted_rows(docs_df.filter("doc_id < 2").collect())


def test_empty_training_set(spark):
    empty_df = table(spark, [], SCHEMA)
    profiles = learn_profiles(empty_df)
    docs_df = make_documents_df(spark, with_doc_ids(["words", "123"]))
    assert identify_languages(empty_df, profiles).isEmpty()
    assert (
        identify_languages(docs_df, profiles)
        .filter(F.col("lang_pred") == "und")
        .count()
        == 2
    )
    assert [
        row.doc_id for row in keep_known_languages(docs_df, profiles).collect()
    ] == [0]
