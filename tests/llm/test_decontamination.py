import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eventmart.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from eventmart.llm.fm_index import FmIndex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    random_words,
    with_doc_ids,
    physical_plan,
    table,
)

SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_decontamination(rows, benchmark_items):
    ngram_index = {}
    for item_id, text in benchmark_items:
        words = split_words(text)
        for start in range(max(1, len(words) - 12) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, text in rows:
        words = split_words(text)
        hits = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    hits.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hits), sorted(
            map(str, matched_ids - {None})
        ), bool(hits) and 20 * len(hits) >= len(words)


@given(
    st.lists(st.integers(1, 3), max_size=200),
    st.lists(st.integers(1, 3), min_size=1, max_size=5),
)
@settings(deadline=None, database=None)
def test_fm_index_locates_all_occurrences(text, pattern):
    index = FmIndex(np.array(text, np.int64))
    length = np.array([len(pattern)])
    (first,), (count,) = index.search(
        np.array([s if s in text else 0 for s in pattern]), length, length
    )
    expected = [
        start
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 4000, "block_bytes": 800}])
def test_matches_brute_force_ngram_scan(spark, sizes):
    rng = random.Random(9)
    passages = [random_words(rng, rng.choice([3, 12, 13, 14, 40])) for _ in range(25)]
    benchmark_items = with_doc_ids(
        [*map(" ".join, passages), None, "...", "한글", "echo " * 20]
    )
    benchmark_items += [
        benchmark_items[0],
        (100, benchmark_items[0][1]),
        (None, "no\u00a0break"),
    ]
    texts = [*EDGE_CASE_TEXTS, "ECHO, " * 40_000, *("echo " * 7,) * 2]
    for _ in range(150):
        parts = [
            random_words(rng, rng.randrange(300)),
            *(p[rng.randrange(3) :] for p in rng.sample(passages, 2)),
        ]
        separator = rng.choice([" ", ", ", "_\n"])
        texts.append(
            separator.join(
                word for part in rng.sample(parts, 2) for word in part
            ).upper()
        )
    rows = [*with_doc_ids(texts), (None, texts[-1]), (20, texts[20])]
    flagged_df = find_contamination(
        make_documents_df(spark, rows), table(spark, benchmark_items, SCHEMA), **sizes
    )
    result_df = flagged_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    )
    assert physical_plan(result_df).count("search(") == 1
    assert sorted_rows(result_df.collect()) == sorted_rows(
        reference_decontamination(rows, benchmark_items)
    )


def test_removes_contaminated_spans_and_rows(spark):
    benchmark_df = table(spark, [(1, "red fox"), (2, "fox runs")], SCHEMA)
    texts = [
        "\U0001f600é: Red fox, runs! ñ red-fox",
        None,
        "x " * 38 + "red fox",
        "x " * 39 + "red fox",
    ]
    docs_df = make_documents_df(spark, with_doc_ids(texts))
    cleaned_df = remove_contaminated_spans(
        find_contamination(docs_df, benchmark_df)
    ).select("doc_id", "text")
    assert sorted(map(tuple, cleaned_df.collect())) == with_doc_ids(
        ["\U0001f600é: ! ñ ", None, "x " * 38, "x " * 39]
    )
    filtered_df = drop_contaminated(docs_df, benchmark_df)
    assert physical_plan(filtered_df).count("search(") == 1
    assert sorted_rows(filtered_df.collect()) == sorted_rows(
        docs_df.filter("doc_id IN (1, 3)").collect()
    )


def test_empty_tables(spark):
    assert find_contamination(
        make_documents_df(spark, []), table(spark, [(1, "a")], SCHEMA)
    ).isEmpty()
    assert drop_contaminated(
        make_documents_df(spark, with_doc_ids(EDGE_CASE_TEXTS)),
        table(spark, [], SCHEMA),
    ).count() == len(EDGE_CASE_TEXTS)
