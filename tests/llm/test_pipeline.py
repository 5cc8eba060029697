import random

import corpus_pipeline
from tests.llm.corpus import table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_tables(spark, data_dir, docs, benchmark_items):
    rows = [
        (doc_id, text, None if doc_id == 2 else "en", None, None)
        for doc_id, text in docs
    ]
    table(spark, rows, SCHEMA).write.parquet(str(data_dir / "documents.parquet"))
    table(spark, benchmark_items, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_pipeline_applies_all_stages(spark, tmp_path):
    rng = random.Random(10)
    syllables = ["the", "ing", "an", "er", "st", "ou", "re"]
    clean, exact_dup, near_dup, contaminated, null_id_text, long_text = (
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words))
        for num_words in (*[150] * 5, 50_000)
    )
    docs = [
        (1, clean),
        (1, clean),
        (2, long_text),
        (3, None),
        (4, ""),
        (5, "1234 ?!"),
        (None, null_id_text),
    ]
    docs += [
        (10, exact_dup),
        (11, exact_dup),
        (20, near_dup),
        (21, near_dup + " more"),
        (30, contaminated),
    ]
    result = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, docs, [(1, contaminated[:200])])
    ).collect()
    assert sorted(row.doc_id or 0 for row in result) == [0, 1, 2, 11, 20]
    assert all(row.round_trip and row.n_tokens == len(row.ids) > 0 for row in result)


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
