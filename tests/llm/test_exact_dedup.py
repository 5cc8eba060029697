from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventmart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_heavy_hitters,
    mark_exact_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    with_doc_ids,
)

LONG_TEXT = "long " * 200_000
ROWS = with_doc_ids(
    [
        *EDGE_CASE_TEXTS,
        "A",
        LONG_TEXT,
        LONG_TEXT,
        LONG_TEXT + ".",
        *["hot"] * 100,
        *(f"text {i // 2}" for i in range(200)),
    ]
)
ROWS += [
    (None, "hot"),
    (None, "only unnamed"),
    (None, "only unnamed"),
    (900, "hot"),
    (900, "hot"),
    ROWS[-1],
]
DUPLICATE_COUNTS = Counter(text or "" for _, text in ROWS)
RETAINED_DOC_IDS = {
    text or "": doc_id
    for doc_id, text in sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
}


@pytest.mark.parametrize("counters", [8, 4096])
def test_keeps_max_doc_id_regardless_of_heavy_hitters(spark, counters):
    docs_df = make_documents_df(spark, ROWS)
    marked = mark_exact_duplicates(docs_df, counters).collect()
    texts = [(doc_id, text or "") for doc_id, text in ROWS]
    expected = [
        (
            doc_id,
            RETAINED_DOC_IDS[text],
            DUPLICATE_COUNTS[text],
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in texts
    ]
    assert sorted_rows(
        (row.doc_id, row.keep_id, row.group_size, row.text_sha256) for row in marked
    ) == sorted_rows(expected)
    assert Counter(row.doc_id for row in marked if row.kept) == Counter(
        RETAINED_DOC_IDS.values()
    )

    deduped_df = drop_exact_duplicates(docs_df, counters)
    assert deduped_df.columns == docs_df.columns
    assert sorted_rows(
        (row.text or "", row.doc_id) for row in deduped_df.collect()
    ) == sorted_rows(RETAINED_DOC_IDS.items())


def test_only_verified_heavy_hitters_are_broadcast(spark):
    digest = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    digests_df = spark.range(9000, numPartitions=5).select(
        digest.alias("digest"), F.col("id").alias("claim")
    )
    assert sorted_rows(find_heavy_hitters(digests_df, 10).collect()) == [
        ("hot", 8997, 3000)
    ]


def test_empty_input(spark):
    assert mark_exact_duplicates(make_documents_df(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents_df(spark, [])).isEmpty()
