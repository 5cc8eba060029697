import random

from eventmart.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    with_doc_ids,
)


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in rows:
        lines, removed = text.split("\n") if text else [], set()
        for start in range(len(lines) - 2):
            window = tuple(lines[start : start + 3])
            if window in seen and "".join(window).strip():
                removed.update(range(start, start + 3))
            seen.add(window)
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, None if text is None else cleaned_text, len(lines), len(removed)


def test_matches_single_pass_reference(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "\n".join(rng.choices([*"abcdefgé ", ""], k=rng.randrange(15)))
            for _ in range(200)
        ),
    ]
    texts += [
        "\n".join(str(rng.randrange(40)) for _ in range(50_000)),
        *["hot\nfooter\nlines"] * 600,
    ]
    rows = [*with_doc_ids(texts), (None, "own\nhot\nfooter\nlines")]
    cleaned = (
        remove_repeated_lines(make_documents_df(spark, rows)).drop("removed").collect()
    )
    assert sorted_rows(cleaned) == sorted_rows(reference_line_dedup(rows))


def test_merges_spans_and_treats_duplicate_rows_as_one_document(spark):
    first = "\n".join("abcdxyz")
    second = "\n".join("abcd-xyzabc")
    cleaned = remove_repeated_lines(
        make_documents_df(spark, [(1, first), (2, second)] * 2)
    ).collect()
    results = [
        (row.text, [tuple(span) for span in row.removed]) for row in sorted(cleaned)
    ]
    assert results == [(first, [])] * 2 + [("-", [(0, 4), (5, 11)])] * 2


def test_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).isEmpty()
