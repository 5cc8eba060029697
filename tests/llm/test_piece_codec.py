import random
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from eventmart.llm.piece_codec import decode, encode, encode_words
from eventmart.llm.piece_model import PieceModel, default_model_path
from eventmart.llm.piece_words import WORD_BYTES, WordSplitter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    sorted_rows,
    with_doc_ids,
)


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(default_model_path())


def test_token_ids_match_sentencepiece(spark, model, small_dir):
    rng, pieces = random.Random(3), model.pieces
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <unk> <0x41>",
        "a" * 301,
        " " * 53 + "x",
        "=" * 100 + "-" * 37,
    ]
    texts += pq.read_table(f"{small_dir}/documents.parquet")["text"].to_pylist()
    texts += ["".join(rng.choices(pieces, k=30)) for _ in range(200)]
    texts += ["".join(rng.choices("aelst .=", k=60)) for _ in range(200)]
    rows = [*with_doc_ids(texts), (None, "no id"), (7, "twice"), (7, "twice")]
    reference = SentencePieceProcessor(model_file=default_model_path())
    encoded = encode(
        make_documents_df(spark, rows), model, block_bytes=50_000
    ).collect()
    assert sorted_rows(encoded) == sorted_rows(
        (doc_id, reference.encode(text or ""), True) for doc_id, text in rows
    )


def unsplittable_texts():
    """Generate synthetic DNA sequences, separator lines and letter runs where a piece could span any split point."""
    rng = random.Random(4)
    runs = [
        "".join(rng.choices(alphabet, k=3001))
        for alphabet in ("ACGT", "acgt", "aeinrst", "=-", "оснат", "ab")
    ]
    runs += [
        unit * count
        for unit in ("z", " ", "=", ".", "ла", "the", "—")
        for count in (63, 65, 129, 1500)
    ]
    return [*runs, *(f"before\n{run}, after" for run in runs)]


def test_token_ids_match_sentencepiece_for_long_unbroken_runs(spark, model):
    rows = with_doc_ids(unsplittable_texts())
    reference = SentencePieceProcessor(model_file=default_model_path())
    encoded = encode(make_documents_df(spark, rows), model).collect()
    assert sorted_rows(encoded) == sorted_rows(
        (doc_id, reference.encode(text), True) for doc_id, text in rows
    )


def test_word_splitter_is_lossless_and_limits_word_length(model):
    # The last two texts are intentionally invalid UTF-8.
    texts = [
        *map(str.encode, unsplittable_texts()),
        "с▁".encode() * 500,
        "▁".encode() * 500,
        b"\x80" * 999,
        b"z\x81" * 999,
    ]
    words = WordSplitter(model).split(pa.array(texts))
    assert b"".join(words.vocabulary.take(words.codes).to_pylist()) == b"".join(
        b" " + text for text in texts
    )
    assert max(map(len, words.vocabulary.to_pylist())) <= WORD_BYTES + max(
        map(len, model.surfaces.to_pylist())
    )


def test_encode_decode_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a literal ▁ mark",
        "z" * 100_000,
        "ла" * 30_000,
        "word " * 300_000,
    ]
    rows = sorted(
        encode(make_documents_df(spark, with_doc_ids(texts)), model)
        .withColumn("text", decode("ids", model))
        .collect()
    )
    assert [(row.text, row.round_trip) for row in rows] == [
        (text or "", True) for text in texts
    ]
    assert {row.doc_id for row in rows if not row.ids} == {0, 1}


def test_detects_round_trip_mismatch(spark, model):
    # Intentionally corrupt the model so that each token ID decodes to the next ID's piece.
    shifted_model = replace(model, surfaces=model.surfaces[1:])
    assert (
        not encode(make_documents_df(spark, [(1, "hello")]), shifted_model)
        .first()
        .round_trip
    )


def test_unigram_model_selects_most_likely_segmentation(spark, model):
    costs = {"a": 3.0, "b": 3.0, "c": 3.0, "ab": 2.5, "bc": 1.0, "abc": 4.5}
    table = pa.table(
        {
            "piece": list(costs),
            "id": pa.array(range(300, 306), pa.int32()),
            "cost": list(costs.values()),
        }
    )
    words_df = spark.createDataFrame([("abc",), ("abab",), ("aéb",)], "word string")
    unigram_model = replace(model, table=table, is_bpe=False, first_byte_id=0)
    ids_by_word = dict(encode_words(words_df, unigram_model).drop("count").collect())
    assert ids_by_word == {
        "abc": [300, 304],
        "abab": [303, 303],
        "aéb": [300, 0xC3, 0xA9, 301],
    }


def test_decode_handles_invalid_token_ids(spark, model):
    hello_ids = SentencePieceProcessor(model_file=default_model_path()).encode("hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2, None, -5, 10**6],
        [model.first_byte_id + 0xC3],
    ]
    decoded_df = spark.createDataFrame(
        with_doc_ids(id_lists), "n long, ids array<int>"
    ).select("n", decode("ids", model))
    assert sorted(map(tuple, decoded_df.collect())) == with_doc_ids(
        ["", "", "hello", "\ufffd"]
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input(spark, model, texts):
    assert [
        row.ids
        for row in encode(
            make_documents_df(spark, with_doc_ids(texts)), model
        ).collect()
    ] == [[]] * len(texts)
