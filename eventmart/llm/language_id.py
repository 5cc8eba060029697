"""Language identification by rank-order profiles (Cavnar and Trenkle, "N-Gram-Based Text Categorization", 1994).

A profile lists the top character n-grams of a text or a language in descending order of frequency. A text is
assigned the language whose profile has the smallest out-of-place distance to its own.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.arrays import (
    to_struct_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    run_start_mask,
)
from eventmart.llm.sharing import broadcast
from eventmart.llm.texts import text_chunk_slices

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Caps the number of broadcast profiles. A column with more distinct values is not a valid language label.
MAX_LANGUAGES = 2000

_CHUNK_BYTES = 1 << 16
_NGRAM_HASH_MASK = 0xFFFFFFFF


@dataclass(frozen=True)
class LanguageProfiles:
    """Profiles of at most ``size`` n-grams. Each entry of the sorted ``grams`` has a ``language`` and a ``rank``."""

    names: list[str]
    size: int
    grams: np.ndarray
    language: np.ndarray
    rank: np.ndarray

    def nearest(self, texts: pa.Array, max_ngrams: int) -> pa.StructArray:
        """Predict the closest language for each text from its ``max_ngrams`` most frequent n-grams."""
        lengths, ngrams = build_text_profiles(texts, min(max_ngrams, self.size))
        match_starts = np.searchsorted(self.grams, ngrams, "left")
        match_counts = np.searchsorted(self.grams, ngrams, "right") - match_starts
        matches = concat_ranges(match_starts, match_counts)
        text_idx = np.repeat(owners(lengths), match_counts)
        rank = np.repeat(concat_ranges(0, lengths), match_counts)

        # An n-gram missing from a profile gets the maximum penalty (the profile size), so only matches add to a score.
        width = len(self.names) + 1
        gain = self.size - np.abs(rank - self.rank[matches])
        gains = np.bincount(
            text_idx * width + self.language[matches], gain, len(texts) * width
        ).reshape(-1, width)
        best_idx = np.where(lengths > 0, gains.argmax(axis=1), len(self.names))
        score = gains.max(axis=1) / (self.size * np.maximum(lengths, 1))
        return to_struct_array(
            lang_pred=pa.array([*self.names, UNDETERMINED]).take(best_idx), score=score
        )


def learn_profiles(
    documents: DataFrame, size: int = 4000, sample_per_language: int = 10_000
) -> LanguageProfiles:
    """Learn a profile from the ``text`` of each non-null ``lang``.

    Languages with more than ``sample_per_language`` documents are downsampled to about that many by row hash.
    Ties between n-grams are broken by their hash.
    """
    labelled = documents.select("doc_id", "lang", "text").dropna(
        subset=["lang", "text"]
    )
    doc_counts = labelled.groupBy("lang").count()
    names = sorted(row.lang for row in doc_counts.take(MAX_LANGUAGES + 1))
    if len(names) > MAX_LANGUAGES:
        raise ValueError(
            f"The lang column has more than {MAX_LANGUAGES} distinct values."
        )
    is_sampled = (
        F.pmod(F.xxhash64("doc_id", "text"), F.col("count")) < sample_per_language
    )
    sample = (
        labelled.join(F.broadcast(doc_counts), "lang")
        .filter(is_sampled)
        .select("lang", "text")
    )
    counts = sample.mapInArrow(
        _count_ngrams_by_language, "lang string, gram long, count long"
    ).groupBy("lang", "gram")
    totals = counts.agg((-F.sum("count")).alias("rarity"))

    def top_k(entries: Column) -> Column:
        return F.slice(F.sort_array(entries), 1, size).alias("top")

    partial_profiles = totals.groupBy("lang", F.col("gram") % 64).agg(
        top_k(F.collect_list(F.struct("rarity", "gram")))
    )
    profiles = partial_profiles.groupBy("lang").agg(
        top_k(F.flatten(F.collect_list("top")))
    )
    entries = (
        profiles.select("lang", F.posexplode("top.gram").alias("rank", "gram"))
        .toArrow()
        .sort_by("gram")
    )
    language = pc.index_in(entries["lang"], pa.array(names, pa.string()))
    return LanguageProfiles(
        names,
        size,
        entries["gram"].to_numpy(),
        language.to_numpy(),
        entries["rank"].to_numpy(),
    )


def identify_languages(
    documents: DataFrame, profiles: LanguageProfiles, max_ngrams: int = 400
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, based only on its full ``text`` and without a shuffle.

    The score is one minus the out-of-place distance divided by its maximum. Ties are broken by language name.
    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there are no profiles.
    Existing columns with these two names are overwritten; other columns, and null or duplicate rows, pass through.
    """
    profiles_bc = broadcast(documents.sparkSession, profiles)

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        chunks = text_chunk_slices(texts, _CHUNK_BYTES)
        return pa.concat_arrays(
            [profiles_bc.value.nearest(texts[chunk], max_ngrams) for chunk in chunks]
        )

    prediction = predict_language("text")
    return documents.withColumns(
        {"lang_pred": prediction.lang_pred, "score": prediction.score}
    )


def keep_known_languages(
    documents: DataFrame, profiles: LanguageProfiles, min_score: float = 0.1
) -> DataFrame:
    """Filter to rows that contain letters and score at least ``min_score`` for a learned language.

    Rows are returned unchanged. If there are no profiles to compare against, only texts without letters are dropped.
    """
    if not profiles.names:
        return documents.filter(F.col("text").rlike(r"\p{L}"))
    scored = identify_languages(
        documents.select(F.struct("*").alias("document"), "text"), profiles
    )
    return scored.filter(
        (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    ).select("document.*")


def build_text_profiles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the length of each text's profile and the concatenated n-gram hashes of all profiles."""
    text_idx, ngrams, counts = count_ngrams(texts)
    # Subtracting each count from its text's cumulative total gives one key that sorts by text, then count descending.
    ends = np.cumsum(np.bincount(text_idx, counts, len(texts))).astype(np.int64)
    ranked = np.sort((ends[text_idx] - counts) << 32 | ngrams)
    distinct_counts = np.bincount(text_idx, minlength=len(texts))
    lengths = np.minimum(distinct_counts, size)
    return (
        lengths,
        ranked[concat_ranges(lengths_to_offsets(distinct_counts)[:-1], lengths)]
        & _NGRAM_HASH_MASK,
    )


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the character n-grams of space-padded words, returning text indices, 32-bit hashes and counts."""
    code_points, lengths = _normalize_code_points(texts)
    is_letter = code_points != ord(" ")
    # One row of n-grams per position, where 0 means no n-gram. Every text has a 0, which sorts first within it.
    ngrams = np.zeros((len(code_points), MAX_NGRAM_LENGTH), np.uint32)
    hashes = np.zeros(len(code_points), np.uint32)
    within_word = np.ones(len(code_points), bool)
    for offset in range(min(MAX_NGRAM_LENGTH, len(code_points))):
        count = len(code_points) - offset
        hashes = (hashes[:count] ^ code_points[offset:]) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if offset < 2:
            is_valid = is_letter[:count] | is_letter[offset:]
        else:
            is_valid = within_word = within_word[:count] & is_letter[offset - 1 : -1]
        ngrams[:count, offset] = hashes * is_valid
    ngrams = ngrams.ravel()
    bounds = MAX_NGRAM_LENGTH * lengths_to_offsets(lengths)
    for start, end in pairwise(bounds.tolist()):
        ngrams[start:end].sort()
    starts = np.flatnonzero(run_start_mask(ngrams))
    is_ngram = ngrams[starts] > 0
    starts, counts = starts[is_ngram], np.diff(starts, append=len(ngrams))[is_ngram]
    return (
        owners(np.diff(np.searchsorted(starts, bounds))),
        ngrams[starts].astype(np.int64),
        counts,
    )


def _normalize_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase and space-pad texts and replace non-letters with spaces. Return the code points and padded lengths."""
    raw = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    letters = [
        code_point
        for code_point in np.flatnonzero(np.bincount(code_points))
        if chr(code_point).isalpha()
    ]
    lookup_table = np.full(code_points.max() + 1, ord(" "), np.uint32)
    lookup_table[letters] = letters
    return lookup_table[code_points], np.array([len(text) for text in padded])


def _count_ngrams_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def sum_counts(counts: pa.Table) -> pa.Table:
        sums = counts.group_by("gram", use_threads=False).aggregate([("count", "sum")])
        return sums.rename_columns(["gram", "count"])

    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            counts = (
                count_ngrams(texts[chunk])[1:]
                for chunk in text_chunk_slices(texts, _CHUNK_BYTES)
            )
            totals = sum_counts(
                pa.concat_tables(
                    sum_counts(pa.table(list(cols), ["gram", "count"]))
                    for cols in counts
                )
            )
            yield from totals.add_column(
                0, "lang", pa.repeat(language, totals.num_rows)
            ).to_batches()
