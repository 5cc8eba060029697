"""Join helpers that handle data skew caused by hot keys."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup rows hold only a few numbers each, so this limit keeps a broadcast within tens of megabytes.
BROADCAST_ROWS = 500_000
SALTS = 256

# Maximum number of keys to salt. Any key beyond this limit holds less than 1 / HOT_KEYS of the rows.
HOT_KEYS = 4096

# Bloom filter size in 64-bit words, which is also the maximum number of rows to broadcast.
FILTER_WORDS = 1 << 19
BITS_PER_KEY = 3


def join_lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    table_row_count: int,
    condition: Column | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a narrow lookup ``table`` known to have at most ``table_row_count`` rows.

    A small table is broadcast. A larger one is replicated once per salt, and each row is salted by its
    input partition id, which distributes hot keys and is stable across task retries.
    """
    table = table.withColumnRenamed(key, "_key")
    join_condition = F.col(key) == F.col("_key")
    if condition is not None:
        join_condition &= condition
    if table_row_count <= BROADCAST_ROWS:
        return rows.join(F.broadcast(table), join_condition, "left").drop("_key")
    salted = rows.withColumn("_salt", F.spark_partition_id() % SALTS)
    replicated = table.withColumn(
        "_copy", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    )
    return salted.join(
        replicated, join_condition & (F.col("_salt") == F.col("_copy")), "left"
    ).drop("_key", "_salt", "_copy")


def join_salted(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "inner",
    *,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``table`` of any size that has few rows per key.

    Hot keys are detected first, so ``rows`` is scanned twice. Rows with a hot key are salted by a hash of
    ``salt_columns``, and only the matching part of ``table`` is replicated. ``how`` may be inner, left,
    semi or anti.

    Pass precomputed ``key_counts`` to skip the first scan. It must contain the ``keys`` and their row
    ``count`` for at least every key with more than ``SALTS`` rows.
    """
    key_hash = F.xxhash64(*keys)
    if key_counts is None:
        hash_counts = rows.groupBy(key_hash.alias("digest")).count()
    else:
        hash_counts = key_counts.select(key_hash.alias("digest"), "count")
    hot_hashes = [
        row.digest
        for row in hash_counts.filter(F.col("count") > SALTS)
        .orderBy(F.desc("count"))
        .take(HOT_KEYS)
    ]
    num_salts = F.when(key_hash.isin(hot_hashes), SALTS).otherwise(1)
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_columns), num_salts).cast("int")
    )
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def bloom_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` that match ``other`` on ``keys``, plus a few false positives, without shuffling ``rows``.

    Use this fixed-size Bloom filter before an exact join of a large table with a batch. The false positive
    rate is about 0.2% if ``other`` has a million keys, and 3% if it has four million.
    """
    return _join_bloom_filter(rows, other, keys, "semi")


def bloom_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return exactly the ``rows`` that :func:`bloom_semi_join` filters out."""
    return _join_bloom_filter(rows, other, keys, "anti")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` with no match in ``other`` on ``keys``, using null-safe equality."""
    other_keys = other.select(*(F.col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        other_keys,
        reduce(and_, (F.col(key).eqNullSafe(F.col(f"_other_{key}")) for key in keys)),
        "anti",
    )


def anti_join_batch(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply :func:`null_safe_anti_join` to an ``existing`` table that is much larger than ``batch``.

    The table is scanned twice, but only the rows that pass :func:`bloom_semi_join` are shuffled.
    """
    candidates = bloom_semi_join(existing, batch, keys)
    return bloom_anti_join(existing, batch, keys).union(
        null_safe_anti_join(candidates, batch, keys)
    )


def _join_bloom_filter(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    word_index = F.pmod(F.shiftright(key_hash, 6 * BITS_PER_KEY), FILTER_WORDS)
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    bitmask = F.lit(0).cast("long")
    for position in bit_positions:
        bitmask = bitmask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), position)
        )
    bloom_filter = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    missing_bits = bitmask.bitwiseAND(F.bitwise_not("_bits"))
    return rows.join(
        F.broadcast(bloom_filter),
        (word_index == F.col("_word")) & (missing_bits == 0),
        how,
    )
