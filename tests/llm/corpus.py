"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\n\n\n",
    "a",
    "12 34 ... 56",
    "Tab\tand\x0bvertical\x0cfeeds\r\nand a NUL \x00 byte",
    "no\u00a0break e\u0301 \U0001f600 한글 İstanbul ÉCOLE",
    "  spaces   around  ",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row rows digest document place start end count word words block slot node size bucket lines starts spans "
    "item_ids n_words score lang_pred ids host path rule verdict part number source safe owner _salt"
).split()


def random_words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a cached three-partition DataFrame, adding a dummy column for each conflicting name not in the schema."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        }
    ).cache()


def make_documents_df(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def with_doc_ids(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def sorted_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted with a null-safe key."""
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()
