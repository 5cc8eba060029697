"""Training corpus preparation pipeline, from raw documents to token ids.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
is a filter and does not modify the rows it returns.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from eventmart.llm.decontamination import drop_contaminated
from eventmart.llm.exact_dedup import drop_exact_duplicates
from eventmart.llm.language_id import keep_known_languages, learn_profiles
from eventmart.llm.near_dedup import drop_near_duplicates
from eventmart.llm.queries import encode_with_round_trip_check, read_table
from eventmart.session import build_session
from eventmart.sources.scratch import Workspace


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or match no language profile learned from the labelled documents."""
    return keep_known_languages(docs, learn_profiles(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words match benchmark text."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that its token ids decode to the original text."""
    return encode_with_round_trip_check(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("tokenization", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed as Parquet in the shared directory, so losing an executor only recomputes
    part of one stage. A checkpoint is deleted once the next one has been written.
    """
    workspace, checkpoints = Workspace(), []
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = workspace.keep(stage(spark, docs, sf_dir))
        workspace.release(*checkpoints)
        checkpoints = [docs]
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description="Clean and tokenize a corpus.")
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
