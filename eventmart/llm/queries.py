"""Predefined queries that run the corpus operators on a directory with each table stored as ``<table>.parquet``.

Queries that can be expressed in SQL have an equivalent ``*_SQL`` constant in the DuckDB dialect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm import language_model, piece_codec, url_filter
from eventmart.llm.chat import DEFAULT_TEMPLATE, ChatTemplate, format_conversations
from eventmart.llm.decontamination import find_contamination
from eventmart.llm.exact_dedup import mark_exact_duplicates
from eventmart.llm.language_id import identify_languages, learn_profiles
from eventmart.llm.line_dedup import remove_repeated_lines
from eventmart.llm.near_dedup import cluster_near_duplicates
from eventmart.llm.piece_model import PieceModel, default_model_path
from eventmart.llm.secret_scan import DETECTORS, find_secrets
from eventmart.sources.readers import DataFolder, read_source

URL_RULES = (
    url_filter.Rule("allow", "com"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)

# Adult, gambling, drug and advertising keywords. Hosts containing one are labelled as blocked to train the classifier.
UNWANTED_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_source(spark, DataFolder(spark, data_dir).source(name))


def held_out(num_buckets: int) -> Column:
    """Return whether a document is in the deterministic holdout split. Documents with a null id never are."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_buckets).eqNullSafe(0)


def compute_conversation_digests(
    turns: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Format conversations, then hash the turns and the loss-span text extracted from the rendered output.

    Partial SHA-256 digests cannot be combined, so this audit, unlike the formatter, requires each
    conversation to fit in a single value.
    """
    parsed = template.parse(F.col("text"))
    parts = format_conversations(turns, template).select(
        "conv_id",
        "part",
        "n_escaped",
        F.size(parsed).alias("n_turns"),
        F.array_join(
            F.transform(parsed, lambda t: F.concat_ws("\n", t.role, t.text, F.lit(""))),
            "",
        ).alias("turns"),
        template.masked_text(F.col("text"), F.col("loss_spans")).alias("loss"),
        F.length("text").alias("formatted_chars"),
    )

    def hash_parts(column: str) -> Column:
        return F.sha2(
            F.array_join(
                F.sort_array(F.collect_list(F.struct("part", column)))[column], ""
            ),
            256,
        )

    return parts.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        hash_parts("turns").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        hash_parts("loss").alias("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.sum("n_escaped").alias("n_escaped"),
    )


def classify_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked. Hostnames are segmented using a vocabulary built from the page text."""
    pages = read_table(spark, data_dir, "pages")
    page_texts = pages.select(F.regexp_replace("html", "<[^<>]*>", " ").alias("text"))
    tokenized = url_filter.tokenize_urls(
        pages, url_filter.count_words(page_texts, UNWANTED_WORDS)
    )
    classifier = url_filter.fit_classifier(
        tokenized, F.arrays_overlap("host_words", F.lit(list(UNWANTED_WORDS)))
    )
    classified = url_filter.classify_urls(tokenized, URL_RULES, classifier)
    host_words = F.array_join("host_words", " ").alias("host_words")
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", host_words, "block_log_odds"
    )


def encode_with_round_trip_check(
    documents: DataFrame, model_path: str | None = None
) -> DataFrame:
    """Return each document's token ``ids``, token count and ``round_trip`` (whether the ids decode to its text)."""
    encoded = piece_codec.encode(
        documents, PieceModel.load(model_path or default_model_path())
    )
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "round_trip", "ids"
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids, with a round-trip check."""
    return encode_with_round_trip_check(
        read_table(spark, data_dir, "documents"), model_path
    )


def identify_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained with 20% of the documents held out."""
    documents = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, learn_profiles(documents.filter(~held_out(5)))
    )
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def compute_document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained with 10% of the documents held out."""
    corpus = language_model.tokenize(
        read_table(spark, data_dir, "documents"), is_training=~held_out(10)
    )
    return language_model.score(corpus, language_model.train(corpus)).select(
        "doc_id",
        held_out(10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(corpus.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def find_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan each document for credentials, treating the document as the repository and its source as the owner."""
    scanned = find_secrets(
        read_table(spark, data_dir, "documents"), repository="doc_id", owner="source"
    )
    high_confidence_kinds = [
        detector.kind for detector in DETECTORS if not detector.tentative
    ]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_findings(findings: Column) -> Column:
        return F.array_join(
            F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_findings("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in high_confidence_kinds
        ),
        F.sha2(
            format_findings(filter_findings("kind", *high_confidence_kinds)), 256
        ).alias("base_sha256"),
        format_findings(F.col("findings")).alias("spans"),
        format_findings(filter_findings("status", "live")).alias("live_spans"),
        format_findings(filter_findings("status", "example")).alias("example_spans"),
    )


def find_near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a 0.8 similarity threshold."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any three-line passages that occur earlier in the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents")).drop(
        "removed"
    )


DEDUPLICATED_LINES_SQL = """
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
), windows AS (
    SELECT *, line || chr(10) || lead(line, 1) OVER own || chr(10) || lead(line, 2) OVER own AS passage
    FROM lines WINDOW own AS (PARTITION BY doc_id ORDER BY number)
), repeats AS (
    SELECT *, coalesce(regexp_matches(passage, '[^ \\t-\\r]'), false)
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, number) > 1 AS is_later
    FROM windows
), marked AS (
    SELECT *, bool_or(is_later) OVER (PARTITION BY doc_id ORDER BY number ROWS 2 PRECEDING) AS is_removed FROM repeats
)
SELECT doc_id,
    CASE WHEN d.text IS NOT NULL
        THEN coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT is_removed), '') END AS text,
    count(line) AS n_lines,
    count(line) FILTER (is_removed) AS n_removed
FROM documents d LEFT JOIN marked USING (doc_id)
GROUP BY doc_id, d.text
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the representative kept from its group of exact duplicates."""
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def find_benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, and the code point spans to remove to decontaminate it."""
    overlaps = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        F.array_join(
            F.transform("spans", lambda span: F.concat_ws(":", span.start, span.end)),
            ",",
        ).alias("spans"),
    )
