"""Allow or block pages by URL.

Explicit rules take precedence. For the remaining URLs, a unigram model segments the names in the host into words
(``cheappills`` becomes ``cheap pills``), and multinomial naive Bayes scores the host and path words.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.columns import null_to_empty
from eventmart.llm.lattice import find_best_paths, explode_substrings
from eventmart.llm.sharing import broadcast
from eventmart.operators.joins import join_salted
from eventmart.sources.scratch import Workspace, materialize

MAX_WORD_LENGTH = 24

# Number of feature hashing buckets, which caps the broadcast model at eight megabytes.
FEATURES = 1 << 20

# A run of letters. Valid host labels have at most 63 characters; a longer run is split into several names.
_NAME_PATTERN = r"\p{L}{1,63}"


@dataclass(frozen=True)
class Rule:
    """An allow or block ``verdict`` for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Linear model of the log odds of being blocked: the ``prior`` plus each token's entry in ``weights``."""

    prior: float
    weights: np.ndarray


def count_words(texts: DataFrame, extra_words: Sequence[str] = ()) -> DataFrame:
    """Return the ``count`` of each lowercased alphabetic ``word`` across the ``text`` column and ``extra_words``."""
    extra_df = texts.sparkSession.range(1).select(F.lit(" ".join(extra_words)))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(_NAME_PATTERN), 0))
    return materialize(
        texts.select("text")
        .union(extra_df)
        .select(words.alias("word"))
        .groupBy("word")
        .count()
    )


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` into its most likely ``words``. Unseen words get a tenfold penalty per letter."""
    total = word_counts.agg(F.sum("count")).first()[0] or 1
    substrings = explode_substrings(
        names.select(F.col("name").alias("word")).distinct(), MAX_WORD_LENGTH
    )
    edges = join_salted(
        substrings,
        word_counts.withColumnRenamed("word", "piece"),
        ["piece"],
        ["word"],
        "left",
    )
    cost = math.log10(total + 1) - F.coalesce(F.log10("count"), -F.length("piece"))
    paths = find_best_paths(edges.withColumns({"cost": cost, "label": F.col("start")}))

    def extract_word(start: Column, i: Column) -> Column:
        return F.substr(
            "word",
            start + 1,
            F.coalesce(F.get("labels", i + 1), F.length("word")) - start,
        )

    return paths.select(
        F.col("word").alias("name"), F.transform("labels", extract_word).alias("words")
    )


def tokenize_urls(pages: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each page's ``page_id`` with the ``host``, ``path``, ``host_words`` and ``path_words`` of its URL.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A to Z lowercased; the path continues to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. Null and duplicate ids are passed through,
    other columns are ignored, and empty input returns an empty result.
    """
    host, path = (
        F.regexp_extract(null_to_empty("url"), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)

    def extract_names(column: str) -> Column:
        return F.regexp_extract_all(F.lower(column), F.lit(_NAME_PATTERN), 0)

    with Workspace() as workspace:
        urls = workspace.keep(
            pages.select("page_id", host.alias("host"), path.alias("path"))
        )
        hosts = urls.select("host").distinct()
        names = workspace.keep(
            hosts.select(
                "host", F.posexplode(extract_names("host")).alias("place", "name")
            )
        )
        segmented = join_salted(
            names, segment_names(names, word_counts), ["name"], ["host"]
        )
        words = F.flatten(
            F.sort_array(F.collect_list(F.struct("place", "words"))).words
        )
        per_host = segmented.groupBy("host").agg(words.alias("host_words"))
        tokenized = join_salted(urls, per_host, ["host"], urls.columns, "left").select(
            *urls.columns, "host_words"
        )
        word_columns = {
            "host_words": F.coalesce("host_words", F.array()),
            "path_words": extract_names("path"),
        }
        return materialize(tokenized.withColumns(word_columns))


def fit_classifier(
    tokenized: DataFrame, is_blocked: Column, smoothing: float = 1.0
) -> UrlClassifier:
    """Fit multinomial naive Bayes to all rows for which ``is_blocked`` is not null.

    Each token's pseudo-count is split in proportion to class size, so rare tokens do not favour the minority class.
    Unseen tokens have zero weight. If either class has no examples, predictions use only the prior.
    """
    examples = tokenized.select(
        is_blocked.alias("blocked"), _features().alias("features")
    ).dropna()
    count_aggs = F.count_if("blocked").alias("blocked"), F.count_if(
        ~F.col("blocked")
    ).alias("allowed")
    class_counts = examples.agg(*count_aggs).first()
    feature_counts = (
        examples.withColumn("feature", F.explode("features"))
        .groupBy("feature")
        .agg(*count_aggs)
        .toArrow()
    )
    blocked = feature_counts["blocked"].to_numpy()
    allowed = feature_counts["allowed"].to_numpy()
    weights = np.zeros(FEATURES)
    if blocked.any() and allowed.any():
        smoothing_term = smoothing / (blocked.sum() + allowed.sum())
        likelihood_ratio = (blocked / blocked.sum() + smoothing_term) / (
            allowed / allowed.sum() + smoothing_term
        )
        weights[feature_counts["feature"].to_numpy()] = np.log(likelihood_ratio)
    return UrlClassifier(
        math.log((class_counts.blocked + 1) / (class_counts.allowed + 1)), weights
    )


def classify_urls(
    tokenized: DataFrame, rules: Sequence[Rule], classifier: UrlClassifier
) -> DataFrame:
    """Add the longest matching ``rule``, the classifier's ``block_log_odds`` and the ``verdict``.

    Ties go to the rule listed first. If no rule matches, a page is blocked when its log odds are positive.
    """
    broadcast_model = broadcast(tokenized.sparkSession, classifier)

    @F.arrow_udf("double")
    def log_odds(features: pa.Array) -> pa.Array:
        weights = broadcast_model.value.weights[features.flatten().to_numpy()]
        return pa.array(
            broadcast_model.value.prior
            + np.bincount(features.value_parent_indices(), weights, len(features))
        )

    def get_best_rule_value(values: Sequence[str]) -> Column:
        ranked = sorted(
            zip(rules, values, strict=True), key=lambda entry: -len(str(entry[0]))
        )
        matches = (
            F.when(rule.fits(F.col("host"), F.col("path")), value)
            for rule, value in ranked
        )
        return F.coalesce(*matches, F.lit(None).cast("string"))

    predicted = F.when(F.col("block_log_odds") > 0, "block").otherwise("allow")
    best_rule = get_best_rule_value([str(rule) for rule in rules])
    scored = tokenized.withColumns(
        {"rule": best_rule, "block_log_odds": log_odds(_features())}
    )
    return scored.withColumn(
        "verdict",
        F.coalesce(get_best_rule_value([rule.verdict for rule in rules]), predicted),
    )


def _features() -> Column:
    """Hash a URL's tokens to feature indices. The same word is a different token in the host and in the path."""

    def hash_tokens(column: str) -> Column:
        return F.transform(
            column, lambda word: F.pmod(F.xxhash64(F.lit(column), word), FEATURES)
        )

    return F.concat(hash_tokens("host_words"), hash_tokens("path_words"))
