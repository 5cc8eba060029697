"""Detect credentials in text and distinguish leaked secrets from widely copied examples.

Regexes alone cannot distinguish the two, but corpus frequency can: a key from documentation appears under
many owners, while a leaked key is specific to its owner. Candidates are counted by digest, so plaintext
secrets are never written to a shuffle, a scratch file or the output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.columns import null_to_empty
from eventmart.operators.joins import join_salted
from eventmart.sources.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex detector. The value is capture ``group`` of ``pattern`` and needs at least ``shortest`` characters.

    A ``tentative`` match is reported only if it is classified as live and no other finding overlaps its start.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1
    tentative: bool = False


# Credential patterns: assignments to sensitive names, cloud access key ids, long hexadecimal strings,
# passwords in URLs, and long alphanumeric strings, which cover most providers' tokens.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        shortest=8,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}"),
    Detector("hex", r"[0-9a-f]{32,}"),
    Detector("url", r"://[^\s:/@]++:([^\s/@]++)@", group=1, shortest=8, tentative=True),
    Detector(
        "random",
        r"(?<![\w+-])(?=[\w+-]{20})(?=[A-Za-z_+-]*+\d)[\w+-]++",
        tentative=True,
    ),
)

# Substrings that mark a value as a placeholder.
PLACEHOLDER = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|xxxx|123456"
)


def find_secrets(
    documents: DataFrame,
    repository: str = "repository",
    owner: str = "owner",
    detectors: Sequence[Detector] = DETECTORS,
    min_example_owners: int = 3,
    min_example_repos: int = 20,
) -> DataFrame:
    """Return ``doc_id`` and ``findings`` for each input row, with findings sorted by start and then by detector.

    A finding has the ``kind``, the ``start`` and ``end`` of the full match in code points, the ``digest`` of its
    value, the distinct counts of ``repositories`` and ``owners`` containing the value, and a ``status``:

    - ``example`` with at least ``min_example_owners`` owners, or with multiple owners and at least
      ``min_example_repos`` repositories;
    - otherwise ``live`` if it looks generated, and ``placeholder`` if not.

    Null and empty texts have no findings. All null owners count as one, as do the null repositories of an owner.
    Duplicate rows get the same findings and do not inflate counts. Ids are passed through and may be null, other
    columns are ignored, and empty input returns an empty result.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col(owner).alias("owner"),
        F.col(repository).alias("repository"),
        null_to_empty().alias("text"),
    )
    matches = F.concat(
        *(
            _extract_matches(F.col("text"), rank, detector)
            for rank, detector in enumerate(detectors)
        )
    )
    scanned = materialize(
        rows.select("row", "doc_id", "owner", "repository", F.inline_outer(matches))
    )

    candidates = materialize(_resolve_match_spans(scanned.dropna(subset="kind")))
    with_counts = join_salted(
        candidates,
        _count_owners_and_repositories(candidates),
        ["digest"],
        ["row", "start"],
    )
    owners = F.col("owners")
    repositories = F.col("repositories")
    is_example = (owners >= min_example_owners) | (
        (owners > 1) & (repositories >= min_example_repos)
    )
    status = (
        F.when(is_example, "example")
        .when(F.col("looks_generated"), "live")
        .otherwise("placeholder")
    )
    reported = with_counts.withColumn("status", status).filter(
        ~F.col("tentative") | (F.col("status") == "live")
    )

    finding = F.struct(
        "start", "rank", "kind", "end", "digest", "repositories", "owners", "status"
    )
    findings = reported.groupBy("row").agg(
        F.sort_array(F.collect_list(finding)).alias("findings")
    )
    findings_array = F.transform(
        F.coalesce("findings", F.array()), lambda x: x.dropFields("rank")
    )
    all_rows = scanned.select("row", "doc_id").distinct()
    return all_rows.join(findings, "row", "left").select(
        "doc_id", findings_array.alias("findings")
    )


def _extract_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Extract the detector's leftmost matches. ``step`` is the distance between consecutive match ends."""
    pattern = F.lit(detector.pattern)
    parts = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("whole"),
        F.regexp_extract_all(text, pattern, detector.group).alias("value"),
    )

    def build_match_struct(part: Column, index: Column) -> Column:
        return F.struct(
            F.lit(rank).alias("rank"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.tentative).alias("tentative"),
            index.alias("number"),
            (F.length(part.gap) + F.length(part.whole)).alias("step"),
            F.length(part.whole).alias("length"),
            F.when(
                F.length(part.value) >= detector.shortest, F.sha2(part.value, 256)
            ).alias("digest"),
            _looks_generated(part.value).alias("looks_generated"),
        )

    matches = F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()), build_match_struct
    )
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _looks_generated(value: Column) -> Column:
    has_varied_chars = F.size(F.array_distinct(F.split(value, ""))) >= 7
    return (
        has_varied_chars
        & value.rlike("[0-9]")
        & value.rlike("[A-Za-z]")
        & ~value.rlike(PLACEHOLDER)
    )


def _resolve_match_spans(matches: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` offsets, dropping short matches and tentative ones that start inside another."""
    detector_window = Window.partitionBy("row", "rank").orderBy("number")
    preceding_window = (
        Window.partitionBy("row")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        matches.repartition("row")
        .withColumn("end", F.sum("step").over(detector_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .dropna(subset="digest")
        .withColumn("taken", F.coalesce(F.max("end").over(preceding_window), F.lit(0)))
        .filter(~F.col("tentative") | (F.col("start") >= F.col("taken")))
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct ``owners`` and ``repositories`` per digest, aggregating in stages to avoid skew on hot keys."""
    per_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    return per_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )
