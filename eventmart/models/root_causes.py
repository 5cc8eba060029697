"""Find the root causes of malformed logs as a short, ordered list of rules.

The log is aggregated once by platform, version, event name and day. Rules are then selected by sequential
covering: pick the condition that best separates invalid events from valid ones, remove the events it
covers, and repeat on the remainder.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, TIME, TIME_ZONE
from eventmart.functions.dates import local_date
from eventmart.operators.events import with_version
from eventmart.operators.grouping import group_by_each
from eventmart.operators.quality import event_count_aggregates
from eventmart.operators.versions import release_times
from eventmart.sources.scratch import materialized

# Attribute combinations that a rule can filter on. Each can be narrowed by a date condition.
_RULE_GROUPINGS = {
    "everything": (),
    "platform": ("platform",),
    "version": ("platform", "version"),
    "event": ("event_name",),
    "platform_event": ("platform", "event_name"),
    "version_event": ("platform", "version", "event_name"),
    "release_stage": ("release_stage",),
    "platform_release_stage": ("platform", "release_stage"),
}
_ATTRIBUTES = ("platform", "version", "event_name", "release_stage")
_COUNT_COLUMNS = ("events", "wrong_events", "missing_ids")

# Log-likelihood penalty applied once per rule and once per condition. The search tests so many
# candidates that without it some would fit by chance.
CONDITION_PENALTY = 5.0

REMAINDER_LABEL = "all other events"


def find_wrong_log_root_causes(
    validated: DataFrame,
    releases: DataFrame,
    min_share: float = 0.005,
    min_lift: float = 2.0,
    tz: str = TIME_ZONE,
) -> DataFrame:
    """Return all qualifying rules in selection order, plus a final row for the remaining events.

    A rule must cover ``min_share`` of all invalid events and have at least ``min_lift`` times the error rate of the
    remaining events. Each event is attributed to its first matching rule. ``rule`` is the human-readable condition,
    ``lift`` is relative to the whole log, and ``explained_share`` is the row's fraction of all invalid events.
    """
    with materialized(_aggregate_by_attributes(validated, releases, tz)) as segments:
        remaining = (
            segments.agg(*(F.zeroifnull(F.sum(c)).alias(c) for c in _COUNT_COLUMNS))
            .first()
            .asDict()
        )
        total_events = remaining["events"]
        total_invalid = remaining["wrong_events"]
        schema = (
            _generate_candidate_rules(segments)
            .schema.toNullable()
            .add("rank", "long")
            .add("attributes", "string")
        )
        rules = []
        while rule := _find_best_rule(
            segments,
            remaining["events"],
            remaining["wrong_events"],
            min_lift,
            min_share * total_invalid,
        ):
            rules.append(
                {
                    **rule.asDict(),
                    "rank": len(rules) + 1,
                    "attributes": _describe_attributes(rule),
                }
            )
            segments = segments.filter(~_matches_rule(rule))
            remaining = {c: remaining[c] - rule[c] for c in _COUNT_COLUMNS}
    if remaining["events"]:
        rules.append(
            {**remaining, "rank": len(rules) + 1, "attributes": REMAINDER_LABEL}
        )
    return _build_report(
        validated.sparkSession.createDataFrame(rules, schema),
        total_events,
        total_invalid,
    )


def _aggregate_by_attributes(
    validated: DataFrame, releases: DataFrame, tz: str
) -> DataFrame:
    counts = (
        with_version(validated)
        .groupBy("platform", "version", "event_name", local_date(TIME, tz).alias(DAY))
        .agg(
            *event_count_aggregates(),
            F.count_if(F.col("event_id").isNull()).alias("missing_ids"),
        )
    )
    days_since_release = F.datediff(DAY, local_date("released_at", tz))
    stage = (
        F.when(F.col("version").isNull(), "no_version")
        .when(F.col("released_at").isNull(), "unannounced")
        .when(days_since_release < 0, "before_release")
        .when(days_since_release < 7, "first_week")
        .when(days_since_release >= 7, "established")
    )
    enriched = counts.join(
        release_times(releases), ["platform", "version"], "left"
    ).withColumn("release_stage", stage)
    return enriched.select(*_ATTRIBUTES, F.unix_date(DAY).alias("day"), *_COUNT_COLUMNS)


def _generate_candidate_rules(segments: DataFrame) -> DataFrame:
    """Generate rules with counts for each grouping and value: all time, on a day, since a day and until a day."""
    groupings = {
        name: (*attributes, "day") for name, attributes in _RULE_GROUPINGS.items()
    }
    daily = group_by_each(
        segments, groupings, *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
    day = F.col("day")
    unbounded = F.lit(None).cast("int")
    group_window = Window.partitionBy("grouping", *_ATTRIBUTES)
    sums = {}
    for column in _COUNT_COLUMNS:
        daily_count = F.when(day.isNotNull(), F.col(column))
        running_total = F.sum(daily_count).over(group_window.orderBy(day))
        sums[f"always_{column}"] = F.sum(column).over(group_window)
        sums[f"on_{column}"] = daily_count
        sums[f"since_{column}"] = (
            F.sum(daily_count).over(group_window) - running_total + daily_count
        )
        sums[f"until_{column}"] = running_total
    periods = {
        "always": (unbounded, unbounded),
        "on": (day, day),
        "since": (day, unbounded),
        "until": (unbounded, day),
    }
    variants = (
        F.struct(
            first.alias("first_day"),
            last.alias("last_day"),
            *(F.col(f"{name}_{c}").alias(c) for c in _COUNT_COLUMNS),
        )
        for name, (first, last) in periods.items()
    )
    return daily.withColumns(sums).select(
        "grouping", *_ATTRIBUTES, F.inline(F.array(*variants))
    )


def _find_best_rule(
    segments: DataFrame, total: int, invalid: int, min_lift: float, min_invalid: float
) -> Row | None:
    """Return the qualifying rule with the highest positive penalized log-likelihood gain, or None."""
    covered = (F.col("wrong_events"), F.col("events"))
    uncovered = (invalid - F.col("wrong_events"), total - F.col("events"))
    num_conditions = F.coalesce(
        *(
            F.when(F.col("grouping") == name, len(keys))
            for name, keys in _RULE_GROUPINGS.items()
        )
    )
    has_date_filter = F.coalesce("first_day", "last_day").isNotNull().cast("int")
    gain = (
        _log_likelihood(*covered)
        + _log_likelihood(*uncovered)
        - _log_likelihood(F.lit(invalid), F.lit(total))
    )
    candidates = _generate_candidate_rules(segments).filter(
        F.col("wrong_events") >= min_invalid
    )
    scored = candidates.withColumn(
        "net_gain", gain - CONDITION_PENALTY * (1 + num_conditions + has_date_filter)
    )
    eligible = scored.filter(
        (F.try_divide(*covered) >= min_lift * F.try_divide(*uncovered))
        & (F.col("net_gain") > 0)
    )
    return (
        eligible.orderBy(F.desc("net_gain"), *scored.columns).drop("net_gain").first()
    )


def _log_likelihood(invalid: Column, total: Column) -> Column:
    """Compute the Bernoulli log-likelihood of ``invalid`` out of ``total`` events at the observed error rate."""
    class_counts = (invalid, total - invalid)
    return sum(
        F.when(count > 0, count * F.log(F.try_divide(count, total))).otherwise(0)
        for count in class_counts
    )


def _matches_rule(rule: Row) -> Column:
    conditions = [
        F.col(attribute).eqNullSafe(rule[attribute])
        for attribute in _RULE_GROUPINGS[rule["grouping"]]
    ]
    if rule["first_day"] is not None:
        conditions.append(F.col("day") >= rule["first_day"])
    if rule["last_day"] is not None:
        conditions.append(F.col("day") <= rule["last_day"])
    return reduce(and_, conditions).eqNullSafe(True)


def _describe_attributes(rule: Row) -> str | None:
    filters = (
        (attribute, rule[attribute]) for attribute in _RULE_GROUPINGS[rule["grouping"]]
    )
    return (
        " and ".join(
            f"{name} is null" if value is None else f"{name} = {value!r}"
            for name, value in filters
        )
        or None
    )


def _build_report(rules: DataFrame, total_events: int, total_invalid: int) -> DataFrame:
    first = F.date_from_unix_date("first_day")
    last = F.date_from_unix_date("last_day")
    comparison = (
        F.when(first == last, "=").when(first.isNotNull(), ">=").otherwise("<=")
    )
    period = F.concat(
        F.lit(f"{DAY} "),
        comparison,
        F.lit(" '"),
        F.coalesce(first, last).cast("string"),
        F.lit("'"),
    )
    invalid = F.col("wrong_events")
    reason = F.when(2 * F.col("missing_ids") >= invalid, "missing_id").otherwise(
        "param_count"
    )
    return rules.select(
        "rank",
        F.concat_ws(" and ", "attributes", period).alias("rule"),
        *_ATTRIBUTES,
        first.alias("first_date"),
        last.alias("last_date"),
        "events",
        invalid,
        (invalid / F.col("events")).alias("wrong_rate"),
        F.try_divide(
            invalid / F.col("events") * total_events, F.lit(total_invalid)
        ).alias("lift"),
        F.try_divide(invalid, F.lit(total_invalid)).alias("explained_share"),
        F.when(invalid > 0, reason).alias("main_reason"),
    )
