"""Data quality audits of event parameters that go beyond the parameter counts in the marts."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from eventmart.conventions import EVENT_ID_KEY, SESSION_ID_KEY, TIME_ZONE
from eventmart.functions import params
from eventmart.functions.dates import local_date
from eventmart.operators.events import with_version
from eventmart.sources.scratch import materialize

# An optional key's share fluctuates randomly, so a change must exceed this many standard deviations to count as drift.
DRIFT_DEVIATIONS = 3.5


def id_position_audit(log: DataFrame) -> DataFrame:
    """Compare positional and key-based lookups of the event id and session id, per app version."""
    id_state = (
        F.when(params.first_param_event_id().isNotNull(), "id_first")
        .when(params.int_param_position(EVENT_ID_KEY) > 0, "id_elsewhere")
        .otherwise("id_absent")
    )
    extracted = with_version(log).select(
        "platform",
        "version",
        id_state.alias("id_state"),
        params.last_param_session_id().alias("positional"),
        params.keyed_session_id().alias("keyed"),
    )
    positional = F.col("positional")
    keyed = F.col("keyed")
    return extracted.groupBy("platform", "version").agg(
        F.count("*").alias("events"),
        *(
            F.count_if(F.col("id_state") == state).alias(state)
            for state in ("id_first", "id_elsewhere", "id_absent")
        ),
        F.count_if(positional == keyed).alias("session_agrees"),
        F.count_if(positional.isNotNull() & ~positional.eqNullSafe(keyed)).alias(
            "session_false"
        ),
        F.count_if(positional.isNull() & keyed.isNotNull()).alias("session_missed"),
        F.count_if(positional.isNull() & keyed.isNull()).alias("session_absent"),
    )


def param_name_audit(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count the events in which a key is ``missing``, ``unexpected`` or ``repeated``, per event id and key."""
    expected = _get_expected_keys(catalog)
    observed = _count_sent_keys(log).join(expected, "event_id", "semi")
    # Every event with an id contains the event id key, so that key's count is the total for the event id.
    compared = observed.join(
        expected.withColumn("is_expected", F.lit(True)),
        ["event_id", "param_key"],
        "full",
    )
    total_events = F.max(F.when(F.col("param_key") == EVENT_ID_KEY, F.col("sending")))
    compared = compared.withColumn(
        "all_events", total_events.over(Window.partitionBy("event_id"))
    )
    violations = compared.select(
        "event_id",
        "param_key",
        F.when(
            F.col("is_expected"), F.col("all_events") - F.zeroifnull("sending")
        ).alias("missing"),
        F.when(F.col("is_expected").isNull(), F.col("sending")).alias("unexpected"),
        F.col("repeating").alias("repeated"),
    )
    return violations.unpivot(
        ["event_id", "param_key"], None, "problem", "events"
    ).filter(F.col("events") > 0)


def _get_expected_keys(catalog: DataFrame) -> DataFrame:
    entries = F.concat(
        F.array(F.lit(EVENT_ID_KEY), F.lit(SESSION_ID_KEY)), params.split_list("params")
    )
    exploded = catalog.dropna(subset=["event_id", "params"]).select(
        "event_id", F.explode(entries).alias("entry")
    )
    return (
        exploded.select("event_id", F.trim("entry").alias("param_key"))
        .filter(F.col("param_key") != "")
        .distinct()
    )


def _count_sent_keys(log: DataFrame) -> DataFrame:
    """Count the events that contain a key (``sending``) and that duplicate it (``repeating``), per event id and key."""
    # There are few distinct key lists, so aggregate first and explode once per list instead of once per event.
    key_lists = log.groupBy(
        params.first_param_event_id().alias("event_id"),
        params.param_keys().alias("keys"),
    ).count()
    key_lists = key_lists.withColumn("keys", F.sort_array(F.array_compact("keys")))
    exploded = key_lists.select(
        "*", F.posexplode("keys").alias("position", "param_key")
    )

    def matches_previous(offset: int) -> Column:
        return F.get("keys", F.col("position") - offset).eqNullSafe(F.col("param_key"))

    return exploded.groupBy("event_id", "param_key").agg(
        F.sum(F.when(~matches_previous(1), F.col("count"))).alias("sending"),
        F.sum(F.when(matches_previous(1) & ~matches_previous(2), F.col("count"))).alias(
            "repeating"
        ),
    )


def detect_param_drift(
    log: DataFrame, min_shift: float = 0.5, min_events: int = 10, tz: str = TIME_ZONE
) -> DataFrame:
    """Find every arrival date on which an event type added or dropped a key, including repeated changes.

    A key counts as present or absent on a day if at least 60% of the type's events agree. Consecutive days in the
    same state form periods; those with fewer than ``min_events`` events are dropped as noise and the rest re-merged.
    A change is reported on the first day of a period whose share of events with the key differs from the previous
    period's by at least ``min_shift``, provided the difference is statistically significant.
    """
    # Use the arrival date, because device clock skew could backdate new keys.
    key_lists = log.select(
        params.first_param_event_id(),
        local_date("received_at", tz),
        params.param_keys(),
    )
    key_lists = (
        key_lists.toDF("event_id", "changed_on", "keys")
        .dropna()
        .groupBy("event_id", "changed_on", "keys")
        .count()
    )
    sent = materialize(
        key_lists.withColumn("param_key", F.explode(F.array_distinct("keys")))
        .dropna()
        .groupBy("event_id", "param_key", "changed_on")
        .agg(F.sum("count").alias("sending"))
    )
    totals = sent.filter(F.col("param_key") == EVENT_ID_KEY).select(
        "event_id", "changed_on", sent.sending.alias("events")
    )
    series = totals.join(sent.select("event_id", "param_key").distinct(), "event_id")
    series = series.join(sent, ["event_id", "param_key", "changed_on"], "left").fillna(
        0, ["sending"]
    )

    event_count = F.col("events")
    sent_count = F.col("sending")
    conclusive_days = series.filter(
        5 * F.greatest(sent_count, event_count - sent_count) >= 3 * event_count
    )
    periods = _merge_presence_periods(
        _merge_presence_periods(conclusive_days).filter(event_count >= min_events)
    )
    changes = periods.select(
        "event_id",
        "param_key",
        "changed_on",
        F.lag(event_count).over(_key_history_window()).alias("events_before"),
        event_count.alias("events_after"),
        F.lag(sent_count / event_count)
        .over(_key_history_window())
        .alias("share_before"),
        (sent_count / event_count).alias("share_after"),
    )
    shift = F.col("share_after") - F.col("share_before")
    n_before = F.col("events_before")
    n_after = F.col("events_after")
    pooled_share = (
        F.col("share_before") * n_before + F.col("share_after") * n_after
    ) / (n_before + n_after)
    noise_margin = DRIFT_DEVIATIONS * F.sqrt(
        pooled_share * (1 - pooled_share) * (1 / n_before + 1 / n_after)
    )
    change_type = F.when(shift > 0, "added").otherwise("dropped")
    return changes.filter(
        F.abs(shift) >= F.greatest(F.lit(min_shift), noise_margin)
    ).withColumn("change", change_type)


def _key_history_window() -> WindowSpec:
    return Window.partitionBy("event_id", "param_key").orderBy("changed_on")


def _merge_presence_periods(periods: DataFrame) -> DataFrame:
    """Merge a key's consecutive periods with the same presence state. A key is present if most events contain it."""
    is_present = 2 * F.col("sending") > F.col("events")
    flagged = periods.withColumn(
        "turns", is_present != F.lag(is_present).over(_key_history_window())
    )
    runs = flagged.withColumn(
        "run", F.count_if("turns").over(_key_history_window())
    ).groupBy("event_id", "param_key", "run")
    return runs.agg(
        F.min("changed_on").alias("changed_on"),
        *(F.sum(c).alias(c) for c in ("events", "sending")),
    )


def profile_params(log: DataFrame) -> DataFrame:
    """Profile value types, ranges and exact cardinality per event name and parameter."""
    exploded = log.select("event_name", F.explode(params.PARAMS).alias("param")).filter(
        F.col("param").isNotNull()
    )
    string_value = F.col("param.value.string_value")
    int_value = F.col("param.value.int_value")
    type_conditions = {
        "string_only": string_value.isNotNull() & int_value.isNull(),
        "int_only": string_value.isNull() & int_value.isNotNull(),
        "both_set": string_value.isNotNull() & int_value.isNotNull(),
        "neither_set": string_value.isNull() & int_value.isNull(),
    }
    return exploded.groupBy("event_name", F.col("param.key").alias("param_key")).agg(
        F.count("*").alias("occurrences"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in type_conditions.items()
        ),
        F.count_distinct(params.param_value_text(F.col("param.value"))).alias(
            "distinct_values"
        ),
        F.min(int_value).alias("min_int"),
        F.max(int_value).alias("max_int"),
        F.max(F.length(string_value)).cast("long").alias("max_length"),
    )
