"""App version adoption and per-user version history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.conventions import DAY, SEGMENT, TIME, TIME_ZONE, USER
from eventmart.functions.dates import local_date
from eventmart.operators.timeline import TimeBucketer


def release_times(releases: DataFrame) -> DataFrame:
    """Return the earliest ``released_at`` for each platform and version."""
    valid_releases = releases.dropna(subset=["version", "released_at"])
    return valid_releases.groupBy("platform", "version").agg(
        F.min("released_at").alias("released_at")
    )


def version_adoption(
    events: DataFrame, releases: DataFrame, tz: str = TIME_ZONE
) -> DataFrame:
    """Compute each version's daily share of its platform's users, using each user's last version of the day."""
    last_version = F.max(F.struct(TIME, "version"))["version"]
    per_user = (
        _filter_versioned_events(events)
        .groupBy(DAY, "platform", USER)
        .agg(last_version.alias("version"))
    )
    user_counts = per_user.groupBy(*SEGMENT).agg(F.count("*").alias("users"))
    return user_counts.join(
        release_times(releases), ["platform", "version"], "left"
    ).select(
        *SEGMENT,
        "users",
        (
            F.col("users") / F.sum("users").over(Window.partitionBy(DAY, "platform"))
        ).alias("share"),
        F.datediff(DAY, local_date("released_at", tz))
        .cast("long")
        .alias("days_since_release"),
    )


def user_version_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per user, platform and continuous period on a version."""
    keys = [USER, "platform"]
    bucketer = TimeBucketer(events)
    versioned_events = _filter_versioned_events(events).select(*keys, TIME, "version")
    version_changes = (
        bucketer.with_neighbours(versioned_events, keys, [TIME], ["version"], before=-1)
        .select(
            *versioned_events.columns, F.col("before.version").alias("previous_version")
        )
        .filter(~F.col("version").eqNullSafe(F.col("previous_version")))
    )
    return bucketer.with_neighbours(
        version_changes, keys, [TIME], [TIME], after=1
    ).select(
        *keys,
        F.col(TIME).alias("valid_from"),
        F.col(f"after.{TIME}").alias("valid_to"),
        "version",
        "previous_version",
    )


def _filter_versioned_events(events: DataFrame) -> DataFrame:
    return events.filter(
        F.col(USER).isNotNull()
        & F.col("platform").isNotNull()
        & F.col("version").isNotNull()
    )
