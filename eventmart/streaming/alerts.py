"""Alerts on the invalid event rate over a one-hour sliding window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventmart.conventions import DAY, TIME, TIME_ZONE
from eventmart.functions.dates import local_date
from eventmart.operators.quality import CatalogRules, event_count_aggregates
from eventmart.sources.tables import Table
from eventmart.sources.upserts import IS_DELETED, upsert_once
from eventmart.streaming.runner import pin_catalog_snapshot, start_foreach_batch


def stream_wrong_log_alerts(
    log: DataFrame,
    catalog: DataFrame,
    alerts: str,
    checkpoint: str,
    *,
    min_events: int = 10,
    min_rate: float = 0.25,
    interval: str | None = None,
    tz: str = TIME_ZONE,
) -> StreamingQuery:
    """Maintain per-platform data quality alerts in ``alerts``, using one-hour windows that slide every 15 minutes.

    A window triggers an alert if it has at least ``min_events`` events and an invalid rate of at least ``min_rate``.
    Events are validated against the ``catalog`` snapshot taken at the stream's first start. An alert is
    retracted if subsequent events, however late, bring the rate back below the threshold.
    """
    window_counts_df = (
        CatalogRules(pin_catalog_snapshot(catalog, checkpoint))
        .judge(log)
        .groupBy(
            F.window(TIME, "1 hour", "15 minutes")["start"].alias("window_start"),
            "platform",
        )
        .agg(*event_count_aggregates())
        .withColumns(
            {
                "wrong_rate": F.col("wrong_events") / F.col("events"),
                DAY: local_date("window_start", tz),
            }
        )
    )
    table = Table(log.sparkSession, alerts, window_counts_df.schema, DAY)

    def build_alert_changes(updated_windows_df: DataFrame) -> DataFrame:
        # Counts only increase, so a window below min_events has no earlier alert to retract.
        eligible_df = updated_windows_df.filter(F.col("events") >= min_events)
        return eligible_df.withColumn(IS_DELETED, F.col("wrong_rate") < min_rate)

    def write_batch(changes_df: DataFrame, batch_id: str) -> None:
        upsert_once(table, ["window_start", "platform"], batch_id, lambda _: changes_df)

    return start_foreach_batch(
        window_counts_df,
        build_alert_changes,
        write_batch,
        checkpoint,
        interval,
        upserted=table,
    )
