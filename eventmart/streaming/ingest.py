"""Streaming ingestion of raw collector lines."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from eventmart.conventions import TIME_ZONE
from eventmart.operators.lines import parse_lines
from eventmart.plans.ingest import LineIngestor
from eventmart.streaming.runner import start_foreach_batch


def stream_event_lines(
    lines: DataFrame,
    log: str,
    quarantine: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    tz: str = TIME_ZONE
) -> StreamingQuery:
    """Parse ``lines``, appending deduplicated events to ``log`` and invalid lines to ``quarantine``.

    Events are deduplicated against the log table itself, so duplicates can arrive arbitrarily far apart
    without requiring streaming state, and a replayed batch appends only the missing rows.
    """
    ingestor = LineIngestor(lines.sparkSession, log, quarantine, tz)
    return start_foreach_batch(
        lines,
        parse_lines,
        lambda parsed_df, _: ingestor.add(parsed_df),
        checkpoint,
        interval,
    )
