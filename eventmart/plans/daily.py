"""The daily run: both indicator marts and the catalog snapshot for one run date."""

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from eventmart.conventions import TIME_ZONE
from eventmart.plans.catalog import snapshot_catalog
from eventmart.plans.marts import run_indicator_mart, run_user_indicator_mart

RETRY_DELAY = timedelta(minutes=5)

logger = logging.getLogger(__name__)


def run_daily(
    spark: SparkSession,
    run_date: date | str,
    log: str,
    catalog: str,
    indicator_mart: str = "daily_indicator_mart",
    user_indicator_mart: str = "daily_user_indicator_mart",
    snapshot: str = "event_schema",
    *,
    tz: str = TIME_ZONE,
    retry_delay: timedelta = RETRY_DELAY,
) -> None:
    """Write both indicator marts and the catalog snapshot for one run date.

    The three jobs run concurrently, and a failed mart job is retried once after ``retry_delay``.
    Failures are raised as an ``ExceptionGroup`` after all jobs finish. Each job overwrites its
    previous output, so rerun to recover from a failed or interrupted run.
    """

    def build_mart_job(
        run_mart: Callable[..., object], mart: str
    ) -> Callable[[], None]:
        job = partial(run_mart, spark, run_date, log, catalog, mart, tz=tz)
        return partial(_run_with_retry, job, mart, retry_delay)

    jobs = [
        build_mart_job(run_indicator_mart, indicator_mart),
        build_mart_job(run_user_indicator_mart, user_indicator_mart),
        partial(snapshot_catalog, spark, catalog, snapshot),
    ]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    failures = [future.exception() for future in futures if future.exception()]
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of the {len(jobs)} daily jobs failed for {run_date}",
            failures,
        )


def _run_with_retry(job: Callable[[], object], name: str, delay: timedelta) -> None:
    try:
        job()
    except Exception:
        logger.warning(
            "Writing %s failed; trying once more in %s.", name, delay, exc_info=True
        )
        time.sleep(delay.total_seconds())
        job()
