"""What all jobs have in common."""

import functools
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.identity import require_main_ids, resolve_identities
from tagloom.sources.schemas import IDENTITIES
from tagloom.sources.scratch import scratch_scope
from tagloom.sources.tables import MissingTable, require_table

JOBS: dict[str, Callable[..., dict]] = {}

_logger = logging.getLogger("tagloom")


def job(run: Callable[..., dict | None]) -> Callable[..., dict]:
    """Offer a function of a session and table locations on the command line.

    The job returns a ``status`` and the figures that the function reports. If an input table is absent
    it is ``skipped``; functions open their inputs first, so nothing has been written by then.
    Intermediate results are removed when the job ends.
    """

    @functools.wraps(run)
    def guarded(spark: SparkSession, *arguments, **named) -> dict:
        try:
            with scratch_scope(spark):
                outcome = {"status": "done", **(run(spark, *arguments, **named) or {})}
        except MissingTable as missing:
            outcome = {"status": "skipped", "missing_table": str(missing)}
        _logger.log(
            logging.INFO if outcome["status"] == "done" else logging.WARNING,
            "%s: %s",
            run.__name__,
            outcome,
        )
        return outcome

    JOBS[run.__name__] = guarded
    return guarded


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps that don't depend on each other as concurrent Spark jobs, and return their results.

    One step then uses the cores that another leaves idle. If one fails, the others still finish.
    """
    with ThreadPoolExecutor() as threads:
        running = [
            threads.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [step.result() for step in running]


def load_or_resolve_identities(
    spark: SparkSession, log: DataFrame, location: str | None
) -> DataFrame:
    """The table that ``publish_identities`` wrote, if it covers this log, or without a location a fresh one."""
    return (
        require_main_ids(require_table(spark, location, IDENTITIES), log)
        if location
        else resolve_identities(log)
    )
