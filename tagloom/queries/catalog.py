"""Registry of built-in queries, and the job that runs one by name."""

import importlib
import inspect
from datetime import date

from pyspark.sql import SparkSession

from tagloom.plans.job import job
from tagloom.queries.inputs import RUN_DATE_SETTING
from tagloom.sources.tables import publish

_TOPICS = "log reports areas places identity profiles history audiences campaigns estimates models".split()

QUERIES = {
    name: function
    for module in (
        importlib.import_module(f"{__package__}.{topic}") for topic in _TOPICS
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
}


@job
def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    target: str | None = None,
    run_date: date | None = None,
) -> None:
    """Run a built-in query on a directory of input tables and publish the result, or preview it if no target is given.

    The run date is used as the report date and the reference date for profile decay. It stays set for the session.
    """
    if run_date:
        spark.conf.set(RUN_DATE_SETTING, str(run_date))
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    result = QUERIES[name](spark, data_dir)
    if target:
        publish(result, target)
    else:
        result.show()
