"""Input table access and run date configuration for queries."""

import inspect
from collections.abc import Callable
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tagloom.operators.identity import (
    distinct_id_tuples,
    get_distinct_identities,
    resolve_identities,
)
from tagloom.operators.profiles import tag_weights
from tagloom.operators.segments import compute_segment_members
from tagloom.sources.schemas import (
    AREA_LIBRARY,
    AUDIENCE_RULES,
    GEOCODER_REPLIES,
    ID_DENYLIST,
    LOG,
)
from tagloom.sources.scratch import new_scratch_location
from tagloom.sources.spec import TableSpec
from tagloom.sources.tables import MissingTable, require_table, resolve_table_location

# Spark config key for the run date that queries pass to jobs, and the default when it is unset.
RUN_DATE_SETTING = "spark.tagloom.runDate"
RUN_DATE = date(2025, 3, 17)

# Maps each job parameter that takes an input location to its table name.
TABLE_NAMES = {
    "log": "ad_log",
    "lines": "log_lines",
    "library": "business_area",
    "updates": "area_updates",
    "replies": "geocoder_replies",
    "history": "profile_history",
    "rules": "audience_rules",
    "denylist": "id_denylist",
}


class Inputs:
    """Lazily loads and memoizes the input tables and common derived DataFrames for a single query."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, str(data_dir)
        self.run_date = date.fromisoformat(
            spark.conf.get(RUN_DATE_SETTING, str(RUN_DATE))
        )

    def location(self, name: str) -> str:
        return resolve_table_location(
            self.spark, self.data_dir, TABLE_NAMES.get(name, name)
        )

    def table(self, name: str, spec: TableSpec | None = None) -> DataFrame:
        return require_table(self.spark, self.location(name), spec)

    def run(self, job: Callable[..., dict], **job_kwargs) -> str:
        """Run a job with the input tables and run date, and return its scratch output location."""
        parameters = inspect.signature(job).parameters
        default_kwargs = {
            name: self.location(name) for name in parameters if name in TABLE_NAMES
        }
        default_kwargs |= {
            name: self.run_date
            for name in ("run_date", "report_date")
            if name in parameters
        }
        target = new_scratch_location(self.spark, job.__name__)
        result = job(self.spark, target=target, **default_kwargs | job_kwargs)
        if result["status"] == "skipped":
            raise MissingTable(result["missing_table"])
        return target

    def result_of(self, job: Callable[..., dict], **job_kwargs) -> DataFrame:
        """Run a job on the input tables and read its output table."""
        return require_table(self.spark, self.run(job, **job_kwargs))

    @cached_property
    def log(self) -> DataFrame:
        return self.table("log", LOG)

    @cached_property
    def library(self) -> DataFrame:
        return self.table("library", AREA_LIBRARY)

    @cached_property
    def replies(self) -> DataFrame:
        return self.table("replies", GEOCODER_REPLIES)

    @cached_property
    def rules(self) -> DataFrame:
        return self.table("rules", AUDIENCE_RULES)

    @cached_property
    def denylist(self) -> DataFrame:
        return self.table("denylist", ID_DENYLIST)

    @cached_property
    def tuples(self) -> DataFrame:
        return distinct_id_tuples(self.log)

    @cached_property
    def identities(self) -> DataFrame:
        return resolve_identities(self.tuples)

    @cached_property
    def weights(self) -> DataFrame:
        return tag_weights(self.log, self.library, self.identities, self.tuples)

    @cached_property
    def members(self) -> DataFrame:
        return compute_segment_members(
            self.weights, self.rules, get_distinct_identities(self.identities)
        )
