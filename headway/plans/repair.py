"""Filling in the times that a feed leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators.repair import REPAIRED, estimate_times, judge_trips, read_calls
from headway.sources.store import TableStore, settle
from headway.sources.tables import read_table


def repair_stop_times(spark: SparkSession, base: str) -> DataFrame:
    """Calls of all consistent trips with estimated times; the others go to the ``quarantine`` table with a reason."""
    judged = settle(judge_trips(read_calls(read_table(spark, base, "stop_times"))))
    TableStore.for_job(spark, "repair_stop_times", scope=base).write("quarantine", judged.where("reason IS NOT NULL"))
    return estimate_times(judged.where("reason IS NULL").select(*REPAIRED))
