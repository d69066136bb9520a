"""Service calendar kept current while calendar rows arrive as a stream.

Streaming state holds, per service, the number of addition rows and the
first and last added date; late rows update them (and so the weekly rate),
repeated rows count again, removals never subtract.  Each micro-batch
upserts the changed services into the stored calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.rates import days_per_week_hundredths, from_hundredths
from headway.operators import staging
from headway.sources.store import ChangeLog, TableStore
from headway.streaming.common import run_to_completion, stream_table

CALENDAR_COLUMNS = ("service_id", "total_service_days", "service_start_date", "service_end_date", "days_per_week")


def with_rate(per_service: DataFrame) -> DataFrame:
    span = F.datediff(F.col("service_end_date"), F.col("service_start_date"))
    return per_service.select(
        "service_id",
        "total_service_days",
        "service_start_date",
        "service_end_date",
        from_hundredths(days_per_week_hundredths(F.col("total_service_days"), span)).alias("days_per_week"),
    )


def stored_calendar(store: TableStore) -> ChangeLog:
    """The service calendar as the stream has left it."""
    return ChangeLog(store, "service_calendar", ["service_id"])


def start_service_calendar(
    calendar_raw_stream: DataFrame, store: TableStore, checkpoint: str
):
    """Start the streaming query; returns the running StreamingQuery.

    A micro-batch writes only the services that it changed.
    """
    active = staging.active_service_dates(calendar_raw_stream)
    per_service = active.groupBy("service_id").agg(
        F.count(F.lit(1)).alias("total_service_days"),
        F.min("service_date").alias("service_start_date"),
        F.max("service_date").alias("service_end_date"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        stored_calendar(store).apply(with_rate(batch))

    return (
        per_service.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_service_calendar(spark: SparkSession, base: str) -> DataFrame:
    """Stream the calendar rows under ``base`` into the per-service calendar."""
    store = TableStore.for_job(spark, "stream_service_calendar", scope=base)
    stream = stream_table(spark, base, "calendar_dates")
    run_to_completion(start_service_calendar(stream, store, store.path("_checkpoint")))
    if not store.exists("service_calendar"):
        return spark.createDataFrame(
            [], "service_id string, total_service_days bigint, service_start_date date, "
            "service_end_date date, days_per_week double")
    return stored_calendar(store).read().select(*CALENDAR_COLUMNS)
