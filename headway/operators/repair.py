"""Estimating the times of untimed calls, and setting contradictory trips aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions.parse import is_blank, service_seconds_or_null

REASONS = ("missing_sequence", "unreadable_value", "repeated_sequence", "decreasing_time")
REPAIRED = ("trip_id", "stop_sequence", "stop_id", "arrival_seconds", "departure_seconds")


def read_calls(stop_times_raw: DataFrame) -> DataFrame:
    """Distinct calls with typed columns, ``unreadable`` where a value is present but can't be read.

    A call with only one time has it for both.
    """
    def seconds(name: str) -> Column:
        return service_seconds_or_null(F.col(name)).try_cast("int")

    arrival, departure = seconds("arrival_time"), seconds("departure_time")
    parsed = {"stop_sequence": F.col("stop_sequence").try_cast("int"), "arrival_time": arrival, "departure_time": departure}
    unreadable = [~is_blank(F.col(name)) & value.isNull() for name, value in parsed.items()]
    return stop_times_raw.select(
        "trip_id", parsed["stop_sequence"].alias("stop_sequence"), "stop_id",
        F.coalesce(arrival, departure).alias("arrival_seconds"), F.coalesce(departure, arrival).alias("departure_seconds"),
        (unreadable[0] | unreadable[1] | unreadable[2]).alias("unreadable"),
    ).distinct()


def judge_trips(calls: DataFrame) -> DataFrame:
    """Add ``reason``: why a call's whole trip can't be trusted, null if it can.

    It is the first of REASONS that holds for any of the trip's calls.
    """
    in_order = Window.partitionBy("trip_id").orderBy("stop_sequence", "arrival_seconds")
    before = F.last("departure_seconds", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    earlier = F.coalesce((F.col("departure_seconds") < F.col("arrival_seconds")) | (F.col("arrival_seconds") < before), F.lit(False))
    faults = (
        F.when(F.col("unreadable"), 2).when(F.col("stop_sequence").isNull(), 1)
        .when(F.col("stop_sequence") == F.lag("stop_sequence").over(in_order), 3).when(earlier, 4)
    )
    reason = F.coalesce(*[F.when(F.col("fault") == i, F.lit(name)) for i, name in enumerate(REASONS, 1)])
    worst = F.min("fault").over(Window.partitionBy("trip_id"))
    return calls.withColumn("fault", faults).withColumn("fault", worst).withColumn("reason", reason).drop("fault", "unreadable")


def estimate_times(calls: DataFrame) -> DataFrame:
    """Spread untimed calls evenly between the timed ones around them; ``estimated`` marks them.

    Calls before the first or after the last timed one keep null times.
    """
    in_order = Window.partitionBy("trip_id").orderBy("stop_sequence")
    # a timed call and the untimed ones after it form a stretch
    stretches = calls.withColumns({
        "stretch": F.count("arrival_seconds").over(in_order),
        "since": F.last("departure_seconds", ignorenulls=True).over(in_order),
        "until": F.first("arrival_seconds", ignorenulls=True).over(in_order.rowsBetween(1, Window.unboundedFollowing)),
    })
    whole = Window.partitionBy("trip_id", "stretch")
    place, size = F.row_number().over(whole.orderBy("stop_sequence")) - 1, F.count("*").over(whole)
    placed = stretches.withColumns({"place": place, "size": size})
    guess = F.expr("CAST(since + (place * CAST(until - since AS bigint)) div size AS int)")
    estimated = F.col("arrival_seconds").isNull() & F.col("since").isNotNull() & F.col("until").isNotNull()
    return placed.withColumn("estimated", estimated).select(
        "trip_id", "stop_sequence", "stop_id",
        *[F.when(F.col("estimated"), guess).otherwise(F.col(c)).alias(c) for c in ("arrival_seconds", "departure_seconds")], "estimated",
    )
