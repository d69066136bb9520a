"""Keeping a stored per-stop service table across feed versions.

:func:`merge_service_levels` upserts the stored table instead of rebuilding
it: per stop_id, the set of rows is fingerprinted (row count and two
order-independent sums of row hashes, so no group is ever collected into one
place), and only stop_ids whose fingerprint changed are replaced, inserted or
deleted.  When nothing changed nothing is written, so merging the same feed
twice changes nothing.

:func:`snapshot_service_levels` keeps the full history instead: each row is
valid from the feed version that introduced it until the version that
changed or removed it (a type-2 slowly changing dimension).  A new version
writes the rows that it begins and those that it ends, no others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators import staging
from headway.plans.models import Models
from headway.sources.store import ChangeLog, TableStore, settle
from headway.sources.tables import read_feed

STOP_LEVEL_COLUMNS = (
    "stop_id", "stop_name", "stop_latitude", "stop_longitude", "departures_per_week", "routes_serving_stop"
)


def _key_eq(left: DataFrame, right: DataFrame, key: str):
    return left[key].eqNullSafe(right[key])


def fingerprints(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Per key: row count and two independent order-free hash sums of its rows."""
    row = [F.col(c) for c in columns]
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*row).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*row).cast("decimal(38,0)")).alias("h2"),
    )


def changed_keys(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose row set differs between ``old`` and ``new`` (inserted, updated or deleted).

    Columns: ``key`` and ``change`` ('insert', 'update' or 'delete').
    """
    o = fingerprints(old, key, columns).select(F.col(key).alias("k"), *[F.col(c).alias(f"o_{c}") for c in ("n", "h1", "h2")])
    n = fingerprints(new, key, columns).select(F.col(key).alias("k2"), *[F.col(c).alias(f"n_{c}") for c in ("n", "h1", "h2")])
    both = o.join(n, o["k"].eqNullSafe(n["k2"]), "full")
    same = (
        F.col("o_n").eqNullSafe(F.col("n_n")) & F.col("o_h1").eqNullSafe(F.col("n_h1")) & F.col("o_h2").eqNullSafe(F.col("n_h2"))
    )
    change = (
        F.when(F.col("o_n").isNull(), F.lit("insert")).when(F.col("n_n").isNull(), F.lit("delete")).otherwise(F.lit("update"))
    )
    return both.filter(~same).select(F.coalesce(F.col("k"), F.col("k2")).alias(key), change.alias("change"))


def merge_service_levels(store: TableStore, table: str, current: DataFrame, key: str = "stop_id") -> DataFrame:
    """Upsert ``current`` into the stored ``table`` by ``key``, with deletes.

    Only the rows of changed keys are written.  Returns the stored table after
    the merge and records the counts of inserted, updated and deleted keys in
    ``<table>_merge_log``.
    """
    columns = list(current.columns)
    current = settle(current)  # computed once, read for keys and for rows
    log = ChangeLog(store, table, [key])
    old = log.read() if store.exists(table) else current.limit(0)
    changes = settle(changed_keys(old, current, key, columns))
    summary = changes.groupBy().agg(
        F.count_if(F.col("change") == "insert").alias("inserted"),
        F.count_if(F.col("change") == "update").alias("updated"),
        F.count_if(F.col("change") == "delete").alias("deleted"),
    )
    if changes.isEmpty():
        return old
    log.apply(current.join(changes, _key_eq(current, changes, key), "left_semi"), removed=changes.where("change = 'delete'"))
    store.write(f"{table}_merge_log", summary)
    return log.read().select(*columns)


def merge_stop_service_levels(spark: SparkSession, base: str) -> DataFrame:
    """Merge the per-stop service table of the feed under ``base`` into the stored table."""
    store = TableStore.for_job(spark, "merge_stop_service_levels", scope=base)
    current = Models(read_feed(spark, base)).by_stop.select(*STOP_LEVEL_COLUMNS)
    return merge_service_levels(store, "stop_service_levels", current)


HISTORY_EXTRA = ("feed_version", "valid_from", "valid_to", "is_current")


def feed_version(calendar_dates_raw: DataFrame) -> DataFrame:
    """One row: the feed's version label and start date (its first active date)."""
    first = staging.active_service_dates(calendar_dates_raw).agg(F.min("service_date").alias("valid_from"))
    return first.select(F.date_format("valid_from", "yyyyMMdd").alias("feed_version"), "valid_from")


def snapshot(store: TableStore, table: str, current: DataFrame, version: DataFrame, key: str = "stop_id") -> DataFrame:
    """Apply one feed version to the stored history of ``current``'s rows.

    A version without changes leaves the history as it is.  One that begins on
    the same date as the last but differs is recorded as a reissue; one that
    begins earlier than the last fails.
    """
    columns = list(current.columns)
    v = version.first()
    label, start = v["feed_version"], v["valid_from"]
    new_rows = current.select(
        *columns,
        F.lit(label).alias("feed_version"),
        F.lit(start).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    if start is None:
        raise ValueError("the feed has no active dates, so its version has no beginning")
    log = ChangeLog(store, table, [key, "feed_version"])
    if not store.exists(table):
        log.apply(new_rows)
        return log.read()
    history = log.read()
    past = history.agg(F.max("valid_from").alias("latest"), F.count_distinct(F.when(F.col("valid_from") == F.lit(start), F.col("feed_version"))).alias("same")).first()
    if past["latest"] is not None and start < past["latest"]:
        raise ValueError(f"feed version {label} begins before the stored version of {past['latest']}: apply feeds in order")
    live = history.filter(F.col("is_current"))
    changes = settle(changed_keys(live.select(*columns), current, key, columns).select(key))
    if changes.isEmpty():
        return history
    if past["same"]:  # reissued with the same first date: a version of its own, replacing what it changes
        new_rows = new_rows.withColumn("feed_version", F.lit(f"{label}.{past['same'] + 1}"))
    ended = live.join(changes, _key_eq(live, changes, key), "left_semi").withColumns({"valid_to": F.lit(start).cast("date"), "is_current": F.lit(False)})
    started = new_rows.join(changes, _key_eq(new_rows, changes, key), "left_semi")
    log.apply(ended.unionByName(started))
    return log.read()


def snapshot_service_levels(spark: SparkSession, base: str) -> DataFrame:
    """Add the feed under ``base`` as a version to the per-stop service history."""
    store = TableStore.for_job(spark, "snapshot_service_levels", scope=base)
    feed = read_feed(spark, base)
    current = Models(feed).by_stop.select(*STOP_LEVEL_COLUMNS)
    return snapshot(store, "stop_service_history", current, feed_version(feed.calendar_dates))
