"""From a national feed to tested service levels of one region, in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headway.operators import reconcile as rec
from headway.operators.audit import table_row_counts
from headway.plans.build import build
from headway.plans.ingest import load_clipped_feed_into
from headway.plans.reconcile import legacy_table
from headway.plans.spatial import raw_boundaries
from headway.sources.store import TableStore
from headway.sources.tables import FEED_TABLES, Feed


def build_region(spark: SparkSession, base: str, store: TableStore) -> dict[str, DataFrame]:
    """Load feed and boundaries, clip the feed, build and test all models, reconcile them.

    Everything after the load reads the tables in ``store``.  It then holds the
    clipped raw tables and ``raw_zones``, row counts (``load_audit``,
    ``zones_audit``, ``clip_audit``), all that the build stores, the old
    unweighted measure and the ``reconciliation`` verdict.  A rerun replaces
    every table by an equal one.  Returns the models, also if a test fails.
    """
    zones = store.write("raw_zones", raw_boundaries(spark, base))
    store.write("zones_audit", table_row_counts({"zones": zones}))
    load_clipped_feed_into(spark, base, store)
    feed = Feed(**{name: store.read(name) for name in FEED_TABLES})
    models = build(feed, zones, store)
    legacy = store.write("legacy_service_level", legacy_table(feed))
    store.write("reconciliation", rec.reconciliation_report(legacy, models["mart_service_level_by_stop"]))
    return models


def build_regional_service_levels(spark: SparkSession, base: str) -> DataFrame:
    """Weekly service per neighbourhood of the default region, built from the national feed."""
    store = TableStore.for_job(spark, "build_regional_service_levels", scope=base)
    return build_region(spark, base, store)["mart_service_level_by_buurt"]
