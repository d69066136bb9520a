"""Full rebuild: raw feed and boundaries to tested weekly service levels.

Models are built in dependency order; intermediate and mart models are stored
as new tables before anything reads them, so every later step (and the data
tests) reads a stored table instead of recomputing its plan.  All models are
built and all tests run, whatever fails.  Then each table is published under
its own name, unless a model that it depends on failed a test: its earlier
version then stays, and the build report says why.  Every model must also be
non-empty, because the generic tests pass on an empty table.  Re-running the build
writes identical new versions of every table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.rates import exact_weekly_sum
from headway.operators import geo, staging
from headway.operators import service as svc
from headway.operators.quality import Rule, quality_report
from headway.sources.store import TableStore
from headway.sources.tables import Feed, read_feed, read_zones

# The 36 declared data tests of the service-level build.
DATA_TESTS = (
    Rule("stg_stops", "stop_id", "unique"),
    Rule("stg_stops", "stop_id", "not_null"),
    Rule("stg_stops", "stop_latitude", "not_null"),
    Rule("stg_stops", "stop_latitude", "accepted_range", {"min_value": 50.7, "max_value": 53.6}),
    Rule("stg_stops", "stop_longitude", "not_null"),
    Rule("stg_stops", "stop_longitude", "accepted_range", {"min_value": 3.3, "max_value": 7.3}),
    Rule("stg_stop_times", "trip_id", "not_null"),
    Rule("stg_stop_times", "trip_id", "relationships", {"to": "stg_trips", "field": "trip_id"}),
    Rule("stg_stop_times", "stop_id", "not_null"),
    Rule("stg_stop_times", "departure_seconds", "accepted_range", {"min_value": 0, "max_value": 108000}),
    Rule("stg_trips", "trip_id", "unique"),
    Rule("stg_trips", "trip_id", "not_null"),
    Rule("stg_trips", "service_id", "not_null"),
    Rule("stg_trips", "service_id", "relationships", {"to": "stg_calendar", "field": "service_id"}),
    Rule("stg_calendar", "service_id", "unique"),
    Rule("stg_calendar", "service_id", "not_null"),
    Rule("stg_calendar", "days_per_week", "accepted_range", {"min_value": 0, "max_value": 7}),
    Rule("stg_buurten", "buurtcode", "unique"),
    Rule("stg_buurten", "buurtcode", "not_null"),
    Rule("stg_buurten", "aantal_inwoners", "accepted_range", {"min_value": 0, "max_value": 100000}),
    Rule("int_stop_buurt", "stop_id", "unique"),
    Rule("int_stop_buurt", "stop_id", "not_null"),
    Rule("int_stop_buurt", "stop_id", "relationships", {"to": "stg_stops", "field": "stop_id"}),
    Rule("int_stop_buurt", "buurtcode", "not_null"),
    Rule("fct_departures", "stop_id", "not_null"),
    Rule("fct_departures", "departures_per_week", "not_null"),
    Rule("fct_departures", "departures_per_week", "accepted_range", {"min_value": 0, "max_value": 100000}),
    Rule("mart_service_level_by_stop", "stop_id", "unique"),
    Rule("mart_service_level_by_stop", "stop_id", "not_null"),
    Rule("mart_service_level_by_stop", "departures_per_week", "not_null"),
    Rule(
        "mart_service_level_by_stop",
        "departures_per_week",
        "rollup_reconciles",
        {"parent": "fct_departures", "parent_column": "departures_per_week", "total": exact_weekly_sum},
    ),
    Rule("mart_service_level_by_buurt", "buurtcode", "not_null"),
    Rule("mart_service_level_by_buurt", "stops_in_buurt", "not_null"),
    Rule("mart_service_level_by_buurt", "stops_in_buurt", "accepted_range", {"min_value": 0, "max_value": 100000}),
    Rule("mart_service_level_by_buurt", "departures_per_week", "not_null"),
    Rule(
        "mart_service_level_by_buurt",
        "departures_per_week",
        "rollup_reconciles",
        {"parent": "mart_service_level_by_stop", "parent_column": "departures_per_week", "total": exact_weekly_sum},
    ),
)


STORED = ("int_stop_buurt", "fct_departures", "mart_service_level_by_stop", "mart_service_level_by_buurt")

# Staged calls and trips can be stored bucketed by trip_id (``buckets=``), so
# the events join reads co-located buckets instead of shuffling the largest
# table.  Storing them costs one shuffle and write of the calls, so it pays off
# when several jobs reuse the staged tables; a single build does not need it.
CO_LOCATED = ("stg_stop_times", "stg_trips")


def _model_steps(feed: Feed, zones_raw: DataFrame, cell_size: float):
    """(name, inputs, build) in dependency order; build takes the earlier models.

    Staging models are lazy views over the raw tables, as staging is meant to
    be; the intermediate and mart models in ``STORED`` are written once and
    read back by everything downstream.  The zone view used by the tests is
    the filtered raw layer, so checking its keys never decodes geometry.
    """
    steps: list[tuple[str, tuple[str, ...], Callable[[dict[str, DataFrame]], DataFrame]]] = [
        # Parents come before the tables whose relationship tests point at them.
        ("stg_stops", (), lambda t: staging.clean_stops(feed.stops)),
        ("stg_calendar", (), lambda t: svc.service_calendar(staging.active_service_dates(feed.calendar_dates))),
        ("stg_routes", (), lambda t: staging.classify_routes(feed.routes)),
        ("stg_trips", (), lambda t: staging.clean_trips(feed.trips)),
        ("stg_stop_times", (), lambda t: staging.clean_stop_times(feed.stop_times)),
        (
            "stg_buurten",
            (),
            lambda t: zones_raw.filter(F.col("aantal_inwoners") >= 0).select(*geo.ZONE_KEYS, "aantal_inwoners", "geometry"),
        ),
        (
            "int_stop_buurt",
            ("stg_stops", "stg_buurten"),
            lambda t: geo.assign_stops_to_zones(t["stg_stops"], geo.clean_zones(t["stg_buurten"]), cell_size),
        ),
        (
            "fct_departures",
            ("stg_stop_times", "stg_trips", "stg_routes", "stg_calendar"),
            lambda t: svc.departure_facts(
                svc.departure_events(t["stg_stop_times"], t["stg_trips"], t["stg_calendar"], t["stg_routes"])
            ),
        ),
        (
            "mart_service_level_by_stop",
            ("fct_departures", "stg_stops"),
            lambda t: svc.service_level_by_stop(t["fct_departures"], t["stg_stops"]),
        ),
        (
            "mart_service_level_by_buurt",
            ("mart_service_level_by_stop", "int_stop_buurt"),
            lambda t: svc.service_level_by_zone(t["mart_service_level_by_stop"], t["int_stop_buurt"]),
        ),
    ]
    return steps


def _make(store: TableStore, name: str, df: DataFrame, buckets: int | None = None, prefix: str = "") -> DataFrame:
    if buckets and name in CO_LOCATED:
        return store.write_bucketed_table(name, df, ["trip_id"], buckets)
    return store.write(prefix + name, df) if name in STORED else df


def default_buckets(spark) -> int:
    """Bucket count for co-located staging: the session's shuffle partition count."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialise_models(
    feed: Feed,
    zones_raw: DataFrame,
    store: TableStore,
    cell_size: float = geo.DEFAULT_CELL_SIZE,
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Build every model (storing the intermediate and mart tables), without blocking.

    With ``buckets``, staged calls and trips are stored bucketed by trip_id.
    """
    tables: dict[str, DataFrame] = {}
    for name, _inputs, build in _model_steps(feed, zones_raw, cell_size):
        tables[name] = _make(store, name, build(tables), buckets)
    return tables


def run_tests(tables: dict[str, DataFrame], rules=DATA_TESTS) -> DataFrame:
    """The data-test report over already stored tables."""
    return quality_report(tables, rules)


def build(
    feed: Feed,
    zones_raw: DataFrame,
    store: TableStore,
    cell_size: float = geo.DEFAULT_CELL_SIZE,
    buckets: int | None = None,
) -> dict[str, DataFrame]:
    """Rebuild and test all models, publish those that no failure holds back; returns all models.

    Writes ``test_results`` (one row per declared rule plus a non-empty check
    per model, with ``status`` 'pass' or 'fail') and ``build_report`` (one row
    per model: 'published', 'held back' and why, or 'built' for staging).
    """
    tables: dict[str, DataFrame] = {}
    inputs_of: dict[str, tuple[str, ...]] = {}
    for name, inputs, make in _model_steps(feed, zones_raw, cell_size):
        inputs_of[name] = inputs
        tables[name] = _make(store, name, make(tables), buckets, prefix="new_")
    empty = [
        df.agg(
            F.lit(name).alias("table_name"), F.lit("*").alias("column_name"), F.lit("not_empty").alias("check_name"),
            (F.count(F.lit(1)) == 0).cast("long").alias("failures"),
        ).withColumn("passed", F.col("failures") == 0)
        for name, df in tables.items()
    ]
    outcome = reduce(DataFrame.unionByName, empty, run_tests(tables))
    stored = store.write("test_results", outcome.withColumn("status", F.when(F.col("passed"), "pass").otherwise("fail")))
    failed: dict[str, list[str]] = {}
    for row in stored.filter(~F.col("passed")).collect():
        failed.setdefault(row["table_name"], []).append(f"{row['column_name']}:{row['check_name']}")
    reasons: dict[str, str] = {}
    for name, inputs in inputs_of.items():
        causes = [f"{i} failed {', '.join(sorted(failed[i]))}" for i in inputs if i in failed]
        causes += [f"{i} is held back" for i in inputs if i in reasons]
        if causes:
            reasons[name] = "; ".join(causes)
        elif name in STORED:
            store.write(name, tables[name])
    report = [(name, "held back" if name in reasons else "published" if name in STORED else "built", reasons.get(name)) for name in tables]
    store.write("build_report", feed.stops.sparkSession.createDataFrame(report, "model string, status string, reason string"))
    return tables


def build_service_levels(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild from the raw tables under ``base``; returns the per-stop service table."""
    store = TableStore.for_job(spark, "build_service_levels", scope=base)
    feed = read_feed(spark, base)
    tables = build(feed, read_zones(spark, base), store)
    return tables["mart_service_level_by_stop"]


def run_data_tests(spark: SparkSession, base: str) -> DataFrame:
    """Store every model once, then report the 36 data tests, one row per rule."""
    store = TableStore.for_job(spark, "run_data_tests", scope=base)
    tables = materialise_models(read_feed(spark, base), read_zones(spark, base), store)
    return store.write("test_results", run_tests(tables))
