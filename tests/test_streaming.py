"""Streaming jobs equal their batch counterparts, across batches and restarts."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from headway.streaming import facts as sfacts


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _write_file(df, path):
    """Write a small DataFrame as one Parquet file (new rows arriving in a folder)."""
    pq.write_table(pa.Table.from_pandas(df.toPandas(), preserve_index=False), path)


def _slices(df, parts):
    rows = df.collect()
    cuts = [len(rows) * k // parts for k in range(parts + 1)]
    return [df.sparkSession.createDataFrame(rows[cuts[k]:cuts[k + 1]], df.schema) for k in range(parts)]


def test_stream_facts_on_an_empty_call_table(spark, tmp_path):
    from headway.sources.tables import FEED_TABLES

    src = str(tmp_path / "src")
    empty = {
        "stops": "stop_id string, stop_name string, stop_lat string, stop_lon string, location_type string, parent_station string",
        "stop_times": "trip_id string, stop_sequence string, stop_id string, departure_time string",
        "trips": "trip_id string, route_id string, service_id string, trip_headsign string",
        "routes": "route_id string, route_short_name string, route_long_name string, route_type string",
        "calendar_dates": "service_id string, date string, exception_type string",
    }
    for name in FEED_TABLES:
        spark.createDataFrame([], empty[name]).write.parquet(os.path.join(src, name))
    got = sfacts.stream_departure_facts(spark, src)
    assert got.count() == 0
    assert got.columns == ["stop_id", "service_id", "route_category", "days_per_week",
                           "departures_per_service_day", "distinct_routes", "departures_per_week"]
