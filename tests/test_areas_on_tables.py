"""Jobs over areas, recomputed from the stop-zone pairs and the stop table.

The pairs and the per-stop figures are tested on their own; here each job's
grouping, counting and selection is repeated row by row.
"""

from __future__ import annotations

import os
import statistics
from collections import Counter, defaultdict

import pytest

from headway.plans import service, spatial

DISTRICT = ("wijkcode", "gemeentecode", "gemeentenaam")
MUNICIPALITY = ("gemeentecode", "gemeentenaam")
NEIGHBOURHOOD = ("buurtcode", "buurtnaam", *DISTRICT)


class Tables:
    """Rows of one folder: stops with their weekly service, and stop-zone pairs."""

    def __init__(self, spark, folder):
        self.base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
        self.stops = service.service_level_by_stop(spark, self.base).collect()
        self.pairs = spatial.stop_zone_assignment(spark, self.base).collect()
        self.zones = spark.read.parquet(f"{self.base}/zones.parquet").collect()

    def values(self, keys):
        """(stop_id, weekly departures) of every zone; repeated rows repeat."""
        weekly, found = defaultdict(list), defaultdict(list)
        for stop in self.stops:
            weekly[stop.stop_id].append(stop.departures_per_week)
        for pair in self.pairs:
            found[tuple(pair[k] for k in keys)] += [(pair.stop_id, w) for w in weekly[pair.stop_id]]
        return found


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return Tables(spark, request.param)


def total(values):
    return round(sum(round(100 * w) for _, w in values) / 100, 2)


@pytest.mark.parametrize("job,keys,count", [
    (spatial.service_level_by_district, DISTRICT, "stops_in_wijk"), (spatial.service_level_by_municipality, MUNICIPALITY, "stops_in_gemeente"),
])
def test_coarser_areas(spark, tables, job, keys, count):
    found = {tuple(r[k] for k in keys): (r[count], r.departures_per_week) for r in job(spark, tables.base).collect()}
    assert found == {key: (len({s for s, _ in values}), total(values)) for key, values in tables.values(keys).items()}


def test_estimates(spark, tables):
    exact = tables.values(NEIGHBOURHOOD)
    found = {tuple(r[k] for k in NEIGHBOURHOOD): r for r in spatial.approx_stops_per_zone(spark, tables.base).collect()}
    assert set(found) == set(exact)
    for key, values in exact.items():
        assert found[key].stops_estimate == pytest.approx(len({s for s, _ in values}), rel=0.05)
        assert found[key].departures_per_week == total(values)
    exact = tables.values(MUNICIPALITY)
    for r in spatial.approx_weekly_departure_quantiles(spark, tables.base).collect():
        weekly = sorted(w for _, w in exact.pop(tuple(r[k] for k in MUNICIPALITY)))
        assert r.n_values == len(weekly)
        assert weekly[0] <= r.p10 <= r.p50 <= r.p90 <= weekly[-1]
        assert statistics.median_low(weekly) <= r.p50 <= statistics.median_high(weekly)
    assert not exact


def test_stops_in_no_or_several_zones(spark, tables):
    times = Counter(p.stop_id for p in tables.pairs)
    several = {r.stop_id: r.n_records for r in spatial.stops_in_several_zones(spark, tables.base).collect()}
    assert several == {stop: n for stop, n in times.items() if n > 1 and stop is not None}
    outside = {r.stop_id for r in spatial.stops_without_zone(spark, tables.base).collect()}
    assert outside >= {s.stop_id for s in tables.stops} - set(times)
    # an id may also be outside with one of several positions
    positions = defaultdict(set)
    for s in tables.stops:
        positions[s.stop_id].add((s.stop_name, s.stop_latitude, s.stop_longitude))
    assert all(stop not in times or len(positions[stop]) > 1 for stop in outside)


def test_service_per_resident(spark, tables):
    for r in spatial.per_capita_service_by_neighbourhood(spark, tables.base).collect():
        if r.aantal_inwoners:
            assert r.departures_per_1000_residents == pytest.approx(1000 * r.departures_per_week / r.aantal_inwoners)
        else:
            assert r.departures_per_1000_residents is None


def test_zone_totals_against_stop_totals(spark, tables):
    by_zone, by_stop = total([v for values in tables.values(NEIGHBOURHOOD).values() for v in values]), total([(None, s.departures_per_week) for s in tables.stops])
    found = [(round(r.child_total, 2), round(r.parent_total, 2)) for r in spatial.zone_total_rollup_check(spark, tables.base).collect()]
    assert found == ([(by_zone, by_stop)] if abs(by_zone - by_stop) > 0.001 else [])


def test_stored_boundaries_keep_every_zone(spark, tables):
    columns = [*NEIGHBOURHOOD, "aantal_inwoners", "geometry"]
    loaded = spatial.load_zone_boundaries(spark, tables.base)
    assert Counter(tuple(r[c] for c in columns) for r in loaded.collect()) == Counter(tuple(r[c] for c in columns) for r in tables.zones)
    vertices = spatial.decode_zone_geometry(spark, tables.base)
    assert {r.fid for r in vertices.select("fid").distinct().collect()} == {z.fid for z in tables.zones if z.geometry is not None}
