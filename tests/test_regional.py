"""The regional job: clip, build, tests and reconciliation over one store."""

from headway.operators.staging import filter_bbox
from headway.plans import ingest, regional, service
from headway.sources.store import TableStore
from headway.sources.tables import read_table


def _rows(df):
    return sorted(map(str, df.collect()))


def test_regional_build(spark, tiny_dir, scratch_dir):
    store = TableStore(spark, f"{scratch_dir}/store")
    models = regional.build_region(spark, tiny_dir, store)

    # stops that the clip keeps have the same service as in the national feed
    kept = filter_bbox(read_table(spark, tiny_dir, "stops")).select("stop_id").distinct()
    whole = service.service_level_by_stop(spark, tiny_dir).join(kept, "stop_id", "left_semi")
    clipped = models["mart_service_level_by_stop"].join(kept, "stop_id", "left_semi")
    columns = ["stop_id", "departures_per_week"]
    assert _rows(clipped.select(columns).distinct()) == _rows(whole.select(columns).distinct())

    # a neighbourhood's total is that of its stops
    by_stop = {r["stop_id"]: r["departures_per_week"] for r in clipped.collect()}
    totals = {}
    for r in store.read("new_int_stop_buurt").collect():
        totals[r["buurtcode"]] = totals.get(r["buurtcode"], 0) + by_stop[r["stop_id"]]
    result = models["mart_service_level_by_buurt"]
    found = {}
    for r in result.collect():
        found[r["buurtcode"]] = found.get(r["buurtcode"], 0) + r["departures_per_week"]
    assert found.keys() == totals.keys() and all(abs(found[k] - totals[k]) < 1e-6 for k in found)

    assert store.read("test_results").where("check_name != 'not_empty'").count() == 36
    assert store.read("reconciliation").count() == 1
    assert {r["table_name"]: r["row_count"] for r in store.read("clip_audit").collect()} == {
        r["table_name"]: r["row_count"] for r in ingest.load_clipped_feed(spark, tiny_dir).collect()
    }
    assert _rows(regional.build_region(spark, tiny_dir, store)["mart_service_level_by_buurt"]) == _rows(result)
