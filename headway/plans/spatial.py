"""Spatial jobs: reprojection, boundary decoding and building, stop-to-zone
assignment, and service levels per neighbourhood, district and municipality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions.parse import decimal_or_null
from headway.functions.rates import exact_weekly_sum
from headway.functions.rd import RD_NEW
from headway.operators import geo, staging
from headway.operators import quality as q
from headway.operators import service as svc
from headway.operators.audit import table_row_counts
from headway.operators.walking import points_near
from headway.plans.models import Models
from headway.plans.sql_parts import STG_STOPS, rd_sql
from headway.sources.geopackage import scan_boundary_layer
from headway.sources.store import TableStore
from headway.sources.tables import path_exists, read_feed, read_table, read_zones

ZONE_WITH_POPULATION = (*svc.ZONE_KEYS, "aantal_inwoners")
WALKING_METRES = 400.0
#: The regional box in RD metres: min x, min y, max x, max y.
REGION = (84093.0, 467988.0, 152493.0, 540814.0)


def _models(spark: SparkSession, base: str) -> Models:
    return Models.from_dir(spark, base)


def _stop_zone_with_population(m: Models) -> DataFrame:
    return geo.assign_stops_to_zones(m.stg_stops, m.stg_zones, m.cell_size, keys=ZONE_WITH_POPULATION)


def reproject_stops(spark: SparkSession, base: str) -> DataFrame:
    """Boarding stops in RD metres."""
    stops = staging.clean_stops(read_feed(spark, base).stops)
    return geo.reproject_points(stops).select("stop_id", "x", "y")


_RD_X, _RD_Y = rd_sql("stop_longitude", "stop_latitude")
REPROJECT_STOPS_SQL = f"""
WITH {STG_STOPS}
SELECT stop_id, {_RD_X} AS x, {_RD_Y} AS y FROM stg_stops
"""


def clean_zones(spark: SparkSession, base: str) -> DataFrame:
    """Populated neighbourhoods with decoded geometry, summarised by size."""
    zones = geo.clean_zones(read_zones(spark, base))
    return zones.select(
        *svc.ZONE_KEYS,
        "aantal_inwoners",
        F.lit(RD_NEW).alias("srid"),  # the layer's label, also on rows without a geometry
        *[c.alias(n) for n, c in geo.geometry_counts().items()],
    )


def decode_zone_geometry(spark: SparkSession, base: str) -> DataFrame:
    """Every stored boundary vertex, with part, ring and vertex indexes."""
    zones = read_zones(spark, base).filter(F.col("geometry").isNotNull()).select("fid", "geometry")
    return geo.geometry_vertices(geo.decode_boundaries(zones), ["fid"])


def points_in_zones(spark: SparkSession, base: str) -> DataFrame:
    """Every stop point paired with each boundary polygon that holds it."""
    stops = read_feed(spark, base).stops
    points = stops.select(
        "stop_id",
        decimal_or_null(F.col("stop_lon")).alias("lon"),
        decimal_or_null(F.col("stop_lat")).alias("lat"),
    )
    points = geo.reproject_points(points, "lon", "lat").select("stop_id", "x", "y")
    zones = geo.decode_boundaries(
        read_zones(spark, base).filter(F.col("geometry").isNotNull()).select("fid", "geometry")
    )
    return geo.join_points_within(points, zones).select("stop_id", "fid")


def stop_zone_assignment(spark: SparkSession, base: str) -> DataFrame:
    """Boarding stops with the keys of each populated zone that contains them."""
    return _models(spark, base).stop_zone


def stops_in_several_zones(spark: SparkSession, base: str) -> DataFrame:
    """Stop ids appearing in more than one stop-zone row."""
    return q.check_unique(_models(spark, base).stop_zone, "stop_id")


def stops_without_zone(spark: SparkSession, base: str) -> DataFrame:
    """Boarding stop rows that lie in no populated zone, or lack coordinates."""
    m = _models(spark, base)
    cols = ["stop_id", "stop_name", "stop_latitude", "stop_longitude"]
    stops = m.stg_stops.select(*cols)
    points = geo.reproject_points(stops)
    zones = m.stg_zones.select("geometry")
    matched = geo.join_points_within(points, zones, m.cell_size).select(*cols).distinct()
    cond = None
    for c in cols:
        term = stops[c].eqNullSafe(matched[c])
        cond = term if cond is None else cond & term
    return stops.join(matched, cond, "left_anti")


def service_level_by_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures and stop count per neighbourhood."""
    return _models(spark, base).by_zone(svc.ZONE_KEYS, "stops_in_buurt")


def service_level_by_district(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures and stop count per district."""
    return _models(spark, base).by_zone(svc.DISTRICT_KEYS, "stops_in_wijk")


def service_level_by_municipality(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures and stop count per municipality."""
    return _models(spark, base).by_zone(svc.MUNICIPALITY_KEYS, "stops_in_gemeente")


def per_capita_service_by_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Weekly departures per 1,000 residents of each served, populated neighbourhood."""
    m = _models(spark, base)
    values = svc.zone_stop_values(m.by_stop, _stop_zone_with_population(m), ZONE_WITH_POPULATION)
    by_zone = values.groupBy(*ZONE_WITH_POPULATION).agg(
        exact_weekly_sum(F.col("departures_per_week")).alias("departures_per_week")
    )
    return svc.per_capita_service(by_zone)


def walking_access_by_neighbourhood(spark: SparkSession, base: str) -> DataFrame:
    """Stops and weekly departures within 400 m of every populated neighbourhood, or in it."""
    m = _models(spark, base)
    zones = m.zones_raw.where((F.col("aantal_inwoners") >= 0) & F.col("geometry").isNotNull())
    near = points_near(
        geo.reproject_points(m.stg_stops), geo.decode_boundaries(zones.select("fid", "geometry")), WALKING_METRES, "stop_id", "fid"
    )
    weekly = near.join(svc.stop_totals(m.facts), "stop_id", "left").groupBy("fid").agg(
        F.count(F.lit(1)).alias("stops_near"),
        exact_weekly_sum(F.coalesce("departures_per_week", F.lit(0.0))).alias("departures_per_week"),
    )
    return zones.select("fid", "buurtcode", "buurtnaam", "aantal_inwoners").join(weekly, "fid", "left").fillna(
        0, ["stops_near", "departures_per_week"]
    )


def zone_total_rollup_check(spark: SparkSession, base: str) -> DataFrame:
    """Weekly total over neighbourhoods against the total over stops."""
    m = _models(spark, base)
    return q.check_rollup_reconciles(
        m.by_buurt, "departures_per_week", m.by_stop, "departures_per_week", total=exact_weekly_sum
    )


def approx_stops_per_zone(spark: SparkSession, base: str) -> DataFrame:
    """Per neighbourhood: sketch-estimated distinct stops and exact weekly departures."""
    m = _models(spark, base)
    values = svc.zone_stop_values(m.by_stop, m.stop_zone, svc.ZONE_KEYS)
    return values.groupBy(*svc.ZONE_KEYS).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("stop_id", F.lit(14))), F.lit(0)).cast("double").alias("stops_estimate"),
        exact_weekly_sum(F.col("departures_per_week")).alias("departures_per_week"),
    )


def approx_weekly_departure_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of stop service per municipality."""
    m = _models(spark, base)
    values = svc.zone_stop_values(m.by_stop, m.stop_zone, svc.MUNICIPALITY_KEYS)
    pct = F.percentile_approx("departures_per_week", [0.1, 0.5, 0.9], 10000)
    out = values.groupBy(*svc.MUNICIPALITY_KEYS).agg(F.count(F.lit(1)).alias("n_values"), pct.alias("p"))
    return out.select(
        *svc.MUNICIPALITY_KEYS,
        "n_values",
        F.col("p")[0].alias("p10"),
        F.col("p")[1].alias("p50"),
        F.col("p")[2].alias("p90"),
    )


# Boundary building

def _centres(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "zone_centres")


def reproject_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Square zone outlines: each WGS84 vertex with its RD position."""
    centres = _centres(spark, base)
    lon = F.col("center_lon").cast("double")
    lat = F.col("center_lat").cast("double")
    wgs = centres.select(
        "buurtcode",
        F.struct(
            F.lit(4326).alias("srid"),
            F.lit(False).alias("multi"),
            F.array(F.array(geo.square_rings(lon, lat, 0.003))).alias("polygons"),
        ).alias("geometry"),
    )
    both = wgs.select("buurtcode", F.col("geometry").alias("wgs"), F.col("geometry"))
    rd = geo.reproject_boundaries(both, "geometry")
    ring_w = F.col("wgs")["polygons"][0][0]
    ring_r = F.col("geometry")["polygons"][0][0]
    pairs = rd.select("buurtcode", F.posexplode(F.arrays_zip(ring_w.alias("w"), ring_r.alias("r"))).alias("i", "v"))
    return pairs.select(
        "buurtcode",
        (F.col("i") + 1).cast("int").alias("vertex_index"),
        F.col("v")["w"]["x"].alias("lon"),
        F.col("v")["w"]["y"].alias("lat"),
        F.col("v")["r"]["x"].alias("x"),
        F.col("v")["r"]["y"].alias("y"),
    )


def _square_vertices_sql() -> str:
    rows = []
    for i, (sx, sy) in enumerate([(-1, -1), (1, -1), (1, 1), (-1, 1), (-1, -1)], start=1):
        rows.append(
            f"SELECT buurtcode, {i} AS vertex_index, "
            f"CAST(center_lon AS DOUBLE) + 0.003 * {float(sx)} AS lon, "
            f"CAST(center_lat AS DOUBLE) + 0.003 * {float(sy)} AS lat FROM zone_centres"
        )
    return "\nUNION ALL\n".join(rows)


_SQ_X, _SQ_Y = rd_sql("lon", "lat")
REPROJECT_BOUNDARIES_SQL = f"""
WITH v AS (
{_square_vertices_sql()}
)
SELECT buurtcode, CAST(vertex_index AS INTEGER) AS vertex_index, lon, lat, {_SQ_X} AS x, {_SQ_Y} AS y FROM v
"""


def export_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Square zone outlines stored as WKB bytes in RD."""
    return geo.square_zones(_centres(spark, base), keys=("buurtcode",)).select("buurtcode", "geometry")


def build_sample_zones(spark: SparkSession, base: str) -> DataFrame:
    """Build the square test boundary layer and store it as the raw boundary table."""
    zones = geo.square_zones(_centres(spark, base))
    store = TableStore.for_job(spark, "build_sample_zones", scope=base)
    return store.write("raw_zones", zones)


def raw_boundaries(spark: SparkSession, base: str, layer: str = "buurten") -> DataFrame:
    """The boundary layer under ``base`` with only the join keys, population and WKB.

    Reads ``zones.gpkg`` (a GeoPackage layer) when present, else the Parquet
    ``zones`` table; either way only the seven kept columns are read.
    """
    kept = [*svc.ZONE_KEYS, "aantal_inwoners"]
    gpkg = f"{base.rstrip('/')}/zones.gpkg"
    if path_exists(spark, gpkg):
        raw = scan_boundary_layer(spark, gpkg, layer, kept)
        return raw.select(*svc.ZONE_KEYS, F.col("aantal_inwoners").cast("int"), "geometry")
    return read_zones(spark, base).select(*kept, "geometry")


def load_region(spark: SparkSession, pattern: str, store: TableStore, box=REGION, layer: str = "buurten") -> DataFrame:
    """Load the neighbourhoods whose bounds meet ``box`` from all GeoPackage files that match ``pattern``.

    Replaces the raw boundary table; water and unpopulated zones count too, and
    features without geometry don't.
    """
    raw = scan_boundary_layer(spark, pattern, layer, [*svc.ZONE_KEYS, "aantal_inwoners"], box=box)
    decoded = geo.decode_boundaries(raw.where("geometry IS NOT NULL"))
    kept = geo.export_boundaries(decoded.where(geo.meets_box(F.col("geometry"), box)))
    loaded = store.write("raw_zones", kept.select(*svc.ZONE_KEYS, F.col("aantal_inwoners").cast("int"), "geometry"))
    store.write("load_audit", table_row_counts({"zones": loaded}))
    return loaded


def load_zone_boundaries(spark: SparkSession, base: str) -> DataFrame:
    """Load the boundary layer's join keys, population and WKB into the raw boundary table."""
    store = TableStore.for_job(spark, "load_zone_boundaries", scope=base)
    loaded = store.write("raw_zones", raw_boundaries(spark, base))
    store.write("load_audit", table_row_counts({"zones": loaded}))
    return loaded
