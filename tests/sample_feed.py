"""A small hand-made timetable feed with known totals.

Twelve stops (A-L), two bus and two rail routes, and three services over
eight weeks: weekdays (40 dates, rate 5.28), Saturdays and Sundays (8 dates
each, rate 1.14).  Each route runs 14 weekday, 8 Saturday and 5 Sunday
trips of four calls, and the first rail route has one extra weekday trip
after midnight (24:40 to 25:01).  That gives 109 trips, 436 calls (the
unweighted total) and 1,440.96 weighted weekly departures.  All ids, names
and times are made up for the tests.
"""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

STOPS = "ABCDEFGHIJKL"
ROUTES = {
    "bus1": ("3", "ABCD"),
    "bus2": ("3", "EFGH"),
    "rail1": ("2", "AIJK"),
    "rail2": ("2", "JLHI"),
}
TRIPS_PER_SERVICE = {"wd": 14, "sat": 8, "sun": 5}


def stop_position(i: int) -> tuple[float, float]:
    """(lon, lat) of the i-th stop: a 4 x 3 grid around Amsterdam, 0.02 degrees apart."""
    return 4.80 + 0.02 * (i % 4), 52.30 + 0.02 * (i // 4)


def service_dates() -> dict[str, list[dt.date]]:
    start = dt.date(2026, 9, 7)  # a Monday
    days = [start + dt.timedelta(days=i) for i in range(56)]
    return {
        "wd": [d for d in days if d.weekday() < 5],
        "sat": [d for d in days if d.weekday() == 5],
        "sun": [d for d in days if d.weekday() == 6],
    }


def _clock(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds % 3600 // 60:02d}:{seconds % 60:02d}"


def tables() -> dict[str, list[dict]]:
    stops = []
    for i, code in enumerate(STOPS):
        lon, lat = stop_position(i)
        stops.append(
            {
                "stop_id": f"s{code}",
                "stop_name": f"Halte {code}, \"Plein\"",
                "stop_lat": f"{lat:.4f}",
                "stop_lon": f"{lon:.4f}",
                "location_type": "0",
                "parent_station": "",
            }
        )
    routes = [
        {"route_id": rid, "route_short_name": rid.upper(), "route_long_name": f"Lijn {rid}", "route_type": rtype}
        for rid, (rtype, _) in ROUTES.items()
    ]
    trips, stop_times = [], []
    for rid, (_, path) in ROUTES.items():
        for service, n in TRIPS_PER_SERVICE.items():
            for k in range(n):
                trip_id = f"{rid}-{service}-{k}"
                trips.append({"trip_id": trip_id, "route_id": rid, "service_id": service,
                              "trip_headsign": f"Naar {path[-1]}", "direction_id": "0"})
                first = 6 * 3600 + 95 + k * 3600
                for seq, code in enumerate(path, start=1):
                    t = first + (seq - 1) * 420
                    stop_times.append({"trip_id": trip_id, "arrival_time": _clock(t), "departure_time": _clock(t),
                                       "stop_id": f"s{code}", "stop_sequence": str(seq)})
    trips.append({"trip_id": "rail1-night", "route_id": "rail1", "service_id": "wd",
                  "trip_headsign": "Naar K, nacht", "direction_id": "0"})
    for seq, (code, t) in enumerate(zip("AIJK", ["24:40:00", "24:47:00", "24:54:00", "25:01:00"]), start=1):
        stop_times.append({"trip_id": "rail1-night", "arrival_time": t, "departure_time": t,
                           "stop_id": f"s{code}", "stop_sequence": str(seq)})
    calendar = [
        {"service_id": s, "date": d.strftime("%Y%m%d"), "exception_type": "1"}
        for s, dates in service_dates().items()
        for d in dates
    ]
    return {"stops": stops, "routes": routes, "trips": trips, "stop_times": stop_times, "calendar_dates": calendar}


def zone_centres() -> list[dict]:
    """One square zone per stop, in seven districts and four municipalities."""
    out = []
    for i, code in enumerate(STOPS):
        lon, lat = stop_position(i)
        out.append(
            {
                "stop_id": f"s{code}",
                "buurtcode": f"BU{i:08d}",
                "buurtnaam": f"Buurt {code}",
                "wijkcode": f"WK{i // 2:06d}",
                "gemeentecode": f"GM{i // 3:04d}",
                "gemeentenaam": f"Gemeente {i // 3}",
                "aantal_inwoners": str(1000 + 10 * i),
                "center_lon": f"{lon:.4f}",
                "center_lat": f"{lat:.4f}",
            }
        )
    return out


def write_csv(folder: str, name: str, rows: list[dict], bom: bool = False) -> str:
    """Write rows as a GTFS text file with CRLF line ends (optionally with a BOM)."""
    buf = io.StringIO()
    writer = csv.DictWriter(buf, fieldnames=list(rows[0].keys()), lineterminator="\r\n")
    writer.writeheader()
    writer.writerows(rows)
    path = os.path.join(folder, f"{name}.txt")
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as fh:
        fh.write(buf.getvalue())
    return path


def write_feed(folder: str) -> str:
    """Write the sample feed as GTFS text files (plus an unrelated extra file)."""
    os.makedirs(folder, exist_ok=True)
    for i, (name, rows) in enumerate(tables().items()):
        write_csv(folder, name, rows, bom=(i == 0))
    write_csv(folder, "agency", [{"agency_id": "x", "agency_name": "Made-up agency"}])
    return folder
