"""WGS84 longitude/latitude to Dutch RD New (EPSG:28992) metres.

Uses the published approximation polynomial of Schreutelkamp and Strang van
Hees ("Benaderingsformules voor de transformatie tussen RD- en
WGS84-kaartcoordinaten").  It is plain arithmetic, so it runs as a native
Spark expression over whole columns (and in any SQL engine for checking).
It is accurate to well under a metre inside the Netherlands and is only
meant for that area.  Longitude is always the first axis.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reference point of the RD grid (Amersfoort) in WGS84 degrees and RD metres.
PHI0 = 52.15517440
LAM0 = 5.38720621
X0 = 155000.0
Y0 = 463000.0

# Polynomial terms as (coefficient, power of p, power of q), with
# p = 0.36 (lat - PHI0) and q = 0.36 (lon - LAM0).
X_TERMS = (
    (190094.945, 0, 1),
    (-11832.228, 1, 1),
    (-114.221, 2, 1),
    (-32.391, 0, 3),
    (-0.705, 1, 0),
    (-2.340, 3, 1),
    (-0.608, 1, 3),
    (-0.008, 0, 2),
    (0.148, 2, 3),
)
Y_TERMS = (
    (309056.544, 1, 0),
    (3638.893, 0, 2),
    (73.077, 2, 0),
    (-157.984, 1, 2),
    (59.788, 3, 0),
    (0.433, 0, 1),
    (-6.439, 2, 2),
    (-0.032, 1, 1),
    (0.092, 0, 4),
    (-0.054, 1, 4),
)

WGS84 = 4326
RD_NEW = 28992


def _poly(origin: float, terms, p: Column, q: Column) -> Column:
    total = F.lit(origin)
    for coef, pp, qq in terms:
        term = F.lit(coef)
        for _ in range(pp):
            term = term * p
        for _ in range(qq):
            term = term * q
        total = total + term
    return total


def rd_xy(lon: Column, lat: Column) -> tuple[Column, Column]:
    """RD ``(x, y)`` expressions for WGS84 ``lon`` and ``lat`` columns."""
    p = (lat - F.lit(PHI0)) * F.lit(0.36)
    q = (lon - F.lit(LAM0)) * F.lit(0.36)
    return _poly(X0, X_TERMS, p, q), _poly(Y0, Y_TERMS, p, q)


def rd_xy_numpy(lon, lat):
    """The same transform on NumPy arrays (for tasks that hold Arrow batches)."""
    p = (lat - PHI0) * 0.36
    q = (lon - LAM0) * 0.36

    def poly(origin, terms):
        total = origin
        for coef, pp, qq in terms:
            total = total + coef * p**pp * q**qq
        return total

    return poly(X0, X_TERMS), poly(Y0, Y_TERMS)


def rd_sql(lon: str, lat: str) -> tuple[str, str]:
    """The same transform as SQL text, for independent checks in other engines."""
    p = f"(({lat}) - {PHI0}) * 0.36"
    q = f"(({lon}) - {LAM0}) * 0.36"

    def poly(origin, terms):
        parts = [f"{origin}"]
        for coef, pp, qq in terms:
            factors = [repr(coef)] + [f"({p})"] * pp + [f"({q})"] * qq
            parts.append(" * ".join(factors))
        return "(" + " + ".join(parts) + ")"

    return poly(X0, X_TERMS), poly(Y0, Y_TERMS)


def check_transform(source_srid: int, target_srid: int) -> None:
    """Only the WGS84 to RD New pair is supported."""
    if (source_srid, target_srid) != (WGS84, RD_NEW):
        raise ValueError(
            f"unsupported coordinate transform EPSG:{source_srid} -> EPSG:{target_srid}; "
            f"only EPSG:{WGS84} -> EPSG:{RD_NEW} is available"
        )
