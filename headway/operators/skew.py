"""Salted joins for keys that may hold a large share of the rows.

The large side gets a salt from a hash of its own columns, so a retried task
gives every row the same salt again; the small side is repeated once per
salt value.  Each large row then meets every matching small row exactly
once, so inner, left outer, semi and anti joins return the same rows as the
unsalted join, while one hot key is spread over ``salts`` join keys.  When
adaptive execution broadcasts the small side the salt costs little.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_SALTS = 16
_SALT = "__salt"


def salted_join(
    large: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner", salts: int = DEFAULT_SALTS
) -> DataFrame:
    """``large.join(small, keys, how)`` with the large side's keys salted."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"salted_join does not support {how!r} joins")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in large.columns]), F.lit(salts)).cast("int")
    salted_large = large.withColumn(_SALT, salt)
    salted_small = small.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(salted_small, [*keys, _SALT], how).drop(_SALT)
