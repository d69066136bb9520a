"""Loading a timetable feed into raw tables (all columns text).

Each of the five expected tables is read as delivered (GTFS ``.txt`` files
or Parquet) and written in full to the table store, replacing the previous
load; writing every column makes a malformed CSV row fail the load instead
of being skipped by column pruning.  Other files are ignored.  A missing
input is reported and its table marked absent, so no stale table from an
earlier load is read under its name.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from headway.sources.store import TableStore
from headway.sources.tables import FEED_TABLES, read_table, table_path

log = logging.getLogger(__name__)


def as_text(df: DataFrame) -> DataFrame:
    """Every column as nullable text, names unchanged."""
    return df.select(
        *[F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast("string").alias(f.name)
          for f in df.schema.fields]
    )


def load_feed(spark: SparkSession, base: str, store: TableStore, tables=FEED_TABLES) -> DataFrame:
    """Load ``tables`` from ``base`` into ``store``; returns table_name, present, row_count."""
    rows = []
    for name in tables:
        if table_path(spark, base, name) is None:
            log.warning("feed table %s is missing under %s", name, base)
            store.mark_absent(name)
            rows.append(
                spark.range(1).select(
                    F.lit(name).alias("table_name"),
                    F.lit(False).alias("present"),
                    F.lit(None).cast("long").alias("row_count"),
                )
            )
            continue
        loaded = store.write(name, as_text(read_table(spark, base, name)))
        rows.append(
            loaded.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit(True).alias("present"), "row_count"
            )
        )
    report = rows[0]
    for r in rows[1:]:
        report = report.unionByName(r)
    return store.write("load_audit", report)
