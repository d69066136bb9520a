"""Reading and writing the pipeline's tables.

A *feed* is the five GTFS tables a service-level build needs.  They may sit
in a folder as Parquet (``<name>.parquet``, a file or a folder of parts) or as
GTFS text files (``<name>.txt``); either way every timetable column is text.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from headway.sources.csv import scan_text_csv

FEED_TABLES = ("stops", "stop_times", "trips", "routes", "calendar_dates")
BOUNDARY_TABLE = "zones"


@dataclass(frozen=True)
class Feed:
    """The five raw GTFS tables of one timetable feed (all columns text)."""

    stops: DataFrame
    stop_times: DataFrame
    trips: DataFrame
    routes: DataFrame
    calendar_dates: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self)}


def _on_filesystem(spark: SparkSession, path: str):
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any filesystem that Spark reads."""
    fs, hpath = _on_filesystem(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether an existing path is a folder, on any filesystem that Spark reads."""
    fs, hpath = _on_filesystem(spark, path)
    return fs.getFileStatus(hpath).isDirectory()


def table_path(spark: SparkSession, base: str, name: str) -> tuple[str, str] | None:
    """Locate table ``name`` under ``base``: ``(path, format)`` or None if absent."""
    for suffix, fmt in ((".parquet", "parquet"), (".txt", "csv"), ("", "parquet")):
        path = f"{base.rstrip('/')}/{name}{suffix}"
        if path_exists(spark, path):
            return path, fmt
    return None


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table; GTFS ``.txt`` files are read as all-text CSV."""
    found = table_path(spark, base, name)
    if found is None:
        raise FileNotFoundError(f"table {name!r} not found under {base}")
    path, fmt = found
    if fmt == "csv":
        return scan_text_csv(spark, path)
    return spark.read.parquet(path)


def read_feed(spark: SparkSession, base: str) -> Feed:
    """Read the five raw feed tables stored under ``base``."""
    return Feed(**{name: read_table(spark, base, name) for name in FEED_TABLES})


def read_zones(spark: SparkSession, base: str) -> DataFrame:
    """Read the raw neighbourhood boundary layer stored under ``base``."""
    return read_table(spark, base, BOUNDARY_TABLE)
