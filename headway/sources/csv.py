"""GTFS text files as all-text DataFrames.

A GTFS file is CSV with a header.  Column names come from the header and no
type is inferred: every column is nullable text, typed later by staging.
Quoted commas and doubled quotes are decoded, an empty field is null, a
byte-order mark and CRLF line ends are accepted, and a malformed row fails
the read instead of being skipped.  Records are one per line, so large files
split across many tasks.  Files read together must have the same columns in the same
order; a file with another header fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file (or folder or glob of them) with every column as text."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("encoding", "UTF-8")
        .csv(path)
    )
