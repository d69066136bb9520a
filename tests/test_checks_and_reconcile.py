"""Data-quality checks and the legacy reconciliation, each with passing and failing cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from headway.operators import quality as q


@pytest.fixture()
def people(spark):
    return spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), (None, 5.0), (None, 6.0)], "k string, v double")


def test_not_null(spark, people):
    assert q.check_not_null(people, "k").count() == 2
    assert q.check_not_null(people.filter("k is not null"), "k").count() == 0


def test_unique_ignores_nulls(people):
    assert [(r["k"], r["n_records"]) for r in q.check_unique(people, "k").collect()] == [("a", 2)]


def test_relationships(spark, people):
    parent = spark.createDataFrame([("a",), (None,)], "k string")
    assert [r["k"] for r in q.check_relationships(people, "k", parent, "k").collect()] == ["b"]


def test_accepted_range_bounds_and_null_pass(people):
    assert q.check_accepted_range(people, "v", 1.0, 5.0).collect()[0]["v"] == 6.0
    assert q.check_accepted_range(people, "v", 1.0, 6.0).count() == 0


@pytest.mark.parametrize("child,parent,fails", [(10.0, 10.0005, False), (10.0, 10.002, True)])
def test_rollup_tolerance(spark, child, parent, fails):
    c = spark.createDataFrame([(child,)], "v double")
    p = spark.createDataFrame([(parent,)], "v double")
    assert (q.check_rollup_reconciles(c, "v", p, "v").count() == 1) == fails


def test_rollup_empty_side(spark):
    c = spark.createDataFrame([(5.0,)], "v double")
    empty = spark.createDataFrame([], "v double")
    row = q.check_rollup_reconciles(c, "v", empty, "v").first()
    assert row["grain_key"] == 1 and row["child_total"] == 5.0 and row["parent_total"] is None
    tiny = spark.createDataFrame([(0.0005,)], "v double")
    assert q.check_rollup_reconciles(tiny, "v", empty, "v").count() == 0


def test_rollup_grouped_null_grain_gives_two_rows(spark):
    c = spark.createDataFrame([(None, 1.0)], "g string, v double")
    p = spark.createDataFrame([(None, 1.0)], "g string, v double")
    assert q.check_rollup_reconciles(c, "v", p, "v", group_by=F.col("g")).count() == 2


def test_quality_report_counts(spark, people):
    rules = [q.Rule("t", "k", "not_null"), q.Rule("t", "k", "unique"),
             q.Rule("t", "v", "accepted_range", {"min_value": 0, "max_value": 5}),
             q.Rule("t", "k", "relationships", {"to": "p", "field": "k"})]
    parent = spark.createDataFrame([("a",)], "k string")
    got = {(r["column_name"], r["check_name"]): (r["failures"], r["passed"])
           for r in q.quality_report({"t": people, "p": parent}, rules).collect()}
    assert got == {("k", "not_null"): (2, False), ("k", "unique"): (1, False),
                   ("v", "accepted_range"): (1, False), ("k", "relationships"): (1, False)}
    empty = spark.createDataFrame([], people.schema)
    assert all(r["passed"] for r in q.quality_report({"t": empty, "p": parent}, rules).collect())


def _tables(spark, legacy_rows, new_rows):
    legacy = spark.createDataFrame(legacy_rows, "stop_id string, stop_name string, departures_per_week long")
    new = spark.createDataFrame(new_rows, "stop_id string, departures_per_week double")
    return legacy, new
