"""Data-quality checks: each returns the violating rows; no rows means a pass.

The four generic checks (not null, unique, relationships, accepted range)
follow the usual data-test semantics: NULL passes a range check, NULL values
are ignored by uniqueness, and a NULL child key is not an orphan.  The
rollup check compares grand (or grouped) totals of two tables.  An empty
table passes every check, so callers that care must also check row counts.

:func:`quality_report` runs a list of rules and returns one result row per
rule.  Not-null and range rules on the same table share one aggregation, and
all uniqueness and relationship rules share one grouping of their keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLLUP_TOLERANCE = 0.001


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is null."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-null values of ``column`` occurring more than once, with ``n_records``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_records"))
        .filter(F.col("n_records") > 1)
    )


def check_relationships(df: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-null ``column`` matches no ``field_name`` of ``parent``."""
    keys = parent.select(F.col(field_name).alias("__parent_key")).filter(F.col("__parent_key").isNotNull())
    return df.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )


def out_of_range(column: str, min_value=None, max_value=None) -> Column:
    """Predicate: value present and below ``min_value`` or above ``max_value``."""
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(min_value))
    if max_value is not None:
        cond = cond | (c > F.lit(max_value))
    return F.coalesce(cond, F.lit(False))


def check_accepted_range(df: DataFrame, column: str, min_value=None, max_value=None) -> DataFrame:
    """Whole rows whose ``column`` lies outside the inclusive range; null passes."""
    return df.filter(out_of_range(column, min_value, max_value))


def labelled_failures(checks: Sequence[tuple[str, DataFrame]], label: str = "check_column") -> DataFrame:
    """Union of violation tables, each tagged with the rule it failed."""
    tagged = [df.select(F.lit(name).alias(label), *df.columns) for name, df in checks]
    return reduce(lambda a, b: a.unionByName(b), tagged)


def check_rollup_reconciles(
    child: DataFrame,
    column: str,
    parent: DataFrame,
    parent_column: str,
    group_by: Column | None = None,
    tolerance: float = ROLLUP_TOLERANCE,
    total: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Grains where the child's total differs from the parent's by more than ``tolerance``.

    Both sides are summed by the same ``group_by`` expression (default the
    constant 1: grand totals only, so offsetting errors pass).  A missing
    total counts as 0 in the comparison and is returned as null.  The join on
    the grain is not null-safe, so a null grain gives two unmatched rows.
    ``total`` is the aggregate to use (default ``sum``).
    """
    grain = F.lit(1) if group_by is None else group_by
    agg = total or F.sum
    c = child.groupBy(grain.alias("grain_key")).agg(agg(F.col(column)).alias("child_total"))
    p = parent.groupBy(grain.alias("grain_key")).agg(agg(F.col(parent_column)).alias("parent_total"))
    p = p.withColumnRenamed("grain_key", "parent_grain")
    joined = c.join(p, c["grain_key"] == p["parent_grain"], "full")
    diff = F.abs(F.coalesce(F.col("child_total"), F.lit(0.0)) - F.coalesce(F.col("parent_total"), F.lit(0.0)))
    return joined.filter(diff > F.lit(tolerance)).select(
        F.coalesce(F.col("grain_key"), F.col("parent_grain")).alias("grain_key"),
        "child_total",
        "parent_total",
    )


@dataclass(frozen=True)
class Rule:
    """One declared data test on a column of a named table."""

    table: str
    column: str
    check: str  # not_null | unique | relationships | accepted_range | rollup_reconciles
    params: dict = field(default_factory=dict)


def _row(rule: Rule, failures: Column) -> list[Column]:
    return [
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.check).alias("check_name"),
        failures.cast("long").alias("failures"),
    ]


def key_counts(tables: dict[str, DataFrame], columns: Sequence[tuple[str, str]]) -> DataFrame:
    """How often each (table, column) of ``columns`` holds a value: ``value``, ``n0``, ``n1`` and so on.

    All columns are counted in one grouping, before anything is shuffled, so
    each table is read once and a hot key moves as one row per task.  Values
    are compared as text; nulls are left out.
    """
    def keys(table: str) -> Column:
        of_table = [(i, column) for i, (owner, column) in enumerate(columns) if owner == table]
        return F.inline(F.array(*[F.struct(F.lit(i).alias("source"), F.col(c).cast("string").alias("value")) for i, c in of_table]))

    values = reduce(DataFrame.unionByName, [tables[table].select(keys(table)) for table in dict.fromkeys(t for t, _ in columns)])
    counts = [F.count_if(F.col("source") == i).alias(f"n{i}") for i in range(len(columns))]
    return values.where("value IS NOT NULL").groupBy("value").agg(*counts)


def _counted(counts: DataFrame, failures: Sequence[tuple[Rule, Column]]) -> DataFrame:
    """One report row per rule from a single aggregation over ``counts``."""
    totals = counts.agg(*[F.coalesce(failed, F.lit(0)).alias(f"r{i}") for i, (_, failed) in enumerate(failures)])
    return totals.select(F.inline(F.array(*[F.struct(*_row(rule, F.col(f"r{i}"))) for i, (rule, _) in enumerate(failures)])))


def quality_report(tables: dict[str, DataFrame], rules: Sequence[Rule]) -> DataFrame:
    """One row per rule: table_name, column_name, check_name, failures, passed.

    ``tables`` maps rule table names to DataFrames (write and re-read
    expensive ones first so each is computed once).  Relationship rules name
    their parent in ``params['to']`` and ``params['field']``; rollup rules in
    ``params['parent']`` and ``params['parent_column']`` (optional
    ``params['total']`` aggregate).
    """
    parts: list[DataFrame] = []
    per_table: dict[str, list[tuple[Rule, Column]]] = {}
    key_rules: list[Rule] = []
    for rule in rules:
        if rule.check == "not_null":
            per_table.setdefault(rule.table, []).append((rule, F.count_if(F.col(rule.column).isNull())))
        elif rule.check == "accepted_range":
            outside = out_of_range(rule.column, rule.params.get("min_value"), rule.params.get("max_value"))
            per_table.setdefault(rule.table, []).append((rule, F.count_if(outside)))
        elif rule.check in ("unique", "relationships"):
            key_rules.append(rule)
        elif rule.check == "rollup_reconciles":
            failing = check_rollup_reconciles(
                tables[rule.table],
                rule.column,
                tables[rule.params["parent"]],
                rule.params["parent_column"],
                tolerance=rule.params.get("tolerance", ROLLUP_TOLERANCE),
                total=rule.params.get("total"),
            )
            parts.append(failing.agg(*_row(rule, F.count(F.lit(1)))))
        else:
            raise ValueError(f"unknown check {rule.check!r}")
    parts += [_counted(tables[table], failures) for table, failures in per_table.items()]
    if key_rules:
        parents = [(rule.params["to"], rule.params["field"]) for rule in key_rules if rule.check == "relationships"]
        columns = list(dict.fromkeys([(rule.table, rule.column) for rule in key_rules] + parents))
        n = {column: F.col(f"n{i}") for i, column in enumerate(columns)}

        def failed(rule: Rule) -> Column:
            own = n[rule.table, rule.column]
            if rule.check == "unique":
                return F.count_if(own > 1)
            return F.sum(F.when(n[rule.params["to"], rule.params["field"]] == 0, own))

        parts.append(_counted(key_counts(tables, columns), [(rule, failed(rule)) for rule in key_rules]))
    report = reduce(lambda a, b: a.unionByName(b), parts)
    return report.withColumn("passed", F.col("failures") == 0)
