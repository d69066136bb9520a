"""Mixing a corpus to target weights by iterative proportional fitting.

A training mix has a wanted share of tokens for every source, every language
and every topic.  The corpus is summed up into cells, one per combination;
their weights are then raked: scaled to match one set of shares after the
other until all hold.  The mix has a stated size; a cell that is too small for
its share of it is taken whole, and the others make up for what it lacks.  Each
document is kept with the probability that its cell's weight calls for.
Everything runs as DataFrame operations on the cells; documents are read once
for the sums and once to be sampled.

A null source, language or topic is a value of its own.  Null and empty texts
have no tokens and no influence, and are kept with their cell's probability.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.llm.common import attach, columns_of, settle

TOLERANCE = 0.001
MOST_TURNS = 40
TURNS_AT_ONCE = 5
FEW_CELLS = 10_000
BYTES_PER_TOKEN = 4
#: Size of the mix, as a share of the corpus's tokens.
MIX_SIZE = 2 / 3
#: How far shares are evened out: 1 keeps a corpus share, 0 makes all equal.
TEMPERATURES = {"source": 0.5, "lang": 0.7, "topic": 1.0}

#: Topics by what a text holds; the first that fits counts.
TOPICS = (
    ("legal", r"(?i)licen[sc]e|copyright|all rights reserved"),
    ("contact", r"@\w+\.\w|\+\d[\d ()-]{7}"),
    ("table", r"\|[^|\n]*\|[^|\n]*\|[^|\n]*\|"),
)


def topic_of(text: Column) -> Column:
    """A coarse topic of a text, by the patterns in TOPICS; ``prose`` if none fits."""
    text = F.coalesce(text, F.lit(""))
    return F.coalesce(*[F.when(text.rlike(pattern), F.lit(name)) for name, pattern in TOPICS], F.lit("prose"))


def tokens_of(text: Column) -> Column:
    """Estimated number of tokens: one for every four bytes begun."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / BYTES_PER_TOKEN)


def tempered_shares(cells: DataFrame, column: str, temperature: float, size: float = MIX_SIZE) -> DataFrame:
    """Target shares (value, share) of a column: its token shares raised to ``temperature``.

    No value gets more than it has for a mix of ``size`` times the corpus; the
    others share the rest in the same proportions.
    """
    sums = settle(
        cells.groupBy(F.col(column).alias("value")).agg(F.sum("tokens").alias("tokens"), F.pow(F.sum("tokens"), F.lit(temperature)).alias("raised"))
        .where("raised > 0")
    )
    goal = size * (sums.agg(F.sum("tokens")).first()[0] or 1)
    scale = 0.0
    while True:
        short = F.col("tokens") < scale * F.col("raised")
        held, free = sums.agg(F.sum(F.when(short, F.col("tokens")).otherwise(0)), F.sum(F.when(short, 0.0).otherwise(F.col("raised")))).first()
        if not free or (goal - held) / free <= scale * (1 + 1e-9):
            break
        scale = (goal - held) / free
    return sums.select("value", (F.least(F.col("tokens"), scale * F.col("raised")) / goal).alias("share"))


def _turns(cells: DataFrame, columns: list[str], whole: float, few: bool, most: float) -> DataFrame:
    """Scale the weights to each target in turn; off is the largest correction of the last turn.

    Cells whose weight reaches ``most`` count with that; the others are scaled
    around them.
    """
    full = F.col("weight") >= most
    sums = {
        "held": F.sum(F.when(full, F.col("tokens") * most).otherwise(0.0)),
        "free": F.sum(F.when(full, 0.0).otherwise(F.col("tokens") * F.col("weight"))),
    }
    now, want = F.col("held") + F.col("free"), lambda column: F.col(f"want_{column}") * whole
    for _ in range(TURNS_AT_ONCE if few else 1):
        cells = cells.withColumn("off", F.lit(0.0))
        for column in columns:
            if few:
                cells = cells.withColumns({name: total.over(Window.partitionBy(column)) for name, total in sums.items()})
            else:
                cells = settle(cells)
                cells = attach(cells, settle(cells.groupBy(column).agg(*[total.alias(name) for name, total in sums.items()])), column)
            factor = (
                F.when((F.col("free") > 0) & (want(column) > now), (want(column) - F.col("held")) / F.col("free"))
                .when(now > 0, want(column) / now).otherwise(1.0)
            )
            cells = cells.withColumn("factor", factor).withColumn("off", F.greatest("off", F.abs(F.col("factor") - 1)))
            cells = cells.withColumn("weight", F.col("weight") * F.col("factor")).drop("held", "free", "factor")
    return settle(cells)


def rake(cells: DataFrame, targets: dict[str, DataFrame], size: float = 1.0, most: float = math.inf) -> DataFrame:
    """Weights of ``cells`` for which all targets hold.

    ``cells`` has a key column per target and tokens; ``targets`` maps each of
    these columns to its wanted shares (value, share), which sum to 1.  Values
    without a target get weight 0.  The weighted tokens sum up to ``size``
    times all tokens, where a weight above ``most`` counts as ``most``.  Stops
    once no weight is corrected by more than TOLERANCE, and for contradictory
    targets after MOST_TURNS turns.  Up to FEW_CELLS cells are raked in one
    task, many turns per job.
    """
    columns = list(targets)
    whole = size * float(cells.agg(F.sum("tokens")).first()[0] or 0)
    cells = settle(cells.withColumn("weight", F.lit(float(size))))
    for column, shares in targets.items():
        cells = attach(cells, settle(shares.select(F.col("value").alias(column), F.col("share").alias(f"want_{column}"))), column)
        cells = cells.fillna(0.0, [f"want_{column}"])
    few = cells.count() <= FEW_CELLS
    for _ in range(0, MOST_TURNS, TURNS_AT_ONCE if few else 1):
        cells = _turns(cells.coalesce(1) if few else cells, columns, whole, few, most)
        if (cells.agg(F.max("off")).first()[0] or 0.0) <= TOLERANCE:
            break
    return cells.drop("off", *[f"want_{column}" for column in columns])


def mix_probabilities(docs: DataFrame, temperatures: dict[str, float] | None = None, size: float = MIX_SIZE) -> DataFrame:
    """Sampling probabilities (source, lang, topic, weight, probability), one row per cell of ``docs``.

    The documents taken hold about ``size`` times the tokens of all.  Cells
    with a weight of 1 or more keep all their documents.
    """
    temperatures = temperatures or TEMPERATURES
    named = [c.alias(name) for name, c in _dimensions(temperatures).items()]
    cells = settle(docs.select(*named, tokens_of(F.col("text")).alias("tokens")).groupBy(*temperatures).agg(F.sum("tokens").alias("tokens")))
    raked = rake(cells, {column: tempered_shares(cells, column, t, size) for column, t in temperatures.items()}, size, most=1.0)
    return raked.select(*temperatures, "weight", F.least(F.lit(1.0), F.col("weight")).alias("probability"))


def chance(seed: int = 0) -> Column:
    """A number from 0 up to 1 for every row of a table of documents.

    It depends on id, text and place in the table, so that rows with equal or
    missing ids are drawn apart; the same files always give the same numbers.
    """
    return F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text", F.monotonically_increasing_id()), F.lit(1 << 52)) / float(1 << 52)


def _dimensions(temperatures: dict[str, float]) -> dict[str, Column]:
    return {c: topic_of(F.col("text")) if c == "topic" else F.coalesce(F.col(c).cast("string"), F.lit("")) for c in temperatures}


def _cells(docs: DataFrame, temperatures: dict[str, float]) -> DataFrame:
    """The probabilities by a hash of the cell's values."""
    cells = mix_probabilities(docs, temperatures)
    return settle(cells.select(F.xxhash64(*temperatures).alias("__cell"), "weight", "probability"))


def mix_documents(docs: DataFrame, temperatures: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """Decide for every document whether the mix takes it.

    Returns one row per row of ``docs``: doc_id, the columns of
    ``temperatures``, tokens, weight, probability and sampled.
    """
    temperatures = temperatures or TEMPERATURES
    cells = _cells(docs, temperatures)
    named = [c.alias(name) for name, c in _dimensions(temperatures).items()]
    rows = docs.select("doc_id", *named, tokens_of(F.col("text")).alias("tokens"), chance(seed).alias("__draw"))
    return attach(settle(rows.withColumn("__cell", F.xxhash64(*temperatures))), cells, "__cell").select(
        "doc_id", *temperatures, "tokens", "weight", "probability", (F.col("__draw") < F.col("probability")).alias("sampled")
    )


def sample_documents(docs: DataFrame, temperatures: dict[str, float] | None = None, seed: int = 0) -> DataFrame:
    """The rows of ``docs`` that the mix takes, unchanged."""
    temperatures = temperatures or TEMPERATURES
    cells = _cells(docs, temperatures).select("__cell", F.col("probability").alias("__probability"))
    rows = docs.withColumns({"__draw": chance(seed), "__cell": F.xxhash64(*_dimensions(temperatures).values())})
    return attach(rows, cells, "__cell").where(F.col("__draw") < F.col("__probability")).select(*columns_of(docs))
