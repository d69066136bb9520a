"""URL verdicts over a small link graph, and raking to target shares."""

import pytest
from pyspark.sql import functions as F

from headway.llm import mixing
from headway.llm.url_trust import judge_pages, parse_rules

RULES = parse_rules("""
allow good.org/
block bad.com/
block good.org/ads/
""")


def link(*hosts):
    return "".join(f'<a class="x" href="https://{host}/page">x</a>' for host in hosts)


def test_rules_and_link_graph(spark):
    pages = [  # made-up hosts
        (1, "http://www.GOOD.org/a?b", link("friend.net")), (2, "http://good.org/ads/1", ""), (3, "https://bad.com/x#y", link("victim.net")),
        (4, "http://spam.net/p", link("bad.com", "friend.net")), (5, "http://friend.net/p", '<a href="/local">x</a>'), (6, "http://victim.net", None),
        (7, None, None), (8, "no host", link("bad.com")), (9, "http://verybad.com/", ""), (10, "http://farm.net/", link("SPAM.net", "unknown.net")),
    ]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("trust", F.lit("x"))
    found = {row["page_id"]: row for row in judge_pages(df, RULES).collect()}
    assert {i: (row["rule"], row["verdict"]) for i, row in found.items()} == {
        1: ("good.org/", "allow"), 2: ("good.org/ads/", "block"), 3: ("bad.com/", "block"), 4: (None, "block"), 5: (None, "allow"),
        6: (None, "allow"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow"), 10: (None, "block"),
    }
    assert (found[1]["host"], found[1]["path"], found[6]["path"], found[7]["host"]) == ("www.good.org", "/a", "", "")


def test_links_to_blocked_places_without_pages_count(spark):
    pages = [  # made-up hosts
        (1, "http://spam.net/", link("www.BAD.com")), (2, "http://adfarm.net/", link("good.org/ads")), (3, "http://fair.net/", link("good.org", "unknown.net")),
        (4, "http://good.org/", ""), (5, "http://farm.net/", link("spam.net")),
    ]
    found = judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES)
    assert {row["page_id"]: row["verdict"] for row in found.collect()} == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "block"}


def test_a_stray_page_or_link_condemns_no_large_site(spark):
    sites = [  # made-up hosts
        *((f"http://shop.net/{i}", "") for i in range(300)), ("http://shop.net/de/1", ""), *((f"http://news.net/{i}", link("bad.com") if i == 7 else "") for i in range(300)),
        *((f"http://mostly.net/de/{i}", "") for i in range(8)), ("http://mostly.net/en", ""), ("http://bad.com/", ""),
    ]
    rules = parse_rules("block net/de/\nblock bad.com/")
    pages = spark.createDataFrame([(i, *site) for i, site in enumerate(sites)], "page_id long, url string, html string")
    blocked = {row["host"]: row["n"] for row in judge_pages(pages, rules).where("verdict = 'block'").groupBy("host").agg(F.count("*").alias("n")).collect()}
    assert blocked == {"shop.net": 1, "mostly.net": 9, "bad.com": 1}


def test_no_pages(spark):
    assert judge_pages(spark.createDataFrame([], "page_id long, url string, html string"), RULES).count() == 0


@pytest.mark.parametrize("few", [10_000, 0])
def test_raked_shares_hold(spark, monkeypatch, few):
    monkeypatch.setattr(mixing, "FEW_CELLS", few)
    monkeypatch.setattr(mixing, "MOST_TURNS", 10)
    rows = [(s, g, 10 + 7 * i * j) for i, s in enumerate("abcd") for j, g in enumerate(("x", "y", ""))]
    cells = spark.createDataFrame(rows, "source string, lang string, tokens long")
    wanted = {"source": {"a": 0.4, "b": 0.3, "c": 0.2, "d": 0.1}, "lang": {"x": 0.5, "y": 0.25, "": 0.25}}
    raked = mixing.rake(cells, {c: spark.createDataFrame(list(w.items()), "value string, share double") for c, w in wanted.items()})
    for column, shares in wanted.items():
        sums = {row[0]: row[1] for row in raked.groupBy(column).agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
        assert {k: v / sum(sums.values()) for k, v in sums.items()} == pytest.approx(shares, abs=0.01)


def test_mix_covers_all_rows_and_is_repeatable(spark):
    rows = [(i, "word " * (i % 50), "big" if i % 3 else f"s{i % 7}", None if i % 11 == 0 else "en") for i in range(600)] + [(None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").withColumn("weight", F.lit(5))
    mixed = mixing.mix_documents(docs)
    assert mixed.count() == 601 and mixed.where("probability is null or probability < 0 or probability > 1").count() == 0
    taken = {row["doc_id"] for row in mixed.where("sampled").collect()}
    sample = mixing.sample_documents(docs)
    assert sample.columns == docs.columns and {row["doc_id"] for row in sample.collect()} == taken
    shares = {row["source"]: row["p"] for row in mixed.groupBy("source").agg(F.avg("probability").alias("p")).collect()}
    assert shares["big"] < min(shares[f"s{i}"] for i in range(7))


def test_tiny_source_does_not_shrink_the_mix(spark):
    sizes = {"hot": 40_000, "tiny": 8} | {f"s{i}": 4_000 for i in range(20)}
    rows = [(source, lang, n // 4 * (3 if lang == "en" else 1)) for source, n in sizes.items() for lang in ("en", "de")]
    docs = spark.createDataFrame(rows, "source string, lang string, n int").selectExpr("source", "lang", "repeat('word', n) AS text")
    cells = mixing.mix_probabilities(docs).join(docs, ["source", "lang"]).withColumn("tokens", F.length("text") / 4)
    found = {row["source"]: row for row in cells.groupBy("source").agg(F.sum("tokens").alias("n"), F.sum(F.expr("tokens * probability")).alias("kept")).collect()}
    assert sum(row["kept"] for row in found.values()) == pytest.approx(mixing.MIX_SIZE * sum(sizes.values()), rel=0.01)
    assert found["tiny"]["kept"] == pytest.approx(8, rel=0.01)
    assert found["hot"]["kept"] / found["s1"]["kept"] == pytest.approx(10**0.5, rel=0.02)


@pytest.mark.parametrize("doc_id", ["null", "7"])
def test_rows_without_an_id_of_their_own_are_drawn_apart(spark, doc_id):
    docs = spark.range(600).selectExpr(f"CAST({doc_id} AS long) AS doc_id", "'some words' AS text", "'a' AS source", "'en' AS lang", "1 AS `meta.url`")
    taken = mixing.sample_documents(docs)
    assert taken.columns == docs.columns and 340 < taken.count() < 460
    assert mixing.mix_documents(docs).where("sampled").count() == taken.count()


def test_nothing_to_mix(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string, lang string")
    assert mixing.mix_documents(docs).count() == mixing.sample_documents(docs).count() == 0
