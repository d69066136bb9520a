"""URL filtering by rules and by what the link graph says about a host.

Hand-kept rules allow or block parts of the web by host and path.  They judge
few hosts, but links carry their judgement on: trust flows from allowed pages
along links (personalised PageRank), and distrust flows from blocked pages
back to the hosts that link to them, whether or not the blocked page itself is
at hand.  Both are in proportion to the share of a host's pages that carry the
link, so that a stray link or page doesn't condemn a large site.  A page that no
rule covers is blocked if its host gathers a notable distrust, and more of it
than trust.

Null URLs and those without ``://`` have an empty host and path; no rule and
no link reaches them, and they are allowed.  Relative links stay within their
host and carry nothing on.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.llm.common import attach, settle

DAMPING = 0.85
TOLERANCE = 1e-3
MOST_STEPS = 40
DISTRUST_MARGIN = 1.0
#: Distrust below this never blocks.
LEAST_DISTRUST = 0.1
#: Blocked pages speak against the rest of their host only if they are more than this share of it.
MOST_BLOCKED = 0.5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINK = r"(?i)<a\s[^>]*?href\s*=\s*[\"']?(?:[a-z][a-z0-9+.-]*:)?//([^/\"'?#\s>]+[^\"'?#\s>]*)"


@dataclass(frozen=True)
class Rule:
    """Allows or blocks the paths that begin with ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def parse_rules(text: str) -> list[Rule]:
    """Rules from lines such as ``block example.org/ads/``."""
    rules = []
    for line in filter(None, map(str.strip, text.splitlines())):
        verdict, where = line.split()
        host, slash, path = where.partition("/")
        rules.append(Rule(verdict, host, slash + path))
    return rules


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL, both empty if there are none."""
    url = F.coalesce(url.cast("string"), F.lit(""))
    pattern = "(?s)^.*?://([^/?#]*)([^?#]*)"
    return F.translate(F.regexp_extract(url, pattern, 1), _UPPER, _LOWER), F.regexp_extract(url, pattern, 2)


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The rule with the longest name that fits, as a struct (rule, verdict); null if none does."""
    ordered = sorted(rules, key=lambda rule: (-len(rule.name), rule.name))
    return F.coalesce(
        *[F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict"))) for r in ordered],
        F.lit(None).cast("struct<rule: string, verdict: string>"),
    )


def link_target(link: Column, rules: list[Rule]) -> Column:
    """Where a link without its scheme leads, as a struct (host, place).

    The place is the host, or for an address that a rule covers the verdict
    with the host and the rule, parted by slashes.
    """
    host = F.substring_index(link, "/", 1)
    path, name = F.substring(link, F.length(host) + 1, F.length(link)), F.translate(host, _UPPER, _LOWER)
    found = longest_rule(rules, name, path)
    ruled = F.concat(found["verdict"], F.lit("/"), name, F.lit("/"), found["rule"])
    return F.struct(name.alias("host"), F.coalesce(ruled, name).alias("place"))


def host_scores(hosts: DataFrame, links: DataFrame, places: DataFrame) -> DataFrame:
    """Trust and distrust of every host, from 0 to 1.

    ``hosts`` has (host, n, allowed, blocked): its pages, and the shares of
    them that rules allow and block; ``links`` has (source, target, pages), one
    row per pair of different hosts; ``places`` has (source, place, pages), the
    same by linked place.  Of a host's weight, every link moves the share of
    its pages that hold it (of all its links, if they are more than its pages);
    the rest stays.  Blocked places spread full distrust, allowed ones none,
    and others that of their host.  Hosts without pages link to nothing: they
    pass on no more than rules say of the linked places.  Both flows stop once
    no score moves by more than TOLERANCE.
    """
    kinds = settle(
        links.select("source", F.concat(F.lit("trust "), "source").alias("from"), F.concat(F.lit("trust "), "target").alias("to"), "pages").union(
            places.select("source", F.concat(F.lit("distrust "), "place"), F.concat(F.lit("distrust "), "source"), "pages")
        )
    )
    sizes = places.groupBy("source").agg(F.sum("pages").alias("linked")).join(hosts.select(F.col("host").alias("source"), "n"), "source")
    sizes = settle(sizes.select("source", F.greatest("n", "linked").alias("whole"), (F.col("linked") / F.greatest("n", "linked")).alias("moving")))
    flows = settle(attach(kinds, sizes, "source").select("from", "to", (F.col("pages") / F.col("whole")).alias("share")))
    moving = hosts.join(sizes.select(F.col("source").alias("host"), "moving"), "host", "left").fillna(0.0, ["moving"])
    blocked = F.when(F.col("blocked") > MOST_BLOCKED, F.col("blocked")).otherwise(0.0)
    seeds = settle(
        moving.select(F.concat(F.lit("trust "), "host").alias("node"), F.col("allowed").alias("seed"), "moving")
        .union(moving.select(F.concat(F.lit("distrust "), "host"), blocked, "moving"))
        .union(places.where(F.col("place").startswith("block/")).select(F.concat(F.lit("distrust "), "place"), F.lit(1.0), F.lit(0.0)).distinct())
    )
    scores = seeds.select("node", F.col("seed").alias("score"))
    if not flows.isEmpty():
        for _ in range(MOST_STEPS):
            sent = attach(flows, scores.withColumnRenamed("node", "from"), "from")
            gained = sent.groupBy(F.col("to").alias("node")).agg(F.sum(F.col("share") * F.col("score")).alias("gained"))
            stepped = settle(
                seeds.join(gained, "node", "left").join(scores, "node")
                .select("node", ((1 - DAMPING * F.col("moving")) * F.col("seed") + DAMPING * F.coalesce("gained", F.lit(0.0))).alias("next"), "score")
            )
            moved = stepped.agg(F.max(F.abs(F.col("next") - F.col("score")))).first()[0] or 0.0
            scores = stepped.select("node", F.col("next").alias("score"))
            if moved <= TOLERANCE:
                break
    kind, host = F.substring_index("node", " ", 1), F.expr("substring(node, instr(node, ' ') + 1)")
    return scores.where(~F.col("node").contains("/")).groupBy(host.alias("host")).agg(
        F.sum(F.when(kind == "trust", F.col("score")).otherwise(0.0)).alias("trust"),
        F.sum(F.when(kind == "distrust", F.col("score")).otherwise(0.0)).alias("distrust"),
    )


def judge_pages(pages: DataFrame, rules: list[Rule], margin: float = DISTRUST_MARGIN) -> DataFrame:
    """Allow or block every page of ``pages`` (page_id, url, html).

    Returns per page: page_id, host, path, rule (the longest that fits, else
    null), verdict (the rule's; else block if the host's distrust exceeds
    LEAST_DISTRUST and ``margin`` times its trust, and allow otherwise), trust
    and distrust.
    """
    host, path = host_and_path(F.col("url"))
    links = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(_LINK)), lambda link: link_target(link, rules)))
    read = settle(
        pages.select("page_id", host.alias("host"), path.alias("path"), links.alias("links"))
        .withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
        .select("page_id", "host", "path", "found.rule", F.col("found.verdict").alias("ruled"), "links")
    )
    named = read.where("host != ''")
    share = lambda verdict: F.avg(F.when(F.col("ruled") == verdict, 1.0).otherwise(0.0))
    hosts = settle(named.groupBy("host").agg(F.count("*").alias("n"), share("allow").alias("allowed"), share("block").alias("blocked")))
    links = (
        named.select(F.col("host").alias("source"), F.explode(F.array_distinct("links.host")).alias("target")).where("source != target")
        .groupBy("source", "target").agg(F.count("*").alias("pages"))
    )
    places = (
        named.select(F.col("host").alias("source"), F.explode("links").alias("link")).where("source != link.host")
        .groupBy("source", F.col("link.place").alias("place")).agg(F.count("*").alias("pages"))
    )
    scores = settle(host_scores(hosts, links, places))
    distrusted = F.coalesce(F.col("distrust") > F.greatest(F.lit(LEAST_DISTRUST), margin * F.col("trust")), F.lit(False))
    return attach(read.drop("links"), scores, "host").select(
        "page_id", "host", "path", "rule",
        F.coalesce("ruled", F.when(distrusted, "block").otherwise("allow")).alias("verdict"), "trust", "distrust",
    )
