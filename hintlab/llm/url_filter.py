"""Judges pages by URL rules and, where no rule fits, by their host's place in the link graph.

Hosts that rules allow pass trust on along their links, as a personalised PageRank over
host to host links. Hosts that rules block pass distrust back to the hosts that link to
them: each takes on distrust by the share of its own links that lead to distrusted hosts,
however many others link there. A host whose distrust exceeds its trust by ``THRESHOLD``
is blocked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab.llm.tables import saved

#: Share of a host's score that comes from its neighbours.
DAMPING = 0.85
THRESHOLD = 0.5
#: Rounds end when no score moves by more than this, or after ``ROUNDS``.
TOLERANCE, ROUNDS = 1e-3, 40

LINK = r"""(?i)<a\s[^>]*?href\s*=\s*["']?([^"'\s>]+)"""
SCHEME = "[A-Za-z][A-Za-z0-9+.-]*:"
#: Rule (host and path) to verdict.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is ``host`` or above it and whose path starts ``path``."""

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))

    tests = [F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=lambda x: (-len(x), x))]
    return F.coalesce(*tests, F.lit(None).cast("string"))


def host_links(pages: DataFrame) -> DataFrame:
    """``(source, target, links)`` from the hyperlinks of ``pages(host, html)``."""
    link = F.explode(F.regexp_extract_all("html", F.lit(LINK), F.lit(1)))
    full = F.when(F.startswith("link", F.lit("//")), F.concat(F.lit("http:"), "link")).otherwise(F.col("link"))
    # Other schemes, such as mailto, lead to no host; a link without a scheme leads to the page's own.
    target = F.when(full.rlike(f"^{SCHEME}//"), host_of(full)).when(~full.rlike(f"^{SCHEME}"), F.col("source"))
    found = pages.select(F.col("host").alias("source"), link.alias("link")).withColumn("target", target)
    return found.where("source != '' AND target != ''").groupBy("source", "target").agg(F.count("*").alias("links"))


def spread(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` from ``seeds(host, allowed, blocked)``, shares from 0 to 1.

    Trust is the part of a host's rank that comes from allowed pages, its own and those of
    hosts that link to it, so it doesn't grow with their number. Distrust is the part of a
    host's links that lead to blocked pages, directly or by way of other hosts.
    """
    # Both ways, a link counts by its share of all links of the host that has it.
    out = links.groupBy("source").agg(F.sum("links").alias("all"))
    shares = links.join(out, "source").withColumn("weight", F.col("links") / F.col("all"))
    forwards = F.explode(F.array(F.lit("trust"), F.lit("rank"))).alias("kind")
    ways = saved(
        shares.select(forwards, F.col("source").alias("from"), F.col("target").alias("to"), "weight").union(
            shares.select(F.lit("distrust"), "target", "source", "weight")
        ),
        "host-ways",
    )
    own = ways.where("from = to").select("kind", F.col("from").alias("host"), F.col("weight").alias("stays"))
    across = ways.where("from != to").select("kind", F.col("from").alias("host"), "to", "weight")
    kinds = F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("rank"), F.lit(1.0), F.lit("distrust"), "blocked"))
    hosts = links.select(F.col("source").alias("host")).union(links.select("target")).distinct()
    start = hosts.join(seeds, "host", "full").fillna(0, ["allowed", "blocked"])
    scores = saved(
        start.select("host", kinds.alias("kind", "seed"))
        .join(own, ["kind", "host"], "left")
        .withColumns({"stays": F.coalesce("stays", F.lit(0.0)), "score": F.lit(0.0), "moved": F.lit(1.0)}),
        "host-scores",
    )
    for _ in range(ROUNDS):
        came = across.join(scores, ["kind", "host"]).groupBy("kind", F.col("to").alias("host")).agg(
            F.sum(F.col("weight") * F.col("score")).alias("came")
        )
        # What a host's links to itself return is summed up at once.
        came_in = DAMPING * F.coalesce("came", F.lit(0.0))
        rest = 1 - DAMPING * F.col("stays")
        trust = ((1 - DAMPING) * F.col("seed") + came_in) / rest
        # Blocked pages are distrusted whatever they link to, the others by their links.
        distrust = F.col("seed") + (1 - F.col("seed")) * came_in / rest
        score = F.when(F.col("kind") == "distrust", distrust).otherwise(trust)
        scores = saved(
            scores.join(came, ["kind", "host"], "left")
            .withColumns({"moved": F.abs(score - F.col("score")), "score": score})
            .drop("came"),
            "host-scores",
        )
        if scores.where(F.col("moved") > TOLERANCE).isEmpty():
            break
    named = {kind: F.sum(F.when(F.col("kind") == kind, F.col("score"))).alias(kind) for kind in ("trust", "rank", "distrust")}
    seeds = {name: F.sum(F.when(F.col("kind") == kind, F.col("seed"))).alias(name) for name, kind in (("allowed", "trust"), ("blocked", "distrust"))}
    stays = F.sum(F.when(F.col("kind") == "rank", F.col("stays"))).alias("stays")
    found = scores.groupBy("host").agg(*named.values(), *seeds.values(), stays)
    # Pages that no rule judges give their host rank, but say nothing about it.
    judged = F.col("rank") * (1 - DAMPING * F.col("stays")) - (1 - DAMPING) * (1 - F.col("allowed") - F.col("blocked"))
    share = F.when(judged > 1e-9, F.col("trust") * (1 - DAMPING * F.col("stays")) / judged).otherwise(0.0)
    return found.select("host", F.least(share, F.lit(1.0)).alias("trust"), "distrust")


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages(page_id, url, html)``.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; it is part of the query plan
    and meant for up to some hundred entries. A rule also holds for subdomains, and the
    longest that fits decides. Other pages follow their host: blocked if its distrust
    exceeds its trust by ``THRESHOLD``. A host is a seed by the share of its pages that
    rules allow or block. NULL URLs and those without ``://`` have an empty host, which
    has no links and is allowed. Links are read from the whole ``html``.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"), "html")
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdict = reduce(lambda x, r: x.when(F.col("rule") == r, rules[r]), rules, F)
    judged = parsed.withColumn("rule", rule).withColumn("ruled", verdict if rules else F.lit(None).cast("string"))
    share = {name: F.avg(F.when(F.col("ruled") == kind, 1.0).otherwise(0.0)).alias(name) for name, kind in (("allowed", "allow"), ("blocked", "block"))}
    seeds = judged.where("host != ''").groupBy("host").agg(*share.values())
    bad = spread(saved(host_links(parsed), "host-links"), seeds).where(F.col("distrust") - F.col("trust") > THRESHOLD)
    return judged.join(bad.select("host", F.lit("block").alias("by_host")), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", "by_host", F.lit("allow")).alias("verdict")
    )


def url_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts for all ``pages`` by the standard rules and the pages' own links."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
