"""Quality rules whose cutoffs provably reject few good documents.

A rule rejects a document when a share, such as symbols per character, exceeds a cutoff.
For each stratum and rule, the cutoffs of a fixed grid are tested on labelled good
documents: if a cutoff rejected more than the allowed share of them, so few rejections as
are seen would be unlikely by the exact binomial distribution. Tests run from the highest
cutoff down and end at the first that fails, which needs no correction between cutoffs;
the significance level is divided by the number of strata and rules. With probability
``1 - RISK`` all limits hold at once.

All of it is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hintlab.llm.tables import saved

#: Largest share of good documents that all rules together may reject in a stratum.
FALSE_REJECTIONS = 0.01
#: Probability that some limit doesn't hold.
RISK = 0.05
#: Cutoffs are the multiples of one in so many.
GRID = 50

WHITE = r"[\x20\x09-\x0D]+"
#: Each rule's share, as the two counts that make it.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "shouts": ("n_shouts", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}


def count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def text_statistics(docs: DataFrame, *keep: Column | str) -> DataFrame:
    """The ``keep`` columns of ``docs`` and counts over each whole text; NULL has no words."""
    text = F.coalesce("text", F.lit(""))
    base = docs.select(*keep, text.alias("_text")).withColumn("_words", F.array_remove(F.split("_text", WHITE), ""))
    # Three-word windows by hash; equal ones become neighbours in sorted order.
    window = F.transform(
        "_words",
        lambda word, k: F.struct(
            F.xxhash64(word, F.get("_words", k + 1), F.get("_words", k + 2)).alias("hash"), k.alias("place")
        ),
    )
    sorted_ = base.withColumn("_windows", F.sort_array(F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0)))))

    def again(x: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get("_windows", k - 1)["hash"])
        same = F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(x["hash"] == F.get("_windows", k + 1)["hash"], F.lit(False))
        return F.when(same, x["place"])

    places = sorted_.withColumn("_places", F.sort_array(F.array_compact(F.transform("_windows", again))))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    covered = F.aggregate(
        "_places",
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total")),
        lambda seen, place: F.struct(
            place.alias("last"), (seen["total"] + F.least(F.lit(3), place - seen["last"])).alias("total")
        ),
        lambda seen: seen["total"],
    )
    return places.withColumn("_lines", lines).select(
        *[c for c in places.columns if not c.startswith("_")],
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        count_of(F.col("_text"), "#*$%&|<>").alias("n_symbols"),
        count_of(F.col("_text"), "!").alias("n_shouts"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
    )


def level(rule: str) -> Column:
    """The first grid step at or above a rule's share; shares over 1 count as 1."""
    part, whole = RULES[rule]
    share = F.col(part) / F.greatest(whole, F.lit(1))
    return F.least(F.ceil(share * GRID), F.lit(GRID)).cast("int")


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X from the binomial distribution of ``n`` trials at ``p``."""
    odds = math.log(p / (1 - p))
    return F.aggregate(
        F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.expr("cast(array() as array<bigint>)")),
        F.struct((n * math.log(1 - p)).alias("term"), F.exp(n * math.log(1 - p)).alias("sum")),
        lambda x, i: F.struct(
            (x["term"] + F.log((n - i + 1) / i) + odds).alias("term"),
            (x["sum"] + F.exp(x["term"] + F.log((n - i + 1) / i) + odds)).alias("sum"),
        ),
        lambda x: x["sum"],
    )


def safe_cutoffs(good: DataFrame) -> DataFrame:
    """``(stratum, cutoffs)``: for each rule that has one, the lowest cutoff that is safe.

    ``good`` holds the statistics of the labelled good documents. Cutoffs are in grid
    steps; a rule without a safe cutoff is missing from the map and rejects nothing.
    """
    allowed = FALSE_REJECTIONS / len(RULES)
    entries = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), level(rule).alias("level")) for rule in RULES)))
    counts = good.select("stratum", entries.alias("x")).groupBy("stratum", "x.rule", "x.level").count()
    grid = counts.select("stratum", "rule").distinct().withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(GRID - 1))))
    both = grid.join(counts, ["stratum", "rule", "level"], "full").fillna(0, "count")
    group = Window.partitionBy("stratum", "rule")
    above = F.sum("count").over(group.orderBy(F.desc("level"))) - F.col("count")
    tests = both.select("stratum", "rule", "level", above.alias("rejected"), F.sum("count").over(group).alias("n"))
    tests = tests.where(F.col("level") < GRID)
    # Lower cutoffs never reject less, so all cutoffs above one that passes pass as well.
    number = tests.agg(F.count_if(F.col("level") == 0).alias("tests"))
    passed = F.when(F.col("rejected") <= F.col("n") * allowed, binomial_tail(F.col("n"), F.col("rejected"), allowed) <= RISK / F.col("tests"))
    return (
        tests.crossJoin(F.broadcast(number))  # one row
        .where(passed)
        .groupBy("stratum", "rule")
        .agg(F.min("level").alias("cutoff"))
        .groupBy("stratum")
        .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs"))
    )


def apply_quality_rules(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Statistics of each of ``docs``, and ``base_failed`` and ``kept``.

    ``base_failed``: under 50 words, or over half of the words lie in three-word windows
    that occur twice. ``kept``: not failed, and within the cutoffs of the row's stratum.
    ``labels(doc_id, quality)`` marks good documents with 1; repeated labels count once.
    NULL is a stratum of its own. NULL and empty texts fail. Every row gives one.
    """
    name = F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum")
    found = saved(text_statistics(docs, "doc_id", name), "text-statistics")
    good = found.join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    over = [F.coalesce(level(rule) > F.col("cutoffs")[rule], F.lit(False)) for rule in RULES]
    rejected = reduce(Column.__or__, over, failed)
    return (
        found.join(safe_cutoffs(good), "stratum", "left")
        .withColumns({"base_failed": failed, "kept": ~rejected})
        .drop("cutoffs")
    )


def quality_rules_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The rules' verdict on all ``documents``, with cutoffs tested on ``labels``."""
    docs, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    return apply_quality_rules(docs, labels).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
