"""The fitted rates bring invented domains to their target shares."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from hintlab.llm.mixing import TARGETS, fit_rates, mix_to_targets

WORDS = {"sea": "ship wave salt tide", "land": "tree hill road barn", "sky": "wing cloud star wind"}


def made_up_rows():
    """Invented documents; some mix the words of two domains."""
    rnd = random.Random(8)
    for k in range(600):
        name = rnd.choices(list(WORDS), [6, 3, 1])[0]
        other = rnd.choice(list(WORDS)) if k % 5 == 0 else name
        words = rnd.choices((WORDS[name] + " " + WORDS[other]).split(), k=rnd.randint(20, 200))
        yield k, " ".join(words), name, 0.5


def test_tokens_match_targets(spark):
    rows = list(made_up_rows())
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, rate double")
    targets = {"sea": 0.5, "land": 0.5, "sky": 0.0}
    got = mix_to_targets(docs, docs.where("doc_id < 300").select("doc_id", "domain"), targets).collect()
    assert len(got) == len(rows) and all(r.rate >= 0 for r in got)
    tokens = {d: sum(r.rate * r.n_tokens * r.domains[d] for r in got) for d in targets}
    total = sum(tokens.values())
    assert all(abs(tokens[d] / total - share) < 0.03 for d, share in targets.items())
    pure = [r.rate for r in got if r.domains["sky"] > 0.95]
    assert pure and max(pure) < 0.05


def test_large_unwanted_domains_reach_their_targets(spark):
    """Invented documents wholly of one domain, most of them unwanted."""
    for clean, junk, toxic in [(65, 33, 2), (48, 50, 2), (15, 80, 5)]:
        kinds = [0] * clean + [1] * junk + [2] * toxic
        rows = [(kind, [float(kind == k) for k in range(3)], 100) for kind in kinds]
        shares = spark.createDataFrame(rows, "kind int, _shares array<double>, _tokens int")
        read = shares.groupBy("kind").agg(F.sum(fit_rates(shares, TARGETS) * F.col("_tokens")))
        tokens = dict(map(tuple, read.collect()))
        for kind, target in enumerate(TARGETS.values()):
            assert abs(tokens[kind] / sum(tokens.values()) - target) < 0.0005


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None), (None, ""), (1, "a"), (1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, "sea"), (None, "land"), (2, None)], "doc_id long, domain string")
    rows = mix_to_targets(docs, labels, {"land": 0.1, "sea": 0.9}).collect()
    assert len(rows) == 4 and all(r.domains == {"land": 0.0, "sea": 1.0} for r in rows)
    assert mix_to_targets(docs.limit(0), labels, {"sea": 1.0}).count() == 0


def test_labels_of_missing_documents_count_for_nothing(spark):
    """Invented documents, few among many labelled ones; no document of the sky is left."""
    rows = [(k, WORDS["land" if k % 2 else "sea"], "land" if k % 2 else "sea") for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    domain = F.when(F.col("id") % 2 == 1, "land").when((F.col("id") < 12) | (F.col("id") % 4 == 0), "sea").otherwise("sky")
    labels = spark.range(200_000).select(F.col("id").alias("doc_id"), domain.alias("domain"))
    got = mix_to_targets(docs, labels, {"sea": 0.5, "land": 0.5, "sky": 0.0}).collect()
    assert len(got) == 12 and all(r.domains[r.domain] > 0.9 and r.domains["sky"] == 0 for r in got)


def test_unseen_word_forms_are_known_by_their_stem(spark):
    """Invented words with many endings; the last documents use endings that no label shows."""
    endings = [a + b for a in "bdfgklmn" for b in "aeiou"]
    rows = [
        (k, f"{stem}{endings[k % 30 if k < 300 else 30 + k % 10]} und der", domain)
        for k in range(340)
        for stem, domain in [("salz", "sea") if k // 2 % 2 else ("baum", "land")]
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    labels = docs.where("doc_id < 300").select("doc_id", "domain")
    got = mix_to_targets(docs, labels, {"sea": 0.5, "land": 0.5}).where("doc_id >= 300").collect()
    assert len(got) == 40 and all(r.domains[r.domain] > 0.9 for r in got)
