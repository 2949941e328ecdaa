"""Mixes documents so that domains make up given shares of all tokens.

A document may belong to several domains in part. A classifier learned from labelled
documents gives its share in each, and each document gets a rate, at which training
should read it, such that the expected tokens of all domains match the targets.

Of all rates that match the targets, those nearest to 1 are taken. Every domain has a
price, and a document's rate is 1 less the prices of its shares, or 0. Newton steps move
the prices until nothing is missed. A step needs only a few sums over all documents, so
each round is one aggregation.

A classifier is never quite sure, so a target of 0 can't be matched to the last token
without giving up most wanted documents. Prices therefore have a limit, by which a domain
costs a document its place only if the document's share in it is about ``DOUBT`` or more.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab.llm.tables import saved

#: Labelled documents to learn each domain from.
SAMPLE = 2000
#: The sample's most frequent words and stems, which the classifier looks at.
VOCABULARY = 20_000
#: Letters that the forms of a word have in common.
STEM = 4
#: Weight of the L1 penalty, which leaves a domain's few telling words.
PENALTY = 0.003
#: Smallest share in an unwanted domain that leaves a document out.
DOUBT = 0.3
#: No document is read much more often than this.
MOST = 1000
#: Rounds end when no domain misses its target by more than this share of tokens, or after ``ROUNDS``.
TOLERANCE, ROUNDS = 1e-4, 60

#: Shares of tokens by kind of document.
TARGETS = {"clean": 0.99, "junk": 0.01, "toxic": 0.0}


def with_words(docs: DataFrame) -> DataFrame:
    words = F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}$%&*#|!]+"), "")
    return docs.withColumn("_words", words)


def with_terms(docs: DataFrame) -> DataFrame:
    """``docs`` with ``_words`` and ``_terms``: the words and their stems.

    In languages with many endings each form of a word is rare, but its stem is not.
    """
    stems = F.transform("_words", lambda word: F.concat(F.left(word, F.lit(STEM)), F.lit("-")))
    return with_words(docs).withColumn("_terms", F.concat("_words", stems))


def one_domain(docs: DataFrame, only: int, domains: int) -> DataFrame:
    shares = F.array(*(F.lit(float(k == only)) for k in range(domains)))
    return with_words(docs).withColumns({"_shares": shares, "_tokens": F.size("_words")}).drop("_words")


def domain_shares(docs: DataFrame, labels: DataFrame, domains: list[str]) -> DataFrame:
    """``docs`` with ``_shares``, the probability of each of ``domains``, and ``_tokens``.

    ``labels(doc_id, domain)``: at most ``SAMPLE`` documents of each domain are learned
    from, chosen by a hash of their id and weighted by how common their domain is. Labels
    of documents that ``docs`` lacks count for nothing. With fewer than two labelled
    domains, all documents belong to that one, or the first; if no labelled document has
    words, to the most common one.
    """
    number = F.array_position(F.lit(domains), F.col("domain")) - 1
    known = labels.where("doc_id IS NOT NULL").select("doc_id", number.cast("double").alias("_label")).where("_label >= 0")
    known = saved(known.join(docs.select("doc_id"), "doc_id", "left_semi"), "mixing-labels")
    counts = {r[0]: r[1] for r in known.groupBy("_label").count().collect()}  # one row a domain
    if len(counts) < 2:
        return one_domain(docs, int(next(iter(counts), 0)), len(domains))
    picks = [
        known.where(F.col("_label") == k)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(SAMPLE)
        .withColumn("_weight", F.lit(n / min(n, SAMPLE)))
        for k, n in sorted(counts.items())
    ]
    chosen = picks[0]
    for pick in picks[1:]:
        chosen = chosen.union(pick)
    sample = saved(with_terms(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("text"), "mixing-sample")
    if sample.where(F.size("_words") > 0).isEmpty():
        return one_domain(docs, int(max(counts, key=counts.get)), len(domains))
    steps = [
        CountVectorizer(inputCol="_terms", outputCol="_features", vocabSize=VOCABULARY, binary=True),
        LogisticRegression(
            featuresCol="_features", labelCol="_label", weightCol="_weight", probabilityCol="_vector",
            predictionCol="_best", rawPredictionCol="_raw", family="multinomial", regParam=PENALTY, elasticNetParam=1.0, maxIter=40,
        ),
    ]
    model = Pipeline(stages=steps).fit(sample)
    shares = vector_to_array("_vector")
    unseen = len(domains) - model.stages[-1].numClasses
    if unseen > 0:
        shares = F.concat(shares, F.array_repeat(F.lit(0.0), unseen))
    found = model.transform(with_terms(docs)).withColumns({"_shares": shares, "_tokens": F.size("_words")})
    return found.select(*docs.columns, "_shares", "_tokens")


def fit_rates(shares: DataFrame, targets: dict[str, float]) -> Column:
    """The rate of each document, as an expression over ``_shares``."""
    n = range(len(targets))
    part = [F.col("_shares")[k] for k in n]
    weight = F.col("_tokens").cast("double")
    natural = shares.agg(*(F.coalesce(F.sum(part[k] * weight), F.lit(0.0)) for k in n)).first()
    total = sum(natural) or 1.0
    natural = [x / total for x in natural]
    # The most wanted domain is read once; the others follow from it.
    main = max(n, key=lambda k: list(targets.values())[k])
    goal = [x / list(targets.values())[main] * natural[main] for x in targets.values()]

    def rate_at(prices: np.ndarray) -> Column:
        return F.greatest(F.lit(0.0), F.lit(1.0) - sum((part[k] * float(prices[k]) for k in n), F.lit(0.0)))

    def measure(prices: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """What the prices should make least, its slope (the misses) and its curvature."""
        rate = rate_at(prices)
        read = F.when(rate > 0, weight).otherwise(0.0)
        sums = [rate * rate / 2, *(part[k] * rate for k in n), *(part[j] * part[k] for j in n for k in n)]
        row = shares.agg(*(F.coalesce(F.sum(x * read), F.lit(0.0)) for x in sums)).first()
        square, reached, bend = row[0] / total, np.array(row[1 : len(n) + 1]) / total, np.array(row[len(n) + 1 :]) / total
        return square + float(prices @ goal), reached - goal, bend.reshape(len(n), len(n))

    goal, low, high = np.array(goal), -float(MOST), 1 / DOUBT
    damping = np.diag(1e-3 * np.array(natural) + 1e-9)
    prices, step = np.zeros(len(n)), np.zeros(len(n))
    value, miss, bend = measure(prices)
    for _ in range(ROUNDS):
        # A price at its limit stays there while its domain's miss pushes it outwards.
        free = np.flatnonzero(~((prices >= high) & (miss > 0) | (prices <= low) & (miss < 0)))
        if not len(free) or np.abs(miss[free]).max() <= TOLERANCE * goal.sum():
            break
        if not step.any():
            step[free] = np.linalg.solve((bend + damping)[np.ix_(free, free)], miss[free])
        tried = np.clip(prices + step, low, high)
        found = measure(tried)
        if found[0] <= value + 1e-12:
            prices, step, (value, miss, bend) = tried, np.zeros(len(n)), found
        else:
            step = step / 2  # too far
    return rate_at(prices)


def mix_to_targets(docs: DataFrame, labels: DataFrame, targets: dict[str, float]) -> DataFrame:
    """``docs`` with ``n_tokens``, ``domains`` and ``rate``.

    ``targets`` gives each domain's share of tokens; ``domains`` maps them to the
    document's probability of each. ``rate`` is how often to read the document: 0 leaves it
    out, and the most wanted domain is read about once. NULL and empty texts have no
    tokens and a rate by their domain alone. All rows stay; columns named like the new
    ones are replaced.
    """
    docs = docs.drop("n_tokens", "domains", "rate")
    shares = saved(domain_shares(docs, labels, list(targets)), "domain-shares")
    rate = fit_rates(shares, targets)
    named = F.map_from_arrays(F.lit(list(targets)), "_shares")
    return shares.select(*docs.columns, F.col("_tokens").alias("n_tokens"), named.alias("domains"), rate.alias("rate"))


def kind_labels(labels: DataFrame) -> DataFrame:
    """``labels(doc_id, quality, toxic)`` as the kinds of ``TARGETS``."""
    kind = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "junk").when(F.col("quality") == 1, "clean")
    return labels.select("doc_id", kind.alias("domain"))


def mixing_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rates of all ``documents`` that bring clean, junk and toxic text to the usual shares."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = kind_labels(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return mix_to_targets(docs, labels, TARGETS).drop("text")
