"""A byte-level convolutional network that tells good documents from junk.

Learned filters slide over the UTF-8 bytes of the whole document. Each overlapping
chunk keeps every filter's largest response, a small layer turns these into a few
features, and their maximum and mean over all chunks give one probability. Network
and training are plain NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hintlab.llm.bytehash import text_slices
from hintlab.llm.tables import has_bucket

FILTERS, WIDTH, FEATURES = 24, 5, 8
#: Half a chunk; chunks overlap by this many bytes.
STEP = 128
#: Labelled documents to learn from, a third of them bad, and the characters to learn from each.
SAMPLE, SAMPLE_CHARS = 3000, 16_384
STEPS, BATCH, RATE = 350, 32, 0.01
#: Positions filtered at once, so that responses stay in the processor's cache.
TILE = 64 * STEP

Weights = dict[str, np.ndarray]


def padded(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Texts one after another, each filled up with zeros to whole steps, and their steps."""
    steps = np.array([max(-(-(len(x) + WIDTH - 1) // STEP), 2) for x in texts])
    data = np.zeros(int(steps.sum()) * STEP + WIDTH, np.intp)
    for start, text in zip((steps.cumsum() - steps) * STEP, texts):
        data[start : start + len(text)] = text
    return data, steps


def responses(data: np.ndarray, filters: np.ndarray) -> Iterator[np.ndarray]:
    """What the filters give at each position, tile by tile, as (steps, STEP, FILTERS)."""
    n = len(data) - WIDTH
    for at in range(0, n, TILE):
        size = min(TILE, n - at)
        out = filters[0].take(data[at : at + size], axis=0)
        for k in range(1, WIDTH):
            out += filters[k].take(data[at + k : at + k + size], axis=0)
        yield out.reshape(-1, STEP, FILTERS)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def chunk_features(w: Weights, best: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, ...]:
    """Features of all chunks, the first chunk of each text, and which step won each filter."""
    last = np.zeros(len(best), bool)
    last[steps.cumsum() - 1] = True
    left = np.flatnonzero(~last)  # a chunk is a step and the next one of the same text
    right = best[left + 1] > best[left]
    pooled = np.where(right, best[left + 1], best[left]) + w["bias"]
    features = np.tanh(np.maximum(pooled, 0) @ w["mix"] + w["shift"])
    return features, (steps - 1).cumsum() - (steps - 1), pooled, left[:, None] + right


def combine(w: Weights, features: np.ndarray, first: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, ...]:
    highest = np.maximum.reduceat(features, first)
    mean = np.add.reduceat(features, first) / (steps - 1)[:, None]
    both = np.concatenate((highest, mean), axis=1)
    return sigmoid(both @ w["out"] + w["base"]), both


def predict(w: Weights, texts: list[np.ndarray]) -> np.ndarray:
    """The probability of being good, for each text given as its bytes."""
    data, steps = padded(texts)
    best = np.concatenate([x.max(axis=1) for x in responses(data, w["filters"])])
    features, first, _, _ = chunk_features(w, best, steps)
    return combine(w, features, first, steps)[0]


def gradients(w: Weights, texts: list[np.ndarray], labels: np.ndarray) -> Weights:
    data, steps = padded(texts)
    found = [(x.max(axis=1), x.argmax(axis=1)) for x in responses(data, w["filters"])]
    best, place = (np.concatenate(x) for x in zip(*found))
    features, first, pooled, winner = chunk_features(w, best, steps)
    score, both = combine(w, features, first, steps)
    wrong = (score - labels) / len(labels)
    back = wrong[:, None] * w["out"]
    owner = np.repeat(np.arange(len(steps)), steps - 1)
    at_top = features == both[owner, :FEATURES]
    inner = back[owner, :FEATURES] * at_top + back[owner, FEATURES:] / (steps - 1)[owner, None]
    inner *= 1 - features**2
    outer = inner @ w["mix"].T * (pooled > 0)
    # Only the position where a filter responded most has moved the result.
    filters = np.zeros_like(w["filters"])
    column = np.broadcast_to(np.arange(FILTERS), winner.shape)
    at = winner * STEP + place[winner, column]
    for k in range(WIDTH):
        np.add.at(filters[k], (data[at + k], column), outer)
    return {
        "filters": filters,
        "bias": outer.sum(0),
        "mix": np.maximum(pooled, 0).T @ inner,
        "shift": inner.sum(0),
        "out": both.T @ wrong,
        "base": wrong.sum(keepdims=True),
    }


def train(texts: list[bytes], labels: list[int]) -> Weights:
    """Learns the network by Adam steps over small batches; the same input gives the same weights."""
    rnd = np.random.default_rng(0)

    def draw(*shape: int, scale: float) -> np.ndarray:
        return rnd.normal(0, scale, shape).astype(np.float32)

    w = {
        "filters": draw(WIDTH, 256, FILTERS, scale=0.3),
        "bias": np.zeros(FILTERS, np.float32),
        "mix": draw(FILTERS, FEATURES, scale=0.2),
        "shift": np.zeros(FEATURES, np.float32),
        "out": draw(2 * FEATURES, scale=0.2),
        "base": np.zeros(1, np.float32),
    }
    if not texts:
        return w | {"out": np.zeros(2 * FEATURES, np.float32), "base": np.full(1, 30, np.float32)}
    data, target = [np.frombuffer(x, np.uint8) for x in texts], np.array(labels, np.float32)
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    order = np.zeros(0, np.int64)
    for step in range(1, STEPS + 1):
        if len(order) < BATCH:
            order = np.append(order, rnd.permutation(len(data)))
        own, order = order[:BATCH], order[BATCH:]
        rate = RATE * (1 - step / (STEPS + 1))
        for k, g in gradients(w, [data[x] for x in own], target[own]).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.001 * (g * g - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> Weights:
    """Trains on at most ``SAMPLE`` of the labelled documents, chosen by a hash of their id.

    ``labels(doc_id, quality)``: rows with a NULL or without a document are ignored. Of a text
    longer than ``SAMPLE_CHARS``, a passage of that length from a place anywhere in it is learned.
    Without labelled documents every document scores 1, so that none is taken for junk.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", "quality")
    there = docs.where("text IS NOT NULL").select("doc_id").join(known, "doc_id").distinct()
    pick = [
        there.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(count)
        for quality, count in ((0, SAMPLE // 3), (1, SAMPLE - SAMPLE // 3))
    ]
    place = 1 + F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1)
    passage = F.substr("text", place.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    chosen = docs.join(F.broadcast(pick[0].union(pick[1])), "doc_id").where("text IS NOT NULL").select("doc_id", passage, "quality").limit(2 * SAMPLE)
    rows = sorted((r.doc_id, r.text, r.quality) for r in chosen.collect())
    return train([text.encode() for _, text, _ in rows], [quality for _, _, quality in rows])


def quality_scores(docs: DataFrame, weights: Weights, into: str = "score") -> DataFrame:
    """``docs`` with column ``into``: the probability that the whole text is good.

    NULL scores as empty text. All rows and other columns stay as they are.
    """
    docs = docs.drop(into)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text"), 1 << 20):
                texts = [part.data[a:b] for a, b in zip(part.offsets, part.offsets[1:])]
                own = batch.slice(part.rows.start, len(part.rows))
                yield own.append_column(into, pa.array(predict(shared.value, texts).astype(np.float64)))

    schema = StructType([*docs.schema, StructField(into, DoubleType())])
    return docs.mapInArrow(run, schema)


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality of all ``documents``; labels of one document in four are held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    held_out = has_bucket("doc_id", 4, 2)
    scores = quality_scores(docs, fit(docs, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
