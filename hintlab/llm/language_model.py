"""Scores documents with a bigram backoff automaton learned from the corpus itself.

Each word that occurs in training is a state. A state has an arc for every word seen
after it, weighted by the smoothed probability of that pair, and a failure arc, weighted
by what smoothing keeps back, to the root, where single words are read. A document is
read once from left to right; the state carried from word to word is the last one.

The automaton grows with the corpus, so no task holds it whole. Documents are packed
into blocks. Every block asks for the counts of the words and pairs that it contains;
the questions are dealt out by first word, summed over all blocks and answered. With the
answers, each block builds the part of the automaton that its documents can reach.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab.llm.bytehash import U64, find_words, mix, text_slices
from hintlab.llm.tables import has_bucket, saved

#: Words in a block of documents.
BLOCK_WORDS = 1_200_000
#: Stands before the first word and after the last; counted as a token once a document.
EDGE = U64(0)


def pack(values: np.ndarray) -> bytes:
    return values.nbytes.to_bytes(8, "big") + pa.compress(values.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "big"), "zstd", asbytes=True), kind)


def document_blocks(docs: DataFrame) -> DataFrame:
    """``docs(doc_id, text, train)`` as blocks of numbered words with their dictionaries."""

    def block(parts: list) -> pa.RecordBatch:
        ids, train, sizes, hashes = zip(*parts)
        words, tokens = np.unique(np.concatenate(hashes), return_inverse=True)
        return pa.record_batch(
            {
                "block": pa.array([secrets.randbits(63)], pa.int64()),
                "doc_id": pa.array([pa.concat_arrays(ids).to_pylist()], pa.list_(ids[0].type)),
                "train": [np.concatenate(train).tolist()],
                "sizes": [pack(np.concatenate(sizes))],
                "words": [pack(words)],
                "tokens": [pack(tokens.astype(np.int32))],
            }
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, gathered = [], 0
        for batch in batches:
            for texts in text_slices(batch.column("text"), 2 << 20):
                words = find_words(texts)
                own = slice(texts.rows.start, texts.rows.stop)
                # Each document: the edge, then its words.
                hashes = np.insert(words.hash, words.first[:-1], EDGE)
                train = batch.column("train")[own].to_numpy(zero_copy_only=False)
                parts.append((batch.column("doc_id")[own], train, np.diff(words.first) + 1, hashes))
                gathered += len(hashes)
                if gathered >= BLOCK_WORDS:
                    yield block(parts)
                    parts, gathered = [], 0
        if parts:
            yield block(parts)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.mapInArrow(
        run, f"block long, doc_id array<{kind}>, train array<boolean>, sizes binary, words binary, tokens binary"
    )


def pairs_of(sizes: np.ndarray, tokens: np.ndarray, words: int) -> np.ndarray:
    """``state * words + next word`` for each step of each document."""
    after = np.append(tokens[1:], 0).astype(np.int64)
    after[sizes.cumsum() - 1] = tokens[0] if len(tokens) else 0  # back to the edge
    return tokens * np.int64(words) + after


def questions(blocks: DataFrame, parts: int) -> DataFrame:
    """The words and pairs of each block with their counts in its training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                sizes, words, tokens = unpack(x["sizes"], np.int64), unpack(x["words"], U64), unpack(x["tokens"], np.int32)
                steps = pairs_of(sizes, tokens, len(words))
                train = np.repeat(np.array(x["train"], bool), sizes)
                pairs = np.unique(steps)
                known, counts = np.unique(steps[train], return_counts=True)
                count = np.zeros(len(pairs), np.uint32)
                count[np.searchsorted(pairs, known)] = counts
                state = pairs // len(words)
                fans = np.bincount(state, minlength=len(words)).astype(np.uint32)
                ends = np.searchsorted((words >> U64(32)) * U64(parts) >> U64(32), np.arange(parts + 1))
                edges = np.searchsorted(state, ends)
                for k in np.flatnonzero(np.diff(ends)):
                    a, b = ends[k], ends[k + 1]
                    own = slice(edges[k], edges[k + 1])
                    yield pa.record_batch(
                        {
                            "part": pa.array([k], pa.int32()),
                            "block": pa.array([x["block"]], pa.int64()),
                            "words": [pack(words[a:b])],
                            "fans": [pack(fans[a:b])],
                            "nexts": [pack(words[pairs[own] % len(words)])],
                            "counts": [pack(count[own])],
                        }
                    )

    return blocks.select("block", "train", "sizes", "words", "tokens").mapInArrow(
        run, "part int, block long, words binary, fans binary, nexts binary, counts binary"
    )


def answers(asked: DataFrame) -> DataFrame:
    """Corpus-wide counts for each question, and what each part adds to the totals.

    ``states`` holds how often a word occurs in training, ``fans`` how many different words
    follow it, ``pairs`` how often each pair occurs.
    """

    def run(table: pa.Table) -> pa.Table:
        words, fans, nexts, counts = (
            [unpack(x, kind) for x in table[name].to_pylist()]
            for name, kind in (("words", U64), ("fans", np.uint32), ("nexts", U64), ("counts", np.uint32))
        )
        states, number = np.unique(np.concatenate(words), return_inverse=True)
        state = np.repeat(number, np.concatenate(fans))
        key = mix(states[state] * U64(3) + mix(np.concatenate(nexts) + U64(1)))
        order = np.argsort(key)
        new = np.concatenate(([True], key[order[1:]] != key[order[:-1]]))
        total = np.add.reduceat(np.concatenate(counts)[order].astype(np.int64), np.flatnonzero(new))
        first = state[order[new]]
        seen = np.bincount(first, total, len(states)).astype(np.int64)
        fan = np.bincount(first[total > 0], minlength=len(states))
        pair = np.empty(len(key), np.int64)
        pair[order] = total[new.cumsum() - 1]
        by_word = np.cumsum([len(x) for x in words])[:-1]
        by_pair = np.cumsum([len(x) for x in nexts])[:-1]
        sums = [int(seen.sum()), int((seen > 0).sum()), int((total == 1).sum()), int((total == 2).sum())]
        rest = [0] * (len(words) - 1)
        return pa.table(
            {
                "part": table["part"],
                "block": table["block"],
                "states": [pack(x) for x in np.split(seen[number], by_word)],
                "fans": [pack(x) for x in np.split(fan[number].astype(np.int64), by_word)],
                "pairs": [pack(x) for x in np.split(pair, by_pair)],
                **{name: [x, *rest] for name, x in zip(("tokens", "types", "once", "twice"), sums)},
            }
        )

    return asked.groupBy("part").applyInArrow(
        run,
        "part int, block long, states binary, fans binary, pairs binary, tokens long, types long, once long, twice long",
    )


def score_blocks(blocks: DataFrame, answered: DataFrame) -> DataFrame:
    """One row per document: its tokens and its log10 probability under both models."""
    tokens, types, once, twice = (
        answered.agg(*(F.coalesce(F.sum(x), F.lit(0)) for x in ("tokens", "types", "once", "twice"))).first()
    )
    # The share of a count that unseen pairs get, from how many pairs occur once and twice.
    discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)

    def run(block: pa.Table, counts: pa.Table) -> pa.Table:
        x = block.to_pylist()[0]
        counts = counts.sort_by("part")
        seen, fans, pair = (
            np.concatenate([unpack(y, np.int64) for y in counts[name].to_pylist()]) for name in ("states", "fans", "pairs")
        )
        sizes, numbers = unpack(x["sizes"], np.int64), unpack(x["tokens"], np.int32)
        root = (seen + 1) / (tokens + types + 1)
        known = np.maximum(seen, 1)
        failure = np.where(seen > 0, discount * fans / known, 1.0)
        # Weights of the arcs of this block, then one pass over its documents.
        arcs = np.unique(pairs_of(sizes, numbers, len(seen)))
        state, word = arcs // len(seen), arcs % len(seen)
        weight = np.log10(np.maximum(pair - discount, 0) / known[state] + failure[state] * root[word])
        steps = pairs_of(sizes, numbers, len(seen))
        start = sizes.cumsum() - sizes
        return pa.table(
            {
                "doc_id": pa.array(x["doc_id"], block["doc_id"].type.value_type),
                "train": x["train"],
                "n_tokens": sizes,
                "n_known": np.add.reduceat((seen[numbers] > 0).astype(np.int64), start),
                "train_tokens": np.full(len(sizes), tokens),
                "base_score": np.add.reduceat(np.log10(root)[numbers], start),
                "score": np.add.reduceat(weight[np.searchsorted(arcs, steps)], start),
            }
        )

    kind = dict(blocks.dtypes)["doc_id"][6:-1]
    return (
        blocks.groupBy("block")
        .cogroup(answered.groupBy("block"))
        .applyInArrow(
            run,
            f"doc_id {kind}, train boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
        )
    )


def language_model_scores(docs: DataFrame) -> DataFrame:
    """Log10 probabilities of ``docs(doc_id, text, train)`` by a model of those with ``train``.

    Tokens are the words between ASCII white space, with A-Z as a-z, and one end of text.
    ``n_known`` of ``n_tokens`` occur in training, which has ``train_tokens``. ``base_score``
    is that of single words with one added to every count; ``score`` is the automaton's.
    NULL and empty texts have only their end. A row without ``train`` isn't learned from.
    Every row gives one; without training rows all words are equally unlikely.
    """
    docs = docs.select("doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"))
    blocks = saved(document_blocks(docs), "lm-blocks")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return score_blocks(blocks, saved(answers(questions(blocks, parts)), "lm-answers"))


def language_model_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all ``documents``; one in seven is held out from learning."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scores = language_model_scores(docs.select("doc_id", "text", (~has_bucket("doc_id", 7, 2)).alias("train")))
    return scores.select("doc_id", (~F.col("train")).alias("held_out"), *scores.columns[2:])
