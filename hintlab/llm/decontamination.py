"""Finds and removes passages of benchmark items in training documents.

Every few megabytes of documents make a shard, which is indexed word by word in an
FM-index. All phrases of the benchmark are then searched in the shard at once. Words
that no phrase contains can't be part of a hit, so each shard indexes only the
stretches of phrase words that are long enough to hold a phrase.

The benchmark is read in blocks of bounded size; the documents are passed once for
each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hintlab.llm.bytehash import ALNUM_BYTES, Texts, find_words, text_slices
from hintlab.llm.fm_index import FMIndex
from hintlab.llm.repeated_passages import cut, text_of
from hintlab.llm.tables import saved

#: Bytes of benchmark text that are searched in one pass.
BLOCK_BYTES = 8 << 20
#: Passes that follow each other in one task; then documents are saved, as each pass adds a Python worker.
PASSES = 4
HITS = "hits array<struct<first:int,last:int,start:int,end:int>>"


def equal_windows(sequence: np.ndarray, width: int) -> np.ndarray:
    """A number for the ``width`` values from each place on, the same where they are the same.

    Windows are put together from shorter ones of 1, 2, 4 and so on, so memory doesn't grow
    with ``width``. Places too near the end get numbers that mean nothing.
    """

    def pairs(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
        after = np.zeros_like(right)
        after[: max(len(right) - shift, 0)] = right[shift:]
        return np.unique(left * (len(right) + 1) + after, return_inverse=True)[1]

    part, size = np.unique(sequence, return_inverse=True)[1], 1
    found, taken = np.zeros(len(sequence), np.int64), 0
    while True:
        if width & size:
            found, taken = pairs(found, part, taken), taken + size
        if 2 * size > width:
            return found
        part, size = pairs(part, part, size), 2 * size


def places_in(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts`` things in each group: every thing's group and its place there."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - (counts.cumsum() - counts)[group]


class Phrases:
    """All windows of ``width`` words of some items.

    The items' words are kept once, as numbers in a row; a phrase is a place there. Shorter
    items are padded with -1 on the left.
    """

    def __init__(self, ids: list[str | None], texts: list[str | None], width: int) -> None:
        hashes, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for part in text_slices(pa.array(texts, pa.string())):
            words = find_words(part, ALNUM_BYTES)
            hashes.append(words.hash)
            sizes.append(np.diff(words.first))
        size = np.concatenate(sizes)
        self.ids, self.width = ids, width
        self.vocabulary, number = np.unique(np.concatenate(hashes), return_inverse=True)
        room = np.where(size > 0, np.maximum(size, width), 0)
        begin = room.cumsum() - room
        item, place = places_in(size)
        self.words = np.full(room.sum(), -1, np.int32)
        self.words[(begin + room - size)[item] + place] = number + 2
        item, place = places_in(np.where(size > 0, room - width + 1, 0))
        start = begin[item] + place
        _, first, nth = np.unique(equal_windows(self.words, width)[start], return_index=True, return_inverse=True)
        self.start, self.length = start[first], np.minimum(size, width)[item[first]]
        order = np.argsort(nth, kind="stable")
        self.owner, self.owned = item[order], np.searchsorted(nth[order], np.arange(len(first) + 1))

    def find(self, hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(first word, phrase)`` of every occurrence among the words of a shard."""
        none = np.zeros(0, np.int64)
        if not len(self.start) or not len(hashes):
            return none, none
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        change = np.flatnonzero((known[1:] != known[:-1]) | (doc[1:] != doc[:-1])) + 1
        start, end = np.concatenate(([0], change)), np.concatenate((change, [len(known)]))
        keep = known[start] & (end - start >= self.length.min())
        start, size = start[keep], (end - start)[keep]
        if not len(start):
            return none, none
        # Stretches in a row, each after the separator 1.
        first = np.concatenate(([0], (size + 1).cumsum()))
        word = np.arange(first[-1]) - np.repeat(first[:-1] + 1 - start, size + 1)
        sequence = number[word] + 2
        sequence[first[:-1]] = 1
        # Only phrases all of whose words are in the shard can be; the last place is for padding.
        present = np.zeros(len(self.vocabulary) + 3, bool)
        present[sequence] = present[-1] = True
        absent = np.concatenate(([0], (~present[self.words]).cumsum()))
        possible = np.flatnonzero(absent[self.start + self.width] == absent[self.start])
        index = FMIndex(sequence)
        low, high = index.search(self.words[self.start[possible][:, None] + np.arange(self.width)])
        nth, place = places_in(high - low)
        return word[index.locate(low[nth] + place)], possible[nth]


def search_shard(phrases: Phrases, texts: Texts, old: pa.Array, named: pa.Array) -> list[pa.Array]:
    """Columns ``n_words``, ``hits`` and ``items`` of a slice, with hits of earlier passes."""
    words = find_words(texts, ALNUM_BYTES)
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(len(counts)), counts)
    at, phrase = phrases.find(words.hash, doc)
    change = np.zeros(len(doc) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + phrases.length[phrase], -1)
    if len(old.flatten()):
        shift = np.repeat(words.first[:-1], old.value_lengths().to_numpy())
        np.add.at(change, old.flatten().field("first").to_numpy() + shift, 1)
        np.add.at(change, old.flatten().field("last").to_numpy() + shift + 1, -1)
    hit = change.cumsum()[:-1] > 0
    before = np.concatenate(([False], hit[:-1] & (doc[1:] == doc[:-1]))) if len(hit) else hit
    after = np.concatenate((hit[1:] & (doc[1:] == doc[:-1]), [False])) if len(hit) else hit
    first, last = np.flatnonzero(hit & ~before), np.flatnonzero(hit & ~after)
    owner = doc[first]
    spans = {
        "first": first - words.first[owner],
        "last": last - words.first[owner],
        "start": words.start[first] - texts.offsets[owner],
        "end": words.end[last] - texts.offsets[owner],
    }
    fields = [pa.array(x.astype(np.int32)) for x in spans.values()]
    ends = np.searchsorted(owner, np.arange(len(counts) + 1)).astype(np.int32)
    items = [set(x) for x in named.to_pylist()]
    for d, p in set(zip(doc[at].tolist(), phrase.tolist())):
        items[d].update(phrases.ids[k] for k in phrases.owner[phrases.owned[p] : phrases.owned[p + 1]])
    return [
        pa.array(counts.astype(np.int64)),
        pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, list(spans))),
        pa.array([sorted(x - {None}) for x in items], pa.list_(pa.string())),
    ]


def benchmark_hits(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``(doc_id, text, n_words, hits, items)``: where documents quote benchmark items.

    A phrase is ``width`` consecutive words of an item, or all words of a shorter one.
    Words are runs of ASCII letters, digits and characters beyond ASCII; A-Z compare as
    a-z. ``hits`` are the maximal runs of words inside any phrase, as word numbers
    ``first`` to ``last`` and UTF-8 bytes ``start`` to ``end``; ``items`` are the sorted
    ids of the items quoted. NULL and empty texts have no words, an item without an id
    gives hits but no name, and repeated items count once. Every row of ``docs`` gives one.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = docs.select("doc_id", "text").withColumns(
        {"n_words": F.lit(0).cast("long"), "hits": F.expr(f"cast(array() as {HITS[5:]})"), "items": F.expr("cast(array() as array<string>)")}
    )
    for block in range(blocks):
        if block and block % PASSES == 0:
            found = saved(found, "benchmark-hits")
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([x.item_id for x in own], [x.text for x in own], width))

        def run(batches: Iterator[pa.RecordBatch], phrases=phrases) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in text_slices(batch.column("text")):
                    part = batch.slice(texts.rows.start, len(texts.rows))
                    new = search_shard(phrases.value, texts, part.column("hits"), part.column("items"))
                    yield pa.record_batch([part.column("doc_id"), part.column("text"), *new], ["doc_id", "text", "n_words", "hits", "items"])

        kind = dict(docs.dtypes)["doc_id"]
        found = found.mapInArrow(run, f"doc_id {kind}, text string, n_words long, {HITS}, items array<string>")
    return found


def remove_benchmark(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the passages that quote benchmark items.

    All rows and columns stay; NULL texts stay NULL. A row whose text changes is found
    by id and text, so rows that share an id are each cleaned by their own text.
    """
    key = F.xxhash64("doc_id", "text").alias("_row")
    clean = text_of(cut("text", "hits.start", "hits.end"))
    # Cut after the shuffle, so that no task has Python workers for the search and the cut at once.
    found = benchmark_hits(docs, items, width).where(F.size("hits") > 0).select(key, "text", "hits").dropDuplicates(["_row"])
    cleaned = found.select("_row", clean.alias("_clean"))
    joined = docs.withColumn("_row", key).join(cleaned, "_row", "left")
    return joined.withColumn("text", F.coalesce("_clean", "text")).select(docs.columns)


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per row of ``documents``: how many words lie in passages of ``benchmark``, and of which items."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, x: total + x["last"] - x["first"] + 1)
    return benchmark_hits(docs, items).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
