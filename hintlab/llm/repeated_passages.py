"""Passages that repeat anywhere in a corpus, found by sorting suffixes.

Sorting the suffix at every byte would move several hundred times the corpus. It is
enough to sort the suffixes at *anchors*: in each stretch of ``length`` bytes, the
position whose next ``head`` bytes have the smallest hash. Equal stretches have equal
anchors, so a repeated stretch always holds two equal heads, and only suffixes whose
head occurs twice are sorted.

Each task sorts its suffixes into a run, front-codes it and sends slices of it to
the tasks that merge. A merge yields every suffix with its common prefix with the one
before. Where two suffixes share ``r`` bytes after their anchors and ``l`` bytes before
them, and ``l + r >= length``, those bytes are a repeated passage.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from hintlab.llm.bytehash import EXACT_VALUES, U64, Texts, mix, powers, prefix_hash, range_hash, text_slices
from hintlab.llm.sorted_runs import common_prefix, front_code, merge_runs
from hintlab.llm.tables import saved

#: Bytes of text that a task hashes at once, with some 27 times as much memory.
SLICE = 1 << 20
#: Suffixes that a task gathers before it sends a run.
RUN = 100_000
#: Bytes of text that it holds for them at most, or one longer text.
RUN_BYTES = 16 << 20
#: Suffixes that a task merges, about.
PART = 50_000
_PLACE = U64((1 << 31) - 1)


def head_length(length: int) -> int:
    return length - length * 5 // 8 + 1


def anchors(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors of a slice, and the hashes of their heads."""
    head, window = head_length(length), length - head_length(length) + 1
    n = len(texts.data) - head + 1
    if len(texts.data) < length:
        return np.zeros(0, np.int64), np.zeros(0, U64)
    # Arrays of eight bytes for each one of text: they are filled in place, and dropped as soon as possible.
    sums = prefix_hash(texts.data, EXACT_VALUES)
    hashes = sums[head:] - sums[:-head]
    del sums
    hashes *= powers(len(texts.data) + 1)[1][:n]
    # The order is that of the hash; of equal ones the last comes first.
    keys = np.full(-(-n // window) * window, ~U64(0))
    np.multiply(hashes, U64(0xD6E8FEB86659FD93), out=keys[:n])
    keys[:n] &= ~_PLACE
    keys[:n] |= np.arange(int(_PLACE), int(_PLACE) - n, -1).view(U64)
    tiles = keys.reshape(-1, window)
    to_here = np.minimum.accumulate(tiles, axis=1).ravel()
    for k in range(window - 2, -1, -1):  # from here to the end of the tile
        np.minimum(tiles[:, k], tiles[:, k + 1], out=tiles[:, k])
    least = np.minimum(keys[: n - window + 1], to_here[window - 1 : n], out=to_here[window - 1 : n])
    del keys, tiles
    # Only stretches that lie inside one document count.
    long = np.diff(texts.offsets) >= length
    change = np.zeros(len(texts.data) + 2, np.int8)
    np.add.at(change, texts.offsets[:-1][long], 1)
    np.add.at(change, texts.offsets[1:][long] - length + 1, -1)
    least = least[change.cumsum(dtype=np.int8)[: len(least)].astype(bool)]
    least = least[np.concatenate(([True], least[1:] != least[:-1]))] if len(least) else least
    places = np.unique((_PLACE - (least & _PLACE)).astype(np.int64))
    return places, mix(hashes[places])


def anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """``(head, row, place)`` for every anchor of ``docs(row, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for texts in text_slices(batch.column("text"), SLICE):
                places, heads = anchors(texts, length)
                doc = np.searchsorted(texts.offsets, places, "right") - 1
                yield pa.record_batch(
                    {
                        "head": heads.view(np.int64),
                        "row": rows[texts.rows.start + doc],
                        "place": (places - texts.offsets[doc]).astype(np.int32),
                    }
                )

    return docs.mapInArrow(run, "head long, row long, place int")


SCHEMA = [
    ("part", pa.int32()),
    ("shared", pa.list_(pa.int32())),
    ("rests", pa.list_(pa.int32())),
    ("lefts", pa.list_(pa.int32())),
    ("bytes", pa.binary()),
    ("packed", pa.int64()),
    ("seen", pa.list_(pa.int32())),
    ("row", pa.list_(pa.int64())),
    ("place", pa.list_(pa.int32())),
]


class Suffixes(NamedTuple):
    """Suffixes at some places of a slice: where they and their left sides end, and whose they are."""

    data: memoryview
    head: np.ndarray
    at: np.ndarray
    left: np.ndarray
    right: np.ndarray
    row: np.ndarray
    place: np.ndarray


def suffixes_at(texts: Texts, rows: np.ndarray, places: pa.Array, length: int) -> Suffixes:
    counts = places.value_lengths().to_numpy()
    doc = np.repeat(np.arange(len(counts)), counts)
    place = places.flatten().to_numpy()
    at = place + texts.offsets[doc]
    head = head_length(length)
    return Suffixes(
        memoryview(texts.data),
        mix(range_hash(prefix_hash(texts.data, EXACT_VALUES), at, at + head)),
        at,
        np.maximum(texts.offsets[doc], at - (length - head)),
        np.minimum(texts.offsets[doc + 1], at + length),
        rows[doc],
        place,
    )


def run_slices(gathered: list[Suffixes], parts: int) -> Iterator[pa.RecordBatch]:
    """Sorts suffixes into a run, and gives the slice of it that each part merges.

    The suffixes overlap, so together they are several times as long as the text. Only those
    of one part are written out at a time.
    """
    source = np.repeat(np.arange(len(gathered)), [len(x.at) for x in gathered])
    head, at, left, right, row, place = (np.concatenate(x) for x in list(zip(*gathered))[1:])
    part = ((head >> U64(32)) * U64(parts) >> U64(32)).astype(np.int64)

    def front_coded(k: int, own: np.ndarray) -> pa.RecordBatch:
        heads = head[own].astype(">u8").tobytes()
        found: dict[tuple[bytes, bytes], list[int]] = {}
        for n, (i, s, a, low, high) in enumerate(zip(*(x.tolist() for x in (own, source[own], at[own], left[own], right[own])))):
            data = gathered[s].data
            found.setdefault((heads[8 * n : 8 * n + 8] + data[a:high], bytes(data[low:a])[::-1]), []).append(i)
        order = sorted(found)
        shared, rests = front_code([text for text, _ in order])
        lefts = [left for _, left in order]
        packed = b"".join(rests + lefts)
        seen = [found[x] for x in order]
        each = np.concatenate(seen)
        return pa.record_batch(
            {
                "part": pa.array([k], pa.int32()),
                "shared": [shared],
                "rests": [[len(x) for x in rests]],
                "lefts": [[len(x) for x in lefts]],
                "bytes": pa.array([pa.compress(packed, "zstd", asbytes=True)], pa.binary()),
                "packed": [len(packed)],
                "seen": [[len(x) for x in seen]],
                "row": [row[each]],
                "place": [place[each]],
            }
        ).cast(pa.schema(SCHEMA))

    order = np.argsort(part, kind="stable")
    ends = np.searchsorted(part[order], np.arange(parts + 1))
    for k in np.flatnonzero(np.diff(ends)):
        yield front_coded(k, order[ends[k] : ends[k + 1]])


def sort_suffixes(batches: Iterator[pa.RecordBatch], length: int, parts: int) -> Iterator[pa.RecordBatch]:
    """The runs of one task. A run ends at ``RUN`` suffixes, or when it holds ``RUN_BYTES`` of text."""
    gathered: list[Suffixes] = []
    for batch in batches:
        rows = batch.column("row").to_numpy()
        for texts in text_slices(batch.column("text"), SLICE):
            own = slice(texts.rows.start, texts.rows.stop)
            gathered.append(suffixes_at(texts, rows[own], batch.column("places")[own], length))
            if sum(len(x.at) for x in gathered) >= RUN or sum(len(x.data) for x in gathered) >= RUN_BYTES:
                yield from run_slices(gathered, parts)
                gathered = []
    if gathered:
        yield from run_slices(gathered, parts)


def suffix_runs(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Sorted, front-coded runs of the suffixes at ``places`` of ``docs(row, text, places)``.

    Suffixes with equal bytes on both sides are sent once, with all their occurrences.
    """
    return docs.mapInArrow(
        lambda batches: sort_suffixes(batches, length, parts),
        "part int, shared array<int>, rests array<int>, lefts array<int>, bytes binary, packed long, "
        "seen array<int>, row array<long>, place array<int>",
    )


def covered(cluster: list[tuple[int, bytes, int]], length: int) -> dict[int, tuple[int, int]]:
    """Which bytes around each suffix of a cluster repeat at another one.

    ``cluster`` holds ``(shared with the one before, left side reversed, item)`` in suffix
    order. Neighbours are joined from the longest common prefix down. Whoever joins a
    group is compared, on the left side, with its nearest members in left order; no other
    member shares more. Returns bytes before and after the anchor, by item.
    """
    reach: dict[int, tuple[int, int]] = {}
    group = {k: [(left, item)] for k, (_, left, item) in enumerate(cluster)}
    start = list(range(len(cluster)))  # of the group that ends here
    end = list(range(len(cluster)))  # of the group that starts here
    for k in sorted(range(1, len(cluster)), key=lambda k: -cluster[k][0]):
        after = cluster[k][0]
        a, b = start[k - 1], k
        small, large = sorted((group.pop(a), group.pop(b)), key=len)
        for left, item in small:
            at = bisect_left(large, (left, item))
            for near, other in large[max(at - 1, 0) : at + 1]:
                before = common_prefix(left, near)
                if before + after >= length:
                    for x in (item, other):
                        old = reach.get(x, (0, 0))
                        reach[x] = max(old[0], before), max(old[1], after)
            large.insert(at, (left, item))
        group[a], end[a], start[end[b]] = large, end[b], a
    return reach


def repeated_spans(runs: DataFrame, length: int, parts: int) -> DataFrame:
    """``(row, start, end)`` of repeated passages, from the merge of all runs of a part."""

    def run(table: pa.Table) -> pa.Table:
        runs, items = [], []
        for x in table.drop_columns(["part"]).to_pylist():
            data = memoryview(pa.decompress(x["bytes"], x["packed"], "zstd", asbytes=True))
            ends = np.cumsum([0, *x["rests"], *x["lefts"]]).tolist()
            pieces = [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]
            n, seen = len(x["rests"]), np.cumsum([0, *x["seen"]]).tolist()
            runs.append((x["shared"], pieces[:n]))
            places = list(zip(x["row"], x["place"]))
            items.append(iter([(left, places[a:b]) for left, a, b in zip(pieces[n:], seen, seen[1:])]))
        spans: list[tuple[int, int, int]] = []
        cluster: list[tuple[int, bytes, int]] = []
        members: list[list[tuple[int, int]]] = []

        def close() -> None:
            for item, (before, after) in covered(cluster, length).items() if len(cluster) > 1 else ():
                spans.extend((row, place - before, place + after) for row, place in members[item])
            cluster.clear()
            members.clear()

        for source, shared, text in merge_runs(runs):
            if shared < 8:  # another head
                close()
            left, places = next(items[source])
            size = len(text) - 8
            if len(places) > 1 and len(left) + size >= length:
                spans.extend((row, place - len(left), place + size) for row, place in places)
                places = []  # no other suffix can add to these
            cluster.append((max(shared - 8, 0), left, len(members)))
            members.append(places)
        close()
        row, start, end = zip(*spans) if spans else ((), (), ())
        return pa.table({"row": pa.array(row, pa.int64()), "start": pa.array(start, pa.int32()), "end": pa.array(end, pa.int32())})

    return runs.repartition(parts, "part").groupBy("part").applyInArrow(run, "row long, start int, end int")


def repeated_passages(docs: DataFrame, length: int = 400, into: str = "repeats") -> DataFrame:
    """``docs`` with column ``into``: the byte ranges of repeated passages in ``text``.

    A byte is in a range if some string of ``length`` bytes around it starts anywhere
    else as well, in the same or another document. Ranges are maximal, sorted and
    disjoint, as ``array<struct<start, end>>`` over the UTF-8 bytes. Texts are taken whole;
    NULL and short texts have no ranges. A column named ``into`` is
    replaced, all others are kept. Rows that are equal in id and text count as separate documents.
    """
    docs = docs.drop(into)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    texts = keyed.select(F.col("_row").alias("row"), "text").where(F.octet_length("text") >= length)
    found = saved(anchor_table(texts, length), "anchors")
    # Written first, so that the join is free to split a passage that very many share.
    twice = saved(found.groupBy("head").count().where("count > 1").select("head"), "repeated-heads")
    places = saved(found.join(twice, "head").groupBy("row").agg(F.sort_array(F.collect_set("place")).alias("places")), "repeated-places")
    suffixes = places.agg(F.sum(F.size("places"))).first()[0] or 0
    parts = max(suffixes // PART, docs.sparkSession.sparkContext.defaultParallelism)
    spans = repeated_spans(suffix_runs(texts.join(places, "row"), length, parts), length, parts)

    by_row = Window.partitionBy("row").orderBy("start", "end")
    reach = F.max("end").over(by_row.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.when(F.col("start") <= reach, 0).otherwise(1)
    merged = (
        spans.withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(by_row))
        .groupBy("row", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(F.col("row").alias("_row"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias(into))
    )
    none = F.expr("cast(array() as array<struct<start:int,end:int>>)")
    return keyed.join(merged, "_row", "left").drop("_row").withColumn(into, F.coalesce(into, none))


@F.pandas_udf(BinaryType())
def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
    """The UTF-8 bytes of each text outside the given byte ranges."""

    def keep(text: str | None, start: np.ndarray, end: np.ndarray) -> bytes:
        data = (text or "").encode()
        return b"".join(data[a:b] for a, b in zip([0, *end], [*start, len(data)]))

    return pd.Series([keep(*x) for x in zip(texts, starts, ends)])


@F.pandas_udf(StringType())
def text_of(data: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without characters that are cut short."""
    return data.map(lambda x: x.decode("utf-8", "ignore"))


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` without the bytes of its repeated passages.

    Characters that a cut has split are dropped. Texts that lose nothing stay as they
    are; the others may become empty, but no row is removed.
    """
    kept = text_of(cut("text", "_repeats.start", "_repeats.end"))
    text = F.when(F.size("_repeats") > 0, kept).otherwise(F.col("text"))
    return repeated_passages(docs, length, "_repeats").withColumn("text", text).select(docs.columns)


def repeated_passages_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What 400-byte repeats take out of each of the ``documents``, and a digest of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    removed = F.aggregate("repeats", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return repeated_passages(docs).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2(cut("text", "repeats.start", "repeats.end"), 256).alias("kept_sha256"),
    )
