"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

A signature has 64 coordinates, each the smallest hash of the document's word
shingles under one hash function. Two documents agree on a coordinate with a
probability equal to the Jaccard similarity of their shingle sets, so a pair at
0.8 agrees on about 51. Documents are posted under their (coordinate, value)
keys, rarest first; a pair that agrees on ``MIN_MATCHES`` keys must meet within
the first ``COORDINATES - MIN_MATCHES + 1`` of them, and all other postings are
skipped. Pairs that agree often enough are confirmed on their full shingle sets.

A group of copies never becomes all its pairs. Equal shingle sets count as one
document. The others are first linked to the smallest document of each posting
list. Documents that this leaves outside their cluster's largest part are then
compared with the cluster in blocks, which return only what connects them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hintlab.llm.bytehash import U64, WORD_BYTES, Texts, Words, find_words, mix, text_slices
from hintlab.llm.components import connected_components
from hintlab.llm.tables import saved

COORDINATES = 64
#: A pair at similarity 0.8 agrees on fewer coordinates than this once in 200,000 times.
MIN_MATCHES = 36
#: Bytes of a long text that are hashed at once.
PIECE = 1 << 20
#: Documents of a cluster that are compared with as many others in one task.
BLOCK = 500

_LOW48 = U64((1 << 48) - 1)
_seeds = np.random.default_rng(64).integers(1, 2**63, (2, COORDINATES), dtype=np.uint64)
MULTIPLIERS, SHIFTS = _seeds[0] * U64(2) + U64(1), _seeds[1]


def shingle_keys(texts: Texts, width: int, whole: bool = True) -> tuple[np.ndarray, np.ndarray, Words]:
    """Each document's shingles as ``document << 48 | hash`` keys, the number of its words, and all words.

    Unless ``whole``, the text is a piece of a longer one, and fewer than ``width`` words make no shingle.
    """
    words = find_words(texts)
    counts = np.diff(words.first)
    doc = np.repeat(np.arange(len(counts), dtype=U64), counts)
    place = np.arange(len(words.hash)) - np.repeat(words.first[:-1], counts)
    left = np.repeat(counts, counts) - place
    shingle = np.zeros(len(words.hash), U64)
    padded = np.concatenate((words.hash, np.zeros(width, U64)))
    for k in range(width):
        shingle = mix(shingle + np.where(left > k, padded[k : k + len(shingle)], U64(k + 1)))
    keep = (left >= width) | (whole & (place == 0))
    return doc[keep] << U64(48) | shingle[keep] & _LOW48, counts, words


def next_space(data: np.ndarray, at: int) -> int:
    """The first white space from ``at`` on, or the end."""
    while at < len(data):
        found = np.flatnonzero(~WORD_BYTES[data[at : at + PIECE]])
        if len(found):
            return at + int(found[0])
        at += PIECE
    return len(data)


def long_text_keys(data: np.ndarray, width: int) -> np.ndarray:
    """The shingles of one long text, piece by piece; each piece repeats the last words before it."""
    found, start, end = [], 0, 0
    while end < len(data):
        end = next_space(data, end + PIECE)
        keys, _, words = shingle_keys(Texts(range(1), data[start:end], np.array([0, end - start])), width, whole=False)
        found.append(np.unique(keys))
        repeated = words.start[max(len(words.start) - width + 1, 0) :]
        start = start + int(repeated[0]) if len(repeated) else end
    return np.concatenate(found)


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct shingles as sorted ``document << 48 | hash`` keys.

    Also returns where each document's keys begin. A document of fewer than
    ``width`` words has its whole word sequence as its one shingle.
    """
    keys = long_text_keys(texts.data, width) if len(texts.data) > 2 * PIECE else np.zeros(0, U64)
    if not len(keys):
        keys = shingle_keys(texts, width)[0]
    keys = np.sort(keys)
    keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
    return keys, np.searchsorted(keys, np.arange(len(texts.rows) + 1, dtype=U64) << U64(48))


def signatures(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, n_shingles, set_key, coordinates)`` for every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column("text")):
                keys, first = shingle_sets(texts, width)
                size = np.diff(first)
                full = np.flatnonzero(size)
                hashes = mix(keys & _LOW48)
                posts = np.zeros((len(full), COORDINATES), np.int64)
                for k in range(COORDINATES if len(full) else 0):
                    least = np.minimum.reduceat((hashes * MULTIPLIERS[k] + SHIFTS[k]) >> U64(32), first[full])
                    posts[:, k] = (least << U64(6) | U64(k)).astype(np.int64)
                ends = np.where(size > 0, COORDINATES, 0).cumsum()
                own = (keys & _LOW48).tobytes()
                yield pa.record_batch(
                    {
                        "doc_id": batch.column("doc_id")[texts.rows.start : texts.rows.stop],
                        "n_shingles": pa.array(size.astype(np.int64)),
                        "set_key": pa.array(
                            [hashlib.blake2b(own[8 * a : 8 * b], digest_size=16).digest() for a, b in zip(first, first[1:])],
                            pa.binary(),
                        ),
                        "coordinates": pa.ListArray.from_arrays(
                            pa.array(np.concatenate(([0], ends)).astype(np.int32)), pa.array(posts.ravel())
                        ),
                    }
                )

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_shingles long, set_key binary, coordinates array<long>"
    )


def confirm(pairs: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The ``(a, b)`` of ``pairs`` whose full shingle sets are similar enough."""
    texts = docs.select("doc_id", "text")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 500):
                batch = whole.slice(at, 500)
                sets = []
                for side in ("text_a", "text_b"):
                    parts = [
                        (keys + (U64(texts.rows.start) << U64(48)), np.diff(first))
                        for texts in text_slices(batch.column(side))
                        for keys, first in [shingle_sets(texts, width)]
                    ]
                    sets.append([np.concatenate(x) for x in zip(*parts)])
                (keys_a, size_a), (keys_b, size_b) = sets
                shared = np.intersect1d(keys_a, keys_b, assume_unique=True)
                common = np.bincount((shared >> U64(48)).astype(np.int64), minlength=len(batch))
                linked = (common > 0) & (100 * common >= percent * (size_a + size_b - common))
                yield batch.select(["a", "b"]).filter(pa.array(linked))

    kind = dict(pairs.dtypes)["a"]
    return both.select("a", "b", "text_a", "text_b").mapInArrow(run, f"a {kind}, b {kind}")


def rare_postings(nodes: DataFrame) -> DataFrame:
    """``(key, doc)``: each document under the rarest of its keys that others share."""
    posts = nodes.select(F.col("doc_id").alias("doc"), F.explode("coordinates").alias("key"))
    shared = posts.groupBy("key").count().where("count > 1")
    common = posts.join(shared, "key")
    order = Window.partitionBy("doc").orderBy("count", "key")
    place = F.row_number().over(order) + COORDINATES - F.count("*").over(Window.partitionBy("doc"))
    return common.withColumn("place", place).where(
        F.col("place") <= COORDINATES - MIN_MATCHES + 1
    ).select("key", "doc")


def often_enough(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """The pairs that agree on at least ``MIN_MATCHES`` coordinates."""
    side = nodes.select("doc_id", "coordinates")
    return (
        pairs.join(side.toDF("a", "coordinates_a"), "a")
        .join(side.toDF("b", "coordinates_b"), "b")
        .where(F.size(F.array_intersect("coordinates_a", "coordinates_b")) >= MIN_MATCHES)
        .select("a", "b")
        .distinct()
    )


def compare_in_blocks(members: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Links that stars have missed inside clusters, as a few ``(a, b)`` per document.

    ``members(doc, cluster, part)``: every document outside its cluster's largest part
    is compared with the whole cluster. Blocks of ``BLOCK`` such documents meet blocks of the
    cluster, so a large cluster spreads over many tasks, its texts are copied once for each
    block of outsiders, and each block pair returns a spanning forest of its links.
    """
    sizes = members.groupBy("cluster", "part").count()
    main = sizes.groupBy("cluster").agg(F.max_by("part", F.struct("count", "part")).alias("main"), F.sum("count").alias("size"))
    open_ = main.join(sizes, "cluster").where("part != main").groupBy("cluster", "main", "size").agg(F.sum("count").alias("outside"))
    marked = members.join(open_, "cluster")

    def block(count: str) -> Column:
        return F.pmod(F.xxhash64("doc"), F.ceil(F.col(count) / BLOCK)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.ceil(F.col(count) / BLOCK).cast("int") - 1))

    rows = marked.where("part != main").select("doc", "cluster", block("outside").alias("i"), every("size").alias("j"), F.lit(True).alias("row"))
    columns = marked.select("doc", "cluster", every("outside").alias("i"), block("size").alias("j"), F.lit(False).alias("row"))
    texts = docs.select(F.col("doc_id").alias("doc"), "text")

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, row = group["doc"], group["row"].to_numpy()
        keys, sizes = [], []
        for slice_ in text_slices(group["text"]):
            own, first = shingle_sets(slice_, width)
            keys.append(own + (U64(slice_.rows.start) << U64(48)))
            sizes.append(np.diff(first))
        keys, sizes = np.concatenate(keys), np.concatenate(sizes)
        doc, shingle = (keys >> U64(48)).astype(np.int64), keys & _LOW48
        order = np.flatnonzero(~row[doc])
        order = order[np.argsort(shingle[order], kind="stable")]
        target, index = doc[order], shingle[order]
        first = np.searchsorted(doc, np.arange(len(row) + 1))
        label = np.arange(len(row))
        for k in np.flatnonzero(row):
            own = shingle[first[k] : first[k + 1]]
            low, high = np.searchsorted(index, own, "left"), np.searchsorted(index, own, "right")
            runs = high - low
            at = np.repeat(low - np.concatenate(([0], runs.cumsum()[:-1])), runs) + np.arange(runs.sum())
            common = np.bincount(target[at], minlength=len(row))
            near = np.flatnonzero((common > 0) & (100 * common >= percent * (sizes[k] + sizes - common)))
            if len(near):
                joined = np.unique(label[np.append(near, k)])
                label[np.isin(label, joined)] = joined[0]
        moved = np.flatnonzero(label != np.arange(len(row)))
        return pa.table({"a": ids.take(pa.array(moved)), "b": ids.take(pa.array(label[moved]))})

    kind = dict(members.dtypes)["doc"]
    return (
        rows.union(columns)
        .join(texts, "doc")
        .groupBy("cluster", "i", "j")
        .applyInArrow(run, f"a {kind}, b {kind}")
        .where("a != b")
    )


def agreeing_across(lists: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of a posting list that agree often enough, but lie in two clusters.

    ``lists(key, doc, cluster)``: lists longer than ``BLOCK`` are compared block by block.
    """
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    here = F.pmod(F.xxhash64("doc"), blocks).cast("int")
    rows = (
        lists.join(lists.groupBy("key").agg(F.count("*").alias("size")), "key")
        .select("key", "doc", "cluster", here.alias("here"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"))
        .withColumns({"i": F.least("here", "other"), "j": F.greatest("here", "other")})
        .join(nodes.select(F.col("doc_id").alias("doc"), "coordinates"), "doc")
    )

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, cluster = group["doc"], group["cluster"].to_numpy()
        values = group["coordinates"].combine_chunks().flatten().to_numpy().reshape(-1, COORDINATES)
        found = [
            (k, k + 1 + np.flatnonzero(((values[k + 1 :] == values[k]).sum(1) >= MIN_MATCHES) & (cluster[k + 1 :] != cluster[k])))
            for k in range(len(values))
        ]
        a = np.concatenate([np.full(len(near), k) for k, near in found])
        b = np.concatenate([near for _, near in found])
        return pa.table({"a": ids.take(pa.array(a)), "b": ids.take(pa.array(b))})

    kind = dict(lists.dtypes)["doc"]
    return rows.groupBy("key", "i", "j").applyInArrow(run, f"a {kind}, b {kind}").distinct()


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents whose shingle sets reach a Jaccard similarity of ``percent``.

    Returns ``(doc_id, n_shingles, component_id, kept)`` per row of ``docs``:
    ``component_id`` is the smallest id that links reach, and the row with that id
    is kept. Words are separated by ASCII white space and compare without regard to
    the case of A-Z. Documents without words (NULL or empty text) link to nothing.
    Rows that share an id count as versions of one document; a row without an id is
    kept unless an equal text has one. Other columns are ignored; an empty table gives
    an empty result.
    """
    every = saved(signatures(docs, width), "signatures")
    full = every.where("n_shingles > 0")
    leaders = full.groupBy("set_key").agg(F.min("doc_id").alias("leader")).where("leader IS NOT NULL")
    nodes = saved(
        full.join(leaders, "set_key")
        .where("doc_id = leader")
        .select("set_key", "doc_id", "coordinates")
        .dropDuplicates(["set_key"]),
        "leaders",
    )
    posts = saved(rare_postings(nodes), "postings")

    # Each document against the smallest one of every list it is in.
    pivots = posts.groupBy("key").agg(F.min("doc").alias("b"))
    stars = posts.join(pivots, "key").where("doc > b").select(F.col("doc").alias("a"), "b").distinct()
    stars = saved(often_enough(stars, nodes), "stars")
    links = saved(confirm(stars, docs, width, percent), "confirmed")

    # Alike by signature, but not linked through a smallest document.
    clusters = connected_components(stars).toDF("doc", "cluster")
    parts = connected_components(links).toDF("doc", "part")
    members = saved(
        clusters.join(parts, "doc", "left").withColumn("part", F.coalesce("part", "doc")), "members"
    )
    inside = compare_in_blocks(members, docs, width, percent)

    # In one list, but in no common cluster.
    lists = posts.join(clusters, "doc", "left").withColumn("cluster", F.coalesce("cluster", "doc"))
    ends = lists.groupBy("key").agg(F.min("cluster").alias("low"), F.max("cluster").alias("high"))
    lists = saved(lists.join(ends.where("low < high").select("key"), "key"), "unconnected")
    across = confirm(saved(agreeing_across(lists, nodes), "across"), docs, width, percent)
    labels = connected_components(links.union(inside).union(across))

    classes = nodes.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "set_key", F.coalesce("component", "doc_id").alias("class")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("class", "doc_id")).otherwise(F.col("doc_id"))
    return (
        every.drop("coordinates")
        .join(classes, "set_key", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group.

    Of rows that share an id one stays, and of rows without an id and with equal text.
    """
    gone = near_duplicates(docs).where("NOT kept").select("doc_id")
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text"))).orderBy(F.lit(0))
    left = docs.join(gone, "doc_id", "left_anti").withColumn("_nth", F.row_number().over(same))
    return left.where("_nth = 1").select(docs.columns)


def near_duplicate_documents(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table on shingles of four words."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), width=4)
