"""Hard negatives for contrastive training: rows of another label that score close to a positive.

Anchors meet all rows in blocks, and a block passes on only the rows that can still count.
What it passes on is shuffled by anchor and sorted within partitions by descending score
and id. One pass over the sorted rows opens a window at each positive and gives it the
first negatives that fall into the window, so an anchor's rows are never held together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hintlab.llm.tables import saved

#: Anchors and rows that meet in one task, and scores held there at once.
ANCHORS, ROWS, SCORES = 8192, 32768, 1 << 22
#: Positives of an anchor, and negatives of a positive.
POSITIVES, NEGATIVES = 5, 3
#: A negative scores between these percentages of the positive's score.
LOW, HIGH = 50, 95
#: Vectors are compared as whole numbers of this part of 1.
SCALE = 256
NOTHING = np.iinfo(np.int64).min


def usable_rows(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector without NULL or infinite components."""
    finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    return vectors.select("vec_id", "label", "embedding").where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)


def in_blocks(rows: DataFrame, anchors: DataFrame, n_rows: int, n_anchors: int) -> DataFrame:
    """Every block of ``anchors`` beside every block of ``rows``, as groups ``(i, j)``."""
    down, across = -(-n_anchors // ANCHORS), -(-n_rows // ROWS)

    def block(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    windows = [] if "windows" in anchors.columns else [F.lit(None).cast("array<long>").alias("windows")]
    left = anchors.select("*", *windows, F.lit(True).alias("anchor"), block(down).alias("i"), every(across).alias("j"))
    right = rows.select("*", F.lit(None).cast("array<long>").alias("windows"), F.lit(False).alias("anchor"), every(down).alias("i"), block(across).alias("j"))
    return left.unionByName(right)


def unpack(group: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids, labels and whole-number vectors of a group in order of id, one row for each id."""
    group = group.combine_chunks().sort_by("vec_id")
    ids, labels = group["vec_id"].to_numpy(), group["label"].to_numpy()
    sizes = group["embedding"].combine_chunks().value_lengths().to_numpy().astype(np.int64)
    row = np.repeat(np.arange(len(ids)), sizes)
    vectors = np.zeros((len(ids), sizes.max(initial=0)))
    vectors[row, np.arange(len(row)) - np.repeat(sizes.cumsum() - sizes, sizes)] = group["embedding"].combine_chunks().flatten().to_numpy()
    vectors = np.floor(SCALE * vectors)
    if (ids[1:] == ids[:-1]).any():
        order = np.lexsort((*vectors.T[::-1], labels, ids))
        order = order[np.diff(ids[order], prepend=ids[0] - 1) != 0]
        ids, labels, vectors, group = ids[order], labels[order], vectors[order], group.take(pa.array(order))
    return ids, labels, vectors, group


class Scores(NamedTuple):
    """Some anchors against all rows of a group: a line for each anchor, a column for each row."""

    anchors: np.ndarray
    ids: np.ndarray
    values: np.ndarray
    same_label: np.ndarray
    windows: pa.ChunkedArray


def score_blocks(group: pa.Table) -> Iterator[Scores]:
    anchor_ids, anchor_labels, anchors, left = unpack(group.filter(group["anchor"]))
    ids, labels, rows, _ = unpack(group.filter(pc.invert(group["anchor"])))
    width = min(anchors.shape[1], rows.shape[1])  # what one vector lacks counts as 0
    anchors, rows = anchors[:, :width], rows[:, :width]
    if width * np.abs(anchors).max(initial=0) * np.abs(rows).max(initial=0) >= 2**53:
        anchors, rows = anchors.astype(np.int64), rows.astype(np.int64)  # slower, but exact
    step = max(SCORES // max(len(ids), 1), 1)
    for at in range(0, len(anchor_ids) if len(ids) else 0, step):
        some = slice(at, at + step)
        scores = (anchors[some] @ rows.T).astype(np.int64)
        yield Scores(anchor_ids[some], ids, scores, anchor_labels[some, None] == labels, left["windows"][some])


def take_first(scores: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Line and column of each line's highest scores, the first of equal ones first; clears them."""
    line = np.arange(len(scores))
    for _ in range(count):
        best = scores.argmax(1)
        found = scores[line, best] != NOTHING
        yield line[found], best[found]
        scores[line, best] = NOTHING


def chosen(found: Iterator[tuple[Scores, np.ndarray, np.ndarray]], positive: bool) -> pa.Table:
    """The scores at the given lines and columns as rows to shuffle."""
    parts = [(s.anchors[line], s.values[line, column], s.ids[column]) for s, line, column in found]
    anchor, score, other = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*parts)) if parts else np.zeros((3, 0), np.int64)
    return pa.table({"anchor_id": anchor, "score": score, "other_id": other, "positive": np.full(len(anchor), positive)})


def best_positives(group: pa.Table) -> pa.Table:
    def find() -> Iterator[tuple[Scores, np.ndarray, np.ndarray]]:
        for s in score_blocks(group):
            others = s.same_label & (s.anchors[:, None] != s.ids)
            for line, column in take_first(np.where(others, s.values, NOTHING), POSITIVES):
                yield s, line, column

    return chosen(find(), True)


def best_negatives(group: pa.Table) -> pa.Table:
    def find() -> Iterator[tuple[Scores, np.ndarray, np.ndarray]]:
        for s in score_blocks(group):
            kept = np.zeros(s.values.shape, bool)
            windows = s.windows.to_pylist()
            for k in range(POSITIVES):
                # An anchor with fewer positives repeats its last window.
                score = np.array([x[min(k, len(x) - 1)] for x in windows])[:, None]
                fits = ~s.same_label & (LOW * score <= 100 * s.values) & (100 * s.values <= HIGH * score)
                for at in take_first(np.where(fits, s.values, NOTHING), NEGATIVES):
                    kept[at] = True
            yield s, *np.nonzero(kept)

    return chosen(find(), False)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """The first negatives of each positive of every row that ``is_anchor`` selects.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``. A score is the inner product of
    two vectors whose components are first multiplied by ``SCALE`` and rounded down; it must
    stay below 10**16. Positives are the ``POSITIVES`` highest-scoring other rows of the anchor's
    label; a positive's negatives are the ``NEGATIVES`` highest-scoring rows of other labels
    that reach ``LOW`` to ``HIGH`` percent of its score. Smaller ids go first among equal
    scores. Rows with a missing id, label or component take no part, and missing ends of
    vectors count as zeros. Of rows that share an id, the one of the smallest label and
    vector counts. Other columns are ignored; an empty table gives an empty result.
    """
    rows = saved(usable_rows(vectors), "vectors")
    anchors = rows.where(is_anchor)
    n_rows, n_anchors = rows.count(), anchors.count()
    kind = dict(rows.dtypes)["vec_id"]
    schema = f"anchor_id {kind}, score long, other_id {kind}, positive boolean"
    if not n_anchors:
        anchors, n_anchors = rows.limit(0), 1

    blocks = in_blocks(rows, anchors, max(n_rows, 1), n_anchors)
    best_first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "other_id")
    positives = blocks.groupBy("i", "j").applyInArrow(best_positives, schema)
    positives = saved(positives.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= POSITIVES).drop("rank"), "positives")
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list("score").alias("windows"))
    blocks = in_blocks(rows, anchors.join(windows, "vec_id"), max(n_rows, 1), n_anchors)
    negatives = blocks.groupBy("i", "j").applyInArrow(best_negatives, schema)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, windows = None, []  # open windows: positive, its score, negatives so far
        for batch in batches:
            out = []
            for anchor, score, other, positive in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor != current:
                    current, windows = anchor, []
                if positive:
                    windows.append([other, score, 0])
                    continue
                for window in windows:
                    if window[2] < NEGATIVES and LOW * window[1] <= 100 * score <= HIGH * window[1]:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], other, window[1], score))
            yield pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in out], schema=result)

    id_type = rows.select("vec_id").limit(0).toArrow().schema.field(0).type
    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = pa.schema(zip(names, [id_type, id_type, pa.int32(), id_type, pa.int64(), pa.int64()]))
    # At equal scores the positive goes first, so that its window is open in time.
    key = ["anchor_id", F.desc("score"), F.desc("positive"), "other_id"]
    return (
        positives.union(negatives)
        .repartition("anchor_id")
        .sortWithinPartitions(*key)
        .mapInArrow(pick, f"anchor_id {kind}, positive_id {kind}, rank int, negative_id {kind}, positive_score long, negative_score long")
    )
