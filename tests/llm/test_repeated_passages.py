"""Repeated passages equal those of a brute-force search over all strings."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from hintlab.llm.bytehash import powers, text_slices
from hintlab.llm.repeated_passages import SLICE, anchors, remove_repeats, repeated_passages, suffix_runs
from hintlab.llm.sorted_runs import common_prefix, front_code, merge_runs


@given(st.lists(st.lists(st.text("ab", max_size=9).map(str.encode), max_size=8), min_size=1, max_size=6))
def test_merge_is_a_sort(runs):
    merged = list(merge_runs([front_code(sorted(run)) for run in runs]))
    assert [text for _, _, text in merged] == sorted(text for run in runs for text in run)
    for (_, _, a), (_, shared, b) in zip(merged, merged[1:]):
        assert shared == common_prefix(a, b)


def test_anchors_take_little_memory():
    text = random.Random(5).randbytes(SLICE // 2).hex()
    [texts] = text_slices(pa.array([text]), SLICE)
    powers(len(text) + 1)  # kept from one slice to the next
    tracemalloc.start()
    places, _ = anchors(texts, 250)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(places) > len(text) // 250 and peak < 32 << 20


def brute_force(texts, length):
    texts = [(text or "").encode() for text in texts]
    seen = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    for text in texts:
        hit = [False] * (len(text) + 1)
        for k in range(len(text) - length + 1):
            if seen[text[k : k + length]] > 1:
                hit[k : k + length] = [True] * length
        edges = [k for k in range(len(text) + 1) if hit[k] != (k > 0 and hit[k - 1])]
        yield list(zip(edges[::2], edges[1::2]))


def made_up_texts():
    """Invented texts with shared passages of many lengths, loops and copies."""
    rnd = random.Random(7)
    passages = ["".join(rnd.choices("abcdefgé \n", k=rnd.randint(20, 120))) for _ in range(12)]
    texts = [None, "", "short", "ab" * 100, "b" + "ab" * 30, "x" * 90]
    for _ in range(60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            passage = rnd.choice(passages)
            cut = rnd.randrange(len(passage))
            parts += ["".join(rnd.choices("hijk", k=rnd.randint(0, 60))), rnd.choice([passage, passage[cut:], passage[:cut]])]
        texts.append("".join(parts))
    return texts + texts[-3:]


def test_spans_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(k, t, k, 0) for k, t in enumerate(texts)], "doc_id long, text string, row long, head int")
    for length in (40, 57):
        got = {r.doc_id: [tuple(x) for x in r.repeats] for r in repeated_passages(docs.repartition(5), length).collect()}
        assert got == dict(enumerate(brute_force(texts, length)))


def test_removal_keeps_rows_and_columns(spark):
    rows = [(1, "é" * 30, "a"), (1, "é" * 30, "a"), (None, "b", None), (3, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    got = remove_repeats(docs, 40)
    assert got.columns == docs.columns
    assert sorted(map(str, got.collect())) == sorted(
        f"Row(doc_id={i}, text={t!r}, repeats={r!r})" for i, t, r in [(1, "", "a"), (1, "", "a"), (None, "b", None), (3, None, "c")]
    )
    assert remove_repeats(docs.limit(0), 40).count() == 0


class OneTask:
    """Gives its batches to a function as a task of ``mapInArrow`` does."""

    def __init__(self, *batches):
        self.batches = batches

    def mapInArrow(self, run, schema):
        return run(iter(self.batches))


def test_a_run_takes_less_memory_than_its_suffixes():
    rnd = random.Random(3)  # made-up text
    texts = ["".join(rnd.choices("abcdefgh ", k=4000)) for _ in range(1000)]
    places = list(range(0, 3800, 80))
    batch = pa.record_batch(
        {"row": list(range(len(texts))), "text": texts, "places": pa.array([places] * len(texts), pa.list_(pa.int32()))}
    )
    powers(1 << 20)  # made once for a worker
    tracemalloc.start()
    found = sum(len(x["shared"][0]) for x in suffix_runs(OneTask(batch), 400, 16))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == len(texts) * len(places)
    assert peak < 400 * found, f"{peak:,} bytes for {found:,} suffixes of up to 650 bytes"
