"""Benchmark hits equal those of a brute-force search for every phrase."""

from __future__ import annotations

import random
import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from hintlab.llm import decontamination as dc
from hintlab.llm.fm_index import FMIndex

WORD = "[^\x00-\x2f\x3a-\x60\x7b-\x7f]+"


@given(st.lists(st.integers(1, 4), max_size=40), st.lists(st.integers(1, 5), min_size=1, max_size=4))
def test_index_finds_every_place(sequence, phrase):
    index = FMIndex(np.array(sequence, np.int64))
    low, high = index.search(np.array([[-1] * (4 - len(phrase)) + phrase]))
    places = sorted(index.locate(np.arange(low[0], high[0])).tolist())
    assert places == [k for k in range(len(sequence)) if sequence[k : k + len(phrase)] == phrase]


@given(st.lists(st.integers(-1, 2), min_size=1, max_size=40), st.integers(1, 11))
def test_equal_windows_have_equal_numbers(values, width):
    numbers = dc.equal_windows(np.array(values), width)
    windows = [tuple(values[k : k + width]) for k in range(len(values) - width + 1)]
    assert len(set(windows)) == len(set(numbers[: len(windows)])) == len(set(zip(windows, numbers)))


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, width):
    for doc, text in docs:
        own, hit, names = words(text), set(), set()
        for item, passage in items:
            other = words(passage)
            for k in range(max(len(other) - width, 0) + 1 if other else 0):
                window = other[k : k + width]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit.update(range(at, at + len(window)))
                        names.add(str(item))
        yield doc, len(own), sorted(hit), sorted(names)


def made_up_tables():
    """Invented documents that quote invented items in whole, in part and not at all."""
    rnd = random.Random(3)
    items = [(k, " ".join(rnd.choices("Ab cd é1 f-g h".split(), k=rnd.randint(3, 30)))) for k in range(9)]
    items += [(10, "lone"), (11, None), (12, "..."), (13, "two Words"), (1, items[1][1])]
    docs = [(0, None), (1, ""), (2, "lone"), (3, "x lone, two words LONE"), (4, "?!")]
    for k in range(5, 60):
        parts = []
        for _ in range(rnd.randint(1, 5)):
            quote = (rnd.choice(items)[1] or "").split()
            cut = rnd.randint(0, len(quote))
            parts += rnd.choices(["ab", "zz", "--", "cd"], k=rnd.randint(0, 4)) + quote[cut // 2 : cut]
        docs.append((k, " ".join(parts)))
    return docs, items


def test_hits_equal_brute_force(spark, monkeypatch):
    docs, items = made_up_tables()
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    want = list(brute_force(docs, items, 6))
    for block_bytes in (dc.BLOCK_BYTES, 200):  # the second one takes several passes
        monkeypatch.setattr(dc, "BLOCK_BYTES", block_bytes)
        rows = dc.benchmark_hits(*frames, width=6).collect()
        got = [(r.doc_id, r.n_words, [w for x in r.hits for w in range(x.first, x.last + 1)], r["items"]) for r in rows]
        assert sorted(got) == want
        text = dict(docs)
        for r in rows:
            for x in r.hits:
                assert words(text[r.doc_id].encode()[x.start : x.end].decode()) == words(text[r.doc_id])[x.first : x.last + 1]


def test_removal_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "b c", None), (2, None, "y")], "doc_id long, text string, hits string")
    items = spark.createDataFrame([("i", "B c")], "item_id string, text string")
    got = dc.remove_benchmark(docs, items)
    assert got.columns == docs.columns
    assert sorted(r.text or "-" for r in got.collect()) == ["-", "-", "a  d", "a  d"]
    assert sorted(r.text or "-" for r in dc.remove_benchmark(docs, items.limit(0)).collect()) == sorted(["a b c d", "a b c d", "b c", "-"])
    assert dc.remove_benchmark(docs.limit(0), items).count() == 0
