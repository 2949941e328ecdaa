"""Near-duplicate groups equal those of a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

import pyarrow as pa

from hintlab.llm import near_duplicates as nd
from hintlab.llm.bytehash import text_slices


def brute_force(rows, width, percent):
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        last = max(len(words) - width + 1, 1)
        sets.append({tuple(words[k : k + width]) for k in range(last)} if words else set())
    label = {doc: doc for doc, _ in rows}
    for _ in rows:
        for (a, _), x in zip(rows, sets):
            for (b, _), y in zip(rows, sets):
                if x & y and 100 * len(x & y) >= percent * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    return {(doc, len(s), label[doc], label[doc] == doc) for (doc, _), s in zip(rows, sets)}


def made_up_rows():
    """Invented documents: copies, edited copies in chains, odd and empty texts."""
    rnd = random.Random(5)

    def word():
        return "".join(rnd.choices("abcdeé", k=4))

    texts = [None, "", " \t\n", "one", "One", "two words", "x " * 500]
    for _ in range(12):
        words = [word() for _ in range(rnd.randint(30, 120))]
        for _ in range(6):
            texts.append(" ".join(words))
            words[rnd.randrange(len(words))] = word()
    texts.append(texts[20].upper())
    rnd.shuffle(texts)
    return [(3 * k, text) for k, text in enumerate(texts)]


def found(spark, rows, **options):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, part string, component long")
    return [tuple(r) for r in nd.near_duplicates(docs, **options).collect()]


def test_groups_equal_brute_force(spark, monkeypatch):
    rows = made_up_rows()
    got = found(spark, rows, width=4)
    assert len(got) == len(rows)
    assert set(got) == brute_force(rows, 4, 80)
    monkeypatch.setattr(nd, "BLOCK", 3)  # many blocks per cluster give the same groups
    assert set(found(spark, rows, width=4)) == set(got)


def test_empty_table_and_missing_ids(spark):
    assert found(spark, []) == []
    assert set(found(spark, [(None, "a b c d e f"), (None, None), (4, "a b c d e f")])) == {
        (None, 2, 4, False),
        (None, 0, None, True),
        (4, 2, 4, True),
    }


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    rnd = random.Random(8)
    words = ["".join(rnd.choices("abcé", k=rnd.choice((1, 2, 3, 200)))) for _ in range(2000)]
    for text in (" ".join(words), "x" * 3000, "x" * 3000 + " y", "  ".join(words[:300]) + " " * 500):
        column = pa.array([text])
        whole, pieces = [], []
        for size, keys in ((1 << 20, whole), (100, pieces)):
            monkeypatch.setattr(nd, "PIECE", size)
            keys += [nd.shingle_sets(texts, width) for texts in text_slices(column) for width in (1, 4, 5)]
        assert all((a[0] == b[0]).all() and (a[1] == b[1]).all() for a, b in zip(whole, pieces, strict=True))
