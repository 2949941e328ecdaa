"""Counts and scores equal those of a plain model over all documents."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from hintlab.llm import language_model as lm


def tokens(text):
    return re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def plain_scores(rows):
    words, pairs, after = Counter(), Counter(), Counter()
    for _, text, train in rows:
        own = tokens(text)
        if train:
            words.update(own)
            pairs.update(zip([None, *own], own))
    after.update(a for a, _ in pairs)
    n, v, fan = sum(words.values()), len(words), Counter(pairs.values())
    d = min(max(fan[1] / max(fan[1] + 2 * fan[2], 1), 0.1), 0.9)
    for doc, text, _ in rows:
        own = tokens(text)
        single = {w: (words[w] + 1) / (n + v + 1) for w in own}
        score = 0.0
        for a, b in zip([None, *own], own):
            back = d * after[a] / words[a] if words[a] else 1
            score += math.log10(max(pairs[a, b] - d, 0) / max(words[a], 1) + back * single[b])
        base = sum(math.log10(single[w]) for w in own)
        yield doc, len(own), sum(words[w] > 0 for w in own), n, pytest.approx(base), pytest.approx(score)


def made_up_rows():
    rnd = random.Random(11)
    rows = [(0, None, True), (1, "", False), (2, "A a a", True), (3, "unseen", False)]
    for k in range(4, 80):
        rows.append((k, " ".join(rnd.choices("a b c D é\tf gg h".split(" "), k=rnd.randint(0, 40))), rnd.random() < 0.7))
    return rows


def test_scores_equal_a_plain_model(spark, monkeypatch):
    monkeypatch.setattr(lm, "BLOCK_WORDS", 100)  # many small blocks
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "z") for r in rows], "doc_id long, text string, train boolean, block string")
    got = sorted(tuple(r) for r in lm.language_model_scores(docs).drop("train").collect())
    assert got == list(plain_scores(rows))


def test_no_training_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b", None), (None, "c", False)], "doc_id long, text string, train boolean")
    rows = lm.language_model_scores(docs).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, r.score) for r in rows) == [(2, 0, 0, 0.0), (3, 0, 0, 0.0)]
    assert lm.language_model_scores(docs.limit(0)).count() == 0
