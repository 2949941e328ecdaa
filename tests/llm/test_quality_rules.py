"""Text statistics equal plain counting, and the chosen cutoffs keep their promise."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from hintlab.llm import quality_rules as qr


def plain_statistics(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {k + i for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for i in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    symbols = sum(text.count(x) for x in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counting(spark):
    rnd = random.Random(9)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "x\x0by\x1cz é é 𝄞", "a\n\na\n a\na", "<b>|#"]
    texts += ["".join(rnd.choices(["a ", "b ", "c\n", "dé ", "$", "\t"], k=rnd.randint(1, 80))) for _ in range(150)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in qr.text_statistics(docs, "doc_id").collect():
        got = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words
        assert got == plain_statistics(texts[r.doc_id]), repr(texts[r.doc_id])


def test_binomial_tail_is_exact(spark):
    cases = [(10, 0), (10, 3), (500, 7), (40_000, 90)]
    rows = spark.createDataFrame(cases, "n long, k long")
    got = rows.select("n", "k", qr.binomial_tail(rows.n, rows.k, 0.01).alias("p")).collect()
    for n, k, p in got:
        want = sum(math.comb(n, i) * 0.01**i * 0.99 ** (n - i) for i in range(k + 1)) if n < 1000 else None
        assert want is None or math.isclose(p, want, rel_tol=1e-9)
        assert 0 < p < 1


def made_up_rows():
    """Invented prose in two languages; a third of it carries symbols after each word."""
    rnd = random.Random(4)
    for k in range(9000):
        mark = "$$" if k % 3 == 0 else ""
        words = ["".join(rnd.choices("abcdefgh", k=5)) + mark for _ in range(60)]
        yield k, " ".join(words), ["en", None][k % 2], int(not mark)


def test_few_good_documents_are_rejected(spark):
    rows = list(made_up_rows())
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, quality int")
    kept = {r.doc_id: r.kept for r in qr.apply_quality_rules(docs, labels).collect()}
    good = [kept[k] for k, _, _, quality in rows if quality]
    assert sum(good) >= 0.99 * len(good)
    assert not any(kept[k] for k, _, _, quality in rows if not quality)
    # Without labels no cutoff is safe, so only the fixed limits reject.
    assert qr.apply_quality_rules(docs, labels.limit(0)).where("kept").count() == len(rows)
    assert qr.apply_quality_rules(docs.limit(0), labels).count() == 0
