"""Chunked token counts equal those of whole texts."""

from __future__ import annotations

import os
import random

import pytest

from hintlab.llm import token_counts as tc


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    """Made-up texts whose words are easily cut at the wrong place."""
    rnd = random.Random(11)
    parts = ["we're", "they'll", "'", " ", "  ", "\n\n", "\t", "été", "日本語", "👩‍👩‍👧", "1234567", "<|endoftext|>", "<|end", "a" * 90, " " * 70, "...", "é", " ", "I've"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(1, 400))) for _ in range(60)]
    return [*texts, "x" * 5000, " " * 5000, "ab " * 3000, "<|endoftext|>" * 300, "'" * 3000, "é" * 3000]


@pytest.mark.parametrize("chunk,overlap", [(40, 1), (64, 20), (300, 64)])
def test_splices_are_exact(path, chunk, overlap):
    tokenizer, margin = tc.load_tokenizer(path)
    for text in odd_texts():
        assert tc.count_in_chunks(tokenizer, margin, text, chunk, overlap) == len(tokenizer.encode(text, add_special_tokens=False)), text[:200]


def test_every_row_is_counted(spark, path):
    texts = [None, "", " ", *odd_texts(), "twice", "twice"]
    rows = [(None if text == " " else k // 2, text, 7, "x") for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, n_tokens int, lengths string")
    got = tc.token_counts(docs, path, chunk=100, overlap=16).collect()
    whole = tc.load_tokenizer(path)[0].encode_batch([text or "" for text in texts], add_special_tokens=False)
    want = [(row[0], len((text or "").encode()), len(tokens)) for row, text, tokens in zip(rows, texts, whole)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert tc.token_counts(docs.limit(0), path).count() == 0


def test_texts_stay_whole_where_words_depend_on_earlier_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    assert tc.load_tokenizer(path)[1] is None


def test_documents_table(spark, small_dir, path):
    rows = tc.token_count_report(spark, small_dir).collect()
    tokenizer = tc.load_tokenizer(path)[0]
    texts = dict(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect())
    assert len(rows) == len(texts)
    for r in rows:
        n = len(tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False))
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((texts[r.doc_id] or "").encode()), n, n > 1024)
