"""Exact token counts of whole documents, however long.

A tokenizer needs many times a text's size in memory, so long texts are encoded in
chunks that overlap. A chunk that begins inside a word gives wrong tokens at first and
falls into step later. The splitting pattern of a byte-level tokenizer never looks back:
once two neighbouring chunks both begin a word at the same place, all that follows is
equal, and the counts are spliced there. If an overlap holds no such place, it is widened.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Characters of a chunk, and of its overlap with the next one.
CHUNK, OVERLAP = 1 << 15, 256
#: Characters beyond a word that can still change where it ends ("'re" against "'r").
LOOKAHEAD = 3
#: Bytes of short texts that are encoded together.
BATCH = 1 << 19


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> tuple[Tokenizer, int | None]:
    """The tokenizer, and how far before a chunk's end its words are final.

    The distance is None if texts can't be cut, since words may depend on earlier text.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task a core
    with open(path, encoding="utf-8") as file:
        text = file.read()
    config = json.loads(text)
    splitter = config.get("pre_tokenizer") or {}
    added = [token["content"] for token in config.get("added_tokens", [])]
    plain = not any(token["lstrip"] or token["rstrip"] for token in config.get("added_tokens", []))
    cuttable = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
    margin = max(map(len, added), default=0) + LOOKAHEAD
    return Tokenizer.from_str(text), margin if cuttable and plain and not config.get("normalizer") else None


class Words(NamedTuple):
    """Where the words of a chunk begin, the tokens before each of them, and all its tokens."""

    starts: np.ndarray
    before: np.ndarray
    tokens: int


def encode_chunk(tokenizer: Tokenizer, text: str, start: int, end: int) -> Words:
    found = tokenizer.encode(text[start:end], add_special_tokens=False)
    first = np.flatnonzero(np.diff(np.array(found.word_ids, np.int64), prepend=-1))
    return Words(np.array(found.offsets, np.int64).reshape(-1, 2)[first, 0] + start, first, len(found))


def count_in_chunks(tokenizer: Tokenizer, margin: int, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """The tokens of ``text``, encoding little more than ``chunk`` characters at a time.

    Only a word longer than that is encoded in one piece, as the tokenizer requires.
    """
    total, counted = 0, 0  # counted: tokens of the current chunk that ``total`` holds already
    start, end, width = 0, min(chunk + overlap, len(text)), overlap
    here = encode_chunk(tokenizer, text, start, end)
    while end < len(text):
        seam = end - width
        following = min(seam + max(chunk, 2 * width) + overlap, len(text))
        after = encode_chunk(tokenizer, text, seam, following)
        common = np.intersect1d(here.starts[here.starts <= end - margin], after.starts)
        if len(common):
            start = int(common[0])
            total += int(here.before[np.searchsorted(here.starts, start)]) - counted
            counted = int(after.before[np.searchsorted(after.starts, start)])
            here, end, width = after, following, overlap
        else:
            width *= 2
            end, counted = min(seam + width, len(text)), 0
            here = encode_chunk(tokenizer, text, start, end)
    return total + here.tokens - counted


def slices(lengths: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Cuts rows into runs of about ``most`` bytes, of one row at least."""
    ends = np.concatenate(([0], lengths.cumsum()))
    first = 0
    while first < len(lengths):
        last = max(int(np.searchsorted(ends, ends[first] + most, "right")) - 1, first + 1)
        yield first, last
        first = last


def token_counts(docs: DataFrame, tokenizer_path: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs``, as the ``tokenizers`` library counts them.

    ``tokenizer_path`` names the tokenizer's JSON file on every executor. No begin, end or
    other special token is added; one that a text spells out counts as one token. NULL
    counts as empty text, with 0 tokens. Repeated rows and rows without an id are counted
    one by one; other columns are ignored. Each row is a task's own work, so nothing is
    shuffled. Tokenizers that normalise texts or strip white space get each text whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, margin = load_tokenizer(tokenizer_path)
        for batch in batches:
            texts = batch.column("text").fill_null("")
            lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
            counts: list[int] = []
            for first, last in slices(lengths, BATCH):
                some = texts.slice(first, last - first).to_pylist()
                long = [margin is not None and len(text) > chunk + overlap for text in some]
                whole = iter(tokenizer.encode_batch_fast([text for text, cut in zip(some, long) if not cut], add_special_tokens=False))
                counts += [count_in_chunks(tokenizer, margin, text, chunk, overlap) if cut else len(next(whole)) for text, cut in zip(some, long)]
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": lengths, "n_tokens": pa.array(counts, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_tokens long")


def token_count_report(spark: SparkSession, sf_dir: str, limit: int = 1024) -> DataFrame:
    """Token counts of the ``documents`` table, and which texts exceed a context of ``limit`` tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
