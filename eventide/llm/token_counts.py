"""Counting the tokens of documents with a public tokenizer.

Texts are split where a single space stands between two visible characters.
A byte-level tokenizer never joins what stands on both sides of such a place,
so the counts of the pieces add up to the count of the whole text.  Each task
encodes only the pieces that it has not met before, in batches of even size in
bytes, and keeps lengths, never token ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventide.llm.tables import read_corpus

#: Pieces whose length a task remembers; longer pieces are encoded every time.
REMEMBERED = 400_000
LONGEST_REMEMBERED = 48
BATCH_BYTES = 1 << 22
_SAFE = re.compile(r"(?<=\S)(?= \S)")


def even_batches(texts: list[str | None], most: int = BATCH_BYTES) -> Iterator[tuple[int, int]]:
    """Bounds of consecutive runs of texts of about ``most`` characters each."""
    first = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            yield first, i + 1
            first, size = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


class PieceCounter:
    """Token counts of texts by their pieces between safe boundaries."""

    def __init__(self, tokenizer, remembered: int = REMEMBERED):
        self.tokenizer, self.remembered, self.known = tokenizer, remembered, {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(x) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str | None]) -> list[int]:
        split = [_SAFE.split(text) if text else [] for text in texts]
        new = {p for pieces in split for p in pieces} - self.known.keys()
        if len(self.known) + len(new) > self.remembered:
            self.known = {}
            new = {p for pieces in split for p in pieces}
        counts = self.known
        if new:
            new = list(new)
            counts.update(zip(new, self.lengths(new), strict=True))
        totals = [sum(map(counts.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del counts[piece]
        return totals


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 1024) -> DataFrame:
    """Size in bytes and in tokens of every text, and whether it exceeds ``limit`` tokens.

    ``tokenizer_file`` is a byte-level ``tokenizers`` JSON file; the driver
    reads it and ships it to the tasks.  No begin, end or padding tokens are
    added and nothing is truncated.  One row per input row: null and empty
    texts have no bytes and no tokens, repeated rows are counted each.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def count(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        counter = PieceCounter(Tokenizer.from_str(definition.value))
        for batch in batches:
            texts = batch.column(1).to_pylist()
            tokens = [n for a, b in even_batches(texts) for n in counter.count(texts[a:b])]
            sizes = pa.array([len(t.encode()) if t else 0 for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pa.array(tokens, pa.int64()), pa.array(np.array(tokens, dtype=np.int64) > limit)],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        count, f"`{id_col}` {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_corpus(spark, folder, "documents"), path)
