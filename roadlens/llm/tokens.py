"""Byte-level BPE token ids of whole documents, and documents cut into pieces of bounded length."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlens.llm.batches import text_slices

# The rank file of the default tokenizer, and the pattern that splits a text before merging.
TOKENIZER = "byte_bpe_50k"
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"


def read_ranks(folder: str | None = None, name: str = TOKENIZER) -> bytes:
    """The rank file of a tokenizer; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.tiktoken"), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines())}
    return tiktoken.Encoding(TOKENIZER, pat_str=SPLIT, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(ranks: bytes, text: str | None) -> np.ndarray:
    """The ids of one text as unsigned 32-bit integers; the end-of-text marker inside a text gets its own id."""
    return encoding(ranks).encode_to_numpy(text or "", allowed_special="all").astype("<u4")


def _count(batches: Iterator[pa.RecordBatch], ranks: bytes) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [len(token_ids(ranks, t.as_py())) for t in batch.column("text")]
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, "tokens", pa.array(counts, pa.int64()))


def count_tokens(texts: DataFrame, ranks: bytes) -> DataFrame:
    """Replace the column ``text`` by ``tokens``, its number of tokens (0 for null); other columns are kept."""
    schema = StructType([StructField("tokens", LongType()) if f.name == "text" else f for f in texts.schema])
    return texts.mapInArrow(partial(_count, ranks=ranks), schema)


_PIECES = "doc_id long, piece int, start long, length long, ids binary"


def _cut(batches: Iterator[pa.RecordBatch], ranks: bytes, capacity: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids = np.append(token_ids(ranks, text.as_py()), np.uint32(0))
            cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
        columns = zip(*rows)
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                         names=["doc_id", "piece", "start", "length", "ids"])


def document_pieces(docs: DataFrame, ranks: bytes, capacity: int) -> DataFrame:
    """Cut every document into pieces of at most ``capacity`` tokens.

    A document's tokens are its ids followed by id 0, so an empty or null text
    has one token.  Only documents above the capacity are cut; their first piece
    takes the remainder and the others are full.  Returns ``doc_id``, ``piece``
    (from 0), ``start`` (tokens of the document before the piece), ``length`` and
    ``ids`` (little-endian unsigned 32-bit integers).
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(partial(_cut, ranks=ranks, capacity=capacity), _PIECES)
