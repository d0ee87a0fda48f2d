"""Find benchmark items inside documents, also where a few characters were changed.

A text within k edits of an item must hold at least one of any k + 1 pieces of
the item unchanged.  So every item is cut into k + 1 pieces, all pieces are
looked up in one pass over each document, and the place around a hit is checked
with Myers' bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from roadlens.llm.batches import broadcast_if_small, id_and_text

# One edit is allowed for so many characters of an item.
CHARACTERS_PER_EDIT = 20
# Characters of benchmark text that are looked up in one pass over the documents.
BLOCK_CHARACTERS = 4 << 20

_PUNCTUATION = bytes(32 if i < 128 and not chr(i).isalnum() else i for i in range(256))


def plain(text: str | None) -> str:
    """Lower case, with every run of ASCII punctuation and white space as one space."""
    return b" ".join((text or "").lower().encode("utf-8", "replace").translate(_PUNCTUATION).split()).decode()


def best_match(pattern: str, text: str, budget: int) -> tuple[int, int] | None:
    """End and number of edits of the best occurrence of ``pattern`` in ``text``; None beyond the budget.

    Myers' algorithm: one big integer holds a column of the edit distance table
    as differences, so each character of the text takes a few operations.
    """
    m = len(pattern)
    full, top = (1 << m) - 1, 1 << (m - 1)
    where: dict[str, int] = {}
    for i, c in enumerate(pattern):
        where[c] = where.get(c, 0) | 1 << i
    plus, minus, edits = full, 0, m
    best = (budget + 1, 0)
    for end, c in enumerate(text, 1):
        equal = where.get(c, 0)
        cross = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | (full & ~(cross | plus)), plus & cross
        edits += bool(up & top) - bool(down & top)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = down | (full & ~((equal | minus) | up)), up & (equal | minus)
        best = min(best, (edits, end))
    return (best[1], best[0]) if best[0] <= budget else None


class Passages:
    """Benchmark items prepared for the search."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items = items
        self.pieces = ahocorasick.Automaton()
        for index, (_, text) in enumerate(items):
            n = len(text) // CHARACTERS_PER_EDIT + 1
            cuts = [len(text) * k // n for k in range(n + 1)]
            for a, b in zip(cuts, cuts[1:]):
                self.pieces.add_word(text[a:b], [*self.pieces.get(text[a:b], []), (index, b)])
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and edits of each occurrence in a plain text."""
        tried: set[tuple[int, int]] = set()
        found: dict[tuple[int, int], tuple[int, int]] = {}
        for last, hits in self.pieces.iter(text):
            for index, offset in hits:
                start = last + 1 - offset
                if (index, start) in tried:
                    continue
                tried.add((index, start))
                item_id, item = self.items[index]
                budget = len(item) // CHARACTERS_PER_EDIT
                low, high = max(0, start - budget), max(0, start + len(item) + budget)
                if match := best_match(item, text[low:high], budget):
                    end = low + match[0]
                    back = best_match(item[::-1], text[max(0, end - len(item) - budget):end][::-1], budget)
                    begin = end - back[0] if back else max(0, end - len(item))
                    # A short item must not be part of a longer word.
                    if (not begin or text[begin - 1] == " " or budget) and (end == len(text) or text[end] == " " or budget):
                        known = found.get((item_id, end))
                        found[item_id, end] = min(known, (match[1], begin)) if known else (match[1], begin)
        return [(item_id, begin, end, edits) for (item_id, end), (edits, begin) in found.items()]


def _search(batches: Iterator[pa.RecordBatch], items: list[tuple[int, str]]) -> Iterator[pa.RecordBatch]:
    passages = Passages(items)
    for batch in batches:
        rows = [(doc_id, *match) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"))
                for match in passages.find(plain(text.as_py()))]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(5)],
                                         names=["doc_id", "item_id", "start", "end", "edits"])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    block: list[tuple[int, str]] = []
    size = 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        text = plain(row["text"])
        if text and row["item_id"] is not None:
            if block and size + len(text) > BLOCK_CHARACTERS:
                yield block
                block, size = [], 0
            block.append((row["item_id"], text))
            size += len(text)
    if block:
        yield block


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark item in a document, with at most one edit per 20 characters.

    Case, punctuation and white space do not count.  Returns ``doc_id``,
    ``item_id``, ``start`` and ``end`` (characters of the plain text) and
    ``edits``.  Null and empty texts, on either side, match nothing; rows
    without an id and other columns are ignored.  The benchmark is searched in blocks of bounded size,
    each in one pass over the documents and without a shuffle.
    """
    texts = id_and_text(docs)
    schema = "doc_id long, item_id long, start long, end long, edits long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _blocks(benchmark):
        found = found.union(texts.mapInArrow(partial(_search, items=items), schema))
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaked = broadcast_if_small(benchmark_passages(docs, benchmark).select("doc_id").distinct(), "leaked")
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def leaked_documents(spark, data_dir: str) -> DataFrame:
    """Items of the benchmark table found in the documents table."""
    read = spark.read.parquet
    return benchmark_passages(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/benchmark.parquet"))
