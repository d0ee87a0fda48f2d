"""Passages that repeat across documents, found with a sparse suffix array.

A full suffix array holds every position of the corpus.  This one keeps only
minimisers: in each stretch of words as long as the shortest passage of interest,
the position whose short word run has the smallest hash.  The choice depends on
the words alone, so equal passages keep the same positions wherever they stand.

The kept suffixes are sorted over the cluster by their first words.  Equal ones
are then neighbours, and a suffix unlike both neighbours is dropped.  Around
those that remain, the match is extended to the left and right: every stretch of
words that contains the position is compared over its full length with all
other documents, and overlapping repeated stretches join into one passage.

Exact copies of a document need no search: all of their text is a repeat.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import broadcast_if_small, id_and_text, text_slices
from roadlens.llm.words import run_hashes, text_buffer, word_hashes, word_spans
from roadlens.session import materialize

# The shortest passage that counts, and the words by which suffixes are sorted.
PASSAGE_WORDS = 50
PREFIX_WORDS = 16


def _sliding(values: np.ndarray, n: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        values = pick(values[:-width], values[width:])
        width *= 2
    return pick(values[:len(values) - (n - width)], values[n - width:]) if n > width else values


def _minimisers(prefixes: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The smallest prefix of every window, and which prefixes are the smallest of one."""
    least = _sliding(prefixes, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    return least, _sliding(np.concatenate([edge, least, edge]), window, np.maximum) == prefixes


def _texts(batch: pa.RecordBatch, passage_words: int):
    """Row, words, first byte and end byte of each word, for texts that can hold a passage."""
    data, offsets = text_buffer(batch.column("text"))
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    for row, (a, b) in enumerate(zip(first[:-1], first[1:])):
        if b - a >= passage_words:
            yield row, words[a:b], starts[a:b] - offsets[row], ends[a:b] - offsets[row], data[offsets[row]:offsets[row + 1]]


def _suffixes(batches: Iterator[pa.RecordBatch], passage_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids, keys, docs = batch.column("doc_id").to_numpy(), [], []
        for row, words, *_ in _texts(batch, passage_words):
            prefixes = run_hashes(words, PREFIX_WORDS)
            kept = np.unique(prefixes[_minimisers(prefixes, passage_words - PREFIX_WORDS + 1)[1]])
            keys.append(kept)
            docs.append(np.full(len(kept), ids[row]))
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(docs))],
                                             names=["prefix", "doc_id"])


def _with_equal_neighbour(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition whose prefix equals the one before or after.

    The first and the last row stay too, as their neighbours may be in another partition.
    """
    rest = None
    first = True
    for batch in batches:
        if not batch.num_rows:
            continue
        if rest is not None:
            batch = pa.concat_batches([rest, batch])
        prefix = batch.column("prefix").to_numpy()
        same = prefix[1:] == prefix[:-1]
        keep = np.zeros(len(prefix), dtype=bool)
        keep[1:] |= same
        keep[:-1] |= same
        keep[0] |= first
        # The last two rows go round again, to be compared with the next batch.
        cut = max(len(prefix) - 2, 0)
        yield batch.slice(0, cut).filter(pa.array(keep[:cut]))
        if cut:
            first = False
            if keep[cut] and prefix[cut] != prefix[cut + 1]:
                yield batch.slice(cut, 1)
                cut += 1
        rest = batch.slice(cut)
    if rest is not None:
        yield rest


def _stretches(batches: Iterator[pa.RecordBatch], passage_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        ids, shared = batch.column("doc_id").to_numpy(), batch.column("prefixes")
        parts = []
        for row, words, starts, ends, data in _texts(batch, passage_words):
            prefixes = run_hashes(words, PREFIX_WORDS)
            least = _minimisers(prefixes, passage_words - PREFIX_WORDS + 1)[0]
            known = np.sort(shared[row].values.to_numpy().view(np.uint64))
            at = np.minimum(np.searchsorted(known, least), len(known) - 1)
            found = np.flatnonzero(known[at] == least)
            characters = np.cumsum((data & 0xC0) != 0x80)
            parts.append((run_hashes(words, passage_words)[found].view(np.int64), np.full(len(found), ids[row]), found,
                          characters[starts[found]] - 1, characters[ends[found + passage_words - 1] - 1]))
        if parts:
            columns = [np.concatenate(c) for c in zip(*parts)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                columns, [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()])],
                names=["stretch", "doc_id", "word", "start", "end"])


def _copies(texts: DataFrame) -> DataFrame:
    """``doc_id`` of every exact copy, with the first document that has the text."""
    marked = texts.select("doc_id", F.md5(F.col("text").cast("binary")).alias("sum"), F.length("text").alias("size"))
    first = marked.groupBy("sum", "size").agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("n")).where("n > 1")
    first = materialize(first, "copied-texts")
    return marked.join(first, ["sum", "size"]).where("doc_id > first_doc_id").select("doc_id", "first_doc_id").distinct()


def repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Passages of at least ``passage_words`` words that an earlier document holds too.

    Documents are taken in the order of ``doc_id``, so the first one with a
    passage keeps it.  Returns ``doc_id``, ``start`` and ``end`` (characters of the
    text), ``n_words`` and ``first_doc_id`` (the original of an exact copy, else the
    smallest document that holds part of the passage).  Repeats within one document are not reported.  Null
    texts, texts with fewer words and an empty table give no rows; rows without a
    ``doc_id`` and other columns are ignored.
    """
    everything = id_and_text(docs)
    copies = broadcast_if_small(_copies(everything), "copies")
    texts = everything.join(copies, "doc_id", "left_anti")
    suffixes = materialize(texts.mapInArrow(partial(_suffixes, passage_words=passage_words), "prefix long, doc_id long"),
                           "suffixes")
    shared = materialize(suffixes.repartitionByRange("prefix", "doc_id").sortWithinPartitions("prefix", "doc_id")
                         .mapInArrow(_with_equal_neighbour, suffixes.schema), "shared")
    holders = texts.join(broadcast_if_small(shared.select("doc_id").distinct(), "holders"), "doc_id", "left_semi")
    # At most one prefix per word of the document.
    by_document = shared.groupBy("doc_id").agg(F.collect_list("prefix").alias("prefixes"))
    stretches = materialize(holders.join(by_document, "doc_id").mapInArrow(
        partial(_stretches, passage_words=passage_words), "stretch long, doc_id long, word int, start int, end int"), "stretches")
    first = (stretches.groupBy("stretch").agg(F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
             .where("first_doc_id < last_doc_id").drop("last_doc_id"))
    first = materialize(first, "first-holders")  # so that Spark splits the rows of a very common stretch when it joins them
    again = stretches.join(first, "stretch").where("doc_id > first_doc_id")
    # Sorted per document, stretches that overlap the ones before them belong to the same passage.
    runs = again.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "start", "end", "first_doc_id"))).alias("s"))
    found = runs.mapInArrow(partial(_joined, passage_words=passage_words),
                            "doc_id long, start long, end long, n_words long, first_doc_id long")
    blank = F.lit(" \t\n\x0b\x0c\r")
    whole = everything.join(copies, "doc_id").select(
        "doc_id", (F.length("text") - F.length(F.ltrim("text", blank))).cast("long").alias("start"),
        F.length(F.rtrim("text", blank)).cast("long").alias("end"),
        F.size(F.split(F.trim("text", blank), r"[\x20\x09-\x0D]+")).cast("long").alias("n_words"), "first_doc_id")
    return found.union(whole.where(F.col("n_words") >= passage_words))


def _joined(batches: Iterator[pa.RecordBatch], passage_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("s")
        rows = pc.list_parent_indices(lists).to_numpy()
        word, start, end, first = (pc.struct_field(pc.list_flatten(lists), k).to_numpy()
                                   for k in ("word", "start", "end", "first_doc_id"))
        new = np.ones(len(rows), dtype=bool)
        new[1:] = (rows[1:] != rows[:-1]) | (word[1:] > word[:-1] + passage_words)
        a = np.flatnonzero(new)
        b = np.append(a[1:], len(rows)) - 1
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(rows[a])), *(pa.array(x, pa.int64()) for x in (
                start[a], end[b], word[b] - word[a] + passage_words, np.minimum.reduceat(first, a)))],
            names=["doc_id", "start", "end", "n_words", "first_doc_id"])


def without_repeats(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Cut repeated passages out of all documents but the first that holds them; ``n_chars`` follows the text.

    A document of which nothing but white space is left is dropped.
    """
    spans = (repeated_passages(docs, passage_words).groupBy("doc_id")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("cuts")))
    spans = broadcast_if_small(spans, "cuts")
    # What stands between the cuts: from the end of each to the start of the next.
    pieces = F.expr("""transform(sequence(0, size(s.cuts)), i -> substring(d.text,
        cast(if(i = 0, 0, s.cuts[greatest(i - 1, 0)].end) + 1 as int),
        cast(if(i = size(s.cuts), length(d.text), s.cuts[least(i, size(s.cuts) - 1)].start)
             - if(i = 0, 0, s.cuts[greatest(i - 1, 0)].end) as int)))""")
    whole = F.col("s.cuts").isNull()
    columns = {c: F.col(f"d.`{c}`") for c in docs.columns}
    columns["text"] = F.when(whole, F.col("d.text")).otherwise(F.array_join(pieces, ""))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(whole, F.col("d.n_chars")).otherwise(
            F.length(columns["text"]).cast(docs.schema["n_chars"].dataType))
    return (docs.alias("d").join(spans.alias("s"), F.col("d.doc_id") == F.col("s.doc_id"), "left")
            .where(whole | columns["text"].rlike(r"\S")).select(*(v.alias(c) for c, v in columns.items())))


def repeated_document_passages(spark, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that repeat across the documents table."""
    return repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
