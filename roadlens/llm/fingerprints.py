"""Merkle trees over the sections, paragraphs and sentences of documents.

Equal roots mean equal texts.  Where roots differ, only the branches whose
hashes differ need a look, which locates the edit.  Everything here is built
from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.operators.ordering import bucket_expr, range_bounds

# Empty lines part sections, line ends part paragraphs, a space after a closing mark parts sentences.
# Each is one fixed string, so a tree stands for one text only.
SECTION, PARAGRAPH, SENTENCE = r"\n\n", r"\n", r"(?<=[.!?]) "
# Characters from which on a sentence is cut into pieces, and the most that a piece has.
PIECE_CHARS = 200
# Where a piece may end: after white space, and after any character of scripts that write no spaces.
WORD = r"(?<=[\s\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])"
# One word in so many ends a piece, by its hash.
WORDS_PER_PIECE = 16
# Documents whose texts one task holds in order.
DOCS_PER_BUCKET = 20_000
MAX_BUCKETS = 4096


def _parent(hashes: Column) -> Column:
    return F.sha2(F.array_join(hashes, ","), 256)


def _pieces(sentence: Column) -> Column:
    """A long sentence in pieces whose ends depend on the words there, so an edit leaves the other pieces as they are.

    All pieces but the last keep a line end as a mark.  A sentence has none of its
    own, so pieces are never mistaken for sentences.
    """
    marked = F.array_join(F.transform(F.split(sentence, WORD), lambda word: F.when(
        F.pmod(F.xxhash64(word), F.lit(WORDS_PER_PIECE)) == 0, F.concat(word, F.lit("\n"))).otherwise(word)), "")
    bounded = F.regexp_replace(marked, rf"([^\n]{{{PIECE_CHARS}}})(?=[^\n])", "$1\n")
    return F.when(F.length(sentence) > PIECE_CHARS, F.split(bounded, r"(?<=\n)(?!\z)")).otherwise(F.array(sentence))


def merkle_tree(text: Column) -> Column:
    """Sections of a text, each with its hash and its paragraphs; these have a hash and the hashes of their sentences.
    A long sentence stands as several pieces.

    Each level is hashed with the number and order of its parts, and the parting
    strings are fixed, so texts that differ in white space alone differ in their
    roots too.  A null text counts as empty, and an empty text has one empty sentence.
    """
    def paragraph(words: Column) -> Column:
        return F.transform(F.flatten(F.transform(F.split(words, SENTENCE), _pieces)), lambda s: F.xxhash64(s))

    def with_hash(sentences: Column) -> Column:
        return F.struct(_parent(sentences.cast("array<string>")).alias("hash"), sentences.alias("sentences"))

    sections = F.transform(F.split(F.coalesce(text, F.lit("")), SECTION), lambda section: F.transform(
        F.transform(F.split(section, PARAGRAPH), paragraph), with_hash))
    return F.transform(sections, lambda p: F.struct(_parent(p["hash"]).alias("hash"), p.alias("paragraphs")))


def root(tree: Column) -> Column:
    """The fingerprint of the whole text: 64 hexadecimal digits."""
    return _parent(tree["hash"])


def sentence_hashes(tree: Column) -> Column:
    """The leaves of a tree, in the order of the text."""
    return F.flatten(F.flatten(F.transform(tree, lambda s: s["paragraphs"]["sentences"])))


def likeness(leaves: Column, others: Column) -> Column:
    """Share of the distinct sentences of two texts that both have, from 0 to 1."""
    return F.size(F.array_intersect(leaves, others)) / F.size(F.array_union(leaves, others))


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Section and paragraph numbers (from 0) at which two trees differ; equal sections are not searched."""
    def numbers(a: Column, b: Column) -> Column:
        count = F.greatest(F.size(a), F.size(b))
        return F.filter(F.sequence(F.lit(0), count - 1), lambda i: ~F.get(a, i)["hash"].eqNullSafe(F.get(b, i)["hash"]))

    def within(i: Column) -> Column:
        none = F.expr("array()").cast("array<struct<hash:string,sentences:array<bigint>>>")
        a, b = (F.coalesce(F.get(t, i)["paragraphs"], none) for t in (tree, other))
        return F.transform(numbers(a, b), lambda j: F.struct(i.alias("section"), j.alias("paragraph")))

    return F.flatten(F.transform(numbers(tree, other), within))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``fingerprint`` (the root) and ``leaves`` of every document; null texts count as empty."""
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("tree", merkle_tree(F.col("text")))
            .select("doc_id", "text", root(F.col("tree")).alias("fingerprint"), sentence_hashes(F.col("tree")).alias("leaves")))


def with_next(rows: DataFrame, ids: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the row with the next smaller ``doc_id``; the last row is followed by the first.

    Rows are dealt into ranges of ``doc_id`` whose borders are existing ids.  A
    border row also goes to the range above it, whose last row it follows, so
    no range needs another one.  ``ids`` holds the same ``doc_id`` values and is
    cheap to read.
    """
    n = ids.count()
    parts = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), n // DOCS_PER_BUCKET)
    bounds = range_bounds(ids, ["doc_id"], min(MAX_BUCKETS, parts), n)
    largest = ids.agg(F.max("doc_id")).first()[0]
    own = bucket_expr(["doc_id"], bounds, [ids.schema["doc_id"].dataType])

    def place(part: Column, guest: bool) -> Column:
        return F.struct(part.alias("part"), F.lit(guest).alias("guest"))

    places = F.array(place(own, False), F.when(F.col("doc_id").isin([b[0] for b in bounds]), place(own + 1, True)),
                     F.when(F.col("doc_id") == largest, place(F.lit(0), True)))
    order = Window.partitionBy("part").orderBy("guest", F.desc("doc_id"))
    return (rows.withColumn("place", F.explode(F.array_compact(places))).select("*", "place.*").drop("place")
            .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("not guest").drop("part", "guest"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a version whose second half comes from the next document.

    The last half (rounded down) of the characters is replaced by as many from the
    start of the next document in descending order of ``doc_id``.  Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the
    edited text and to the next document).  Null texts count as empty; an empty
    table gives an empty result; other columns are ignored.
    """
    half = F.floor(F.col("n_chars") / 2).cast("int")
    rows = with_next(fingerprint_documents(docs), docs.select("doc_id"), ["text", "leaves"])
    edited = (rows.withColumn("n_chars", F.length("text").cast("long"))
              .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                                             F.substring("next_text", F.lit(1), half)))
              .withColumn("tree", merkle_tree(F.col("edited"))))
    return edited.withColumn("edited_leaves", sentence_hashes(F.col("tree"))).select(
        "doc_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"), "fingerprint",
        root(F.col("tree")).alias("edited_fingerprint"), likeness(F.col("leaves"), F.col("edited_leaves")).alias("near_edited"),
        likeness(F.col("leaves"), F.col("next_leaves")).alias("near_next"))


def edited_documents(spark, data_dir: str) -> DataFrame:
    """Fingerprints of the documents table and of its edited texts."""
    return compare_with_edits(spark.read.parquet(f"{data_dir}/documents.parquet"))
