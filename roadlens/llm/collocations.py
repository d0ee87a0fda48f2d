"""Phrases whose words stand together far more often than chance, by language.

Counting goes level by level, from words to phrases of five words.  A phrase can
only be frequent if both phrases inside it that are one word shorter are, so each
level starts from a double-array trie of the frequent phrases of the level before:

1. Spark counts the words; texts are stored as numbers of frequent words;
2. the trie is broadcast, and numpy moves all positions of a text through it at
   once, one word at a time; two neighbouring positions that both reach an
   accepting state make a candidate, and each task counts its candidates;
3. Spark adds up the counts of all tasks and keeps the frequent ones.

A trie is only built while a level has at most ``TRIE_ROWS`` phrases.  Beyond
that, Spark counts the phrases themselves, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.batches import text_slices
from roadlens.llm.words import text_buffer, word_hashes, word_spans
from roadlens.session import materialize

MIN_COUNT = 100
MAX_WORDS = 5
TOP = 2000
# The most frequent words, and phrases of one level, that are gathered into a trie: about 100 MB.
TRIE_ROWS = 2_000_000
# Candidates that a task counts at once.
COUNTED = 1 << 22
# Tasks that share the ranking of one language.
RANKERS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PIECE_END = ".,;:!?\n\x0b\x0c\r"
_ENDS_PIECE = np.zeros(256, dtype=bool)
_ENDS_PIECE[list(_PIECE_END.encode())] = True
_SEPARATOR = _ENDS_PIECE.copy()
_SEPARATOR[[32, 9]] = True


class DoubleArray:
    """A trie in two arrays: the child of state ``s`` by digit ``d`` is ``t = base[s] + d`` if ``check[t] == s``.

    A word is spelled in two digits, so that no state has more than about the square root of
    the number of words as children.  State 0 is dead; ``roots`` states stand at the front.
    """

    def __init__(self, words: int, roots: int):
        self.bits = max(1, (max(words - 1, 1).bit_length() + 1) // 2)
        self.base = np.ones(1 + roots, dtype=np.int32)
        self.check = np.full(1 + roots + (2 << self.bits), -1, dtype=np.int32)
        self.base.resize(len(self.check), refcheck=False)
        self.base[self.base == 0] = 1

    def step(self, states: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The states after one more word each; a negative word leads nowhere."""
        for digit in (words >> self.bits, words & ((1 << self.bits) - 1)):
            nxt = self.base[states] + digit
            states = np.where(self.check[nxt] == states, nxt, 0)
        return states

    def add(self, states: np.ndarray, words: np.ndarray) -> None:
        """Give states without children their children; all of one state's in one call."""
        high, low = words >> self.bits, words & ((1 << self.bits) - 1)
        pairs = np.unique(states.astype(np.int64) << 32 | high)
        self._place(pairs >> 32, pairs & 0xFFFFFFFF)
        pairs = np.unique((self.base[states] + high).astype(np.int64) << 32 | low)
        self._place(pairs >> 32, pairs & 0xFFFFFFFF)

    def _place(self, parents: np.ndarray, digits: np.ndarray) -> None:
        """Find each parent a base at which the slots of all its digits are free, largest families first."""
        span = 1 << self.bits
        start = len(self.check) - span
        first = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(first, append=len(parents))
        free = np.ones(2 * len(parents) + 4 * span, dtype=bool)
        base = np.zeros(len(first), dtype=np.int64)
        low = end = 0
        families = np.argsort(-sizes, kind="stable")
        several = int((sizes > 1).sum())
        for family in families[:several]:
            own = digits[first[family]:first[family] + sizes[family]]
            own = own - own[0]
            if end + 3 * span > len(free):
                free = np.concatenate([free, np.ones(len(free), dtype=bool)])
            fits = free[low:low + span].copy()
            for digit in own[1:]:
                fits &= free[low + digit:low + digit + span]
            at = int(fits.argmax())
            if fits[at]:
                at += low
            else:  # go on at the end; single children fill the gaps
                at, low = end, max(low, end - span // 2)
            free[at + own] = False
            base[family] = at
            end = max(end, at + int(own[-1]) + 1)
        single = families[several:]
        gaps = np.flatnonzero(free[:end])[:len(single)]
        base[single] = np.concatenate([gaps, np.arange(end, end + len(single) - len(gaps))])
        end += len(single) - len(gaps)
        base += start - digits[first]
        more = end + span - (len(self.check) - start)
        if more > 0:
            self.base = np.concatenate([self.base, np.ones(more, np.int32)])
            self.check = np.concatenate([self.check, np.full(more, -1, np.int32)])
        self.base[parents[first]] = base
        self.check[np.repeat(base, sizes) + digits] = parents


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS,
                  trie_rows: int = TRIE_ROWS) -> tuple[DataFrame, DataFrame]:
    """Every phrase of up to ``max_words`` words that a language has ``min_count`` times or more.

    ``docs`` has ``text`` and ``lang``.  Returns the phrases (``lang``, ``phrase``, ``words`` in it, ``f``)
    and the number ``n`` of words of each language.  A phrase does not cross the end of a piece.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    separators = " \t" + _PIECE_END
    word = F.explode(F.split(F.translate("text", _UPPER + separators, _LOWER + " " * len(separators)), " "))
    counted = materialize(texts.select("lang", word.alias("phrase")).where("phrase <> ''")
                          .groupBy("lang", "phrase").agg(F.count("*").alias("f")), "words")
    total = materialize(counted.groupBy("lang").agg(F.sum("f").alias("n")), "language-sizes")
    words = materialize(counted.where(F.col("f") >= min_count).mapInArrow(
        _with_keys, "lang string, phrase string, f long, key long"), "frequent-words")
    levels = [words.select("lang", "phrase", F.lit(1).alias("words"), "f")]
    size = 1
    if words.count() <= trie_rows:
        for level in _trie_levels(spark, texts, words, min_count, max_words, trie_rows):
            size += 1
            levels.append(level.select("lang", "phrase", F.lit(size).alias("words"), "f"))
    for rest in range(size + 1, max_words + 1):
        levels.append(materialize(_spelled_counts(texts, rest).where(F.col("f") >= min_count), f"phrases-{rest}"))
    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.union(level)
    return phrases, total


def _spelled_counts(texts: DataFrame, size: int) -> DataFrame:
    """Count phrases of ``size`` words by their spelling."""
    piece = F.explode(F.split(F.translate("text", _UPPER, _LOWER), f"[{_PIECE_END}]"))
    words = F.filter(F.split("piece", "[ \t]+"), lambda w: w != "")
    start = F.explode(F.sequence(F.lit(1), F.size("w") - size + 1))
    return (texts.select("lang", piece.alias("piece")).select("lang", words.alias("w")).where(F.size("w") >= size)
            .select("lang", "w", start.alias("i"))
            .select("lang", F.array_join(F.slice("w", F.col("i"), size), " ").alias("phrase"))
            .groupBy("lang", "phrase").agg(F.lit(size).alias("words"), F.count("*").alias("f")))


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the hash by which texts look a word up."""
    for batch in batches:
        data, offsets = text_buffer(batch.column("phrase"))
        keys = word_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(keys)], [*batch.schema.names, "key"])


def _trie_levels(spark: SparkSession, texts: DataFrame, words: DataFrame, min_count: int, max_words: int,
                 trie_rows: int) -> Iterator[DataFrame]:
    """Phrases of 2, 3, ... words; stops early once a level is too large for a trie."""
    seen = words.select("lang", "key").toArrow()
    langs = sorted(set(seen["lang"].to_pylist()))
    keys, numbers = np.unique(seen["key"].to_numpy(), return_inverse=True)
    roots = {lang: 1 + i for i, lang in enumerate(langs)}
    trie = DoubleArray(len(keys), len(langs))
    if not langs:
        return
    owners = seen["lang"].combine_chunks().dictionary_encode()
    root_of = np.array([roots[lang] for lang in owners.dictionary.to_pylist()])
    trie.add(root_of[owners.indices.to_numpy()], numbers)

    shared_keys = spark.sparkContext.broadcast(keys)
    encoded = materialize(texts.mapInArrow(lambda b: _encode(b, shared_keys.value), "lang string, ids binary"), "ids")
    shared = spark.sparkContext.broadcast((trie, roots))
    spelled = materialize(words.mapInArrow(
        lambda b: _word_states(b, shared_keys.value, *shared.value), "lang string, phrase string, state int"), "level-1")
    names = words.select("key", F.col("phrase").alias("word")).distinct()
    for size in range(2, max_words + 1):
        found = encoded.mapInArrow(lambda b, s=shared, n=size: _candidates(b, *s.value, n), "candidate long, f long")
        found = materialize(found.groupBy("candidate").agg(F.sum("f").alias("f")).where(F.col("f") >= min_count),
                            f"candidates-{size}")
        n = found.count()
        fits = n <= trie_rows
        if fits and n:
            pairs = found.select("candidate").toArrow()["candidate"].to_numpy()
            trie.add(pairs >> 32, pairs & 0xFFFFFFFF)
        shared = spark.sparkContext.broadcast((trie, roots))
        ends = found.mapInArrow(lambda b, s=shared: _ends(b, shared_keys.value, s.value[0]),
                                "parent int, key long, state int, f long")
        begun = spelled.select("lang", "phrase", F.col("state").alias("parent"))
        spelled = materialize(
            ends.join(begun, "parent").join(names, "key")
            .select("lang", F.concat_ws(" ", "phrase", "word").alias("phrase"), "state", "f"), f"level-{size}")
        yield spelled
        if not fits:
            return


def _encode(batches: Iterator[pa.RecordBatch], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The texts of each language as word numbers, with -1 for rare words and between pieces."""
    for batch in text_slices(batches):
        for lang in batch.column("lang").unique():
            data, offsets = text_buffer(batch.filter(pa.compute.equal(batch.column("lang"), lang)).column("text"))
            starts, ends, firsts = word_spans(data, offsets, _SEPARATOR)
            if not len(starts):
                continue
            hashes = word_hashes(data, starts, ends).view(np.int64)
            ids = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1).astype(np.int32)
            ids[keys[ids] != hashes] = -1
            passed = np.cumsum(_ENDS_PIECE[data], dtype=np.int32)
            new_piece = np.zeros(len(starts), dtype=bool)
            new_piece[1:] = passed[starts[1:]] != passed[ends[:-1] - 1]
            new_piece[firsts[:-1][firsts[:-1] < len(starts)]] = True
            ids = np.insert(ids, np.flatnonzero(new_piece), np.int32(-1))
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), pa.array([ids.tobytes()], pa.binary())],
                                             ["lang", "ids"])


def _word_states(batches: Iterator[pa.RecordBatch], keys: np.ndarray, trie: DoubleArray,
                 roots: dict[str, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        root = np.array([roots[lang] for lang in batch.column("lang").to_pylist()], dtype=np.int32)
        states = trie.step(root, np.searchsorted(keys, batch.column("key").to_numpy()))
        yield pa.RecordBatch.from_arrays([batch.column("lang"), batch.column("phrase"), pa.array(states, pa.int32())],
                                         ["lang", "phrase", "state"])


def _candidates(batches: Iterator[pa.RecordBatch], trie: DoubleArray, roots: dict[str, int],
                size: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases of ``size`` words both of whose shorter phrases are frequent: (state, last word) in one number."""
    waiting, held = [], 0
    for batch in batches:
        for lang, ids in zip(batch.column("lang").to_pylist(), batch.column("ids")):
            ids = np.frombuffer(ids.as_buffer(), dtype=np.int32)
            if lang not in roots or len(ids) < size:
                continue
            states = np.full(len(ids), roots[lang], dtype=np.int32)
            for depth in range(size - 1):
                states = trie.step(states[:len(ids) - depth], ids[depth:])
            at = np.flatnonzero((states[:-1] > 0) & (states[1:] > 0))
            waiting.append(states[at].astype(np.int64) << 32 | ids[at + size - 1])
            held += len(at)
            if held >= COUNTED:
                yield _counted(waiting)
                waiting, held = [], 0
    if held:
        yield _counted(waiting)


def _counted(waiting: list[np.ndarray]) -> pa.RecordBatch:
    candidates, counts = np.unique(np.concatenate(waiting), return_counts=True)
    return pa.RecordBatch.from_arrays([pa.array(candidates), pa.array(counts.astype(np.int64))], ["candidate", "f"])


def _ends(batches: Iterator[pa.RecordBatch], keys: np.ndarray, trie: DoubleArray) -> Iterator[pa.RecordBatch]:
    """Take candidates apart: the state before the last word, the last word's key, and the state after it."""
    for batch in batches:
        pairs = batch.column("candidate").to_numpy()
        parents, words = (pairs >> 32).astype(np.int32), (pairs & 0xFFFFFFFF).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [pa.array(parents), pa.array(keys[words]), pa.array(trie.step(parents, words), pa.int32()),
             batch.column("f")], ["parent", "key", "state", "f"])


def _score(a: str, n: str, left: str, right: str) -> Column:
    """1000 * a * n / (l * r), rounded down; exact, as all products are decimals of 38 digits."""
    a, n, left, right = (f"cast({c} as decimal(19, 0))" for c in (a, n, left, right))
    return F.expr(f"cast(1000 as decimal(4, 0)) * {a} * {n} div ({left} * {right})")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, top: int = TOP,
                 trie_rows: int = TRIE_ROWS) -> DataFrame:
    """The ``top`` phrases of each language by how much more often they occur than their parts would by chance.

    ``docs`` has ``text`` and ``lang`` (null: ``und``); other columns are ignored, and a repeated row counts
    again.  Texts are lower-cased (A-Z) and split into pieces at punctuation and line ends, and into words at
    blanks; null and empty texts have no words.  A phrase of ``a`` occurrences is cut in two where that scores
    lowest (the earliest such place): ``score = floor(1000 * a * n / (l * r))`` with the occurrences ``l`` and
    ``r`` of the parts and the ``n`` words of the language.  A phrase that only ever occurs inside one longer
    phrase is left out.  Equal scores are ranked by ``a``, then by the phrase.  An empty table gives no rows.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.
    """
    phrases, total = phrase_counts(docs, min_count, max_words, trie_rows)
    counts = phrases.select("lang", "phrase", "f")
    inside = F.explode(F.array(F.expr("substring_index(phrase, ' ', words - 1)"),
                               F.expr("substring_index(phrase, ' ', 1 - words)")))
    longer = phrases.where("words > 2").select("lang", inside.alias("phrase"), "f").distinct()
    own = phrases.where("words > 1").join(longer, ["lang", "phrase", "f"], "left_anti")
    cut = own.withColumn("k", F.explode(F.expr("sequence(1, words - 1)"))).select(
        "lang", F.col("phrase").alias("whole"), F.col("f").alias("a"), "k",
        F.expr("substring_index(phrase, ' ', k)").alias("head"), F.expr("substring_index(phrase, ' ', k - words)").alias("tail"))
    cut = (cut.join(counts.toDF("lang", "head", "l"), ["lang", "head"])
           .join(counts.toDF("lang", "tail", "r"), ["lang", "tail"]).join(total, "lang"))
    lowest = F.min(F.struct(_score("a", "n", "l", "r").alias("score"), "k", "l", "r", "n")).alias("best")
    scored = cut.groupBy("lang", F.col("whole").alias("phrase"), "a").agg(lowest).select(
        "lang", "phrase", "a", "best.l", "best.r", "best.n", "best.score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKERS))
    first = scored.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")
    return first.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents table."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
