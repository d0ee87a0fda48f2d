"""Language identification with interpolated Kneser-Ney character models.

Each language gets a model of the next character given the three before it.  A
text belongs to the language whose model needs the fewest bits per character.
All models share one stored table of character sequences per order, with a log
probability per language, so a text is looked up once for all.  A sequence that
no language has takes the probability of the next shorter one, times the back-off
weights of the contexts that are left behind.  A small table is
sent to the executors; the sequences of the texts are joined with a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.batches import id_and_text, text_slices
from roadlens.llm.labels import held_out
from roadlens.operators.stats import exact_quantiles
from roadlens.session import materialize

ORDER = 4
UNDETERMINED = "und"
# The largest table of models that is sent to every executor.
MODEL_BYTES = 128 << 20
# The probability of a character that no language has.
UNSEEN = 1 / 65536
# Texts that a language needs for a rejection limit of its own.
LIMIT_TEXTS = 10
# A text is rejected if it needs more bits than all but this share of its language's texts.
REJECTED_SHARE = 0.001


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Each letter or word end with the three characters before it as one number, and the bounds of each text.

    Characters take 16 bits each.  Whatever is not a letter counts as a space,
    and runs of spaces count once.  Letters beyond 16 bits, all of rare scripts, share
    the 8,448 numbers that stand for no letter of their own.
    """
    lower = [(t or "").lower() + " " * ORDER for t in texts]
    codes = np.frombuffer("".join(lower).encode("utf-32-le", "surrogatepass"), np.uint32)
    ends = np.cumsum([0] + [len(t) for t in lower])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[ends[1:-1]] = letter[ends[1:-1]]
    bounds = np.concatenate([[0], np.cumsum(keep)])[ends]
    symbols = np.where(letter, np.where(codes > 0xFFFF, 0xD800 + codes % 8448, codes), 32)[keep].astype(np.uint64)
    grams = symbols.copy()
    place = np.arange(len(symbols)) - np.repeat(bounds[:-1], np.diff(bounds))
    for k in range(1, ORDER):
        before = np.full(len(symbols), 32, np.uint64)
        before[k:] = symbols[:-k] if k < len(symbols) else before[k:]
        before[place < k] = 32
        grams |= before << np.uint64(16 * k)
    return grams, bounds


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, list] = {}

    def merged(parts: list) -> list:
        keys, at = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
        return [(keys, np.bincount(at, np.concatenate([n for _, n in parts])).astype(np.int64))]

    for batch in text_slices(batches):
        langs, texts = np.array(batch.column("lang").to_pylist()), batch.column("text").to_pylist()
        for lang in np.unique(langs).tolist():
            parts = counts.setdefault(lang, [])
            parts.append(np.unique(sequences([texts[i] for i in np.flatnonzero(langs == lang)])[0], return_counts=True))
            if len(parts) > 8:
                counts[lang] = merged(parts)
    for lang, parts in counts.items():
        [(keys, n)] = merged(parts)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(n)],
                                         names=["lang", "gram", "n"])


def _suffix(gram: Column, order: int) -> Column:
    """The last ``order`` characters of a sequence."""
    return gram if order == ORDER else gram.bitwiseAND(F.lit((1 << 16 * order) - 1))


def _per_language(rows: DataFrame, key: str, value: str, languages: int, missing: float) -> DataFrame:
    """One row per ``key`` with an array of ``value``, which has a place for each language."""
    wide = rows.groupBy(key).pivot("place", list(range(languages))).agg(F.first(value))
    return wide.select(key, F.array(*[F.coalesce(F.col(f"`{k}`"), F.lit(missing)) for k in range(languages)]).alias(value))


def log_probabilities(counts: DataFrame, languages: list[str]) -> DataFrame:
    """``order``, ``gram`` and ``logs`` (one per language) for every sequence of any language, at all orders.

    Rows with a negative order hold the back-off weights of the contexts of that order.
    ``counts`` has ``lang``, ``gram`` and ``n`` for every sequence of full order.
    Shorter sequences count by the characters seen before them.
    """
    places = F.array(*map(F.lit, languages))
    levels = [counts.select((F.array_position(places, F.col("lang")) - 1).cast("int").alias("place"), "gram", "n")]
    for order in range(ORDER - 1, 0, -1):
        levels.append(materialize(levels[-1].groupBy("place", _suffix(F.col("gram"), order).alias("gram"))
                                  .agg(F.count("*").alias("n")), "sequences"))
    table = shorter = None
    for order, level in enumerate(reversed(levels), 1):
        ones, twos = (F.count_if(F.col("n") == k) for k in (1, 2))
        discounts = level.groupBy("place").agg(F.when((ones > 0) & (twos > 0), ones / (ones + 2 * twos)).otherwise(0.5).alias("discount"))
        same = Window.partitionBy("place", "context")
        own = (level.withColumn("context", F.shiftrightunsigned("gram", 16)).join(F.broadcast(discounts), "place")
               .withColumns({"total": F.sum("n").over(same), "followers": F.count("*").over(same)})
               .select("place", "gram", "context", ((F.col("n") - F.col("discount")) / F.col("total")).alias("share"),
                       (F.col("discount") * F.col("followers") / F.col("total")).alias("backoff")))
        contexts = materialize(_per_language(own, "context", "backoff", len(languages), 1.0), "contexts")
        rows = (_per_language(own, "gram", "share", len(languages), 0.0).withColumn("context", F.shiftrightunsigned("gram", 16))
                .join(contexts, "context"))
        if shorter is None:
            rows = rows.withColumn("less", F.array_repeat(F.lit(UNSEEN), len(languages)))
        else:
            rows = rows.withColumn("suffix", _suffix(F.col("gram"), order - 1)).join(
                shorter.select(F.col("gram").alias("suffix"), F.col("p").alias("less")), "suffix")
        p = F.zip_with("share", F.zip_with("backoff", "less", lambda x, y: x * y), lambda x, y: x + y)
        shorter = materialize(rows.select("gram", p.alias("p")), "probabilities")
        for sign, part in ((1, shorter), (-1, contexts)):
            part = part.toDF("gram", "p").select(F.lit(sign * order).alias("order"), "gram",
                                                 F.transform("p", lambda x: F.log(x).cast("float")).alias("logs"))
            table = part if table is None else table.unionByName(part)
    return table


@dataclass
class Lookup:
    """A table of log probabilities in memory, by order (negative: contexts): sorted sequences, and logs with a column per language."""

    keys: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]

    @classmethod
    def load(cls, table: DataFrame, languages: int) -> Lookup:
        rows = table.toArrow().combine_chunks()
        orders, grams = rows["order"].to_numpy(), rows["gram"].to_numpy().view(np.uint64)
        logs = rows["logs"].combine_chunks().flatten().to_numpy().reshape(-1, languages)
        place = {}
        for order in (*range(-ORDER, 0), *range(1, ORDER + 1)):
            at = np.flatnonzero(orders == order)
            place[order] = at[np.argsort(grams[at])]
        return cls({k: grams[at] for k, at in place.items()}, {k: logs[at] for k, at in place.items()})

    def _find(self, order: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which sequences are known, and the logs of those."""
        keys = self.keys[order]
        at = np.searchsorted(keys, wanted)
        at[at == len(keys)] = 0
        known = keys[at] == wanted
        return known, self.logs[order][at[known]]

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """The log probability of each sequence's last character after the others, under each language."""
        logs = np.zeros((len(grams), self.logs[1].shape[1]), dtype=np.float32)
        todo = np.arange(len(grams))
        for order in range(ORDER, 0, -1):
            wanted = grams[todo] & np.uint64((1 << 16 * order) - 1)
            known, found = self._find(order, wanted)
            logs[todo[known]] += found
            todo = todo[~known]
            left, weights = self._find(-order, wanted[~known] >> np.uint64(16))
            logs[todo[left]] += weights
        logs[todo] += np.float32(np.log(UNSEEN))
        return logs

    def cross_entropy(self, texts: list[str | None]) -> np.ndarray:
        """Nats per character of each text under each language; NaN for texts without letters."""
        grams, bounds = sequences(texts)
        logs = self.log_probabilities(grams)
        sums = np.concatenate([np.zeros((1, logs.shape[1])), np.cumsum(logs, axis=0, dtype=np.float64)])
        with np.errstate(invalid="ignore", divide="ignore"):
            return (sums[bounds[:-1]] - sums[bounds[1:]]) / np.diff(bounds)[:, None]


def _look_up(batches: Iterator[pa.RecordBatch], lookup) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = [None if np.isnan(r[0]) else r for r in lookup.value.cross_entropy(batch.column("text").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))], names=["doc_id", "entropy"])


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct sequences of each text.  One without letters gets a sequence of its own that occurs 0 times."""
    for batch in text_slices(batches):
        grams, bounds = sequences(batch.column("text").to_pylist())
        blank = np.flatnonzero(np.diff(bounds) == 0)
        rows = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        order = np.lexsort((grams, rows))
        rows, grams = rows[order], grams[order].view(np.int64)
        first = np.flatnonzero(np.concatenate([[True], (rows[1:] != rows[:-1]) | (grams[1:] != grams[:-1])])[:len(rows)])
        n = np.concatenate([np.diff(np.append(first, len(rows))), np.zeros(len(blank), int)])
        at = pa.array(np.concatenate([rows[first], blank]))
        own = batch.column("row").to_numpy()
        yield pa.RecordBatch.from_arrays([batch.column("row").take(at), batch.column("doc_id").take(at),
                                          pa.array(np.concatenate([grams[first], own[blank]])), pa.array(n)],
                                         names=["row", "doc_id", "gram", "n"])


@dataclass
class LanguageModel:
    """Languages, their stored log probabilities, and how to judge a text by them."""

    languages: list[str]
    table: DataFrame | None = None
    lookup: Lookup | None = None
    # Softmax factor per language difference in nats per character, and the largest accepted cross-entropy.
    sharpness: float = 10.0
    limits: np.ndarray | None = None

    def cross_entropy(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``entropy``: nats per character under each language; null for texts without letters."""
        if self.lookup:
            shared = docs.sparkSession.sparkContext.broadcast(self.lookup)  # at most MODEL_BYTES
            return id_and_text(docs).mapInArrow(partial(_look_up, lookup=shared), "doc_id long, entropy array<double>")
        spelled = materialize(id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
                              .mapInArrow(_spell, "row long, doc_id long, gram long, n long"), "spelled")
        parts = [F.struct(F.lit(k).alias("order"), _suffix(F.col("gram"), k).alias("part")) for k in range(1, ORDER + 1)]
        parts += [F.struct((-part["order"]).alias("order"), F.shiftrightunsigned(part["part"], 16).alias("part")) for part in parts]
        found = (spelled.select("gram").distinct().select("gram", F.inline(F.array(*parts)))
                 .join(self.table.withColumnRenamed("gram", "part"), ["order", "part"])
                 .groupBy("gram").agg(F.collect_list(F.struct("order", "logs")).alias("found")))  # at most two for each order
        # The longest known sequence counts, and the contexts of all longer ones.
        longest = F.greatest(F.lit(0), F.array_max(F.transform("found", lambda row: row["order"])))
        used = F.filter("found", lambda row: (row["order"] == F.col("longest")) | (-row["order"] > F.col("longest")))
        start = F.when(F.col("longest") == 0, float(np.log(UNSEEN))).otherwise(0.0)

        def log(k: int) -> Column:
            return F.aggregate(used, start, lambda total, row: total + F.get(row["logs"], F.lit(k))).alias(f"log{k}")

        known = found.withColumn("longest", longest).select("gram", *map(log, range(len(self.languages))))
        sums = [F.sum(F.coalesce(F.col(f"log{k}"), F.lit(0.0)) * F.col("n")) for k in range(len(self.languages))]
        return (spelled.join(known, "gram", "left").groupBy("row", "doc_id").agg(F.array(*sums).alias("sums"), F.sum("n").alias("length"))
                .select("doc_id", F.when(F.col("length") > 0, F.transform("sums", lambda x: -x / F.col("length"))).alias("entropy")))

    def calibrate(self, judged: DataFrame) -> None:
        """Set the sharpness at which confidence fits the true language best, and the rejection limit of each language.

        ``judged`` has the ``place`` of the true language and the ``entropy`` of texts that the judging model has not seen.
        """
        rows = materialize(judged.where("entropy is not null").select("place", "entropy", F.get("entropy", F.col("place")).alias("own")), "judged")
        least = F.array_min("entropy")

        def loss(sharpness: float) -> Column:
            odds = F.aggregate("entropy", F.lit(0.0), lambda total, x: total + F.exp((least - x) * sharpness))
            return -F.avg(F.log(F.greatest(F.exp((least - F.col("own")) * sharpness) / odds, F.lit(1e-9)))) + 1e-4 * sharpness

        choices = [2.0 ** k for k in range(-2, 8)]
        losses = rows.agg(*map(loss, choices)).first()
        if losses[0] is None:
            return
        self.sharpness = min(zip(losses, choices))[1]
        limits = {q.place: q.q for q in exact_quantiles(rows, [1 - REJECTED_SHARE], "place", "own").collect() if q.n >= LIMIT_TEXTS}
        self.limits = np.array([limits.get(k, np.inf) for k in range(len(self.languages))])


def _fit(counts: DataFrame, languages: list[str]) -> LanguageModel:
    """The model of counted character sequences, in memory if it is small."""
    model = LanguageModel(languages, log_probabilities(counts, languages))
    if model.table.count() * (8 + 4 * len(languages)) <= MODEL_BYTES:
        model.lookup = Lookup.load(model.table, len(languages))
    return model


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Learn from the character sequences of all texts with a ``lang``, and calibrate the model on all of them.

    For calibration the texts are halved, and each half is judged by a model of the other one; equal texts share a half.
    Repeated rows count as often as they occur.  Of languages that explain a text equally well, the first by name is predicted.
    """
    half = F.pmod(F.xxhash64("text"), F.lit(2)).cast("string")
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", half.alias("half"))
    counts = materialize(labelled.select(F.concat("half", "lang").alias("lang"), "text").mapInArrow(_count, "lang string, gram long, n long")
                         .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
                         .select(F.substring("lang", 1, 1).alias("half"), F.expr("substring(lang, 2)").alias("lang"), "gram", "n"), "sequences")
    seen = {(r.half, r.lang) for r in counts.select("half", "lang").distinct().collect()}
    languages = sorted({lang for _, lang in seen})
    if not languages:
        return LanguageModel(languages)
    place = F.array_position(F.array(*map(F.lit, languages)), F.col("lang")) - 1
    judged = []
    for half, other in (("0", "1"), ("1", "0")):
        known = [lang for part, lang in sorted(seen) if part == other]
        if known:
            # The language takes the place of the id, so the results need no join with the texts.
            unseen = labelled.where((F.col("half") == half) & F.col("lang").isin(known)).select(place.alias("doc_id"), "text")
            entropy = _fit(counts.where(F.col("half") == other), languages).cross_entropy(unseen)
            judged.append(entropy.select(F.col("doc_id").cast("int").alias("place"), "entropy"))
    model = _fit(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")), languages)
    if judged:
        model.calibrate(reduce(DataFrame.unionByName, judged))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` (0 to 1) and ``accepted`` for every document, from its whole text.

    Null texts and texts without letters get "und" with score 0.  A text that no
    language explains as well as its own texts is predicted but not ``accepted``.
    """
    if not model.languages:
        return id_and_text(docs).select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    limits = [float("inf")] * len(model.languages) if model.limits is None else model.limits.tolist()
    least = F.array_min("entropy")
    best = F.array_position("entropy", least).cast("int") - 1
    odds = F.aggregate("entropy", F.lit(0.0), lambda total, x: total + F.exp((least - x) * model.sharpness))
    return model.cross_entropy(docs).select(
        "doc_id", F.coalesce(F.get(F.array(*map(F.lit, model.languages)), best), F.lit(UNDETERMINED)).alias("lang_pred"),
        F.coalesce(1 / odds, F.lit(0.0)).alias("score"),
        F.coalesce(least <= F.get(F.array(*map(F.lit, limits)), best), F.lit(False)).alias("accepted"))


def document_languages(spark, data_dir: str) -> DataFrame:
    """Languages of the documents table, learnt from the four fifths of it that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = identify_languages(docs, train_language_model(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
