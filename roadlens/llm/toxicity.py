"""Toxic text, with a model that does not hold the mention of a group against a text.

A word model learns from labelled documents, and terms for groups of people
often stand in toxic ones.  To keep such a term from counting by itself, each
labelled document that has one is compared with versions in which another term
of the same kind stands in its place.  The squared change of the score is added
to the loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import broadcast_if_small, id_and_text, text_slices
from roadlens.llm.labels import held_out, sample
from roadlens.llm.words import PUNCTUATION, mix, text_buffer, word_hashes, word_spans

# Labelled documents that the model is fitted on, and features it may use.
TRAINING_DOCS = 20_000
FEATURES = 4000
TOXIC_SCORE = 0.5
# Beginnings of words, in bytes, that count as features beside the whole words.
STEMS = (4, 5, 6)

# Terms that may stand for each other in a sentence, by kind.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("deaf", "blind", "disabled", "autistic"),
)


def feature_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, and the text that each belongs to."""
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets, PUNCTUATION)
    rows = np.repeat(np.arange(len(texts)), np.diff(first))
    whole = [word_hashes(data, starts, ends)]
    stems = [mix(word_hashes(data, starts, np.minimum(ends, starts + n)) + np.uint64(n)) for n in STEMS]
    return np.concatenate(whole + stems), np.tile(rows, 1 + len(STEMS))


def _sets(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text, sorted by text, and the text that each belongs to."""
    hashes, rows = feature_hashes(batch.column("text"))
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(rows), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts, and how many toxic ones, have each feature."""
    for batch in text_slices(batches):
        hashes, rows = _sets(batch)
        keys, at = np.unique(hashes, return_inverse=True)
        toxic = batch.column("toxic").to_numpy()[rows]
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(at, minlength=len(keys)).astype(np.int64)),
                                          pa.array(np.bincount(at, toxic, len(keys)).astype(np.int64))], names=["feature", "texts", "hits"])


def _chosen(batches: Iterator[pa.RecordBatch], keys: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The features of each text that are among the sorted ``keys``."""
    for batch in text_slices(batches):
        hashes, rows = _sets(batch)
        used = np.isin(hashes, keys)
        bounds = np.searchsorted(rows[used], np.arange(batch.num_rows + 1)).astype(np.int32)
        features = pa.ListArray.from_arrays(pa.array(bounds), pa.array(hashes[used].view(np.int64)))
        yield pa.RecordBatch.from_arrays([features, batch.column("toxic")], names=["features", "toxic"])


def term_features(term: str) -> np.ndarray:
    return np.unique(feature_hashes(pa.array([term]))[0])


@dataclass
class ToxicityModel:
    """Weights of sorted feature hashes; a feature counts once per text."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, sets: list[np.ndarray], toxic: np.ndarray, terms=IDENTITY_TERMS, fairness: float = 10.0,
            sparsity: float = 2e-4, steps: int = 400) -> ToxicityModel:
        """Logistic loss, plus the squared score changes of swapped terms, plus the absolute weights.

        Only the features that differ most between toxic and other texts are used.
        """
        sizes = np.array([len(s) for s in sets])
        rows = np.repeat(np.arange(len(sets)), sizes)
        keys, columns = np.unique(np.concatenate(sets), return_inverse=True)
        share = toxic.mean()
        texts, hits = np.bincount(columns), np.bincount(columns, toxic[rows])
        distance = np.abs(hits - share * texts) / np.sqrt(texts * share * (1 - share) + 1)
        chosen = np.sort(np.argsort(-distance, kind="stable")[:FEATURES])
        place = np.full(len(keys), -1)
        place[chosen] = np.arange(len(chosen))
        used = place[columns] >= 0
        rows, columns, keys = rows[used], place[columns[used]], keys[chosen]
        swaps = cls._swaps(keys, rows, columns, len(sets), terms)
        n, w, bias = len(sets), np.zeros(len(keys)), float(np.log(share / (1 - share)))
        # A step must not exceed the inverse curvature of the loss, which power iteration bounds.
        v = np.ones(len(keys))
        for _ in range(20):
            v /= np.linalg.norm(v) + 1e-12
            v = np.bincount(columns, np.bincount(rows, v[columns], n)[rows], len(keys)) / (4 * n) + 2 * fairness * swaps.T @ (swaps @ v)
        rate = 1 / (np.linalg.norm(v) + 0.25)
        ahead, momentum = w, 1.0
        for _ in range(steps):
            p = 1 / (1 + np.exp(-(bias + np.bincount(rows, ahead[columns], n))))
            gradient = np.bincount(columns, (p - toxic)[rows], len(keys)) / n + 2 * fairness * swaps.T @ (swaps @ ahead)
            new = ahead - rate * gradient
            new = np.sign(new) * np.maximum(np.abs(new) - rate * sparsity, 0)
            following = (1 + np.sqrt(1 + 4 * momentum ** 2)) / 2
            ahead, w, momentum = new + (momentum - 1) / following * (new - w), new, following
            bias -= (p - toxic).mean()
        return cls(keys, w, bias)

    @staticmethod
    def _swaps(keys, rows, columns, n: int, terms) -> np.ndarray:
        """One row per pair of terms: the features that a swap adds and takes away, by how many texts it concerns."""
        out = []
        for group in terms:
            features = [np.isin(keys, term_features(t)).astype(float) for t in group]
            whole = [np.flatnonzero(keys == word_of(t)) for t in group]
            for i, a in enumerate(features):
                texts = len(np.unique(rows[np.isin(columns, whole[i])])) if len(whole[i]) else 0
                out += [(b - a) * np.sqrt(texts / n / (len(group) - 1)) for j, b in enumerate(features) if j != i and texts]
        return np.array(out).reshape(-1, len(keys))

    def score(self, texts: pa.Array) -> np.ndarray:
        hashes, rows = feature_hashes(texts)
        z = np.full(len(texts), self.bias)
        used = np.flatnonzero(self.weights)
        if len(used) and len(hashes):
            keys = self.keys[used]
            at = np.searchsorted(keys, hashes)
            at[at == len(keys)] = 0
            found = keys[at] == hashes
            pairs = np.unique(rows[found] * len(keys) + at[found])
            z += np.bincount(pairs // len(keys), self.weights[used][pairs % len(keys)], len(texts))
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def word_of(term: str) -> np.uint64:
    return feature_hashes(pa.array([term]))[0][0]


def telling_features(known: DataFrame) -> np.ndarray:
    """The features whose share of toxic texts is least like that of all texts in ``known`` (``text``, ``toxic``)."""
    total, share = known.agg(F.count("*"), F.avg("toxic")).first()
    if not total or share in (0, 1):
        return np.array([], np.uint64)
    texts, hits = F.col("texts"), F.col("hits")
    distance = F.abs(hits - share * texts) / F.sqrt(texts * (share * (1 - share)) + 1)
    rows = (known.select("text", "toxic").mapInArrow(_count, "feature long, texts long, hits long")
            .groupBy("feature").agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits"))
            .orderBy(distance.desc(), "feature").limit(FEATURES).select("feature").toArrow())
    return np.sort(rows["feature"].to_numpy().view(np.uint64))


def train_toxicity_model(docs: DataFrame, labels: DataFrame, terms=IDENTITY_TERMS) -> ToxicityModel | None:
    """Learn from the labelled documents that are not held out; None without both classes.

    All of them decide which features count.  The weights are fitted on a bounded
    sample, of which only those features reach the driver.
    """
    labels = labels.where("toxic is not null").where(~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.select("doc_id", "text")
    keys = telling_features(texts.join(broadcast_if_small(labels, "labels"), "doc_id"))
    table = (texts.join(F.broadcast(sample(labels, TRAINING_DOCS)), "doc_id").select("text", "toxic")
             .mapInArrow(partial(_chosen, keys=keys), "features array<long>, toxic int").toArrow())
    toxic = table["toxic"].to_numpy().astype(float)
    if not len(keys) or not len(toxic) or toxic.min() == toxic.max():
        return None
    features = table["features"].combine_chunks()
    flat, offsets = features.values.to_numpy().view(np.uint64), features.offsets.to_numpy()
    return ToxicityModel.fit([flat[a:b] for a, b in zip(offsets, offsets[1:])], toxic, terms)


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        score = model.score(batch.column("text")) if model else np.zeros(batch.num_rows)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is more toxic) of every document, from its whole text.

    Null and empty texts get the score of a text without known words.  Without a
    model every score is 0.
    """
    return id_and_text(docs).mapInArrow(partial(_score, model=model), "doc_id long, score double")


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of the documents table, as the labels table marks it."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    return score_toxicity(docs, train_toxicity_model(docs, labels)).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
