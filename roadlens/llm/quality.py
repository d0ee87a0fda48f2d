"""Text quality learnt from trusted good documents and unlabelled web text.

Positive-unlabelled learning: unlabelled text is a mixture of good and bad in a
known proportion, the class prior.  The risk on bad text is that on unlabelled
text minus the part due to good text.  It cannot be negative, so training steps
back whenever the estimate is, which keeps the model from overfitting.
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
from roadlens.llm.words import text_buffer, word_hashes, word_spans
from roadlens.session import materialize

# Good and unlabelled documents that the model is fitted on; only their features reach the driver.
TRAINING_DOCS = 20_000
ACCEPTED_SCORE = 0.3

# Byte classes whose shares describe a text.
CLASSES = {"upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "comma": b".,;:", "quote": b"\"'()-",
           "mark": b"!?", "symbol": b"#$%&*+/<=>@[\\]^_`{|}~", "line": b"\n", "space": b" \t"}


def text_features(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of byte classes, and how long, how varied and how repetitive its words are."""
    data, offsets = text_buffer(texts)
    size = np.maximum(np.diff(offsets), 1)

    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])

    columns = []
    for members in CLASSES.values():
        table = np.zeros(256, bool)
        table[list(members)] = True
        columns.append(per_text(table[data], offsets) / size)
    starts, ends, first = word_spans(data, offsets)
    n = np.maximum(np.diff(first), 1)
    words = word_hashes(data, starts, ends)
    again = np.zeros(len(words), bool)
    again[1:] = words[1:] == words[:-1]
    again[first[:-1][first[:-1] < len(words)]] = False
    distinct = np.array([len(np.unique(words[a:b])) for a, b in zip(first[:-1], first[1:])])
    # Longer texts repeat more words, so variety is measured against the square root of the length.
    columns += [per_text(again, first) / n, distinct / n, np.minimum(distinct / np.sqrt(n), 20) / 20,
                np.minimum(per_text(ends - starts, first) / n, 30) / 30, np.log1p(n) / 10]
    return np.column_stack(columns).astype(np.float32)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        rows = text_features(batch.column("text"))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(list(rows), pa.list_(pa.float32()))],
                                         names=["doc_id", "features"])


def _expanded(features: np.ndarray) -> np.ndarray:
    """Features with their roots, in which small shares stand out, and their squares."""
    return np.hstack([features, np.sqrt(features), features ** 2])


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, good: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.02,
            shrink: float = 1e-4) -> QualityModel:
        """Minimise the non-negative unbiased risk of a logistic model with Adam."""
        good, unlabelled = _expanded(good), _expanded(unlabelled)
        both = np.vstack([good, unlabelled])
        mean, scale = both.mean(axis=0), both.std(axis=0) + 1e-3
        good, unlabelled = ((np.hstack([(x - mean) / scale, np.ones((len(x), 1))])).astype(np.float32) for x in (good, unlabelled))
        w = np.zeros(good.shape[1])
        w[-1] = np.log(prior / (1 - prior))
        first, second = np.zeros_like(w), np.zeros_like(w)
        for step in range(1, steps + 1):
            zp, zu = good @ w, unlabelled @ w
            sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
            bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
            bad = su @ unlabelled / len(zu) - prior * (sp @ good) / len(zp)
            gradient = prior * ((sp - 1) @ good) / len(zp) + bad if bad_risk >= 0 else -bad
            gradient = gradient + shrink * np.append(w[:-1], 0)
            first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient ** 2
            w = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return cls(mean, scale, w[:-1], float(w[-1]))

    def score(self, features: np.ndarray) -> np.ndarray:
        z = (_expanded(features) - self.mean) / self.scale @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -50, 50)))


def _matrix(rows: DataFrame) -> np.ndarray:
    flat = rows.select("features").toArrow()["features"].combine_chunks()
    return np.array(flat.to_pylist(), dtype=np.float32).reshape(len(flat), len(CLASSES) + 5)


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            features = batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)
            score = model.score(features) if model else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score, pa.float64())], names=["doc_id", "score"])


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every document, from its whole text.

    ``labels`` has ``doc_id`` and ``quality`` (1 for trusted good text).  Held-out
    documents are not learnt from.  All others serve as unlabelled text, whether
    they have a label or not, so the class prior is that of the whole mixture: the
    share of good ones among the labelled.  Null and empty texts are scored as
    empty.  Without any good document to learn from, every score is 1.
    """
    features = materialize(id_and_text(docs).mapInArrow(_features, "doc_id long, features array<float>"), "features")
    known = labels.where("quality is not null").select("doc_id", "quality").where(~held_out())
    seen = features.where(~held_out())
    prior = known.join(docs.select("doc_id"), "doc_id", "left_semi").agg(
        (F.sum(F.col("quality").cast("double")) + 1) / (F.count("*") + 2)).first()[0]
    good = _matrix(sample(seen.join(known.where("quality = 1"), "doc_id", "left_semi"), TRAINING_DOCS))
    unlabelled = _matrix(sample(seen, TRAINING_DOCS))
    model = QualityModel.fit(good, unlabelled, prior) if len(good) and len(unlabelled) else None
    return features.mapInArrow(partial(_score, model=model), "doc_id long, score double")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose quality score is high enough."""
    rejected = broadcast_if_small(score_quality(docs, labels).where(F.col("score") < ACCEPTED_SCORE).select("doc_id"), "rejected")
    return docs.join(rejected, "doc_id", "left_anti").select(docs.columns)


def document_quality(spark, data_dir: str) -> DataFrame:
    """Quality of the documents table, as the labels table marks it."""
    read = spark.read.parquet
    return score_quality(read(f"{data_dir}/documents.parquet"), read(f"{data_dir}/labels.parquet")).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED_SCORE).cast("int").alias("predicted"))
