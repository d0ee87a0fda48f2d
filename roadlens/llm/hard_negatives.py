"""Hard negatives for contrastive training: near rows of another label, for anchors and their positives.

Vectors are compared by one-bit codes before they are scored.  A vector is
rotated and written as a few sign vectors, each with its alignment (the length
of the vector along it), and a remainder.  The inner product with the sign
vectors comes from bit counts, and by Cauchy-Schwarz the remainder can shift the
score by no more than the product of two lengths.  Only pairs whose interval
reaches what is still wanted are scored, in whole numbers.

Anchors are searched in blocks of bounded size.  Each block is sent to all
tasks, and each task returns the few best rows that it saw.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.session import materialize

# Components become whole numbers of 1/256.
SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative scores between these hundredths of the positive's score.
LEAST, MOST = 50, 95
# Sign vectors per vector, and bits per component of an anchor.
LAYERS = 3
PLANES = 6
ANCHORS_PER_BLOCK = 4096
# Pairs that a task compares at once, and scores at once.
COMPARED = 1 << 20
SCORED = 1 << 15
_CODED = "vec_id long, label long, parts binary, code binary, fit binary"
_FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation."""
    q, r = np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _bits(signs: np.ndarray) -> np.ndarray:
    """Rows of true and false as rows of 64-bit numbers."""
    room = np.zeros((len(signs), -(-signs.shape[1] // 64) * 64), dtype=bool)
    room[:, :signs.shape[1]] = signs
    return np.packbits(room, axis=1).view(np.uint64)


@dataclass
class Codes:
    """Vectors with their sign codes: ``fit`` holds the alignment of each layer, then the coded and the remaining length."""

    ids: np.ndarray
    labels: np.ndarray
    parts: np.ndarray
    code: np.ndarray
    fit: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch | pa.Table, size: int) -> Codes:
        """The rows of a coded table."""
        def rows(name: str, kind: type, *shape: int) -> np.ndarray:
            return np.frombuffer(b"".join(batch.column(name).to_pylist()), dtype=kind).reshape(batch.num_rows, *shape)
        return cls(batch.column("vec_id").to_numpy(), batch.column("label").to_numpy(), rows("parts", np.int64, size),
                   rows("code", np.uint64, LAYERS, -(-size // 64)), rows("fit", np.float64, LAYERS + 2))


def _encode(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    turned = rotation(size)
    for batch in batches:
        if not batch.num_rows:
            continue
        lists = batch.column("parts")
        lengths = lists.value_lengths().to_numpy()
        parts = np.zeros((batch.num_rows, size), dtype=np.int64)
        parts[np.arange(size) < lengths[:, None]] = lists.flatten().to_numpy()
        rest = parts @ turned
        whole = rest.copy()
        codes, fits = [], []
        for _ in range(LAYERS):
            up = rest > 0
            fits.append(np.abs(rest).sum(axis=1) / np.sqrt(size))
            codes.append(_bits(up))
            rest -= np.where(up, 1, -1) * (fits[-1] / np.sqrt(size))[:, None]
        fits += [np.linalg.norm(whole - rest, axis=1), np.linalg.norm(rest, axis=1)]
        code, fit = np.stack(codes, axis=1), np.stack(fits, axis=1)
        columns = [pa.array([row.tobytes() for row in table], pa.binary()) for table in (parts, code, fit)]
        yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), *columns],
                                         ["vec_id", "label", "parts", "code", "fit"])


class Anchors:
    """A block of anchors, ready to be compared by bit counts."""

    def __init__(self, codes: Codes):
        self.codes = codes
        rotated = codes.parts @ rotation(codes.parts.shape[1])
        self.low = rotated.min(axis=1)
        self.step = np.maximum((rotated.max(axis=1) - self.low) / ((1 << PLANES) - 1), 1e-9)
        levels = np.rint((rotated - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.planes = np.stack([_bits(levels >> j & 1 > 0) for j in range(PLANES)])
        near = self.low[:, None] + self.step[:, None] * levels
        self.sum = near.sum(axis=1)
        self.miss = np.linalg.norm(rotated - near, axis=1)
        self.length = np.linalg.norm(rotated, axis=1)

    def bounds(self, rows: Codes) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest possible score of every row with every anchor."""
        middle = np.zeros((len(rows.ids), len(self.length)))
        for layer in range(LAYERS):
            code = rows.code[:, layer]
            counts = np.zeros(middle.shape, dtype=np.int32)
            for j, plane in enumerate(self.planes):
                for word in range(code.shape[1]):
                    counts += np.bitwise_count(code[:, word, None] & plane[:, word]).astype(np.int32) << j
            ones = np.bitwise_count(code).sum(axis=1, dtype=np.int64)[:, None]
            signed = 2 * (ones * self.low + self.step * counts) - self.sum
            middle += signed * (rows.fit[:, layer, None] / np.sqrt(rows.parts.shape[1]))
        reach = rows.fit[:, -2, None] * self.miss + rows.fit[:, -1, None] * self.length
        reach = reach * (1 + 1e-9) + 1e-9 * rows.fit[:, -2, None] * self.length + 1e-3
        return middle - reach, middle + reach


class Best:
    """The ``k`` best (score, id) of each of ``n`` wants so far."""

    def __init__(self, n: int, k: int):
        self.k = k
        self.want = self.score = self.id = np.empty(0, np.int64)
        self.bar = np.full(n, np.iinfo(np.int64).min)  # the k-th best score, once there are k

    def add(self, want: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in new rows; a higher score comes first, then a smaller id."""
        keep = score >= self.bar[want]
        want, score, ids = (np.concatenate([old, new[keep]]) for old, new in (
            (self.want, want), (self.score, score), (self.id, ids)))
        order = np.lexsort((ids, -score, want))
        want, score, ids = want[order], score[order], ids[order]
        place = np.arange(len(want)) - np.searchsorted(want, want)
        self.want, self.score, self.id = (a[place < self.k] for a in (want, score, ids))
        last = place == self.k - 1
        self.bar[want[last]] = score[last]


def _scores(rows: Codes, anchors: Anchors, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Exact scores of (row, anchor) pairs."""
    out = np.empty(len(pairs[0]), dtype=np.int64)
    for i in range(0, len(out), SCORED):
        r, a = (side[i:i + SCORED] for side in pairs)
        np.einsum("ij,ij->i", rows.parts[r], anchors.codes.parts[a], out=out[i:i + SCORED])
    return out


def _chunks(batches: Iterator[pa.RecordBatch], anchors: Anchors) -> Iterator[Codes]:
    size, n = anchors.codes.parts.shape[1], max(1, COMPARED // len(anchors.length))
    for batch in batches:
        for i in range(0, batch.num_rows, n):
            yield Codes.of(batch.slice(i, n), size)


def _positives(batches: Iterator[pa.RecordBatch], anchors: Anchors, k: int) -> Iterator[pa.RecordBatch]:
    """The best other rows of each anchor's own label that this task sees."""
    best = Best(len(anchors.length), k)
    for rows in _chunks(batches, anchors):
        own = (rows.labels[:, None] == anchors.codes.labels) & (rows.ids[:, None] != anchors.codes.ids)
        _, high = anchors.bounds(rows)
        pairs = np.nonzero(own & (high >= best.bar))
        best.add(pairs[1], _scores(rows, anchors, pairs), rows.ids[pairs[0]])
    yield pa.RecordBatch.from_arrays([pa.array(a) for a in (anchors.codes.ids[best.want], best.id, best.score)],
                                     ["anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], anchors: Anchors, wants: dict[str, np.ndarray],
               k: int) -> Iterator[pa.RecordBatch]:
    """The best rows of other labels in the score range of each positive that this task sees.

    ``wants`` are the positives: their anchor's place in the block, their rank, ids and scores, and the lowest and
    highest scores wanted.
    """
    best = Best(len(wants["anchor"]), k)
    turns = [np.flatnonzero(wants["turn"] == turn) for turn in range(int(wants["turn"].max(initial=-1)) + 1)]
    for rows in _chunks(batches, anchors):
        low, high = anchors.bounds(rows)
        other = rows.labels[:, None] != anchors.codes.labels
        open_ = np.zeros(other.shape, dtype=bool)
        for turn in turns:  # one positive per anchor at a time
            at = wants["anchor"][turn]
            floor = np.maximum(wants["low"][turn], best.bar[turn])
            open_[:, at] |= (high[:, at] >= floor) & (low[:, at] <= wants["high"][turn])
        pairs = np.nonzero(open_ & other)
        scores = _scores(rows, anchors, pairs)
        for turn in turns:
            want = np.full(len(anchors.length), -1)
            want[wants["anchor"][turn]] = turn
            want = want[pairs[1]]
            fits = (want >= 0) & (scores >= wants["low"][want]) & (scores <= wants["high"][want])
            best.add(want[fits], scores[fits], rows.ids[pairs[0][fits]])
    yield pa.RecordBatch.from_arrays(
        [pa.array(a) for a in (anchors.codes.ids[wants["anchor"][best.want]], wants["id"][best.want],
                               wants["score"][best.want], best.id, best.score)],
        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])


def _first(rows: DataFrame, groups: list[str], score: str, row: str, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc(score), row))
    return rows.withColumn("rank", rank).where(F.col("rank") <= k)


def coded_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    """Store usable vectors in whole numbers with their sign codes; also return the longest vector's length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    parts = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    # Scores of such vectors, and all sums on the way, fit 64 bits.
    short = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x.cast("double") * x) < 2.0 ** 62
    rows = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), parts.alias("parts")).where(short)
            .groupBy("vec_id").agg(F.min(F.struct("label", "parts")).alias("row")).select("vec_id", "row.*"))
    rows = materialize(rows, "vectors")
    size = rows.agg(F.max(F.size("parts"))).first()[0] or 1
    return materialize(rows.mapInArrow(lambda b: _encode(b, size), _CODED), "vector-codes"), size


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, block: int = ANCHORS_PER_BLOCK) -> DataFrame:
    """The best-scoring rows of other labels that score clearly less than an anchor's positive, but not too little.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` chooses anchors by ``vec_id`` and
    ``label``.  Components are rounded down to 1/256, and a score is the inner product of the whole numbers.
    An anchor's positives are the ``positives`` best other rows of its label.  For each of them, the ``negatives``
    best rows of other labels are returned whose score lies between ``least`` and ``most`` hundredths of the
    positive's.  Equal scores are ranked by the smaller ``vec_id``.

    Rows take no part if the id, the label, the vector or any component is null or not finite, or if the squared
    length in whole numbers reaches 2^62.  Of rows with one ``vec_id``, the least by label and vector counts.  A
    shorter vector is continued with zeros.  An empty table gives no rows.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    coded, size = coded_vectors(vectors)
    chosen = materialize(coded.where(is_anchor), "anchors")
    blocks = -(-chosen.count() // block)
    found = []
    for number in range(blocks):
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number
        codes = Codes.of(chosen.where(mine).toArrow(), size)
        if len(codes.ids):
            found.append(_search(coded, spark.sparkContext.broadcast(Anchors(codes)), positives, negatives, least, most))
    rows = spark.createDataFrame([], _FOUND)
    for part in found:
        rows = rows.union(part)
    return _first(rows, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _search(coded: DataFrame, anchors: Broadcast, positives: int, negatives: int, least: int, most: int) -> DataFrame:
    """Each task's best negatives for one block of anchors."""
    near = coded.mapInArrow(lambda b: _positives(b, anchors.value, positives),
                            "anchor_id long, positive_id long, positive_score long")
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives).toArrow()
    ids = anchors.value.codes.ids
    order = np.argsort(ids)
    score = near["positive_score"].to_numpy()
    wants = coded.sparkSession.sparkContext.broadcast({
        "anchor": order[np.searchsorted(ids, near["anchor_id"].to_numpy(), sorter=order)],
        "turn": near["rank"].to_numpy() - 1, "id": near["positive_id"].to_numpy(), "score": score,
        "low": -(-score * least // 100), "high": score * most // 100})
    return coded.mapInArrow(lambda b: _negatives(b, anchors.value, wants.value, negatives), _FOUND)
