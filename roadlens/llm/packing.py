"""Pack pieces of documents into as few fixed-length training sequences as possible.

Bin packing depends on the lengths alone, and there are no more lengths than a
sequence has tokens.  So the packing is planned on the histogram of lengths,
which stays small at any corpus size:

1. dominance reduction (Martello and Toth): sequences of one or two pieces that
   are provably at least as good as every alternative are fixed at once;
2. the rest is packed best-fit, longest pieces first.

Spark counts the histogram, numbers the pieces of each length, and gives each
number its place in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlens.llm.tokens import document_pieces, read_ranks
from roadlens.session import materialize

# A sequence layout: (length, number of such pieces) in order, and how many sequences have it.
Layout = tuple[tuple[tuple[int, int], ...], int]
# Pieces of one length that are numbered in one task.
NUMBERED = 200_000


def dominant_layouts(counts: np.ndarray, capacity: int) -> list[Layout]:
    """Take out of ``counts`` (pieces by length) the sequences that dominate all others holding their longest piece.

    A piece that no other piece fits beside stays alone.  A pair dominates if it
    fills the sequence exactly, or if its second piece is the longest that fits
    and no two pieces fit there together: whatever else stood beside the first
    piece could change places with the second.
    """
    fixed: list[Layout] = []
    for length in range(capacity, 0, -1):
        while counts[length]:
            gap = capacity - length
            counts[length] -= 1  # the piece itself does not fit beside itself
            fitting = np.flatnonzero(counts[:gap + 1])
            counts[length] += 1
            if not len(fitting):
                fixed.append((((length, 1),), int(counts[length]) if gap < length else 1))
                counts[length] -= fixed[-1][1]
                continue
            other, least = int(fitting[-1]), int(fitting[0])
            second = least if counts[least] - (least == length) > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
            if other < gap and least + second <= gap:
                break
            if other == length:
                n = int(counts[length]) // 2
                fixed.append((((length, 2),), n))
                counts[length] -= 2 * n
            else:
                # Where two pieces would not fit, that holds only while this longest fitting length lasts.
                n = int(min(counts[length], counts[other]))
                fixed.append((((length, 1), (other, 1)), n))
                counts[length] -= n
                counts[other] -= n
    return fixed


def best_fit_layouts(counts: np.ndarray, capacity: int) -> list[Layout]:
    """Best fit, longest first: every piece goes where it leaves the least room, for all equal sequences at once."""
    open_by_room: dict[int, list[Layout]] = {capacity: []}
    rooms: list[int] = []

    def put(layout: tuple, n: int, room: int) -> None:
        if n:
            if not open_by_room.get(room):
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((layout, n))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, layout, n = capacity, (), left
            else:
                room = rooms[at]
                layout, n = open_by_room[room].pop()
                if not open_by_room[room]:
                    rooms.pop(at)
            each = min(room // length, left)
            used = min(n, left // each)
            put((*layout, (length, each)), used, room - each * length)
            if layout:
                put(layout, n - used, room)
            left -= used * each
    return [layout for layouts in open_by_room.values() for layout in layouts]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Layout]:
    """Layouts that hold every piece of the histogram (length to number) once."""
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in histogram.items():
        counts[length] = n
    return dominant_layouts(counts, capacity) + best_fit_layouts(counts, capacity)


def _places(layouts: list[Layout], capacity: int) -> dict[int, np.ndarray]:
    """For each length, rows of (first number, first sequence, pieces per sequence, offset), by first number."""
    rows: dict[int, list[tuple]] = {}
    numbered = np.zeros(capacity + 1, dtype=np.int64)
    sequence = 0
    for layout, n in layouts:
        offset = 0
        for length, each in layout:
            rows.setdefault(length, []).append((numbered[length], sequence, each, offset))
            numbered[length] += n * each
            offset += length * each
        sequence += n
    return {length: np.array(r, dtype=np.int64) for length, r in rows.items()}


def _place(batches: Iterator[pa.RecordBatch], places: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lengths, numbers = batch.column("length").to_numpy(), batch.column("number").to_numpy()
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(order) else []:
            length, number = lengths[rows[0]], numbers[rows]
            table = places[int(length)]
            first, base, each, start = table[np.searchsorted(table[:, 0], number, side="right") - 1].T
            sequence[rows] = base + (number - first) // each
            offset[rows] = start + (number - first) % each * length
        yield batch.drop_columns(["number"]).append_column("sequence_id", pa.array(sequence)).append_column(
            "offset", pa.array(offset))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, without gaps or overlaps in a sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``); other
    columns are kept.  It is read twice, so pass a stored table.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(histogram, capacity), capacity)
    # Pieces of one length are numbered in many small parts, each after the pieces of the parts before it.
    parts = max(histogram.values(), default=0) // NUMBERED + 1
    cut = pieces.withColumn("part", F.expr(f"pmod(xxhash64(doc_id, piece), {parts})"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = (cut.groupBy("length", "part").agg(F.count("*").alias("n"))
             .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = (cut.withColumn("number", F.row_number().over(within) - 1).join(sizes, ["length", "part"])
                .withColumn("number", F.col("number") + F.col("before")).select(*pieces.columns, "number"))
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.mapInArrow(partial(_place, places=places), schema)


def pack_documents(docs: DataFrame, ranks: bytes, capacity: int = 2048) -> DataFrame:
    """Pack whole documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``start``, ``length``,
    ``ids_crc32`` (checksum of the piece's token ids), ``sequence_id`` and
    ``offset``.  Null and empty texts take one token; an empty table gives an
    empty result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    pieces = document_pieces(docs, ranks, capacity)
    return pack_pieces(materialize(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"), capacity)


def packed_documents(spark, data_dir: str) -> DataFrame:
    """The documents table in sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_ranks())
