"""Near-duplicate documents: MinHash bands, Bayesian pruning of candidates, exact confirmation.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least a given share.  The search has four steps:

1. every document gets its exact shingle count, a fingerprint of its shingle
   set and a MinHash signature; documents with equal sets form one class and
   only its first member goes on;
2. documents that agree on a whole band of the signature share a bucket.
   Inside a bucket, signatures are compared in batches, and a pair is given up
   as soon as the posterior probability of a sufficient similarity falls below
   the chosen miss probability;
3. the pairs that remain split the documents into small groups.  Each document's
   whole text is sent to its group once, and links are confirmed on the full
   shingle sets;
4. the connected components of the confirmed links are the result.

Buckets and groups are searched from document to document: a document that has
been reached is not compared with other reached ones, so a bucket of n near
copies yields fewer than n links, never all pairs.  A bucket or group too large for
one task is cut into blocks, and every pair of blocks is searched in a task of
its own, so memory is bounded and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.llm.batches import broadcast_if_small, id_and_text, text_slices, whole_groups
from roadlens.llm.components import connected_components
from roadlens.llm.words import mix, run_hashes, text_buffer, word_hashes, word_spans
from roadlens.session import materialize

# A pair at similarity 0.85 misses all 30 bands of 5 hashes with probability 2e-8, one at 0.8 with 6e-6.
BANDS, ROWS = 30, 5
# Hashes compared before each decision on a pair.
BATCH = 30
# A pair is given up when a sufficient similarity is less likely than this.
MISS_PROBABILITY = 1e-6
# Signatures, and bytes of text, that one task compares at a time.
BLOCK_DOCS, BLOCK_BYTES = 8192, 16 << 20

_SALTS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64))
_XOR = (_SALTS >> np.uint64(32)).astype(np.uint32)
_TIMES = _SALTS.astype(np.uint32) | np.uint32(1)
_CACHED = 1 << 15


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text.

    A text with fewer words than a shingle has its whole sequence as the only
    shingle; a null text or one without words has none.
    """
    data, offsets = text_buffer(texts)
    starts, ends, first = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    runs = run_hashes(words, shingle_words)
    out = []
    for a, b in zip(first[:-1], first[1:]):
        n = b - a
        out.append(np.unique(runs[a:b - shingle_words + 1]) if n >= shingle_words
                   else run_hashes(words[a:b], n) if n else np.empty(0, np.uint64))
    return out


def minhash(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 32-bit MinHash values per non-empty set."""
    flat = np.concatenate(sets).astype(np.uint32)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    out = np.full((len(sets), BANDS * ROWS), 0xFFFFFFFF, dtype=np.uint32)
    for lo in range(0, len(flat), _CACHED):  # pieces that stay in the processor's cache
        piece = flat[lo:lo + _CACHED]
        i, j = np.searchsorted(starts, lo, side="right") - 1, np.searchsorted(starts, lo + len(piece), side="left")
        cuts = np.maximum(starts[i:j] - lo, 0)
        for k in range(BANDS * ROWS):
            least = np.minimum.reduceat((piece ^ _XOR[k]) * _TIMES[k], cuts)
            np.minimum(out[i:j, k], least, out=out[i:j, k])
    return out


_SIGNED = "doc_id long, n_shingles long, set_low long, set_high long, bands array<long>, signature binary"


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        sets = shingle_sets(batch.column("text"), shingle_words)
        full = [i for i, s in enumerate(sets) if len(s)]
        low, high = np.zeros(len(sets), np.uint64), np.zeros(len(sets), np.uint64)
        bands: list = [None] * len(sets)
        signatures: list = [None] * len(sets)
        if full:
            values = minhash([sets[i] for i in full])
            keys = values.reshape(len(full), BANDS, ROWS).astype(np.uint64)
            with np.errstate(over="ignore"):
                key = np.arange(1, BANDS + 1, dtype=np.uint64) * np.ones((len(full), 1), np.uint64)
                for r in range(ROWS):
                    key = mix(key * np.uint64(0x100000001B3) + keys[:, :, r])
                for i in full:
                    low[i], high[i] = sets[i].sum(dtype=np.uint64), mix(sets[i]).sum(dtype=np.uint64)
            small = (values & np.uint32(255)).astype(np.uint8)
            for row, i in enumerate(full):
                bands[i], signatures[i] = key[row].view(np.int64), small[row].tobytes()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(low.view(np.int64)),
             pa.array(high.view(np.int64)), pa.array(bands, pa.list_(pa.int64())), pa.array(signatures, pa.binary())],
            names=["doc_id", "n_shingles", "set_low", "set_high", "bands", "signature"])


def least_matches(similarity: float, miss: float = MISS_PROBABILITY) -> np.ndarray:
    """For 0, BATCH, 2 * BATCH ... compared hashes, the fewest matches at which a pair is kept.

    The similarity has a uniform prior, and a byte of two different hashes
    matches by chance once in 256 times.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    p = grid + (1 - grid) / 256
    out = [0]
    for n in range(BATCH, BANDS * ROWS + 1, BATCH):
        m = np.arange(n + 1)[:, None]
        weight = m * np.log(p) + (n - m) * np.log1p(-p)
        weight = np.exp(weight - weight.max(axis=1, keepdims=True))
        likely = weight[:, grid >= similarity].sum(axis=1) / weight.sum(axis=1)
        out.append(int(np.argmax(likely >= miss)))
    return np.array(out)


def _possible_links(batches: Iterator[pa.RecordBatch], least: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch, starts in whole_groups(batches, ["bucket", "i", "j"]):
        ids = batch.column("doc_id").to_numpy()
        width = BANDS * ROWS
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint8).reshape(-1, width)
        a, b = [], []
        for lo, hi in zip(starts[:-1], starts[1:]):
            todo = np.arange(lo, hi)
            reached: list[int] = []
            while len(todo):
                if not reached:
                    reached, todo = [todo[0]], todo[1:]
                x, alive = reached.pop(), todo
                matches = np.zeros(len(todo), np.int64)
                for k in range(1, len(least)):
                    cols = slice((k - 1) * BATCH, k * BATCH)
                    matches = matches + (signatures[alive, cols] == signatures[x, cols]).sum(axis=1)
                    keep = matches >= least[k]
                    alive, matches = alive[keep], matches[keep]
                if len(alive):
                    a += [ids[x]] * len(alive)
                    b += ids[alive].tolist()
                    reached += alive.tolist()
                    todo = np.setdiff1d(todo, alive, assume_unique=True)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def linked_sets(sets: list[np.ndarray], similarity_percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets as all sufficiently similar pairs would, fewer than there are sets."""
    sizes = np.array([len(s) for s in sets])
    distinct, flat = np.unique(np.concatenate(sets), return_inverse=True)
    todo, own = np.arange(len(sets)), np.split(flat, np.cumsum(sizes)[:-1])
    marked = np.zeros(len(distinct), dtype=bool)
    links: list[tuple[int, int]] = []
    reached: list[int] = []
    while len(todo):
        if not reached:
            reached, flat, todo = [int(todo[0])], flat[sizes[todo[0]]:], todo[1:]
            continue
        x = reached.pop()
        marked[own[x]] = True
        starts = np.cumsum(sizes[todo]) - sizes[todo]
        common = np.add.reduceat(marked[flat], starts, dtype=np.int64)
        marked[own[x]] = False
        found = 100 * common >= similarity_percent * (sizes[x] + sizes[todo] - common)
        if found.any():
            links += [(x, int(y)) for y in todo[found]]
            reached += todo[found].tolist()
            flat, todo = flat[np.repeat(~found, sizes[todo])], todo[~found]
    return links


def _confirmed_links(batches: Iterator[pa.RecordBatch], shingle_words: int,
                     similarity_percent: int) -> Iterator[pa.RecordBatch]:
    for batch, starts in whole_groups(batches, ["bucket", "i", "j"]):
        ids = batch.column("doc_id").to_numpy()
        a, b = [], []
        for lo, hi in zip(starts[:-1], starts[1:]):
            sets = [s for part in text_slices(iter([batch.slice(lo, hi - lo)]))
                    for s in shingle_sets(part.column("text"), shingle_words)]
            for x, y in linked_sets(sets, similarity_percent):
                a.append(ids[lo + x])
                b.append(ids[lo + y])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _in_blocks(members: DataFrame, blocks: str) -> DataFrame:
    """Send every member of a bucket to each pair of blocks that holds its own; a small bucket is one block."""
    return (members.withColumn("own", F.expr(f"pmod(xxhash64(doc_id), {blocks})"))
            .withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
            .withColumns({"i": F.least("own", "other"), "j": F.greatest("own", "other")})
            .drop("own", "other"))


def _search(members: DataFrame, function, columns: list[str]) -> DataFrame:
    return (members.select("bucket", "i", "j", *columns).repartition("bucket", "i", "j")
            .sortWithinPartitions("bucket", "i", "j").mapInArrow(function, "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity_percent: int = 80) -> DataFrame:
    """Group documents that are near duplicates of each other, directly or through others.

    Returns one row per document: ``doc_id``, ``n_shingles`` (distinct shingles),
    ``component_id`` (the smallest ``doc_id`` it is linked to, itself included)
    and ``kept`` (true for one document of each group).  Documents with a null
    text or without words have no shingles and are linked with nothing.
    A repeated row is returned as often as it occurs.  Rows without a ``doc_id``
    and other columns are ignored.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    texts = id_and_text(docs)
    signed = materialize(texts.mapInArrow(partial(_sign, shingle_words=shingle_words), _SIGNED), "signatures")
    same = ["n_shingles", "set_low", "set_high"]
    copies = materialize(signed.where("n_shingles > 0").groupBy(*same)
                         .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "copied-sets")
    # Only classes with copies are looked up, so that unique documents are not shuffled for them.
    classes = materialize(signed.select("doc_id", *same).join(copies, same)
                          .select("doc_id", "first_id").distinct(), "copies")
    firsts = signed.where("n_shingles > 0").join(classes.where("doc_id <> first_id"), "doc_id", "left_anti")

    keyed = firsts.select("doc_id", F.explode("bands").alias("bucket"))
    shared = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = _in_blocks(keyed.join(shared, "bucket"), f"ceil(n / {BLOCK_DOCS})").drop("n")
    members = members.join(signed.select("doc_id", "signature"), "doc_id")
    least = least_matches(similarity_percent / 100)
    possible = _search(members, partial(_possible_links, least=least), ["doc_id", "signature"])
    groups = connected_components(possible).select(F.col("node").alias("doc_id"), F.col("component").alias("bucket"))

    grouped = materialize(texts.join(broadcast_if_small(groups, "groups"), "doc_id").withColumn("size", F.octet_length("text")), "candidates")
    sizes = grouped.groupBy("bucket").agg(F.sum("size").alias("total"))
    members = _in_blocks(grouped.join(sizes, "bucket"), f"ceil(total / {BLOCK_BYTES})")
    confirm = partial(_confirmed_links, shingle_words=shingle_words, similarity_percent=similarity_percent)
    links = connected_components(_search(members, confirm, ["doc_id", "text"]))

    linked = links.select(F.col("node").alias("first_id"), "component")
    moved = (classes.join(linked, "first_id", "full")
             .select(F.coalesce("doc_id", "first_id").alias("doc_id"), F.coalesce("component", "first_id").alias("component")))
    return (signed.select("doc_id", "n_shingles").join(moved, "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.expr("doc_id = component_id")))


def duplicate_documents(spark, data_dir: str) -> DataFrame:
    """Near duplicates of the documents table by three-word shingles at a similarity of 0.85."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), 3, 85)
