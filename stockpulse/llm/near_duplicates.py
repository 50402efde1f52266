"""Near duplicates by SimHash, linked through pivot distance tables.

A fingerprint is the bitwise majority of the hashes of a text's word shingles. Two fingerprints within ``radius``
bits differ by at most ``radius`` in their distance to any third fingerprint. So a table of distances to fixed
reference fingerprints (pivots) finds the pairs: the first few pivot distances are cut in overlapping halves and
deal fingerprints to cells in which every close pair meets at least once, the others discard pairs by their largest
coordinate difference, and what survives is compared bit by bit.

Equal fingerprints are one node throughout, so a crowd of copies costs one row. A cell with more than ``CELL``
different fingerprints is not compared pair by pair: its members are linked through the bit patterns halfway
between them, which is exact as well and grows with the members, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.operators.components import component_roots

BITS = 64
SEED = 42
CELL = 4096
#: Random reference fingerprints, the same in every run.
PIVOTS = np.random.default_rng(11).integers(0, 2**64, 64, dtype=np.uint64)
#: Hashes voted on at a time, which bounds memory for very long texts.
VOTES = 1 << 16


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit majority of the XXH64 hashes of a text's word shingles; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z are lowered, only ASCII white space splits
    n = min(shingle_words, len(words))
    if not n:
        return 0
    shingles = words if n == 1 else map(b" ".join, zip(*(words[i:] for i in range(n)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), VOTES):
        votes += np.unpackbits(hashes[at : at + VOTES].view(np.uint8), bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, text_hash, fp`` per row of ``docs``; ``text_hash`` tells rows apart that share an id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            fps = np.array([fingerprint(t.as_py(), shingle_words) for t in b.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(fps.view(np.int64))], ["doc_id", "text_hash", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, fp long")


def _distances(fps: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.bitwise_count(fps[:, None] ^ pivots[None, :]).astype(np.int16)


def _cells(fps: np.ndarray, levels: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(cell, fingerprint) rows. Each level halves the cells by the distance to one pivot.

    The halves overlap by ``radius``, so that two close fingerprints are always together in one of them.
    """
    cell = np.zeros(len(fps), np.uint64)
    for pivot in PIVOTS[:levels]:
        at = np.bitwise_count(fps ^ pivot)
        near, far = at < BITS // 2, at >= BITS // 2 - radius
        fps = np.concatenate([fps[near], fps[far]])
        cell = np.concatenate([cell[near] * np.uint64(2), cell[far] * np.uint64(2) + np.uint64(1)])
    return cell, fps


def _close_pairs(fps: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints within ``radius`` bits, by pivot distances first and then by their bits."""
    table = _distances(fps, PIVOTS[-8:])
    order = np.argsort(table[:, 0], kind="stable")
    table, sorted_fps = table[order], fps[order]
    last = np.searchsorted(table[:, 0], table[:, 0] + radius, side="right")
    count = last - np.arange(len(fps)) - 1
    a = np.repeat(np.arange(len(fps), dtype=np.int32), count)
    b = (np.arange(len(a)) - np.repeat(np.cumsum(count) - count, count) + a + 1).astype(np.int32)
    for k in range(1, table.shape[1]):
        near = np.abs(table[a, k] - table[b, k]) <= radius
        a, b = a[near], b[near]
    near = np.bitwise_count(sorted_fps[a] ^ sorted_fps[b]) <= radius
    return order[a[near]], order[b[near]]


def _local_stars(fps: np.ndarray, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The pairs of one cell as stars: each linked fingerprint beside the first of its component."""
    root = np.arange(len(fps))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = np.flatnonzero(root != np.arange(len(fps)))
    if len(linked):
        yield fps[linked], fps[root[linked]]


def _links(cells: DataFrame, radius: int) -> DataFrame:
    """``a, b`` links found in cells; members of crowded cells come back as ``a`` alone."""
    def batch(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), right], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_cell, held, crowded = None, np.zeros(0, np.uint64), False

        def closed() -> Iterator[pa.RecordBatch]:
            if crowded:
                yield batch(held, None)
            elif len(held) > 1:
                for stars in _local_stars(held, *_close_pairs(held, radius)):
                    yield batch(*stars)

        for b in batches:
            cell, fps = (b.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i in range(2))
            cuts = np.flatnonzero(np.diff(cell)) + 1
            for part_cell, part in zip(cell[np.concatenate([[0], cuts])] if len(cell) else [], np.split(fps, cuts), strict=False):
                if part_cell != held_cell:
                    yield from closed()
                    held_cell, held, crowded = part_cell, part, False
                else:
                    held = np.concatenate([held, part])
                if len(held) > CELL:  # pass them on as they come: a cell of any size takes little memory
                    yield batch(held, None)
                    held, crowded = held[:0], True
        yield from closed()

    return cells.repartition("cell").sortWithinPartitions("cell", "fp").mapInArrow(run, "a long, b long")


def _halfway_links(members: DataFrame, radius: int) -> DataFrame:
    """Exact links among many fingerprints, without comparing pairs.

    Two of them are within ``radius`` bits if and only if some bit pattern lies within half the radius (rounded
    down) of one and half (rounded up) of the other. Each fingerprint is dealt to the patterns around it, and those
    that meet at a pattern are linked to the smallest that came by the shorter way. A pattern has a bounded number
    of neighbours, whatever the number of rows.
    """
    masks = [sum(1 << i for i in flips) for n in range(radius - radius // 2 + 1) for flips in combinations(range(BITS), n)]
    signed = F.array(*[F.lit(m - 2**64 if m >= 2**63 else m).cast("long") for m in masks])
    met = members.select("fp", F.explode(signed).alias("mask")).select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("at"), (F.bit_count("mask") <= radius // 2).alias("short"))
    anchors = met.filter("short").groupBy("at").agg(F.min("fp").alias("b"))
    return met.join(anchors, "at").filter("fp <> b").select(F.col("fp").alias("a"), "b").distinct()


def linked_fingerprints(fps: DataFrame, radius: int) -> DataFrame:
    """``a, b`` links that join all fingerprints (column ``fp``, distinct) within ``radius`` bits of each other."""
    # A pivot leaves about 0.6 of a cell in each half. Cells of CELL / 8 on average leave room for uneven ones.
    levels = min(len(PIVOTS) - 8, max(0, int(np.ceil(np.log(max(1, fps.count()) / (CELL / 8)) / -np.log(0.6)))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            cell, out = _cells(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64), levels, radius)
            yield pa.RecordBatch.from_arrays([pa.array(cell.view(np.int64)), pa.array(out.view(np.int64))], ["cell", "fp"])

    found = _links(fps.select("fp").mapInArrow(run, "cell long, fp long"), radius).checkpoint()
    crowded = found.filter("b is null").select(F.col("a").alias("fp")).distinct()
    return found.filter("b is not null").unionAll(_halfway_links(crowded, radius))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``doc_id, text_hash, fp, component_id, first`` per row of ``docs (doc_id, text)``.

    Rows whose fingerprints link, directly or through others, share a ``component_id``: their smallest ``doc_id``.
    ``first`` is true on the rows that stand for their component (the smallest id, and of rows that share it the
    smallest text hash); repeated rows are equal in every column. A text without words, null included, has
    fingerprint 0. Rows without an id have a component of null only if no linked row has one. An empty table gives
    an empty result.
    """
    rows = fingerprints(docs, shingle_words).checkpoint()
    order = "struct(doc_id is null as no_id, doc_id, text_hash)"
    nodes = rows.groupBy("fp").agg(F.min(F.expr(order)).alias("least")).checkpoint()
    roots = component_roots(linked_fingerprints(nodes, radius))
    rooted = nodes.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    least = rooted.groupBy("root").agg(F.min("least").alias("head"))
    heads = rooted.join(least, "root").select("fp", "head")
    return rows.join(heads, "fp").select(
        "doc_id", "text_hash", "fp", F.col("head.doc_id").alias("component_id"),
        (F.expr(order) == F.col("head")).alias("first"))


def keep_one(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``docs`` with one row left of each group of near duplicates, all columns as they were."""
    firsts = near_duplicates(docs, shingle_words, radius).filter("first").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    marked = docs.withColumn("__hash", F.xxhash64("text"))
    kept = marked.join(firsts.withColumnRenamed("__hash", "__first"), F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.col("__hash") == F.col("__first")))
    return kept.dropDuplicates(["__id", "__first"]).select(*[F.col(f"`{c}`") for c in docs.columns])
