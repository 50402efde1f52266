"""Exact neighbour searches among vectors of a few dimensions, without comparing all pairs.

Space is cut into leaves of about equally many vectors, by medians of a bounded sample. A leaf travels as one row of
arrays together with the box around its vectors. Two leaves meet only where their boxes are near enough to matter, and
are then compared in NumPy. The sample decides how evenly leaves are filled, never what is found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import stored

#: Vectors per leaf, and how many vectors at most are sampled to place the cuts.
LEAF, SAMPLE = 1000, 100_000


def cuts(sample: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """(dimension, value) of every cut of a balanced tree, the cuts below cut ``i`` at ``2 i + 1`` and ``2 i + 2``."""
    dims, values = np.zeros(2**depth - 1, int), np.zeros(2**depth - 1)
    parts = {0: sample}
    for i in range(len(dims)):
        part = parts.pop(i)
        if len(part):
            dims[i] = np.ptp(part, axis=0).argmax()
            values[i] = np.median(part[:, dims[i]])
        above = part[:, dims[i]] > values[i]
        if 2 * i + 1 < len(dims):
            parts |= {2 * i + 1: part[~above], 2 * i + 2: part[above]}
    return dims, values


def box_distance(low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray) -> np.ndarray:
    """The least distance between boxes, broadcast over all but the last axis."""
    gap = np.maximum(np.maximum(low - other_high, other_low - high), 0.0)
    return np.sqrt((gap * gap).sum(axis=-1))


def leaves(points: DataFrame, dims: list[str], extra: list[str]) -> DataFrame:
    """``leaf, vectors, low, high`` and an array of each column in ``extra``; stored. ``vectors`` is flat."""
    size = points.count()
    depth = max(0, int(np.log2(max(1, min(size, SAMPLE * 10) / LEAF))))
    sample = points.select(*dims).orderBy(F.xxhash64(*dims)).limit(SAMPLE).toPandas().to_numpy(float) if depth else np.zeros((0, len(dims)))
    dimension, value = cuts(sample, depth)

    def leaf_of(*columns: pa.Array) -> pa.Array:
        x = np.stack([c.to_numpy(zero_copy_only=False) for c in columns], 1)
        at = np.zeros(len(x), int)
        for _ in range(depth):
            at = 2 * at + 1 + (x[np.arange(len(x)), dimension[at]] > value[at])
        return pa.array(at)

    leaf = F.arrow_udf(leaf_of, "long")(*dims)
    return stored(points.withColumn("leaf", leaf).groupBy("leaf").agg(
        F.flatten(F.collect_list(F.array(*dims))).alias("vectors"), F.array(*[F.min(d) for d in dims]).alias("low"), F.array(*[F.max(d) for d in dims]).alias("high"),
        *[F.collect_list(c).alias(c) for c in extra]), "leaves")


def meetings(parts: DataFrame, width: int, reach: Callable[[pd.Series, np.ndarray], np.ndarray]) -> DataFrame:
    """Each leaf's row beside the rows of the leaves near it, whose columns start with ``other_``.

    ``reach`` says how far to look from each vector of a leaf, and ``who`` which of them reach the other leaf's box.
    """
    # One box per leaf: at most ten for each sampled vector.
    boxes = parts.select("leaf", "low", "high").toPandas()
    low, high = (np.stack(boxes[c]) if len(boxes) else np.zeros((0, width)) for c in ("low", "high"))

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for _, row in pdf.iterrows():
                x = row["vectors"].reshape(-1, width)
                far = reach(row, x)
                # First by the leaf's own box, then by its single vectors.
                close = np.flatnonzero(box_distance(row["low"], row["high"], low, high) <= far.max())
                who = {i: np.flatnonzero(box_distance(x, x, low[i], high[i]) <= far) for i in close}
                close = [i for i in close if len(who[i])]
                yield pd.DataFrame({"leaf": row["leaf"], "other_leaf": boxes["leaf"].to_numpy()[close], "who": [who[i] for i in close]})

    pairs = stored(parts.mapInPandas(near, "leaf long, other_leaf long, who array<int>"), "leaf-pairs")
    other = parts.select(*[F.col(c).alias(f"other_{c}") for c in parts.columns])
    # Comparing is far more work than the small tables suggest, so it is spread by the number of pairs.
    pairs = pairs.repartition(-(-pairs.count() // 16) or 1)
    return pairs.join(parts, "leaf").join(other, "other_leaf")


def distances(x: np.ndarray, y: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, distances to all of ``y``) for a few rows of ``x`` at a time."""
    step = max(1, 100_000 // max(1, len(y)))
    for at in range(0, len(x), step):
        d2 = np.zeros((len(x[at : at + step]), len(y)))
        for f in range(x.shape[1]):
            d2 += (x[at : at + step, f, None] - y[None, :, f]) ** 2
        yield at, np.sqrt(d2)


def kth_distances(points: DataFrame, dims: list[str], k: int) -> DataFrame:
    """``*dims, kth``: the distance from every distinct vector to its k-th nearest, itself the first; NULL below k rows.

    Equal vectors are searched once, and as neighbours k copies of one are as good as any more. The k-th nearest in a
    vector's own leaf bounds how far the search must go.
    """
    width = len(dims)
    distinct = points.groupBy(*dims).agg(F.least(F.count(F.lit(1)), F.lit(k)).cast("int").alias("copies"))

    def nearest(x: np.ndarray, y: np.ndarray, copies: np.ndarray) -> np.ndarray:
        """The k least distances from each of ``x`` to ``y``, infinite where there are fewer."""
        y = np.repeat(y, copies, axis=0)
        y = np.concatenate([y, np.full((max(0, k - len(y)), width), np.inf)])
        return np.concatenate([np.partition(d, k - 1, axis=1)[:, :k] for _, d in distances(x, y)])

    parts = leaves(distinct, dims, ["copies"])
    met = meetings(parts, width, lambda row, x: nearest(x, x, row["copies"]).max(axis=1))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                x = row.vectors.reshape(-1, width)[row.who]
                near = nearest(x, row.other_vectors.reshape(-1, width), row.other_copies)
                yield pd.DataFrame(dict(zip(dims, x.T))).assign(near=list(near))

    near = met.select("vectors", "who", "other_vectors", "other_copies").mapInPandas(run, ", ".join([*(f"{d} double" for d in dims), "near array<double>"]))
    kth = F.get(F.array_sort(F.flatten(F.collect_list("near"))), k - 1)
    return near.groupBy(*dims).agg(kth.alias("kth")).withColumn("kth", F.when(F.col("kth") < float("inf"), F.col("kth")))


def forest(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the least node that the links between ``a`` and ``b`` connect it to."""
    root = np.arange(size)
    while True:
        least, new = np.minimum(root[a], root[b]), root.copy()
        for at in (a, b, root[a], root[b]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def linked_cells(points: DataFrame, dims: list[str], node: str, eps: float) -> tuple[DataFrame, DataFrame]:
    """``node, cell`` of every vector, and links ``a, b`` between cells: vectors within ``eps`` are connected, no others.

    Cells are so narrow that all vectors in one are neighbours, so a crowded spot is a single node, named by its least
    ``node``. Two cells are linked at once if even the far sides of their boxes are close; only cells whose boxes
    leave it open have their vectors compared. From each pair of leaves just enough links are kept to connect what
    is connected.
    """
    width, keys = len(dims), [f"at_{d}" for d in dims]
    side = eps / np.sqrt(width) * (1 - 1e-9)
    placed = points.select(node, *dims, *[F.floor(F.col(d) / side).alias(k) for d, k in zip(dims, keys, strict=True)])
    cells = stored(placed.groupBy(*keys).agg(
        F.min(node).alias("cell"), F.count(F.lit(1)).alias("size"), F.array(*[F.min(d) for d in dims]).alias("near_corner"), F.array(*[F.max(d) for d in dims]).alias("far_corner"),
        *[((F.min(d) + F.max(d)) / 2).alias(d) for d in dims]), "cells")
    parts = leaves(cells, dims, ["cell", "near_corner", "far_corner"])
    # No vector is further than eps / 2 from the middle of its cell's box.
    met = meetings(parts, width, lambda row, x: np.full(len(x), 2 * eps)).filter("leaf <= other_leaf")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for row in pdf.itertuples():
                names, first = np.unique(np.concatenate([row.cell[row.who], row.other_cell]), return_index=True)
                low, high = (np.stack([*one[row.who], *other])[first] for one, other in ((row.near_corner, row.other_near_corner), (row.far_corner, row.other_far_corner)))
                middle = (low + high) / 2
                square = (middle * middle).sum(axis=1)
                # Rough distances between all middles leave the few pairs worth exact ones.
                i, j = np.nonzero(np.triu(square[:, None] + square - 2 * middle @ middle.T <= 4 * eps * eps + 1e-9 * (1 + square.max()), 1))
                gap, back = low[i] - high[j], low[j] - high[i]
                sure = (np.minimum(gap, back) ** 2).sum(axis=1) <= eps * eps
                root = forest(i[sure], j[sure], len(names))
                own = np.flatnonzero(root != np.arange(len(root)))
                unsure = ((np.maximum(np.maximum(gap, back), 0.0) ** 2).sum(axis=1) <= eps * eps) & (root[i] != root[j])
                yield pd.DataFrame({"a": names[np.concatenate([root[own], i[unsure]])], "b": names[np.concatenate([own, j[unsure]])],
                                    "sure": np.arange(len(own) + unsure.sum()) < len(own)})

    columns = [f"{o}{c}" for o in ("", "other_") for c in ("cell", "near_corner", "far_corner")]
    links = stored(met.select("who", *columns).mapInPandas(compare, "a long, b long, sure boolean").distinct(), "cell-links")
    sure, unsure = (links.filter(c).select("a", "b") for c in ("sure", "not sure"))
    members = placed.join(cells.select("cell", "size", *keys), keys)

    # Vectors travel in blocks, so that no crowded cell has to fit into one row.
    block = F.pmod(F.xxhash64(node), F.ceil(F.col("size") / LEAF)).alias("block")
    asked = members.join(unsure.select(F.explode(F.array("a", "b")).alias("cell")).distinct(), "cell", "left_semi")
    blocks = stored(asked.groupBy("cell", block).agg(F.flatten(F.collect_list(F.array(*dims))).alias("x")), "cell-vectors")

    def touch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            close = [any((d <= eps).any() for _, d in distances(r.x.reshape(-1, width), r.y.reshape(-1, width))) for r in pdf.itertuples()]
            yield pdf.loc[close, ["a", "b"]]

    both = unsure.join(blocks.select(F.col("cell").alias("a"), "x"), "a").join(blocks.select(F.col("cell").alias("b"), F.col("x").alias("y")), "b")
    return members.select(node, "cell"), sure.unionAll(both.select("a", "b", "x", "y").mapInPandas(touch, "a long, b long").distinct())
