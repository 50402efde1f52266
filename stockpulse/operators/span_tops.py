"""The largest sums over many overlapping spans of days, exact, without adding up every day of every span.

A key's sum over a span is the difference of two of its running totals. Keys are dealt into blocks, and each block
meets all spans once, in NumPy: it counts the keys of every span, keeps the best and sends only those on.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Keys and spans compared at once, to bound a task's memory.
KEYS, SPANS = 1024, 1024
#: Fractions are added up as whole billionths, so that a difference of running totals is the exact sum.
PARTS = 1e9
#: Rows added up at once before they are dealt, to bound a task's memory.
ROWS = 1_000_000


class _Running:
    """Running totals of some keys by day. Row ``d`` holds the sums up to day ``d``; days are numbered from 1."""

    def __init__(self, day: np.ndarray, key: np.ndarray, value: np.ndarray, days: int, keys: int):
        def running(x: np.ndarray, kind: type) -> np.ndarray:
            out = np.zeros((days + 1, keys), kind)
            np.add.at(out, (day, key), x)
            return out.cumsum(axis=0, dtype=kind)

        finite = np.isfinite(value)
        plain = np.where(finite, value, 0.0)
        fraction = np.rint((plain - np.floor(plain)) * PARTS)
        self.held, self.whole = running(np.ones(len(day)), np.int32), running(np.floor(plain), np.float64)
        self.fraction = running(fraction, np.int64) if fraction.any() else None
        odd = [] if finite.all() else [(np.inf, value == np.inf), (-np.inf, value == -np.inf), (np.nan, np.isnan(value))]
        self.odd = [(x, running(at, np.int32)) for x, at in odd]

    def between(self, before: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per span (rows) and key (columns): whether the key occurs, and its sum."""
        total = self.whole[last] - self.whole[before]
        if self.fraction is not None:
            total += (self.fraction[last] - self.fraction[before]) / PARTS
        for x, seen in self.odd:
            total[seen[last] > seen[before]] += x
        return self.held[last] > self.held[before], total


def _best(found: pd.DataFrame, n: int) -> pd.DataFrame:
    """The first ``n`` rows of each span by descending value, ties to the smaller key; NaN is the largest, as in Spark."""
    value = found["value"].to_numpy()
    found = found.iloc[np.lexsort((found["key"], np.where(np.isnan(value), -np.inf, -value), found["span"]))]
    return found[found.groupby("span").cumcount() < n]


def block_tops(rows: pd.DataFrame, spans: pd.DataFrame, n: int) -> pd.DataFrame:
    """``first, last, key, value, keys``: the ``n`` largest sums in each span among the keys of one block.

    ``keys`` is how many keys of the block the span holds, in the span's first row, and 0 in its others.
    """
    keys, key = np.unique(rows["key"].to_numpy(), return_inverse=True)
    order = np.argsort(key, kind="stable")
    key, day, value = key[order], rows["day"].to_numpy()[order], rows["value"].to_numpy()[order]
    before, last = spans["first"].to_numpy() - 1, spans["last"].to_numpy()
    days = int(max(last.max(initial=0), day.max(initial=0)))
    best = pd.DataFrame({"span": np.zeros(0, int), "key": keys[:0], "value": np.zeros(0)})
    least, seen = np.full(len(spans), -np.inf), np.zeros(len(spans), np.int64)
    for k in range(0, len(keys), KEYS):
        at = slice(*np.searchsorted(key, [k, k + KEYS]))
        sums = _Running(day[at], key[at] - k, value[at], days, min(KEYS, len(keys) - k))
        found = [best]
        for s in range(0, len(spans), SPANS):
            held, total = sums.between(before[s : s + SPANS], last[s : s + SPANS])
            seen[s : s + SPANS] += held.sum(axis=1)
            bar = least[s : s + SPANS]
            if k == 0 and total.shape[1] > n:
                bar = -np.partition(np.where(held, -total, np.inf), n - 1, axis=1)[:, n - 1]
            span, column = np.nonzero(held & ~(total < bar[:, None]))
            found.append(pd.DataFrame({"span": span + s, "key": keys[k + column], "value": total[span, column]}))
        best = _best(pd.concat(found), n)
        full = best.groupby("span")["value"].agg(["size", "last"]).query("size == @n")
        least[full.index] = full["last"]
    span = best["span"].to_numpy()
    counts = np.where(best["span"].duplicated(), 0, seen[span])
    return pd.DataFrame({"first": before[span] + 1, "last": last[span], "key": best["key"], "value": best["value"], "keys": counts})


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key and day of each ``ROWS`` rows, in order of keys, which compresses well."""
    def added(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        sums = pa.Table.from_batches(held).group_by(["key", "day"], use_threads=False).aggregate([("value", "sum")])
        sums = sums.sort_by([("key", "ascending"), ("day", "ascending")]).select(["day", "key", "value_sum"])
        return sums.rename_columns(["day", "key", "value"]).to_batches(max_chunksize=100_000)

    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= ROWS:
            yield from added(held)
            held, rows = [], 0
    if held:
        yield from added(held)


def top_sums(rows: DataFrame, spans: DataFrame, n: int, size: int | None = None) -> DataFrame:
    """``first, last, key, value, keys, rank``: the ``n`` keys with the largest sums in each span, ties to the smaller key.

    ``keys`` is how many different keys the span holds. ``rows`` holds ``day, key, value`` with days numbered from 1,
    ``spans`` distinct ``first, last``. A key may have many rows on a day: each task adds them up before they travel,
    so that they travel once and a frequent key stays small. The number of blocks grows with the square root of the
    rows, which keeps both a block and what all blocks find small; ``size`` is about how many rows there are, counted
    if not given.
    """
    blocks = math.ceil(math.sqrt((rows.count() if size is None else size) / 16_000)) or 1
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block")
    dealt = spans.select("first", "last", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    typed = rows.select(F.col("day").cast("int"), F.col("key").cast("bigint"), F.col("value").cast("double"))
    sums = typed.mapInArrow(_added_up, "day int, key long, value double")
    found = sums.select(block, "day", "key", "value").groupBy("block").cogroup(dealt.groupBy("block")).applyInPandas(
        lambda own, all_spans: block_tops(own, all_spans, n), "first int, last int, key long, value double, keys long"
    )
    found = found.withColumn("keys", F.sum("keys").over(Window.partitionBy("first", "last")))
    rank = F.row_number().over(Window.partitionBy("first", "last").orderBy(F.desc("value"), F.asc("key")))
    return found.withColumn("rank", rank).filter(F.col("rank") <= n)
