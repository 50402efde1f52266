"""Exponential smoothing, Holt's trend and Croston's method for the series of many SKUs at once.

All three are linear recurrences: a row's state is a fixed matrix times the state before it, plus the row's own input.
Two such steps make one step of twice the reach, so the states of all rows in a batch follow from about log2(longest
series) vector operations, with no loop over rows or SKUs. Rows come partitioned by SKU and in series order; a series
is bounded by the calendar (days x zones), never by shipment volume, so a batch holds whole series.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SERIES_ORDER = ["date", "temp_category"]


class Series(NamedTuple):
    """Whole series end to end: SKU, day number and boxes of each row, and its place in its series from 0."""

    sku: np.ndarray
    day: np.ndarray
    boxes: np.ndarray
    place: np.ndarray

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Each row's value one row before in its series; NaN on the first."""
        return np.where(self.place > 0, np.roll(values, 1), np.nan)


def places(new: np.ndarray) -> np.ndarray:
    """Each row's distance to the last one that is marked as new."""
    at = np.arange(len(new))
    return at - np.maximum.accumulate(np.where(new, at, 0))


def changes(*columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the one before; the first always does."""
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[: len(columns[0])]


def states(inputs: np.ndarray, place: np.ndarray, step: np.ndarray) -> np.ndarray:
    """``state = step @ state before + input`` for every row, each series starting from its first input."""
    state, reach = inputs.astype(float), 1
    while reach <= place.max(initial=0):
        later = np.flatnonzero(place >= reach)
        state[later] += state[later - reach] @ step.T
        step, reach = step @ step, 2 * reach
    return state


def smoothed(values: np.ndarray, place: np.ndarray, alpha: float) -> np.ndarray:
    """Exponential smoothing of each column of ``values``, starting from the first value."""
    return states(np.where(place[:, None] > 0, alpha, 1.0) * values, place, np.eye(values.shape[1]) * (1 - alpha))


def exponential(alpha: float = 0.3) -> Callable[[Series], dict[str, np.ndarray]]:
    """``ema`` with e_0 = y_0 and e_t = a y_t + (1 - a) e_(t-1); the forecast is the level before."""
    def columns(s: Series) -> dict[str, np.ndarray]:
        level = smoothed(s.boxes[:, None], s.place, alpha)[:, 0]
        return {"ema": level, "fc_exponential_smoothing": s.earlier(level)}

    return columns


def holt(alpha: float = 0.3, beta: float = 0.1) -> Callable[[Series], dict[str, np.ndarray]]:
    """``level`` and ``trend`` with l_0 = y_0 and b_0 = 0; the forecast is their sum one row before."""
    step = np.array([[1 - alpha, 1 - alpha], [-alpha * beta, 1 - alpha * beta]])

    def columns(s: Series) -> dict[str, np.ndarray]:
        weights = np.where(s.place[:, None] > 0, [alpha, alpha * beta], [1.0, 0.0])
        level, trend = states(weights * s.boxes[:, None], s.place, step).T
        return {"level": level, "trend": trend, "fc_holt": s.earlier(level + trend)}

    return columns


class Demands(NamedTuple):
    """The days on which SKUs had demand: smoothed size and interval, and how many such days precede each day.

    ``day_of`` is each row's day, ``sku_of`` each day's SKU, both as running numbers; ``first`` is the number of demand
    days before a SKU's first.
    """

    size: np.ndarray
    interval: np.ndarray
    before: np.ndarray
    had: np.ndarray
    first: np.ndarray
    day_of: np.ndarray
    sku_of: np.ndarray


def demands(s: Series, alpha: float) -> Demands:
    """Croston's two smoothed series. Zones are summed per day, and only days with positive sums are demands."""
    new_day = changes(s.sku, s.day)
    at = np.flatnonzero(new_day)
    sku, day = s.sku[at], s.day[at]
    had = np.add.reduceat(s.boxes, at) > 0 if len(at) else np.zeros(0, bool)
    total = np.add.reduceat(s.boxes, at)[had] if len(at) else np.zeros(0)
    new_sku = changes(sku)
    sku_of = np.cumsum(new_sku) - 1
    own, on = sku_of[had], day[had]
    place = places(changes(own))
    since = np.where(place > 0, np.roll(on, 1), day[np.flatnonzero(new_sku)][own] - 1)
    size, interval = smoothed(np.stack([total, on - since], 1), place, alpha).T
    before = np.cumsum(had) - had
    return Demands(size, interval, before, had, before[np.flatnonzero(new_sku)], np.cumsum(new_day) - 1, sku_of)


def croston(alpha: float = 0.1) -> Callable[[Series], dict[str, np.ndarray]]:
    """The forecast from the demand days before a row's day; none before the first."""
    def columns(s: Series) -> dict[str, np.ndarray]:
        d = demands(s, alpha)
        rate = np.append(d.size / d.interval, np.nan)
        return {"fc_croston": rate[np.where(d.before > d.first[d.sku_of], d.before - 1, -1)][d.day_of]}

    return columns


def croston_levels(s: Series, alpha: float) -> dict[str, np.ndarray]:
    """Per SKU its number of demand days and what they say about the next one."""
    d = demands(s, alpha)
    count = np.bincount(d.sku_of, d.had, minlength=len(d.first)).astype(np.int64)
    last = np.where(count > 0, d.first + count - 1, -1)
    size, interval = np.append(d.size, np.nan)[last], np.append(d.interval, np.nan)[last]
    return {"sku_code": s.sku[s.place == 0], "demands": count, "size_level": size, "interval_level": interval, "forecast": size / interval}


def whole_series(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, Series]]:
    """Rows in batches that end where a SKU ends."""
    def read(table: pa.Table) -> tuple[pa.Table, Series]:
        sku, boxes = table["sku_code"].to_numpy(), table["daily_boxes"].to_numpy().astype(float)
        return table, Series(sku, table["date"].cast(pa.int32()).to_numpy().astype(np.int64), boxes, places(changes(sku)))

    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        sku = batch.column("sku_code").to_numpy()
        start = int(np.flatnonzero(changes(sku))[-1])
        if held and (start or held[-1].column("sku_code")[-1].as_py() != sku[0]):
            yield read(pa.Table.from_batches([*held, batch[:start]]))
            held = []
        elif start:
            yield read(pa.Table.from_batches([batch[:start]]))
        held.append(batch[start:])
    if held:
        yield read(pa.Table.from_batches(held))


def map_series(partitioned: DataFrame, schema: str, answer: Callable[[pa.Table, Series], dict[str, object]]) -> DataFrame:
    """What ``answer`` makes of the series in rows that are already partitioned by SKU; sorts locally, no shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, series in whole_series(batches):
            made = {n: pa.array(v, from_pandas=True) if isinstance(v, np.ndarray) else v for n, v in answer(table, series).items()}
            yield from pa.table(made).combine_chunks().to_batches()

    return partitioned.sortWithinPartitions("sku_code", *SERIES_ORDER).mapInArrow(run, schema)


def with_columns(partitioned: DataFrame, names: list[str], *models: Callable[[Series], dict[str, np.ndarray]]) -> DataFrame:
    """The rows with the columns ``names`` of the given models. Only these models are computed."""
    def answer(table: pa.Table, series: Series) -> dict[str, object]:
        made: dict[str, object] = {n: table[n] for n in table.column_names}
        for model in models:
            made |= model(series)
        return {n: made[n] for n in [*table.column_names, *names]}

    schema = ", ".join([*(f"{n} {t}" for n, t in partitioned.dtypes), *(f"{n} double" for n in names)])
    return map_series(partitioned, schema, answer)
