"""Documents with equal texts, found with counting quotient filters and verified byte by byte.

Every partition puts the fingerprints of its texts into a counting quotient filter: a fingerprint's high bits, the
quotient, say where its run lies, and only the low bits, the remainder, are stored, in order and with a count. The
filters of all partitions are merged by range of fingerprints, without loss. Texts whose fingerprint counts more than
one are then compared themselves, so two texts that merely share a fingerprint stay apart. Texts with a fingerprint of
their own never leave their partition, unless the repeated fingerprints are too many for the planner to broadcast.

Null texts count as empty, and empty texts equal each other. An empty table gives an empty result. Only ``doc_id`` and
``text`` are read, so other columns make no difference. Copies are counted where they lie before anything is shuffled, so
a text that makes up a third of all rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.session import stored

#: About so many fingerprints are merged at once.
RANGE = 1 << 18


class Filter(NamedTuple):
    """Fingerprints that share their first bits, the ``range``.

    ``occupied`` has one bit per quotient, ``ends`` and ``repeated`` one per remainder: whether it is the last of its
    run, and whether ``counts`` holds a number for it because it is not one.
    """

    range: int
    quotient_bits: int
    size: int
    occupied: bytes
    ends: bytes
    repeated: bytes
    remainders: bytes
    counts: bytes


FIELDS = "range long, quotient_bits int, size int, occupied binary, ends binary, repeated binary, remainders binary, counts binary"


def packed(prints: np.ndarray, counts: np.ndarray, range_bits: int) -> Filter:
    """The filter of sorted, distinct fingerprints of one range."""
    quotient_bits = len(prints).bit_length()
    remainder_bits = 64 - range_bits - quotient_bits
    quotient = (prints >> np.uint64(remainder_bits)) & np.uint64((1 << quotient_bits) - 1)
    remainder = prints & np.uint64((1 << remainder_bits) - 1)
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotient] = True
    return Filter(
        int(prints[0]) >> (64 - range_bits), quotient_bits, len(prints), np.packbits(occupied).tobytes(),
        np.packbits(np.append(quotient[1:] != quotient[:-1], True)).tobytes(), np.packbits(counts > 1).tobytes(),
        remainder.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : -(-remainder_bits // 8)].tobytes(), counts[counts > 1].astype("<i8").tobytes(),
    )


def unpacked(f: Filter, range_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints in a filter, in order, and their counts."""
    remainder_bits = 64 - range_bits - f.quotient_bits
    occupied, ends, repeated = (np.unpackbits(np.frombuffer(b, np.uint8)).astype(bool) for b in (f.occupied, f.ends, f.repeated))
    run = np.cumsum(ends[: f.size]) - ends[: f.size]
    quotient = np.flatnonzero(occupied)[run].astype(np.uint64)
    wide = np.zeros((f.size, 8), np.uint8)
    wide[:, : -(-remainder_bits // 8)] = np.frombuffer(f.remainders, np.uint8).reshape(f.size, -1)
    first = np.uint64(f.range << (64 - range_bits))
    counts = np.ones(f.size, np.int64)
    counts[repeated[: f.size]] = np.frombuffer(f.counts, "<i8")
    return first | (quotient << np.uint64(remainder_bits)) | wide.view("<u8").ravel(), counts


def merged(prints: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct fingerprints of sorted lists, in order, with the sum of their counts."""
    every = np.concatenate(prints)
    order = np.argsort(every, kind="stable")
    every = every[order]
    first = np.flatnonzero(np.append(True, every[1:] != every[:-1])[: len(every)])
    return every[first], np.add.reduceat(np.concatenate(counts)[order], first) if len(first) else np.zeros(0, np.int64)


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """``fp, copies`` of the fingerprints in ``prints (fp long)`` that occur more than once."""
    range_bits = max(0, (prints.count() // RANGE).bit_length())

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        for b in batches:
            new = np.sort(b.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            held = merged([held[0], new], [held[1], np.ones(len(new), np.int64)])
        at = np.arange(1, 1 << range_bits, dtype=np.uint64) << np.uint64(64 - range_bits if range_bits else 0)
        ends = [0, *np.searchsorted(held[0], at).tolist(), len(held[0])]
        filters = [packed(held[0][a:z], held[1][a:z], range_bits) for a, z in zip(ends, ends[1:], strict=False) if z > a]
        yield pa.RecordBatch.from_pandas(pd.DataFrame(filters, columns=Filter._fields), schema=SCHEMA)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        rows = [unpacked(Filter(*f), range_bits) for f in filters.itertuples(index=False)]
        fp, copies = merged(*map(list, zip(*rows, strict=True)))
        return pd.DataFrame({"fp": fp[copies > 1].view(np.int64), "copies": copies[copies > 1]})

    SCHEMA = pa.schema([(n, {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}[t]) for n, t in (f.split() for f in FIELDS.split(", "))])
    return prints.mapInArrow(filled, FIELDS).groupBy("range").applyInPandas(merge, "fp long, copies long")


def exact_copies(docs: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` per row of ``docs (doc_id, text)``.

    Of equal texts the row with the largest id stays. Rows that repeat this id with the same text are kept too, as
    nothing tells them apart, and so are equal texts that all lack an id.
    """
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    fp = F.xxhash64("text").alias("fp")
    repeated = stored(repeated_fingerprints(texts.select(fp)), "repeated-fingerprints")
    suspects = texts.withColumn("fp", fp).join(repeated, "fp", "left_semi")
    same = suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).filter("group_size > 1")
    groups = stored(same.select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size", F.lit(True).alias("many")), "equal-texts")
    every = texts.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    keep = F.when(F.col("many"), F.col("keep_id")).otherwise(F.col("doc_id"))
    return every.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")
