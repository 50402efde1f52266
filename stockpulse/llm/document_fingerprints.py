"""SimHash fingerprints of documents, their likeness, and search within a Hamming radius.

Every distinct pair of neighbouring words votes on each bit of the fingerprint: for it where the pair's hash has a
one, against it where it has a zero, with a weight that grows slowly with how often the pair occurs. Texts that share
many pairs get fingerprints that share many bits. Search uses block tables: the fingerprint is cut into one block
more than the radius, so two fingerprints within it agree on at least one whole block, which an equality join finds.

A null or empty text has fingerprint zero; equal texts, repeated rows included, have equal fingerprints. Extra columns
make no difference, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tokens import mixed, pieces, tokens

LANES = 4
BITS = 64 * LANES
_LANE = [np.uint64(0x2545F4914F6CDD1D * (2 * i + 1) & (2**64 - 1)) for i in range(LANES)]
#: Row b: the bits of byte b as votes, -1 or 1.
_VOTES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float64) * 2 - 1


def _fingerprints(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One row of bytes per text."""
    rows = len(starts) - 1
    text, word = tokens(data, starts, lower=True)
    beside = text[1:] == text[:-1]
    pair = mixed(word[:-1] * np.uint64(3) + word[1:])[beside]
    single = np.bincount(text, minlength=rows)[text] == 1  # a text of one word has no pair
    text, term = np.concatenate([text[1:][beside], text[single]]), np.concatenate([pair, word[single]])
    order = np.argsort(term ^ mixed(text.astype(np.uint64)))
    text, term = text[order], term[order]
    first = np.flatnonzero(np.concatenate([[True], (term[1:] != term[:-1]) | (text[1:] != text[:-1])])) if len(term) else np.zeros(0, int)
    weight = 1 + np.log(np.diff(np.append(first, len(term))))
    text, term = text[first], term[first]
    out = np.zeros((rows, BITS // 8), np.uint8)
    for lane in range(LANES):
        hashed = mixed(term ^ _LANE[lane]).view(np.uint8).reshape(-1, 8)
        for byte in range(8):
            sums = np.bincount(text * 256 + hashed[:, byte], weight, minlength=rows * 256).reshape(rows, 256) @ _VOTES
            out[:, lane * 8 + byte] = np.packbits(sums > 1e-9, axis=1)[:, 0]
    return out


def fingerprints(docs: DataFrame, texts: dict[str, str]) -> DataFrame:
    """``docs`` with the text columns (keys of ``texts``) replaced by their fingerprints, binary, under the names given.

    These replace any other columns of the same names.
    """
    kept = [c for c in docs.columns if c not in texts and c not in texts.values()]
    rows = docs.select(*[F.col(f"`{c}`") for c in kept], *[F.col(c).cast("string") for c in texts])
    schema = rows.select(*[F.col(f"`{c}`") for c in kept], *[F.lit(b"").cast("binary").alias(name) for name in texts.values()]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = b.columns[: len(kept)]
            for i in range(len(kept), len(b.columns)):
                parts = [_fingerprints(data, starts) for _, data, starts in pieces(b.column(i))]
                columns.append(pa.array([f.tobytes() for part in parts for f in part], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*kept, *texts.values()])

    return rows.mapInArrow(run, schema)


def _words(fingerprint: Column) -> list[Column]:
    text = F.hex(fingerprint)
    return [F.conv(F.substring(text, 16 * i + 1, 16), 16, -10).cast("long") for i in range(LANES)]


def distance(a: Column, b: Column) -> Column:
    """Number of bits that differ."""
    total = F.lit(0)
    for x, y in zip(_words(a), _words(b), strict=True):
        total = total + F.bit_count(x.bitwiseXOR(y))
    return total


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits: 1 for equal fingerprints, about a half for unrelated texts."""
    return 1 - distance(a, b) / F.lit(float(BITS))


def within(queries: DataFrame, fps: DataFrame, radius: int = 15) -> DataFrame:
    """``query, fingerprint, bits`` for all distinct fingerprints of ``fps`` within ``radius`` bits of a query's.

    Both tables have a binary column ``fingerprint``. Copies count once; join the result back for their documents.
    ``radius + 1`` block tables find every pair; with few blocks they are long and seldom agree by chance.
    """
    ends = [BITS // 8 * i // (radius + 1) for i in range(radius + 2)]
    if radius >= BITS // 8:
        raise ValueError("the radius must leave each block at least a byte")
    blocks = F.array(*[F.struct(F.lit(i).alias("table"), F.substring("fingerprint", a + 1, b - a).alias("block")) for i, (a, b) in enumerate(zip(ends, ends[1:], strict=False))])
    left, right = (t.select("fingerprint").distinct().select("fingerprint", F.inline(blocks)) for t in (queries, fps))
    met = left.withColumnRenamed("fingerprint", "query").join(right, ["table", "block"]).select("query", "fingerprint", distance(F.col("query"), F.col("fingerprint")).alias("bits"))
    return met.filter(F.col("bits") <= radius).distinct()
