"""Packing tokenised documents into fixed-length training sequences with as little padding as possible.

Documents are cut into pieces of at most one sequence. The tokenizer is one that lower-cases, drops white space and parts
letters from marks before its byte-level merges. Only the number of pieces of each length matters for packing,
so the plan is made from that histogram, which has at most ``capacity`` entries however large the corpus is: per
sequence, a bitset dynamic programme over the lengths still available finds the fullest combination that contains
the longest piece left, and that combination is used as often as its pieces last. Pieces then find their places by
their rank among the pieces of their length.

Null and empty texts have one token, the end mark. Repeated rows are packed each for itself. An empty table gives an
empty result.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockpulse.llm.tokens import ids_by_word
from stockpulse.llm.tokens import pieces as runs

#: Bytes of text whose words are looked up together; a longer text is still taken whole.
BATCH = 1 << 24
#: Marks that end a word and are a part of their own to the tokenizer.
MARKS = ".,;:!?#$%&*|<>()\""


@lru_cache(maxsize=1)
def _tokenizer(file: str) -> Tokenizer:
    return Tokenizer.from_file(file)


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(b for b in range(256) if b not in shown)}


_LETTERS = str.maketrans(_byte_letters())


@lru_cache(maxsize=1 << 16)
def _plain_ids(file: str, word: str) -> tuple[int, ...]:
    """Ids of a lower-case word of letters only, which the tokenizer leaves in one part, from its merge model."""
    return tuple(t.id for t in _tokenizer(file).model.tokenize(word if word.isascii() else word.encode().decode("latin-1").translate(_LETTERS)))


@lru_cache(maxsize=1 << 16)
def _whole_ids(file: str, word: str) -> tuple[int, ...]:
    return tuple(_tokenizer(file).encode(word, add_special_tokens=False).ids)


def _word_ids(file: str, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words end to end, and the number of ids of each word.

    Letters and the marks that follow them are always separate parts, so "Word." shares its ids with "word". Words
    with anything else inside, or with letters that change their number or kind in lower case, go through the whole
    tokenizer.
    """
    ids, counts = array("I"), np.empty(len(words), np.int64)
    for i, word in enumerate(words):
        core = word.rstrip(MARKS)
        low = core.lower()
        if low.isalpha() and (low.isascii() or len(low) == len(core) and "\u03a3" not in core and is_normalized("NFC", core)):
            got = _plain_ids(file, low)
            if len(core) < len(word):
                got += _whole_ids(file, word[len(core) :])
        else:
            got = _whole_ids(file, word)
        ids.extend(got)
        counts[i] = len(got)
    return np.frombuffer(ids, np.uint32) if ids else np.zeros(0, np.uint32), counts


def _text_ids(file: str, texts: pa.Array) -> Iterator[np.ndarray]:
    """Token ids of each text: as no token spans white space, each distinct word of a batch is encoded once."""
    return ids_by_word(pc.ascii_split_whitespace(texts), lambda words: _word_ids(file, words))


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """``doc_id, piece, start, length, ids, part, nth``: the token pieces of each row of ``docs (doc_id, text)``.

    ``ids`` holds little-endian unsigned 32-bit ids, the document's last one being ``end_id``. ``part`` and ``nth``
    number the pieces of each length within a task; store the table before packing, so that they stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for b in batches:
            texts = b.column(1).cast(pa.large_string()).fill_null("")
            for at, _, starts in runs(texts, BATCH):
                out = []
                for i, ids in enumerate(_text_ids(tokenizer_file, texts[at : at + len(starts) - 1])):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    for k in range(0, len(ids), capacity):
                        piece = ids[k : k + capacity]
                        out.append((b.column(0)[at + i].as_py(), k // capacity, k, len(piece), piece.tobytes(), part, int(seen[len(piece)])))
                        seen[len(piece)] += 1
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], ["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def fullest(available: dict[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length to take so that they fill ``room`` as far as possible.

    Bit ``s`` of ``sums`` is set if some of the lengths seen so far add up to ``s``. Longer pieces come first, which
    leaves short ones to fill later gaps; the search ends as soon as the room can be filled.
    """
    sums, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        steps.append((length, sums))
        for _ in range(min(available[length], room // length)):
            more = (sums | sums << length) & mask
            if more == sums:
                break
            sums = more
        if sums >> room:
            break
    total, take = sums.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            take[length], total = take.get(length, 0) + 1, total - length
    return take


def plan(histogram: dict[int, int], capacity: int) -> np.ndarray:
    """Rows (length, first rank, pieces per sequence, first sequence, place in the sequence), by length and rank."""
    left, used, rows, sequence = dict(histogram), dict.fromkeys(histogram, 0), [], 0
    while left:
        longest = max(left)
        take = fullest(left | {longest: left[longest] - 1}, capacity - longest)
        take[longest] = take.get(longest, 0) + 1
        times, place = min(left[n] // k for n, k in take.items()), 0
        for length, k in take.items():
            rows.append((length, used[length], k, sequence, place))
            used[length] += k * times
            left[length] -= k * times
            place += k * length
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """``pieces`` (a stored result of :func:`token_pieces`) with ``sequence_id`` and ``offset`` in place of ``part, nth``."""
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("n")).checkpoint()
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranks = counts.select("part", "length", F.coalesce(before, F.lit(0)).alias("before"))
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most capacity rows
    table = plan(histogram, capacity)
    keys = table[:, 0] << 44 | table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        _, first, each, sequence, at = table[np.searchsorted(keys, length << 44 | rank, side="right") - 1].T
        return pd.DataFrame({"sequence_id": sequence + (rank - first) // each, "offset": at + (rank - first) % each * length})

    placed = pieces.join(ranks, ["part", "length"]).withColumn("place", place("length", F.col("nth") + F.col("before")))
    return placed.select(*[c for c in pieces.columns if c not in ("part", "nth")], "place.sequence_id", "place.offset")
