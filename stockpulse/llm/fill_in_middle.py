"""Documents rearranged so that a model that reads from left to right learns to fill in a missing middle.

A text is cut at two places into prefix, middle and suffix, and the middle moves to the end behind marks. Cuts fall
between units: a run of letters A-Z in either case is one unit, any other character another. Where they fall depends on
the document's id and a seed alone, so a rerun gives the same output.

Null texts count as empty and, like texts that already hold a mark, stay as they are. Rows without an id are drawn as if
the id were empty text; repeated rows give equal results; an empty table gives an empty one. Only ``doc_id`` and ``text``
are read, so other columns make no difference. Texts of any length are cut whole.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tokens import pieces

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes per block; the tree holds one entry for each.
BLOCK = 256
_LETTER = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"])


class Counts(NamedTuple):
    """Where units and code points start, by block and byte, and a Fenwick tree of both numbers over the blocks."""

    starts: np.ndarray
    tree: np.ndarray

    def before(self, place: np.ndarray) -> np.ndarray:
        """Units and code points that start before each byte."""
        block, within = np.divmod(place, BLOCK)
        total = _first(self.starts, block, within)
        while block.any():
            total += self.tree[block]
            block = block & (block - 1)
        return total

    def characters_at(self, units: np.ndarray) -> np.ndarray:
        """Code points before the unit that has so many units before it.

        Steps of falling powers of two lead to the last block whose predecessors hold no more units than asked; the
        rest is found among the bytes of that block.
        """
        block, left = np.zeros(len(units), np.int64), np.stack([units, np.zeros(len(units), np.int64)], 1)
        last = len(self.starts) - 1
        for step in 1 << np.arange(last.bit_length())[::-1]:
            ahead = np.minimum(block + step, last)
            go = (block + step <= last) & (self.tree[ahead, 0] <= left[:, 0])
            left -= np.where(go[:, None], self.tree[ahead], 0)
            block = np.where(go, ahead, block)
        unit = np.cumsum(self.starts[block, :, 0], axis=1) > left[:, :1]
        within = np.where(unit.any(axis=1), unit.argmax(axis=1), BLOCK)
        return _first(self.starts, block, within)[:, 1] - left[:, 1]


def _first(starts: np.ndarray, block: np.ndarray, within: np.ndarray) -> np.ndarray:
    """What starts among the first bytes of a block."""
    return (starts[block] & (np.arange(BLOCK) < within[:, None])[:, :, None]).sum(axis=1)


def counted(data: np.ndarray, texts: np.ndarray) -> Counts:
    """Counts over texts that lie end to end, each from one entry of ``texts`` to the next."""
    letter = _LETTER[data]
    starts = np.zeros(((len(data) // BLOCK + 1) * BLOCK, 2), bool)
    character = (data & 0xC0) != 0x80
    unit = character.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    unit[texts[texts < len(data)]] = True
    starts[: len(data)] = np.stack([unit, character], 1)
    starts = starts.reshape(-1, BLOCK, 2)
    tree = np.concatenate([np.zeros((1, 2), np.int64), starts.sum(axis=1)])
    step = 1
    while 2 * step < len(tree):
        whole = tree[2 * step :: 2 * step]
        whole += tree[step :: 2 * step][: len(whole)]
        step *= 2
    return Counts(starts, tree)


def cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Per text its units, and the code points before and between two cuts drawn by two random numbers."""
    one, other = (a.to_numpy(zero_copy_only=False).astype(np.int64) for a in (one, other))
    found = [np.zeros((3, 0), np.int64)]
    for at, data, ends in pieces(texts):
        counts = counted(data, ends)
        before = counts.before(ends)
        units = np.diff(before[:, 0])
        drawn = np.sort(np.stack([h[at : at + len(units)] % (units + 1) for h in (one, other)]), axis=0)
        low, high = (counts.characters_at(before[:-1, 0] + d) for d in drawn)
        found.append(np.stack([units, low - before[:-1, 1], high - low]))
    return pa.StructArray.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["n", "prefix_chars", "middle_chars"])


def filled_in(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """``doc_id, n, form, prefix_chars, middle_chars, output`` per row of ``docs``.

    ``n`` is the number of units. Form ``psm`` holds prefix, suffix and middle in this order, ``spm`` the suffix first;
    ``plain`` texts are unchanged and have no cuts. The percentages say how many documents stay plain and how many of
    the others start with the suffix.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]
    text = F.col("text")
    marked = F.greatest(*[F.contains(text, F.lit(m)) for m in (PREFIX, SUFFIX, MIDDLE)])
    plain = (text == "") | marked | (draw[2] % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    cut_at = F.arrow_udf(cuts, "n long, prefix_chars long, middle_chars long")
    rows = docs.select("doc_id", F.coalesce(text.cast("string"), F.lit("")).alias("text"))
    rows = rows.select("doc_id", "text", form.alias("form"), cut_at("text", draw[0], draw[1]).alias("cut"))
    before, middle = F.col("cut.prefix_chars"), F.col("cut.middle_chars")
    parts = {
        PREFIX: F.substr(text, F.lit(1), before),
        MIDDLE: F.substr(text, before + 1, middle),
        SUFFIX: F.substr(text, before + middle + 1),
    }
    psm, spm = (F.concat(*[c for m in order for c in (F.lit(m), parts[m])]) for order in ((PREFIX, SUFFIX, MIDDLE), (SUFFIX, PREFIX, MIDDLE)))
    cut = F.col("form") != "plain"
    return rows.select(
        "doc_id", "cut.n", "form", F.when(cut, before).alias("prefix_chars"), F.when(cut, middle).alias("middle_chars"),
        F.when(F.col("form") == "psm", psm).when(F.col("form") == "spm", spm).otherwise(text).alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an output was made from."""
    part = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return F.when(form == "plain", output).when(form == "psm", F.concat(part[1], part[3], part[2])).otherwise(F.concat(part[2], part[3], part[1]))
