"""How the vocabulary of each source differs from that of the other sources in its language.

Terms are runs of letters and of characters beyond ASCII, with A-Z in lower case. To count them, every shard of texts
gets pointers to the starts of its words. They are sorted by what they point at, eight bytes at a time: pointers that
still agree after eight bytes are sorted by the next eight. Equal terms then form runs, which give a term's occurrences
and documents per source without a hash table or a copy of the words.

Divergence is measured in whole numbers, so results don't depend on the order of the work. A term's share in a group of
texts is ``1 + 10^9 (count + 2) / (all + 2 terms)``, rounded down, and two shares p and q differ by
``(p - q)^2 / (p + q)``, rounded down.

A null text, language or source counts as empty. Texts without terms add nothing, but their sources still appear.
Repeated rows count as often as they occur; an empty table gives an empty result. Other columns than ``text``, ``lang``
and ``source`` make no difference. A source or term that makes up a third of all text is counted where it lies before
anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockpulse.llm.tokens import LOWER, pieces
from stockpulse.session import stored

#: Bytes of text sorted at a time.
SHARD = 1 << 23
_TERM = np.isin(np.arange(256), [*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(0x80, 0x100)])
COUNTS = "lang string, source string, term string, n long, documents long"


def word_pointers(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of every term of texts that lie end to end, text ``i`` from ``starts[i]``."""
    term = np.concatenate([[False], _TERM[data], [False]])
    change = term[1:] != term[:-1]
    change[starts] |= term[1:][starts] | term[:-1][starts]
    edge = np.flatnonzero(change)
    word = term[1:][edge[:-1]] if len(edge) else edge.astype(bool)
    return edge[:-1][word], np.diff(edge)[word]


def sorted_pointers(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of slices of ``data`` by their bytes, and whether each slice in this order differs from the last.

    Equal slices keep their order. The bytes of a slice must not be zero.
    """
    ahead = np.ndarray(len(data) + 1, ">u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,))
    order, first = np.arange(len(start)), np.zeros(len(start), bool)
    first[:1] = True
    places, depth = np.arange(len(start)), 0
    while len(places):
        at = order[places]
        left = np.clip(length[at] - depth, 0, 8)
        mask = np.where(left > 0, np.uint64(2**64 - 1) << (8 * (8 - np.maximum(left, 1))).astype(np.uint64), np.uint64(0))
        key = ahead[np.minimum(start[at] + depth, len(data))].astype(np.uint64) & mask
        run = np.cumsum(first[places])
        by_key = np.lexsort((key, run)) if depth else np.argsort(key, kind="stable")
        order[places], key = at[by_key], key[by_key]
        first[places[1:]] |= key[1:] != key[:-1]
        more = np.append(first[places[1:]], True)
        places = places[((key & np.uint64(255)) != 0) & ~(first[places] & more)]
        depth += 8
    return order, first


def shard_counts(data: np.ndarray, starts: np.ndarray, group: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """(term, group, occurrences, documents) of texts that lie end to end, each of one group."""
    data = LOWER[data].astype(np.uint8)
    start, length = word_pointers(data, starts)
    text = np.searchsorted(starts, start, side="right") - 1
    grouped = np.argsort(group[text], kind="stable")
    start, length, text = start[grouped], length[grouped], text[grouped]
    order, first = sorted_pointers(data, start, length)
    text = text[order]
    of_group = group[text]
    new_group = first | np.append(True, of_group[1:] != of_group[:-1])[: len(first)]
    new_text = new_group | np.append(True, text[1:] != text[:-1])[: len(first)]
    row = np.flatnonzero(new_group)
    occurrences = np.diff(np.append(row, len(order)))
    documents = np.add.reduceat(new_text.astype(np.int64), row) if len(row) else occurrences
    named = order[first]
    end = np.cumsum(length[named])
    letters = data[np.repeat(start[named] - (end - length[named]), length[named]) + np.arange(end[-1] if len(end) else 0)]
    terms = pa.LargeStringArray.from_buffers(len(named), pa.py_buffer(np.append(0, end).astype(np.int64)), pa.py_buffer(letters))
    return terms.take(pa.array(np.cumsum(first)[row] - 1)), of_group[row], occurrences, documents


def term_counts(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, documents``: a term's occurrences in a source, and how many of its documents have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not len(b):
                continue
            lang, source = (b.column(i).dictionary_encode() for i in (1, 2))
            code = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            _, example, group = np.unique(code, return_index=True, return_inverse=True)
            for at, data, starts in pieces(b.column(0), SHARD):
                terms, of_group, n, documents = shard_counts(data, starts, group[at : at + len(starts) - 1])
                rows = pa.array(example[of_group])
                yield pa.RecordBatch.from_arrays([b.column(1).take(rows), b.column(2).take(rows), terms.cast(pa.string()), pa.array(n), pa.array(documents)],
                                                 ["lang", "source", "term", "n", "documents"])

    counts = docs.select("text", "lang", "source").mapInArrow(run, COUNTS)
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """A term's share in a group, in billionths; decimals hold the products of any corpus."""
    wide = F.lit(10**9).cast("decimal(10,0)") * (count.cast("decimal(18,0)") + 2)
    return 1 + F.call_function("div", wide, total.cast("decimal(18,0)") + 2 * terms)


def apart(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def _pair_sums(shares: DataFrame) -> DataFrame:
    """``lang, i, j, value``: differences summed over all terms, between the i-th and j-th entries of ``shares``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for b in batches:
            langs = b.column(0).dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = b.column(1).filter(pa.array(langs.indices.to_numpy() == code))
                p = rows.flatten().to_numpy().reshape(len(rows), -1)
                total = sums.setdefault(lang, np.zeros((p.shape[1], p.shape[1]), np.int64))
                for i in range(p.shape[1]):
                    total[i] += ((p - p[:, i : i + 1]) ** 2 // (p + p[:, i : i + 1])).sum(axis=0)
        for lang, total in sums.items():
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * total.size), pa.array(i), pa.array(j), pa.array(total.ravel())], ["lang", "i", "j", "value"])

    return shares.mapInArrow(run, "lang string, i long, j long, value long").groupBy("lang", "i", "j").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, least_documents: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` compares the source with every other one over the terms that at least ``least_documents`` documents
    of the language have. Part ``term`` lists the ``top`` terms that mark it out against its language as a whole.
    Ranks start with the largest value; equal values go by item.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    by_term = term_counts(docs).groupBy("lang", "term").agg(
        F.sum("documents").alias("documents"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("sources"))
    terms = stored(by_term.filter(F.col("documents") >= least_documents).drop("documents"), "terms")

    # One row per language with all its sources. The result compares each of them with each other, so they are few.
    seen = terms.select("lang", F.inline("sources")).groupBy("lang", "source").agg(F.sum("n").alias("total"))
    every = docs.select("lang", "source").distinct().join(seen, ["lang", "source"], "left").fillna(0, ["total"])
    sizes = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    listed = every.groupBy("lang").agg(F.sum("total").alias("total"), F.sort_array(F.collect_list(F.struct("source", "total"))).alias("groups"))
    langs = stored(listed.join(sizes, "lang", "left").fillna(0, ["terms"]), "languages")

    known = terms.join(langs, "lang")
    count = F.map_from_entries("sources")
    shares = F.transform("groups", lambda g: share(F.coalesce(count[g["source"]], F.lit(0)), g["total"], F.col("terms")))
    sums = _pair_sums(known.select("lang", shares.alias("shares")))
    one = langs.select("lang", "groups", F.posexplode("groups").alias("i", "g"))
    pairs = one.select("lang", "i", F.col("g.source").alias("source"), F.posexplode("groups").alias("j", "h")).filter("i <> j")
    pairs = pairs.join(sums, ["lang", "i", "j"], "left").select("lang", "source", F.lit("pair").alias("part"), F.col("h.source").alias("item"), F.coalesce("value", F.lit(0)).cast("long").alias("value"))

    totals = langs.select("lang", F.col("total").alias("lang_total"), "terms", F.inline("groups"))
    used = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("sources")).join(totals, ["lang", "source"])
    used = used.select("lang", "source", "term", share(F.col("n"), F.col("total"), F.col("terms")).alias("p"), share(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("q"))
    marked = used.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), apart(F.col("p"), F.col("q")).alias("value"))

    best_first = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = marked.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top)
    return pairs.withColumn("rank", F.row_number().over(best_first)).unionByName(ranked)
