"""Scoring texts with a hierarchical Pitman-Yor language model.

Each word is drawn in the restaurant of the word before it; the end mark stands before the first word of a text. All
these restaurants share one parent, which draws from a uniform distribution over the known words and one unknown word.
Who sits at which table is sampled by Gibbs sweeps: all customers of one word leave and are seated anew, given the
tables of all other words. Scores use the predictive probabilities averaged over the last sweeps.

Pairs of neighbouring words are counted by block (a batch of documents) and dealt by the hash of the second word to
buckets, so that a bucket knows the parent's customers of its words. The tables of a restaurant lie in many buckets:
between sweeps each bucket sends its share to the bucket of the restaurant's own word, and gets the sum back. Only
pairs seen more than once take part, as a single customer always has one table. What is exchanged are rows of packed
arrays, far fewer than the words, and no frequent pair or long document can load one task.

Null and empty texts consist of the end mark alone. Repeated rows are scored alike and count as often as they occur;
rows without an id belong to the training texts. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tokens import CHUNK, pieces, tokens
from stockpulse.session import stored

DISCOUNT, STRENGTH = 0.8, 1.0
SWEEPS, AVERAGED = 5, 3
BLOCK = 1 << 23
#: Words per bucket. Counting buckets by the text, not by partitions, keeps the parcels between them few.
BUCKET = 1 << 21
END = np.uint64(0x5EED0F7E87E0D000)


class Parcel(NamedTuple):
    """Packed arrays for a bucket or block (``place``), from another one or its own (``source``).

    A block's own texts have their number of words in place of the source.
    """

    place: int
    kind: str
    source: int
    parts: list[bytes]

    def arrays(self) -> list[np.ndarray]:
        return [_opened_array(np.dtype(p[:3].decode()), int.from_bytes(p[3:11], "little"), p[11:]) for p in self.parts]


PARCEL = "place long, kind string, source long, parts array<binary>"
_TYPES = pa.schema([("place", pa.int64()), ("kind", pa.string()), ("source", pa.int64()), ("parts", pa.list_(pa.binary()))])


def parcel(place: int, kind: str, source: int, *arrays: np.ndarray) -> Parcel:
    return Parcel(int(place), kind, int(source), [a.dtype.str.encode() + a.nbytes.to_bytes(8, "little") + _closed_array(a) for a in arrays])


def _closed_array(a: np.ndarray) -> bytes:
    """Compressed with the first bytes of all numbers first, then the second ones: high bytes are mostly alike."""
    planes = np.ascontiguousarray(a).view(np.uint8).reshape(len(a), a.itemsize).T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _opened_array(kind: np.dtype, size: int, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, size, "zstd"), np.uint8).reshape(kind.itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _batch(parcels: list[Parcel]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[i] for p in parcels], t) for i, t in enumerate(_TYPES.types)], schema=_TYPES)


def _parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[Parcel]:
    """The rows of batches one by one, as their arrays can be large."""
    for b in batches:
        for i in range(len(b)):
            yield Parcel(*(c[i].as_py() for c in b.columns))


def _delivered(parcels: DataFrame, places: int, answer: Callable[[list[Parcel]], Iterator[Parcel]]) -> DataFrame:
    """What each place answers to all its parcels, which it gets by kind and source."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[Parcel] = []
        for p in _parcels(batches):
            if held and held[0].place != p.place:
                yield _batch(list(answer(held)))
                held = []
            held.append(p)
        if held:
            yield _batch(list(answer(held)))

    return parcels.repartition(places, "place").sortWithinPartitions("place", "kind", "source").mapInArrow(run, PARCEL)


def _saved(parcels: DataFrame, name: str) -> DataFrame:
    return stored(parcels, name)


def _dropped(parcels: DataFrame) -> None:
    """Deletes what ``_saved`` wrote."""
    context = parcels.sparkSession.sparkContext
    for file in parcels.inputFiles():
        path = context._jvm.org.apache.hadoop.fs.Path(file)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, False)


def _words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every word, with an end mark behind each text; cut a few texts at a time to save memory."""
    rows = np.arange(len(starts) - 1)
    parts, at = [], 0
    while at < len(rows):
        end = max(at + 1, int(np.searchsorted(starts, starts[at] + CHUNK, side="right")) - 1)
        text, word = tokens(data[starts[at] : starts[end]], starts[at : end + 1] - starts[at], lower=True)
        parts.append(((text + at).astype(np.int32), word))
        at = end
    text, word = (np.concatenate(p) for p in zip(*parts, strict=True))
    ends = np.searchsorted(text, rows, side="right")
    return np.insert(text, ends, rows), np.insert(word, ends, END)


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, held-out flags, text, hash) for runs of a batch's rows: id, text, held out."""
    held = batch.column(2).fill_null(False).to_numpy(zero_copy_only=False).astype(bool)
    for at, data, starts in pieces(batch.column(1), BLOCK):
        rows = slice(at, at + len(starts) - 1)
        yield batch.column(0)[rows], held[rows], *_words(data, starts)


def _texts(rows: DataFrame) -> DataFrame:
    """Per block its texts: ids and which are set, held-out flags, lengths, distinct words and each word's place among them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for b in batches:
            for ids, held, text, word in _blocks(b):
                words, codes = np.unique(word, return_inverse=True)
                given = ids.is_valid().to_numpy(zero_copy_only=False)
                yield _batch([parcel(number, "text", len(word), ids.fill_null(0).to_numpy(), given, held, np.bincount(text, minlength=len(ids)), words, codes.astype("<u4"))])
                number += 1

    return rows.mapInArrow(run, PARCEL)


def _pairs(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(word, word before) of the distinct pairs of a block in order, and the pair of every word. Texts end in the end mark."""
    codes = codes.astype(np.int64)
    keys, pair = np.unique(codes * size + np.roll(codes, 1), return_inverse=True)
    return *np.divmod(keys, size), pair


def _ends(words: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's words begin and end among sorted ones; buckets are ranges of hashes."""
    return np.searchsorted(((words >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))


def _counted(texts: DataFrame, buckets: int) -> DataFrame:
    """Every block's distinct pairs and their training counts, for the buckets of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for p in _parcels(batches):
            _, _, held, lengths, words, codes = p.arrays()
            word, before, pair = _pairs(codes, len(words))
            counts = np.bincount(pair[np.repeat(~held, lengths)], minlength=len(word)).astype("<u4")
            ends = _ends(words, buckets)
            cuts = np.searchsorted(word, ends)
            runs = np.bincount(word, minlength=len(words)).astype("<u4")
            out = []
            for i, (a, z, c, d) in enumerate(zip(ends, ends[1:], cuts, cuts[1:], strict=False)):
                if z > a:
                    contexts, context = np.unique(before[c:d], return_inverse=True)
                    out.append(parcel(i, "count", p.place, words[a:z], runs[a:z], words[contexts], context.astype("<u4"), counts[c:d]))
            yield _batch(out)

    return texts.mapInArrow(run, PARCEL)


def _mail(kind: str, bucket: int, contexts: np.ndarray, values: np.ndarray, buckets: int) -> Iterator[Parcel]:
    ends = _ends(contexts, buckets)
    for i, (a, z) in enumerate(zip(ends, ends[1:], strict=False)):
        if z > a:
            yield parcel(i, kind, bucket, contexts[a:z], values[a:z])


def _opened(held: list[Parcel], buckets: int) -> Iterator[Parcel]:
    """A bucket's pairs with one table each, and which of them every block asked for."""
    bucket = held[0].place
    rows = [(words, runs, contexts[context], counts) for words, runs, contexts, context, counts in (p.arrays() for p in held)]
    words, at = np.unique(np.concatenate([r[0] for r in rows]), return_inverse=True)
    contexts, context = np.unique(np.concatenate([r[2] for r in rows]), return_inverse=True)
    word = np.repeat(at, np.concatenate([r[1] for r in rows]))
    keys, pair = np.unique(word * len(contexts) + context, return_inverse=True)
    customers = np.bincount(pair, np.concatenate([r[3] for r in rows]), minlength=len(keys)).astype(np.int64)
    a = c = 0
    for p, r in zip(held, rows, strict=True):
        yield parcel(bucket, "request", p.source, *(np.diff(x, prepend=0).astype("<u4") for x in (at[a : a + len(r[0])], pair[c : c + len(r[2])])))
        a, c = a + len(r[0]), c + len(r[2])
    word, context = np.divmod(keys, len(contexts))
    known = np.bincount(word, customers, minlength=len(words)).astype(np.int64)
    seen, many = customers > 0, customers > 1
    pairs, one = np.bincount(word[seen], minlength=len(words)), (known > 0).astype(np.int64)
    shared, place = np.unique(context[many], return_inverse=True)
    ones = np.ones(len(place), "<u4")
    yield parcel(bucket, "book", bucket, known, customers)
    yield parcel(bucket, "words", bucket, words)
    yield parcel(bucket, "state", bucket, pairs, one, 0 * one, *(x.astype("<u4") for x in (word[many], place, customers[many])), ones, 0 * ones, contexts[shared])
    yield parcel(bucket, "total", bucket, np.array([pairs.sum(), one.sum(), one.sum(), known.sum()], float))
    yield from _mail("mail", bucket, contexts[shared], np.zeros(len(shared), "<f4"), buckets)
    tables = np.bincount(context[seen], minlength=len(contexts))
    yield from _mail("census", bucket, contexts[tables > 0], tables[tables > 0], buckets)


def _summed(words: np.ndarray, start: np.ndarray, mail: list[Parcel]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Values of the words with all that was sent for them, and the places of each sender's words."""
    total, places = start.astype(float), []
    for p in mail:
        contexts, values = p.arrays()
        places.append(np.searchsorted(words, contexts))
        total[places[-1]] += values
    return total, places


def _homes(held: list[Parcel]) -> Iterator[Parcel]:
    """The words of a bucket and how many different words follow each."""
    *census, own = held
    words = own.arrays()[0]
    yield parcel(own.place, "home", own.place, words, _summed(words, np.zeros(len(words)), census)[0].astype(np.int64))


def _replies(held: list[Parcel]) -> Iterator[Parcel]:
    """The tables of each restaurant, for the buckets that seat its customers."""
    own, *mail = held
    tables, places = _summed(*own.arrays(), mail)
    for p, at in zip(mail, places, strict=True):
        yield parcel(p.source, "reply", own.place, tables[at])


def seated(customers: np.ndarray, fresh: np.ndarray, growth: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Tables of each word once its customers sat down one by one.

    The next one opens a table with weight ``fresh + growth * tables`` and joins one with weight ``seated - discount *
    tables``. The first 64 customers sit down singly. Later ones come in groups a 32nd as large as those who sit, for
    which the weights stay as they are: mean and spread of the tables differ from single seating by about 1%.
    """
    tables = (customers > 0).astype(np.float64)
    waiting, sat = np.flatnonzero(customers > 1), 1
    while len(waiting):
        size = max(1, sat // 32 if sat >= 64 else 1)
        new = fresh[waiting] + growth[waiting] * tables[waiting]
        tables[waiting] += random.binomial(np.minimum(size, customers[waiting] - sat), new / (new + sat - discount * tables[waiting]))
        sat += size
        waiting = waiting[customers[waiting] > sat]
    return tables


def _sweep(held: list[Parcel], number: int, totals: np.ndarray, buckets: int) -> Iterator[Parcel]:
    """Seats the customers of a bucket anew, first in the words' restaurants and then in the parent.

    ``totals``: customers and tables of the parent after the last sweep, and distinct training words, of all buckets.
    """
    *replies, own = held
    pairs, above, above_sum, word, context, customers, tables, tables_sum, contexts = own.arrays()
    size, random = len(pairs), np.random.default_rng([own.place, number])
    new_word = 1 / (totals[2] + 1)
    fresh = (STRENGTH + DISCOUNT * totals[1]) * new_word
    # A word's customers have left when they are seated anew: their tables count neither here nor in the parent.
    others = pairs[word] + np.bincount(word, tables - 1, minlength=size)[word] - tables
    share = (np.where(others > 0, np.maximum(others - DISCOUNT * above[word], 0), 0) + fresh) / (STRENGTH + totals[0])
    around = np.concatenate([np.zeros(0), *(p.arrays()[0] for p in replies)])[context] - tables
    tables = seated(customers, (STRENGTH + DISCOUNT * around) * share, DISCOUNT * share, DISCOUNT, random).astype("<u4")
    guests = (pairs + np.bincount(word, tables.astype(float) - 1, minlength=size)).astype(np.int64)
    above = seated(guests, fresh - DISCOUNT * above * new_word, np.full(size, DISCOUNT * new_word), DISCOUNT, random).astype("<u4")
    if number >= SWEEPS - AVERAGED:
        tables_sum, above_sum = tables_sum + tables, above_sum + above
    yield parcel(own.place, "state", own.place, pairs, above, above_sum, word, context, customers, tables, tables_sum, contexts)
    yield parcel(own.place, "total", own.place, np.array([guests.sum(), above.sum(dtype=float)], float))
    more = (tables_sum / AVERAGED if number == SWEEPS - 1 else tables.astype(float)) - 1
    yield from _mail("mail", own.place, contexts, np.bincount(context, more, minlength=len(contexts)).astype("<f4"), buckets)


def _answers(held: list[Parcel]) -> Iterator[Parcel]:
    """For every block its words' seated mass in the parent, training count and own tables, and its pairs' seated mass."""
    kinds = {k: [p for p in held if p.kind == k] for k in ("book", "home", "mail", "request", "state")}
    known, customers = kinds["book"][0].arrays()
    tables, _ = _summed(*kinds["home"][0].arrays(), kinds["mail"])
    pairs, _, above_sum, word, _, _, _, tables_sum, _ = kinds["state"][0].arrays()
    mass = np.where(customers == 1, 1 - DISCOUNT, 0)
    mass[customers > 1] = customers[customers > 1] - DISCOUNT * tables_sum / AVERAGED
    parent = pairs + np.bincount(word, tables_sum / AVERAGED - 1, minlength=len(pairs)) - DISCOUNT * above_sum / AVERAGED
    for p in kinds["request"]:
        at, pair = (np.cumsum(x, dtype=np.int64) for x in p.arrays())
        yield parcel(p.source, "answer", p.place, parent[at].astype("<f4"), known[at], tables[at].astype("<f4"), mass[pair].astype("<f4"))


def _totals(parcels: DataFrame) -> np.ndarray:
    """Sums over all buckets."""
    return sum((Parcel(*r).arrays()[0] for r in parcels.filter("kind = 'total'").collect()), np.zeros(1))


def scored(docs: DataFrame, held_out: str = "false") -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs (doc_id, text)``.

    The model learns from the rows for which the SQL condition ``held_out`` is not true. ``score`` is its log10
    probability of the text; ``base_score`` that of word frequencies with half a count added to each.
    """
    texts = _saved(_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.expr(held_out).alias("held"))), "texts")
    buckets = (texts.agg(F.sum("source")).first()[0] or 0) // BUCKET + 1
    opened = _saved(_delivered(_counted(texts, buckets), buckets, lambda held: _opened(held, buckets)), "pairs")
    homes = _saved(_delivered(opened.filter("kind in ('census', 'words')"), buckets, _homes), "restaurants")
    guests, above, types, words = np.resize(_totals(opened), 4)
    seats, last = opened, []
    for number in range(SWEEPS):
        totals = np.array([guests, above, types])
        replies = _delivered(homes.unionAll(seats.filter("kind = 'mail'")), buckets, _replies)
        seats = _saved(_delivered(replies.unionAll(seats.filter("kind = 'state'")), buckets, lambda held, n=number, t=totals: _sweep(held, n, t, buckets)), "seats")
        guests, above = np.resize(_totals(seats), 2)
        last.append((guests, above))
        if number:
            _dropped(before)
        before = seats
    guests, above = np.mean(last[-AVERAGED:], axis=0)
    unknown = (STRENGTH + DISCOUNT * above) / (types + 1)
    answers = _delivered(homes.unionAll(opened.filter("kind in ('book', 'request')")).unionAll(seats.filter("kind in ('mail', 'state')")), buckets, _answers)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for p in _parcels(batches):
            if p.kind == "answer":
                held.append(p.arrays())
                continue
            parent, known, tables, mass = (np.concatenate(x) for x in zip(*held, strict=True))
            held = []
            ids, given, out, length, distinct, codes = p.arrays()
            word, before, pair = _pairs(codes, len(distinct))
            general = (parent + unknown) / (STRENGTH + guests)
            chance = np.log10((mass + (STRENGTH + DISCOUNT * tables[before]) * general[word]) / (STRENGTH + known[before]))
            text = np.repeat(np.arange(len(ids)), length)
            n_known, base, score = (np.bincount(text, v, minlength=len(ids)) for v in ((known > 0)[codes], np.log10(known + 0.5)[codes], chance[pair]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=~given), pa.array(out), pa.array(length), pa.array(n_known.astype(np.int64)), pa.array(np.full(len(ids), int(words))),
                 pa.array(base - length * np.log10(words + 0.5 * (types + 1))), pa.array(score)],
                ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    ordered = answers.unionAll(texts).repartition("place").sortWithinPartitions("place", "kind", "source")
    return ordered.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
