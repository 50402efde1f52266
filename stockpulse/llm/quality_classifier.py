"""Quality classifier: importance resampling of documents towards a target text collection.

Two generative models over hashed n-grams, one of the target texts and one of all raw texts, give every document an
importance weight: how much likelier its n-grams are under the target. Adding Gumbel noise to the log weights and
keeping the k largest samples k documents without replacement in proportion to their weights.

A document with null or empty text has weight one (log weight 0). Repeated rows get equal weights and equal noise,
so they stay or go together. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockpulse.llm.tokens import WORDS_AND_MARKS, mixed, pieces, tokens

BUCKETS = 1 << 14
MAX_LABELLED = 20_000
#: Weight of the raw model in the target model, in n-grams per bucket: a small target sample says little about a bucket.
PRIOR = 10


def _ngrams(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, bucket) of every word or mark and every pair of neighbours.

    A token equal to the one before it is read as a mark for "the same again", so repetition of whatever word
    counts as one and the same n-gram.
    """
    text, word = tokens(data, starts, WORDS_AND_MARKS)
    beside = text[1:] == text[:-1]
    word = word.copy()
    word[1:][beside & (word[1:] == word[:-1])] = 1
    pair = mixed(word[:-1] * np.uint64(3) + word[1:])[beside]
    return np.concatenate([text, text[1:][beside]]), (np.concatenate([word, pair]) % np.uint64(BUCKETS)).astype(np.int64)


def _labelled(labels: DataFrame, max_rows: int) -> DataFrame:
    """An even sample of labelled ids, at most ``max_rows``, so that it can be broadcast."""
    known = labels.filter("doc_id is not null and quality is not null").select("doc_id", F.col("quality").cast("int").alias("quality"))
    return known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows).groupBy("doc_id").agg(F.min("quality").alias("quality"))


def _for_target() -> Column:
    """Half of the labelled ids teach the target model; the others, which it has not seen, set the cut."""
    return F.pmod(F.xxhash64(F.lit("target"), "doc_id"), F.lit(2)) == 0


def log_ratios(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> np.ndarray:
    """Log of target over raw probability for each n-gram bucket.

    The raw model counts all documents. The target model counts documents labelled good, in half of a sample of
    at most ``max_labelled`` labelled ones, and starts from the raw model.
    """
    sample = F.broadcast(_labelled(labels, max_labelled).filter(_for_target()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for b in batches:
            good = b.column(1).fill_null(0).to_numpy(zero_copy_only=False) == 1
            for at, data, starts in pieces(b.column(0)):
                text, bucket = _ngrams(data, starts)
                counts[0] += np.bincount(bucket, minlength=BUCKETS)
                counts[1] += np.bincount(bucket[good[at + text]], minlength=BUCKETS)
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0][seen]), pa.array(counts[1][seen])], ["bucket", "raw", "target"])

    rows = docs.select("doc_id", F.col("text").cast("string")).join(sample, "doc_id", "left").select("text", "quality")
    table = rows.mapInArrow(run, "bucket long, raw long, target long").groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for r in table.collect():  # at most BUCKETS rows
        raw[r["bucket"]], target[r["bucket"]] = r["raw"], r["target"]
    if not target.sum():
        return np.zeros(BUCKETS)
    prior = (raw + 1) / (raw + 1).sum()
    return np.log((target + PRIOR * BUCKETS * prior) / (target.sum() + PRIOR * BUCKETS)) - np.log(prior)


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id, text_hash, log_weight``: the summed log ratios of each document's n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            weight = np.zeros(len(b))
            for at, data, starts in pieces(b.column(2)):
                text, bucket = _ngrams(data, starts)
                weight[at : at + len(starts) - 1] = np.bincount(text, ratios[bucket], minlength=len(starts) - 1)
            yield pa.RecordBatch.from_arrays([b.column(0), b.column(1), pa.array(weight)], ["doc_id", "text_hash", "log_weight"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, log_weight double")


def kth_largest(keys: DataFrame, k: int, few: int = 5000) -> float:
    """The k-th largest value of column ``key``: the range that holds it is narrowed by counts until few rows are left."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while True:
        step = (high - low) / 1000
        inside = keys.filter(F.col("key").between(low, high))
        if step <= 0 or low + step == low:
            return low
        slot = F.least(F.floor((F.col("key") - low) / step), F.lit(999))
        counts = {r["slot"]: r for r in inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        for at in sorted(counts, reverse=True):
            if counts[at]["n"] >= k:
                break
            k -= counts[at]["n"]
        low, high = counts[at]["low"], counts[at]["high"]
        if counts[at]["n"] <= few:
            return inside.filter(F.col("key").between(low, high)).orderBy(F.desc("key")).limit(k).agg(F.min("key")).first()[0]


def best_cut(pairs: list[tuple[float, int]], worth: float = 5.0) -> float:
    """The log weight that best parts labelled bad from good documents; losing a good one costs ``worth`` bad ones.

    ``pairs`` has (log weight, 1 for good or 0 for bad). With one kind only there is nothing to part: no cut.
    """
    good, bad = sum(q for _, q in pairs), sum(1 - q for _, q in pairs)
    if not good or not bad:
        return -math.inf
    pairs = sorted(pairs)
    best, cut, lost, caught = -1.0, -math.inf, 0, 0
    for (weight, quality), (after, _) in zip(pairs, pairs[1:], strict=False):
        lost, caught = lost + quality, caught + 1 - quality
        if after > weight and caught / bad - worth * lost / good > best:
            best, cut = caught / bad - worth * lost / good, (weight + after) / 2
    return cut


def resampled(docs: DataFrame, labels: DataFrame, reference: DataFrame | None = None, max_labelled: int = MAX_LABELLED, seed: int = 7) -> DataFrame:
    """``doc_id, text_hash, log_weight, key, kept`` per row of ``docs (doc_id, text)``.

    ``key`` is the log weight plus Gumbel noise drawn from a hash of the row, and ``kept`` marks the k largest keys.
    k is the number of documents on the good side of the cut that best parts the labelled sample, so k follows the
    share of good text. ``reference`` is the table the labels belong to, ``docs`` itself unless given.
    """
    scores = log_weights(docs, log_ratios(docs if reference is None else reference, labels, max_labelled))
    uniform = (F.xxhash64("doc_id", "text_hash", F.lit(seed)).bitwiseAND(F.lit(2**52 - 1)) + 0.5) / 2.0**52
    keys = scores.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint()
    known = keys.join(F.broadcast(_labelled(labels, max_labelled).filter(~_for_target())), "doc_id").select("log_weight", "quality")
    cut = best_cut([(r["log_weight"], r["quality"]) for r in known.collect()])  # at most max_labelled rows
    k = keys.filter(F.col("log_weight") > cut).count()
    least = kth_largest(keys, k) if k else math.inf
    return keys.withColumn("kept", F.col("key") >= least)


def keep_sampled(docs: DataFrame, labels: DataFrame, reference: DataFrame | None = None) -> DataFrame:
    """``docs`` without the documents that resampling leaves out, all columns as they were."""
    out = resampled(docs, labels, reference).filter("not kept").select(F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash")).distinct()
    return docs.join(out, F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__hash")), "left_anti")
