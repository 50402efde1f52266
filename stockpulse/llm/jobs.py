"""Corpus jobs: each takes a session and a folder of tables, and returns the result of one operator as a DataFrame.

Digest columns (hashes of spans or token ids) let two runs, or two implementations, be compared without the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockpulse.llm import (exact_duplicates, fill_in_middle, language_model, near_duplicates, packing, personal_data, quality_classifier,
                            quality_rules, secrets, sentence_pieces, source_divergence)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in the order they have."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_digests(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, the number of base spans of each kind, their hash, and all spans as text."""
    base = F.filter("spans", lambda s: s["base"])
    return found.select("doc_id", *map(_count, kinds), F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))).cast("long").alias(f"n_{kind}")


def quality_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's importance weight towards the texts labelled good, and whether resampling keeps it."""
    return quality_classifier.resampled(table(spark, folder, "documents"), table(spark, folder, "labels")).drop("text_hash")


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every token piece of the documents in sequences of 4,096 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.packed(pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32").checkpoint())


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return span_digests(personal_data.personal_data(table(spark, folder, "documents")), personal_data.KINDS)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint over three-word shingles and its group, linked at two differing bits or fewer."""
    groups = near_duplicates.near_duplicates(table(spark, folder, "documents"), shingle_words=3, radius=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document and whether the learned quality rules keep it."""
    docs = table(spark, folder, "documents")
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, table(spark, folder, "labels")))
    return quality_rules.judged(docs, rules)


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as hashes."""
    rows = sentence_pieces.encoded(table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return span_digests(secrets.secrets(table(spark, folder, "documents")), secrets.KINDS)


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document under a language model that has not seen a fifth of them."""
    return language_model.scored(table(spark, folder, "documents"), "crc32(cast(doc_id as string)) % 5 = 1")


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document cut and rearranged for filling in its middle, and the text rebuilt from that, as hashes."""
    rows = fill_in_middle.filled_in(table(spark, folder, "documents"))
    text = fill_in_middle.restored(F.col("output"), F.col("form"))
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(text, 256).alias("restored_sha256"))


def equal_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of equal texts, and which one of them stays."""
    return exact_duplicates.exact_copies(table(spark, folder, "documents"))


def source_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """How far the vocabularies of the documents' sources lie apart, and the terms that mark each one out."""
    return source_divergence.source_divergence(table(spark, folder, "documents"))
