"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and applies one operator's decisions to them. Results
are written as Parquet under the shared checkpoint folder, so a lost executor or a failed stage costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockpulse.llm import near_duplicates, packing, personal_data, quality_classifier, quality_rules
from stockpulse.llm.jobs import table, tokenizer_file
from stockpulse.session import scratch_path


def sample_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that importance resampling towards good text draws."""
    return quality_classifier.keep_sampled(docs, table(spark, folder, "labels"), table(spark, folder, "documents"))


def apply_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that pass the quality rules, learned on the labelled part of the raw documents."""
    statistics = quality_rules.labelled_statistics(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return quality_rules.keep_good(docs, quality_rules.learn_rules(statistics))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs, shingle_words=3, radius=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.redacted(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces with their ids and their places in sequences of 4,096 tokens."""
    path = scratch_path(spark, "pieces")
    packing.token_pieces(docs, tokenizer_file("word_bpe_49k.json")).write.parquet(path)
    return packing.packed(spark.read.parquet(path))


STAGES = [
    ("quality classifier", sample_quality),
    ("quality rules", apply_rules),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
