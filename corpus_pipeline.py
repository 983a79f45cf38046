"""From raw documents to training tokens, in five stages.

``run(spark, data_dir)`` applies them to the ``documents`` table. Each stage takes the session, the
documents the one before it kept, and the data folder; its result is written and read back before the
next begins, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.mixing import cycled_weights, mix_sources
from clickpulse.llm.pieces import encode_pieces, piece_file
from clickpulse.llm.quality import judge_quality
from clickpulse.llm.secret_scan import redact_secrets
from clickpulse.llm.simhash import near_duplicates
from clickpulse.llm.storage import put_back, read_table, set_aside, stored


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return judge_quality(docs, read_table(spark, data_dir, "labels")).where("kept").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id."""
    later = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mask."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its target share of words."""
    mixed = mix_sources(docs, cycled_weights(docs)).groupBy("doc_id").agg(F.max("repeats").cast("int").alias("repeats"))
    taken = set_aside(docs, doc_id=F.col("doc_id")).join(mixed.where("repeats > 0"), "doc_id")
    return put_back(taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "repeats"))), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents with the ids of their texts' pieces."""
    return encode_pieces(docs, piece_file())


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The token ids of the corpus after all stages, with the documents' other columns."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
