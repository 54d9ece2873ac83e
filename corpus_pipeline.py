"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``. All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywatch.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from countywatch.llm.queries import TOXIC_SCORE, table
from countywatch.operators.joins import broadcast_if_small, materialize
from countywatch.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score under 0.3; learns from all labels."""
    model = toxicity.train(docs, table(spark, sf_dir, "labels"))
    return toxicity.score_documents(docs, model).where(F.col("toxicity") < TOXIC_SCORE).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete passages that repeat an earlier document; ``n_chars`` follows the text."""
    rest = line_dedup.dedup_lines(docs)
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        rest = rest.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    return rest.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that agrees in 80 per cent of its five-word shingles.

    Documents without words belong to no group and stay.
    """
    groups = near_duplicates.near_duplicates(docs, percent=80, shingle_words=5)
    gone = groups.where("not kept and doc_id is not null").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
    gone = broadcast_if_small(materialize(gone.distinct()))
    is_gone = (docs["doc_id"] == F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_text"))
    return docs.join(gone, is_gone, "left_anti")


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold 80 per cent or more of a benchmark item."""
    return decontamination.without_benchmark(docs, table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored below the checkpoint folder."""
    docs = table(spark, sf_dir, "documents")
    folder = run_folder(spark, "corpus-pipeline")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
