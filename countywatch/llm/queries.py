"""Jobs over the text tables of a source folder, one function per job.

Each takes (spark, source_dir) and applies an operator with production
settings to a whole table. ``source_dir`` holds ``documents``, ``embeddings``,
``pages``, ``benchmark`` and ``labels`` as Parquet. Files that a job writes
lie in a fresh folder below the session's checkpoint folder. Tokenizer files
are taken from ``tokenizer_dir`` or, without it, from TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countywatch.llm import (decontamination, genetic_packing, importance, line_dedup, near_duplicates, packing,
                             personal_data, token_files, toxicity, vectors, warc)
from countywatch.session import run_folder

TOXIC_SCORE = 0.3


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _tokenizer(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and read the records back."""
    path = run_folder(spark, "warc")
    warc.write_archives(table(spark, source_dir, "pages"), path)
    return warc.read_archives(spark, path)


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose three-word shingles agree to 85 per cent or more."""
    return near_duplicates.near_duplicates(table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group embeddings with a cosine of 0.9 or more."""
    return vectors.link_vectors(table(spark, source_dir, "embeddings"))


def write_token_ids(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all documents to binary files and index what they hold."""
    path = run_folder(spark, "token-ids")
    token_files.write_token_files(table(spark, source_dir, "documents"), path, _tokenizer(tokenizer_dir, "byte_bpe_50k.json"))
    return token_files.read_token_index(spark, path)


def pack_training_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, source_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))


def pack_fewest_sequences(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents, cut only where they are longer, into as few sequences of 4096 tokens as can be found."""
    return genetic_packing.pack_documents(
        table(spark, source_dir, "documents"), _tokenizer(tokenizer_dir, "word_bpe_49k.json"))


def resample_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark's texts."""
    return importance.resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")).drop("n_words")


def dedup_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delete passages that repeat an earlier place: doc_id, text, lines_removed."""
    return line_dedup.dedup_lines(table(spark, source_dir, "documents").select("doc_id", "text"))


def find_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document, as counts and spans."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return personal_data.summarize(personal_data.find_personal_data(docs, personal_data.train(docs)))


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the item and how much of it."""
    return decontamination.contaminated(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the labels is held out to measure it."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.train(docs, table(spark, source_dir, "labels").where(~held_out))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))
