"""Prepare a corpus for training: from raw documents to full token sequences.

Toxic documents go, one document of each group of near duplicates stays,
repeated passages and benchmark passages are cut out of the texts, and what is
left is packed into sequences of 2048 tokens. ``run`` writes each stage's result
under the cluster's shared folder, and the next stage reads it from there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.decontamination import decontaminated
from tarmac.llm.frames import saved, table
from tarmac.llm.near_duplicates import near_duplicates
from tarmac.llm.packing import pack
from tarmac.llm.substring_dedup import remove_repeats
from tarmac.llm.toxicity import fit_severity, grade_toxicity
from tarmac.operators.sizing import broadcast_if_small
from tarmac.session import shared_dir

MOST_BROADCAST = 2_000_000  # row numbers


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that are not toxic, by a model fitted to ``labels``."""
    model = fit_severity(docs, table(spark, tables_dir, "labels"))
    return grade_toxicity(docs, model).where("NOT toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates.

    Rows are told apart by their file and their place in it, so ``docs`` must be
    read from Parquet files. Unlike a number by partition, that stays the same
    when the files are split differently for the search and for the last join.
    """
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    placed = docs.withColumn("_row", place)
    found = near_duplicates(placed.select("_row", "text"), doc_id="_row")
    others = saved(found.where("_row <> component_id").select("_row"))
    return placed.join(broadcast_if_small(others, MOST_BROADCAST), "_row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of 35 words or more that stand elsewhere
    too; documents that are nothing else are gone."""
    found = remove_repeats(docs).where("n_removed = 0 OR n_removed < n_words")
    return _with_length(found.withColumn("text", F.col("kept_text"))).select(docs.columns)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without passages of ``benchmark``."""
    return _with_length(decontaminated(docs, table(spark, tables_dir, "benchmark")))


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences with their ids, a row for each document piece in them, by the vocabulary in ``TOKENIZER_DIR``."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmarks", cut_benchmarks),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on ``documents``; returns the last one's result."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
