"""From raw documents to packed training sequences.

Each stage takes the documents its predecessor kept and returns those it keeps
itself, with the same columns; the last returns the packed sequences' layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from attendance.llm.line_dedup import drop_repeated_lines
from attendance.llm.mixing import mixed_documents
from attendance.llm.ngram_jaccard import drop_near_duplicates
from attendance.llm.packing import pack
from attendance.llm.tables import written
from attendance.llm.toxicity import drop_toxic, train_toxicity


def without_toxic_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model, learnt from the labels, does not reject."""
    known = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_toxic(docs, train_toxicity(known, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents less the lines that repeat an earlier one up to one word."""
    return drop_repeated_lines(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most 5-word shingles."""
    return drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of weighted sources takes them."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_lines),
    ("n-gram Jaccard join", without_near_duplicates),
    ("mixing sources to target weights", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables. Each result is written
    to the shared folder and read back, so that no stage repeats another's work."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
