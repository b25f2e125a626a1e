"""The corpus jobs over a folder of tables, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from attendance.llm.alignment import align_tokenizers
from attendance.llm.edit_prints import fingerprint_edits
from attendance.llm.language_model import score_documents
from attendance.llm.line_quality import quarter, score_quality, train_quality
from attendance.llm.mixing import mix_sources
from attendance.llm.neighbours import nearest
from attendance.llm.ngram_jaccard import near_duplicates
from attendance.llm.packing import pack
from attendance.llm.token_counts import count_tokens
from attendance.llm.toxicity import fold, score_toxicity, train_toxicity
from attendance.llm.url_filter import judge_urls

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their 5-word shingles."""
    return near_duplicates(_table(spark, tables_dir, "documents"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of weighted sources takes from each document."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def document_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of each document, learnt from four fifths of them."""
    docs = _table(spark, tables_dir, "documents")
    scored = score_documents(docs, docs.where(fold("doc_id") != 1))
    return scored.withColumn("held_out", fold("doc_id") == 1)


def document_token_counts(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Words and unigram tokens of each document."""
    return count_tokens(_table(spark, tables_dir, "documents"), _tokenizer("piece_bpe_32k.model", tokenizer_dir))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edit-distance fingerprints of each document and of an edited copy."""
    return fingerprint_edits(_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from labels outside fold 0."""
    docs = _table(spark, tables_dir, "documents")
    model = train_toxicity(docs, _table(spark, tables_dir, "labels"))
    return score_toxicity(docs, model).withColumn("held_out", fold("doc_id") == 0)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector."""
    return nearest(_table(spark, tables_dir, "embeddings"))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return pack(_table(spark, tables_dir, "documents"), _tokenizer("word_bpe_49k.json", tokenizer_dir))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by character models."""
    return judge_urls(_table(spark, tables_dir, "pages"), URL_RULES)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, learnt from labels outside quarter 2."""
    docs = _table(spark, tables_dir, "documents")
    model = train_quality(docs, _table(spark, tables_dir, "labels"))
    return score_quality(docs, model).withColumn("held_out", quarter("doc_id") == 2)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer line up in each document."""
    files = (_tokenizer(name, tokenizer_dir) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_tokenizers(_table(spark, tables_dir, "documents"), *files)
