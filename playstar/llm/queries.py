"""The operators applied to the tables of a folder, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm import (
    bagminhash, bitslice, bwt, bytepair, mixing, prefixjoin, quality, recompression, recurrent, toxicity, unigram,
)
from playstar.llm.text import read_table


def _tokenizer(folder: str | None, name: str) -> str:
    return f"{folder or os.environ['TOKENIZER_DIR']}/{name}"


def similar_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five best matches by inner product for every fiftieth embedding."""
    return bitslice.top_k(read_table(spark, source_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def token_counts(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    scores = unigram.rank_scores(_tokenizer(tokenizer_dir, "piece_bpe_32k.model"))
    return unigram.count_tokens(read_table(spark, source_dir, "documents"), scores)


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text measures of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(read_table(spark, source_dir, "documents"))


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document under a recurrent and a unigram model."""
    return recurrent.score_documents(read_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the bytes they decode to."""
    tokens = bytepair.read_ranks(spark, _tokenizer(tokenizer_dir, "byte_bpe_50k.tiktoken"))
    return bytepair.encode_documents(read_table(spark, source_dir, "documents"), tokens, with_ids=False)


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    mixed = mixing.mix_sources(read_table(spark, source_dir, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", F.col("_size").alias("size"), F.col("_source_size").alias("source_size"),
                        F.col("_target").alias("target"), (F.col("_size") * F.col("_copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of four fifths of them."""
    docs, labels = (read_table(spark, source_dir, name) for name in ("documents", "labels"))
    learnt = toxicity.trained_rows(F.col("doc_id"))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), *toxicity.learn(docs, labels.filter(learnt)))
    return scored.select("doc_id", (~learnt).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents hold."""
    cleaned = recompression.remove_repeated_passages(read_table(spark, source_dir, "documents"), width=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the class of near-duplicates that it belongs to."""
    return bagminhash.near_duplicates(read_table(spark, source_dir, "documents"))


def repeated_bytes(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur earlier."""
    cleaned = bwt.remove_repeated_bytes(read_table(spark, source_dir, "documents"), width=100)
    return cleaned.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                          F.sha2("kept", 256).alias("kept_sha256"))


def near_set_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the class of documents whose shingle sets are nearly its own."""
    return prefixjoin.near_set_classes(read_table(spark, source_dir, "documents"))
