"""From raw documents to training tokens.

``STAGES`` run in order, each on all that the one before kept: toxic documents
go, one of each group of near-duplicates stays, repeated text is cut out,
sources are mixed to their weights, and the rest is encoded.  ``run`` writes
every stage's result as Parquet in the shared checkpoint folder and reads it
again, so a lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstar.llm import bagminhash, bwt, bytepair, mixing, toxicity
from playstar.llm.text import read_table
from playstar.session import ensure_checkpoint_dir


# Columns that the stages read; others may have any name.
READ = ("doc_id", "text", "lang", "source", "n_chars")


def set_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The documents with neutral names for columns that no stage reads, and the way back."""
    names = [name if name in READ else f"_other_{i}" for i, name in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(new).alias(old) for new, old in zip(names, docs.columns)]


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    docs, back = set_apart(docs)
    judge = toxicity.learn(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs, *judge).filter("toxicity < 0.5").select(back)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Texts without words are in no group and stay, repeated rows only once.
    """
    docs, back = set_apart(docs)
    keyed = bagminhash.with_keys(docs)
    others = bagminhash.key_classes(keyed).filter("_key != _class").select("_key")
    return keyed.join(others, "_key", "left_anti").dropDuplicates(["doc_id", "text"]).select(back)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without text that occurs earlier in the corpus."""
    docs, back = set_apart(docs)
    others = [name for name in docs.columns if name not in ("doc_id", "text", "n_chars")]
    cleaned = bwt.remove_repeated_bytes(docs, whole_characters=True, carried=others)
    return cleaned.withColumn("text", F.col("kept").cast("string")).withColumn(
        "n_chars", F.length("text").cast("long")).select(back)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    docs, back = set_apart(docs)
    copies = F.array_repeat(F.lit(1), F.col("_copies").cast("int"))
    return mixing.mix_sources(docs).select(*docs.columns, F.explode(copies).alias("_copy")).select(back)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document, with digests to check them by."""
    ranks = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken"
    return bytepair.encode_documents(docs, bytepair.read_ranks(spark, ranks))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the encoded ones."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
