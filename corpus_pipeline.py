"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and returns documents again; the
last one returns token ids. `run` writes every stage's result to the session's shared
checkpoint folder and goes on from there, so a lost executor costs at most one stage.

A document that fails the quality rules goes. Of near-copies the one with the lowest doc_id
stays. Secrets that look live are masked. Small sources are repeated up to twice. NULL and
empty texts fail the quality rules, so an all-empty table gives an empty result. Documents are told
apart by doc_id: rows without one go in the first stage, rows that share one stay or go together.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm import bpe, jaccard, mixing, quality, secrets
from georisk.llm.sized import ids_for_join
from georisk.workspace import stage

VOCABULARY = "byte_bpe_50k.tiktoken"


def _only(docs: DataFrame, ids: DataFrame, label: str) -> DataFrame:
    """The documents with these ids."""
    return docs.join(ids_for_join(ids.select("doc_id"), label), "doc_id", "left_semi").select(*docs.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the base rules and the cutoffs proven on the labels."""
    judged = quality.judge(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _only(docs, judged.filter("kept"), "kept-by-quality")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its five-word shingles."""
    groups = jaccard.near_copies(docs, percent=80, length=5)
    return _only(docs, groups.filter("doc_id = component_id"), "kept-of-copies")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without live-looking secrets."""
    return secrets.mask_live(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as often as the weight of their source asks, each at least once."""
    return mixing.mix(docs).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): packed token ids, ready for training."""
    ranks = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return bpe.encode(docs, ranks, forget=True).select("doc_id", F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
