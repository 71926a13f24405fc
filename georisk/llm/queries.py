"""The corpus jobs over a folder of tables, each taking (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from georisk.llm import alignment, bpe, jaccard, licenses, mixing, phrases, quality, secrets, simhash, token_counts, toxicity


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep: base rules, then cutoffs proven to spare good documents."""
    return quality.judge(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def _vocabulary(name: str) -> bytes:
    """A vocabulary file of the folder that TOKENIZER_DIR names."""
    return bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again; digests show that nothing was lost."""
    ranks = _vocabulary("byte_bpe_50k.tiktoken")
    return bpe.decode(bpe.encode(_table(spark, data_dir, "documents"), ranks), ranks).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"),
    )


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed a context of 1024 tokens."""
    return token_counts.count_tokens(_table(spark, data_dir, "documents"), _vocabulary("byte_bpe_50k.json"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences granted by the documents, with the sentences that show them."""
    return licenses.recognise(_table(spark, data_dir, "documents"))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts and spans, and how many look live."""
    docs = _table(spark, data_dir, "documents")
    spans = F.coalesce("spans", F.array())
    of_kind = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    joined = lambda kept: F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return secrets.by_document(docs, secrets.find_secrets(docs)).select(
        "doc_id",
        of_kind("assign").alias("n_assign"),
        of_kind("access").alias("n_access"),
        of_kind("hex").alias("n_hex"),
        F.sha2(joined(F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))), 256).alias("base_sha256"),
        joined(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).cast("long").alias("n_live"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix: every document as often as its source's weight asks, in mixed order."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixing.mix(docs).select("doc_id", "source", "mix_pass", "mix_weight", "mix_place")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is toxic, learned on four fifths of the labels."""
    docs, held_out = _table(spark, data_dir, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit(docs, _table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-copies it belongs to."""
    return jaccard.near_copies(_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash and the group of documents with close ones."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"))


def top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document."""
    files = _vocabulary("byte_bpe_50k.json"), _vocabulary("piece_bpe_32k.model")
    return alignment.align_corpus(_table(spark, data_dir, "documents"), *files)
