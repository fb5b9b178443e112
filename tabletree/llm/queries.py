"""Ready-made jobs over a folder of Parquet tables: each runs one operator on all documents."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_dir
from . import (
    bpe,
    exact_dedup,
    fingerprints,
    language_id,
    lm_scoring,
    near_dedup,
    packing,
    personal_data,
    pieces,
    ranked_search,
    repeats,
    sharding,
)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _tokenizer(tokenizer: str | None) -> str:
    return tokenizer or os.environ["TOKENIZER_DIR"]


def encode_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document and decode it again: token count and digests of both."""
    path = _tokenizer(tokenizer)
    decoded = bpe.decode_ids(bpe.encode_texts(_documents(spark, data_dir), path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Pack every document into sequences of up to 2048 tokens: one row per piece."""
    pieces = packing.pack_documents(_documents(spark, data_dir), _tokenizer(tokenizer))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "step")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Write all documents to shuffled shards: each one's shard and place, and its shard if there were one more."""
    written = sharding.write_shards(_documents(spark, data_dir), new_work_dir(spark, "shards"), shards)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        sharding.shard_of(F.col("doc_id"), shards + 1).cast("int").alias("grown_shard"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents of equal text, case of A-Z aside, and the one of each that stays."""
    digest = F.sha2(exact_dedup.lower_ascii(F.col("text")), 256)
    return exact_dedup.find_copies(_documents(spark, data_dir), carry={"text_sha256": digest})


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = language_id.fit(docs.where(~held_out))
    found = language_id.identify(docs, models)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they and the next document are."""
    found = fingerprints.compare_with_edits(_documents(spark, data_dir))
    return found.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("fingerprint")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their groups of three words."""
    return near_dedup.link_documents(_documents(spark, data_dir), words=3, percent=85)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and the places of all spans."""
    found = personal_data.find_personal_data(_documents(spark, data_dir))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def places(spans):
        ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]), s["end"].alias("end"), s["kind"].alias("kind"))))
        return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    everything = F.concat("base", "added")
    kind_names = F.transform(everything, lambda s: s["kind"])
    counts = [(F.size(everything) - F.size(F.array_remove(kind_names, k))).cast("long").alias(f"n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("base")), 256).alias("base_sha256"), places(everything).alias("spans"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without its passages of 200 bytes that occur more than once."""
    left = repeats.remove_repeats(_documents(spark, data_dir))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a model learned from six sevenths of them."""
    docs = _documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    model = lm_scoring.fit(docs.where(~held_out))
    scored = lm_scoring.score(docs, model)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return scored.select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def encode_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document with a SentencePiece model and decode it again: token count and digests of both."""
    path = _tokenizer(model)
    decoded = pieces.decode_ids(pieces.encode_texts(_documents(spark, data_dir), path), path)
    return decoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def rank_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return ranked_search.rank_documents(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
