"""Prepare a text corpus for training: language, exact copies, near copies, personal data, packing.

``STAGES`` lists the steps. Each takes (spark, docs, data folder) and returns
the documents it keeps, with all their columns; the last returns packed
sequences. ``run`` applies them to the documents of a folder, and keeps what
each step returns in the cluster's shared folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabletree.llm import exact_dedup, language_id, near_dedup, packing, personal_data
from tabletree.llm.membership import bitmap, may_hold
from tabletree.llm.storage import free_name, stored

#: Rows that Spark hands to Python at a time; its own 10,000 whole texts take each task some 100 MB.
BATCH_ROWS = 1024


@contextmanager
def light_batches(spark: SparkSession) -> Iterator[None]:
    """Python steps that run inside get at most ``BATCH_ROWS`` rows at a time; the session's own setting comes back at the end."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(setting, BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def _key() -> Column:
    """Tells rows apart by id and text: either may be null or repeated."""
    return F.xxhash64("doc_id", "text")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in ``dropped``; only rows that may be dropped are looked up."""
    dropped = stored(dropped.select("row_key").distinct(), "dropped")
    suspect, name = may_hold(bitmap(dropped), _key()), free_name(docs, "row_key")
    checked = docs.where(suspect).withColumn(name, _key()).join(dropped.toDF(name), name, "left_anti").drop(name)
    return docs.where(~suspect).unionByName(checked)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages that the labelled documents show; without labels all stay."""
    with light_batches(spark):
        models = language_id.fit(docs)
        if not models.languages:
            return docs
        found = language_id.identify(docs.select(_key().alias("row_key"), "text"), models, id_col="row_key")
        return _without(docs, found.where("rejected"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    copies = exact_dedup.find_copies(docs, carry={"row_key": _key()})
    # Rows alike in id and text share a key: one of them stays.
    twice = copies.groupBy("row_key").agg(F.count("*").alias("n"), F.max("kept").alias("kept"))
    gone = _without(docs, copies.where("not kept").select("row_key"))
    again = stored(twice.where("n > 1 and kept").select("row_key"), "repeated")
    name = free_name(docs, "row_key")
    # Such rows are few, so only those that may be among them are shuffled.
    single = docs.where(may_hold(bitmap(again), _key())).withColumn(name, _key()).join(again.toDF(name), name, "left_semi")
    return gone.unionByName(single.dropDuplicates([name]).drop(name))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of texts linked by 80 % common groups of five words."""
    with light_batches(spark):
        found = near_dedup.link_documents(docs.select(_key().alias("row_key"), "text"), id_col="row_key")
    return _without(docs, found.where("not kept"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask e-mail addresses, IP addresses, card and phone numbers; every document stays."""
    with light_batches(spark):
        return stored(personal_data.mask_personal_data(docs), "masked")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of up to 2048 tokens; ids are little-endian unsigned 32-bit integers."""
    with light_batches(spark):
        return stored(packing.pack_documents(docs, os.environ["TOKENIZER_DIR"]), "packed")


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stage(spark, docs, data_dir)
        if stage not in (mask_personal_data, pack):  # these have stored it
            docs = stored(docs, name)
    return docs
