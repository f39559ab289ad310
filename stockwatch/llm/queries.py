"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwatch.llm.decontamination import contaminated
from stockwatch.llm.licences import licence_notices
from stockwatch.llm.lm_scoring import score_documents
from stockwatch.llm.mixing import mix_sources
from stockwatch.llm.near_duplicates import near_duplicates
from stockwatch.llm.pseudonyms import pseudonymise
from stockwatch.llm.quality_classifier import train_quality_model
from stockwatch.llm.quality_rules import apply_rules
from stockwatch.llm.secrets import secrets_in_documents
from stockwatch.llm.sentence_dedup import without_repeats
from stockwatch.llm.toxicity import train_toxicity_model
from stockwatch.sources.tables import table_path

#: Pseudonyms stay linked between runs that use the same key; set your own in the session.
KEY_CONF, DEFAULT_KEY = "spark.stockwatch.pseudonymKey", "no secret: set spark.stockwatch.pseudonymKey"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(parts: int, part: int) -> Column:
    """True for the documents that are kept out of training, to measure a model on."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part


def pseudonym_key(spark: SparkSession) -> str:
    return spark.conf.get(KEY_CONF, DEFAULT_KEY)


def scored_by_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well every document fits the corpus, by a network trained on all of it."""
    return score_documents(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the personal data in their texts replaced."""
    return pseudonymise(_table(spark, data_dir, "documents"), pseudonym_key(spark))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that held passages found elsewhere before, without these."""
    return without_repeats(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def licences_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return licence_notices(_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents in training order, sources mixed, with their texts."""
    return mix_sources(_table(spark, data_dir, "documents"))


def documents_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's counts, and whether the quality rules keep it."""
    return apply_rules(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def documents_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of good quality; a third of the labels is held out."""
    docs, held = _table(spark, data_dir, "documents"), held_out(3, 1)
    model = train_quality_model(docs, _table(spark, data_dir, "labels"), ~held)
    return (docs.select("doc_id", held.alias("held_out"), model.score().alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def documents_by_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of toxicity and its toxic passages; a quarter of the labels is held out."""
    docs, held = _table(spark, data_dir, "documents"), held_out(4, 2)
    model = train_toxicity_model(docs, _table(spark, data_dir, "labels"), ~held)
    return (docs.select("doc_id", held.alias("held_out"), model.judge().alias("found"))
            .select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.3).cast("int").alias("predicted"), "found.passages"))


def secrets_in_all_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document: how many a pattern finds, a digest of where these are, and all spans."""
    found = secrets_in_documents(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("known", 256).alias("base_sha256"), "spans")
