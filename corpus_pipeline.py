"""The corpus pipeline: from raw documents to a training mix.

Each stage takes (spark, docs, data_dir) and returns what is left of `docs`, with the same columns; the last
one adds the training order. Every stage's result is written as Parquet and read again by the next one, so
a run that is interrupted has lost one stage at most, and no stage is computed twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stockwatch.llm.decontamination import decontaminate
from stockwatch.llm.mixing import mix_sources
from stockwatch.llm.near_duplicates import near_duplicates
from stockwatch.llm.pseudonyms import pseudonymise
from stockwatch.llm.quality_classifier import train_quality_model
from stockwatch.llm.queries import pseudonym_key
from stockwatch.sources.store import checkpoint_root
from stockwatch.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose probability of good quality, learnt from the labels, is at least a half."""
    model = train_quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(model.score() >= 0.5)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies. Documents without a doc_id stay, and repeated rows go."""
    kept = near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    return (docs.where("doc_id is not null").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id is null"))).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate(docs, spark.read.parquet(table_path(data_dir, "benchmark")))


def without_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with pseudonyms for personal data."""
    return pseudonymise(docs, pseudonym_key(spark))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in training order, small sources repeated."""
    return mix_sources(docs)


STAGES = [
    ("quality", good_quality),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("pseudonyms", without_personal_data),
    ("mixing", mixed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training mix of the documents in a data folder; stages are written below the checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
