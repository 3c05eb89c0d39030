"""From raw documents to packed token sequences, in five stages.

Toxic documents go first, then those that fail the quality rules; one document of each group
of near duplicates stays; the sources are mixed to their weights; and the mix is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crmlake.session import new_run_dir, write_table
from llm import jobs, mixing, near_duplicates, packing, quality_rules, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return toxicity.keep_civil(docs, toxicity.train(docs, labels))


def reject_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.mix_sources(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return packing.pack(docs, jobs.tokenizer_path())


STAGES = [
    ("toxicity", reject_toxic),
    ("quality rules", reject_poor),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every stage in turn over ``documents``, each written and read again by the next."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (name, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, sf_dir), f"{folder}/{i}-{name.replace(' ', '-')}")
    return docs
