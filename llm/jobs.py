"""The operations of this package over a folder of tables, with their usual settings.

Each function takes the Spark session and the folder, reads ``<folder>/<table>.parquet`` and
returns one row for each row of the table, or for each piece of it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm import (
    language_id,
    mixing,
    near_duplicates,
    nearest_vectors,
    packing,
    page_text,
    quality_model,
    quality_rules,
    repeated_runs,
    secret_scan,
    target_sampling,
    token_counts,
    toxicity,
)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _hash(column: str, parts: int) -> Column:
    return F.crc32(F.col(column).cast("string")) % parts


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Basic counts of every document, and whether the quality rules keep it."""
    checked = quality_rules.check_quality(_read(spark, folder, "documents"))
    return checked.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost_words"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from every document."""
    mixed = mixing.plan_mix(_read(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "repeats")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.count_tokens(_read(spark, folder, "documents").select("doc_id", "text"), tokenizer_path())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens."""
    return packing.pack(_read(spark, folder, "documents"), tokenizer_path())


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.group_near_duplicates(_read(spark, folder, "documents"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How good a model finds every document; a fifth of the labels is held out."""
    docs, held_out = _read(spark, folder, "documents"), _hash("doc_id", 5) == 0
    labels = _read(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document belongs to each category of toxicity."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity.train(docs, _read(spark, folder, "labels")))
    return scored.select("doc_id", "toxicity.*", "rejected")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the known languages is held out."""
    docs, held_out = _read(spark, folder, "documents"), _hash("doc_id", 3) == 1
    found = language_id.identify(docs, language_id.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_text(_read(spark, folder, "pages").select("page_id", "url", "html"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = nearest_vectors.whole_vectors(_read(spark, folder, "embeddings"))
    return nearest_vectors.nearest(vectors, vectors.where(F.col("id") % 50 == 0))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Which quarter of the documents resembles the benchmark most, drawn by importance."""
    return target_sampling.rank_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def digest_runs(docs: DataFrame) -> DataFrame:
    """The number of runs, the longest run and digests of all runs and of the collapsed text."""
    found = repeated_runs.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    docs = _read(spark, folder, "documents").select("doc_id", "text")
    found = secret_scan.find_secrets(docs, secret_scan.common_words(docs))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def places(*kinds: str) -> Column:
        return F.array_join(F.transform(of(*kinds), lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")

    fixed = ["assign", "access", "hex"]
    counts = [F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in fixed]
    return found.select("doc_id", *counts, F.sha2(places(*fixed), 256).alias("base_sha256"), places(*secret_scan.KINDS).alias("spans"))
