"""Prepares a corpus for training, stage by stage, from a folder of tables.

Each stage gets what the one before kept, written and read again as Parquet, so
a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replaylens.llm import decontamination, language_id, near_duplicates, repeated_passages, unigram
from replaylens.session import materialize


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language the model recognises with confidence.

    The model learns from the documents that state their language. If none does,
    nothing could be kept, so that is an error; an empty table stays empty.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document with a text states its language, so there is nothing to learn languages from")
    return language_id.keep_known_languages(docs, model)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages that occur more than once."""
    cleaned = repeated_passages.remove_repeated_passages(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids): the piece ids of each text."""
    coded = docs.select("doc_id", unigram.encode(F.col("text"), unigram.load_model()).alias("ids"))
    return coded.select("doc_id", F.coalesce(F.size("ids"), F.lit(0)).alias("n_tokens"), "ids")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_copy),
    ("repeated passages", without_repeated_passages),
    ("benchmark text", without_benchmark_text),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return what the last one makes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
