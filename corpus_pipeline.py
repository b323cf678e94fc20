"""Prepare a text corpus for training: from raw documents to a token file.

Each stage takes (spark, docs, data_dir) and returns what is left of ``docs``,
with the same columns; the last returns the index of the token file. Rows that
share a doc_id are one document and stay or go together, but each has its own
share in the source mix; documents without an id pass the filters.
"""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm import decontamination, language, mixing, simhash, tokens
from claimrisk.session import fresh_path, materialize


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a language, and name the language of those that have no label.

    Null texts and those without a letter go. Short texts stay even when their
    score is low. In a corpus without any labels, languages stay unnamed.
    """
    prototypes = language.learn_languages(docs.filter(F.col("lang") != language.UNKNOWN))
    # Without labels, one stand-in for all languages still tells texts with letters from others.
    predicted = language.predict_languages(docs, prototypes or {"any": np.ones(1)})
    surest = predicted.groupBy("doc_id").agg(F.max_by("lang_pred", F.struct("score", "lang_pred")).alias("lang_pred"))
    named = docs.join(surest, "doc_id", "left").filter(F.coalesce("lang_pred", F.lit("")) != language.UNKNOWN)
    lang = F.coalesce(F.nullif("lang", F.lit(language.UNKNOWN)), "lang_pred") if prototypes else F.col("lang")
    return named.withColumn("lang", lang).select(*docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    copies = simhash.near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontamination.benchmark_passages(docs, benchmark).select("doc_id")
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or cut documents so that sources have their target sizes."""
    return mixing.take_words(docs, mixing.mix_sources(docs))


def token_file(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the corpus as a token file and list its documents."""
    path = fresh_path(spark, "corpus-tokens")
    tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return tokens.read_tokens(spark, path)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("source mix", mixed_sources),
    ("token file", token_file),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads what the one before wrote."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
