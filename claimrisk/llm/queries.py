"""Jobs on the tables of a data folder: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimrisk.llm import (
    decontamination,
    language,
    lines,
    minhash,
    mixing,
    paths,
    personal_data,
    quality,
    simhash,
    spelling,
    suffixes,
    tokens,
    whitening,
)
from claimrisk.session import fresh_path


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document."""
    return mixing.mix_sources(_documents(spark, data_dir)).drop("row_key")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicates(_documents(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that hold a benchmark item."""
    return decontamination.benchmark_passages(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words and more that documents share."""
    return suffixes.shared_passages(_documents(spark, data_dir))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that repeat an earlier line, exactly or but for one word."""
    return lines.repeated_lines(_documents(spark, data_dir))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts of each document and whether it is kept."""
    return quality.quality_verdicts(_documents(spark, data_dir))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.personal_data_report(_documents(spark, data_dir))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages that earlier documents have."""
    return paths.remove_repeated_passages(_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learned on four fifths of them."""
    documents = _documents(spark, data_dir)
    prototypes = language.learn_languages(documents.filter(~language.held_out(F.col("doc_id"))))
    predicted = language.predict_languages(documents, prototypes)
    return predicted.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file and list what it holds."""
    path = fresh_path(spark, "tokens")
    tokens.write_tokens(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), path)
    return tokens.read_tokens(spark, path)


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual spelling of each word; one word in 97 per document loses a letter, as a typing error would."""
    return spelling.spelling_variants(_documents(spark, data_dir), slip_every=97)


def near_duplicate_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of documents that share 85 of 100 three-word shingles."""
    return minhash.near_duplicates(_documents(spark, data_dir), shingle_words=3, percent=85)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of all embeddings on the 16 leading components."""
    return whitening.whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
