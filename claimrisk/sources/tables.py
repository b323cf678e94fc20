"""Parquet sources and sinks for the claims feed.

Tables are read with their declared schema, bound by column name, so a file
whose columns come in another order still loads with the declared types.
Columns a file carries beyond the declaration are kept at the end.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .. import schemas
from ..session import fresh_path


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_declared(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read parquet with a declared schema plus any undeclared columns.

    Only the file footer is consulted for the extra columns; declared columns
    missing from the file read as NULL.
    """
    file_schema = spark.read.parquet(path).schema
    known = {f.name for f in declared.fields}
    extras = [f for f in file_schema.fields if f.name not in known]
    return spark.read.schema(T.StructType(declared.fields + extras)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str, prefix: str = "") -> DataFrame:
    """One of the five feed tables, by name, with its declared schema."""
    return read_declared(spark, table_path(data_dir, prefix + name), schemas.TABLES[name])


@dataclass(frozen=True)
class ClaimsFeed:
    """The five tables of one data set, as lazy DataFrames."""

    inpatient: DataFrame
    outpatient: DataFrame
    beneficiaries: DataFrame
    labels: DataFrame
    roster: DataFrame


# File-name prefix of the feed delivered for the roster providers.
UNSEEN = "unseen_"


def load_feed(spark: SparkSession, data_dir: str, prefix: str = "") -> ClaimsFeed:
    """Lazily open every table of a data set folder.

    ``prefix`` selects another delivery of claims and patients in the same
    folder (``UNSEEN``); labels and roster are shared.
    """
    return ClaimsFeed(
        inpatient=read_table(spark, data_dir, "inpatient_claims", prefix),
        outpatient=read_table(spark, data_dir, "outpatient_claims", prefix),
        beneficiaries=read_table(spark, data_dir, "beneficiaries", prefix),
        labels=read_table(spark, data_dir, "provider_labels"),
        roster=read_table(spark, data_dir, "scoring_roster"),
    )


def write_table(df: DataFrame, name: str) -> DataFrame:
    """Write a result table to a fresh folder in shared storage and reopen it.

    The reopened DataFrame has no lineage back to the inputs, so later steps
    and retries after a lost executor read the stored files.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
