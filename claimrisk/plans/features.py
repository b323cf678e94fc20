"""Feature jobs: read the feed, build a provider or claim table, store it.

Each job takes the Spark session and the folder of the feed's parquet
tables, reads them with declared schemas, writes its result to shared
storage and returns the stored table.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import claims as claim_ops
from ..operators import features as feature_ops
from ..operators import profile
from ..sources.tables import load_feed, read_table, write_table

log = logging.getLogger(__name__)


def provider_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring feature table: one row per provider with claims."""
    feed = load_feed(spark, data_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return write_table(table, "provider_features")


def labelled_provider_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploration feature table with the encoded fraud label, plus its null profile."""
    feed = load_feed(spark, data_dir)
    table = feature_ops.labelled_provider_features(
        feed.inpatient, feed.outpatient, feed.beneficiaries, feed.labels
    )
    stored = write_table(table, "labelled_provider_features")
    for row in profile.null_profile(stored).collect():
        log.info("labelled features %s: %d nulls of %d rows", row["column"], row["nulls"], row["rows"])
    return stored


def enriched_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim-level table joined to patients, with per-claim measures."""
    feed = load_feed(spark, data_dir)
    table = claim_ops.enriched_claims(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return write_table(table, "enriched_claims")


def patient_condition_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronic-condition count per patient record."""
    return claim_ops.patient_condition_counts(read_table(spark, data_dir, "beneficiaries"))


def physician_role_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct physicians per provider by role and over all roles."""
    feed = load_feed(spark, data_dir)
    return feature_ops.physician_role_counts(feed.inpatient, feed.outpatient)


def provider_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display card (JSON) for every provider with claims."""
    from ..operators import reports

    feed = load_feed(spark, data_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return reports.provider_card(table)


def approx_provider_distincts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider rollup with sketch-based distinct counts (exact for small counts)."""
    feed = load_feed(spark, data_dir)
    return feature_ops.approx_provider_distincts(feed.inpatient, feed.outpatient)
