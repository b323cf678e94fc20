"""Exploration jobs over the labelled provider table.

Each job builds the labelled exploration features once, checkpoints them in
shared storage (they feed several aggregations), and runs one report.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from ..operators import features as feature_ops
from ..operators import profile
from ..session import materialize
from ..sources.tables import load_feed

log = logging.getLogger(__name__)


def labelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled exploration table with inpatient_ratio appended, checkpointed."""
    feed = load_feed(spark, data_dir)
    table = feature_ops.labelled_provider_features(
        feed.inpatient, feed.outpatient, feed.beneficiaries, feed.labels
    )
    return materialize(feature_ops.with_inpatient_ratio(table))


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape and missing values of the labelled feature table (its own columns only)."""
    feed = load_feed(spark, data_dir)
    table = feature_ops.labelled_provider_features(
        feed.inpatient, feed.outpatient, feed.beneficiaries, feed.labels
    )
    return profile.null_profile(table)


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.class_distribution(labelled_features(spark, data_dir))


def summary_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.summary_by_class(labelled_features(spark, data_dir))


def medians_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.medians_by_class(labelled_features(spark, data_dir))


def approx_medians_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.medians_by_class(labelled_features(spark, data_dir), exact=False)


def overview_kpis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    feed = load_feed(spark, data_dir)
    return profile.overview_kpis(labelled_features(spark, data_dir), feed.roster)


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.correlation_matrix(labelled_features(spark, data_dir))


def select_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collinearity pruning, with the class balance and per-class summaries reported."""
    chosen = profile.select_features(labelled_features(spark, data_dir))
    for row in chosen.class_balance.collect():
        log.info("class %s: %d providers (%.2f%% fraud among labelled)", row["label"], row["rows"], row["fraud_pct"] or 0.0)
    for row in chosen.summary.collect():
        log.info("class %s %s: mean %s median %s std %s", row["label"], row["metric"], row["mean"], row["median"], row["std"])
    return chosen.selection


def box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.box_stats(labelled_features(spark, data_dir))


def approx_box_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_box_stats(labelled_features(spark, data_dir))


def density_by_class_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.density_by_class(labelled_features(spark, data_dir))
