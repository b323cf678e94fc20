"""Jobs that watch the feed and its providers: drift, shift between feeds, leads for investigators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import drift, investigation, proximity
from ..operators import features as feature_ops
from ..sources.tables import UNSEEN, load_feed, read_table


def case_mix_cost_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital payments against other providers' for the same diagnosis groups."""
    return investigation.case_mix_cost_ratio(read_table(spark, data_dir, "inpatient_claims"))


def fraud_exposure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Physicians shared with other, known fraudulent providers."""
    feed = load_feed(spark, data_dir)
    return investigation.fraud_exposure(feed.inpatient, feed.outpatient, feed.labels)


def fraud_network_proximity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closeness to known fraud through chains of shared physicians."""
    feed = load_feed(spark, data_dir)
    return proximity.fraud_network_proximity(feed.inpatient, feed.outpatient, feed.labels)


def impossible_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims after the patient's death or during a hospital stay elsewhere."""
    feed = load_feed(spark, data_dir)
    return investigation.impossible_claims(feed.inpatient, feed.outpatient, feed.beneficiaries)


def hospital_readmissions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospital patients who return within 30 days, per provider."""
    return investigation.hospital_readmissions(read_table(spark, data_dir, "inpatient_claims"))


def double_billed_services_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Services billed under more than one claim ID."""
    feed = load_feed(spark, data_dir)
    return investigation.double_billed_services(feed.inpatient, feed.outpatient)


def feature_drift_by_month_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model features per provider and month, with the change since the month before."""
    feed = load_feed(spark, data_dir)
    return drift.feature_drift_by_month(feed.inpatient, feed.outpatient, feed.beneficiaries)


def unseen_feature_shift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the roster's own feed still looks like the labelled training providers."""
    known, unseen = load_feed(spark, data_dir), load_feed(spark, data_dir, UNSEEN)
    labelled = known.labels.where(F.col("PotentialFraud").isin("Yes", "No"))
    sides = [
        feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
        .join(chosen.select("Provider"), "Provider", "left_semi")
        .select(*drift.FEATURES)
        for feed, chosen in ((known, labelled), (unseen, unseen.roster))
    ]
    return drift.feature_shift(*sides).toDF("feature", "train_rows", "unseen_rows", "train_median", "unseen_median", "shift")
