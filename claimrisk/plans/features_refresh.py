"""Keeping the provider feature table current as claim batches arrive.

Every rollup quantity except the distinct counts is a sum of per-claim
contributions (``operators.features.claim_contributions``), and distinct
counts grow only when a patient or physician is seen with a provider for the
first time. The store therefore keeps per-provider sums and the sightings of
patients and physicians, next to the finished features. All three are split
into buckets by provider: a batch reads and replaces only the buckets of the
providers it touches, and the result equals a full rebuild over every row
received. Applying a batch id twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feature_ops
from ..session import fresh_path, materialize
from ..sources.batches import BatchTable

SEEN_SCHEMA = "Provider string, kind string, value string"


class ProviderFeatureStore:
    """Provider features plus the additive state needed to refresh them."""

    def __init__(self, spark: SparkSession, path: str, beneficiaries: DataFrame, buckets: int = 64):
        self.spark = spark
        self.patients = feature_ops.patient_totals(beneficiaries)
        self.seen, self.sums, self.finished = (
            BatchTable(spark, f"{path}/{part}", ["Provider"], buckets) for part in ("sightings", "sums", "features")
        )

    def features(self) -> DataFrame:
        """The stored feature table."""
        return self.finished.current(feature_ops.FEATURES_SCHEMA)

    def apply_batch(self, inpatient: DataFrame, outpatient: DataFrame, batch_id: int) -> bool:
        """Fold a claim batch into the store; False if that batch was already applied.

        The features come last, so a batch that failed half way is finished by
        applying it again.
        """
        if self.finished.has(batch_id):
            return False
        claims = feature_ops.provider_claims(inpatient, outpatient)
        batch_sums = materialize(feature_ops.provider_sums(claims, self.patients), "batch_sums")
        touched = self.sums.changed_buckets(batch_sums)

        known = self.seen.read(SEEN_SCHEMA, touched).where(F.col("batch") < batch_id)
        sighted = feature_ops.first_sightings(claims).distinct()
        self.seen.append(sighted.join(known, ["Provider", "kind", "value"], "left_anti"), batch_id)

        before = self.sums.current(feature_ops.SUMS_SCHEMA, touched)
        self.sums.append(feature_ops.add_provider_sums(before, batch_sums), batch_id)

        counts = self.seen.read(SEEN_SCHEMA, touched).groupBy("Provider", "kind").agg(F.count(F.lit(1)).alias("n"))
        sums = self.sums.read(feature_ops.SUMS_SCHEMA, touched).where(F.col("batch") == batch_id).drop("bucket")
        self.finished.append(feature_ops.features_from_logs(sums, counts), batch_id)
        return True


def refresh_after_batch(
    spark: SparkSession,
    stored_inpatient: DataFrame,
    stored_outpatient: DataFrame,
    batch_inpatient: DataFrame,
    batch_outpatient: DataFrame,
    beneficiaries: DataFrame,
) -> DataFrame:
    """Build a feature store from stored claims, apply one batch, return the features."""
    store = ProviderFeatureStore(spark, fresh_path(spark, "provider_feature_store"), beneficiaries)
    store.apply_batch(stored_inpatient, stored_outpatient, batch_id=0)
    store.apply_batch(batch_inpatient, batch_outpatient, batch_id=1)
    return store.features()
