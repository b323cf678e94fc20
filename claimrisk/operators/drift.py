"""How provider features move: month by month, and between two feeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .claims import union_claims
from .features import features_from_state, physician_roles, provider_patient_pairs
from .ordering import running_sums
from .profile import long_metrics
from .stats import binned_values, exact_quantiles

FEATURES = schemas.MODEL_FEATURES
PER_MONTH = ("Provider", "month")


def feature_drift_by_month(
    inpatient: DataFrame, outpatient: DataFrame, beneficiaries: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Model features per provider and claim month, with the change since its month before.

    A claim belongs to the month it ended in. Changes are against the
    provider's latest earlier month with a claim, however long ago, and NULL in
    its first month. Claims without a provider or an end date are left out.
    """
    claims = (
        union_claims(inpatient, outpatient)
        .where(F.col("Provider").isNotNull() & F.col("ClaimEndDt").isNotNull())
        .withColumn("month", F.trunc("ClaimEndDt", "month"))
    )
    table = features_from_state(
        provider_patient_pairs(claims, PER_MONTH), physician_roles(claims, PER_MONTH), beneficiaries, by=PER_MONTH
    )
    months = Window.partitionBy("Provider").orderBy("month")
    return table.select(
        *PER_MONTH, *features, *[(F.col(c) - F.lag(c).over(months)).alias(f"change_{c}") for c in features]
    )


def feature_shift(before: DataFrame, after: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Per feature: rows, median and the largest gap between two tables' value distributions.

    ``shift`` is the largest absolute difference, over all values, between the
    shares of rows at or below the value (the two-sample Kolmogorov-Smirnov
    statistic): 0 for equal distributions, 1 for disjoint ones. NULL values are
    left out; a side without values gives a NULL median and shift.
    """
    sides = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)), allowMissingColumns=True)
    long = long_metrics(sides, features, "side").where(F.col("value").isNotNull())
    is_before, is_after = F.col("label") == 0, F.col("label") == 1
    medians = exact_quantiles(long, ["label", "metric"], "value", {"median": 0.5})
    summary = medians.groupBy("metric").agg(
        F.max(F.when(is_before, F.col("n"))).alias("n_before"),
        F.max(F.when(is_after, F.col("n"))).alias("n_after"),
        F.max(F.when(is_before, F.col("median"))).alias("median_before"),
        F.max(F.when(is_after, F.col("median"))).alias("median_after"),
    )
    counts = long.groupBy("metric", "value").agg(F.count_if(is_before).alias("b"), F.count_if(is_after).alias("a"))
    binned = binned_values(counts, ["metric"], F.sum("b").alias("all_b"), F.sum("a").alias("all_a"))
    walked = running_sums(binned, ["metric"], F.col("_bin"), [F.col("value")], ["b", "a"])
    gap = F.abs(F.try_divide("cum_b", "all_b") - F.try_divide("cum_a", "all_a"))
    gaps = walked.groupBy("metric").agg(F.max(gap).alias("shift"))
    names = before.sparkSession.createDataFrame([(f,) for f in features], "metric string")
    zero = F.lit(0).cast("bigint")
    return (
        names.join(summary, "metric", "left")
        .join(gaps, "metric", "left")
        .select(
            F.col("metric").alias("feature"),
            F.coalesce("n_before", zero).alias("rows_before"),
            F.coalesce("n_after", zero).alias("rows_after"),
            "median_before",
            "median_after",
            "shift",
        )
    )
