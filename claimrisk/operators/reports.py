"""Score tables and what the dashboard shows of them: summaries, previews,
risk bands, provider cards and single-provider lookups.

A score table has one row per provider with ``Provider``, ``Probability``
and ``Predicted_Class``. Display text is built with Spark's own formatting
functions after half-even rounding, so every provider's card is one
expression over the table rather than a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C

TUNED_THRESHOLD = 0.32


def apply_threshold(probability: Column, threshold: float) -> Column:
    """Class 1 when the (unrounded) probability is at or above the threshold."""
    return (probability >= F.lit(float(threshold))).cast("int")


def score_table(df: DataFrame, probability: str = "probability", threshold: float = TUNED_THRESHOLD) -> DataFrame:
    """Provider, Probability rounded half-even to 4 places, and the tuned class."""
    p = F.col(probability)
    return df.select(
        "Provider",
        C.round_half_even(p, 4).alias("Probability"),
        apply_threshold(p, threshold).alias("Predicted_Class"),
    )


def prediction_summary(scores: DataFrame) -> DataFrame:
    """Providers scored, providers flagged and the flagged percentage."""
    return scores.agg(
        F.count(F.lit(1)).alias("scored"),
        F.coalesce(F.sum("Predicted_Class"), F.lit(0)).cast("bigint").alias("flagged"),
    ).select(
        "scored",
        "flagged",
        F.try_divide(F.col("flagged") * F.lit(100.0), F.col("scored")).alias("pct_flagged"),
    )


def preview_scores(scores: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` score rows in Provider order (a top-k, not a full sort)."""
    return scores.orderBy("Provider").limit(rows).select(
        "Provider", C.round_half_even(F.col("Probability"), 4).alias("Probability"), "Predicted_Class"
    )


def percent_text(fraction: Column, places: int = 1) -> Column:
    """``fraction * 100`` as text with ``places`` decimals (half-even) and a '%'."""
    pct = C.round_half_even(fraction * F.lit(100.0), places)
    return F.when(pct.isNotNull(), F.format_string(f"%.{places}f%%", pct))


def risk_columns() -> list[Column]:
    """``risk_pct`` ('32.0%') and ``risk_band`` (HIGH / LOW) from Probability and Predicted_Class."""
    p4 = C.round_half_even(F.col("Probability"), 4)
    return [
        percent_text(p4).alias("risk_pct"),
        F.when(F.col("Predicted_Class") == 1, F.lit("HIGH")).otherwise(F.lit("LOW")).alias("risk_band"),
    ]


def risk_band(scores: DataFrame) -> DataFrame:
    """Risk percentage text and HIGH or LOW band per scored provider."""
    return scores.select("Provider", *risk_columns())


def money_text(amount: Column) -> Column:
    """'$' then the amount with comma thousands and 2 decimals (half-even)."""
    return F.concat(F.lit("$"), F.format_number(C.round_half_even(amount.cast("double"), 2), 2))


def one_decimal(value: Column) -> Column:
    return F.when(value.isNotNull(), F.format_string("%.1f", C.round_half_even(value.cast("double"), 1)))


def provider_card(features: DataFrame) -> DataFrame:
    """A ten-field JSON profile per provider; NULL inputs give JSON nulls, never missing keys."""
    card = F.struct(
        F.col("Provider").alias("Provider ID"),
        F.col("total_claims").cast("bigint").alias("Total Claims"),
        money_text(F.col("total_reimbursement")).alias("Total Money Claimed"),
        money_text(F.col("mean_reimbursement")).alias("Average Claim Amount"),
        percent_text(F.col("inpatient_ratio")).alias("Inpatient Care Ratio"),
        F.col("unique_patients").cast("bigint").alias("Number of Patients"),
        F.col("unique_attending_physicians").cast("bigint").alias("Number of Main Doctors"),
        F.col("attending_is_operating_count").cast("bigint").alias("Times Main Doctor Was Also Surgeon"),
        F.concat(one_decimal(F.col("avg_patient_age")), F.lit(" years")).alias("Average Patient Age"),
        one_decimal(F.col("avg_chronic_conditions")).alias("Average Health Conditions per Patient"),
    )
    return features.select("Provider", F.to_json(card, {"ignoreNullFields": "false"}).alias("card"))


def provider_lookup(table: DataFrame, provider_id: str) -> DataFrame:
    """At most one row of ``table`` for an exact provider ID (a pushed-down filter)."""
    return table.where(F.col("Provider") == F.lit(provider_id)).limit(1)
