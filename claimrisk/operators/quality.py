"""Checks on the raw feed before it is used: defects, duplicates, labels, coverage.

Every check is an aggregation over the whole feed. Row identity for repeat
detection is a 96-bit content fingerprint within each claim or patient ID,
so only (key, fingerprint) pairs are shuffled instead of whole rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .versions import claim_rows, row_digest

QUALITY_RULES = [
    "null_claim_id",
    "null_provider",
    "null_amount",
    "unknown_patient",
    "exact_repeat",
    "claim_id_versions",
    "end_before_start",
    "negative_stay",
    "missing_discharge",
    "unlisted_provider",
]


def _per_source(df: DataFrame, name: str, value: str = "violations") -> DataFrame:
    return df.select("source", F.lit(name).alias("rule"), F.col(value).cast("bigint").alias("violations"))


def claim_quality_report(
    inpatient: DataFrame,
    outpatient: DataFrame,
    beneficiaries: DataFrame,
    labels: DataFrame,
    roster: DataFrame,
) -> DataFrame:
    """Rows violating each of ten rules, per claim table; every (source, rule) present."""
    claims = claim_rows(inpatient, outpatient)
    is_in = F.col("source") == "inpatient"
    simple = claims.groupBy("source").agg(
        F.count_if(F.col("ClaimID").isNull()).alias("null_claim_id"),
        F.count_if(F.col("Provider").isNull()).alias("null_provider"),
        F.count_if(F.col("InscClaimAmtReimbursed").isNull()).alias("null_amount"),
        F.count_if(F.col("ClaimEndDt") < F.col("ClaimStartDt")).alias("end_before_start"),
        F.count_if(is_in & (F.col("DischargeDt") < F.col("AdmissionDt"))).alias("negative_stay"),
        F.count_if(is_in & F.col("DischargeDt").isNull()).alias("missing_discharge"),
    )
    simple_long = simple.selectExpr(
        "source",
        "stack(6, 'null_claim_id', null_claim_id, 'null_provider', null_provider, "
        "'null_amount', null_amount, 'end_before_start', end_before_start, "
        "'negative_stay', negative_stay, 'missing_discharge', missing_discharge) AS (rule, violations)",
    )

    # Repeats and versions from (source, ClaimID, digest) copies.
    copies = claims.groupBy("source", "ClaimID", row_digest(claims.columns).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    repeats = copies.groupBy("source").agg(F.sum(F.col("copies") - F.lit(1)).alias("violations"))
    versions = (
        copies.where(F.col("ClaimID").isNotNull())
        .groupBy("source", "ClaimID")
        .agg(F.count(F.lit(1)).alias("contents"))
        .groupBy("source")
        .agg(F.sum(F.col("contents") - F.lit(1)).alias("violations"))
    )

    # Unknown patients and unlisted providers: pre-count per key, then anti-join.
    patient_ids = beneficiaries.select("BeneID").distinct()
    unknown = (
        claims.groupBy("source", "BeneID").agg(F.count(F.lit(1)).alias("n"))
        .join(patient_ids, on="BeneID", how="left_anti")
        .groupBy("source").agg(F.sum("n").alias("violations"))
    )
    listed = labels.select("Provider").unionByName(roster.select("Provider")).distinct()
    unlisted = (
        claims.where(F.col("Provider").isNotNull())
        .groupBy("source", "Provider").agg(F.count(F.lit(1)).alias("n"))
        .join(listed, on="Provider", how="left_anti")
        .groupBy("source").agg(F.sum("n").alias("violations"))
    )

    found = (
        simple_long.select("source", "rule", F.col("violations").cast("bigint"))
        .unionByName(_per_source(repeats, "exact_repeat"))
        .unionByName(_per_source(versions, "claim_id_versions"))
        .unionByName(_per_source(unknown, "unknown_patient"))
        .unionByName(_per_source(unlisted, "unlisted_provider"))
    )
    spark = claims.sparkSession
    grid = spark.createDataFrame(
        [(s, r) for s in ("inpatient", "outpatient") for r in QUALITY_RULES], "source string, rule string"
    )
    return grid.join(found, on=["source", "rule"], how="left").select(
        "source", "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


QUARANTINE_RULES = ["null_claim_id", "null_provider", "null_amount", "missing_discharge", "negative_stay"]


def with_quarantine_reasons(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """All claim rows with ``reasons``: sorted names of the rules they fail (empty when clean)."""
    claims = claim_rows(inpatient, outpatient)
    is_in = F.col("source") == "inpatient"
    checks = {
        "null_claim_id": F.col("ClaimID").isNull(),
        "null_provider": F.col("Provider").isNull(),
        "null_amount": F.col("InscClaimAmtReimbursed").isNull(),
        "missing_discharge": is_in & F.col("DischargeDt").isNull(),
        "negative_stay": is_in & (F.col("DischargeDt") < F.col("AdmissionDt")),
    }
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()])
    return claims.withColumn("reasons", F.array_sort(F.filter(flags, lambda x: x.isNotNull())))


def split_quarantine(inpatient: DataFrame, outpatient: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with source, ClaimID, Provider, ReceivedAt, reasons)."""
    marked = with_quarantine_reasons(inpatient, outpatient)
    clean = marked.where(F.size("reasons") == 0).drop("reasons")
    held = marked.where(F.size("reasons") > 0).select("source", "ClaimID", "Provider", "ReceivedAt", "reasons")
    return clean, held


def beneficiary_duplicates(beneficiaries: DataFrame) -> DataFrame:
    """Patient IDs delivered more than once, with distinct row contents and a conflict flag."""
    copies = beneficiaries.groupBy("BeneID", row_digest(beneficiaries.columns).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    per_id = copies.groupBy("BeneID").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_id.where(F.col("rows") >= 2).select(
        "BeneID",
        F.col("rows").cast("bigint"),
        F.col("distinct_rows").cast("bigint"),
        (F.col("distinct_rows") > 1).alias("conflicting"),
    )


def claim_providers(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Distinct non-NULL providers of either claim table (exact strings)."""
    return (
        inpatient.select("Provider")
        .unionByName(outpatient.select("Provider"))
        .where(F.col("Provider").isNotNull())
        .distinct()
    )


def label_quality_report(
    inpatient: DataFrame, outpatient: DataFrame, labels: DataFrame, roster: DataFrame
) -> DataFrame:
    """Providers with a label problem: invalid or conflicting values, repeats, no claims, no label."""
    y = F.col("PotentialFraud")
    per_label = labels.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("label_rows"),
        (F.count_if(y.isNull() | ~y.isin("Yes", "No")) > 0).alias("invalid_label"),
        ((F.count_if(y == "Yes") > 0) & (F.count_if(y == "No") > 0)).alias("conflicting"),
    )
    claimed = claim_providers(inpatient, outpatient).withColumn("_claims", F.lit(True))
    rostered = roster.select("Provider").distinct().withColumn("_roster", F.lit(True))
    both = per_label.join(claimed, on="Provider", how="full_outer").join(rostered, on="Provider", how="left")
    has_label = F.col("label_rows").isNotNull()
    has_claims = F.col("_claims").isNotNull()
    out = both.select(
        "Provider",
        F.coalesce(F.col("label_rows"), F.lit(0)).cast("bigint").alias("label_rows"),
        F.coalesce(F.col("invalid_label"), F.lit(False)).alias("invalid_label"),
        F.coalesce(F.col("conflicting"), F.lit(False)).alias("conflicting"),
        (has_label & ~has_claims).alias("no_claims"),
        (has_claims & ~has_label & F.col("_roster").isNull()).alias("unlabelled"),
    )
    return out.where(
        F.col("invalid_label") | F.col("conflicting") | F.col("no_claims") | F.col("unlabelled") | (F.col("label_rows") > 1)
    )


def roster_coverage(inpatient: DataFrame, outpatient: DataFrame, roster: DataFrame) -> DataFrame:
    """Per roster provider: claim rows in each table and whether any exist."""
    counts = (
        inpatient.select("Provider", F.lit(1).alias("_in"))
        .unionByName(outpatient.select("Provider", F.lit(0).alias("_in")))
        .where(F.col("Provider").isNotNull())
        .groupBy("Provider")
        .agg(F.sum("_in").alias("inpatient_rows"), F.sum(F.lit(1) - F.col("_in")).alias("outpatient_rows"))
    )
    zero = F.lit(0).cast("bigint")
    out = roster.select("Provider").distinct().join(counts, on="Provider", how="left").select(
        "Provider",
        F.coalesce(F.col("inpatient_rows").cast("bigint"), zero).alias("inpatient_rows"),
        F.coalesce(F.col("outpatient_rows").cast("bigint"), zero).alias("outpatient_rows"),
    )
    return out.withColumn("has_claims", (F.col("inpatient_rows") + F.col("outpatient_rows")) > 0)


MICROS_PER_DAY = 86_400_000_000


def arrival_lag_micros() -> F.Column:
    """Microseconds from the claim's end (midnight UTC) to its arrival in the feed."""
    return F.unix_micros(F.col("ReceivedAt")) - F.unix_date(F.col("ClaimEndDt")).cast("bigint") * F.lit(MICROS_PER_DAY)


def late_claim_counts(inpatient: DataFrame, outpatient: DataFrame, late_days: int = 30, very_late_days: int = 180) -> DataFrame:
    """Per (source, claim-end month): rows, rows later than 30 and 180 days, largest lag in days."""
    claims = claim_rows(inpatient, outpatient).select(
        "source", F.trunc("ClaimEndDt", "month").alias("month"), arrival_lag_micros().alias("lag")
    )
    return claims.groupBy("source", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag") > F.lit(late_days * MICROS_PER_DAY)).alias("late_rows"),
        F.count_if(F.col("lag") > F.lit(very_late_days * MICROS_PER_DAY)).alias("very_late_rows"),
        F.floor(F.max("lag") / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_lag_days"),
    )
