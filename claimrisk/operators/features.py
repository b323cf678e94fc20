"""Provider rollup: one feature row per billing provider.

The rollup is exact but never shuffles raw claims on a single key:

1. Claims are pre-aggregated to one row per (Provider, BeneID) pair with
   additive partial measures. Map-side partial aggregation shrinks the data
   before the first shuffle, and a heavy provider is spread over its patients.
2. Patient rows are reduced to one row per BeneID (row count, sum of birth
   days, sum of condition counts), so the patient join is many-to-one on
   unique keys even when an ID was delivered several times. A claim matching
   k patient rows counts k times, exactly as a row-level join would.
3. The pairs are joined to the patients and rolled up to the provider with
   partial aggregation; every mean is a ratio of exact integer sums.

Distinct physician counts come from a second pre-aggregation to
(Provider, physician) carrying a role bit mask, giving the per-role and
all-role counts in one pass without Spark's per-distinct row expansion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from .claims import condition_columns, union_claims

ROLE_BITS = {"attending": 1, "operating": 2, "other": 4}

# What one feature row describes; features per month add the month.
PER_PROVIDER = ("Provider",)

# Claim columns the rollup reads; everything else is pruned at the scan.
_CLAIM_COLUMNS = [
    "Provider",
    "BeneID",
    "ClaimID",
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    "ClaimStartDt",
    "AdmissionDt",
    "DischargeDt",
    "AttendingPhysician",
    "OperatingPhysician",
    "OtherPhysician",
    "is_inpatient",
]


def provider_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Both claim tables as delivered, with a known provider, pruned to rollup columns."""
    return union_claims(inpatient, outpatient).select(*_CLAIM_COLUMNS).where(
        F.col("Provider").isNotNull()
    )


def patient_totals(beneficiaries: DataFrame) -> DataFrame:
    """One row per BeneID with the sums the rollup needs from its k patient rows."""
    cols = condition_columns(beneficiaries)
    return beneficiaries.groupBy("BeneID").agg(
        F.count(F.lit(1)).alias("bene_rows"),
        F.sum(F.unix_date("DOB")).alias("dob_days"),
        F.count("DOB").alias("dob_rows"),
        F.sum(C.chronic_condition_count(cols)).alias("conditions"),
    )


def provider_patient_pairs(claims: DataFrame, by: Sequence[str] = PER_PROVIDER) -> DataFrame:
    """Additive partial measures per (Provider, BeneID), or per ``by`` and BeneID."""
    amount = F.col("InscClaimAmtReimbursed")
    stay = C.length_of_stay()
    return claims.groupBy(*by, "BeneID").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("ClaimID").alias("claim_ids"),
        F.sum(amount).alias("amount"),
        F.count(amount).alias("amount_rows"),
        F.max(amount).alias("amount_max"),
        F.sum("DeductibleAmtPaid").alias("deductible"),
        F.sum("is_inpatient").alias("inpatient"),
        F.sum(C.attending_is_operating()).alias("attending_operating"),
        F.sum(F.unix_date("ClaimStartDt")).alias("start_days"),
        F.count("ClaimStartDt").alias("start_rows"),
        F.sum(stay).alias("stay_days"),
        F.count(stay).alias("stay_rows"),
    )


def claim_rollup(pairs: DataFrame, beneficiaries: DataFrame, by: Sequence[str] = PER_PROVIDER) -> DataFrame:
    """Counts, sums, means and the patient count per provider, from pair measures."""
    pairs = pairs.join(patient_totals(beneficiaries), on="BeneID", how="left")
    fan = F.coalesce(F.col("bene_rows"), F.lit(1))

    def fanned(c: str):
        return F.sum(fan * F.col(c))

    age_days = F.sum(
        F.col("dob_rows") * F.col("start_days") - F.col("start_rows") * F.col("dob_days")
    )
    age_pairs = F.sum(F.col("start_rows") * F.col("dob_rows"))
    return pairs.groupBy(*by).agg(
        fanned("claim_ids").alias("total_claims"),
        F.coalesce(fanned("amount"), F.lit(0)).alias("total_reimbursement"),
        F.try_divide(fanned("amount"), fanned("amount_rows")).alias("mean_reimbursement"),
        F.max("amount_max").alias("max_reimbursement"),
        F.coalesce(fanned("deductible"), F.lit(0)).alias("total_deductible"),
        F.coalesce(fanned("inpatient"), F.lit(0)).alias("inpatient_claims"),
        F.count("BeneID").alias("unique_patients"),
        F.coalesce(fanned("attending_operating"), F.lit(0)).alias("attending_is_operating_count"),
        (F.try_divide(age_days, age_pairs) / F.lit(C.DAYS_PER_YEAR)).alias("avg_patient_age"),
        F.try_divide(
            F.sum(F.col("rows") * F.col("conditions")), F.sum(F.col("rows") * F.col("bene_rows"))
        ).alias("avg_chronic_conditions"),
        F.try_divide(fanned("stay_days"), fanned("stay_rows")).alias("avg_length_of_stay"),
    )


def physician_long(claims: DataFrame, by: Sequence[str] = PER_PROVIDER) -> DataFrame:
    """Claims melted to (Provider, role, physician), NULL physicians dropped."""
    pairs = ", ".join(
        f"'{role}', {column}" for role, column in schemas.PHYSICIAN_ROLES.items()
    )
    return (
        claims.selectExpr(*by, f"stack({len(schemas.PHYSICIAN_ROLES)}, {pairs}) AS (role, physician)")
        .where(F.col("physician").isNotNull())
    )


def _role_bit():
    bit = F.when(F.col("role") == "attending", F.lit(ROLE_BITS["attending"]))
    bit = bit.when(F.col("role") == "operating", F.lit(ROLE_BITS["operating"]))
    return bit.otherwise(F.lit(ROLE_BITS["other"]))


def physician_roles(claims: DataFrame, by: Sequence[str] = PER_PROVIDER) -> DataFrame:
    """(Provider, physician, roles): a bit mask of the roles each physician held."""
    return physician_long(claims, by).groupBy(*by, "physician").agg(F.bit_or(_role_bit()).alias("roles"))


def physician_counts(roles: DataFrame, by: Sequence[str] = PER_PROVIDER) -> DataFrame:
    """Distinct physicians per provider in each role and over all roles.

    Physician IDs compare exactly (no trimming); one ID in two roles counts
    once in ``all_roles``.
    """

    def has(role: str):
        return F.count_if((F.col("roles").bitwiseAND(F.lit(ROLE_BITS[role]))) != 0)

    return roles.groupBy(*by).agg(
        has("attending").alias("attending"),
        has("operating").alias("operating"),
        has("other").alias("other"),
        F.count(F.lit(1)).alias("all_roles"),
    )


def features_from_state(
    pairs: DataFrame,
    roles: DataFrame,
    beneficiaries: DataFrame,
    variant: str = "scoring",
    by: Sequence[str] = PER_PROVIDER,
) -> DataFrame:
    """Provider features from pair measures and physician role masks.

    Pair measures and role masks are the rollup's pre-aggregated inputs;
    this turns them into the feature columns.
    """
    rollup = claim_rollup(pairs, beneficiaries, by)
    joined = rollup.join(physician_counts(roles, by), on=list(by), how="left")
    total = F.col("total_claims")
    inpatient_n = F.col("inpatient_claims")
    outpatient_n = total - inpatient_n
    ratio = {
        "scoring": F.try_divide(inpatient_n, total).alias("inpatient_ratio"),
        "exploration": F.try_divide(inpatient_n, outpatient_n).alias("inpatient_outpatient_ratio"),
    }[variant]
    zero = F.lit(0).cast("bigint")
    return joined.select(
        *by,
        "total_claims",
        "total_reimbursement",
        "mean_reimbursement",
        "max_reimbursement",
        "total_deductible",
        "inpatient_claims",
        "unique_patients",
        F.coalesce(F.col("attending"), zero).alias("unique_attending_physicians"),
        F.coalesce(F.col("operating"), zero).alias("unique_operating_physicians"),
        F.coalesce(F.col("other"), zero).alias("unique_other_physicians"),
        "attending_is_operating_count",
        "avg_patient_age",
        "avg_chronic_conditions",
        "avg_length_of_stay",
        outpatient_n.alias("outpatient_claims"),
        ratio,
        F.coalesce(F.col("all_roles"), zero).alias("unique_total_physicians"),
    )


def provider_features(
    inpatient: DataFrame,
    outpatient: DataFrame,
    beneficiaries: DataFrame,
    variant: str = "scoring",
) -> DataFrame:
    """One feature row per non-NULL provider.

    ``variant="scoring"`` gives ``inpatient_ratio`` (inpatient / all claims);
    ``"exploration"`` gives ``inpatient_outpatient_ratio`` (inpatient per
    outpatient claim). Ratios are NULL when their denominator is 0.
    """
    claims = provider_claims(inpatient, outpatient)
    return features_from_state(
        provider_patient_pairs(claims), physician_roles(claims), beneficiaries, variant
    )


def physician_role_counts(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Per provider with claims: distinct physicians per role and over all roles."""
    claims = provider_claims(inpatient, outpatient)
    providers = claims.select("Provider").distinct()
    zero = F.lit(0).cast("bigint")
    return providers.join(physician_counts(physician_roles(claims)), "Provider", "left").select(
        "Provider",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("attending", "operating", "other", "all_roles")],
    )


def encoded_labels(labels: DataFrame) -> DataFrame:
    """Label rows with ``PotentialFraud`` encoded 1 / 0 / NULL."""
    return labels.select("Provider", C.encode_label().alias("PotentialFraud"))


def labelled_provider_features(
    inpatient: DataFrame,
    outpatient: DataFrame,
    beneficiaries: DataFrame,
    labels: DataFrame,
) -> DataFrame:
    """Exploration features left-joined to labels: features on the left.

    Unlabelled providers keep a NULL label, a provider with n label rows
    appears n times, and labels of providers without claims vanish.
    """
    features = provider_features(inpatient, outpatient, beneficiaries, variant="exploration")
    return features.join(encoded_labels(labels), on="Provider", how="left")


def with_inpatient_ratio(features: DataFrame) -> DataFrame:
    """Append ``inpatient_ratio`` when absent (exploration tables lack it)."""
    if "inpatient_ratio" in features.columns:
        return features
    return features.withColumn(
        "inpatient_ratio", F.try_divide(F.col("inpatient_claims"), F.col("total_claims"))
    )


def approx_provider_distincts(inpatient: DataFrame, outpatient: DataFrame, log_entries: int = 12) -> DataFrame:
    """Provider rollup with approximate distinct counts of patients and physicians.

    One aggregation keeps a theta sketch per provider for patients and for each
    physician role; the role sketches are united for the count over all roles.
    A sketch is exact up to 2**log_entries values and errs by about
    2**(-log_entries / 2) beyond.
    """
    roles = ("AttendingPhysician", "OperatingPhysician", "OtherPhysician")
    sketches = provider_claims(inpatient, outpatient).groupBy("Provider").agg(
        F.count("ClaimID").alias("total_claims"),
        *[F.theta_sketch_agg(c, log_entries).alias(c) for c in ("BeneID", *roles)],
    )
    everyone = F.theta_union(F.theta_union(*roles[:2], log_entries), roles[2], log_entries)
    return sketches.select(
        "Provider",
        "total_claims",
        F.theta_sketch_estimate("BeneID").cast("bigint").alias("unique_patients"),
        F.theta_sketch_estimate("AttendingPhysician").cast("bigint").alias("unique_attending_physicians"),
        F.theta_sketch_estimate(everyone).cast("bigint").alias("unique_total_physicians"),
    )


def claim_contributions(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Each claim's additive share of its provider's rollup (see ``features.claim_rollup``).

    With patients reduced to one row per BeneID, a claim matching k patient
    rows contributes k times; unmatched claims count once with no patient
    terms. Summing these per provider gives every rollup quantity except
    the distinct counts.
    """
    j = claims.join(patients, "BeneID", "left")
    fan = F.coalesce(F.col("bene_rows"), F.lit(1)).cast("long")
    amount = F.col("InscClaimAmtReimbursed")
    stay = C.length_of_stay()
    start = F.unix_date("ClaimStartDt").cast("long")
    has_start = F.col("ClaimStartDt").isNotNull()
    return j.select(
        "Provider",
        (fan * F.col("ClaimID").isNotNull().cast("long")).alias("claim_ids"),
        (fan * amount).alias("amount"),
        (fan * amount.isNotNull().cast("long")).alias("amount_rows"),
        amount.alias("amount_max"),
        (fan * F.col("DeductibleAmtPaid")).alias("deductible"),
        (fan * F.col("is_inpatient")).alias("inpatient"),
        (fan * C.attending_is_operating()).alias("attending_operating"),
        F.when(has_start, F.col("dob_rows") * start - F.col("dob_days")).alias("age_days"),
        F.when(has_start, F.col("dob_rows")).alias("age_pairs"),
        F.col("conditions").alias("conditions"),
        F.col("bene_rows").alias("condition_rows"),
        (fan * stay).alias("stay_days"),
        (fan * stay.isNotNull().cast("long")).alias("stay_rows"),
    )


SUM_COLUMNS = [
    "claim_ids", "amount", "amount_rows", "deductible", "inpatient", "attending_operating",
    "age_days", "age_pairs", "conditions", "condition_rows", "stay_days", "stay_rows",
]
DISTINCT_KINDS = ["patient", "attending", "operating", "other", "any"]


def first_sightings(claims: DataFrame) -> DataFrame:
    """(Provider, kind, value): patients, physicians per role and physicians in any role."""
    patients = claims.select("Provider", F.lit("patient").alias("kind"), F.col("BeneID").alias("value"))
    long = physician_long(claims)
    roles = long.select("Provider", F.col("role").alias("kind"), F.col("physician").alias("value"))
    anyone = long.select("Provider", F.lit("any").alias("kind"), F.col("physician").alias("value"))
    return patients.unionByName(roles).unionByName(anyone).where(F.col("value").isNotNull())


SUMS_SCHEMA = "Provider string, " + ", ".join(f"{c} long" for c in SUM_COLUMNS) + ", amount_max long"
SIGHTINGS_SCHEMA = "Provider string, kind string, n long"
FEATURES_SCHEMA = (
    "Provider string, total_claims long, total_reimbursement long, mean_reimbursement double, max_reimbursement long, "
    "total_deductible long, inpatient_claims long, unique_patients long, unique_attending_physicians long, "
    "unique_operating_physicians long, unique_other_physicians long, attending_is_operating_count long, "
    "avg_patient_age double, avg_chronic_conditions double, avg_length_of_stay double, outpatient_claims long, "
    "inpatient_ratio double, unique_total_physicians long"
)


def provider_sums(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Per-provider totals of the claims' contributions (plus the largest amount)."""
    return claim_contributions(claims, patients).groupBy("Provider").agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS], F.max("amount_max").alias("amount_max")
    )


def add_provider_sums(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two per-provider sum tables (sums add, the maximum is kept)."""
    return a.unionByName(b).groupBy("Provider").agg(
        *[F.sum(c).alias(c) for c in SUM_COLUMNS], F.max("amount_max").alias("amount_max")
    )


def features_from_logs(sums: DataFrame, sightings: DataFrame) -> DataFrame:
    """Provider features from logged per-provider sums (latest batch wins) and
    logged counts of first sightings per (provider, kind) (added up)."""
    cols = [c for c in sums.columns if c not in ("Provider", "batch")]
    latest = sums.groupBy("Provider").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_s")).select("Provider", "_s.*")
    counts = sightings.groupBy("Provider").pivot("kind", DISTINCT_KINDS).agg(F.sum("n"))
    joined = latest.join(counts, "Provider", "left")
    zero = F.lit(0).cast("bigint")
    total = F.col("claim_ids")
    inpatient_n = F.coalesce(F.col("inpatient"), zero)
    return joined.select(
        "Provider",
        total.alias("total_claims"),
        F.coalesce(F.col("amount"), zero).alias("total_reimbursement"),
        F.try_divide(F.col("amount"), F.col("amount_rows")).alias("mean_reimbursement"),
        F.col("amount_max").alias("max_reimbursement"),
        F.coalesce(F.col("deductible"), zero).alias("total_deductible"),
        inpatient_n.alias("inpatient_claims"),
        F.coalesce(F.col("patient"), zero).alias("unique_patients"),
        F.coalesce(F.col("attending"), zero).alias("unique_attending_physicians"),
        F.coalesce(F.col("operating"), zero).alias("unique_operating_physicians"),
        F.coalesce(F.col("other"), zero).alias("unique_other_physicians"),
        F.coalesce(F.col("attending_operating"), zero).alias("attending_is_operating_count"),
        (F.try_divide(F.col("age_days"), F.col("age_pairs")) / F.lit(C.DAYS_PER_YEAR)).alias("avg_patient_age"),
        F.try_divide(F.col("conditions"), F.col("condition_rows")).alias("avg_chronic_conditions"),
        F.try_divide(F.col("stay_days"), F.col("stay_rows")).alias("avg_length_of_stay"),
        (total - inpatient_n).alias("outpatient_claims"),
        F.try_divide(inpatient_n, total).alias("inpatient_ratio"),
        F.coalesce(F.col("any"), zero).alias("unique_total_physicians"),
    )
