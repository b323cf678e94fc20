"""Claim-level operators: tag, union, patient join and per-claim measures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C


def condition_columns(beneficiaries: DataFrame, prefix: str = schemas.CHRONIC_PREFIX) -> list[str]:
    """Chronic-condition columns, found by name prefix so added ones count."""
    return [c for c in beneficiaries.columns if c.startswith(prefix)]


def tag_claim_source(claims: DataFrame, is_inpatient: int) -> DataFrame:
    """Add ``is_inpatient``: 1 for hospital-stay claims, 0 for outpatient ones."""
    return claims.withColumn("is_inpatient", F.lit(int(is_inpatient)))


def union_claims(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Both claim tables as one, by column name; stay dates are NULL for outpatient rows."""
    return tag_claim_source(inpatient, 1).unionByName(
        tag_claim_source(outpatient, 0), allowMissingColumns=True
    )


def patient_condition_counts(beneficiaries: DataFrame) -> DataFrame:
    """Per patient record: BeneID, DOB and the number of chronic conditions."""
    cols = condition_columns(beneficiaries)
    return beneficiaries.select(
        "BeneID", "DOB", C.chronic_condition_count(cols).alias("num_chronic_conditions")
    )


ENRICHED_HEAD = [
    "ClaimID",
    "BeneID",
    "Provider",
    "is_inpatient",
    "ClaimStartDt",
    "AdmissionDt",
    "DischargeDt",
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    "AttendingPhysician",
    "OperatingPhysician",
    "OtherPhysician",
    "DOB",
    "num_chronic_conditions",
    "patient_age",
    "length_of_stay",
    "attending_is_operating",
]


def enriched_claims(
    inpatient: DataFrame, outpatient: DataFrame, beneficiaries: DataFrame
) -> DataFrame:
    """Claim-level table: union, tagged, left-joined to patients, with measures.

    A claim matching k patient rows appears k times; an unmatched claim keeps
    NULL patient fields. The condition count is computed on the patient side
    before the join, so it is NULL for unmatched claims. Columns of both
    inputs not named here pass through after the derived ones.
    """
    cols = condition_columns(beneficiaries)
    patients = beneficiaries.withColumn(
        "num_chronic_conditions", C.chronic_condition_count(cols)
    )
    claims = union_claims(inpatient, outpatient)
    joined = claims.join(patients, on="BeneID", how="left")
    enriched = joined.select(
        "*",
        C.patient_age().alias("patient_age"),
        C.length_of_stay().cast("int").alias("length_of_stay"),
        C.attending_is_operating().alias("attending_is_operating"),
    )
    rest = [c for c in enriched.columns if c not in ENRICHED_HEAD]
    return enriched.select(*ENRICHED_HEAD, *rest)
