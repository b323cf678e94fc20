"""Declared schemas of the claims feed and of the tables the jobs produce.

Every reader binds columns by name against these declarations instead of
inferring types, so a feed that reorders or adds columns still loads with
the same types. Columns a file carries beyond the declaration pass through.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, TS = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DateType(),
    T.TimestampType(),
)


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


DIAGNOSIS_COLUMNS = [f"ClmDiagnosisCode_{i}" for i in range(1, 11)]
PROCEDURE_COLUMNS = [f"ClmProcedureCode_{i}" for i in range(1, 7)]

OUTPATIENT_CLAIMS = _fields(
    [
        ("BeneID", S),
        ("ClaimID", S),
        ("ClaimStartDt", D),
        ("ClaimEndDt", D),
        ("Provider", S),
        ("InscClaimAmtReimbursed", L),
        ("AttendingPhysician", S),
        ("OperatingPhysician", S),
        ("OtherPhysician", S),
        ("ClmAdmitDiagnosisCode", S),
        ("DeductibleAmtPaid", L),
        *[(c, S) for c in DIAGNOSIS_COLUMNS],
        *[(c, I) for c in PROCEDURE_COLUMNS],
        ("ReceivedAt", TS),
    ]
)

INPATIENT_CLAIMS = _fields(
    [
        ("BeneID", S),
        ("ClaimID", S),
        ("ClaimStartDt", D),
        ("ClaimEndDt", D),
        ("Provider", S),
        ("InscClaimAmtReimbursed", L),
        ("AttendingPhysician", S),
        ("OperatingPhysician", S),
        ("OtherPhysician", S),
        ("AdmissionDt", D),
        ("ClmAdmitDiagnosisCode", S),
        ("DeductibleAmtPaid", L),
        ("DischargeDt", D),
        ("DiagnosisGroupCode", S),
        *[(c, S) for c in DIAGNOSIS_COLUMNS],
        *[(c, I) for c in PROCEDURE_COLUMNS],
        ("ReceivedAt", TS),
    ]
)

# The eleven chronic-condition flags of the patient file (1 = yes, 2 = no).
CHRONIC_CONDITIONS = [
    "Alzheimer",
    "HeartFailure",
    "KidneyDisease",
    "Cancer",
    "Pulmonary",
    "Depression",
    "Diabetes",
    "IschemicHeart",
    "Osteoporosis",
    "Arthritis",
    "Stroke",
]
CHRONIC_PREFIX = "ChronicCond_"

BENEFICIARIES = _fields(
    [
        ("BeneID", S),
        ("DOB", D),
        ("DOD", D),
        ("Gender", I),
        ("Race", I),
        ("RenalDiseaseIndicator", S),
        ("State", I),
        ("County", I),
        ("NoOfMonths_PartACov", I),
        ("NoOfMonths_PartBCov", I),
        *[(CHRONIC_PREFIX + c, I) for c in CHRONIC_CONDITIONS],
        ("IPAnnualReimbursementAmt", L),
        ("IPAnnualDeductibleAmt", L),
        ("OPAnnualReimbursementAmt", L),
        ("OPAnnualDeductibleAmt", L),
    ]
)

PROVIDER_LABELS = _fields([("Provider", S), ("PotentialFraud", S)])

SCORING_ROSTER = _fields([("Provider", S)])

TABLES = {
    "outpatient_claims": OUTPATIENT_CLAIMS,
    "inpatient_claims": INPATIENT_CLAIMS,
    "beneficiaries": BENEFICIARIES,
    "provider_labels": PROVIDER_LABELS,
    "scoring_roster": SCORING_ROSTER,
}

# Physician role columns of a claim, in role order.
PHYSICIAN_ROLES = {
    "attending": "AttendingPhysician",
    "operating": "OperatingPhysician",
    "other": "OtherPhysician",
}

# The nine model inputs, in training order: the provider features left after
# the fixed drop list of collinear columns.
MODEL_FEATURES = [
    "total_claims",
    "total_reimbursement",
    "mean_reimbursement",
    "max_reimbursement",
    "unique_attending_physicians",
    "avg_patient_age",
    "avg_chronic_conditions",
    "avg_length_of_stay",
    "inpatient_ratio",
]

# The fixed drop list applied before scoring (columns found collinear in
# exploration).
COLLINEAR_DROP_LIST = [
    "total_deductible",
    "inpatient_claims",
    "unique_patients",
    "unique_operating_physicians",
    "unique_other_physicians",
    "attending_is_operating_count",
    "outpatient_claims",
    "unique_total_physicians",
]

# Provider feature columns in table order; the ratio column depends on the
# variant (scoring: inpatient_ratio, exploration: inpatient_outpatient_ratio).
FEATURES_HEAD = [
    "total_claims",
    "total_reimbursement",
    "mean_reimbursement",
    "max_reimbursement",
    "total_deductible",
    "inpatient_claims",
    "unique_patients",
    "unique_attending_physicians",
    "unique_operating_physicians",
    "unique_other_physicians",
    "attending_is_operating_count",
    "avg_patient_age",
    "avg_chronic_conditions",
    "avg_length_of_stay",
    "outpatient_claims",
]
FEATURES_TAIL = ["unique_total_physicians"]


def feature_columns(variant: str = "scoring") -> list[str]:
    """Provider feature columns in order for the given variant."""
    ratio = {"scoring": "inpatient_ratio", "exploration": "inpatient_outpatient_ratio"}[variant]
    return FEATURES_HEAD + [ratio] + FEATURES_TAIL


def _claim_records() -> T.StructType:
    """Claim rows of both tables in one layout, tagged with their source table."""
    head = [
        "BeneID", "ClaimID", "ClaimStartDt", "ClaimEndDt", "Provider", "InscClaimAmtReimbursed",
        "DeductibleAmtPaid", "AttendingPhysician", "OperatingPhysician", "OtherPhysician",
        "AdmissionDt", "DischargeDt", "ReceivedAt",
    ]
    by_name = {f.name: f for f in INPATIENT_CLAIMS.fields}
    rest = [f for f in INPATIENT_CLAIMS.fields if f.name not in head]
    return T.StructType([T.StructField("source", S, True)] + [by_name[c] for c in head] + rest)


# The claim-record layout of the arrival stream (and of current-claims tables).
CLAIM_RECORDS = _claim_records()
