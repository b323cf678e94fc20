"""Column expressions shared by the claim, feature and report operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25


def chronic_condition_count(columns: Iterable[str]) -> Column:
    """Row-wise count of chronic conditions coded 1 = yes, 2 = no.

    Code 2 reads as 0, other values pass unchanged, NULLs are skipped and an
    all-NULL row gives 0.
    """
    terms = [
        F.coalesce(F.when(F.col(c) == 2, F.lit(0)).otherwise(F.col(c)), F.lit(0)).cast("bigint")
        for c in columns
    ]
    total = F.lit(0).cast("bigint")
    for term in terms:
        total = total + term
    return total


def patient_age(start: str = "ClaimStartDt", dob: str = "DOB") -> Column:
    """Fractional age in years at the claim start (days / 365.25)."""
    return F.datediff(F.col(start), F.col(dob)) / F.lit(DAYS_PER_YEAR)


def length_of_stay(admit: str = "AdmissionDt", discharge: str = "DischargeDt") -> Column:
    """Inclusive hospital days; negative stays are kept, NULL without both dates."""
    return F.datediff(F.col(discharge), F.col(admit)) + F.lit(1)


def attending_is_operating(
    attending: str = "AttendingPhysician", operating: str = "OperatingPhysician"
) -> Column:
    """1 when the attending physician is known and is also the operating one."""
    a, o = F.col(attending), F.col(operating)
    return F.when(a.isNotNull() & (a == o), F.lit(1)).otherwise(F.lit(0))


def encode_label(col: str = "PotentialFraud") -> Column:
    """'Yes' -> 1, 'No' -> 0, anything else (case and spaces matter) -> NULL."""
    c = F.col(col)
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0)).cast("int")


def decode_label(col: str = "label") -> Column:
    """1 -> 'Fraudulent', 0 -> 'Normal'."""
    c = F.col(col)
    return F.when(c == 1, F.lit("Fraudulent")).when(c == 0, F.lit("Normal"))


def round_half_even(col: Column, places: int) -> Column:
    """Scale, round half to even on the binary value, scale back.

    Matches numpy's ``round``; Spark's ``bround`` rounds the decimal
    expansion instead and differs on many halfway values.
    """
    scale = float(10**places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def seeded_hash(seed: int, *keys: Column) -> Column:
    """Repeatable 32-bit draw from the first eight hex digits of md5.

    Depends only on the seed and the key values, never on partitioning.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def unit_draw(seed: int, *keys: Column) -> Column:
    """A repeatable draw in [0, 1) from ``seeded_hash``."""
    return seeded_hash(seed, *keys) / F.lit(float(2**32))

