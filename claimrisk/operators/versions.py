"""Current state of claims: latest delivered version per claim, and merges.

Claims are re-sent and corrected over time. The current row of a claim is
its version with the greatest ``ReceivedAt``. Choosing it is an aggregation
(``max_by``) rather than a sorted window, so it combines partially on the map
side: a claim delivered a million times still ends in one small task.
Ties on ``ReceivedAt`` are broken by a hash of the row, which makes the
choice repeatable (any tied row is a correct answer).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .claims import union_claims

KEY = ["source", "ClaimID"]

CURRENT_HEAD = [
    "source",
    "BeneID",
    "ClaimID",
    "ClaimStartDt",
    "ClaimEndDt",
    "Provider",
    "InscClaimAmtReimbursed",
    "DeductibleAmtPaid",
    "AttendingPhysician",
    "OperatingPhysician",
    "OtherPhysician",
    "AdmissionDt",
    "DischargeDt",
    "ReceivedAt",
]


def row_digest(columns: list[str]) -> Column:
    """96-bit fingerprint of a row's content from two native hashes (NULLs included).

    Used to tell rows apart within one claim or patient ID, where a clash
    of both hashes between different rows is vanishingly unlikely. The hashes
    skip NULLs, so each value comes with a flag that says whether it is one.
    """
    cols = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return F.struct(F.xxhash64(*cols).alias("h64"), F.hash(*cols).alias("h32"))


def claim_rows(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Both claim tables with ``source`` ('inpatient' / 'outpatient') in the current-table layout."""
    claims = union_claims(inpatient, outpatient)
    claims = claims.withColumn(
        "source", F.when(F.col("is_inpatient") == 1, F.lit("inpatient")).otherwise(F.lit("outpatient"))
    ).drop("is_inpatient")
    rest = [c for c in claims.columns if c not in CURRENT_HEAD]
    return claims.select(*CURRENT_HEAD, *rest)


def latest_versions(rows: DataFrame, priority: Column | None = None, within: Sequence[str] = ()) -> DataFrame:
    """One row per (source, ClaimID) with a ClaimID: the one received last.

    ``priority`` (optional) ranks rows that tie on ``ReceivedAt`` before the
    digest does; merges use it so that an incoming row wins a tie. ``within``
    names columns that follow from the key; rows that already lie together by
    them are not moved again.
    """
    cols = [c for c in rows.columns if c not in within]
    keyed = rows.where(F.col("ClaimID").isNotNull())
    order = [F.col("ReceivedAt")]
    if priority is not None:
        order.append(priority)
    order.append(F.xxhash64(*[F.col(c) for c in cols]))
    best = keyed.groupBy(*within, *KEY).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_row")
    )
    return best.select(*within, *[F.col(f"_row.{c}").alias(c) for c in cols])


def claims_latest_version(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Current claims across both tables."""
    return latest_versions(claim_rows(inpatient, outpatient))


def changed_claims(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Keys of the claims that ``upsert_claims`` would add or change.

    Only keys, times and fingerprints are moved, not whole rows.
    """
    cols = current.columns
    content, time = row_digest(cols), F.struct("ReceivedAt")
    # Of rows received at the same time, the one that a merge takes.
    rank = F.struct("ReceivedAt", F.xxhash64(*cols, F.lit(1)))
    best = batch.where(F.col("ClaimID").isNotNull()).groupBy(*KEY).agg(F.max(F.struct(rank.alias("rank"), time.alias("time"), content.alias("content"))).alias("new"))
    stored = current.select(*KEY, F.struct(time.alias("time"), content.alias("content")).alias("old"))
    differs = F.col("old").isNull() | ((F.col("new.time") >= F.col("old.time")) & (F.col("new.content") != F.col("old.content")))
    return best.join(stored, KEY, "left").where(differs).select(*KEY)


def upsert_claims(current: DataFrame, batch: DataFrame, bucket: Column | None = None) -> DataFrame:
    """Merge a batch of claim rows into a current-claims table.

    Unseen keys are inserted; a stored row is replaced when a batch row for
    its key was received at the same time or later. Rows without a ClaimID
    are not merged. Applying the same batch twice gives the same table. With
    ``bucket``, an expression of the key, the result has that column too and
    its rows lie together by it; rows are then moved once, before versions of a
    claim are combined.
    """
    cols = current.columns
    tagged = current.select(*cols, F.lit(0).alias("_incoming")).unionByName(
        batch.select(*cols, F.lit(1).alias("_incoming"))
    )
    within = []
    if bucket is not None:
        within = ["bucket"]
        tagged = tagged.where(F.col("ClaimID").isNotNull()).withColumn("bucket", bucket).repartition("bucket")
    merged = latest_versions(tagged, priority=F.col("_incoming"), within=within)
    return merged.drop("_incoming")
