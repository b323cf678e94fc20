"""Leads for investigators: costs against peers, shared physicians, impossible and double claims, readmissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .claims import union_claims
from .features import physician_long


def case_mix_cost_ratio(inpatient: DataFrame) -> DataFrame:
    """Hospital payments of each provider against what others receive for the same diagnosis groups.

    A stay's expected amount is the mean over all other providers' stays in
    its group, so a provider never sets its own standard. Stays in groups that
    no other provider has are counted in ``stays`` only. Rows without provider
    or amount are left out. Stays are summed per (group, provider) first;
    group totals less a provider's own share then give the others' mean.
    """
    own = (
        inpatient.where(F.col("Provider").isNotNull() & F.col("InscClaimAmtReimbursed").isNotNull())
        .groupBy("DiagnosisGroupCode", "Provider")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("InscClaimAmtReimbursed").alias("amount"))
    )
    groups = own.groupBy("DiagnosisGroupCode").agg(F.sum("n").alias("group_n"), F.sum("amount").alias("group_amount"))
    others = F.col("group_n") - F.col("n")
    comparable = others > 0
    peer_mean = F.try_divide(F.col("group_amount") - F.col("amount"), others)
    totals = (
        own.join(groups, "DiagnosisGroupCode", "left")
        .groupBy("Provider")
        .agg(
            F.sum("n").alias("stays"),
            F.sum(F.when(comparable, F.col("n")).otherwise(0)).alias("comparable_stays"),
            F.sum(F.when(comparable, F.col("amount")).otherwise(0)).alias("actual"),
            F.sum(F.when(comparable, F.col("n") * peer_mean).otherwise(0.0)).alias("expected"),
        )
    )
    return totals.withColumn("cost_ratio", F.try_divide("actual", "expected"))


def fraud_exposure(inpatient: DataFrame, outpatient: DataFrame, labels: DataFrame) -> DataFrame:
    """Per provider: how many of its physicians also work for other, known fraudulent providers.

    A provider's own label never counts for itself. IDs compare exactly.
    ``exposure`` is NULL for a provider without physicians. Claims are reduced
    to distinct (Provider, physician) pairs first; only physicians of
    fraudulent providers are then matched, so the match grows with the places
    a physician works at, not with claims.
    """
    claims = union_claims(inpatient, outpatient).where(F.col("Provider").isNotNull())
    providers = claims.select("Provider").distinct()
    work = physician_long(claims).select("Provider", "physician").distinct()
    fraudulent = labels.where(F.col("PotentialFraud") == "Yes").select("Provider").distinct()
    bad = work.join(fraudulent, "Provider", "left_semi").select(F.col("Provider").alias("fraud_provider"), "physician")
    shared = work.join(bad, "physician").where(F.col("Provider") != F.col("fraud_provider"))
    # Two plain distinct steps; several distinct counts at once would copy every row.
    exposed = shared.select("Provider", "physician").distinct().groupBy("Provider").agg(F.count("*").alias("exposed"))
    partners = shared.select("Provider", "fraud_provider").distinct().groupBy("Provider").agg(F.count("*").alias("partners"))
    sizes = work.groupBy("Provider").agg(F.count("*").alias("n"))
    zero = F.lit(0).cast("bigint")
    counted = (
        providers.join(sizes, "Provider", "left")
        .join(exposed, "Provider", "left")
        .join(partners, "Provider", "left")
        .select(
            "Provider",
            F.coalesce("n", zero).alias("physicians"),
            F.coalesce("exposed", zero).alias("exposed_physicians"),
            F.coalesce("partners", zero).alias("fraud_providers"),
        )
    )
    return counted.withColumn("exposure", F.try_divide(F.col("exposed_physicians").cast("double"), F.col("physicians")))


_CLAIM = ["source", "ClaimID", "BeneID", "Provider", "ClaimStartDt", "ClaimEndDt"]


def impossible_claims(inpatient: DataFrame, outpatient: DataFrame, beneficiaries: DataFrame) -> DataFrame:
    """Claims that start after the patient's death or lie inside a hospital stay elsewhere.

    Re-sent and corrected records of a claim count once. A stay must begin
    before the claim starts and end after it ends; the days of admission and
    discharge are open to other providers. Of several dates of death the latest
    holds. Everything meets on the patient, who has few claims and stays.
    """
    claims = (
        inpatient.withColumn("source", F.lit("inpatient"))
        .select(*_CLAIM)
        .unionByName(outpatient.withColumn("source", F.lit("outpatient")).select(*_CLAIM))
        .where(F.col("BeneID").isNotNull())
        .distinct()
    )
    deaths = beneficiaries.where(F.col("DOD").isNotNull()).groupBy("BeneID").agg(F.max("DOD").alias("died"))
    stays = (
        inpatient.where(F.col("Provider").isNotNull() & (F.col("AdmissionDt") < F.col("DischargeDt")))
        .select("BeneID", F.col("Provider").alias("hospital"), "AdmissionDt", "DischargeDt")
        .distinct()
        .withColumnRenamed("BeneID", "patient")
    )
    inside = (
        (F.col("BeneID") == F.col("patient"))
        & (F.col("Provider") != F.col("hospital"))
        & (F.col("AdmissionDt") < F.col("ClaimStartDt"))
        & (F.col("ClaimEndDt") < F.col("DischargeDt"))
    )
    return (
        claims.join(deaths, "BeneID", "left")
        .withColumn("after_death", F.coalesce(F.col("ClaimStartDt") > F.col("died"), F.lit(False)))
        .join(stays, inside, "left")
        .where(F.col("after_death") | F.col("hospital").isNotNull())
        .groupBy(*_CLAIM, "after_death")
        .agg(F.count("hospital").alias("other_stays"))
    )


def hospital_readmissions(inpatient: DataFrame, within_days: int = 30) -> DataFrame:
    """How often each provider's hospital patients return within ``within_days``.

    Stays of a patient that share a day, directly or through further stays,
    are one episode. It counts for the provider that discharged the patient
    last. A readmission is an episode whose patient begins another one, at any
    provider, within the limit; ``elsewhere`` counts those at another provider.
    Stays without provider, or that end before they begin or not at all, are
    left out. The windows are per patient, who has few distinct stays.
    """
    stays = (
        inpatient.where(F.col("Provider").isNotNull() & (F.col("DischargeDt") >= F.col("AdmissionDt")))
        .select("BeneID", "Provider", "AdmissionDt", "DischargeDt")
        .distinct()
    )
    in_order = Window.partitionBy("BeneID").orderBy("AdmissionDt", "DischargeDt", "Provider")
    left_by = F.max("DischargeDt").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("AdmissionDt") > left_by, F.lit(True)).cast("int")
    numbered = stays.withColumn("begins", begins).withColumn(
        "episode", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    last = F.struct((-F.unix_date("DischargeDt")).alias("left"), (-F.unix_date("AdmissionDt")).alias("came"), "Provider")
    episodes = numbered.groupBy("BeneID", "episode").agg(
        F.min("AdmissionDt").alias("begun"), F.max("DischargeDt").alias("ended"), F.min(last).getField("Provider").alias("Provider")
    )
    following = Window.partitionBy("BeneID").orderBy("episode")
    returned = F.datediff(F.lead("begun").over(following), "ended") <= within_days
    judged = episodes.select(
        "Provider",
        F.coalesce(returned, F.lit(False)).alias("returned"),
        (F.lead("Provider").over(following) != F.col("Provider")).alias("moved"),
    )
    return judged.groupBy("Provider").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count_if("returned").alias("readmissions"),
        F.count_if(F.col("returned") & F.col("moved")).alias("elsewhere"),
        (F.count_if("returned") / F.count(F.lit(1))).alias("readmission_rate"),
    )


def _code_set(rows: DataFrame, prefix: str):
    """The distinct codes of a row's columns that start with ``prefix``, in order."""
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*[F.col(c) for c in rows.columns if c.startswith(prefix)]))))


def double_billed_services(inpatient: DataFrame, outpatient: DataFrame) -> DataFrame:
    """Services billed under several claim IDs, by one provider or more, and the money at stake.

    Rows are for the same service if patient, dates and the sets of diagnosis
    and procedure codes agree. Only the rows of a claim that were received last
    count, so corrections and re-sent records are no double billing. Rows
    without ClaimID or without any diagnosis are left out. ``billed`` adds up
    the claims' amounts; ``excess`` is what exceeds the largest of them.
    """
    service = ["BeneID", "ClaimStartDt", "ClaimEndDt", "diagnoses", "procedures"]
    claim = ["source", "ClaimID"]
    sides = [
        rows.where(F.col("ClaimID").isNotNull()).select(
            F.lit(name).alias("source"), "ClaimID", "ReceivedAt", *service[:3], "Provider",
            F.coalesce("InscClaimAmtReimbursed", F.lit(0)).alias("amount"),
            _code_set(rows, "ClmDiagnosisCode_").alias("diagnoses"), _code_set(rows, "ClmProcedureCode_").alias("procedures"),
        )
        for name, rows in (("inpatient", inpatient), ("outpatient", outpatient))
    ]
    rows = sides[0].unionByName(sides[1])
    newest = rows.groupBy(*claim).agg(F.max("ReceivedAt").alias("ReceivedAt"))
    current = rows.join(newest, [*claim, "ReceivedAt"]).where(F.size("diagnoses") > 0)
    claims = current.groupBy(*service, *claim).agg(F.max("amount").alias("amount"), F.collect_set("Provider").alias("by"))
    return (
        claims.groupBy(*service)
        .agg(
            F.array_sort(F.collect_list("ClaimID")).alias("claim_ids"),
            F.size(F.array_distinct(F.flatten(F.collect_list("by")))).cast("long").alias("providers"),
            F.sum("amount").alias("billed"),
            (F.sum("amount") - F.max("amount")).alias("excess"),
        )
        .where(F.size("claim_ids") > 1)
        .select(*service[:3], "claim_ids", "providers", "billed", "excess")
    )
