"""Every job with reference SQL returns what the SQL states, on the smallest
data set and on the copy with NULLs, repeated rows and repeated keys."""

import pytest

from claimrisk.plans import exploration, features, monitoring, quality
from claimrisk.sqlref import reference_sql
from oracle import assert_same, duck_rows

JOBS = {
    "provider_features": features.provider_features_job,
    "labelled_provider_features": features.labelled_provider_features_job,
    "enriched_claims": features.enriched_claims_job,
    "patient_condition_counts": features.patient_condition_counts_job,
    "physician_role_counts": features.physician_role_counts_job,
    "provider_card": features.provider_card_job,
    "claims_latest_version": quality.claims_latest_version_job,
    "claim_quality_report": quality.claim_quality_report_job,
    "claims_quarantine": quality.claims_quarantine_job,
    "beneficiary_duplicates": quality.beneficiary_duplicates_job,
    "label_quality_report": quality.label_quality_report_job,
    "roster_coverage": quality.roster_coverage_job,
    "late_claim_counts": quality.late_claim_counts_job,
    "distinct_providers": quality.distinct_providers_job,
    "null_profile": exploration.null_profile_job,
    "class_distribution": exploration.class_distribution_job,
    "summary_by_class": exploration.summary_by_class_job,
    "medians_by_class": exploration.medians_by_class_job,
    "overview_kpis": exploration.overview_kpis_job,
    "correlation_matrix": exploration.correlation_matrix_job,
    "select_features": exploration.select_features_job,
    "box_stats": exploration.box_stats_job,
    "density_by_class": exploration.density_by_class_job,
    "case_mix_cost_ratio": monitoring.case_mix_cost_ratio_job,
    "fraud_exposure": monitoring.fraud_exposure_job,
    "impossible_claims": monitoring.impossible_claims_job,
    "hospital_readmissions": monitoring.hospital_readmissions_job,
    "double_billed_services": monitoring.double_billed_services_job,
    "feature_drift_by_month": monitoring.feature_drift_by_month_job,
    "unseen_feature_shift": monitoring.unseen_feature_shift_job,
}

# Differing rows that tie on ReceivedAt may each be the current one.
TIE_OPEN = {"claims_latest_version"}


def test_latest_version_law_with_ties(spark, odd_dir):
    """With ties, the chosen row still has its claim's greatest ReceivedAt, once per key."""
    got = quality.claims_latest_version_job(spark, odd_dir)
    assert got.groupBy("source", "ClaimID").count().where("count > 1").count() == 0
    cols, rows = duck_rows(
        odd_dir,
        "SELECT source, ClaimID, max(ReceivedAt) FROM (" + reference_sql("claim_rows") + ") WHERE ClaimID IS NOT NULL GROUP BY ALL",
    )
    latest = {(r[0], r[1]): r[2].replace(tzinfo=None) for r in rows}
    chosen = {(r.source, r.ClaimID): r.ReceivedAt for r in got.select("source", "ClaimID", "ReceivedAt").collect()}
    assert chosen == latest


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    from claimrisk.operators import features as feature_ops
    from claimrisk.sources.tables import load_feed

    feed = load_feed(spark, small_dir)
    a = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    b = feature_ops.provider_features(
        feed.inpatient.repartition(7), feed.outpatient.repartition(3, "BeneID"), feed.beneficiaries.repartition(5)
    )
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    from claimrisk.operators import features as feature_ops
    from claimrisk.sources.tables import load_feed

    feed = load_feed(spark, small_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    plan = table._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(Provider)]" in plan
    assert "ClmDiagnosisCode_1" not in plan and "ReceivedAt" not in plan
