"""Stores and streams: merges are idempotent, incremental equals full, and a
stream stopped half way and restarted ends in the same state."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from claimrisk import schemas
from claimrisk.operators import features as feature_ops
from claimrisk.operators import versions
from claimrisk.plans.features_refresh import ProviderFeatureStore
from claimrisk.plans.quality import current_claims_table, merge_claim_batch
from claimrisk.session import fresh_path
from claimrisk.sources.tables import load_feed
from claimrisk.streaming.claims import ClaimIngest, claim_record_stream
from claimrisk.streaming.risk import StreamingRiskScores
from claimrisk.streaming.watermark import MonthlyWatermarkTotals

T0 = dt.datetime(2009, 3, 1, 12, 0, 0)


def _record(spark, rows):
    """Claim records from (source, ClaimID, Provider, amount, ClaimEndDt, ReceivedAt) tuples."""
    full = []
    names = schemas.CLAIM_RECORDS.fieldNames()
    for source, claim, provider, amount, end, received in rows:
        values = dict.fromkeys(names)
        values.update(
            source=source, ClaimID=claim, Provider=provider, InscClaimAmtReimbursed=amount,
            ClaimStartDt=end, ClaimEndDt=end, ReceivedAt=received, BeneID="B1",
        )
        full.append(tuple(values[n] for n in names))
    return spark.createDataFrame(full, schemas.CLAIM_RECORDS)


# Made-up arrivals: a correction, an exact re-send, a record without ClaimID
# and a record that ends long before the others.
ARRIVALS = [
    [("outpatient", "C1", "P1", 100, dt.date(2009, 2, 1), T0),
     ("outpatient", "C2", "P2", 70000, dt.date(2009, 2, 3), T0 + dt.timedelta(hours=1))],
    [("outpatient", "C1", "P1", 150, dt.date(2009, 2, 1), T0 + dt.timedelta(days=2)),
     ("inpatient", "C1", "P1", 900, dt.date(2009, 2, 2), T0 + dt.timedelta(days=2)),
     ("outpatient", None, "P3", 5, dt.date(2009, 2, 4), T0 + dt.timedelta(days=3))],
    [("outpatient", "C2", "P2", 80000, dt.date(2009, 2, 3), T0 + dt.timedelta(days=4)),
     ("outpatient", "C3", "P2", 10, dt.date(2008, 11, 1), T0 + dt.timedelta(days=5))],
]


def _run(spark, job, tmp_path):
    folder, checkpoint = str(tmp_path / "arrivals"), str(tmp_path / "checkpoint")
    for part in (ARRIVALS[:2], ARRIVALS[2:]):
        for rows in part:
            _record(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        job.start(claim_record_stream(spark, folder), checkpoint, trigger_once=True).awaitTermination()


def test_ingest_keeps_latest_and_quarantines(spark, tmp_path):
    job = ClaimIngest(spark, str(tmp_path / "table"))
    _run(spark, job, tmp_path)
    current = {(r.source, r.ClaimID): r.InscClaimAmtReimbursed for r in job.current().collect()}
    assert current == {("outpatient", "C1"): 150, ("inpatient", "C1"): 900, ("outpatient", "C2"): 80000, ("outpatient", "C3"): 10}
    assert [r.Provider for r in job.quarantined().collect()] == ["P3"]
    before = job.changes.read(schemas.CLAIM_RECORDS).count()
    job._merge(_record(spark, ARRIVALS[0]), 0)
    assert job.changes.read(schemas.CLAIM_RECORDS).count() == before
    snapshot_before = job.current()
    job.compact()
    assert job.current().exceptAll(snapshot_before).count() == 0


def test_watermark_drops_only_late_records(spark, tmp_path):
    job = MonthlyWatermarkTotals(spark, str(tmp_path / "totals"))
    _run(spark, job, tmp_path)
    rows = {(r.source, str(r.month)): (r.accepted_rows, r.accepted_amount, r.dropped_rows) for r in job.totals().collect()}
    assert rows[("outpatient", "2008-11-01")] == (0, 0, 1)
    assert rows[("outpatient", "2009-02-01")] == (5, 150255, 0)


def test_risk_scores_flag_once(spark, tmp_path):
    roster = spark.createDataFrame([("P1",), ("P2",), ("P9",)], "Provider string")

    def probability(total):
        return np.minimum(100.0, np.floor(total / 4500.0)) / 100.0

    job = StreamingRiskScores(spark, str(tmp_path / "risk"), roster, probability, 0.32)
    _run(spark, job, tmp_path)
    final = {r.Provider: r for r in job.final_scores().collect()}
    assert final["P2"].Predicted_Class == 1 and final["P2"].flagged_at == T0 + dt.timedelta(days=4)
    assert final["P1"].Predicted_Class == 0 and final["P1"].flagged_at is None
    assert final["P9"].Probability == 0.0
    assert [r.Provider for r in job.alerts().collect()] == ["P2"]


def test_upsert_is_idempotent(spark, small_dir):
    feed = load_feed(spark, small_dir)
    rows = versions.claim_rows(feed.inpatient, feed.outpatient)
    cut = F.lit(dt.datetime(2009, 7, 1))
    table = current_claims_table(spark, fresh_path(spark, "test_claims"))
    merge_claim_batch(table, rows.where(F.col("ReceivedAt") < cut), 0)
    batch = rows.where(F.col("ReceivedAt") >= cut)
    once = merge_claim_batch(table, batch, 1).collect()
    for again in (1, 2):
        merged = merge_claim_batch(table, batch, again)
        assert sorted(map(str, merged.collect())) == sorted(map(str, once))
    assert merged.exceptAll(versions.latest_versions(rows)).count() == 0
    assert merged.count() == versions.latest_versions(rows).count()


def test_merge_leaves_other_buckets_alone(spark):
    """A batch of one claim adds files for that claim's bucket only."""
    path = fresh_path(spark, "test_claims")
    table = current_claims_table(spark, path)
    merge_claim_batch(table, _record(spark, [r for rows in ARRIVALS for r in rows]), 0)
    merge_claim_batch(table, _record(spark, [("outpatient", "C3", "P2", 11, dt.date(2008, 11, 1), T0 + dt.timedelta(days=9))]), 1)
    stored = spark.read.parquet(path)
    assert stored.where("batch = 1").select("bucket").distinct().count() == 1
    current = {(r.source, r.ClaimID): r.InscClaimAmtReimbursed for r in table.current(schemas.CLAIM_RECORDS).collect()}
    assert current == {("outpatient", "C1"): 150, ("inpatient", "C1"): 900, ("outpatient", "C2"): 80000, ("outpatient", "C3"): 11}


def test_merging_a_batch_again_writes_nothing(spark):
    """Only claims that change are written; of rows received at the same time, the incoming one wins."""
    path = fresh_path(spark, "test_claims")
    table = current_claims_table(spark, path)
    day, late = dt.date(2008, 11, 1), T0 + dt.timedelta(days=9)
    merge_claim_batch(table, _record(spark, [("outpatient", "C1", "P1", 1, day, late), ("outpatient", "C2", "P1", 2, day, late), (None, None, "P1", 3, day, late)]), 0)
    old = ("outpatient", "C2", "P1", 7, day, T0)
    batch = _record(spark, [("outpatient", "C1", "P1", 5, day, late), ("outpatient", "C1", "P1", 6, day, late), old])
    merge_claim_batch(table, batch, 1)
    once = {(r.ClaimID, r.InscClaimAmtReimbursed) for r in table.current(schemas.CLAIM_RECORDS).collect()}
    assert once in ({("C1", 5), ("C2", 2)}, {("C1", 6), ("C2", 2)})
    again = merge_claim_batch(table, batch, 2)
    assert {(r.ClaimID, r.InscClaimAmtReimbursed) for r in again.collect()} == once
    assert {r.batch for r in spark.read.parquet(path).select("batch").distinct().collect()} == {0, 1}


def test_incremental_refresh_equals_full_rebuild(spark, small_dir):
    feed = load_feed(spark, small_dir)
    cut = F.lit(dt.datetime(2009, 7, 1))
    store = ProviderFeatureStore(spark, fresh_path(spark, "test_store"), feed.beneficiaries)
    store.apply_batch(feed.inpatient.where(F.col("ReceivedAt") < cut), feed.outpatient.where(F.col("ReceivedAt") < cut), 0)
    assert store.apply_batch(feed.inpatient.where(F.col("ReceivedAt") >= cut), feed.outpatient.where(F.col("ReceivedAt") >= cut), 1)
    assert not store.apply_batch(feed.inpatient, feed.outpatient, 1)
    full = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    got = store.features()
    assert got.count() == full.count()
    joined = got.alias("a").join(full.alias("b"), "Provider")
    for c in full.columns[1:]:
        bad = joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) & (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) > 1e-9))
        assert bad.count() == 0, c


def test_streaming_features_equal_batch_rollup(spark, small_dir, tmp_path):
    from claimrisk.streaming.claims import StreamingProviderFeatures

    feed = load_feed(spark, small_dir)
    records = versions.claim_rows(feed.inpatient, feed.outpatient)
    cuts = [dt.datetime(2009, 5, 1), dt.datetime(2009, 10, 1)]
    parts = [
        records.where(F.col("ReceivedAt") < F.lit(cuts[0])),
        records.where((F.col("ReceivedAt") >= F.lit(cuts[0])) & (F.col("ReceivedAt") < F.lit(cuts[1]))),
        records.where(F.col("ReceivedAt") >= F.lit(cuts[1])),
    ]
    folder, checkpoint = str(tmp_path / "arrivals"), str(tmp_path / "checkpoint")
    job = StreamingProviderFeatures(spark, str(tmp_path / "store"), feed.beneficiaries)
    for group in (parts[:1], parts[1:]):
        for part in group:
            part.coalesce(1).write.mode("append").parquet(folder)
        job.start(claim_record_stream(spark, folder), checkpoint, trigger_once=True).awaitTermination()
    full = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    got = job.features()
    assert got.columns == full.columns and got.count() == full.count()
    joined = got.alias("a").join(full.alias("b"), "Provider")
    for c in full.columns[1:]:
        bad = joined.where(~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")) & (F.abs(F.col(f"a.{c}") - F.col(f"b.{c}")) > 1e-9))
        assert bad.count() == 0, c
