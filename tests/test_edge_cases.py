"""Null, empty and clean inputs, and the error of approximate counts."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from claimrisk.operators import features, metrics, reports, sampling, versions
from claimrisk.plans import quality
from claimrisk.sources.tables import load_feed


def test_digest_tells_where_a_null_stands(spark):
    rows = spark.createDataFrame([("B1", 1, None), ("B1", None, 1)], "id string, a int, b int")
    assert rows.select(versions.row_digest(rows.columns).alias("d")).distinct().count() == 2


def test_card_text_of_null_is_null(spark):
    row = spark.range(1).select(reports.percent_text(F.lit(None).cast("double")).alias("p"), reports.one_decimal(F.lit(None)).alias("d")).first()
    assert row.p is None and row.d is None


def test_metrics_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "score double, label int, predicted int")
    assert [tuple(r) for r in metrics.roc_auc(empty).collect()] == [(None, 0, 0)]
    assert [tuple(r) for r in metrics.average_precision(empty).collect()] == [(None,)]
    assert sorted(tuple(r) for r in metrics.confusion_counts(empty, "predicted").collect()) == [(a, p, 0) for a in (0, 1) for p in (0, 1)]


def test_feed_without_defects_has_no_quarantine(spark, small_dir, monkeypatch):
    feed = load_feed(spark, small_dir)
    without = replace(feed, inpatient=feed.inpatient.limit(0), outpatient=feed.outpatient.limit(0))
    monkeypatch.setattr(quality, "load_feed", lambda *_: without)
    held = quality.claims_quarantine_job(spark, small_dir)
    assert held.columns == ["source", "ClaimID", "Provider", "ReceivedAt", "reasons"] and held.count() == 0


@pytest.mark.parametrize("labels", [[1] * 9, [0] * 3 + [1] * 3])
def test_smote_needs_six_minority_rows(spark, labels):
    rows = [(f"P{i}", y, *[float(i)] * len(sampling.FEATURES)) for i, y in enumerate(labels)]
    table = spark.createDataFrame(rows, ["Provider", "label", *sampling.FEATURES])
    with pytest.raises(ValueError, match="minority"):
        sampling.smote(table)


def test_neighbours_with_one_point_far_off(spark):
    size = len(sampling.FEATURES)
    vectors = {f"P{i:02}": [float((i * 7 + j * 3) % 11 + i) for j in range(size)] for i in range(60)} | {"far": [5e8] * size}
    table = spark.createDataFrame([(p, 1, *v) for p, v in vectors.items()], ["Provider", "label", *sampling.FEATURES])
    points = sampling.minority_points(table, sampling.FEATURES, 1)
    got = {}
    for r in sampling.nearest_neighbours(points, size).collect():
        got.setdefault(r.Provider, []).append(math.dist(vectors[r.Provider], r.nvec))
    for p, v in vectors.items():
        nearest = sorted(math.dist(v, w) for other, w in vectors.items() if other != p)[: sampling.NEIGHBOURS]
        assert sorted(got[p]) == pytest.approx(nearest)


def test_approximate_distincts(spark, small_dir):
    feed = load_feed(spark, small_dir)
    got = {r.Provider: r for r in features.approx_provider_distincts(feed.inpatient, feed.outpatient).collect()}
    claims = features.provider_claims(feed.inpatient, feed.outpatient)
    people = features.physician_long(claims).groupBy("Provider").agg(F.count_distinct("physician").alias("n"))
    exact = {r.Provider: r for r in claims.groupBy("Provider").agg(F.count_distinct("BeneID").alias("p"), F.count_distinct("AttendingPhysician").alias("a")).join(people, "Provider", "left").collect()}
    assert set(got) == set(exact)
    close = 0
    for provider, want in exact.items():
        pairs = [(got[provider].unique_patients, want.p), (got[provider].unique_attending_physicians, want.a), (got[provider].unique_total_physicians, want.n or 0)]
        assert all(g == w for g, w in pairs if w <= 100)
        close += all(abs(g - w) <= 0.05 * w for g, w in pairs)
    assert close >= 0.95 * len(exact)
