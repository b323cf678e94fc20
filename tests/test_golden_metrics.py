"""Metrics and statistics on small hand-made inputs with known answers."""

import pytest
from pyspark.sql import functions as F

from claimrisk.functions import columns as C
from claimrisk.operators import metrics, profile, stats

SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.6, 1), (0.4, 0), (0.32, 1), (0.32, 0), (0.1, 0), (0.0, 0), (0.0, 0)]


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame(SCORES, "score double, label int")


def test_roc_curve_points(items):
    rows = metrics.roc_curve(items).orderBy("point").collect()
    fp_tp = [(round(r.fpr * 6), round(r.tpr * 4)) for r in rows]
    assert fp_tp == [(0, 0), (0, 1), (1, 2), (1, 3), (2, 3), (3, 4), (4, 4), (6, 4)]
    assert rows[0].threshold is None and rows[1].threshold == 0.9


def test_roc_curve_drops_collinear_points(spark):
    # Three scores that each add one positive lie on one segment: the middle one goes.
    df = spark.createDataFrame([(0.9, 1), (0.8, 1), (0.7, 1), (0.1, 0)], "score double, label int")
    thresholds = [r.threshold for r in metrics.roc_curve(df).orderBy("point").collect()]
    assert thresholds == [None, 0.9, 0.7, 0.1]


def test_auc_and_average_precision(items):
    auc = metrics.roc_auc(items).first()
    assert auc.roc_auc == pytest.approx(0.833333, abs=1e-6)
    assert (auc.positives, auc.negatives) == (4, 6)
    assert metrics.average_precision(items).first()[0] == pytest.approx(0.747024, abs=1e-6)
    assert metrics.binned_roc_auc(items).first().roc_auc == pytest.approx(0.833333, abs=1e-3)


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame([(0.5, 1), (0.7, 1)], "score double, label int")
    assert metrics.roc_auc(df).first().roc_auc is None
    assert metrics.average_precision(df.withColumn("label", F.lit(0))).first()[0] is None


def test_f1_rules(items):
    gt = metrics.decision_counts(items, (F.col("score") > 0.5).cast("int")).first()
    assert (gt.tp, gt.fp, gt.fn) == (3, 1, 1) and gt.f1 == pytest.approx(0.75)
    ge = metrics.decision_counts(items, (F.col("score") >= 0.32).cast("int")).first()
    assert ge.f1 == pytest.approx(0.727273, abs=1e-6)


def test_best_threshold_lowest_of_ties(items, spark):
    best = metrics.best_threshold(items).first()
    assert best.threshold == 0.42 and best.f1 == pytest.approx(0.75)
    none = spark.createDataFrame([(0.05, 1), (0.02, 0)], "score double, label int")
    assert tuple(metrics.best_threshold(none).first()) == (0.5, 0.0)


def test_confusion_has_every_cell(spark):
    df = spark.createDataFrame([(1, 1), (1, 1), (0, 1)], "label int, predicted int")
    cells = {(r.actual, r.predicted): r["count"] for r in metrics.confusion_counts(df, "predicted").collect()}
    assert cells == {(0, 0): 0, (0, 1): 1, (1, 0): 0, (1, 1): 2}


def test_grouped_metrics_match_single(items):
    twice = items.withColumn("model", F.lit("a")).unionByName(items.withColumn("model", F.lit("b")))
    per = {r.model: r.roc_auc for r in metrics.roc_auc(twice, groups=["model"]).collect()}
    assert per["a"] == per["b"] == pytest.approx(0.833333, abs=1e-6)


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame(
        [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, None, 5.0), (4.0, 9.0, 5.0)], "a double, b double, c double"
    )
    corr = {(r.feature_a, r.feature_b): r.corr for r in profile.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert corr[("a", "b")] == pytest.approx(0.998625, abs=1e-6)
    assert corr[("a", "c")] is None and corr[("b", "c")] is None
    kept = {r.feature: r.kept for r in profile.collinear_selection(profile.correlation_matrix(df, ["a", "b", "c"]), ["a", "b", "c"]).collect()}
    assert kept == {"a": True, "b": False, "c": True}


def test_quartiles_whiskers_outliers(spark):
    df = spark.createDataFrame([(v, 1) for v in [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]], "mean_reimbursement double, PotentialFraud int")
    df = df.select("*", *[F.lit(1.0).alias(c) for c in ("total_claims", "inpatient_ratio", "unique_patients")])
    row = profile.box_stats(df).where("metric = 'mean_reimbursement'").first()
    assert (row.q1, row.median, row.q3) == (2.25, 3.5, 4.75)
    assert (row.lower_whisker, row.upper_whisker, row.outliers, row.n) == (1.0, 5.0, 1, 6)


def test_exact_quantiles_with_heavy_ties(spark):
    # A third of the values are one repeated number.
    values = [(float(v),) for v in list(range(200)) + [7] * 100]
    q = stats.exact_quantiles(spark.createDataFrame(values, "v double").withColumn("g", F.lit(1)), ["g"], "v", {"m": 0.5, "q": 0.9}).first()
    import numpy as np

    arr = np.array([v[0] for v in values])
    assert q.m == pytest.approx(np.quantile(arr, 0.5)) and q.q == pytest.approx(np.quantile(arr, 0.9))


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.03125,), (0.00015,), (0.00305,)], "x double")
    got = [r[0] for r in df.select(C.round_half_even(F.col("x"), 4)).collect()]
    assert got == [0.0312, 0.0001, 0.0031]


def test_seeded_hash_value(spark):
    df = spark.createDataFrame([("PRV1",)], "p string")
    assert df.select(C.seeded_hash(42, F.col("p"))).first()[0] == 4143478242


def test_crowded_scores_spread_over_bands(spark):
    """Made-up scores that all lie near 0: results stay exact, and no band gets much more than its share."""
    rows = [(i / 1e9, int(i % 7 == 0)) for i in range(5000)]
    items = spark.createDataFrame(rows, "score double, label int")
    above, pairs, positives = 0, 0, 0
    for _, label in sorted(rows, reverse=True):
        positives += label
        pairs += 0 if label else positives
        above += not label
    assert metrics.roc_auc(items).first()["roc_auc"] == pytest.approx(pairs / (positives * above))
    bands = metrics._banded(items.withColumn("g", F.lit(0)), ["g"], "score").groupBy("_band").count().toPandas()
    assert len(bands) > 200 and bands["count"].max() < 100
