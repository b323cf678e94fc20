"""The scoring run and the dashboard bundle: held-out accuracy and output laws."""

import os

import pytest
from pyspark.sql import functions as F

from claimrisk.operators import metrics
from claimrisk.plans import scoring, training
from claimrisk.session import fresh_path
from claimrisk.sources.tables import load_feed
from oracle import data_dir


def test_forest_validation_accuracy(spark):
    folder = data_dir("sf0.01")
    auc = metrics.roc_auc(training.validation_scores(spark, folder), "probability").first().roc_auc
    assert auc >= 0.8


def test_score_file_laws(spark, small_dir):
    out = fresh_path(spark, "test_scores")
    scores = scoring.score_unseen(spark, small_dir, out_path=out)
    rows = scores.collect()
    roster = load_feed(spark, small_dir).roster.select("Provider").distinct().count()
    assert len(rows) == roster == len({r.Provider for r in rows})
    assert all(0.0 <= r.Probability <= 1.0 and round(r.Probability, 4) == r.Probability for r in rows)
    ranked = sorted(rows, key=lambda r: r.Probability)
    assert all(a.Predicted_Class <= b.Predicted_Class for a, b in zip(ranked, ranked[1:]) if a.Probability < b.Probability)
    files = [f for f in os.listdir(out) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(out, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "Provider,Probability,Predicted Class"
    providers = [line.split(",")[0] for line in lines[1:]]
    assert providers == sorted(providers)


def test_risk_report_laws(spark, small_dir):
    report = scoring.risk_report(spark, small_dir)
    rows = report.table.collect()
    assert all((r.risk_band == "HIGH") == (r.Predicted_Class == 1) for r in rows)
    assert all(r.risk_pct == f"{round(r.Probability * 100, 1):.1f}%" for r in rows)
    imp = report.importances.agg(F.sum("importance")).first()[0]
    assert imp == pytest.approx(1.0)
    assert report.validation_scores.count() > 0
