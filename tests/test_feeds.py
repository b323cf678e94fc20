"""Feeds delivered as CSV, and scoring the roster from a feed of its own."""

import os

import pytest

from claimrisk import schemas
from claimrisk.operators import features as feature_ops
from claimrisk.plans import retraining, scoring
from claimrisk.session import fresh_path
from claimrisk.sources.tables import UNSEEN, load_feed
from oracle import data_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_roster_features_come_from_their_own_feed(spark, small_dir):
    known, unseen = load_feed(spark, small_dir), load_feed(spark, small_dir, UNSEEN)
    scored = scoring.score_unseen_feed(known, unseen)
    rows = scored.collect()
    assert len(rows) == unseen.roster.count()
    table = feature_ops.provider_features(unseen.inpatient, unseen.outpatient, unseen.beneficiaries)
    expected = unseen.roster.join(table, "Provider", "left").select("Provider", *schemas.MODEL_FEATURES)
    assert _same(scored.select(expected.columns), expected)
    ranked = sorted((r.Probability, r.Predicted_Class) for r in rows)
    assert all(a[1] <= b[1] for a, b in zip(ranked, ranked[1:]) if a[0] < b[0])


def test_other_features_can_be_dropped(spark, small_dir):
    dropped = [*schemas.COLLINEAR_DROP_LIST, "avg_patient_age"]
    inputs = scoring.scoring_inputs(load_feed(spark, small_dir), dropped=dropped)
    assert inputs.names == [c for c in schemas.MODEL_FEATURES if c != "avg_patient_age"]
    assert inputs.roster.columns == ["Provider", *inputs.names]


def test_retrained_model_scores_from_disk(spark):
    folder = data_dir("sf0.01")
    path = fresh_path(spark, "retrained")
    retraining.retrain(load_feed(spark, folder), path)
    unseen = load_feed(spark, folder, UNSEEN)
    rows = retraining.score_with_saved(spark, path, unseen).collect()
    assert len(rows) == unseen.roster.count()
    assert len({(tuple(r.features), r.model, r.threshold) for r in rows}) == 1
    assert all(0 <= r.Probability <= 1 for r in rows)
    again = retraining.score_with_saved(spark, path, unseen).collect()
    assert sorted(rows) == sorted(again)
