"""Closeness to known fraud against the solved linear system."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.operators.proximity import fraud_network_proximity
from claimrisk.sources.tables import load_feed

ROLES = ["AttendingPhysician", "OperatingPhysician", "OtherPhysician"]


def _solved(pairs, known, restart=0.15):
    """{provider: (visits, baseline)} from distinct (provider, physician) pairs."""
    providers, physicians = (sorted({p[i] for p in pairs}) for i in (0, 1))
    works = np.zeros((len(providers), len(physicians)))
    for p, h in pairs:
        works[providers.index(p), physicians.index(h)] = 1
    step = (works / works.sum(1, keepdims=True)) @ (works / works.sum(0)).T
    at = np.array([p in known for p in providers], float)
    starts = np.stack([at / max(at.sum(), 1), np.full(len(at), 1 / len(at))], axis=1)
    return dict(zip(providers, np.linalg.solve(np.eye(len(at)) - (1 - restart) * step.T, restart * starts).tolist(), strict=True))


def _check(rows, pairs, known):
    expected = _solved(pairs, known)
    assert {r.Provider for r in rows} == set(expected) and len(rows) == len(expected)
    for r in rows:
        assert [r.visits, r.baseline] == pytest.approx(expected[r.Provider], rel=1e-6, abs=1e-11)
        assert r.proximity == pytest.approx(r.visits / r.baseline)
    assert sum(r.visits for r in rows) == pytest.approx(1) and sum(r.baseline for r in rows) == pytest.approx(1)


def test_feed_matches_solved_system(spark, small_dir):
    feed = load_feed(spark, small_dir)
    rows = fraud_network_proximity(feed.inpatient, feed.outpatient, feed.labels).collect()
    claims = feed.inpatient.select("Provider", *ROLES).union(feed.outpatient.select("Provider", *ROLES)).collect()
    pairs = {(r.Provider, r[c]) for r in claims for c in ROLES if r.Provider is not None and r[c] is not None}
    _check(rows, pairs, {r.Provider for r in feed.labels.where("PotentialFraud = 'Yes'").collect()})


def test_long_chain_and_separate_group(spark):
    """A chain longer than the usual number of steps is followed to its end; other groups stay at 0."""
    chain = [(f"P{i:02d}", f"H{i + j:02d}") for i in range(45) for j in (0, 1)]
    pairs = [*chain, ("Q1", "X1"), ("Q2", "X1"), ("Q2", None), ("Q3", None), (None, "H01")]
    none = F.lit(None).cast("string")
    claims = spark.createDataFrame(pairs * 2, "Provider string, AttendingPhysician string").withColumns({c: none for c in ROLES[1:]})
    labels = spark.createDataFrame([("P00", "Yes"), ("P00", "Yes"), ("Q1", "No"), ("Q3", "Yes")], "Provider string, PotentialFraud string")
    rows = fraud_network_proximity(claims, claims.limit(0), labels).collect()
    _check(rows, {p for p in pairs if None not in p}, {"P00"})
    assert {r.Provider for r in rows if r.proximity == 0} == {"Q1", "Q2"}
    unknown = fraud_network_proximity(claims, claims.limit(0), labels.where("PotentialFraud = 'No'")).collect()
    assert len(unknown) == 47 and all(r.visits is None and r.proximity is None and r.baseline > 0 for r in unknown)
