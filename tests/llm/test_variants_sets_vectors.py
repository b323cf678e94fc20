"""Spelling variants, shingle sets and whitening against plain Python, on small made-up tables with odd rows."""

import math
import random

import brute
import numpy as np
import pytest
from test_corpus_operators import make, sentence

from claimrisk.llm import minhash, spelling, whitening


def typo(rng, word):
    at = rng.randrange(len(word))
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + rng.choice("abcé") + word[at + 1 :], word[:at] + rng.choice("abcß") + word[at:]])


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(3)
    stems = ["".join(rng.choices("abcé", k=rng.randint(4, 9))) for _ in range(60)] + ["a" * n for n in range(4, 40)] + ["x" * 300, "x" * 299 + "y"]
    texts = {i: " ".join(typo(rng, w) if rng.random() < 0.4 else w.upper() for w in rng.choices(stems, k=400)) for i in range(12)}
    texts |= {50: None, 51: "", 52: "日本,語", 53: "x" * 300 + "-" + "x" * 299 + "y x" + "x" * 299}
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.spelling_variants(make(spark, texts), slip_every=97).collect()}
    want = brute.variants(texts)
    assert got == want and sum(v[0] is not None for v in want.values()) > 20


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "_PART_BYTES", 7)
    text = "straße über日本x übermorgen, a" * 20
    parts = [p for p in spelling._parts(text.encode())]
    assert b"".join(parts) == text.encode() and len(parts) > 20
    assert [w for p in parts for w in spelling._RUN.findall(p)] == spelling._RUN.findall(text.encode())


def test_shingle_groups_match_all_pairs(spark):
    rng = random.Random(5)
    base = [sentence(rng, n) for n in (4, 30, 90, 300, 1500)]
    shared = sentence(rng, 120)
    texts, at = {}, 100
    for text in base:
        words = text.split()
        for _ in range(14):
            changed = [w if rng.random() > 0.025 else "x" + w for w in words]
            texts[at] = " ".join(changed)
            at -= 1
    texts |= {200 + i: f"{shared} {sentence(rng, 60)}" for i in range(40)}
    texts |= {1: None, 2: "", 3: " \n", 4: "one TWO", 5: "One two", 6: "one", 7: base[2], 8: base[2].upper() + "\n"}
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.near_duplicates(make(spark, texts), 3, 85).collect()}
    assert got == brute.shingle_groups(texts)


def test_empty_tables(spark):
    assert minhash.near_duplicates(make(spark, {1: "a"}).limit(0)).count() == 0
    assert spelling.spelling_variants(make(spark, {1: "a"}).limit(0)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_whitening_matches_numpy(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32).tolist()
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors + vectors[:150] + [vectors[0]] * 100)]
    rows += [(2000, None, "x", 1), (2001, [1.0] * 5 + [None], "x", 1), (2002, [math.nan] * 6, "x", 1), (2003, [math.inf] * 6, "x", 1), (2004, [], "x", 1), (2005, [1.0], "x", 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, n int").repartition(5)
    got = whitening.whiten(frame, 4).toPandas()
    grid = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    fit = np.unique(grid, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    assert len(got) == 650 * 4 and set(got.n) == {len(fit)} and got.identity_error.max() < 1e-9
    first = got[got.vec_id < 400].sort_values(["component", "vec_id"])
    for c in range(1, 5):
        mine = first[first.component == c]
        expected = (grid - fit.mean(axis=0)) @ axes[:, -c] / np.sqrt(values[-c])
        assert min(np.abs(mine.whitened - expected).max(), np.abs(mine.whitened + expected).max()) < 1e-8
        assert mine.explained.iloc[0] == pytest.approx(values[-c] / values.sum(), rel=1e-9)
    exact = ((len(fit) * grid - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert first[first.component == 1].deviation.tolist() == exact.tolist()


def test_flat_vectors_have_fewer_components(spark):
    rows = [(i, [float(i), 2.0 * i, 1.0]) for i in range(20)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).toPandas()
    assert set(got.component) == {1} and got.explained.iloc[0] == pytest.approx(1)
    assert whitening.whiten(spark.createDataFrame(rows[:1] * 3, "vec_id long, embedding array<double>")).count() == 0
