"""Preparing labelled providers for training: model matrices, stratified
split and folds, scaling, class weights and SMOTE oversampling.

Randomness comes from seeded hashes of the item key (``seeded_hash``), so a
split or a synthetic row depends only on the seed and the data, never on
partitioning or task order. Ranks within a class use hash-prefix buckets
(``ordering.positions``), not a window over the whole class.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from ..session import materialize
from .neighbours import cell_pairs, distance
from .ordering import hash_bucket, positions

log = logging.getLogger(__name__)

FEATURES = schemas.MODEL_FEATURES
SEED = 42


# Model matrices -------------------------------------------------------------


def drop_features(df: DataFrame, columns: Sequence[str], strict: bool = True) -> DataFrame:
    """Drop the given feature columns; ``strict`` requires every one to exist."""
    if strict:
        missing = [c for c in columns if c not in df.columns]
        if missing:
            raise ValueError(f"cannot drop absent columns: {missing}")
    return df.drop(*columns)


def impute_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Missing feature values read as 0."""
    return df.fillna(0, subset=list(columns))


def feature_matrix(df: DataFrame, features: Sequence[str] = FEATURES) -> list[Column]:
    """The features as doubles with NULL read as 0."""
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in features]


def training_matrix(features: DataFrame, labels: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Labelled providers with claims: one row per (Provider, valid label row).

    Rows whose label is not exactly 'Yes' or 'No' are left out.
    """
    labelled = labels.where(F.col("PotentialFraud").isin("Yes", "No")).select(
        "Provider", C.encode_label().alias("label")
    )
    return features.join(labelled, "Provider", "inner").select(
        "Provider", *feature_matrix(features, columns), F.col("label").cast("int")
    )


def scoring_matrix(roster: DataFrame, features: DataFrame, columns: Sequence[str] = FEATURES) -> DataFrame:
    """Every distinct roster provider with the training features in training order.

    Providers without claims get all-zero features. A training feature the
    scoring table lacks is an error.
    """
    missing = [c for c in columns if c not in features.columns]
    if missing:
        raise ValueError(f"scoring features lack training columns: {missing}")
    table = roster.select("Provider").distinct().join(features.select("Provider", *columns), "Provider", "left")
    return table.select("Provider", *feature_matrix(table, columns))


def check_labels(labels: DataFrame, strict: bool = False) -> int:
    """Count the label rows that training leaves out: those that are not exactly 'Yes' or 'No'.

    The count is logged; with ``strict`` any such row fails the training instead.
    """
    valid = F.coalesce(F.col("PotentialFraud").isin("Yes", "No"), F.lit(False))
    bad = labels.where(~valid).count()
    if bad and strict:
        raise ValueError(f"{bad} label rows are neither 'Yes' nor 'No'")
    if bad:
        log.warning("training leaves out %d label rows that are neither 'Yes' nor 'No'", bad)
    return bad


def items(matrix: DataFrame) -> DataFrame:
    """Distinct training rows: the sampling unit (key: Provider, label)."""
    return matrix.distinct()


def class_counts(df: DataFrame, label: str = "label") -> dict[int, int]:
    """Rows per class, collected (two numbers)."""
    return {int(r[0]): int(r[1]) for r in df.groupBy(label).count().collect()}


# Split and folds ------------------------------------------------------------


def _draw(seed: int) -> Column:
    return C.seeded_hash(seed, F.col("Provider"), F.col("label"))


def class_positions(df: DataFrame, seed: int = SEED, name: str = "class_position") -> DataFrame:
    """0-based position of each item within its class in a seeded random order."""
    drawn = df.withColumn("_draw", _draw(seed))
    ranked = positions(drawn, ["label"], hash_bucket(F.col("_draw")), [F.col("_draw"), F.col("Provider")], name)
    return ranked.drop("_draw")


def validation_quotas(counts: dict[int, int], fraction: float = 0.2) -> dict[int, int]:
    """Validation size ceil(fraction * n) shared by class, largest remainders first."""
    n = sum(counts.values())
    v = math.ceil(fraction * n - 1e-9)
    exact = {c: v * k / n for c, k in counts.items()}
    quotas = {c: int(math.floor(x)) for c, x in exact.items()}
    left = v - sum(quotas.values())
    for c in sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(df: DataFrame, fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    """Adds ``split`` ('train' / 'validation') with exact class quotas."""
    quotas = validation_quotas(class_counts(df), fraction)
    ranked = class_positions(df, seed)
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col("label") == c, F.lit(q)).otherwise(quota)
    split = F.when(F.col("class_position") < quota, F.lit("validation")).otherwise(F.lit("train"))
    return ranked.withColumn("split", split).drop("class_position")


def stratified_folds(df: DataFrame, k: int = 5, seed: int = SEED) -> DataFrame:
    """Adds ``fold`` in 0..k-1: classes laid end to end in seeded order, dealt round-robin.

    Fold sizes differ by at most one within each class and overall.
    """
    counts = class_counts(df)
    offset, before = {}, 0
    for c in sorted(counts):
        offset[c] = before
        before += counts[c]
    shift = F.lit(0)
    for c, o in offset.items():
        shift = F.when(F.col("label") == c, F.lit(o)).otherwise(shift)
    ranked = class_positions(df, seed)
    fold = F.pmod(F.col("class_position") + shift, F.lit(k)).cast("int")
    return ranked.withColumn("fold", fold).drop("class_position")


# Scaling and weights ----------------------------------------------------------


def fit_scaler(df: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population std per feature (std 0 read as 1): the scaler's parameters."""
    row = df.agg(
        *[F.avg(c).alias(f"m_{i}") for i, c in enumerate(features)],
        *[F.stddev_pop(c).alias(f"s_{i}") for i, c in enumerate(features)],
    ).first()
    params = {}
    for i, c in enumerate(features):
        mean = row[f"m_{i}"] or 0.0
        std = row[f"s_{i}"] or 0.0
        params[c] = (float(mean), float(std) if std > 0 else 1.0)
    return params


def apply_scaler(df: DataFrame, params: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted feature by its z-score."""
    cols = [
        ((F.col(c) - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c) if c in params else F.col(c)
        for c in df.columns
    ]
    return df.select(*cols)


def standard_scale(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Z-scores fitted on the given rows themselves."""
    return apply_scaler(df, fit_scaler(df, features))


def balanced_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Adds ``weight = n / (2 * n_class)``; both classes then weigh n / 2."""
    counts = class_counts(df, label)
    n = sum(counts.values())
    weight = F.lit(None).cast("double")
    for c, k in counts.items():
        weight = F.when(F.col(label) == c, F.lit(n / (2.0 * k))).otherwise(weight)
    return df.withColumn("weight", weight)


def positive_class_weight(df: DataFrame, label: str = "label") -> DataFrame:
    """One row: negatives, positives and negatives / positives (NULL without positives)."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("negatives"), F.count_if(F.col(label) == 1).alias("positives")
    )
    return counts.select(
        "negatives", "positives", F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("weight")
    )


def with_positive_weight(df: DataFrame, weight: float, label: str = "label") -> DataFrame:
    """Adds ``weight``: ``weight`` for positive rows, 1 for the rest."""
    return df.withColumn("weight", F.when(F.col(label) == 1, F.lit(float(weight))).otherwise(F.lit(1.0)))


# SMOTE ----------------------------------------------------------------------

NEIGHBOURS = 5
# Points on each side of a query, in projection order, that the approximate search compares.
WINDOW = 12


def _vector(features: Sequence[str]) -> Column:
    return F.array(*[F.col(c).cast("double") for c in features])


def _projection(dim: int, seed: int, salt: int = 0) -> list[float]:
    """A fixed unit direction derived from the seed (repeatable across runs)."""
    import random

    rng = random.Random(seed * 1000 + salt)
    d = [rng.gauss(0.0, 1.0) for _ in range(dim)]
    norm = math.sqrt(sum(x * x for x in d)) or 1.0
    return [x / norm for x in d]


def _key(vec: str, direction: Sequence[float]) -> Column:
    total = F.lit(0.0)
    for i, w in enumerate(direction):
        total = total + F.col(vec)[i] * F.lit(float(w))
    return total


def _key_bins(df: DataFrame, key: str, bins: int = 1024) -> Column:
    """A bucket monotone in ``key`` from approximate quantiles (only balances work)."""
    cuts = [i / bins for i in range(1, bins)]
    edges = df.agg(F.percentile_approx(key, cuts, 10 * bins)).first()[0] or []
    return F.size(F.filter(F.array(*[F.lit(float(e)) for e in edges]), lambda e: e < F.col(key)))


def minority_points(df: DataFrame, features: Sequence[str], minority: int) -> DataFrame:
    """Minority items: Provider, vector, vector id and the size of its copy group."""
    pts = df.where(F.col("label") == minority).select("Provider", _vector(features).alias("vec"))
    pts = pts.withColumn("vid", F.xxhash64("vec"))
    sizes = pts.groupBy("vid", "vec").agg(F.count(F.lit(1)).alias("copies"))
    return pts.join(sizes, ["vid", "vec"])


def _candidates(points: DataFrame, k: int) -> DataFrame:
    """The first k copies (by Provider) of every distinct vector.

    No point needs more than k copies of one vector as neighbours. The limit
    sits directly on the row number, so Spark applies it per map task before
    the shuffle and a vector with millions of copies never meets one task.
    """
    group = Window.partitionBy("vid", "vec").orderBy("Provider")
    limited = points.withColumn("_copy", F.row_number().over(group)).where(F.col("_copy") <= k)
    return limited.select(F.col("Provider").alias("cProvider"), F.col("vid").alias("cvid"), F.col("vec").alias("cvec"))


_PAIR = ["Provider", "vid", "vec", "same", "cProvider", "cvid", "cvec", "dist"]


def _window_pairs(queries: DataFrame, candidates: DataFrame, direction: Sequence[float]) -> DataFrame:
    """Each query with the candidates within WINDOW positions of it along a projection."""
    cand = candidates.withColumn("ckey", _key("cvec", direction))
    ordered = materialize(positions(cand, [], _key_bins(cand, "ckey"), [F.col("ckey"), F.col("cProvider")], "pos"))
    located = queries.join(
        ordered.select(F.col("cProvider").alias("Provider"), F.col("pos").alias("qpos")), "Provider", "inner"
    )
    reach = located.select(
        "Provider", "vid", "vec", "same",
        F.explode(F.sequence(F.col("qpos") - F.lit(WINDOW), F.col("qpos") + F.lit(WINDOW))).alias("pos"),
    )
    near = reach.join(ordered.select("pos", "cProvider", "cvid", "cvec"), "pos")
    return near.where(F.col("cvid") != F.col("vid")).withColumn("dist", distance(F.col("vec"), F.col("cvec"))).select(*_PAIR)


def wide_neighbours(df: DataFrame, features: Sequence[str] = FEATURES, seed: int = SEED, k: int = NEIGHBOURS) -> DataFrame:
    """(Provider, cProvider, cvid, cvec, dist): the nearest minority points of each minority point, 3k with its copies.

    Searched once for all rows, the lists serve every subset that keeps most of
    them, such as the training parts of cross-validation. Copies of the point
    itself count but are not listed.
    """
    counts = class_counts(df)
    minority = min((0, 1), key=lambda c: (counts.get(c, 0), c))
    wide = min(3 * k, counts.get(minority, 0) - 1)
    if wide < 1:
        raise ValueError("a neighbour search needs at least two minority rows")
    points = materialize(minority_points(df, features, minority))
    queries = points.withColumn("same", F.col("copies") - F.lit(1)).where(F.col("same") < F.lit(wide)).drop("copies")
    pairs = cell_pairs(queries, materialize(_candidates(points, wide)), wide, seed)
    order = F.row_number().over(Window.partitionBy("Provider").orderBy("dist", "cProvider"))
    near = pairs.withColumn("_r", order).where(F.col("_r") <= F.lit(wide) - F.col("same"))
    return materialize(near.select("Provider", "cProvider", "cvid", "cvec", "dist"), "wide-neighbours")


def _known_pairs(queries: DataFrame, points: DataFrame, known: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Pairs from wider lists whose points are both there, and the queries that these leave with too few."""
    there = points.select(F.col("Provider").alias("cProvider"))
    kept = materialize(queries.join(known, "Provider").join(there, "cProvider", "left_semi").select(*_PAIR), "kept-neighbours")
    found = kept.groupBy("Provider").agg(F.count("*").alias("found"))
    short = queries.join(found, "Provider", "left").where(F.coalesce("found", F.lit(0)) < F.lit(k) - F.col("same"))
    short = materialize(short.drop("found"), "short-lists")
    return kept.join(short.select("Provider"), "Provider", "left_anti").select(*_PAIR), short


def nearest_neighbours(
    points: DataFrame,
    dim: int,
    seed: int = SEED,
    k: int = NEIGHBOURS,
    exact: bool = True,
    projections: int = 4,
    known: DataFrame | None = None,
) -> DataFrame:
    """(Provider, slot 0..k-1, nvec): each point's k nearest other points, nearest first.

    Neighbours are ordered by (distance, Provider). Copies of the point's own
    vector come first at distance 0, so a vector with more than k copies
    needs no search at all. The others are found among candidates (at most k
    copies per distinct vector) in cells around pivots, which is exact. With
    ``known``, the ``wide_neighbours`` of a larger set, only points that keep too
    few of their listed neighbours are searched for; the result is the same. With
    ``exact=False`` only the windows of several random projections are searched:
    bounded work per point, approximate result.
    """
    own = points.withColumn("same", F.least(F.col("copies") - F.lit(1), F.lit(k)))
    same_slots = own.where(F.col("same") > 0).select(
        "Provider", F.explode(F.sequence(F.lit(0), F.col("same") - F.lit(1))).alias("slot"), F.col("vec").alias("nvec")
    )
    queries = own.where(F.col("same") < F.lit(k)).select("Provider", "vid", "vec", "same")
    if exact and known is not None:
        pairs, short = _known_pairs(queries, points, known, k)
        if not short.isEmpty():
            pairs = pairs.unionByName(cell_pairs(short, materialize(_candidates(points, k)), k, seed))
    elif exact:
        pairs = cell_pairs(queries, materialize(_candidates(points, k)), k, seed)
    else:
        candidates = materialize(_candidates(points, k))
        pairs = None
        for p in range(projections):
            w = _window_pairs(queries, candidates, _projection(dim, seed, p))
            pairs = w if pairs is None else pairs.unionByName(w)
        pairs = pairs.dropDuplicates(["Provider", "cProvider"])
    ranked = pairs.withColumn(
        "_r", F.row_number().over(Window.partitionBy("Provider").orderBy("dist", "cProvider"))
    ).where(F.col("_r") <= F.lit(k) - F.col("same"))
    others = ranked.select("Provider", (F.col("same") + F.col("_r") - F.lit(1)).alias("slot"), F.col("cvec").alias("nvec"))
    return materialize(same_slots.unionByName(others))


def smote(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    seed: int = SEED,
    k: int = NEIGHBOURS,
    exact: bool = True,
    known: DataFrame | None = None,
) -> DataFrame:
    """Grow the minority class to the majority's size with interpolated rows.

    Keeps every input row (``synthetic`` false) and adds exactly M - m rows
    of the minority label with NULL Provider. Synthetic row j starts from
    the minority item at seeded rank j mod m, picks one of its k nearest
    minority neighbours y and a step u in [0, 1) from seeded draws of j, and
    equals x + u * (y - x). Needs at least k + 1 minority rows. ``known`` may hold
    the ``wide_neighbours`` of a larger set with the same features.
    """
    base = materialize(df.select("Provider", F.col("label").cast("int"), *[F.col(c).cast("double") for c in features]))
    counts = class_counts(base)
    out = base.withColumn("synthetic", F.lit(False))
    minority = min((0, 1), key=lambda c: (counts.get(c, 0), c))
    m = counts.get(minority, 0)
    if m < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, found {m}")
    need = max(counts.values()) - m
    if need == 0:
        return out
    points = materialize(minority_points(base, features, minority))
    neighbours = nearest_neighbours(points, len(features), seed, k, exact, known=known)
    drawn = points.withColumn("_draw", C.seeded_hash(seed, F.col("Provider")))
    ranked = positions(drawn, [], hash_bucket(F.col("_draw")), [F.col("_draw"), F.col("Provider")], "rank")
    # Base rank r serves rows j = r, r + m, r + 2m, ... below M - m.
    starts = ranked.where(F.col("rank") < F.lit(need)).select(
        "Provider",
        "vec",
        "rank",
        F.explode(F.sequence(F.lit(0), F.ceil((F.lit(need) - F.col("rank")) / F.lit(m)).cast("long") - F.lit(1))).alias("t"),
    ).withColumn("j", F.col("rank") + F.col("t") * F.lit(m))
    chosen = starts.withColumn("slot", F.pmod(C.seeded_hash(seed, F.lit("neighbour"), F.col("j")), F.lit(k)).cast("int"))
    chosen = chosen.withColumn("u", C.unit_draw(seed, F.lit("step"), F.col("j")))
    joined = chosen.join(neighbours, ["Provider", "slot"])
    synth_vec = F.zip_with("vec", "nvec", lambda x, y: x + F.col("u") * (y - x))
    synthetic = joined.select(synth_vec.alias("_v")).select(
        F.lit(None).cast("string").alias("Provider"),
        F.lit(minority).cast("int").alias("label"),
        *[F.col("_v")[i].alias(c) for i, c in enumerate(features)],
        F.lit(True).alias("synthetic"),
    )
    return out.unionByName(synthetic)
