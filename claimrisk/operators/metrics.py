"""Evaluation of fraud scores against labels: ROC, AUC, average precision,
F1, confusion counts and threshold search.

Every metric takes a table of (score, label) items plus optional grouping
columns (model, fold), so one call evaluates many models at once. Items are
collapsed to counts per distinct score first; running sums along the score
order use score bands (see ``ordering``), never a single-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import columns as C
from ..session import materialize
from .ordering import positions, running_sums
from .stats import QUANTILE_BINS, binned_values

SCORE, LABEL = "score", "label"
_ALL = "_all"


def _keyed(df: DataFrame, groups: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped table a constant key so every join below is an equi-join."""
    if groups:
        return df, list(groups)
    return df.withColumn(_ALL, F.lit(0)), [_ALL]


def _unkeyed(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    return df if groups else df.drop(_ALL)


def score_counts(df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per (groups, distinct score)."""
    y = F.col(label)
    return df.groupBy(*groups, F.col(score).cast("double").alias("score")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg")
    )


def _banded(df: DataFrame, groups: Sequence[str], score: str) -> DataFrame:
    """Adds ``_band``, which falls as ``score`` rises; each band has about as many rows, however crowded the scores are."""
    binned = binned_values(df.withColumn("value", F.col(score).cast("double")), groups)
    first = F.col("value").isNull()
    return binned.withColumn("_band", F.when(first, -QUANTILE_BINS).otherwise(-F.col("_bin"))).drop("value", "_bin")


def _walk(df: DataFrame, score: str, label: str, groups: list[str]) -> DataFrame:
    """Distinct scores from high to low with cumulative counts and class totals.

    The per-score counts are stored once: every later step (totals, running
    sums, neighbours on the curve) reads that small table instead of
    re-deriving it from the scored items.
    """
    counts = materialize(score_counts(df, score, label, groups), "score_counts")
    walked = running_sums(_banded(counts, groups, "score"), groups, F.col("_band"), [F.col("score").desc()], ["pos", "neg"]).drop("_band")
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    # One row per group of items (a model, a fold).
    return walked.join(F.broadcast(totals), on=groups, how="inner")


def roc_auc(df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = ()) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half.

    Exact, from counts per distinct score: sum of pos * (negatives below +
    half the tied negatives), over P * N. NULL when a class is absent. Without
    ``groups`` there is always one row, also for an empty table.
    """
    keyed, keys = _keyed(df, groups)
    walked = _walk(keyed, score, label, keys)
    below = F.col("N") - F.col("cum_neg")
    out = walked.groupBy(*groups).agg(
        F.sum(F.col("pos") * (below + F.lit(0.5) * F.col("neg"))).alias("wins"),
        F.coalesce(F.first("P"), F.lit(0)).alias("positives"),
        F.coalesce(F.first("N"), F.lit(0)).alias("negatives"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("wins") / (F.col("positives") * F.col("negatives")).cast("double"),
    )
    return out.select(*groups, auc.alias("roc_auc"), F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"))


def binned_roc_auc(
    df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = (), bins: int = 1000
) -> DataFrame:
    """ROC-AUC with scores grouped into ``bins`` equal bins on [0, 1] (items in one bin tie)."""
    binned = df.withColumn(
        "_bin", F.least(F.greatest(F.floor(F.col(score) * F.lit(bins)), F.lit(0)), F.lit(bins - 1)) / F.lit(float(bins))
    )
    return roc_auc(binned, "_bin", label, groups)


def average_precision(df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = ()) -> DataFrame:
    """Step-wise average precision: sum over distinct scores of (recall gain) x precision.

    NULL when there are no positives; one row for an empty ungrouped table.
    """
    keyed, keys = _keyed(df, groups)
    walked = _walk(keyed, score, label, keys)
    precision = F.try_divide(F.col("cum_pos").cast("double"), F.col("cum_pos") + F.col("cum_neg"))
    gain = F.try_divide(F.col("pos").cast("double"), F.col("P"))
    return walked.groupBy(*groups).agg(F.when(F.first("P") > 0, F.sum(gain * precision)).alias("average_precision"))


def roc_curve(df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = ()) -> DataFrame:
    """ROC points at each distinct score, from (0, 0), with collinear points dropped.

    Walking scores from high to low, a point whose (fp, tp) increments equal
    the next point's lies on a straight segment and is dropped; the first and
    last score points and the origin always stay. Points are numbered from 0.
    """
    keyed, keys = _keyed(df, groups)
    out_groups, groups = groups, keys
    walked = materialize(_walk(keyed, score, label, groups), "score_walk")
    ranked = positions(_banded(walked, groups, "score"), groups, F.col("_band"), [F.col("score").desc()], "idx").drop("_band")
    nxt = ranked.select(
        *groups,
        (F.col("idx") - F.lit(1)).alias("idx"),
        F.col("pos").alias("next_pos"),
        F.col("neg").alias("next_neg"),
    )
    with_next = ranked.join(nxt, on=[*groups, "idx"], how="left")
    keep = (
        (F.col("idx") == 0)
        | F.col("next_pos").isNull()
        | (F.col("pos") != F.col("next_pos"))
        | (F.col("neg") != F.col("next_neg"))
    )
    kept = with_next.where(keep).select(
        *groups,
        (F.col("idx") + F.lit(1)).alias("walk"),
        F.col("score").alias("threshold"),
        F.col("cum_neg").alias("fp"),
        F.col("cum_pos").alias("tp"),
        "P",
        "N",
    )
    origin = kept.select(*groups, "P", "N").distinct().select(
        *groups,
        F.lit(0).cast("bigint").alias("walk"),
        F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("fp"),
        F.lit(0).cast("bigint").alias("tp"),
        "P",
        "N",
    )
    points = kept.unionByName(origin)
    # Renumber the kept points; the origin (NULL threshold) is in the first band.
    numbered = positions(_banded(points, groups, "threshold"), groups, F.col("_band"), [F.col("walk")], "point")
    return _unkeyed(
        numbered.select(
            *groups,
            F.col("point").cast("int"),
            "threshold",
            F.when(F.col("N") > 0, F.col("fp") / F.col("N").cast("double")).alias("fpr"),
            F.when(F.col("P") > 0, F.col("tp") / F.col("P").cast("double")).alias("tpr"),
        ),
        out_groups,
    )


def trapezoid_auc(curve: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Area under ROC points by the trapezoid rule (points numbered in walk order)."""
    keyed, keys = _keyed(curve, groups)
    nxt = keyed.select(*keys, (F.col("point") - F.lit(1)).alias("point"), F.col("fpr").alias("f2"), F.col("tpr").alias("t2"))
    segs = keyed.join(nxt, on=[*keys, "point"], how="inner")
    out = segs.groupBy(*keys).agg(
        F.sum((F.col("f2") - F.col("fpr")) * (F.col("tpr") + F.col("t2")) / F.lit(2.0)).alias("roc_auc")
    )
    return _unkeyed(out, groups)


def confusion_counts(df: DataFrame, predicted: str, label: str = LABEL, groups: Sequence[str] = ()) -> DataFrame:
    """Counts of (actual, predicted) for every cell of the 2 x 2 table, 0 when empty."""
    y, p = F.col(label).cast("int"), F.col(predicted).cast("int")
    per = df.groupBy(*groups).agg(
        *[F.count_if((y == a) & (p == q)).alias(f"c{a}{q}") for a in (0, 1) for q in (0, 1)]
    )
    cells = ", ".join(f"{a}, {q}, c{a}{q}" for a in (0, 1) for q in (0, 1))
    out = per.selectExpr(*groups, f"stack(4, {cells}) AS (actual, predicted, count)")
    return out.select(*groups, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint"))


def f1_from_counts(tp, fp, fn):
    """Positive-class F1 = 2tp / (2tp + fp + fn); 0 when the denominator is 0."""
    denom = F.lit(2) * tp + fp + fn
    return F.when(denom > 0, (F.lit(2) * tp) / denom.cast("double")).otherwise(F.lit(0.0))


def decision_counts(df: DataFrame, predicted, label: str = LABEL, groups: Sequence[str] = ()) -> DataFrame:
    """tp, fp, fn and F1 of a 0/1 decision column or expression."""
    y = F.col(label)
    p = predicted if not isinstance(predicted, str) else F.col(predicted)
    out = df.groupBy(*groups).agg(
        F.count_if((p == 1) & (y == 1)).alias("tp"),
        F.count_if((p == 1) & (y == 0)).alias("fp"),
        F.count_if((p == 0) & (y == 1)).alias("fn"),
    )
    return out.withColumn("f1", f1_from_counts(F.col("tp"), F.col("fp"), F.col("fn")))


# Candidate thresholds 0.10, 0.12, ..., 0.88, each exactly k / 100.
THRESHOLD_GRID = [k / 100 for k in range(10, 90, 2)]


def threshold_f1(
    df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = (), grid: Sequence[float] = THRESHOLD_GRID
) -> DataFrame:
    """F1 at every candidate threshold (class 1 when score >= threshold).

    Each distinct score counts how many candidates it reaches; the counts
    are spread over those candidates with a bounded explode (at most
    len(grid) rows per distinct score) instead of joining items to the grid.
    """
    keyed, keys = _keyed(df, groups)
    thresholds = F.array(*[F.lit(float(t)) for t in grid])
    counts = score_counts(keyed, score, label, keys).withColumn(
        "reach", F.size(F.filter(thresholds, lambda t: t <= F.col("score")))
    )
    reached = (
        counts.where(F.col("reach") > 0)
        .select(*keys, "pos", "neg", F.explode(F.sequence(F.lit(1), F.col("reach"))).alias("k"))
        .groupBy(*keys, "k")
        .agg(F.sum("pos").alias("tp"), F.sum("neg").alias("fp"))
    )
    # Every group meets the whole fixed grid: a bounded explode, not a join.
    base = counts.groupBy(*keys).agg(F.sum("pos").alias("P")).select(
        *keys, "P", F.posexplode(thresholds).alias("k", "threshold")
    ).withColumn("k", F.col("k") + F.lit(1))
    joined = base.join(reached, on=[*keys, "k"], how="left")
    tp = F.coalesce(F.col("tp"), F.lit(0))
    fp = F.coalesce(F.col("fp"), F.lit(0))
    fn = F.col("P") - tp
    return _unkeyed(joined.select(*keys, "threshold", f1_from_counts(tp, fp, fn).alias("f1")), groups)


def best_threshold(
    df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = (), fallback: float = 0.5
) -> DataFrame:
    """The candidate with the largest F1, the lowest on ties; ``fallback`` and 0 when every F1 is 0."""
    per = threshold_f1(df, score, label, groups)
    best = per.groupBy(*groups).agg(
        F.min_by(F.struct("threshold", "f1"), F.struct(-F.col("f1"), F.col("threshold"))).alias("b"),
        F.max("f1").alias("top"),
    )
    return best.select(
        *groups,
        F.when(F.col("top") > 0, F.col("b.threshold")).otherwise(F.lit(float(fallback))).alias("threshold"),
        F.when(F.col("top") > 0, F.col("b.f1")).otherwise(F.lit(0.0)).alias("f1"),
    )


def rounded_metrics(
    df: DataFrame, score: str = SCORE, label: str = LABEL, groups: Sequence[str] = (), cutoff: float = 0.5
) -> DataFrame:
    """ROC-AUC, average precision and F1 (class 1 when score > cutoff), rounded half-even to 4 places."""
    keyed, keys = _keyed(df, groups)
    auc = roc_auc(keyed, score, label, keys).select(*keys, "roc_auc")
    ap = average_precision(keyed, score, label, keys)
    f1 = decision_counts(keyed, (F.col(score) > F.lit(cutoff)).cast("int"), label, keys).select(*keys, "f1")
    out = auc.join(ap, keys).join(f1, keys)
    return _unkeyed(
        out.select(
            *keys,
            C.round_half_even(F.col("roc_auc"), 4).alias("roc_auc"),
            C.round_half_even(F.col("average_precision"), 4).alias("average_precision"),
            C.round_half_even(F.col("f1"), 4).alias("f1"),
        ),
        groups,
    )
