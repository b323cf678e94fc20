"""Exploration of the labelled provider table: balance, summaries, shape,
collinearity, box-plot and density numbers.

Inputs are provider-level tables (one row per provider and label row). Every
statistic is an aggregation; only feature names and the drop decision are
small enough to reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions import columns as C
from .features import with_inpatient_ratio
from .stats import approx_quantiles, exact_quantiles

LABEL = "PotentialFraud"

# Metrics summarised per class and drawn as box plots.
CLASS_METRICS = ["mean_reimbursement", "total_claims", "inpatient_ratio", "unique_patients"]
# Metrics compared by median on the overview page.
MEDIAN_METRICS = ["mean_reimbursement", "total_claims", "unique_patients"]

CORRELATION_CUTOFF = 0.85


def exploration_features() -> list[str]:
    """The 18 exploration features in order: the 17 table columns, then inpatient_ratio."""
    return schemas.feature_columns("exploration") + ["inpatient_ratio"]


def long_metrics(df: DataFrame, metrics: Sequence[str], label: str = LABEL) -> DataFrame:
    """(label, metric, value) for rows with a non-NULL label."""
    stack = ", ".join(f"'{m}', CAST({m} AS DOUBLE)" for m in metrics)
    return (
        df.where(F.col(label).isNotNull())
        .selectExpr(f"CAST({label} AS INT) AS label", f"stack({len(metrics)}, {stack}) AS (metric, value)")
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: position, table rows, table columns and NULL count."""
    cols = df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
    )
    stack = ", ".join(
        f"'{c.replace(chr(39), chr(39) * 2)}', {i + 1}, _n{i}" for i, c in enumerate(cols)
    )
    return counts.selectExpr(
        f"stack({len(cols)}, {stack}) AS (column, position, nulls)", "_rows AS rows"
    ).select(
        "column",
        F.col("position").cast("int"),
        "rows",
        F.lit(len(cols)).cast("int").alias("columns"),
        F.col("nulls").cast("bigint"),
    )


def class_distribution(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Rows per class 0 and 1 (0 when absent) and the fraud share of labelled rows."""
    y = F.col(label)
    totals = df.agg(
        F.count_if(y == 0).alias("r0"),
        F.count_if(y == 1).alias("r1"),
        (F.avg(y.cast("double")) * F.lit(100.0)).alias("fraud_pct"),
    )
    return totals.selectExpr("stack(2, 0, r0, 1, r1) AS (label, rows)", "fraud_pct").select(
        F.col("label").cast("int"), F.col("rows").cast("bigint"), "fraud_pct"
    )


def summary_by_class(df: DataFrame, metrics: Sequence[str] = CLASS_METRICS, label: str = LABEL) -> DataFrame:
    """Mean, median and sample std per (label, metric), rounded half-even to 2 places."""
    long = long_metrics(with_inpatient_ratio(df), metrics, label)
    moments = long.groupBy("label", "metric").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std")
    )
    medians = exact_quantiles(long, ["label", "metric"], "value", {"median": 0.5}).drop("n")
    out = moments.join(medians, on=["label", "metric"], how="left")
    return out.select(
        "label",
        "metric",
        C.round_half_even(F.col("mean"), 2).alias("mean"),
        C.round_half_even(F.col("median"), 2).alias("median"),
        C.round_half_even(F.col("std"), 2).alias("std"),
    )


def medians_by_class(
    df: DataFrame, metrics: Sequence[str] = MEDIAN_METRICS, label: str = LABEL, exact: bool = True
) -> DataFrame:
    """Median of each metric for 'Fraudulent' and 'Normal' providers."""
    long = long_metrics(with_inpatient_ratio(df), metrics, label)
    if exact:
        med = exact_quantiles(long, ["label", "metric"], "value", {"median": 0.5})
    else:
        med = approx_quantiles(long, ["label", "metric"], "value", {"median": 0.5})
    present = long.select("label").distinct()
    wide = med.groupBy("label").pivot("metric", list(metrics)).agg(F.first("median"))
    wide = present.join(wide, on="label", how="left")
    return wide.select(
        C.decode_label("label").alias("fraud_label"), *[F.col(m).cast("double").alias(m) for m in metrics]
    )


def overview_kpis(df: DataFrame, roster: DataFrame, label: str = LABEL) -> DataFrame:
    """Providers in the table, providers labelled fraud, their share of all rows, roster size.

    The two inputs are stacked and counted in one aggregation (no join).
    """
    stacked = df.select(F.lit(True).alias("_feature"), F.col(label).alias("_label")).unionByName(
        roster.select(F.lit(False).alias("_feature"), F.lit(None).cast("int").alias("_label"))
    )
    totals = stacked.agg(
        F.count_if(F.col("_feature")).alias("providers"),
        F.count_if(F.col("_feature") & (F.col("_label") == 1)).alias("fraud_labelled"),
        F.count_if(~F.col("_feature")).alias("roster_size"),
    )
    return totals.select(
        "providers",
        "fraud_labelled",
        (F.try_divide(F.col("fraud_labelled") * F.lit(100.0), F.col("providers"))).alias("fraud_pct"),
        "roster_size",
    )


def correlation_matrix(df: DataFrame, features: Sequence[str] | None = None) -> DataFrame:
    """Absolute Pearson correlation of every feature pair over pairwise-complete rows.

    Each row is expanded to its feature pairs and the co-moments are
    aggregated per pair; partial aggregation leaves at most one row per pair
    and task before the shuffle, and the three aggregates stay in generated
    code. NULL when a pair has fewer than two complete rows or a constant side.
    """
    feats = list(features or exploration_features())
    if "inpatient_ratio" in feats:
        df = with_inpatient_ratio(df)
    pairs = [(i, j) for i in range(len(feats)) for j in range(i + 1, len(feats))]
    values = F.array(*[F.col(c).cast("double") for c in feats])
    pair_list = F.array(*[F.struct(F.lit(i).alias("a"), F.lit(j).alias("b")) for i, j in pairs])
    long = df.select(values.alias("v")).select(F.explode(pair_list).alias("p"), "v").select(
        F.col("p.a").alias("a"),
        F.col("p.b").alias("b"),
        F.element_at("v", F.col("p.a") + F.lit(1)).alias("x"),
        F.element_at("v", F.col("p.b") + F.lit(1)).alias("y"),
    )
    moments = long.groupBy("a", "b").agg(
        F.regr_sxy("y", "x").alias("sxy"), F.regr_sxx("y", "x").alias("sxx"), F.regr_syy("y", "x").alias("syy")
    )
    names = F.array(*[F.lit(c) for c in feats])
    return moments.select(
        F.element_at(names, F.col("a") + F.lit(1)).alias("feature_a"),
        F.element_at(names, F.col("b") + F.lit(1)).alias("feature_b"),
        (F.col("a") + F.lit(1)).cast("int").alias("position_a"),
        (F.col("b") + F.lit(1)).cast("int").alias("position_b"),
        F.abs(F.try_divide(F.col("sxy"), F.sqrt(F.col("sxx") * F.col("syy")))).alias("corr"),
    )


def collinear_selection(correlations: DataFrame, features: Sequence[str], cutoff: float = CORRELATION_CUTOFF) -> DataFrame:
    """Keep a feature unless some earlier feature correlates above ``cutoff`` with it.

    The earlier feature counts even when it is itself dropped; NULL
    correlations never drop.
    """
    spark = correlations.sparkSession
    names = spark.createDataFrame(
        [(f, i + 1) for i, f in enumerate(features)], "feature string, position int"
    )
    dropped = (
        correlations.where(F.col("corr") > F.lit(cutoff))
        .select(F.col("feature_b").alias("feature"))
        .distinct()
        .withColumn("_dropped", F.lit(True))
    )
    return names.join(dropped, on="feature", how="left").select(
        "feature", "position", F.col("_dropped").isNull().alias("kept")
    )


@dataclass
class FeatureSelection:
    """What exploration hands to training."""

    selection: DataFrame  # feature, position, kept
    class_balance: DataFrame
    summary: DataFrame
    matrix: DataFrame  # Provider, kept features (NULL as 0), label


def select_features(df: DataFrame, label: str = LABEL, cutoff: float = CORRELATION_CUTOFF) -> FeatureSelection:
    """Collinearity pruning over the 18 exploration features, with its reports.

    Only the kept feature names reach the driver, to build the matrix.
    """
    df = with_inpatient_ratio(df)
    feats = exploration_features()
    selection = collinear_selection(correlation_matrix(df, feats), feats, cutoff)
    kept = [r["feature"] for r in selection.where("kept").orderBy("position").collect()]
    matrix = df.select(
        "Provider",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in kept],
        F.col(label).alias("label"),
    )
    return FeatureSelection(
        selection=selection,
        class_balance=class_distribution(df, label),
        summary=summary_by_class(df, label=label),
        matrix=matrix,
    )


def box_stats(df: DataFrame, metrics: Sequence[str] = CLASS_METRICS, label: str = LABEL) -> DataFrame:
    """Quartiles, whiskers (last values inside 1.5 IQR) and outlier counts per class and metric."""
    long = long_metrics(with_inpatient_ratio(df), metrics, label).where(F.col("value").isNotNull())
    quart = exact_quantiles(long, ["label", "metric"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = quart.select(
        "label",
        "metric",
        "n",
        "q1",
        "median",
        "q3",
        (F.col("q1") - F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("lo_fence"),
        (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("hi_fence"),
    )
    # One fence row per (label, metric): a bounded broadcast.
    marked = long.join(F.broadcast(fences.select("label", "metric", "lo_fence", "hi_fence")), ["label", "metric"])
    v = F.col("value")
    whiskers = marked.groupBy("label", "metric").agg(
        F.min(F.when(v >= F.col("lo_fence"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("hi_fence"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("lo_fence")) | (v > F.col("hi_fence"))).alias("outliers"),
    )
    return fences.join(whiskers, ["label", "metric"]).select(
        F.col("label").cast("int"),
        "metric",
        F.col("n").cast("bigint"),
        "q1",
        "median",
        "q3",
        "lower_whisker",
        "upper_whisker",
        F.col("outliers").cast("bigint"),
    )


def approx_box_stats(df: DataFrame, metrics: Sequence[str] = CLASS_METRICS, label: str = LABEL) -> DataFrame:
    """Quartiles per class and metric from bounded-memory sketches (rank error <= n / 10000)."""
    long = long_metrics(with_inpatient_ratio(df), metrics, label)
    q = approx_quantiles(long, ["label", "metric"], "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.select(F.col("label").cast("int"), "metric", F.col("n").cast("bigint"), "q1", "median", "q3")


DENSITY_GRID_POINTS = 200


def density_by_class(
    df: DataFrame, metric: str = "total_claims", label: str = LABEL, points: int = DENSITY_GRID_POINTS
) -> DataFrame:
    """Gaussian kernel density of a metric per class on an evenly spaced grid.

    Bandwidth ``1.059 * min(std, IQR / 1.349) * n^(-1/5)`` (the sample std
    alone when that is 0); a class with n < 2 or zero bandwidth gives no rows.
    Values are collapsed to (value, count) first, and each distinct value
    meets the fixed grid through a bounded ``explode``.
    """
    long = long_metrics(df, [metric], label).where(F.col("value").isNotNull())
    quart = exact_quantiles(long, ["label"], "value", {"q1": 0.25, "q3": 0.75})
    moments = long.groupBy("label").agg(
        F.stddev_samp("value").alias("std"), F.min("value").alias("vmin"), F.max("value").alias("vmax")
    )
    iqr = F.col("q3") - F.col("q1")
    h0 = F.lit(1.059) * F.least(F.col("std"), iqr / F.lit(1.349)) * F.pow(F.col("n").cast("double"), F.lit(-0.2))
    params = quart.join(moments, "label").select(
        "label", "n", "std", "vmin", "vmax", F.when(h0 == 0, F.col("std")).otherwise(h0).alias("h")
    ).where((F.col("n") >= 2) & (F.col("h") > 0))
    grid = params.select(
        "label",
        "n",
        "h",
        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"),
        (F.col("vmin") - F.lit(3.0) * F.col("h")).alias("lo"),
        (F.col("vmax") + F.lit(3.0) * F.col("h")).alias("hi"),
    ).select(
        "label",
        "n",
        "h",
        F.col("grid_index").cast("int"),
        (F.col("lo") + F.col("grid_index") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))).alias("value"),
    )
    counts = long.groupBy("label", F.col("value").alias("x")).agg(F.count(F.lit(1)).alias("w"))
    # The grid has points x classes rows; every distinct value meets its class's grid.
    pairs = counts.join(F.broadcast(grid), "label")
    z = (F.col("value") - F.col("x")) / F.col("h")
    kernel = F.exp(-(z * z) / F.lit(2.0)) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    return pairs.groupBy("label", "grid_index", "value").agg(
        (F.sum(F.col("w") * kernel) / F.first("n")).alias("density")
    ).select(F.col("label").cast("int"), "grid_index", "value", "density")
