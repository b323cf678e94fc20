"""Exact and approximate order statistics per group.

``exact_quantiles`` never gathers a group's values into one task: values are
first collapsed to (group, value, count), binned by approximate quantiles of
the group, and ranked with bucket offsets (see ``ordering``). A value shared
by a third of the rows is one row after the collapse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordering import running_sums

# Bins per group used to spread the ranking work; the approximate quantiles
# that define them only balance the bins, they never change the result.
QUANTILE_BINS = 256


def value_counts(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """(group, value, weight) for the non-NULL values of each group."""
    return (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).cast("double").alias("value"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def binned_values(counts: DataFrame, groups: Sequence[str], *totals: Column, bins: int = QUANTILE_BINS) -> DataFrame:
    """``counts`` (one row per group and value) with ``_bin``, monotone in the value, and group totals."""
    cuts = [i / bins for i in range(1, bins)]
    edges = counts.groupBy(*groups).agg(F.percentile_approx("value", cuts, 10 * bins).alias("_edges"), *totals)
    binned = counts.join(edges, on=list(groups), how="inner")
    return binned.withColumn("_bin", F.size(F.filter("_edges", lambda e: e < F.col("value")))).drop("_edges")


def ranked_values(
    df: DataFrame, group_cols: Sequence[str], value_col: str, bins: int = QUANTILE_BINS
) -> DataFrame:
    """Distinct values per group with the 0-based rank range they cover.

    Columns: group columns, value, weight, first (rank of the first copy),
    last (rank of the last copy), n (non-NULL values in the group).
    """
    groups = list(group_cols)
    counts = value_counts(df, groups, value_col)
    binned = binned_values(counts, groups, F.sum("weight").alias("n"), bins=bins)
    ranked = running_sums(binned, groups, F.col("_bin"), [F.col("value")], ["weight"])
    return ranked.select(
        *groups,
        "value",
        "weight",
        (F.col("cum_weight") - F.col("weight")).alias("first"),
        (F.col("cum_weight") - F.lit(1)).alias("last"),
        "n",
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
) -> DataFrame:
    """Linearly interpolated quantiles (rank p * (n - 1)) of non-NULL values.

    One row per group that has at least one value, one column per entry of
    ``probs``, plus ``n``.
    """
    groups = list(group_cols)
    ranked = ranked_values(df, groups, value_col)
    sizes = ranked.select(*groups, "n").distinct()
    targets = sizes.select(
        *groups,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(name).alias("name"), F.lit(float(p)).alias("p"))
                    for name, p in probs.items()
                ]
            )
        ).alias("_t"),
    ).select(
        *groups,
        F.col("_t.name").alias("name"),
        (F.col("_t.p") * (F.col("n") - F.lit(1))).alias("pos"),
    ).select(
        *groups,
        "name",
        "pos",
        F.floor("pos").alias("lo"),
        F.ceil("pos").alias("hi"),
    )
    # Each target needs the values at ranks lo and hi: a range match on the
    # ranked values of its group (targets are few: groups x probabilities).
    at = ranked.join(F.broadcast(targets), on=groups, how="inner")
    picked = at.where(
        ((F.col("lo") >= F.col("first")) & (F.col("lo") <= F.col("last")))
        | ((F.col("hi") >= F.col("first")) & (F.col("hi") <= F.col("last")))
    ).groupBy(*groups, "name", "pos", "lo").agg(
        F.max(F.when((F.col("lo") >= F.col("first")) & (F.col("lo") <= F.col("last")), F.col("value"))).alias("v_lo"),
        F.max(F.when((F.col("hi") >= F.col("first")) & (F.col("hi") <= F.col("last")), F.col("value"))).alias("v_hi"),
    )
    quantile = F.col("v_lo") + (F.col("pos") - F.col("lo")) * (F.col("v_hi") - F.col("v_lo"))
    wide = picked.groupBy(*groups).pivot("name", list(probs)).agg(F.first(quantile))
    return wide.join(sizes, on=groups, how="inner")


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    accuracy: int = 10000,
) -> DataFrame:
    """Greenwald-Khanna quantiles: each is an actual value whose rank is within n / accuracy."""
    names = list(probs)
    agg = df.where(F.col(value_col).isNotNull()).groupBy(*group_cols).agg(
        F.percentile_approx(F.col(value_col).cast("double"), [probs[k] for k in names], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(*group_cols, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])
