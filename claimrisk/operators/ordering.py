"""Positions and running sums over an ordering, without a single-task window.

A window ordered over a whole table (or over a two-valued label) runs in one
or two tasks. These helpers instead take a *bucket* column that is monotone
in the ordering (a hash prefix, an approximate-quantile bin):

1. total each (partition, bucket),
2. turn the totals into offsets with a window over that small table,
3. join the offsets back (broadcast: at most partitions x buckets rows),
4. finish with a window partitioned by (partition, bucket).

The result equals the plain window's, and the work is spread over buckets.
Partition columns must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of hash-prefix buckets used for random orders (12 bits of a 32-bit draw).
HASH_BUCKET_BITS = 12


def hash_bucket(draw: Column, bits: int = HASH_BUCKET_BITS) -> Column:
    """Bucket of a 32-bit draw: its top ``bits`` bits, monotone in the draw."""
    return F.shiftright(draw, 32 - bits)


def running_sums(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[Column],
    value_cols: Sequence[str],
    prefix: str = "cum_",
) -> DataFrame:
    """Inclusive running sums of ``value_cols`` along ``order_cols``.

    ``bucket`` must be non-decreasing along the ordering within a partition.
    Rows that tie on every order column are still summed one at a time, so
    break ties in ``order_cols`` when the result must be repeatable.
    """
    parts = list(partition_cols)
    tagged = df.withColumn("_bucket", bucket)
    totals = tagged.groupBy(*parts, "_bucket").agg(
        *[F.sum(v).alias(f"_tot_{v}") for v in value_cols]
    )
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *parts,
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in value_cols],
    )
    joined = tagged.join(F.broadcast(offsets), on=[*parts, "_bucket"], how="inner")
    upto = (
        Window.partitionBy(*parts, "_bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.select(
        *df.columns,
        *[(F.col(f"_off_{v}") + F.sum(v).over(upto)).alias(f"{prefix}{v}") for v in value_cols],
    )


def positions(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[Column],
    name: str = "position",
) -> DataFrame:
    """0-based position of each row within its partition along ``order_cols``."""
    ones = df.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = running_sums(ones, partition_cols, bucket, order_cols, ["_one"], prefix="_cum")
    return ranked.withColumn(name, F.col("_cum_one") - F.lit(1)).drop("_one", "_cum_one")


def running_max_before(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket: Column,
    order_col: str,
    value_col: str,
    name: str = "max_before",
) -> DataFrame:
    """Largest ``value_col`` over rows whose ``order_col`` is strictly smaller.

    Rows that tie on ``order_col`` do not see each other. Computed like
    ``running_sums``: bucket maxima, their running maximum over the small
    bucket table, then a window inside each bucket over distinct order values.
    """
    parts = list(partition_cols)
    per_value = df.groupBy(*parts, order_col).agg(F.max(value_col).alias("_m")).withColumn("_bucket", bucket)
    totals = per_value.groupBy(*parts, "_bucket").agg(F.max("_m").alias("_bm"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket", F.max("_bm").over(before).alias("_off"))
    inside = (
        Window.partitionBy(*parts, "_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    )
    prior = per_value.join(F.broadcast(offsets), on=[*parts, "_bucket"], how="inner").select(
        *parts, order_col, F.greatest(F.col("_off"), F.max("_m").over(inside)).alias(name)
    )
    return df.join(prior, on=[*parts, order_col], how="left")
