"""Joins in which one key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot if it holds more than this part of all rows, so there are fewer hot keys than parts.
PARTS = 4096


def join_keys(rows: DataFrame, keys: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has one row per key and its number of rows as ``n``.

    Rows with a hot key stay where they are and meet their key by broadcast (of
    fewer than ``PARTS`` keys); the others are shuffled. Both inputs are read
    twice, so they should be stored tables. ``n`` is not returned.
    """
    limit = (keys.agg(F.sum("n")).first()[0] or 0) / PARTS
    hot = F.broadcast(keys.filter(F.col("n") > limit).drop("n"))
    cold = keys.filter(F.col("n") <= limit).drop("n")
    return rows.join(hot, on).unionByName(rows.join(hot.select(*on), on, "left_anti").join(cold, on))
