"""Tables that grow by one parquet partition per batch.

A batch is written as ``batch=N`` under the table's folder. Spark moves a
partition into place only when it is complete, so a batch is there as a whole
or not at all, and a batch that is already there is left as it is: a replayed
batch changes nothing. Nothing is ever rewritten or deleted.

A table may also be split into buckets by a hash of its key. A batch then holds
new contents for just the buckets that it changes, and the current table is
every bucket's newest contents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class BatchTable:
    def __init__(self, spark: SparkSession, path: str, key: Sequence[str] = (), buckets: int = 64):
        """``key`` names the columns whose hash gives a row's bucket, one of ``buckets``; without it there are none."""
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.buckets = buckets

    def has(self, batch: int) -> bool:
        try:
            self.spark.read.parquet(f"{self.path}/batch={batch}")
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return False
            raise
        return True

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.key), F.lit(self.buckets)).cast("int")

    def changed_buckets(self, rows: DataFrame) -> list[int]:
        """Buckets that ``rows`` fall into (at most ``buckets`` numbers)."""
        return [r[0] for r in rows.select(self.bucket()).distinct().collect()]

    def append(self, rows: DataFrame, batch: int, placed: bool = False) -> bool:
        """Write one batch; False if it was there already.

        ``placed`` rows have their ``bucket`` and lie together by it.
        """
        if self.has(batch):
            return False
        parts = ["batch"]
        tagged = rows.withColumn("batch", F.lit(batch).cast("long"))
        if self.key:
            parts.append("bucket")
            if not placed:
                tagged = tagged.withColumn("bucket", self.bucket()).repartition("bucket")
        writer = tagged.write.partitionBy(*parts).mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path)
        return True

    def read(self, schema: T.StructType | str, buckets: Sequence[int] | None = None) -> DataFrame:
        """All rows with their ``batch``; with ``buckets``, only those partitions are read."""
        known = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        parts = [T.StructField("batch", T.LongType())] + ([T.StructField("bucket", T.IntegerType())] if self.key else [])
        full = T.StructType(known.fields + parts)
        try:
            rows = self.spark.read.schema(full).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            rows = self.spark.createDataFrame([], full)
        return rows if buckets is None else rows.where(F.col("bucket").isin(list(buckets)))

    def current(self, schema: T.StructType | str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Each bucket's newest contents."""
        rows = self.read(schema, buckets)
        # One row per bucket, found from the partitions alone.
        newest = rows.groupBy("bucket").agg(F.max("batch").alias("batch"))
        return rows.join(F.broadcast(newest), ["bucket", "batch"], "left_semi").drop("bucket", "batch")
