"""Streaming ingestion of claim records in arrival order.

The feed lands as files of claim records (both claim tables in one layout,
with a ``source`` column). Each job reads them with Structured Streaming and
a declared schema, and a ``foreachBatch`` sink folds every micro-batch into
a ``BatchTable`` under its batch id: after a restart, Spark replays an
unfinished batch from the checkpoint, and a batch that is already there is
skipped, so no row is lost or applied twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..operators import features as feature_ops
from ..operators import versions
from ..session import materialize
from ..sources.batches import BatchTable


def claim_record_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Claim records arriving as parquet files in ``folder``, oldest file first."""
    return (
        spark.readStream.schema(schemas.CLAIM_RECORDS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(folder)
    )


class ClaimIngest:
    """Keeps the current claims (latest version per claim) from the stream.

    Each micro-batch appends only its own latest row per claim to a change
    log, and records without a ClaimID to a quarantine log, so a batch costs
    its own size. The current table is the latest row per claim over all
    committed changes - the latest of the batches' latest rows is the latest
    of all rows. ``compact`` stores it, and later reads start from there.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.changes = BatchTable(spark, f"{path}/changes")
        self.held = BatchTable(spark, f"{path}/quarantine")
        self.snapshots = BatchTable(spark, f"{path}/snapshots")

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*schemas.CLAIM_RECORDS.fieldNames())
        self.held.append(batch.where(F.col("ClaimID").isNull()), batch_id)
        self.changes.append(versions.latest_versions(batch), batch_id)

    def start(self, records: DataFrame, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self._merge).option("checkpointLocation", checkpoint)
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def current(self) -> DataFrame:
        """Latest row per (source, ClaimID) over the newest snapshot and later changes."""
        names = schemas.CLAIM_RECORDS.fieldNames()
        changes = self.changes.read(schemas.CLAIM_RECORDS)
        snapshots = self.snapshots.read(schemas.CLAIM_RECORDS)
        done = snapshots.agg(F.max("batch")).first()[0]
        if done is not None:
            changes = snapshots.where(F.col("batch") == done).unionByName(changes.where(F.col("batch") > done))
        return versions.latest_versions(changes.select(*names, "batch"), priority=F.col("batch")).select(*names)

    def compact(self) -> None:
        """Store the current table as a snapshot that covers every batch so far."""
        last = self.changes.read(schemas.CLAIM_RECORDS).agg(F.max("batch")).first()[0]
        if last is not None:
            self.snapshots.append(self.current(), last)

    def quarantined(self) -> DataFrame:
        return self.held.read(schemas.CLAIM_RECORDS).drop("batch")


def _claims_from_records(records: DataFrame) -> DataFrame:
    """Claim records with a provider, flagged inpatient or not, pruned to rollup columns."""
    return records.where(F.col("Provider").isNotNull()).withColumn(
        "is_inpatient", (F.col("source") == "inpatient").cast("int")
    )


class QueryGroup:
    """Several streaming queries started together and awaited together."""

    def __init__(self, queries: list[StreamingQuery]):
        self.queries = queries

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


class StreamingProviderFeatures:
    """Keeps the provider feature table current as claim records stream in.

    Two streaming queries over the same records, each holding its state in
    Spark's state store and appending only what changed per micro-batch:

    * a per-provider aggregation of every claim's additive contribution
      (update mode: providers whose sums changed), and
    * ``dropDuplicates`` on (provider, kind, value), emitting each patient or
      physician the first time it appears with a provider, counted per batch.

    Neither rewrites earlier state, so a batch costs its own size; the
    feature table is assembled from the latest sums and the summed
    first sightings when read.
    """

    def __init__(self, spark: SparkSession, path: str, beneficiaries: DataFrame):
        self.spark = spark
        # Stored once; every micro-batch joins it.
        self.patients = materialize(feature_ops.patient_totals(beneficiaries), "patient_totals")
        self.sums = BatchTable(spark, f"{path}/sums")
        self.sightings = BatchTable(spark, f"{path}/sightings")

    def _sums(self, batch: DataFrame, batch_id: int) -> None:
        self.sums.append(batch, batch_id)

    def _sightings(self, batch: DataFrame, batch_id: int) -> None:
        self.sightings.append(batch.groupBy("Provider", "kind").agg(F.count(F.lit(1)).alias("n")), batch_id)

    def start(self, records: DataFrame, checkpoint: str, trigger_once: bool = False) -> QueryGroup:
        claims = _claims_from_records(records)
        sums = feature_ops.claim_contributions(claims, self.patients).groupBy("Provider").agg(
            *[F.sum(c).alias(c) for c in feature_ops.SUM_COLUMNS], F.max("amount_max").alias("amount_max")
        )
        firsts = feature_ops.first_sightings(claims).dropDuplicates(["Provider", "kind", "value"])
        writers = [
            sums.writeStream.outputMode("update").foreachBatch(self._sums).option("checkpointLocation", f"{checkpoint}/sums"),
            firsts.writeStream.outputMode("append").foreachBatch(self._sightings).option(
                "checkpointLocation", f"{checkpoint}/sightings"
            ),
        ]
        if trigger_once:
            writers = [w.trigger(availableNow=True) for w in writers]
        return QueryGroup([w.start() for w in writers])

    def features(self) -> DataFrame:
        """The scoring feature table as of the last committed micro-batch."""
        return feature_ops.features_from_logs(self.sums.read(feature_ops.SUMS_SCHEMA), self.sightings.read(feature_ops.SIGHTINGS_SCHEMA))
