"""Monthly claim totals from the arrival stream with a 30-day lateness rule.

A record is dropped when its event time (claim end, midnight UTC) lies more
than 30 days before the latest event time among records received strictly
earlier - the rule a windowed stream with a 30-day watermark applies, here
per record rather than per micro-batch, so the totals do not depend on how
the stream is cut into batches. Records received at the same instant never
drop each other.

The clock (latest arrival, latest event time overall and before that
arrival) is three numbers carried from batch to batch; within a batch the
running maximum is computed with bucket offsets, not a single-task window.
Totals are additive, so each batch appends its own totals and clock to two
logs and the monthly table is their sum when read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.ordering import running_max_before
from ..sources.batches import BatchTable

TOTALS_SCHEMA = "source string, month date, accepted_rows long, accepted_amount long, dropped_rows long"
CLOCK_SCHEMA = "last_received timestamp, max_event date, max_event_before_last date"


class MonthlyWatermarkTotals:
    def __init__(self, spark: SparkSession, path: str, delay_days: int = 30):
        self.spark = spark
        self.totals_log = BatchTable(spark, f"{path}/totals")
        self.clock_log = BatchTable(spark, f"{path}/clock")
        self.delay_days = delay_days

    def _clock_before(self, batch_id: int):
        rows = (
            self.clock_log.read(CLOCK_SCHEMA)
            .where(F.col("batch") < batch_id)
            .orderBy(F.col("batch").desc())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        if self.totals_log.has(batch_id):
            return
        clock = self._clock_before(batch_id)
        rows = batch.select(
            "source", "ReceivedAt", F.col("ClaimEndDt").alias("event"), F.col("InscClaimAmtReimbursed").alias("amount")
        )
        day = F.floor(F.unix_seconds("ReceivedAt") / F.lit(86400))
        seen = running_max_before(rows, [], day, "ReceivedAt", "event", "max_before")
        if clock is not None:
            carried = F.when(F.col("ReceivedAt") > F.lit(clock["last_received"]), F.lit(clock["max_event"])).otherwise(
                F.lit(clock["max_event_before_last"])
            )
            earlier = F.greatest(F.col("max_before"), carried)
        else:
            earlier = F.col("max_before")
        dropped = F.coalesce(F.datediff(earlier, F.col("event")) > F.lit(self.delay_days), F.lit(False))
        marked = seen.withColumn("dropped", dropped).withColumn("month", F.trunc("event", "month"))
        batch_totals = marked.groupBy("source", "month").agg(
            F.count_if(~F.col("dropped")).alias("accepted_rows"),
            F.coalesce(F.sum(F.when(~F.col("dropped"), F.col("amount"))), F.lit(0)).alias("accepted_amount"),
            F.count_if(F.col("dropped")).alias("dropped_rows"),
        )
        # The clock goes first: a retry recomputes from the clock before this batch.
        self.clock_log.append(self._advance(rows, clock), batch_id)
        self.totals_log.append(batch_totals, batch_id)

    def _advance(self, rows: DataFrame, clock) -> DataFrame:
        last = rows.agg(F.max("ReceivedAt")).first()[0]
        if last is None:
            values = (clock["last_received"], clock["max_event"], clock["max_event_before_last"]) if clock else (None, None, None)
            return self.spark.createDataFrame([values], CLOCK_SCHEMA)
        stats = rows.agg(
            F.max("event").alias("all"), F.max(F.when(F.col("ReceivedAt") < F.lit(last), F.col("event"))).alias("before")
        ).first()
        if clock is None:
            values = (last, stats["all"], stats["before"])
        else:
            prior = clock["max_event"] if clock["last_received"] < last else clock["max_event_before_last"]
            values = (last, _max(clock["max_event"], stats["all"]), _max(prior, stats["before"]))
        return self.spark.createDataFrame([values], CLOCK_SCHEMA)

    def start(self, records: DataFrame, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
        writer = records.writeStream.foreachBatch(self._merge).option("checkpointLocation", checkpoint)
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def totals(self) -> DataFrame:
        log = self.totals_log.read(TOTALS_SCHEMA)
        return log.groupBy("source", "month").agg(
            *[F.sum(c).cast("long").alias(c) for c in ("accepted_rows", "accepted_amount", "dropped_rows")]
        )


def _max(a, b):
    if a is None:
        return b
    if b is None:
        return a
    return max(a, b)
