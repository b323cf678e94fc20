"""Re-scoring roster providers as their claims stream in.

A provider's score is a monotone function of its running reimbursed total.
The running total lives in Spark's state store, keyed by provider
(``applyInPandasWithState``); each micro-batch brings only that provider's
new records, ordered by arrival. When the class first turns to 1, the
record's arrival time is kept as ``flagged_at`` and an alert row is emitted.
Records arriving at the same instant count together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ..sources.batches import BatchTable

SCORE_SCHEMA = (
    "Provider string, amount_sum long, Probability double, Predicted_Class int, "
    "flagged_at timestamp, newly_flagged boolean"
)
STATE_SCHEMA = "amount_sum long, flagged_at timestamp"


def running_scorer(probability: Callable[[np.ndarray], np.ndarray], threshold: float):
    """The per-provider state update: running total, score, first time flagged."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        total, flagged_at = state.get if state.exists else (0, None)
        rows = pd.concat(list(batches), ignore_index=True)
        per_instant = rows.groupby("ReceivedAt", sort=True)["InscClaimAmtReimbursed"].sum(min_count=0)
        running = total + per_instant.cumsum().to_numpy(dtype="int64")
        newly = False
        if flagged_at is None:
            hit = np.nonzero(probability(running.astype("float64")) >= threshold)[0]
            if hit.size:
                flagged_at = per_instant.index[hit[0]].to_pydatetime()
                newly = True
        total = int(running[-1]) if running.size else int(total)
        state.update((total, flagged_at))
        p = float(probability(np.array([float(total)]))[0])
        yield pd.DataFrame(
            {
                "Provider": [key[0]],
                "amount_sum": [total],
                "Probability": [p],
                "Predicted_Class": [int(p >= threshold)],
                "flagged_at": [flagged_at],
                "newly_flagged": [newly],
            }
        )

    return step


class StreamingRiskScores:
    """Current score per roster provider plus the alerts raised so far.

    Each micro-batch appends the providers whose score changed to a score
    log and the newly flagged ones to an alert log (see ``BatchTable``), so a
    batch costs its own size; the current score is a provider's row from its
    latest batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        roster: DataFrame,
        probability: Callable[[np.ndarray], np.ndarray],
        threshold: float,
    ):
        self.spark = spark
        self.score_log = BatchTable(spark, f"{path}/scores")
        self.alert_log = BatchTable(spark, f"{path}/alerts")
        self.roster = roster.select("Provider").distinct()
        self.probability = probability
        self.threshold = threshold

    def scored(self, records: DataFrame) -> DataFrame:
        """The streaming state update over roster providers' records."""
        mine = records.join(self.roster, "Provider", "left_semi").select("Provider", "ReceivedAt", "InscClaimAmtReimbursed")
        return mine.groupBy("Provider").applyInPandasWithState(
            running_scorer(self.probability, self.threshold),
            SCORE_SCHEMA,
            STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )

    def _merge(self, batch: DataFrame, batch_id: int) -> None:
        self.alert_log.append(batch.where(F.col("newly_flagged")), batch_id)
        self.score_log.append(batch, batch_id)

    def start(self, records: DataFrame, checkpoint: str, trigger_once: bool = False) -> StreamingQuery:
        writer = self.scored(records).writeStream.foreachBatch(self._merge).option("checkpointLocation", checkpoint)
        if trigger_once:
            writer = writer.trigger(availableNow=True)
        return writer.outputMode("update").start()

    def alerts(self) -> DataFrame:
        return self.alert_log.read(SCORE_SCHEMA).select("Provider", "flagged_at", "Probability")

    def final_scores(self) -> DataFrame:
        """Every roster provider: Probability, Predicted_Class and flagged_at (NULL if never)."""
        base = float(self.probability(np.array([0.0]))[0])
        log = self.score_log.read(SCORE_SCHEMA)
        cols = [c for c in log.columns if c not in ("Provider", "batch")]
        latest = log.groupBy("Provider").agg(F.max_by(F.struct(*cols), F.col("batch")).alias("_s")).select(
            "Provider", "_s.*"
        )
        joined = self.roster.join(latest, "Provider", "left")
        return joined.select(
            "Provider",
            F.coalesce(F.col("Probability"), F.lit(base)).alias("Probability"),
            F.coalesce(F.col("Predicted_Class"), F.lit(int(base >= self.threshold))).cast("int").alias("Predicted_Class"),
            "flagged_at",
        )
