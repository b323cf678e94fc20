"""How close providers are to known fraud through chains of shared physicians."""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .claims import union_claims
from .features import physician_long

# Each step shrinks the error to less than half.
STEPS = 32


def _walk(edges: DataFrame, state: DataFrame, columns: list[str]) -> DataFrame:
    """Where amounts at providers end up after a step to one of their physicians and on to one of theirs."""
    leaving = edges.join(state.select("Provider", *columns), "Provider")
    met = leaving.groupBy("physician").agg(*[F.sum(F.col(c) / F.col("physicians")).alias(c) for c in columns])
    arriving = edges.join(met, "physician")
    return arriving.groupBy("Provider").agg(*[F.sum(F.col(c) / F.col("providers")).alias(f"{c}_next") for c in columns])


def fraud_network_proximity(inpatient: DataFrame, outpatient: DataFrame, labels: DataFrame, restart: float = 0.15) -> DataFrame:
    """Share of a random walk's steps at each provider if it starts at known fraud, against starts anywhere.

    From a provider the walk goes to one of its physicians and on to one of
    that physician's providers, and with probability ``restart`` back to a
    start. ``visits`` is for starts at fraudulent providers, ``baseline`` for
    starts at all, ``proximity`` their ratio: 0 without any chain to known
    fraud. Providers without a physician are left out. Without known fraud,
    visits and proximity are null.

    The shares solve a linear system whose eigenvalues lie between ``restart``
    and 1, so Chebyshev's iteration needs a fifth of the steps that following
    the walk would take. Each step joins the distinct (provider, physician)
    pairs twice and stores one row per provider. Steps go on while chains from
    known fraud still reach new providers.
    """
    claims = union_claims(inpatient, outpatient).where(F.col("Provider").isNotNull())
    work = materialize(physician_long(claims).select("Provider", "physician").distinct(), "employment")
    sizes = work.groupBy("Provider").agg(F.count("*").alias("physicians"))
    places = work.groupBy("physician").agg(F.count("*").alias("providers"))
    edges = materialize(work.join(sizes, "Provider").join(places, "physician"), "employment-edges")
    fraudulent = labels.where(F.col("PotentialFraud") == "Yes").select("Provider").distinct().withColumn("known", F.lit(True))
    starts = materialize(sizes.join(fraudulent, "Provider", "left").select("Provider", F.coalesce("known", F.lit(False)).cast("double").alias("reached")), "walk-starts")
    n, n_known = starts.agg(F.count("*"), F.sum("reached")).first()

    middle, half = (1 + restart) / 2, (1 - restart) / 2
    state = starts
    for name, start in (("visits", F.col("reached") / max(n_known or 0, 1)), ("baseline", F.lit(1.0 / max(n, 1)))):
        rest = F.lit(restart) * start
        state = state.withColumns({name: F.lit(0.0), f"{name}_rest": rest, f"{name}_move": rest / middle})
    factor, step, before, reached = half / middle, 0, 0, 0
    while step < STEPS or reached > before:
        following = 1 / (2 * middle / half - factor)
        moved = state.join(_walk(edges, state, ["visits_move", "baseline_move", "reached"]), "Provider")
        columns = {"reached": (F.col("reached_next") > 0).cast("double")}
        for name in ("visits", "baseline"):
            move = F.col(f"{name}_move")
            rest = F.col(f"{name}_rest") - move + (1 - restart) * F.col(f"{name}_move_next")
            columns |= {name: F.col(name) + move, f"{name}_rest": rest, f"{name}_move": following * factor * move + 2 * following / half * rest}
        state = materialize(moved.select("Provider", *[c.alias(k) for k, c in columns.items()]), "walk")
        factor, step = following, step + 1
        if step >= STEPS - 1:
            before, reached = reached, state.agg(F.sum("reached")).first()[0] or 0
    # Rounding may take the smallest shares to 0 or below, but a chain leads there.
    visits = F.when(F.col("reached") > 0, F.greatest("visits", F.lit(sys.float_info.min))).otherwise(0.0)
    found = state.select("Provider", (visits if n_known else F.lit(None).cast("double")).alias("visits"), "baseline")
    return found.withColumn("proximity", F.col("visits") / F.col("baseline"))
