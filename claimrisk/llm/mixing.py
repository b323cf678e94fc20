"""Mix sources to target weights in equal blocks of words.

Sources get target sizes by weight, blocks by highest quotients (the
Sainte-Lague method), first per source and then per shard of a source. Each
shard then fills its quota with the first blocks of its documents in a seeded
order, starting over when it needs more than it has. Documents stay whole but
for at most one in each shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def _row_key() -> Column:
    """The same for exact copies under one id, or without any, and only for them."""
    parts = ["doc_id", "source", "text"]
    # The hash passes over nulls, so it also gets which parts are null.
    return F.xxhash64(*parts, *[F.col(c).isNull() for c in parts])


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """One row per source: its words, weight and target.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    words; the excess goes to the others by weight. The windows here run over
    one row per source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy(F.lit(0))
    fuller = Window.orderBy("full_at", "source_no").rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs"))
        .withColumn("source_no", F.row_number().over(ordered))
        .withColumn("weight", F.element_at(turn, (F.col("source_no") - 1) % len(weights) + 1))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    # The share per unit of weight if all sources that fill up earlier are full.
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(fuller), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0.0))
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return (
        sources.withColumn("level", left / open_weight)
        .withColumn("target", F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))))
        .select("source", "source_no", "source_size", "source_docs", "weight", "target")
    )


def award_blocks(members: DataFrame, group: str, member: str, weight: str, blocks: str) -> DataFrame:
    """Share each group's ``blocks`` among its members by highest quotients.

    A member's j-th block has the quotient weight / (2j - 1); the highest win,
    ties by member. Blocks that a member wins in any case are given at once,
    so only about two candidates per member are ranked. Adds ``awarded``.
    """
    whole = Window.partitionBy(group)
    count, total = F.count("*").over(whole), F.sum(weight).over(whole)
    part = F.when(F.col("_total") > 0, F.col(weight) / F.col("_total")).otherwise(F.lit(0.0))
    sure = F.floor(F.greatest(part * (F.col(blocks) - F.col("_count") / 2) + 0.5, F.lit(0.0)))
    highest = F.ceil(part * (F.col(blocks) + F.col("_count") / 2) + 0.5)
    ranked = Window.partitionBy(group).orderBy(F.col("_quotient").desc(), F.col(member))
    return (
        members.withColumn("_count", count)
        .withColumn("_total", total.cast("double"))
        .withColumn("_sure", sure.cast("long"))
        .withColumn("_open", F.col(blocks) - F.sum("_sure").over(whole))
        .withColumn("_j", F.explode(F.sequence(F.col("_sure") + 1, F.greatest(highest.cast("long"), F.col("_sure") + 1))))
        .withColumn("_quotient", F.col(weight) / (2 * F.col("_j") - 1))
        .withColumn("_won", (F.row_number().over(ranked) <= F.col("_open")) & (F.col(weight) > 0))
        .groupBy(*members.columns)
        .agg((F.first("_sure") + F.count_if("_won")).alias("awarded"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 16,
    shard_words: int = 1_000_000,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document a mix of all sources takes.

    Needs ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Returns doc_id, source, size, source_size, target, taken, and row_key, which
    tells rows apart that share an id or have none. A null or blank
    text has size 0 and gives nothing; a null source is a source of its own,
    the last; repeated rows count each time; an empty table gives no rows.
    ``taken`` counts repeats and is at most ``most`` times the size.
    """
    sizes = materialize(
        documents.select(
            "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), _row_key().alias("row_key")
        ),
        "mixing-sizes",
    )
    everything = Window.partitionBy(F.lit(0))
    sources = source_targets(sizes, weights, share, most).withColumns(
        {"_all": F.lit(0), "_blocks": F.round(F.sum("target").over(everything) / block_words).cast("long")}
    )
    quotas = award_blocks(sources, "_all", "source_no", "target", "_blocks").select(
        "source", "source_no", "source_size", "target",
        F.col("awarded").alias("source_blocks"),
        F.ceil((F.col("source_size") + F.col("source_docs")) / shard_words).alias("shards"),
    )
    quotas = materialize(quotas, "mixing-quotas")

    def draw(*salt: Column) -> Column:
        """Random number of a document; rows without an id are documents of their own."""
        return F.when(F.col("doc_id").isNull(), F.xxhash64("row_key", F.lit(seed), *salt)).otherwise(F.xxhash64("doc_id", F.lit(seed), *salt))

    placed = (
        sizes.withColumnRenamed("source", "_source")
        .join(quotas, F.col("_source").eqNullSafe(F.col("source")))
        .withColumns({"draw": draw(), "shard": F.pmod(draw(F.lit("shard")), F.col("shards"))})
    )
    shards = placed.groupBy("source_no", "shard", "source_blocks").agg(F.sum("size").alias("shard_size"))
    fill = F.least(F.col("awarded") * block_words, F.floor(F.col("shard_size") * F.lit(float(most))))
    shard_quotas = award_blocks(shards, "source_no", "shard", "shard_size", "source_blocks").select(
        "source_no", "shard", "shard_size", fill.alias("quota")
    )
    before = Window.partitionBy("source_no", "shard").orderBy("draw", "doc_id", "size", "row_key").rowsBetween(Window.unboundedPreceding, -1)
    rounds = F.when(F.col("shard_size") > 0, F.floor(F.col("quota") / F.col("shard_size"))).otherwise(F.lit(0))
    rest = F.col("quota") - rounds * F.col("shard_size") - F.col("offset")
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return (
        placed.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(shard_quotas, ["source_no", "shard"])
        .select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"), "row_key")
    )


def take_words(documents: DataFrame, taken: DataFrame) -> DataFrame:
    """The mix itself: each document as often and as far as ``taken`` says.

    ``taken`` is what ``mix_sources`` returns for ``documents``. A document taken
    1.4 times comes back whole and once more with its first words. Each row gets
    its own words, also if it shares its id or has none; exact copies under one
    id take turns. Keeps the columns of ``documents``.
    """
    columns = documents.columns
    space, word = r"[\x20\x09-\x0D]*+", r"[^\x20\x09-\x0D]++"
    cut = F.regexp_substr("text", F.concat(F.lit(f"^(?:{space}{word}){{"), F.col("_words"), F.lit("}+")))
    takes = F.sort_array(F.collect_list("taken"), asc=False)
    amounts = taken.groupBy(F.col("row_key").alias("_key")).agg(F.max("size").alias("_size"), takes.alias("_takes")).filter("_takes[0] > 0")
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key")) - 1
    # Slots of one document: full copies, then what is left.
    slots = F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")).cast("int") - 1),
        lambda i: F.least(F.col("_size"), F.col("_taken") - i * F.col("_size")),
    )
    return (
        documents.join(amounts, _row_key() == F.col("_key"))
        .withColumn("_taken", F.get("_takes", copy))
        .withColumn("_words", F.explode(F.when(F.col("_taken") > 0, slots)))
        .withColumn("text", F.when(F.col("_words") == F.col("_size"), F.col("text")).otherwise(cut))
        .select(*columns)
    )
