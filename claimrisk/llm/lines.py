"""Find repeated and nearly repeated lines across documents.

Two lines within one word of each other become equal when one word is left out
of one or both of them. Lines emit a hash for each such variant and join on
them. Only lines that share their first or last half with another line can be
that close, so only those emit variants. Each variant keeps its earliest line;
groups are never paired out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.session import materialize

WORD = r"[^\x20\x09-\x0D]+"


def _half_keys() -> Column:
    """Hashes of the first and last halves; also those a line one word longer would have."""
    half = [F.floor((F.col("n_words") - less) / 2).cast("int") for less in (0, 1)]
    keys = [F.xxhash64(F.lit(end), h, F.slice("words", 1 if end == "first" else -h, h)) for h in half for end in ("first", "last")]
    return F.array_distinct(F.array(*keys))


def _occurrences(documents: DataFrame, near_words: int) -> DataFrame:
    lines = documents.filter("doc_id is not null").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    return (
        lines.withColumn("words", F.regexp_extract_all("line", F.lit(WORD), F.lit(0)))
        .withColumn("n_words", F.size("words"))
        .filter("n_words > 0")
        .select(
            "doc_id",
            "line_no",
            F.xxhash64("words").alias("h1"),
            F.xxhash64(F.lit(1), "words").alias("h2"),
            F.when(F.col("n_words") >= near_words, _half_keys()).alias("halves"),
        )
    )


def _near_lines(documents: DataFrame, firsts: DataFrame) -> DataFrame:
    """(doc_id, line_no, earlier): the earliest line one word away, if there is any before it."""
    halves = firsts.select("first", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.count("*").alias("n")).filter("n > 1")
    marked = halves.join(common, "half").select("first").distinct()
    wanted = marked.groupBy(F.col("first.doc_id").alias("doc_id")).agg(F.collect_set("first.line_no").alias("numbers"))
    texts = documents.select("doc_id", "text").join(wanted, "doc_id")
    line = F.element_at(F.split("text", "\n"), F.col("line_no") + 1)
    lines = materialize(
        texts.select("doc_id", "text", F.explode("numbers").alias("line_no"))
        .select(F.struct("doc_id", "line_no").alias("at"), F.regexp_extract_all(line, F.lit(WORD), F.lit(0)).alias("words"))
        .dropDuplicates(["at"]),
        "near-line-candidates",
    )
    # A line's hash is the XOR of its words' hashes with their places; without
    # word i, the words behind it move up by one place.
    order = Window.partitionBy("at").orderBy("place")
    before = F.coalesce(F.bit_xor("here").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    behind = F.coalesce(F.bit_xor("moved").over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0))
    placed = lines.select("at", F.posexplode("words").alias("place", "word")).select(
        "at", "place", F.xxhash64("word", "place").alias("here"), F.xxhash64("word", F.col("place") - 1).alias("moved")
    )
    shorter = placed.select("at", "place", before.bitwiseXOR(behind).alias("variant"))
    whole = placed.groupBy("at").agg(F.bit_xor("here").alias("variant")).withColumn("place", F.lit(-1))
    variants = materialize(shorter.unionByName(whole), "line-variants")
    replaced = variants.filter("place >= 0").groupBy("place", "variant").agg(F.min("at").alias("earlier"))
    removed = variants.groupBy("variant").agg(
        F.min(F.when(F.col("place") < 0, F.col("at"))).alias("full"), F.min(F.when(F.col("place") >= 0, F.col("at"))).alias("cut")
    )
    pairs = (
        variants.join(replaced, ["place", "variant"])
        .select("at", "earlier")
        .unionByName(variants.join(removed, "variant").select("at", F.when(F.col("place") < 0, F.col("cut")).otherwise(F.col("full")).alias("earlier")))
        .filter("earlier < at")
        .distinct()
    )
    a, b = F.col("words"), F.col("earlier_words")
    same_until = F.coalesce(F.array_position(F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y)), True), F.lit(0)).cast("int")
    rest_a = F.slice(a, same_until + F.when(F.size(a) >= F.size(b), 1).otherwise(0), F.size(a))
    rest_b = F.slice(b, same_until + F.when(F.size(b) >= F.size(a), 1).otherwise(0), F.size(b))
    one_edit = (same_until > 0) & (rest_a == rest_b)
    return (
        pairs.join(lines, "at")
        .join(lines.select(F.col("at").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
        .filter(one_edit)
        .groupBy("at")
        .agg(F.min("earlier").alias("earlier"))
    )


def repeated_lines(documents: DataFrame, near_words: int = 5) -> DataFrame:
    """Every line that repeats an earlier one, exactly or but for one word.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Lines are
    compared by their words. One word may be replaced, added or missing if both
    lines have at least ``near_words`` words, that is, if four fifths agree.
    Earlier means a smaller doc_id, then a smaller line number. Returns doc_id,
    line_no (from 0), edits (0 or 1), first_doc_id, first_line_no: for a copy,
    its first occurrence, otherwise the earliest line one word away. Blank
    lines, null texts and rows without an id give no rows; repeated rows of one
    id count as one document.
    """
    found = materialize(_occurrences(documents, near_words), "lines")
    firsts = materialize(
        found.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.first("halves").alias("halves")), "first-lines"
    )
    near = _near_lines(documents, firsts).select(F.col("at").alias("first"), "earlier")
    kept = firsts.select("h1", "h2", "first").join(near, "first", "left")
    at = F.struct("doc_id", "line_no")
    source = F.when(at != F.col("first"), F.col("first")).otherwise(F.col("earlier"))
    return (
        found.select("doc_id", "line_no", "h1", "h2")
        .distinct()
        .join(kept, ["h1", "h2"])
        .select("doc_id", "line_no", (at == F.col("first")).cast("int").alias("edits"), source.alias("source"))
        .filter("source is not null")
        .select("doc_id", "line_no", "edits", F.col("source.doc_id").alias("first_doc_id"), F.col("source.line_no").alias("first_line_no"))
    )
