"""Groups documents whose sets of word shingles nearly agree.

One hash function numbers all shingles, and a document's sketch is the least
``SKETCH`` of its numbers. Of the least numbers of two documents' union, about
as large a part lies in both as of the whole union, so two documents at the
usual limits share at least half of their sketches (for 85 of 100 the chance
of fewer is below one in a billion). Hence it is enough to list each document
under the rarer half of its sketch, plus one: two such documents meet in a
list, and text that many documents share makes no long lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.llm.components import connected_components
from claimrisk.llm.skew import join_keys
from claimrisk.session import materialize

SKETCH = 64


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles; of all its words if they are fewer."""
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.int64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(first, last, strict=True)), np.uint64, len(first))
    return np.unique(hashes.view(np.int64))


def _content(hashes: np.ndarray) -> int:
    """One signed number for a whole set."""
    return int(np.uint64(xxhash.xxh3_64_intdigest(hashes.tobytes())).view(np.int64)) if len(hashes) else 0


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.r_[0, np.cumsum([len(a) for a in arrays])].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *arrays])))


def sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, content, sketch); documents with equal sets have equal ``content``, those without words 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, contents, least = [], [], []
            for text in batch.column(1).cast(pa.large_binary()):
                found = shingle_set(text.as_py() or b"", shingle_words)
                sizes.append(len(found))
                contents.append(_content(found))
                least.append(found[:SKETCH].copy())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.int64()), _lists(least)], ["doc_id", "n_shingles", "content", "sketch"]
            )

    return textscan.map_batches(documents.select("doc_id", "text"), scan, "doc_id long, n_shingles long, content long, sketch array<long>")


def _rarest(sets: DataFrame, numbers: str, percent: int) -> DataFrame:
    """(value, content, rank) for the rarest of each set's ``numbers``, as far as others have them too.

    Just as many that two sets with ``percent`` of either in common meet in one
    of them: that is more than either can have for itself alone.
    """
    held = materialize(sets.select("content", F.explode(numbers).alias("value")), "set-values")
    shared = materialize(held.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"), "shared-values")
    ranked = join_keys(held, shared.withColumn("sets", F.col("n")), ["value"])
    by_set = ranked.groupBy("content").agg(F.sort_array(F.collect_list(F.struct("sets", "value"))).alias("shared"))
    # Values of this set alone are the rarest and come first, so they use up places.
    common = F.ceil(F.col("size") * percent / 100)
    places = (F.size("shared") - common + 1).cast("int")
    chosen = by_set.join(sets.select("content", F.size(numbers).alias("size")), "content").filter(places > 0)
    alone = F.col("size") - F.size("shared")
    listed = chosen.select("content", alone.alias("alone"), F.posexplode(F.slice("shared", F.lit(1), places)).alias("at", "s"))
    return materialize(listed.select("s.value", "content", (F.col("alone") + F.col("at") + 1).alias("rank")), "value-lists")


def _likely(a: Column, b: Column) -> Column:
    """Whether half of the union's own sketch lies in both sketches."""
    union = F.slice(F.array_sort(F.array_union(a, b)), 1, SKETCH)
    return 2 * F.size(F.array_intersect(union, F.array_intersect(a, b))) >= F.size(union)


def _full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(content, hashes) of the ``wanted`` sets (content, doc_id), from the texts."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.large_binary()), strict=True):
                hashes = shingle_set(text.as_py() or b"", shingle_words)
                # Rows that share a doc_id may have other texts.
                if _content(hashes) == content:
                    yield pa.RecordBatch.from_arrays([pa.array([content], pa.int64()), _lists([hashes])], ["content", "hashes"])

    texts = documents.select("doc_id", "text").join(wanted, "doc_id").select("content", "text")
    return materialize(textscan.map_batches(texts, scan, "content long, hashes array<long>"), "full-sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets agree closely enough; sketches rule most others out."""
    likely = pairs.join(sets.select(F.col("content").alias("a"), F.col("sketch").alias("a_sketch")), "a")
    likely = likely.join(sets.select(F.col("content").alias("b"), F.col("sketch").alias("b_sketch")), "b")
    likely = materialize(likely.filter(_likely(F.col("a_sketch"), F.col("b_sketch"))).select("a", "b"), "likely-links")
    both = likely.join(full.select(F.col("content").alias("a"), F.col("hashes").alias("a_set")), "a")
    both = both.join(full.select(F.col("content").alias("b"), F.col("hashes").alias("b_set")), "b")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return both.filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b")


def _merge(sets: DataFrame, links: DataFrame) -> DataFrame:
    """(content, component) after joining up the components that ``links`` (a, b) connect."""
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return materialize(sets.join(merged, "component", "left").select("content", F.coalesce("merged", "component").alias("component")), "set-groups")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of near copies that each document belongs to.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Documents
    are linked if their sets of ``shingle_words``-word shingles have at least
    ``percent`` of their union in common. Returns doc_id, n_shingles (size of
    the set), component_id (the smallest doc_id reachable over links) and kept
    (whether that is the document itself), one row per row of ``documents``.
    Repeated rows are all returned. Texts with fewer words are one shingle;
    null and blank texts have no shingles and link to nothing. An empty table
    gives no rows.

    In each list, members first meet only the most frequent one, which joins up
    large groups. Where a list still holds several groups, the full sets of its
    members are listed again under their rarest shingles. Now two documents can
    only meet if neither has more text of its own than the limit allows.
    """
    found = materialize(sketches(documents, shingle_words), "sketches")
    sets = materialize(
        found.filter("n_shingles > 0").groupBy("content").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_doc"), F.first("sketch").alias("sketch")), "distinct-sets"
    )
    lists = _rarest(sets, "sketch", 50).join(sets.select("content", "docs"), "content")
    centres = lists.groupBy("value").agg(F.max(F.struct("docs", "content")).getField("content").alias("centre"), F.count("*").alias("n"))
    lists, centres = materialize(lists, "sketch-lists"), materialize(centres.filter("n > 1"), "list-centres")
    members = materialize(join_keys(lists, centres, ["value"]), "list-members")
    wanted = members.select("content").distinct().join(sets.select("content", F.col("first_doc").alias("doc_id")), "content")
    full = _full_sets(documents, materialize(wanted, "wanted-sets"), shingle_words)
    stars = members.filter("content <> centre").select(F.col("content").alias("a"), F.col("centre").alias("b")).distinct()
    groups = _merge(sets.select("content", F.col("content").alias("component")), _confirmed(stars, sets, full, percent))

    placed = materialize(members.select("value", "content").join(groups, "content"), "placed-members")
    mixed = placed.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).filter("low < high")
    apart = join_keys(placed, materialize(mixed.select("value", "n"), "mixed-lists"), ["value"]).select("content", "component").distinct()
    apart = materialize(full.join(apart, "content").withColumn("size", F.size("hashes")), "sets-apart")
    near = _rarest(apart, "hashes", percent).join(apart.select("content", "component", "size"), "content")
    near = materialize(near, "placed-lists")
    other = near.select("value", F.col("content").alias("b"), F.col("component").alias("b_component"), F.col("size").alias("b_size"), F.col("rank").alias("b_rank"))
    # What the two must have in common leaves either so few places before the first number that both have.
    common = F.ceil(percent * (F.col("size") + F.col("b_size")) / (100 + percent))
    early = (F.col("rank") + common <= F.col("size") + 1) & (F.col("b_rank") + common <= F.col("b_size") + 1)
    across = near.join(other, "value").filter(early & (F.col("content") < F.col("b")) & (F.col("component") != F.col("b_component")))
    more = _confirmed(across.select(F.col("content").alias("a"), "b").distinct(), sets, full, percent)
    more = more.join(groups.select(F.col("content").alias("a"), F.col("component").alias("a_component")), "a")
    more = more.join(groups.select(F.col("content").alias("b"), F.col("component").alias("b_component")), "b")
    groups = _merge(groups, more.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")).distinct())

    named = materialize(groups.join(sets.select("content", "first_doc"), "content"), "named-sets")
    least = materialize(named.groupBy("component").agg(F.min("first_doc").alias("component_id"), F.count("*").alias("n")), "group-names")
    by_content = join_keys(named, least, ["component"]).select("content", "component_id")
    component_id = F.coalesce("component_id", "doc_id")
    return found.join(by_content, "content", "left").select("doc_id", "n_shingles", component_id.alias("component_id"), (F.col("doc_id") == component_id).alias("kept"))
