"""Near-duplicate documents by SimHash, found with Golay-code keys.

The binary Golay code covers all 23-bit words: each has one codeword within
three bits. A word also takes the codewords four bits away when its own is
three away, and then any two words at most two bits apart share a codeword. A
64-bit fingerprint is cut into three segments. Of four differing bits, at most
two fall into some pair of segments, so two linked fingerprints share the
codewords of both segments of that pair. Pairs of codewords are the join keys.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.llm.components import connected_components
from claimrisk.session import materialize

SEGMENTS = ((0, 23), (23, 23), (46, 18))
MOST_BITS = 4
_GENERATOR = 0b110001110101
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash of a text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    width = min(shingle_words, len(words))
    first, last = starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for at in range(0, len(first), _SHINGLES_AT_ONCE):
        part = zip(first[at : at + _SHINGLES_AT_ONCE], last[at : at + _SHINGLES_AT_ONCE], strict=True)
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in part], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(first), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, bits): the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [
                fingerprint(block.data[a:b].tobytes(), shingle_words)
                for block in textscan.blocks(batch.column(1))
                for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.array(bits, np.uint64).view(np.int64))], ["doc_id", "bits"])

    return textscan.map_batches(documents.select("doc_id", "text"), scan, "doc_id long, bits long")


@cache
def _nearby_errors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By remainder: the changes that lead to a nearby codeword, how many, and remainders of the upper 12 bits."""
    remainder = [1 << i for i in range(11)]
    for _ in range(12):
        next_one = remainder[-1] << 1
        remainder.append(next_one ^ _GENERATOR if next_one >> 11 else next_one)
    errors = [[] for _ in range(2048)]
    for weight in range(5):
        for bits in combinations(range(23), weight):
            left = 0
            for b in bits:
                left ^= remainder[b]
            # Four bits away counts only where the nearest codeword is three away.
            if weight < 4 or errors[left][0].bit_count() == 3:
                errors[left].append(sum(1 << b for b in bits))
    upper = np.zeros(4096, np.int64)
    for b in range(12):
        upper[(np.arange(4096) >> b) & 1 == 1] ^= remainder[11 + b]
    table = np.array([e + [0] * (6 - len(e)) for e in errors], np.int64)
    return table, np.array([len(e) for e in errors]), upper


def golay_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint, as (row, key)."""
    errors, count, upper = _nearby_errors()
    near, valid = [], []
    for shift, width in SEGMENTS:
        word = ((bits >> np.uint64(shift)) & np.uint64((1 << width) - 1)).astype(np.int64)
        left = upper[word >> 11] ^ (word & 2047)
        near.append((word[:, None] ^ errors[left]) >> 11)
        valid.append(np.arange(6) < count[left][:, None])
    rows, keys = [], []
    for pair, (a, b) in enumerate(combinations(range(3), 2)):
        row, i, j = np.nonzero(valid[a][:, :, None] & valid[b][:, None, :])
        rows.append(row)
        keys.append((pair << 24) | (near[a][row, i] << 12) | near[b][row, j])
    return np.concatenate(rows), np.concatenate(keys).astype(np.int32)


def _with_keys(prints: DataFrame) -> DataFrame:
    """Fingerprints (bits, docs, component) once for each of their keys, dealt out by key.

    About 80 rows come from each fingerprint, so the fingerprints are spread
    over all tasks first.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 2048):
                part = batch.slice(at, 2048)
                row, key = golay_keys(part.column(0).to_numpy().view(np.uint64))
                taken = [c.take(pa.array(row)) for c in part.columns]
                yield pa.RecordBatch.from_arrays([*taken, pa.array(key)], ["bits", "docs", "component", "key"])

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = prints.select("bits", "docs", "component").repartition(tasks, "bits")
    return textscan.map_batches(spread, scan, "bits long, docs long, component long, key int").repartition("key")


def _near(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= MOST_BITS


def fingerprint_groups(prints: DataFrame) -> DataFrame:
    """(bits, docs, component) of all fingerprints (bits, docs).

    In each key's group, members are first compared with the most frequent one
    only, which joins up large groups of near copies. Then members that do not
    belong to that one's component are compared with the others. So no link
    between components is lost, and no group is paired with itself.
    """
    group = Window.partitionBy("key")
    keyed = _with_keys(prints.withColumn("component", F.col("bits")))
    centred = keyed.select("bits", F.max(F.struct("docs", "bits")).over(group).getField("bits").alias("b"))
    stars = centred.filter((F.col("bits") != F.col("b")) & _near("bits", "b")).select(F.col("bits").alias("a"), "b")
    joined = _merge(prints.withColumn("component", F.col("bits")), stars.distinct())
    keyed = _with_keys(joined)
    main = F.max(F.struct("docs", "bits", "component")).over(group).getField("component")
    placed = keyed.select("key", F.col("bits").alias("out_bits"), F.col("component").alias("a"), main.alias("main"))
    others = keyed.select("key", "bits", F.col("component").alias("b"))
    across = placed.filter("a <> main").join(others, "key").filter((F.col("a") != F.col("b")) & _near("out_bits", "bits"))
    return _merge(joined, across.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _merge(prints: DataFrame, links: DataFrame) -> DataFrame:
    """Replace each component by the least one that it is linked to."""
    merged = connected_components(links).select(F.col("node").alias("component"), F.col("component").alias("merged"))
    named = prints.join(merged, "component", "left").select("bits", "docs", F.coalesce("merged", "component").alias("component"))
    return materialize(named, "fingerprint-groups")


def near_duplicates(documents: DataFrame, shingle_words: int = 4) -> DataFrame:
    """The group of near copies that each document belongs to.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Documents
    whose fingerprints differ in at most four bits are linked. Returns doc_id,
    fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id
    reachable over links, one row per row of ``documents``. Texts shorter than
    a shingle are one shingle; null and blank texts have fingerprint zero and
    link to each other; an empty table gives no rows.
    """
    found = materialize(fingerprints(documents, shingle_words), "fingerprints")
    prints = materialize(found.groupBy("bits").agg(F.count("*").alias("docs"), F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    named = fingerprint_groups(prints).join(prints.select("bits", "first_doc"), "bits")
    least = named.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    return found.join(named.join(least, "component").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
