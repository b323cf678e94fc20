"""Find passages that documents share, with a sparse suffix array.

Suffixes are kept only at minimisers: the least k-mer of each window of words,
a place that depends on the text alone, so every shared passage of
``least_words`` words holds one at the same spot in each copy. Suffixes whose
k-mer occurs in several documents are sorted over the whole corpus; neighbours
in that order share the longest text to the right, and are then extended to the
left. Where a suffix further away could share more to the left, the windows in
question are compared by hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.llm.paths import stretch_windows
from claimrisk.llm.skew import join_keys
from claimrisk.session import materialize

KMER_WORDS = 16
# Suffixes compared on each side. More of them leave fewer windows to compare by hash.
NEIGHBOURS = 4
_ORDER = ("suffix", "before", "doc_id", "start")


def _minimisers(documents: DataFrame, least_words: int) -> DataFrame:
    """(kmer, doc_id, start) of the sampled suffixes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in textscan.blocks(batch.column(1)):
                words = textscan.scan(block)
                kmers, _ = textscan.window_hashes(words, KMER_WORDS)
                least = textscan.window_minima(kmers, least_words - KMER_WORDS + 1)
                at = np.unique(least[words.doc[: len(least)] == words.doc[least_words - 1 :][: len(least)]])
                doc = words.doc[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(kmers[at].view(np.int64)),
                        pa.array(ids[block.first + doc]),
                        pa.array((at - textscan.first_words(words, block)[doc]).astype(np.int32)),
                    ],
                    ["kmer", "doc_id", "start"],
                )

    return textscan.map_batches(documents.filter("doc_id is not null").select("doc_id", "text"), scan, "kmer long, doc_id long, start int")


def _suffixes(documents: DataFrame, marked: DataFrame, least_words: int) -> DataFrame:
    """The words after each marked place, and those before it read backwards, four bytes a word."""
    left = least_words - KMER_WORDS

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in textscan.blocks(batch.column(1)):
                words = textscan.scan(block)
                rows = len(block.offsets) - 1
                doc, (start, kmer) = textscan.marked_ranges(batch.column(2), block.first, block.first + rows, "start", "kmer")
                first = textscan.first_words(words, block)
                # 0 stands for no word, at either end of the document.
                codes = np.r_[(words.hash >> np.uint64(32)).astype(np.uint32) | np.uint32(1), np.uint32(0)]
                at = first[doc] + start

                def around(steps: np.ndarray, at=at, doc=doc, first=first, codes=codes) -> pa.Array:
                    place = at[:, None] + steps
                    outside = (place < first[doc][:, None]) | (place >= first[doc + 1][:, None])
                    taken = codes[np.where(outside, len(codes) - 1, place)].astype(">u4")
                    ends = np.arange(len(taken) + 1, dtype=np.int32) * (4 * len(steps))
                    return pa.Array.from_buffers(pa.binary(), len(taken), [None, pa.py_buffer(ends), pa.py_buffer(taken.tobytes())])

                yield pa.RecordBatch.from_arrays(
                    [
                        around(np.arange(least_words)),
                        around(-1 - np.arange(left)),
                        pa.array(ids[block.first + doc]),
                        pa.array(start.astype(np.int32)),
                        pa.array(kmer),
                    ],
                    [*_ORDER, "kmer"],
                )

    lists = marked.groupBy("doc_id").agg(F.collect_list(F.struct("start", "kmer")).alias("marks"))
    texts = documents.select("doc_id", "text").join(lists, "doc_id").select("doc_id", "text", "marks")
    return textscan.map_batches(texts, scan, "suffix binary, before binary, doc_id long, start int, kmer long")


def _common(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common start of each pair of rows."""
    same = (a == b) & (a != 0)
    return np.where(same.all(axis=1), a.shape[1], same.argmin(axis=1))


def _codes(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), ">u4").reshape(len(column), -1)


def _compare_neighbours(ordered: DataFrame, least_words: int) -> DataFrame:
    """Passages that each suffix shares with its neighbours in sorted order, and what they leave open.

    Rows are either passages (doc_id, start, stop, other_doc_id), or they name a
    ``kmer`` whose suffixes may share windows that begin ``low`` to ``high``
    words before it with a suffix further away. ``fork`` is how many words two
    different suffixes of the k-mer share, so such windows end within them.
    """

    def compare(rows: pa.RecordBatch, first: int, stop: int) -> pa.RecordBatch:
        suffix, before = _codes(rows.column(0)), _codes(rows.column(1))
        doc, start, kmer = (rows.column(i).to_numpy() for i in (2, 3, 4))
        at = np.arange(first, stop)
        spans, lefts, rights = [], [], []
        # What suffixes beyond the compared ones can share to the right; all, where the partition ends.
        beyond, fork = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
        for side in (-1, 1):
            settled = np.zeros(len(at), bool)
            for step in range(1, NEIGHBOURS + 1):
                other = np.clip(at + side * step, 0, len(doc) - 1)
                known = other == at + side * step
                right, left = _common(suffix[at], suffix[other]), _common(before[at], before[other])
                right = np.where(known, right, least_words)
                if step == 1:
                    fork = np.maximum(fork, np.where(known & (right == least_words), 0, right))
                foreign = known & (doc[at] != doc[other])
                # Equal suffixes are in order of what is before them, so the first of another document shares the most.
                settled |= foreign & (right == least_words)
                good = np.flatnonzero(foreign & (left + right >= least_words))
                spans.append((doc[at[good]], start[at[good]] - left[good], start[at[good]] + right[good], doc[other[good]]))
                matched = np.full(len(at), -1)
                matched[good] = left[good]
                lefts.append(matched)
                rights.append(right)
            beyond = np.maximum(beyond, right)
            fork = np.where(settled | (right < least_words), fork, least_words)
        reached = np.where(np.array(rights) >= beyond, np.array(lefts), -1).max(axis=0)
        low, high = np.maximum(reached + 1, least_words - beyond), np.minimum(start[at], before.shape[1])
        left_open = np.flatnonzero((low <= high) | (fork >= KMER_WORDS))
        found = [np.concatenate(x) for x in zip(*spans, strict=True)]
        closed = (low > high)[left_open]
        rest = [kmer[at[left_open]], np.where(closed, least_words, low[left_open]), np.where(closed, -1, high[left_open]), fork[left_open]]
        types = [pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]
        columns = [pa.concat_arrays([pa.array(x, t), pa.nulls(len(left_open), t)]) for x, t in zip(found, types[:4], strict=True)]
        columns += [pa.concat_arrays([pa.nulls(len(found[0]), t), pa.array(x, t)]) for x, t in zip(rest, types[4:], strict=True)]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "stop", "other_doc_id", "kmer", "low", "high", "fork"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, done = None, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                rows = batch.slice(at, 4096)
                if held is not None:
                    rows = pa.Table.from_batches([held, rows]).combine_chunks().to_batches()[0]
                # The last rows wait for their neighbours in the next batch.
                ready = max(done, rows.num_rows - NEIGHBOURS)
                yield compare(rows, done, ready)
                keep = max(0, ready - NEIGHBOURS)
                held, done = rows.slice(keep), ready - keep
        if held is not None:
            yield compare(held, done, held.num_rows)

    schema = "doc_id long, start int, stop int, other_doc_id long, kmer long, low int, high int, fork int"
    return textscan.map_batches(ordered, scan, schema)


def _open_windows(documents: DataFrame, found: DataFrame, shared: DataFrame, left_open: DataFrame, least_words: int) -> DataFrame:
    """(doc_id, start, stop, other_doc_id) for the windows left open that several documents have."""
    low = F.greatest(F.min("low"), least_words - F.max("fork"))
    ranges = left_open.groupBy("kmer").agg(low.alias("low"), F.max("high").alias("high")).filter("low <= high")
    ranges = materialize(ranges.join(shared, "kmer"), "open-kmers")
    begin = F.greatest(F.col("start") - F.col("high"), F.lit(0))
    heads = join_keys(found, ranges, ["kmer"]).select("kmer", "doc_id", begin.alias("start"), (F.col("start") - F.col("low") - begin + 1).alias("windows"))
    windows = materialize(stretch_windows(documents, heads.filter("windows > 0"), least_words), "open-windows")
    several = windows.groupBy("kmer", "window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    several = materialize(several.filter("a < b"), "shared-windows")
    other = F.when(F.col("doc_id") == F.col("a"), F.col("b")).otherwise(F.col("a"))
    return join_keys(windows, several, ["kmer", "window"]).select(
        "doc_id", "start", (F.col("start") + least_words).alias("stop"), other.alias("other_doc_id")
    )


def shared_passages(documents: DataFrame, least_words: int = 50) -> DataFrame:
    """Passages of at least ``least_words`` words that also stand in another document.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Returns one
    row per passage: doc_id, start_word, end_word (exclusive), n_words,
    other_doc_id (one of those that share part of it). Overlapping passages of a
    document are one. Documents that share nothing, null and
    short texts, rows without an id and an empty table give no rows; rows with
    the same id are one document.
    """
    found = materialize(_minimisers(documents, least_words), "minimisers")
    per_kmer = found.groupBy("kmer").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    shared = materialize(per_kmer.filter("a < b").select("kmer", "n"), "shared-kmers")
    marked = join_keys(found, shared, ["kmer"]).select("kmer", "doc_id", "start")
    suffixes = _suffixes(documents, marked, least_words)
    ordered = suffixes.repartitionByRange(*_ORDER).sortWithinPartitions(*_ORDER)
    matches = materialize(_compare_neighbours(ordered, least_words), "suffix-matches")
    spans = matches.filter("kmer is null").select("doc_id", "start", "stop", "other_doc_id")
    spans = spans.unionByName(_open_windows(documents, found, shared, matches.filter("kmer is not null"), least_words))
    by_start = Window.partitionBy("doc_id").orderBy("start", "stop")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached, F.lit(True)).cast("int")
    return (
        spans.groupBy("doc_id", "start", "stop")
        .agg(F.min("other_doc_id").alias("other"))
        .withColumn("new", apart)
        .withColumn("passage", F.sum("new").over(by_start))
        .groupBy("doc_id", "passage")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), F.min("other").alias("other_doc_id"))
        .select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"), "other_doc_id")
    )
