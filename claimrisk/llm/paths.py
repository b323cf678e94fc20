"""Remove passages that an earlier document already has.

The windows of the texts are the edges of a De Bruijn graph: each leads from its
first words to its last ones, and the next window of the text goes on from there.
A scan joins neighbouring windows that share their least inner k-mer to one
stretch, so the graph that Spark handles has one edge per stretch. Stretches
that always follow each other, in every text, form a nonbranching path and are
compacted to one row. A path's later occurrences are found by joining its first
stretch with the texts' stretches. Where one k-mer stands for several different
stretches the graph branches, and these stretches are compared window by window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.llm.skew import join_keys
from claimrisk.session import materialize

KMER_WORDS = 16


def stretches(documents: DataFrame, window_words: int, kmer_words: int = KMER_WORDS) -> DataFrame:
    """(kmer, stretch, next, doc_id, start, windows): the windows that each k-mer stands for.

    ``start`` is the first window's first word in its document. ``next`` is the
    stretch that follows in the text, null for the last one.
    """
    per_window = window_words - kmer_words + 1

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in textscan.blocks(batch.column(1)):
                words = textscan.scan(block)
                kmers, _ = textscan.window_hashes(words, kmer_words)
                least = textscan.window_minima(kmers, per_window)
                inside = np.flatnonzero(words.doc[: len(least)] == words.doc[window_words - 1 :][: len(least)])
                if not len(inside):
                    continue
                least = least[inside]
                new = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
                first, last = inside[new], inside[np.r_[new[1:], len(inside)] - 1]
                doc = words.doc[first]
                stretch = textscan.range_hashes(words.hash, first, last + window_words).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(kmers[least[new]].view(np.int64)),
                        pa.array(stretch),
                        pa.array(np.r_[stretch[1:], 0], mask=np.r_[doc[1:] != doc[:-1], True]),
                        pa.array(ids[block.first + doc]),
                        pa.array((first - textscan.first_words(words, block)[doc]).astype(np.int32)),
                        pa.array((last - first + 1).astype(np.int32)),
                    ],
                    ["kmer", "stretch", "next", "doc_id", "start", "windows"],
                )

    schema = "kmer long, stretch long, next long, doc_id long, start int, windows int"
    return textscan.map_batches(documents.filter("doc_id is not null").select("doc_id", "text"), scan, schema)


def stretch_windows(documents: DataFrame, heads: DataFrame, window_words: int) -> DataFrame:
    """(kmer, window, doc_id, start) for every window of the given stretches (kmer, doc_id, start, windows).

    Windows that would pass the end of their document are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for block in textscan.blocks(batch.column(1)):
                words = textscan.scan(block)
                stop = block.first + len(block.offsets) - 1
                doc, (kmer, start, count) = textscan.marked_ranges(batch.column(2), block.first, stop, "kmer", "start", "windows")
                first = textscan.first_words(words, block)
                count = np.clip(first[doc + 1] - first[doc] - window_words + 1 - start, 0, count)
                at = textscan.ranges(first[doc] + start, count)
                doc = np.repeat(doc, count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(kmer, count)),
                        pa.array(textscan.range_hashes(words.hash, at, at + window_words).view(np.int64)),
                        pa.array(ids[block.first + doc]),
                        pa.array(textscan.ranges(start, count).astype(np.int32)),
                    ],
                    ["kmer", "window", "doc_id", "start"],
                )

    lists = heads.groupBy("doc_id").agg(F.collect_list(F.struct("kmer", "start", "windows")).alias("heads"))
    marked = documents.select("doc_id", "text").join(lists, "doc_id").select("doc_id", "text", "heads")
    return textscan.map_batches(marked, scan, "kmer long, window long, doc_id long, start int")


def nonbranching_paths(repeated: DataFrame) -> DataFrame:
    """Compact stretches that always follow each other to paths.

    Takes the stretches of k-mers that several documents have, with a flag
    ``branches`` for k-mers with several different stretches. Returns one row
    per path of several documents and per other stretch that branches: kmer and
    stretch (a path's first one), first_doc, n (its occurrences), path_windows
    (null if it begins no path) and branches.

    If every occurrence of a stretch is followed by the same one, and both occur
    equally often, no other text leads into or out of the place between them.
    They then lie side by side in the first document that has them, so a path is a
    run of rows in the order of that document. Paths that occur twice there may
    come in several parts.
    """
    edges = repeated.groupBy("kmer", "stretch", "branches").agg(
        F.min("doc_id").alias("doc_id"),
        F.max("doc_id").alias("last_doc"),
        F.min_by("start", "doc_id").alias("start"),
        F.min("windows").alias("windows"),
        F.count("*").alias("n"),
        F.when((F.min("next") == F.max("next")) & (F.count("next") == F.count("*")), F.min("next")).alias("next"),
    )
    in_text = Window.partitionBy("doc_id").orderBy("start", "stretch")
    goes_on = (
        (F.lag("next").over(in_text) == F.col("stretch"))
        & (F.lag("n").over(in_text) == F.col("n"))
        & (F.lag(F.col("start") + F.col("windows")).over(in_text) == F.col("start"))
    )
    begins = edges.withColumn("begins", ~F.coalesce(goes_on, F.lit(False)))
    numbered = begins.withColumn("path", F.count_if("begins").over(in_text))
    length = F.sum("windows").over(Window.partitionBy("doc_id", "path"))
    return (
        numbered.withColumn("path_windows", F.when(F.col("begins") & (F.col("last_doc") > F.col("doc_id")), length))
        .filter("path_windows is not null or branches")
        .select("kmer", "stretch", F.col("doc_id").alias("first_doc"), "n", "path_windows", "branches")
    )


def covered_windows(documents: DataFrame, window_words: int) -> DataFrame:
    """(doc_id, start, windows): windows whose words also stand in a document with a smaller id."""
    found = materialize(stretches(documents, window_words), "text-stretches")
    per_kmer = found.groupBy("kmer").agg(
        F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"), (F.min("stretch") < F.max("stretch")).alias("branches")
    )
    shared = materialize(per_kmer.filter("a < b").select("kmer", "n", "branches"), "shared-kmers")
    repeated = materialize(join_keys(found, shared, ["kmer"]), "repeated-stretches")
    paths = materialize(nonbranching_paths(repeated), "text-paths")
    placed = materialize(
        join_keys(repeated.select("kmer", "stretch", "doc_id", "start", "windows"), paths, ["kmer", "stretch"]), "placed-paths"
    )
    windows = materialize(stretch_windows(documents, placed.filter("branches and doc_id = first_doc"), window_words), "branch-windows")
    per_window = windows.groupBy("kmer", "window").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.count("*").alias("n"))
    earliest = materialize(per_window.filter("a < b").select("kmer", "window", "a", "n"), "repeated-windows")
    later = join_keys(windows, earliest, ["kmer", "window"]).filter("doc_id > a")
    return (
        placed.filter("doc_id > first_doc and path_windows is not null")
        .select("doc_id", "start", F.col("path_windows").cast("int").alias("windows"))
        .unionByName(later.select("doc_id", "start", F.lit(1).alias("windows")))
    )


def remove_repeated_passages(documents: DataFrame, window_words: int = 50, with_text: bool = False) -> DataFrame:
    """Drop every word that lies in a window already seen in an earlier document.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. A window is
    ``window_words`` consecutive words; it is dropped if the same words also
    start anywhere in a document with a smaller id. Returns one row per
    document: doc_id, n_words, n_removed, kept_sha256 (of the kept words joined
    by one space) and, if asked for, that text as ``kept_text``. Null and empty
    texts have no words; repeated rows of one id never remove each other; rows
    without an id keep all words and remove none elsewhere. Windows are matched
    by two 64-bit hashes.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in textscan.blocks(batch.column(1)):
                rows = len(block.offsets) - 1
                doc, (start, count) = textscan.marked_ranges(batch.column(2), block.first, block.first + rows, "start", "windows")
                edges = np.r_[0, np.cumsum(np.bincount(doc, minlength=rows))]
                n_words, n_removed, digests, texts = [], [], [], []
                for row in range(rows):
                    words = block.data[block.offsets[row] : block.offsets[row + 1]].tobytes().split()
                    n_words.append(len(words))
                    if edges[row] < edges[row + 1]:
                        part = slice(edges[row], edges[row + 1])
                        steps = np.zeros(len(words) + 1, np.int64)
                        np.add.at(steps, start[part], 1)
                        np.add.at(steps, start[part] + count[part] + window_words - 1, -1)
                        words = list(compress(words, np.cumsum(steps)[:-1] == 0))
                    n_removed.append(n_words[-1] - len(words))
                    kept = b" ".join(words)
                    digests.append(hashlib.sha256(kept).hexdigest())
                    texts.append(kept.decode() if with_text else None)
                columns = [batch.column(0).slice(block.first, rows), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(digests)]
                names = ["doc_id", "n_words", "n_removed", "kept_sha256"]
                if with_text:
                    columns, names = [*columns, pa.array(texts, pa.string())], [*names, "kept_text"]
                yield pa.RecordBatch.from_arrays(columns, names)

    covered = covered_windows(documents, window_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows")).alias("covered"))
    schema = "doc_id long, n_words long, n_removed long, kept_sha256 string" + ", kept_text string" * with_text
    return textscan.map_batches(documents.select("doc_id", "text").join(covered, "doc_id", "left").select("doc_id", "text", "covered"), scan, schema)
