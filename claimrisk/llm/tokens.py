"""Encode texts to token ids and store them as compressed byte planes.

A token file is a Parquet data set with one row per chunk of consecutive
documents. A chunk's ids are cut into blocks of ``BLOCK_IDS``; the four bytes
of the ids of a block are stored apart, as four planes, each compressed with
zstandard. High bytes hardly vary, so their planes nearly vanish. Each row also
has its index: the documents, their id counts and the size of every plane.
Spark commits the files, so a lost executor leaves no half-written chunk.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm import textscan

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 20
_CHUNK = (
    "part int, first_id long, n_ids long, doc_ids array<long>, doc_counts array<int>, plane_sizes array<int>, planes binary"
)


class Encoder:
    """Encodes texts word by word where that gives the same ids as whole texts.

    A byte-level tokenizer never merges across a space that precedes a visible
    character. So the ids of each distinct piece are found once and looked up
    by the piece's hash afterwards. Their bytes are compared, and where different
    pieces share a hash, the texts are encoded whole. So are all texts of other
    tokenizers.
    """

    most_pieces = 1_500_000

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        # Texts are cut at these tokens before all else; the longest wins.
        added = parts.get("added_tokens") or []
        names = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self.added = re.compile(b"|".join(map(re.escape, names)) or rb"(?!)")
        odd = any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in added) or len({t["normalized"] for t in added}) > 1
        split = parts.get("pre_tokenizer") or {}
        self.by_piece = (
            not odd and split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space") and not parts.get("normalizer")
        )
        vocabulary = self.tokenizer.get_vocab()
        self.id_bytes = np.zeros(max(vocabulary.values(), default=0) + 1, np.int64)
        self.id_bytes[list(vocabulary.values())] = [len(x) for x in vocabulary]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.start, self.count, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)
        self.text_start, self.text_size, self.text = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint8)

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: list[bytes], hashes: np.ndarray) -> None:
        spaced = np.array([p.startswith(b" ") for p in pieces], bool)
        order = np.r_[np.flatnonzero(spaced), np.flatnonzero(~spaced)]
        lengths = np.array([len(p) for p in pieces], np.int64)[order]
        n = int(spaced.sum())
        # Pieces that start with a space can be encoded in one string: a piece ends where its bytes do.
        together = [b"".join(pieces[i] for i in order[a : a + 4096] if spaced[i]).decode() for a in range(0, n, 4096)]
        ids = np.array([i for part in self._encode(together) for i in part], np.uint32)
        ends = np.searchsorted(np.cumsum(self.id_bytes[ids]), np.cumsum(lengths[:n])) + 1
        alone = self._encode([pieces[i].decode() for i in order[n:]])
        count = np.r_[np.diff(np.r_[0, ends]), [len(x) for x in alone]].astype(np.int64)
        ids = np.r_[ids, np.array([i for x in alone for i in x], np.uint32)]
        start = len(self.ids) + np.cumsum(count) - count
        at = np.searchsorted(self.known, np.sort(hashes[order]))
        sort = np.argsort(hashes[order])
        self.known = np.insert(self.known, at, hashes[order][sort])
        self.start, self.count = np.insert(self.start, at, start[sort]), np.insert(self.count, at, count[sort])
        self.ids = np.r_[self.ids, ids]
        text_start = len(self.text) + np.cumsum(lengths) - lengths
        self.text_start, self.text_size = np.insert(self.text_start, at, text_start[sort]), np.insert(self.text_size, at, lengths[sort])
        self.text = np.r_[self.text, np.frombuffer(b"".join(pieces[i] for i in order), np.uint8)]

    def _encode_whole(self, block: textscan.Block) -> tuple[np.ndarray, np.ndarray]:
        bounds = zip(block.offsets[:-1], block.offsets[1:], strict=True)
        found = self._encode([block.data[a:b].tobytes().decode() for a, b in bounds])
        return np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found], np.int64)

    def encode(self, block: textscan.Block) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a block's documents, and how many each has."""
        data, offsets = block.data, block.offsets
        if not self.by_piece:
            return self._encode_whole(block)
        cut = np.zeros(len(data) + 1, bool)
        after = data[1:]
        # These first bytes may start a white-space character beyond ASCII.
        visible = (after > 32) & ~np.isin(after, (0xC2, 0xE1, 0xE2, 0xE3))
        cut[: len(after)] = (data[:-1] == 32) & visible
        whole = data.tobytes()
        bounds = zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)
        marks = [m.span() for a, b in bounds for m in self.added.finditer(whole, a, b)]
        for a, b in marks:
            # White space before such a token ends a text, so it stays in one piece.
            cut[max(a - 1, 0) : b] = False
        cut[[x for mark in marks for x in mark]] = True
        cut[offsets] = True
        edge = np.flatnonzero(cut)
        start, end = edge[:-1], edge[1:]
        hashes, first, piece = np.unique(textscan.range_hashes(data, start, end), return_index=True, return_inverse=True)
        if len(self.known) > self.most_pieces:
            self._forget()
        place = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        if len(self.known):
            new = self.known[np.minimum(place, len(self.known) - 1)] != hashes
        if new.any():
            self._learn([whole[start[i] : end[i]] for i in first[new]], hashes[new])
            place = np.searchsorted(self.known, hashes)
        place = place[piece]
        if not np.array_equal(self.text[textscan.ranges(self.text_start[place], self.text_size[place])], data):
            return self._encode_whole(block)
        count = self.count[place]
        before = np.r_[0, np.cumsum(count)]
        return self.ids[textscan.ranges(self.start[place], count)], np.diff(before[np.searchsorted(start, offsets)])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> Encoder:
    return Encoder(definition)


def pack(ids: np.ndarray) -> tuple[list[int], bytes]:
    """Compress ids as byte planes, block by block: sizes of the planes, and the planes."""
    squeeze = zstandard.ZstdCompressor(level=1).compress
    planes = [
        squeeze(np.ascontiguousarray(plane).tobytes())
        for at in range(0, len(ids), BLOCK_IDS)
        for plane in ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
    ]
    return [len(p) for p in planes], b"".join(planes)


def unpack(sizes: list[int], planes: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    expand, edges = zstandard.ZstdDecompressor().decompress, np.r_[0, np.cumsum(sizes)].astype(int)
    parts = [np.frombuffer(expand(planes[a:b]), np.uint8) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    blocks = [np.stack(parts[i : i + 4], axis=1).reshape(-1).view("<u4") for i in range(0, len(parts), 4)]
    return np.concatenate(blocks) if blocks else np.zeros(0, "<u4")


def write_tokens(documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 0) -> None:
    """Encode all texts in order of doc_id and write them as a token file to ``path``.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. Each
    document ends with ``end_id``; null and empty texts have only that. Repeated
    rows are written each time. ``path`` must not exist.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = documents.sparkSession.sparkContext.broadcast(f.read())

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, written = _encoder(definition.value), TaskContext.get().partitionId(), 0
        docs, counts, ids, size = [], [], [], 0

        def chunk() -> pa.RecordBatch:
            sizes, planes = pack(np.concatenate(ids))
            values = [[part], [written], [size], [docs], [counts], [sizes], [planes]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary()]
            names = ["part", "first_id", "n_ids", "doc_ids", "doc_counts", "plane_sizes", "planes"]
            return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(values, types, strict=True)], names)

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for block in textscan.blocks(batch.column(1), 2 * textscan.BLOCK_BYTES):
                found, count = encoder.encode(block)
                ends = np.cumsum(count)
                docs += doc_ids[block.first : block.first + len(count)]
                counts += (count + 1).tolist()
                ids.append(np.insert(found, ends, np.uint32(end_id)))
                size += len(ids[-1])
                if size >= CHUNK_IDS:
                    yield chunk()
                    written += size
                    docs, counts, ids, size = [], [], [], 0
        if docs:
            yield chunk()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    textscan.map_batches(ordered, scan, _CHUNK).write.option("compression", "none").parquet(path)


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Documents of a token file: doc_id, start, n_tokens, ids_crc32, and ``ids`` if asked for.

    ``start`` is the number of ids before the document in the whole file.
    """
    chunks = spark.read.schema(_CHUNK).parquet(path)
    # One row for each task that wrote the file.
    parts = chunks.groupBy("part").agg(F.sum("n_ids").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, first, docs, counts, sizes, planes = (batch.column(i)[row].as_py() for i in range(6))
                ids = unpack(sizes, planes)
                ends = np.cumsum(counts)
                starts = ends - counts
                texts = [ids[a:b] for a, b in zip(starts, ends, strict=True)]
                columns = [
                    pa.array([part] * len(docs), pa.int32()),
                    pa.array(docs, pa.int64()),
                    pa.array(first + starts, pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.array([zlib.crc32(x.tobytes()) for x in texts], pa.int64()),
                ]
                names = ["part", "doc_id", "place", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns, names = [*columns, pa.array([x.tolist() for x in texts], pa.list_(pa.int64()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    schema = "part int, doc_id long, place long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    read = textscan.map_batches(chunks.select("part", "first_id", "doc_ids", "doc_counts", "plane_sizes", "planes"), scan, schema)
    return read.join(parts.select("part", "before"), "part").select(
        "doc_id", (F.col("before") + F.col("place")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids
    )
