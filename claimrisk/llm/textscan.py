"""Words of many documents at once, as numpy arrays.

Words are runs of bytes other than ASCII white space. Functions work on a
*block*: the UTF-8 bytes of some documents laid end to end, with the offset of
each document. A block holds about a megabyte, or one document if that is
longer, so a task's memory follows its longest document, not its partition.

Hashes are polynomial over bytes (or over word hashes), modulo 2**64, and then
mixed; equal content gives equal hashes wherever it stands.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 1 << 20
SPACES = b"\t\n\x0b\x0c\r "

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


class Block(NamedTuple):
    """Documents ``first`` to ``first + len(offsets) - 1`` of a batch."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte range, document (row of the block) and hash of each word."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks; a null counts as an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, content = column.buffers()
    offsets = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, np.uint8) if content else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        stop = min(stop, len(column))
        yield Block(row, data[offsets[row] : offsets[stop]], offsets[row : stop + 1] - offsets[row])
        row = stop


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        steps = np.full(max(n, 1 << 20), _BASE if kind == "up" else _BASE_INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.multiply.accumulate(steps)
    return _powers[kind][:n]


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * _power("up", n), out=sums[1:])
    return mix((sums[end] - sums[start]) * _power("down", n + 1)[start])


def scan(block: Block) -> Words:
    """All words of the block's documents, in order."""
    word = ~_IS_SPACE[block.data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    filled = np.flatnonzero(np.diff(block.offsets))
    first, last = block.offsets[filled], block.offsets[filled + 1] - 1
    begins[first], ends[last] = word[first], word[last]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    doc = np.searchsorted(block.offsets, start, "right") - 1
    return Words(start, end, doc, range_hashes(block.data, start, end))


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words, and whether it lies in one document."""
    n = max(0, len(words.hash) - length + 1)
    at = np.arange(n)
    return range_hashes(words.hash, at, at + length), words.doc[:n] == words.doc[length - 1 :][:n]


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Position of the least hash in each run of ``window``; the first of equals.

    The choice depends on the hashes alone, so equal text is marked at equal
    places in every document. The upper half of a hash decides.
    """
    if len(hashes) < window:
        return np.zeros(0, np.int64)
    low = np.uint64(0xFFFFFFFF)
    best, width = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), 1
    while width * 2 <= window:
        best, width = np.minimum(best[:-width], best[width:]), width * 2
    if width < window:
        best = np.minimum(best[: width - window], best[window - width :])
    return (best & low).astype(np.int64)


def first_words(words: Words, block: Block) -> np.ndarray:
    """Position of each document's first word in the block."""
    return np.searchsorted(words.doc, np.arange(len(block.offsets)))


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[0], start[0] + 1, ... for ``count[0]`` numbers, then the next range."""
    before = np.cumsum(count) - count
    return np.arange(int(count.sum())) + np.repeat(start - before, count)


def marked_ranges(column: pa.Array, first: int, stop: int, *fields: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Rows ``first`` to ``stop`` of a list<struct> column, flat: row of each item, and its fields."""
    part = column.slice(first, stop - first)
    lengths = np.diff(part.offsets.to_numpy()) if not part.null_count else np.array([len(x) if x.is_valid else 0 for x in part])
    items = part.flatten()
    return np.repeat(np.arange(stop - first), lengths), [items.field(f).to_numpy(zero_copy_only=False) for f in fields]


def map_batches(frame: DataFrame, scan: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow``, with this package on the path of the Python workers.

    The path helps where workers see the same disk as the driver. Elsewhere the
    package comes with ``--py-files`` or is installed.
    """
    known = frame.sparkSession.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    if root not in known.get("PYTHONPATH", "").split(os.pathsep):
        known["PYTHONPATH"] = os.pathsep.join(filter(None, [known.get("PYTHONPATH"), root]))
    return frame.mapInArrow(scan, schema)
