"""Find benchmark items inside documents, allowing for edits.

By the q-gram lemma, a passage within k edits of an item of m characters shares
at least m + 1 - q * (k + 1) of its q-grams, at places that shift by at most k.
Shared q-grams are counted in overlapping bands of diagonals (place in the
document minus place in the item); only bands that reach the bound are aligned. Items too short
for that bound have shorter q-grams.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm import textscan

GRAM = 10
_FILTER_BITS = 22


class Items(NamedTuple):
    """Benchmark items whose q-grams have ``gram`` characters, and these q-grams in order of hash."""

    gram: int
    ids: list[int]
    texts: list[str]
    edits: np.ndarray
    least: np.ndarray
    grams: np.ndarray
    item: np.ndarray
    place: np.ndarray
    seen: np.ndarray


@cache
def _lower_case() -> np.ndarray:
    """Lower case of each code point, and a blank for white space."""
    table = np.arange(0x110000, dtype=np.uint32)
    for code in range(0x10000):
        low = chr(code).lower()
        table[code] = 32 if chr(code).isspace() else ord(low) if len(low) == 1 else code
    return table


def _characters(data: np.ndarray) -> np.ndarray:
    return _lower_case()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")]


def _text(characters: np.ndarray) -> str:
    return characters.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass")


def _grams(characters: np.ndarray, gram: int) -> np.ndarray:
    at = np.arange(max(0, len(characters) - gram + 1))
    return textscan.range_hashes(characters, at, at + gram)


def index_items(rows: list[tuple[int, str]], edit_rate: float) -> list[Items]:
    """Index items for ``passages``, by the longest q-grams (up to ``GRAM``) of which k edits must leave one."""
    by_gram: dict[int, list[tuple[int, np.ndarray]]] = {}
    for item_id, text in rows:
        characters = _characters(np.frombuffer(text.strip().encode(), np.uint8))
        gram = min(GRAM, len(characters) // (int(len(characters) * edit_rate) + 1))
        by_gram.setdefault(gram, []).append((item_id, characters))
    return [_index(gram, by_gram[gram], edit_rate) for gram in sorted(by_gram)]


def _index(gram: int, rows: list[tuple[int, np.ndarray]], edit_rate: float) -> Items:
    texts = [characters for _, characters in rows]
    length = np.array([len(t) for t in texts], np.int64)
    edits = (length * edit_rate).astype(np.int64)
    grams = [_grams(t, gram) for t in texts]
    flat = np.concatenate(grams)
    order = np.argsort(flat, kind="stable")
    seen = np.zeros(1 << _FILTER_BITS, bool)
    seen[flat >> np.uint64(64 - _FILTER_BITS)] = True
    item = np.repeat(np.arange(len(rows)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    least = length + 1 - gram * (edits + 1)
    return Items(gram, [i for i, _ in rows], [_text(t) for t in texts], edits, least, flat[order], item[order], place[order], seen)


def best_alignment(pattern: str, text: str) -> tuple[int, int]:
    """Least edits that turn ``pattern`` into some part of ``text``, and where that part ends.

    One column of the alignment is two integers whose bits say where it rises
    or falls.
    """
    masks: dict[str, int] = {}
    for i, c in enumerate(pattern):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, edits = full, 0, len(pattern)
    best = (edits, 0)
    for end, c in enumerate(text, 1):
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
        if edits < best[0]:
            best = (edits, end)
    return best


def _joined(pair: str) -> bool:
    """Whether two neighbouring characters belong to one word; scripts from U+2E80 on put no space between words."""
    return len(pair) == 2 and pair.isalnum() and max(pair) < "\u2e80"


def passages(characters: np.ndarray, starts: np.ndarray, items: Items) -> Iterator[tuple[int, int, int, int, int]]:
    """(document, item id, start, end, edits) in documents laid end to end, which begin at ``starts``."""
    grams = _grams(characters, items.gram)
    hit = np.flatnonzero(items.seen[grams >> np.uint64(64 - _FILTER_BITS)])
    low, high = (np.searchsorted(items.grams, grams[hit], side) for side in ("left", "right"))
    doc = np.searchsorted(starts, hit, "right") - 1
    inside = hit + items.gram <= starts[doc + 1]
    hit, low, high, doc = hit[inside], low[inside], high[inside], doc[inside]
    entry = textscan.ranges(low, high - low)
    hit, doc, item = np.repeat(hit, high - low), np.repeat(doc, high - low), items.item[entry]
    shift = hit - starts[doc] - items.place[entry] + len(characters)
    # Bands are twice as wide as the largest drift and overlap by half.
    width = items.edits[item] + 1
    band = np.concatenate([shift // width, shift // width - 1])
    key = np.stack([np.tile(doc, 2), np.tile(item, 2), band])
    if not key.size:
        return
    order = np.lexsort(key[::-1])
    key = key[:, order]
    new = np.flatnonzero(np.r_[True, (key[:, 1:] != key[:, :-1]).any(axis=0)])
    shared = np.diff(np.r_[new, key.shape[1]])
    good = new[shared >= items.least[key[1, new]]]
    found = set()
    for doc, item, band in key[:, good].T.tolist():
        pattern, edits = items.texts[item], int(items.edits[item])
        first = band * (edits + 1) - len(characters) - edits
        begin = int(starts[doc]) + max(0, first)
        stop = min(int(starts[doc + 1]), int(starts[doc]) + first + len(pattern) + 4 * edits + 2)
        region = _text(characters[begin:stop])
        at = region.find(pattern)
        if at >= 0:
            used, start, end = 0, at, at + len(pattern)
        else:
            used, end = best_alignment(pattern, region)
            start = end - best_alignment(pattern[::-1], region[:end][::-1])[1]
        if len(pattern) < GRAM:
            first, last = begin + start, begin + end
            if _joined(_text(characters[max(first - 1, int(starts[doc])) : first + 1])) or _joined(_text(characters[last - 1 : min(last + 1, int(starts[doc + 1]))])):
                continue
        if used <= edits:
            offset = begin - int(starts[doc])
            found.add((doc, item, offset + start, offset + end, used))
    for doc, item, *passage in sorted(found):
        yield doc, items.ids[item], *passage


def benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06, block_characters: int = 2_000_000
) -> DataFrame:
    """Where documents contain benchmark items, up to ``edit_rate`` edits a character.

    ``documents`` needs doc_id (long) and text, ``benchmark`` item_id (long) and
    text; other columns are ignored. Case and the kind of white space don't
    count. Returns one row per passage: doc_id, item_id, start_char, end_char
    (exclusive), edits. Null and blank texts match nothing. Items under 10
    characters match whole words only, so that "art" is not found in "start";
    repeated rows repeat their passages; either table may be empty. The
    benchmark is indexed in blocks of about ``block_characters``, and each block
    is searched for in all documents, so no index outgrows a task.
    """
    spark = documents.sparkSession
    schema = "doc_id long, item_id long, start_char long, end_char long, edits int"
    usable = benchmark.select("item_id", "text").filter(F.length(F.trim("text")) > 0).distinct()
    total = usable.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = -(-total // block_characters)
    result = spark.createDataFrame([], schema)
    for number in range(n_blocks):
        rows = usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == number).collect()
        rows = sorted((tuple(r) for r in rows if r.text.strip()), key=repr)
        if not rows:
            continue
        shared = spark.sparkContext.broadcast(index_items(rows, edit_rate))

        def scan(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for block in textscan.blocks(batch.column(1)):
                    # Continuation bytes are no characters of their own.
                    before = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
                    characters = _characters(block.data)
                    found = [f for part in items for f in passages(characters, before[block.offsets], part)]
                    ids = batch.column(0).take(pa.array([block.first + f[0] for f in found], pa.int64()))
                    columns = [ids, pa.array([f[1] for f in found], pa.int64())]
                    columns += [pa.array([f[i] for f in found], t) for i, t in ((2, pa.int64()), (3, pa.int64()), (4, pa.int32()))]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "start_char", "end_char", "edits"])

        result = result.unionByName(textscan.map_batches(documents.select("doc_id", "text"), scan, schema))
    return result
