"""Tell the language of a text with hyperdimensional letter vectors.

Every letter has a random vector of +1 and -1. A run of three letters is bound
into the product of their vectors, each rotated by its place, and a text is the
sum over its runs. Texts of one language point the same way, so a text gets the
language whose prototype has the largest cosine with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm import textscan

RUN = 3
UNKNOWN = "und"
_BLOCK_BYTES = 1 << 19
_KINDS_AT_ONCE = 1 << 12


@cache
def _letters() -> np.ndarray:
    """Lower case of each letter; 0 for all that is no letter."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


@cache
def _letter_vector(letter: int, size: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, letter]).choice(np.array([-1, 1], np.int8), size)


def text_vectors(block: textscan.Block, size: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """A vector for each document of a block, and whether it has any letter."""
    codes = _letters()[np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), "<u4")]
    before = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)][block.offsets]
    rows = len(before) - 1
    with_letters = np.diff(np.r_[0, np.cumsum(codes > 0)][before]) > 0
    # Runs of other characters count as one word boundary.
    doc = np.repeat(np.arange(rows), np.diff(before))
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] > 0) | (codes[:-1] > 0) | (doc[1:] != doc[:-1])
    codes, doc = codes[keep], doc[keep]
    used = np.zeros(0x110000, bool)
    used[codes] = True
    letters = np.flatnonzero(used)
    number = np.zeros(0x110000, np.int64)
    number[letters] = np.arange(len(letters))
    symbol, n = number[codes], len(letters)
    at = np.flatnonzero(doc[RUN - 1 :] == doc[: len(doc) - RUN + 1]) if len(doc) >= RUN else np.zeros(0, int)
    run = np.zeros(len(at), np.int64)
    for place in range(RUN):
        run = run * n + symbol[at + place]
    kinds, run = np.unique(run, return_inverse=True) if n**RUN > 1 << 24 else _compact(run, n**RUN)
    table = np.array([_letter_vector(int(letter), size, seed) for letter in letters], np.int8).reshape(n, size)
    turned = [np.roll(table, RUN - 1 - place, axis=1) for place in range(RUN)]
    out, doc = np.zeros((rows, size), np.float32), doc[at]
    # Scripts with many letters have very many kinds of runs, so only some have their vectors at a time.
    for low in range(0, len(kinds), _KINDS_AT_ONCE):
        some = kinds[low : low + _KINDS_AT_ONCE]
        vectors = np.ones((len(some), size), np.float32)
        for place in range(RUN):
            vectors *= turned[place][some // n ** (RUN - 1 - place) % n]
        mine = slice(None) if len(some) == len(kinds) else (run >= low) & (run < low + len(some))
        own_doc, own_run = doc[mine], run[mine] - low
        step = max(1, (1 << 23) // len(some))
        edges = np.searchsorted(own_doc, np.arange(0, rows + step, step))
        for i, first in enumerate(range(0, rows, step)):
            part, m = slice(edges[i], edges[i + 1]), min(step, rows - first)
            counts = np.bincount((own_doc[part] - first) * len(some) + own_run[part], minlength=m * len(some))
            out[first : first + m] += counts.reshape(m, len(some)).astype(np.float32) @ vectors
    return out, with_letters


def _compact(values: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """As np.unique with the inverse, for small integers."""
    used = np.zeros(limit, bool)
    used[values] = True
    kinds = np.flatnonzero(used)
    number = np.zeros(limit, np.int32)
    number[kinds] = np.arange(len(kinds))
    return kinds, number[values]


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_languages(labelled: DataFrame, rows_per_language: int = 20_000, size: int = 1024, seed: int = 42) -> dict[str, np.ndarray]:
    """Prototype vector of each value of ``lang``.

    Needs ``doc_id``, ``text`` and ``lang``; rows without a language are left
    out. Languages with more rows are fitted on about ``rows_per_language`` of
    them, drawn by a hash of doc_id.
    """
    labelled = labelled.filter("lang is not null")
    part = labelled.groupBy("lang").agg(F.least(F.lit(1.0), F.lit(float(rows_per_language)) / F.count("*")).alias("part"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    # One row per language.
    sample = labelled.select("doc_id", "lang", "text").join(F.broadcast(part), "lang").filter(draw < F.col("part")).select("lang", "text")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for block in textscan.blocks(batch.column(1), _BLOCK_BYTES):
                vectors = _unit(text_vectors(block, size, seed)[0])
                own = langs[block.first : block.first + len(vectors)]
                for lang in set(own):
                    sums[lang] = sums.get(lang, 0) + vectors[own == lang].sum(axis=0, dtype=np.float64)
        names = list(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([sums[x].tolist() for x in names], pa.list_(pa.float64()))], ["lang", "total"]
        )

    parts = textscan.map_batches(sample, scan, "lang string, total array<double>").select("lang", F.posexplode("total").alias("i", "x"))
    rows = parts.groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("i", "x"))).alias("v"))
    return {r.lang: _unit(np.array([x.x for x in r.v])) for r in rows.collect()}


def predict_languages(documents: DataFrame, prototypes: dict[str, np.ndarray], seed: int = 42) -> DataFrame:
    """The language of each text: doc_id, lang_pred, score.

    Needs ``doc_id`` (long) and ``text``; other columns are ignored. ``score``
    is the cosine with the chosen prototype, 0 if negative. Texts without a
    letter, null and empty ones are ``und`` with score 0, and so is every text
    if there are no prototypes. Equal cosines go to the first language by name.
    """
    names = sorted(prototypes)
    table = np.array([prototypes[x] for x in names], np.float32)
    size = table.shape[-1]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, scores = [], []
            for block in textscan.blocks(batch.column(1), _BLOCK_BYTES):
                if not names:
                    langs, scores = langs + [UNKNOWN] * (len(block.offsets) - 1), scores + [0.0] * (len(block.offsets) - 1)
                    continue
                vectors, with_letters = text_vectors(block, size, seed)
                cosine = _unit(vectors) @ table.T
                best = cosine.argmax(axis=1)
                langs += [names[b] if ok else UNKNOWN for b, ok in zip(best, with_letters, strict=True)]
                scores += np.where(with_letters, np.clip(cosine.max(axis=1), 0, 1), 0).tolist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"])

    return textscan.map_batches(documents.select("doc_id", "text"), scan, "doc_id long, lang_pred string, score double")


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Whether a document is kept from training: one fold by the CRC-32 of its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == 0
