"""Rule out low-quality texts with thresholds learned per language and source.

What is usual differs: German words are longer, forum posts repeat more. So
each measure is summed up in quantile sketches per language and source, which
merge from any number of tasks, and a text must lie within the spread of its
own group. The fewer texts a group has, the more its language counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.session import materialize

SYMBOLS = b"#*$%&|<>"
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each measure, and the least spread that its groups are taken to have: a group
# of texts without any symbol must not rule out a single one.
MEASURES = {
    "symbol_share": ("n_symbols / greatest(word_chars, 1)", 0.01),
    "repeat_share": ("n_repeat_words / greatest(n_words, 1)", 0.1),
    "dup_lines_per_word": ("n_dup_lines / greatest(n_words, 1)", 0.02),
    "word_length": ("word_chars / greatest(n_words, 1)", 0.5),
}
_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS)] = True


def _again(hashes: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal another of their document, and which equal an earlier one."""
    key = textscan.mix(hashes ^ (doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    any_other, earlier = np.zeros(len(key), bool), np.zeros(len(key), bool)
    any_other[order] = np.r_[same, False] | np.r_[False, same] if len(key) else False
    earlier[order[1:]] = same
    return any_other, earlier


def count_block(block: textscan.Block) -> list[np.ndarray]:
    """The counts in ``_COUNTS`` for each document of a block."""
    words, rows = textscan.scan(block), len(block.offsets) - 1

    def per_doc(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(mask)][block.offsets])

    first = textscan.first_words(words, block)
    letters = np.r_[0, np.cumsum((block.data & 0xC0) != 0x80)]
    length = letters[words.end] - letters[words.start]
    word_chars = np.bincount(words.doc, length, rows).astype(np.int64)
    cut = np.zeros(len(block.data) + 1, bool)
    cut[1:] = block.data == 10
    starts = np.union1d(np.flatnonzero(cut), block.offsets[:-1])
    starts = starts[starts < len(block.data)]
    ends = np.r_[starts[1:], len(block.data)]
    # A line ends before its line feed; the last of a document has none.
    ends = np.where((ends > starts) & (block.data[np.maximum(ends, 1) - 1] == 10), ends - 1, ends) if len(ends) else ends
    with_word = np.searchsorted(words.start, ends) > np.searchsorted(words.start, starts)
    starts, ends = starts[with_word], ends[with_word]
    line_doc = np.searchsorted(block.offsets, starts, "right") - 1
    _, repeated = _again(textscan.range_hashes(block.data, starts, ends), line_doc)
    triples, inside = textscan.window_hashes(words, 3)
    at = np.flatnonzero(inside)
    twice = at[_again(triples[at], words.doc[at])[0]]
    covered = np.zeros(len(words.hash), bool)
    for place in range(3):
        covered[twice + place] = True
    return [np.diff(first), word_chars, per_doc(_IS_SYMBOL[block.data]), np.bincount(line_doc[repeated], minlength=rows), np.bincount(words.doc[covered], minlength=rows)]


def text_counts(documents: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each text; null texts have no words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [count_block(block) for block in textscan.blocks(batch.column(3))]
            counts = [np.concatenate(c).astype(np.int64) for c in zip(*parts, strict=True)] if parts else [[]] * len(_COUNTS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *[pa.array(c, pa.int64()) for c in counts]], ["doc_id", "lang", "source", *_COUNTS])

    schema = "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS)
    return textscan.map_batches(documents.select("doc_id", "lang", "source", "text"), scan, schema)


def _limits(measure: str, spread: float, reach: float, weight: Column) -> Column:
    """(low, high): the middle half of a group, widened by ``reach`` spreads.

    ``weight`` is the share of the group's own quartiles; the rest is its language's.
    """

    def quartile(q: float) -> Column:
        own, lang = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for sketch in (measure, f"lang_{measure}"))
        return lang + weight * (own - lang)

    low, high = quartile(0.25), quartile(0.75)
    margin = reach * F.greatest(high - low, F.lit(spread))
    return F.struct((low - margin).alias("low"), (high + margin).alias("high"))


def quality_verdicts(
    documents: DataFrame, least_words: int = 50, most_repeated: int = 50, even_group: int = 100, reach: float = 3.0
) -> DataFrame:
    """Counts of each text and whether it is kept.

    Needs ``doc_id`` (long), ``text``, ``lang`` and ``source``; other columns are
    ignored. A text fails at once (``base_failed``) with fewer than
    ``least_words`` words or more than ``most_repeated`` percent repeated ones.
    The others are kept if every measure in ``MEASURES`` lies within its limits:
    the quartiles of the group, widened by ``reach`` times their distance. The
    limits are learned from all texts that pass the first rules, per language
    and source. A group's quartiles are blended with its language's: both count
    the same at ``even_group`` texts, and its own count more as it grows. Null languages and sources are groups of their own; null and empty
    texts fail; repeated rows count each time.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counts = materialize(text_counts(documents).withColumn("base_failed", failed), "text-counts")
    measured = counts.withColumns({name: F.expr(rule) for name, (rule, _) in MEASURES.items()})
    by_source = materialize(
        measured.filter("not base_failed").groupBy("lang", "source").agg(F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]),
        "quality-sketches",
    )
    by_lang = by_source.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"lang_{m}") for m in MEASURES])
    limits = by_source.withColumnRenamed("lang", "own_lang").join(by_lang, F.col("own_lang").eqNullSafe(F.col("lang")))
    weight = F.col("n") / (F.col("n") + F.lit(even_group))
    limits = limits.select(
        "own_lang",
        F.col("source").alias("own_source"),
        *[_limits(m, s, reach, weight).alias(f"{m}_limits") for m, (_, s) in MEASURES.items()],
    )
    own = F.col("lang").eqNullSafe(F.col("own_lang")) & F.col("source").eqNullSafe(F.col("own_source"))
    usual = F.lit(True)
    for m in MEASURES:
        usual &= F.col(m).between(F.col(f"{m}_limits.low"), F.col(f"{m}_limits.high"))
    kept = ~F.col("base_failed") & F.coalesce(usual, F.lit(False))
    return measured.join(limits, own, "left").select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"))
