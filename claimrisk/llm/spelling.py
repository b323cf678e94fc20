"""Groups spelling variants: words that one inserted, deleted or replaced letter turns into each other.

The words form a trie that is held as rows. A frontier of states (word,
position, node, edited) walks down it, one level per join: a state goes on to
the child that its word names, or spends its one edit on another child or by
skipping a letter. Where few words are left below a node, the rest of the word
decides. Every word walks forwards and backwards and spends its edit in the
second half only, so no state has to try all letters near the root, where
every word passes.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimrisk.llm import textscan
from claimrisk.llm.skew import join_keys
from claimrisk.session import materialize

# Letters a-z and U+00C0 to U+00FF, in UTF-8 after lower-casing A-Z.
_RUN = re.compile(rb"(?:[a-z]|\xc3[\x80-\xbf])+")
# A byte that begins a character other than these letters: a text can be cut there.
_BREAK = re.compile(rb"[\x00-`{-\x7f\xc2\xc4-\xf4]")
_PART_BYTES = 1 << 20
_WORDS_AT_ONCE = 1 << 17
# Below a node with at most this many words, words are compared directly.
LEAF_WORDS = 8
END = "."


def _parts(text: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(text):
        found = _BREAK.search(text, start + _PART_BYTES)
        stop = found.start() if found else len(text)
        yield text[start:stop]
        start = stop


def _slip(word: bytes, seed: int, every: int) -> bytes:
    """Drop one letter of ``word`` if its checksum says so."""
    h = zlib.crc32(word, seed)
    if h % every:
        return word
    letters = word.decode()
    at = h % len(letters)
    return (letters[:at] + letters[at + 1 :]).encode()


def count_words(documents: DataFrame, slip_every: int | None = None) -> DataFrame:
    """(word, n) over whole texts; words are runs of letters, with A-Z in lower case.

    With ``slip_every``, one in so many (document, word) pairs loses a letter,
    chosen by a checksum: typing errors whose right spelling is known.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()

        def flush() -> pa.RecordBatch:
            words = pa.array(list(found.keys()), pa.binary()).cast(pa.string())
            out = pa.RecordBatch.from_arrays([words, pa.array(list(found.values()), pa.int64())], ["word", "n"])
            found.clear()
            return out

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1).cast(pa.large_binary()), strict=True):
                seed = zlib.crc32(f"{doc_id.as_py()}:".encode())
                for part in _parts((text.as_py() or b"").lower()):
                    for word, n in Counter(_RUN.findall(part)).items():
                        found[_slip(word, seed, slip_every) if slip_every else word] += n
                    if len(found) > _WORDS_AT_ONCE:
                        yield flush()
        if found:
            yield flush()

    counted = textscan.map_batches(documents.select("doc_id", "text"), scan, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _state(walker: Column, pos: Column, node: Column, edited: Column) -> list[Column]:
    """A row of the frontier, with the letters that its next step depends on."""
    own, following = F.substring(walker, pos + 1, F.lit(1)), F.substring(walker, pos + 2, F.lit(1))
    may_edit = ~edited & (pos >= F.floor((F.length(walker) - 1) / 2)) & (own != END)
    parts = {"walker": walker, "pos": pos, "node": node, "edited": edited, "own": own, "following": following, "may_edit": may_edit}
    return [c.alias(name) for name, c in parts.items()]


def _children(states: DataFrame) -> DataFrame:
    """One row per node: its children, the words below each, and how these go on where they are few."""
    words = states.filter("not edited")
    counts = materialize(words.groupBy("node", "own").agg(F.count("*").alias("n")), "trie-edges")
    rest = words.select("node", "own", F.expr("substring(walker, pos + 2)").alias("rest"))
    few = join_keys(rest, counts.withColumn("words", F.col("n")), ["node", "own"]).filter(F.col("words") <= LEAF_WORDS)
    ends = few.groupBy("node", "own").agg(F.collect_list("rest").alias("rests"))
    kids = counts.join(ends, ["node", "own"], "left").groupBy("node")
    return materialize(kids.agg(F.collect_list(F.struct(F.col("own").alias("letter"), "n", "rests")).alias("kids"), F.sum("n").alias("n")), "trie-nodes")


def _step(entered: DataFrame) -> DataFrame:
    """The next frontier, from pairs of a state and a child ``k`` of its node.

    Where few words are below the child, the state ends there: ``found`` lists
    how the words near its own go on.
    """
    here = F.col("k.letter")
    follows = here == F.col("own")
    # Of two words with a replaced letter, the one with the lesser letter finds the other.
    replaces = F.col("may_edit") & (here > F.col("own"))
    # In a run of equal letters, skipping the last stands for skipping any.
    skips = F.col("may_edit") & (F.col("own") != F.col("following")) & (here == F.col("following"))
    one = F.when(follows | replaces, F.struct((F.col("pos") + 1).alias("pos"), (F.col("edited") | ~follows).alias("edited")))
    two = F.when(skips, F.struct((F.col("pos") + 2).alias("pos"), F.lit(True).alias("edited")))
    moved = entered.filter(follows | replaces | skips).select("walker", F.concat("node", here).alias("node"), "k.n", "k.rests", F.explode(F.array_compact(F.array(one, two))).alias("m"))
    rest = F.expr("substring(walker, m.pos + 1)")
    same = F.when(F.array_contains("rests", rest), F.array(rest))
    close = F.filter("rests", lambda r: (r > rest) & (F.levenshtein(r, rest, 1) == 1))
    found = F.when(F.col("n") <= LEAF_WORDS, F.when(F.col("m.edited"), same).otherwise(close))
    moved = moved.withColumn("found", found).filter((F.col("n") > LEAF_WORDS) | (F.size("found") > 0))
    return moved.select(*_state(F.col("walker"), F.col("m.pos"), F.col("node"), F.col("m.edited")), "found")


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs of ``words`` that differ by one letter, both ways round.

    ``words`` has distinct, non-empty words without full stops. The number of
    levels is the longest beginning or end that more than ``LEAF_WORDS`` words
    share; each level is one join over the states still on their way.
    """
    forwards = words.select(F.lit("<").alias("node"), F.concat("word", F.lit(END)).alias("walker"))
    backwards = words.select(F.lit(">").alias("node"), F.concat(F.reverse("word"), F.lit(END)).alias("walker"))
    # Up to half of the shortest word nobody may edit, so all start there.
    start = (words.agg(F.min(F.length("word"))).first()[0] or 0) // 2
    states = forwards.unionByName(backwards).withColumn("node", F.concat("node", F.substring("walker", 1, start)))
    states = states.select(*_state(F.col("walker"), F.lit(start), F.col("node"), F.lit(False)))
    states, levels = materialize(states, "trie-frontier"), []
    while not states.isEmpty():
        moved = join_keys(states, _children(states), ["node"]).withColumn("k", F.explode("kids"))
        stepped = materialize(_step(moved), "trie-frontier")
        levels.append(stepped.filter("found is not null").select("node", "walker", F.explode("found").alias("rest")))
        states = stepped.filter("found is null").drop("found")
    if not levels:
        return words.select("word", F.col("word").alias("near")).limit(0)

    def plain(spelled: Column) -> Column:
        inner = F.regexp_replace(spelled, "[<>.]", "")
        return F.when(F.col("node").startswith(">"), F.reverse(inner)).otherwise(inner)

    found = reduce(DataFrame.unionByName, levels).select(plain(F.col("walker")).alias("a"), plain(F.concat("node", "rest")).alias("b"))
    found = found.select(F.explode(F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near")), F.struct(F.col("b").alias("word"), F.col("a").alias("near")))).alias("p"))
    return found.select("p.*").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form) by following forms to the last.

    Every round doubles the steps taken. A form is at least twice as frequent
    as its word, so there are few steps and no circles.
    """
    now = materialize(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = now.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if now.join(further, "root", "left_semi").isEmpty():
            return now
        now = materialize(now.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots")


def spelling_variants(documents: DataFrame, least_letters: int = 5, least_count: int = 3, ratio: int = 2, slip_every: int | None = None) -> DataFrame:
    """The usual spelling of each word of ``documents``.

    Needs ``doc_id`` and ``text``; other columns are ignored. Takes words of at
    least ``least_letters`` letters that occur ``least_count`` times or more.
    ``form`` is the most frequent word one letter away (the first in code-point
    order among equals), if it occurs at least ``ratio`` times as often; else
    null. ``root`` is the last word reached over forms. Returns word, form,
    root, n, n_near (words one letter away) and form_n. Null and empty texts
    have no words; repeated rows count each time; an empty table gives no rows.
    Long texts are read in parts of a megabyte.
    """
    words = count_words(documents, slip_every).filter((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = materialize(words, "word-counts")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    judged = words.join(best, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.near").alias("near"), (-F.col("best.rank")).alias("near_n"))
    usual = F.col("near_n") >= ratio * F.col("n")
    judged = materialize(judged.select("word", "n", "n_near", F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n")), "spelling-forms")
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
