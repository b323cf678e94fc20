"""Corpus operators against plain Python on small made-up texts, with odd rows."""

import os
import random
from collections import Counter

import brute
import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimrisk.llm import decontamination, language, lines, mixing, paths, personal_data, quality, simhash, suffixes, textscan, tokens
from claimrisk.llm.skew import join_keys
from claimrisk.session import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, kmer int, start int, size int, component int"


def make(spark, texts, langs=None, sources=None):
    """A documents table; its last columns clash with names that operators use inside."""
    rows = [(d, t, (langs or {}).get(d, "en"), (sources or {}).get(d, "a"), 1, 2, 3, 4) for d, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, and null, empty, blank and long ones."""
    rng = random.Random(7)
    out = {i: sentence(rng, rng.randint(60, 200)) for i in range(12)}
    passage, long = sentence(rng, 70), sentence(rng, 5000)
    out |= {20: out[3], 21: out[3], 22: out[4].replace(" ", "\n", 3) + " more", 23: None, 24: "", 25: " \n\t", 26: None}
    out |= {30 + i: f"{sentence(rng, 40 + i)} {passage} {sentence(rng, 30)}" for i in range(5)}
    out |= {40: long, 41: "Zusätzliche Wörter ñ é " + long[3000:9000], 42: f"{passage} {passage}", 43: "one two", 44: "one two"}
    words = out[5].split()
    return out | {50 + i: " ".join([*words[:i], "x", *words[i + 1 :]]) for i in range(6)}


def test_near_duplicates_match_all_pairs(spark, texts):
    prints = {d: brute.fingerprint(t) for d, t in texts.items()}
    groups = brute.near_groups(prints)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(make(spark, texts)).collect()}
    assert got == {d: (f"{prints[d]:016x}", groups[d]) for d in texts}


def test_golay_keys_meet_for_every_four_bit_change():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 3000, np.uint64)
    other = base.copy()
    for _ in range(4):
        other ^= np.uint64(1) << rng.integers(0, 64, len(base)).astype(np.uint64)
    keys = [set() for _ in base], [set() for _ in base]
    for found, bits in zip(keys, (base, other), strict=True):
        for row, key in zip(*(x.tolist() for x in simhash.golay_keys(bits)), strict=True):
            found[row].add(key)
    assert all(a & b for a, b in zip(*keys, strict=True))


def test_repeated_passages_match_all_windows(spark, texts):
    got = paths.remove_repeated_passages(make(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute.without_repeats(texts)


def test_repeated_passages_that_branch(spark):
    """Texts made of the same blocks in changing order, also within one text, cut at any word."""
    rng = random.Random(29)
    blocks = [sentence(rng, rng.randint(20, 160)).split() for _ in range(12)]
    texts = {}
    for i in range(80):
        words = [w for _ in range(rng.randint(1, 6)) for w in rng.choice(blocks)]
        texts[i * 3] = " ".join(words[rng.randint(0, 30) : len(words) - rng.randint(0, 30)])
    got = paths.remove_repeated_passages(make(spark, texts)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in got} == brute.without_repeats(texts)


def test_long_repeats_become_one_path(spark):
    """A passage takes one row, however long it is, and two where another text leads into its middle."""
    passage = sentence(random.Random(31), 3000)

    def found(texts):
        edges = paths.stretches(make(spark, texts), 50).withColumn("branches", F.lit(False))
        return sorted((r.first_doc, r.n, r.path_windows) for r in paths.nonbranching_paths(edges).collect())

    assert found({1: passage, 2: passage, 3: passage}) == [(1, 3, 2951)]
    (_, rare, before), (_, often, after) = found({1: passage, 2: passage, 3: " ".join(passage.split()[1000:])})
    assert (rare, often) == (2, 3)
    assert before + after == 2951 and 1000 <= before < 1050


def test_shared_passages_cover_all_common_windows(spark, texts):
    rng = random.Random(11)
    for i in range(0, 60, 20):
        # Two documents share more to the left, ten others share more to the right with one of the two.
        left, middle, right = sentence(rng, 25), sentence(rng, 32), sentence(rng, 60)
        texts = texts | {100 + i: f"{left} {middle} {right}", 101 + i: f"{left} {middle} {sentence(rng, 60)}"}
        texts |= {102 + i + j: f"{sentence(rng, 40)} {middle} {right}" for j in range(10)}
    found, covered = {}, {}
    for d, t in texts.items():
        w = brute.words(t)
        for i in range(len(w) - 49):
            found.setdefault(tuple(w[i : i + 50]), []).append((d, i))
    for places in found.values():
        if len({d for d, _ in places}) > 1:
            for d, i in places:
                covered.setdefault(d, set()).update(range(i, i + 50))
    got = {}
    for r in suffixes.shared_passages(make(spark, texts)).collect():
        assert r.other_doc_id != r.doc_id
        got.setdefault(r.doc_id, set()).update(range(r.start_word, r.end_word))
    assert got == covered


def test_lines_one_word_apart(spark):
    texts = {
        1: "a b c d e\n\nshort line",
        2: "a b X d e\na b c d e\nshort word",
        3: "a b c d e f\nb c d e f\n a  b c d e ",
        4: None,
        5: "e d c b a",
    }
    got = {(r.doc_id, r.line_no): (r.edits, r.first_doc_id, r.first_line_no) for r in lines.repeated_lines(make(spark, texts)).collect()}
    assert got == {(2, 0): (1, 1, 0), (2, 1): (0, 1, 0), (3, 0): (1, 1, 0), (3, 1): (1, 3, 0), (3, 2): (0, 1, 0)}


def test_mix_meets_targets(spark, texts):
    sources = {d: (None, "b", "a", "ü", "")[d % 5] for d in texts}
    got = mixing.mix_sources(make(spark, texts, sources=sources), shard_words=500).collect()
    sizes = {s: sum(len(brute.words(texts[d])) for d in texts if sources[d] == s) for s in set(sources.values())}
    targets = brute.mix_targets(sizes)
    assert {r.doc_id for r in got} == set(texts) and all(r.taken <= 2 * r.size for r in got)
    for s in sizes:
        assert {round(r.target, 6) for r in got if r.source == s} == {round(targets[s], 6)}
        assert abs(sum(r.taken for r in got if r.source == s) - targets[s]) <= 40
    mixed = mixing.take_words(make(spark, texts, sources=sources), spark.createDataFrame(got)).collect()
    assert sum(len(brute.words(r.text)) for r in mixed) == sum(r.taken for r in got)
    # Each row twice: every row gets its own share, not one for each of its copies.
    twice = make(spark, texts, sources=sources).unionByName(make(spark, texts, sources=sources))
    again = mixing.take_words(twice, spark.createDataFrame(got + got)).collect()
    assert sum(len(brute.words(r.text)) for r in again) == 2 * sum(r.taken for r in got)


def test_mix_gives_each_row_its_own_words(spark, texts):
    """Also rows that share an id or have none, and exact copies among them."""
    documents = make(spark, texts).withColumn("doc_id", F.expr("if(doc_id % 3 = 0, null, doc_id % 4)"))
    documents = documents.unionByName(documents.filter("doc_id is null or doc_id = 1"))
    rows = mixing.mix_sources(documents, shard_words=2000).collect()
    mixed = mixing.take_words(documents, spark.createDataFrame(rows)).collect()
    expected = Counter(w for r in rows for w in [r.size] * (r.taken // r.size if r.size else 0) + [r.taken % r.size if r.size else 0] if w)
    assert Counter(len(brute.words(r.text)) for r in mixed) == expected


def test_personal_data(spark):
    # Invented addresses and numbers; the card and account numbers are published test numbers.
    texts = {
        1: "Mail jo.doe@mail.example.org, ü server 10.0.0.255 or 10.0.0.256. a@b a@b.c_d@e.f",
        2: "Card 4111 1111 1111 1111 not 4111 1111 1111 1112, call +49 (30) 123-4567 8",
        3: "Bank GB82 WEST 1234 5698 7654 32 not GB82 WEST 1234 5698 7654 33",
        4: "social security 123-45-6789",
        5: "part number 123-45-6789",
        6: None,
        7: "",
        8: "9" * 50_000 + "." + "a" * 50_000,
        9: " ü ".join(f"user{i}@example.org 10.0.{i}.1" for i in range(600)),
    }
    rows = {r.doc_id: r for r in personal_data.personal_data_report(make(spark, texts)).collect()}
    for d, text in texts.items():
        spans = brute.basic_spans(text)
        assert rows[d].base_sha256 == brute.span_digest(spans)
        assert [rows[d][f"n_{k}"] for k in ("email", "ip", "card", "phone")] == [sum(s[3] == k for s in spans) for k in ("email", "ip", "card", "phone")]
    assert rows[3].spans == "iban:5:32" and rows[4].spans == "national_id:16:27" and rows[5].spans == ""


def test_context_words_raise_scores(spark):
    # Invented numbers; the card number is a published test number.
    texts = {1: "call +49 30 1234567", 2: "it is +49 30 1234567", 3: "visa 4111111111111111", 4: "part 4111111111111111", 5: "host 10.0.0.1", 6: "see 10.0.0.1"}
    rows = {r.doc_id: r for r in personal_data.personal_data_report(make(spark, texts)).collect()}
    assert all(len(r.scores) == 1 for r in rows.values())
    assert all(rows[i].scores[0] > rows[i + 1].scores[0] >= personal_data.LEAST_SCORE for i in (1, 3, 5))


def test_bank_accounts_before_other_words(spark):
    # Published example accounts of several countries, in made-up sentences.
    accounts = ["ES9121000418450200051332", "AT611904300234573201", "BE68539007547034", "SE4550000000058398257466", "NO9386011117947"]
    accounts += ["PL61109010140000071219812874", "DE89370400440532013000", "GB82WEST12345698765432", "MT84MALT011000012345MTLCAST001S"]
    accounts += [" ".join(a[i : i + 4] for i in range(0, len(a), 4)) for a in accounts]
    texts = {i: f"ü to {a} BIC CAIXESBB 12" for i, a in enumerate(accounts)}
    texts |= {100: f"room AT12 {accounts[0]} {accounts[2]} 2024", 101: "ES9121000418450200051333 BIC"}
    got = {r.doc_id: r.spans for r in personal_data.personal_data_report(make(spark, texts)).collect()}
    found = {d: [s for s in spans.split(",") if s.startswith("iban")] for d, spans in got.items()}
    assert all(found[i] == [f"iban:5:{5 + len(a)}"] for i, a in enumerate(accounts))
    assert found[100] == ["iban:10:34", "iban:35:51"] and found[101] == []


def test_benchmark_items_with_edits(spark):
    rng = random.Random(3)
    items = {i: sentence(rng, 40) for i in range(5)}
    edited = items[1][:50] + "#" + items[1][53:120] + items[1][121:]
    texts = {
        1: f"{sentence(rng, 30)} {items[0].upper()} {sentence(rng, 9)}",
        2: f"é {edited}",
        3: sentence(rng, 300),
        4: None,
        5: items[2][: len(items[2]) // 2],
    }
    benchmark = spark.createDataFrame([*items.items(), (9, None), (10, "tiny")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): (texts[r.doc_id][r.start_char : r.end_char], r.edits) for r in decontamination.benchmark_passages(make(spark, texts), benchmark).collect()}
    assert set(got) == {(1, 0), (2, 1)}
    assert got[1, 0] == (items[0].upper(), 0) and got[2, 1][0] == edited and 0 < got[2, 1][1] <= 4


def test_benchmark_items_match_all_places(spark):
    """Items of all lengths are found where comparing them with every part of every text finds them."""
    rng = random.Random(11)
    items = {i: "".join(rng.choices("abcdefgh ", k=n)).strip() for i, n in enumerate([3, 7, 9, 10, 12, 17, 18, 19, 20, 33, 34, 50, 67, 90] * 3)}
    texts = {}
    for i, item in items.items():
        changed = list(item)
        for at in rng.sample(range(len(item)), min(len(item), int(len(item) * 0.06) + i % 2)):
            changed[at] = rng.choice(["", "#", item[at] + "#"])
        texts[i] = f"{sentence(rng, 5)} {''.join(changed)} {sentence(rng, 5)}"
    texts |= {100: "start", 101: "the art of it", 102: "art", 103: "他住在北京的城里"}
    items |= {100: "art", 101: "北京", 102: " "}
    got = decontamination.benchmark_passages(make(spark, texts), spark.createDataFrame([*items.items()], "item_id long, text string"))
    expected = {(d, i) for d, text in texts.items() for i, item in items.items() if item.strip() and brute.holds_item(text, item, 0.06)}
    assert {(r.doc_id, r.item_id) for r in got.collect()} == expected
    assert {(101, 100), (102, 100), (103, 101)} <= expected and (100, 100) not in expected and len(expected) > 25


def test_quality_learns_limits_per_group(spark):
    rng = random.Random(5)
    texts = {i: sentence(rng, 80) for i in range(120)} | {200: "### " * 3 + sentence(rng, 60).replace(" ", " ##"), 201: None, 202: "few", 203: "a b c " * 40}
    got = {r.doc_id: r for r in quality.quality_verdicts(make(spark, texts)).collect()}
    assert all(got[i].kept for i in range(120))
    assert not got[200].kept and not got[200].base_failed and all(got[i].base_failed and not got[i].kept for i in (201, 202, 203))
    assert got[203].n_repeat_words == 120 and got[201].n_words == 0


def test_small_sources_have_a_say_in_their_limits(spark):
    rng = random.Random(6)
    # Words of seven letters in a small source, of five in a large one.
    texts = {i: " ".join("".join(rng.choices("abcdefghij", k=7 if i < 90 else 5)) for _ in range(60)) for i in range(490)}
    got = quality.quality_verdicts(make(spark, texts, sources={i: "b" for i in range(90)})).collect()
    assert len(got) == 490 and all(r.kept for r in got)


def test_languages_told_apart(spark):
    rng = random.Random(9)
    letters = {"xa": "abcdeo", "xb": "abcdeü", "xc": "bcdfgh"}
    langs = {i: ("xa", "xb", "xc")[i % 3] for i in range(90)}
    texts = {i: " ".join("".join(rng.choices(letters[langs[i]], k=5)) for _ in range(40)) for i in langs}
    documents = make(spark, texts | {100: None, 101: "12 :)"}, langs | {100: None})
    prototypes = language.learn_languages(documents.filter("doc_id < 60"))
    got = {r.doc_id: r for r in language.predict_languages(documents, prototypes).collect()}
    assert [got[i].lang_pred for i in range(60, 90)] == [langs[i] for i in range(60, 90)]
    assert all(0 <= r.score <= 1 for r in got.values()) and got[100].lang_pred == got[101].lang_pred == "und"


def test_language_stage_keeps_texts_without_labels(spark):
    texts = {1: "some words", 2: "ein Text", 3: "ü", 4: None, 5: "", 6: "12 :)", 7: "12 :)", 8: "more words"}
    labels = [dict.fromkeys(texts), dict.fromkeys(texts, "und"), dict.fromkeys(texts) | {1: "en"}, dict.fromkeys(texts, "und") | {8: "en"}]
    for langs in labels:
        left = corpus_pipeline.known_language(spark, make(spark, texts, langs), "")
        assert {r.doc_id for r in left.collect()} == {1, 2, 3, 8}


def test_language_stage_names_unlabelled_texts(spark):
    texts = {i: ("abc bca cab " if i % 2 else "xyz zyx yxz ") * 5 for i in range(20)}
    langs = {i: None if i > 15 else "und" if i > 13 else ("aa", "zz")[i % 2 == 0] for i in texts}
    left = corpus_pipeline.known_language(spark, make(spark, texts, langs), "")
    assert {r.doc_id: r.lang for r in left.collect()} == {i: ("aa", "zz")[i % 2 == 0] for i in texts}


def test_long_text_of_many_letters_in_parts(monkeypatch):
    """Adding up few kinds of runs at a time gives the same vectors."""
    rng = np.random.default_rng(2)
    column = pa.array(["".join(map(chr, rng.integers(0x4E00, 0x5000, 3000))), "one two", None])
    whole = [language.text_vectors(b, 64, 1)[0] for b in textscan.blocks(column)]
    monkeypatch.setattr(language, "_KINDS_AT_ONCE", 50)
    assert all(np.array_equal(a, language.text_vectors(b, 64, 1)[0]) for a, b in zip(whole, textscan.blocks(column), strict=True))


def test_token_file_round_trip(spark, texts):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encoder = Tokenizer.from_file(file)
    texts = texts | {60: "two  spaces   three \n word\n\n x y  ", 61: " lead", 62: "it's 12,5 %\tü z"}
    # Made up: the name of a special token within texts, and cut in two by the end of one.
    texts |= {63: "a  <|endoftext|>  b <|endoftext|><|endoftext|>it's\n <|endoftext|>", 64: "<|endof", 65: "text|> <|endoftext|", 66: "<|endoftext|>"}
    path = fresh_path(spark, "tokens-test")
    tokens.write_tokens(make(spark, texts), file, path)
    got = tokens.read_tokens(spark, path, with_ids=True).orderBy("doc_id").collect()
    expected = brute.token_rows(texts, lambda t: encoder.encode(t, add_special_tokens=False).ids)
    assert [(r.doc_id, r.start, r.n_tokens, r.ids_crc32) for r in got] == expected
    assert encoder.decode(next(r.ids for r in got if r.doc_id == 60)[:-1]) == texts[60]


def test_pieces_with_equal_hashes_have_their_own_ids():
    """Words of a and b in Thue-Morse order and their mirror images share a polynomial hash."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    word = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    other = word.translate(str.maketrans("ab", "ba"))
    both = np.frombuffer((word + other).encode(), np.uint8)
    assert len(set(textscan.range_hashes(both, np.array([0, 4096]), np.array([4096, 8192])).tolist())) == 1
    encoder, plain = tokens.Encoder(definition), Tokenizer.from_str(definition)
    for texts in ([word], [other, "it is"], [f"x {word} {other}", word], ["it is"]):
        (block,) = textscan.blocks(pa.array(texts))
        ids, counts = encoder.encode(block)
        expected = [plain.encode(t, add_special_tokens=False).ids for t in texts]
        assert ids.tolist() == sum(expected, []) and counts.tolist() == [len(x) for x in expected]


def test_empty_tables(spark, texts):
    none = make(spark, texts).filter(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    results = [mixing.mix_sources(none), simhash.near_duplicates(none), suffixes.shared_passages(none), lines.repeated_lines(none)]
    results += [quality.quality_verdicts(none), personal_data.personal_data_report(none), paths.remove_repeated_passages(none)]
    results += [decontamination.benchmark_passages(make(spark, texts), benchmark)]
    assert [r.count() for r in results] == [0] * len(results)
    assert {r.lang_pred for r in language.predict_languages(make(spark, texts), language.learn_languages(none)).collect()} == {"und"}


def test_mixed_rows_that_differ_in_which_part_is_null(spark):
    """One id, with the same value once as source and once as text."""
    rows = [(1, "a b c", None), (1, None, "a b c"), (None, "a b c", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert docs.select(mixing._row_key()).distinct().count() == 3
    assert sorted(r["size"] for r in mixing.mix_sources(docs).collect()) == [0, 3, 3]


def test_join_with_a_hot_key(spark):
    """Hot, rare, unmatched and null keys join as in a plain join."""
    rows = spark.range(20000).selectExpr("if(id % 3 = 0, 1, id) AS k", "id AS v")
    rows = rows.unionByName(spark.sql("SELECT CAST(NULL AS LONG) AS k, -1L AS v"))
    keys = rows.groupBy("k").agg(F.count("*").alias("n"), F.min("v").alias("first")).filter("k % 2 = 1")
    got, plain = join_keys(rows, keys, ["k"]), rows.join(keys.drop("n"), "k")
    assert got.exceptAll(plain).count() == plain.exceptAll(got).count() == 0
    assert join_keys(rows, keys.limit(0), ["k"]).count() == 0
