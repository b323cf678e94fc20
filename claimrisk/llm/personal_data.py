"""Find personal data: patterns propose spans, checks confirm them, context scores them.

Spans are found with ``split`` and ``regexp_extract_all``, which cut a text at
the same matches: the lengths of the parts give each match's place.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Kind(NamedTuple):
    """``needs`` is a string that every match contains, or none.

    ``worth`` is the score of a match that passes its checks, before context.

    With ``head``, the pattern takes that many characters and looks ahead to the
    match, its group 1: the next match may start within one that its check fails.
    """

    name: str
    pattern: str
    needs: str
    base: bool
    context: str
    worth: float
    head: int = 0


# Characters of a bank account number by country.
_ACCOUNT_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}


def _account(length: int, countries: str) -> str:
    """Pattern of the accounts of some countries, written in one piece or in groups of four."""
    fours, rest = divmod(length - 4, 4)
    end = rf"\x20?[A-Z0-9]{{{rest}}}" if rest else ""
    return rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]{{4}}){{{fours}}}{end}\b"


# A match starts where a run of its characters starts, or where the last match
# ended. Trying the other places of a run would find nothing new.
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
KINDS = (
    Kind(
        "email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", True, r"mail|contact|write", 0.9
    ),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", ".", True, r"\bip\b|address|server|host", 0.6),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", "", True, r"card|visa|pay|credit", 0.7),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", True, r"phone|call|tel|mobile|fax", 0.6),
    Kind(
        "iban",
        rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?=({'|'.join(_account(*x) for x in _ACCOUNT_LENGTHS.items())})).{{4}}",
        "",
        False,
        r"iban|bank|account|konto|transfer",
        0.9,
        head=4,
    ),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "-", False, r"\bssn\b|social|security|tax", 0.3),
)
CONTEXT_CHARACTERS = 40
CONTEXT_WORTH = 0.3
LEAST_SCORE = 0.5
_BLOCK_MATCHES = 256


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _mod_97(match: Column) -> Column:
    """Remainder of an IBAN written as digits; 1 if its check digits are right."""
    plain = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")

    def add(left: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), F.ascii(c) - 48).otherwise(F.ascii(c) - 55)
        return F.when(c == "", left).otherwise((left * F.when(value > 9, 100).otherwise(10) + value) % 97)

    return F.aggregate(moved, F.lit(0), add)


def _passes(kind: str, match: Column) -> Column:
    """Whether a match passes the checks of its kind."""
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")
    if kind == "card":
        return F.when(n.between(12, 19), F.call_function("luhn_check", _digits(match))).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    if kind == "iban":
        return _mod_97(match) == 1
    return F.lit(True)


def _spans(kind: Kind, order: int) -> Column:
    """Array of (start, order, end, kind, score) of the confirmed matches in ``text``."""
    text, pattern = F.col("text"), F.lit(kind.pattern)
    matches, gaps = F.regexp_extract_all(text, pattern, F.lit(1 if kind.head else 0)), F.split(text, kind.pattern, -1)
    none = F.array().cast("array<struct<start:int,match:string>>")

    def step(s: Column, x: Column) -> Column:
        """Move past a gap and a match, and keep the match unless its check fails."""
        start = s.at + F.length(x.gap)
        match = F.struct(start.alias("start"), x.match.alias("match"))
        return F.struct((start + (F.lit(kind.head) if kind.head else F.length(x.match))).alias("at"), F.when(_passes(kind.name, x.match), F.array_append(s.found, match)).otherwise(s.found).alias("found"))

    def walk(parts: Column, number: Column) -> Column:
        """Length and confirmed matches of one block of gaps and matches."""
        start = F.struct(F.lit(0).alias("at"), none.alias("found"))
        return F.aggregate(F.slice(parts, number * _BLOCK_MATCHES + 1, _BLOCK_MATCHES), start, step)

    def shift(s: Column, block: Column) -> Column:
        """Place a block behind those before it."""
        moved = F.transform(block.found, lambda x: x.withField("start", x.start + s.at))
        return F.struct((s.at + block.at).alias("at"), F.array_append(s.found, moved).alias("found"))

    # Appending copies an array, so long texts are walked in blocks that are joined up afterwards.
    parts = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    numbers = F.sequence(F.lit(0), F.floor(F.size(matches) / _BLOCK_MATCHES).cast("int"))
    # The outer array holds the parts once for all blocks.
    blocks = F.flatten(F.transform(F.array(parts), lambda p: F.transform(numbers, lambda i: walk(p, i))))
    no_blocks = F.struct(F.lit(0).alias("at"), F.array().cast("array<array<struct<start:int,match:string>>>").alias("found"))
    confirmed = F.aggregate(blocks, no_blocks, shift, lambda s: F.flatten(s.found))

    def scored(x: Column) -> Column:
        first = F.greatest(x.start - CONTEXT_CHARACTERS, F.lit(0))
        around = F.substr(text, first + 1, x.start - first + F.length(x.match) + CONTEXT_CHARACTERS)
        score = F.when(F.lower(around).rlike(kind.context), min(1.0, round(kind.worth + CONTEXT_WORTH, 2))).otherwise(kind.worth)
        return F.struct(
            x.start.alias("start"),
            F.lit(order).alias("order"),
            (x.start + F.length(x.match)).alias("end"),
            F.lit(kind.name).alias("kind"),
            score.alias("score"),
        )

    found = F.filter(F.transform(confirmed, scored), lambda x: x.score >= LEAST_SCORE)
    return F.when(F.contains(text, F.lit(kind.needs)) & text.rlike(kind.pattern), found)


def personal_data(documents: DataFrame) -> DataFrame:
    """All personal data in each text.

    Needs ``doc_id`` and ``text``; other columns are ignored. Returns one row
    per row of ``documents``: doc_id and ``spans``, an array of (start, order,
    end, kind, score) by start, in code points, end exclusive. The score, up to 1,
    says how far a kind's pattern and checks can be trusted, and rises beside a
    fitting word such as "card" or "call". Email, ip, card and phone spans stand
    whatever their context; card numbers need 12 to 19
    digits and a right Luhn digit, phone numbers 9 to 15 digits. Bank accounts
    need their country's length and right mod-97 digits; nine-digit national ids need a word like
    "social security" within 40 characters. Null and empty texts have none.
    """
    empty = F.array().cast("array<struct<start:int,order:int,end:int,kind:string,score:double>>")
    found = documents.select("doc_id", *[_spans(kind, i).alias(kind.name) for i, kind in enumerate(KINDS)])
    return found.select("doc_id", F.array_sort(F.concat(*[F.coalesce(kind.name, empty) for kind in KINDS])).alias("spans"))


def _digest(spans: Column) -> Column:
    parts = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
    return F.array_join(parts, ",")


def personal_data_report(documents: DataFrame) -> DataFrame:
    """Counts of each basic kind, a digest of the basic spans, all spans as text, and their scores."""
    basic = [k.name for k in KINDS if k.base]
    kinds = F.transform("spans", lambda s: s.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in basic]
    base = F.filter("spans", lambda s: s.kind.isin(basic))
    return personal_data(documents).select(
        "doc_id",
        *counts,
        F.sha2(_digest(base), 256).alias("base_sha256"),
        _digest(F.col("spans")).alias("spans"),
        F.transform("spans", lambda s: s.score).alias("scores"),
    )
