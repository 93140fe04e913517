"""Find personal data: patterns propose spans, checksums confirm them, context adjusts the score.

Everything is built-in column functions. Positions come from the text between matches: the
lengths of what lies before a match add up to its start. The patterns never backtrack over a
repeated group and start only where a run of their characters starts, so that a text of one long
run is read in linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTE = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Luhn check of a digit string: every second digit from the right counts double, less 9 above 9."""

    def step(total, k):
        digit = F.substr(digits, F.length(digits) - k, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(k % 2 == 1, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), step) % 10 == 0


def mod97_valid(value: Column) -> Column:
    """ISO 7064 check of an account number: country and check digits last, letters as 10 to 35, rest 1."""
    compact = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.concat(F.substr(compact, F.lit(5)), F.substr(compact, F.lit(1), F.lit(4)))

    def step(rest, k):
        code = F.ascii(F.substr(turned, k, F.lit(1)))
        return F.when(code >= 65, rest * 100 + code - 55).otherwise(rest * 10 + code - 48) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` must occur in a text that can match, and is cheap to find."""

    name: str
    hint: str
    pattern: str
    valid: Callable[[Column], Column]
    prior: float
    context: str


def _length_between(value: Column, low: int, high: int) -> Column:
    return F.length(value).between(low, high)


KINDS = (
    Kind("email", "@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", lambda v: F.lit(True), 0.9, "mail|contact|write"),
    Kind("ip", ".", r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}", lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.7, "ip|host|server|address"),
    Kind("card", "", r"[0-9](?:[\x20-]?[0-9])++", lambda v: F.when(_length_between(_digits(v), 12, 19), luhn_valid(_digits(v))).otherwise(False), 0.7, "card|visa|credit|payment"),
    Kind("phone", "+", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: _length_between(_digits(v), 9, 15), 0.8, "phone|tel|call|mobile|fax"),
)
#: Characters of an international bank account number by country. Its end is known only from this.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}+" for size, countries in IBAN_LENGTHS.items())
#: Kinds beyond the plain patterns. A social security number has no checksum, so it needs context.
MORE_KINDS = (
    Kind("iban", "", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])", mod97_valid, 0.9, "iban|account|bank"),
    Kind("ssn", "-", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])", lambda v: F.lit(True), 0.3, "ssn|social|security"),
)
BEFORE = 40


def _matches(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind, as array<struct<start, rank, end, kind, score>>."""
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    gaps = F.split(text, kind.pattern, -1)
    empty = F.array().cast("array<struct<start:bigint,size:bigint>>")

    def place(state, k):
        start = state["at"] + F.length(F.get(gaps, k))
        size = F.length(F.get(found, k))
        return F.struct((start + size).cast("bigint").alias("at"), F.concat(state["spans"], F.array(F.struct(start.cast("bigint").alias("start"), size.cast("bigint").alias("size")))).alias("spans"))

    first = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))
    placed = F.when(F.size(found) > 0, F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), first, place, lambda s: s["spans"])).otherwise(empty)

    def judge(pair):
        start, end = pair["place"]["start"], pair["place"]["start"] + pair["place"]["size"]
        near = F.lower(F.substr(text, F.greatest(start - BEFORE, F.lit(0)).cast("int") + 1, F.least(start, F.lit(BEFORE)).cast("int")))
        score = kind.prior + F.when(near.rlike(kind.context), 0.3).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind.name).alias("kind"), F.least(score, F.lit(1.0)).alias("score"))

    pairs = F.arrays_zip(found.alias("value"), placed.alias("place"))
    kept = F.transform(F.filter(pairs, lambda p: kind.valid(p["value"])), judge)
    none = F.array().cast("array<struct<start:bigint,rank:int,end:bigint,kind:string,score:double>>")
    return F.when(text.contains(kind.hint) & text.rlike("[0-9@]"), kept).otherwise(none)


def find_personal_data(docs: DataFrame, text_col: str = "text", kinds: tuple[Kind, ...] = KINDS, more: tuple[Kind, ...] = MORE_KINDS, least_score: float = 0.5) -> DataFrame:
    """Add ``found``: all spans of every text, by start and then kind, with a score from 0 to 1.

    Spans are half-open ranges of code points. Spans of ``kinds`` always stay; those of ``more``
    need ``least_score``. A NULL or empty text has none. Rows, repeated ones too, keep their columns.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    base = [_matches(text, kind, k) for k, kind in enumerate(kinds)]
    extra = [F.filter(_matches(text, kind, len(kinds) + k), lambda s: s["score"] >= least_score) for k, kind in enumerate(more)]
    return docs.withColumn("found", F.array_sort(F.concat(*base, *extra)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
