"""Find personal data: patterns propose spans, checksums confirm them, and words
beside them adjust the score.

The work is column expressions on one row at a time, so nothing is shuffled.
Patterns use possessive repeats: these keep their matches, as nothing after a
repeat could need what it took, and neither backtrack nor recurse on very long
runs of characters.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ngramkb.sources.tables import documents

_LOCAL = "A-Za-z0-9._%+-"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Countries by how many characters their account numbers (ISO 13616) have.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
# Groups may be parted by a space; the length says where a number ends if words follow.
_IBAN = "|".join(
    rf"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{size - 4}}}+" for size, names in IBAN_COUNTRIES.items()
)


class Kind(NamedTuple):
    """hint: a text without a match of it has no span. near: words that speak for it."""

    name: str
    hint: str
    pattern: str
    score: float
    near: str


# In the order in which spans with equal starts are listed. A name part begins
# where its run of characters does, or where the last match ended.
KINDS = (
    Kind("email", "@", rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", 0.9, "mail|contact|write to"),
    Kind("ip", r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", 0.6, r"\bip\b|address|server|host|login"),
    Kind("card", "[0-9]", r"[0-9](?:[\x20-]?[0-9])++", 0.8, "card|visa|master|payment|credit"),
    Kind("phone", r"\+[0-9]", r"\+[0-9][\x20().0-9-]+[0-9]", 0.7, "phone|call|tel|mobile|fax"),
    Kind("iban", "[A-Z]{2}[0-9]{2}", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", 0.9, "iban|account|bank|transfer"),
)
BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 40
_CHUNK = 256


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, x: total + x)


def sums_before(numbers: Column) -> Column:
    """For each element the sum of those before it, in steps of _CHUNK elements,
    so that an array of n takes much less than n**2 additions."""
    last = F.floor((F.size(numbers) - 1) / _CHUNK).cast("int")
    chunks = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda c: F.slice(numbers, c * _CHUNK + 1, _CHUNK))
    return F.flatten(F.transform(
        F.transform(chunks, lambda chunk, c: F.struct(
            chunk.alias("own"), _sum(F.slice(numbers, F.lit(1), c * _CHUNK)).alias("base")
        )),
        lambda x: F.transform(x["own"], lambda _, i: x["base"] + _sum(F.slice(x["own"], F.lit(1), i))),
    ))


def luhn_valid(digits: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    total = F.lit(0)
    padded = F.lpad(digits, 19, "0")
    for place in range(19):
        digit = F.substring(padded, 19 - place, 1).cast("int")
        total = total + (F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2) if place % 2 else digit)
    return total % 10 == 0


def iban_valid(iban: Column) -> Column:
    """ISO 7064 mod 97: the number that an account code spells leaves 1."""
    code = F.replace(iban, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(code, F.lit(5)), F.substring(code, 1, 4))
    value = lambda c: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), c) - 1
    left = F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c == "", rest).otherwise((rest * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97).cast("int"))
    return left == 1


def _confirmed(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$")
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), luhn_valid(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return iban_valid(match) if kind == "iban" else F.lit(True)


def _spans(kind: Kind, order: int, text: Column, matches: Column) -> Column:
    """Confirmed spans of one kind: the texts between matches give their places."""
    gaps = F.split(text, kind.pattern, -1)
    steps = F.transform(matches, lambda m, i: (F.length(F.get(gaps, i)) + F.length(m)).cast("long"))
    found = F.zip_with(matches, sums_before(steps), lambda m, base: F.struct(m.alias("match"), base.alias("base")))
    spans = F.transform(found, lambda x, i: F.struct(
        (x["base"] + F.length(F.get(gaps, i))).alias("start"),
        F.lit(order).alias("order"),
        F.lit(kind.name).alias("kind"),
        (x["base"] + F.length(F.get(gaps, i)) + F.length(x["match"])).alias("end"),
        x["match"].alias("match"),
        (F.lit(kind.score) + F.when(
            F.lower(F.concat_ws(" ", F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)), F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)))).rlike(kind.near), 0.1
        ).otherwise(0.0)).alias("score"),
    ))
    return F.filter(spans, lambda s: _confirmed(kind.name, s["match"]))


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``: spans of kind, start, end, match and score.

    Places count code points from 0, ``end`` exclusive, ordered by start and
    kind. Spans of one kind don't overlap; those of different kinds may. A null
    or empty text has none. A column ``personal_data`` of ``df`` is replaced, others
    stay.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<string>")
    own = "_"
    while any(name.startswith(own) for name in df.columns):
        own += "_"
    seen = df.withColumns({
        f"{own}{k.name}": F.when(whole.rlike(k.hint), F.regexp_extract_all(whole, F.lit(k.pattern), F.lit(0))).otherwise(none)
        for k in KINDS
    })
    empty = F.array().cast("array<struct<start:bigint,order:int,kind:string,end:bigint,match:string,score:double>>")
    spans = [
        F.when(F.size(f"{own}{k.name}") > 0, _spans(k, i, whole, F.col(f"{own}{k.name}"))).otherwise(empty)
        for i, k in enumerate(KINDS)
    ]
    listed = F.array_sort(F.concat(*spans))
    return seen.withColumn("personal_data", listed).drop(*(f"{own}{k.name}" for k in KINDS))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(documents(spark, folder).select("doc_id", "text")).select("doc_id", "personal_data")
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    spans = F.col("personal_data")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *(F.size(F.array_remove(F.transform(spans, lambda s: F.when(s["kind"] == k, 1).otherwise(0)), 0)).cast("long").alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed(spans).alias("spans"),
        F.transform(spans, lambda s: s["score"]).alias("scores"),
    )
