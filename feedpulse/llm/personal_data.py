r"""Finding personal data.

Regular expressions propose spans of each kind, leftmost first and without
overlap.  Validators confirm them: the parts of an address are at most 255, a
card number passes the Luhn check, an account number has the length of its
country and passes mod 97, a secret mixes letters and digits.  A proposed span that fails is dropped; nothing inside
it is tried again.  Words near a span, up to the next one of its kind, adjust its score.  Kinds with a firm format
are kept at any score, others only from ``LEAST_SCORE``.

Positions are code points, the end exclusive.  Null texts have no spans.  Repeated
rows are searched like any other.

The patterns use possessive repeats and begin a match only where a run of its
first characters begins or the previous match ended (``\G``).  Both leave the
matches as they are and keep the time linear in the length of the text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR = 40
LEAST_SCORE = 0.6


class Kind(NamedTuple):
    pattern: str
    #: A cheap condition that every text with a match meets.
    hint: str
    #: SQL over ``s.m``, the matched text.
    valid: str
    #: The score of a valid span before its context is read.
    score: float
    #: Words that raise the score by 0.3 when they are near.
    context: str
    always: bool = True


_DIGITS = "regexp_replace(s.m, '[^0-9]', '')"
_LUHN = (
    f"aggregate(split(reverse({_DIGITS}), ''), struct(0 AS total, 0 AS k),"
    " (a, c) -> struct(a.total + if(a.k % 2 = 0, int(c), int(c) * 2 - if(int(c) > 4, 9, 0)) AS total, a.k + 1 AS k),"
    " a -> a.total % 10 = 0)"
)
_COMPACT = "replace(s.m, ' ', '')"
_MOD_97 = (
    f"aggregate(split(concat(substr({_COMPACT}, 5), left({_COMPACT}, 4)), ''), 0,"
    " (a, c) -> if(c BETWEEN '0' AND '9', a * 10 + try_cast(c AS int), a * 100 + ascii(c) - 55) % 97) = 1"
)

#: The length of an account number by its country code.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _iban(length: int, countries: str) -> str:
    groups, rest = divmod(length - 4, 4)
    return f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{groups}}}" + (f" ?[A-Z0-9]{{{rest}}}" if rest else "")


KINDS = {
    "email": Kind(
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "contains(text, '@')", "true", 0.9, "mail|contact|write",
    ),
    "ip": Kind(
        r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"text RLIKE '[0-9]\\.[0-9]'",
        "forall(split(s.m, '[.]'), p -> length(ltrim('0', p)) < 4 AND int(concat('0', ltrim('0', p))) <= 255)",
        0.7, "address|host|server|login|ip",
    ),
    "card": Kind(
        r"[0-9](?:[ -]?[0-9])++",
        "text RLIKE '[0-9][ -]?[0-9]'",
        f"CASE WHEN length({_DIGITS}) BETWEEN 13 AND 19 THEN {_LUHN} ELSE false END",
        0.8, "card|credit|visa|pay",
    ),
    "phone": Kind(
        r"\+[0-9][ ().0-9-]+[0-9]",
        "contains(text, '+')", f"length({_DIGITS}) BETWEEN 9 AND 15", 0.7, "phone|tel|call|fax|mobile",
    ),
    "iban": Kind(
        f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9])(?:{'|'.join(_iban(*x) for x in _IBAN_LENGTHS.items())})(?![A-Za-z0-9])",
        "text RLIKE '[A-Z]{2}[0-9]{2}'",
        _MOD_97,
        0.9, "iban|account|bank",
    ),
    "local_phone": Kind(
        r"(?<![0-9+.()-])(?<![0-9+.)-] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![ .-]?[0-9])",
        "text RLIKE '[0-9][ .-][0-9]{4}'", "true", 0.4, "phone|tel|call|fax|mobile", always=False,
    ),
    # Keys with a known beginning, or what is assigned to a name such as token or password.
    "secret": Kind(
        r"(?<![A-Za-z0-9+/_-])(?:(?:AKIA|ASIA)[A-Z0-9]{16}|gh[oprsu]_[A-Za-z0-9]{36}|[sr]k_live_[A-Za-z0-9]{24,99}+"
        r"|(?=[A-Za-z0-9+/_-]{16})(?<=(?i:token|secret|password|passwd|key)[\"']?\s{0,2}[:=]\s{0,2}[\"']?)[A-Za-z0-9+/_-]++=*+)(?![A-Za-z0-9+/_-])",
        "text RLIKE '(?i:token|secret|passw|key|akia|asia|gh[oprsu]_|k_live_)'",
        "s.m RLIKE '[0-9]' AND s.m RLIKE '[A-Za-z]' AND size(array_distinct(split(s.m, ''))) >= 8",
        0.8, "token|secret|password|key|login",
    ),
}
BASE = ("email", "ip", "card", "phone")


def _sql(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _let(name: str, value: str, body: str) -> str:
    """SQL of ``body`` where ``name`` stands for ``value``, computed once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _running_sums(values: str) -> str:
    """SQL of the running sums of an array of numbers.

    Each step adds the value 1, 2, 4, ... places before, so an array of n numbers takes
    about n log n additions.
    """
    steps = ", ".join(str(1 << k) for k in range(31))
    return (
        f"aggregate(array({steps}), {values}, (sums, back) -> if(back >= size(sums), sums,"
        " transform(sums, (x, i) -> if(i < back, x, x + sums[i - back]))))"
    )


def _spans(name: str, kind: Kind) -> Column:
    """The spans of one kind: struct(kind, start, end, score).

    The parts between the matches and the matches themselves alternate, so their
    lengths add up to the positions.  Only valid matches get a position.
    """
    pattern = _sql(kind.pattern)
    found = f"struct(split(text, {pattern}, -1) AS gaps, regexp_extract_all(text, {pattern}, 0) AS matches)"
    ends = _running_sums("zip_with(slice(x.gaps, 1, size(x.matches)), x.matches, (gap, m) -> length(gap) + length(m))")
    valid = f"filter(transform(x.matches, (m, i) -> struct(m, i)), s -> {kind.valid})"
    near = f"lower(concat(right(x.gaps[s.i], {NEAR}), ' ', left(x.gaps[s.i + 1], {NEAR})))"
    scored = (
        f"transform(v, s -> struct('{name}' AS kind, ends[s.i] - length(s.m) AS start, ends[s.i] AS end,"
        f" {kind.score}D + if({near} RLIKE '\\\\b(?:{kind.context})', 0.3D, 0D) AS score))"
    )
    none = "CAST(array() AS array<struct<kind: string, start: int, end: int, score: double>>)"
    spans = _let("x", found, _let("v", valid, f"if(size(v) = 0, {none}, {_let('ends', ends, scored)})"))
    if not kind.always:
        spans = f"filter({spans}, s -> s.score >= {LEAST_SCORE}D)"
    return F.expr(f"CASE WHEN {kind.hint} THEN {spans} ELSE {none} END")


def personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and one array of spans for each kind, by start."""
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", *[_spans(name, kind).alias(name) for name, kind in KINDS.items()]
    )


def _listed(kinds) -> Column:
    return F.expr(f"array_join(transform(concat({', '.join(kinds)}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def digest(found: DataFrame) -> DataFrame:
    """Counts of the firm kinds, a hash of their spans, and all spans as ``kind:start:end``."""
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(_listed(BASE).cast("binary"), 256).alias("base_sha256"),
        _listed(KINDS).alias("spans"),
    )


def masked(documents: DataFrame) -> DataFrame:
    """doc_id and the text with every span replaced by its kind in brackets; of overlapping spans the first counts."""
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", *[_spans(name, kind).alias(name) for name, kind in KINDS.items()]
    )
    ordered = f"array_sort(concat({', '.join(KINDS)}), (a, b) -> CASE WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 ELSE 0 END)"
    text = (
        f"aggregate({ordered}, struct(0 AS at, '' AS out), (a, s) -> if(s.start < a.at, a,"
        " struct(s.end AS at, concat(a.out, substr(text, a.at + 1, s.start - a.at), '[', s.kind, ']') AS out)),"
        " a -> concat(a.out, substr(text, a.at + 1)))"
    )
    return rows.select("doc_id", F.expr(text).alias("text"))
