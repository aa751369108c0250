"""Personal data in texts, found with Spark's own expressions.

Patterns propose spans, checksums confirm them, and words nearby raise the score
of a span. Positions count code points, from 0, with the end exclusive.

Patterns are written so that a search takes time in proportion to the text: a
match starts only where a run of its first characters starts, and repeats do not
give characters back.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

#: Characters before a span in which context words count.
CONTEXT_CHARS = 60
#: Added to a span's score for a context word, and the score from which a span counts.
CONTEXT_SCORE, LEAST_SCORE = 0.4, 0.5

IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST",
    26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = "|".join(rf"(?:{countries})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items())
SPAN = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(14, 19) & F.call_function("luhn_check", _digits(match))


def _is_iban(match: Column) -> Column:
    """ISO 7064: with the first four characters last and letters as 10 to 35, the remainder by 97 is 1."""
    code = F.replace(match, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substr(code, F.lit(5)), F.left(code, F.lit(4))), "")

    def remainder(r: Column, c: Column) -> Column:
        return F.when(c == "", r).when(c <= "9", (r * 10 + c.try_cast("int")) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97)

    return F.aggregate(turned, F.lit(0), remainder) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is a quick pattern without which a text cannot hold any; ``check``
    confirms a match. A span scores ``score``, more with a ``context`` word before it.
    """

    name: str
    pattern: str
    needs: str
    score: float
    context: str
    check: Callable[[Column], Column] | None = None


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         0.6, "mail|contact|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"\bip\b|host|server|address",
         lambda m: m.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$")),
    Kind("card", r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++", "[0-9]", 0.8, "card|carte|karte|tarjeta", _is_card),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", 0.6, "phone|call|tel|mobile|fax",
         lambda m: F.length(_digits(m)).between(10, 15)),
    Kind("iban", rf"(?<![A-Za-z0-9])(?:{IBAN})(?![A-Za-z0-9])", "[A-Z]{2}[0-9]{2}",
         0.8, "iban|account|konto|compte|cuenta", _is_iban),
    Kind("social_security", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", "[0-9]-[0-9]{2}-[0-9]",
         0.3, r"\bssn\b|social security"),
)
#: Kinds without a doubt about form, whose spans never depend on context.
BASE_KINDS = ("email", "ip", "card", "phone")


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """Confirmed spans of one kind.

    ``split`` finds the same matches as ``regexp_extract_all``, so the lengths of
    matches and of the text between them add up to positions.
    """
    pattern = F.lit(kind.pattern)
    parts = F.zip_with(F.regexp_extract_all(text, pattern, F.lit(0)), F.split(text, kind.pattern, -1),
                       lambda match, gap: F.struct(match.alias("match"), gap.alias("gap")))
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,match:string>>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        right = part["match"].isNotNull() if kind.check is None else kind.check(part["match"])
        found = F.when(right, F.concat(state["found"], F.array(F.struct(start.alias("start"), part["match"].alias("match")))))
        return F.struct((start + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
                        F.coalesce(found, state["found"]).alias("found"))

    def scored(span: Column) -> Column:
        start = span["start"]
        before = F.lower(F.substr(text, F.greatest(start + 1 - CONTEXT_CHARS, F.lit(1)), F.least(start, F.lit(CONTEXT_CHARS))))
        score = kind.score + F.when(before.rlike(kind.context), CONTEXT_SCORE).otherwise(0.0)
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + F.length(span["match"])).alias("end"),
                        F.lit(kind.name).alias("kind"), score.alias("score"))

    found = F.transform(F.aggregate(parts, nothing, add, lambda state: state["found"]), scored)
    return F.when(text.rlike(kind.needs), F.filter(found, lambda s: s["score"] >= LEAST_SCORE)).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``personal_data``: each span's start, end, kind and score, by start and then kind.

    Spans of one kind never overlap; those of different kinds may. A null or
    empty text has none. A column of that name in ``docs`` is replaced.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    every = F.concat(*(_spans(text, kind, rank) for rank, kind in enumerate(KINDS)))
    return docs.withColumn("personal_data", F.sort_array(every))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, named for the first. Null texts stay null.
    """
    found = find_personal_data(docs)
    text, spans = found["text"], F.col("personal_data")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("kept"))

    def replace(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        before = F.substr(text, state["at"] + 1, span["start"] - state["at"])
        marked = F.concat(state["kept"], before, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(apart, marked).otherwise(state["kept"]).alias("kept"))

    redacted = F.aggregate(spans, start, replace, lambda s: F.concat(s["kept"], F.substr(text, s["at"] + 1)))
    return found.withColumn("text", F.when(F.size(spans) > 0, redacted).otherwise(text)).select(*docs.columns)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def span_count(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
