"""Personal data in text: cues found by Aho-Corasick, expanded and checked by local parsers.

An automaton reports at-signs, digits, scheme marks and identifier words. Only the
surroundings of a cue are parsed, by the rule of its kind:

- ``email``: an address around an at-sign.
- ``ip``: four dotted numbers up to 255.
- ``card``: 12 to 19 digits, spaced or dashed, with a valid Luhn sum.
- ``phone``: an international number of 9 to 15 digits.
- ``login``: user and password ahead of the host in a web address.
- ``secret``: the value given to a token, key or password; after a colon and without
  quotes, a plain word is prose.
- ``account``: an IBAN whose check digits are right.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from order_lake.llm.frames import table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "login", "secret", "account")

#: Each also counts with a capital first letter and in capitals.
SECRET_WORDS = ("token", "api_key", "apikey", "apiKey", "api-key", "api key", "secret", "password", "passwd")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMERIC = frozenset(" +().-0123456789")
_NUMERIC_RUN = re.compile(r"[ +().0-9-]*")
_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_LOGIN = re.compile(r"[^\s/:@]++:[^\s/@]++(?=@)")
_SECRET = re.compile(
    r"""["']?\s{0,3}[=:]\s{0,3}(?:(?i:bearer|basic)\s+)?(?:"(?=[^"\n]+")|'(?=[^'\n]+')|["']?)"""
    r"""((?<=")[^"\n]+(?=")|(?<=')[^'\n]+(?=')|[^\s"']\S*)"""
)
#: A word as prose writes it, with the punctuation after it.
_PLAIN_WORD = re.compile(r"(?:[^\W\d_](?:[^\W\d_A-Z]|['’-])*|[A-Z]+)[.,:;!?)]*")
_IBAN = re.compile(r"\W{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
#: Characters of an IBAN by country.
_IBAN_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 "
    "DK18 DO28 EE20 EG29 ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 "
    "IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 "
    "MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 PT25 QA29 RO24 RS22 RU33 SA24 "
    "SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
).split()}

_SPANS = "doc_id long, spans array<struct<kind:string,start:int,end:int>>"
_SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


@cache
def _cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word("@", "email")
    found.add_word("://", "login")
    for digit in "0123456789":
        found.add_word(digit, "number")
    for word in SECRET_WORDS:
        for form in (word, word.upper(), word.capitalize()):
            found.add_word(form, "secret")
    for word in ("IBAN", "Iban", "iban"):
        found.add_word(word, "account")
    found.make_automaton()
    return found


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _valid(kind: str, text: str) -> bool:
    if kind == "ip":
        parts = (part.lstrip("0") for part in text.split("."))
        return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _iban_end(text: str, start: int, end: int) -> int | None:
    """Where the IBAN at ``start`` ends by its country's length, if its check digits are right."""
    places = [i for i in range(start, end) if text[i] != " "][: _IBAN_LENGTHS.get(text[start : start + 2])]
    end = places[-1] + 1
    if len(places) < _IBAN_LENGTHS.get(text[start : start + 2], 0) or re.match("[A-Za-z0-9]", text[end : end + 1]):
        return None
    code = "".join(text[i] for i in places)
    return end if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else None


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of all personal data, in code points, by start and then kind."""
    spans, email_end, number_end = [], 0, 0
    for at, cue in _cues().iter(text) if text else ():
        if cue == "number" and at >= number_end:
            start = at
            while start > number_end and text[start - 1] in _NUMERIC:
                start -= 1
            number_end = _NUMERIC_RUN.match(text, at).end()
            spans += (
                (kind, *found.span())
                for kind, pattern in _NUMBERS.items()
                for found in pattern.finditer(text, start, number_end)
                if _valid(kind, found[0])
            )
        elif cue == "email" and at >= email_end:
            start = at
            while start > email_end and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                email_end = domain.end()
                spans.append((cue, start, email_end))
        elif cue == "login" and (found := _LOGIN.match(text, at + 1)):
            spans.append((cue, *found.span()))
        elif cue == "secret" and (found := _SECRET.match(text, at + 1)):
            quoted = text[found.end() : found.end() + 1] in ('"', "'")
            value = found[1] if quoted else found[1].rstrip(".,;)]}\"'") or found[1]
            if quoted or "=" in text[at + 1 : found.start(1)] or not _PLAIN_WORD.fullmatch(value):
                spans.append((cue, found.start(1), found.start(1) + len(value)))
        elif cue == "account" and (found := _IBAN.match(text, at + 1)) and (end := _iban_end(text, *found.span(1))):
            spans.append((cue, found.start(1), end))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact_text(text: str | None) -> str | None:
    """``text`` with every span replaced by its kind, as in ``<email>``; overlapping spans become one."""
    spans = find_spans(text)
    if not spans:
        return text
    out, end = [], 0
    for kind, start, stop in spans:
        if start >= end:
            out += text[end:start], f"<{kind}>"
        end = max(end, stop)
    return "".join([*out, text[end:]])


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [find_spans(text) for text in batch.column("text").to_pylist()]
        rows = [[{"kind": k, "start": a, "end": b} for k, a, b in spans] for spans in found]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, _SPANS_ARROW)], ["doc_id", "spans"])


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = batch.schema.get_field_index("text")
        kind = batch.schema.field(at).type
        texts = pa.array([redact_text(text) for text in batch.column(at).to_pylist()], kind)
        yield batch.set_column(at, batch.schema.field(at), texts)


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) for every row of ``docs``.

    Reads ``doc_id`` and ``text`` only. A null or empty text has no spans; repeated
    rows are each reported.
    """
    return docs.select("doc_id", "text").mapInArrow(_find, _SPANS)


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind; all other columns stay.

    Null and empty texts stay as they are, and repeated rows are each redacted. Texts are
    read whole, whatever their length.
    """
    return docs.mapInArrow(_redact, docs.schema)


def personal_data_report(spark, tables_dir: str) -> DataFrame:
    """Personal data per document: counts per kind, all spans, and a digest of the basic kinds."""

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return personal_data(table(spark, tables_dir, "documents")).select(
        "doc_id", *counts, F.sha2(joined(of(*BASE_KINDS)), 256).alias("base_sha256"), joined("spans").alias("spans")
    )
