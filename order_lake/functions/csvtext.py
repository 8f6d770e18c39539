"""CSV text rules, evaluated inside the JVM with Java regular expressions.

A drop is judged and parsed from its bytes, so the rules below stand in for a
CSV reader and keep the work in built-in expressions:

- The bytes must be valid UTF-8; one leading byte-order mark is dropped.
- Records end at LF or CRLF outside quotes; a line break inside a quoted field
  stays in the field. Blank lines are records; a final line break adds none.
- A field that starts with a double quote is quoted: ``""`` inside it is one
  quote, and text after the closing quote is kept. A quote elsewhere is data.
  An unterminated quote runs to the end of the text.

Every repetition is possessive and built from single character classes, so
long fields neither backtrack nor deepen the regex engine's stack.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Quoted part of a field: opening quote, body with doubled quotes, closing
# quote or the end of the text.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+(?:"|\z)'
# Unquoted text up to a comma or a record end (a CR counts only before LF/end).
_PLAIN = r"[^,\r\n]*+(?:\r(?!\n|\z)[^,\r\n]*+)*+"
_FIELD = f"(?:{_QUOTED})?+{_PLAIN}"
# One record and its terminator; the look-ahead stops an empty match at the end.
RECORD = rf"(?=[\s\S])({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\r?\z)"
# One field of a record, starting at the record start or just after a comma.
FIELD = rf"(?:^|(?<=,))((?:{_QUOTED})?+[^,]*+)"
_UNQUOTE = r'^"([^"]*+(?:""[^"]*+)*+)"?([\s\S]*)\z'

# A field that ends before the end of its line, and one whose quote is still open there.
_CLOSED = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+)'
_OPEN = r'"[^"]*+(?:""[^"]*+)*+\z'

BOM = "﻿"


def is_utf8(content: Column) -> Column:
    """Bytes decode as strict UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_text(content: Column) -> Column:
    """Text of UTF-8 bytes without one leading byte-order mark."""
    return F.regexp_replace(content.cast("string"), f"^{BOM}", "")


def split_records(text: Column) -> Column:
    """Array of record strings, terminators removed."""
    return F.regexp_extract_all(text, F.lit(RECORD), 1)


def count_records(text: Column) -> Column:
    """How many records :func:`split_records` gives, without building them.

    Outside quotes every line break ends a record, so quoted parts are taken out first.
    """
    unquoted = F.when(
        text.contains('"'), F.regexp_replace(text, rf'(?<![^,\n]){_QUOTED}', "q")
    ).otherwise(text)
    breaks = F.length(unquoted) - F.length(F.replace(unquoted, F.lit("\n"), F.lit("")))
    return breaks + F.when((unquoted != "") & ~unquoted.endswith("\n"), 1).otherwise(0)


def first_record(text: Column) -> Column:
    """The first record string, NULL for an empty text."""
    return F.when(text != "", F.regexp_extract(text, RECORD, 1))


def opens_quote(line: Column) -> Column:
    """A line that begins outside quotes ends inside a quoted field."""
    return line.rlike(f"^(?:{_CLOSED},)*+{_OPEN}")


def stays_quoted(line: Column) -> Column:
    """A line that begins inside a quoted field ends inside one, the same or another."""
    return line.rlike(rf'^[^"]*+(?:""[^"]*+)*+(?:\z|"[^,]*+(?:,{_CLOSED})*+,{_OPEN})')


def unquote(field: Column) -> Column:
    """Value of one raw field."""
    return F.when(
        field.startswith('"'),
        F.concat(
            F.replace(F.regexp_extract(field, _UNQUOTE, 1), F.lit('""'), F.lit('"')),
            F.regexp_extract(field, _UNQUOTE, 2),
        ),
    ).otherwise(field)


def split_fields(record: Column) -> Column:
    """Array of field values of one record string."""
    return F.transform(F.regexp_extract_all(record, F.lit(FIELD), 1), unquote)


def normalize_name(name: Column) -> Column:
    """Header name trimmed of white space and lower-cased."""
    return F.lower(F.regexp_replace(name, r"(?U)^\s+|\s+$", ""))


def normalize_header(fields: Column) -> Column:
    return F.transform(fields, normalize_name)
