"""Splitting comma-separated lines with double-quote quoting.

A field is either a quoted run, in which a doubled quote stands for one
quote mark and commas are literal, or any run of characters up to the next
comma. Text between a closing quote and the next comma stays part of the
field, which then keeps its quote marks, so that a damaged value is not taken
for a whole one. The line is prefixed with a comma so that every field, the first and
empty ones included, is matched as "comma, then field". The pattern uses
possessive quantifiers so that long quoted notes neither backtrack nor
recurse deeply in the JVM's regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD_PATTERN = r',("(?:[^"]++|"")*+"[^,]*+|[^,]*+)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_carriage_return(line: Column | str) -> Column:
    """The line without one trailing carriage return."""
    # \z is the very end of the text; $ would also match before a final line break.
    return F.regexp_replace(_col(line), r"\r\z", "")


def raw_csv_fields(line: Column | str) -> Column:
    """Array of the raw fields of a line, quote marks still in place."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(_FIELD_PATTERN), 1)


def csv_fields(line: Column | str) -> Column:
    """Array of the fields of a line, unquoted (quoted fields lose their quotes,
    doubled quotes become single); no other change, spaces included."""
    return F.transform(raw_csv_fields(line), unquote_field)


def unquote_field(field: Column | str) -> Column:
    """A raw field without its enclosing quotes, doubled quotes made single."""
    f = _col(field)
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.substr(f, F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
