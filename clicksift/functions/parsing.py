"""Strict parsing of click values sent as text.

Uploaded files are free text, so every value is checked against a narrow
pattern before it is converted; anything else becomes null rather than a
guess. Each parser refers to its input once: when a filter on a parsed value
is pushed down, Catalyst inlines the parser into the filter, and a parser
that repeated its (possibly costly) input would be evaluated many times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z is the very end of the text; $ would also match before a final line break.
# Sign and digits only, with surrounding spaces allowed.
_INTEGER_PATTERN = r"^ *([+-]?[0-9]+) *\z"

# yyyy-MM-dd H:mm:ss with a one- or two-digit hour, surrounding spaces allowed.
_TIME_PATTERN = r"^ *([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}) *\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it.

    The value is passed through a one-element array to a lambda; inside the
    lambda it is a variable, not a copy of the expression.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _parse_integer(text: Column | str, spark_type: str) -> Column:
    # regexp_extract gives '' when the pattern fails, which try_cast turns into
    # null, as it does for values beyond the type's range.
    return F.regexp_extract(_col(text), _INTEGER_PATTERN, 1).try_cast(spark_type)


def parse_int64(text: Column | str) -> Column:
    """Text to a 64-bit integer, or null unless it is a sign and digits that fit."""
    return _parse_integer(text, "bigint")


def parse_int32(text: Column | str) -> Column:
    """Text to a 32-bit integer, or null unless it is a sign and digits that fit."""
    return _parse_integer(text, "int")


def _timestamp_from_parts(p: Column) -> Column:
    year, month, day, hour, minute, second = [p.getItem(i).cast("int") for i in range(6)]
    # make_timestamp would roll a second of 60 into the next minute; refuse it.
    return F.when((F.size(p) == 6) & (second <= 59),
                  F.try_make_timestamp_ntz(year, month, day, hour, minute, second))


def parse_click_time(text: Column | str) -> Column:
    """Text ``yyyy-MM-dd H:mm:ss`` to ``TIMESTAMP_NTZ``, or null when not a real time.

    Surrounding spaces are ignored. The date must exist in the calendar, the
    hour lie in 0-23 and minute and second in 0-59; no time zone is applied.
    """
    matched = F.regexp_extract(_col(text), _TIME_PATTERN, 1)
    return bind(F.split(matched, "[- :]"), _timestamp_from_parts)
