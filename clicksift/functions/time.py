"""Calendar parts of a click time.

Click times are wall-clock ``TIMESTAMP_NTZ`` values, so the parts below
never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weekday_of(ts: Column | str) -> Column:
    """Day of week with Monday 0 through Sunday 6, as an int."""
    return F.weekday(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def hour_of(ts: Column | str) -> Column:
    """Hour of day, 0-23, as an int."""
    return F.hour(F.col(ts) if isinstance(ts, str) else ts).cast("int")


def wall_micros(ts: Column | str) -> Column:
    """Microseconds from the start of 1970 to a wall-clock time, as a long."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_date(ts.cast("date")).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), ts) * 1_000_000).cast("long")
