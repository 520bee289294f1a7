"""UTC rendering of epoch seconds and timestamps, independent of the session time zone.

Dates are derived from whole days since 1970-01-01 and clock text from seconds of the day, so the
same job gives the same text on a cluster whose session zone is not UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_to_timestamp(c: Column | str) -> Column:
    """Epoch seconds to a timestamp (an instant)."""
    return F.timestamp_seconds(_col(c))


def epoch_to_utc_date(c: Column | str) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_col(c) / 86400).try_cast("int"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return epoch_to_utc_date(F.unix_seconds(_col(ts)))


def epoch_to_utc_text(c: Column | str) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    c = _col(c)
    secs = F.pmod(c, F.lit(86400))

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        epoch_to_utc_date(c).cast("string"), F.lit(" "),
        two(F.floor(secs / 3600)), F.lit(":"),
        two(F.floor(F.pmod(secs, F.lit(3600)) / 60)), F.lit(":"),
        two(F.pmod(secs, F.lit(60))),
    )


def load_time(at=None) -> Column:
    """The load time stamped on loaded rows: the query's start time, or ``at`` when fixed (tests, replays)."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")
