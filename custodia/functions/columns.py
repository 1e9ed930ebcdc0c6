"""Scalar column expressions shared by the jobs. All are built-in Spark expressions."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Location codes of accounts: where an account is held decides which report branch it reaches.
HOUSE_LOCATIONS = (1, 2)
DIRECT_LOCATIONS = (4, 8, 16, 32, 64, 2048, 4096, 8192, 65536, 1048576, 2097152, 4194304)
NETWORKED_LOCATIONS = (128, 256, 512, 1024, 131072)
CASH_LOCATIONS = (1048576, 2097152, 4194304)
UNOFFICIAL_LOCATION = 16
NETWORKED_FUND_LOCATION = 128
KNOWN_LOCATIONS = tuple(sorted(HOUSE_LOCATIONS + DIRECT_LOCATIONS + NETWORKED_LOCATIONS))

# Open bounds of an effective-dated interval.
OPEN_START = "1900-01-01"
OPEN_END = "2099-12-31"

DEFAULT_REPORT_DATE = "2026-06-30"
INCEPTION_DATE = "2005-07-01"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value) -> Column:
    """A zone-less timestamp literal from 'YYYY-MM-DD[ HH:MM:SS]', a date or a datetime."""
    if isinstance(value, (_dt.datetime, _dt.date)):
        value = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else value.isoformat()
    return F.to_timestamp_ntz(F.lit(str(value)))


def parse_date(value) -> _dt.datetime:
    """Validate a report date given as text, date or datetime; raise on anything else."""
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    if isinstance(value, str):
        text = value.strip()
        for fmt in ("%Y-%m-%d", "%Y-%m-%d %H:%M:%S", "%m/%d/%Y"):
            try:
                return _dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    raise ValueError(f"not a valid date: {value!r}")


def norm(c) -> Column:
    """Comparison key for text that ignores trailing spaces and case."""
    return F.upper(F.rtrim(col(c)))


def is_blank(c) -> Column:
    """NULL, or empty after removing trailing spaces."""
    c = col(c)
    return c.isNull() | (F.length(F.rtrim(c)) == 0)


def is_white(c) -> Column:
    """NULL, or only white space of any kind (spaces, tabs, Unicode spaces)."""
    c = col(c)
    return c.isNull() | F.regexp_like(c, F.lit(r"^[\s\p{Z}\x{FEFF}]*$"))


def cap_date(d, cap) -> Column:
    """``d`` if it is earlier than ``cap``, else ``cap``; NULL ``d`` gives ``cap``, NULL ``cap`` gives NULL."""
    d, cap = col(d), col(cap)
    return F.when(d < cap, d).otherwise(cap)


def floor_date(d, floor) -> Column:
    """``floor`` if ``d`` is earlier, else ``d``; NULL ``d`` stays NULL, NULL ``floor`` leaves ``d``."""
    d, floor = col(d), col(floor)
    return F.when(d < floor, floor).otherwise(d)


def interval_start(c) -> Column:
    return F.coalesce(col(c), ts(OPEN_START))


def interval_end(c) -> Column:
    return F.coalesce(col(c), ts(OPEN_END))


def valid_at(start, end, at) -> Column:
    """Inclusive interval test with open ends (NULL start as 1900-01-01, NULL end as 2099-12-31).

    Written as NULL tests and comparisons, not ``coalesce``, so Parquet scans can push it down.
    """
    start, end, at = col(start), col(end), col(at)
    lo_ok = (start.isNull() & (ts(OPEN_START) <= at)) | (start <= at)
    hi_ok = (end.isNull() & (at <= ts(OPEN_END))) | (at <= end)
    return lo_ok & hi_ok


def is_house(loc) -> Column:
    return col(loc).isin(*HOUSE_LOCATIONS)


def is_external(loc) -> Column:
    """Any non-NULL location other than the house ones (NULL passes neither test)."""
    loc = col(loc)
    return loc.isNotNull() & ~loc.isin(*HOUSE_LOCATIONS)


def zero_if_null(c, dtype: str = "decimal(19,4)") -> Column:
    return F.coalesce(col(c), F.lit(0).cast(dtype))


def first_chars(c, n: int) -> Column:
    """The first ``n`` code points of a text."""
    return F.substring(col(c), 1, n)
