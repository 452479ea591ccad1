"""Text, number and date normalisation as Spark column expressions.

Everything here composes built-in functions, so it stays inside whole-stage
code generation and never ships rows to Python.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c) -> Column:
    """Strip ASCII spaces (U+0020) at both ends; tabs and other blanks stay."""
    return F.trim(_col(c))


def digits_only(c) -> Column:
    """Keep only the characters 0-9; a value without digits becomes ''."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


def integer_text_to_long(c) -> Column:
    """Read text as a BIGINT when it is an optional sign and digits, spaces around allowed.

    Anything else ('C12', '12.0', '', NULL, or a value out of range) gives NULL
    instead of failing the job under ANSI mode.
    """
    t = trim_spaces(c)
    return F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("bigint"))


def strict_iso_date(c) -> Column:
    """Parse ``yyyy-MM-dd`` with a four-digit year and two-digit month and day; else NULL."""
    t = _col(c)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(t, "yyyy-MM-dd"))


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_col(c), F.current_timezone()))


def now_literal(now) -> Column:
    """A timestamp literal for the job clock.

    ``now`` may be a ``datetime`` (naive values are UTC), an ISO string read as
    UTC, or None for the current time.  Passing a fixed value makes reruns
    reproducible, which the report jobs rely on.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, str):
        now = _dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=_dt.timezone.utc)
    return F.lit(now.astimezone(_dt.timezone.utc)).cast("timestamp")
