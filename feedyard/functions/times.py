"""Time expressions: compact file times, daily run intervals, fixed offsets.

Run intervals are right-closed, ``(start, start + 1 day]``, anchored at an hour
of the UTC day (12:00 by default). Interval arithmetic is done on epoch
microseconds so it does not depend on the session time zone; text rendering
(``date_format``) expects a UTC session, see ``feedyard.session.use_utc``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# yyyyMMddHHmmss with an optional fraction of 1 to 6 digits, as FTP servers
# report modification times (the MDTM / MLSD "modify" fact).
COMPACT_TIME_RE = r"^[0-9]{14}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_compact_time(c) -> Column:
    """Parse ``yyyyMMddHHmmss[.f{1,6}]`` as a UTC instant; malformed or impossible values give NULL."""
    s = _col(c)

    def digits(start: int, n: int) -> Column:
        return F.substring(s, start, n).cast("int")

    fraction = F.rpad(F.coalesce(F.regexp_extract(s, r"\.([0-9]{1,6})\z", 1), F.lit("")), 6, "0")
    seconds = F.concat(F.substring(s, 13, 2), F.lit("."), fraction).cast("decimal(8,6)")
    made = F.try_make_timestamp(
        digits(1, 4), digits(5, 2), digits(7, 2), digits(9, 2), digits(11, 2), seconds, F.lit("UTC")
    )
    # make_timestamp rolls a seconds value of 60 over to the next minute; a
    # compact time with second 60 is malformed, so it is refused here.
    return F.when(s.rlike(COMPACT_TIME_RE) & (digits(13, 2) < 60), made)


def interval_start_of(ts, anchor_hour: int = 12) -> Column:
    """Start of the daily right-closed interval ``(start, start + 1 day]`` holding ``ts``."""
    anchor = anchor_hour * MICROS_PER_HOUR
    shifted = F.unix_micros(_col(ts)) - F.lit(anchor + 1)
    start = shifted - F.pmod(shifted, F.lit(MICROS_PER_DAY)) + F.lit(anchor)
    return F.timestamp_micros(start)


def interval_end_of(ts, anchor_hour: int = 12) -> Column:
    """End (inclusive) of the daily right-closed interval holding ``ts``."""
    return F.timestamp_micros(F.unix_micros(interval_start_of(ts, anchor_hour)) + F.lit(MICROS_PER_DAY))


def seconds_between(earlier, later) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(diff / F.lit(MICROS_PER_SECOND)).cast("bigint")


def est_text(ts, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Render an instant in EST, a fixed UTC-5 offset with no daylight saving."""
    shifted = F.timestamp_micros(F.unix_micros(_col(ts)) - F.lit(5 * MICROS_PER_HOUR))
    return F.date_format(shifted, fmt)


def truncate_to_second(c) -> Column:
    """Drop the fraction of a second (never rounds up); keeps the column's timestamp type."""
    col = _col(c)
    seconds = F.extract(F.lit("SECOND"), col)
    return col - F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds - F.floor(seconds))


# strftime directives and the Java date-time pattern letters that print the same text.
STRFTIME_TO_JAVA = {
    "%Y": "yyyy",
    "%m": "MM",
    "%d": "dd",
    "%H": "HH",
    "%M": "mm",
    "%S": "ss",
    "%y": "yy",
    "%j": "DDD",
    "%b": "MMM",
    "%B": "MMMM",
    "%a": "EEE",
    "%A": "EEEE",
}


def strftime_render(fmt, ts) -> Column:
    """Render ``ts`` with a strftime pattern held in a column (``%%`` is a literal ``%``)."""
    out = F.replace(_col(fmt), F.lit("%%"), F.lit("\u0000"))
    for directive, pattern in STRFTIME_TO_JAVA.items():
        out = F.replace(out, F.lit(directive), F.date_format(_col(ts), pattern))
    return F.replace(out, F.lit("\u0000"), F.lit("%"))
