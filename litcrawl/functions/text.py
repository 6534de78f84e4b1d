"""Column expressions for text: Unicode-aware strip, UTC time parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character Python's str.strip() removes (str.isspace() is true), in code-point order.
UNICODE_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def strip_ws(c: Column | str) -> Column:
    """Strip Unicode whitespace from both ends, as ``str.strip()`` does.

    Spark's ``trim`` removes only spaces, so tabs, newlines and no-break spaces
    would survive it.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp, as a timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour) * hour)


def utc_text(ts: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """A timestamp formatted as UTC wall-clock text, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000))
    secs = F.floor((micros - day * F.lit(86_400_000_000)) / F.lit(1_000_000))
    if fmt != "yyyy-MM-dd HH:mm:ss":
        raise ValueError("only 'yyyy-MM-dd HH:mm:ss' is supported")
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_format(F.date_from_unix_date(day.cast("int")), "yyyy-MM-dd"),
        F.floor(secs / 3600), F.floor((secs % 3600) / 60), secs % 60,
    )
