"""Local calendar date and hour of epoch-millisecond times at a fixed UTC offset."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
HOUR_MS = 3_600_000
MINUTE_MS = 60_000


def parse_offset(zone: str) -> int:
    """'+08:00' -> offset in milliseconds."""
    sign = -1 if zone.startswith("-") else 1
    hours, _, minutes = zone.lstrip("+-").partition(":")
    return sign * (int(hours) * HOUR_MS + int(minutes or 0) * MINUTE_MS)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(epoch_ms: Column | str, zone: str = "+08:00") -> Column:
    shifted = _col(epoch_ms) + F.lit(parse_offset(zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(DAY_MS)).cast("int"))


def local_hour(epoch_ms: Column | str, zone: str = "+08:00") -> Column:
    shifted = _col(epoch_ms) + F.lit(parse_offset(zone))
    return F.floor(F.pmod(shifted, F.lit(DAY_MS)) / F.lit(HOUR_MS)).cast("int")


def local_time_text(epoch_ms: Column | str, zone: str = "+08:00") -> Column:
    """Local wall time as 'yyyy-MM-dd HH:mm:ss'."""
    shifted = _col(epoch_ms) + F.lit(parse_offset(zone))
    return F.date_format(F.timestamp_millis(shifted), "yyyy-MM-dd HH:mm:ss")


def utc_ms(text: str) -> int:
    """'2025-03-03 00:00:00' (UTC) -> epoch ms, for job parameters."""
    from datetime import datetime, timezone

    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return int(datetime.strptime(text, fmt).replace(tzinfo=timezone.utc).timestamp() * 1000)
