"""Deterministic keys: time buckets, hash-based ordering and UTC dates.

Time buckets are computed on the epoch microseconds, so they do not depend on the session time
zone and equal ``floor(ts / width)`` from 1970-01-01 00:00 UTC. Reproducible "random" order uses
md5 of a seed and the decimal id, which is the same in every engine and stable as data grows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_hours(ts: Column | str, hours: int) -> Column:
    """Timestamp floored to a multiple of ``hours`` hours since the epoch (UTC)."""
    width = hours * HOUR_MICROS
    micros = F.unix_micros(_c(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_timestamp(text: str) -> Column:
    """A timestamp literal given as 'YYYY-MM-DD[ HH:MM[:SS]]' in UTC."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M" if ":" in text else "%Y-%m-%d"
    dt = datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)
    micros = int(dt.timestamp()) * 1_000_000
    return F.timestamp_micros(F.lit(micros))


def seeded_md5(seed: str, id_col: Column | str) -> Column:
    """md5 hex of ``seed || ':' || decimal id``."""
    return F.md5(F.concat(F.lit(seed + ":"), _c(id_col).cast("string")))


def md5_unit_share(seed: str, id_col: Column | str) -> Column:
    """First 8 hex digits of the seeded md5 as an unsigned integer (0 .. 2^32-1)."""
    return F.conv(F.substring(seeded_md5(seed, id_col), 1, 8), 16, 10).cast("long")
