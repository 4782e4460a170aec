"""Time columns that do not depend on the session time zone.

The shop reports days and hours in its own zone (UTC+8 by default) while
stored instants are UTC. Every helper here takes the zone as a parameter and
works on epoch arithmetic, so results are the same whatever
``spark.sql.session.timeZone`` a cluster runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHOP_ZONE = "+08:00"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_micros(ts: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Microseconds since the epoch of the wall-clock reading in ``zone``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), zone))


def local_micros_from_ms(epoch_ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    return local_micros(F.timestamp_millis(_col(epoch_ms)), zone)


def date_of_local(local_us: Column) -> Column:
    return F.date_from_unix_date(F.floor(local_us / F.lit(MICROS_PER_DAY)).cast("int"))


def hour_of_local(local_us: Column) -> Column:
    """Two-digit hour text, '00' to '23'."""
    h = F.floor(F.pmod(local_us, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    return F.lpad(h.cast("string"), 2, "0")


def minute_of_local(local_us: Column) -> Column:
    m = F.floor(F.pmod(local_us, F.lit(MICROS_PER_HOUR)) / F.lit(MICROS_PER_MINUTE))
    return F.lpad(m.cast("string"), 2, "0")


def local_date(ts: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Local calendar date of a TIMESTAMP instant."""
    return date_of_local(local_micros(ts, zone))


def local_date_ms(epoch_ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Local calendar date of an epoch-millisecond instant."""
    return date_of_local(local_micros_from_ms(epoch_ms, zone))


def local_hour(ts: Column | str, zone: str = SHOP_ZONE) -> Column:
    return hour_of_local(local_micros(ts, zone))


def local_hour_ms(epoch_ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    return hour_of_local(local_micros_from_ms(epoch_ms, zone))


def local_minute_ms(epoch_ms: Column | str, zone: str = SHOP_ZONE) -> Column:
    return minute_of_local(local_micros_from_ms(epoch_ms, zone))


def parse_wall_clock(text: Column | str, zone: str = SHOP_ZONE) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss`` (or bare ``yyyy-MM-dd``) reading in ``zone``.

    Text that is not a time gives null instead of failing the job.
    """
    t = _col(text)
    with_zone = F.concat(F.trim(t), F.lit(" " + zone))
    return F.coalesce(
        F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd HH:mm:ss VV")),
        F.try_to_timestamp(with_zone, F.lit("yyyy-MM-dd VV")),
    )


def window_start_ms(epoch_ms: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``epoch_ms``, as a TIMESTAMP."""
    ms = _col(epoch_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def window_start_ts(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding a TIMESTAMP instant."""
    us = F.unix_micros(_col(ts))
    size_us = size_ms * 1000
    return F.timestamp_micros(us - F.pmod(us, F.lit(size_us)))


def plus_ms(ts: Column | str, ms: int) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(ms * 1000))


def epoch_ms_of(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def date_key(day: Column | str, shift_days: int = 0) -> Column:
    """A date (shifted by ``shift_days``) as the integer ``yyyyMMdd`` the shop's tables key days by."""
    d = F.date_add(_col(day), shift_days) if shift_days else _col(day)
    return (F.year(d) * 10_000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")
