"""Column expressions for local (wall-clock) time.

Clinical routines follow local time, so timestamps are converted to the site's time zone once, on read, and are
timezone-naive from then on. Nothing here depends on the session or system time zone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

MICROS_PER_HOUR = 3_600_000_000


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def to_micros(timestamp: Column | str) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 00:00 local time."""
    timestamp = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.call_function(
        "div", timestamp - _epoch(), F.expr("INTERVAL 1 MICROSECOND")
    )


def from_micros(micros: Column) -> Column:
    """Convert microseconds to a local timestamp. Inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def add_hours(timestamp: Column | str, hours: float) -> Column:
    """Shift a timestamp by ``hours``, which may be fractional or negative."""
    return F.timestamp_add(
        "MICROSECOND", F.lit(round(hours * MICROS_PER_HOUR)), timestamp
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the wall-clock difference in fractional hours."""
    return (to_micros(end) - to_micros(start)) / MICROS_PER_HOUR


def period_index(micros: Column, width: int) -> Column:
    """Return the time bucket index for buckets of ``width`` microseconds. Flooring keeps pre-1970 buckets uniform."""
    return F.call_function("div", micros - F.pmod(micros, F.lit(width)), F.lit(width))


def to_local_time(instant: Column | str, zone: str) -> Column:
    """Convert an instant to a timezone-naive local timestamp in ``zone``."""
    return from_micros(F.unix_micros(F.from_utc_timestamp(instant, zone)))


def localize_timestamps(df: DataFrame, zone: str) -> DataFrame:
    """Convert all ``TimestampType`` columns to local time. Idempotent, as naive columns are assumed to be local."""
    timestamp_cols = [
        field.name for field in df.schema if isinstance(field.dataType, TimestampType)
    ]
    return (
        df.withColumns({name: to_local_time(name, zone) for name in timestamp_cols})
        if timestamp_cols
        else df
    )


def is_ambiguous_time(timestamp: Column, zone: str) -> Column:
    """Return whether a local time occurs twice in ``zone``, as in a DST fall-back. Returns false for null.

    An ambiguous time is valid under both the pre-transition UTC offset and the next day's offset.
    """
    local_micros = to_micros(timestamp)
    day_micros = 24 * MICROS_PER_HOUR
    first_utc = F.unix_micros(
        F.to_utc_timestamp(F.timestamp_micros(local_micros), zone)
    )
    second_utc = (
        F.unix_micros(
            F.to_utc_timestamp(F.timestamp_micros(local_micros + day_micros), zone)
        )
        - day_micros
    )
    is_same_local_time = (
        F.unix_micros(F.from_utc_timestamp(F.timestamp_micros(second_utc), zone))
        == local_micros
    )
    return F.when(second_utc > first_utc, is_same_local_time).otherwise(False)
