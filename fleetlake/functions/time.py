"""UTC calendar arithmetic on epoch-millisecond timestamps.

Plain integer arithmetic keeps the date and hour in UTC whatever the session
time zone, and floors correctly for instants before 1970.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _on_calendar(ms: Column) -> Column:
    """True from the start of year 1 to the end of year 9999."""
    return ms.between(-62_135_596_800_000, 253_402_300_799_999)


def utc_date(ms="timestamp") -> Column:
    """UTC calendar date of an epoch-millisecond instant.

    NULL for NULL and for numbers beyond the years 1 to 9999, such as
    timestamps in nanoseconds.
    """
    days = F.floor(_col(ms) / F.lit(MS_PER_DAY)).try_cast("int")
    return F.when(_on_calendar(_col(ms)), F.date_from_unix_date(days))


def utc_hour(ms="timestamp") -> Column:
    """UTC hour (0-23) of an epoch-millisecond instant; NULL where its date is."""
    hour = F.floor(F.pmod(_col(ms), F.lit(MS_PER_DAY)) / F.lit(MS_PER_HOUR)).cast("int")
    return F.when(_on_calendar(_col(ms)), hour)


def utc_hour_start_ms(ms="timestamp") -> Column:
    """Epoch milliseconds of the start of the UTC hour holding the instant."""
    return (F.floor(_col(ms) / F.lit(MS_PER_HOUR)) * F.lit(MS_PER_HOUR)).cast("long")


def date_hour_label(date="date", hour="hour") -> Column:
    """Hour label such as '2026-03-16T07:00'; NULL for the NULL partition."""
    return F.concat(
        F.date_format(_col(date), "yyyy-MM-dd"), F.lit("T"), F.lpad(_col(hour).cast("string"), 2, "0"), F.lit(":00")
    )
