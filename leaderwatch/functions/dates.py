"""Week arithmetic, period labels and time-zone conversions as column expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Zone the job's logs and local submission times are shown in.
LOCAL_ZONE = "America/Detroit"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_monday(date_col) -> Column:
    """Monday on or before the date (weeks run Monday to Sunday)."""
    return F.trunc(_col(date_col).cast("date"), "week")


def week_sunday(monday) -> Column:
    return F.date_add(_col(monday), 6)


def period_label(start, end=None) -> Column:
    """'M/D/YYYY - M/D/YYYY' with no zero padding, e.g. '1/8/2024 - 1/14/2024'."""
    start = _col(start)
    end = week_sunday(start) if end is None else _col(end)
    return F.concat_ws(" - ", F.date_format(start, "M/d/yyyy"), F.date_format(end, "M/d/yyyy"))


def weeks_between(later_monday, earlier_monday) -> Column:
    """Whole weeks from one Monday to a later one."""
    return (F.datediff(_col(later_monday), _col(earlier_monday)) / 7).cast("int")


def instant_as_utc_wallclock(ts) -> Column:
    """An instant's UTC wall clock as TIMESTAMP_NTZ, whatever the session's time zone."""
    seconds = F.unix_micros(_col(ts)).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def to_local_time(ts, zone: str = LOCAL_ZONE) -> Column:
    """An instant (TIMESTAMP) shown as wall-clock time (TIMESTAMP_NTZ) in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), instant_as_utc_wallclock(ts))


def utc_wallclock_as_instant(ntz) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as a UTC time and return the instant."""
    ntz = _col(ntz)
    seconds = F.unix_date(ntz.cast("date")).cast("long") * 86_400 + F.hour(ntz) * 3_600 + F.minute(ntz) * 60
    return F.timestamp_micros((seconds * 1_000_000 + F.extract(F.lit("SECOND"), ntz) * 1_000_000).cast("long"))


def hours_between(later_instant, earlier_instant) -> Column:
    return (F.unix_micros(_col(later_instant)) - F.unix_micros(_col(earlier_instant))) / 3.6e9


def week_calendar(spark: SparkSession, as_of: dt.date, n: int = 3) -> DataFrame:
    """The week of ``as_of`` and the ``n - 1`` before it: week_offset, week_start, week_end, period."""
    monday = F.date_sub(week_monday(F.lit(as_of)), F.col("week_offset") * 7)
    return (spark.range(n).select(F.col("id").cast("int").alias("week_offset"))
            .withColumn("week_start", monday).withColumn("week_end", week_sunday("week_start"))
            .withColumn("period", period_label("week_start", "week_end")))
