"""Times without a zone, untouched by the session's time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment: datetime) -> Column:
    """``moment`` as written, as a timestamp without a zone."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def time_text(c: Column) -> Column:
    """A timestamp without a zone as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = c.cast("string")
    return F.concat(F.substring(text, 1, 19), F.lit("."), F.rpad(F.substring(text, 21, 6), 6, "0"))


def utc(c: Column) -> Column:
    """An instant as its wall-clock time in UTC."""
    seconds = F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000)
    return wall_clock(datetime(1970, 1, 1)) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))
