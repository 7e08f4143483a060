"""Time formatting and calendar arithmetic on timestamp columns (UTC session)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three time formats selectable by number, 1 to 3; any other gives "".
FORMATS = {1: "yyyyMMddHHmmss", 2: "yyyy-MM-dd HH:mm:ss", 3: "yyyyMMdd"}


INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)$"


def format_time(ts: Column, flag: int) -> Column:
    """Format a time by format number; unknown numbers give an empty string."""
    pattern = FORMATS.get(flag)
    if pattern is None:
        return F.lit("")
    return F.date_format(ts, pattern)


def year_text(ts: Column) -> Column:
    return F.year(ts).cast("string")


def month_text(ts: Column) -> Column:
    """Month number from 1, unpadded ('5')."""
    return F.month(ts).cast("string")


def plus_days_millis(ts: Column, days: int) -> Column:
    """Epoch milliseconds (truncated) of a time plus N calendar days."""
    return F.unix_millis(F.timestamp_add("DAY", F.lit(days), ts))


def plus_hours(ts: Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), ts)


def parse_instant(text: Column) -> Column:
    """An ISO-8601 instant (date, time and offset) as a timestamp; null for anything less, such as a bare date or time."""
    return F.when(text.rlike(INSTANT), F.try_to_timestamp(text))


def batch_id(ts: Column, seconds: int) -> Column:
    """Index of the fixed arrival batch holding ``ts``: floor(epoch µs / length)."""
    length = F.lit(int(seconds * 1_000_000))
    micros = F.unix_micros(ts)
    return ((micros - F.pmod(micros, length)) / length).cast("bigint")


def batch_start(batch: Column, seconds: int) -> Column:
    return F.timestamp_micros(batch * F.lit(int(seconds * 1_000_000)))
