"""Instant text and epoch-millisecond helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An instant as UTC text: date, 'T', time, an optional 1-9 digit fraction, then 'Z'.
INSTANT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"

MILLIS_PER_DAY = 86_400_000


def parse_instant(text: Column) -> Column:
    """TIMESTAMP for well-formed instant text naming a real instant, else null.

    The shape is checked first, since Spark alone would also accept dates and offsets.
    """
    return F.when(text.rlike(INSTANT_TEXT), F.try_to_timestamp(text))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since the epoch, sub-millisecond digits dropped (floor)."""
    return F.unix_millis(ts)


def truncate_to_millis(ts: Column) -> Column:
    """The instant with its sub-millisecond digits dropped."""
    return F.timestamp_millis(F.unix_millis(ts))


def millis_to_text(ms: Column) -> Column:
    """UTC text of an epoch-millisecond instant, e.g. 2024-01-01T00:00:02Z.

    Three fraction digits, or none when they are zero. Built from the day number
    and the time of day, so the session time zone plays no part.
    """
    day = F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("long")
    of_day = ms - day * F.lit(MILLIS_PER_DAY)
    hours = (of_day / F.lit(3_600_000)).cast("int")
    minutes = ((of_day % F.lit(3_600_000)) / F.lit(60_000)).cast("int")
    seconds = ((of_day % F.lit(60_000)) / F.lit(1000)).cast("int")
    fraction = (of_day % F.lit(1000)).cast("int")
    date_text = F.date_from_unix_date(day.cast("int")).cast("string")
    clock = F.format_string("%02d:%02d:%02d", hours, minutes, seconds)
    frac_text = F.when(fraction == 0, F.lit("")).otherwise(F.format_string(".%03d", fraction))
    return F.concat(date_text, F.lit("T"), clock, frac_text, F.lit("Z"))
