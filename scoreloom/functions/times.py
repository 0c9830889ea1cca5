"""Arithmetic on UTC timestamps stored as `timestamp_ntz`. Results are independent of the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    expr,
    hour,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    unix_date,
)

from scoreloom.windows import DateWindow

EPOCH = datetime(1970, 1, 1)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal. A date is interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_date_range(time: Column, window: DateWindow) -> Column:
    """Return whether a timestamp is within the date window, in a form that allows predicate pushdown."""
    return (time >= timestamp_literal(window.min_date)) & (
        time < timestamp_literal(window.max_date + timedelta(days=1))
    )


def add_seconds(time: Column, seconds: Column | int) -> Column:
    return timestamp_add("SECOND", lit(seconds), time)


def epoch_micros(time: Column) -> Column:
    return call_function(
        "div", time - timestamp_literal(EPOCH), expr("INTERVAL '0.000001' SECOND")
    )


def from_epoch_micros(micros: Column) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_literal(EPOCH))


def window_start(time: Column, hours: Column | int) -> Column:
    """Return the start of the epoch-aligned tumbling window containing `time`. Window length may vary by row."""
    epoch_hour = unix_date(time.cast("date")).cast("bigint") * 24 + hour(time)
    return timestamp_add(
        "HOUR", epoch_hour - pmod(epoch_hour, lit(hours)), timestamp_literal(EPOCH)
    )


def format_utc(time: Column) -> Column:
    """Format a timestamp like '2016-08-03 00:00:00+00:00', truncating fractional seconds."""
    return concat(substring_index(time.cast("string"), ".", 1), lit("+00:00"))
