"""Date and timestamp helpers. Dates default to UTC, regardless of the session time zone."""

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    unix_micros,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_DAY = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_INSTANT = _ISO_DAY + "T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]Z"


def utc(year: int, month: int, day: int) -> datetime:
    """Return midnight UTC on the given date."""
    return datetime(year, month, day, tzinfo=timezone.utc)


def micros_between(start: str, end: str) -> Column:
    return expr(f"unix_micros({end}) - unix_micros({start})")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Compute exact floor division without converting to floating point."""
    return call_function("div", dividend - pmod(dividend, lit(divisor)), lit(divisor))


def utc_day(timestamp: Column | str) -> Column:
    return date_from_unix_date(floor_div(unix_micros(timestamp), DAY).cast("int"))


def local_day(timestamp: Column | str, tz: str) -> Column:
    """Return the date of a timestamp in time zone `tz`, accounting for daylight saving time."""
    return utc_day(from_utc_timestamp(timestamp, tz))


def utc_midnight(date_expr: str) -> Column:
    return expr(f"timestamp_seconds(unix_date({date_expr}) * 86400L)")


def completed_years(birth_date: str, as_of: str) -> Column:
    """Return the age in whole years on `as_of`, or null if that date is before `birth_date`.

    A 29 February birthday falls on 1 March in non-leap years.
    """
    before_birthday = f"100 * month({as_of}) + day({as_of}) < 100 * month({birth_date}) + day({birth_date})"
    years = f"year({as_of}) - year({birth_date}) - int({before_birthday})"
    return expr(f"IF({birth_date} <= {as_of}, {years}, NULL)")


def parse_day(text: str) -> Column:
    """Parse a `yyyy-MM-dd` date, returning null for other formats or invalid dates."""
    return expr(rf"IF({text} RLIKE r'\A{_ISO_DAY}\z', try_cast({text} AS date), NULL)")


def parse_instant(text: str) -> Column:
    """Parse a `yyyy-MM-ddTHH:mm:ssZ` timestamp, returning null for any other input."""
    return expr(
        rf"IF({text} RLIKE r'\A{_ISO_INSTANT}\z', try_cast({text} AS timestamp), NULL)"
    )
