"""Timestamp parsing, formatting and bucketing, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from joulecast.schemas import INSTANT

MINUTE_S = 60
HOUR_S = 3600
DAY_S = 86400
MICROS_PER_S = 1_000_000

# Matches a date with an optional time, fractional seconds and UTC offset. Spark's cast is more
# lenient and would also accept '2025' or '12:00'.
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; return null if invalid."""
    has_zone = text.endswith("Z") | F.substring(text, -6, 1).isin("+", "-")
    suffix = (
        F.when(F.length(text) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    )
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), F.concat(text, suffix).try_cast(INSTANT)
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse 13-digit epoch milliseconds as a timestamp; return null for any other string."""
    return F.when(
        text.rlike(_EPOCH_MILLIS_PATTERN), F.timestamp_millis(text.try_cast("long"))
    )


def parse_formatted_timestamp(text: Column, pattern: str) -> Column:
    """Parse a timestamp with a Spark datetime pattern, assuming UTC if it has no time zone."""
    utc_ts = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    return F.coalesce(utc_ts, F.try_to_timestamp(text, F.lit(pattern)))


def parse_timestamp(text: Column, patterns: Sequence[str] = ()) -> Column:
    """Parse a timestamp as ISO 8601, epoch milliseconds or the first match in ``patterns``."""
    fallbacks = [parse_formatted_timestamp(text, pattern) for pattern in patterns]
    return F.coalesce(parse_iso_time(text), parse_epoch_millis(text), *fallbacks)


def format_timestamp(ts: Column | str, micros: bool = False) -> Column:
    """Format a timestamp as ISO 8601 UTC ending in ``Z``, with second or microsecond precision."""

    def zero_pad(number: Column, width: int) -> Column:
        return F.lpad(number.cast("string"), width, "0")

    parts = [
        utc_date(ts).cast("string"),
        F.lit("T"),
        zero_pad(utc_hour(ts), 2),
        F.lit(":"),
        zero_pad(utc_minute(ts), 2),
        F.lit(":"),
        zero_pad(F.pmod(F.unix_seconds(ts), MINUTE_S), 2),
    ]
    if micros:
        parts += [F.lit("."), zero_pad(F.pmod(F.unix_micros(ts), MICROS_PER_S), 6)]
    return F.concat(*parts, F.lit("Z"))


def period_index(ts: Column | str, period_s: int) -> Column:
    """Return the number of whole ``period_s``-second periods between the epoch and a timestamp."""
    return F.floor(F.unix_seconds(ts) / period_s)


def period_start(ts: Column | str, period_s: int) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned period."""
    return F.timestamp_seconds(period_index(ts, period_s) * period_s)


def add_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add whole elapsed seconds to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(seconds).cast("long") * MICROS_PER_S
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_S


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_index(ts, DAY_S).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return F.pmod(period_index(ts, HOUR_S), 24).cast("int")


def utc_minute(ts: Column | str) -> Column:
    """Return the UTC minute of a timestamp, from 0 to 59."""
    return F.pmod(period_index(ts, MINUTE_S), 60).cast("int")


def extract_calendar_parts(ts: Column | str) -> dict[str, Column]:
    """Extract the UTC ``hour``, ``dow`` (Monday is 0) and ``month`` from a timestamp."""
    date = utc_date(ts)
    return {"hour": utc_hour(ts), "dow": F.weekday(date), "month": F.month(date)}
