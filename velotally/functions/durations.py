"""Parse and format race times, represented as integer microseconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from velotally.functions.arithmetic import floor_div
from velotally.functions.text import full_match

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

_HMS_PATTERN = "[0-9]{1,3}:[0-5][0-9]:[0-5][0-9]"
_FRACTION_PATTERN = r"\.[0-9]{1,6}"


def is_duration(text: Column) -> Column:
    """Check that the text is ``H:MM:SS`` with up to three hour digits and an optional fraction."""
    return full_match(text, f"{_HMS_PATTERN}(?:{_FRACTION_PATTERN})?")


def truncate_to_seconds(text: Column) -> Column:
    """Truncate a valid duration string to whole seconds, leaving other text unchanged."""
    return F.regexp_replace(text, rf"\A({_HMS_PATTERN}){_FRACTION_PATTERN}\z", "$1")


def duration_us(text: Column) -> Column:
    """Parse a duration string into microseconds, returning null if it is malformed."""
    hms = F.substring_index(text, ".", 1)
    digits_by_unit = {
        HOUR_US: F.substring_index(hms, ":", 1),
        MINUTE_US: F.substring(hms, -5, 2),
        SECOND_US: F.substring(hms, -2, 2),
        1: F.rpad(F.substring(text, F.length(hms) + 2, 6), 6, "0"),
    }
    total_us = sum(
        digits.try_cast("long") * unit_us for unit_us, digits in digits_by_unit.items()
    )
    return F.when(is_duration(text), total_us)


def duration_text(time_us: Column) -> Column:
    """Format a duration like ``str(timedelta)``: ``1:02:03.500000`` or ``1 day, 3:00:00``."""

    def format_component(unit_us: int, next_unit_us: int) -> Column:
        return floor_div(F.pmod(time_us, F.lit(next_unit_us)), unit_us).cast("string")

    days = floor_div(time_us, DAY_US)
    day_suffix = F.when(F.abs(days) == 1, " day, ").otherwise(" days, ")
    fraction = F.pmod(time_us, F.lit(SECOND_US))
    hms = F.concat_ws(
        ":",
        format_component(HOUR_US, DAY_US),
        F.lpad(format_component(MINUTE_US, HOUR_US), 2, "0"),
        F.lpad(format_component(SECOND_US, MINUTE_US), 2, "0"),
    )
    text = F.concat_ws(
        "",
        F.when(days != 0, F.concat(days.cast("string"), day_suffix)),
        hms,
        F.when(
            fraction != 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))
        ),
    )
    return F.when(time_us.isNotNull(), text)


def period_index(timestamp: Column, period_us: int) -> Column:
    """Return the index of the epoch-aligned tumbling window that contains the timestamp."""
    return floor_div(F.unix_micros(timestamp), period_us)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(period_index(timestamp, DAY_US).cast("int"))
