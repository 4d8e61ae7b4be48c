"""Parse the policy system's numeric date strings and format dates for the report."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from policyloom.functions.columns import ColumnOrName, as_column

# The policy system's sentinel values for a missing date, in eight-digit and six-digit fields.
NULL_DATE_SENTINELS = ("0", "99999999")
NULL_SHORT_DATE_SENTINELS = ("0",)

# Reject common invalid dates up front to avoid the cast's slow failure path.
_YMD_PATTERN = r"\A(?!0000)[0-9]{4}[01][0-9][0-3][0-9]\z"


def parse_ymd(text: ColumnOrName) -> Column:
    """Parse exactly eight ASCII digits as YYYYMMDD. Anything else, including sentinel values, returns null.

    The result is independent of the session's time zone and time parser policy.
    """
    text = as_column(text)
    iso = F.concat_ws("-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2))
    return F.when(text.rlike(_YMD_PATTERN), iso.try_cast("date"))


def parse_short_ymd(text: ColumnOrName) -> Column:
    """Parse exactly six digits as YYMMDD in the years 2000 to 2099. Anything else returns null."""
    return parse_ymd(F.concat(F.lit("20"), text))


def format_display_date(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as DD/MM/YYYY, avoiding the time zone dependency of `date_format`."""
    iso = as_column(date_col).cast("date").cast("string")
    return F.concat(
        iso.substr(9, 2), F.lit("/"), iso.substr(6, 2), F.lit("/"), iso.substr(1, 4)
    )


def display_date_to_month(display_date: ColumnOrName) -> Column:
    """Convert a DD/MM/YYYY string to YYYY-MM, which sorts chronologically."""
    display_date = as_column(display_date)
    return F.concat(display_date.substr(7, 4), F.lit("-"), display_date.substr(4, 2))


def is_open_ended(end_date: ColumnOrName) -> Column:
    """Check whether an end date is an open-ended sentinel: 31 December of a year ending in 99."""
    return (
        (F.year(end_date) % 100 == 99)
        & (F.month(end_date) == 12)
        & (F.dayofmonth(end_date) == 31)
    )


def month_number(date_col: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, for month arithmetic and comparison."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_number_of(day: date) -> int:
    """Return the `month_number` of a Python date."""
    return day.year * 12 + day.month - 1


def month_start(month_index: ColumnOrName) -> Column:
    """Return the first day of the month with the given `month_number`."""
    epoch = date(1970, 1, 1)
    return F.add_months(F.lit(epoch), as_column(month_index) - month_number_of(epoch))


def time_bucket(timestamp: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-width time bucket that contains a TIMESTAMP_NTZ value."""
    return F.call_function(
        "div",
        as_column(timestamp) - F.expr("TIMESTAMP_NTZ '0001-01-01'"),
        F.lit(duration),
    )
