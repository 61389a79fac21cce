"""Column expressions for date parsing and age calculation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Ages ignore leap days, so they increment a few days before the actual birthday.
DAYS_PER_YEAR = 365

_MONTHS = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)
_DATE_PATTERN = r"^[0-9]{1,2} +[A-Za-z]{3} +(?!0000)[0-9]{4}\z"
# Fast path for most dates: matches are always valid, and slicing costs half as much as a formatter.
_COMMON_DATE_PATTERN = (
    rf"^(?:0[1-9]|1[0-9]|2[0-8]) (?:{'|'.join(_MONTHS)}) [12][0-9]{{3}}\z"
)


def parse_date(text: Column) -> Column:
    """Parse a date such as ``04 MAY 1999``, ignoring case. Return null if partial or invalid."""
    day = F.substring(text, 1, 2).cast("int")
    year = F.substring(text, 8, 4).cast("int")
    month = F.find_in_set(F.substring(text, 4, 3), F.lit(",".join(_MONTHS)))
    fallback_date = F.try_to_date(F.replace(text, F.lit(" ")), "dMMMyyyy")
    fast_path_date = F.when(
        text.rlike(_COMMON_DATE_PATTERN), F.make_date(year, month, day)
    )
    return fast_path_date.when(text.rlike(_DATE_PATTERN), fallback_date)


def parse_iso_date(text: Column) -> Column:
    """Parse a full date such as ``1999-05-04`` with an optional midnight time, or return null."""
    is_full_date = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[ T]00:00:00)?\z")
    return F.when(is_full_date, text.try_cast("date"))


def compute_age(date: Column, dob: Column) -> Column:
    """Return the age at ``date`` in whole 365-day years, negative if ``dob`` is later."""
    return F.floor(F.datediff(date, dob) / DAYS_PER_YEAR).cast("int")


def hour_start(moment: Column) -> Column:
    """Truncate a ``TIMESTAMP_NTZ`` to the hour, regardless of the session time zone."""
    zero = F.lit(0)
    return F.make_timestamp_ntz(
        F.year(moment),
        F.month(moment),
        F.dayofmonth(moment),
        F.hour(moment),
        zero,
        zero,
    )
