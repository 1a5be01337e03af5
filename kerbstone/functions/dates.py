"""Strict parsers for date and time strings, independent of time zone."""

from datetime import date

from kerbstone.functions.sql import literal, literals

_DATE = literal(r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z")
_TIME = literal(r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]\z")


def parse_date(text: str) -> str:
    """Parse a date in strict dd/MM/yyyy format; null if the format or the date is invalid."""
    iso_date = f"concat(substr({text}, 7, 4), '-', substr({text}, 4, 2), '-', substr({text}, 1, 2))"
    return f"IF({text} RLIKE {_DATE}, try_cast({iso_date} AS DATE), NULL)"


def minute_of_day(text: str) -> str:
    """Convert a time in strict HH:mm format to minutes since midnight; null if invalid."""
    return f"IF({text} RLIKE {_TIME}, 60 * bigint(substr({text}, 1, 2)) + bigint(substr({text}, 4, 2)), NULL)"


def first_day(years: range) -> str:
    """Return a date literal for 1 January of the first year."""
    return f"DATE '{date(years[0], 1, 1)}'"


def last_day(years: range) -> str:
    """Return a date literal for 31 December of the last year."""
    return f"DATE '{date(years[-1], 12, 31)}'"


def in_years(year: str, years: range) -> str:
    """Check whether the year is in the range. Unlike two comparisons, an IN list evaluates ``year`` only once."""
    return f"({year} IN ({literals(years)}))"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"
