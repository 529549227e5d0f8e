"""Date and timestamp helpers. Values are timezone-naive UTC regardless of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR = r"(?!0000)\d{4}"
_TIME = r"\d\d:\d\d:\d\d"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_ISO_TIME = rf"T{_TIME}(?:\.\d{{1,6}})?"
_ISO_IN_UTC = rf"^{_ISO_DATE}(?:{_ISO_TIME}Z?| {_TIME})?\z"
_ISO_WITH_OFFSET = rf"^{_ISO_DATE}{_ISO_TIME}[+-](?:[01]\d|2[0-3]):[0-5]\d\z"
_DAY_FIRST = rf"^\d\d/\d\d/{_YEAR}(?: {_TIME})?\z"


@dataclass(frozen=True)
class Calendar:
    """Inclusive reporting date range. Rows outside it (e.g. in 2099) are stored but not reported."""

    first_day: date
    last_day: date

    def contains(self, column: str) -> Column:
        """Return whether a timestamp or date column falls within the period."""
        return extract_date(column).between(self.first_day, self.last_day)


DEFAULT_REPORTING_PERIOD = Calendar(date(2023, 1, 1), date(2025, 12, 31))


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a UTC timestamp, detecting the format of each value.

    Accepts yyyy-MM-ddTHH:mm:ss with optional fractional seconds and zone offset, and yyyy-MM-dd or
    dd/MM/yyyy with an optional time. Other formats, padded strings and invalid dates return null.
    """
    quoted_col = f"`{column}`"
    return F.expr(f"""CASE
            WHEN {quoted_col} RLIKE r'{_ISO_IN_UTC}'
                THEN try_cast(replace({quoted_col}, 'Z') AS timestamp_ntz)
            WHEN {quoted_col} RLIKE r'{_DAY_FIRST}'
                THEN try_cast(substr({quoted_col}, 7, 4) || '-' || substr({quoted_col}, 4, 2) || '-'
                              || substr({quoted_col}, 1, 2) || substr({quoted_col}, 11) AS timestamp_ntz)
            WHEN {quoted_col} RLIKE r'{_ISO_WITH_OFFSET}'
                THEN try_cast(substr({quoted_col}, 1, length({quoted_col}) - 6) AS timestamp_ntz)
                     - try_cast(substr({quoted_col}, -6) AS interval hour to minute)
        END""")


def parse_date(column: str) -> Column:
    """Parse a timestamp string column as a UTC date."""
    return parse_timestamp(column).cast("date")


def parse_start_of_day(column: str) -> Column:
    """Parse a timestamp string column and truncate it to midnight UTC."""
    return parse_date(column).cast("timestamp_ntz")


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a UTC timestamp literal. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def extract_date(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.col(column).cast("date")


def truncate_to_month(column: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(column, "month")


def completed_years(start_col: str, end_col: str) -> Column:
    """Count full years between date columns. In non-leap years, 29 February counts as 1 March."""

    def to_yyyymmdd(column: str) -> Column:
        return F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)

    return F.floor((to_yyyymmdd(end_col) - to_yyyymmdd(start_col)) / 10000)
