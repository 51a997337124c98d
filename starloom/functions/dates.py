"""Column expressions for parsing timestamp strings and deriving date attributes.

Unparseable strings return null whether ANSI mode is on or off. Results are independent of the session time
zone and locale.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    get,
    lit,
    month,
    quarter,
    split,
    substring,
    weekofyear,
    when,
    year,
)

from starloom.schemas import TIMESTAMP

MONTH_NAMES = "January February March April May June July August September October November December"

# Spark's casts also accept strings such as "2024" and "2023-1-2", so validate the format first.
_DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def parse_purchase_date(col_name: str = TIMESTAMP) -> Column:
    """Parse the first ten characters of the column as a ``yyyy-MM-dd`` date; null if invalid."""
    return when(
        col(col_name).rlike(_DATE_PATTERN), substring(col_name, 1, 10).try_cast("date")
    )


def parse_purchase_timestamp(col_name: str = TIMESTAMP) -> Column:
    """Parse the column as TIMESTAMP_NTZ; null unless the entire value is a valid ``yyyy-MM-dd HH:mm:ss``."""
    return when(
        col(col_name).rlike(_TIMESTAMP_PATTERN), col(col_name).try_cast("timestamp_ntz")
    )


def date_key(date: Column | str) -> Column:
    """Return the date as an integer ``yyyyMMdd`` key."""
    return month_key(date) * 100 + dayofmonth(date)


def month_key(date: Column | str) -> Column:
    """Return the date's month as an integer ``yyyyMM`` key."""
    return year(date) * 100 + month(date)


def month_key_of_date_key(col_name: str = "date_key") -> Column:
    """Convert a ``yyyyMMdd`` date key to a ``yyyyMM`` month key."""
    return (col(col_name) / 100).cast("int")


def month_number(date: Column | str) -> Column:
    """Return a sequential month index for month arithmetic and window range frames."""
    return year(date) * 12 + month(date)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Return the date dimension columns. Sunday is day 1; weeks are ISO weeks, but years are calendar years."""
    return {
        "date_key": date_key(date),
        "full_date": date.cast("string"),
        "year": year(date),
        "quarter": quarter(date),
        "month": month(date),
        "month_name": get(split(lit(MONTH_NAMES), " "), month(date) - 1),
        "day": dayofmonth(date),
        "day_of_week": dayofweek(date),
        "week_of_year": weekofyear(date),
    }
