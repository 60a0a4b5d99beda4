"""Date expressions for timezone-naive timestamps.

The site's timestamps have no time zone. ``date_format`` and ``timestampdiff`` convert them through
the session time zone, which shifts values that fall in a daylight-saving gap, so these helpers use
only casts and subtraction.
"""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    floor,
    lit,
    lpad,
    replace,
    substring_index,
    trunc,
)

from threadlens.functions.base import ColumnOrName, as_column


def format_year(year: ColumnOrName) -> Column:
    """Format a year as a four-digit string. It is cheapest to group first and format afterwards."""
    return lpad(as_column(year).cast("string"), 4, "0")


def year_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp's year as a four-digit string."""
    return format_year(F.year(timestamp))


def year_start(year: int) -> Column:
    """Return a timestamp literal for the start of a year."""
    return expr(f"TIMESTAMP_NTZ '{year:04d}-01-01'")


def before_year(timestamp: ColumnOrName, year: int) -> Column:
    """Check whether a timestamp precedes a year. Unlike ``year()``, this allows filter pushdown."""
    return as_column(timestamp) < year_start(year)


def in_years(timestamp: ColumnOrName, years: Collection[int]) -> Column:
    """Check whether a timestamp is in ``years``, using one range per run of consecutive years."""
    starts = sorted({year for year in years if year - 1 not in years})
    ends = sorted({year + 1 for year in years if year + 1 not in years})
    ranges = [
        ~before_year(timestamp, start) & before_year(timestamp, end)
        for start, end in zip(starts, ends)
    ]
    return reduce(operator.or_, ranges) if ranges else lit(False)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def month_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp or date as ``yyyy-MM``."""
    return substring_index(day_text(timestamp), "-", 2)


def day_text(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd``."""
    return as_column(timestamp).cast("date").cast("string")


def format_iso_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, plus fractional seconds if present."""
    return replace(as_column(timestamp).cast("string"), lit(" "), lit("T"))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end``, truncated toward zero."""
    return (as_column(end) - as_column(start)).cast("long")


def time_bucket(timestamp: ColumnOrName, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing a timestamp, counted from year 1."""
    return floor(seconds_between(year_start(1), timestamp) / bucket_seconds)


def to_microseconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch, preserving sort order."""
    seconds = (as_column(timestamp) - year_start(1970)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("long")
