"""Column expressions for play times. All use TIMESTAMP_NTZ and ignore the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match yyyy-MM-dd HH:mm exactly. A cast alone would also accept seconds, time zones and padding.
_END_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d\z"


def parse_end_time(column: str = "endTime") -> Column:
    """Parse a timestamp string in the export's format, returning null if it is invalid."""
    return F.expr(
        f"IF({column} RLIKE r'{_END_TIME_PATTERN}', try_cast({column} AS timestamp_ntz), NULL)"
    )


def time_slot(column: str, minutes: int) -> Column:
    """Return the index of a timestamp's time bucket, for buckets that are `minutes` wide."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '0001-01-01') DIV INTERVAL {minutes} MINUTES"
    )


def to_utc_ntz(column: str) -> Column:
    """Convert an instant, such as a file's modification time, to a TIMESTAMP_NTZ in UTC."""
    return F.expr(
        f"timestampadd(MICROSECOND, unix_micros({column}), TIMESTAMP_NTZ '1970-01-01')"
    )
