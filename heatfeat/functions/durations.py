"""Durations between two wall-clock timestamps.

Subtracting TIMESTAMP_NTZ values gives an exact interval, independent of the session time zone and
daylight saving. A duration is null if either timestamp is null, and negative if end precedes start.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_EXACT_SECONDS = "CAST({end} - {start} AS DECIMAL(18, 6))"
_WHOLE_SECONDS = f"CAST(bround({_EXACT_SECONDS}) AS BIGINT)"
_WHOLE_MINUTES = "({end} - {start}) DIV INTERVAL 1 MINUTE"

# SQL literals for the minimum timestamp and the timestamp resolution.
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
ONE_MICROSECOND = "INTERVAL 1 MICROSECOND"


def exact_seconds(start: str, end: str) -> Column:
    """Return the duration in fractional seconds, as a decimal so that sums are exact."""
    return F.expr(_EXACT_SECONDS.format(start=start, end=end))


def whole_seconds(start: str, end: str) -> Column:
    """Return the duration in seconds, rounded half to even: 2.5 gives 2 and 3.5 gives 4."""
    return F.expr(_WHOLE_SECONDS.format(start=start, end=end))


def whole_minutes(start: str, end: str) -> Column:
    """Return the duration in minutes, truncated toward zero."""
    return F.expr(_WHOLE_MINUTES.format(start=start, end=end))


def duration_components(start: str, end: str) -> list[Column]:
    """Split the duration into days, hours, minutes and seconds, each with the duration's sign."""
    duration = F.col(end) - F.col(start)
    unit_types = {
        "days": "bigint",
        "hours": "int",
        "minutes": "int",
        "seconds": "double",
    }
    return [
        F.extract(F.lit(unit), duration).cast(data_type).alias(f"part_{unit}")
        for unit, data_type in unit_types.items()
    ]


def to_microseconds(timestamp: str) -> Column:
    """Convert a timestamp to microseconds since ``MIN_TIMESTAMP``."""
    return F.expr(f"({timestamp} - {MIN_TIMESTAMP}) DIV {ONE_MICROSECOND}")


def register_sql_functions(spark: SparkSession) -> None:
    """Register SQL UDFs ``datediff_minutes(end, start)`` and ``datediff_seconds(end, start)``."""
    for unit, body in {"minutes": _WHOLE_MINUTES, "seconds": _WHOLE_SECONDS}.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION datediff_{unit}"
            "(ended TIMESTAMP_NTZ, started TIMESTAMP_NTZ) RETURNS BIGINT "
            f"RETURN {body.format(start='started', end='ended')}"
        )
