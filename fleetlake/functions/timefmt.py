"""Time formatting and the dashboard's time hierarchy.

All expressions assume the session time zone is UTC (see
``fleetlake.session``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text with six fractional digits and a ``+00:00`` offset."""
    return F.when(ts.isNotNull(), F.concat(F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), F.lit("+00:00")))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def with_time_hierarchy(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Append ``Date`` (yyyy-MM-dd text), ``Hour``, ``Minute`` and ``Second`` (UTC)."""
    t = F.col(ts)
    return df.withColumns(
        {
            "Date": F.date_format(t, "yyyy-MM-dd"),
            "Hour": F.hour(t).cast("int"),
            "Minute": F.minute(t).cast("int"),
            "Second": F.second(t).cast("int"),
        }
    )
