"""Date rules of the daily loads."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The daily load runs at 05:00 Moscow time. Moscow is UTC+3 all year, so the
# 05:00-to-05:00 local day starts at 02:00 UTC.
INTERVAL_START_UTC_HOUR = 2


def logical_load_date(fetched_at: Column, start_hour_utc: int = INTERVAL_START_UTC_HOUR) -> Column:
    """The start day of the last finished daily interval before ``fetched_at``.

    ``fetched_at`` is a UTC wall-clock TIMESTAMP_NTZ. A fetch at 2026-01-27
    01:59:59 belongs to 2026-01-25; one at 02:00:00 to 2026-01-26.
    """
    shifted = fetched_at - F.expr(f"INTERVAL {int(start_hour_utc)} HOURS")
    return F.date_sub(F.to_date(shifted), 1)


def end_of_day(load_date: Column) -> Column:
    """Midnight after ``load_date`` as TIMESTAMP_NTZ."""
    return F.date_add(load_date, 1).cast("timestamp_ntz")


def hours_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in hours as DOUBLE, microsecond exact."""
    micros = F.unix_micros(later.cast("timestamp")) - F.unix_micros(earlier.cast("timestamp"))
    return micros.cast("double") / F.lit(3_600_000_000.0)
