"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = timedelta(hours=1)


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its tumbling window of length ``step``.

    Unlike ``date_trunc``, ``window`` never converts to the session time zone and back.
    """
    return F.window(timestamp, f"{step // timedelta(milliseconds=1)} milliseconds")[
        "start"
    ]


def hour_number(timestamp: Column | str) -> Column:
    """Convert ``timestamp`` to whole hours since the Unix epoch, rounding down."""
    epoch_day = F.unix_date(
        (F.col(timestamp) if isinstance(timestamp, str) else timestamp).cast("date")
    )
    return epoch_day.cast("bigint") * 24 + F.hour(timestamp)


def start_of_hour(epoch_hour: str) -> Column:
    """Convert hours since the Unix epoch to a timestamp. This is the inverse of ``hour_number``."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {epoch_hour} * INTERVAL 1 HOUR"
    )
