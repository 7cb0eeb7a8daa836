"""UTC conversions that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds: str) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.expr(
        f"date_from_unix_date(int(floor({epoch_seconds} / {SECONDS_PER_DAY})))"
    )


def utc_month(epoch_seconds: str) -> Column:
    """Convert epoch seconds to the first day of the UTC month."""
    return F.trunc(utc_day(epoch_seconds), "month")


def to_epoch_seconds(timestamp: str) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to epoch seconds, rounding down."""
    return F.expr(
        f"unix_date(date({timestamp})) * {SECONDS_PER_DAY}L"
        f" + hour({timestamp}) * 3600 + minute({timestamp}) * 60 + second({timestamp})"
    )
