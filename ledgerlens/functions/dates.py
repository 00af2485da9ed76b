"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(F.to_utc_timestamp(_col(ts), F.current_timezone()))


def utc_month_start(ts: Column | str) -> Column:
    """First instant of the UTC calendar month holding ``ts``."""
    wall = F.to_utc_timestamp(_col(ts), F.current_timezone())
    return F.from_utc_timestamp(F.date_trunc("MONTH", wall), F.current_timezone())
