"""UTC date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, unix_micros, year

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    micros = f"unix_micros({timestamp_col})"
    midnight_micros = f"{micros} - pmod({micros}, {MICROS_PER_DAY})"
    return expr(f"date_from_unix_date(int(({midnight_micros}) div {MICROS_PER_DAY}))")


def utc_year(timestamp_col: str) -> Column:
    """Return the UTC year of a timestamp column."""
    return year(utc_date(timestamp_col))


def more_than_hours_apart(start_col: str, end_col: str, hours: int) -> Column:
    """Return true if ``end_col`` is more than ``hours`` elapsed hours after ``start_col``."""
    return unix_micros(end_col) - unix_micros(start_col) > hours * MICROS_PER_HOUR
