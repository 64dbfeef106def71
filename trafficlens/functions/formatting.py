"""Fixed-point text as the job's logs and the dashboard print it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fixed(x: Column, decimals: int) -> Column:
    """``x`` rounded half-up to ``decimals`` places and written with exactly that many; null stays null."""
    return F.when(x.isNotNull(), F.format_string(f"%.{decimals}f", F.round(x, decimals)))


def percent(x: Column, decimals: int) -> Column:
    """A fraction as a percentage, rounded half-up, followed by '%'; null stays null."""
    return F.concat(fixed(F.round(x * 100, decimals), decimals), F.lit("%"))


def or_none(text: Column) -> Column:
    """Text, or 'None' for a null part, as the block log prints it."""
    return F.coalesce(text, F.lit("None"))
