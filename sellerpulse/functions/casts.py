"""Casts of source columns whose type varies between exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cast_timestamp(text: Column, name: str = "timestamp") -> Column:
    """ISO text such as `2022-01-31 08:15:00` as a timestamp without time zone.

    NULL stays NULL. Text that is not a complete valid timestamp in just this form fails
    the job, whatever the session's ANSI setting: an incomplete one such as `2022-01`
    or one with a zone offset must not pass for another time.
    """
    parsed = text.try_cast("timestamp_ntz")
    return F.when(
        text.isNotNull() & ~render_timestamp(parsed).eqNullSafe(text),
        F.raise_error(F.concat(F.lit(f"invalid {name} text: "), text)),
    ).otherwise(parsed)


def render_timestamp(ts: Column) -> Column:
    """The text form `yyyy-MM-dd HH:mm:ss` that `cast_timestamp` reads back unchanged."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
