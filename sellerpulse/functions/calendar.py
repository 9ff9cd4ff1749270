"""Snapshot calendar and window bounds.

A snapshot is the instant `d` at which a seller's observation window starts.
The observation window is `[d, d + 6 months]` and the outcome window is
`[d + 6 months, d + 9 months]`, both closed, so a sale at exactly
`d + 6 months` lies in both. Each offset is added to `d` directly, clamping the
day to the month's end (31 August + 9 months is 31 May, while + 6 and then + 3
would give 28 May).

The calendar comes from two arguments, not from data, so it is small: one row
per month of the requested range.
"""

from __future__ import annotations

import calendar as _cal
import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

OBSERVATION_MONTHS = 6
OUTCOME_MONTHS = 3


def parse_date(text: str | dt.date) -> dt.date:
    """Parse an ISO `YYYY-MM-DD` date, raising ValueError on anything else."""
    if isinstance(text, dt.datetime):
        return text.date()
    if isinstance(text, dt.date):
        return text
    if not isinstance(text, str):
        raise ValueError(f"not a date: {text!r}")
    try:
        return dt.datetime.strptime(text.strip(), "%Y-%m-%d").date()
    except ValueError as exc:
        raise ValueError(f"invalid date {text!r}: expected YYYY-MM-DD") from exc


def add_months(day: dt.date | dt.datetime, months: int):
    """Calendar month addition with the day clamped to the target month's end."""
    total = day.year * 12 + (day.month - 1) + months
    year, month0 = divmod(total, 12)
    last = _cal.monthrange(year, month0 + 1)[1]
    return day.replace(year=year, month=month0 + 1, day=min(day.day, last))


def snapshot_dates(start: str | dt.date, end: str | dt.date) -> list[dt.date]:
    """The snapshots of a range: `start`, then each first of a month after it,
    until one is on or after `end`.

    So 2017-01-15 to 2017-03-10 gives 15 January, 1 February, 1 March and
    1 April, and equal dates give the start alone. A reversed range or an
    invalid date raises ValueError before any data is read.
    """
    first = parse_date(start)
    last = parse_date(end)
    if first > last:
        raise ValueError(f"start {first} is after end {last}")
    if first == last:
        return [first]
    # Months since year 0; the last snapshot is the first day of a month not before `last`.
    start_month, end_month = (d.year * 12 + d.month - 1 for d in (first, last))
    later = range(start_month + 1, end_month + 1 + (last.day > 1))
    return [first, *(dt.date(m // 12, m % 12 + 1, 1) for m in later)]


def checked_dates(dates) -> list[dt.date]:
    """An explicit list of snapshots, validated, de-duplicated and in order."""
    days = sorted({parse_date(d) for d in dates})
    if not days:
        raise ValueError("no snapshot dates given")
    if len({month_key(d) for d in days}) != len(days):
        raise ValueError("two snapshots share a month")
    return days


def resolve_dates(start, end, dates=None) -> list[dt.date]:
    """The snapshots of a range, or of an explicit list when one is given."""
    return checked_dates(dates) if dates is not None else snapshot_dates(start, end)


def month_key(day: dt.date | dt.datetime) -> str:
    """Text key `yyyy-MM` of a snapshot."""
    return f"{day.year:04d}-{day.month:02d}"


def month_index(ts: Column) -> Column:
    """Months since year 0 of a timestamp or date column, as an integer.

    Used as an equi-join key between sales and the calendar's months.
    """
    return F.year(ts) * 12 + F.month(ts) - 1


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def window_bounds(
    day: dt.date,
    observation_months: int = OBSERVATION_MONTHS,
    outcome_months: int = OUTCOME_MONTHS,
) -> tuple[dt.datetime, dt.datetime, dt.datetime]:
    """(start, observation end, outcome end) of the snapshot at `day`."""
    d = _midnight(day)
    return (
        d,
        add_months(d, observation_months),
        add_months(d, observation_months + outcome_months),
    )


CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_month", T.StringType(), False),
        T.StructField("snapshot_index", T.IntegerType(), False),
        T.StructField("window_start", T.TimestampNTZType(), False),
        T.StructField("observation_end", T.TimestampNTZType(), False),
        T.StructField("outcome_end", T.TimestampNTZType(), False),
    ]
)


def snapshot_calendar(
    spark: SparkSession,
    start: str | dt.date,
    end: str | dt.date,
    observation_months: int = OBSERVATION_MONTHS,
    outcome_months: int = OUTCOME_MONTHS,
    dates=None,
) -> DataFrame:
    """One row per snapshot with its month key and window bounds."""
    rows = []
    for i, day in enumerate(resolve_dates(start, end, dates)):
        lo, mid, hi = window_bounds(day, observation_months, outcome_months)
        rows.append((month_key(day), i, lo, mid, hi))
    return spark.createDataFrame(rows, CALENDAR_SCHEMA)


CALENDAR_MONTHS_SCHEMA = T.StructType(
    CALENDAR_SCHEMA.fields + [T.StructField("month_index", T.IntegerType(), False)]
)


def calendar_months(
    spark: SparkSession,
    start: str | dt.date,
    end: str | dt.date,
    observation_months: int = OBSERVATION_MONTHS,
    outcome_months: int = OUTCOME_MONTHS,
    dates=None,
) -> DataFrame:
    """The calendar expanded to every calendar month a snapshot's windows touch.

    A sale approved in month `m` can only fall in the windows of snapshots
    listing `m`, so joining sales to this table on the month index, then
    checking the exact bounds, assigns each sale to its snapshots without a
    range (nested-loop) join. At most ten rows per snapshot.
    """
    rows = []
    for i, day in enumerate(resolve_dates(start, end, dates)):
        lo, mid, hi = window_bounds(day, observation_months, outcome_months)
        first = lo.year * 12 + lo.month - 1
        last = hi.year * 12 + hi.month - 1
        for m in range(first, last + 1):
            rows.append((month_key(day), i, lo, mid, hi, m))
    return spark.createDataFrame(rows, CALENDAR_MONTHS_SCHEMA)


def overall_span(
    start: str | dt.date,
    end: str | dt.date,
    observation_months: int = OBSERVATION_MONTHS,
    outcome_months: int = OUTCOME_MONTHS,
    dates=None,
) -> tuple[dt.datetime, dt.datetime]:
    """Earliest and latest instant any window of the range covers.

    A filter on this span is a plain literal comparison, which the Parquet
    scan can use to skip row groups.
    """
    days = resolve_dates(start, end, dates)
    lo = window_bounds(days[0], observation_months, outcome_months)[0]
    hi = max(window_bounds(d, observation_months, outcome_months)[2] for d in days)
    return lo, hi


def closed_snapshots(
    first: str | dt.date,
    latest: dt.datetime | None,
    observation_months: int = OBSERVATION_MONTHS,
    outcome_months: int = OUTCOME_MONTHS,
) -> list[dt.date]:
    """Snapshots from `first` (then each first of a month) whose outcome window ends before `latest`.

    Only for those can the data say whether a seller sold in the outcome
    window; later snapshots would show every seller as churned.
    """
    if latest is None:
        return []
    day = parse_date(first)
    days = []
    while window_bounds(day, observation_months, outcome_months)[2] < latest:
        days.append(day)
        day = add_months(day.replace(day=1), 1)
    return days


def latest_observed(
    first: str | dt.date, latest: dt.datetime | None, observation_months: int = OBSERVATION_MONTHS
) -> dt.date | None:
    """The last first of a month, from `first` on, whose observation window ends by `latest`; None without one."""
    if latest is None:
        return None
    # Its window ends as the month of `latest` begins; that of the next snapshot ends a month later.
    day = add_months(latest.date().replace(day=1), -observation_months)
    return day if day >= parse_date(first) else None


def reached_snapshots(latest: DataFrame, start: str | dt.date) -> DataFrame:
    """The snapshots that the data reaches: `start`, then every later first of a month, up to its latest sale.

    `latest` is a single row with the time of that sale in `latest`; if it is NULL or before
    `start`, there are none. `closed` tells whether the outcome window ended before it: only
    then can a seller without a later sale be called churned.
    """
    day = parse_date(start)
    first = F.lit(_midnight(day)).cast("timestamp_ntz")
    following = F.lit(_midnight(add_months(day.replace(day=1), 1))).cast("timestamp_ntz")
    month = F.make_ym_interval(F.lit(0), F.lit(1))
    later = F.when(following <= F.col("latest"), F.sequence(following, "latest", month)).otherwise(F.array())
    days = latest.where(first <= F.col("latest")).select("latest", F.explode(F.concat(F.array(first), later)).alias("d"))
    after = lambda months: F.col("d") + F.make_ym_interval(F.lit(0), F.lit(months))
    end = after(OBSERVATION_MONTHS + OUTCOME_MONTHS)
    return days.select(
        F.date_format("d", "yyyy-MM").alias("snapshot_month"),
        F.col("d").alias("observation_start"),
        after(OBSERVATION_MONTHS).alias("observation_end"),
        end.alias("outcome_end"),
        (end < F.col("latest")).alias("closed"),
    )


# Check SQL (DuckDB) for snapshots from 2021-01-01.
REACHED_SNAPSHOTS_SQL = """WITH latest AS (
  SELECT max(order_approved_at) AS ts FROM market_orders WHERE order_status = 'delivered'
)
SELECT strftime(d, '%Y-%m') AS snapshot_month, d AS observation_start, d + INTERVAL 6 MONTH AS observation_end,
       d + INTERVAL 9 MONTH AS outcome_end, d + INTERVAL 9 MONTH < ts AS closed
FROM (SELECT ts, unnest(generate_series(TIMESTAMP '2021-01-01', ts, INTERVAL 1 MONTH)) AS d FROM latest)"""
