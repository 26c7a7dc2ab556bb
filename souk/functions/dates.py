"""Calendar functions on TIMESTAMP_NTZ and DATE columns, all JVM built-ins.

Instants are wall-clock values without a zone, so the date of an instant is
its calendar day as written, with no zone shift.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Default bounds of the warehouse calendar, both inclusive.
CALENDAR_START = "2023-01-01"
CALENDAR_END = "2027-12-31"


def day_of(ts: Column) -> Column:
    """Calendar date of an instant."""
    return F.to_date(ts)


def date_key(ts_or_date: Column) -> Column:
    """Integer yyyyMMdd key of a date or instant; NULL stays NULL."""
    d = F.to_date(ts_or_date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_number(d: Column) -> Column:
    """Monday = 1 ... Sunday = 7 (``dayofweek`` would give Sunday = 1)."""
    return (F.weekday(d) + 1).cast("int")


def is_weekend(d: Column) -> Column:
    return weekday_number(d).isin(6, 7)


def iso_week(d: Column) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(d).cast("int")


def day_name(d: Column) -> Column:
    """Full English day name, e.g. ``Monday``."""
    return F.date_format(d, "EEEE")


def month_name(d: Column) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(d, "MMMM")


def midnight(d: Column) -> Column:
    """The date at 00:00:00 as a TIMESTAMP_NTZ."""
    return F.to_timestamp_ntz(F.date_format(d, "yyyy-MM-dd"), F.lit("yyyy-MM-dd"))


def ntz_literal(value: str | dt.datetime | dt.date) -> Column:
    """A TIMESTAMP_NTZ literal from text (``yyyy-MM-dd[ HH:mm:ss]``) or a
    Python value, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    text = str(value)
    if len(text) == 10:
        text += " 00:00:00"
    return F.to_timestamp_ntz(F.lit(text), F.lit("yyyy-MM-dd HH:mm:ss"))


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, dt.datetime):
        value = value.date()
    return F.to_date(F.lit(str(value)))


def date_spine(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both inclusive.

    The spine is bounded by its dates, not by any table, so it is generated
    in a single task and stays small enough to broadcast.
    """
    return spark.range(1).select(
        F.explode(F.sequence(date_literal(start), date_literal(end), F.expr("INTERVAL 1 DAY")))
        .alias("full_date"))


def calendar(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """The calendar dimension: one row per day with its parts and names."""
    d = F.col("full_date")
    return date_spine(spark, start, end).select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        iso_week(d).alias("week_of_year"),
        day_name(d).alias("day_name"),
        month_name(d).alias("month_name"),
        is_weekend(d).alias("is_weekend"),
    )


def parse_cutoff(execution_date: str | dt.date | dt.datetime | None = None, *,
                 full_load: bool = False, run_date: dt.date | None = None) -> dt.date:
    """The extract cut-off: 1970-01-01 for a full load, else the given date or
    datetime cut to its day, else the run date, else yesterday.

    An unparseable string raises ``ValueError``.
    """
    if full_load:
        return dt.date(1970, 1, 1)
    if execution_date is not None:
        if isinstance(execution_date, dt.datetime):
            return execution_date.date()
        if isinstance(execution_date, dt.date):
            return execution_date
        text = str(execution_date).strip()
        try:
            return dt.datetime.fromisoformat(text).date()
        except ValueError as err:
            raise ValueError(f"not an ISO date or datetime: {text!r}") from err
    if run_date is not None:
        return run_date
    return dt.date.today() - dt.timedelta(days=1)
