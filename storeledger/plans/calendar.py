"""Calendar dimension: one row per day, with what reports group, filter and label by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.functions.columns import date_key

FIRST_DAY = "1990-01-01"
DAYS = 25_550


def days_of(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct calendar days (``date``) in date or timestamp columns."""
    return df.select(F.explode(F.array(*[F.to_date(c) for c in columns])).alias("date")).where("date IS NOT NULL").distinct()


def calendar(spark: SparkSession, further_days: DataFrame | None = None) -> DataFrame:
    """25,550 days from 1990-01-01, and those of ``further_days`` that lie outside them.

    Weeks follow ISO 8601. ``built_at`` and ``built_by`` tell which run made
    the row.
    """
    span = spark.range(DAYS).select(F.date_add(F.lit(FIRST_DAY).cast("date"), F.col("id").cast("int")).alias("date"))
    if further_days is not None:
        last = F.date_add(F.lit(FIRST_DAY).cast("date"), DAYS - 1)
        span = span.union(further_days.select("date").where(~F.col("date").between(F.lit(FIRST_DAY).cast("date"), last)))
    day = F.col("date")
    week, month, quarter, year = (F.trunc(day, unit).cast("date") for unit in ("week", "month", "quarter", "year"))
    quarter_end, year_end = F.date_sub(F.add_months(quarter, 3), 1), F.date_sub(F.add_months(year, 12), 1)
    return span.select(
        date_key(day).alias("date_id"), day,
        (F.weekday(day) + 1).alias("weekday"), F.date_format(day, "EEEE").alias("weekday_name"),
        (F.weekday(day) >= 5).alias("is_weekend"),
        F.year(F.date_add(week, 3)).alias("iso_year"), F.weekofyear(day).alias("iso_week"),
        week.alias("week_start"), F.date_add(week, 6).alias("week_end"),
        F.year(day).alias("year"), F.quarter(day).alias("quarter"), F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.format_string("%04d-%02d", F.year(day), F.month(day)).alias("year_month"),
        F.format_string("%04d-Q%d", F.year(day), F.quarter(day)).alias("year_quarter"),
        month.alias("month_start"), F.last_day(day).alias("month_end"),
        quarter.alias("quarter_start"), quarter_end.alias("quarter_end"),
        year.alias("year_start"), year_end.alias("year_end"), F.dayofyear(day).alias("day_of_year"),
        F.current_timestamp().alias("built_at"), F.current_user().alias("built_by"),
    )
