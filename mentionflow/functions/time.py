"""Time columns in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column, spark: SparkSession) -> Column:
    """The timestamp shifted so that calendar functions of the session return its UTC fields."""
    tz = spark.conf.get("spark.sql.session.timeZone", "UTC") or "UTC"
    return ts if tz in ("UTC", "Etc/UTC", "GMT", "Z") else F.to_utc_timestamp(ts, tz)


def utc_year(ts: Column, spark: SparkSession) -> Column:
    """Calendar year of the timestamp in UTC."""
    return F.year(utc_wall_clock(ts, spark)).cast("int")


def utc_date(ts: Column, spark: SparkSession) -> Column:
    """Calendar date of the timestamp in UTC."""
    return F.to_date(utc_wall_clock(ts, spark))
