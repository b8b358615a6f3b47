"""The calendar dimension, built from a start date and a day count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def build_calendar(spark: SparkSession, start: Column, days: int = 1100) -> DataFrame:
    """One row per day from ``start`` (a DATE column expression over one row):
    ``date_key`` (yyyyMMdd), ``date``, ``year``, ``quarter``, ``month``,
    ``day`` and ``is_month_end``. Built with ``range``, so it is generated on
    the executors, in parallel, whatever its length.
    """
    offsets = spark.range(days).withColumnRenamed("id", "__offset")
    day = F.date_add(start, F.col("__offset").cast("int"))
    return offsets.select(day.alias("date")).select(
        F.date_format("date", "yyyyMMdd").cast("long").alias("date_key"),
        "date",
        F.year("date").cast("long").alias("year"),
        F.quarter("date").cast("long").alias("quarter"),
        F.month("date").cast("long").alias("month"),
        F.dayofmonth("date").cast("long").alias("day"),
        (F.col("date") == F.last_day("date")).alias("is_month_end"),
    )
