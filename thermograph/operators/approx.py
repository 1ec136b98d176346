"""Sketch-based estimates: fixed-size state per group, no global sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.times import utc_date
from thermograph.operators.feed import lateness_seconds


def approx_distinct_cities_daily(valid: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date, a HyperLogLog++ estimate of distinct cities (relative
    standard deviation ``rsd``)."""
    return valid.groupBy(utc_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("city", rsd).alias("cities"))


def _quantiles(df: DataFrame, key: str, value: F.Column, probs: dict[str, float],
               accuracy: int, count_name: str = "n") -> DataFrame:
    q = F.percentile_approx(value, list(probs.values()), accuracy)
    out = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(key, count_name, *[F.col("_q")[i].cast("double").alias(name)
                                         for i, name in enumerate(probs)])


def approx_temperature_quantiles(valid: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city: exact count and approximate median and 90th percentile of
    Celsius (rank error at most n / ``accuracy``)."""
    return _quantiles(valid, "city", F.col("celsius"), {"p50": 0.5, "p90": 0.9}, accuracy)


def approx_lateness_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per city over valid arrivals: exact count and approximate median and
    99th percentile of arrival delay in seconds."""
    valid = parsed.where(F.col("reject_reason").isNull())
    return _quantiles(valid, "city", lateness_seconds(), {"p50": 0.5, "p99": 0.99}, accuracy)
