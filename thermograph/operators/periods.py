"""Temperatures over time: spells, even series, and summaries that serve any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.times import hour_start, utc_date

# Ranks of quantiles are off by less than 1 %, counts of stations by about 1 %.
QUANTILE_DETAIL = 800
STATION_BITS = 14


def temperature_spells(daily: DataFrame, hot_above: float = 25.0, cold_below: float = 0.0, min_days: int = 3) -> DataFrame:
    """Runs of ``min_days`` or more successive dates of a city that are all hot
    (maximum above ``hot_above``) or all cold (minimum below ``cold_below``), from
    ``city_daily_temperature`` output. A day can be both; a date without readings is
    neither.

    Only the matching days of a city meet in one task, one row each.
    """
    kind = lambda name, value, holds: F.when(holds, F.struct(F.lit(name).alias("kind"), F.col(value).alias("value")))
    kinds = F.array_compact(F.array(kind("hot", "max_celsius", F.col("max_celsius") > hot_above),
                                    kind("cold", "min_celsius", F.col("min_celsius") < cold_below)))
    days = daily.select("city", "day", F.inline(kinds))
    order = F.row_number().over(Window.partitionBy("city", "kind").orderBy("day"))
    # Within a run, the date and the row number grow alike.
    runs = days.withColumn("_run", F.date_sub("day", order)).groupBy("city", "kind", "_run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count("*").alias("days"),
        F.when(F.col("kind") == "hot", F.max("value")).otherwise(F.min("value")).alias("extreme_celsius"))
    return runs.filter(F.col("days") >= min_days).drop("_run")


def hourly_series(valid: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Mean temperature of each city and clock hour with readings, and of the hours
    between two of them that start at most ``max_gap_hours`` apart, on a straight line.

    Readings are summed up by hour first, so a task holds a row per hour of a city.
    """
    hours = valid.groupBy("city", hour_start("timestamp").alias("_at")).agg(
        F.avg("celsius").alias("_mean"), F.count("*").alias("_n"))
    city = Window.partitionBy("city").orderBy("_at")
    seconds = lambda c: F.unix_seconds(F.col(c))
    after = hours.withColumns({"_next": F.lead("_at").over(city), "_then": F.lead("_mean").over(city)}).withColumn(
        "_gap", ((seconds("_next") - seconds("_at")) / 3600).cast("int"))
    missing = F.when(F.col("_gap") <= max_gap_hours, F.col("_gap") - 1).otherwise(0)
    steps = after.withColumn("_step", F.explode(F.sequence(F.lit(0), F.coalesce(missing, F.lit(0)))))
    filled = F.col("_step") > 0
    celsius = F.when(filled, F.col("_mean") + (F.col("_then") - F.col("_mean")) * F.col("_step") / F.col("_gap")).otherwise(F.col("_mean"))
    return steps.select(
        "city", F.timestamp_seconds(seconds("_at") + F.col("_step") * 3600).alias("hour_start"),
        F.when(F.abs(celsius) <= 1e-9, 0.0).otherwise(celsius).alias("celsius"),
        F.when(filled, 0).otherwise(F.col("_n")).cast("long").alias("readings"), filled.alias("filled"))


def daily_summaries(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Per country and UTC date: number of readings, and sketches of their temperatures
    and stations that can be merged. ``valid`` has a row per payload with its ``station``.

    Cities are matched to countries by name, after their own readings are summarized.
    """
    cities = valid.groupBy("city", utc_date("timestamp").alias("day")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("celsius", QUANTILE_DETAIL).alias("celsius_sketch"),
        F.hll_sketch_agg(F.when(F.col("station") != "", F.col("station")), STATION_BITS).alias("station_sketch"))
    countries = latest.select(F.col("city_p").alias("city"), "country").distinct()
    return cities.join(countries, "city").select("country", "day", "city", "readings", "celsius_sketch", "station_sketch")


def climate_periods(summaries: DataFrame, grains: tuple[str, ...] = ("week", "month")) -> DataFrame:
    """Readings, median temperature and number of stations per country and period, from
    ``daily_summaries`` alone."""
    starts = F.explode(F.array(*(F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period_start")) for g in grains)))
    return (summaries.withColumn("_period", starts).groupBy("country", "_period.grain", "_period.period_start").agg(
        F.sum("readings").alias("readings"),
        F.kll_sketch_get_quantile_double(F.kll_merge_agg_double("celsius_sketch", QUANTILE_DETAIL), F.lit(0.5)).alias("median_celsius"),
        F.hll_sketch_estimate(F.hll_union_agg("station_sketch")).alias("stations")))
