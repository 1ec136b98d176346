"""Temperature statistics over valid readings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermograph.functions.times import hour_of_day, hour_start, recency_cutoff, to_timestamp_utc, utc_date
from thermograph.operators.joins import with_key_stats
from thermograph.operators.latest import latest_reading
from thermograph.operators.ordered import next_greater_time


def city_daily_temperature(valid: DataFrame) -> DataFrame:
    """Per city and UTC date: readings, min, max and mean Celsius."""
    return valid.groupBy("city", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.min("celsius").alias("min_celsius"),
        F.max("celsius").alias("max_celsius"), F.avg("celsius").alias("avg_celsius"))


def city_hourly_profile(valid: DataFrame) -> DataFrame:
    """Per city and UTC hour of day: readings and mean Celsius."""
    return valid.groupBy("city", hour_of_day("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("readings"), F.avg("celsius").alias("avg_celsius"))


def temperature_outliers(valid: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Readings more than ``threshold`` population standard deviations from
    their city's mean, with their z-score."""
    scored = with_key_stats(valid, ["city"], "celsius", salt_by=["id"])
    z = (F.col("celsius") - F.col("_mean")) / F.col("_std")
    return (scored.where((F.col("_std") > 0)
                         & (F.abs(F.col("celsius") - F.col("_mean")) > F.lit(threshold) * F.col("_std")))
            .select("id", "city", "timestamp", "celsius", z.alias("z")))


def daily_hottest(valid: DataFrame, k: int = 10, spread: int = 32) -> DataFrame:
    """The ``k`` hottest readings of each UTC day (Celsius descending, then
    id ascending) with their rank 1..k.

    Each day is first cut into ``spread`` slices by a hash of the id; every
    slice keeps its own top ``k`` and only those candidates meet in the final
    per-day ranking, so a busy day never sorts in one task.
    """
    order = [F.col("celsius").desc(), F.col("id").asc()]
    days = valid.withColumn("day", utc_date("timestamp"))
    sliced = days.withColumn("_slice", F.pmod(F.xxhash64("id"), F.lit(spread)))
    local = (sliced.withColumn("_r", F.row_number().over(Window.partitionBy("day", "_slice").orderBy(*order)))
             .where(F.col("_r") <= k))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("day").orderBy(*order)))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int").alias("rank"),
                                                   "id", "city", "celsius")


def reading_gaps(valid: DataFrame, min_hours: float = 6.0) -> DataFrame:
    """Consecutive distinct reading times of a city more than ``min_hours``
    apart."""
    times = valid.select("city", "timestamp").distinct()
    nxt = next_greater_time(times, ["city"], "timestamp", "gap_end")
    hours = (F.unix_micros("gap_end") - F.unix_micros("timestamp")) / F.lit(3_600_000_000.0)
    return (nxt.where(F.col("gap_end").isNotNull())
            .select("city", F.col("timestamp").alias("gap_start"), "gap_end", hours.alias("gap_hours"))
            .where(F.col("gap_hours") > F.lit(min_hours)))


def silent_cities(valid: DataFrame, as_of: str | dt.datetime | None = None) -> DataFrame:
    """Cities whose newest reading is at or before the recency cut-off, with
    whole days of silence up to ``as_of`` (default: now)."""
    newest = latest_reading(valid)
    moment = F.lit(to_timestamp_utc(as_of)) if as_of is not None else F.current_timestamp()
    days = F.floor((F.unix_micros(moment) - F.unix_micros("timestamp")) / F.lit(86_400_000_000))
    return (newest.where(F.col("timestamp") <= recency_cutoff(as_of))
            .select("city", F.col("timestamp").alias("last_reading"), days.cast("int").alias("silent_days")))


def station_bias(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Per city and station: the mean hourly difference between the station's
    temperature and that of the city's other stations.

    ``valid`` has a row per payload with its ``station``. Sums per station and hour
    come first, so a busy city's readings never meet in one task.
    """
    hourly = (valid.where(F.col("station") != "").groupBy("city", "station", hour_start("timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum("celsius").alias("s")))
    city_hour = Window.partitionBy("city", "hour")
    others = hourly.withColumns({"_n": F.sum("n").over(city_hour) - F.col("n"), "_s": F.sum("s").over(city_hour) - F.col("s")})
    difference = F.when(F.col("_n") > 0, F.col("s") / F.col("n") - F.col("_s") / F.col("_n"))
    stations = others.groupBy("city", "station").agg(
        F.sum("n").alias("readings"), F.count(difference).alias("hours"), F.avg(difference).alias("bias"))
    places = latest.groupBy(F.col("city_p").alias("city")).agg(F.count(F.lit(1)).alias("countries"))
    return stations.join(places, "city", "left").select(
        "city", "station", "readings", "hours", F.when(F.abs("bias") <= 1e-9, 0.0).otherwise(F.col("bias")).alias("bias"),
        F.coalesce("countries", F.lit(0)).alias("countries"))
