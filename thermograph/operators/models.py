"""Learned views of each city's temperature pattern.

All models are built from grouped aggregates (fixed-size state per city and
hour), so training cost grows linearly with the readings and no city is
ever gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.times import hour_of_day, hour_start, to_timestamp_utc
from thermograph.operators.joins import salted_join


def _hourly_profile(train: DataFrame, prior_weight: float) -> DataFrame:
    """Per (city, hour of day): mean Celsius shrunk toward the city's mean
    with the weight of ``prior_weight`` readings, and the spread."""
    per_hour = train.groupBy("city", hour_of_day("timestamp").alias("hod")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("celsius").alias("_s"),
        F.stddev_pop("celsius").alias("_hour_std"))
    per_city = train.groupBy("city").agg(F.avg("celsius").alias("city_mean"),
                                         F.stddev_pop("celsius").alias("city_std"))
    return per_hour.join(per_city, "city").select(
        "city", "hod", "city_mean", "city_std", "_n", "_hour_std",
        ((F.col("_s") + F.lit(prior_weight) * F.col("city_mean"))
         / (F.col("_n") + F.lit(prior_weight))).alias("expected"))


def temperature_forecast(valid: DataFrame, train_end: str | dt.datetime,
                         end: str | dt.datetime, prior_weight: float = 3.0) -> DataFrame:
    """Forecast hourly mean Celsius per city for ``[train_end, end)`` from
    readings before ``train_end`` only.

    The model is each city's mean by UTC hour of day, shrunk toward the
    city's mean where an hour has few readings; cities or hours without
    training data fall back to the city mean, then the overall mean. Rows
    are the (city, hour) pairs of the period that have readings.
    """
    start, stop = F.lit(to_timestamp_utc(train_end)), F.lit(to_timestamp_utc(end))
    train = valid.where(F.col("timestamp") < start)
    profile = _hourly_profile(train, prior_weight).select("city", "hod", "expected", "city_mean")
    city_means = profile.select("city", "city_mean").distinct()
    # One number for cities without any training reading.
    overall = train.agg(F.avg("celsius")).first()[0]
    targets = (valid.where((F.col("timestamp") >= start) & (F.col("timestamp") < stop))
               .select("city", hour_start("timestamp").alias("hour_start")).distinct()
               .withColumn("hod", hour_of_day("hour_start")))
    joined = (targets.join(profile.drop("city_mean"), ["city", "hod"], "left")
              .join(city_means, "city", "left"))
    fallback = F.lit(overall).cast("double")
    return joined.select("city", "hour_start", F.coalesce("expected", "city_mean", fallback)
                         .alias("predicted_celsius"))


def city_climate_clusters(valid: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster cities by their 24-hour mean temperature curve (k-means on
    standardized hourly means; hours without readings take the city mean).

    Returns one row per city: cluster, mean Celsius and the daily range of
    its curve.
    """
    hours = list(range(24))
    curves = (valid.withColumn("hod", hour_of_day("timestamp"))
              .groupBy("city").pivot("hod", hours).agg(F.avg("celsius")))
    means = valid.groupBy("city").agg(F.avg("celsius").alias("mean_celsius"))
    curves = curves.join(means, "city")
    cols = [str(h) for h in hours]
    filled = curves.select("city", "mean_celsius",
                           *[F.coalesce(F.col(f"`{c}`"), F.col("mean_celsius")).alias(f"h{c}") for c in cols])
    features = VectorAssembler(inputCols=[f"h{c}" for c in cols], outputCol="_raw").transform(filled)
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True,
                            withStd=True).fit(features).transform(features)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    hcols = [F.col(f"h{c}") for c in cols]
    return model.transform(scaled).select(
        "city", F.col("cluster").cast("int").alias("cluster"), "mean_celsius",
        (F.greatest(*hcols) - F.least(*hcols)).alias("daily_range"))


def reading_anomaly_scores(valid: DataFrame, threshold: float = 3.0,
                           prior_weight: float = 3.0) -> DataFrame:
    """Score every valid reading against its city's usual temperature at
    that hour of day: ``score`` is the distance from the expected value in
    units of the hour's spread, whose variance is shrunk toward the city's like
    the mean; ``is_anomaly`` marks scores above ``threshold``."""
    profile = _hourly_profile(valid, prior_weight)
    variance = ((F.col("_n") * F.pow("_hour_std", F.lit(2)) + F.lit(prior_weight) * F.pow("city_std", F.lit(2)))
                / (F.col("_n") + F.lit(prior_weight)))
    model = profile.select("city", "hod", "expected", F.sqrt(variance).alias("spread"))
    rows = valid.withColumn("hod", hour_of_day("timestamp"))
    scored = salted_join(rows, model, ["city", "hod"], "left", salt_by=["id"])
    score = F.when(F.col("spread") > 0, F.abs(F.col("celsius") - F.col("expected")) / F.col("spread"))
    return scored.select("id", "city", "timestamp", "celsius",
                         F.col("expected").alias("expected_celsius"), score.alias("score"),
                         F.coalesce(score > F.lit(threshold), F.lit(False)).alias("is_anomaly"))
