"""Newest row per key, population lookups and the temperature report."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions.names import normalize_name
from thermograph.functions.times import utc_date
from thermograph.operators.joins import salted_join
from thermograph.operators.readings import recent_readings

REPORT_COLUMNS = ("timestamp", "country", "city", "population", "celsius", "fahrenheit")


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str],
                  values: Sequence[str]) -> DataFrame:
    """One row per key: ``values`` of the row greatest by ``order_by``
    (compared left to right, NULL lowest), all taken from that one row.

    ``max_by`` keeps a single candidate per key, so partial aggregation
    shrinks every key to one row per map task before the shuffle, however
    many rows the key has. Works in batch and in streaming complete or update
    mode.
    """
    order = F.struct(*[F.col(c) if isinstance(c, str) else c for c in order_by])
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), order)
    return df.groupBy(*keys).agg(winner.alias("_w")).select(*keys, *[F.col(f"_w.{v}").alias(v) for v in values])


def usable_populations(ingested: DataFrame) -> DataFrame:
    """Parsed population files without a reject reason, with city and
    country in normal form: ``country, city_p, population_M, updated_at_ts``
    plus the file's columns."""
    return (ingested.where(F.col("reject_reason").isNull())
            .withColumn("city_p", normalize_name("city"))
            .withColumn("country", normalize_name("country")))


def latest_population(ingested: DataFrame) -> DataFrame:
    """Per normalized (country, city): the population of the update with the
    greatest ``updated_at_ts`` compared as text (NULL loses), ties to the
    greater population (NULL lowest). Arrival order does not matter."""
    usable = usable_populations(ingested)
    return latest_by_key(usable, ["country", "city_p"], ["updated_at_ts", "population_M"],
                         ["population_M"]).withColumnRenamed("population_M", "population")


def latest_reading(valid: DataFrame) -> DataFrame:
    """Per city: the reading with the greatest timestamp, ties to the greater
    id; timestamp, temperatures and id all from that reading."""
    return latest_by_key(valid, ["city"], ["timestamp", "id"],
                         ["timestamp", "celsius", "fahrenheit", "id"])


def enrich(readings: DataFrame, populations: DataFrame, city_col: str = "city",
           salt_by: Sequence[str] = ("id",), salt_buckets: int = 16) -> DataFrame:
    """Left-join readings to the current population table on normalized city
    name: a name in two countries gives two rows, an unknown city one row
    with NULL country and population."""
    dim = populations.select(F.col("city_p").alias(city_col), "country", "population")
    return salted_join(readings, dim, [city_col], "left", salt_by=salt_by, buckets=salt_buckets)


def format_report(df: DataFrame) -> DataFrame:
    """Render the reading time as its UTC date ``yyyy-MM-dd`` (still named
    ``timestamp``) and order the report columns."""
    return df.select(F.date_format(utc_date("timestamp"), "yyyy-MM-dd").alias("timestamp"),
                     *REPORT_COLUMNS[1:])


def live_report(valid: DataFrame, populations: DataFrame,
                as_of: str | dt.datetime | None = None) -> DataFrame:
    """Newest recent reading per city with its country and population."""
    newest = latest_reading(recent_readings(valid, as_of))
    # One row per city: small, keyed by city; no salting needed.
    joined = newest.join(populations.select(F.col("city_p").alias("city"), "country", "population"),
                         "city", "left")
    return format_report(joined)
