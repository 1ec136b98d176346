"""Health of the message feed: lateness, ordering, positions and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.operators.ordered import max_before

_MICROS = 1_000_000.0


def lateness_seconds(arrival: str = "broker_ts", measured: str = "timestamp") -> F.Column:
    """Arrival minus measurement time, in (fractional) seconds."""
    return (F.unix_micros(arrival) - F.unix_micros(measured)) / F.lit(_MICROS)


def arrival_lateness_profile(parsed: DataFrame) -> DataFrame:
    """Per city, over valid arrivals (repeats counted): how many were more
    than an hour or a day late, how many arrived before measurement, and the
    greatest lateness."""
    valid = parsed.where(F.col("reject_reason").isNull()).withColumn("_late", lateness_seconds())
    return valid.groupBy("city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_late") > 3600, 1)).alias("late_hour"),
        F.count(F.when(F.col("_late") > 86400, 1)).alias("late_day"),
        F.count(F.when(F.col("_late") < 0, 1)).alias("early"),
        F.max("_late").alias("max_lateness_seconds"))


def out_of_order_arrivals(parsed: DataFrame, bucket_size: int = 1_000_000) -> DataFrame:
    """Per city: valid arrivals, and those that arrive after an earlier
    arrival (smaller ``msg_id``) with a strictly later measurement time."""
    valid = parsed.where(F.col("reject_reason").isNull()).select("msg_id", "city", "timestamp")
    marked = max_before(valid, ["city"], "msg_id", "timestamp", "_prior_max", bucket_size)
    return marked.groupBy("city").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("_prior_max") > F.col("timestamp"), 1)).alias("out_of_order"))


def partition_offset_audit(messages: DataFrame) -> DataFrame:
    """Per topic partition: records, offset range, missing and repeated
    offsets, NULL payloads and the arrival span."""
    distinct = F.count_distinct("kafka_offset")
    audit = messages.groupBy("kafka_partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("kafka_offset").alias("min_offset"), F.max("kafka_offset").alias("max_offset"),
        distinct.alias("_distinct"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("null_values"),
        F.min("broker_ts").alias("first_arrival"), F.max("broker_ts").alias("last_arrival"))
    return audit.select(
        "kafka_partition", "records", "min_offset", "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("_distinct")).alias("missing_offsets"),
        (F.col("records") - F.col("_distinct")).alias("repeated_offsets"),
        "null_values", "first_arrival", "last_arrival")


def duplicate_payloads(messages: DataFrame, stored_history: DataFrame) -> DataFrame:
    """Payloads delivered two or more times, byte for byte: deliveries, first
    message, first and last arrival, and whether the history already holds them."""
    groups = (messages.where(F.col("value").isNotNull())
              .groupBy("value")
              .agg(F.count(F.lit(1)).alias("deliveries"), F.min("msg_id").alias("first_msg_id"),
                   F.min("broker_ts").alias("first_arrival"), F.max("broker_ts").alias("last_arrival"))
              .where(F.col("deliveries") >= 2)
              .withColumn("id", F.expr("md5(make_valid_utf8(CAST(value AS STRING)))")).drop("value"))
    archived = stored_history.select("id").distinct().withColumn("archived", F.lit(True))
    return groups.join(archived, "id", "left").select(
        "id", "deliveries", "first_msg_id", "first_arrival", "last_arrival",
        F.coalesce("archived", F.lit(False)).alias("archived"))


# The partition audit stated in DuckDB SQL over the ``station_messages`` table.
PARTITION_OFFSET_AUDIT_SQL = """
SELECT kafka_partition,
       count(*) AS records,
       min(kafka_offset) AS min_offset,
       max(kafka_offset) AS max_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets,
       count(*) - count(DISTINCT kafka_offset) AS repeated_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       timezone('UTC', min(broker_ts)) AS first_arrival,
       timezone('UTC', max(broker_ts)) AS last_arrival
FROM station_messages
GROUP BY kafka_partition
"""

# Repeated payloads stated in DuckDB SQL over ``station_messages`` and
# ``reading_history``.
DUPLICATE_PAYLOADS_SQL = """
WITH d AS (
  SELECT md5(decode(value)) AS id, msg_id, broker_ts
  FROM station_messages WHERE value IS NOT NULL
)
SELECT d.id, count(*) AS deliveries, min(msg_id) AS first_msg_id,
       timezone('UTC', min(broker_ts)) AS first_arrival,
       timezone('UTC', max(broker_ts)) AS last_arrival,
       bool_or(h.id IS NOT NULL) AS archived
FROM d LEFT JOIN (SELECT DISTINCT id FROM reading_history) h ON h.id = d.id
GROUP BY d.id
HAVING count(*) >= 2
"""


def station_feed_health(parsed: DataFrame) -> DataFrame:
    """Per station (the record key, as text), over every arrival: messages,
    rejected messages and their share, distinct cities among valid ones,
    and the last arrival. Records without a key are left out. A station with
    a high reject share or many cities points at a broken sensor or a
    misconfigured publisher."""
    keyed = parsed.where(F.col("msg_key").isNotNull()).withColumn(
        "station", F.expr("make_valid_utf8(CAST(msg_key AS STRING))"))
    return (keyed.groupBy("station")
            .agg(F.count(F.lit(1)).alias("messages"), F.count("reject_reason").alias("rejected"),
                 F.count_distinct("city").alias("cities"), F.max("broker_ts").alias("last_arrival"))
            .select("station", "messages", "rejected",
                    (F.col("rejected") / F.col("messages")).alias("reject_rate"), "cities", "last_arrival"))
