"""Streaming queries over the shared operators.

Each function takes a streaming DataFrame and its sinks, starts one query
with its own checkpoint folder and returns the ``StreamingQuery``. Restarting
with the same checkpoint resumes where the previous run stopped: source
positions are logged before a micro-batch runs, and every sink here is
idempotent for a re-run batch.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from thermograph.operators.history import delivered_rows
from thermograph.operators.latest import format_report, latest_by_key, usable_populations
from thermograph.operators.readings import parse_readings, payload_id, recent_readings
from thermograph.sources.messages import decode_messages
from thermograph.sources.populations import parse_population_files
from thermograph.streaming.tables import PublishedTable

POPULATION_SCHEMA = T.StructType([
    T.StructField("country", T.StringType()), T.StructField("city_p", T.StringType()),
    T.StructField("population", T.DoubleType())])

REPORT_SCHEMA = T.StructType([
    T.StructField("timestamp", T.StringType()), T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()), T.StructField("population", T.DoubleType()),
    T.StructField("celsius", T.DoubleType()), T.StructField("fahrenheit", T.DoubleType())])

REJECT_COUNT_SCHEMA = T.StructType([
    T.StructField("reject_reason", T.StringType()), T.StructField("messages", T.LongType())])

# Declared event-time lateness of the live report. In complete mode it drops
# and evicts nothing; the recency filter decides what is reported.
REPORT_WATERMARK = "3 days"


def _start(writer, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def start_population_table(files: DataFrame, table: PublishedTable, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` equal to the latest population per normalized (country,
    city) over all landed files, replacing it after every micro-batch.

    State holds one row per (country, city): the newest update so far.
    """
    usable = usable_populations(parse_population_files(files))
    latest = latest_by_key(usable, ["country", "city_p"], ["updated_at_ts", "population_M"],
                           ["population_M"]).withColumnRenamed("population_M", "population")
    writer = latest.writeStream.outputMode("complete").foreachBatch(table.publisher())
    return _start(writer, checkpoint, trigger)


def start_population_quarantine(files: DataFrame, path: str, checkpoint: str,
                                trigger: dict | None = None) -> StreamingQuery:
    """Append every unusable landed file, with its reason, to a Parquet table
    partitioned by reason."""
    rejected = (parse_population_files(files).where(F.col("reject_reason").isNotNull())
                .select("file_name", "modified_at", "body", "reject_reason"))
    writer = (rejected.writeStream.outputMode("append").format("parquet")
              .option("path", path).partitionBy("reject_reason"))
    return _start(writer, checkpoint, trigger)


class ReportSink:
    """Publishes each micro-batch's whole report as a new version."""

    def __init__(self, spark, root: str):
        self.table = PublishedTable(spark, root, "live_report", REPORT_SCHEMA)

    def __call__(self, report: DataFrame, batch_id: int) -> None:
        self.table.replace(report)

    def read(self) -> DataFrame:
        return self.table.read()


def start_live_report(messages: DataFrame, populations: PublishedTable,
                      sink: Callable[[DataFrame, int], None], checkpoint: str,
                      as_of: str | dt.datetime | None = None,
                      trigger: dict | None = None) -> StreamingQuery:
    """Keep the newest recent valid reading per city in streaming state and,
    after every micro-batch, join all cities to the population table as it
    stands and hand the whole report to ``sink``."""
    parsed = parse_readings(decode_messages(messages))
    valid = parsed.where(F.col("reject_reason").isNull()).select(
        payload_id("raw_xml").alias("id"), "city", "timestamp", "celsius", "fahrenheit")
    recent = recent_readings(valid, as_of).withWatermark("timestamp", REPORT_WATERMARK)
    newest = latest_by_key(recent, ["city"], ["timestamp", "id"], ["timestamp", "celsius", "fahrenheit"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        pops = populations.read().select(F.col("city_p").alias("city"), "country", "population")
        sink(format_report(batch.join(pops, "city", "left")), batch_id)

    writer = newest.writeStream.outputMode("complete").foreachBatch(emit)
    return _start(writer, checkpoint, trigger)


def start_reject_monitor(messages: DataFrame, table: PublishedTable, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running count of rejected messages per reason, republished after
    every micro-batch."""
    parsed = parse_readings(decode_messages(messages))
    counts = (parsed.where(F.col("reject_reason").isNotNull())
              .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages")))
    writer = counts.writeStream.outputMode("complete").foreachBatch(table.publisher())
    return _start(writer, checkpoint, trigger)


# Order of arrival; records straight from a topic have no landing number.
_ARRIVAL = ("msg_id", "broker_ts", "kafka_partition", "kafka_offset")


class FirstArrivals:
    """Output table of first arrivals, one partition per micro-batch; it is
    also the set of payloads already seen."""

    SCHEMA = T.StructType([
        T.StructField("id", T.StringType()), T.StructField("msg_id", T.LongType()),
        T.StructField("broker_ts", T.TimestampType()), T.StructField("raw_xml", T.StringType()),
        T.StructField("batch", T.LongType())])

    def __init__(self, spark, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        spark.createDataFrame([], self.SCHEMA).write.mode("append").partitionBy("batch").parquet(self.root)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(self.root).drop("batch")

    def append_new(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_messages(batch).where(F.col("raw_xml").isNotNull())
        firsts = (decoded.groupBy(payload_id("raw_xml").alias("id"))
                  .agg(F.min_by(F.struct("msg_id", "broker_ts", "raw_xml"), F.struct(*_ARRIVAL)).alias("f"))
                  .select("id", "f.msg_id", "f.broker_ts", "f.raw_xml"))
        seen = (self.spark.read.schema(self.SCHEMA).parquet(self.root)
                .where(F.col("batch") != batch_id).select("id"))
        fresh = firsts.join(seen, "id", "left_anti").withColumn("batch", F.lit(batch_id).cast("long"))
        (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(self.root))


def start_dedup(messages: DataFrame, output: FirstArrivals, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Append each distinct payload once, at its first arrival (smallest
    ``msg_id``), however late its repeats come. Within a micro-batch the
    earliest copy wins; across batches the output table is the seen set."""
    return _start(messages.writeStream.foreachBatch(output.append_new), checkpoint, trigger)


def start_windowed_city_counts(messages: DataFrame, path: str, checkpoint: str,
                               window: str = "1 hour", watermark: str = "3 days",
                               trigger: dict | None = None) -> StreamingQuery:
    """Append hourly event-time counts of valid readings per city once the
    watermark closes a window.

    A station clock may run months ahead. The watermark therefore follows the
    earlier of measurement and arrival, while a reading counts in the window of its own
    measurement time. Such a window can come in several rows, one for each window of
    arrival; ``windowed_city_counts`` adds them up.
    """
    valid = parse_readings(decode_messages(messages)).where(F.col("reject_reason").isNull())
    counts = (valid.withColumn("own", F.window("timestamp", window))
              .withColumn("event_time", F.least("timestamp", "broker_ts")).withWatermark("event_time", watermark)
              .groupBy(F.window("event_time", window).alias("w"), "own", "city")
              .agg(F.count(F.lit(1)).alias("readings"))
              .select("city", F.col("own.start").alias("window_start"), F.col("own.end").alias("window_end"),
                      "readings"))
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", path)
    return _start(writer, checkpoint, trigger)


def windowed_city_counts(spark: SparkSession, path: str) -> DataFrame:
    """What ``start_windowed_city_counts`` has written: a row per city and window."""
    rows = spark.read.schema(
        "city STRING, window_start TIMESTAMP, window_end TIMESTAMP, readings BIGINT").parquet(path)
    return rows.groupBy("city", "window_start", "window_end").agg(F.sum("readings").alias("readings"))
