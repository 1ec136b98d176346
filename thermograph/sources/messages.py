"""Station message records as a topic delivers them.

Each record has its position (partition, offset), arrival time and a binary
payload. ``decode_messages`` turns the payload into text for the decoder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOPIC = "temperatures"

# Fixed record schema of landed topic records.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])


def read_messages_kafka(spark: SparkSession, bootstrap_servers: str, topic: str = TOPIC,
                        starting_offsets: str = "earliest", **options: str) -> DataFrame:
    """Subscribe to the topic as a stream, every partition from
    ``starting_offsets``, and map the source's columns to the record schema.

    Kafka gives no landing sequence number, so ``msg_id`` is NULL. Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().select(
        F.lit(None).cast("long").alias("msg_id"),
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("key").alias("msg_key"),
        F.col("value"),
    )


def read_message_files(spark: SparkSession, path: str, streaming: bool = True,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed topic records (Parquet files with the record schema) from a
    folder, as a stream of new files or as a batch. The schema is fixed, never
    inferred."""
    if not streaming:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def decode_messages(messages: DataFrame) -> DataFrame:
    """One row per record with its position and the payload as UTF-8 text,
    byte for byte: invalid byte sequences become U+FFFD, a NULL payload stays
    NULL and an empty one is the empty string."""
    return messages.select(
        "msg_id", "kafka_partition", "kafka_offset", "broker_ts",
        F.expr("make_valid_utf8(CAST(value AS STRING))").alias("raw_xml"),
    )


def spread_messages(messages: DataFrame) -> DataFrame:
    """``decode_messages``, with the records dealt evenly over all cores for decoding. A micro-batch
    can come in few files, or with most of its records in one of them."""
    spark = messages.sparkSession
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return decode_messages(messages).repartition(tasks, "kafka_partition", "kafka_offset")


def read_messages(spark: SparkSession, format: str = "kafka", streaming: bool = True,
                  **options: str) -> DataFrame:
    """Topic records from any source, with the record columns.

    ``format="kafka"`` subscribes to the topic (``bootstrap_servers`` and
    optionally ``topic`` among ``options``); any other format reads landed
    record files from ``options["path"]`` with the fixed record schema.
    """
    if format == "kafka":
        servers = options.pop("bootstrap_servers")
        topic = options.pop("topic", TOPIC)
        return read_messages_kafka(spark, servers, topic, **options)
    path = options.pop("path")
    reader = (spark.readStream if streaming else spark.read).schema(MESSAGE_SCHEMA).format(format)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load(path)
