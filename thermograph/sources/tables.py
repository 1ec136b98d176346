"""Named tables stored as Parquet under one folder: ``{folder}/{name}.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "station_messages"
POPULATION_FILES = "population_files"
READING_HISTORY = "reading_history"

# Columns of the history table, in order.
HISTORY_COLUMNS = (
    "id", "raw_xml", "city", "timestamp", "celsius", "fahrenheit",
    "active_from", "active_to", "active_flag",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one named table. Column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def spread_for_cpu(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's cores) before CPU-heavy per-row work such as XML decoding.

    A scan of a few large files can yield fewer splits than there are cores;
    those rows are redistributed round-robin. Inputs that already have
    enough splits (any large table) pass through without a shuffle. Batch
    DataFrames only.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
