"""The live report of every arrival interval, kept as versions in one table.

Time of arrival is cut into intervals of some hours. Each micro-batch brings whole intervals, in
order of time, and adds the report as it stood at the end of each. Versions don't change
later: a micro-batch that runs again finds its versions published and leaves them.

A version holds every city heard so far, so it also carries what the next micro-batch goes on
from. All versions of a micro-batch are written in one pass: a value that holds for some
time is worked out once and then copied to each version that ends within it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph.functions.times import utc_date
from thermograph.operators.latest import usable_populations
from thermograph.operators.readings import parse_readings, payload_id
from thermograph.session import SharedFolder
from thermograph.sources.messages import spread_messages
from thermograph.sources.populations import parse_population_files

RECENT_DAYS = 3
_SCHEMA = ("version TIMESTAMP, country STRING, city STRING, population DOUBLE, celsius DOUBLE, fahrenheit DOUBLE, "
           "measured_at TIMESTAMP, id STRING")
_DAY = 86_400_000_000


def interval_end(moment: str, hours: int) -> Column:
    """The end of the interval that a moment lies in, in seconds since 1970."""
    width = hours * 3600
    return (F.floor(F.unix_micros(moment) / (width * 1_000_000)) + 1) * width


def recent_on_arrival(arrived: DataFrame) -> DataFrame:
    """Valid readings measured after midnight UTC, three days before the day they arrived on."""
    earliest = (F.unix_date(utc_date("broker_ts")) - RECENT_DAYS).cast("long") * _DAY
    return arrived.where(F.col("reject_reason").isNull() & (F.unix_micros("timestamp") > earliest)).select(
        "city", "end", F.col("timestamp").alias("measured_at"), payload_id("raw_xml").alias("id"), "celsius", "fahrenheit")


def newest_at(rows: DataFrame, keys: list[str], newest: Column, ends: list[int]) -> DataFrame:
    """For each of ``ends`` and key, the greatest ``newest`` (a struct) among rows whose
    ``end`` is not later. A task holds one row for each end of a key."""
    steps = rows.groupBy(*keys, "end").agg(F.max(newest).alias("newest"))
    order = Window.partitionBy(*keys).orderBy("end")
    running = steps.withColumns({"newest": F.max("newest").over(order), "_next": F.lead("end").over(order)})
    within = F.filter(F.array(*map(F.lit, ends)), lambda e: (e >= F.col("end")) & (F.col("_next").isNull() | (e < F.col("_next"))))
    return running.select(*keys, "newest", F.explode(within).alias("version"))


class ReportHistory:
    """All versions of the report below ``root``."""

    def __init__(self, spark: SparkSession, root: str, hours: int = 6):
        self.spark, self.hours = spark, hours
        self._data = SharedFolder(spark, f"{root.rstrip('/')}/data")
        self._published = SharedFolder(spark, f"{root.rstrip('/')}/published")

    def _ends(self) -> dict[int, str]:
        """The folder that each published group of versions lies in, by its last end."""
        return {int(n): self._published.read(n) for n in self._published.names() if n.isdigit()}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], _SCHEMA)
        return self.spark.read.schema(_SCHEMA).parquet(*map(self._data.path, folders))

    def read(self) -> DataFrame:
        """Every line of every version."""
        return self._read(sorted(self._ends().values())).select(
            "version", utc_date("measured_at").cast("string").alias("timestamp"), "country", "city", "population", "celsius", "fahrenheit")

    def add(self, messages: DataFrame, population_files: DataFrame) -> None:
        """Add the versions of the intervals that ``messages`` arrived in."""
        end = interval_end("broker_ts", self.hours).alias("end")
        published = self._ends()
        last = max(published, default=0)
        # A row for each interval of the micro-batch; those published before are left alone.
        ends = sorted(r.end for r in messages.select(end).distinct().collect() if r.end > last)
        if ends:
            known = self._read([published[last]] if published else []).where(F.unix_seconds("version") == last).select(
                "city", F.lit(0).cast("long").alias("end"), "measured_at", "id", "celsius", "fahrenheit")
            recent = recent_on_arrival(parse_readings(spread_messages(messages.where(end > last))).select("*", end))
            cities = newest_at(known.union(recent), ["city"], F.struct("measured_at", "id", "celsius", "fahrenheit"), ends)
            landed = population_files.where(interval_end("modified_at", self.hours) <= ends[-1])
            files = usable_populations(parse_population_files(landed)).withColumn("end", interval_end("modified_at", self.hours))
            latest = newest_at(files, ["country", "city_p"], F.struct("updated_at_ts", "population_M"), ends).select(
                "version", F.col("city_p").alias("city"), "country", F.col("newest.population_M").alias("population"))
            folder = uuid.uuid4().hex
            (cities.join(latest, ["version", "city"], "left")
             .select(F.timestamp_seconds("version").alias("version"), "country", "city", "population", "newest.celsius",
                     "newest.fahrenheit", "newest.measured_at", "newest.id").write.parquet(self._data.path(folder)))
            self._published.create(f"{ends[-1]:012d}", folder)


def start_report_history(messages: DataFrame, population_files: DataFrame, table: ReportHistory, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Add the report of every interval to ``table`` as its messages arrive.
    ``population_files`` is a table, read anew in every micro-batch."""
    writer = messages.writeStream.foreachBatch(lambda batch, _: table.add(batch, population_files)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
