"""Reporting periods of each city, given out once when nothing can change them any more.

Readings of a city belong to one session while neighbours in time are some hours apart at
most. A reading counts only if it was recent on arrival, so the newest arrival sets a
horizon: whatever comes later was measured after it. A session that ended long enough before
the horizon is closed. A station clock that runs ahead has no say in this.

Each micro-batch writes the sessions that it closes and the readings of those still open, then
publishes both in one step. One that runs again, or a query that starts anew from another
checkpoint, finds its readings among the open ones or behind the horizon, and adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph.functions.times import hour_start, utc_date
from thermograph.operators.readings import parse_readings, payload_id
from thermograph.session import SharedFolder
from thermograph.sources.messages import spread_messages

RECENT_DAYS = 3
_DAY = 86_400_000_000
_SESSIONS = "city STRING, session_start TIMESTAMP, session_end TIMESTAMP, readings BIGINT"
_OPEN = "id STRING, city STRING, timestamp TIMESTAMP"


def reporting_sessions(readings: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Sessions of ``readings`` (city, timestamp): first and last time and number of readings.

    Readings of one clock hour always belong together, so they are summed up first and a
    task holds a row per hour of a city.
    """
    hours = readings.groupBy("city", hour_start("timestamp").alias("_hour")).agg(
        F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"), F.count("*").alias("_n"))
    order = Window.partitionBy("city").orderBy("_hour")
    pause = F.unix_micros("_first") - F.unix_micros(F.lag("_last").over(order))
    opens = hours.withColumn("_opens", F.coalesce((pause > gap_hours * 3_600_000_000).cast("int"), F.lit(0)))
    return (opens.withColumn("_session", F.sum("_opens").over(order)).groupBy("city", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("readings"))
            .drop("_session"))


class ClosedSessions:
    """All closed sessions below ``root``, and what is still open."""

    def __init__(self, spark: SparkSession, root: str, gap_hours: int = 6):
        if gap_hours < 1:
            raise ValueError("sessions need a gap of an hour or more")
        self.spark, self.gap_hours = spark, gap_hours
        self._data = SharedFolder(spark, f"{root.rstrip('/')}/data")
        self._published = SharedFolder(spark, f"{root.rstrip('/')}/published")

    def _steps(self) -> list[str]:
        """Names of the published micro-batches: number, horizon and folder."""
        return [n for n in self._published.names() if not n.startswith(("_", "."))]

    def read(self) -> DataFrame:
        """A row per closed session."""
        folders = [self._data.path(f"{n.split('.')[2]}/closed") for n in self._steps()]
        return self.spark.read.schema(_SESSIONS).parquet(*folders) if folders else self.spark.createDataFrame([], _SESSIONS)

    def add(self, messages: DataFrame) -> None:
        """Take in messages that arrived after all earlier ones, and close what can be closed."""
        steps = self._steps()
        number, horizon, folder = steps[-1].split(".") if steps else ("-1", None, None)
        arrived = parse_readings(spread_messages(messages)).select(
            "city", "timestamp", "reject_reason", payload_id("raw_xml").alias("id"),
            ((F.unix_date(utc_date("broker_ts")) - RECENT_DAYS).cast("long") * _DAY).alias("earliest")).persist()
        newest = arrived.agg(F.max("earliest")).first()[0]
        if newest is None:
            arrived.unpersist()
            return
        behind = F.lit(False) if horizon is None else F.unix_micros("timestamp") <= int(horizon)
        readings = arrived.where(F.col("reject_reason").isNull() & (F.unix_micros("timestamp") > F.col("earliest")) & ~behind).select(
            "id", "city", "timestamp")
        if folder:
            readings = readings.union(self.spark.read.schema(_OPEN).parquet(self._data.path(f"{folder}/open")))
        readings = readings.dropDuplicates(["id"])
        horizon, folder = max(newest, int(horizon or newest)), uuid.uuid4().hex
        ended = F.unix_micros("session_end") + self.gap_hours * 3_600_000_000 <= horizon
        reporting_sessions(readings, self.gap_hours).where(ended).write.parquet(self._data.path(f"{folder}/closed"))
        # Sessions close in order of time, so the last one of a city tells what is left.
        closed = self.spark.read.schema(_SESSIONS).parquet(self._data.path(f"{folder}/closed"))
        left = readings.join(closed.groupBy("city").agg(F.max("session_end").alias("_until")), "city", "left").where(
            F.col("_until").isNull() | (F.col("timestamp") > F.col("_until")))
        left.select("id", "city", "timestamp").write.parquet(self._data.path(f"{folder}/open"))
        self._published.create(f"{int(number) + 1:012d}.{horizon}.{folder}", "")
        arrived.unpersist()


def start_reporting_sessions(messages: DataFrame, table: ClosedSessions, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Add sessions to ``table`` as they close. ``messages`` come in order of arrival."""
    writer = messages.writeStream.foreachBatch(lambda batch, _: table.add(batch)).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
