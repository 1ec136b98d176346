"""The lines of the live report that changed, as messages and population files arrive.

Time of arrival is cut into intervals of some hours. A line is added, changed or removed at the
end of the interval whose messages or files made it so. Applied in order, the changes give
the whole report at any of these moments.

Beside the changes, each micro-batch writes what the next one goes on from: the newest reading of
every city and the newest population of every city and country. It publishes all three in one
step. Only cities that a micro-batch brings readings or populations for are compared, and a
task holds one row for each interval of a city.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from thermograph.functions.times import utc_date
from thermograph.operators.latest import REPORT_COLUMNS, usable_populations
from thermograph.operators.readings import parse_readings
from thermograph.session import SharedFolder
from thermograph.sources.messages import spread_messages
from thermograph.sources.populations import parse_population_files
from thermograph.streaming.report_history import interval_end, recent_on_arrival

_CHANGES = ("version TIMESTAMP, change STRING, timestamp STRING, country STRING, city STRING, population DOUBLE, "
            "celsius DOUBLE, fahrenheit DOUBLE")
_READINGS = "city STRING, reading STRUCT<measured_at: TIMESTAMP, id: STRING, celsius: DOUBLE, fahrenheit: DOUBLE>"
_POPULATIONS = "city STRING, country STRING, figure STRUCT<updated_at_ts: STRING, population: DOUBLE>"


def line_changes(readings: DataFrame, populations: DataFrame) -> DataFrame:
    """Changes of the report between the ends of intervals.

    ``readings`` (city, end, reading) and ``populations`` (city, country, end, figure) have at most
    one row for each key and end; the greatest so far counts. What was known before has the end 0 and
    makes no change itself.
    """
    moments = readings.select("city", "end").union(populations.select("city", "end")).distinct()
    so_far = Window.partitionBy("city").orderBy("end")
    heard = moments.join(readings, ["city", "end"], "left").withColumn("reading", F.max("reading").over(so_far))
    # Each city also has a line without a country, until a population is known for it.
    nowhere = moments.select("city", F.lit("").alias("country"), F.lit(False).alias("named")).distinct()
    places = populations.select("city", "country", F.lit(True).alias("named")).distinct().union(nowhere)
    known = populations.withColumn("named", F.lit(True))
    line = Window.partitionBy("city", "country", "named").orderBy("end")
    lines = (heard.join(places, "city").join(known, ["city", "country", "named", "end"], "left")
             .withColumn("figure", F.max("figure").over(line))
             .withColumn("placed", F.max(F.col("figure").isNotNull()).over(Window.partitionBy("city", "end"))))
    shown = F.col("reading").isNotNull() & F.when(F.col("named"), F.col("figure").isNotNull()).otherwise(~F.col("placed"))
    values = F.struct(utc_date("reading.measured_at").cast("string").alias("timestamp"), F.col("figure.population").alias("population"),
                      "reading.celsius", "reading.fahrenheit")
    steps = lines.withColumn("now", F.when(shown, values)).withColumn("before", F.lag("now").over(line))
    change = (F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").otherwise("changed"))
    return (steps.where((F.col("end") > 0) & ~F.col("now").eqNullSafe(F.col("before")))
            .select(F.timestamp_seconds("end").alias("version"), change.alias("change"), "city",
                    F.when(F.col("named"), F.col("country")).alias("country"), F.coalesce("now", "before").alias("line"))
            .select("version", "change", *[c if c in ("city", "country") else f"line.{c}" for c in REPORT_COLUMNS]))


class ReportChanges:
    """All changes of the report below ``root``."""

    def __init__(self, spark: SparkSession, root: str, hours: int = 6):
        self.spark, self.hours = spark, hours
        self._data = SharedFolder(spark, f"{root.rstrip('/')}/data")
        self._published = SharedFolder(spark, f"{root.rstrip('/')}/published")
        self._own: str | None = None

    def _folders(self) -> dict[int, str]:
        """The folder of each published micro-batch, by the end of its last interval."""
        return {int(n): self._published.read(n) for n in self._published.names() if n.isdigit()}

    def _read(self, folders: list[str], part: str, schema: str) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self._data.path(f"{f}/{part}") for f in folders])

    def read(self) -> DataFrame:
        """Every change so far: ``version`` (end of the interval), ``change`` and the line, for a
        removed one as it was before."""
        return self._read(sorted(self._folders().values()), "changes", _CHANGES)

    def add(self, messages: DataFrame, population_files: DataFrame) -> None:
        """Take in what arrived in the next intervals, each of them whole.

        A micro-batch without an interval after the published ones ran before and adds nothing.
        Rows of earlier intervals that come with newer ones count in the first of these.
        """
        published = self._folders()
        last = max(published, default=0)
        before = [published[last]] if published else []
        arrived = interval_end("broker_ts", self.hours).alias("end")
        files = usable_populations(parse_population_files(population_files)).select(
            F.col("city_p").alias("city"), "country", "updated_at_ts", F.col("population_M").alias("population"),
            interval_end("modified_at", self.hours).alias("end")).persist()
        span = messages.select(arrived).union(files.select("end")).where(F.col("end") > last).agg(F.min("end"), F.max("end")).first()
        if span[0] is not None:
            end = F.greatest("end", F.lit(span[0])).alias("end")
            recent = recent_on_arrival(parse_readings(spread_messages(messages)).select("*", arrived))
            new_readings = (recent.select("city", end, F.struct("measured_at", "id", "celsius", "fahrenheit").alias("reading"))
                            .groupBy("city", "end").agg(F.max("reading").alias("reading")).persist())
            new_figures = (files.select("city", "country", end, F.struct("updated_at_ts", "population").alias("figure"))
                           .groupBy("city", "country", "end").agg(F.max("figure").alias("figure")))
            old_readings, old_figures = self._read(before, "readings", _READINGS), self._read(before, "populations", _POPULATIONS)
            touched = new_readings.select("city").union(new_figures.select("city")).distinct()
            was = lambda rows: rows.join(touched, "city", "left_semi").withColumn("end", F.lit(0).cast("long"))
            folder = uuid.uuid4().hex
            (line_changes(new_readings.unionByName(was(old_readings)), new_figures.unionByName(was(old_figures)))
             .write.parquet(self._data.path(f"{folder}/changes")))
            (old_readings.unionByName(new_readings.drop("end")).groupBy("city").agg(F.max("reading").alias("reading"))
             .write.parquet(self._data.path(f"{folder}/readings")))
            (old_figures.unionByName(new_figures.drop("end")).groupBy("city", "country").agg(F.max("figure").alias("figure"))
             .write.parquet(self._data.path(f"{folder}/populations")))
            self._published.create(f"{span[1]:012d}", folder)
            if self._own:  # what this object wrote for the micro-batch just published
                for part in ("readings", "populations"):
                    self._data.remove(f"{self._own}/{part}")
            self._own = folder
            new_readings.unpersist()
        files.unpersist()


def start_report_changes(messages: DataFrame, population_files: DataFrame, table: ReportChanges, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Add to ``table`` what each micro-batch of messages and population files changes in the report.
    Both are streams, read in order of arrival."""
    message, file = (F.struct(*rows.columns) for rows in (messages, population_files))
    nothing = lambda rows: F.lit(None).cast(rows.schema)
    both = messages.select(message.alias("message"), nothing(population_files).alias("file")).union(
        population_files.select(nothing(messages).alias("message"), file.alias("file")))

    def add(batch: DataFrame, _: int) -> None:
        table.add(*[batch.where(F.col(kind).isNotNull()).select(f"{kind}.*") for kind in ("message", "file")])

    writer = both.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
