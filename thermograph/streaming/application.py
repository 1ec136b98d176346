"""The station application: population table, live report and archive.

``StationApplication`` starts the three queries on one session from one call,
each with its own checkpoint folder. The population table is drained first
(when asked) so the first trusted report sees every landed population file.
``run`` blocks until any query ends, then stops the others and re-raises a
failure.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from thermograph.sources.history_store import HistoryStore
from thermograph.streaming.queries import (
    POPULATION_SCHEMA, ReportSink, start_archive, start_live_report, start_population_table,
)
from thermograph.streaming.tables import PublishedTable


@dataclass
class Checkpoints:
    populations: str
    report: str
    archive: str


class StationApplication:
    def __init__(self, spark: SparkSession, messages_for_report: DataFrame,
                 messages_for_archive: DataFrame, population_files: DataFrame,
                 population_root: str, report_root: str, history: HistoryStore,
                 checkpoints: Checkpoints, as_of: str | dt.datetime | None = None,
                 report_trigger: dict | None = None, archive_trigger: dict | None = None,
                 population_trigger: dict | None = None):
        self.spark = spark
        self.populations = PublishedTable(spark, population_root, "statistics", POPULATION_SCHEMA)
        self.report = ReportSink(spark, report_root)
        self.history = history
        self._inputs = (messages_for_report, messages_for_archive, population_files)
        self._checkpoints = checkpoints
        self._as_of = as_of
        self._triggers = (report_trigger, archive_trigger or {"processingTime": "1 minute"},
                          population_trigger)
        self.queries = []

    def start(self, drain_populations_first: bool = True) -> "StationApplication":
        # Forget queries of this session that ended before this application.
        self.spark.streams.resetTerminated()
        # Queries that run for long would else fill the disks: shuffle files stay until the driver collects garbage.
        self.spark.conf.set("spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
        report_msgs, archive_msgs, files = self._inputs
        report_trigger, archive_trigger, population_trigger = self._triggers
        pop_q = start_population_table(files, self.populations, self._checkpoints.populations,
                                       population_trigger)
        self.queries = [pop_q]
        if drain_populations_first:
            pop_q.processAllAvailable()
        self.queries.append(start_live_report(report_msgs, self.populations, self.report,
                                              self._checkpoints.report, self._as_of, report_trigger))
        self.queries.append(start_archive(archive_msgs, self.history, self._checkpoints.archive,
                                          archive_trigger))
        return self

    def drain(self) -> None:
        """Process everything available on every input, then return."""
        for q in self.queries:
            q.processAllAvailable()
        # A report batch may have run before the last population batch.
        self.queries[0].processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()

    def run(self) -> None:
        """Block until any query ends, then stop the others; re-raise its
        failure, if any."""
        try:
            if all(q.isActive for q in self.queries):
                self.spark.streams.awaitAnyTermination()
        finally:
            failed = [q.exception() for q in self.queries if q.exception() is not None]
            self.stop()
        if failed:
            raise RuntimeError(f"a station query failed: {failed[0]}")
