"""Streaming queries over landed files: micro-batches, restarts from the
checkpoint, and stream results equal to the batch jobs."""

import json
import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from thermograph.operators.history import to_history_rows
from thermograph.operators.readings import parse_readings
from thermograph.sources import decode_messages, read_landed_files, read_message_files, read_table
from thermograph.streaming.queries import (
    POPULATION_SCHEMA, REJECT_COUNT_SCHEMA, FirstArrivals, ReportSink, start_dedup,
    start_live_report, start_population_table, start_reject_monitor, start_windowed_city_counts,
    windowed_city_counts,
)
from thermograph.streaming.tables import PublishedTable
from thermograph.plans import jobs


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def land_json(folder, name, obj):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as fh:
        json.dump(obj, fh, indent=2)


def update(city, country, population, day):
    return {"city": city, "country": country, "population_M": population, "updated_at_ts": f"{day}T18:00:00"}


def test_population_table_survives_a_restart(spark, scratch_dir):
    """The newest update wins in whatever order files land, and a new process
    goes on from the table on storage. Places and figures are made up."""
    landing, root, ckpt = (f"{scratch_dir}/{n}" for n in ("geo", "table", "ckpt"))
    land_json(landing, "a.json", update("ostby", "nordland", 1.25, "2031-05-09"))
    land_json(landing, "b.json", update("Kirkevik", "Nordland", 0.4, "2031-05-02"))

    def drain():
        table = PublishedTable(spark, root, "statistics", POPULATION_SCHEMA)
        q = start_population_table(read_landed_files(spark, landing), table, ckpt)
        q.processAllAvailable()
        q.stop()

    def current():
        rows = PublishedTable(spark, root, "statistics", POPULATION_SCHEMA).read().collect()
        assert rows_of(spark.table("global_temp.statistics")) == sorted(map(tuple, rows), key=repr)
        return {(r.country, r.city_p): r.population for r in rows}

    drain()
    assert current() == {("Nordland", "Ostby"): 1.25, ("Nordland", "Kirkevik"): 0.4}
    land_json(landing, "c.json", update("OSTBY", "Nordland", 3.5, "2031-04-30"))
    land_json(landing, "d.json", update("kirkevik", "NORDLAND", 0.45, "2031-05-20"))
    drain()
    assert current() == {("Nordland", "Ostby"): 1.25, ("Nordland", "Kirkevik"): 0.45}


def test_old_versions_are_deleted(spark, scratch_dir):
    table = PublishedTable(spark, f"{scratch_dir}/t", "versions_test", POPULATION_SCHEMA)
    for version in range(6):
        table.replace(spark.createDataFrame([("N", "O", float(version))], POPULATION_SCHEMA))
    assert sorted(os.listdir(f"{scratch_dir}/t")) == [f"v={v:012d}" for v in (3, 4, 5)]
    assert table.read().first().population == 5.0


def test_hourly_counts_keep_readings_from_the_future(spark, scratch_dir):
    """A station clock months ahead neither loses its reading nor closes windows."""
    body = ('<reading><city>Ostby</city><measured_at_ts>{}</measured_at_ts>'
            '<temperature><value unit="celsius">1</value></temperature></reading>')
    times = [("2031-01-01T10:05:00", "2031-01-01 10:06:00"), ("2031-09-01T00:00:00", "2031-01-01 10:07:00"),
             ("2031-01-01T10:20:00", "2031-01-01 10:21:00"), ("2031-01-01T11:01:00", "2031-01-01 10:59:00"),
             ("2031-01-01T11:10:00", "2031-01-01 11:11:00"), ("2031-01-09T00:00:00", "2031-01-09 00:01:00")]
    for i, (measured, arrived) in enumerate(times):
        (spark.createDataFrame([(i, body.format(measured))], "msg_id long, xml string")
         .selectExpr("msg_id", "'t' topic", "0 kafka_partition", "msg_id kafka_offset", f"timestamp'{arrived}' broker_ts",
                     "cast(null as binary) msg_key", "cast(xml as binary) value")
         .coalesce(1).write.parquet(f"{scratch_dir}/landing/{i}"))
    q = start_windowed_city_counts(message_stream(spark, f"{scratch_dir}/landing"), f"{scratch_dir}/out",
                                   f"{scratch_dir}/ckpt", trigger={"availableNow": True})
    q.awaitTermination()
    got = {str(r.window_start): r.readings for r in windowed_city_counts(spark, f"{scratch_dir}/out").collect()}
    assert got == {"2031-01-01 10:00:00": 2, "2031-01-01 11:00:00": 2, "2031-09-01 00:00:00": 1}


def land_message_chunks(spark, sf_folder, landing, chunks):
    msgs = read_table(spark, sf_folder, "station_messages")
    lo, hi = msgs.agg(F.min("msg_id"), F.max("msg_id")).first()
    step = (hi - lo) // chunks + 1
    for i in range(chunks):
        (msgs.where(F.col("msg_id").between(lo + i * step, lo + (i + 1) * step - 1)).coalesce(1)
         .write.parquet(f"{landing}/chunk-{i:03d}"))


def test_a_new_checkpoint_publishes_after_the_old_versions(spark, scratch_dir):
    schema = T.StructType([T.StructField("n", T.LongType())])
    for process in range(2):
        table = PublishedTable(spark, f"{scratch_dir}/t", "numbers", schema)
        for batch in range(3 - process):
            table.publisher()(spark.range(process * 10 + batch).toDF("n"), batch)
    assert PublishedTable(spark, f"{scratch_dir}/t", "numbers", schema).read().count() == 11


def message_stream(spark, landing):
    return (spark.readStream.schema(read_message_files(spark, landing, streaming=False).schema)
            .option("maxFilesPerTrigger", 1).option("recursiveFileLookup", True)
            .option("pathGlobFilter", "*.parquet").parquet(landing))


def test_report_monitor_and_dedup_equal_batch(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    landing = f"{scratch_dir}/landing"
    land_message_chunks(spark, folder, landing, 3)
    pops = PublishedTable(spark, f"{scratch_dir}/pops", "statistics", POPULATION_SCHEMA)
    pops.replace(jobs.latest_population(spark, folder))
    sink = ReportSink(spark, f"{scratch_dir}/report")
    rq = start_live_report(message_stream(spark, landing), pops, sink, f"{scratch_dir}/c1",
                           as_of="2024-04-01 00:00:00")
    counts = PublishedTable(spark, f"{scratch_dir}/counts", "reject_counts", REJECT_COUNT_SCHEMA)
    mq = start_reject_monitor(message_stream(spark, landing), counts, f"{scratch_dir}/c2")
    firsts = FirstArrivals(spark, f"{scratch_dir}/firsts")
    dq = start_dedup(message_stream(spark, landing), firsts, f"{scratch_dir}/c3", {"availableNow": True})
    for q in (rq, mq):
        q.processAllAvailable()
        q.stop()
    dq.awaitTermination()
    report = jobs.live_report(spark, folder, as_of="2024-04-01 00:00:00")
    assert rows_of(sink.read()) == rows_of(report.select(*sink.read().columns))
    reasons = jobs.reject_reasons(spark, folder)
    assert rows_of(counts.read()) == rows_of(reasons)
    msgs = decode_messages(read_table(spark, folder, "station_messages")).where(F.col("raw_xml").isNotNull())
    want = (msgs.groupBy(F.md5("raw_xml").alias("id")).agg(F.min("msg_id").alias("msg_id")))
    assert rows_of(firsts.read().select("id", "msg_id")) == rows_of(want)


def test_sql_function_on_a_stream(spark, data_dir, scratch_dir):
    from thermograph.functions.decoder import register_parse_reading
    folder = f"{data_dir}/sf0.001"
    landing = f"{scratch_dir}/landing"
    land_message_chunks(spark, folder, landing, 2)
    register_parse_reading(spark)
    decoded = decode_messages(message_stream(spark, landing))
    q = (decoded.selectExpr("msg_id", "parse_reading(raw_xml) AS reading").writeStream
         .format("parquet").option("path", f"{scratch_dir}/out")
         .option("checkpointLocation", f"{scratch_dir}/ckpt").trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.read.parquet(f"{scratch_dir}/out")
    want = jobs.parse_readings(spark, folder)
    assert got.count() == want.count()
    assert got.where(F.col("reading").isNull()).count() == want.where(F.col("reject_reason").isNotNull()).count()


def test_application_notices_a_query_that_failed_before_run(spark, data_dir, scratch_dir):
    from thermograph.streaming.application import StationApplication

    class Ended:
        isActive = False
        stopped = False

        def exception(self):
            return RuntimeError("made-up failure")

        def stop(self):
            self.stopped = True

    app = StationApplication.__new__(StationApplication)
    app.spark, app.queries = spark, [Ended(), Ended()]
    with pytest.raises(RuntimeError):
        app.run()
    assert all(q.stopped for q in app.queries)


def test_application_removes_shuffle_files_of_finished_jobs(spark):
    """Otherwise they pile up for as long as the application runs."""
    from thermograph.streaming.application import Checkpoints, StationApplication
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    spark.conf.unset(setting)
    app = StationApplication.__new__(StationApplication)
    app.spark, app._inputs, app._triggers = spark, (None, None, None), (None, None, None)
    app.populations, app._checkpoints = None, Checkpoints("", "", "")
    with pytest.raises(Exception):
        app.start()  # there is nothing to read
    assert spark.conf.get(setting) == "true"
    spark.conf.unset(setting)
