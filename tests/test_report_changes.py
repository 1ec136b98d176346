"""Changes of the live report, applied in order, against a replay in plain Python."""

from test_report_history import replay

from thermograph.sources import read_table
from thermograph.streaming.report_changes import ReportChanges, start_report_changes
from thermograph.streaming.report_history import interval_end

VALUES = ("timestamp", "population", "celsius", "fahrenheit")


def changes(table):
    rows = table.read().selectExpr("unix_seconds(version) AS v", "*").collect()
    return [(r.v, r.change, (r.city, r.country), tuple(r[c] for c in VALUES)) for r in rows]


def applied(rows):
    """The whole report after each version."""
    report, out = {}, {}
    assert len({(v, line) for v, _, line, _ in rows}) == len(rows)
    for version, change, line, values in sorted(rows, key=lambda r: r[0]):
        assert (line in report) == (change != "added")
        if change == "removed":
            assert report.pop(line) == values
        else:
            assert report.get(line) != values
            report[line] = values
        out[version] = dict(report)
    return out


def test_changes_give_every_version_of_the_report(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    messages, files = (read_table(spark, folder, t) for t in ("station_messages", "population_files"))
    arrived, landed = interval_end("broker_ts", 6), interval_end("modified_at", 6)
    cut = messages.select(arrived.alias("e")).distinct().orderBy("e").collect()[40].e
    early = messages.where(arrived <= cut), files.where(landed <= cut)
    late = messages.where(arrived > cut), files.where(landed > cut)
    for part in (early, early, late):  # the second is a micro-batch that runs again
        ReportChanges(spark, scratch_dir).add(*part)
    got, want = applied(changes(ReportChanges(spark, scratch_dir))), {}
    for (version, city, country), values in replay(folder).items():
        want.setdefault(version, {})[city, country] = values
    seen = sorted(got)
    for version, report in want.items():
        newest = max((v for v in seen if v <= version), default=None)
        assert got.get(newest, {}) == report


BODY = ("<reading><city>{}</city><measured_at_ts>{}</measured_at_ts>"
        "<temperature><value unit=\"celsius\">{}</value></temperature></reading>")


def test_a_file_changes_lines_without_a_message(spark, scratch_dir):
    """Three micro-batches with a restart after each; places and figures are made up."""
    def land(step, messages, files):
        (spark.createDataFrame([(i, BODY.format(*m[:3]), m[3]) for i, m in enumerate(messages)], "i long, xml string, at string")
         .selectExpr("i AS msg_id", "'t' AS topic", "0 AS kafka_partition", "i AS kafka_offset", "CAST(at AS TIMESTAMP) AS broker_ts",
                     "CAST(NULL AS BINARY) AS msg_key", "CAST(xml AS BINARY) AS value")
         .coalesce(1).write.parquet(f"{scratch_dir}/messages/{step}"))
        (spark.createDataFrame([(f'{{"city": "{c}", "country": "{n}", "population_M": {p}, "updated_at_ts": "{at}"}}', at)
                                for c, n, p, at in files], "body string, at string")
         .selectExpr("'f' AS file_name", "CAST(at AS TIMESTAMP) AS modified_at", "body")
         .coalesce(1).write.parquet(f"{scratch_dir}/files/{step}"))
        streams = [spark.readStream.schema(spark.read.parquet(f"{scratch_dir}/{n}/0").schema).option("recursiveFileLookup", True)
                   .parquet(f"{scratch_dir}/{n}") for n in ("messages", "files")]
        start_report_changes(*streams, ReportChanges(spark, f"{scratch_dir}/out"), f"{scratch_dir}/ckpt",
                             {"availableNow": True}).awaitTermination()
        return {(r.version.hour, r.change, r.city, r.country, r.population, r.celsius)
                for r in ReportChanges(spark, f"{scratch_dir}/out").read().collect()}

    first = {(6, "added", "Ostby", None, None, 1.0), (6, "added", "Vik", None, None, 2.0)}
    assert land(0, [("ostby", "2031-05-09T01:00:00", 1, "2031-05-09 01:01:00"), ("vik", "2031-05-09T01:00:00", 2, "2031-05-09 01:01:00")],
                []) == first
    second = first | {(12, "removed", "Ostby", None, None, 1.0), (12, "added", "Ostby", "Nordland", 0.5, 1.0)}
    assert land(1, [], [("Ostby", "Nordland", 0.5, "2031-05-09 07:00:00"), ("Nowhere", "Nordland", 3, "2031-05-09 07:00:00")]) == second
    # A repeated payload and an older figure change nothing; a second country adds a line.
    assert land(2, [("vik", "2031-05-09T01:00:00", 2, "2031-05-09 13:00:00")],
                [("Ostby", "Nordland", 0.5, "2031-05-09 07:00:00"), ("Ostby", "Sudland", 0.1, "2031-05-09 13:00:00")]
                ) == second | {(18, "added", "Ostby", "Sudland", 0.1, 1.0)}
