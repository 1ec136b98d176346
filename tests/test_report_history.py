"""Versions of the live report against a replay in plain Python."""

import pandas as pd
from pyspark.sql import functions as F

import brute as BR
from thermograph.sources import read_table
from thermograph.sources.messages import spread_messages
from thermograph.streaming.report_history import ReportHistory, interval_end


def replay(folder):
    """Each version's lines: (version, city, country) to day, population and temperatures."""
    messages = BR.messages(f"{folder}/station_messages.parquet")
    parsed = BR.parsed(messages)
    files = pd.read_parquet(f"{folder}/population_files.parquet")
    ingested = BR.population_ingest(files)
    six_hours = 6 * 3600 * 10**9
    parsed["end"] = [(BR.ns(t) // six_hours + 1) * six_hours for t in parsed.broker_ts]
    landed = files.modified_at.map(BR.ns)
    newest, out = {}, {}
    for end, batch in parsed.groupby("end"):
        for r in batch[batch.reject_reason.isna()].itertuples():
            if BR.ns(r.timestamp) > BR.ns(BR.cutoff(str(BR.from_ns(BR.ns(r.broker_ts)).tz_localize(None)))):
                rank = (BR.ns(r.timestamp), BR.md5(r.raw_xml), r.celsius, r.fahrenheit)
                newest[r.city] = max(newest.get(r.city, rank), rank)
        places = {}
        for (country, city), population in BR.latest_population(ingested[(landed < end).values]).items():
            places.setdefault(city, []).append((country, population))
        for city, (at, _, celsius, fahrenheit) in newest.items():
            for country, population in places.get(city, [(None, None)]):
                known = None if population is None or population != population else population
                out[end // 10**9, city, country] = (str(BR.from_ns(at).date()), known, celsius, fahrenheit)
    return out


def test_versions_equal_a_replay_whatever_the_batches(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    messages, files = (read_table(spark, folder, t) for t in ("station_messages", "population_files"))
    end = interval_end("broker_ts", 6)
    cut = messages.select(end.alias("e")).distinct().orderBy("e").collect()[40].e
    early, late = messages.where(end <= cut), messages.where(end > cut)
    for part in (early, early, late):  # the second is a micro-batch that runs again
        ReportHistory(spark, scratch_dir).add(part, files)
    rows = ReportHistory(spark, scratch_dir).read().selectExpr("unix_seconds(version) AS v", "*").collect()
    got = {(r.v, r.city, r.country): (r.timestamp, r.population, r.celsius, r.fahrenheit) for r in rows}
    assert len(got) == len(rows) and got == replay(folder)


def test_records_of_one_file_are_decoded_by_many_tasks(spark):
    messages = spark.range(1000).coalesce(1).selectExpr(
        "id AS msg_id", "0 AS kafka_partition", "id AS kafka_offset", "timestamp_seconds(id) AS broker_ts", "CAST('<reading/>' AS BINARY) AS value")
    shares = [r["count"] for r in spread_messages(messages).groupBy(F.spark_partition_id()).count().collect()]
    assert len(shares) >= 4 and sum(shares) == 1000 and max(shares) < 500
