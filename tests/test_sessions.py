"""Closed reporting sessions against a replay in plain Python."""

import datetime as dt

import brute as BR
from thermograph.sources import read_table
from thermograph.streaming.sessions import ClosedSessions, reporting_sessions

HOUR = 3600 * 10**9


def replay(folder, gap=6 * HOUR):
    """(city, start, end, readings) of every session closed by the last arrival."""
    parsed = BR.parsed(BR.messages(f"{folder}/station_messages.parquet"))
    day = 24 * HOUR
    earliest = [BR.ns(t) // day * day - 3 * day for t in parsed.broker_ts]
    cities = {}
    for r, limit in zip(parsed.itertuples(), earliest, strict=True):
        if r.reject_reason is None and BR.ns(r.timestamp) > limit:
            cities.setdefault(r.city, {})[BR.md5(r.raw_xml)] = BR.ns(r.timestamp)
    out = set()
    for city, times in cities.items():
        run = []
        for at in [*sorted(times.values()), None]:
            if run and (at is None or at - run[-1] > gap):
                if run[-1] + gap <= max(earliest):
                    out.add((city, run[0] // 1000, run[-1] // 1000, len(run)))
                run = []
            run.append(at)
    return out


def test_sessions_equal_a_replay_whatever_the_batches(spark, data_dir, scratch_dir):
    folder = f"{data_dir}/sf0.001"
    messages = read_table(spark, folder, "station_messages")
    cuts = messages.selectExpr("percentile_approx(broker_ts, array(0.3, 0.31, 0.8))").first()[0]
    parts = [messages.where(messages.broker_ts <= cuts[0])]
    parts += [messages.where((messages.broker_ts > a) & (messages.broker_ts <= b)) for a, b in zip(cuts, cuts[1:])]
    parts.append(messages.where(messages.broker_ts > cuts[-1]))
    for i in (0, 0, 1, 2, 2, 0, 3):  # repeats are micro-batches that run again, and a replay from the start
        ClosedSessions(spark, scratch_dir).add(parts[i])
    ClosedSessions(spark, scratch_dir).add(messages.limit(0))
    rows = ClosedSessions(spark, scratch_dir).read().selectExpr(
        "city", "unix_micros(session_start)", "unix_micros(session_end)", "readings").collect()
    expected = replay(folder)
    assert len(rows) == len(expected) > 20 and {tuple(r) for r in rows} == expected


def test_a_pause_of_exactly_the_gap_joins(spark):
    at = lambda *hms: dt.datetime(2024, 3, 1, *hms)
    rows = [("A", at(1)), ("A", at(1)), ("A", at(7)), ("A", at(13, 0, 1)), ("B", at(2))]
    found = reporting_sessions(spark.createDataFrame(rows, "city string, timestamp timestamp")).selectExpr(
        "city", "hour(session_start)", "hour(session_end)", "readings").collect()
    assert {tuple(r) for r in found} == {("A", 1, 7, 3), ("A", 13, 13, 1), ("B", 2, 2, 1)}
