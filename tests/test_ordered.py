"""Bucketed order operators against brute force on made-up rows, with
bucket widths small enough that most answers cross buckets."""

import datetime as dt
import random

import pytest

from thermograph.operators.ordered import (
    asof_latest, max_before, max_before_time, next_greater_time, previous_row, previous_smaller_time,
)
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 3, 1)
MIN = 60_000_000


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(5)
    data = []
    for i in range(400):
        key = rnd.choice(["hot"] * 6 + ["a", "b", None])
        ts = None if rnd.random() < 0.03 else T0 + dt.timedelta(minutes=rnd.randrange(0, 600))
        data.append((i, key, ts, float(rnd.randrange(-20, 30))))
    return data


def df_of(spark, rows):
    return spark.createDataFrame(rows, "seq BIGINT, k STRING, ts TIMESTAMP, v DOUBLE")


def test_next_and_previous(spark, rows):
    df = df_of(spark, rows)
    nxt = {r.seq: r.nxt for r in next_greater_time(df, ["k"], "ts", "nxt", bucket_micros=7 * MIN).collect()}
    prv = {r.seq: r.prv for r in previous_smaller_time(df, ["k"], "ts", "prv", bucket_micros=7 * MIN).collect()}
    for seq, k, ts, _ in rows:
        same = sorted({t for _, k2, t, _ in rows if k2 == k and t is not None}) if k is not None else []
        later = [t for t in same if ts is not None and t > ts]
        earlier = [t for t in same if ts is not None and t < ts]
        assert nxt[seq] == (later[0] if later else None)
        assert prv[seq] == (earlier[-1] if earlier else None)


def test_max_before(spark, rows):
    df = df_of(spark, rows).where(F.col("k").isNotNull() & F.col("ts").isNotNull())
    got = {r.seq: r.m for r in max_before(df, ["k"], "seq", "ts", "m", bucket_size=17).collect()}
    got_t = {r.seq: r.m for r in max_before_time(df, ["k"], "ts", "v", "m", bucket_micros=11 * MIN).collect()}
    kept = [r for r in rows if r[1] is not None and r[2] is not None]
    for seq, k, ts, v in kept:
        before = [t for s2, k2, t, _ in kept if k2 == k and s2 < seq]
        assert got[seq] == (max(before) if before else None)
        earlier = [v2 for _, k2, t, v2 in kept if k2 == k and t < ts]
        assert got_t[seq] == (max(earlier) if earlier else None)


def test_previous_row(spark, rows):
    kept = sorted({(r[1], r[2], r[3]) for r in rows if r[1] is not None and r[2] is not None})
    df = spark.createDataFrame(kept, "k STRING, ts TIMESTAMP, v DOUBLE")
    bucket = F.floor(F.unix_micros("ts") / F.lit(13 * MIN))
    got = {(r.k, r.ts, r.v): r.previous_v for r in previous_row(df, ["k"], bucket, ["ts", "v"], ["v"]).collect()}
    for i, (k, ts, v) in enumerate(kept):
        before = [x for x in kept[:i] if x[0] == k]
        assert got[(k, ts, v)] == (before[-1][2] if before else None)


def test_asof_latest(spark, rows):
    left = [(i, k, t) for i, k, t, _ in rows if k is not None and t is not None]
    rnd = random.Random(9)
    right = [(k, T0 + dt.timedelta(minutes=rnd.randrange(-30, 600)), float(rnd.randrange(0, 3)) if rnd.random() > .1
              else None) for k in ["hot", "a"] for _ in range(40)]
    ldf = spark.createDataFrame(left, "seq BIGINT, k STRING, ts TIMESTAMP")
    rdf = spark.createDataFrame(right, "k STRING, rts TIMESTAMP, p DOUBLE")
    got = {r.seq: r.m for r in asof_latest(ldf, rdf, ["k"], "ts", "rts", ["p"], ["p"], "m",
                                           bucket_micros=9 * MIN).collect()}
    for seq, k, ts in left:
        cands = [(rt, (p is not None, p if p is not None else 0), p) for k2, rt, p in right if k2 == k and rt <= ts]
        if not cands:
            assert got[seq] is None
        else:
            best = max(cands, key=lambda c: (c[0], c[1]))
            assert got[seq].rts == best[0] and got[seq].p == best[2]


def test_window_frames_only_grow(spark):
    """A frame that reaches to the end of its group is gone through again for
    each distinct time."""
    df = spark.createDataFrame([("a", None)], "k string, ts timestamp")
    plan = next_greater_time(df, ["k"], "ts", "nxt")._jdf.queryExecution().toString()
    assert "unboundedfollowing" not in plan.lower()
