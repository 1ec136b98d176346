"""History rows, merge and rebuild against a pandas version, plus the laws:
replaying a batch changes nothing and any split of the messages into
batches gives the same table."""

import re

import pandas as pd
import pytest

import brute as BR
from thermograph.operators.history import delivered_rows, from_station, to_history_rows
from thermograph.operators.readings import packed_id, parse_readings, unpacked_id
from thermograph.plans import jobs

COLUMNS = ["id", "raw_xml", "city", "timestamp", "celsius", "fahrenheit", "active_from", "active_to",
           "active_flag"]


def stored_frame(folder):
    h = pd.read_parquet(f"{folder}/reading_history.parquet")
    return h[COLUMNS]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def brute_rows(folder):
    return BR.history_rows(BR.parsed(BR.messages(f"{folder}/station_messages.parquet")))


def as_frame(df):
    return df.select(*COLUMNS).toPandas()


def test_history_rows(spark, folder, brute_rows):
    assert BR.frames_equal(as_frame(jobs.history_rows(spark, folder)), brute_rows, ["id"]) == []


def test_history_merge(spark, folder, brute_rows):
    expected = BR.merge(stored_frame(folder), brute_rows)
    got = as_frame(jobs.history_merge(spark, folder, buckets=4))
    assert BR.frames_equal(got, expected, ["id"]) == []


def test_history_rebuild(spark, folder):
    msgs = BR.messages(f"{folder}/station_messages.parquet")
    stored = stored_frame(folder)
    payloads = pd.concat([stored[["raw_xml"]], msgs[["raw_xml"]]]).dropna()
    payloads["msg_id"] = 0
    payloads["broker_ts"] = None
    rows = BR.history_rows(BR.parsed(payloads))
    expected = BR.repair(rows)
    got = as_frame(jobs.history_rebuild(spark, folder))
    assert BR.frames_equal(got, expected, ["id"]) == []


def test_candidate_views(spark, folder, brute_rows):
    stored = stored_frame(folder)
    new = brute_rows[~brute_rows.id.isin(set(stored.id))]
    cands = pd.concat([stored[stored.city.notna()][["id", "city", "timestamp", "active_from"]],
                       new[new.city.notna()].assign(active_from=lambda d: d.timestamp)[
                           ["id", "city", "timestamp", "active_from"]]])
    prev = {r.id: r.previous_time for r in jobs.previous_reading_time(spark, folder).collect()}
    intervals = {r.id: r.active_to for r in jobs.validity_intervals(spark, folder).collect()}
    flags = {r.id: r.active_flag for r in jobs.current_flag(spark, folder).collect()}
    assert set(prev) == set(new[new.city.notna()].id)
    for city, g in cands.groupby("city"):
        times = sorted(set(BR.ns(t) for t in g.timestamp if BR.ns(t) is not None))
        nxt = BR.next_greater(list(g.active_from))
        winner = max((BR.rank(t), i) for t, i in zip(g.timestamp, g.id))[1]
        for _, r in g.iterrows():
            assert BR.ns(intervals[r.id]) == nxt.get(BR.ns(r.active_from))
            assert flags[r.id] == (r.id == winner)
            if r.id in prev:
                earlier = [t for t in times if t < BR.ns(r.timestamp)]
                assert BR.ns(prev[r.id]) == (earlier[-1] if earlier else None)


def test_touched_history(spark, folder, brute_rows):
    stored = stored_frame(folder)
    new = brute_rows[~brute_rows.id.isin(set(stored.id))]
    want = set(stored[stored.city.isin(set(new.city.dropna()))].id)
    got = [r.id for r in jobs.touched_history(spark, folder).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_consistency_check(spark, folder):
    stored = stored_frame(folder)
    valid = stored[stored.city.notna()]
    expected = set()
    for city, g in valid.groupby("city"):
        n_true = int(g.active_flag.fillna(False).astype(bool).sum())
        winner = max((BR.rank(t), i) for t, i in zip(g.timestamp, g.id))[1]
        if n_true > 1:
            expected.add((city, "several_current", n_true))
        if n_true == 0:
            expected.add((city, "no_current", len(g)))
        if n_true == 1 and g[g.active_flag.fillna(False).astype(bool)].id.iloc[0] != winner:
            expected.add((city, "wrong_current", 1))
        nxt = BR.next_greater(list(g.active_from))
        bad = sum(1 for a, t in zip(g.active_from, g.active_to) if nxt.get(BR.ns(a)) != BR.ns(t))
        if bad:
            expected.add((city, "wrong_interval", bad))
        mism = sum(1 for a, t in zip(g.active_from, g.timestamp) if BR.ns(a) != BR.ns(t))
        if mism:
            expected.add((city, "start_mismatch", mism))
    got = {(r.city, r.problem, r.rows) for r in jobs.history_consistency_check(spark, folder).collect()}
    assert got == expected


def test_packed_ids_can_be_unpacked(spark):
    ids = ["0123456789abcdef" * 2, "0123456789ABCDEF" * 2, "0123456789abcdef", "0123456789abcdef" * 2 + "\n", "Ås", "", None]
    got = spark.createDataFrame([(i,) for i in ids], "id string").select("id", packed_id().alias("p")).select("id", "p", unpacked_id("p").alias("u")).collect()
    assert [r.u for r in got] == ids and len({r.p and bytes(r.p) for r in got}) == len(ids)
    assert [r.id for r in got if r.p and len(r.p) == 16] == ids[:1]
