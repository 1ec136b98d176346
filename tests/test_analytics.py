"""Statistics, feed health and sketch jobs against brute force on whole
small tables."""

import math

import pandas as pd
import pytest

import brute as BR
from thermograph.plans import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def parsed(folder):
    return BR.parsed(BR.messages(f"{folder}/station_messages.parquet"))


@pytest.fixture(scope="module")
def valid(parsed):
    return BR.valid(parsed)


def test_daily_hottest(spark, folder, valid):
    v = valid.assign(day=valid.timestamp.dt.date)
    want = {}
    for day, g in v.groupby("day"):
        top = g.sort_values(["celsius", "id"], ascending=[False, True]).head(10)
        for rank, i in enumerate(top.id, 1):
            want[(day, rank)] = i
    got = {(r.day, r.rank): r.id for r in jobs.daily_hottest_top_k(spark, folder).collect()}
    assert got == want


def test_reading_gaps(spark, folder, valid):
    want = set()
    for city, g in valid.groupby("city"):
        ts = sorted(set(BR.ns(t) for t in g.timestamp))
        for a, b in zip(ts, ts[1:]):
            if b - a > 6 * 3600 * 10**9:
                want.add((city, a, b))
    got = {(r.city, BR.ns(r.gap_start), BR.ns(r.gap_end)) for r in jobs.reading_gaps(spark, folder).collect()}
    assert got == want


def test_out_of_order(spark, folder, parsed):
    v = parsed[parsed.reject_reason.isna()].sort_values("msg_id")
    want = {}
    for city, g in v.groupby("city"):
        best, n = None, 0
        for t in g.timestamp:
            if best is not None and best > t:
                n += 1
            best = t if best is None else max(best, t)
        want[city] = (len(g), n)
    got = {r.city: (r.messages, r.out_of_order) for r in jobs.out_of_order_arrivals(spark, folder).collect()}
    assert got == want


def test_outliers(spark, folder, valid):
    want = set()
    for city, g in valid.groupby("city"):
        m, s = g.celsius.mean(), g.celsius.std(ddof=0)
        if s > 0:
            want |= set(g[(g.celsius - m).abs() > 3 * s].id)
    assert {r.id for r in jobs.temperature_outliers(spark, folder).collect()} == want


def test_partition_audit(spark, folder):
    m = pd.read_parquet(f"{folder}/station_messages.parquet")
    got = {r.kafka_partition: r for r in jobs.partition_offset_audit(spark, folder).collect()}
    for p, g in m.groupby("kafka_partition"):
        d = g.kafka_offset.nunique()
        r = got[p]
        assert r.records == len(g) and r.repeated_offsets == len(g) - d
        assert r.missing_offsets == g.kafka_offset.max() - g.kafka_offset.min() + 1 - d
        assert r.null_values == int(g.value.isna().sum())


def test_duplicates(spark, folder):
    m = BR.messages(f"{folder}/station_messages.parquet")
    m = m[m.raw_xml.notna()]
    stored = set(pd.read_parquet(f"{folder}/reading_history.parquet").id)
    want = {}
    for text, g in m.groupby("raw_xml"):
        if len(g) >= 2:
            i = BR.md5(text)
            want[i] = (len(g), int(g.msg_id.min()), i in stored)
    got = {r.id: (r.deliveries, r.first_msg_id, r.archived) for r in jobs.duplicate_payloads(spark, folder).collect()}
    assert got == want


def test_stale_files_and_change_log(spark, folder):
    files = pd.read_parquet(f"{folder}/population_files.parquet")
    ing = BR.population_ingest(files).merge(files[["file_name", "modified_at"]], on="file_name")
    ing = ing[ing.reject_reason.isna()].copy()
    ing["key"] = [(BR.normalize(a), BR.normalize(b)) for a, b in zip(ing.country, ing.city)]
    stale = {}
    for key, g in ing[ing.updated_at_ts.notna()].groupby("key"):
        n = sum(1 for _, r in g.iterrows()
                if ((g.updated_at_ts > r.updated_at_ts) & (g.modified_at < r.modified_at)).any())
        stale[key] = (len(g), n)
    got = {(r.country, r.city_p): (r.files, r.stale) for r in jobs.stale_population_files(spark, folder).collect()}
    assert got == stale
    log = jobs.population_change_log(spark, folder).toPandas()
    for key, g in log.groupby(["country", "city_p"]):
        g = g.sort_values(["updated_at_ts", "population"])
        prev = g.population.shift(1)
        assert all((math.isnan(a) and pd.isna(b)) or a == b for a, b in zip(prev, g.previous_population))


def test_sketches_within_bounds(spark, folder, valid, parsed):
    exact = valid.groupby(valid.timestamp.dt.date).city.nunique()
    for r in jobs.approx_distinct_cities_daily(spark, folder).collect():
        assert abs(r.cities - exact[r.day]) <= 0.05 * exact[r.day]
    for r in jobs.approx_temperature_quantiles(spark, folder).collect():
        vals = sorted(valid[valid.city == r.city].celsius)
        n = len(vals)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_forecast_beats_previous_day(spark, folder, valid):
    v = valid.assign(hour_start=valid.timestamp.dt.floor("h"))
    hourly = v.groupby(["city", "hour_start"]).celsius.mean()
    start, end = pd.Timestamp("2024-03-25", tz="UTC"), pd.Timestamp("2024-04-01", tz="UTC")
    train_mean = v[v.timestamp < start].groupby("city").celsius.mean()
    pred = jobs.temperature_forecast(spark, folder).toPandas()
    pred["hour_start"] = pd.to_datetime(pred.hour_start).dt.tz_localize("UTC")
    target = hourly[(hourly.index.get_level_values(1) >= start) & (hourly.index.get_level_values(1) < end)]
    assert len(pred) == len(target)
    model_err, base_err = [], []
    for (city, hour), y in target.items():
        p = pred[(pred.city == city) & (pred.hour_start == hour)].predicted_celsius.iloc[0]
        base = hourly.get((city, hour - pd.Timedelta(days=1)), train_mean.get(city, float("nan")))
        model_err.append(abs(p - y))
        base_err.append(abs(base - y))
    assert sum(model_err) / len(model_err) <= 0.9 * (sum(base_err) / len(base_err))


def test_late_interval_splits(spark, folder, parsed):
    stored = pd.read_parquet(f"{folder}/reading_history.parquet")
    rows = BR.history_rows(parsed)
    new = rows[~rows.id.isin(set(stored.id)) & rows.city.notna()]
    old = stored[stored.city.notna()]
    want = {}
    for city, g in new.groupby("city"):
        times = [BR.ns(t) for t in old[old.city == city].timestamp if BR.ns(t) is not None]
        top = max(times) if times else None
        splits = sum(1 for t in g.timestamp if top is not None and BR.ns(t) < top)
        ties = sum(1 for t in g.timestamp if BR.ns(t) in set(times))
        want[city] = (len(g), splits, ties)
    got = {r.city: (r.new_rows, r.splits, r.ties_with_stored)
           for r in jobs.late_interval_splits(spark, folder).collect()}
    assert got == want


def test_arrival_profile_and_reject_rate(spark, folder, parsed):
    v = parsed[parsed.reject_reason.isna()].copy()
    late = [(BR.ns(b) - BR.ns(t)) / 1e9 for b, t in zip(v.broker_ts, v.timestamp)]
    v["late"] = late
    got = {r.city: r for r in jobs.arrival_lateness_profile(spark, folder).collect()}
    for city, g in v.groupby("city"):
        r = got[city]
        assert (r.messages, r.late_hour, r.late_day, r.early) == (
            len(g), int((g.late > 3600).sum()), int((g.late > 86400).sum()), int((g.late < 0).sum()))
        assert r.max_lateness_seconds == pytest.approx(g.late.max(), abs=1e-3)
    hours = parsed.assign(h=pd.to_datetime(parsed.broker_ts, utc=True).dt.floor("h"))
    got = {BR.ns(r.hour_start): (r.messages, r.rejected) for r in jobs.hourly_reject_rate(spark, folder).collect()}
    want = {BR.ns(h): (len(g), int(g.reject_reason.notna().sum())) for h, g in hours.groupby("h")}
    assert got == want


def test_silent_cities_and_country_summaries(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    as_of = "2024-04-01 00:00:00"
    valid = BR.valid(BR.parsed(BR.messages(f"{folder}/station_messages.parquet")))
    last = valid.groupby("city").timestamp.max()
    cut = BR.cutoff(as_of)
    want = {c: int((pd.Timestamp(as_of, tz="UTC") - t).total_seconds() // 86400)
            for c, t in last.items() if t <= cut}
    got = {r.city: r.silent_days for r in jobs.silent_cities(spark, folder, as_of=as_of).collect()}
    assert got == want
    report = jobs.live_report(spark, folder, as_of=as_of).toPandas()
    known = report[report.country.notna()]
    summary = {r.country: r for r in jobs.country_report_summary(spark, folder, as_of=as_of).collect()}
    assert set(summary) == set(known.country)
    for country, g in known.groupby("country"):
        r = summary[country]
        assert r.cities == len(g) and r.max_celsius == g.celsius.max() and r.min_celsius == g.celsius.min()
        assert r.avg_celsius == pytest.approx(g.celsius.mean())
        total = g.population.dropna()
        assert (r.total_population is None) if total.empty else r.total_population == pytest.approx(total.sum())


def test_station_feed_health(spark, folder, parsed):
    m = pd.read_parquet(f"{folder}/station_messages.parquet")[["msg_id", "msg_key"]]
    p = parsed.merge(m, on="msg_id")
    p = p[p.msg_key.notna()].assign(station=lambda d: [bytes(k).decode("utf-8") for k in d.msg_key])
    want = {s: (len(g), int(g.reject_reason.notna().sum()), g.city.dropna().nunique())
            for s, g in p.groupby("station")}
    got = {r.station: (r.messages, r.rejected, r.cities) for r in jobs.station_feed_health(spark, folder).collect()}
    assert got == want
