"""Population parsing, latest population and the live report, checked
against plain pandas versions on whole small tables."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute as BR
from thermograph.plans import jobs
from thermograph.sources import parse_population_files

AS_OF = "2024-04-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_population_ingest(spark, folder):
    files = pd.read_parquet(f"{folder}/population_files.parquet")
    expected = BR.population_ingest(files)
    got = jobs.population_files_ingest(spark, folder).select(
        "file_name", "city", "country", "population_M", "updated_at_ts", "reject_reason").toPandas()
    assert BR.frames_equal(got, expected, ["file_name"]) == []


def test_anything_after_the_object_is_malformed(spark):
    """Made-up files, some damaged on purpose."""
    good = '{"city": "Ostby", "country": "Nordland", "population_M": 1.5, "note": [{}]}'
    bodies = {good: None, f" {good}\n": None, **{good + x: "malformed_json" for x in ("]", "] junk", "}", "} junk", " junk", ", 1", good)}}
    files = spark.createDataFrame([(b, b) for b in bodies], "file_name string, body string")
    assert {r.file_name: r.reject_reason for r in parse_population_files(files).collect()} == bodies


def test_ignored_fields_can_repeat(spark):
    """Made-up files that name a field twice, some damaged on purpose."""
    good = '{"note": 1, "city": "Ostby", "country": "Nordland", "population_M": 1.5, "note": {"a": 1, "a": 2}}'
    bad = [good + x for x in ("]", "] junk", "}", "} junk", " junk", ", 1", good)] + [good[:-1], good.replace('"', "'"), good.replace("1.5", "NaN")]
    rows = parse_population_files(spark.createDataFrame([(b,) for b in [good, f" {good}\n", *bad]], "body string")).collect()
    assert [(r.city, r.country, r.population_M, r.reject_reason) for r in rows] == [
        *[("Ostby", "Nordland", 1.5, None)] * 2, *[(None, None, None, "malformed_json")] * len(bad)]


def test_latest_population(spark, folder):
    files = pd.read_parquet(f"{folder}/population_files.parquet")
    expected = BR.latest_population(BR.population_ingest(files))
    got = {(r.country, r.city_p): r.population for r in jobs.latest_population(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and (v is None or v != v)) or got[k] == pytest.approx(v)


def test_live_report(spark, folder):
    valid = BR.valid(BR.parsed(BR.messages(f"{folder}/station_messages.parquet")))
    recent = valid[valid.timestamp > BR.cutoff(AS_OF)]
    newest = recent.sort_values(["timestamp", "id"]).groupby("city").tail(1)
    pops = BR.latest_population(BR.population_ingest(pd.read_parquet(f"{folder}/population_files.parquet")))
    rows = []
    for _, r in newest.iterrows():
        matches = [(country, p) for (country, city), p in pops.items() if city == r.city] or [(None, None)]
        for country, p in matches:
            rows.append((r.timestamp.strftime("%Y-%m-%d"), country, r.city, p, r.celsius, r.fahrenheit))
    expected = pd.DataFrame(rows, columns=["timestamp", "country", "city", "population", "celsius", "fahrenheit"])
    got = jobs.live_report(spark, folder, as_of=AS_OF).toPandas()
    assert list(got.columns) == ["timestamp", "country", "city", "population", "celsius", "fahrenheit"]
    expected["country"] = expected["country"].fillna("~")
    got["country"] = got["country"].fillna("~")
    assert BR.frames_equal(got, expected, ["city", "country"]) == []


def test_enrich_keeps_every_reading(spark, folder):
    enriched = jobs.enrich_readings(spark, folder)
    valid = jobs.valid_readings(spark, folder)
    assert enriched.select("id").distinct().count() == valid.count()
    missing = jobs.cities_without_population(spark, folder).select("city")
    nulls = enriched.where(F.col("country").isNull()).select("city").distinct()
    assert sorted(r.city for r in nulls.collect()) == sorted(r.city for r in missing.collect())


def test_population_as_of_never_uses_later_updates(spark, folder):
    rows = jobs.population_as_of_reading(spark, folder)
    assert rows.where(F.col("population_updated_at") > F.col("timestamp")).count() == 0
    assert rows.select("id").distinct().count() == jobs.valid_readings(spark, folder).count()


def test_population_as_of_looks_each_reading_up_once(spark, folder):
    plan = jobs.population_as_of_reading(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" not in plan


def test_population_as_of_matches_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    valid = BR.valid(BR.parsed(BR.messages(f"{folder}/station_messages.parquet")))
    ing = BR.population_ingest(pd.read_parquet(f"{folder}/population_files.parquet"))
    ing = ing[ing.reject_reason.isna() & ing.updated_at_ts.notna()].copy()
    ing["t"] = pd.to_datetime(ing.updated_at_ts.str[:19], format="%Y-%m-%dT%H:%M:%S", errors="coerce", utc=True)
    ing = ing[ing.t.notna()]
    ing["city_p"] = [BR.normalize(c) for c in ing.city]
    ing["country_n"] = [BR.normalize(c) for c in ing.country]
    expected = {}
    for _, r in valid.iterrows():
        cands = ing[(ing.city_p == r.city) & (ing.t <= r.timestamp)]
        if cands.empty:
            expected[(r.id, None)] = None
        for country, g in cands.groupby("country_n"):
            best = max(zip(g.t, g.population_M.fillna(-1e300), g.population_M))
            expected[(r.id, country)] = best[2]
    got = {(r.id, r.country): r.population for r in jobs.population_as_of_reading(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert (got[k] is None and (v is None or v != v)) or got[k] == pytest.approx(v)
