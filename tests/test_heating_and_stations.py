"""Heating degree days, station bias and population feed health on small made-up rows."""

import datetime as dt

from thermograph.operators.climate import station_bias
from thermograph.operators.population import heating_degree_days, population_feed_health
from thermograph.operators.readings import parse_readings, station_readings
from thermograph.sources import parse_population_files

LATEST = "country string, city_p string, population double"


def test_degree_days_are_weighted_by_population(spark):
    day = dt.date(2031, 1, 5)
    daily = spark.createDataFrame([("A", day, 8.0), ("B", day, 17.0), ("C", day, 30.0), ("D", day, 0.0), ("E", day, 1.0)],
                                  "city string, day date, avg_celsius double")
    latest = spark.createDataFrame([("X", "A", 1.0), ("X", "B", 3.0), ("Y", "A", 2.0), ("Y", "D", None), ("Z", "C", 5.0)], LATEST)
    rows = {r.country: (r.cities, r.population, r.degree_days) for r in heating_degree_days(daily, latest).collect()}
    assert rows == {"X": (2, 4.0, (10 + 3) / 4), "Y": (1, 2.0, 10.0), "Z": (1, 5.0, 0.0)}


def test_station_bias_compares_stations_hour_by_hour(spark):
    body = ("<reading>{}<city>Ostby</city><measured_at_ts>2031-01-01T{}</measured_at_ts><temperature>"
            '<value unit="celsius">{}</value></temperature></reading>')
    sent = [("<station> a </station>", "10:00:00", 3), ("<station>a</station>", "10:30:00", 5), ("<station>b</station>", "10:10:00", 2),
            ("<station>b</station>", "10:10:00", 2), ("<station>b</station>", "11:00:00", 9), ("<Station>c</Station>", "10:00:00", 50),
            ("<station>x</station><station>a</station>", "12:00:00", 1), ("<station>b</station>", "12:00:00", 2)]
    parsed = parse_readings(spark.createDataFrame([(body.format(*s),) for s in sent], "raw_xml string"))
    latest = spark.createDataFrame([("N", "Ostby", 1.0), ("M", "Ostby", 1.0)], LATEST)
    rows = {r.station: (r.readings, r.hours, r.bias, r.countries) for r in station_bias(station_readings(parsed), latest).collect()}
    assert rows == {"a": (3, 2, (2 - 1) / 2, 2), "b": (3, 2, (-2 + 1) / 2, 2)}


def test_station_comes_out_of_the_same_parse(spark):
    stations = station_readings(parse_readings(spark.sql("select uuid() as raw_xml")))
    assert stations._jdf.queryExecution().optimizedPlan().toString().count("from_xml(") == 1


def test_feed_health_counts_stale_and_late_files(spark):
    body = '{{"city": "{}", "country": "N", "population_M": 1, "updated_at_ts": {}}}'
    files = [("2031-01-08 18:00:00", body.format("ostby", '"2031-01-01T18:00:00"')), ("2031-01-08 18:00:01", body.format("Ostby", '"2031-01-01T18:00:00"')),
             ("2031-01-07 00:00:00", body.format("OSTBY", '"2031-01-06T18:00:00"')), ("2031-01-08 01:00:00", body.format("x", "null")),
             ("2031-01-08 02:00:00", "{"), ("2031-01-08 03:00:00", body.format(" ", "null")), ("2031-01-08 04:00:00", body.format("a", "1") + " b")]
    table = spark.createDataFrame([(t, b) for t, b in files], "t string, body string").selectExpr("cast(t as timestamp) modified_at", "body")
    rows = {str(r[0]): r[1:] for r in population_feed_health(parse_population_files(table)).collect()}
    assert rows == {"2031-01-07": (1, 1, 0, 0, 0, 0, 0), "2031-01-08": (6, 3, 2, 1, 0, 2, 1)}
