"""Spells, hourly series and period summaries against plain Python."""

import datetime as dt
import random
from collections import defaultdict

from thermograph.operators.climate import city_daily_temperature
from thermograph.operators.periods import climate_periods, daily_summaries, hourly_series, temperature_spells

START = dt.datetime(2031, 12, 20, tzinfo=dt.timezone.utc)


def readings(spark, rows):
    """Valid readings; places and figures are made up."""
    return spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)],
                                 "id string, city string, timestamp timestamp, celsius double, station string")


def test_spells_run_across_months_and_end_at_gaps(spark):
    rng, rows = random.Random(1), []
    for city in ("Ostby", "Kirkevik", "Sundal"):
        for day in range(60):
            if rng.random() < 0.9:
                rows += [(city, START + dt.timedelta(days=day, hours=h), rng.choice([-3.5, 0.0, 12.0, 25.0, 26.5, 30.0]), None) for h in (1, 22)]
    days = defaultdict(list)
    for city, at, celsius, _ in rows:
        days[city, at.date()].append(celsius)
    expected = []
    for city in {c for c, _ in days}:
        for kind, value, holds in (("hot", max, lambda v: v > 25), ("cold", min, lambda v: v < 0)):
            run = []
            for n in range(62):
                day = (START + dt.timedelta(days=n)).date()
                found = days.get((city, day))
                if found and holds(value(found)):
                    run.append((day, value(found)))
                    continue
                if len(run) >= 3:
                    expected.append((city, kind, run[0][0], run[-1][0], len(run), value(v for _, v in run)))
                run = []
    got = temperature_spells(city_daily_temperature(readings(spark, rows))).select(
        "city", "kind", "first_day", "last_day", "days", "extreme_celsius")
    assert expected and sorted(map(tuple, got.collect())) == sorted(expected)


def test_short_gaps_are_filled_on_a_line(spark):
    at = lambda hours: START + dt.timedelta(hours=hours)
    rows = [("Ostby", at(22.2), 2.0, None), ("Ostby", at(22.9), 4.0, None), ("Ostby", at(26.5), -1.0, None), ("Ostby", at(32), 5.0, None),
            ("Ostby", at(39), 1.0, None), ("Sundal", at(3), 7.5, None)]
    got = sorted(map(tuple, hourly_series(readings(spark, rows)).collect()))
    naive = lambda hours: at(hours).astimezone().replace(tzinfo=None)
    expected = [("Ostby", naive(22), 3.0, 2, False), ("Ostby", naive(23), 2.0, 0, True), ("Ostby", naive(24), 1.0, 0, True),
                ("Ostby", naive(25), 0.0, 0, True), ("Ostby", naive(26), -1.0, 1, False),
                *(("Ostby", naive(26 + k), float(k - 1), 0, True) for k in range(1, 6)), ("Ostby", naive(32), 5.0, 1, False),
                ("Ostby", naive(39), 1.0, 1, False), ("Sundal", naive(3), 7.5, 1, False)]
    assert got == expected


def test_periods_from_daily_summaries(spark):
    rng = random.Random(2)
    country = {"Ostby": ["Nordland"], "Sundal": ["Nordland", "Sorland"], "Kirkevik": []}
    rows = [(rng.choice(list(country)), START + dt.timedelta(minutes=rng.randrange(60_000)), rng.gauss(5, 9),
             rng.choice([None, "", *(f"S{k}" for k in range(400))])) for _ in range(9000)]
    latest = spark.createDataFrame([(c, city, 1.0) for city, own in country.items() for c in own],
                                   "country string, city_p string, population double")
    periods = defaultdict(list)
    for city, at, celsius, station in rows:
        day = at.date()
        for c in country[city]:
            periods[c, "week", day - dt.timedelta(days=day.weekday())].append((celsius, station))
            periods[c, "month", day.replace(day=1)].append((celsius, station))
    got = {(r.country, r.grain, r.period_start): r for r in climate_periods(daily_summaries(readings(spark, rows), latest)).collect()}
    assert set(got) == set(periods)
    for key, found in periods.items():
        row, values = got[key], sorted(v for v, _ in found)
        assert row.readings == len(found)
        assert abs(values.index(row.median_celsius) + 1 - (len(found) + 1) // 2) <= max(1, 0.02 * len(found))
        stations = len({s for _, s in found if s})
        assert abs(row.stations - stations) <= max(1, 0.05 * stations)
