"""Spark jobs against their DuckDB statements on whole tables."""

import math

import duckdb
import pytest

from thermograph.plans import jobs
from thermograph.plans.oracles import ORACLE_SQL

TABLES = ("station_messages", "population_files", "reading_history")


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def normalize(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, name, table):
    folder = f"{data_dir}/{table}"
    got_df = getattr(jobs, name)(spark, folder)
    cur = duck(folder).execute(ORACLE_SQL[name])
    cols = [d[0] for d in cur.description]
    want = sorted((tuple(normalize(v) for v in row) for row in cur.fetchall()), key=repr)
    got = sorted((tuple(normalize(v) for v in row) for row in got_df.select(*cols).collect()), key=repr)
    assert got == want
