"""Reading history with validity intervals (type 2 slowly changing dimension).

Every distinct payload becomes one history row keyed by the MD5 of its text.
A valid row is active from its measurement time until the city's next
strictly later time (rows sharing a time share one end); exactly one row per
city, the newest (ties to the greater id), is flagged current. Rejects keep
only ``id`` and ``raw_xml``. A late reading splits the interval it lands in.

A merge inserts only unseen payloads and repairs intervals and flags of the
cities that gained a new valid row; other cities keep their stored values.
The result depends only on the set of payloads, so replays change nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermograph.operators.joins import salted_join
from thermograph.operators.latest import latest_by_key
from thermograph.operators.ordered import HOUR_MICROS, next_greater_time, previous_smaller_time
from thermograph.operators.readings import packed_id, parse_readings, payload_id, unpacked_id
from thermograph.functions.times import to_timestamp_utc
from thermograph.sources.tables import HISTORY_COLUMNS


def history_select(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS)


def delivered_rows(parsed: DataFrame, *more: str) -> DataFrame:
    """A history row for each non-NULL payload of ``parse_readings`` output, copies included,
    before intervals are set: valid rows get ``active_from = timestamp``,
    open end and flag FALSE; rejects only ``id`` and ``raw_xml``."""
    valid = F.col("city").isNotNull()
    return parsed.where(F.col("raw_xml").isNotNull()).select(
        payload_id("raw_xml").alias("id"),
        "raw_xml", "city", "timestamp", "celsius", "fahrenheit",
        F.col("timestamp").alias("active_from"),
        F.lit(None).cast("timestamp").alias("active_to"),
        F.when(valid, F.lit(False)).alias("active_flag"),
        *more,
    )


def to_history_rows(parsed: DataFrame, first: str | None = None) -> DataFrame:
    """One of the ``delivered_rows`` for each distinct payload. The column named
    by ``first`` is kept with its least value among the payload's copies."""
    rows = delivered_rows(parsed, *([first] if first else []))
    # Copies of a payload give identical rows: a whole-row distinct is a hash
    # aggregate with map-side combining.
    return rows.groupBy(*HISTORY_COLUMNS).agg(F.min(first).alias(first)) if first else rows.distinct()


def new_payloads(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """History rows whose id is not stored yet."""
    return rows.join(stored.select("id"), "id", "left_anti")


def touched_history(stored: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Stored valid rows of the cities that gain a new valid row."""
    cities = new_rows.where(F.col("city").isNotNull()).select("city").distinct()
    return history_select(stored.where(F.col("city").isNotNull()).join(cities, "city", "left_semi"))


def with_validity(rows: DataFrame, key: str = "city", start: str = "active_from",
                  out: str = "active_to", bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Set ``out`` to the key's smallest ``start`` strictly greater than the
    row's own, NULL for the latest. Rows without a key keep NULL."""
    base = rows.drop(out) if out in rows.columns else rows
    return next_greater_time(base, [key], start, out, bucket_micros)


def with_current_flag(rows: DataFrame, key: str = "city", ts: str = "timestamp",
                      out: str = "active_flag") -> DataFrame:
    """Flag exactly one row per key TRUE: greatest ``ts``, ties to the greater
    id. Other keyed rows are FALSE; rows without a key stay NULL.

    The winner per key comes from a partial aggregate and is matched back on
    the unique id, so no task ever holds a whole busy city.
    """
    winners = (rows.where(F.col(key).isNotNull())
               .groupBy(key).agg(F.max_by("id", F.struct(ts, "id")).alias("_winner")))
    base = rows.drop(out) if out in rows.columns else rows
    marked = base.join(winners.select(F.col("_winner").alias("id"), F.lit(True).alias("_current")),
                       "id", "left")
    flag = F.when(F.col(key).isNotNull(), F.coalesce(F.col("_current"), F.lit(False)))
    return marked.withColumn(out, flag).drop("_current")


def end_and_flag_changes(states: DataFrame, steps: list[int], all_cities: bool = False,
                         bucket_micros: int = 24 * HOUR_MICROS) -> DataFrame:
    """The rows whose end or flag each of ``steps`` (rising) sets or alters.

    ``states`` hold the keys of valid rows with ``part``, ``withdrawn`` and, for each ``step`` that altered
    a row, its values since; rows that a step adds have that step. The latest values count, withdrawn rows
    are left out. A city is repaired from the first step that adds a row to it, with ``all_cities`` from the first of all.
    Keys are shuffled once, by city and day; a city's days then pass on one row each.
    """
    day = F.coalesce(F.floor(F.unix_micros("active_from") / F.lit(bucket_micros)), F.lit(-2**62))
    moved = states.withColumns({"_b": day, "id": packed_id()}).repartition("city", "_b").withColumn("id", unpacked_id("id"))
    rows = (moved.groupBy("city", "_b", "id", "part").agg(
        F.max("timestamp").alias("timestamp"), F.max("active_from").alias("active_from"), F.min("step").alias("_first_step"),
        F.max_by(F.struct("active_to", "active_flag", "withdrawn"), "step").alias("_last")).where(~F.col("_last.withdrawn")))
    # What is known after each step.
    known = lambda value: [F.when(F.col("_first_step") <= s, value) for s in steps]
    each = range(len(steps))
    later = (Window.partitionBy("city", "_b").orderBy(F.unix_micros("active_from").desc())
             .rangeBetween(Window.unboundedPreceding, -1))
    city = Window.partitionBy("city")
    later_days = city.orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    added = F.when(F.col("_first_step") >= steps[0], F.col("_first_step"))
    days = (rows.groupBy("city", "_b").agg(
                F.min(F.lit(steps[0]) if all_cities else added).alias("_added"),
                *[F.min(v).alias(f"_first{i}") for i, v in enumerate(known(F.col("active_from")))],
                *[F.max(v).alias(f"_newest{i}") for i, v in enumerate(known(F.struct("timestamp", "id", "_b")))])
            .select("city", "_b", F.min("_added").over(city).alias("_since"),
                    F.array(*[F.min(f"_first{i}").over(later_days) for i in each]).alias("_later_first"),
                    F.array(*[F.max(f"_newest{i}").over(city) for i in each]).alias("_newest"))
            .where(F.col("_since").isNotNull())
            .withColumn("_current", F.transform("_newest", lambda n: F.when(n["_b"] == F.col("_b"), n["id"]))).drop("_newest"))
    # End and flag of each row after each step; ``_after-1`` is as stored.
    next_in_day = {f"_next{i}": F.min(v).over(later) for i, v in enumerate(known(F.col("active_from")))}
    after = {f"_after{i}": F.struct(
        F.when(F.col("active_from").isNotNull(), F.coalesce(f"_next{i}", F.get("_later_first", F.lit(i)))).alias("to"),
        F.coalesce(F.get("_current", F.lit(i)) == F.col("id"), F.lit(False)).alias("flag")) for i in each}
    stored = F.struct(F.col("_last.active_to").alias("to"), F.col("_last.active_flag").alias("flag"))
    states_after = rows.withColumns(next_in_day).join(days, ["city", "_b"]).withColumns({"_after-1": stored} | after)

    def change(i: int) -> Column:
        now, before, added = F.col(f"_after{i}"), F.col(f"_after{i - 1}"), F.col("_first_step") == steps[i]
        # Before its city's first addition a row is as stored.
        before = F.when(F.col("_since") == steps[i], F.col("_after-1")).otherwise(before)
        present = (F.col("_since") <= steps[i]) & (F.col("_first_step") <= steps[i])
        return F.when(present & (added | ~now.eqNullSafe(before)), F.struct(
            now["to"].alias("active_to"), now["flag"].alias("active_flag"),
            F.coalesce(F.when(added, F.col("_after-1")["flag"]).otherwise(before["flag"]), F.lit(False)).alias("was_current"),
            F.when(added, "insert").otherwise("update").alias("change"), F.lit(steps[i]).cast("long").alias("step")))

    return states_after.select("id", "city", "timestamp", "active_from", "part", F.explode(F.array_compact(F.array(*map(change, each)))).alias("_c")).select(
        "id", "city", "timestamp", "active_from", "_c.active_to", "_c.active_flag", F.lit(False).alias("withdrawn"),
        "_c.was_current", "_c.change", "_c.step", "part")


def from_station(history: DataFrame, station: str, since: str | dt.datetime) -> DataFrame:
    """Valid history rows measured at or after ``since`` whose payload names ``station``
    (compared exactly, after trimming)."""
    late = history.where(F.col("city").isNotNull() & (F.col("timestamp") >= F.lit(to_timestamp_utc(since))))
    readable = parse_readings(late.select("id", "raw_xml")).where("reject_reason is distinct from 'malformed_xml'")
    named = readable.where(F.col("station") == station)
    return history.join(named.select("id"), "id", "left_semi")


def rebuild_history(rows: DataFrame) -> DataFrame:
    """The whole history from a set of history rows (one per payload),
    ignoring any stored intervals and flags."""
    keyed = rows.where(F.col("city").isNotNull()).withColumn("active_from", F.col("timestamp"))
    rejects = rows.where(F.col("city").isNull()).select(
        "id", "raw_xml", *[F.lit(None).cast(t).alias(c) for c, t in (
            ("city", "string"), ("timestamp", "timestamp"), ("celsius", "double"),
            ("fahrenheit", "double"), ("active_from", "timestamp"), ("active_to", "timestamp"),
            ("active_flag", "boolean"))])
    # Only keys go through the ordering; texts and values are joined back once.
    repaired = with_current_flag(with_validity(keyed.select("id", "city", "timestamp", "active_from")))
    values = keyed.drop("active_to", "active_flag")
    return history_select(values.join(repaired.select("id", "active_to", "active_flag"), "id")).unionByName(rejects)


def candidate_rows(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Stored valid rows together with new valid rows; new rows start at
    their timestamp, stored rows keep their stored start. ``_is_new`` marks
    the new ones."""
    old = stored.where(F.col("city").isNotNull()).select(
        "id", "city", "timestamp", "active_from", F.lit(False).alias("_is_new"))
    fresh = new.where(F.col("city").isNotNull()).select(
        "id", "city", "timestamp", F.col("timestamp").alias("active_from"), F.lit(True).alias("_is_new"))
    return old.unionByName(fresh)


def previous_reading_time(stored: DataFrame, new: DataFrame) -> DataFrame:
    """For each new valid row, the city's greatest time strictly before its
    own among stored and new valid rows."""
    cands = candidate_rows(stored, new)
    return (previous_smaller_time(cands, ["city"], "timestamp", "previous_time")
            .where(F.col("_is_new")).select("id", "city", "timestamp", "previous_time"))


def validity_intervals(stored: DataFrame, new: DataFrame) -> DataFrame:
    cands = candidate_rows(stored, new)
    return with_validity(cands).select("id", "city", "active_from", "active_to")


def current_flag(stored: DataFrame, new: DataFrame) -> DataFrame:
    cands = candidate_rows(stored, new)
    return with_current_flag(cands).select("id", "city", "timestamp", "active_flag")


def consistency_problems(history: DataFrame) -> DataFrame:
    """Per city and problem, the number of offending valid rows:
    ``several_current``, ``no_current``, ``wrong_current``,
    ``wrong_interval``, ``start_mismatch``. Reads only; changes nothing."""
    valid = history.where(F.col("city").isNotNull())
    expected = with_validity(valid.select("id", "city", "active_from"), out="_expected_to")
    checked = (valid.join(expected.select("id", "_expected_to"), "id", "left")
               .withColumn("_bad_interval", ~F.col("active_to").eqNullSafe(F.col("_expected_to")))
               .withColumn("_bad_start", ~F.col("active_from").eqNullSafe(F.col("timestamp"))))
    per_city = checked.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("active_flag"), 1)).alias("n_current"),
        F.max(F.when(F.col("active_flag"), F.col("id"))).alias("current_id"),
        F.max_by("id", F.struct("timestamp", "id")).alias("newest_id"),
        F.count(F.when(F.col("_bad_interval"), 1)).alias("bad_interval"),
        F.count(F.when(F.col("_bad_start"), 1)).alias("bad_start"),
    )
    def problem(cond, name: str, rows):
        return F.when(cond, F.struct(F.lit(name).alias("problem"), rows.cast("long").alias("rows")))

    problems = F.array(
        problem(F.col("n_current") > 1, "several_current", F.col("n_current")),
        problem(F.col("n_current") == 0, "no_current", F.col("n")),
        problem((F.col("n_current") == 1) & (F.col("current_id") != F.col("newest_id")),
                "wrong_current", F.lit(1)),
        problem(F.col("bad_interval") > 0, "wrong_interval", F.col("bad_interval")),
        problem(F.col("bad_start") > 0, "start_mismatch", F.col("bad_start")),
    )
    return (per_city.select("city", F.explode(F.array_compact(problems)).alias("p"))
            .select("city", F.col("p.problem").alias("problem"), F.col("p.rows").alias("rows")))


def point_in_time(history: DataFrame, at: str | dt.datetime) -> DataFrame:
    """Per city, the reading valid at ``at``: started at or before it and
    ending after it (or open); shared starts go to the greater id."""
    moment = F.lit(to_timestamp_utc(at))
    live = history.where(F.col("city").isNotNull() & (F.col("active_from") <= moment)
                         & (F.col("active_to").isNull() | (F.col("active_to") > moment)))
    return latest_by_key(live, ["city"], ["active_from", "id"],
                         ["timestamp", "celsius", "fahrenheit", "id"])


def interval_durations(history: DataFrame) -> DataFrame:
    """Per city: closed intervals, their mean and longest length in seconds."""
    seconds = (F.unix_micros("active_to") - F.unix_micros("active_from")) / F.lit(1_000_000.0)
    closed = history.where(F.col("city").isNotNull() & F.col("active_to").isNotNull())
    return closed.groupBy("city").agg(
        F.count(F.lit(1)).alias("intervals"), F.avg(seconds).alias("avg_seconds"),
        F.max(seconds).alias("max_seconds"))


def late_interval_splits(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Per city with new valid rows: how many land before the city's newest
    stored reading (and so split a stored interval) and how many tie a
    stored reading's time."""
    old = stored.where(F.col("city").isNotNull())
    fresh = new.where(F.col("city").isNotNull()).select("id", "city", "timestamp")
    newest = old.groupBy("city").agg(F.max("timestamp").alias("_stored_max"))
    stored_times = old.select("city", "timestamp").distinct().withColumn("_tie", F.lit(True))
    marked = (salted_join(fresh, newest, ["city"], "left", salt_by=["id"])
              .join(stored_times, ["city", "timestamp"], "left"))
    return marked.groupBy("city").agg(
        F.count(F.lit(1)).alias("new_rows"),
        F.count(F.when(F.col("timestamp") < F.col("_stored_max"), 1)).alias("splits"),
        F.count(F.when(F.col("_tie"), 1)).alias("ties_with_stored"))


# The consistency check stated in DuckDB SQL over ``reading_history``.
HISTORY_CONSISTENCY_CHECK_SQL = """
WITH v AS (SELECT * FROM reading_history WHERE city IS NOT NULL),
nxt AS (
  SELECT a.id, (SELECT min(b.active_from) FROM v b
                WHERE b.city = a.city AND b.active_from > a.active_from) AS expected_to
  FROM v a
),
per_city AS (
  SELECT v.city, count(*) AS n,
         count(*) FILTER (WHERE active_flag) AS n_current,
         max(CASE WHEN active_flag THEN v.id END) AS current_id,
         arg_max(v.id, (v.timestamp IS NOT NULL, v.timestamp, v.id)) AS newest_id,
         count(*) FILTER (WHERE active_to IS DISTINCT FROM expected_to) AS bad_interval,
         count(*) FILTER (WHERE active_from IS DISTINCT FROM v.timestamp) AS bad_start
  FROM v JOIN nxt ON nxt.id = v.id GROUP BY v.city
)
SELECT city, 'several_current' AS problem, n_current AS rows FROM per_city WHERE n_current > 1
UNION ALL SELECT city, 'no_current', n FROM per_city WHERE n_current = 0
UNION ALL SELECT city, 'wrong_current', 1 FROM per_city WHERE n_current = 1 AND current_id <> newest_id
UNION ALL SELECT city, 'wrong_interval', bad_interval FROM per_city WHERE bad_interval > 0
UNION ALL SELECT city, 'start_mismatch', bad_start FROM per_city WHERE bad_start > 0
"""
