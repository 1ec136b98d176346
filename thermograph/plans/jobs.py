"""Named jobs over the tables in one folder.

Every job takes ``(spark, tables_dir)`` plus optional parameters and returns
a DataFrame; nothing is collected. Jobs that must leave a table behind (the
history, quarantines) write it under the session's shared checkpoint folder
and return the table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermograph.functions.decoder import register_parse_reading
from thermograph.functions.times import utc_date
from thermograph.operators import approx, climate, feed, history, latest, models, periods, population, readings
from thermograph.plans import defaults
from thermograph.session import new_work_dir
from thermograph.sources import (
    MESSAGES, POPULATION_FILES, READING_HISTORY, decode_messages, parse_population_files,
    read_table, write_quarantine,
)
from thermograph.sources.tables import spread_for_cpu
from thermograph.sources.history_store import HistoryStore, MergeStats

Moment = str | dt.datetime


# Inputs ---------------------------------------------------------------------

def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MESSAGES)


def keyed_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded messages that keep their record key."""
    msgs = spread_for_cpu(messages(spark, tables_dir))
    return readings.parse_readings(msgs.select(
        "msg_id", "broker_ts", "msg_key", F.expr("make_valid_utf8(CAST(value AS STRING))").alias("raw_xml")))


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads as text, spread over all cores for decoding."""
    return decode_messages(spread_for_cpu(messages(spark, tables_dir)))


def parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.parse_readings(decoded(spark, tables_dir))


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.valid_readings(parsed(spark, tables_dir))


def arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.valid_arrivals(parsed(spark, tables_dir))


def written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the shared checkpoint folder and read
    it back: for inputs that feed several branches of one job, so the
    expensive decode upstream runs once, and the optimizer sees real sizes."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def valid_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, valid(spark, tables_dir), "valid-readings")


def populations_ingested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_population_files(read_table(spark, tables_dir, POPULATION_FILES))


def populations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_population(populations_ingested(spark, tables_dir))


def stored_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, READING_HISTORY).select(*history.HISTORY_COLUMNS)


def history_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct payload as a history row, before intervals are set."""
    return history.to_history_rows(parsed(spark, tables_dir))


def new_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows of payloads not yet in the stored history."""
    return history.new_payloads(history_rows(spark, tables_dir), stored_history(spark, tables_dir))


# Decoding -------------------------------------------------------------------

def message_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with their position and the payload as text."""
    return decoded(spark, tables_dir)


def parse_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its reading or reject reason."""
    return parsed(spark, tables_dir).select(
        "msg_id", "raw_xml", "city", "timestamp", "celsius", "fahrenheit", "reject_reason")


def parse_readings_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The decoder through its SQL function ``parse_reading``."""
    register_parse_reading(spark)
    return decoded(spark, tables_dir).selectExpr("msg_id", "parse_reading(raw_xml) AS reading")


def reject_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.reject_reason_counts(parsed(spark, tables_dir))


def hourly_reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.hourly_reject_rate(parsed(spark, tables_dir))


def reject_rate_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.reject_rate_by_city(decoded(spark, tables_dir))


def extract_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.extract_units(decoded(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.parse_event_time(decoded(spark, tables_dir))


def units_agree(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.units_agree(decoded(spark, tables_dir))


def fill_missing_unit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.fill_missing_unit(decoded(spark, tables_dir))


def city_name_normalization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return readings.city_name_normalization(decoded(spark, tables_dir))


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid(spark, tables_dir)


def recent_readings(spark: SparkSession, tables_dir: str,
                    as_of: Moment | None = defaults.REPORT_AS_OF) -> DataFrame:
    return readings.recent_readings(valid(spark, tables_dir), as_of)


def rejected_message_quarantine(spark: SparkSession, tables_dir: str,
                                target: str | None = None) -> DataFrame:
    """Write every rejected message to a quarantine table partitioned by
    reason and return it read back."""
    target = target or new_work_dir(spark, "quarantine")
    write_quarantine(readings.rejected_messages(parsed(spark, tables_dir)), target)
    return spark.read.schema("msg_id LONG, broker_ts TIMESTAMP, raw_xml STRING, reject_reason STRING").parquet(target)


# Feed health ----------------------------------------------------------------

def arrival_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.arrival_lateness_profile(parsed(spark, tables_dir))


def out_of_order_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.out_of_order_arrivals(written(
        spark, parsed(spark, tables_dir).select("msg_id", "city", "timestamp", "reject_reason"), "arrival-order"))


def partition_offset_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.partition_offset_audit(messages(spark, tables_dir))


def station_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station key: messages, rejects, reject share, cities, last arrival."""
    return feed.station_feed_health(keyed_parsed(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feed.duplicate_payloads(read_table(spark, tables_dir, MESSAGES), stored_history(spark, tables_dir))


# Climate --------------------------------------------------------------------

def city_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.city_daily_temperature(valid(spark, tables_dir))


def heating_degree_days(spark: SparkSession, tables_dir: str, base: float = 18.0) -> DataFrame:
    return population.heating_degree_days(city_daily_temperature(spark, tables_dir), populations(spark, tables_dir), base)


def station_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.station_bias(readings.station_readings(parsed(spark, tables_dir)), populations(spark, tables_dir))


def city_hourly_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.city_hourly_profile(valid(spark, tables_dir))


def temperature_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.temperature_spells(city_daily_temperature(spark, tables_dir))


def hourly_temperature_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return periods.hourly_series(valid(spark, tables_dir))


def country_climate_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weeks and months of every country, from a written table of daily summaries."""
    stations = readings.station_readings(parsed(spark, tables_dir))
    daily = written(spark, periods.daily_summaries(stations, populations(spark, tables_dir)), "daily-summaries")
    return periods.climate_periods(daily)


def temperature_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.temperature_outliers(valid_written(spark, tables_dir))


def daily_hottest_top_k(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return climate.daily_hottest(valid(spark, tables_dir), k)


def reading_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return climate.reading_gaps(written(
        spark, arrivals(spark, tables_dir).select("city", "timestamp").distinct(), "reading-times"))


def latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest.latest_reading(arrivals(spark, tables_dir))


def silent_cities(spark: SparkSession, tables_dir: str,
                  as_of: Moment | None = defaults.REPORT_AS_OF) -> DataFrame:
    return climate.silent_cities(arrivals(spark, tables_dir), as_of)


def approx_distinct_cities_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_distinct_cities_daily(arrivals(spark, tables_dir))


def approx_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_temperature_quantiles(valid(spark, tables_dir))


def approx_lateness_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_lateness_quantiles(parsed(spark, tables_dir))


def temperature_forecast(spark: SparkSession, tables_dir: str,
                         train_end: Moment = defaults.FORECAST_TRAIN_END,
                         end: Moment = defaults.FORECAST_END) -> DataFrame:
    return models.temperature_forecast(valid_written(spark, tables_dir), train_end, end)


def city_climate_clusters(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    return models.city_climate_clusters(valid_written(spark, tables_dir), k)


def reading_anomaly_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.reading_anomaly_scores(valid_written(spark, tables_dir))


# Populations ----------------------------------------------------------------

def population_files_ingest(spark: SparkSession, tables_dir: str,
                            quarantine: str | None = None) -> DataFrame:
    """Parse every landed file; write unusable ones with their reason to a
    quarantine table."""
    ingested = populations_ingested(spark, tables_dir)
    target = quarantine or new_work_dir(spark, "population-quarantine")
    write_quarantine(ingested.where(F.col("reject_reason").isNotNull()), target)
    return ingested.select("file_name", "modified_at", "city", "country", "population_M",
                           "updated_at_ts", "reject_reason")


def latest_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return populations(spark, tables_dir)


def population_coverage_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.population_coverage_by_country(populations(spark, tables_dir))


def city_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.city_name_collisions(populations(spark, tables_dir))


def stale_population_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.stale_population_files(populations_ingested(spark, tables_dir))


def population_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.population_feed_health(populations_ingested(spark, tables_dir))


def population_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.population_change_log(populations_ingested(spark, tables_dir))


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid reading with the current country and population of its
    city name (two rows for a name in two countries, NULLs for none)."""
    return latest.enrich(valid(spark, tables_dir), populations(spark, tables_dir)).select(
        "id", "city", "timestamp", "celsius", "fahrenheit", "country", "population")


def live_report(spark: SparkSession, tables_dir: str,
                as_of: Moment | None = defaults.REPORT_AS_OF) -> DataFrame:
    return latest.live_report(arrivals(spark, tables_dir), populations(spark, tables_dir), as_of)


def cities_without_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.cities_without_population(valid(spark, tables_dir), populations(spark, tables_dir))


def country_daily_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.country_daily_temperature(enrich_readings(spark, tables_dir))


def country_report_summary(spark: SparkSession, tables_dir: str,
                           as_of: Moment | None = defaults.REPORT_AS_OF) -> DataFrame:
    return population.country_report_summary(live_report(spark, tables_dir, as_of))


def population_as_of_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    return population.population_as_of_reading(valid_written(spark, tables_dir),
                                               populations_ingested(spark, tables_dir))


# History --------------------------------------------------------------------

def touched_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.touched_history(stored_history(spark, tables_dir), new_payloads(spark, tables_dir))


def previous_reading_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.previous_reading_time(stored_history(spark, tables_dir), new_payloads(spark, tables_dir))


def validity_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.validity_intervals(stored_history(spark, tables_dir), new_payloads(spark, tables_dir))


def current_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.current_flag(stored_history(spark, tables_dir), new_payloads(spark, tables_dir))


def late_interval_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.late_interval_splits(stored_history(spark, tables_dir), new_payloads(spark, tables_dir))


def history_merge(spark: SparkSession, tables_dir: str, target: str | None = None,
                  buckets: int = defaults.HISTORY_BUCKETS) -> DataFrame:
    """Start a history table from the stored history, merge all messages as
    one batch, and return the written table."""
    store = HistoryStore(spark, target or new_work_dir(spark, "history"), buckets)
    store.create(stored_history(spark, tables_dir))
    store.merge(history.delivered_rows(parsed(spark, tables_dir)), batch_id=0)
    return store.read()


def all_payload_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every payload ever received (stored history and messages), parsed
    afresh, one history row per distinct text, written once because the
    rebuild reads it in several branches."""
    stored_payloads = spread_for_cpu(stored_history(spark, tables_dir)).select("raw_xml")
    arrived = decoded(spark, tables_dir).select("raw_xml")
    rows = history.to_history_rows(readings.parse_readings(stored_payloads.unionByName(arrived)))
    return written(spark, rows, "payload-rows")


def history_rebuild(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the whole history from every payload, write it, and return
    the written table."""
    target = target or new_work_dir(spark, "history-rebuild")
    history.rebuild_history(all_payload_rows(spark, tables_dir)).write.parquet(target)
    return spark.read.parquet(target).select(*history.HISTORY_COLUMNS)


def history_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.consistency_problems(stored_history(spark, tables_dir))


def history_point_in_time(spark: SparkSession, tables_dir: str,
                          at: Moment = defaults.POINT_IN_TIME) -> DataFrame:
    return history.point_in_time(history_rebuild(spark, tables_dir), at)


def interval_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.interval_durations(history_rebuild(spark, tables_dir))


def current_temperature_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of the merged history, one per city, with country and
    population."""
    merged = history_merge(spark, tables_dir)
    current = latest.latest_by_key(merged.where(F.col("active_flag")), ["city"], ["timestamp", "id"],
                                   ["timestamp", "celsius", "fahrenheit", "id"])
    pops = populations(spark, tables_dir).select(F.col("city_p").alias("city"), "country", "population")
    return current.join(pops, "city", "left")


def history_withdraw_station(spark: SparkSession, tables_dir: str, station: str = defaults.FAULTY_STATION,
                             since: Moment = defaults.FAULTY_SINCE, target: str | None = None) -> DataFrame:
    """Take the readings of a faulty station back from the stored history, write the
    repaired table and return it."""
    store = HistoryStore(spark, target or new_work_dir(spark, "history-withdrawn"), defaults.HISTORY_BUCKETS)
    store.create(stored_history(spark, tables_dir))
    store.withdraw(history.from_station(store.read(), station, since), f"withdraw-{station}")
    return store.read()


def merge_by_day(spark: SparkSession, tables_dir: str, store: HistoryStore) -> list[tuple]:
    """Merge the messages day by day (UTC date of arrival) into the stored history, a
    version each. Returns a row per day: date, messages, new rows, touched cities, current
    rows and all rows."""
    store.create(stored_history(spark, tables_dir))
    day = utc_date("broker_ts").alias("day")
    totals = store.read().agg(F.count(F.when(F.col("active_flag"), 1)).alias("current"),
                              F.count(F.lit(1)).alias("rows")).first()
    current_rows, table_rows = totals["current"], totals["rows"]
    arrived = history.to_history_rows(parsed(spark, tables_dir).withColumn("day", day), "day")
    merged = store.merge_each(arrived.withColumn("batch", F.col("day").cast("string")))
    steps = []
    # One row per calendar day.
    for date, count in sorted(messages(spark, tables_dir).groupBy(day).count().collect()):
        stats = merged.get(str(date), MergeStats(0, 0, 0))
        # Every touched city ends with exactly one current row.
        current_rows += stats.touched_cities - stats.current_before
        table_rows += stats.new_rows
        steps.append((date, count, stats.new_rows, stats.touched_cities, current_rows, table_rows))
    return steps


def history_batch_sequence(spark: SparkSession, tables_dir: str, target: str | None = None,
                           buckets: int = defaults.HISTORY_BUCKETS) -> DataFrame:
    """How the history table grows as the messages are merged day by day."""
    store = HistoryStore(spark, target or new_work_dir(spark, "history-by-day"), buckets)
    return spark.createDataFrame(
        merge_by_day(spark, tables_dir, store), "batch_date DATE, messages BIGINT, new_rows BIGINT, touched_cities BIGINT, "
               "current_rows BIGINT, table_rows BIGINT")


def history_change_feed(spark: SparkSession, tables_dir: str, target: str | None = None,
                        buckets: int = defaults.HISTORY_BUCKETS) -> DataFrame:
    """The rows that each day's merge added to the history table or changed in it."""
    store = HistoryStore(spark, target or new_work_dir(spark, "history-feed"), buckets)
    merge_by_day(spark, tables_dir, store)
    return store.changes().withColumn("batch", F.to_date("batch")).withColumnRenamed("batch", "batch_date")
