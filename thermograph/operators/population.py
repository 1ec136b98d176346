"""Population table views and population lookups for readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermograph.functions.times import parse_event_time_sql
from thermograph.functions.times import utc_date
from thermograph.operators.latest import usable_populations
from thermograph.operators.ordered import asof_latest, max_before_time, previous_row


def population_coverage_by_country(latest: DataFrame) -> DataFrame:
    """Per country: cities, cities with a known population, and their sum
    (NULL when none is known)."""
    return latest.groupBy("country").agg(
        F.count(F.lit(1)).alias("cities"), F.count("population").alias("cities_with_population"),
        F.sum("population").alias("total_population"))


def city_name_collisions(latest: DataFrame) -> DataFrame:
    """Normalized city names that occur in two or more countries, with the
    sorted list of those countries. The set per name is bounded by the
    number of countries."""
    return (latest.groupBy("city_p").agg(F.sort_array(F.collect_set("country")).alias("countries"))
            .withColumn("n_countries", F.size("countries").cast("int"))
            .where(F.col("n_countries") >= 2))


def stale_population_files(ingested: DataFrame) -> DataFrame:
    """Per (country, city): files, and files that landed after a file with a
    strictly newer update had already landed (such files never win)."""
    usable = usable_populations(ingested).where(F.col("updated_at_ts").isNotNull())
    marked = max_before_time(usable, ["country", "city_p"], "modified_at", "updated_at_ts",
                             "_newer_landed_before")
    return marked.groupBy("country", "city_p").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(F.col("_newer_landed_before") > F.col("updated_at_ts"), 1)).alias("stale"))


def population_change_log(ingested: DataFrame) -> DataFrame:
    """Each distinct update per (country, city) in time order (ties by
    population) with the previous population and the change."""
    usable = (usable_populations(ingested)
              .where(F.col("updated_at_ts").isNotNull() & F.col("population_M").isNotNull())
              .select("country", "city_p", "updated_at_ts", F.col("population_M").alias("population"))
              .distinct())
    # Months of the ISO text: a non-decreasing bucket of the time order.
    month = F.substring("updated_at_ts", 1, 7)
    with_prev = previous_row(usable, ["country", "city_p"], month, ["updated_at_ts", "population"],
                             ["population"])
    return with_prev.withColumn("change", F.col("population") - F.col("previous_population"))


def population_as_of_reading(valid: DataFrame, ingested: DataFrame) -> DataFrame:
    """Each valid reading with, per country that has an update for its city
    at or before the reading's time, the population of the latest such
    update (ties to the greater population, NULL lowest); one row with NULL
    country if there is none. Updates dated after the reading never apply."""
    updates = (usable_populations(ingested)
               .withColumn("population_updated_at", F.expr(parse_event_time_sql("updated_at_ts")))
               .where(F.col("population_updated_at").isNotNull())
               .select(F.col("city_p").alias("city"), "country", "population_updated_at",
                       F.col("population_M").alias("population")))
    # What was current in all countries of a city after each of its updates; a reading then
    # needs one lookup, and one that finds nothing keeps its row.
    moments = updates.select("city", F.col("population_updated_at").alias("_moment")).distinct()
    current = asof_latest(moments.join(updates.select("city", "country").distinct(), "city"), updates, ["city", "country"],
                          "_moment", "population_updated_at", ["population"], ["population"], "_m").where(F.col("_m").isNotNull())
    figures = current.groupBy("city", "_moment").agg(F.collect_list(
        F.struct("country", "_m.population", "_m.population_updated_at")).alias("figures"))
    found = asof_latest(valid.select("id", "city", "timestamp"), figures, ["city"], "timestamp", "_moment", [], ["figures"], "_m")
    return (found.select("id", "city", "timestamp", F.explode_outer("_m.figures").alias("_f"))
            .select("id", "city", "timestamp", "_f.country", "_f.population", "_f.population_updated_at"))


def country_daily_temperature(enriched: DataFrame) -> DataFrame:
    """Per country and UTC date over readings matched to a country:
    readings, distinct cities and mean Celsius."""
    known = enriched.where(F.col("country").isNotNull())
    return known.groupBy("country", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.count_distinct("city").alias("cities"),
        F.avg("celsius").alias("avg_celsius"))


def country_report_summary(report: DataFrame) -> DataFrame:
    """Per country in the live report: cities, Celsius mean and range, and
    the total known population (NULL when none is known)."""
    known = report.where(F.col("country").isNotNull())
    return known.groupBy("country").agg(
        F.count(F.lit(1)).alias("cities"), F.avg("celsius").alias("avg_celsius"),
        F.min("celsius").alias("min_celsius"), F.max("celsius").alias("max_celsius"),
        F.sum("population").alias("total_population"))


def cities_without_population(valid: DataFrame, latest: DataFrame) -> DataFrame:
    """Cities with valid readings but no population row. Readings are
    aggregated per city before the lookup, so the join sees one row per
    city on each side."""
    per_city = valid.groupBy("city").agg(
        F.count(F.lit(1)).alias("readings"), F.min("timestamp").alias("first_reading"),
        F.max("timestamp").alias("last_reading"))
    return per_city.join(latest.select(F.col("city_p").alias("city")), "city", "left_anti")


# Population file parsing stated in DuckDB SQL over ``population_files``:
# the reusable head of the statements below.
_POPULATION_INGEST_CTE = """
WITH valid AS (
  SELECT file_name, modified_at, CASE WHEN json_valid(body) THEN body END AS body
  FROM population_files
), doc AS (
  SELECT file_name, modified_at, body, coalesce(json_type(body) = 'OBJECT', false) AS is_object
  FROM valid
), ingest AS (
  SELECT file_name, modified_at,
    CASE WHEN is_object AND json_type(body, '$.city') = 'VARCHAR'
         THEN json_extract_string(body, '$.city') END AS city,
    CASE WHEN is_object AND json_type(body, '$.country') = 'VARCHAR'
         THEN json_extract_string(body, '$.country') END AS country,
    CASE WHEN is_object AND json_type(body, '$.population_M') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN CAST(json_extract(body, '$.population_M') AS DOUBLE) END AS population_M,
    CASE WHEN is_object AND json_type(body, '$.updated_at_ts') = 'VARCHAR'
         THEN json_extract_string(body, '$.updated_at_ts') END AS updated_at_ts,
    is_object
  FROM doc
), parsed AS (
  SELECT *, CASE WHEN NOT is_object THEN 'malformed_json'
                 WHEN city IS NULL OR trim(city) = '' THEN 'missing_city'
                 WHEN country IS NULL OR trim(country) = '' THEN 'missing_country' END AS reject_reason
  FROM ingest
), usable AS (
  SELECT file_name, modified_at, population_M, updated_at_ts,
    array_to_string(list_transform(string_split(regexp_replace(trim(city), '\\s+', ' ', 'g'), ' '),
                                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS city_p,
    array_to_string(list_transform(string_split(regexp_replace(trim(country), '\\s+', ' ', 'g'), ' '),
                                   lambda w: upper(w[1]) || lower(w[2:])), ' ') AS country
  FROM parsed WHERE reject_reason IS NULL
), latest AS (
  SELECT country, city_p, population_M AS population FROM (
    SELECT *, row_number() OVER (PARTITION BY country, city_p
                                 ORDER BY updated_at_ts DESC NULLS LAST, population_M DESC NULLS LAST) AS rn
    FROM usable) WHERE rn = 1
)
"""

POPULATION_FILES_INGEST_SQL = _POPULATION_INGEST_CTE + """
SELECT file_name, timezone('UTC', modified_at) AS modified_at, city, country, population_M,
       updated_at_ts, reject_reason
FROM parsed
"""

LATEST_POPULATION_SQL = _POPULATION_INGEST_CTE + "SELECT country, city_p, population FROM latest"

POPULATION_COVERAGE_BY_COUNTRY_SQL = _POPULATION_INGEST_CTE + """
SELECT country, count(*) AS cities, count(population) AS cities_with_population,
       sum(population) AS total_population
FROM latest GROUP BY country
"""

CITY_NAME_COLLISIONS_SQL = _POPULATION_INGEST_CTE + """
SELECT city_p, list_sort(list(DISTINCT country)) AS countries,
       CAST(count(DISTINCT country) AS INTEGER) AS n_countries
FROM latest GROUP BY city_p HAVING count(DISTINCT country) >= 2
"""

STALE_POPULATION_FILES_SQL = _POPULATION_INGEST_CTE + """
SELECT a.country, a.city_p, count(*) AS files,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM usable b
         WHERE b.country = a.country AND b.city_p = a.city_p AND b.updated_at_ts IS NOT NULL
           AND b.updated_at_ts > a.updated_at_ts AND b.modified_at < a.modified_at)) AS stale
FROM usable a WHERE a.updated_at_ts IS NOT NULL
GROUP BY a.country, a.city_p
"""

POPULATION_CHANGE_LOG_SQL = _POPULATION_INGEST_CTE + """
SELECT country, city_p, updated_at_ts, population,
       lag(population) OVER w AS previous_population,
       population - lag(population) OVER w AS change
FROM (SELECT DISTINCT country, city_p, updated_at_ts, population_M AS population
      FROM usable WHERE updated_at_ts IS NOT NULL AND population_M IS NOT NULL)
WINDOW w AS (PARTITION BY country, city_p ORDER BY updated_at_ts, population)
"""


def heating_degree_days(daily: DataFrame, latest: DataFrame, base: float = 18.0) -> DataFrame:
    """Per country and day: how far the cities' mean temperatures stay below
    ``base``, weighted by population. ``daily`` has a row per city and day; cities
    without a known population take no part, and warm days count as 0."""
    below = F.lit(base) - F.col("avg_celsius")
    people = latest.where(F.col("population") > 0).select("country", F.col("city_p").alias("city"), "population")
    return (daily.withColumn("_degrees", F.when(below >= 1e-9, below).otherwise(0.0)).join(people, "city")
            .groupBy("country", "day").agg(
                F.count(F.lit(1)).alias("cities"), F.sum("population").alias("population"),
                (F.sum(F.col("_degrees") * F.col("population")) / F.sum("population")).alias("degree_days")))


def population_feed_health(ingested: DataFrame) -> DataFrame:
    """Per landing day: files by usability and reject reason, files that a newer
    update had overtaken, and files that came more than a week after their update."""
    day = utc_date("modified_at").alias("landing_day")
    reason = lambda name: F.count(F.when(F.col("reject_reason") == name, 1)).alias(name)
    files = ingested.groupBy(day).agg(
        F.count(F.lit(1)).alias("files"), F.count(F.when(F.col("reject_reason").isNull(), 1)).alias("usable"),
        *map(reason, ("malformed_json", "missing_city", "missing_country")))
    dated = usable_populations(ingested).where(F.col("updated_at_ts").isNotNull())
    marked = max_before_time(dated, ["country", "city_p"], "modified_at", "updated_at_ts", "_newer")
    waited = F.unix_micros("modified_at") - F.unix_micros(F.expr(parse_event_time_sql("updated_at_ts")))
    late = marked.groupBy(day).agg(
        F.count(F.when(F.col("_newer") > F.col("updated_at_ts"), 1)).alias("stale"),
        F.count(F.when(waited > 7 * 86_400_000_000, 1)).alias("late"))
    return files.join(late, "landing_day", "left").fillna(0, ["stale", "late"])
