"""Independent statements of some jobs' results as DuckDB SQL over the same
Parquet tables (registered as views under their table names). Each statement
lives beside the operator it states; tests compare the Spark jobs with them.
Jobs that decode XML have none: DuckDB has no XML reader."""

from thermograph.operators.feed import DUPLICATE_PAYLOADS_SQL, PARTITION_OFFSET_AUDIT_SQL
from thermograph.operators.history import HISTORY_CONSISTENCY_CHECK_SQL
from thermograph.operators.population import (
    CITY_NAME_COLLISIONS_SQL, LATEST_POPULATION_SQL, POPULATION_CHANGE_LOG_SQL,
    POPULATION_COVERAGE_BY_COUNTRY_SQL, POPULATION_FILES_INGEST_SQL, STALE_POPULATION_FILES_SQL,
)

ORACLE_SQL: dict[str, str] = {
    "partition_offset_audit": PARTITION_OFFSET_AUDIT_SQL,
    "duplicate_payloads": DUPLICATE_PAYLOADS_SQL,
    "population_files_ingest": POPULATION_FILES_INGEST_SQL,
    "latest_population": LATEST_POPULATION_SQL,
    "population_coverage_by_country": POPULATION_COVERAGE_BY_COUNTRY_SQL,
    "city_name_collisions": CITY_NAME_COLLISIONS_SQL,
    "stale_population_files": STALE_POPULATION_FILES_SQL,
    "population_change_log": POPULATION_CHANGE_LOG_SQL,
    "history_consistency_check": HISTORY_CONSISTENCY_CHECK_SQL,
}
