"""Column-level rules shared by batch jobs, streams and the SQL surface."""

from thermograph.functions.names import normalize_name, normalize_name_sql
from thermograph.functions.times import (
    hour_of_day, hour_start, parse_event_time_sql, recency_cutoff, to_timestamp_utc,
    utc_date,
)

__all__ = [
    "hour_of_day", "hour_start", "normalize_name", "normalize_name_sql",
    "parse_event_time_sql", "recency_cutoff", "to_timestamp_utc", "utc_date",
]
