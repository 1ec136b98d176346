"""Decoding and validating station messages.

``parse_readings`` is the core operator: it keeps every message row and adds
the reading fields or a reject reason. The other operators here are views of
the same decoding (its intermediate fields) or of its valid rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermograph.functions import decoder as D
from thermograph.functions.names import normalize_name
from thermograph.functions.times import hour_start, parse_event_time_sql, recency_cutoff

# Intermediate decoding columns added by ``decode_fields``.
_X = "_d_x"
_MALFORMED = "_d_malformed"
_VALUES = "_d_values"
_CITY_TEXT = "_d_city_text"
_TS_TEXT = "_d_ts_text"
_HAS_TS = "_d_has_ts"
_TS = "_d_ts"
_C = "_d_c"
_F = "_d_f"
_BAD_UNIT = "_d_bad_unit"
_BAD_NUMBER = "_d_bad_number"
_REASON = "_d_reason"
_STATION = "_d_station"

DECODE_COLUMNS = (_X, _MALFORMED, _VALUES, _CITY_TEXT, _TS_TEXT, _HAS_TS, _TS, _C, _F,
                  _BAD_UNIT, _BAD_NUMBER, _REASON, _STATION)

READING_COLUMNS = ("city", "timestamp", "celsius", "fahrenheit")


def payload_id(payload: Column | str = "raw_xml") -> Column:
    """Lower-case hex MD5 of the payload's UTF-8 bytes: the history key."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.md5(c)


def packed_id(id: Column | str = "id") -> Column:
    """A history key in as few bytes as it takes to send it between tasks: 16 for an MD5,
    more than that for any other text."""
    c = F.col(id) if isinstance(id, str) else id
    return F.when(c.rlike("^[0-9a-f]{32}\\z"), F.unhex(c)).otherwise(F.concat(c.cast("binary"), F.lit(bytes(17))))


def unpacked_id(packed: Column | str) -> Column:
    """The history key that ``packed_id`` has packed."""
    c = F.col(packed) if isinstance(packed, str) else packed
    return F.when(F.length(c) == 16, F.lower(F.hex(c))).otherwise(c.substr(F.lit(1), F.length(c) - 17).cast("string"))


def decode_fields(df: DataFrame, payload_col: str = "raw_xml",
                  record_path: tuple[str, ...] = ()) -> DataFrame:
    """Add the intermediate decoding fields of each payload.

    The reading fields are the children of the root element, or of the
    element reached through ``record_path`` (element names below the root).
    The XML is parsed once per row. The parse sits behind a generator so
    that later filters on its fields cannot be pushed below it and copy it.
    """
    parsed = df.select(
        "*", F.explode(F.array(F.expr(D.parse_xml_sql(payload_col, record_path)))).alias(_X))
    fields = D.fields_ref(_X, record_path)
    step = parsed.select(
        "*",
        F.expr(D.malformed_sql(_X, payload_col)).alias(_MALFORMED),
        F.expr(D.values_sql(fields)).alias(_VALUES),
        F.expr(D.last_text_sql(fields, "city")).alias(_CITY_TEXT),
        F.expr(D.last_text_sql(fields, "measured_at_ts")).alias(_TS_TEXT),
        F.expr(D.has_field_sql(fields, "measured_at_ts")).alias(_HAS_TS),
        F.expr(D.station_sql(_X)).alias(_STATION),
    )
    step = step.select(
        "*",
        F.expr(parse_event_time_sql(_TS_TEXT)).alias(_TS),
        F.expr(D.unit_value_sql(_VALUES, "celsius")).alias(_C),
        F.expr(D.unit_value_sql(_VALUES, "fahrenheit")).alias(_F),
        F.expr(D.bad_unit_sql(_VALUES)).alias(_BAD_UNIT),
        F.expr(D.bad_number_sql(_VALUES)).alias(_BAD_NUMBER),
    )
    decoded = step.select(
        "*",
        F.expr(D.reject_reason_sql(
            malformed=_MALFORMED, bad_unit=_BAD_UNIT, bad_number=_BAD_NUMBER, has_ts=_HAS_TS,
            ts=_TS, city_text=_CITY_TEXT, n_values=f"size({_VALUES})", c=_C, f=_F,
        )).alias(_REASON),
    )
    # A second generator pins the computed fields: a later filter on the
    # reason or a reading field reads them instead of re-deriving the rules.
    fields = [c for c in decoded.columns if c not in df.columns]
    return decoded.select(*df.columns, F.inline(F.array(F.struct(*fields))))


def _drop_decode(df: DataFrame) -> DataFrame:
    return df.drop(*DECODE_COLUMNS)


def _reading_columns(valid: Column) -> list[Column]:
    return [
        F.when(valid, F.expr(D.city_out_sql(_CITY_TEXT))).alias("city"),
        F.when(valid, F.col(_TS)).alias("timestamp"),
        F.when(valid, F.expr(D.celsius_out_sql(_C, _F))).alias("celsius"),
        F.when(valid, F.expr(D.fahrenheit_out_sql(_C, _F))).alias("fahrenheit"),
    ]


def parse_readings(df: DataFrame, payload_col: str = "raw_xml",
                   record_path: tuple[str, ...] = ()) -> DataFrame:
    """Keep every row and add ``city``, ``timestamp``, ``celsius``,
    ``fahrenheit``, ``reject_reason`` and the ``station`` that the payload names.
    Rejects keep their row with NULL reading fields. ``record_path`` names wrapper elements that hold the
    fields (none by default: the root's own children)."""
    decoded = decode_fields(df, payload_col, record_path)
    valid = F.col(_REASON).isNull()
    out = decoded.select("*", *_reading_columns(valid), F.col(_REASON).alias("reject_reason"),
                         F.col(_STATION).alias("station"))
    return _drop_decode(out)


def valid_arrivals(parsed: DataFrame) -> DataFrame:
    """``valid_readings`` with a row for each delivery: for results that repeats
    don't change, which can do without removing them."""
    return (parsed.where(F.col("reject_reason").isNull())
            .select(payload_id("raw_xml").alias("id"), *READING_COLUMNS))


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Valid rows of ``parse_readings``, one per distinct payload:
    ``id, city, timestamp, celsius, fahrenheit``. No time filter.

    Repeats of a payload decode identically, so the rows are deduplicated
    whole after the payload text is dropped: a hash aggregate whose partial
    step collapses copies before the shuffle.
    """
    return valid_arrivals(parsed).distinct()


def station_readings(parsed: DataFrame) -> DataFrame:
    """``valid_readings`` with the ``station`` that the payload names, trimmed."""
    return (parsed.where(F.col("reject_reason").isNull())
            .select(payload_id("raw_xml").alias("id"), *READING_COLUMNS, "station")
            .distinct())


def recent_readings(valid: DataFrame, as_of: str | dt.datetime | None = None,
                    ts_col: str = "timestamp") -> DataFrame:
    """Readings strictly after midnight UTC three calendar days before
    ``as_of`` (default: now). No upper bound."""
    return valid.where(F.col(ts_col) > recency_cutoff(as_of))


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Rows per non-NULL reject reason, every arrival counted."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .groupBy("reject_reason").agg(F.count(F.lit(1)).alias("messages")))


def hourly_reject_rate(parsed: DataFrame, ts_col: str = "broker_ts") -> DataFrame:
    """Per arrival hour: messages, rejected and their ratio."""
    return (parsed.groupBy(hour_start(ts_col).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count("reject_reason").alias("rejected"))
            .withColumn("reject_rate", F.col("rejected") / F.col("messages")))


def reject_rate_by_city(messages: DataFrame, payload_col: str = "raw_xml") -> DataFrame:
    """Per normalized city and outcome (reject reason or ``valid``), the
    number of messages, over well-formed payloads that name a city."""
    decoded = decode_fields(messages, payload_col)
    named = decoded.where(~F.col(_MALFORMED)
                          & F.coalesce(F.trim(F.col(_CITY_TEXT)) != "", F.lit(False)))
    return (named.groupBy(F.expr(D.city_out_sql(_CITY_TEXT)).alias("city"),
                          F.coalesce(F.col(_REASON), F.lit("valid")).alias("outcome"))
            .agg(F.count(F.lit(1)).alias("messages")))


def extract_units(messages: DataFrame, payload_col: str = "raw_xml",
                  key_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Unit-tagged values pivoted to Celsius and Fahrenheit, with flags for
    bad units and non-numbers, for well-formed payloads with at least one
    temperature value."""
    decoded = decode_fields(messages, payload_col)
    return (decoded.where(~F.col(_MALFORMED) & (F.size(_VALUES) > 0))
            .select(*key_cols, F.col(_C).alias("celsius"), F.col(_F).alias("fahrenheit"),
                    F.col(_BAD_UNIT).alias("bad_unit"), F.col(_BAD_NUMBER).alias("bad_number")))


def parse_event_time(messages: DataFrame, payload_col: str = "raw_xml",
                     key_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Measurement time text and its parsed value, for well-formed payloads
    with a time element."""
    decoded = decode_fields(messages, payload_col)
    return (decoded.where(~F.col(_MALFORMED) & F.col(_HAS_TS))
            .select(*key_cols, F.coalesce(F.trim(F.col(_TS_TEXT)), F.lit("")).alias("measured_at_text"),
                    F.col(_TS).alias("measured_at")))


def units_agree(messages: DataFrame, payload_col: str = "raw_xml",
                key_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """For payloads that give both units and are valid or rejected only for
    disagreeing units: whether ``c*1.8+31 <= f <= c*1.8+33``."""
    decoded = decode_fields(messages, payload_col)
    both = decoded.where((F.col(_REASON).isNull() | (F.col(_REASON) == "unit_mismatch"))
                         & F.col(_C).isNotNull() & F.col(_F).isNotNull())
    return both.select(*key_cols, F.col(_C).alias("celsius"), F.col(_F).alias("fahrenheit"),
                       F.expr(D.units_agree_sql(_C, _F)).alias("agree"))


def fill_missing_unit(messages: DataFrame, payload_col: str = "raw_xml",
                      key_cols: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """For valid payloads that give exactly one unit: which one, the given
    value as sent and the other derived and rounded."""
    decoded = decode_fields(messages, payload_col)
    one = decoded.where(F.col(_REASON).isNull()
                        & (F.col(_C).isNull() != F.col(_F).isNull()))
    return one.select(
        *key_cols,
        F.when(F.col(_C).isNotNull(), "celsius").otherwise("fahrenheit").alias("given_unit"),
        F.expr(D.celsius_out_sql(_C, _F)).alias("celsius"),
        F.expr(D.fahrenheit_out_sql(_C, _F)).alias("fahrenheit"))


def city_name_normalization(messages: DataFrame, payload_col: str = "raw_xml") -> DataFrame:
    """Every exact spelling of a city in valid messages, its normal form and
    how many messages used it (repeats included)."""
    decoded = decode_fields(messages, payload_col)
    valid = decoded.where(F.col(_REASON).isNull())
    counts = valid.groupBy(F.col(_CITY_TEXT).alias("raw_city")).agg(
        F.count(F.lit(1)).alias("messages"))
    return counts.select("raw_city", normalize_name("raw_city").alias("city"), "messages")


def rejected_messages(parsed: DataFrame) -> DataFrame:
    """Rejected rows with their reason, every arrival kept."""
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("msg_id", "broker_ts", "raw_xml", "reject_reason"))
