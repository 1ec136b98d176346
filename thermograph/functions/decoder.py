"""Station message decoding rules, written once as Spark SQL expressions.

A message is one XML document. Only direct children of the root element
count, so fields nested in a wrapper element are not found. Text is trimmed
and entities are decoded. For ``city`` and ``measured_at_ts`` the last
occurrence wins. Temperatures are the ``value`` children of every
``temperature`` child, each tagged ``unit="celsius"`` or
``unit="fahrenheit"``; per unit the last value wins.

The first broken rule names the reject reason, in this order:

=====================  ====================================================
``malformed_xml``      NULL, empty, not well-formed, or carries a DTD
``bad_unit``           a value's unit is missing or not exactly one of the two
``bad_number``         a value's text is not a finite decimal number
``bad_timestamp``      the time is not a real ``yyyy-MM-ddTHH:mm:ss``
``missing_city``       no non-blank city
``missing_timestamp``  no time element
``missing_temperature``  no temperature value
``unit_mismatch``      both units given and ``f`` outside ``[c*1.8+31, c*1.8+33]``
=====================  ====================================================

A valid reading keeps the given units as sent and derives a missing one,
rounded half away from zero to two decimals. Text after the root element is
accepted. DTDs are never resolved.

The rules are SQL text so that the DataFrame operators and the SQL function
``parse_reading`` share one definition. Each builder takes the SQL reference
of the parsed struct (and of the payload) and returns an expression.
"""

from __future__ import annotations

from thermograph.functions.names import normalize_name_sql
from thermograph.functions.times import parse_event_time_sql

# Shape of a decoded message: repeatable root children as arrays, leaves as
# text, and the raw text of a document that is not well-formed.
XML_SCHEMA = (
    "city ARRAY<STRING>, measured_at_ts ARRAY<STRING>, "
    "temperature ARRAY<STRUCT<value: ARRAY<STRUCT<_VALUE: STRING, _unit: STRING>>>>, "
    "station ARRAY<STRING>, _corrupt_record STRING"
)

VALUE_TYPE = "ARRAY<STRUCT<_VALUE: STRING, _unit: STRING>>"

# The two accepted unit names, matched case-sensitively.
UNITS = ("celsius", "fahrenheit")

# A finite decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Rounding scale of a derived unit.
DERIVED_SCALE = 2

# Accepted distance of Fahrenheit from c*1.8+32, both ends included.
UNIT_TOLERANCE_F = 1.0

REJECT_REASONS = (
    "malformed_xml", "bad_unit", "bad_number", "bad_timestamp", "missing_city",
    "missing_timestamp", "missing_temperature", "unit_mismatch",
)

READING_TYPE = "STRUCT<city: STRING, timestamp: TIMESTAMP, celsius: DOUBLE, fahrenheit: DOUBLE>"


_FIELDS = (
    ("city", "ARRAY<STRING>"),
    ("measured_at_ts", "ARRAY<STRING>"),
    ("temperature", "ARRAY<STRUCT<value: ARRAY<STRUCT<_VALUE: STRING, _unit: STRING>>>>"),
)


def xml_schema(record_path: tuple[str, ...] = ()) -> str:
    """``XML_SCHEMA`` with the reading fields nested under the elements of
    ``record_path`` (outermost first)."""
    if not record_path:
        return XML_SCHEMA
    inner = ", ".join(f"{n}: {t}" for n, t in _FIELDS)
    for element in reversed(record_path[1:]):
        inner = f"{element}: STRUCT<{inner}>"
    return f"{record_path[0]} STRUCT<{inner}>, station ARRAY<STRING>, _corrupt_record STRING"


# A document type declaration before the root element.
_DTD = r"(?s)^\\s*(?:(?:<\\?.*?\\?>|<!--.*?-->)\\s*)*<!DOCTYPE"
# A well-formed comment, or a CDATA section, which is kept.
_COMMENT = r"(?s)(<!\\[CDATA\\[.*?\\]\\]>)|<!--(?:[^-]++|-(?!-))*+-->"
_NAMES = "city|measured_at_ts|temperature|value|station"
_OTHER_CASE = rf"(</?)(?!(?:{_NAMES})[\\s/>])((?i:{_NAMES})[\\s/>])"
_OTHER_UNIT = r"(<[^<>]*\\s)(?!unit\\s*=)((?i:unit)\\s*=)"
# Whatever these two match holds this, which one quick search finds. Few payloads do.
_MAYBE_OTHER = rf"{_OTHER_CASE}|\\s(?!unit\\s*=)(?i:unit)\\s*="


def exact_xml_sql(raw: str) -> str:
    """The payload as ``from_xml`` must see it to read it exactly.

    Its parser ends a text at a comment and matches names in any case: comments
    are taken out, and names that differ from a known one only in case get a prefix.
    """
    bare = f"CASE WHEN instr({raw}, '<!--') > 0 THEN regexp_replace({raw}, '{_COMMENT}', '$1') ELSE {raw} END"
    named = f"regexp_replace({bare}, '{_OTHER_CASE}', '$1x-$2')"
    return f"CASE WHEN {bare} RLIKE '{_MAYBE_OTHER}' THEN regexp_replace({named}, '{_OTHER_UNIT}', '$1x-$2') ELSE {bare} END"


def parse_xml_sql(raw: str, record_path: tuple[str, ...] = ()) -> str:
    """Decode the payload text ``raw`` into the struct of ``xml_schema``."""
    return f"from_xml({exact_xml_sql(raw)}, '{xml_schema(record_path)}', map('mode', 'PERMISSIVE'))"


def station_sql(x: str) -> str:
    """Text of the last ``station`` child of the root of the parsed struct, trimmed; NULL if none."""
    return f"trim(BOTH ' \\t\\n\\r' FROM try_element_at({x}.station, -1))"


def fields_ref(x: str, record_path: tuple[str, ...] = ()) -> str:
    """SQL reference of the struct holding the reading fields."""
    return ".".join([x, *record_path])


def _unit_ok(v: str) -> str:
    return f"coalesce({v}._unit IN ('celsius', 'fahrenheit'), false)"


def _is_number(text: str) -> str:
    return f"coalesce({text} RLIKE '{DECIMAL_PATTERN}', false)"


def malformed_sql(x: str, raw: str) -> str:
    return (f"({raw} IS NULL OR {x} IS NULL OR {x}._corrupt_record IS NOT NULL "
            f"OR (instr({raw}, '<!DOCTYPE') > 0 AND {raw} RLIKE '{_DTD}'))")


def values_sql(x: str) -> str:
    """All unit-tagged values of the temperature children, in document order.

    Empty ``<temperature/>`` elements contribute nothing."""
    return (f"coalesce(flatten(filter(transform({x}.temperature, t -> t.value), "
            f"a -> a IS NOT NULL)), CAST(array() AS {VALUE_TYPE}))")


def bad_unit_sql(vals: str) -> str:
    return f"exists({vals}, v -> NOT {_unit_ok('v')})"


def bad_number_sql(vals: str) -> str:
    return f"exists({vals}, v -> {_unit_ok('v')} AND NOT {_is_number('v._VALUE')})"


def unit_value_sql(vals: str, unit: str) -> str:
    """Number of the last value with ``unit``; NULL if absent or not a number."""
    last = f"try_element_at(filter({vals}, v -> v._unit = '{unit}'), -1)._VALUE"
    return f"CASE WHEN {_is_number(last)} THEN CAST({last} AS DOUBLE) END"


def last_text_sql(x: str, field: str) -> str:
    return f"try_element_at({x}.{field}, -1)"


def has_field_sql(x: str, field: str) -> str:
    return f"coalesce(size({x}.{field}) > 0, false)"


def units_agree_sql(c: str, f: str) -> str:
    lo, hi = 32 - UNIT_TOLERANCE_F, 32 + UNIT_TOLERANCE_F
    return f"({f} BETWEEN {c} * 1.8 + {lo} AND {c} * 1.8 + {hi})"


def reject_reason_sql(*, malformed: str, bad_unit: str, bad_number: str,
                      has_ts: str, ts: str, city_text: str, n_values: str,
                      c: str, f: str) -> str:
    """The first broken rule, or NULL for a valid reading."""
    return (
        f"CASE WHEN {malformed} THEN 'malformed_xml' "
        f"WHEN {bad_unit} THEN 'bad_unit' "
        f"WHEN {bad_number} THEN 'bad_number' "
        f"WHEN {has_ts} AND {ts} IS NULL THEN 'bad_timestamp' "
        f"WHEN coalesce(trim({city_text}) = '', true) THEN 'missing_city' "
        f"WHEN NOT {has_ts} THEN 'missing_timestamp' "
        f"WHEN {n_values} = 0 THEN 'missing_temperature' "
        f"WHEN {c} IS NOT NULL AND {f} IS NOT NULL AND NOT {units_agree_sql(c, f)} "
        f"THEN 'unit_mismatch' END")


def celsius_out_sql(c: str, f: str) -> str:
    return f"coalesce({c}, round(({f} - 32) / 1.8, {DERIVED_SCALE}))"


def fahrenheit_out_sql(c: str, f: str) -> str:
    return f"coalesce({f}, round({c} * 1.8 + 32, {DERIVED_SCALE}))"


def city_out_sql(city_text: str) -> str:
    return normalize_name_sql(city_text)


def parse_reading_sql(raw: str) -> str:
    """One expression from payload text to the reading struct, or NULL for a
    reject. The document is parsed once and bound to a name."""
    x = "doc"
    vals = values_sql(x)
    c = unit_value_sql(vals, "celsius")
    f = unit_value_sql(vals, "fahrenheit")
    ts_text = last_text_sql(x, "measured_at_ts")
    ts = parse_event_time_sql(ts_text)
    city_text = last_text_sql(x, "city")
    reason = reject_reason_sql(
        malformed=malformed_sql(x, raw), bad_unit=bad_unit_sql(vals),
        bad_number=bad_number_sql(vals), has_ts=has_field_sql(x, "measured_at_ts"),
        ts=ts, city_text=city_text, n_values=f"size({vals})", c=c, f=f)
    reading = (f"CASE WHEN ({reason}) IS NULL THEN named_struct("
               f"'city', {city_out_sql(city_text)}, 'timestamp', {ts}, "
               f"'celsius', {celsius_out_sql(c, f)}, 'fahrenheit', {fahrenheit_out_sql(c, f)}) END")
    return f"transform(array({parse_xml_sql(raw)}), {x} -> {reading})[0]"


def register_parse_reading(spark, name: str = "parse_reading") -> None:
    """Register ``name(raw_xml STRING)`` as a session SQL function returning
    the reading struct, or NULL for a reject. Usable in batch and streaming
    SQL; deterministic; never fails the query."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(raw_xml STRING) "
        f"RETURNS {READING_TYPE} RETURN {parse_reading_sql('raw_xml')}")
