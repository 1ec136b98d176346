"""Message decoding: rule-by-rule cases and a row-by-row comparison with an
independent Python decoder over whole tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import brute_decoder as B
from thermograph.functions.decoder import register_parse_reading
from thermograph.operators.readings import (
    extract_units, fill_missing_unit, parse_event_time, parse_readings, units_agree,
)
from thermograph.sources import decode_messages, read_table

BASE = ('<reading><city>NEW york</city><measured_at_ts>2024-01-29T18:00:00</measured_at_ts>'
        '<temperature>{t}</temperature></reading>')
C = '<value unit="celsius">{}</value>'
FH = '<value unit="fahrenheit">{}</value>'

# Made-up payloads, one per rule, with the expected outcome.
CASES = [
    (BASE.format(t=C.format("21.5")), ("New York", 21.5, 70.7, None)),
    (BASE.format(t=FH.format("70")), ("New York", 21.11, 70.0, None)),
    (BASE.format(t=C.format("10") + FH.format("49")), ("New York", 10.0, 49.0, None)),
    (BASE.format(t=C.format("10") + FH.format("51")), ("New York", 10.0, 51.0, None)),
    (BASE.format(t=C.format("10") + FH.format("48.99")), (None, None, None, "unit_mismatch")),
    (BASE.format(t=C.format("10") + FH.format("51.01")), (None, None, None, "unit_mismatch")),
    (BASE.format(t=C.format("1") + C.format("2")), ("New York", 2.0, 35.6, None)),
    (BASE.format(t=C.format("warm") + C.format("2")), (None, None, None, "bad_number")),
    (BASE.format(t=C.format("NaN")), (None, None, None, "bad_number")),
    (BASE.format(t=C.format("Infinity")), (None, None, None, "bad_number")),
    (BASE.format(t=C.format("12,5")), (None, None, None, "bad_number")),
    (BASE.format(t=C.format("")), (None, None, None, "bad_number")),
    (BASE.format(t='<value unit="kelvin">3</value>'), (None, None, None, "bad_unit")),
    (BASE.format(t='<value unit="Celsius">3</value>'), (None, None, None, "bad_unit")),
    (BASE.format(t='<value>3</value>'), (None, None, None, "bad_unit")),
    (BASE.format(t=C.format("5")).replace("</reading>", "<wind><value unit=\"knots\">3</value></wind></reading>"),
     ("New York", 5.0, 41.0, None)),
    (BASE.format(t=C.format("5")).replace("</reading>", "<temperature/></reading>"), ("New York", 5.0, 41.0, None)),
    (BASE.format(t=C.format("5")).replace("<city>NEW york</city>", ""), (None, None, None, "missing_city")),
    (BASE.format(t=C.format("5")).replace("<city>NEW york</city>", "<city>  </city>"),
     (None, None, None, "missing_city")),
    (BASE.format(t=C.format("5")).replace("<measured_at_ts>2024-01-29T18:00:00</measured_at_ts>", ""),
     (None, None, None, "missing_timestamp")),
    ('<reading><city>Oslo</city><measured_at_ts>2024-01-29T18:00:00</measured_at_ts></reading>',
     (None, None, None, "missing_temperature")),
    (BASE.format(t=C.format("5")).replace("2024-01-29T18:00:00", "yesterday"), (None, None, None, "bad_timestamp")),
    (BASE.format(t=C.format("5")).replace("2024-01-29T18:00:00", "2024-02-30T18:00:00"),
     (None, None, None, "bad_timestamp")),
    (BASE.format(t=C.format("5")).replace("2024-01-29T18:00:00", "2024-2-09T18:00:00"),
     (None, None, None, "bad_timestamp")),
    (BASE.format(t=C.format("5"))[:-5], (None, None, None, "malformed_xml")),
    ("", (None, None, None, "malformed_xml")),
    (None, (None, None, None, "malformed_xml")),
    ('<!DOCTYPE reading [<!ENTITY town "Oslo">]>' + BASE.format(t=C.format("5")).replace("NEW york", "&town;"),
     (None, None, None, "malformed_xml")),
    (BASE.format(t=C.format("5")) + "<!-- end -->x", ("New York", 5.0, 41.0, None)),
    (BASE.format(t=C.format("2<!-- c -->1.5")), ("New York", 21.5, 70.7, None)),
    (BASE.format(t=C.format("2<!-- a -- b -->1.5")), (None, None, None, "malformed_xml")),
    ("<!-- <!DOCTYPE x> -->" + BASE.format(t=C.format("5")), ("New York", 5.0, 41.0, None)),
    (BASE.format(t=C.format("5")) + "<!DOCTYPE x>", ("New York", 5.0, 41.0, None)),
    (BASE.format(t=C.format("5")).replace("city>", "City>"), (None, None, None, "missing_city")),
    (BASE.format(t=C.format("5")).replace("</city>", "</city><CITY>Rome</CITY>"), ("New York", 5.0, 41.0, None)),
    (BASE.format(t='<VALUE unit="celsius">5</VALUE>'), (None, None, None, "missing_temperature")),
    (BASE.format(t='<value Unit="celsius">5</value>'), (None, None, None, "bad_unit")),
    (BASE.format(t=C.format("5")).replace("NEW york", "  new   YORK "), ("New York", 5.0, 41.0, None)),
    (BASE.format(t=C.format("5")).replace("NEW york", "a&amp;b"), ("A&b", 5.0, 41.0, None)),
    (BASE.format(t=C.format("5")).replace("NEW york", "saint-DENIS o'NEIL øSTER"),
     ("Saint-denis O'neil Øster", 5.0, 41.0, None)),
    ('<reading><payload><city>Oslo</city><measured_at_ts>2024-01-29T18:00:00</measured_at_ts>'
     '<temperature><value unit="celsius">1</value></temperature></payload></reading>',
     (None, None, None, "missing_city")),
]


@pytest.fixture(scope="module")
def cases(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(CASES)], "msg_id BIGINT, raw_xml STRING")
    return {r.msg_id: r for r in parse_readings(df).collect()}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_rule(cases, i):
    payload, (city, c, f, reason) = CASES[i]
    row = cases[i]
    assert row.reject_reason == reason, payload
    assert row.city == city
    if reason is None:
        assert row.celsius == pytest.approx(c) and row.fahrenheit == pytest.approx(f)
        assert row.timestamp is not None
    else:
        assert row.celsius is None and row.fahrenheit is None and row.timestamp is None


def test_time_suffix_and_noon(spark):
    base = BASE.format(t=C.format("5"))
    df = spark.createDataFrame([(1, base.replace("18:00:00", "12:30:00Z")),
                                (2, base.replace("18:00:00", "12:30:00.123"))], "msg_id BIGINT, raw_xml STRING")
    times = {r.msg_id: r.timestamp for r in parse_readings(df).collect()}
    assert times[1] == times[2] == dt.datetime(2024, 1, 29, 12, 30)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_whole_table_matches_python_decoder(spark, data_dir, table):
    df = parse_readings(decode_messages(read_table(spark, f"{data_dir}/{table}", "station_messages")))
    bad = []
    for r in df.select("msg_id", "raw_xml", "city", "timestamp", "celsius", "fahrenheit",
                       "reject_reason").collect():
        city, ts, c, f, reason = B.decode(r.raw_xml)
        got = (r.city, r.timestamp, r.reject_reason)
        if got != (city, ts, reason) or (reason is None and (abs(r.celsius - c) > 1e-9
                                                             or abs(r.fahrenheit - f) > 1e-9)):
            bad.append((r.msg_id, got, (city, ts, reason)))
    assert not bad, bad[:5]


def test_sql_function_matches_operator(spark, data_dir):
    register_parse_reading(spark)
    msgs = decode_messages(read_table(spark, f"{data_dir}/odd", "station_messages"))
    via_sql = msgs.selectExpr("msg_id", "parse_reading(raw_xml) AS reading")
    via_df = parse_readings(msgs).select("msg_id", "reject_reason", "city", "timestamp", "celsius", "fahrenheit")
    joined = via_sql.join(via_df, "msg_id")
    mismatched = joined.where(
        (F.col("reading").isNull() != F.col("reject_reason").isNotNull())
        | (F.col("reading").isNotNull() & ~(
            F.col("reading.city").eqNullSafe(F.col("city"))
            & F.col("reading.timestamp").eqNullSafe(F.col("timestamp"))
            & F.col("reading.celsius").eqNullSafe(F.col("celsius"))
            & F.col("reading.fahrenheit").eqNullSafe(F.col("fahrenheit")))))
    assert joined.count() == msgs.count()
    assert mismatched.count() == 0


def test_unit_views_agree_with_parse(spark, data_dir):
    msgs = decode_messages(read_table(spark, f"{data_dir}/sf0.001", "station_messages"))
    parsed = {r.msg_id: r for r in parse_readings(msgs).collect()}
    for r in units_agree(msgs).collect():
        assert (r.agree is False) == (parsed[r.msg_id].reject_reason == "unit_mismatch")
    for r in fill_missing_unit(msgs).collect():
        p = parsed[r.msg_id]
        assert p.reject_reason is None
        assert (r.celsius, r.fahrenheit) == (p.celsius, p.fahrenheit)
    units = {r.msg_id: r for r in extract_units(msgs).collect()}
    for mid, p in parsed.items():
        if p.reject_reason == "bad_unit":
            assert units[mid].bad_unit
        if p.reject_reason == "bad_number":
            assert units[mid].bad_number and not units[mid].bad_unit
    times = {r.msg_id: r for r in parse_event_time(msgs).collect()}
    for mid, p in parsed.items():
        if p.reject_reason == "bad_timestamp":
            assert times[mid].measured_at is None
        if p.reject_reason is None:
            assert times[mid].measured_at == p.timestamp


def test_record_path_reads_a_wrapper(spark):
    # Made-up payload with the fields inside a wrapper element.
    wrapped = ('<reading><payload><city>oslo</city><measured_at_ts>2024-01-29T18:00:00</measured_at_ts>'
               '<temperature><value unit="celsius">1</value></temperature></payload></reading>')
    df = spark.createDataFrame([(1, wrapped)], "msg_id BIGINT, raw_xml STRING")
    plain = parse_readings(df).first()
    nested = parse_readings(df, record_path=("payload",)).first()
    assert plain.reject_reason == "missing_city"
    assert nested.reject_reason is None and nested.city == "Oslo" and nested.fahrenheit == 33.8
