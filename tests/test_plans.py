"""Physical plan shape: one XML parse per row, no Python evaluation, filters
and column pruning reaching the scan, windows always keyed."""

import re

from pyspark.sql import functions as F

from thermograph.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_single_parse_and_no_python(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = jobs.valid_readings(spark, folder).where(F.col("celsius") > 0).where(F.col("city") != "X")
    text = plan_text(df)
    assert text.count("from_xml") == 1
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    df = jobs.messages(spark, folder).where(F.col("kafka_partition") == 3).select("msg_id", "kafka_offset")
    text = plan_text(df)
    read_schema = re.search(r"ReadSchema: struct<([^>]*)>", text).group(1)
    assert "value" not in read_schema
    assert "PushedFilters: [IsNotNull(kafka_partition), EqualTo(kafka_partition,3)]" in text


def test_windows_are_keyed(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in (jobs.validity_intervals(spark, folder), jobs.out_of_order_arrivals(spark, folder),
               jobs.daily_hottest_top_k(spark, folder), jobs.population_change_log(spark, folder)):
        text = plan_text(df)
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\]", text):
            assert m.group(1).strip(), "window without partition key"
