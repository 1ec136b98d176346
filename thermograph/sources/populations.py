"""Landed population files: one JSON object per file.

Each object carries ``city``, ``country``, ``population_M`` (millions) and
``updated_at_ts`` (ISO local time as text). Files are parsed with a fixed
field list and JSON type checks, never with an inferred schema, so a quoted
number or a numeric city never slips through as the wrong type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Schema of a landed file as read from storage.
LANDED_FILE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

POPULATION_REJECT_REASONS = ("malformed_json", "missing_city", "missing_country")


def read_landed_files(spark: SparkSession, path: str, streaming: bool = True,
                      max_files_per_trigger: int | None = None,
                      glob: str = "*.json") -> DataFrame:
    """Read a folder of landed files, one row per file, as a stream of new
    files or as a batch: ``file_name``, ``modified_at``, ``body``."""
    if streaming:
        reader = spark.readStream.format("text").option("wholetext", True)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = spark.read.format("text").option("wholetext", True)
    df = reader.option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return df.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def _json_type(doc: str, field: str) -> str:
    return f"schema_of_variant(try_variant_get({doc}, '$[0].{field}', 'variant'))"


def _json_string(doc: str, field: str) -> str:
    return (f"CASE WHEN {_json_type(doc, field)} = 'STRING' "
            f"THEN try_variant_get({doc}, '$[0].{field}', 'string') END")


# Read by name, an object may repeat its other fields; a variant allows no field twice.
_FIELDS = "STRUCT<city: VARIANT, country: VARIANT, population_M: VARIANT, updated_at_ts: VARIANT>"
_STRICT = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_population_files(files: DataFrame) -> DataFrame:
    """Parse each file body as one JSON document.

    Adds ``city``, ``country`` and ``updated_at_ts`` (JSON strings as given,
    untrimmed; NULL if absent, null or not a string), ``population_M`` (a JSON
    number as a double; NULL otherwise, a quoted number included) and
    ``reject_reason``: ``malformed_json`` for invalid JSON or a non-object,
    else ``missing_city`` or ``missing_country`` for a NULL or blank name.
    Field names match exactly and other fields are ignored. Of a repeated field the last
    value counts.
    """
    doc = "__doc"
    as_list, as_field = "concat('[', body, ']')", "concat('{\"x\":', body, '}')"
    parsed = files.withColumn(doc, F.expr(
        f"coalesce(try_parse_json({as_list}), to_variant_object(from_json({as_list}, 'ARRAY<{_FIELDS}>', {_STRICT})))"))
    # Parsed as a list and as a field, so that anything after the first value shows; a
    # stray bracket ends only one of them.
    nothing_after = (f"(try_parse_json({as_field}) IS NOT NULL OR "
                     f"from_json(concat('[', {as_field}, ']'), 'ARRAY<STRUCT<x: {_FIELDS}>>', {_STRICT}) IS NOT NULL)")
    is_object = F.expr(f"coalesce(size(try_variant_get({doc}, '$', 'array<variant>')) = 1 "
                       f"AND schema_of_variant({doc}) LIKE 'ARRAY<OBJECT%' AND {nothing_after}, false)")
    number = F.expr(
        f"CASE WHEN {_json_type(doc, 'population_M')} IN ('BIGINT', 'DOUBLE', 'FLOAT') "
        f"OR {_json_type(doc, 'population_M')} LIKE 'DECIMAL%' "
        f"THEN try_variant_get({doc}, '$[0].population_M', 'double') END")
    fields = parsed.select(
        "*",
        is_object.alias("__is_object"),
        F.expr(_json_string(doc, "city")).alias("__city"),
        F.expr(_json_string(doc, "country")).alias("__country"),
        number.alias("__population"),
        F.expr(_json_string(doc, "updated_at_ts")).alias("__updated"),
    )
    def blank(c: str):
        return F.col(c).isNull() | (F.trim(F.regexp_replace(c, r"\s+", " ")) == "")

    reason = (F.when(~F.col("__is_object"), "malformed_json")
              .when(blank("__city"), "missing_city")
              .when(blank("__country"), "missing_country"))

    def keep(c: str):
        return F.when(F.col("__is_object"), F.col(c))

    base = [c for c in files.columns]
    return fields.select(
        *base,
        keep("__city").alias("city"),
        keep("__country").alias("country"),
        keep("__population").alias("population_M"),
        keep("__updated").alias("updated_at_ts"),
        reason.alias("reject_reason"),
    )


def write_quarantine(rejected: DataFrame, path: str, partition_col: str = "reject_reason",
                     mode: str = "overwrite") -> None:
    """Write rejected rows as a Parquet table partitioned by their reason."""
    (rejected.write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
