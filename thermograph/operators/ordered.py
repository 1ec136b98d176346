"""Order-dependent lookups within a key, split so no key lands in one task.

A window partitioned by city alone would sort every row of a busy city in a
single task. These operators cut each key's ordered domain into buckets
(hours of time, ranges of a sequence number), do the fine work per
(key, bucket) and carry values across buckets with a small per-key window
over one row per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000


def _time_bucket(col: str, width_micros: int) -> Column:
    return F.floor(F.unix_micros(F.col(col)) / F.lit(width_micros))


def _present(keys: Sequence[str], col: str) -> Column:
    cond = F.col(col).isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def next_greater_time(df: DataFrame, keys: Sequence[str], col: str, out: str,
                      bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``out``: the smallest ``col`` of the same key strictly greater than
    the row's own, or NULL. Rows sharing a time share the result.

    The input is read once: a range window inside each (key, bucket) finds
    the next time in the bucket, and the per-bucket first times, aggregated
    from the same shuffled rows, carry the answer across buckets.
    """
    keys = list(keys)
    rows = df.withColumn("_b", _time_bucket(col, bucket_micros))
    # Latest first: the frame then only grows, and each row is added once.
    w_in = (Window.partitionBy(*keys, "_b").orderBy(F.unix_micros(F.col(col)).desc())
            .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_next_in", F.min(col).over(w_in))
    firsts = rows.groupBy(*keys, "_b").agg(F.min(col).alias("_first"))
    firsts = firsts.select(
        *keys, "_b", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_b")).alias("_next_first"))
    joined = rows.join(firsts, [*keys, "_b"], "left")
    value = F.when(_present(keys, col), F.coalesce("_next_in", "_next_first"))
    return joined.withColumn(out, value).select(*df.columns, out)


def previous_smaller_time(df: DataFrame, keys: Sequence[str], col: str, out: str,
                          bucket_micros: int = HOUR_MICROS) -> DataFrame:
    """Add ``out``: the greatest ``col`` of the same key strictly smaller than
    the row's own, or NULL. Reads its input once, as ``next_greater_time``."""
    keys = list(keys)
    rows = df.withColumn("_b", _time_bucket(col, bucket_micros))
    w_in = (Window.partitionBy(*keys, "_b").orderBy(F.unix_micros(F.col(col)))
            .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_prev_in", F.max(col).over(w_in))
    lasts = rows.groupBy(*keys, "_b").agg(F.max(col).alias("_last"))
    lasts = lasts.select(
        *keys, "_b", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_b")).alias("_prev_last"))
    joined = rows.join(lasts, [*keys, "_b"], "left")
    value = F.when(_present(keys, col), F.coalesce("_prev_in", "_prev_last"))
    return joined.withColumn(out, value).select(*df.columns, out)


def max_before(df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, out: str,
               bucket_size: int = 1_000_000) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows of the same key with
    a smaller ``order_col`` (a unique integer sequence), or NULL."""
    keys = list(keys)
    b = F.floor(F.col(order_col) / F.lit(bucket_size))
    rows = df.withColumn("_b", b)
    w_in = (Window.partitionBy(*keys, "_b").orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_max_in", F.max(value_col).over(w_in))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max(value_col).alias("_bucket_max"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.max("_bucket_max").over(w_b).alias("_carry"))
    return (rows.join(carry, [*keys, "_b"], "left")
            .withColumn(out, F.greatest("_max_in", "_carry"))
            .drop("_b", "_max_in", "_carry"))


def asof_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], left_ts: str,
                right_ts: str, order: Sequence[str], values: Sequence[str], out: str,
                bucket_micros: int = 24 * HOUR_MICROS) -> DataFrame:
    """Backward as-of lookup.

    Add struct ``out`` to each ``left`` row: ``values`` of the ``right`` row of
    the same keys with ``right_ts <= left_ts`` that is greatest by
    (``right_ts``, ``order``...), or NULL if none. NULL order fields rank
    lowest. Work is split by (keys, time bucket); a per-key window over one row
    per bucket carries the latest earlier match forward.
    """
    keys = list(keys)
    rank = F.struct(F.col(right_ts).alias("_t"), *[F.col(c) for c in order],
                    *[F.col(c).alias(f"_v_{c}") for c in values])
    r = (right.where(F.col(right_ts).isNotNull())
         .select(*keys, F.col(right_ts).alias("_ts"), rank.alias("_r"))
         .withColumn("_b", _time_bucket("_ts", bucket_micros)))
    rank_type = r.schema["_r"].dataType
    l = left.withColumn("_b", _time_bucket(left_ts, bucket_micros))
    left_row = F.struct(*[F.col(c) for c in left.columns])
    # Left rows travel through the union whole, so no row id is needed.
    l_union = l.select(*keys, F.col(left_ts).alias("_ts"), F.lit(None).cast(rank_type).alias("_r"),
                       F.lit(1).alias("_kind"), "_b", left_row.alias("_l"))
    r_union = r.select(*keys, "_ts", "_r", F.lit(0).alias("_kind"), "_b",
                       F.lit(None).cast(l_union.schema["_l"].dataType).alias("_l"))
    # Latest match inside the row's own bucket, at or before its time.
    w_in = (Window.partitionBy(*keys, "_b").orderBy("_ts", "_kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = r_union.unionByName(l_union).withColumn("_within", F.max("_r").over(w_in))
    # Latest match in any earlier bucket of the key, from one row per bucket
    # aggregated out of the same shuffled rows.
    buckets = within.groupBy(*keys, "_b").agg(F.max("_r").alias("_bm"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select(*keys, "_b", F.max("_bm").over(w_b).alias("_carry"))
    joined = within.where(F.col("_kind") == 1).join(carry, [*keys, "_b"], "left")
    best = F.coalesce("_within", "_carry")
    picked = F.when(best.isNotNull(), F.struct(
        best["_t"].alias(right_ts), *[best[f"_v_{c}"].alias(c) for c in values]))
    return joined.select("_l.*", picked.alias(out))


def max_before_time(df: DataFrame, keys: Sequence[str], order_ts: str, value_col: str, out: str,
                    bucket_micros: int = 24 * HOUR_MICROS) -> DataFrame:
    """Add ``out``: the greatest ``value_col`` among rows of the same key whose
    ``order_ts`` is strictly earlier than the row's own (ties excluded)."""
    keys = list(keys)
    rows = df.withColumn("_b", _time_bucket(order_ts, bucket_micros)) \
             .withColumn("_o", F.unix_micros(F.col(order_ts)))
    w_in = (Window.partitionBy(*keys, "_b").orderBy("_o")
            .rangeBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("_max_in", F.max(value_col).over(w_in))
    per_bucket = rows.groupBy(*keys, "_b").agg(F.max(value_col).alias("_bucket_max"))
    w_b = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*keys, "_b", F.max("_bucket_max").over(w_b).alias("_carry"))
    return (rows.join(carry, [*keys, "_b"], "left")
            .withColumn(out, F.greatest("_max_in", "_carry"))
            .drop("_b", "_o", "_max_in", "_carry"))


def previous_row(df: DataFrame, keys: Sequence[str], bucket: Column, order: Sequence[str],
                 values: Sequence[str], prefix: str = "previous_") -> DataFrame:
    """Add ``{prefix}{v}`` for each of ``values``: the value of the row before
    in ``order`` within the same key (NULL for the first). ``order`` must be
    a total order within the key; ``bucket`` must be non-decreasing in it."""
    keys = list(keys)
    rows = df.withColumn("_b", bucket)
    w_in = Window.partitionBy(*keys, "_b").orderBy(*order)
    rows = rows.select("*", *[F.lag(v).over(w_in).alias(f"_lag_{v}") for v in values],
                       (F.row_number().over(w_in) == 1).alias("_first_in_bucket"))
    lasts = rows.groupBy(*keys, "_b").agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*order)).alias("_last"))
    lasts = lasts.select(*keys, "_b", F.lag("_last").over(
        Window.partitionBy(*keys).orderBy("_b")).alias("_carry"))
    joined = rows.join(lasts, [*keys, "_b"], "left")
    return joined.select(
        *[c for c in df.columns],
        *[F.when(F.col("_first_in_bucket"), F.col("_carry")[v]).otherwise(F.col(f"_lag_{v}"))
          .alias(f"{prefix}{v}") for v in values])
