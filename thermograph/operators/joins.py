"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SALT = "_salt"


def salted_join(fact: DataFrame, dim: DataFrame, on: Sequence[str], how: str = "left",
                salt_by: Sequence[str] = (), buckets: int = 16) -> DataFrame:
    """Equi-join a large table to one with few rows per key.

    Each fact row gets a deterministic salt from a hash of ``salt_by`` (so a
    retried task computes the same salt), and every dimension row is copied
    once per salt value. A hot key is then spread over ``buckets`` reduce
    tasks instead of one; the dimension side grows by ``buckets``. Adaptive
    execution still turns the join into a broadcast when the copied dimension
    turns out small at run time. Inner and left joins only.
    """
    if how not in ("inner", "left", "left_outer"):
        raise ValueError(f"salted_join supports inner and left joins, not {how}")
    if buckets <= 1 or not salt_by:
        return fact.join(dim, list(on), how)
    salted_fact = fact.withColumn(
        _SALT, F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(buckets)).cast("int"))
    salted_dim = dim.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_fact.join(salted_dim, [*on, _SALT], how).drop(_SALT)


def with_key_stats(df: DataFrame, keys: Sequence[str], value: str, salt_by: Sequence[str],
                   buckets: int = 16, prefix: str = "_") -> DataFrame:
    """Add the mean and population standard deviation of ``value`` over each
    key group to every row.

    Rows are shuffled once by (key, salt). Partial sums per (key, salt) come
    from that same shuffle, are folded into per-key totals (one row per key)
    and joined back per salt, so the input is read once and a large group is
    spread over ``buckets`` tasks.
    """
    keys = list(keys)
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.lit(buckets)).cast("int")
    rows = df.withColumn(_SALT, salt).repartition(*[F.col(k) for k in keys], F.col(_SALT))
    partial = rows.groupBy(*keys, _SALT).agg(
        F.count(value).alias("_n"), F.sum(value).alias("_s"),
        F.sum(F.col(value) * F.col(value)).alias("_ss"))
    totals = partial.groupBy(*keys).agg(F.sum("_n").alias("_n"), F.sum("_s").alias("_s"),
                                        F.sum("_ss").alias("_ss"))
    mean = F.col("_s") / F.col("_n")
    var = F.greatest(F.col("_ss") / F.col("_n") - mean * mean, F.lit(0.0))
    stats = totals.select(*keys, mean.alias(f"{prefix}mean"), F.sqrt(var).alias(f"{prefix}std"))
    per_salt = stats.withColumn(_SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return rows.join(per_salt, [*keys, _SALT], "left").drop(_SALT)
