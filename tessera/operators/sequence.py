"""Global positions without a single-partition window.

A running total over a whole table ordered by one key is computed in two
levels.  Range bounds for ``buckets`` ranges come from ``approxQuantile`` (at
most ``buckets - 1`` numbers on the driver), so a row's bucket is a function
of its key alone.  Each bucket computes its own running total in parallel, and
only the per-bucket totals (one row per bucket, a bounded table) are
prefix-summed and broadcast back as offsets.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def range_buckets(df: DataFrame, order_col: str, buckets: int) -> DataFrame:
    """Adds ``_bucket``: the index of the key range ``order_col`` falls in.

    Buckets are non-decreasing in the key, hold roughly equal row counts, and
    do not depend on partitioning or on which task computes them.
    """
    probs = [i / buckets for i in range(1, buckets)]
    bounds = sorted(set(df.approxQuantile(order_col, probs, 1.0 / (4 * buckets)))) if probs else []
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    splits = [float("-inf"), *[float(b) for b in bounds], float("inf")]
    keyed = df.withColumn("_key", F.col(order_col).cast("double"))
    return (
        Bucketizer(splits=splits, inputCol="_key", outputCol="_bucket", handleInvalid="keep")
        .transform(keyed)
        .withColumn("_bucket", F.col("_bucket").cast("int"))
        .drop("_key")
    )


def exclusive_running_total(df: DataFrame, order_col: str, size: Column, out_col: str,
                            buckets: int | None = None) -> DataFrame:
    """Adds ``out_col`` = sum of ``size`` over all rows whose ``order_col`` is smaller.

    ``order_col`` must be unique and not null.  The result does not depend on
    partitioning.
    """
    spark = df.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = range_buckets(df.withColumn("_size", size.cast("bigint")), order_col, n)
    earlier = Window.partitionBy("_bucket").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    within = ranged.withColumn("_before", F.coalesce(F.sum("_size").over(earlier), F.lit(0)))
    totals = ranged.groupBy("_bucket").agg(F.sum("_size").alias("_total"))
    # At most ``n`` rows: one per bucket.
    ranges = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_bucket", F.coalesce(F.sum("_total").over(ranges), F.lit(0)).alias("_offset"))
    return (
        within.join(F.broadcast(offsets), "_bucket")
        .withColumn(out_col, (F.col("_offset") + F.col("_before")).cast("bigint"))
        .drop("_size", "_bucket", "_before", "_offset")
    )
