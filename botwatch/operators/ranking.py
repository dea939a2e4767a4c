"""Ranks over whole DataFrames and top-k per group.

A global rank must not gather every row in one task.  ``global_rank``
range-partitions the rows by the sort order once, keeps them with their
partition number in the shared checkpoint folder, numbers each partition
locally, and adds the row counts of the partitions before it, which is a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.session import shared_dir


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in ``order``; the order must be total to be deterministic."""
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries are sampled anew by every plan that partitions: both uses below must read one result.
    shared_dir(spark)
    ranged = (df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint())
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_offset"))
    # One row per partition: a bounded table, safe to broadcast.
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_part", "_local", "_offset"))


def top_k_per_group(df: DataFrame, group: Sequence[str | Column], order: Sequence[Column],
                    k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order``, numbered from 1.

    ``row_number() <= k`` lets Spark put a partial per-group limit before the
    shuffle, so each group's task receives at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)
