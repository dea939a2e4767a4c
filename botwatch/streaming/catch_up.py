"""Catching up after a stop: store a consumer group's pending records, then commit.

Stored records lie in one partition per (topic, partition, offset resumed
from).  A run that stopped between write and commit resumes at the same
offset, so the next run replaces what it wrote and stores no record twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch import schemas
from botwatch.functions.times import tick_of
from botwatch.operators import feed

SPAN = ["topic", "kafka_partition", "resumed_from"]
_STORED_SPAN = "kafka_offset bigint, topic string, kafka_partition int, resumed_from bigint"


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """The log of offset commits."""
    return spark.read.schema(schemas.CONSUMER_OFFSETS).parquet(path)


def store(rows: DataFrame, path: str) -> None:
    """Write pending rows, replacing what an uncommitted run wrote for the same offsets."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*SPAN).parquet(path))


def store_events(records: DataFrame, commits: DataFrame, group_id: str, events_path: str,
                 quarantine_path: str) -> None:
    """Parse a group's pending records: events go to the store, rejects to quarantine."""
    keep = [*feed.POSITION, "kafka_ts", "resumed_from"]
    p = feed.parsed(feed.pending(records, commits, group_id), "value", keep)
    store(feed.accepted(p, keep).withColumn("event_key", F.xxhash64(*feed.POSITION))
          .withColumn("batch_id", tick_of("kafka_ts")), events_path)
    store(feed.rejected(p, keep), quarantine_path)


def commit(spark: SparkSession, commits_path: str, group_id: str,
           stores: dict[str, str]) -> DataFrame:
    """Commit the positions after the last stored records; call it after the writes.

    ``stores`` maps a column name to the path of a store.  Returns, per
    partition the group had committed: resumed_from, the records in each
    store since then, and committed_offset.
    """
    last = (read_commits(spark, commits_path).where(F.col("group_id") == group_id)
            .groupBy("topic", "kafka_partition")
            .agg(F.max_by("committed_offset", F.struct("committed_at", "committed_offset"))
                 .alias("resumed_from"), F.max("committed_at").alias("_before")))
    done = None
    for name, path in stores.items():
        rows = spark.read.schema(_STORED_SPAN).parquet(path).withColumn("_store", F.lit(name))
        done = rows if done is None else done.unionByName(rows)
    counts = done.groupBy(*SPAN).agg(
        (F.max("kafka_offset") + 1).alias("_next"),
        *[F.count_if(F.col("_store") == name).alias(name) for name in stores])
    # Kept as it is now: the commits read above grow below.
    report = last.join(counts, SPAN, "left").select(
        *SPAN, *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in stores],
        F.coalesce("_next", "resumed_from").alias("committed_offset"), "_before").checkpoint()
    later = F.greatest(F.current_timestamp(), F.col("_before") + F.expr("INTERVAL 1 MICROSECOND"))
    (report.where("committed_offset > resumed_from")
     .select(F.lit(group_id).alias("group_id"), "topic", "kafka_partition", "committed_offset",
             later.alias("committed_at"))
     .write.mode("append").parquet(commits_path))
    return report.drop("_before")
