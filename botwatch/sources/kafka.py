"""The partner topic: a live Kafka reader and the shape of its records.

``read_topic`` needs the Spark Kafka connector on the classpath.  Everything
after it works on Kafka-shaped rows (topic, kafka_partition, kafka_offset,
kafka_ts, msg_key, value), so stored copies of the log and live records go
through the same jobs.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka source rows renamed to the record schema, key and value as text."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
               starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
               stream: bool = True, options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a topic with the source's own options and return records.

    Records that aged out of the topic before they were read fail the query
    instead of being skipped.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON that
    ``starting_offsets_json`` builds.  In a stream the query checkpoint, not
    this option, decides where a restart continues.
    """
    reader = spark.readStream if stream else spark.read
    r = (reader.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("subscribe", topic)
         .option("startingOffsets", starting_offsets)
         .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger is not None and stream:
        r = r.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (options or {}).items():
        r = r.option(k, v)
    return kafka_records(r.load())


def starting_offsets_json(resume: DataFrame, partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` JSON from (topic, kafka_partition, resume_offset) rows.

    The connector wants every partition of a topic named: of the first
    ``partitions`` ones, those without a commit start at their earliest record.

    The table has one row per committed partition, so it is small by
    construction and read on the driver.
    """
    offsets: dict[str, dict[str, int]] = {}
    for r in resume.select("topic", "kafka_partition", "resume_offset").collect():
        offsets.setdefault(r.topic, {})[str(r.kafka_partition)] = int(r.resume_offset)
    for known in offsets.values():
        for p in range(partitions):
            known.setdefault(str(p), -2)
    return json.dumps(offsets)


def read_topic_from_commits(spark: SparkSession, bootstrap_servers: str, topic: str,
                            resume: DataFrame, stream: bool = False, partitions: int = 0,
                            options: dict[str, str] | None = None) -> DataFrame:
    """Read a topic from a consumer group's resume offsets.

    ``resume`` holds (topic, kafka_partition, resume_offset) rows, such as
    ``botwatch.operators.feed.resume_offsets`` returns, and ``partitions`` is
    the topic's number of partitions.  A stream restarted
    from its own checkpoint ignores these offsets and continues where the
    checkpoint says, after the last batch its sink committed.
    """
    return read_topic(spark, bootstrap_servers, topic,
                      starting_offsets=starting_offsets_json(resume.where(F.col("topic") == topic),
                                                              partitions),
                      stream=stream, options=options)
