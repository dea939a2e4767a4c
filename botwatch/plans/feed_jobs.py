"""Jobs over the partner message log, partner log files and consumer offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch import storage
from botwatch.functions import messages
from botwatch.functions.times import day_of, tick_of
from botwatch.operators import blacklist, corrections, feed, profiles
from botwatch.operators.windows import WINDOW_COLUMNS, windowed_bots
from botwatch.session import run_dir
from botwatch.sources.tables import (consumer_offsets, event_store, partner_feed,
                                     partner_files)
from botwatch.storage import BlacklistLog
from botwatch.streaming import catch_up

# The partner topic the detector subscribes to.
PARTNER_TOPIC = "partner-events"
# The consumer group whose restart position the resume job reports.
RESUME_GROUP = "detector-canary"


def repair_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's value with the connector quoting undone."""
    return feed.repaired(partner_feed(spark, data_dir))


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted record as a typed event."""
    p = feed.parse_feed(partner_feed(spark, data_dir))
    return feed.accepted(p)


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record that cannot be parsed, with its text and the reason."""
    return feed.rejected(feed.parse_feed(partner_feed(spark, data_dir)))


def kafka_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record of the partner topic once, with its value unchanged."""
    return feed.kafka_values(partner_feed(spark, data_dir), PARTNER_TOPIC)


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records delivered more than once."""
    return feed.duplicate_deliveries(partner_feed(spark, data_dir))


def repeated_events_in_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed events sent in more than one record."""
    return feed.repeated_events(partner_feed(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly health of the message log per partition."""
    return feed.feed_quality(partner_feed(spark, data_dir))


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, approximate delay percentiles, to choose the watermark delay."""
    return feed.arrival_delay_quantiles(partner_feed(spark, data_dir))


def late_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, events arriving after the 2-minute watermark delay."""
    return feed.late_event_counts(partner_feed(spark, data_dir), 120)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per consumer group and partition: committed offset, log end and lag."""
    return feed.consumer_lag(consumer_offsets(spark, data_dir), partner_feed(spark, data_dir))


def out_of_order_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offset commits that moved a group's position backwards."""
    return feed.out_of_order_commits(consumer_offsets(spark, data_dir))


def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records the resume group still has to process: written to a sink, then committed."""
    base = run_dir(spark, "resume")
    commits = consumer_offsets(spark, data_dir)
    commits.write.parquet(f"{base}/commits")
    todo = feed.pending(partner_feed(spark, data_dir), commits, RESUME_GROUP)
    catch_up.store(todo, f"{base}/records")
    catch_up.commit(spark, f"{base}/commits", RESUME_GROUP, {"records": f"{base}/records"})
    return spark.read.schema(todo.schema).parquet(f"{base}/records").select(
        *feed.POSITION, "kafka_ts", "value")


def consumer_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the resume group's pending records into the event store, then commit.

    One row per partition: where the group resumed, the records stored and
    rejected, and the new position.
    """
    base = run_dir(spark, "catch-up")
    commits = consumer_offsets(spark, data_dir)
    commits.write.parquet(f"{base}/commits")
    catch_up.store_events(partner_feed(spark, data_dir), commits, RESUME_GROUP,
                          f"{base}/events", f"{base}/quarantine")
    return catch_up.commit(spark, f"{base}/commits", RESUME_GROUP,
                           {"stored": f"{base}/events", "rejected": f"{base}/quarantine"})


def serialize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored event as a compact JSON message."""
    ev = event_store(spark, data_dir)
    return ev.select("event_key", messages.serialize().alias("json"))


def log_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted line of the partner log files as an event, with its position."""
    p = feed.parse_lines(partner_files(spark, data_dir))
    return feed.accepted(p, feed.LINE)


def file_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner file: lines, blanks, accepted, rejects by reason, event time range."""
    return feed.file_quality(partner_files(spark, data_dir))


STORE_COLUMNS = ["topic", "kafka_partition", "kafka_offset", "batch_id", "unix_time",
                 "category", "ip", "type"]


def feed_to_event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the message log into an event store partitioned by arrival minute.

    Rejected records go to a quarantine table with their reason.  Both are
    written with per-batch partition overwrite, so a re-run replaces each
    batch instead of adding to it; the last batch is ingested again here to
    show it.  Messages are parsed once, for all of these writes.  Returns the
    store as read back.
    """
    base = run_dir(spark, "ingest")
    parsed = feed.parse_feed(partner_feed(spark, data_dir), [*feed.POSITION, "kafka_ts"])
    events, rejects = feed.store_rows(storage.stored(parsed, "parsed-feed"))
    storage.append_batches(events, f"{base}/events")
    storage.append_batches(rejects, f"{base}/quarantine")
    last = events.agg(F.max("batch_id")).first()[0]
    if last is not None:
        storage.append_batches(events.where(F.col("batch_id") == last), f"{base}/events")
    return spark.read.schema(events.schema).parquet(f"{base}/events").select(*STORE_COLUMNS)


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give messages quarantined for unknown members a second chance.

    What can be recovered is added to the event store, the rest stays in
    quarantine.  Both are written per arrival day, so a re-run replaces them.
    """
    base = run_dir(spark, "recovery")
    keep = [*feed.POSITION, "kafka_ts"]
    p = feed.parse_feed(partner_feed(spark, data_dir), keep).persist()
    try:
        found = feed.recovered(p, keep).withColumn("batch_id", tick_of("kafka_ts"))
        left = feed.rejected(p, keep).join(found.select(*feed.POSITION), feed.POSITION, "left_anti")
        for _ in range(2):  # the second time is a re-run
            for rows, name in ((found, "events"), (left, "quarantine")):
                storage.append_batches(rows.withColumn("day", day_of("kafka_ts")), f"{base}/{name}", "day")
    finally:
        p.unpersist()
    return spark.read.schema(found.schema).parquet(f"{base}/events").select(
        *feed.POSITION, "unix_time", "category", "ip", "type")


BOT_LOG_COLUMNS = ["ip", "events", "categories", "view_click_ratio", "views", "clicks"]


def detect_in_all_files(spark: SparkSession, data_dir: str, log: BlacklistLog, base: str) -> None:
    """Profile each IP over all partner log files and write the bots to the blacklist log.

    A detection is written when the last file was dropped.  Rejected lines go
    to a quarantine table under ``base`` with file, line and reason.
    """
    lines = partner_files(spark, data_dir)
    p = feed.parse_lines(lines).cache()
    try:
        feed.rejected(p, feed.LINE, "line").write.mode("overwrite").parquet(f"{base}/quarantine")
        bots = profiles.identify_bots(profiles.shortlist(feed.accepted(p, feed.LINE)))
        dropped = lines.agg(F.max(F.unix_micros("dropped_at"))).first()[0]
        at = F.timestamp_micros(F.lit(dropped).cast("bigint"))
        log.write(blacklist.registry_rows(bots.withColumn("detected_at", at)), "file_batch_detection")
    finally:
        p.unpersist()


def file_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch detection over all partner log files, as the blacklist log then holds it."""
    base = run_dir(spark, "file-detect")
    log = BlacklistLog.create(spark, f"{base}/blacklist")
    detect_in_all_files(spark, data_dir, log, base)
    return log.read().select(*BOT_LOG_COLUMNS)


def partner_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partner, the share of its log files' events that lie in a detected bot window.

    Bots are detected over all partners together.  The partner is the second
    part of a file's path; files outside such a folder have none.
    """
    parts = F.split("file_name", "/")
    lines = feed.accepted(feed.parse_lines(partner_files(spark, data_dir)), feed.LINE)
    events = storage.stored(lines.where("unix_time > 0").select(
        F.when(F.size(parts) > 2, F.get(parts, F.lit(1))).alias("partner"), "unix_time", "category",
        "ip", "type"), "partner-events")
    return blacklist.partner_share(events, windowed_bots(events))


def late_event_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the events that came late change in the live detections.

    The corrected detections are written as a new table.
    """
    arrivals = feed.timed_arrivals(partner_feed(spark, data_dir).where(F.col("topic") == PARTNER_TOPIC))
    base = run_dir(spark, "late-correction")
    found = storage.stored(corrections.late_corrections(arrivals), "late-profiles")
    found.where("complete.is_bot").select(
        *WINDOW_COLUMNS, "ip", "complete.*").drop("is_bot").write.parquet(f"{base}/detections")
    return corrections.changes(found)


# Reference SQL (DuckDB, tables as views under their names) for the jobs
# above that need no message parsing.

REPAIR_MESSAGES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset,
       replace(replace(replace(replace(value, '"{', '{'), '}"', '}'), '\\', ''), '""', '"')
         AS repaired
FROM partner_feed
"""
KAFKA_VALUES_SQL = """
SELECT DISTINCT topic, kafka_partition, kafka_offset, kafka_ts, value
FROM partner_feed WHERE topic = 'partner-events'
"""
DUPLICATE_DELIVERIES_SQL = """
SELECT topic, kafka_partition, kafka_offset, count(*) AS copies
FROM partner_feed GROUP BY ALL HAVING count(*) > 1
"""
CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT group_id, topic, kafka_partition, committed_offset,
         row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets
), e AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset
         FROM partner_feed GROUP BY ALL)
SELECT group_id, c.topic, c.kafka_partition, committed_offset, end_offset,
       end_offset - committed_offset AS lag
FROM c LEFT JOIN e ON c.topic = e.topic AND c.kafka_partition = e.kafka_partition
WHERE rn = 1
"""
OUT_OF_ORDER_COMMITS_SQL = """
SELECT * FROM (
  SELECT group_id, topic, kafka_partition, committed_at, committed_offset,
         lag(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition
                                     ORDER BY committed_at, committed_offset) AS previous_offset
  FROM (SELECT DISTINCT group_id, topic, kafka_partition, committed_at, committed_offset
        FROM consumer_offsets))
WHERE committed_offset < previous_offset
"""
STREAM_RESUME_SQL = """
WITH r AS (
  SELECT topic, kafka_partition, committed_offset AS resume_offset,
         row_number() OVER (PARTITION BY topic, kafka_partition
                            ORDER BY committed_at DESC, committed_offset DESC) AS rn
  FROM consumer_offsets WHERE group_id = 'detector-canary'
)
SELECT DISTINCT f.topic, f.kafka_partition, f.kafka_offset, f.kafka_ts, f.value
FROM partner_feed f JOIN r ON f.topic = r.topic AND f.kafka_partition = r.kafka_partition
WHERE r.rn = 1 AND f.kafka_offset >= r.resume_offset
"""
