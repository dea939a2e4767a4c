"""Bring the partners' original log files into the event store.

The folder is streamed, so the checkpoint knows which files were read.  Valid
lines become events, the others go to a quarantine with file, line number and
reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from botwatch.functions.times import tick_of
from botwatch.operators import feed
from botwatch.sources.files import numbered, path_under, stream_ranges
from botwatch.streaming.tables import Store

INVALID_TEXT = "invalid_text"
EVENTS = ("event_key bigint, batch_id bigint, file_name string, line_no bigint, unix_time bigint, "
          "category string, ip string, type string")
QUARANTINE = "file_name string, line_no bigint, value binary, reason string"


def store_lines(lines: DataFrame, number: int, store: Store, folder: str) -> None:
    """Store the events of one micro-batch of lines, and its rejected lines as they were sent."""
    keep = [*feed.LINE, "dropped_at"]
    rows = numbered(lines).withColumn("file_name", path_under(folder)).withColumn(
        "valid", F.is_valid_utf8("line")).persist()
    try:
        parsed = feed.parse_lines(rows.where("valid"), keep)
        events = feed.accepted(parsed, keep).select(
            F.xxhash64(*feed.LINE).alias("event_key"), tick_of("dropped_at").alias("batch_id"),
            *feed.LINE, "unix_time", "category", "ip", "type")
        store.write("events", number, events)
        broken = rows.where("NOT valid").select(
            *feed.LINE, F.col("line").alias("value"), F.lit(INVALID_TEXT).alias("reason"))
        rejects = feed.rejected(parsed, feed.LINE, "line").unionByName(broken)
        store.write("quarantine", number, rejects.withColumn("value", F.col("value").cast("binary")))
    finally:
        rows.unpersist()


def start_folder_ingest(store: Store, folder: str, max_files_per_trigger: int | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Start storing the events of all files under ``folder``, each file once."""
    lines = stream_ranges(store.spark, folder, max_files_per_trigger)
    return (lines.writeStream.foreachBatch(lambda df, n: store_lines(df, n, store, folder))
            .option("checkpointLocation", f"{store.path}/checkpoint").queryName("folder-ingest")
            .trigger(**(trigger or {"processingTime": "60 seconds"})).start())
