"""The partner message log and partner log files: records, parsing,
quarantine, delivery audits and consumer positions.

A record's position is (topic, kafka_partition, kafka_offset).  A
redelivered record repeats the whole row, so each position is processed
once.  Log-file lines are identified by (file_name, line_no).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions import messages
from botwatch.functions.times import hour_of, tick_of

POSITION = ["topic", "kafka_partition", "kafka_offset"]
LINE = ["file_name", "line_no"]
EVENT_FIELDS = ["unix_time", "category", "ip", "type", "event_time"]


def records(feed: DataFrame) -> DataFrame:
    """Each position once."""
    return feed.dropDuplicates(POSITION)


def repaired(feed: DataFrame) -> DataFrame:
    """Each record's value after the connector quoting is undone."""
    return records(feed).select(*POSITION, messages.repair("value").alias("repaired"))


def parsed(rows: DataFrame, text: str = "value", keep: Sequence[str] = POSITION) -> DataFrame:
    """Rows with the parse result struct ``p`` of their repaired text.

    The result comes from a generator of one row: the optimizer would copy a
    plain column's reading and judging into every field taken from it.
    """
    return rows.select(*keep, text, F.explode(F.array(messages.parse(messages.repair(text)))).alias("p"))


def accepted(parsed_rows: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Parsed rows that were accepted, with the typed event columns."""
    return parsed_rows.where(F.col("p.reason").isNull()).select(
        *keep, *[F.col(f"p.{c}").alias(c) for c in EVENT_FIELDS])


def rejected(parsed_rows: DataFrame, keep: Sequence[str] = POSITION,
             text: str = "value") -> DataFrame:
    """Parsed rows that were rejected: original text and reason."""
    return parsed_rows.where(F.col("p.reason").isNotNull()).select(
        *keep, F.col(text).alias("value"), F.col("p.reason").alias("reason"))


def recovered(parsed_rows: DataFrame, keep: Sequence[str] = POSITION, text: str = "value"
              ) -> DataFrame:
    """Events of messages that were rejected only for members the event doesn't know.

    An envelope's payload is unwrapped, other members are ignored, and the event's
    own are judged as always.
    """
    second = parsed_rows.where(F.col("p.reason") == messages.UNKNOWN_FIELD).select(
        *keep, F.explode(F.array(messages.unwrapped(messages.repair(text)))).alias("_object")).where(
        F.col("_object").isNotNull())
    judged = second.select(*keep, F.explode(F.transform(
        F.array(messages.read("_object")), lambda m: messages.event(m, strict=False))).alias("p"))
    return accepted(judged, keep)


def parse_feed(feed: DataFrame, keep: Sequence[str] = POSITION) -> DataFrame:
    """Each position once, parsed."""
    return parsed(records(feed), "value", keep)


def file_lines(lines: DataFrame) -> DataFrame:
    """Log-file lines with their cleaned text in ``text``, ready to parse."""
    return lines.withColumn("text", messages.clean_line("line"))


def parse_lines(lines: DataFrame, keep: Sequence[str] = LINE) -> DataFrame:
    """Log-file lines parsed: byte-order mark and trailing white space removed first."""
    return parsed(file_lines(lines), "text", [*keep, "line"])


def kafka_values(feed: DataFrame, topic: str) -> DataFrame:
    """Each record of one topic once, with its value unchanged."""
    return records(feed.where(F.col("topic") == topic)).select(
        *POSITION, "kafka_ts", "value")


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Positions delivered more than once, with their number of copies."""
    return (feed.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def repeated_events(feed: DataFrame) -> DataFrame:
    """Parsed events sent in more than one record, with records and distinct topics."""
    ev = accepted(parse_feed(feed))
    return (ev.groupBy("unix_time", "category", "ip", "type")
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("topic").alias("topics"))
            .where(F.col("records") > 1))


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per (topic, partition, arrival hour): records, redeliveries and parse outcomes.

    Copies are first collapsed per position (their count kept), so each
    distinct record is parsed once.
    """
    per_pos = feed.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("_copies"), F.any_value("value").alias("value"),
        F.any_value("kafka_ts").alias("kafka_ts"))
    p = parsed(per_pos, "value", [*POSITION, "_copies", "kafka_ts"])
    reason = F.col("p.reason")
    return (p.groupBy("topic", "kafka_partition", hour_of("kafka_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 (F.sum("_copies") - F.count(F.lit(1))).alias("redelivered"),
                 F.count_if(reason.isNull()).alias("accepted"),
                 F.count_if(reason == messages.MALFORMED).alias("malformed"),
                 F.count_if(reason == messages.UNKNOWN_FIELD).alias("unknown_field"),
                 F.count_if(reason == messages.BAD_VALUE).alias("bad_value")))


def _delay_seconds() -> Column:
    return (F.unix_micros("kafka_ts") - F.col("unix_time") * F.lit(1_000_000)) / F.lit(1_000_000.0)


def timed_arrivals(feed: DataFrame) -> DataFrame:
    """Accepted records with a time, with arrival ``kafka_ts``."""
    p = parse_feed(feed, [*POSITION, "kafka_ts"])
    return accepted(p, [*POSITION, "kafka_ts"]).where(F.col("unix_time") > 0)


def arrival_delay_quantiles(feed: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Per arrival hour: accepted timed records and approximate delay percentiles."""
    ev = timed_arrivals(feed).withColumn("delay", _delay_seconds())
    agg = ev.groupBy(hour_of("kafka_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("delay", list(qs), accuracy).alias("_q"))
    names = [f"p{int(round(q * 100))}" for q in qs]
    return agg.select("hour", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def late_event_counts(feed: DataFrame, delay_seconds: int = 120) -> DataFrame:
    """Per arrival hour: accepted timed records, those later than the delay, largest delay."""
    ev = timed_arrivals(feed).withColumn("delay", F.floor(_delay_seconds()).cast("bigint"))
    return ev.groupBy(hour_of("kafka_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("delay") > delay_seconds).alias("late"),
        F.max("delay").alias("max_delay_seconds"))


def store_rows(p: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted records as event-store rows keyed by arrival tick, and the quarantine.

    ``p`` are parsed records with their ``kafka_ts``.  Returns (events, rejects).
    ``batch_id`` is the whole minutes from the tick epoch to the record's arrival.
    """
    events = accepted(p, [*POSITION, "kafka_ts"]).select(
        *POSITION, tick_of("kafka_ts").alias("batch_id"), "unix_time", "category", "ip", "type")
    rejects = rejected(p, [*POSITION, "kafka_ts"]).withColumn("batch_id", tick_of("kafka_ts"))
    return events, rejects


def file_quality(lines: DataFrame) -> DataFrame:
    """Per log file: lines, blank lines, accepted lines, rejects by reason, event time range."""
    p = parse_lines(lines, LINE)
    reason = F.col("p.reason")
    ut = F.col("p.unix_time")
    good_time = reason.isNull() & (ut > 0)
    return (p.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(messages.is_blank_line("line")).alias("blank"),
                 F.count_if(reason.isNull()).alias("accepted"),
                 F.count_if(reason == messages.MALFORMED).alias("malformed"),
                 F.count_if(reason == messages.UNKNOWN_FIELD).alias("unknown_field"),
                 F.count_if(reason == messages.BAD_VALUE).alias("bad_value"),
                 F.min(F.when(good_time, ut)).alias("_min"),
                 F.max(F.when(good_time, ut)).alias("_max"))
            .select("file_name", "lines", "blank", "accepted", "malformed", "unknown_field",
                    "bad_value", F.timestamp_seconds("_min").alias("min_event_time"),
                    F.timestamp_seconds("_max").alias("max_event_time")))


def latest_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the offset of the latest commit (ties: larger offset)."""
    order = F.struct("committed_at", "committed_offset")
    return commits.groupBy("group_id", "topic", "kafka_partition").agg(
        F.max_by("committed_offset", order).alias("committed_offset"))


def log_end_offsets(feed: DataFrame) -> DataFrame:
    """Per (topic, partition) the next offset after the last record."""
    return feed.groupBy("topic", "kafka_partition").agg(
        (F.max("kafka_offset") + 1).alias("end_offset"))


def consumer_lag(commits: DataFrame, feed: DataFrame) -> DataFrame:
    """Per group and partition: committed offset, log end offset and lag."""
    return (latest_commits(commits)
            .join(log_end_offsets(feed), ["topic", "kafka_partition"], "left")
            .select("group_id", "topic", "kafka_partition", "committed_offset", "end_offset",
                    (F.col("end_offset") - F.col("committed_offset")).alias("lag")))


def out_of_order_commits(commits: DataFrame) -> DataFrame:
    """Commits whose offset is below that of the commit just before them.

    Commits of one partition are ordered by time, then offset; identical
    commits count once.  A partition's commit history grows without bound,
    so it is cut into UTC days: the previous commit within a day comes from
    a window over (partition, day), and for a day's first commit from the
    last commit of the latest earlier day, taken from a table with one row
    per (partition, day).
    """
    keys = ["group_id", "topic", "kafka_partition"]
    order = ["committed_at", "committed_offset"]
    distinct = (commits.select(*keys, *order).distinct()
                .withColumn("_day", F.floor(F.unix_seconds("committed_at") / 86400)))
    w = Window.partitionBy(*keys, "_day").orderBy(*order)
    within = distinct.withColumn("_lag", F.lag("committed_offset").over(w))
    last = distinct.groupBy(*keys, "_day").agg(
        F.max_by("committed_offset", F.struct(*order)).alias("_last"))
    carry = last.withColumn(
        "_carry", F.lag("_last").over(Window.partitionBy(*keys).orderBy("_day")))
    return (within.join(carry.select(*keys, "_day", "_carry"), [*keys, "_day"])
            .withColumn("previous_offset", F.coalesce("_lag", "_carry"))
            .where(F.col("committed_offset") < F.col("previous_offset"))
            .select(*keys, *order, "previous_offset"))


def resume_offsets(commits: DataFrame, group_id: str) -> DataFrame:
    """Where a consumer group resumes: per (topic, partition) its latest committed offset."""
    return latest_commits(commits.where(F.col("group_id") == group_id)).select(
        "topic", "kafka_partition", F.col("committed_offset").alias("resume_offset"))


def pending(feed: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Records a group still has to process: at or after ``resumed_from``, each once.

    Partitions without a commit by the group contribute nothing.
    """
    start = resume_offsets(commits, group_id).withColumnRenamed("resume_offset", "resumed_from")
    todo = feed.join(start, ["topic", "kafka_partition"])
    return records(todo.where(F.col("kafka_offset") >= F.col("resumed_from"))).select(
        *POSITION, "kafka_ts", "value", "resumed_from")
