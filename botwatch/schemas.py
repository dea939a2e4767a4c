"""Explicit schemas of the tables the jobs read and write.

Tables are always read with these schemas so that columns are matched by
name and a file with extra or reordered columns cannot shift values.
"""

from pyspark.sql import types as T

EVENT_STORE = T.StructType([
    T.StructField("event_key", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("unix_time", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("type", T.StringType()),
])

PARTNER_FEED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
])

PARTNER_FILES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("dropped_at", T.TimestampType()),
])

BOT_REGISTRY = T.StructType([
    T.StructField("entry_key", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("events", T.LongType()),
    T.StructField("categories", T.LongType()),
    T.StructField("view_click_ratio", T.DoubleType()),
    T.StructField("views", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("detected_at", T.TimestampType()),
    T.StructField("written_at", T.TimestampType()),
])

CONSUMER_OFFSETS = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

REVIEW_VERDICTS = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("ip", T.StringType()),
    T.StructField("review_day", T.DateType()),
    T.StructField("is_bot", T.LongType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

RULE_SETS = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_name", T.StringType()),
    T.StructField("events_limit", T.LongType()),
    T.StructField("categories_limit", T.LongType()),
    T.StructField("ratio_limit", T.DoubleType()),
    T.StructField("window_seconds", T.LongType()),
    T.StructField("slide_seconds", T.LongType()),
    T.StructField("ttl_seconds", T.LongType()),
])

# A parsed event, as the message parser yields it.
EVENT = T.StructType([
    T.StructField("unix_time", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("ip", T.StringType()),
    T.StructField("type", T.StringType()),
])

# One line of text in a partner log file, as the file reader yields it.
LOG_LINE = T.StructType([T.StructField("value", T.StringType())])

TABLES = {
    "event_store": EVENT_STORE,
    "partner_feed": PARTNER_FEED,
    "partner_files": PARTNER_FILES,
    "bot_registry": BOT_REGISTRY,
    "consumer_offsets": CONSUMER_OFFSETS,
    "review_verdicts": REVIEW_VERDICTS,
    "rule_sets": RULE_SETS,
}

# Columns of a bot record in the order the blacklist stores them.
BOT_COLUMNS = ["ip", "events", "categories", "view_click_ratio", "views", "clicks"]

# Columns of a shortlist row in the order the profile reports show them.
SHORTLIST_COLUMNS = ["ip", "events", "views", "clicks", "view_click_ratio", "categories"]
