"""Read the stored tables with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from botwatch import schemas
from botwatch.session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, columns matched by name."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def event_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored events, copies included: event_key, batch_id, unix_time, category, ip, type."""
    return read_table(spark, data_dir, "event_store")


def partner_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw message-log records as a Kafka source returns them."""
    return read_table(spark, data_dir, "partner_feed")


def partner_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of partner log files with file name, line number and drop time."""
    return read_table(spark, data_dir, "partner_files")


def bot_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blacklist detection log, one row per bot written."""
    return read_table(spark, data_dir, "bot_registry")


def consumer_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed read positions of consumer groups."""
    return read_table(spark, data_dir, "consumer_offsets")


def review_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analyst verdicts on IP-days."""
    return read_table(spark, data_dir, "review_verdicts")


def rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detection settings to compare."""
    return read_table(spark, data_dir, "rule_sets")
