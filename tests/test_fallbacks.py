"""Paths taken only at scale or with other settings, checked against the usual ones."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from botwatch.operators import blacklist, windows
from botwatch.rules import BotRules
from botwatch.sources.kafka import kafka_records
from botwatch.sources.tables import bot_registry, event_store, rule_sets
from tests.compare import spark_rows


def test_blocked_shuffle_join_equals_broadcast(spark, sf001):
    ev, log = event_store(spark, sf001), bot_registry(spark, sf001)
    small = blacklist.mark_blocked(ev, log)
    big = blacklist.mark_blocked(ev, log, broadcast_rows=0)
    assert "_h#" in big._jdf.queryExecution().executedPlan().toString()
    assert Counter(spark_rows(small)) == Counter(spark_rows(big))
    assert small.where("blocked").count() > 0


def test_custom_windows_agree_with_the_sweep(spark, sf001):
    settings = {r.rule_name: r.asDict() for r in rule_sets(spark, sf001).collect()}
    hourly = settings["hourly"]
    rules = BotRules(events_limit=hourly["events_limit"],
                     categories_limit=hourly["categories_limit"],
                     ratio_limit=hourly["ratio_limit"],
                     window=timedelta(seconds=hourly["window_seconds"]),
                     slide=timedelta(seconds=hourly["slide_seconds"]))
    found = windows.windowed_bots(event_store(spark, sf001), rules)
    sweep = {r.rule_name: r for r in
             windows.rule_set_sweep(event_store(spark, sf001), [hourly]).collect()}
    assert found.count() == sweep["hourly"].bot_windows
    assert found.select("ip").distinct().count() == sweep["hourly"].bot_ips
    widths = {r.w for r in found.select(
        (F.unix_seconds("window_end") - F.unix_seconds("window_start")).alias("w")).collect()}
    assert widths <= {3600}


def test_kafka_rows_become_records(spark):
    ts = datetime(2026, 3, 2, tzinfo=timezone.utc)
    # Made-up rows in the shape the Kafka source returns.
    raw = spark.createDataFrame(
        [("partner-events", 3, 41, ts, bytearray(b"10.0.0.1"), bytearray(b'{"ip":"x"}'))],
        "topic string, partition int, offset bigint, timestamp timestamp, key binary, "
        "value binary")
    r = kafka_records(raw).first()
    assert (r.topic, r.kafka_partition, r.kafka_offset, r.msg_key, r.value) == (
        "partner-events", 3, 41, "10.0.0.1", '{"ip":"x"}')
