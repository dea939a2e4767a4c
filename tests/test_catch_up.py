"""Catching up after a stop, and the live blacklist that the detector feeds."""

from __future__ import annotations

import datetime as dt

from botwatch.operators import feed
from botwatch.plans import feed_jobs
from botwatch.sources.tables import consumer_offsets, partner_feed
from botwatch.streaming import catch_up


def test_stop_between_write_and_commit_stores_each_record_once(spark, sf0001, tmp_path):
    group, commits = feed_jobs.RESUME_GROUP, f"{tmp_path}/commits"
    events, rejects = f"{tmp_path}/events", f"{tmp_path}/rejects"
    records = partner_feed(spark, sf0001)
    consumer_offsets(spark, sf0001).write.parquet(commits)
    before = catch_up.read_commits(spark, commits)
    pending = feed.pending(records, before, group).count()
    assert pending > 0

    def run():
        catch_up.store_events(records, catch_up.read_commits(spark, commits), group, events, rejects)

    def commit():
        return catch_up.commit(spark, commits, group, {"stored": events, "rejected": rejects}).collect()

    run()  # stops before its commit
    run()
    first = commit()
    stored = spark.read.parquet(events)
    assert stored.count() == stored.select(*feed.POSITION).distinct().count()
    assert sum(r.stored + r.rejected for r in first) == pending
    assert stored.count() == sum(r.stored for r in first)

    run()
    second = commit()
    assert all(r.stored + r.rejected == 0 for r in second)
    assert ({(r.topic, r.kafka_partition): r.committed_offset for r in first}
            == {(r.topic, r.kafka_partition): r.resumed_from for r in second}
            == {(r.topic, r.kafka_partition): r.committed_offset for r in second})
