"""Message-log jobs against reference SQL and the plain-Python parser."""

from __future__ import annotations

import bisect
import math
import os
from collections import Counter

import duckdb
import pytest

from botwatch.plans import feed_jobs as jobs
from tests import reference_parser as ref
from tests.compare import assert_same

CASES = [
    ("repair_messages", jobs.REPAIR_MESSAGES_SQL),
    ("kafka_values", jobs.KAFKA_VALUES_SQL),
    ("duplicate_deliveries", jobs.DUPLICATE_DELIVERIES_SQL),
    ("consumer_lag", jobs.CONSUMER_LAG_SQL),
    ("out_of_order_commits", jobs.OUT_OF_ORDER_COMMITS_SQL),
    ("stream_resume", jobs.STREAM_RESUME_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, sql):
    for folder in (sf001, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def _rows(folder, name, cols):
    path = os.path.join(folder, f"{name}.parquet")
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_rejected_messages_and_quality(spark, request, folder):
    d = request.getfixturevalue(folder)
    feed_rows = _rows(d, "partner_feed", "DISTINCT topic, kafka_partition, kafka_offset, value")
    expected = {(t, p, o, v, ref.parse(ref.repair(v))[1]) for t, p, o, v in feed_rows}
    expected = {e for e in expected if e[4] is not None}
    got = {tuple(r) for r in jobs.rejected_messages(spark, d).collect()}
    assert got == expected
    q = jobs.feed_quality_report(spark, d).collect()
    total = sum(r.records for r in q)
    assert total == len(feed_rows)
    for r in q:
        assert r.accepted + r.malformed + r.unknown_field + r.bad_value == r.records
    reasons = Counter(e[4] for e in expected)
    assert sum(r.malformed for r in q) == reasons["malformed"]
    assert sum(r.unknown_field for r in q) == reasons["unknown_field"]
    assert sum(r.bad_value for r in q) == reasons["bad_value"]
    all_rows = _rows(d, "partner_feed", "count(*)")[0][0]
    assert sum(r.redelivered for r in q) == all_rows - len(feed_rows)


def test_file_quality_matches_reference_parser(spark, sf001):
    lines = _rows(sf001, "partner_files", "file_name, line")
    per_file: dict[str, Counter] = {}
    for name, line in lines:
        c = per_file.setdefault(name, Counter())
        c["lines"] += 1
        c["blank"] += line.replace("﻿", "").strip(" \t\n\r\x0b\f") == ""
        reason = ref.parse(ref.repair(ref.clean_line(line)))[1]
        c[reason or "accepted"] += 1
    got = {r.file_name: r for r in jobs.file_quality_report(spark, sf001).collect()}
    assert got.keys() == per_file.keys()
    for name, c in per_file.items():
        r = got[name]
        assert (r.lines, r.blank, r.accepted, r.malformed, r.unknown_field, r.bad_value) == (
            c["lines"], c["blank"], c["accepted"], c["malformed"], c["unknown_field"],
            c["bad_value"])


def test_late_events_and_delay_quantiles(spark, sf001):
    late = {r.hour: r for r in jobs.late_event_counts(spark, sf001).collect()}
    quant = {r.hour: r for r in jobs.arrival_delay_quantiles(spark, sf001).collect()}
    assert late.keys() == quant.keys()
    for h, r in late.items():
        assert quant[h].events == r.events
        assert quant[h].p50 <= quant[h].p90 <= quant[h].p99 <= r.max_delay_seconds + 1
        assert 0 <= r.late <= r.events


def _profiles(events):
    """Per IP: events, views, clicks, categories (null counts as one), from event tuples."""
    prof = {}
    for _, category, ip, typ in events:
        if ip is None:
            continue
        p = prof.setdefault(ip, [0, 0, 0, set()])
        p[0] += 1
        p[1] += typ == "view"
        p[2] += typ == "click"
        p[3].add(category)
    return prof


def test_file_batch_detection_matches_python_profile(spark, sf001):
    lines = _rows(sf001, "partner_files", "line")
    events = []
    for (line,) in lines:
        ev, reason = ref.parse(ref.repair(ref.clean_line(line)))
        if reason is None:
            events.append(ev)
    expected = set()
    for ip, (n, v, c, cats) in _profiles(events).items():
        if v >= 1 and c >= 1 and n > 5 and len(cats) > 4 and v / c > 3:
            expected.add((ip, n, len(cats), v / c, v, c))
    got = {tuple(r) for r in jobs.file_batch_detection(spark, sf001).collect()}
    assert got == expected
    assert got


def test_feed_to_event_store_matches_python_parse(spark, sf0001):
    rows = _rows(sf0001, "partner_feed",
                 "DISTINCT topic, kafka_partition, kafka_offset, floor(epoch(kafka_ts))::BIGINT, value")
    tick0 = 1772409600
    expected = set()
    for topic, part, off, ts, value in rows:
        ev, reason = ref.parse(ref.repair(value))
        if reason is None:
            expected.add((topic, part, off, (ts - tick0) // 60, *ev))
    got = {tuple(r) for r in jobs.feed_to_event_store(spark, sf0001).collect()}
    assert got == expected


def test_starting_offsets_follow_the_latest_commit(spark, sf001):
    import json

    from botwatch.operators import feed
    from botwatch.sources.kafka import starting_offsets_json
    from botwatch.sources.tables import consumer_offsets

    resume = feed.resume_offsets(consumer_offsets(spark, sf001), jobs.RESUME_GROUP)
    offsets = json.loads(starting_offsets_json(resume))
    path = os.path.join(sf001, "consumer_offsets.parquet")
    latest = duckdb.sql(f"""
        SELECT topic, kafka_partition,
               arg_max(committed_offset, (committed_at, committed_offset))
        FROM read_parquet('{path}') WHERE group_id = 'detector-canary' GROUP BY ALL
    """).fetchall()
    assert offsets == {t: {str(p): o for tt, p, o in latest if tt == t} for t, _, _ in latest}


def _accepted_feed(folder):
    """Each position once, parsed in plain Python: (position, arrival micros, event)."""
    rows = _rows(folder, "partner_feed",
                 "DISTINCT topic, kafka_partition, kafka_offset, epoch_us(kafka_ts), value")
    out = []
    for topic, part, off, ts_us, value in rows:
        ev, reason = ref.parse(ref.repair(value))
        if reason is None:
            out.append(((topic, part, off), ts_us, ev))
    return out


def test_late_events_and_quantiles_match_brute_force(spark, sf001):
    per_hour: dict[int, list[float]] = {}
    for _, ts_us, ev in _accepted_feed(sf001):
        if ev[0] > 0:
            hour = ts_us // 3_600_000_000 * 3600
            per_hour.setdefault(hour, []).append((ts_us - ev[0] * 1_000_000) / 1e6)
    late = {int(r.hour.timestamp()): r for r in jobs.late_event_counts(spark, sf001).collect()}
    assert late.keys() == per_hour.keys()
    for hour, delays in per_hour.items():
        r = late[hour]
        assert r.events == len(delays)
        assert r.late == sum(math.floor(d) > 120 for d in delays)
        assert r.max_delay_seconds == max(math.floor(d) for d in delays)
    quant = {int(r.hour.timestamp()): r for r in jobs.arrival_delay_quantiles(spark, sf001).collect()}
    for hour, delays in per_hour.items():
        ordered = sorted(delays)
        n = len(ordered)
        for q, value in ((0.5, quant[hour].p50), (0.9, quant[hour].p90), (0.99, quant[hour].p99)):
            assert any(abs(v - value) < 1e-6 for v in ordered)
            lo = bisect.bisect_left(ordered, value - 1e-6)
            hi = bisect.bisect_right(ordered, value + 1e-6)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_repeated_events_match_brute_force(spark, sf001):
    groups: dict[tuple, list[str]] = {}
    for pos, _, ev in _accepted_feed(sf001):
        groups.setdefault(ev, []).append(pos[0])
    expected = {(*ev, len(t), len(set(t))) for ev, t in groups.items() if len(t) > 1}
    got = {tuple(r) for r in jobs.repeated_events_in_feed(spark, sf001).collect()}
    assert got == expected


def test_a_message_is_judged_in_one_place_of_the_plan(spark):
    from botwatch.operators import feed

    # A made-up message.
    lines = spark.createDataFrame([("f", 1, '{"unix_time":5,"ip":"a"}')], "file_name string, line_no bigint, line string")
    events = feed.accepted(feed.parse_lines(lines), feed.LINE)
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert len([step for step in plan.splitlines() if "regexp_extract" in step]) == 1
    assert "Generate" in next(step for step in plan.splitlines() if "regexp_extract" in step)


def test_ingest_parses_the_feed_once(spark, tmp_path, monkeypatch):
    from datetime import datetime, timezone

    from botwatch import schemas, storage
    from botwatch.plans import feed_jobs

    # Made-up records: two events and one that is rejected.
    at = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [("t", 0, n, at, None, text) for n, text in enumerate(['{"unix_time":5}', '{"unix_time":6}', "x"])]
    spark.createDataFrame(rows, schemas.PARTNER_FEED).write.parquet(str(tmp_path / "partner_feed.parquet"))
    plans, append = [], storage.append_batches

    def watched(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        append(df, *args)

    monkeypatch.setattr(storage, "append_batches", watched)
    assert sorted(r.unix_time for r in feed_jobs.feed_to_event_store(spark, str(tmp_path)).collect()) == [5, 6]
    assert len(plans) == 3 and not any("from_json" in p for p in plans)
