"""Jobs over detected windows against a plain count over all (window, IP) pairs."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from botwatch.operators import corrections
from botwatch.plans import feed_jobs
from tests import reference_parser as reference


def bots(events):
    """Metrics of each (window start, ip) that passes the rule, from (time, category, ip, type) rows."""
    groups = defaultdict(list)
    for t, category, ip, kind in events:
        if ip is not None:
            for start in range(t // 60 * 60 - 540, t + 1, 60):
                groups[start, ip].append((category, kind))
    found = {}
    for key, rows in groups.items():
        kinds, categories = Counter(k for _, k in rows), len({c for c, _ in rows})
        views, clicks = kinds["view"], kinds["click"]
        if len(rows) > 5 and categories > 4 and clicks and views / clicks > 3:
            found[key] = (len(rows), categories, views / clicks, views, clicks)
    return found


def _table(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def topic_events(folder):
    """Accepted events of the partner topic by position, with their arrival in seconds."""
    found = {}
    for r in _table(folder, "partner_feed"):
        event, reason = reference.parse(reference.repair(r["value"]))
        if r["topic"] == "partner-events" and reason is None:
            at = r["kafka_ts"].replace(tzinfo=timezone.utc).timestamp()
            found[r["kafka_partition"], r["kafka_offset"]] = (*event[:4], at)
    return found


def seconds(t):
    return int(t.replace(tzinfo=timezone.utc).timestamp())


@pytest.fixture(params=["sf0001", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_late_events_add_and_withdraw_windows(spark, folder):
    rows = [e for e in topic_events(folder).values() if e[0] > 0]
    complete, live = bots(e[:4] for e in rows), {}
    late = defaultdict(list)
    for e in rows:
        late[e[2]].append(e)
    for ip, mine in late.items():
        for start in {s for e in mine for s in range(e[0] // 60 * 60 - 540, e[0] + 1, 60)}:
            seen = [e[:4] for e in mine if e[4] < start + 720 and start <= e[0] < start + 600]
            live |= {k: v for k, v in bots(seen).items() if k == (start, ip)}
    got = {(seconds(r.window_start), r.ip): r.change for r in
           feed_jobs.late_event_correction(spark, folder).collect()}
    assert got == ({k: "add" for k in complete.keys() - live.keys()}
                   | {k: "withdraw" for k in live.keys() - complete.keys()})


def test_corrections_have_the_complete_metrics(spark):
    def rows(n, kind, late):
        return [(100 + i, f"c{i}", "a", kind, datetime.fromtimestamp(9000 if late else 100)) for i in range(n)]

    def changed(events):
        arrivals = spark.createDataFrame(
            events, "unix_time bigint, category string, ip string, type string, kafka_ts timestamp")
        return [tuple(r) for r in corrections.changes(corrections.late_corrections(arrivals))
                .select("change", "events", "categories", "view_click_ratio", "views", "clicks")
                .distinct().collect()]

    assert changed(rows(8, "view", False) + rows(1, "click", True)) == [("add", 9, 8, 8.0, 8, 1)]
    assert changed(rows(8, "view", False) + rows(1, "click", False) + rows(3, "click", True)) == [
        ("withdraw", 12, 8, 2.0, 8, 4)]
    assert changed([]) == []


def test_partner_share_counts_events_in_bot_windows_once(spark, folder):
    rows = []
    for r in _table(folder, "partner_files"):
        event, reason = reference.parse(reference.repair(reference.clean_line(r["line"])))
        if reason is None and event[0] > 0:
            parts = r["file_name"].split("/")
            rows.append((parts[1] if len(parts) > 2 else None, event[:4]))
    found = bots(e for _, e in rows)
    expected = defaultdict(lambda: [0, 0, set()])
    for partner, e in rows:
        total = expected[partner]
        total[0] += 1
        if any((s, e[2]) in found for s in range(e[0] // 60 * 60 - 540, e[0] + 1, 60)):
            total[1] += 1
            total[2].add(e[2])
    got = {r.partner: (r.events, r.bot_events, r.bot_ips, r.bot_share)
           for r in feed_jobs.partner_bot_share(spark, folder).collect()}
    assert got == {p: (n, b, len(ips), b / n) for p, (n, b, ips) in expected.items()}


def test_bots_hidden_in_each_source_show_over_all(spark):
    # Made-up traffic: b spreads over two sources, a is copied from one to the other.
    def rows(ip, numbers):
        return [(600 + n, f"c{n}", ip, "click" if n == 0 else "view") for n in numbers]

    first, second = rows("a", range(8)) + rows("b", range(4)), rows("a", range(8)) + rows("b", range(4, 8))
    schema = "unix_time bigint, category string, ip string, type string"
    got = corrections.bots_over_sources({"x": spark.createDataFrame(first, schema),
                                         "y": spark.createDataFrame(second, schema)}).collect()
    assert {(r.ip, r.hidden) for r in got} == {("a", False), ("b", True)}
    assert {(r.events, r.views, r.clicks) for r in got if r.window_start == datetime(1970, 1, 1, 0, 10)} == {
        (8, 7, 1)}
