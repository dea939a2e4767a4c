"""Blacklist jobs against their reference SQL on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from botwatch.plans import blacklist_jobs as jobs
from tests.compare import assert_same

CASES = [
    ("blacklist_append", jobs.BLACKLIST_APPEND_SQL),
    ("blacklist_upsert", jobs.BLACKLIST_UPSERT_SQL),
    ("blacklist_scan", jobs.BLACKLIST_SCAN_SQL),
    ("blacklist_expiry", jobs.BLACKLIST_EXPIRY_SQL),
    ("blacklist_compaction", jobs.BLACKLIST_COMPACTION_SQL),
    ("blacklist_history", jobs.BLACKLIST_HISTORY_SQL),
    ("repeat_offenders", jobs.REPEAT_OFFENDERS_SQL),
    ("bot_subnets", jobs.BOT_SUBNETS_SQL),
    ("blacklist_intervals", jobs.BLACKLIST_INTERVALS_SQL),
    ("new_bot_alerts", jobs.NEW_BOT_ALERTS_SQL),
    ("blacklist_diff", jobs.BLACKLIST_DIFF_SQL),
    ("blacklist_live_daily", jobs.BLACKLIST_LIVE_DAILY_SQL),
    ("blocked_traffic_share", jobs.BLOCKED_TRAFFIC_SHARE_SQL),
    ("blacklist_ttl_sweep", jobs.BLACKLIST_TTL_SWEEP_SQL),
    ("clean_events", jobs.CLEAN_EVENTS_SQL),
    ("keyed_table_save", jobs.KEYED_TABLE_SAVE_SQL),
]

# Jobs that write a store partitioned by write batch, one folder per batch:
# checked on the smaller tables.
WRITE_CASES = [
    ("event_store_append", jobs.EVENT_STORE_APPEND_SQL),
    ("event_store_dedup", jobs.EVENT_STORE_DEDUP_SQL),
    ("event_store_clear", jobs.EVENT_STORE_CLEAR_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, sql):
    job = getattr(jobs, name)
    for folder in (sf001, odd_dir):
        assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("name,sql", WRITE_CASES, ids=[c[0] for c in WRITE_CASES])
def test_store_writes_match_reference_sql(spark, sf0001, name, sql):
    assert_same(getattr(jobs, name)(spark, sf0001), sql, sf0001)


def test_table_catalog_reports_both_tables(spark, sf0001):
    rows = {r.table_name: r for r in jobs.table_catalog(spark, sf0001).collect()}
    assert set(rows) == {"blacklist_log", "event_store"}
    assert all(r.exists for r in rows.values())
    assert rows["event_store"].rows == 3500
    assert rows["blacklist_log"].rows == 61


def test_five_days_agree_with_the_blocked_traffic_share(spark, sf001):
    five = jobs.blacklist_ttl_sweep(spark, sf001).where("ttl_days = 5")
    share = jobs.blocked_traffic_share(spark, sf001)
    assert sorted(map(tuple, five.select(*share.columns).collect())) == sorted(map(tuple, share.collect()))
