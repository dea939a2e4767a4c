"""Physical plans: one scan per profile, pruned columns, pushed filters, no Python."""

from __future__ import annotations

from botwatch.plans import blacklist_jobs, feed_jobs, store_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_shortlist_is_one_scan_without_join_or_python(spark, sf001):
    plan = _plan(store_jobs.bot_shortlist(spark, sf001))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "ReadSchema: struct<category:string,ip:string,type:string>" in plan
    assert "PushedFilters: [IsNotNull(ip)]" in plan


def test_top_candidates_limits_before_the_shuffle(spark, sf001):
    plan = _plan(store_jobs.top_candidates(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_blacklist_read_pushes_the_time_range(spark, sf001):
    plan = _plan(blacklist_jobs.blacklist_expiry(spark, sf001))
    assert "LessThanOrEqual(written_at" in plan and "GreaterThan(written_at" in plan


def test_parsing_stays_on_the_jvm(spark, sf001):
    for df in (feed_jobs.parse_events(spark, sf001), feed_jobs.log_scan(spark, sf001)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_blocked_traffic_does_not_shuffle_events(spark, sf001):
    plan = _plan(blacklist_jobs.blocked_traffic_share(spark, sf001))
    assert "BroadcastHashJoin" in plan
