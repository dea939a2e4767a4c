"""Event-store jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import bisect

import pytest

from botwatch.plans import store_jobs
from tests.compare import assert_same, duck_rows, spark_rows

CASES = [
    ("event_store_scan", store_jobs.EVENT_STORE_SCAN_SQL),
    ("events_of_type", store_jobs.EVENTS_OF_VIEW_TYPE_SQL),
    ("events_per_ip", store_jobs.EVENTS_PER_IP_SQL),
    ("events_per_ip_category", store_jobs.EVENTS_PER_IP_CATEGORY_SQL),
    ("categories_per_ip", store_jobs.CATEGORIES_PER_IP_SQL),
    ("views_per_ip", store_jobs.VIEWS_PER_IP_SQL),
    ("clicks_per_ip", store_jobs.CLICKS_PER_IP_SQL),
    ("views_with_clicks", store_jobs.VIEWS_WITH_CLICKS_SQL),
    ("view_click_ratio", store_jobs.VIEW_CLICK_RATIO_SQL),
    ("bot_shortlist", store_jobs.BOT_SHORTLIST_SQL),
    ("bot_rule", store_jobs.BOT_RULE_SQL),
    ("identify_bots", store_jobs.IDENTIFY_BOTS_SQL),
    ("count_by_ip_type", store_jobs.COUNT_BY_IP_TYPE_SQL),
    ("ranked_ips", store_jobs.RANKED_IPS_SQL),
    ("sliding_profiles", store_jobs.SLIDING_PROFILES_SQL),
    ("windowed_bots", store_jobs.WINDOWED_BOTS_SQL),
    ("window_totals", store_jobs.WINDOW_TOTALS_SQL),
    ("top_candidates", store_jobs.TOP_CANDIDATES_SQL),
    ("hourly_traffic", store_jobs.HOURLY_TRAFFIC_SQL),
    ("ip_category_spread", store_jobs.IP_CATEGORY_SPREAD_SQL),
    ("category_click_rates", store_jobs.CATEGORY_CLICK_RATES_SQL),
    ("top_ips_per_day", store_jobs.TOP_IPS_PER_DAY_SQL),
    ("view_only_crawlers", store_jobs.VIEW_ONLY_CRAWLERS_SQL),
    ("ip_sessions", store_jobs.IP_SESSIONS_SQL),
    ("session_bots", store_jobs.SESSION_BOTS_SQL),
    ("type_variants", store_jobs.TYPE_VARIANTS_SQL),
    ("store_duplicates", store_jobs.STORE_DUPLICATES_SQL),
    ("store_batch_stats", store_jobs.STORE_BATCH_STATS_SQL),
    ("rule_set_sweep", store_jobs.RULE_SET_SWEEP_SQL),
    ("heavy_hitter_ips", store_jobs.HEAVY_HITTER_IPS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, sql):
    job = getattr(store_jobs, name)
    for folder in (sf001, odd_dir):
        assert_same(job(spark, folder), sql, folder)


def test_distinct_ips_per_hour_within_error(spark, sf001):
    exact = dict(duck_rows("""
        SELECT to_timestamp(floor(unix_time / 3600) * 3600) AS hour, count(DISTINCT ip)
        FROM event_store WHERE unix_time > 0 AND ip IS NOT NULL GROUP BY 1""", sf001)[1])
    got = dict(spark_rows(store_jobs.distinct_ips_per_hour_approx(spark, sf001)))
    assert got.keys() == exact.keys()
    errors = [abs(got[h] - exact[h]) / exact[h] for h in exact]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_event_count_quantiles_within_rank_error(spark, sf001):
    population = sorted(r.events for r in store_jobs.sliding_profiles(spark, sf001)
                        .select("events").collect())
    n = len(population)
    for r in store_jobs.event_count_quantiles(spark, sf001).collect():
        assert r.profiles == n
        lo = bisect.bisect_left(population, r.value)
        hi = bisect.bisect_right(population, r.value)
        target = r.q * n
        assert lo - 0.001 * n <= target <= hi + 0.001 * n, (r.q, r.value)


def test_ranks_are_whole_over_many_partitions(spark):
    from pyspark.sql import functions as F

    from botwatch.operators.ranking import global_rank

    n = 60_000
    df = spark.range(n, numPartitions=7).select(
        "id", (F.xxhash64("id") % 1000).alias("v"), F.rpad(F.lit("x"), 50, "y").alias("more"))
    rows = global_rank(df, [F.desc("v"), F.col("id")]).collect()
    rows.sort(key=lambda r: r["rank"])
    assert [r["rank"] for r in rows] == list(range(1, n + 1))
    assert [(-r.v, r.id) for r in rows] == sorted((-r.v, r.id) for r in rows)


def test_an_address_with_a_line_break_is_malformed(spark):
    from botwatch.functions.addresses import is_ipv4

    df = spark.createDataFrame([("10.0.0.1",), ("10.0.0.1\n",)], "ip string").coalesce(1)
    assert [r[0] for r in df.select(is_ipv4("ip")).collect()] == [True, False]
