"""Windows are counted by runs, so work doesn't grow with the number of windows per event."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from botwatch.operators import corrections, traffic, verdicts, windows
from botwatch.rules import BotRules

EVENT = "unix_time bigint, category string, ip string, type string"
# 1440 windows hold each event.
DAILY = BotRules(window=timedelta(days=1), slide=timedelta(minutes=1))


def _shuffled(df):
    """Rows that all shuffles of a query write."""
    df.collect()
    plan, total = [df._jdf.queryExecution().executedPlan()], 0
    while plan:
        node = plan.pop()
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            plan.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            plan.append(node.plan())
        else:
            if name == "Exchange":
                total += node.metrics().apply("shuffleRecordsWritten").value()
            children = node.children()
            plan += [children.apply(i) for i in range(children.size())]
    return total


def _events(spark):
    # Made-up traffic of a bot: nine views and a click within ten minutes.
    return spark.createDataFrame([(10_000_000 + 60 * n, f"c{n}", "a", "view" if n else "click")
                                  for n in range(10)], EVENT)


def test_detection_shuffles_events_not_their_windows(spark):
    found = windows.windowed_bots(_events(spark), DAILY)
    assert _shuffled(found) <= 40
    # All windows with the click and at least five views.
    assert found.count() == 1440 - 5


def test_totals_and_sweep_shuffle_events_not_their_windows(spark):
    settings = [{"rule_id": n, "rule_name": str(n), "events_limit": 5, "categories_limit": 4, "ratio_limit": 3.0,
                 "window_seconds": 86400, "slide_seconds": 60} for n in range(5)]
    sweep = windows.rule_set_sweep(_events(spark), settings)
    assert _shuffled(sweep) <= 60
    assert {(r.bot_windows, r.bot_ips) for r in sweep.collect()} == {(1435, 1)}


def test_late_corrections_shuffle_events_not_their_windows(spark):
    arrivals = _events(spark).withColumn("kafka_ts", F.lit(datetime(2030, 1, 1)))
    found = corrections.changes(corrections.late_corrections(arrivals, rules=DAILY))
    assert _shuffled(found) <= 60
    assert {r.change for r in found.collect()} == {"add"} and found.count() == 1435


def test_windows_by_arrival(spark):
    late = _events(spark).withColumn("at", F.timestamp_seconds(F.col("unix_time") + 86400))
    first = [df.agg(F.min("window_start")).first()[0] for df in (
        windows.windowed_bots(late), windows.windowed_bots(late, time_col="at"))]
    assert first[1] - first[0] == timedelta(days=1)


def test_sliding_profiles_shuffle_events_not_their_windows(spark):
    found = windows.sliding_profiles(_events(spark), DAILY)
    assert _shuffled(found) <= 40 and found.count() == 1449


def test_window_totals_shuffle_one_row_per_window(spark):
    found = windows.window_totals(_events(spark), DAILY)
    assert _shuffled(found) <= 2000 and found.agg(F.sum("bots")).first()[0] == 1435


def test_top_candidates_shuffle_one_row_per_candidate(spark):
    found = windows.top_candidates(_events(spark), 20, DAILY)
    assert _shuffled(found) <= 2000 and {r["rank"] for r in found.collect()} == {1}


def test_count_quantiles_shuffle_events_not_their_windows(spark):
    found = traffic.event_count_quantiles(_events(spark), rules=DAILY)
    assert _shuffled(found) <= 60 and {r.profiles for r in found.collect()} == {1449}


def test_rule_set_precision_shuffles_events_not_their_windows(spark):
    # A made-up verdict on the bot; its day is the 115th since the epoch.
    judged = spark.createDataFrame([("a", date(1970, 4, 26), 1)], "ip string, review_day date, is_bot bigint")
    settings = [{"rule_id": 1, "rule_name": "daily", "events_limit": 5, "categories_limit": 4,
                 "ratio_limit": 3.0, "window_seconds": 86400, "slide_seconds": 60}]
    found = verdicts.rule_set_precision(_events(spark), judged, settings)
    assert _shuffled(found) <= 80 and [r.tp for r in found.collect()] == [1]
