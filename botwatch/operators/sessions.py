"""Sessions: an IP's events split by silences longer than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.times import event_time
from botwatch.operators.islands import island_starts
from botwatch.operators.profiles import profile
from botwatch.rules import DEFAULT_RULES, BotRules

SESSION_GAP_SECONDS = 1800


def ip_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session of each IP, over timed events with an IP.

    A session ends when the next event of the IP comes more than
    ``gap_seconds`` later.  Columns: ip, session_start, session_end, events,
    views, clicks, categories (copies counted, a null category counting as one).
    """
    timed = events.where((F.col("unix_time") > 0) & F.col("ip").isNotNull())
    starts = island_starts(timed.select("ip", "unix_time"), ["ip"], "unix_time", gap_seconds)
    tagged = timed.join(starts, ["ip", "unix_time"])
    prof = profile(tagged, ["ip", "island_start"], latest="unix_time")
    return prof.select(
        "ip", event_time("island_start").alias("session_start"),
        event_time("latest").alias("session_end"),
        "events", "views", "clicks", "categories")


def session_bots(sessions: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Sessions whose profile passes the bot rule, with views and clicks."""
    s = sessions.withColumn(
        "view_click_ratio", F.try_divide(F.col("views").cast("double"), F.col("clicks").cast("double")))
    return s.where((F.col("views") >= 1) & (F.col("clicks") >= 1) & rules.is_bot()).select(
        "ip", "session_start", "session_end", "events", "categories", "view_click_ratio",
        "views", "clicks")
