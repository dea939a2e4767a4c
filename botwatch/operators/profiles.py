"""Per-IP traffic profiles and the bot shortlist.

A profile counts an IP's events of every type, its views and clicks (types
exactly ``view`` and ``click``, case and blanks matter), its distinct
categories (a missing category counts as one category, text is exact) and
views per click.

The distinct count is written as two aggregations: first per (keys, ip,
category), then per (keys, ip).  Both are partially aggregated before their
shuffle, and the first shuffle hashes on the category too, so an IP that
sends a large share of all traffic is still spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.rules import DEFAULT_RULES, BotRules
from botwatch.schemas import BOT_COLUMNS, SHORTLIST_COLUMNS

VIEW = "view"
CLICK = "click"


def is_type(t: str) -> Column:
    """Exact, case-sensitive match on the event type; null never matches."""
    return F.coalesce(F.col("type") == F.lit(t), F.lit(False))


def events_of_type(events: DataFrame, event_type: str = VIEW) -> DataFrame:
    """Events whose type equals ``event_type`` exactly."""
    return events.where(F.col("type") == F.lit(event_type))


def ratio(views: str = "views", clicks: str = "clicks") -> Column:
    """Views divided by clicks as a double; null when there are no clicks."""
    return F.try_divide(F.col(views).cast("double"), F.col(clicks).cast("double"))


def profile(events: DataFrame, keys: Sequence[str | Column] = ("ip",),
            latest: str | None = None) -> DataFrame:
    """Profile rows grouped by ``keys``: events, views, clicks, view_click_ratio, categories.

    Every row counts, copies and unknown or null types included.  Null keys
    form their own groups; callers drop them where a report requires.  With
    ``latest``, a column ``latest`` holds the largest value of that column.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    first = [F.count(F.lit(1)).alias("events"),
             F.count_if(is_type(VIEW)).alias("views"),
             F.count_if(is_type(CLICK)).alias("clicks")]
    second = [F.sum("events").alias("events"),
              F.sum("views").alias("views"),
              F.sum("clicks").alias("clicks"),
              F.count(F.lit(1)).alias("categories")]
    if latest is not None:
        first.append(F.max(latest).alias("latest"))
        second.append(F.max("latest").alias("latest"))
    per_category = events.groupBy(*key_cols, F.col("category")).agg(*first)
    names = per_category.columns[: len(key_cols)]
    return per_category.groupBy(*names).agg(*second).withColumn("view_click_ratio", ratio())


def shortlist(events: DataFrame) -> DataFrame:
    """IPs with at least one view and one click, profiled over all given events.

    The null IP never appears, matching the inner joins of view and click
    counts that define the shortlist.  Columns: ip, events, views, clicks,
    view_click_ratio, categories.
    """
    prof = profile(events.where(F.col("ip").isNotNull()), ["ip"])
    return prof.where((F.col("views") >= 1) & (F.col("clicks") >= 1)).select(*SHORTLIST_COLUMNS)


def bot_rule(shortlisted: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Every shortlist row with ``is_bot``: all three limits exceeded, strictly."""
    return shortlisted.select("ip", "events", "categories", "view_click_ratio",
                              rules.is_bot().alias("is_bot"))


def identify_bots(shortlisted: DataFrame, rules: BotRules | Column = DEFAULT_RULES) -> DataFrame:
    """Bot records: shortlist rows passing the rule.  ``rules`` may be any boolean Column."""
    cond = rules.is_bot() if isinstance(rules, BotRules) else rules
    return shortlisted.where(cond).select(*BOT_COLUMNS)


def events_per_ip(events: DataFrame) -> DataFrame:
    """Events of every type per IP; the null IP is its own group."""
    return events.groupBy("ip").agg(F.count(F.lit(1)).alias("events"))


def events_per_ip_category(events: DataFrame) -> DataFrame:
    """Events per (ip, category); nulls form their own values."""
    return events.groupBy("ip", "category").agg(F.count(F.lit(1)).alias("events"))


def categories_per_ip(events: DataFrame) -> DataFrame:
    """Distinct categories per IP, a null category counting as one."""
    return (events.select("ip", "category").distinct()
            .groupBy("ip").agg(F.count(F.lit(1)).alias("categories")))


def type_count_per_ip(events: DataFrame, event_type: str, name: str) -> DataFrame:
    """Count of one exact event type per IP; IPs without it are absent."""
    return events_of_type(events, event_type).groupBy("ip").agg(F.count(F.lit(1)).alias(name))


def views_per_ip(events: DataFrame) -> DataFrame:
    """Views per IP; IPs without views are absent."""
    return type_count_per_ip(events, VIEW, "views")


def clicks_per_ip(events: DataFrame) -> DataFrame:
    """Clicks per IP; IPs without clicks are absent."""
    return type_count_per_ip(events, CLICK, "clicks")


def views_with_clicks(events: DataFrame) -> DataFrame:
    """View and click counts of every non-null IP that has both.

    Written as one aggregation with conditional counts instead of a join
    of two aggregations: one scan and one shuffle.
    """
    counts = events.where(F.col("ip").isNotNull()).groupBy("ip").agg(
        F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CLICK)).alias("clicks"),
    )
    return counts.where((F.col("views") >= 1) & (F.col("clicks") >= 1))


def view_click_ratio(events: DataFrame) -> DataFrame:
    """Views, clicks and views per click for IPs with both."""
    return views_with_clicks(events).withColumn("view_click_ratio", ratio())


def count_by(events: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Row counts by the given columns, largest group first.

    An empty column list is an error: counting by nothing is not a grouping.
    """
    cols = list(columns)
    if not cols:
        raise ValueError("count_by needs at least one column")
    return events.groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"))


def view_only_crawlers(events: DataFrame, min_views: int = 10,
                       categories_limit: int = 4) -> DataFrame:
    """IPs with many views over many categories and no click: the rule cannot see them."""
    prof = profile(events.where(F.col("ip").isNotNull()), ["ip"])
    return prof.where((F.col("clicks") == 0) & (F.col("views") >= min_views)
                      & (F.col("categories") > categories_limit)) \
        .select("ip", "events", "views", "categories")
