"""Traffic reports over stored events: hourly totals, categories, top IPs,
heavy hitters, distinct-IP estimates, quantiles and data-quality audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.functions.addresses import is_ipv4, is_ipv6
from botwatch.functions.times import day_of_seconds, hour_of_seconds, tick_start
from botwatch.operators.joins import broadcast_if_small
from botwatch.operators.profiles import CLICK, VIEW, is_type, ratio
from botwatch.operators.ranking import top_k_per_group
from botwatch.operators.windows import sliding_profiles
from botwatch.rules import DEFAULT_RULES, BotRules


def _timed(events: DataFrame) -> DataFrame:
    return events.where(F.col("unix_time") > 0)


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Per UTC hour of event time: events, views, clicks, distinct IPs, views per click."""
    return (_timed(events).groupBy(hour_of_seconds("unix_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(is_type(VIEW)).alias("views"),
                 F.count_if(is_type(CLICK)).alias("clicks"),
                 F.count_distinct("ip").alias("ips"))
            .withColumn("view_click_ratio", ratio()))


def category_click_rates(events: DataFrame) -> DataFrame:
    """Per category text: views, clicks, distinct IPs and clicks per view."""
    return (events.groupBy("category")
            .agg(F.count_if(is_type(VIEW)).alias("views"),
                 F.count_if(is_type(CLICK)).alias("clicks"),
                 F.count_distinct("ip").alias("ips"))
            .withColumn("click_rate", ratio("clicks", "views")))


def top_ips_per_day(events: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day, the ``k`` IPs with the most events (ties by IP text)."""
    counts = (_timed(events).where(F.col("ip").isNotNull())
              .groupBy(day_of_seconds("unix_time").alias("day"), "ip")
              .agg(F.count(F.lit(1)).alias("events")))
    return top_k_per_group(counts, ["day"], [F.desc("events"), F.asc("ip")], k) \
        .select("day", "rank", "ip", "events")


def heavy_hitter_ips(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Per UTC day, the IPs sending at least ``share`` of that day's events.

    The counts are exact.  Day totals form a table with one row per day; it
    is broadcast when its counted size allows, so the per-IP counts are not
    shuffled by day.
    """
    timed = _timed(events).withColumn("day", day_of_seconds("unix_time"))
    per_ip = timed.where(F.col("ip").isNotNull()).groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("events"))
    totals = timed.groupBy("day").agg(F.count(F.lit(1)).alias("_total"))
    return (per_ip.join(broadcast_if_small(totals), "day")
            .where(F.col("events") >= F.col("_total") * F.lit(share))
            .select("day", "ip", "events"))


def distinct_ips_per_hour_approx(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC hour, a HyperLogLog++ estimate of distinct IP texts."""
    return (_timed(events).where(F.col("ip").isNotNull())
            .groupBy(hour_of_seconds("unix_time").alias("hour"))
            .agg(F.approx_count_distinct("ip", rsd).alias("ips")))


def event_count_quantiles(events: DataFrame, qs: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
                          rules: BotRules = DEFAULT_RULES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of per-(window, ip) event counts, and the population size.

    ``percentile_approx`` keeps a bounded summary per task and merges them,
    with rank error at most 1 / ``accuracy`` of the population.
    """
    prof = sliding_profiles(events, rules)
    agg = prof.agg(F.percentile_approx("events", list(qs), accuracy).alias("_v"),
                   F.count(F.lit(1)).alias("profiles"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                         F.col("_v").alias("value"))
    return agg.select(F.explode(pairs).alias("p"), "profiles").select(
        F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value"),
        F.col("profiles").cast("bigint").alias("profiles"))


def type_variants(events: DataFrame) -> DataFrame:
    """Types that look like a view or click but do not match exactly."""
    return (events.where(F.col("type").isNotNull())
            .groupBy("type").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("normalized", F.lower(F.regexp_replace("type", r"^\s+|\s+$", "")))
            .where(F.col("normalized").isin(VIEW, CLICK) & ~F.col("type").isin(VIEW, CLICK))
            .select("type", "normalized", "rows"))


def malformed_ips(events: DataFrame) -> DataFrame:
    """IP texts that are neither dotted IPv4 nor IPv6 addresses, with their row counts."""
    return (events.where(F.col("ip").isNotNull())
            .groupBy("ip").agg(F.count(F.lit(1)).alias("rows"))
            .where(~is_ipv4("ip") & ~is_ipv6("ip")))


def store_duplicates(events: DataFrame) -> DataFrame:
    """Events stored more than once: copies and distinct write batches per event."""
    return (events.groupBy("unix_time", "category", "ip", "type")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("batch_id").alias("batches"))
            .where(F.col("copies") > 1))


def store_batch_stats(events: DataFrame, late_seconds: int = 120) -> DataFrame:
    """Per write batch: rows, IPs, event time range, late rows and untimed rows."""
    start = tick_start("batch_id")
    timed = F.col("unix_time") > 0
    return (events.groupBy("batch_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("ip").alias("ips"),
                 F.min(F.when(timed, F.col("unix_time"))).alias("_min"),
                 F.max(F.when(timed, F.col("unix_time"))).alias("_max"),
                 F.count_if(timed & (F.col("unix_time") < F.unix_seconds(start) - late_seconds))
                 .alias("late_rows"),
                 F.count_if(F.col("unix_time") == 0).alias("untimed_rows"))
            .select("batch_id", start.alias("batch_start"), "rows", "ips",
                    F.timestamp_seconds("_min").alias("min_event_time"),
                    F.timestamp_seconds("_max").alias("max_event_time"),
                    "late_rows", "untimed_rows"))


def first_copies(events: DataFrame) -> DataFrame:
    """Each event once: of rows equal in time, category, IP and type, the first stored.

    Rows without a time (0) cannot be told to be copies and all stay.
    """
    same = ["unix_time", "category", "ip", "type"]
    first = (events.where("unix_time <> 0").groupBy(*same)
             .agg(F.min(F.struct("batch_id", "event_key")).alias("_first"))
             .select("_first.event_key", "_first.batch_id", *same))
    return first.unionByName(events.where("unix_time = 0").select(first.columns))


def category_spread(events: DataFrame) -> DataFrame:
    """Per IP and UTC day: events, distinct categories, the top category and its share.

    A missing category counts as one; among equals the smallest text leads
    and a missing category comes last.
    """
    counts = (events.where((F.col("unix_time") > 0) & F.col("ip").isNotNull())
              .groupBy("ip", day_of_seconds("unix_time").alias("day"), "category")
              .agg(F.count(F.lit(1)).alias("_n")))
    lead = F.struct((-F.col("_n")).alias("n"), F.col("category").isNull().alias("none"), "category")
    return (counts.groupBy("ip", "day")
            .agg(F.sum("_n").alias("events"), F.count(F.lit(1)).alias("categories"),
                 F.min(lead).alias("_top"))
            .select("ip", "day", "events", "categories", F.col("_top.category").alias("top_category"),
                    (-F.col("_top.n") / F.col("events")).alias("top_share")))
