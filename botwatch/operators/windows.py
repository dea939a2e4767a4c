"""Sliding event-time windows: per-window IP profiles and bot detection.

Windows are half-open ``[start, start + size)`` with starts at multiples of the
slide since the epoch; window ``n`` starts at ``n * slide``.  An event lies in
``size / slide`` windows that follow each other, its span.  Spans are never
copied into each of their windows to be counted: ``profile_runs`` adds a span
where it begins and takes it off where it ends, which gives each IP's profile for
runs of windows that hold the same events.  Only what a report returns is then
written out per window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.operators.profiles import CLICK, VIEW, is_type, ratio
from botwatch.operators.ranking import top_k_per_group
from botwatch.rules import DEFAULT_RULES, BotRules

WINDOW_COLUMNS = ["window_start", "window_end"]


COUNTS = ["events", "views", "clicks"]
# Windows that a task takes of one IP at a time, as a multiple of those that hold one event.
BLOCK_SPANS = 8


def _floor_div(a: Column, b: Column | int) -> Column:
    """Whole quotient rounded down, exact for large numbers too."""
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - F.pmod(a, b)) / b).cast("bigint")


def first_after(t: Column, slide: Column | int) -> Column:
    """Number of the first window that starts after ``t``, in the unit of ``slide``."""
    return _floor_div(t, slide) + 1


def span(t: Column, size: Column | int, slide: Column | int) -> list[Column]:
    """Numbers of the first and last window that hold the second ``t``, as ``first`` and ``last``."""
    return [first_after(t - size, slide).alias("first"), _floor_div(t, slide).alias("last")]


def sizes(rules: BotRules = DEFAULT_RULES) -> tuple[int, int]:
    """Size and slide of the windows in seconds."""
    return int(rules.window.total_seconds()), int(rules.slide.total_seconds())


def counted(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Events, views and clicks per ``keys``."""
    return events.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("events"), F.count_if(is_type(VIEW)).alias("views"),
        F.count_if(is_type(CLICK)).alias("clicks"))


def profile_runs(spans: DataFrame, keys: Sequence[str], length: Column | int,
                 subsets: Sequence[str] = ()) -> DataFrame:
    """Profiles of each ``keys`` group: one row per run of windows with the same events.

    ``spans`` has keys, category, first, last and the counts of each span, which
    holds at most ``length`` windows.  The result has keys, the ``first`` and
    ``last`` window of the run, events, views, clicks and categories.  With
    ``subsets``, spans have a column ``subset``, and each subset's metrics come
    side by side under its name (``live_events``).

    Time is cut into blocks, so a busy IP is spread over many tasks.
    """
    width = (length if isinstance(length, Column) else F.lit(length)) * BLOCK_SPANS
    by, part = [*keys, "_block"], ["subset"] if subsets else []
    blocks = F.sequence(_floor_div(F.col("first"), width), _floor_div(F.col("last"), width))
    cut = spans.where(F.col("first") <= F.col("last")).select("*", F.explode(blocks).alias("_block")).withColumns({
        "first": F.greatest("first", F.col("_block") * width),
        "last": F.least("last", (F.col("_block") + 1) * width - 1)}).repartition(*by)
    # A category counts once per window: from where its earlier spans don't reach.
    earlier = Window.partitionBy(*by, *part, "category").orderBy("first").rowsBetween(
        Window.unboundedPreceding, -1)
    fresh = cut.withColumn("_new", F.greatest("first", F.max("last").over(earlier) + 1))
    new, none = F.col("_new") <= F.col("last"), F.lit(0).cast("bigint")

    def change(at: Column, sign: int, counts: bool, categories: Column) -> Column:
        return F.struct(at.alias("_at"), *[(F.col(c) * sign if counts else none).alias(c) for c in COUNTS],
                        categories.alias("categories"))

    changes = fresh.select(*by, *part, F.inline(F.array(
        change(F.col("first"), 1, True, none),
        change(F.when(new, F.col("_new")).otherwise(F.col("first")), 1, False, new.cast("bigint")),
        change(F.col("last") + 1, -1, True, -new.cast("bigint")))))
    metrics = {f"{s}_{c}" if s else c: F.when(F.col("subset") == s, F.col(c)).otherwise(0) if s else F.col(c)
               for s in subsets or [""] for c in [*COUNTS, "categories"]}
    sums = changes.groupBy(*by, "_at").agg(*[F.sum(c).alias(m) for m, c in metrics.items()])
    line = Window.partitionBy(*by).orderBy("_at")
    so_far = line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = sums.select(*keys, F.col("_at").alias("first"), (F.lead("_at").over(line) - 1).alias("last"),
                       *[F.sum(m).over(so_far).alias(m) for m in metrics])
    return runs.where(reduce(Column.__or__, [F.col(m) > 0 for m in metrics if m.endswith("events")]))


def per_window(runs: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Write out runs: a row per window with its window_start and window_end."""
    size, slide = sizes(rules)
    start = F.col("_window") * slide
    rest = [c for c in runs.columns if c not in ("first", "last")]
    return runs.select(*rest, F.explode(F.sequence("first", "last")).alias("_window")).select(
        F.timestamp_seconds(start).alias("window_start"), F.timestamp_seconds(start + size).alias("window_end"),
        *rest)


def span_length(rules: BotRules = DEFAULT_RULES) -> int:
    """The most windows that hold one event."""
    return math.ceil(rules.window / rules.slide)


def _ip_runs(events: DataFrame, rules: BotRules, time_col: str | Column | None = None) -> DataFrame:
    """Runs per IP; by ``unix_time``, or by the timestamp ``time_col`` (such as the arrival)."""
    (size, slide), t = sizes(rules), F.col("unix_time")
    if time_col is not None:
        size, slide, t = size * 1_000_000, slide * 1_000_000, F.unix_micros(time_col)
    spans = counted(events, "ip", "category", *span(t, size, slide))
    return profile_runs(spans, ["ip"], span_length(rules)).withColumn("view_click_ratio", ratio())


def _shortlisted() -> Column:
    return (F.col("views") >= 1) & (F.col("clicks") >= 1)


def sliding_profiles(events: DataFrame, rules: BotRules = DEFAULT_RULES,
                     time_col: str | Column | None = None) -> DataFrame:
    """Profile every non-null IP in every window, without filtering.

    Columns: window_start, window_end, ip, events, views, clicks,
    view_click_ratio (null without clicks), categories.
    """
    runs = _ip_runs(events.where(F.col("ip").isNotNull()), rules, time_col)
    return per_window(runs, rules).select(
        *WINDOW_COLUMNS, "ip", "events", "views", "clicks", "view_click_ratio", "categories")


def bot_windows(profiles: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Window profiles with views and clicks that pass the rule, as detections."""
    bots = profiles.where(_shortlisted() & rules.is_bot())
    return bots.select(*WINDOW_COLUMNS, "ip", "events", "categories", "view_click_ratio",
                       "views", "clicks", F.col("window_end").alias("detected_at"))


def windowed_bots(events: DataFrame, rules: BotRules = DEFAULT_RULES,
                  time_col: str | Column | None = None) -> DataFrame:
    """Which IPs behaved like bots, and in which window."""
    return bot_windows(sliding_profiles(events, rules, time_col), rules)


def window_totals(events: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Per window: all events (null IP included) and the number of bot IPs."""
    flagged = F.col("ip").isNotNull() & _shortlisted() & rules.is_bot()
    runs = _ip_runs(events, rules).select("first", "last", "events", flagged.alias("_bot"))
    return per_window(runs, rules).groupBy(*WINDOW_COLUMNS).agg(
        F.sum("events").alias("events"), F.count_if("_bot").alias("bots"))


def top_candidates(events: DataFrame, k: int = 20, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Per window, the ``k`` shortlisted IPs with the highest views per click."""
    prof = sliding_profiles(events, rules).where(_shortlisted())
    top = top_k_per_group(prof, WINDOW_COLUMNS, [F.desc("view_click_ratio"), F.asc("ip")], k)
    return top.select(*WINDOW_COLUMNS, "rank", "ip", "events", "views", "clicks",
                      "view_click_ratio", "categories")


def passing_runs(events: DataFrame, rule_sets: list[dict], keys: Sequence[str] = ("ip",)) -> DataFrame:
    """Runs of windows of each ``keys`` group that pass, under each of several detection settings.

    ``rule_sets`` holds dicts with rule_id, rule_name, events_limit,
    categories_limit, ratio_limit, window_seconds and slide_seconds: a small
    settings table read by the caller.  Events are first counted in panes that
    tile the windows of all rule sets.  Those that share window and slide are judged
    on the same profiles.  Columns: rule_id, keys, and the number of ``windows``.
    """
    if not rule_sets:
        raise ValueError("rule_set_sweep needs at least one rule set")
    timings = sorted({(int(r["window_seconds"]), int(r["slide_seconds"])) for r in rule_sets})
    pane = math.gcd(*[s for t in timings for s in t])
    panes = counted(events.where(F.col("ip").isNotNull()), *keys, "category",
                    (_floor_div(F.col("unix_time"), pane) * pane).alias("_t"))
    size, slide = F.col("_timing.size"), F.col("_timing.slide")
    each = F.array(*[F.struct(F.lit(a).cast("bigint").alias("size"), F.lit(b).cast("bigint").alias("slide"))
                     for a, b in timings])
    spans = panes.withColumn("_timing", F.explode(each)).select(
        *keys, size.alias("_size"), slide.alias("_slide"), "category", *COUNTS, *span(F.col("_t"), size, slide))
    runs = profile_runs(spans, [*keys, "_size", "_slide"], F.ceil(F.col("_size") / F.col("_slide"))).withColumn(
        "view_click_ratio", ratio())
    passed = [F.when((F.col("_size") == int(r["window_seconds"])) & (F.col("_slide") == int(r["slide_seconds"]))
                     & (F.col("events") > int(r["events_limit"]))
                     & (F.col("categories") > int(r["categories_limit"]))
                     & (F.col("view_click_ratio") > float(r["ratio_limit"])), F.lit(int(r["rule_id"])).cast("bigint"))
              for r in rule_sets]
    return runs.where(_shortlisted()).select(
        *keys, (F.col("last") - F.col("first") + 1).alias("windows"),
        F.explode(F.array_compact(F.array(*passed))).alias("rule_id"))


def rule_set_sweep(events: DataFrame, rule_sets: list[dict]) -> DataFrame:
    """Bot windows and bot IPs found by each of several detection settings."""
    per_ip = passing_runs(events, rule_sets).groupBy("rule_id", "ip").agg(F.sum("windows").alias("windows"))
    found = per_ip.groupBy("rule_id").agg(
        F.sum("windows").alias("bot_windows"), F.count(F.lit(1)).alias("bot_ips"))
    names = events.sparkSession.createDataFrame(
        [(int(r["rule_id"]), str(r["rule_name"])) for r in rule_sets], "rule_id bigint, rule_name string")
    return (F.broadcast(names).join(found, "rule_id", "left")
            .select("rule_id", "rule_name",
                    F.coalesce("bot_windows", F.lit(0)).cast("bigint").alias("bot_windows"),
                    F.coalesce("bot_ips", F.lit(0)).cast("bigint").alias("bot_ips")))
