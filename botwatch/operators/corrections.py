"""Detections that differ between subsets of the same events.

A stream misses events that come after their window closed, and a detector of
one source misses what an IP sends elsewhere.  The subsets' profiles of an IP
are worked out side by side, so no result has to be joined with another.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.operators.profiles import CLICK, VIEW, is_type, ratio
from botwatch.operators.windows import (WINDOW_COLUMNS, counted, first_after, per_window, profile_runs,
                                        sizes, span, span_length)
from botwatch.rules import DEFAULT_RULES, BotRules

METRICS = ["events", "categories", "view_click_ratio", "views", "clicks"]
EVENT = ["unix_time", "category", "ip", "type"]


def subset_profiles(spans: DataFrame, subsets: Sequence[str], rules: BotRules = DEFAULT_RULES
                    ) -> DataFrame:
    """Per run of windows and IP, a struct of each subset's metrics and ``is_bot``.

    ``spans`` are those of ``profile_runs``, with the ``subset`` that they count in.
    """
    runs = profile_runs(spans, ["ip"], span_length(rules), subsets)

    def judged(s: str) -> Column:
        named = {m: F.col(f"{s}_{m}") for m in METRICS}
        seen = (named["views"] >= 1) & (named["clicks"] >= 1)
        passes = rules.is_bot(*[f"{s}_{m}" for m in METRICS[:3]])
        return F.struct(*[c.alias(m) for m, c in named.items()], (seen & passes).alias("is_bot")).alias(s)

    ratios = {f"{s}_view_click_ratio": ratio(f"{s}_views", f"{s}_clicks") for s in subsets}
    return runs.withColumns(ratios).select("first", "last", "ip", *[judged(s) for s in subsets])


def late_corrections(arrivals: DataFrame, delay: timedelta = timedelta(minutes=2),
                     rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Windows that are detected live or with all events: profiles ``live`` and ``complete``.

    ``arrivals`` are events with their time of arrival ``kafka_ts``.  A live
    window closes ``delay`` after its end.
    """
    size, slide = sizes(rules)
    waits = size * 1_000_000 + int(delay.total_seconds() * 1_000_000)
    still_open = first_after(F.unix_micros("kafka_ts") - waits, slide * 1_000_000)
    first, last = F.col("first"), F.col("last")
    begins = {"complete": first, "live": F.when(still_open.isNotNull(), F.greatest(first, still_open))}
    views = F.array(*[F.struct(F.lit(s).alias("subset"), c.alias("first")) for s, c in begins.items()])
    spans = arrivals.where(F.col("ip").isNotNull()).select(
        "ip", "category", "type", "kafka_ts", *span(F.col("unix_time"), size, slide)).select(
        "ip", "category", "type", last, F.inline(views)).where(F.col("first") <= last)
    profiles = subset_profiles(counted(spans, "ip", "category", "subset", "first", "last"),
                               list(begins), rules)
    return per_window(profiles.where("live.is_bot OR complete.is_bot"), rules)


def changes(corrections: DataFrame) -> DataFrame:
    """What ``late_corrections`` adds to the live detections or withdraws, with the complete metrics."""
    change = F.when(F.col("complete.is_bot"), "add").otherwise("withdraw")
    return corrections.where("live.is_bot <> complete.is_bot").select(
        *WINDOW_COLUMNS, "ip", change.alias("change"), *[f"complete.{m}" for m in METRICS])


def bots_over_sources(sources: Mapping[str, DataFrame], rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Bot windows over the events of all sources; ``hidden`` if no source shows them by itself.

    Sources may pass on each other's events, so an event counts as often as
    in the source that has it most often.
    """
    rows = reduce(DataFrame.unionByName, [df.select(*EVENT, F.lit(s).alias("source"))
                                          for s, df in sources.items()])
    merged = rows.groupBy(*EVENT).agg(*[F.count_if(F.col("source") == s).alias(s) for s in sources])
    subsets = {"together": F.greatest(*sources)} | {s: F.col(s) for s in sources}
    times = F.array(*[F.struct(F.lit(s).alias("subset"), n.alias("events")) for s, n in subsets.items()])
    spans = merged.where(F.col("ip").isNotNull()).select(
        "ip", "category", "type", *span(F.col("unix_time"), *sizes(rules)), F.inline(times)).where("events > 0")
    spans = spans.withColumns({c: F.when(is_type(t), F.col("events")).otherwise(0)
                               for c, t in (("views", VIEW), ("clicks", CLICK))}).drop("type")
    alone = reduce(Column.__or__, [F.col(f"{s}.is_bot") for s in sources])
    found = subset_profiles(spans, list(subsets), rules).where("together.is_bot")
    return per_window(found, rules).select(
        *WINDOW_COLUMNS, "ip", *[f"together.{m}" for m in METRICS], (~alone).alias("hidden"))
