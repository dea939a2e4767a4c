"""The blacklist: a log of detections resolved at read time.

Parquet files cannot be updated in place, so the blacklist is an
append-only detection log.  Reads resolve it:

* unkeyed: every write that is still within its time to live;
* keyed: per IP the latest write (by written_at, then entry_key), dropped
  once its time to live has passed.  A later write replaces the metrics and
  restarts the time to live.

Stored metrics are copied, never recomputed, and IPs are exact text.
Filters on ``written_at`` are simple range predicates so that they reach
the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from botwatch.functions.addresses import ipv4_subnet24
from botwatch.functions.times import day_of, day_of_seconds, epoch_seconds, tick_of, ts_lit
from botwatch.operators.islands import island_starts, previous_near
from botwatch.operators.joins import BROADCAST_ROWS, broadcast_if_small
from botwatch.rules import DEFAULT_RULES, BotRules

DEFAULT_TTL = timedelta(days=5)

KEYED_COLUMNS = ["ip", "entry_key", "events", "categories", "view_click_ratio", "views",
                 "clicks", "detected_at", "written_at", "expires_at"]


def _micros(td: timedelta) -> int:
    return int(td.total_seconds() * 1_000_000)


def registry_rows(detections: DataFrame, written_at: Column | str = "detected_at") -> DataFrame:
    """Detections in the form of the blacklist log; expiry counts from ``written_at``.

    By default a detection is written when it is made, at its window's end.
    Keys and times follow from the detection, so a replay gives the same rows.
    """
    at = F.col(written_at) if isinstance(written_at, str) else written_at
    rows = detections.withColumn("written_at", at)
    batch = F.col("batch_id") if "batch_id" in detections.columns else tick_of("detected_at")
    return rows.select(
        F.xxhash64("ip", "written_at").alias("entry_key"), batch.alias("batch_id"), "ip", "events",
        "categories", "view_click_ratio", "views", "clicks", "detected_at", "written_at")


def with_expiry(log: DataFrame, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Add ``expires_at = written_at + ttl``."""
    return log.withColumn(
        "expires_at", F.timestamp_micros(F.unix_micros("written_at") + F.lit(_micros(ttl))))


def live_writes(log: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Writes alive at ``as_of``: written at or before it, and less than ``ttl`` before it."""
    at = ts_lit(as_of)
    oldest = ts_lit(as_of - ttl)
    return log.where((F.col("written_at") <= at) & (F.col("written_at") > oldest))


def latest_per_ip(log: DataFrame) -> DataFrame:
    """Per IP the row with the largest (written_at, entry_key).

    ``max_by`` is partially aggregated before the shuffle, so an IP written in
    every tick sends one row per task, not all its writes.
    """
    cols = [c for c in log.columns if c != "ip"]
    order = F.struct("written_at", "entry_key")
    latest = log.groupBy("ip").agg(F.max_by(F.struct(*cols), order).alias("r"))
    return latest.select("ip", *[F.col(f"r.{c}").alias(c) for c in cols])


def upserted(table: DataFrame, writes: DataFrame) -> DataFrame:
    """A table keyed by IP after more writes; writing a row again changes nothing."""
    return latest_per_ip(table.unionByName(writes))


def keyed(log: DataFrame, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Keyed blacklist without expiry: each IP's last write, with its expiry time."""
    return with_expiry(latest_per_ip(log), ttl).select(*KEYED_COLUMNS)


def keyed_at(log: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Keyed blacklist at ``as_of``: each IP's latest write at or before it, if still alive.

    Any IP with a live write has its latest write among the live writes, so
    only those are read.
    """
    return keyed(live_writes(log, as_of, ttl), ttl)


def shared_at(log: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Keyed blacklist over the writes of several detectors (column ``detector``).

    Of writes at one time, that of the detector whose name sorts first counts.
    ``detectors`` is the number of detectors with a live write for the IP.
    """
    metrics = ["detector", "events", "categories", "view_click_ratio", "views", "clicks", "written_at"]
    newest_first = F.struct(-F.unix_micros("written_at"), "detector", "entry_key")
    per_ip = live_writes(log, as_of, ttl).groupBy("ip").agg(
        F.min_by(F.struct(*metrics), newest_first).alias("w"),
        F.size(F.collect_set("detector")).cast("bigint").alias("detectors"))
    return with_expiry(per_ip.select("ip", "w.*", "detectors"), ttl).select(
        "ip", *metrics, "expires_at", "detectors")


def unkeyed_at(log: DataFrame, as_of: datetime, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Every write alive at ``as_of``; each write expires on its own."""
    return live_writes(log, as_of, ttl)


def history(log: DataFrame) -> DataFrame:
    """Per IP: detections, distinct batches, first and last detection, largest event count."""
    return log.groupBy("ip").agg(
        F.count(F.lit(1)).alias("detections"),
        F.count_distinct("batch_id").alias("batches"),
        F.min("detected_at").alias("first_detected"),
        F.max("detected_at").alias("last_detected"),
        F.max("events").alias("max_events"))


def repeat_offenders(log: DataFrame, min_days: int = 3) -> DataFrame:
    """IPs detected on at least ``min_days`` distinct UTC days."""
    return (log.groupBy("ip")
            .agg(F.count_distinct(day_of("detected_at")).alias("days"),
                 F.count(F.lit(1)).alias("detections"))
            .where(F.col("days") >= min_days))


def bot_subnets(log: DataFrame, min_ips: int = 3) -> DataFrame:
    """IPv4 /24 networks holding at least ``min_ips`` distinct blacklisted IPs."""
    nets = log.withColumn("subnet", ipv4_subnet24("ip")).where(F.col("subnet").isNotNull())
    return (nets.groupBy("subnet")
            .agg(F.count_distinct("ip").alias("bot_ips"), F.count(F.lit(1)).alias("detections"))
            .where(F.col("bot_ips") >= min_ips))


def intervals(log: DataFrame, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Per IP the maximal periods on the blacklist.

    Each write covers ``[written_at, written_at + ttl)``; covers that overlap
    or touch merge.  Columns: ip, live_from, live_until (exclusive), writes.
    """
    gap = _micros(ttl)
    w = log.select("ip", F.unix_micros("written_at").alias("_t"))
    starts = island_starts(w, ["ip"], "_t", gap)
    tagged = w.join(starts, ["ip", "_t"])
    return (tagged.groupBy("ip", "island_start")
            .agg(F.max("_t").alias("_last"), F.count(F.lit(1)).alias("writes"))
            .select("ip", F.timestamp_micros("island_start").alias("live_from"),
                    F.timestamp_micros(F.col("_last") + F.lit(gap)).alias("live_until"),
                    "writes"))


def new_alerts(log: DataFrame, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Writes of IPs that were not on the blacklist at the moment of writing.

    A write is new when no strictly earlier write of the same IP is still
    alive at its time.
    """
    gap = _micros(ttl)
    w = log.withColumn("_t", F.unix_micros("written_at"))
    prev = previous_near(w.select("ip", "_t"), ["ip"], "_t", gap)
    fresh = prev.where(F.col("prev").isNull() | (F.col("_t") - F.col("prev") >= gap)) \
        .select("ip", "_t")
    return w.join(fresh, ["ip", "_t"], "left_semi").select(
        "entry_key", "ip", "detected_at", "written_at", "events")


def diff(log: DataFrame, a: datetime, b: datetime, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """IPs that entered (``added``) or left (``removed``) the keyed blacklist between a and b.

    One aggregation marks, per IP, whether it has a live write at each time.
    """
    def alive(t: datetime) -> Column:
        return (F.col("written_at") <= ts_lit(t)) & (F.col("written_at") > ts_lit(t - ttl))
    lo, hi = min(a, b) - ttl, max(a, b)
    flags = (log.where((F.col("written_at") > ts_lit(lo)) & (F.col("written_at") <= ts_lit(hi)))
             .groupBy("ip").agg(F.max(alive(a).cast("int")).alias("_a"),
                                F.max(alive(b).cast("int")).alias("_b")))
    return flags.where(F.col("_a") != F.col("_b")).select(
        "ip", F.when(F.col("_b") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def live_daily(log: DataFrame, first_day: datetime, last_day: datetime,
               ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Keyed blacklist size at each UTC midnight from ``first_day`` to ``last_day``.

    Each write makes its IP live at the midnights in ``[written_at,
    written_at + ttl)``; those (ip, day) pairs are generated per write, made
    distinct, and compared with the day before per IP.  Columns: day,
    live_ips, added, expired.
    """
    d0 = epoch_seconds(first_day) // 86400
    d1 = epoch_seconds(last_day) // 86400
    t = F.unix_micros("written_at")
    day_us = 86_400_000_000
    first = F.greatest(F.ceil(t / F.lit(day_us)), F.lit(d0))
    last = F.least(F.ceil((t + F.lit(_micros(ttl))) / F.lit(day_us)) - 1, F.lit(d1))
    relevant = log.where((F.col("written_at") > ts_lit(_utc(d0) - ttl))
                         & (F.col("written_at") <= ts_lit(_utc(d1))))
    live = (relevant.where(first <= last)
            .select("ip", F.explode(F.sequence(first, last)).alias("d"))
            .distinct())
    w = Window.partitionBy("ip").orderBy("d")
    marked = live.select(
        "ip", "d",
        F.coalesce(F.lag("d").over(w) == F.col("d") - 1, F.lit(False)).alias("_had"),
        F.coalesce(F.lead("d").over(w) == F.col("d") + 1, F.lit(False)).alias("_keeps"))
    per_day = marked.groupBy("d").agg(
        F.count(F.lit(1)).alias("live_ips"),
        F.count_if(~F.col("_had")).alias("added"))
    gone = (marked.where(~F.col("_keeps") & (F.col("d") < d1))
            .groupBy((F.col("d") + 1).alias("d")).agg(F.count(F.lit(1)).alias("expired")))
    days = log.sparkSession.range(d0, d1 + 1).select(F.col("id").alias("d"))
    return (days.join(per_day, "d", "left").join(gone, "d", "left")
            .select(F.date_from_unix_date(F.col("d").cast("int")).alias("day"),
                    F.coalesce("live_ips", F.lit(0)).cast("bigint").alias("live_ips"),
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added"),
                    F.coalesce("expired", F.lit(0)).cast("bigint").alias("expired")))


def _utc(day: int) -> datetime:
    return datetime.fromtimestamp(day * 86400, tz=timezone.utc)


# Above this many merged intervals the blacklist is not broadcast; the
# events are then joined by (ip, hour) with adaptive skew splitting.
BROADCAST_INTERVAL_ROWS = BROADCAST_ROWS
_HOUR_US = 3_600_000_000


def mark_blocked(events: DataFrame, log: DataFrame, ttl: timedelta = DEFAULT_TTL,
                 broadcast_rows: int = BROADCAST_INTERVAL_ROWS) -> DataFrame:
    """Events with ``blocked``: the IP was on the blacklist at the event's time.

    An event at second t of an IP is blocked when some write of the IP has
    ``written_at <= t < written_at + ttl``.  The writes are first merged into
    disjoint intervals, so an event matches at most one.  When the interval
    table is small enough (counted, not guessed) it is broadcast and the
    events are never shuffled; otherwise both sides are keyed by (ip, hour),
    intervals repeated for every hour they cover, so one busy IP is spread
    over its hours.
    """
    iv = intervals(log, ttl).select(
        F.col("ip").alias("_ip"), F.unix_micros("live_from").alias("_from"),
        F.unix_micros("live_until").alias("_until"))
    t_us = F.col("unix_time") * F.lit(1_000_000)
    in_range = (F.col("_from") <= t_us) & (t_us < F.col("_until"))
    if iv.count() <= broadcast_rows:
        joined = events.join(F.broadcast(iv), (events["ip"] == F.col("_ip")) & in_range, "left")
    else:
        hours = iv.withColumn("_h", F.explode(F.sequence(
            F.floor(F.col("_from") / _HOUR_US), F.floor((F.col("_until") - 1) / _HOUR_US))))
        ev = events.withColumn("_eh", F.floor(F.col("unix_time") / 3600))
        joined = ev.join(hours, (ev["ip"] == F.col("_ip")) & (F.col("_eh") == F.col("_h"))
                         & in_range, "left").drop("_eh", "_h")
    return joined.withColumn("blocked", F.col("_ip").isNotNull()).drop("_ip", "_from", "_until")


def blocked_traffic_share(events: DataFrame, log: DataFrame,
                          ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Per UTC day of event time: events, blocked events and their share."""
    marked = mark_blocked(events.where(F.col("unix_time") > 0).select("ip", "unix_time"), log, ttl)
    return (marked.groupBy(day_of_seconds("unix_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("events"), F.count_if("blocked").alias("blocked_events"))
            .withColumn("blocked_share",
                        F.try_divide(F.col("blocked_events").cast("double"), F.col("events"))))


def partner_share(events: DataFrame, bots: DataFrame, rules: BotRules = DEFAULT_RULES) -> DataFrame:
    """Per ``partner``: events, those within a detected window of their IP, and their share.

    ``bots`` are detected windows.  An event counts once, however many windows
    hold it.  Counts per IP come first, so a large partner is spread over tasks.
    """
    windows = bots.select("ip", F.col("window_start").alias("written_at"))
    per_ip = mark_blocked(events, windows, rules.window).groupBy("partner", "ip").agg(
        F.count(F.lit(1)).alias("events"), F.count_if("blocked").alias("bot_events"))
    return (per_ip.groupBy("partner").agg(F.sum("events").alias("events"),
                                          F.sum("bot_events").alias("bot_events"),
                                          F.count_if(F.col("bot_events") > 0).alias("bot_ips"))
            .withColumn("bot_share", F.col("bot_events").cast("double") / F.col("events")))


_DAY_US = 86_400_000_000


def _lifetime(gap_us: Column) -> Column:
    """The shortest time to live, in days, that outlasts a gap."""
    return F.floor(gap_us / F.lit(_DAY_US)) + 1


def ttl_sweep(events: DataFrame, log: DataFrame, longest: int = 10) -> DataFrame:
    """Blocked traffic and live IPs per UTC day, for each time to live from 1 to ``longest`` days.

    An event is blocked under every time to live longer than the time since its
    IP's latest write, so one pass finds each event's shortest one, and the
    counts are summed up.  Live IPs are those at the midnight that ends the day.
    Columns: ttl_days, day, events, blocked_events, blocked_share, live_ips.
    """
    timed = events.where(F.col("unix_time") > 0)
    day = F.floor(F.col("unix_time") / 86400)
    totals = timed.groupBy(day.alias("d")).agg(F.count(F.lit(1)).alias("events"))

    writes = log.select("ip", F.unix_micros("written_at").alias("t")).where("ip IS NOT NULL").distinct()
    listed = broadcast_if_small(writes.select("ip").distinct())
    per_second = timed.join(listed, "ip").groupBy("ip", "unix_time").agg(F.count(F.lit(1)).alias("n"))
    line = per_second.select("ip", (F.col("unix_time") * 1_000_000).alias("t"), F.lit(None).cast("bigint")
                             .alias("w"), "n").unionByName(
        writes.select("ip", "t", F.col("t").alias("w"), F.lit(0).cast("bigint").alias("n")))
    # The latest write so far: within the hour by a window over (ip, hour), before it from
    # one row per (ip, hour), so a busy IP is spread over its hours.
    line = line.withColumn("hour", F.floor(F.col("t") / _HOUR_US))
    within = Window.partitionBy("ip", "hour").orderBy("t").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("ip").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = line.groupBy("ip", "hour").agg(F.max("w").alias("w")).select(
        "ip", "hour", F.max("w").over(before).alias("earlier"))
    since = line.withColumn("latest", F.max("w").over(within)).where("n > 0").join(
        earlier, ["ip", "hour"]).select(
        F.floor(F.col("t") / _DAY_US).alias("d"), "n",
        _lifetime(F.col("t") - F.coalesce("latest", "earlier")).alias("ttl"))
    blocked = since.where(F.col("ttl") <= longest).groupBy("d", "ttl").agg(
        F.sum("n").alias("blocked"), F.lit(0).cast("bigint").alias("live"))

    # A write is within the day before the next midnight, and a day older at each one after.
    ends = writes.select("ip", F.ceil(F.col("t") / _DAY_US).alias("m")).distinct().select(
        "ip", "m", F.explode(F.sequence(F.lit(1), F.lit(longest))).alias("ttl"))
    live = (ends.groupBy("ip", (F.col("m") + F.col("ttl") - 2).alias("d")).agg(F.min("ttl").alias("ttl"))
            .groupBy("d", "ttl").agg(F.lit(0).cast("bigint").alias("blocked"), F.count(F.lit(1)).alias("live")))
    counts = blocked.unionByName(live).select(
        "d", F.explode(F.sequence(F.col("ttl").cast("int"), F.lit(longest))).alias("ttl"), "blocked", "live"
    ).groupBy("d", "ttl").agg(F.sum("blocked").alias("blocked"), F.sum("live").alias("live"))
    every = totals.withColumn("ttl", F.explode(F.sequence(F.lit(1), F.lit(longest))))
    blocked_events = F.coalesce("blocked", F.lit(0)).cast("bigint")
    return every.join(counts, ["d", "ttl"], "left").select(
        F.col("ttl").cast("bigint").alias("ttl_days"),
        F.date_from_unix_date(F.col("d").cast("int")).alias("day"), "events",
        blocked_events.alias("blocked_events"),
        (blocked_events.cast("double") / F.col("events")).alias("blocked_share"),
        F.coalesce("live", F.lit(0)).cast("bigint").alias("live_ips"))


def clean_events(events: DataFrame, log: DataFrame, ttl: timedelta = DEFAULT_TTL) -> DataFrame:
    """Events minus those from IPs blacklisted at the event's time; columns unchanged."""
    cols = events.columns
    return mark_blocked(events, log, ttl).where(~F.col("blocked")).select(*cols)
