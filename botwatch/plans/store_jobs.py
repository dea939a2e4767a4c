"""Jobs over the event store: profiles, the bot rule, windows and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch.functions.times import tick_start
from botwatch.operators import accumulate, profiles, sessions, traffic, windows
from botwatch.operators.blacklist import registry_rows
from botwatch.operators.ranking import global_rank
from botwatch.rules import DEFAULT_RULES
from botwatch.session import run_dir
from botwatch.sources.tables import event_store, rule_sets
from botwatch.storage import BlacklistLog


def event_store_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored events, read by column name."""
    return event_store(spark, data_dir)


def events_of_type(spark: SparkSession, data_dir: str, event_type: str = "view") -> DataFrame:
    """Stored events of one exact type (default ``view``)."""
    return profiles.events_of_type(event_store(spark, data_dir), event_type)


def events_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events of every type per IP."""
    return profiles.events_per_ip(event_store(spark, data_dir))


def events_per_ip_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events per (ip, category)."""
    return profiles.events_per_ip_category(event_store(spark, data_dir))


def categories_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct categories per IP, a missing category counting as one."""
    return profiles.categories_per_ip(event_store(spark, data_dir))


def views_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """View events per IP."""
    return profiles.views_per_ip(event_store(spark, data_dir))


def clicks_per_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click events per IP."""
    return profiles.clicks_per_ip(event_store(spark, data_dir))


def views_with_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """View and click counts of IPs having both."""
    return profiles.views_with_clicks(event_store(spark, data_dir))


def view_click_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, clicks and views per click of IPs having both."""
    return profiles.view_click_ratio(event_store(spark, data_dir))


def bot_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of each IP with views and clicks over the whole store."""
    return profiles.shortlist(event_store(spark, data_dir))


def bot_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bot rule evaluated on every shortlisted IP."""
    return profiles.bot_rule(profiles.shortlist(event_store(spark, data_dir)))


def identify_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot records over the whole store, time ignored."""
    return profiles.identify_bots(profiles.shortlist(event_store(spark, data_dir)))


def count_by_ip_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events counted by (ip, type), largest group first."""
    return profiles.count_by(event_store(spark, data_dir), ["ip", "type"])


def ranked_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlisted IPs numbered by views per click, highest first, ties by IP text."""
    short = profiles.shortlist(event_store(spark, data_dir))
    ranked = global_rank(short, [F.desc("view_click_ratio"), F.asc("ip")])
    return ranked.select("rank", "ip", "events", "views", "clicks", "view_click_ratio",
                         "categories")


def sliding_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every IP profiled in every 10-minute window sliding by one minute."""
    return windows.sliding_profiles(event_store(spark, data_dir), DEFAULT_RULES)


def windowed_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot IPs per 10-minute sliding window of the stored events."""
    return windows.windowed_bots(event_store(spark, data_dir), DEFAULT_RULES)


def window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window: events and bot IPs."""
    return windows.window_totals(event_store(spark, data_dir), DEFAULT_RULES)


def top_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sliding window, the twenty IPs with the highest views per click."""
    return windows.top_candidates(event_store(spark, data_dir), 20, DEFAULT_RULES)


def rule_set_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot windows and bot IPs found by each stored rule set.

    The rule-set table holds a handful of settings rows; they are read on the
    driver to build one plan that scans the events once for all of them.
    """
    settings = [r.asDict() for r in rule_sets(spark, data_dir).collect()]
    return windows.rule_set_sweep(event_store(spark, data_dir), settings)


def ip_category_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP and day, the share of events in its top category."""
    return traffic.category_spread(event_store(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly totals of stored events."""
    return traffic.hourly_traffic(event_store(spark, data_dir))


def category_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category: views, clicks, IPs and click rate."""
    return traffic.category_click_rates(event_store(spark, data_dir))


def top_ips_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the ten IPs with the most stored events."""
    return traffic.top_ips_per_day(event_store(spark, data_dir), 10)


def heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, IPs sending at least one percent of the stored events."""
    return traffic.heavy_hitter_ips(event_store(spark, data_dir), 0.01)


def distinct_ips_per_hour_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct IPs per hour of stored traffic."""
    return traffic.distinct_ips_per_hour_approx(event_store(spark, data_dir))


def event_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of per-window event counts, to tune the events limit."""
    return traffic.event_count_quantiles(event_store(spark, data_dir))


def view_only_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs with many views over many categories and no click."""
    return profiles.view_only_crawlers(event_store(spark, data_dir))


def ip_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of each IP split by 30 minutes of silence."""
    return sessions.ip_sessions(event_store(spark, data_dir))


def session_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that pass the bot rule."""
    return sessions.session_bots(sessions.ip_sessions(event_store(spark, data_dir)))


def type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types that look like views or clicks but do not match exactly."""
    return traffic.type_variants(event_store(spark, data_dir))


def malformed_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored IP texts that are not valid addresses."""
    return traffic.malformed_ips(event_store(spark, data_dir))


def store_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events stored more than once."""
    return traffic.store_duplicates(event_store(spark, data_dir))


def store_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per write batch: rows, IPs, time range, late and untimed rows."""
    return traffic.store_batch_stats(event_store(spark, data_dir))


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return.  The shortlist is written as joins of separate counts,
# independently of the single aggregation the jobs use.

_SHORTLIST_SQL = """
WITH ev AS (SELECT ip, count(*) AS events FROM event_store WHERE ip IS NOT NULL GROUP BY ip),
vw AS (SELECT ip, count(*) AS views FROM event_store WHERE type = 'view' GROUP BY ip),
ck AS (SELECT ip, count(*) AS clicks FROM event_store WHERE type = 'click' GROUP BY ip),
ct AS (SELECT ip, count(*) AS categories
       FROM (SELECT DISTINCT ip, category FROM event_store) GROUP BY ip)
SELECT ev.ip, ev.events, vw.views, ck.clicks,
       vw.views::DOUBLE / ck.clicks AS view_click_ratio, ct.categories
FROM ev JOIN vw USING (ip) JOIN ck USING (ip) JOIN ct USING (ip)
"""

# Every (window, ip) of 600 s windows sliding by 60 s, events counted once per window.
_SLIDING_SQL = """
WITH w AS (
  SELECT e.*, (floor(unix_time / 60) * 60 - k * 60)::BIGINT AS ws
  FROM event_store e, range(0, 10) r(k)
  WHERE ip IS NOT NULL
), w2 AS (SELECT * FROM w WHERE ws + 600 > unix_time)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, ip,
       count(*) AS events,
       count(*) FILTER (WHERE type = 'view') AS views,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       CASE WHEN count(*) FILTER (WHERE type = 'click') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE type = 'view'))::DOUBLE
                 / count(*) FILTER (WHERE type = 'click') END AS view_click_ratio,
       count(DISTINCT coalesce(category, chr(0) || 'null')) AS categories
FROM w2 GROUP BY ws, ip
"""

EVENT_STORE_SCAN_SQL = "SELECT * FROM event_store"
EVENTS_OF_VIEW_TYPE_SQL = "SELECT * FROM event_store WHERE type = 'view'"
EVENTS_PER_IP_SQL = "SELECT ip, count(*) AS events FROM event_store GROUP BY ip"
EVENTS_PER_IP_CATEGORY_SQL = (
    "SELECT ip, category, count(*) AS events FROM event_store GROUP BY ip, category")
CATEGORIES_PER_IP_SQL = """
SELECT ip, count(*) AS categories FROM (SELECT DISTINCT ip, category FROM event_store) GROUP BY ip
"""
VIEWS_PER_IP_SQL = "SELECT ip, count(*) AS views FROM event_store WHERE type = 'view' GROUP BY ip"
CLICKS_PER_IP_SQL = "SELECT ip, count(*) AS clicks FROM event_store WHERE type = 'click' GROUP BY ip"
VIEWS_WITH_CLICKS_SQL = """
SELECT v.ip, v.views, c.clicks
FROM (SELECT ip, count(*) AS views FROM event_store WHERE type = 'view' AND ip IS NOT NULL GROUP BY ip) v
JOIN (SELECT ip, count(*) AS clicks FROM event_store WHERE type = 'click' GROUP BY ip) c USING (ip)
"""
VIEW_CLICK_RATIO_SQL = f"""
SELECT ip, views, clicks, views::DOUBLE / clicks AS view_click_ratio FROM ({VIEWS_WITH_CLICKS_SQL})
"""
BOT_SHORTLIST_SQL = _SHORTLIST_SQL
BOT_RULE_SQL = f"""
SELECT ip, events, categories, view_click_ratio,
       events > 5 AND categories > 4 AND view_click_ratio > 3 AS is_bot
FROM ({_SHORTLIST_SQL})
"""
IDENTIFY_BOTS_SQL = f"""
SELECT ip, events, categories, view_click_ratio, views, clicks FROM ({_SHORTLIST_SQL})
WHERE events > 5 AND categories > 4 AND view_click_ratio > 3
"""
COUNT_BY_IP_TYPE_SQL = "SELECT ip, type, count(*) AS count FROM event_store GROUP BY ip, type"
RANKED_IPS_SQL = f"""
SELECT row_number() OVER (ORDER BY view_click_ratio DESC, ip COLLATE "C" ASC) AS rank,
       ip, events, views, clicks, view_click_ratio, categories
FROM ({_SHORTLIST_SQL})
"""
SLIDING_PROFILES_SQL = _SLIDING_SQL
WINDOWED_BOTS_SQL = f"""
SELECT window_start, window_end, ip, events, categories, view_click_ratio, views, clicks,
       window_end AS detected_at
FROM ({_SLIDING_SQL})
WHERE views >= 1 AND clicks >= 1 AND events > 5 AND categories > 4 AND view_click_ratio > 3
"""
WINDOW_TOTALS_SQL = f"""
WITH w AS (
  SELECT (floor(unix_time / 60) * 60 - k * 60)::BIGINT AS ws, unix_time
  FROM event_store e, range(0, 10) r(k)
), tot AS (SELECT ws, count(*) AS events FROM w WHERE ws + 600 > unix_time GROUP BY ws),
bots AS (SELECT window_start, count(*) AS bots FROM ({WINDOWED_BOTS_SQL}) GROUP BY window_start)
SELECT to_timestamp(ws) AS window_start, to_timestamp(ws + 600) AS window_end, events,
       coalesce(bots, 0) AS bots
FROM tot LEFT JOIN bots ON bots.window_start = to_timestamp(tot.ws)
"""
TOP_CANDIDATES_SQL = f"""
SELECT window_start, window_end, rank, ip, events, views, clicks, view_click_ratio, categories
FROM (SELECT *, row_number() OVER (PARTITION BY window_start
                                   ORDER BY view_click_ratio DESC, ip COLLATE "C") AS rank
      FROM ({_SLIDING_SQL}) WHERE views >= 1 AND clicks >= 1)
WHERE rank <= 20
"""
IP_CATEGORY_SPREAD_SQL = """
WITH c AS (
  SELECT ip, DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day, category,
         count(*) AS n
  FROM event_store WHERE unix_time > 0 AND ip IS NOT NULL GROUP BY ALL
), r AS (SELECT *, row_number() OVER (PARTITION BY ip, day ORDER BY n DESC, category NULLS LAST)
                     AS rn FROM c)
SELECT ip, day, sum(n)::BIGINT AS events, count(*) AS categories,
       max(category) FILTER (WHERE rn = 1) AS top_category, max(n)::DOUBLE / sum(n) AS top_share
FROM r GROUP BY ip, day
"""
HOURLY_TRAFFIC_SQL = """
SELECT to_timestamp(floor(unix_time / 3600) * 3600) AS hour, count(*) AS events,
       count(*) FILTER (WHERE type = 'view') AS views,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       count(DISTINCT ip) AS ips,
       CASE WHEN count(*) FILTER (WHERE type = 'click') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE type = 'view'))::DOUBLE
                 / count(*) FILTER (WHERE type = 'click') END AS view_click_ratio
FROM event_store WHERE unix_time > 0 GROUP BY 1
"""
CATEGORY_CLICK_RATES_SQL = """
SELECT category, count(*) FILTER (WHERE type = 'view') AS views,
       count(*) FILTER (WHERE type = 'click') AS clicks, count(DISTINCT ip) AS ips,
       CASE WHEN count(*) FILTER (WHERE type = 'view') = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE type = 'click'))::DOUBLE
                 / count(*) FILTER (WHERE type = 'view') END AS click_rate
FROM event_store GROUP BY category
"""
TOP_IPS_PER_DAY_SQL = """
SELECT day, rank, ip, events FROM (
  SELECT day, ip, events,
         row_number() OVER (PARTITION BY day ORDER BY events DESC, ip COLLATE "C") AS rank
  FROM (SELECT DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day, ip,
               count(*) AS events
        FROM event_store WHERE unix_time > 0 AND ip IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 10
"""
VIEW_ONLY_CRAWLERS_SQL = """
SELECT ip, count(*) AS events, count(*) FILTER (WHERE type = 'view') AS views,
       count(DISTINCT coalesce(category, chr(0) || 'null')) AS categories
FROM event_store WHERE ip IS NOT NULL GROUP BY ip
HAVING count(*) FILTER (WHERE type = 'click') = 0
   AND count(*) FILTER (WHERE type = 'view') >= 10
   AND count(DISTINCT coalesce(category, chr(0) || 'null')) > 4
"""
_SESSIONS_SQL = """
WITH t AS (
  SELECT *, CASE WHEN lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) IS NULL
                   OR unix_time - lag(unix_time) OVER (PARTITION BY ip ORDER BY unix_time) > 1800
                 THEN 1 ELSE 0 END AS brk
  FROM event_store WHERE unix_time > 0 AND ip IS NOT NULL
), s AS (SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY unix_time
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM t)
SELECT ip, to_timestamp(min(unix_time)) AS session_start, to_timestamp(max(unix_time)) AS session_end,
       count(*) AS events, count(*) FILTER (WHERE type = 'view') AS views,
       count(*) FILTER (WHERE type = 'click') AS clicks,
       count(DISTINCT coalesce(category, chr(0) || 'null')) AS categories
FROM s GROUP BY ip, sid
"""
IP_SESSIONS_SQL = _SESSIONS_SQL
SESSION_BOTS_SQL = f"""
SELECT ip, session_start, session_end, events, categories, views::DOUBLE / clicks AS view_click_ratio,
       views, clicks
FROM ({_SESSIONS_SQL})
WHERE views >= 1 AND clicks >= 1 AND events > 5 AND categories > 4 AND views::DOUBLE / clicks > 3
"""
TYPE_VARIANTS_SQL = """
SELECT type, lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) AS normalized, count(*) AS rows
FROM event_store WHERE type IS NOT NULL AND type NOT IN ('view', 'click')
GROUP BY type HAVING lower(regexp_replace(type, '^\\s+|\\s+$', '', 'g')) IN ('view', 'click')
"""
STORE_DUPLICATES_SQL = """
SELECT unix_time, category, ip, type, count(*) AS copies, count(DISTINCT batch_id) AS batches
FROM event_store GROUP BY ALL HAVING count(*) > 1
"""
STORE_BATCH_STATS_SQL = """
SELECT batch_id, to_timestamp(1772409600 + batch_id * 60) AS batch_start, count(*) AS rows,
       count(DISTINCT ip) AS ips,
       to_timestamp(min(unix_time) FILTER (WHERE unix_time > 0)) AS min_event_time,
       to_timestamp(max(unix_time) FILTER (WHERE unix_time > 0)) AS max_event_time,
       count(*) FILTER (WHERE unix_time > 0 AND unix_time < 1772409600 + batch_id * 60 - 120) AS late_rows,
       count(*) FILTER (WHERE unix_time = 0) AS untimed_rows
FROM event_store GROUP BY batch_id
"""


def detect_in_store(spark: SparkSession, data_dir: str, log: BlacklistLog) -> None:
    """Replay store-until-detection over the stored write batches; log each bot at its batch's end."""
    found = accumulate.accumulating_bots(event_store(spark, data_dir), DEFAULT_RULES)
    log.write(registry_rows(found, tick_start(F.col("batch_id") + 1)), "accumulating_bots")


def accumulating_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store-until-detection job over the stored write batches, as the blacklist log holds it."""
    log = BlacklistLog.create(spark, run_dir(spark, "accumulating-bots"))
    detect_in_store(spark, data_dir, log)
    return log.read().select(*accumulate.ACCUMULATED_COLUMNS)


RULE_SET_SWEEP_SQL = """
WITH w AS (
  SELECT rs.rule_id, e.ip, e.category, e.type,
         (floor(e.unix_time / rs.slide_seconds) * rs.slide_seconds - k * rs.slide_seconds)::BIGINT
           AS ws, e.unix_time, rs.window_seconds
  FROM event_store e, rule_sets rs,
       range(0, 24) r(k)
  WHERE e.ip IS NOT NULL AND k < ceil(rs.window_seconds / rs.slide_seconds)
), p AS (
  SELECT rule_id, ws, ip, count(*) AS events,
         count(*) FILTER (WHERE type = 'view') AS views,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(DISTINCT coalesce(category, chr(0) || 'null')) AS categories
  FROM w WHERE ws + window_seconds > unix_time GROUP BY ALL
), b AS (
  SELECT p.rule_id, p.ip FROM p JOIN rule_sets rs USING (rule_id)
  WHERE views >= 1 AND clicks >= 1 AND events > rs.events_limit
    AND categories > rs.categories_limit AND views::DOUBLE / clicks > rs.ratio_limit
)
SELECT rs.rule_id, rs.rule_name, count(b.ip) AS bot_windows, count(DISTINCT b.ip) AS bot_ips
FROM rule_sets rs LEFT JOIN b USING (rule_id) GROUP BY rs.rule_id, rs.rule_name
"""

# Exact heavy hitters: IPs with at least one percent of their day's timed events.
HEAVY_HITTER_IPS_SQL = """
WITH d AS (SELECT DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day, ip
           FROM event_store WHERE unix_time > 0),
t AS (SELECT day, count(*) AS n FROM d GROUP BY day),
c AS (SELECT day, ip, count(*) AS events FROM d WHERE ip IS NOT NULL GROUP BY day, ip)
SELECT c.day, c.ip, c.events FROM c JOIN t USING (day) WHERE c.events >= 0.01 * t.n
"""
