"""Jobs over the analysts' verdicts and the daily IP profiles."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from botwatch.operators import blacklist, verdicts
from botwatch.session import run_dir
from botwatch.sources.tables import bot_registry, event_store, review_verdicts, rule_sets

# Instant at which verdicts are applied to the blacklist.
RELEASE_AT = datetime(2026, 3, 10, tzinfo=timezone.utc)
# Instant for which the analysts' queue is made.
REVIEW_AT = datetime(2026, 3, 9, tzinfo=timezone.utc)


def verdict_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IP-days whose reviewers disagree."""
    return verdicts.conflicts(review_verdicts(spark, data_dir))


def verdict_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the default rule's confusion counts against the analysts' labels."""
    return verdicts.agreement(event_store(spark, data_dir), review_verdicts(spark, data_dir))


def learned_bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """A learned bot score for every IP-day."""
    return verdicts.bot_scores(event_store(spark, data_dir), review_verdicts(spark, data_dir))


def learned_rule_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule limits of the grid that best fit the analysts' labels."""
    return verdicts.fit_rule_limits(event_store(spark, data_dir), review_verdicts(spark, data_dir))


def rule_set_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of every stored rule set against the analysts' labels."""
    settings = [r.asDict() for r in rule_sets(spark, data_dir).collect()]
    return verdicts.rule_set_precision(event_store(spark, data_dir), review_verdicts(spark, data_dir), settings)


def verdict_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live blacklist entries, released where analysts judged the IP human since.

    The entries that stay blocked are written as the new blacklist.
    """
    live = blacklist.keyed_at(bot_registry(spark, data_dir), RELEASE_AT)
    judged = verdicts.releases(live, review_verdicts(spark, data_dir), RELEASE_AT)
    judged.where("not released").select(*blacklist.KEYED_COLUMNS).write.parquet(
        run_dir(spark, "blacklist-released"))
    return judged.select("ip", "written_at", "verdict", "released")


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which blocked IPs the analysts should judge next, at ``REVIEW_AT``."""
    return verdicts.review_queue(bot_registry(spark, data_dir), event_store(spark, data_dir),
                                 review_verdicts(spark, data_dir), REVIEW_AT)


# Reference SQL (DuckDB, tables as views under their names).

_LABELLED_SQL = """
WITH lab AS (
  SELECT ip, review_day AS day,
         CASE WHEN count(*) FILTER (WHERE is_bot = 1) > count(*) FILTER (WHERE is_bot = 0)
              THEN 1 ELSE 0 END AS label
  FROM review_verdicts WHERE is_bot IS NOT NULL GROUP BY ALL
  HAVING count(*) FILTER (WHERE is_bot = 1) <> count(*) FILTER (WHERE is_bot = 0)
), prof AS (
  SELECT ip, DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day,
         count(*) AS events, count(*) FILTER (WHERE type = 'view') AS views,
         count(*) FILTER (WHERE type = 'click') AS clicks,
         count(DISTINCT coalesce(category, chr(0) || 'null')) AS categories
  FROM event_store WHERE unix_time > 0 AND ip IS NOT NULL GROUP BY 1, 2
)
SELECT lab.ip, lab.day, label, coalesce(events, 0) AS events, coalesce(views, 0) AS views,
       coalesce(clicks, 0) AS clicks, coalesce(categories, 0) AS categories
FROM lab LEFT JOIN prof USING (ip, day)
"""
VERDICT_CONFLICTS_SQL = """
SELECT ip, review_day, count(*) FILTER (WHERE is_bot = 1) AS bot_votes,
       count(*) FILTER (WHERE is_bot = 0) AS human_votes, count(DISTINCT reviewer) AS reviewers
FROM review_verdicts GROUP BY ALL
HAVING count(*) FILTER (WHERE is_bot = 1) >= 1 AND count(*) FILTER (WHERE is_bot = 0) >= 1
"""
VERDICT_RELEASE_SQL = """
WITH live AS (
  SELECT ip, max(written_at) AS written_at FROM bot_registry
  WHERE written_at <= TIMESTAMPTZ '2026-03-10 00:00:00+00' GROUP BY ip
  HAVING max(written_at) + INTERVAL 5 DAY > TIMESTAMPTZ '2026-03-10 00:00:00+00'
), v AS (
  SELECT ip, is_bot, reviewed_at,
         row_number() OVER (PARTITION BY ip ORDER BY reviewed_at DESC, review_id DESC) AS rn
  FROM review_verdicts
  WHERE is_bot IS NOT NULL AND reviewed_at <= TIMESTAMPTZ '2026-03-10 00:00:00+00'
)
SELECT live.ip, written_at, is_bot AS verdict,
       coalesce(is_bot = 0 AND reviewed_at > written_at, false) AS released
FROM live LEFT JOIN v ON live.ip = v.ip AND rn = 1
"""
REVIEW_QUEUE_SQL = """
WITH live AS (
  SELECT ip, max(written_at) AS written_at FROM bot_registry
  WHERE written_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00' GROUP BY ip
  HAVING max(written_at) + INTERVAL 5 DAY > TIMESTAMPTZ '2026-03-09 00:00:00+00'
), waiting AS (
  SELECT * FROM live WHERE ip NOT IN (
    SELECT ip FROM review_verdicts
    WHERE is_bot IS NOT NULL AND reviewed_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00')
), blocked AS (
  SELECT ip, count(*) AS n FROM event_store e
  WHERE to_timestamp(unix_time) < TIMESTAMPTZ '2026-03-09 00:00:00+00' AND EXISTS (
    SELECT 1 FROM bot_registry r WHERE r.ip = e.ip AND r.written_at <= to_timestamp(e.unix_time)
      AND to_timestamp(e.unix_time) < r.written_at + INTERVAL 5 DAY)
  GROUP BY ip
)
SELECT row_number() OVER (ORDER BY coalesce(n, 0) DESC, ip COLLATE "C") AS rank, ip, written_at,
       coalesce(n, 0) AS blocked_events
FROM waiting LEFT JOIN blocked USING (ip)
"""
VERDICT_AGREEMENT_SQL = f"""
WITH lp AS (SELECT *, views >= 1 AND clicks >= 1 AND events > 5 AND categories > 4
                      AND views::DOUBLE / clicks > 3 AS pred FROM ({_LABELLED_SQL}))
SELECT day, count(*) FILTER (WHERE pred AND label = 1) AS tp,
       count(*) FILTER (WHERE pred AND label = 0) AS fp,
       count(*) FILTER (WHERE NOT pred AND label = 1) AS fn,
       count(*) FILTER (WHERE NOT pred AND label = 0) AS tn
FROM lp GROUP BY day
"""
LEARNED_RULE_LIMITS_SQL = f"""
WITH lp AS (SELECT * FROM ({_LABELLED_SQL}) WHERE events > 0),
grid AS (SELECT e, c, 1.0 + 0.5 * k AS r FROM range(1, 31) a(e), range(1, 21) b(c),
         range(0, 15) d(k)),
m AS (
  SELECT e, c, r,
         count(*) FILTER (WHERE views >= 1 AND clicks >= 1 AND events > e AND categories > c
                          AND views::DOUBLE / clicks > r AND label = 1) AS tp,
         count(*) FILTER (WHERE views >= 1 AND clicks >= 1 AND events > e AND categories > c
                          AND views::DOUBLE / clicks > r AND label = 0) AS fp,
         count(*) FILTER (WHERE NOT (views >= 1 AND clicks >= 1 AND events > e AND categories > c
                          AND views::DOUBLE / clicks > r) AND label = 1) AS fn
  FROM grid, lp GROUP BY e, c, r
)
SELECT e AS events_limit, c AS categories_limit, r::DOUBLE AS ratio_limit,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp::DOUBLE / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp::DOUBLE / (tp + fn) END AS recall,
       CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1
FROM m ORDER BY f1 DESC, e DESC, c DESC, r DESC LIMIT 1
"""
RULE_SET_PRECISION_SQL = """
WITH lab AS (
  SELECT ip, review_day AS day, sum(2 * is_bot - 1) > 0 AS bot
  FROM review_verdicts WHERE is_bot IS NOT NULL GROUP BY ALL HAVING sum(2 * is_bot - 1) <> 0
), e AS (
  SELECT e.* , lab.day FROM event_store e JOIN lab ON e.ip = lab.ip
   AND lab.day = DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) WHERE unix_time > 0
), w AS (  -- every window that holds an event of the IP-day
  SELECT DISTINCT rule_id, ip, day,
         (unix_time // slide_seconds - k) * slide_seconds AS start
  FROM e, rule_sets, unnest(range(0, (window_seconds + slide_seconds - 1) // slide_seconds)) x(k)
  WHERE (unix_time // slide_seconds - k) * slide_seconds + window_seconds > unix_time
), p AS (
  SELECT w.rule_id, w.ip, w.day
  FROM w JOIN rule_sets r ON r.rule_id = w.rule_id JOIN e ON e.ip = w.ip AND e.day = w.day
   AND unix_time >= start AND unix_time < start + window_seconds
  GROUP BY w.rule_id, w.ip, w.day, start, events_limit, categories_limit, ratio_limit
  HAVING count(*) > events_limit AND count(DISTINCT coalesce(category, chr(0))) > categories_limit
     AND count(*) FILTER (WHERE type = 'view')
         > ratio_limit * nullif(count(*) FILTER (WHERE type = 'click'), 0)
), c AS (
  SELECT rule_id, rule_name, count(*) FILTER (WHERE hit AND bot) AS tp,
         count(*) FILTER (WHERE hit AND NOT bot) AS fp, count(*) FILTER (WHERE NOT hit AND bot) AS fn,
         count(*) FILTER (WHERE NOT hit AND NOT bot) AS tn
  FROM (SELECT r.rule_id, rule_name, bot,
               EXISTS (SELECT 1 FROM p WHERE p.rule_id = r.rule_id AND p.ip = lab.ip AND p.day = lab.day) AS hit
        FROM rule_sets r, lab) GROUP BY ALL
)
SELECT *, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM c
"""
