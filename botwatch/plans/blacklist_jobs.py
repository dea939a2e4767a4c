"""Jobs over the blacklist detection log and the stores it feeds."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botwatch import schemas, storage
from botwatch.operators import blacklist, traffic
from botwatch.session import run_dir
from botwatch.sources.tables import bot_registry, event_store

TTL = timedelta(days=5)
# Instant at which the blacklist reports read the blacklist.
AS_OF = datetime(2026, 3, 6, tzinfo=timezone.utc)
# Instants compared by the blacklist difference report.
DIFF_FROM = datetime(2026, 3, 5, tzinfo=timezone.utc)
DIFF_TO = datetime(2026, 3, 7, tzinfo=timezone.utc)
# First and last midnight of the daily blacklist size report.
DAILY_FROM = datetime(2026, 3, 2, tzinfo=timezone.utc)
DAILY_TO = datetime(2026, 3, 16, tzinfo=timezone.utc)

LOG_COLUMNS = ["entry_key", "batch_id", "ip", "events", "categories", "view_click_ratio",
               "views", "clicks", "detected_at", "written_at"]


def _write_log(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    """Append the detections of the registry to a new detection log and read it back."""
    path = run_dir(spark, job)
    storage.append_detections(bot_registry(spark, data_dir), path)
    return storage.read_store(spark, path, schemas.BOT_REGISTRY)


def blacklist_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detection written to the unkeyed log, repeats kept, with its expiry."""
    log = _write_log(spark, data_dir, "blacklist-append")
    return blacklist.with_expiry(log, TTL).select(*LOG_COLUMNS, "expires_at")


def blacklist_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the keyed blacklist: per IP the last write; expiry is not applied.

    The last batch is written again here, which changes nothing.
    """
    table = storage.KeyedBlacklist(spark, run_dir(spark, "blacklist-upsert"))
    log = bot_registry(spark, data_dir)
    table.upsert(log, 1)
    last = log.agg(F.max("batch_id").alias("batch_id"))
    table.upsert(log.join(last, "batch_id", "left_semi"), 2)
    return blacklist.keyed(table.read(), TTL)


def blacklist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unkeyed blacklist at the report instant: every write still alive."""
    live = blacklist.unkeyed_at(bot_registry(spark, data_dir), AS_OF, TTL)
    return live.select("entry_key", "ip", "events", "categories", "view_click_ratio", "views",
                       "clicks", "written_at")


def blacklist_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed blacklist at the report instant, expired IPs dropped."""
    return blacklist.keyed_at(bot_registry(spark, data_dir), AS_OF, TTL).select(
        "ip", "entry_key", "events", "categories", "view_click_ratio", "views", "clicks",
        "written_at", "expires_at")


def blacklist_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live keyed blacklist at the report instant to a new compact table.

    The source log is only read.  Returns the compact table as written.
    """
    live = blacklist.keyed_at(bot_registry(spark, data_dir), AS_OF, TTL)
    path = run_dir(spark, "blacklist-compact")
    live.write.mode("errorifexists").parquet(path)
    return spark.read.schema(live.schema).parquet(path).select(*blacklist.KEYED_COLUMNS)


def blacklist_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per blacklisted IP: detections, batches, first and last detection, largest event count."""
    return blacklist.history(bot_registry(spark, data_dir))


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs detected on three or more UTC days."""
    return blacklist.repeat_offenders(bot_registry(spark, data_dir), 3)


def bot_subnets(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPv4 /24 networks with three or more blacklisted IPs."""
    return blacklist.bot_subnets(bot_registry(spark, data_dir), 3)


def blacklist_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per IP, the continuous periods on the blacklist."""
    return blacklist.intervals(bot_registry(spark, data_dir), TTL)


def new_bot_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections of IPs not on the blacklist when written."""
    return blacklist.new_alerts(bot_registry(spark, data_dir), TTL)


def blacklist_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """IPs that entered or left the keyed blacklist between two instants."""
    return blacklist.diff(bot_registry(spark, data_dir), DIFF_FROM, DIFF_TO, TTL)


def blacklist_live_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed blacklist size at each midnight, with IPs added and expired."""
    return blacklist.live_daily(bot_registry(spark, data_dir), DAILY_FROM, DAILY_TO, TTL)


def blocked_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the share of stored events from IPs blacklisted at the event's time."""
    return blacklist.blocked_traffic_share(event_store(spark, data_dir),
                                           bot_registry(spark, data_dir), TTL)


def blacklist_ttl_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocked traffic and blacklist size per day under times to live of 1 to 10 days."""
    return blacklist.ttl_sweep(event_store(spark, data_dir), bot_registry(spark, data_dir))


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored events minus those from IPs blacklisted at the event's time."""
    return blacklist.clean_events(event_store(spark, data_dir), bot_registry(spark, data_dir), TTL)


KEYED_SAVE_ORDER = ["batch_id", "events", "categories", "view_click_ratio", "views", "clicks",
                    "detected_at", "written_at", "entry_key"]
KEYED_SAVE_COLUMNS = ["ip", "batch_id", "entry_key", "events", "categories", "view_click_ratio",
                      "views", "clicks", "detected_at", "written_at"]


def keyed_table_save(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save detections to a table keyed by IP in append mode; stored keys keep their row.

    Saving all batches at once keeps, per IP, the smallest row of its first
    batch, the same as saving the batches one after another in batch order.
    """
    path = run_dir(spark, "keyed-save")
    schema = schemas.BOT_REGISTRY
    keyed_schema = type(schema)([schema[c] for c in KEYED_SAVE_COLUMNS])
    storage.keyed_append(bot_registry(spark, data_dir), path, "ip", KEYED_SAVE_ORDER, keyed_schema)
    return spark.read.schema(keyed_schema).parquet(path).select(*KEYED_SAVE_COLUMNS)


def event_store_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored events, batch by batch, to a new store and read it back.

    The store is partitioned by write batch.  The last batch is then appended
    a second time: a retried batch replaces its partition instead of doubling it.
    """
    path = run_dir(spark, "event-store")
    events = event_store(spark, data_dir)
    storage.append_events(events, path)
    last = events.agg(F.max("batch_id")).first()[0]
    if last is not None:
        storage.append_events(events.where(F.col("batch_id") == last), path)
    return storage.read_events(spark, path)


def event_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new event store in which every timed event counts once, and read it back."""
    path = run_dir(spark, "event-store-dedup")
    storage.append_events(traffic.first_copies(event_store(spark, data_dir)), path)
    return storage.read_events(spark, path)


def _namespace(path: str) -> str:
    return "botwatch_" + path.rstrip("/").rsplit("-", 1)[-1][:12]


def event_store_clear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a catalog copy of the event store, clear it, and read it: no rows, same schema.

    The copy is not partitioned: it is cleared as a whole, never by batch.
    """
    location = run_dir(spark, "catalog")
    ns = _namespace(location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns} LOCATION '{location}'")
    table = f"{ns}.{storage.EVENT_STORE_TABLE}"
    event_store(spark, data_dir).write.format("parquet").saveAsTable(table)
    storage.clear_table(spark, table)
    return spark.table(table).select(*schemas.EVENT_STORE.fieldNames())


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the namespace and both tables, load them, and report each table.

    Columns: namespace, table_name, exists, rows.
    """
    location = run_dir(spark, "catalog")
    ns = _namespace(location)
    storage.create_catalog(spark, ns, location)
    storage.create_catalog(spark, ns, location)  # a second setup is a no-op
    storage.insert_batches(event_store(spark, data_dir),
                           f"{ns}.{storage.EVENT_STORE_TABLE}")
    storage.insert_batches(bot_registry(spark, data_dir), f"{ns}.{storage.BLACKLIST_TABLE}")
    parts = []
    for name in storage.list_tables(spark, ns):
        parts.append(spark.table(f"{ns}.{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(ns).alias("namespace"), F.lit(name).alias("table_name"),
            F.lit(storage.table_exists(spark, ns, name)).alias("exists"),
            F.col("rows").cast("bigint")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Reference SQL (DuckDB, tables as views under their names) stating what the
# jobs above return, written directly with subqueries instead of the
# bucketed plans the jobs use.

_AS_OF = "TIMESTAMPTZ '2026-03-06 00:00:00+00'"

BLACKLIST_APPEND_SQL = """
SELECT entry_key, batch_id, ip, events, categories, view_click_ratio, views, clicks,
       detected_at, written_at, written_at + INTERVAL 5 DAY AS expires_at
FROM bot_registry
"""
BLACKLIST_UPSERT_SQL = """
SELECT ip, entry_key, events, categories, view_click_ratio, views, clicks, detected_at,
       written_at, written_at + INTERVAL 5 DAY AS expires_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY written_at DESC, entry_key DESC) AS rn
      FROM bot_registry)
WHERE rn = 1
"""
BLACKLIST_SCAN_SQL = f"""
SELECT entry_key, ip, events, categories, view_click_ratio, views, clicks, written_at
FROM bot_registry
WHERE written_at <= {_AS_OF} AND {_AS_OF} < written_at + INTERVAL 5 DAY
"""
_KEYED_AT_SQL = f"""
SELECT ip, entry_key, events, categories, view_click_ratio, views, clicks, detected_at,
       written_at, written_at + INTERVAL 5 DAY AS expires_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY written_at DESC, entry_key DESC) AS rn
      FROM bot_registry WHERE written_at <= {_AS_OF})
WHERE rn = 1 AND {_AS_OF} < written_at + INTERVAL 5 DAY
"""
BLACKLIST_EXPIRY_SQL = f"""
SELECT ip, entry_key, events, categories, view_click_ratio, views, clicks, written_at, expires_at
FROM ({_KEYED_AT_SQL})
"""
BLACKLIST_COMPACTION_SQL = _KEYED_AT_SQL
BLACKLIST_HISTORY_SQL = """
SELECT ip, count(*) AS detections, count(DISTINCT batch_id) AS batches,
       min(detected_at) AS first_detected, max(detected_at) AS last_detected,
       max(events) AS max_events
FROM bot_registry GROUP BY ip
"""
REPEAT_OFFENDERS_SQL = """
SELECT ip, count(DISTINCT CAST(detected_at AT TIME ZONE 'UTC' AS DATE)) AS days,
       count(*) AS detections
FROM bot_registry GROUP BY ip
HAVING count(DISTINCT CAST(detected_at AT TIME ZONE 'UTC' AS DATE)) >= 3
"""
BOT_SUBNETS_SQL = """
SELECT regexp_extract(ip, '^([0-9]+\\.[0-9]+\\.[0-9]+)\\.', 1) AS subnet,
       count(DISTINCT ip) AS bot_ips, count(*) AS detections
FROM bot_registry
WHERE regexp_full_match(ip, '((25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\\.){3}(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])')
GROUP BY 1 HAVING count(DISTINCT ip) >= 3
"""
BLACKLIST_INTERVALS_SQL = """
WITH o AS (
  SELECT ip, written_at,
         CASE WHEN lag(written_at) OVER w IS NULL
                OR written_at > lag(written_at) OVER w + INTERVAL 5 DAY THEN 1 ELSE 0 END AS brk
  FROM bot_registry WINDOW w AS (PARTITION BY ip ORDER BY written_at)
), g AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip ORDER BY written_at
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM o
)
SELECT ip, min(written_at) AS live_from, max(written_at) + INTERVAL 5 DAY AS live_until,
       count(*) AS writes
FROM g GROUP BY ip, grp
"""
NEW_BOT_ALERTS_SQL = """
SELECT entry_key, ip, detected_at, written_at, events FROM bot_registry r
WHERE NOT EXISTS (SELECT 1 FROM bot_registry o
                  WHERE o.ip = r.ip AND o.written_at < r.written_at
                    AND r.written_at < o.written_at + INTERVAL 5 DAY)
"""
_LIVE_AT = """(SELECT DISTINCT ip FROM bot_registry
              WHERE written_at <= {t} AND {t} < written_at + INTERVAL 5 DAY)"""
BLACKLIST_DIFF_SQL = f"""
WITH a AS {_LIVE_AT.format(t="TIMESTAMPTZ '2026-03-05 00:00:00+00'")},
     b AS {_LIVE_AT.format(t="TIMESTAMPTZ '2026-03-07 00:00:00+00'")}
SELECT ip, 'added' AS change FROM b WHERE ip NOT IN (SELECT ip FROM a)
UNION ALL
SELECT ip, 'removed' AS change FROM a WHERE ip NOT IN (SELECT ip FROM b)
"""
BLACKLIST_LIVE_DAILY_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day, (CAST(d AS DATE)::TIMESTAMP AT TIME ZONE 'UTC') AS t
  FROM generate_series(DATE '2026-03-02', DATE '2026-03-16', INTERVAL 1 DAY) g(d)
), live AS (
  SELECT DISTINCT days.day, r.ip FROM days JOIN bot_registry r
    ON r.written_at <= days.t AND days.t < r.written_at + INTERVAL 5 DAY
)
SELECT d.day,
       (SELECT count(*) FROM live l WHERE l.day = d.day) AS live_ips,
       (SELECT count(*) FROM live l WHERE l.day = d.day AND l.ip NOT IN
          (SELECT ip FROM live p WHERE p.day = d.day - 1)) AS added,
       (SELECT count(*) FROM live p WHERE p.day = d.day - 1 AND p.ip NOT IN
          (SELECT ip FROM live l WHERE l.day = d.day)) AS expired
FROM days d
"""
_BLOCKED = """EXISTS (SELECT 1 FROM bot_registry r WHERE r.ip = e.ip
                      AND r.written_at <= to_timestamp(e.unix_time)
                      AND to_timestamp(e.unix_time) < r.written_at + INTERVAL 5 DAY)"""
BLOCKED_TRAFFIC_SHARE_SQL = f"""
SELECT DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day, count(*) AS events,
       count(*) FILTER (WHERE {_BLOCKED}) AS blocked_events,
       (count(*) FILTER (WHERE {_BLOCKED}))::DOUBLE / count(*) AS blocked_share
FROM event_store e WHERE unix_time > 0 GROUP BY 1
"""
BLACKLIST_TTL_SWEEP_SQL = """
WITH e AS (
  SELECT DATE '1970-01-01' + CAST(floor(unix_time / 86400) AS INTEGER) AS day, ip,
         to_timestamp(unix_time) AS t
  FROM event_store WHERE unix_time > 0
), s AS (  -- since the latest write
  SELECT e.day, e.t - max(r.written_at) AS gap
  FROM (SELECT *, row_number() OVER () AS id FROM e) e
  LEFT JOIN bot_registry r ON r.ip = e.ip AND r.written_at <= e.t GROUP BY e.id, e.day, e.t
), l AS (
  SELECT ttl, day, count(DISTINCT r.ip) AS live
  FROM (SELECT DISTINCT day FROM e) d, range(1, 11) x(ttl), bot_registry r
  WHERE r.written_at <= (day + 1)::TIMESTAMPTZ
    AND r.written_at > (day + 1)::TIMESTAMPTZ - to_days(ttl::INTEGER) GROUP BY ALL
), b AS (
  SELECT ttl, day, count(*) AS events, count(*) FILTER (WHERE gap < to_days(ttl::INTEGER)) AS blocked
  FROM s, range(1, 11) x(ttl) GROUP BY ALL
)
SELECT b.ttl AS ttl_days, b.day, events, blocked AS blocked_events, blocked / events AS blocked_share,
       coalesce(live, 0) AS live_ips
FROM b LEFT JOIN l ON l.ttl = b.ttl AND l.day = b.day
"""
CLEAN_EVENTS_SQL = f"SELECT * FROM event_store e WHERE NOT {_BLOCKED}"
KEYED_TABLE_SAVE_SQL = """
SELECT ip, batch_id, entry_key, events, categories, view_click_ratio, views, clicks,
       detected_at, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY batch_id, events, categories,
                view_click_ratio, views, clicks, detected_at, written_at, entry_key) AS rn
      FROM bot_registry)
WHERE rn = 1
"""
EVENT_STORE_APPEND_SQL = "SELECT * FROM event_store"
EVENT_STORE_DEDUP_SQL = """
SELECT event_key, batch_id, unix_time, category, ip, type
FROM (SELECT *, row_number() OVER (PARTITION BY unix_time, category, ip, type
                                   ORDER BY batch_id, event_key) AS rn FROM event_store)
WHERE rn = 1 OR unix_time = 0
"""
EVENT_STORE_CLEAR_SQL = "SELECT * FROM event_store WHERE false"
