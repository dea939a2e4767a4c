"""Stores written by the jobs: the event store, the detection log, keyed
tables and the catalog that names them.

Writes are idempotent per write batch: tables are partitioned by
``batch_id`` and written with dynamic partition overwrite, so a retried
batch replaces its own partition and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from botwatch import schemas
from botwatch.operators.blacklist import upserted
from botwatch.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Cuts the lineage like a checkpoint: work done before is not repeated when
    an executor is lost later.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_batch(df: DataFrame, partition_col: str) -> DataFrame:
    """Cluster rows by batch for writing.

    Adaptive execution then splits the batches that are large and puts small
    ones together, by the sizes it sees, so the rows are computed once.
    """
    return df.hint("rebalance", partition_col)


def append_batches(df: DataFrame, path: str, partition_col: str = "batch_id") -> None:
    """Write the rows of each batch into its partition, replacing that partition only.

    Appending a batch a second time therefore leaves the store unchanged,
    and copies of an event under different keys all survive.  Rows are
    clustered by batch first, so a batch is a few large files.
    """
    (by_batch(df, partition_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col)
     .parquet(path))


def read_store(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a store written by ``append_batches`` with its schema, columns in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def append_events(events: DataFrame, path: str) -> None:
    """Append stored events to an event store partitioned by write batch."""
    append_batches(events.select(*schemas.EVENT_STORE.fieldNames()), path)


def read_events(spark: SparkSession, path: str) -> DataFrame:
    """Read an event store written by ``append_events``."""
    return read_store(spark, path, schemas.EVENT_STORE)


def append_detections(detections: DataFrame, path: str) -> None:
    """Append detections to the blacklist log, one partition per write batch."""
    append_batches(detections, path)


@dataclass(frozen=True)
class BlacklistLog:
    """The blacklist log that all detectors write to, in the form its readers use.

    A detector writes in numbered parts, as a stream does per micro-batch.
    Writing a part again replaces it, so a re-run adds nothing, and detectors
    can run in any order or at once.
    """

    spark: SparkSession
    path: str

    @classmethod
    def create(cls, spark: SparkSession, path: str) -> BlacklistLog:
        """A log that can be read before the first detection."""
        log = cls(spark, path)
        log.write(spark.createDataFrame([], schemas.BOT_REGISTRY), "none")
        return log

    def write(self, rows: DataFrame, detector: str, part: int = 0) -> None:
        """Write one part of a detector's rows."""
        rows.select(*schemas.BOT_REGISTRY.fieldNames()).write.mode("overwrite").parquet(
            f"{self.path}/detector={detector}/part={part}")

    def read(self) -> DataFrame:
        """All writes, each with its ``detector``."""
        schema = T.StructType([*schemas.BOT_REGISTRY, T.StructField("detector", T.StringType()),
                               T.StructField("part", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.path).drop("part")


# Parts of a keyed table; an upsert rewrites those that hold its keys.
BUCKETS = 64


@dataclass(frozen=True)
class KeyedBlacklist:
    """The blacklist with one row per IP, in buckets by a hash of the IP.

    An upsert writes the buckets that it touches anew, beside the old ones, and
    then a list of the buckets that are valid.  Readers go by the latest list,
    so they never see half an upsert.  Upserts are numbered; one that is
    repeated starts from the same table and replaces what it wrote.
    """

    spark: SparkSession
    path: str

    def _valid(self, before: int | None = None) -> dict[int, int]:
        """For each bucket the upsert that wrote it last."""
        try:
            lists = self.spark.read.schema("bucket int, upsert bigint, number bigint").parquet(
                f"{self.path}/valid")
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return {}
            raise
        if before is not None:
            lists = lists.where(F.col("number") < before)
        newest = lists.agg(F.max("number")).first()[0]
        return {r.bucket: r.upsert for r in lists.where(F.col("number") == newest).collect()}

    def _rows(self, valid: dict[int, int]) -> DataFrame:
        if not valid:
            return self.spark.createDataFrame([], schemas.BOT_REGISTRY)
        return self.spark.read.schema(schemas.BOT_REGISTRY).parquet(
            *[f"{self.path}/data/upsert={n}/bucket={b}" for b, n in valid.items()])

    def read(self) -> DataFrame:
        """Each IP's last write."""
        return self._rows(self._valid())

    def upsert(self, writes: DataFrame, number: int) -> None:
        """Add blacklist rows; a later write of an IP replaces its row."""
        bucket = F.pmod(F.hash("ip"), F.lit(BUCKETS)).alias("bucket")
        valid = self._valid(number)
        touched = [r.bucket for r in writes.select(bucket).distinct().collect()]
        old = self._rows({b: valid[b] for b in touched if b in valid})
        rows = upserted(old, writes.select(*old.columns))
        by_batch(rows.select("*", bucket), "bucket").write.mode("overwrite").partitionBy("bucket").parquet(
            f"{self.path}/data/upsert={number}")
        valid |= dict.fromkeys(touched, number)
        self.spark.createDataFrame(list(valid.items()), "bucket int, upsert bigint").coalesce(
            1).write.mode("overwrite").parquet(f"{self.path}/valid/number={number}")


def keyed_append(rows: DataFrame, path: str, key: str, order: Sequence[str],
                 schema: T.StructType) -> None:
    """Save rows to a table keyed by ``key`` in append mode; stored keys keep their row.

    Within the new rows one row per key is kept: the smallest by ``order``.
    Keys already stored are removed with an anti join before the append.
    """
    spark = rows.sparkSession
    cols = schema.fieldNames()
    rest = [c for c in cols if c != key]
    chosen = rows.groupBy(key).agg(F.min(F.struct(*order, *[c for c in rest if c not in order]))
                                   .alias("r"))
    one = chosen.select(key, *[F.col(f"r.{c}").alias(c) for c in rest]).select(*cols)
    try:
        stored = spark.read.schema(schema).parquet(path).select(key)
        one = one.join(stored, key, "left_anti")
    except Exception as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    one.write.mode("append").parquet(path)


EVENT_STORE_TABLE = "event_store"
BLACKLIST_TABLE = "blacklist_log"


def create_catalog(spark: SparkSession, namespace: str, location: str) -> list[str]:
    """Create the namespace, the event store and the blacklist log if absent.

    Both are managed Parquet tables partitioned by write batch; the
    namespace, and so its tables, lives under ``location``.  Returns the table names in the namespace.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {namespace}.{EVENT_STORE_TABLE}
        (event_key BIGINT, unix_time BIGINT, category STRING, ip STRING, type STRING,
         batch_id BIGINT)
        USING parquet PARTITIONED BY (batch_id)""")
    spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {namespace}.{BLACKLIST_TABLE}
        (entry_key BIGINT, ip STRING, events BIGINT, categories BIGINT,
         view_click_ratio DOUBLE, views BIGINT, clicks BIGINT, detected_at TIMESTAMP,
         written_at TIMESTAMP, batch_id BIGINT)
        USING parquet PARTITIONED BY (batch_id)""")
    return list_tables(spark, namespace)


def list_tables(spark: SparkSession, namespace: str) -> list[str]:
    """Names of the tables in a namespace."""
    return sorted(t.name for t in spark.catalog.listTables(namespace))


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    """Whether a table exists in a namespace."""
    return spark.catalog.tableExists(f"{namespace}.{name}")


def insert_batches(df: DataFrame, table: str) -> None:
    """Insert rows into a batch-partitioned catalog table, replacing their batches only."""
    spark = df.sparkSession
    cols = [f.name for f in spark.table(table).schema.fields]
    prior = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        by_batch(df.select(*cols), "batch_id").write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prior)


def clear_table(spark: SparkSession, table: str) -> None:
    """Remove every row of a catalog table; the table and its schema stay."""
    spark.sql(f"TRUNCATE TABLE {table}")
