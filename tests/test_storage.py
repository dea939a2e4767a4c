"""Stores: idempotent batch appends, keyed saves and clearing a catalog table."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from botwatch import storage
from botwatch.schemas import BOT_REGISTRY, EVENT_STORE
from botwatch.session import run_dir


def _rows(batch, keys):
    # Made-up stored events; the last two share everything but their key.
    return [(k, batch, 100 + k, "7", "10.0.0.1", "view") for k in keys]


def test_reappending_a_batch_changes_nothing(spark):
    path = run_dir(spark, "store-test")
    storage.append_events(spark.createDataFrame(_rows(1, [1, 2, 3]) + _rows(2, [4]), EVENT_STORE),
                          path)
    before = sorted(storage.read_events(spark, path).collect())
    storage.append_events(spark.createDataFrame(_rows(2, [4]), EVENT_STORE), path)
    assert sorted(storage.read_events(spark, path).collect()) == before
    storage.append_events(spark.createDataFrame(_rows(3, [5]), EVENT_STORE), path)
    assert storage.read_events(spark, path).count() == len(before) + 1


def test_keyed_append_keeps_stored_keys(spark):
    path = run_dir(spark, "keyed-test")
    schema = "ip string, n bigint"
    first = spark.createDataFrame([("a", 5), ("a", 3), ("b", 9)], schema)
    storage.keyed_append(first, path, "ip", ["n"], first.schema)
    second = spark.createDataFrame([("a", 1), ("c", 2)], schema)
    storage.keyed_append(second, path, "ip", ["n"], first.schema)
    got = {r.ip: r.n for r in spark.read.parquet(path).collect()}
    assert got == {"a": 3, "b": 9, "c": 2}


def test_clear_keeps_table_and_schema(spark):
    location = run_dir(spark, "catalog-test")
    ns = "t_" + uuid.uuid4().hex[:8]
    tables = storage.create_catalog(spark, ns, location)
    assert tables == ["blacklist_log", "event_store"]
    table = f"{ns}.event_store"
    storage.insert_batches(spark.createDataFrame(_rows(1, [1, 2]), EVENT_STORE), table)
    storage.clear_table(spark, table)
    assert spark.table(table).count() == 0
    assert storage.table_exists(spark, ns, "event_store")
    storage.insert_batches(spark.createDataFrame(_rows(4, [9]), EVENT_STORE), table)
    assert spark.table(table).count() == 1


def test_upsert_rewrites_only_the_buckets_of_its_ips(spark):
    def writes(*rows):
        at = datetime(2026, 3, 2)
        return spark.createDataFrame([(n, 0, ip, n, 5, 4.0, 4, 1, at, at) for ip, n in rows], BOT_REGISTRY)

    def files():
        return {os.path.join(d, f) for d, _, names in os.walk(table.path.removeprefix("file:") + "/data")
                for f in names if f.endswith(".parquet")}

    table = storage.KeyedBlacklist(spark, run_dir(spark, "keyed-blacklist"))
    assert table.read().count() == 0
    table.upsert(writes(*[(f"10.0.0.{i}", i) for i in range(200)], ("10.0.0.7", 999)), 1)
    before = files()
    for _ in range(2):  # the second time is a retry
        table.upsert(writes(("10.0.0.9", 1000), ("10.0.0.7", 3)), 2)
    new = files() - before
    assert before < files() and 1 <= len({os.path.dirname(f) for f in new}) <= 2
    got = {r.ip: r.events for r in table.read().collect()}
    assert got == {f"10.0.0.{i}": {7: 999, 9: 1000}.get(i, i) for i in range(200)}
    table.upsert(writes(), 3)
    assert table.read().count() == 200


def test_writing_by_batch_computes_the_rows_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            seen.add(b.num_rows)
            yield b

    rows = spark.createDataFrame(_rows(1, range(3000)) + _rows(2, [9]), EVENT_STORE)
    path = run_dir(spark, "once")
    storage.append_events(rows.mapInArrow(count, rows.schema), path)
    assert seen.value == 3001 == storage.read_events(spark, path).count()
