"""Message repair, parsing, rejection and serialization."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from botwatch.functions import messages
from botwatch.operators import feed
from botwatch.plans import feed_jobs
from tests import reference_parser as ref

BASE = '{"unix_time":"1700000000", "category_id":42, "ip":"10.0.0.1", "type":"view"}'
EVENT = (1700000000, "42", "10.0.0.1", "view")

# Made-up message variants, one per wire form the partners send.
CASES = [
    (BASE, EVENT, None),
    ('"' + BASE, EVENT, None),
    (BASE + '"', EVENT, None),
    (BASE + ",", EVENT, None),
    (BASE.split(', "type"')[0], None, "malformed"),
    ('{"unix_time":"1700000000", "category_id":42, "ip":"10.0.0.1"}',
     (1700000000, "42", "10.0.0.1", None), None),
    ('"' + BASE.replace('"', '\\"') + '"', EVENT, None),
    ('"' + BASE.replace('"', '""') + '"', EVENT, None),
    (BASE.replace('"view"', '""'), None, "malformed"),
    ('{"category_id":42, "ip":"10.0.0.1", "type":"view"}', (0, "42", "10.0.0.1", "view"), None),
    (BASE.replace('"1700000000"', "1700000000"), EVENT, None),
    (BASE.replace('"1700000000"', "1700000000.9"), EVENT, None),
    (BASE.replace('"1700000000"', "-5.9"), (-5, "42", "10.0.0.1", "view"), None),
    ("{}", (0, None, None, None), None),
    (BASE.replace("}", ', "ua":"x"}'), None, "unknown_field"),
    ('{"schema":{"type":"string"},"payload":' + BASE + "}", None, "unknown_field"),
    (BASE.replace('"1700000000"', '"soon"'), None, "bad_value"),
    (BASE.replace("42", '{"id":42}'), None, "bad_value"),
    (BASE.replace('"1700000000"', '"9000000000000000000"'), None, "bad_value"),
    ("", None, "malformed"),
    ("   ", None, "malformed"),
    ("null", None, "malformed"),
    ("[" + BASE + "]", None, "malformed"),
    (BASE.replace('"', "'"), None, "malformed"),
    ('{"unix_time":NaN}', None, "malformed"),
    (BASE.replace("42", "true"), (1700000000, "true", "10.0.0.1", "view"), None),
    (BASE.replace('"view"', '"VIEW "'), (1700000000, "42", "10.0.0.1", "VIEW "), None),
]


def _parse_all(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    p = df.select("i", messages.parse(messages.repair("value")).alias("p")).orderBy("i")
    return [((r.p.unix_time, r.p.category, r.p.ip, r.p.type) if r.p.reason is None else None,
             r.p.reason) for r in p.collect()]


def test_wire_forms(spark):
    got = _parse_all(spark, [c[0] for c in CASES])
    for (text, event, reason), (g_event, g_reason) in zip(CASES, got):
        assert (g_event, g_reason) == (event, reason), text
        assert ref.parse(ref.repair(text)) == (event, reason), text


def test_repair_is_four_literal_replacements(spark):
    text = '"{""a"":""b\\\\c""}"'
    df = spark.createDataFrame([(text,)], "value string")
    assert df.select(messages.repair("value")).first()[0] == ref.repair(text)


def _table(folder, name, cols):
    path = os.path.join(folder, f"{name}.parquet")
    return duckdb.sql(f"SELECT {cols} FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_feed_parse_matches_reference_parser(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = _table(d, "partner_feed", "DISTINCT topic, kafka_partition, kafka_offset, value")
    expected = {}
    for topic, part, off, value in rows:
        expected[(topic, part, off)] = ref.parse(ref.repair(value))
    p = feed.parse_feed(feed_jobs.partner_feed(spark, d))
    got = {(r.topic, r.kafka_partition, r.kafka_offset):
           ((r.p.unix_time, r.p.category, r.p.ip, r.p.type) if r.p.reason is None else None,
            r.p.reason) for r in p.collect()}
    assert got.keys() == expected.keys()
    bad = [(k, got[k], expected[k]) for k in got if got[k] != expected[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_file_parse_matches_reference_parser(spark, request, folder):
    d = request.getfixturevalue(folder)
    rows = _table(d, "partner_files", "file_name, line_no, line")
    expected = {(f, n): ref.parse(ref.repair(ref.clean_line(line))) for f, n, line in rows}
    got = {(r.file_name, r.line_no): ((r.unix_time, r.category, r.ip, r.type), None)
           for r in feed_jobs.log_scan(spark, d).collect()}
    accepted = {k: v for k, v in expected.items() if v[1] is None}
    assert got == accepted


def test_serialize_round_trip(spark, sf001):
    out = feed_jobs.serialize_events(spark, sf001)
    first = out.orderBy("event_key").first()
    assert first.json.startswith('{"ip":')
    back = out.select("event_key", messages.parse("json").alias("p"))
    ev = feed_jobs.event_store(spark, sf001)
    diff = (ev.join(back, "event_key")
            .where(F.col("p.reason").isNotNull()
                   | ~F.col("unix_time").eqNullSafe(F.col("p.unix_time"))
                   | ~F.col("category").eqNullSafe(F.col("p.category"))
                   | ~F.col("ip").eqNullSafe(F.col("p.ip"))
                   | ~F.col("type").eqNullSafe(F.col("p.type"))))
    assert diff.count() == 0
    assert out.count() == ev.count()


def test_serialize_key_order_and_nulls(spark):
    df = spark.createDataFrame([(7, None, "10.0.0.1", "vi\"ew")],
                               "unix_time bigint, category string, ip string, type string")
    assert df.select(messages.serialize()).first()[0] == \
        '{"ip":"10.0.0.1","type":"vi\\"ew","unix_time":7,"category_id":null}'


def test_numbers_keep_their_text_and_times_are_cut(spark):
    # Made-up messages with numbers that a double or a rounding cast would change.
    cases = [('{"unix_time":1700000000.9999999999,"category_id":1.50}', 1700000000, "1.50"),
             ('{"unix_time":"-1.9","category_id":7.0}', -1, "7.0"),
             ('{"unix_time":5,"category_id":1e3}', 5, "1e3"),
             ('{"unix_time":5,"category_id":true}', 5, "true")]
    df = spark.createDataFrame([(c[0],) for c in cases], "value string").coalesce(1)
    got = df.select(messages.parse("value").alias("p")).select("p.unix_time", "p.category").collect()
    assert [tuple(r) for r in got] == [c[1:] for c in cases]


def test_each_message_is_read_once(spark, sf0001):
    from botwatch.plans import feed_jobs

    plan = feed_jobs.parse_events(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert 1 <= plan.count("from_json") <= 2


def test_repeated_members_and_exponents_are_exact(spark):
    cases = {
        '{"unix_time":5,"unix_time":7}': (7, None),
        '{"unix_time":"5","unix_time":7,"category_id":1,"category_id":true}': (7, "true"),
        '{"unix_time":1.7000000009999999999e9}': (1_700_000_000, None),
        '{"unix_time":"-1.99999999999e0","category_id":1.50}': (-1, "1.50"),
    }
    rows = spark.createDataFrame([(t,) for t in cases], "t string")
    got = {r.t: (r.e.unix_time, r.e.category) for r in rows.select("t", messages.parse("t").alias("e")).collect()}
    assert got == cases


def test_usual_messages_are_read_as_all_others_are(spark):
    # Made-up messages in the usual form, and some that differ from it by little.
    times = ['"1772409611"', "1772409611", "0", '"0012"', "0012", '"99999999999"', '"1772409611', '"-5"', "1.5", '""', "null"]
    texts = [f'{{"unix_time":{t}, "category_id":{c},"ip":{i}, "type":"view"}}{end}'
             for t in times for c in ("42", "007", '"seg-1"', "1.0", "12345678901234567890123", "true")
             for i in ('"10.0.0.1"', '" é "', '"a\tb"', "null") for end in ("", "\n", " ", "}")]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", messages.parse("t").alias("e"))
    whole = df.select("t", messages.event(messages.read("t")).alias("e"))
    assert sorted(map(repr, got.collect())) == sorted(map(repr, whole.collect()))
    assert texts[0] in [r.t for r in got.where(F.col("t").rlike(messages._USUAL)).collect()]
