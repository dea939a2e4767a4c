"""Second chance for quarantined messages, against plain Python."""

from __future__ import annotations

import json

from botwatch import schemas
from botwatch.operators import feed
from botwatch.plans import feed_jobs
from botwatch.sources.tables import partner_feed
from tests import reference_parser as reference


def _recover(text):
    """The event of a message rejected for unknown members, or None."""
    repaired = reference.repair(text)
    if reference.parse(repaired)[1] != "unknown_field":
        return None
    obj, _ = reference._DECODER.raw_decode(repaired.lstrip())
    inner = obj.get("payload")
    obj = inner if isinstance(inner, dict) else obj
    own = {k: v for k, v in obj.items() if k in reference.MEMBERS}
    if not own or any(isinstance(v, (dict, list)) for v in own.values()):
        return None
    # Numbers keep their text: they are written back without quotes.
    body = ",".join(f'"{k}":{v if isinstance(v, reference._Num) else json.dumps(v)}' for k, v in own.items())
    event, reason = reference.parse("{" + body + "}")
    return event if reason is None else None


# Made-up messages with members that an event doesn't have.
CASES = [
    '{"unix_time":"17","ip":"a","type":"view","partner":"x"}',
    '{"schema":{"payload":{"ip":"no"}},"payload":{"unix_time":1.5e3,"category_id":12.50,"ip":"b"},"n":1}',
    '{"schema":1,"payload":{"unix_time":12,"type":"click","more":{"a":1}}}',
    '{"payload":{"payload":{"ip":"c"}}}', '{"payload":"text","ip":"d"}', '{"payload":[{"ip":"e"}]}',
    '{"payload":{"ip":{"v":1}}}', '{"payload":{"unix_time":"soon"}}', '{"other":1}', '{"payload":{}}',
    '{"x":null,"unix_time":null}', '{"ip":"f"}', 'broken {"payload":{"ip":"g"}}', None, "",
]


def test_each_case(spark):
    rows = spark.createDataFrame([("t", 0, i, None, None, v) for i, v in enumerate(CASES)], schemas.PARTNER_FEED)
    got = {r.kafka_offset: tuple(r)[3:7] for r in feed.recovered(feed.parse_feed(rows)).collect()}
    assert got == {i: e[:4] for i, v in enumerate(CASES) if v and (e := _recover(v)) is not None}
    assert len(got) == 5


def test_stored_feed_recovers_the_same_events(spark, sf0001):
    expected = set()
    for r in partner_feed(spark, sf0001).collect():
        event = _recover(r.value)
        if event is not None:
            expected.add((r.topic, r.kafka_partition, r.kafka_offset, *event[:4]))
    got = [tuple(r) for r in feed_jobs.quarantine_recovery(spark, sf0001).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected)) and len(got) > 10
