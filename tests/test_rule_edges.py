"""Hand-built edge cases of the bot rule, the shortlist and blacklist expiry."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from botwatch.operators import blacklist, profiles
from botwatch.schemas import EVENT_STORE, BOT_REGISTRY

T0 = 1_700_000_000


def _events(spark, spec):
    """spec: (ip, views, clicks, other types, categories); categories cycle over the events."""
    rows, key = [], 0
    for ip, views, clicks, others, cats in spec:
        types = ["view"] * views + ["click"] * clicks + list(others)
        for i, t in enumerate(types):
            key += 1
            rows.append((key, 1, T0 + i, cats[i % len(cats)], ip, t))
    return spark.createDataFrame(rows, EVENT_STORE)


def _cats(n):
    return [str(i) for i in range(n)]


def test_detection_dataset(spark):
    ev = _events(spark, [("10.0.0.1", 5, 1, [], _cats(5)),
                         ("10.0.0.2", 4, 4, [], _cats(7)),
                         ("10.0.0.3", 1, 1, [], _cats(1))])
    short = {r.ip: r for r in profiles.shortlist(ev).collect()}
    assert (short["10.0.0.1"].events, short["10.0.0.1"].views, short["10.0.0.1"].clicks,
            short["10.0.0.1"].view_click_ratio, short["10.0.0.1"].categories) == (6, 5, 1, 5.0, 5)
    assert max(r.events for r in short.values()) == 8
    assert max(r.categories for r in short.values()) == 7
    bots = profiles.identify_bots(profiles.shortlist(ev)).collect()
    assert [b.ip for b in bots] == ["10.0.0.1"]


def test_rule_edges(spark):
    # Made-up IPs, one per edge of the rule.
    spec = [
        ("10.0.1.1", 4, 1, [], _cats(5)),             # events exactly 5
        ("10.0.1.2", 5, 1, [], _cats(4)),             # categories exactly 4
        ("10.0.1.3", 6, 2, [], _cats(5)),             # ratio exactly 3
        ("10.0.1.4", 9, 0, [], _cats(9)),             # no clicks
        ("10.0.1.5", 0, 9, [], _cats(9)),             # no views
        ("10.0.1.6", 5, 1, [], _cats(4) + [None]),    # null is a category
        ("10.0.1.7", 4, 1, [None], _cats(5)),         # a null type is still an event
        ("10.0.1.8", 3, 1, ["VIEW", "VIEW"], _cats(6)),  # types are case-sensitive
        ("10.0.1.9", 7, 2, [], _cats(5)),             # ratio 3.5 is not truncated
        (None, 5, 1, [], _cats(5)),                   # a null IP never joins
    ]
    ev = _events(spark, spec)
    short = {r.ip for r in profiles.shortlist(ev).collect()}
    assert short == {"10.0.1.1", "10.0.1.2", "10.0.1.3", "10.0.1.6", "10.0.1.7", "10.0.1.8",
                     "10.0.1.9"}
    bots = {r.ip for r in profiles.identify_bots(profiles.shortlist(ev)).collect()}
    assert bots == {"10.0.1.6", "10.0.1.7", "10.0.1.9"}
    rule = {r.ip: r.is_bot for r in profiles.bot_rule(profiles.shortlist(ev)).collect()}
    assert rule["10.0.1.3"] is False and rule["10.0.1.9"] is True
    per_ip = {r.ip: r.events for r in profiles.events_per_ip(ev).collect()}
    assert per_ip[None] == 6


def test_count_by_rejects_no_columns(spark):
    ev = _events(spark, [("10.0.0.1", 1, 1, [], _cats(1))])
    try:
        profiles.count_by(ev, [])
    except ValueError:
        pass
    else:
        raise AssertionError("count_by accepted an empty column list")
    rows = profiles.count_by(ev, ["ip", "type"]).collect()
    assert [r["count"] for r in rows] == sorted((r["count"] for r in rows), reverse=True)


def _log(spark, writes):
    rows = [(i, i, ip, 6, 5, 5.0, 5, 1, w, w) for i, (ip, w) in enumerate(writes)]
    return spark.createDataFrame(rows, BOT_REGISTRY)


def test_blacklist_expiry_and_rewrite(spark):
    day = timedelta(days=1)
    d0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    log = _log(spark, [("a", d0), ("b", d0), ("b", d0 + 3 * day)])

    def live(t):
        return {r.ip for r in blacklist.keyed_at(log, t).collect()}

    assert live(d0 + 5 * day - timedelta(microseconds=1)) == {"a", "b"}
    assert live(d0 + 5 * day) == {"b"}
    assert live(d0 + 7 * day) == {"b"}
    assert live(d0 + 8 * day) == set()
    unkeyed = blacklist.unkeyed_at(log, d0 + 4 * day).count()
    assert unkeyed == 3
    spans = {(r.ip, r.writes) for r in blacklist.intervals(log).collect()}
    assert spans == {("a", 1), ("b", 2)}
    alerts = {(r.ip, r.entry_key) for r in blacklist.new_alerts(log).collect()}
    assert alerts == {("a", 0), ("b", 1)}


def test_keyed_blacklist_keeps_stored_metrics(spark):
    d0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(1, 1, "x", 9, 9, 1.25, 2, 1, d0, d0)]  # ratio disagrees with views/clicks
    log = spark.createDataFrame(rows, BOT_REGISTRY)
    r = blacklist.keyed(log).first()
    assert r.view_click_ratio == 1.25
    assert r.expires_at.timestamp() == (d0 + timedelta(days=5)).timestamp()
