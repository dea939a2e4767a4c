"""Verdict jobs against reference SQL, and the learned score's held-out quality."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from botwatch.operators import verdicts
from botwatch.plans import verdict_jobs as jobs
from botwatch.sources.tables import event_store, review_verdicts
from tests.compare import assert_same

CASES = [
    ("verdict_conflicts", jobs.VERDICT_CONFLICTS_SQL),
    ("verdict_agreement", jobs.VERDICT_AGREEMENT_SQL),
    ("rule_set_precision", jobs.RULE_SET_PRECISION_SQL),
    ("verdict_release", jobs.VERDICT_RELEASE_SQL),
    ("review_queue", jobs.REVIEW_QUEUE_SQL),
    ("learned_rule_limits", jobs.LEARNED_RULE_LIMITS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, odd_dir, name, sql):
    for folder in (sf001, odd_dir):
        assert_same(getattr(jobs, name)(spark, folder), sql, folder)


def _auc(pairs):
    pos = [s for s, y in pairs if y == 1]
    neg = [s for s, y in pairs if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_learned_score_ranks_held_out_ip_days(spark, sf001):
    scores = jobs.learned_bot_classifier(spark, sf001)
    lab = verdicts.labels(review_verdicts(spark, sf001))
    rows = scores.join(lab, ["ip", "day"]).collect()
    held = [(r.score, r.label) for r in rows if zlib.crc32(r.ip.encode()) % 2 == 1]
    assert len({y for _, y in held}) == 2
    assert _auc(held) >= 0.85
    bounds = scores.agg(F.min("score"), F.max("score")).first()
    assert 0.0 <= bounds[0] <= bounds[1] <= 1.0
    assert scores.count() == verdicts.daily_profiles(event_store(spark, sf001)).count()
