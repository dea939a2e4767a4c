"""Hard negatives against brute force, with odd vectors, ties and several groups and lanes."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from botwatch.llm import hard_negatives


def brute_force(rows, is_anchor, positives, negatives, percent, scale=256):
    """Every anchor against every row, in plain Python."""
    rows = {i: (label, [math.floor(scale * float(x)) for x in v]) for i, label, v in rows
            if None not in (i, label, v) and v and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a, (label, v) in rows.items():
        if not is_anchor(a):
            continue
        scores = sorted((-sum(x * y for x, y in zip(v, w)), i) for i, (_, w) in rows.items() if i != a)
        for s, p in [x for x in scores if rows[x[1]][0] == label][:positives]:
            fit = [(n, t) for t, n in scores if rows[n][0] != label
                   and percent[0] * -s <= 100 * -t <= percent[1] * -s][:negatives]
            out += [(a, p, r + 1, n, -s, -t) for r, (n, t) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("top", [1, 300, 2 ** 20, 2 ** 28])
def test_packed_scores_are_exact(top):
    rng = np.random.default_rng(top)
    a, c = rng.integers(-top, top + 1, (5, 33)), rng.integers(-top, top + 1, (101, 33))
    assert (hard_negatives.packed_scores(a, c) == a @ c.T).all()
    assert (hard_negatives.packed_scores(a * 0, c) == 0).all()


def test_stored_vectors_equal_brute_force(spark, odd_dir, monkeypatch):
    # Several anchor groups, lanes and passes over the anchors, as in a large table.
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "LANE_ROWS", 50)
    monkeypatch.setattr(hard_negatives, "MAX_TASKS", 5)
    vectors = spark.read.parquet(os.path.join(odd_dir, "embeddings.parquet"))
    rows = [(r.vec_id, r.label, r.embedding) for r in vectors.collect()]
    got = hard_negatives.mine(vectors, F.col("vec_id") % 20 == 0).collect()
    expected = brute_force(rows, lambda i: i % 20 == 0, 5, 10, (30, 90))
    assert sorted(map(tuple, got)) == expected and len(got) > 100


def test_odd_vectors_ties_and_clashing_columns(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(i, i % 3, [0.5, (i % 5) / 4, -0.25]) for i in range(60)]  # many equal scores
    rows += [(100, None, [1.0]), (101, 1, None), (102, 1, []), (103, 1, [1.0, None]),
             (104, 1, [nan, 1.0]), (105, 2, [-inf]), (None, 1, [1.0]), (106, 1, [2.0]),
             (107, 0, [0.5, 0.5, -0.5, 9.0]), (108, 9, [1.0, 1.0]), (110, 1, [1e5, 2e5, 3e5])]
    vectors = spark.createDataFrame([(*r, "x") for r in [*rows, rows[7]]],
                                    "vec_id bigint, label int, embedding array<double>, id string")
    got = hard_negatives.mine(vectors, F.col("vec_id") % 10 == 0, 3, 4).collect()
    expected = brute_force(rows, lambda i: i % 10 == 0, 3, 4, (30, 90))
    assert sorted(map(tuple, got)) == expected and expected
    assert hard_negatives.mine(vectors.where("false"), F.col("vec_id") % 10 == 0).count() == 0
