"""The operators that change or drop text, against brute-force versions."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import pytest

from botwatch.llm import ngram_join, quality_rules, repeated_text
from tests.llm.rows import documents, no_documents

BLANK = r"[^\x20\x09-\x0D]+"


def measured(text):
    words = re.findall(BLANK, text)
    lines = [x for x in text.split("\n") if re.search(BLANK, x)]
    places = defaultdict(list)
    for i in range(len(words) - 4):
        places[tuple(words[i:i + 5])].append(i)
    repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(repeated))


def test_ledger_measures_every_text(spark):
    docs = documents(spark)
    got = quality_rules.ledger(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert Counter(map(tuple, got)) == Counter(
        (r.doc_id, *measured(r.text or "")) for r in docs.collect())


def test_policies_and_ablations_follow_the_bits(spark):
    docs = documents(spark)
    rows = quality_rules.ledger(docs).collect()
    for policy, rules in quality_rules.POLICIES.items():
        bits = quality_rules.mask(rules)
        kept = quality_rules.keep_passing(docs, policy)
        assert kept.columns == docs.columns
        assert kept.count() == sum(not r.failed_rules & bits for r in rows)
    bits = quality_rules.mask(quality_rules.POLICIES["v2"])
    for r in quality_rules.ablations(quality_rules.ledger(docs), "v2").collect():
        one = quality_rules.mask([r.rule])
        assert r.failed == sum(bool(x.failed_rules & one) for x in rows)
        assert r.failed_alone == sum(x.failed_rules & bits == one for x in rows)


def removed(texts, size=repeated_text.LENGTH):
    texts = [t.encode() for t in texts]
    starts = Counter(t[i:i + size] for t in texts for i in range(len(t) - size + 1))
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - size + 1):
            if starts[t[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        left = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        spans = len(re.findall(b"\1+", bytes(gone)))
        yield len(t), len(t) - len(left), spans, hashlib.sha256(left).hexdigest()


def test_repeated_text_is_removed_exactly(spark):
    docs = documents(spark)
    rows = docs.collect()
    got = repeated_text.report(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans",
                                            "kept_sha256").collect()
    expected = Counter((r.doc_id, *x) for r, x in
                       zip(rows, removed([r.text or "" for r in rows]), strict=True))
    assert sum(x[2] for x in expected) > 1000
    assert Counter(map(tuple, got)) == expected
    assert repeated_text.without_repeats(docs).columns == docs.columns


def shingles(text):
    words = re.findall(BLANK, text or "")
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4)) if words)


def linked(a, b):
    return a == b or 5 * len(a & b) >= 4 * len(a | b) > 0


def test_near_duplicates_match_all_pairs(spark):
    docs = documents(spark)
    rows = [(r.doc_id, shingles(r.text)) for r in docs.collect()]
    near = [{j for j, (_, b) in enumerate(rows) if linked(a, b)} for _, a in rows]
    for i in range(len(rows)):  # join groups until they are closed
        for j in list(near[i]):
            union = near[i] | near[j]
            for k in union:
                near[k] = union
    direct = [sum(linked(a, b) for _, b in rows) - 1 for _, a in rows]
    expected = Counter((rows[i][0], min((rows[j][0] for j in near[i] if rows[j][0] is not None),
                                        default=None), direct[i]) for i in range(len(rows)))
    assert Counter(map(tuple, ngram_join.near_duplicates(docs).collect())) == expected
    kept = ngram_join.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in near})


def test_large_buckets_are_split_and_tiled(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BUCKET", 4)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join([*base[:i], f"new{i}", *base[i + 1:]]) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sets = [shingles(t) for t in texts]
    expected = {(i, 0, sum(linked(a, b) for b in sets) - 1) for i, a in enumerate(sets)}
    assert {tuple(r) for r in ngram_join.near_duplicates(docs).collect()} == expected


@pytest.mark.parametrize("apply", [
    quality_rules.ledger, quality_rules.keep_passing, repeated_text.report,
    repeated_text.without_repeats, ngram_join.near_duplicates, ngram_join.keep_one_each])
def test_empty_tables_give_empty_results(spark, apply):
    assert apply(no_documents(spark)).count() == 0
