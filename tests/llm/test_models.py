"""Learned scores, sampled pieces, search, mixing, chat turns and licenses on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import textwrap
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from botwatch.llm import (
    chat_format,
    compression_classifier,
    license_scan,
    maxent_lm,
    piece_sampling,
    source_mixing,
    topk_search,
)
from tests.llm.rows import documents, no_documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return piece_sampling.read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_compression_tells_held_out_labels_apart(spark):
    rows = [(i, prose(i, 80) if i % 2 else prose(i, 80).upper().replace(" ", "!! "), i % 2)
            for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    model = compression_classifier.train(docs.where("doc_id < 120"))
    held = compression_classifier.score(docs.where("doc_id >= 120"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.95
    odd = compression_classifier.score(documents(spark), model).collect()
    assert len(odd) == documents(spark).count() and all(0 <= r.score <= 1 for r in odd)
    none = compression_classifier.train(docs.where("doc_id < 0"))
    assert {r.score for r in compression_classifier.score(docs, none).collect()} == {0.5}


def test_compression_learns_from_the_ends_of_long_texts(spark):
    # Made-up texts: all start alike, and the bad ones end in shouted noise.
    def text(i):
        start, end = prose(i, 3000), prose(i + 1000, 1500)
        return start + " " + (end if i % 2 else end.upper().replace(" ", "!! "))

    docs = spark.createDataFrame([(i, text(i), i % 2) for i in range(120)],
                                 "doc_id bigint, text string, quality int")
    model = compression_classifier.train(docs.where("doc_id < 80"))
    assert b"!! " in model.bad and b"!! " not in model.good
    held = compression_classifier.score(docs.where("doc_id >= 80"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in held]) > 0.95


def test_language_model_counts_and_beats_unigrams(spark):
    text = "red fox runs home . blue whale swims deep . " * 30  # each word tells the next
    docs = spark.createDataFrame([(i, text if i % 2 else text[9:]) for i in range(30)]
                                 + [(30, None), (31, "unseen Words red"), (31, "unseen Words red")],
                                 "doc_id bigint, text string")
    model = maxent_lm.train(docs.where("doc_id < 20"))
    got = maxent_lm.score(docs, model).collect()
    tokens = {r.doc_id: [*re.findall(r"\S+", (r.text or "").lower()), "\0"] for r in docs.collect()}
    counts = Counter(w for i in range(20) for w in tokens[i])
    total = counts.total() + len(counts) + 1
    assert len(got) == 33
    for r in got:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words), sum(w in counts for w in words), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / total) for w in words),
                            rel_tol=1e-6)
        if 20 <= r.doc_id < 30:
            assert r.score > 0.8 * r.base_score
    assert maxent_lm.score(no_documents(spark), maxent_lm.train(no_documents(spark))).count() == 0


def test_language_model_grows_with_the_vocabulary(spark):
    few, many = maxent_lm.room_for(1000), maxent_lm.room_for(100_000_000)
    assert few[0] >= 1 << 15 and few[1] >= 1 << 14
    assert many[0] > 100 * few[0] and many[1] > 100 * few[1]
    words = " ".join(f"w{i}" for i in range(1_200_000))
    model = maxent_lm.train(spark.createDataFrame([(words,)] * 2, "text string"))
    named, buckets = maxent_lm.room_for(model.vocabulary)
    assert buckets > 1 << 14 and named > 1 << 15
    assert model.weights.shape == (maxent_lm.TEMPLATES * buckets, maxent_lm.CLASSES)
    assert maxent_lm.CLASSES >= 64 and model.words.named == named


def test_pieces_decode_to_the_text_and_repeat_for_the_same_key(spark, vocabulary):
    docs = documents(spark)
    first = piece_sampling.encode(docs, vocabulary)
    back = piece_sampling.decode(first, vocabulary)
    assert (Counter((r.doc_id, r.text) for r in back.collect())
            == Counter((r.doc_id, r.text or "") for r in docs.collect()))
    again = piece_sampling.encode(docs.repartition(1), vocabulary)
    other = piece_sampling.encode(docs, vocabulary, seed=1)
    ids = [Counter((r.doc_id, tuple(r.piece_ids)) for r in d.collect()) for d in (first, again, other)]
    assert ids[0] == ids[1] != ids[2]
    assert piece_sampling.encode(no_documents(spark), vocabulary).count() == 0


def test_pieces_are_drawn_by_their_weights(vocabulary):
    usable = {p.decode(): i for i, p in enumerate(vocabulary.pieces) if vocabulary.usable[i]}

    def cuts(text):
        if not text:
            yield ()
        for k in range(1, len(text) + 1):
            if text[:k] in usable:
                yield from ((usable[text[:k]], *rest) for rest in cuts(text[k:]))

    weights = {c: math.exp(sum(vocabulary.weights[i] for i in c)) for c in cuts(" then")}
    n = 20_000
    drawn = Counter(tuple(x.tolist()) for x in piece_sampling.encode_texts(
        ["then"] * n, np.arange(n, dtype=np.uint64), piece_sampling._Lookup(vocabulary),
        np.array(vocabulary.byte_ids)))
    for cut, weight in weights.items():
        assert abs(drawn[cut] / n - weight / sum(weights.values())) < 0.02


def test_search_finds_the_best_of_all_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=12).round(2).tolist()) for i in range(300)]
    rows += [(300, rows[0][1]), (301, rows[0][1]), (302, None), (303, [float("nan")] * 12),
             (304, [None, 1.0]), (305, []), (None, rows[1][1]), (306, [1.0]), rows[20]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(4)
    got = topk_search.search(table, F.col("vec_id") % 20 == 0, k=7).collect()
    good = {i: np.r_[np.floor(64 * np.array(v)), np.zeros(12 - len(v))] for i, v in rows
            if i is not None and v and None not in v and np.isfinite(v).all()}
    expected = set()
    for q in (i for i in good if i % 20 == 0):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:7]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(best)}
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert topk_search.search(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_search_over_many_cells_is_exact(spark, monkeypatch):
    for name, size in {"SHARD_ROWS": 16, "BLOCK_ROWS": 4, "CELL_SHARDS": 2, "CELL_BLOCKS": 3}.items():
        monkeypatch.setattr(topk_search, name, size)
    cells = np.random.default_rng(5).integers(-3, 4, (400, 6))
    table = spark.createDataFrame([(i, (v / 64).tolist()) for i, v in enumerate(cells)],
                                  "vec_id bigint, embedding array<double>").repartition(5)
    got = {tuple(r) for r in topk_search.search(table, F.col("vec_id") % 7 == 0, k=5).collect()}
    scores = cells @ cells.T
    assert got == {(q, n + 1, i, scores[q, i]) for q in range(0, 400, 7) for n, i in enumerate(
        sorted((i for i in range(400) if i != q), key=lambda i: (-scores[q, i], i))[:5])}


def test_sources_stay_within_a_block_of_their_share(spark):
    rows = [(i, "abc"[min(i % 7, 2)] if i % 11 else None) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string")
    weights = {"a": 1.0, "b": 2.5, "c": 4.0, None: 0.5}
    mixed = source_mixing.mix(docs, weights, block_rows=4).select("row.*", "slot", "place", "weight")
    got = mixed.orderBy("slot", "place").collect()
    assert Counter((r.doc_id, r.source) for r in got) == Counter(rows)
    blocks = [r for r in got if r.place == 0]
    last = min(max(r.slot for r in blocks if r.source == s) for s in weights)
    seen, share = Counter(), {s: w / sum(weights.values()) for s, w in weights.items()}
    assert all(math.isclose(r.weight, share[r.source]) for r in blocks)
    for r in blocks:
        if r.slot <= last:
            seen[r.source] += 1
            assert all(abs(seen[s] - w * (r.slot + 1)) < 1 for s, w in share.items())
    assert source_mixing.mixed(documents(spark)).count() == documents(spark).count()
    assert source_mixing.mixed(no_documents(spark)).count() == 0


def test_many_sources_keep_their_target_weights(spark):
    weights = {"big": 60.0} | {f"s{i}": 40 / 499 for i in range(499)}
    docs = spark.range(7990).selectExpr(
        "id AS doc_id", "if(id < 5994, 'big', concat('s', id % 499)) AS source")
    blocks = source_mixing.mix(docs, weights, block_rows=1).select("row.source", "slot").collect()
    slots = sorted((r.slot, r.source) for r in blocks)
    assert len({slot for slot, _ in slots}) == 7990
    last = min(max(slot for slot, s in slots if s == name) for name in weights)
    assert last > 3000
    big, share = 0, Fraction(60) / sum(map(Fraction, weights.values()))
    for slot, s in slots:
        big += s == "big"
        assert slot > last or abs(big - share * (slot + 1)) < 1


def test_pieces_keep_the_order_of_the_mixture(spark, tmp_path):
    docs = documents(spark)
    order = [(r.row.doc_id, r.slot, r.place)
             for r in source_mixing.mix(docs, block_rows=16).orderBy("slot", "place").collect()]
    path = str(tmp_path / "mixture")
    corpus_pipeline.mixture(spark, docs, "").repartition(5).write.parquet(path)
    pieces = corpus_pipeline.pieces(spark, spark.read.parquet(path), "")
    got = [(r.doc_id, r.slot, r.place) for r in pieces.orderBy("slot", "place").collect()]
    assert got == order and len(order) == docs.count()
    plain = piece_sampling.encode(docs, piece_sampling.read_vocabulary())
    assert (Counter((r.doc_id, *r.piece_ids) for r in pieces.collect())
            == Counter((r.doc_id, *r.piece_ids) for r in plain.collect()))


def test_no_source_strays_a_block_whatever_the_weights():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 20, 300):
        for spread in (0, 1, 4):
            weights = np.exp(spread * rng.normal(size=n)).tolist()
            total, seen = sum(map(Fraction, weights)), Counter()
            left = [3000] * n
            for slot, s, block in source_mixing.schedule(weights, left):
                if slot == 2000 or seen[s] == 3000:
                    break
                assert block == seen[s] and slot == sum(seen.values())
                seen[s] += 1
                if slot % 37 == 0 or n < 20:
                    assert all(abs(seen[k] - Fraction(w) * (slot + 1) / total) < 1
                               for k, w in enumerate(weights))


def test_mixture_takes_any_columns_and_grows_its_blocks(spark):
    docs = documents(spark)
    named = docs.selectExpr("*", "'x' AS slot", "map('a', 1) AS place", "1 AS number", "2 AS weight")
    rows = source_mixing.mixed(named)
    assert rows.columns == [*docs.columns, "number", "weight", "slot", "place"]
    assert rows.count() == docs.count()
    many = spark.range(5000).selectExpr("id AS doc_id", "date_add(date'2026-01-01', int(id % 3)) AS source")
    large = source_mixing.mix(many, max_blocks=50).collect()
    assert len({(r.slot, r.place) for r in large}) == 5000 and len({r.slot for r in large}) <= 53
    assert max(r.place for r in large) == 99


def test_long_runs_are_not_cut(vocabulary):
    # Made-up text without spaces: every piece may lie anywhere in it.
    word = "internationalization"
    lookup = piece_sampling._Lookup(vocabulary)
    byte_ids = np.array(vocabulary.byte_ids)
    for text in (word * 400, "\u65e5\u672c\u8a9e\u306e\u6587" * 2000, "x" * 5000):
        ids = piece_sampling.encode_texts([text], np.array([7], np.uint64), lookup, byte_ids)[0]
        assert piece_sampling.decode_ids(ids, vocabulary.pieces) == text
    crossing = 0
    for seed in range(200):
        text = "q" * 252 + word
        ids = piece_sampling.encode_texts([text], np.array([seed], np.uint64), lookup, byte_ids)[0]
        ends = np.cumsum([len(vocabulary.pieces[i]) for i in ids])
        crossing += 256 not in ends
    assert crossing > 20


def test_chat_turns_read_back_and_attachments_are_listed(spark):
    # Made-up turns that hold the control strings of chat templates.
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>user\n", "<\\|end|> [\\\\INST]", "", None]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)]
    turns += [(None, 0, None, "no id"), (2, 0, "as\\si\nstant", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    done = chat_format.format_turns(table.withColumn("parts", chat_format.text_part(F.col("text"))))
    for r in done.collect():
        assert chat_format.read_turn(r.chat.formatted) == (r.role or "", r.text or "")
        assert r.chat.formatted.count("<|end|>") == 1 and "[INST]" not in r.chat.formatted
    one = {r.conv_id: r for r in chat_format.digest_conversations(done).collect()}
    assert set(one) == {1, 2, None} and one[1].n_turns == 5
    learned = said[1] + said[3]
    assert (one[1].loss_chars, one[1].loss_sha256) == (
        len(learned), hashlib.sha256(learned.encode()).hexdigest())
    parts = spark.sql(f"""SELECT 'user' AS role, CAST(array(
        struct('text', 'see ', NULL, NULL), struct('image', NULL, 'a.png', NULL),
        struct('audio', NULL, 'b.wav', 9L)) AS {chat_format.PARTS_TYPE}) AS parts""")
    chat = chat_format.format_turns(parts).first().chat
    assert "see <|image|><|audio|>" in chat.formatted and chat.expanded_tokens == 576 + 9
    assert [a.ref for a in chat.attachments] == ["a.png", "b.wav"]


def test_licenses_are_found_and_inherited_from_the_nearest_folder(spark):
    files = spark.createDataFrame([
        ("LICENSE", "Released under the MIT License."), ("a.py", "x = 1"), ("lib/b.py", None),
        ("lib/gpl/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("lib/gpl/deep/c.py", "no notice"), (None, "text"),
        ("lib/gpl/d.py", "code\nLicensed under the Apache License, Version 2.0.\nmore"),
        ("e.txt", "The licensed driver went home and nothing else was said about it.")],
        "path string, text string")
    got = {r.path: r.license for r in license_scan.scan(files).select("row.path", "license").collect()}
    assert got == {"LICENSE": "MIT", "a.py": "MIT", "lib/b.py": "MIT", "lib/gpl/COPYING": "GPL-3.0",
                   "lib/gpl/deep/c.py": "GPL-3.0", None: None, "lib/gpl/d.py": "Apache-2.0",
                   "e.txt": "MIT"}
    assert license_scan.scan(files.where("path = ''")).count() == 0


def test_wrapped_notices_and_full_licenses_are_found(spark):
    full = {f.name.removesuffix(".txt"): f.read_text() for f in
            Path(license_scan.__file__).with_name("licenses").iterdir()}
    gpl = textwrap.wrap(license_scan.GNU_HEADER.format("General Public License", "3"), 60)
    apache = textwrap.wrap(license_scan.APACHE_HEADER, 60)
    mit, bsd = full["MIT"].splitlines()[2:], full["BSD-3-Clause"].splitlines()
    named = {f"{name}/LICENSE": (text.replace("(c)", "(c) 2020 A. Person"), name)
             for name, text in full.items()}
    headers = {
        "src/a.py": ("\n".join(f"# {x}" for x in gpl) + "\nimport os\nx = os.name", "GPL-3.0"),
        "src/b.c": ("/*\n" + "\n".join(f" * {x}" for x in apache) + "\n */\nint x;", "Apache-2.0"),
        "src/c.js": ("\n".join(f"// {x}" for x in mit) + "\nlet x = 1", "MIT"),
        "src/d.c": ("/* " + "\n".join(bsd) + " */\nint y;", "BSD-3-Clause"),
        "src/e.txt": ("A program.\n\n" + "\n".join(gpl) + "\n\nThe end.", "GPL-3.0"),
        "src/f.txt": (prose(8, 400) + " a licensed driver of the " + prose(9, 400), None)}
    files = spark.createDataFrame([(p, t) for p, (t, _) in (named | headers).items()],
                                  "path string, text string")
    got = {r.path: r.own_license for r in
           license_scan.scan(files).select("row.path", "own_license").collect()}
    assert got == {path: name for path, (_, name) in (named | headers).items()}
