"""Language-model scores from a hashed maximum-entropy model.

A text is its words in lower case (A to Z only) and one end.  The softmax is
factored by classes: the probability of a word is that of its class, given
the words before it, times the word's share within the class.

* All training texts are counted.  The most frequent words form classes: by
  the company they keep (a small random projection of their neighbours,
  clustered) and by frequency.  All other words, unseen ones included, form
  the last class.
* The class is predicted from hashed features: the word before, skips to the
  second and third word before, and the pair of the two words before.  Every
  partition makes gradient updates over all its texts; the weights are
  averaged by the number of tokens.
* Texts are scored in numpy batches that look up the weights of their few
  active features.

Named words and hash buckets grow with the number of different words counted.
Only frequent words and the weights are broadcast; counts of rarer words are joined.
Unseen words together count as one word seen once.  Words are told apart by
64-bit fingerprints.  Null texts are empty: a single end.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from botwatch.llm.fingerprints import Fingerprints, U, mixed_bits, text_buffers, words_of
from botwatch.llm.tables import stored

HEAD = 1 << 19  # words whose counts are broadcast, at least
NAMED = 1 << 15  # words with a class and a context feature of their own, at least
ANCHORS, SIGNS = 256, 16
CLUSTERS, BINS = 9, 7
CLASSES = CLUSTERS * BINS + 1
TEMPLATES, BUCKETS = 4, 1 << 14  # buckets per template, at least
BATCH = 1 << 16  # tokens of one update
ROWS = 1 << 11  # tokens worked on at once, so that they stay in the cache
STEP, CALM = 0.5, 4.0
END = U(0x656E64)

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass(frozen=True)
class Words:
    """The most frequent words, by fingerprint: counts, ranks (``named``: none) and classes."""

    keys: np.ndarray
    counts: np.ndarray
    ranks: np.ndarray
    classes: np.ndarray
    sizes: np.ndarray  # per class: its words' counts plus one each
    named: int

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Place of each token among the words, -1 for others."""
        if not len(self.keys):
            return np.full(len(tokens), -1)
        at = np.minimum(np.searchsorted(self.keys, tokens), len(self.keys) - 1)
        return np.where(self.keys[at] == tokens, at, -1)


@dataclass(frozen=True)
class LanguageModel:
    """Training counts, the stored table of all words, and the weights of the class features."""

    tokens: int
    vocabulary: int
    counts: DataFrame
    words: Words
    prior: np.ndarray
    weights: np.ndarray


def room_for(vocabulary: int) -> tuple[int, int]:
    """Named words, and hash buckets per template, for a number of different words."""
    return max(NAMED, vocabulary // 16), max(BUCKETS, 1 << (vocabulary // 64).bit_length())


def tokens_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token fingerprints of all texts in a buffer, and the number for each text."""
    starts, ends, n_words = words_of(data, offsets)
    out = np.full(len(starts) + len(n_words), END)
    out[np.arange(len(starts)) + np.repeat(np.arange(len(n_words)), n_words)] = (
        Fingerprints(_LOWER[data], 0).of(starts, ends))
    return out, n_words + 1


def _counted(texts: DataFrame) -> DataFrame:
    """``word`` (its fingerprint) and ``n`` over all texts."""

    def run(batches):
        for batch in batches:
            tokens = [tokens_of(d, o)[0] for _, d, o in text_buffers(batch.column(0))]
            words, n = np.unique(np.concatenate(tokens or [np.zeros(0, U)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)],
                                             ["word", "n"])

    return texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(parts: DataFrame, shape: tuple[int, ...]) -> np.ndarray:
    """Sum arrays of one shape, sent in rows of (piece, cells), and bring the sum to the driver."""

    def run(batches):
        total = {}
        for batch in batches:
            for piece, cells in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                    strict=True):
                values = np.frombuffer(cells, np.float32)
                total[piece] = total[piece] + values if piece in total else values.astype(float)
        yield pa.RecordBatch.from_pydict({
            "piece": pa.array(list(total), pa.int32()),
            "cells": pa.array([t.astype(np.float32).tobytes() for t in total.values()], pa.binary())})

    rows = parts.repartition("piece").mapInArrow(run, "piece int, cells binary").collect()
    if not rows:
        return np.zeros(shape, np.float32)
    return np.frombuffer(b"".join(r["cells"] for r in sorted(rows, key=lambda r: r["piece"])),
                         np.float32).reshape(shape)


def _pieces(values: np.ndarray):
    """An array as rows of (piece, cells) for ``_summed``."""
    flat = values.astype(np.float32, copy=False).reshape(-1)
    size = 1 << 16
    return pa.RecordBatch.from_pydict({
        "piece": pa.array(range(-(-len(flat) // size)), pa.int32()),
        "cells": [flat[i:i + size].tobytes() for i in range(0, len(flat), size)]})


def _by_core(texts: DataFrame) -> DataFrame:
    """Texts in one partition per core, for tasks that each send a table as large as the model."""
    return texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism)


def _company(texts: DataFrame, words: Words) -> np.ndarray:
    """Per named word, the summed random signs of the frequent words beside it."""
    signs = np.where(mixed_bits(np.arange(ANCHORS * SIGNS, dtype=U)) >> U(63), 1.0, -1.0)
    signs = signs.reshape(ANCHORS, SIGNS)
    named = words.named
    ranks = np.r_[words.ranks, named]

    def run(batches):
        total = np.zeros((named + 1, SIGNS))
        for batch in batches:
            beside = [np.zeros(0, np.int64)]
            for _, data, offsets in text_buffers(batch.column(0)):
                rank = ranks[words.find(tokens_of(data, offsets)[0])]
                for a, b in ((rank[1:], rank[:-1]), (rank[:-1], rank[1:])):
                    use = b < ANCHORS
                    beside.append(a[use] * ANCHORS + b[use])
            pairs, n = np.unique(np.concatenate(beside), return_counts=True)
            for i in range(SIGNS):
                total[:, i] += np.bincount(pairs // ANCHORS, n * signs[pairs % ANCHORS, i], named + 1)
        yield _pieces(total[:named])

    return _summed(_by_core(texts).mapInArrow(run, "piece int, cells binary"), (named, SIGNS))


def _clusters(points: np.ndarray) -> np.ndarray:
    """Plain k-means on directions, started from points far from each other."""
    x = points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-9)
    centres = [x[0]]
    for _ in range(CLUSTERS - 1):
        centres.append(x[np.argmin((x[:2000] @ np.array(centres).T).max(1))])
    centres = np.array(centres)
    for _ in range(20):
        label = np.argmax(x @ centres.T, 1)
        sums = np.stack([np.bincount(label, x[:, i], CLUSTERS) for i in range(x.shape[1])], 1)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return label


def _features(ranks: np.ndarray, sizes: np.ndarray, named: int, buckets: int) -> np.ndarray:
    """Rows of the weight table that are active for each token, one for each template."""
    place = np.arange(len(ranks)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    back = []
    for k in (1, 2, 3):
        before = np.r_[np.full(min(k, len(ranks)), named + 1), ranks[:-k]][:len(ranks)]
        back.append(np.where(place >= k, before, named + 1).astype(U))
    pair = back[0] * U(named + 2) + back[1]
    return np.stack([(mixed_bits(x + U((t + 1) << 40)) % U(buckets)).astype(np.int64) + t * buckets
                     for t, x in enumerate((*back, pair))], 1)


def _scores(features: np.ndarray, prior: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Score of every class for every token, the best of a token being zero."""
    z = prior + weights[features[:, 0]]
    for t in range(1, TEMPLATES):
        z += weights[features[:, t]]
    z -= z.max(1, keepdims=True)
    return z


def _log_chance(features: np.ndarray, target: np.ndarray, prior: np.ndarray, weights: np.ndarray
                ) -> np.ndarray:
    """Log probability of each token's own class."""
    out = np.empty(len(target))
    for lo in range(0, len(target), ROWS):
        z, y = _scores(features[lo:lo + ROWS], prior, weights), target[lo:lo + ROWS]
        own = z[np.arange(len(y)), y]
        out[lo:lo + ROWS] = own - np.log(np.exp(z, out=z).sum(1))
    return out


def _slopes(features: np.ndarray, target: np.ndarray, prior: np.ndarray, weights: np.ndarray
            ) -> np.ndarray:
    """For every class, how far each token's probability of it is below the truth."""
    out = np.empty((CLASSES, len(target)), np.float32)
    for lo in range(0, len(target), ROWS):
        z, y = _scores(features[lo:lo + ROWS], prior, weights), target[lo:lo + ROWS]
        np.exp(z, out=z)
        z *= -1 / z.sum(1, keepdims=True)
        z[np.arange(len(y)), y] += 1
        out[:, lo:lo + ROWS] = z.T
    return out


def _learned(texts: DataFrame, words: Words, prior: np.ndarray, buckets: int) -> np.ndarray:
    """Gradient updates in every partition; weights averaged by tokens."""
    ranks, classes = np.r_[words.ranks, words.named], np.r_[words.classes, CLASSES - 1]

    def run(batches):
        weights = np.zeros((TEMPLATES * buckets, CLASSES), np.float32)
        seen = 0
        for batch in batches:
            for _, data, offsets in text_buffers(batch.column(0)):
                tokens, sizes = tokens_of(data, offsets)
                at = words.find(tokens)
                features, target = _features(ranks[at], sizes, words.named, buckets), classes[at]
                for lo in range(0, len(at), BATCH):
                    f, y = features[lo:lo + BATCH], target[lo:lo + BATCH]
                    by_class = _slopes(f, y, prior, weights)
                    for t in range(TEMPLATES):
                        mine, at_row, n = np.unique(f[:, t], return_inverse=True, return_counts=True)
                        sums = np.stack([np.bincount(at_row, s, len(mine)) for s in by_class])
                        weights[mine] += (sums * (STEP / (n + CALM) * CLASSES ** 0.5)).T
                seen += len(at)
        weights *= seen
        yield _pieces(np.append(weights, np.float32(seen)))

    total = _summed(_by_core(texts).mapInArrow(run, "piece int, cells binary"),
                    (TEMPLATES * buckets * CLASSES + 1,))
    return total[:-1].reshape(-1, CLASSES) / max(1.0, float(total[-1]))


def _most_frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts of at most ``most`` words, the most frequent first.

    A histogram over logarithmic bins of the counts gives the smallest count
    to ask for, so no task sends more than its own share of the words.
    """
    level = F.floor(F.log(F.col("n").cast("double")) * 16)
    bins = sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True)
    least, words = None, 0
    for level_of, size in bins:
        if words + size > most:
            break
        least, words = level_of, words + size
    if least is None:
        return np.zeros(0, U), np.zeros(0, np.int64)
    top = counts.where(level >= least).select("word", "n").toArrow()
    keys, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.lexsort((keys, -n))
    return keys[order], n[order]


def train(texts: DataFrame, text_col: str = "text") -> LanguageModel:
    """Count the words of all texts, form classes and learn the weights."""
    texts = texts.select(F.col(text_col).alias("text"))
    counts = stored(_counted(texts), "word-counts")
    total, vocabulary = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    room, buckets = room_for(vocabulary)
    keys, n = _most_frequent(counts, max(HEAD, room))
    order = np.argsort(keys)
    ranks = np.minimum(np.arange(len(keys)), room)[order]
    words = Words(keys[order], n[order], ranks, np.full(len(keys), CLASSES - 1), np.zeros(CLASSES),
                  room)
    named = min(room, len(keys))
    cluster = _clusters(_company(texts, words))[:named]
    of_rank = np.full(room + 1, CLASSES - 1)
    for c in range(CLUSTERS):  # words of one cluster, cut into bins of equal use
        mine = np.flatnonzero(cluster == c)
        use = np.cumsum(n[mine])
        of_rank[mine] = c * BINS + np.minimum((use - n[mine]) * BINS // max(1, n[mine].sum()), BINS - 1)
    classes = of_rank[ranks]
    sizes = np.bincount(of_rank[:named], n[:named] + 1.0, CLASSES)
    sizes[-1] = total + vocabulary + 1 - sizes[:-1].sum()
    words = Words(words.keys, words.counts, ranks, classes, sizes, room)
    prior = np.log(np.maximum(sizes, 1e-3) / sizes.sum()).astype(np.float32)
    return LanguageModel(int(total), int(vocabulary), counts, words, prior,
                         _learned(texts, words, prior, buckets))


def score(docs: DataFrame, model: LanguageModel, text_col: str = "text",
          id_col: str = "doc_id") -> DataFrame:
    """One row per document: token counts, the unigram ``base_score`` and the model's ``score``.

    Both are log10 probabilities of the whole text.  ``n_known`` counts the
    tokens seen in training.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.words, model.prior, model.weights))
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("key"),
                       F.col(text_col).alias("text"))

    def run(batches):
        words, prior, weights = shared.value
        ranks, classes = np.r_[words.ranks, words.named], np.r_[words.classes, CLASSES - 1]
        share = np.log10(np.maximum(words.sizes, 1))
        gain = np.r_[np.log10(words.counts + 1.0), 0.0]
        buckets = len(weights) // TEMPLATES
        for batch in batches:
            for lo, data, offsets in text_buffers(batch.column(2)):
                tokens, sizes = tokens_of(data, offsets)
                at = words.find(tokens)
                features, target = _features(ranks[at], sizes, words.named, buckets), classes[at]
                chance = -share[target]
                chance += _log_chance(features, target, prior, weights) / np.log(10)
                text = np.repeat(np.arange(len(sizes)), sizes)
                rare = at < 0
                begins = np.cumsum(sizes) - sizes
                ends = np.r_[0, np.cumsum(rare)][np.r_[begins, len(at)]]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                                 pa.array(tokens[rare].view(np.int64)))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(lo, len(sizes)), batch.column(1).slice(lo, len(sizes)),
                    pa.array(sizes), pa.array(sizes - np.diff(ends)),
                    pa.array(np.bincount(text, gain[at], len(sizes))),
                    pa.array(np.bincount(text, chance, len(sizes))), lists],
                    ["id", "key", "n_tokens", "known", "gain", "chance", "rare"])

    first = stored(rows.mapInArrow(run, f"id {kind}, key bigint, n_tokens bigint, known bigint, "
                                   "gain double, chance double, rare array<bigint>"), "token-scores")
    # Rows that are equal give their rare words once.
    once = first.select("key", "rare").where(F.size("rare") > 0).dropDuplicates(["key"])
    rare = (once.select("key", F.explode("rare").alias("word")).join(model.counts, "word")
            .groupBy("key").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0))
                                .alias("rare_gain")))
    zero = F.lit(0)
    gain = F.col("gain") + F.coalesce("rare_gain", zero)
    return first.join(rare, "key", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("known") + F.coalesce("more", zero)).alias("n_known"),
        F.lit(model.tokens).cast("bigint").alias("train_tokens"),
        (gain - F.col("n_tokens") * float(np.log10(model.tokens + model.vocabulary + 1)))
        .alias("base_score"), (gain + F.col("chance")).alias("score"))


def by_remainder(column: Column, parts: int, held: int) -> Column:
    """Whether a row is held out: the CRC-32 of its id as text leaves ``held`` by ``parts``."""
    return F.coalesce(F.pmod(F.crc32(column.cast("string")), F.lit(parts)) == held, F.lit(False))
