"""Text quality by compression: which dictionary shortens a text more?

Two zstandard dictionaries are built, one from good and one from bad
labelled texts.  A text is compressed with both, block by block; the
difference of the two sizes, divided by their sum, is turned into the
probability of the good label by a logistic curve fitted on labelled texts
that the dictionaries have not seen.

Training reads at most ``max_rows`` labelled texts of each label, of any
length.  They are chosen by id, before any text is read.  The dictionaries learn
from whole texts; of one over ``SAMPLE_BYTES`` the strings that recur most in it
are kept, so what reaches the driver is bounded.  The curve is fitted on whole
texts, and scoring reads every text whole, in any number.
Null texts are scored as empty ones; repeated rows each get a score, and an
empty table gives none.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from botwatch.llm.tables import stored

BLOCK_BYTES = 2048
DICT_BYTES = 65_536
LEVEL = 3
SEGMENT = 50  # bytes that the dictionary takes from a text at once
SAMPLE_BYTES = 65_536
PULL = 1e-3


@dataclass(frozen=True)
class CompressionModel:
    """Dictionaries of good and bad text and the logistic curve over the size difference."""

    good: bytes
    bad: bytes
    weights: tuple[float, ...]


def _blocks(text: bytes) -> list[bytes]:
    return [text[i:i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]


def _recurring(blocks: list[bytes], size: int) -> bytes:
    """A zstandard dictionary of what recurs most in the blocks; empty if there is too little."""
    try:
        return zstandard.train_dictionary(size, blocks, k=SEGMENT, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def _condensed(text: bytes) -> list[bytes]:
    """All blocks of a text, or those of its recurring strings if it is very long."""
    blocks = _blocks(text)
    return blocks if len(text) <= SAMPLE_BYTES else _blocks(_recurring(blocks, SAMPLE_BYTES)) or blocks[:1]


def _dictionary(texts: list[list[bytes]]) -> bytes:
    """What recurs most in the blocks of all texts, or all of them if they are few."""
    blocks = [b for text in texts for b in text]
    return _recurring(blocks, DICT_BYTES) or b"".join(blocks)[:DICT_BYTES]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(level=LEVEL)
    # A trained dictionary brings its statistics of letters too; other content is taken as it is.
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_AUTO)
    words.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=words, write_content_size=False,
                                    write_checksum=False)


def _features(texts: list[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Per text: one, the normalised size difference, and how well it compresses at all."""
    by_good, by_bad = _compressor(good), _compressor(bad)
    out = np.zeros((len(texts), 3))
    for k, text in enumerate(texts):
        blocks = _blocks(text)
        g = sum(len(by_good.compress(b)) for b in blocks)
        b = sum(len(by_bad.compress(b)) for b in blocks)
        out[k] = 1.0, 10 * (b - g) / max(1, b + g), (b + g) / (2 * len(text) + 64)
    return out


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small pull towards zero."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + PULL * w
        curve = (x * (p * (1 - p))[:, None]).T @ x + PULL * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(float(v) for v in w)


def train(texts: DataFrame, labels: DataFrame | None = None, text_col: str = "text",
          label_col: str = "quality", id_col: str = "doc_id", max_rows: int = 2000) -> CompressionModel:
    """Fit the dictionaries and the curve on rows labelled 1 (good) or 0 (bad).

    ``labels`` has the label of an id; without it ``texts`` has the label itself.
    About half of the texts build the dictionary of their label, the rest fits
    the curve.  Without labelled rows every score is one half.
    """
    marks = (texts if labels is None else labels).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"),
        F.xxhash64(id_col).alias("key")).distinct()
    good_rows, bad_rows = (marks.where(F.col("label") == label).orderBy("key", "id").limit(max_rows)
                           for label in (1, 0))
    # At most twice max_rows ids are broadcast, and each text stays where it is read.
    chosen = F.broadcast(good_rows.unionByName(bad_rows))
    sample = stored(texts.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
                    .join(chosen, "id").select("label", "key", "text"), "labelled-texts")
    builds = F.col("key") % 2 == 0

    def cut(batches):
        for batch in batches:
            blocks = [_condensed(t.encode()) for t in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(blocks, pa.list_(pa.binary()))],
                ["label", "key", "blocks"])

    rows = sample.where(builds).mapInArrow(cut, "label int, key bigint, blocks array<binary>").collect()
    rows.sort(key=lambda r: r["key"])
    good, bad = (_dictionary([[bytes(b) for b in r["blocks"]] for r in rows if r["label"] == label])
                 for label in (1, 0))

    def measure(batches):
        for batch in batches:
            x = _features([t.encode() for t in batch.column(2).to_pylist()], good, bad)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, x.T.copy())],
                                             ["label", "one", "difference", "size"])

    seen = sorted(sample.where(~builds).mapInArrow(
        measure, "label int, one double, difference double, size double").collect())
    if not seen:
        return CompressionModel(good, bad, (0.0, 0.0, 0.0))
    table = np.array(seen, float)
    return CompressionModel(good, bad, _fit(table[:, 1:], table[:, 0]))


def score(docs: DataFrame, model: CompressionModel, text_col: str = "text",
          id_col: str = "doc_id") -> DataFrame:
    """One row per document: its id and ``score``, the probability of the good label."""

    def run(batches):
        for batch in batches:
            texts = [(t or "").encode() for t in batch.column(1).to_pylist()]
            z = _features(texts, model.good, model.bad) @ np.array(model.weights)
            p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(p)], ["id", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, score double")
            .withColumnRenamed("id", id_col))
