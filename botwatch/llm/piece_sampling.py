"""SentencePiece encoding with sampled segmentations, and decoding.

A text is cut before every space and around every line break into runs; the
vocabulary's pieces that fit a run form a lattice.  Forward filtering sums
the weights of all segmentations up to each character, backward sampling
draws one from the end, with the probability that the weights give it.
The random numbers come from the row's key, the run's place in the text and
the step, so a text is cut the same way however the rows are partitioned.

Characters without a piece, line breaks among them, become byte pieces, so
decoding returns every text exactly.  A run may have any length; it is
filtered in parts where no piece crosses, which changes no probability.
Pieces of several spaces are not used.  Null and
empty texts give the single piece of the leading space that every text gets.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP_CHARS = 2_000_000
TABLE_BITS = 20
_RUN = re.compile(r" ?[^ \n]+|\n| ")
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_WEIGHT = -12.0


@dataclass(frozen=True)
class Vocabulary:
    """Pieces (a space written as a space), their log weights and the ids of the 256 bytes."""

    pieces: tuple[bytes, ...]
    weights: tuple[float, ...]
    usable: tuple[bool, ...]
    byte_ids: tuple[int, ...]


def read_vocabulary(model_file: str | None = None, sharpness: float = 0.5) -> Vocabulary:
    """Read a SentencePiece model; by default the one in the folder TOKENIZER_DIR.

    Unigram models hold log probabilities.  A BPE model holds merge ranks,
    from which weights follow by Zipf's law: minus the logarithm of the
    rank.  ``sharpness`` multiplies the weights: the larger, the fewer
    different segmentations.
    """
    import sentencepiece

    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(n)]
    is_byte = [model.is_byte(i) for i in range(n)]
    byte_ids = {int(names[i][1:-1], 16): i for i in range(n) if is_byte[i]}
    usable = [not (is_byte[i] or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
                   or "▁" in names[i][1:]) for i in range(n)]
    scores = np.array([model.get_score(i) for i in range(n)])
    ranked = scores[usable].min() < -100
    weights = sharpness * (-np.log(2 - np.minimum(scores, 0)) if ranked else scores)
    pieces = [bytes([int(p[1:-1], 16)]) if b else p.replace("▁", " ").encode()
              for p, b in zip(names, is_byte, strict=True)]
    return Vocabulary(tuple(pieces), tuple(map(float, weights)), tuple(usable),
                      tuple(byte_ids[b] for b in range(256)))


class _Lookup:
    """Ids of pieces by the rolling hash of their characters, in two tables without collisions."""

    def __init__(self, vocab: Vocabulary):
        self.weights = np.array(vocab.weights)
        self.keys = np.zeros(len(vocab.pieces) + 1, np.uint64)
        self.first = np.full(1 << TABLE_BITS, -1, np.int32)
        self.second = np.full(1 << TABLE_BITS, -1, np.int32)
        self.longest = 1
        for i, piece in enumerate(vocab.pieces):
            if vocab.usable[i]:
                chars = piece.decode()
                self.longest = max(self.longest, len(chars))
                key = 0
                for c in chars:
                    key = (key * int(_FACTOR) + ord(c) + 1) % (1 << 64)
                key = key * int(_FACTOR) % (1 << 64)  # spreads the last character over all bits
                self.keys[i] = key
                a, b = key >> (64 - TABLE_BITS), (key >> 20) % (1 << TABLE_BITS)
                if self.first[a] < 0:
                    self.first[a] = i
                elif self.second[b] < 0:
                    self.second[b] = i
                else:
                    raise ValueError("two pieces share a place in both tables")

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Piece id for each key, -1 where there is none."""
        keys = keys * _FACTOR
        ids = self.first[(keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)]
        miss = self.keys[ids] != keys
        other = self.second[((keys[miss] >> np.uint64(20))
                             & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)]
        ids[miss] = np.where(self.keys[other] == keys[miss], other, -1)
        return ids


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: nearby numbers become unrelated ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _edges(runs: list[str], lookup: _Lookup):
    """The lattices of all runs over their joined characters, filtered forward.

    A node is the end of a character.  Returns, for edges sorted by node:
    the first edge of every node, the start, the piece (or minus one minus
    the character) and the running probability among the node's edges.
    """
    codes = np.frombuffer("".join(runs).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, runs), np.int64, len(runs))
    ends = np.cumsum(sizes)
    n = len(codes)
    left = np.repeat(ends, sizes) - np.arange(n)
    at, to, piece = [], [], []
    where, keys = np.arange(n), np.zeros(n, np.uint64)
    for length in range(1, lookup.longest + 1):
        alive = left[where] >= length
        where, keys = where[alive], keys[alive]
        if not len(where):
            break
        keys = keys * _FACTOR + codes[where + length - 1] + np.uint64(1)
        ids = lookup.find(keys)
        hit = ids >= 0
        at.append(where[hit])
        to.append(where[hit] + length - 1)
        piece.append(ids[hit].astype(np.int64))
        if length == 1:
            at.append(where[~hit])
            to.append(where[~hit])
            piece.append(-1 - codes[where[~hit]].astype(np.int64))
    at, to, piece = map(np.concatenate, (at, to, piece))
    # Where no piece crosses from one character to the next, the parts before and after are independent.
    crossing = np.cumsum(np.bincount(at, minlength=n) - np.bincount(to, minlength=n))
    begins = np.flatnonzero(np.r_[True, crossing[:-1] == 0])
    place = np.arange(n) - np.repeat(begins, np.diff(np.r_[begins, n]))  # within its part
    # Nodes in the order of their place, so that all parts are filtered at once, place by place.
    order = np.lexsort((at, to, place[to]))
    at, to, piece = at[order], to[order], piece[order]
    weight = np.where(piece >= 0, lookup.weights[np.maximum(piece, 0)], UNKNOWN_WEIGHT)
    heads = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
    step = np.searchsorted(place[to[heads]], np.arange(place.max() + 2))
    total, chance = np.zeros(n), np.empty(len(at))
    bounds = np.r_[heads, len(at)]
    for k in range(len(step) - 1):
        lo, hi = bounds[step[k]], bounds[step[k + 1]]
        x, a = weight[lo:hi].copy(), at[lo:hi]
        inner = place[a] > 0
        x[inner] += total[a[inner] - 1]
        h = heads[step[k]:step[k + 1]] - lo
        counts = np.diff(np.r_[h, hi - lo])
        top = np.maximum.reduceat(x, h)
        e = np.exp(x - np.repeat(top, counts))
        mass = np.add.reduceat(e, h)
        total[to[lo:hi][h]] = top + np.log(mass)
        chance[lo:hi] = e / np.repeat(mass, counts)
    running = np.cumsum(chance)
    running -= np.repeat(running[heads] - chance[heads], np.diff(bounds))
    running[bounds[1:] - 1] = 2.0  # the last edge takes what rounding leaves
    first = np.zeros(n, np.int64)
    first[to[heads]] = heads
    return first, at, piece, running, ends, sizes


def encode_texts(texts: list[str], seeds: np.ndarray, lookup: _Lookup,
                 byte_ids: np.ndarray) -> list[np.ndarray]:
    """Sampled piece ids of each text; ``seeds`` holds one 64-bit number per text."""
    per_text = [_RUN.findall(" " + t) for t in texts]
    counts = np.fromiter(map(len, per_text), np.int64, len(texts))
    coded = pa.array([r for runs in per_text for r in runs], pa.string()).dictionary_encode()
    first, at, piece, running, ends, sizes = _edges(coded.dictionary.to_pylist(), lookup)
    run = coded.indices.to_numpy()
    number = np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts)
    seed = _mix(np.repeat(seeds.astype(np.uint64), counts) + number.astype(np.uint64) * _FACTOR)
    active, node, begin = np.arange(len(run)), ends[run] - 1, (ends - sizes)[run]
    drawn, owner, steps = [], [], np.zeros(len(run), np.int64)
    while len(active):
        u = (_mix(seed[active] + steps[active].astype(np.uint64)) >> np.uint64(11)) * 2.0 ** -53
        edge = first[node]
        on = np.flatnonzero(running[edge] <= u)
        while len(on):
            edge[on] += 1
            on = on[running[edge[on]] <= u[on]]
        drawn.append(piece[edge])
        owner.append(active)
        steps[active] += 1
        more = at[edge] > begin[active]
        active, node = active[more], at[edge][more] - 1
    offset = np.cumsum(steps)  # drawn from the end: the last piece comes first
    ids = np.empty(offset[-1], np.int64)
    for k, (p, o) in enumerate(zip(drawn, owner, strict=True)):
        ids[offset[o] - 1 - k] = p
    width = np.ones(len(ids), np.int64)
    unknown = np.flatnonzero(ids < 0)
    if len(unknown):
        codes, which = np.unique(-1 - ids[unknown], return_inverse=True)
        spelled = [chr(c).encode() for c in codes]
        width[unknown] = np.array([len(b) for b in spelled])[which]
        start = np.cumsum(width) - width
        ids = np.repeat(ids, width)
        for k, b in enumerate(spelled):
            mine = start[unknown[which == k]]
            for j, byte in enumerate(b):
                ids[mine + j] = byte_ids[byte]
    of_run = np.add.reduceat(width, offset - steps)
    of_text = np.add.reduceat(of_run, np.cumsum(counts) - counts)
    return np.split(ids.astype(np.int32), np.cumsum(of_text)[:-1])


def decode_ids(ids, pieces: tuple[bytes, ...]) -> str:
    """The text that a list of piece ids stands for."""
    return b"".join([pieces[i] for i in ids]).decode()[1:]


def decode_lists(lists: pa.ListArray, pieces: pa.LargeBinaryArray) -> pa.Array:
    """The texts that lists of piece ids stand for; a null list gives null."""
    ends = np.r_[0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]
    spelled = pieces.take(lists.flatten())
    # The pieces lie one after the other, so a text is a stretch of their bytes.
    _, offsets, data = spelled.buffers()
    starts = np.frombuffer(offsets, np.int64)[spelled.offset:][ends.astype(np.int64)]
    texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(starts), data)
    plain = pc.utf8_slice_codeunits(texts, 1).cast(pa.string())
    return pc.if_else(lists.is_null(), pa.scalar(None, pa.string()), plain)


def _groups(texts: list[str]):
    """Slices of consecutive texts of about GROUP_CHARS characters, one text at least."""
    lo = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > GROUP_CHARS:
            yield lo, i
            lo, size = i, 0
        size += len(t)
    if texts:
        yield lo, len(texts)


def encode(docs: DataFrame, vocab: Vocabulary, key: Column | None = None, text_col: str = "text",
           id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """One row per document: its id, ``n_pieces`` and ``piece_ids``, one sampled segmentation.

    ``key`` seeds each row (by default a hash of the id); another ``seed``
    gives other segmentations of the same texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocab)
    key = F.col(id_col) if key is None else key

    def run(batches):
        words = shared.value
        lookup, byte_ids = _Lookup(words), np.array(words.byte_ids)
        for batch in batches:
            texts = [t or "" for t in batch.column(2).to_pylist()]
            seeds = batch.column(1).to_numpy().view(np.uint64)
            for lo, hi in _groups(texts):
                ids = encode_texts(texts[lo:hi], seeds[lo:hi], lookup, byte_ids)
                sizes = np.array([len(x) for x in ids], np.int64)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(lo, hi - lo), pa.array(sizes), lists],
                    ["id", "n_pieces", "piece_ids"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.xxhash64(F.lit(seed), key).alias("key"),
                        F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}, n_pieces bigint, piece_ids array<int>")
            .withColumnRenamed("id", id_col))


def decode(encoded: DataFrame, vocab: Vocabulary, ids_col: str = "piece_ids",
           id_col: str = "doc_id") -> DataFrame:
    """One row per encoded document: its id and the ``text`` that its pieces spell."""
    shared = encoded.sparkSession.sparkContext.broadcast(vocab)

    def run(batches):
        pieces = pa.array(shared.value.pieces, pa.large_binary())
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), decode_lists(batch.column(1), pieces)],
                                             ["id", "text"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return (encoded.select(F.col(id_col).alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(run, f"id {kind}, text string").withColumnRenamed("id", id_col))
