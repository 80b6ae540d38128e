"""Likelihood of words under subword pieces, summed over all segmentations.

The pieces are a fixed public vocabulary; only their probabilities vary. A word,
with a space in front, is a lattice whose arcs are the pieces that match in it,
and single bytes, so that any word has a path. The forward recursion adds up the
probability of all paths in log space. Many words are worked through side by
side with NumPy, one end position after another.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from ledgerwatch.llm.words import U, Words, prefix_sums, range_hashes

#: Bytes of words whose arcs are built at once; they take some 600 bytes each.
CHUNK_BYTES = 1 << 15
FILTER_BITS = 20


@dataclass
class Pieces:
    """A vocabulary as piece fingerprints by byte length, with the ids of the single bytes."""

    size: int
    scores: np.ndarray
    by_length: list[tuple[int, np.ndarray, np.ndarray]]
    bytes_from: np.ndarray
    known: np.ndarray


@lru_cache(maxsize=2)
def read_pieces(path: str) -> Pieces:
    """The pieces of a sentencepiece model file and the scores it gives them.

    A unigram model's scores are log probabilities. A merge model's scores only
    rank its pieces, so a piece counts as probable as its rank is in natural
    text: inversely proportional to it.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    scores = np.array([model.get_score(i) for i in range(n)])
    if scores.min() < -1000:
        scores = -np.log(10 - scores)
    groups: dict[int, list[tuple[bytes, int]]] = {}
    singles = np.zeros(256, np.int64)
    for i in range(n):
        if model.is_byte(i):
            singles[int(model.id_to_piece(i)[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            piece = model.id_to_piece(i).replace("▁", " ").encode()
            groups.setdefault(len(piece), []).append((piece, i))
    known = np.zeros(1 << FILTER_BITS, bool)
    by_length = []
    for length, items in sorted(groups.items()):
        data = np.frombuffer(b"".join(p for p, _ in items), np.uint8)
        starts = np.arange(len(items)) * length
        hashes = range_hashes(prefix_sums(data), starts, starts + length)
        order = np.argsort(hashes)
        known[hashes >> U(64 - FILTER_BITS)] = True
        by_length.append((length, hashes[order], np.array([i for _, i in items])[order]))
    return Pieces(n, scores - np.logaddexp.reduce(scores), by_length, singles, known)


@dataclass
class Lattice:
    """Arcs of several words. Node numbers run on from word to word; ``first`` has each word's first node."""

    first: np.ndarray
    last: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    word: np.ndarray


def lattice(pieces: Pieces, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Lattice:
    """The words are the byte ranges [start, end) of ``data``; each gets a space in front."""
    sizes = ends - starts + 1
    first_byte = np.cumsum(sizes) - sizes
    word = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(sizes.sum()) - first_byte[word]
    text = np.where(place == 0, np.uint8(32), data[np.maximum(starts[word] + place - 1, 0)])
    left, sums = sizes[word] - place, prefix_sums(text)
    found = [(np.arange(len(text)), np.ones(len(text), np.int64), pieces.bytes_from[text])]
    inside = np.arange(len(text))
    for length, hashes, ids in pieces.by_length:
        inside = inside[left[inside] >= length]
        if not len(inside):
            break
        own = range_hashes(sums, inside, inside + length)
        maybe = np.flatnonzero(pieces.known[own >> U(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(hashes, own[maybe]), len(hashes) - 1)
        hit = hashes[at] == own[maybe]
        begin = inside[maybe[hit]]
        found.append((begin, np.full(len(begin), length), ids[at[hit]]))
    begin, length, piece = (np.concatenate(x) for x in zip(*found))
    node = begin + word[begin]
    first = first_byte + np.arange(len(sizes))
    return Lattice(first, first + sizes, node, node + length, piece, word[begin])


def _sweep(score: np.ndarray, source: np.ndarray, target: np.ndarray, step: np.ndarray, piece: np.ndarray, log_p: np.ndarray) -> None:
    """Fill in ``score`` at the targets, which depend on sources of smaller steps only."""
    order = np.argsort(step * (int(target.max()) + 1) + target)
    source, target, step, piece = source[order], target[order], step[order], piece[order]
    new = np.flatnonzero(np.diff(target, prepend=-1) | np.diff(step, prepend=-1))
    bounds = np.flatnonzero(np.diff(step[new], prepend=-1, append=-1))
    new = np.append(new, len(target))
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        a, b = new[lo], new[hi]
        runs = new[lo:hi] - a
        value = score.take(source[a:b], axis=0) + log_p.take(piece[a:b], axis=0)
        top = np.maximum.reduceat(value, runs)
        value = np.exp(value - np.repeat(top, np.diff(np.append(runs, b - a)), axis=0))
        score[target[a + runs]] = top + np.log(np.add.reduceat(value, runs))


def forward(arcs: Lattice, log_p: np.ndarray) -> np.ndarray:
    """Log probability of reaching each node. ``log_p`` has a row per piece and a column per model."""
    score = np.zeros((arcs.last[-1] + 1, log_p.shape[1]))
    _sweep(score, arcs.start, arcs.end, arcs.end - arcs.first[arcs.word], arcs.piece, log_p)
    return score


def expected_uses(pieces: Pieces, words: Words, counts: np.ndarray, log_p: np.ndarray) -> np.ndarray:
    """How often each piece is used in ``counts`` copies of each word, averaged over the segmentations."""
    uses = np.zeros(pieces.size)
    for lo, hi in _chunks(words.ends - words.starts):
        arcs = lattice(pieces, words.data, words.starts[lo:hi], words.ends[lo:hi])
        ahead = forward(arcs, log_p[:, None])[:, 0]
        behind = np.zeros((len(ahead), 1))
        _sweep(behind, arcs.end, arcs.start, arcs.last[arcs.word] - arcs.start, arcs.piece, log_p[:, None])
        share = np.exp(ahead[arcs.start] + log_p[arcs.piece] + behind[arcs.end, 0] - ahead[arcs.last][arcs.word])
        uses += np.bincount(arcs.piece, share * counts[lo:hi][arcs.word], pieces.size)
    return uses


def _chunks(sizes: np.ndarray) -> list[tuple[int, int]]:
    part = np.cumsum(sizes) // CHUNK_BYTES
    cuts = np.flatnonzero(np.diff(part, prepend=-1))
    return list(zip(cuts, [*cuts[1:], len(sizes)]))


class WordScores:
    """Log probabilities of words under one or more models, with a cache of fixed size.

    A word's value is the same whether it comes from the cache or not.
    """

    def __init__(self, pieces: Pieces, log_p: np.ndarray, slots: int = 1 << 20):
        self.pieces, self.log_p = pieces, log_p
        self.keys = np.zeros(slots, U)
        self.values = np.zeros((slots, log_p.shape[1]))

    def __call__(self, words: Words) -> np.ndarray:
        """One row per word occurrence, one column per model."""
        unique, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        slot = (unique & U(len(self.keys) - 1)).astype(np.int64)
        out = self.values[slot]
        miss = np.flatnonzero(self.keys[slot] != unique)
        starts, ends = words.starts[at[miss]], words.ends[at[miss]]
        for lo, hi in _chunks(ends - starts):
            arcs = lattice(self.pieces, words.data, starts[lo:hi], ends[lo:hi])
            out[miss[lo:hi]] = forward(arcs, self.log_p)[arcs.last]
        self.keys[slot[miss]], self.values[slot[miss]] = unique[miss], out[miss]
        return out[back]


def reestimated(uses: np.ndarray, prior: np.ndarray, weight: float) -> np.ndarray:
    """Log probabilities from expected uses, with the prior counting as ``weight`` uses."""
    total = uses + weight * np.exp(prior)
    return np.log(total / total.sum())
