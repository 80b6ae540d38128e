"""Exact merge-type piece encoding by backtracking, and decoding.

Merging character pairs by rank until nothing merges gives one well-defined
sequence of pieces. The same sequence is found from left to right: take the
longest piece that matches and may follow the previous one, and step back when
nothing fits. Two pieces may be neighbours only if merging their joined text
again gives exactly these two. Positions from which no valid rest exists are
marked in a bitfield, so none is tried twice.

No piece of the vocabularies handled here holds a space after another character,
so text falls into words, each with the spaces before it, that can be encoded
one by one and remembered.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

SPACE = "▁"
WORD = re.compile(" *[^ ]+| +$")
#: Most words remembered by a worker, and a quarter of the most piece pairs; beyond it the memory starts afresh.
REMEMBERED = 300_000


class PieceCodec:
    """Encodes and decodes with the pieces of a merge-type sentencepiece model file."""

    def __init__(self, model_file: str):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.texts, self.ids, self.byte_ids, self.byte_of = [], {}, [0] * 256, {}
        self.matcher = ahocorasick.Automaton()
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.texts.append(piece)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.byte_of[i] = int(piece[3:5], 16)
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if SPACE in piece.lstrip(SPACE):
                    raise ValueError(f"piece {piece!r} holds a space inside: words can't be encoded on their own")
                self.ids[piece] = i
                self.matcher.add_word(piece, (len(piece) - 1, i))
        self.matcher.make_automaton()
        self.sizes = [len(piece) for piece in self.texts]
        # The longest other piece that each piece begins with.
        starts = ((i, next((piece[:k] for k in range(len(piece) - 1, 0, -1) if piece[:k] in self.ids), None)) for piece, i in self.ids.items())
        self.shorter = {i: self.ids.get(start, -1) for i, start in starts}
        self.rank = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.words: dict[str, tuple[list[int], str]] = {}
        self.neighbours: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge neighbouring parts, best rank first and leftmost among equals, until none merges."""
        parts, rank = list(text), self.rank
        while True:
            best, at = float("-inf"), -1
            for k in range(len(parts) - 1):
                own = rank.get(parts[k] + parts[k + 1])
                if own is not None and own > best:
                    best, at = own, k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined text of two pieces gives these two; ``left`` -1 is the start."""
        pair = left << 32 | right
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) > 4 * REMEMBERED:
                self.neighbours.clear()
            own = ([self.texts[left]] if left >= 0 else []) + [self.texts[right]]
            known = self.neighbours[pair] = self.merged("".join(own)) == own
        return known

    def encode_word(self, word: str) -> list[int]:
        """Ids of a stretch of text whose spaces are already ``▁``."""
        longest = {end - back: piece for end, (back, piece) in self.matcher.iter(word)}
        sizes, shorter, known = self.sizes, self.shorter, self.neighbours.get
        failed, at, previous, path = 0, 0, -1, []
        piece = longest.get(0, -1)
        while at < len(word):
            while piece >= 0:
                follows = known(previous << 32 | piece)
                if (self.may_follow(previous, piece) if follows is None else follows) and not failed >> (at + sizes[piece]) & 1:
                    break
                piece = shorter[piece]
            if piece >= 0:
                path.append(piece)
                at += sizes[piece]
                previous, piece = piece, longest.get(at, -1)
            elif at not in longest:  # not in the vocabulary: stands alone as its bytes
                path.append(-1)
                at += 1
                previous, piece = -1, longest.get(at, -1)
            else:
                failed |= 1 << at
                last = path.pop()
                at -= sizes[last]
                previous, piece = path[-1] if path else -1, shorter[last]
        if -1 not in path:
            return path
        ids, at = [], 0
        for piece in path:
            ids += [piece] if piece >= 0 else [self.byte_ids[b] for b in word[at].encode()]
            at += sizes[piece] if piece >= 0 else 1
        return ids

    def words_of(self, text: str) -> list[tuple[tuple[int, ...], str, str]]:
        """For each word of a text its ids, its text with byte pieces decoded, and its ids in decimal."""
        if not text:
            return []
        known, get = self.words, self.words.get
        if len(known) > REMEMBERED:
            known.clear()
        return [get(word) or self._word(word) for word in WORD.findall(" " + text.replace(SPACE, " "))]

    def _word(self, word: str) -> tuple[tuple[int, ...], str, str]:
        ids = self.encode_word(word.replace(" ", SPACE))
        found = (tuple(ids), self._text(ids), ",".join(map(str, ids)))
        if len(word) < 64:
            self.words[word] = found
        return found

    def encode(self, text: str) -> list[int]:
        return [i for ids, _, _ in self.words_of(text) for i in ids]

    def decode(self, ids: list[int]) -> str:
        """The text of a sequence of ids, without the space that encoding puts in front."""
        return self._text(ids).removeprefix(" ")

    def _text(self, ids: list[int]) -> str:
        if self.byte_of.keys().isdisjoint(ids):
            return "".join([self.texts[i] for i in ids]).replace(SPACE, " ")
        out = bytearray()
        for i in ids:
            if i in self.byte_of:
                out.append(self.byte_of[i])
            else:
                out += self.texts[i].replace(SPACE, " ").encode()
        return out.decode(errors="replace")


@lru_cache(maxsize=1)
def codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


def encode_texts(docs: DataFrame, model_file: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add an array<int> column with the piece ids of every text; null gives no ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                ids = pa.array([own.encode(t or "") for t in part.column(text_column).to_pylist()], pa.list_(pa.int32()))
                kept = [part.column(c) for c in names]
                yield pa.RecordBatch.from_arrays([*kept, ids], [*names, ids_column])

    names = [c for c in docs.columns if c != ids_column]
    schema = docs.select(*names).withColumn(ids_column, F.lit(None).cast("array<int>")).schema
    return docs.select(*names).mapInArrow(encode, schema)


def code_digests(docs: DataFrame, model_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by
    commas) and ``decoded_sha256`` (of the decoded text in UTF-8), in lower-case
    hex. A null text is an empty one.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model_file)
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                found = own.words_of(text.as_py() or "")
                decoded = "".join([t for _, t, _ in found]).removeprefix(" ")
                rows.append((sum([len(i) for i, _, _ in found]), _sha256(",".join([w for _, _, w in found])), _sha256(decoded)))
            n, a, b = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    plain = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = plain.schema["id"].dataType.simpleString()
    return plain.mapInArrow(digest, f"doc_id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
