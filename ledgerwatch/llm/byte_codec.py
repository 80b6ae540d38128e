"""Token ids of whole texts with a byte-level merge vocabulary, word by word.

Splitting rules of these vocabularies always end a token before a space or line
feed that follows another character. So the ids of a text are those of its words
one after another, and frequent words are encoded once per worker.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np

WORD = re.compile("[ \n]*[^ \n]+|[ \n]+$")
OTHER_SPACE = re.compile(r"[^\S \n]")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED = 500_000


class ByteCodec:
    """Ids as little-endian unsigned 32-bit integers, from a ``tokenizers`` JSON file."""

    def __init__(self, tokenizer_file: str):
        self.words: dict[str, bytes] = {}
        self._encode = _ranked(tokenizer_file) or _general(tokenizer_file)
        self.by_word = self._encode.__name__ == "encode_ordinary"

    def __call__(self, text: str) -> bytes:
        if not self.by_word or OTHER_SPACE.search(text):
            return self._ids(text)
        if len(self.words) > REMEMBERED:
            self.words.clear()
        get = self.words.get
        return b"".join([get(word) or self._word(word) for word in WORD.findall(text)])

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        found = self._ids(word)
        if len(word) < 64:
            self.words[word] = found
        return found


def _ranked(tokenizer_file: str):
    """A fast encoder for vocabularies whose ids follow the order of their merges, else None."""
    import tiktoken

    with open(tokenizer_file, encoding="utf-8") as file:
        spec = json.load(file)
    vocab, merges = spec["model"].get("vocab"), spec["model"].get("merges") or []
    plain = {"type": "ByteLevel", "add_prefix_space": False}
    if not isinstance(vocab, dict) or spec.get("normalizer") or not plain.items() <= (spec.get("pre_tokenizer") or {}).items():
        return None
    joined = ["".join(m.split(" ") if isinstance(m, str) else m) for m in merges]
    if [vocab.get(m) for m in joined] != list(range(256, 256 + len(joined))):
        return None
    # Byte-level vocabularies write printable bytes as themselves and the others as characters from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable}
    byte_of |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    special = {token["content"] for token in spec.get("added_tokens", [])}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if token not in special}
    return tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def _general(tokenizer_file: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def byte_codec(tokenizer_file: str) -> ByteCodec:
    return ByteCodec(tokenizer_file)
