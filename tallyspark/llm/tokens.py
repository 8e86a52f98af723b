"""Token ids of whole texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import re

import numpy as np
from tokenizers import Tokenizer, pre_tokenizers

# Lower-case Latin letters and at most one closing mark: normalization leaves such
# a chunk as it is, and it splits into exactly the word and the mark.
PLAIN_CHUNK = re.compile(r"([a-zß-öø-ÿ]+)([.,;:!?]?)")


class WordTokens(dict):
    """Maps a chunk of text between blanks to its ids as little-endian 32-bit integers.

    For a tokenizer that lower-cases, splits letters from marks and never joins
    text across white space. Other chunks than plain words go through the whole
    tokenizer. ``max_words`` bounds the memory; the map starts afresh beyond it.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 800_000):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.max_words = max_words

    def __missing__(self, chunk: str) -> bytes:
        lower = chunk.lower()
        plain = PLAIN_CHUNK.fullmatch(lower)
        if plain is None:
            ids = _packed(self.tokenizer.encode(chunk, add_special_tokens=False).ids)
        elif plain[2]:
            ids = self[plain[1]] + self._marks(plain[2])
        elif lower != chunk:
            ids = self[lower]
        else:
            text = lower if lower.isascii() else self.byte_level.pre_tokenize_str(lower)[0][0]
            ids = _packed([t.id for t in self.model.tokenize(text)])
        self[chunk] = ids
        return ids

    def _marks(self, mark: str) -> bytes:
        ids = self.get(mark)
        if ids is None:
            ids = self[mark] = _packed(self.tokenizer.encode(mark, add_special_tokens=False).ids)
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each."""
        if len(self) > self.max_words:
            self.clear()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


def _packed(ids: list[int]) -> bytes:
    return np.array(ids, dtype="<u4").tobytes()


_WORKER_CACHE: dict[int, WordTokens] = {}


def worker_tokens(tokenizer_json: str) -> WordTokens:
    """The map of this worker process, kept between its tasks."""
    key = hash(tokenizer_json)
    if key not in _WORKER_CACHE:
        _WORKER_CACHE.clear()
        _WORKER_CACHE[key] = WordTokens(tokenizer_json)
    return _WORKER_CACHE[key]
