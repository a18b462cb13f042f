"""Subword ids of whole texts, with each different word encoded once per worker."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from arenaflow.llm.tokens import word_tokens

# Words of these characters need no Unicode normalisation. Within them, the vocabulary's own
# split rule comes down to: contractions, letters, single digits, other characters.
_SIMPLE = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {b: chr(b) for b in printable}
    return letters | {b: chr(256 + i) for i, b in enumerate(x for x in range(256) if x not in letters)}


class WordEncoder:
    """Encodes white-space separated words and remembers them by hash.

    The memory holds ``most`` words and then starts anew, so a worker's size stays bounded
    and every word is always encoded.
    """

    def __init__(self, path: str, most: int = 3_000_000):
        from tokenizers import Tokenizer

        self._whole = Tokenizer.from_file(path)
        self._model = self._whole.model
        self._special = [t.content for t in self._whole.get_added_tokens_decoder().values()]
        letters = _byte_letters()
        self._letters = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(0xC0, 0x100)}
        self._most = most
        self._forget()

    def _forget(self) -> None:
        self._hashes = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int32)
        self._ids = np.zeros(0, np.int32)

    def encode_word(self, word: str) -> list[int]:
        if not _SIMPLE.fullmatch(word) or any(s in word for s in self._special):
            return self._whole.encode(word, add_special_tokens=False).ids
        parts = _PARTS.findall(word.lower())
        return [t.id for p in parts for t in self._model.tokenize(p if p.isascii() else p.translate(self._letters))]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        ids = [self.encode_word(w) for w in words]
        count = np.array([len(i) for i in ids], np.int32)
        first = len(self._ids) + np.cumsum(count) - count
        self._ids = np.concatenate([self._ids, np.array([x for i in ids for x in i], np.int32)])
        at = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, at, hashes)
        self._first = np.insert(self._first, at, first)
        self._count = np.insert(self._count, at, count)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text begins."""
        tokens = word_tokens(texts)
        hashes, example, code = np.unique(tokens.values, return_index=True, return_inverse=True)

        def unknown() -> np.ndarray:
            at = np.minimum(np.searchsorted(self._hashes, hashes), max(len(self._hashes) - 1, 0))
            return np.flatnonzero(self._hashes[at] != hashes) if len(self._hashes) else np.arange(len(hashes))

        if len(new := unknown()):
            if len(self._hashes) + len(new) > self._most:
                self._forget()
                new = unknown()
            data = tokens.data.tobytes()
            spans = zip(tokens.starts[example[new]], tokens.ends[example[new]])
            self._learn(hashes[new], [data[a:b].decode() for a, b in spans])
        at = np.searchsorted(self._hashes, hashes)
        # The end id is one more word, put after each text's words.
        code = np.insert(code, tokens.bounds[1:], len(hashes))
        first = np.append(self._first[at], len(self._ids))[code]
        count = np.append(self._count[at], 1)[code].astype(np.int64)
        until = np.cumsum(count)
        place = np.repeat(first - (until - count), count) + np.arange(until[-1] if len(until) else 0)
        bounds = np.append(0, until)[tokens.bounds + np.arange(len(tokens.bounds))]
        return np.append(self._ids, np.int32(end_id))[place], bounds


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """This worker's encoder for the vocabulary file at ``path``."""
    return WordEncoder(path)
