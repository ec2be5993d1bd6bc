"""Fast whole-text encoding with a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import ctypes
import re
from itertools import compress
from operator import not_

import numpy as np
import pyarrow as pa

from promolift.llm.words import forget_powers

CACHED_WORDS = 750_000
#: A space that does not simply open a word.
_ODD_SPACE = r" (?:\s|\Z)"


class ByteBpe:
    """Encodes texts word by word and remembers the words.

    The pre-tokenizer of byte-level BPE never joins a character to a space that
    follows it, so the tokens of a text are those of its words, each with the
    space before it. New words are encoded together, and told apart by their
    first token, the only one that starts with a space. The words met first stay
    remembered, as frequent ones are among them; once ten times as many others
    have gone by, the texts may have changed and remembering starts anew.
    """

    def __init__(self, path: str, remembered: int = CACHED_WORDS):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        #: Tokens that a text may hold written out; they count as one token there.
        self.special = [token.content for token in self._tokenizer.get_added_tokens_decoder().values()]
        # Texts with an odd space or such a token are encoded in one go.
        self._odd = re.compile("|".join([_ODD_SPACE, *map(re.escape, self.special)]))
        vocabulary = self._tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        # Each character of a token stands for one byte, those of special tokens for themselves.
        self.sizes = np.zeros(len(self._opens), np.int64)
        self.sizes[list(vocabulary.values())] = [*map(len, vocabulary)]
        self._known: dict[str, bytes] = {}
        self._others = 0
        self._remembered = remembered

    def _whole(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, np.uint32).tobytes() for e in encoded]

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        raw = self._whole([" " + " ".join(words)])[0]
        starts = (np.flatnonzero(self._opens[np.frombuffer(raw, np.uint32)]) * 4).tolist()
        learned = {word: raw[start:end] for word, start, end in zip(words, starts, [*starts[1:], len(raw)], strict=True)}
        if self._others > 10 * self._remembered:
            self._known, self._others = {}, 0
        if len(self._known) < self._remembered:
            self._known.update(learned)
        else:
            self._others += len(learned)
        return learned

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        out: list[bytes] = [b""] * len(texts)
        odd = [i for i, t in enumerate(texts) if self._odd.search(t)]
        for i, ids in zip(odd, self._whole([texts[i] for i in odd]), strict=True):
            out[i] = ids
        plain = sorted(set(range(len(texts))) - set(odd))
        words = [texts[i].split(" ") for i in plain]
        firsts = self._whole([w.pop(0) for w in words])
        found = [[*map(self._known.get, w)] for w in words]
        # Every word has an id, so only unknown ones are false.
        new = {x for w, ids in zip(words, found, strict=True) if not all(ids) for x in compress(w, map(not_, ids))}
        learned = self._learn(list(new)) if new else {}
        for i, w, first, ids in zip(plain, words, firsts, found, strict=True):
            out[i] = first + b"".join(ids if all(ids) else map(learned.get, w, ids))
        return out


    def decode(self, ids: bytes) -> str:
        return self._tokenizer.decode(np.frombuffer(ids, np.uint32).tolist(), skip_special_tokens=False)


_loaded: dict[tuple[str, int], ByteBpe] = {}


def encoder(path: str, remembered: int = CACHED_WORDS) -> ByteBpe:
    """The encoder of a file, loaded once per process; ``remembered`` words take about 200 bytes each."""
    if (path, remembered) not in _loaded:
        _loaded[path, remembered] = ByteBpe(path, remembered)
    return _loaded[path, remembered]


def release(keep: tuple[str, int] | None = None) -> None:
    """Free all encoders but ``keep`` (path and remembered words), hash tables, and memory that no object uses.

    Python workers outlive a stage, and neither Arrow nor the C library gives
    freed memory back by itself, so stages call this before they start.
    """
    for key in [k for k in _loaded if k != keep]:
        del _loaded[key]
    forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
