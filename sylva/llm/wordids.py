"""Token ids of whole texts from a vocabulary of lower-case words."""

from __future__ import annotations

import re
from functools import cache

import numpy as np

from sylva.llm.wordtable import WordTable, byte_kinds

LATIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ɏ]+").fullmatch
PROBES = ["Hello, WORLD it's 12.5%", " état  Größe! niño.\nşi ÆON x2 🎉 é İx ΣΑΣ", "don't <|endoftext|> a|b ...!! we'll", "日本 языки. ǅ"]


class WordIds(WordTable):
    """The word table of a tokenizer that ignores case and white space, as trial texts have to show.

    When they don't, words go to the library one by one or, if that fails too, texts as a whole.
    """

    plain = staticmethod(LATIN_WORD)

    def __init__(self, path: str, max_bytes: int = 48 << 20):
        super().__init__(path, max_bytes)
        suffix = self.tokenizer.model.end_of_word_suffix
        self.last = self.having(lambda token: bool(suffix) and token.endswith(suffix))
        for self.by_letters in (bool(suffix), False):
            self.clear()
            self.by_word = all(self.encode_texts([p.encode()])[0].tobytes() == self._whole(p) for p in PROBES)
            if self.by_word:
                break
            self.kinds = byte_kinds(b"")

    def spelling(self, words: list[bytes]) -> bytes:
        return b"\n".join(words).replace(b" ", b"").decode().lower().encode()

    def fold(self, data: bytes) -> bytes | np.ndarray:
        """The texts with small letters for A-Z, except where an accent may follow: some go with small letters only."""
        if not self.by_letters:
            return data
        text = np.frombuffer(data, np.uint8).copy()
        capital = text - np.uint8(65) < 26
        capital[:-1] &= text[1:] < 128
        text[capital] += np.uint8(32)
        folded = text.tobytes()
        return folded if all(data.count(t) == folded.count(t) for t in self.added) else data

    def last_tokens(self, ids: np.ndarray) -> np.ndarray:
        return self.last[ids]

    def __missing__(self, word: bytes) -> bytes:
        self.learn([word])
        return self[word]

    def encode(self, text: bytes, words: list[bytes]) -> bytes:
        """The ids of a text, given with its words."""
        if not self.by_word:
            return self._whole(text.decode("utf-8", "replace"))
        return b"".join(map(self.__getitem__, words))


@cache
def load_word_ids(path: str) -> WordIds:
    """The word table of a tokenizer file, shared by the tasks of one worker process."""
    return WordIds(path)
