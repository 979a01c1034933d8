"""Token ids of whole texts from a byte-level vocabulary."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np

from sylva.llm.wordtable import WordTable


class ByteTokens(WordTable):
    """The word table of a byte-level vocabulary, in which case and the space before a word count.

    Its split rule always parts a text before the last white space that precedes a word. Texts of any other
    tokenizer go to the library as a whole. The table starts again when it has about `max_words`.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        super().__init__(path, 200 * max_words)
        self.first = self.having(lambda token: token.startswith(self.letters[32]))
        rule = str(self.tokenizer.pre_tokenizer)
        self.by_word = (self.tokenizer.normalizer is None and rule.startswith("ByteLevel(add_prefix_space=False")
                        and "use_regex=True" in rule)

    def plain(self, word: str) -> bool:
        return word[0] == " " and word[1:].isalpha()

    def last_tokens(self, ids: np.ndarray) -> np.ndarray:
        return np.append(self.first[ids[1:]], True)  # each word begins with its space

    def encode_texts(self, texts: list[bytes], end: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """As in any table, but texts with an added token go to the library whole: white space before it isn't parted."""
        whole = [any(token in t for token in self.added) for t in texts]
        if not any(whole):
            return super().encode_texts(texts, end)
        each = [np.append(np.frombuffer(self._whole(t.decode("utf-8", "replace")), np.uint32), np.array(end, np.uint32)) if w
                else WordTable.encode_texts(self, [t], end)[0] for t, w in zip(texts, whole)]
        return np.concatenate(each), np.array([len(ids) for ids in each], np.int64)

    def encode(self, text: str) -> bytes:
        return self.encode_texts([text.encode()])[0].tobytes()


@cache
def load_byte_tokens(path: str) -> ByteTokens:
    """The word table of a tokenizer file, shared by the tasks of one worker process (some 100 MB when full)."""
    return ByteTokens(path)
