"""Token ids of many texts at once, put together from the ids of their distinct words."""

from __future__ import annotations

from array import array
from codecs import charmap_decode
from collections.abc import Callable, Sequence
from itertools import filterfalse

import numpy as np
import pyarrow as pa

MARKS = b".,;:!?*#%&$|"  # split from the letters and digits before them
ENTRY_BYTES = 160  # of a word in the table, beside its letters and ids
WORDS = 1 << 20  # words of a text that are looked up together
NEW_WORDS = 1 << 15  # that are worked out together, as the library takes much memory for each
OTHER_SPACE, BREAK, SPACE, OTHER, LETTER, MARK = range(6)  # kinds of bytes; the first may begin white space beyond ASCII


def byte_letters() -> str:
    """The letters that stand for the bytes in a byte-level vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = (b for b in range(256) if b not in printable)
    letters = {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(rest)}
    return "".join(letters[b] for b in range(256))


def byte_kinds(marks: bytes) -> bytes:
    kinds = bytearray([OTHER]) * 256
    for kind, of_kind in ((OTHER_SPACE, b"\xc2\xe1\xe2\xe3"), (BREAK, b"\t\n\v\f\r"), (SPACE, b" "), (MARK, marks)):
        for byte in of_kind:
            kinds[byte] = kind
    return bytes(LETTER if bytes([b]).isalnum() else kind for b, kind in enumerate(kinds))


def cut_words(texts: list[bytes], kinds: bytes) -> tuple[bytes, np.ndarray, np.ndarray]:
    """All texts as one, the bounds of its words, and the number of words of each text.

    A word has the space before it. It ends before the last white space that precedes something else, and
    before a mark that follows a letter or digit; there, split rules part a text whatever surrounds it.
    """
    data, sizes = b"".join(texts), np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    raw, kind = np.frombuffer(data, np.uint8), np.frombuffer(data.translate(kinds), np.uint8)
    cut = np.zeros(len(data) + 1, bool)
    before_solid = kind[1:] >= OTHER
    cut[:-2] = (kind[:-1] == SPACE) | (kind[:-1] == BREAK)
    cut[:-2] &= before_solid
    cut[ends[sizes > 0] - 1] = False  # what follows there is another text
    cut[1:-1] |= (kind[:-1] == BREAK) & before_solid
    letter = kind == LETTER
    # Latin letters of two bytes, from U+00C0 to U+023F, without the signs for times and division and without
    # U+0130, whose small letter ends with an accent that the mark would join
    letter[1:] |= ((raw[:-1] - np.uint8(0xC3) < 6) & ((raw[:-1] != 0xC3) | (raw[1:] & 0xDF != 0x97))
                   & ((raw[:-1] != 0xC4) | (raw[1:] != 0xB0)))
    cut[1:-1] |= letter[:-1] & (kind[1:] == MARK)
    cut[ends - sizes] = cut[-1] = True
    bounds = np.flatnonzero(cut)
    return data, bounds, np.diff(np.searchsorted(bounds, ends), prepend=0)


class WordTable(dict):
    """Maps words, as UTF-8 bytes with the space before them, to their token ids (32-bit).

    New words are worked out together. Those of letters alone need no splitting, so the vocabulary's merges
    are all it takes. The table starts again when it takes about `max_bytes`. Texts of a tokenizer that
    doesn't read words apart (`by_word`) go to the library as a whole.
    """

    by_word = by_letters = True
    plain: Callable[[str], object]  # whether a word has only letters, which need nothing but `spelling` before the merges

    def __init__(self, path: str, max_bytes: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import CharDelimiterSplit

        self.tokenizer, self.max_bytes, self.taken = Tokenizer.from_file(path), max_bytes, 0
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merges = Tokenizer(self.tokenizer.model)
        self.merges.pre_tokenizer = CharDelimiterSplit("\n")
        self.letters = byte_letters().replace(byte_letters()[10], "\n")
        self.added = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.kinds = byte_kinds(bytes(m for m in MARKS if m not in b"".join(self.added)))

    def spelling(self, words: list[bytes]) -> bytes:
        """Plain words as the merges take them, a line each."""
        return b"\n".join(words)

    def fold(self, data: bytes) -> bytes | np.ndarray:
        """The texts with some letters changed that make no difference, so that fewer words are distinct."""
        return data

    def having(self, test: Callable[[str], bool]) -> np.ndarray:
        """For each id whether its token passes a test."""
        found = np.zeros(max(self.tokenizer.get_vocab().values(), default=0) + 1, bool)
        found[[i for token, i in self.tokenizer.get_vocab().items() if test(token)]] = True
        return found

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def last_tokens(self, ids: np.ndarray) -> np.ndarray:
        """Which of the ids of plain words are the last of a word."""
        raise NotImplementedError

    def _store(self, words: list[bytes], ids: np.ndarray, ends: np.ndarray) -> None:
        ids, ends = ids.tobytes(), (4 * ends).tolist()
        self.update(zip(words, [ids[a:b] for a, b in zip([0, *ends], ends)], strict=True))
        self.taken += ENTRY_BYTES * len(words) + sum(map(len, words)) + len(ids)

    def learn(self, words: list[bytes]) -> None:
        """Add new words to the table."""
        spelled = [w.decode("utf-8", "replace") for w in words]
        plain = [self.by_letters and self.plain(s) for s in spelled]
        if odd := [(w, s) for w, s, p in zip(words, spelled, plain) if not p]:
            found = self.tokenizer.encode([s for _, s in odd], is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(odd))
            self._store([w for w, _ in odd], np.array(found.ids, np.uint32), np.cumsum(sizes))
        if words := [w for w, p in zip(words, plain) if p]:
            spelling = charmap_decode(self.spelling(words), "strict", self.letters)[0]
            ids = np.array(self.merges.encode_batch_fast([spelling], add_special_tokens=False)[0].ids, np.uint32)
            self._store(words, ids, np.flatnonzero(self.last_tokens(ids)) + 1)

    def clear(self) -> None:
        super().clear()
        self.taken = 0

    def encode_texts(self, texts: list[bytes], end: Sequence[int] = ()) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other and each with those of `end` after it, and the number of each."""
        if not self.by_word:
            each = [self._whole(t.decode("utf-8", "replace")) for t in texts]
            ids, sizes = np.frombuffer(b"".join(each), np.uint32), np.array([len(i) // 4 for i in each], np.int64)
        else:
            data, bounds, words = cut_words(texts, self.kinds)
            data = self.fold(data)
            parts = [self._look_up(data, bounds[a:a + WORDS + 1]) for a in range(0, len(bounds) - 1, WORDS)]
            ids = np.concatenate([np.zeros(0, np.uint32), *(p[0] for p in parts)])
            until = np.cumsum(np.concatenate([[0], *(p[1] for p in parts)]))
            sizes = np.diff(until[np.cumsum(words)], prepend=0)
        if end:
            ids = np.insert(ids, np.repeat(np.cumsum(sizes), len(end)), np.tile(np.array(end, np.uint32), len(texts)))
        return ids, sizes + len(end)

    def _look_up(self, data: bytes | np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that follow each other, and the number of each."""
        buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
        distinct, which = words.dictionary.to_numpy(zero_copy_only=False).tolist(), words.indices.to_numpy()
        if self.taken > self.max_bytes:
            self.clear()
        new = [*filterfalse(self.__contains__, distinct)]
        for a in range(0, len(new), NEW_WORDS):
            self.learn(new[a:a + NEW_WORDS])
        found = [*map(self.__getitem__, distinct)]
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        shift, sizes = (np.cumsum(sizes) - sizes)[which], sizes[which]
        at = np.repeat(shift - np.cumsum(sizes) + sizes, sizes)
        at += np.arange(len(at))
        return np.frombuffer(b"".join(found), np.uint32)[at], sizes
