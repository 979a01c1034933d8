"""XXH64 or CRC-32 of all words of many texts at once, without an object for each word."""

from __future__ import annotations

from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

P1, P2, P3, P4, P5 = map(np.uint64, (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))
PIECE = 1 << 18  # bytes of text at a time, few enough for the processor's cache
CRC_OF_BYTE = np.array([crc32(bytes([b])) for b in range(256)], np.uint32)
CRC_OF_BYTE = CRC_OF_BYTE[np.arange(256) ^ 255] ^ np.uint32(0xFF000000)  # without the inversion at both ends
PAIR = np.arange(1 << 16, dtype=np.uint32)  # two bytes, the first one in the low half
CRC_OF_PAIR = CRC_OF_BYTE[CRC_OF_BYTE[PAIR & 255] & 255 ^ PAIR >> 8] ^ CRC_OF_BYTE[PAIR & 255] >> 8
CRC_OF_FIRST_PAIR = CRC_OF_PAIR[CRC_OF_PAIR & 0xFFFF] ^ CRC_OF_PAIR >> 16  # with two more bytes to come
SPLIT = bytes(32 if b in b" \t\n\v\f\r" else b for b in range(256))


def _turn(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint64(bits) | x >> np.uint64(64 - bits)


def _xxh64(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """XXH64 of the words of one length, under 32 bytes, that start at `at`."""
    found, done = np.full(len(at), P5 + np.uint64(length)), 0
    while length - done >= 8:
        lane = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[at + done]
        found = _turn(found ^ _turn(lane * P2, 31) * P1, 27) * P1 + P4
        done += 8
    if length - done >= 4:
        lane = np.ndarray(len(text) - 3, "<u4", text, strides=(1,))[at + done].astype(np.uint64)
        found = _turn(found ^ lane * P1, 23) * P2 + P3
        done += 4
    for k in range(done, length):
        found = _turn(found ^ text[at + k].astype(np.uint64) * P5, 11) * P1
    found = (found ^ found >> np.uint64(33)) * P2
    found = (found ^ found >> np.uint64(29)) * P3
    return found ^ found >> np.uint64(32)


def _crc32(text: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    found = np.full(len(at), 0xFFFFFFFF, np.uint32)
    if length > 3:
        fours = np.ndarray(len(text) - 3, "<u4", text, strides=(1,))
        for k in range(0, length - 3, 4):
            found = found ^ fours[at + k]
            found = CRC_OF_FIRST_PAIR[found & np.uint32(0xFFFF)] ^ CRC_OF_PAIR[found >> np.uint32(16)]
    if length % 4 > 1:
        pairs = np.ndarray(len(text) - 1, "<u2", text, strides=(1,))
        found = CRC_OF_PAIR[(found ^ pairs[at + length // 4 * 4]) & np.uint32(0xFFFF)] ^ found >> np.uint32(16)
    if length % 2:
        found = CRC_OF_BYTE[(found ^ text[at + length - 1]) & np.uint32(255)] ^ found >> np.uint32(8)
    return ~found


def word_bounds(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each word of a text that begins and ends with a space and has no other white space."""
    space = text == 32
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    return edges[::2], edges[1::2]


def hash_words(text: np.ndarray, start: np.ndarray, end: np.ndarray, crc: bool = False) -> np.ndarray:
    """XXH64 of each word, given by its bounds, or its CRC-32."""
    several, single = (_crc32, crc32) if crc else (_xxh64, xxh64_intdigest)
    length = np.minimum(end - start, 32).astype(np.uint8)
    order, found = np.argsort(length, kind="stable"), np.empty(len(start), np.uint64)
    bounds = np.searchsorted(length[order], np.arange(34))
    for size in range(1, 32):
        words = order[bounds[size]:bounds[size + 1]]
        if len(words):
            found[words] = several(text, start[words], size)
    for word in order[bounds[32]:].tolist():
        found[word] = single(text[start[word]:end[word]])
    return found


def pieces(texts: list[bytes], table: bytes = SPLIT):
    """Runs of texts, joined by spaces, as bytes with the bounds of their words and the number of words of each text.

    `table` translates the texts' bytes and gives a space for all that parts words.
    """
    sizes = np.array([len(t) + 1 for t in texts], np.int64)
    part = np.cumsum(sizes) // PIECE
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for a, b in zip(starts, starts[1:]):
        if a < b:
            text = np.frombuffer(b" ".join([b"", *texts[a:b], b""]).translate(table), np.uint8)
            start, end = word_bounds(text)
            yield text, start, end, np.diff(np.searchsorted(start, np.cumsum(sizes[a:b])), prepend=0)


def word_hashes(texts: list[bytes], table: bytes = SPLIT, crc: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text by text, and the number of words of each text."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for text, start, end, words in pieces(texts, table):
        found.append(hash_words(text, start, end, crc))
        counts.append(words)
    return np.concatenate(found), np.concatenate(counts)
