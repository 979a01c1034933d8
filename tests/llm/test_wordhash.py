"""Hashes of many words at once equal those of single words."""

import random
from zlib import crc32

from xxhash import xxh64_intdigest

from sylva.llm.maxent import token_keys
from sylva.llm.wordhash import word_hashes


def test_hashes_equal_those_of_single_words():
    rng = random.Random(5)
    # Made-up texts of random bytes, with words of all lengths and every kind of white space.
    texts = [b"".join(rng.randbytes(rng.randrange(70)) + rng.choice([b" ", b"\t\n", b"\v\f\r"]) for _ in range(300)) for _ in range(40)]
    texts += [b"", b" ", b"x", b" leading", b"trailing ", b"", b"z" * 600_000, b"a b"]
    found, counts = word_hashes(texts)
    assert counts.tolist() == [len(t.split()) for t in texts]
    assert found.tolist() == [xxh64_intdigest(w) for t in texts for w in t.split()]
    assert word_hashes(texts, crc=True)[0].tolist() == [crc32(w) for t in texts for w in t.split()]
    assert [len(x) for x in word_hashes([])] == [0, 0]


def test_word_classes_follow_the_ending_before_punctuation():
    # Made-up words: punctuation alone, after one letter, and after several.
    words = [b"...", b"a", b"A.", b".a", b"x.y?!", b"Ending;", b"ring", b"\xc3\xa9!"]
    keys, lengths = token_keys([b" ".join(words), b"", b"ring"])
    expected = [xxh64_intdigest(w.lower()) & ~63 | 1 + xxh64_intdigest(w.lower().rstrip(b".,;:!?")[-2:]) % 63 for w in words]
    assert keys.tolist() == [*expected, 0, 0, expected[6], 0]
    assert lengths.tolist() == [9, 1, 2]
