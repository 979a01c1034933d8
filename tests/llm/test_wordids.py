"""Token ids put together from words equal those of the library."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from sylva.llm.packing import ShardIndex
from sylva.llm.wordids import WordIds

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WORDS = WordIds(PATH, max_bytes=20_000)


def test_ids_equal_the_library():
    ids = WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    assert ids.by_letters
    # Made-up words: letters without case, marks after letters of each kind, capitals whose small letter is far off.
    for text in ["ǀ", "ƻ ǃ? ǃKung ǂ***", "Word*** WORD,%%% word|.", "Éty... ØRE$$$ é&", "Ⱥb Ⱥ. ǅ ſ ŉ.", "... *** |", "it's a<|endoftext|>!", ""]:
        assert ids.encode(text.encode(), text.encode().split()) == ids._whole(text), text


def test_neighbours_come_best_first_and_ties_in_order():
    n = 100  # texts that share one word, which weighs most in the shortest ones
    lengths = np.arange(n) * 7 % 50 + 1
    index = ShardIndex(np.ones(n, np.uint32), np.ones(n, np.int64), np.ones(n, np.float32), np.ones(n, np.int64), lengths, 25.0)
    used = np.zeros(n, bool)
    used[[3, 40]] = True
    expected = sorted((d for d in range(n) if not used[d]), key=lambda d: (lengths[d], d))
    assert list(index.neighbours(3, used)) == expected


@settings(max_examples=500, deadline=None)
@given(st.lists(st.lists(st.sampled_from([" ", "  ", "\n", " a", "B!", "É,", "×.", "ė;", "DON'T", "5%", "\xa0", " 日本", " Öl", "X", "H̱",
                                          "<|endoftext|>", "<|ENDOFTEXT|>", "́", "İ", "Σ"]) | st.characters(codec="utf-8"),
                         max_size=6).map("".join), max_size=6))
def test_many_texts_give_the_ids_of_each(texts):
    ids, sizes = WORDS.encode_texts([t.encode() for t in texts], [2])
    each = [WORDS.tokenizer.encode(t, add_special_tokens=False).ids + [2] for t in texts]
    assert (ids.tolist(), sizes.tolist()) == ([i for e in each for i in e], [len(e) for e in each])


def test_new_words_are_learned_together(monkeypatch):
    table, learned = WordIds(PATH), []
    table.clear()
    monkeypatch.setattr(table, "learn", lambda words: (learned.append(len(words)), WordIds.learn(table, words)))
    text = " ".join(f"{a}{b}" for a in "abcdefghij" for b in "klmnopqrst").encode()
    for copy in (text, text.upper()):
        table.encode_texts([b" " + copy])
    assert learned == [100]


def test_many_new_words_take_bounded_memory(monkeypatch):
    table, learned = WordIds(PATH), []
    monkeypatch.setattr(table, "learn", lambda words: (learned.append(len(words)), WordIds.learn(table, words)))
    for first in range(0, 600_000, 100_000):  # made-up words, all different
        words = "".join(f" {n}x" for n in range(first, first + 100_000)).encode()
        table.encode_texts([words])
        assert table.taken < 72 << 20
    assert sum(learned) == 600_000 and max(learned) < 40_000


def test_an_accent_joins_the_mark_after_it():
    for text in ["İ.", "İİ, x", "aİ!"]:
        assert WORDS.encode_texts([text.encode()])[0].tobytes() == WORDS._whole(text), text
