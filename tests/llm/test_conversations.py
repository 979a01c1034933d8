"""Conversation repair against an exhaustive search, and its odd rows. All turns are made up for these tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from sylva.llm import conversations as cv

SOUND_ROLES = re.compile("(s?(ua)+)?")


def brute_force(codes: bytes) -> tuple[int, str]:
    """Cheapest edits by trying whole edit strings in order of cost, then letters, without any bound or state."""
    heap = [(0, "", 0, "")]
    while heap:
        cost, audit, turn, roles = heapq.heappop(heap)
        if turn == len(codes) and SOUND_ROLES.fullmatch(roles):
            return cost, audit
        heapq.heappush(heap, (cost + 2, audit + "I", turn, roles + "u"))
        heapq.heappush(heap, (cost + 2, audit + "I", turn, roles + "a"))
        if turn < len(codes):
            fault, role = divmod(codes[turn], 4)
            heapq.heappush(heap, (cost + 3, audit + "D", turn + 1, roles))
            if fault < cv.BLANK:
                heapq.heappush(heap, (cost + fault, audit + "K", turn + 1, roles + "suax"[role]))
                for new in "ua":
                    heapq.heappush(heap, (cost + fault + 2, audit + "R", turn + 1, roles + new))


@pytest.mark.parametrize("seed", range(40))
def test_edits_match_exhaustive_search(seed):
    rng = random.Random(seed)
    codes = bytes(rng.choice([0, 1, 1, 2, 2, 3, 5, 6, 9, 14]) for _ in range(rng.randrange(6)))
    assert cv.cheapest_edits(codes) == brute_force(codes)


@pytest.mark.parametrize("seed", range(20))
def test_segments_give_the_same_edits(monkeypatch, seed):
    rng = random.Random(seed)
    codes = bytes(rng.choice([0, 1, 2, 1, 2, 3, 5, 6, 9]) for _ in range(60))
    whole = cv.cheapest_edits(codes)
    monkeypatch.setattr(cv, "SEGMENT", 7)
    assert cv.cheapest_edits(codes) == whole


def test_long_conversation_is_repaired_quickly():
    assert cv.cheapest_edits(bytes([cv.USER]) * 20_000)[0] == 20_000


def sha(*turns: str) -> str:
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hello."), (1, 1, "assistant", "Hi!"),                      # sound
        (2, 5, "user", "One."), (2, 9, "user", "Two."), (2, 9, "user", "Two."),    # gap, repeated row, wrong role
        (3, None, None, None), (3, 1, "assistant", "So"),                         # nulls are blank; cut off; no user
        (None, 1, "user", "Q?"), (None, 2, "assistant", "A."),                     # no conversation id
        (4, 1, "user", " \t\n"),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'x' AS conv", "'y' AS code", "'z' AS audit")
    got = {r.conv_id: tuple(r)[1:] for r in cv.repair_report(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KK", sha("user:Hello.", "assistant:Hi!")),
        2: (3, 0, 1, 0, 2, 5, "KRD", sha("user:One.", "assistant:Two.")),
        3: (0, 1, 0, 1, 1, 6, "DD", hashlib.sha256(b"").hexdigest()),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:Q?", "assistant:A.")),
        4: (0, 1, 0, 0, 0, 3, "D", hashlib.sha256(b"").hexdigest()),
    }
    assert cv.repair_report(turns.limit(0)).count() == 0
