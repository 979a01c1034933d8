"""Memory of tasks that run over texts."""

import re
from pathlib import Path

from sylva.llm.batches import text_slices


def used_mb() -> int:
    return int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) >> 10


def test_a_task_gives_free_memory_back():
    blocks = [bytes([1]) * 100_000 for _ in range(2000)]
    last = blocks.pop()  # lies above the others, so that the C library keeps their memory when they are freed
    blocks.clear()
    before = used_mb()
    assert not list(text_slices(iter([]), "text"))
    assert before - used_mb() > 100 and len(last) == 100_000
