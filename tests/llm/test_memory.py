"""Workers that live on after a task give back what it took."""

import re
from pathlib import Path

from tierline.llm.memory import give_back, giving_back


def _held_mb() -> float:
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_freed_memory_leaves_the_process():
    give_back()
    before = _held_mb()
    blocks = [bytes(1000) for _ in range(200_000)]
    kept = blocks[::1000]
    del blocks
    assert _held_mb() > before + 100
    give_back()
    assert _held_mb() < before + 40 and len(kept) == 200
    assert giving_back(len)([1, 2]) == 2

