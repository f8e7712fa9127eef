"""Benchmark leaks by example, and the tiling against a plain one."""

import random

import numpy as np

from shelfcast.llm.contamination import contaminated, tiles


def plain_tiles(item, text, shortest):
    """Covered words of a greedy tiling that looks at every pair of places."""
    free, other, covered = [True] * len(item), [True] * len(text), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] and free[i + n] and other[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < shortest:
            return covered
        free[i:i + n], other[j:j + n], covered = [False] * n, [False] * n, covered + n


def test_tiling_like_the_plain_one():
    rng = random.Random(6)
    for _ in range(150):
        item = [rng.randint(1, 4) for _ in range(rng.randint(0, 25))]
        text = [*item[len(item) // 2:], 9, *item[:len(item) // 2], *(rng.randint(1, 4) for _ in range(rng.randint(0, 20)))]
        found = tiles(np.array(item, np.uint64), np.array(text, np.uint64), 3)
        assert all(item[i:i + n] == text[j:j + n] for i, j, n in found)
        assert sum(n for *_, n in found) == plain_tiles(item, text, 3)


def test_whole_reordered_and_partial_items(spark, table):
    words = [f"word{i}" for i in range(40)]
    benchmark = spark.createDataFrame([("a", " ".join(words), 1), ("b", "too short", 1), ("n", None, 1), ("e", "", 1)], "item_id string, text string, doc_id int")
    other = " ".join(f"other{i}" for i in range(50))
    rows = [(1, f"{other} {' '.join(words).upper()}! {other}"), (2, f"{' '.join(words[20:])} {other} {' '.join(words[:20])}"), (3, " ".join(words[:31])),
            (4, " ".join(words[:33])), (5, other), (6, None), (7, ""), (8, "too short"), (8, " ".join(words)), (None, " ".join(words)), (9, other * 500)]
    got = sorted(((r.doc_id, r.item_id, r.covered_words) for r in contaminated(table(rows), benchmark).collect()), key=str)
    assert got == sorted([(1, "a", 40), (2, "a", 40), (4, "a", 33), (8, "a", 40), (None, "a", 40)], key=str)
    assert contaminated(table([]), benchmark).count() == contaminated(table(rows), benchmark.where("false")).count() == 0
