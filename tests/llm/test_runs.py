"""Periodic runs against a plain loop over all periods."""

import random
import re

from shelfcast.llm.runs import find_runs


def expected(text, exponent=4, shortest=6):
    words, found = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
    for period in range(1, len(words) // exponent + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(shortest, exponent * period) and end > at:
                found.setdefault((at, end + period - at), period)
            at = max(end, at + 1)
    runs = sorted((start, length, period) for (start, length), period in found.items())
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def check(df, rows, **options):
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in find_runs(df, **options).collect()), key=str)
    assert got == sorted(((i, *expected(t, **options)) for i, t in rows), key=str)


def test_same_as_all_periods(table):
    rng = random.Random(8)
    rows = []
    for i in range(400):
        parts = [[rng.choice(rng.choice(["ab", "abc", "abcdefgh"])) for _ in range(rng.randint(1, 12))] * rng.choice([1, 1, 3, 4, 5, 9]) for _ in range(rng.randint(0, 4))]
        rows.append((i, rng.choice([" ", "\n", "\t  "]).join(w for p in parts for w in p)))
    rows += [(0, rows[0][1]), (400, None), (401, ""), (402, " \n "), (403, "na " * 3000), (None, "la " * 7), (404, "ü x " * 9)]
    check(table(rows), rows)
    check(table(rows), rows, exponent=3, shortest=1)
    assert find_runs(table([])).count() == 0
