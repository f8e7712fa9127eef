"""Line deduplication against a plain comparison of every line with all earlier ones."""

import random

from pyspark.sql import functions as F

from shelfcast.llm.lines import without_repeated_lines


def near(a, b):
    if a == b:
        return True
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(rows):
    seen, out = [], {}
    for doc_id, text in sorted(rows):
        kept = []
        for line in text.split("\n"):
            words = [w for w in line.split(" ") if w]
            if not words or not any(words == other or min(len(words), len(other)) >= 5 and near(words, other) for other in seen):
                kept.append(line)
            seen.append(words)
        out[doc_id] = "\n".join(kept)
    return out


def test_same_as_comparing_all_lines(table):
    rng = random.Random(3)
    base = [[rng.choice("abcdefgh") for _ in range(rng.randint(4, 9))] for _ in range(40)]
    rows = []
    for doc_id in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            words = list(rng.choice(base))
            for _ in range(rng.choice([0, 0, 1, 2])):
                place = rng.randrange(len(words))
                words[place:place + rng.choice([0, 1])] = rng.choice([[], ["new"]])
            lines.append(" ".join(words))
        rows.append((doc_id, "\n".join(lines)))
    got = {r.doc_id: r.text for r in without_repeated_lines(table(rows)).collect()}
    assert got == expected(rows)


def test_short_lines_go_if_equal(table):
    rows = [(1, "All rights reserved.\n\nHome"), (2, "All  rights reserved.\n\n\t\nHome page"), (3, "Home\nNo rights reserved.\n\n\t\nHome")]
    got = {r.doc_id: (r.text, r.dropped_lines) for r in without_repeated_lines(table(rows)).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\n\t\nHome page", 1), 3: ("No rights reserved.\n\n\t", 2)}


def test_odd_rows(table):
    line = "one two three four five"
    rows = [(1, line), (1, line), (2, None), (3, ""), (4, f"\n\n{line}\nshort one"), (None, f"{line} six"), (5, line + " x" * 5000)]
    got = sorted(((r.doc_id, r.text, r.dropped_lines, r.key) for r in without_repeated_lines(table(rows)).collect()), key=str)
    assert got == sorted([(1, "", 1, "x"), (1, "", 1, "x"), (2, None, 0, "x"), (3, "", 0, "x"), (4, "\n\nshort one", 1, "x"),
                          (None, f"{line} six", 0, "x"), (5, line + " x" * 5000, 0, "x")], key=str)
    assert without_repeated_lines(table([])).count() == 0


def test_line_of_very_many_words_and_clashing_names(spark):
    line = " ".join(f"w{i}" for i in range(200_000))
    rows = [(1, line, "a"), (2, line.replace("w5 ", "x5 "), "b"), (3, "other", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone_id string").withColumns({c: F.col("gone_id") for c in ("gone_key", "gone_places", "gone_lines")})
    got = without_repeated_lines(docs).orderBy("doc_id").collect()
    assert [(r.text, r.gone_id, r.gone_places, r.dropped_lines) for r in got] == [(line, "a", "a", 0), ("", "b", "b", 1), ("other", "c", "c", 0)]
