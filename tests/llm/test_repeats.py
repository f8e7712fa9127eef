"""Removed passages against a plain search for every string of 50 bytes."""

import random

import numpy as np
import pyarrow as pa

from shelfcast.llm import repeats
from shelfcast.llm.repeats import anchored, remove_repeats, single_passages


def expected(rows):
    data = [(i, (t or "").encode()) for i, t in rows]
    owner = {}
    for i, text in data:
        if i is not None:
            for at in range(len(text) - 49):
                owner[text[at:at + 50]] = min(i, owner.get(text[at:at + 50], i))
    out = []
    for i, text in data:
        gone = [False] * len(text)
        for at in range(len(text) - 49):
            if i is not None and owner[text[at:at + 50]] < i:
                gone[at:at + 50] = [True] * 50
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        out.append((i, len(text), sum(gone), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def test_same_as_searching_every_string(table):
    rng = random.Random(9)
    passages = ["".join(rng.choice(letters) for _ in range(rng.choice([49, 50, 51, 90, 300]))) for letters in ("ab", "abcdefgh é", "xyzä€") for _ in range(8)]
    passages += ["a" * 120, "ab" * 70, " " * 60]
    rows = [(i, "".join(rng.choice([rng.choice(passages), "".join(rng.choice("qrstuv") for _ in range(rng.randint(0, 60)))]) for _ in range(rng.randint(0, 7))))
            for i in range(70)]
    rows += [(70, None), (71, ""), (72, rows[3][1]), (72, rows[3][1]), (72, passages[5] * 2), (None, passages[4]), (-5, passages[6]), (73, "a" * 30_000)]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table(rows)).collect()]
    assert sorted(got, key=str) == expected(rows)
    split = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table(rows), anchor_runs=3).collect()]
    assert sorted(split, key=str) == expected(rows)
    assert remove_repeats(table([])).count() == 0


def test_common_anchor_is_split_by_passage():
    rng = random.Random(2)
    common = "".join(rng.choice("abcdefgh") for _ in range(60))
    texts = ["".join(rng.choice("qrstuv") for _ in range(40)) + common for _ in range(200)]
    *runs, data, begin = anchored(pa.array(texts))
    row, start, count, anchor = single_passages(runs, np.ones(len(runs[0]), bool), data, begin)
    passages = {}
    for r, at, key in zip(row.tolist(), start.tolist(), anchor.tolist()):
        passages.setdefault(key, set()).add(texts[r][at:at + 50])
    assert len(row) == 200 * 51 and set(count) == {1}
    assert all(len(p) == 1 for p in passages.values()) and len(passages) == len(set.union(*passages.values()))


def test_text_is_sorted_only_where_documents_differ(table, monkeypatch):
    """Equal documents are settled by their anchors: what is stored for them has no run whose text must be sent."""
    rng, kept = random.Random(5), []
    store = repeats.stored
    monkeypatch.setattr(repeats, "stored", lambda rows: kept.append(store(rows)) or kept[-1])
    text = "".join(rng.choice("abcdefgh") for _ in range(2000))
    rows = [(i, text) for i in range(20)] + [(20, text[:900] + "z" * 10 + text[900:])]
    got = [(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(table(rows)).collect()]
    assert sorted(got, key=str) == expected(rows)
    sent = {r.id: len(r.open) for r in kept[0].collect()}
    assert all(sent[i] == 0 for i in range(1, 20)) and 0 < sent[0] < 20 and 0 < sent[20] < 20
