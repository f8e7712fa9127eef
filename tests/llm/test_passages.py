"""Removed passages against a plain search for every string of 50 words."""

import hashlib
import random
import re

from shelfcast.llm import jobs
from shelfcast.llm.passages import remove_passages


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def expected(rows, length=50):
    """(doc_id, number of words, repeated stretches, words kept) by looking up every string of words."""
    data, owner = [(i, words_of(t)) for i, t in rows], {}
    for i, w in data:
        if i is not None:
            for at in range(len(w) - length + 1):
                key = tuple(w[at:at + length])
                owner[key] = min(i, owner.get(key, i))
    out = []
    for i, w in data:
        gone = [False] * len(w)
        for at in range(len(w) - length + 1):
            if i is not None and owner[tuple(w[at:at + length])] < i:
                gone[at:at + length] = [True] * length
        stretches, at = [], 0
        while at < len(w):
            end = at
            while end < len(w) and gone[end]:
                end += 1
            if end > at:
                stretches.append((at, end - at))
            at = max(end, at + 1)
        out.append((i, len(w), stretches, " ".join(x for x, g in zip(w, gone) if not g)))
    return sorted(out, key=str)


def found(df):
    return sorted([(r.doc_id, r.n_words, [tuple(s) for s in r.repeats], r.kept) for r in df.collect()], key=str)


def test_same_as_searching_every_string(table):
    rng = random.Random(4)
    some = lambda letters, n: [rng.choice(letters) for _ in range(n)]
    passages = [some(letters, rng.choice([49, 50, 51, 70, 200])) for letters in ("ab", "abcdefgh", ["é", "ß", "€x", " "]) for _ in range(6)]
    passages += [["a"] * 120, ["a", "b"] * 60]
    rows = []
    for i in range(80):
        parts = [rng.choice([rng.choice(passages), some("qrstuv", rng.randint(0, 40))]) for _ in range(rng.randint(0, 5))]
        rows.append((i, rng.choice([" ", "\n", " \t"]).join(w for p in parts for w in p)))
    rows += [(80, None), (81, ""), (82, " \n"), (83, rows[3][1]), (83, rows[3][1]), (83, " ".join(passages[5] * 2)),
             (None, " ".join(passages[4])), (-5, " ".join(passages[6])), (84, "a " * 20_000)]
    assert found(remove_passages(table(rows))) == expected(rows)
    assert found(remove_passages(table(rows), length=20)) == expected(rows, 20)
    assert remove_passages(table([])).count() == 0


def test_passage_in_most_documents_with_other_words_around_it(table):
    rng = random.Random(5)
    common = [f"w{i}" for i in range(70)]
    rows = [(i, " ".join([rng.choice("abc") for _ in range(rng.randint(0, 30))] + common + [rng.choice("abc") for _ in range(rng.randint(0, 30))])) for i in range(150)]
    assert found(remove_passages(table(rows))) == expected(rows)


def test_document_that_repeats_itself_around_an_earlier_passage(table):
    common = [f"w{i}" for i in range(60)]
    own = [f"a{i}" for i in range(40)] + common + [f"b{i}" for i in range(40)]
    rows = [(1, " ".join(["x"] * 40 + common + ["y"] * 40)), (2, " ".join(own + own)), (2, " ".join(own)), (3, " ".join(own[20:120]))]
    assert found(remove_passages(table(rows))) == expected(rows)


def test_report_of_a_folder(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    want = [(i, n, sum(k for _, k in s), hashlib.sha256(kept.encode()).hexdigest()) for i, n, s, kept in expected([(d.doc_id, d.text) for d in docs])]
    got = jobs.documents_without_passages(spark, small_dir)
    assert got.columns == ["doc_id", "n_words", "n_removed", "kept_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)
