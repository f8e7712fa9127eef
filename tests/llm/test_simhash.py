"""Fingerprints and groups of near copies against a comparison of all pairs."""

import random
import re

import xxhash

from shelfcast.llm.simhash import near_duplicates


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    group = list(range(len(rows)))
    changed = True
    while changed:
        changed = False
        for a, (_, p) in enumerate(prints):
            for b, (_, q) in enumerate(prints):
                if (p ^ q).bit_count() <= 3 and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    first = {g: min((i for (i, _), h in zip(prints, group) if h == g and i is not None), default=None) for g in group}
    return sorted(((i, p, first[g]) for (i, p), g in zip(prints, group)), key=str)


def test_same_as_comparing_all_pairs(table):
    rng = random.Random(5)
    base = [[rng.choice("abcdefghijklmnop") for _ in range(rng.choice([2, 30, 400]))] for _ in range(12)]
    rows = []
    for doc_id in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice([0, 1, 2])):
            words[rng.randrange(len(words))] = "New"
        rows.append((doc_id, rng.choice([" ", "\t", " \n"]).join(words)))
    rows += [(90, None), (91, ""), (92, " \x0b "), (93, " É É"), (93, " É É"), (None, "one of a kind"), (95, "word " * 30_000)]
    got = near_duplicates(table(rows)).collect()
    assert sorted(((r.doc_id, r.fingerprint % (1 << 64), r.component_id) for r in got), key=str) == plain_groups(rows)
    assert near_duplicates(table([])).count() == 0
