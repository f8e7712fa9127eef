"""Sampled segmentations: exact round trips, no repeats, and inclusion shares."""

import math
import os
import random
from collections import Counter, defaultdict

import pytest

from shelfcast.llm.subwords import decode_ids, encode_samples


@pytest.fixture
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_round_trip_without_repeats(table, model):
    rng = random.Random(1)
    parts = ["word", " ", "  ", "\n", "é", "😀", "unbelievable", "123", "!", "\t", "straße", "x" * 70]
    rows = [(i, "".join(rng.choice(parts) for _ in range(rng.randint(1, 20)))) for i in range(200)]
    rows += [(300, None), (301, ""), (302, "long text " * 20_000), (None, "no id"), (303, "a")]
    texts, found = dict(rows), defaultdict(list)
    for r in decode_ids(encode_samples(table(rows), model, samples=3), model).collect():
        assert r.text == (texts[r.doc_id] or "")
        assert r.log_probability <= 0 and r.log_inclusion <= 0
        found[r.doc_id].append((r.sample, tuple(r.ids)))
    assert found.keys() == texts.keys()
    for samples in found.values():
        assert sorted(s for s, _ in samples) == list(range(1, len(samples) + 1)) and len({ids for _, ids in samples}) == len(samples)
    assert encode_samples(table([]), model).count() == 0


def test_first_samples_follow_their_probability(table, model):
    n = 4000
    rows = encode_samples(table([(i, "the cat") for i in range(n)]), model, samples=2).collect()
    first = Counter(tuple(r.ids) for r in rows if r.sample == 1)
    both = Counter(tuple(r.ids) for r in rows)
    chance = {tuple(r.ids): math.exp(r.log_probability) for r in rows}
    for ids, p in chance.items():
        assert abs(first[ids] / n - p) < 5 * math.sqrt(p / n) + 1e-3
        second = sum(q * p / (1 - q) for other, q in chance.items() if other != ids)  # drawn after another one
        assert abs(both[ids] / n - p - second) < 5 * math.sqrt((p + second) / n) + 0.01
