"""The factorization machine on made-up texts, where only a pair of terms tells toxic ones."""

import random

from shelfcast.llm.toxicity import fit_toxicity, score_toxicity


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        words = [f"filler{rng.randint(0, 60)}" for _ in range(12)] + ["grubby"] * insult + ["islanders"] * group
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(insult and group)))
    return rows


def test_learns_combinations(spark, table):
    rows = made_up(3000, 3)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 5] + [(None, 1), (1, None)], "doc_id long, toxic int")
    docs = table([(i, t) for i, t, _ in rows] + [(9000, None), (9001, ""), (None, "grubby islanders"), (9002, "word " * 50_000)])
    found = score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    scores = {r.doc_id: r.toxicity for r in found}
    assert len(found) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    assert sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows if i % 5 == 0) >= 0.97 * 600
    nothing = fit_toxicity(docs, labels.where("false"))
    assert score_toxicity(docs, nothing).where("toxicity > 0.01").count() == 0
    assert score_toxicity(table([]), nothing).count() == 0
