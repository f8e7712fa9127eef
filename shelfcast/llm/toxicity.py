"""Toxicity scores from a factorization machine over hashed terms.

Each text is the set of its terms, hashed into a fixed number of buckets: its words (runs of letters or digits, lower
case) and their first letters, which catch inflected and compound forms.
The machine scores  bias + sum of term weights + sum over term pairs of the product of their factor vectors, so it
learns combinations, such as an insult beside the mention of a group, that additive weights can't express.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded, coded

BUCKETS, FACTORS = 1 << 18, 8
#: Labelled rows that the machine is fitted on at most; they are chosen by a hash of the id.
SAMPLE_ROWS = 12_000
STEMS = (4, 5)  # letters of a word's beginning that count as a term too
MIN_ROWS = 12  # rows of the sample that a bucket needs to get a weight


def term_sets(texts: pa.Array, buckets: int = BUCKETS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of each text's terms, as (row, bucket) in that order."""
    codes, rows, terms = coded(pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}]+"))
    forms = [form for t in terms for form in (t, *(t[:n] + "-" for n in STEMS))]
    bucket = np.fromiter((zlib.crc32(form.encode()) % buckets for form in forms), np.int64, len(forms)).reshape(len(terms), -1)
    pairs = np.unique(rows[:, None] * buckets + bucket[codes])
    return pairs // buckets, pairs % buckets


def margins(weights: np.ndarray, rows: np.ndarray, terms: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum of weights and pair products of n rows, and each row's summed factors. weights: a row per bucket, the linear weight first."""
    total, squares = np.zeros((n, weights.shape[1]), np.float32), np.zeros(n, np.float32)
    if len(rows):
        starts = np.flatnonzero(np.r_[True, rows[1:] != rows[:-1]])
        own = weights[terms]
        total[rows[starts]] = np.add.reduceat(own, starts)
        squares[rows[starts]] = np.add.reduceat((own[:, 1:] ** 2).sum(1), starts)
    return total[:, 0] + ((total[:, 1:] ** 2).sum(1) - squares) / 2, total[:, 1:]


def fit_machine(sets: list[np.ndarray], labels: np.ndarray, buckets: int = BUCKETS, factors: int = FACTORS,
                epochs: int = 8, rate: float = 0.02, shrink: float = 0.02, seed: int = 7) -> tuple[float, np.ndarray]:
    """Bias and weights (a row per bucket: linear weight, then factors), by AdaGrad on the logistic loss.

    shrink pulls linear weights to zero by a fixed step, so that terms without a say get none.
    """
    rng = np.random.default_rng(seed)
    counts = np.bincount(np.concatenate(sets), minlength=buckets) if sets else np.zeros(buckets, int)
    known = counts >= MIN_ROWS
    weights = np.zeros((buckets, factors + 1), np.float32)
    weights[known, 1:] = rng.normal(0, 0.01, (known.sum(), factors))
    gathered = np.full_like(weights, 1e-2)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    bias = float(np.log(share / (1 - share)))
    sets = [s[known[s]] for s in sets]
    for _ in range(epochs):
        order = rng.permutation(len(sets))
        for at in range(0, len(order), 64):
            part = order[at:at + 64]
            rows = np.repeat(np.arange(len(part)), [len(sets[i]) for i in part])
            terms = np.concatenate([sets[i] for i in part])
            score, summed = margins(weights, rows, terms, len(part))
            error = (1 / (1 + np.exp(-np.clip(score + bias, -30, 30))) - labels[part]).astype(np.float32)
            bias -= rate * float(error.mean())
            if not len(terms):
                continue
            slope = np.empty((len(terms), factors + 1), np.float32)
            slope[:, 0] = error[rows]
            slope[:, 1:] = error[rows, None] * (summed[rows] - weights[terms, 1:])
            by_term = np.argsort(terms, kind="stable")
            starts = np.flatnonzero(np.r_[True, np.diff(terms[by_term]) != 0])
            touched, slope = terms[by_term][starts], np.add.reduceat(slope[by_term], starts)
            gathered[touched] += slope ** 2
            new = weights[touched] - rate * slope / np.sqrt(gathered[touched])
            step = shrink / np.sqrt(gathered[touched, 0])
            new[:, 0] = np.sign(new[:, 0]) * np.maximum(np.abs(new[:, 0]) - step, 0)
            weights[touched] = new
    return bias, weights


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> tuple[float, np.ndarray]:
    """Fit on at most sample_rows of the rows of labels (doc_id, toxic) that docs (doc_id, text) has a text for.

    Rows with a null id or label are left out. Without any labelled row the machine scores every text near zero.
    """
    rank = F.xxhash64("doc_id", "toxic")
    chosen = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("double").alias("toxic"))
    chosen = chosen.join(docs.select("doc_id"), "doc_id", "left_semi").orderBy(rank, "doc_id").limit(sample_rows)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            row, terms = term_sets(batch["text"])
            sets = np.split(terms.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "terms": pa.array(sets, pa.list_(pa.int32()))})

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        bias, weights = fit_machine([np.asarray(s, np.int64) for s in table["terms"].to_numpy()], table["toxic"].to_numpy())
        return pa.table({"bias": [bias], "weights": pa.array([weights.tobytes()], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    model = (rows.mapInArrow(features, f"doc_id {kind}, toxic double, terms array<int>")
             .groupBy().applyInArrow(fit, "bias double, weights binary").first())
    if model is None:
        return -7.0, np.zeros((BUCKETS, FACTORS + 1), np.float32)
    return model.bias, np.frombuffer(model.weights, np.float32).reshape(BUCKETS, -1)


def score_toxicity(docs: DataFrame, model: tuple[float, np.ndarray]) -> DataFrame:
    """docs with a column toxicity, from 0 to 1; a null or empty text gets the score of the bias alone.

    An existing column of that name is replaced; repeated rows are scored alike.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)  # of a fixed size
    names = [c for c in docs.columns if c != "toxicity"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias, weights = sent.value
        for batch in bounded(batches, "text"):
            rows, terms = term_sets(pc.fill_null(batch["text"], ""))
            found = margins(weights, rows, terms, batch.num_rows)[0].astype(float) + bias
            yield pa.record_batch([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(found, -30, 30))))], names=[*names, "toxicity"])

    schema = docs.select(*names).withColumn("toxicity", F.lit(0.0)).schema
    return docs.select(*names).mapInArrow(score, schema)
