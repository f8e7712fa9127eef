"""Near-duplicate texts by SimHash fingerprints and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded
from shelfcast.llm.components import connected_components

SEED = 42


def fingerprint(text: str, shingle_words: int) -> int:
    """64 bits as a signed integer: those set in over half of the hashes of the text's word shingles; 0 without words."""
    words = text.encode().lower().split()  # ASCII letters and white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts, ends = [0, *(ends[:-1] + 1).tolist()], ends.tolist()
    last = ends[shingle_words - 1:] or ends[-1:]
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, last)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 4096):
        ones += np.unpackbits(hashes[at:at + 4096].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """doc_id and fingerprint (long) of every row of docs (doc_id, text); a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            found = [fingerprint(t, shingle_words) for t in pc.fill_null(batch["text"], "").to_pylist()]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": pa.array(found, pa.int64())})

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def close_pairs(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Pairs (a, b), a < b, of distinct fingerprints that differ in at most max_bits (up to 3) bits.

    Of the two halves of such a pair one differs in a single bit at most. Each half is therefore stored in a table under
    its 32 bits, looked up under those bits and their 32 neighbours, and the hits are compared in full.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("one flipped bit in a half finds pairs of up to 3 differing bits")
    half = lambda c: F.array(F.shiftrightunsigned(c, 32), F.col(c).bitwiseAND(0xFFFFFFFF))
    table = prints.select(F.col("fingerprint").alias("b"), F.posexplode(half("fingerprint")).alias("side", "key"))
    ball = F.array(F.lit(0).cast("long"), *(F.lit(1 << i).cast("long") for i in range(32)))
    probes = (prints.select(F.col("fingerprint").alias("a"), F.posexplode(half("fingerprint")).alias("side", "own"))
              .select("a", "side", F.explode(F.transform(ball, lambda m: F.col("own").bitwiseXOR(m))).alias("key")))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    return probes.join(table, (probes["side"] == table["side"]) & (probes["key"] == table["key"]) & (F.col("a") < F.col("b")) & close).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest id reachable over links of at most max_bits differing bits.

    Every row of docs (doc_id, text) gets a row; repeated rows repeat. Texts without words share the fingerprint 0.
    Rows with a null id belong to components too, whose id is null if all of their rows' ids are.
    """
    rows = fingerprints(docs, shingle_words).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_pairs(prints, max_bits))
    members = prints.join(groups, prints["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    smallest = members.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return rows.join(members.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id")
