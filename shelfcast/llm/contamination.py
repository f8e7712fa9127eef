"""Benchmark passages inside documents, found by greedy string tiling."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.llm.batches import bounded, coded

TILE_WORDS, COVERAGE = 5, 0.8
#: Benchmark text that is sent to the tasks at once; a larger benchmark is compared in several blocks.
BLOCK_CHARS = 16 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2^64


def split_words(texts: pa.Array) -> pa.ListArray:
    """Runs of letters or digits, lower case."""
    return pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}\p{N}]+")


def window_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Karp-Rabin hashes (modulo 2^64) of all windows of n of the values, each from the running sum of the weighted values."""
    sums, inverses = running_sums(values)
    return (sums[n:] - sums[:-n]) * inverses[:max(len(values) - n + 1, 0)]


def running_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the weighted values before each place, and what makes a difference of two of them a hash free of its place."""
    powers, inverses = weights(1 << int(len(values)).bit_length())
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * powers[:len(values)], dtype=np.uint64)]), inverses


@functools.lru_cache(4)
def weights(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse."""
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base % (1 << 64), np.uint64)]), dtype=np.uint64)
                 for base in (BASE, pow(BASE, -1, 1 << 64)))


def tiles(item: np.ndarray, text: np.ndarray, shortest: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """(start in item, start in text, length) of the greedy tiling of two sequences of word values.

    The longest matches between words not yet marked are marked first; then the next longest, down to the shortest.
    Matches of a length are found by Karp-Rabin hashes. As marks never make a match longer, the longest length is
    sought by halving the range below the last one.
    """
    free_item, free_text, found = np.ones(len(item), bool), np.ones(len(text), bool), []

    def matches(n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Starts of unmarked windows with their hashes, in both sequences, whose hash the other one has too."""
        sides = []
        for values, free in ((item, free_item), (text, free_text)):
            marked = np.r_[0, np.cumsum(~free)]
            starts = np.flatnonzero(marked[n:] == marked[:-n])
            sides.append((starts, window_hashes(values, n)[starts]))
        (i, a), (j, b) = sides
        in_both = np.isin(a, b), np.isin(b, a)
        return i[in_both[0]], a[in_both[0]], j[in_both[1]], b[in_both[1]]

    longest = min(len(item), len(text))
    while longest >= shortest:
        low, high = shortest - 1, longest
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if len(matches(middle)[0]) else (low, middle - 1)
        if low < shortest:
            break
        i, a, j, b = matches(low)
        by_hash = np.argsort(b, kind="stable")
        marked = False
        for start, value in zip(i.tolist(), a):
            for other in j[by_hash[np.searchsorted(b[by_hash], value):np.searchsorted(b[by_hash], value, "right")]].tolist():
                own, its = slice(start, start + low), slice(other, other + low)
                if free_item[own].all() and free_text[its].all() and (item[own] == text[its]).all():
                    free_item[own] = free_text[its] = False
                    found.append((start, other, low))
                    marked = True
                    break
        longest = low if marked else low - 1
    return found


class Benchmark:
    """A block of benchmark items as word values, with the hashes of their shortest tiles."""

    def __init__(self, items: list[tuple], shortest: int):
        codes, rows, terms = coded(split_words(pa.array([text for _, text in items], pa.string())))
        values = np.random.default_rng(1).integers(1, 1 << 63, len(terms) + 1, np.uint64)
        self.ids, self.shortest = [i for i, _ in items], shortest
        self.values = dict(zip(terms, values[1:]))
        words = values[1:][codes]
        self.items = np.split(words, np.searchsorted(rows, np.arange(1, len(items))))
        seeds = [window_hashes(words, shortest) for words in self.items]
        seeds, item = np.concatenate(seeds), np.repeat(np.arange(len(items)), [len(s) for s in seeds])
        order = np.argsort(seeds, kind="stable")
        self.seeds, self.item = seeds[order], item[order]

    def compare(self, texts: pa.Array, coverage: float) -> list[tuple[int, int, int, int, int]]:
        """(row, item, tiles, words covered, words of the item) where tiles cover that share of the item."""
        codes, rows, terms = coded(split_words(texts))
        if not len(self.seeds) or len(codes) < self.shortest:
            return []
        words = np.fromiter((self.values.get(t, 0) for t in terms), np.uint64, len(terms))[codes]
        hashes, inside = window_hashes(words, self.shortest), rows[self.shortest - 1:] == rows[:len(rows) - self.shortest + 1]
        unknown = np.r_[0, np.cumsum(words == 0)]
        inside &= unknown[self.shortest:] == unknown[:-self.shortest]
        at = np.flatnonzero(inside)
        first = np.searchsorted(self.seeds, hashes[at])
        hit = self.seeds[np.minimum(first, len(self.seeds) - 1)] == hashes[at]
        at, first = at[hit], first[hit]
        last = np.searchsorted(self.seeds, hashes[at], "right")
        seed = np.repeat(first - np.r_[0, np.cumsum(last - first)[:-1]], last - first) + np.arange((last - first).sum())
        pairs = np.unique(np.stack([np.repeat(rows[at], last - first), self.item[seed], seed]), axis=1)[:2]
        pairs, seeds = np.unique(pairs, axis=1, return_counts=True)
        found = []
        for row, item, count in zip(*pairs.tolist(), seeds.tolist()):
            words_of_item = self.items[item]
            if count * self.shortest < coverage * len(words_of_item):  # each shared seed covers so many words at most
                continue
            tiling = tiles(words_of_item, words[slice(*np.searchsorted(rows, [row, row + 1]))], self.shortest)
            covered = sum(n for _, _, n in tiling)
            if covered >= coverage * len(words_of_item):
                found.append((row, item, len(tiling), covered, len(words_of_item)))
        return found


def contaminated(docs: DataFrame, benchmark: DataFrame, shortest: int = TILE_WORDS, coverage: float = COVERAGE) -> DataFrame:
    """doc_id, item_id, tiles, covered_words, item_words: the benchmark items that a document holds, in any order of passages.

    An item counts if tiles of at least so many words, taken anywhere in the document, cover that share of the item's
    words. Items of fewer words than a tile can't be told from chance and match nothing; nor do null or empty texts.
    Repeated rows repeat. The benchmark is compared in blocks of a bounded size.
    """
    items = benchmark.select("item_id", "text").where(F.length("text") > 0)
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_CHARS)
    schema = (f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {benchmark.schema['item_id'].dataType.simpleString()}, "
              "tiles int, covered_words int, item_words int")
    found, item_type = docs.sparkSession.createDataFrame([], schema), to_arrow_type(benchmark.schema["item_id"].dataType)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        sent = docs.sparkSession.sparkContext.broadcast([tuple(r) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            block = Benchmark(sent.value, shortest)
            for batch in bounded(batches, "text"):
                hits = block.compare(batch["text"], coverage)
                row, item, *counts = (list(x) for x in zip(*hits)) if hits else ([],) * 5
                yield pa.record_batch([batch["doc_id"].take(pa.array(row, pa.int64())), pa.array([block.ids[i] for i in item], item_type),
                                       *(pa.array(c, pa.int32()) for c in counts)], names=["doc_id", "item_id", "tiles", "covered_words", "item_words"])

        found = found.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return found
