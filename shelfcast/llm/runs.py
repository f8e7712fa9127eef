"""Periodic runs of words: the same few words over and over, as loops of a generator or a broken crawler leave them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded, coded

#: Remainders modulo COVER_SIZE such that any two places reach, by one common shift, two places with these remainders.
COVER, COVER_SIZE = (0, 1, 4, 14, 16), 21
CANDIDATES = 1 << 20  # pairs of places compared at once

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_SCHEMA = "runs array<struct<start: long, length: long, period: long>>, collapsed string"


class CommonPrefixes:
    """Length of the common prefix of any two suffixes of codes, whose last number must stand nowhere else.

    Only suffixes that start in the difference cover are sorted. Two other places are compared word by word until both
    reach the cover, after at most COVER_SIZE - 1 words; from there on the least common prefix between their ranks decides.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = np.r_[codes, np.zeros(COVER_SIZE + 1, codes.dtype)]
        remainder = np.arange(COVER_SIZE)
        self.number = np.full(COVER_SIZE, -1)
        self.number[list(COVER)] = np.arange(len(COVER))
        both = [[next(s for s in remainder if self.number[(a + s) % COVER_SIZE] >= 0 <= self.number[(b + s) % COVER_SIZE])
                 for b in remainder] for a in remainder]
        self.shift = np.array(both)
        places = (np.arange(0, len(codes), COVER_SIZE)[:, None] + np.array(COVER)).ravel()
        self.places = places[places < len(codes)]
        self._sort()

    def _sort(self) -> None:
        """Rank the sampled suffixes: by their first COVER_SIZE words, then by the ranks of ever farther samples."""
        pairs = self.codes[:-1].astype(np.uint64) << np.uint64(32) | self.codes[1:].astype(np.uint64)
        order = np.argsort(pairs[self.places], kind="stable")
        rank = self._ranks(order, np.diff(pairs[self.places[order]]) != 0)
        for at in (*range(2, COVER_SIZE - 1, 2), COVER_SIZE - 2):
            order, rank = self._refine(order, rank, lambda chosen: pairs[self.places[chosen] + at])
        levels, ahead = [rank], len(COVER)  # the sample COVER_SIZE words on is as many samples on as the cover has places
        while (rank[order[1:]] == rank[order[:-1]]).any():
            order, rank = self._refine(order, rank, lambda chosen: rank[np.minimum(chosen + ahead, len(rank) - 1)])
            levels.append(rank)
            ahead *= 2
        self.rank = rank
        self.least = [self._neighbours(order, levels)]
        while 1 << len(self.least) < len(order):
            last, half = self.least[-1], 1 << len(self.least) - 1
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _ranks(order: np.ndarray, differs: np.ndarray) -> np.ndarray:
        """The place in the order of the first suffix that is equal so far, for each suffix."""
        starts = np.flatnonzero(np.r_[True, differs][:len(order)])
        rank = np.empty(len(order), np.int64)
        rank[order] = np.repeat(starts, np.diff(np.r_[starts, len(order)]))
        return rank

    def _refine(self, order: np.ndarray, rank: np.ndarray, key) -> tuple[np.ndarray, np.ndarray]:
        """Order and ranks after sorting the suffixes that are equal so far by key."""
        held = rank[order]
        equal = held[1:] == held[:-1]
        tied = np.flatnonzero(np.r_[False, equal] | np.r_[equal, False]) if len(order) else order
        if not len(tied):
            return order, rank
        chosen = order[tied]
        keys = key(chosen)
        within = np.lexsort((keys, held[tied]))
        chosen, keys, group = chosen[within], keys[within], held[tied]
        first = np.r_[True, (group[1:] != group[:-1]) | (keys[1:] != keys[:-1])]
        order, rank = order.copy(), rank.copy()
        order[tied] = chosen
        starts = np.flatnonzero(first)
        rank[chosen] = np.repeat(tied[starts], np.diff(np.r_[starts, len(tied)]))
        return order, rank

    def _neighbours(self, order: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix of each sampled suffix with the next one in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        words = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[level][np.minimum(a, len(order) - 1)] == levels[level][np.minimum(b, len(order) - 1)])
            a[same] += len(COVER) << level
            b[same] += len(COVER) << level
            words[same] += COVER_SIZE << level
        live, a, b = np.arange(len(a)), self.places[a], self.places[b]
        for at in range(COVER_SIZE):
            live = live[self.codes[a[live] + at] == self.codes[b[live] + at]]
            words[live] += 1
        return words

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common prefix of the suffixes at a and b, in words; a < b."""
        shift = self.shift[a % COVER_SIZE, b % COVER_SIZE]
        words, live = np.zeros(len(a), np.int64), np.arange(len(a))
        for at in range(COVER_SIZE):
            live = live[(words[live] == at) & (at < shift[live])]
            live = live[self.codes[a[live] + at] == self.codes[b[live] + at]]
            words[live] += 1
        met = np.flatnonzero(words == shift)
        x, y = a[met] + shift[met], b[met] + shift[met]
        x, y = (self.rank[p // COVER_SIZE * len(COVER) + self.number[p % COVER_SIZE]] for p in (x, y))
        low, high = np.minimum(x, y), np.maximum(x, y)
        level = np.frexp((high - low).astype(float))[1] - 1
        for n in np.unique(level):
            at = np.flatnonzero(level == n)
            words[met[at]] += np.minimum(self.least[n][low[at]], self.least[n][high[at] - (1 << n)])
        return words


def repeated_stretches(codes: np.ndarray, sizes: np.ndarray, exponent: int, shortest: int) -> tuple[np.ndarray, ...]:
    """(start, end, period) of the runs in texts that stand one after the other, the longest first.

    codes holds each text's words and then a number of its own. A run of period p with `exponent` periods holds a place
    that is a multiple of (exponent - 2) p and from which more than p words equal those p further on. So for each p only
    the places of that grid are looked at: about n log n for n words.
    """
    prefix, ends = CommonPrefixes(codes), np.cumsum(sizes + 1)
    found, held, waiting = [], [], 0

    def confirm() -> None:
        at, period = (np.concatenate(x) for x in zip(*held))
        grid = (exponent - 2) * period
        more = prefix(at, at + period)
        at, period, grid, end = (x[more > period] for x in (at, period, grid, at + period + more))
        known = np.flatnonzero(at >= grid)  # a run that reaches back to the grid's place before was met there
        known = known[prefix(at[known] - grid[known], at[known] - grid[known] + period[known]) >= grid[known]]
        at, period, grid, end = (np.delete(x, known) for x in (at, period, grid, end))
        low, high = np.maximum(at - grid, 0), at.copy()
        while len(busy := np.flatnonzero(low < high)):  # the first place from which all words up to `at` recur
            middle = (low[busy] + high[busy]) // 2
            whole = prefix(middle, middle + period[busy]) >= at[busy] - middle
            high[busy], low[busy] = np.where(whole, middle, high[busy]), np.where(whole, low[busy], middle + 1)
        found.append(np.stack([high, end, period])[:, end - high >= np.maximum(shortest, exponent * period)])
        held.clear()

    for period in range(1, int(sizes[0]) // exponent + 1 if len(sizes) else 1):
        end = ends[np.searchsorted(-sizes, -exponent * period, side="right") - 1]
        grid = (exponent - 2) * period
        at = np.flatnonzero(codes[:end - period:grid] == codes[period:end:grid]) * grid
        at = at[codes[at + 1] == codes[np.minimum(at + 1 + period, len(codes) - 1)]]
        if len(at):
            held.append((at, np.full(len(at), period)))
            waiting += len(at)
        if waiting > CANDIDATES:
            confirm()
            waiting = 0
    if held:
        confirm()
    start, end, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, end, start))  # a run's multiples of its period give the same stretch
    start, end, period = start[order], end[order], period[order]
    first = np.r_[True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])][:len(start)]
    return start[first], end[first], period[first]


def find_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6) -> DataFrame:
    """doc_id, runs and collapsed, for each row of docs (doc_id, text).

    A run (start, length, period) is a stretch of words in which each word equals the one `period` words before it, that
    no neighbouring word continues and that holds at least `exponent` (3 or more) periods and `shortest` words; `period` is
    its smallest. Runs are ordered by start and period. collapsed is the text's words less those that a run repeats after
    its first period, joined by single spaces. Words are what ASCII white space divides. A null text counts as empty and
    has no runs; repeated rows repeat. A task holds about 4 MB of text at once, or a single longer one.
    """
    if exponent < 3:
        raise ValueError("runs need at least three periods")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            lists = pc.ascii_split_whitespace(batch["text"])
            codes, row, _ = coded(lists)
            words = lists.flatten()
            words = words.filter(pc.greater(pc.binary_length(words), 0))
            sizes = np.bincount(row, minlength=batch.num_rows)
            begin = np.cumsum(sizes) - sizes
            chosen = np.argsort(-sizes, kind="stable")[:int((sizes >= shortest).sum())]
            n = sizes[chosen]
            place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)  # of each word in its text
            source = np.repeat(begin[chosen], n) + place
            at = place + np.repeat(np.cumsum(n + 1) - n - 1, n)
            joined = np.zeros(n.sum() + len(n), np.int64)
            joined[at] = codes[source] + len(n) + 1
            joined[np.cumsum(n + 1) - 1] = np.arange(len(n)) + 1
            start, end, period = repeated_stretches(joined, n, exponent, shortest)
            edge = np.zeros(len(joined) + 1, np.int64)
            np.add.at(edge, start + period, 1)
            np.add.at(edge, end, -1)
            kept = np.ones(len(codes), bool)
            kept[source] = np.cumsum(edge)[at] == 0
            left = np.r_[0, np.cumsum(np.bincount(row[kept], minlength=batch.num_rows))]
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), words.filter(pa.array(kept))), " ")
            its = np.searchsorted(np.cumsum(n + 1), start, side="right")
            order = np.lexsort((period, start, chosen[its]))
            start, end, period, its = (x[order] for x in (start, end, period, its))
            parts = [pa.array(x, pa.int64()) for x in (start - (np.cumsum(n + 1) - n - 1)[its], end - start, period)]
            bounds = np.r_[0, np.cumsum(np.bincount(chosen[its], minlength=batch.num_rows))]
            runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(parts, fields=list(_RUN)))
            yield pa.record_batch({"doc_id": batch["doc_id"], "runs": runs, "collapsed": text})

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_SCHEMA}")
