"""Sampled subword segmentations of texts, none twice, and their decoding, over a SentencePiece vocabulary."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded
from shelfcast.llm.contamination import running_sums, window_hashes

SMOOTHING = 0.5  # exponent of the piece probabilities; nearer to 0 the samples vary more
CELL = 64  # characters after which a longer word is cut
SPREAD = np.uint64(0x9E3779B97F4A7C15)  # makes the first bits of a hash depend on all of them
BATCH = 1 << 20  # bytes of text segmented at once; a lattice takes some hundred bytes a character


class Vocabulary:
    """Pieces of a SentencePiece model by hash, with weights from their order.

    A model of merges ranks its pieces but has no probabilities; by Zipf's law a piece's is taken as one over its rank.
    """

    def __init__(self, path: str, smoothing: float):
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        ids = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        pieces = {model.id_to_piece(i).replace("▁", " "): i for i in ids}
        pieces = {p: i for p, i in pieces.items() if " " not in p[1:]}  # a piece begins a word or lies within one
        self.longest = max(map(len, pieces))
        hashes = np.array([window_hashes(np.frombuffer(p.encode("utf-32-le"), "<u4").astype(np.uint64) + np.uint64(1), len(p))[0] for p in pieces]) * SPREAD
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(list(pieces.values()))[order]
        self.weights = (1 / (self.ids - min(pieces.values()) + 3.0)) ** smoothing
        self.fallback = (1 / (10.0 * size)) ** smoothing
        buckets = np.searchsorted(self.hashes >> np.uint64(44), np.arange((1 << 20) + 1, dtype=np.uint64))  # by the first 20 bits
        self.first, self.deepest = np.where(np.diff(buckets), buckets[:-1], -1).astype(np.int32), int(np.diff(buckets).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the pieces' places in the arrays of this class."""
        hashes = hashes * SPREAD
        place = self.first[hashes >> np.uint64(44)]
        at = np.flatnonzero(place >= 0)
        place, hashes = place[at], hashes[at]
        for _ in range(self.deepest - 1):  # on to the next of the bucket, if this one is smaller
            place += self.hashes[place] < hashes
            np.minimum(place, len(self.hashes) - 1, out=place)
        hit = self.hashes[place] == hashes
        return at[hit], place[hit]


@functools.lru_cache(2)
def vocabulary(path: str, smoothing: float) -> Vocabulary:
    return Vocabulary(path, smoothing)


class Lattice:
    """All segmentations of some distinct words, each with the space or line end before it. Row p of chance has the probability of each piece length at character p."""

    def __init__(self, words: list[str], pieces: Vocabulary):
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        self.text, n = text, len(text)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.cells = -(-sizes // CELL)  # of each word
        self.first_cell = np.cumsum(self.cells) - self.cells
        inside = np.arange(self.cells.sum()) - np.repeat(self.first_cell, self.cells)
        self.start = np.repeat(np.cumsum(sizes) - sizes, self.cells) + inside * CELL
        self.end = np.r_[self.start[1:], n]
        left = np.repeat(self.end, self.end - self.start) - np.arange(n)
        longest = min(pieces.longest, CELL)
        found = []
        sums, inverses = running_sums(text.astype(np.uint64) + np.uint64(1))
        fits = np.arange(n)
        for length in range(1, longest + 1):
            fits = fits[left[fits] >= length]
            hit, place = pieces.find((sums[fits + length] - sums[fits]) * inverses[fits])
            found.append((fits[hit], place))
        longest = max((length for length, (at, _) in enumerate(found, 1) if len(at)), default=1)  # of the pieces in these words
        weight, self.piece = np.zeros((n, longest)), np.full((n, longest), -1, np.int32)
        for column, (at, place) in enumerate(found[:longest]):
            weight[at, column], self.piece[at, column] = pieces.weights[place], pieces.ids[place]
        alone = self.piece[:, 0] < 0
        weight[alone, 0] = pieces.fallback  # the character's bytes
        rest = np.ones(n + longest + 1)  # summed weight of all segmentations from a character to its cell's end
        order = np.argsort(left.astype(np.uint8), kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max() + 2))
        for distance, (a, b) in enumerate(zip(bounds, bounds[1:]), 1):
            at, most = order[a:b], min(distance, longest)
            ways = np.lib.stride_tricks.sliding_window_view(rest, most)[at + 1]
            if distance <= longest:
                ways[:, distance - 1] = 1
            ways *= weight[at, :most]
            rest[at] = total = np.einsum("ij->i", ways)
            ways /= total[:, None]
            weight[at, :most] = ways
        self.chance, self.up_to = weight, np.cumsum(weight, axis=1)

    def walk(self, at: np.ndarray, end: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, ...]:
        """Sample a way from each character at to the end of its cell: (index into at, character, length - 1), in order."""
        left, out = np.arange(len(at)), []
        for step in range(CELL):
            left = left[at[left] < end[left]]
            if not len(left):
                break
            here = at[left]
            length = chosen(self.up_to[here], uniform(seeds[left], step))
            out.append((left, here, length))
            at = at.copy() if step == 0 else at
            at[left] += length + 1
        index, here, length = (np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 3
        order = np.argsort(index, kind="stable")
        return index[order], here[order], length[order]


def chosen(sums: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The column of each row that u falls to, in shares of the row's running sums."""
    least = u * sums[:, -1]
    column = np.zeros(len(u), np.int64)
    for place in range(sums.shape[1] - 1):
        column += sums[:, place] <= least
    return column


def uniform(seeds: np.ndarray, salt: int) -> np.ndarray:
    """Numbers between 0 and 1 from seeds, by the finishing steps of SplitMix64."""
    x = seeds + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return ((x ^ x >> np.uint64(31)) >> np.uint64(12)).astype(float) / (1 << 52) + 2.0 ** -54


def gumbel_below(log_mass: np.ndarray, most: np.ndarray, u: np.ndarray) -> np.ndarray:
    """The greatest perturbed log-probability of a set of that mass, given that it is below most."""
    with np.errstate(divide="ignore", over="ignore"):
        return np.where(np.isneginf(log_mass), -np.inf, log_mass - np.log(np.exp(log_mass - most) - np.log(u)))


def sample_segmentations(texts: pa.Array, seeds: np.ndarray, k: int, pieces: Vocabulary) -> Iterator[tuple[np.ndarray, ...]]:
    """For rank 0 to k - 1: (rows, ids, number of ids of each row, log-probability, perturbed log-probability), and last (bound,).

    Each segmentation's log-probability gets Gumbel noise; the k greatest are a sample without replacement. They are
    found by A* search from the top: the greatest value of all is drawn first and a way sampled that has it. At each of
    its steps, the ways that turn off there form a set whose own greatest value is drawn below the first one. The set
    with the greatest value is opened next: the way leads there, turns off, and goes on by new draws. All rows of a
    batch take their steps together. bound is the greatest value left unopened, for inclusion probabilities.
    """
    n = len(texts)
    words = pc.split_pattern(texts, " ")
    coded = words.flatten().dictionary_encode()
    rows = np.repeat(np.arange(n), pc.list_value_length(words).to_numpy(zero_copy_only=False))
    filled = pc.not_equal(texts, "").to_numpy(zero_copy_only=False)
    codes, rows = coded.indices.to_numpy()[filled[rows]], rows[filled[rows]]
    lines = pc.split_pattern(coded.dictionary, "\n")  # a line end begins a word as a space does
    count = pc.list_value_length(lines).to_numpy()
    first = np.cumsum(count) - count
    before = np.full(count.sum(), "\n", object)
    before[first] = " "
    coded = pc.binary_join_element_wise(pa.array(before, pa.string()), lines.flatten(), "").dictionary_encode()
    first, count = first[codes], count[codes]
    rows, codes = np.repeat(rows, count), coded.indices.to_numpy()[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
    lattice = Lattice(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), pieces)
    count = lattice.cells[codes]
    rows, cell = np.repeat(rows, count), np.repeat(lattice.first_cell[codes] - np.cumsum(count) + count, count) + np.arange(count.sum())
    cell_seeds = seeds[rows] + (np.arange(len(rows)) - np.searchsorted(rows, rows)).astype(np.uint64) * np.uint64(0xD1342543DE82EF95)

    active = np.flatnonzero(filled)
    value = np.full(n, -np.inf)
    value[active] = -np.log(-np.log(uniform(seeds[active], 1 << 20)))
    where, here, length = lattice.walk(lattice.start[cell], lattice.end[cell], cell_seeds)
    turned = np.zeros(len(where), np.int64)  # bits of the lengths taken at a step by this way and those that turned off before
    fresh = np.ones(len(where), bool)
    agenda, before = [], np.zeros(n)
    for rank in range(k):
        row = rows[where]
        with np.errstate(divide="ignore"):
            chance = lattice.chance[here, length]
            logs = np.log(chance)
            total = np.cumsum(logs)
            starts = np.flatnonzero(np.r_[True, row[1:] != row[:-1]]) if len(row) else np.zeros(0, np.int64)
            first = np.repeat(starts, np.diff(np.r_[starts, len(row)]))
            prefix = total - logs - (total[first] - logs[first]) if len(row) else total
            log_probability = np.zeros(n)
            log_probability[row[starts]] = np.add.reduceat(logs, starts) if len(row) else []
            mass = np.where(fresh, prefix + np.log(np.maximum(1 - chance, 0)), -np.inf)
        mass[fresh & (1 - chance < 1e-12)] = -np.inf
        draws = uniform(seeds[row] + np.arange(len(row)).astype(np.uint64) - first.astype(np.uint64), (2 << 20) + rank)
        agenda.append({"row": row, "where": where, "here": here, "length": length, "prefix": prefix, "starts": starts,
                       "turned": 1 << length.astype(np.int64), "value": gumbel_below(mass, value[row], draws)})
        yield active, *piece_ids(lattice, pieces, row, here, length, active), log_probability[active], value[active]

        best, source, place = np.full(n, -np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64)
        for number, way in enumerate(agenda):
            if len(way["row"]):
                greatest = np.full(n, -np.inf)
                greatest[way["row"][way["starts"]]] = np.maximum.reduceat(way["value"], way["starts"])
                at = np.flatnonzero((way["value"] == greatest[way["row"]]) & (way["value"] > best[way["row"]]))
                best[way["row"][at]], source[way["row"][at]], place[way["row"][at]] = way["value"][at], number, at
        if rank == k - 1:
            yield (best,)
            return
        active, value = np.flatnonzero(best > -np.inf), best
        kept = []
        for number, way in enumerate(agenda):
            own = active[source[active] == number]
            if not len(own):
                continue
            at = place[own]
            # another length at the step where the way turns off
            chance = np.where(way["turned"][at, None] >> np.arange(lattice.chance.shape[1]) & 1, 0, lattice.chance[way["here"][at]])
            sums = np.cumsum(chance, axis=1)
            new = chosen(sums, uniform(seeds[own], (3 << 20) + rank))
            left = sums[:, -1] - chance[np.arange(len(own)), new]
            way["turned"][at] |= 1 << new
            with np.errstate(divide="ignore"):
                mass = np.where(left > 1e-12, way["prefix"][at] + np.log(np.maximum(left, 1e-300)), -np.inf)
            way["value"][at] = gumbel_below(mass, value[own], uniform(seeds[own], (4 << 20) + rank))
            # the way up to there, the turn, the rest of the cell, and all later cells of the row
            turn = np.full(n, -1)
            turn[own] = at
            old = np.flatnonzero(np.arange(len(way["row"])) < turn[way["row"]])
            kept.append((way["where"][old], way["here"][old], way["length"][old], np.zeros(len(old), bool)))
            kept.append((way["where"][at], way["here"][at], new, np.zeros(len(at), bool)))
            from_cell = np.full(n, len(rows))
            from_cell[own] = way["where"][at]
            later = np.flatnonzero(np.arange(len(rows)) >= from_cell[rows])
            begin = lattice.start[cell[later]]
            begin[np.searchsorted(later, way["where"][at])] = way["here"][at] + new + 1
            index, here, length = lattice.walk(begin, lattice.end[cell[later]], cell_seeds[later] + np.uint64((rank + 1) << 40))
            kept.append((later[index], here, length, np.ones(len(index), bool)))
        where, here, length, fresh = (np.concatenate(x) for x in zip(*kept)) if kept else (where[:0], here[:0], length[:0], fresh[:0])
        order = np.argsort(where << 32 | here, kind="stable")
        where, here, length, fresh = where[order], here[order], length[order], fresh[order]


def piece_ids(lattice: Lattice, pieces: Vocabulary, row: np.ndarray, here: np.ndarray, length: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids of the steps, characters without a piece as the pieces of their UTF-8 bytes, and the number of ids of each of rows."""
    ids = lattice.piece[here, length]
    if len(odd := np.flatnonzero(ids < 0)):
        code = [chr(c).encode() for c in lattice.text[here[odd]]]
        many = np.ones(len(ids), np.int64)
        many[odd] = [len(c) for c in code]
        ids, row, spread = np.repeat(ids, many), np.repeat(row, many), np.repeat(many, many)
        ids[ids < 0] = pieces.bytes[np.frombuffer(b"".join(code), np.uint8)]
    return ids, np.bincount(row, minlength=rows.max(initial=-1) + 1)[rows]


def encode_samples(docs: DataFrame, model_path: str, samples: int = 2, smoothing: float = SMOOTHING, seed: int = 1) -> DataFrame:
    """doc_id, sample (from 1), ids, log_probability and log_inclusion: distinct random segmentations of each text.

    Drawn without replacement and in order of their perturbed log-probability; log_inclusion is the logarithm of the
    probability with which a segmentation gets into such a sample, for weighting. The draws depend on seed and doc_id alone. A text with fewer
    segmentations gets fewer rows; a null or empty text gets one without ids. Repeated rows repeat. Pieces never reach
    over the start of a word or line, nor over every 64th character of a longer one.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = vocabulary(model_path, smoothing)
        for batch in bounded(batches, "text", BATCH):
            *found, (bound,) = sample_segmentations(pc.fill_null(batch["text"], ""), batch["seed"].to_numpy().view(np.uint64), samples, pieces)
            empty = np.flatnonzero(pc.equal(pc.fill_null(batch["text"], ""), "").to_numpy(zero_copy_only=False))
            none = np.zeros(len(empty))
            for sample, (rows, ids, counts, chance, _) in enumerate([*found, (empty, none[:0], none.astype(int), none, none)]):
                over = np.minimum(chance - bound[rows], 30)
                inclusion = np.where(over < -30, over, np.log(-np.expm1(-np.exp(np.maximum(over, -30)))))
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].take(pa.array(rows, pa.int64())), "sample": pa.array(np.full(len(rows), sample % samples + 1), pa.int32()),
                    "ids": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids, pa.int32())),
                    "log_probability": chance, "log_inclusion": inclusion})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", F.xxhash64("doc_id", F.lit(seed)).alias("seed")).mapInArrow(
        run, f"doc_id {kind}, sample int, ids array<int>, log_probability double, log_inclusion double")


def decode_ids(encoded: DataFrame, model_path: str) -> DataFrame:
    """encoded (ids, ...) with the text that the ids stand for; null ids give a null text, a column text is replaced."""
    names = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece
        model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        for batch in batches:
            texts = [None if ids is None else model.decode(ids) for ids in batch["ids"].to_pylist()]
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], names=[*names, "text"])

    return encoded.select(*names).mapInArrow(run, encoded.select(*names).withColumn("text", F.lit("")).schema)
