"""Token ids of a corpus as compressed wavelet matrices: encode, write, read back, and look up."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded

BITS = 16  # of a token id
END = 0  # the id after each document
CACHED = 1_000_000  # chunks of text after which a task keeps only those of the last batch
SPACE = r"[\s\v\x{85}\p{Z}]"


class Encoder:
    """Token ids of texts by a byte-level tokenizer file, kept for the chunks of text seen last."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known = pa.array([], pa.string())
        self.ids, self.starts = np.zeros(0, np.uint16), np.zeros(1, np.int64)
        special = (re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values())
        self.uncut = "|".join([rf"{SPACE}[ \n]({SPACE}|$)", r"\x00", *special])
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)  # of each token; a byte is one character of its name
        self.bytes[list(vocabulary.values())] = [len(name) for name in vocabulary]

    def chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of many chunks in a row, and where those of each of the given distinct chunks start and end."""
        place = pc.index_in(chunks, value_set=self.known)
        missing = np.flatnonzero(place.is_null().to_numpy(zero_copy_only=False))
        place = place.fill_null(0).to_numpy().copy()
        if len(missing):
            new = chunks.take(pa.array(missing))
            # a tokenizer always parts text where white space follows something else, so such chunks are encoded as one text
            joins = pc.match_substring_regex(new, r"(?s)^[ \n].*[^\s\v\x{85}\p{Z}]$").to_numpy(zero_copy_only=False)
            missing, joined = np.r_[missing[joins], missing[~joins]], int(joins.sum())
            new = chunks.take(pa.array(missing))
            text = pc.binary_join(pa.ListArray.from_arrays(pa.array([0, joined], pa.int32()), new[:joined]), "")[0].as_py()
            found = self.tokenizer.encode_batch_fast([[text, *new[joined:].to_pylist()]], is_pretokenized=True, add_special_tokens=False)[0]
            found = np.array(found.ids, np.uint16)
            ends = np.searchsorted(np.cumsum(self.bytes[found]), np.cumsum(pc.binary_length(new).to_numpy()), side="right")
            place[missing] = len(self.known) + np.arange(len(missing))
            self.known, self.ids, self.starts = pa.concat_arrays([self.known, new]), np.r_[self.ids, found], np.r_[self.starts, self.starts[-1] + ends]
        ids, starts, ends = self.ids, self.starts[place], self.starts[place + 1]
        if len(self.known) > CACHED:
            sizes = ends - starts
            self.known, self.starts = chunks, np.r_[0, np.cumsum(sizes)]
            self.ids = ids[np.repeat(starts - self.starts[:-1], sizes) + np.arange(sizes.sum())]
        return ids, starts, ends

    def texts(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint16) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


encoder = functools.lru_cache(2)(Encoder)


def encode_texts(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts in a row, END after each, and the number of ids of each text.

    Byte-level tokenizers never join what a space or line end parts from the text before it. So texts are cut there and
    each distinct chunk is encoded once. A text where this doesn't hold, as a space or line end stands within or last in
    other white space, or with a special token is encoded as a whole.
    """
    tokenizer = encoder(path)
    texts = pc.fill_null(texts, "")
    uncut = pc.match_substring_regex(texts, tokenizer.uncut)
    marked = pc.replace_substring(pc.replace_substring(pc.if_else(uncut, "", texts), " ", "\0 "), "\n", "\0\n")
    lists = pc.split_pattern(marked, "\0")
    chunks = lists.flatten().dictionary_encode()
    codes, rows = chunks.indices.to_numpy(), np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy())
    flat, starts, ends = tokenizer.chunks(chunks.dictionary)
    if len(odd := np.flatnonzero(uncut.to_numpy(zero_copy_only=False))):
        whole = tokenizer.texts(texts.take(pa.array(odd)).to_pylist())
        bounds = len(flat) + np.cumsum([0, *map(len, whole)])
        codes, rows = np.r_[codes, len(starts) + np.arange(len(odd))], np.r_[rows, odd]
        flat, starts, ends = np.concatenate([flat, *whole]), np.r_[starts, bounds[:-1]], np.r_[ends, bounds[1:]]
        codes, rows = codes[order := np.argsort(rows, kind="stable")], rows[order]
    lengths = (ends - starts)[codes]
    place = np.arange(lengths.sum())
    tokens = flat[np.repeat(starts[codes] - np.cumsum(lengths) + lengths, lengths) + place]
    counts = np.bincount(rows, lengths, len(texts)).astype(np.int64) + 1
    last = np.zeros(len(tokens) + len(texts), bool)
    last[np.cumsum(counts) - 1] = True
    out = np.full(len(last), END, np.uint16)
    out[~last] = tokens
    return out, counts


class WaveletMatrix:
    """A sequence of ids as one plane of bits for each bit of an id, the highest first.

    Below each plane the ids are reordered, those with a 0 before those with a 1. With the number of ones before each
    64th place, an id is read, counted or located in a few steps per plane, without unpacking the others.
    """

    def __init__(self, n: int, planes: np.ndarray):
        self.n, self.planes = n, planes.reshape(BITS, -1)
        self.words = self.planes.view("<u8")
        self.zeros = n - np.bitwise_count(self.words).sum(axis=1, dtype=np.int64)

    @functools.cached_property
    def ranks(self) -> np.ndarray:
        """The number of ones before each word of each plane."""
        return np.concatenate([np.zeros((BITS, 1), np.int64), np.cumsum(np.bitwise_count(self.words), axis=1, dtype=np.int64)], axis=1)

    @classmethod
    def of(cls, ids: np.ndarray) -> "WaveletMatrix":
        planes = np.zeros((BITS, -(-max(len(ids), 1) // 64) * 8), np.uint8)
        for plane, bit in enumerate(range(BITS - 1, -1, -1)):
            ones = (ids & np.uint16(1 << bit)).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            planes[plane, :len(packed)] = packed
            ids = np.concatenate([np.compress(~ones, ids), np.compress(ones, ids)])
        return cls(len(ids), planes)

    def ones_before(self, plane: int, i: int) -> int:
        word, bit = divmod(i, 64)
        return int(self.ranks[plane, word]) + ((int(self.words[plane, word]) & ((1 << bit) - 1)).bit_count() if bit else 0)

    def __getitem__(self, i: int) -> int:
        value = 0
        for plane in range(BITS):
            ones, one = self.ones_before(plane, i), self.planes[plane, i // 8] >> i % 8 & 1
            value = value << 1 | int(one)
            i = int(self.zeros[plane]) + ones if one else i - ones
        return value

    def span(self, value: int, start: int, end: int) -> tuple[int, int]:
        """Where the value's places from start to end (exclusive) lie below the last plane."""
        for plane in range(BITS):
            a, b = self.ones_before(plane, start), self.ones_before(plane, end)
            one = value >> BITS - 1 - plane & 1
            start, end = (int(self.zeros[plane]) + a, int(self.zeros[plane]) + b) if one else (start - a, end - b)
        return start, end

    def count(self, value: int, start: int = 0, end: int | None = None) -> int:
        a, b = self.span(value, start, self.n if end is None else end)
        return b - a

    def locate(self, value: int) -> list[int]:
        """All places of the value, ascending: from the last plane up by select."""
        a, b = self.span(value, 0, self.n)
        places = np.arange(a, b)
        for plane in range(BITS - 1, -1, -1):
            one = value >> BITS - 1 - plane & 1
            places = self.select(plane, one, places - self.zeros[plane] if one else places)
        return places.tolist()

    def select(self, plane: int, bit: int, numbers: np.ndarray) -> np.ndarray:
        """Where the bits of that value with these numbers, counted from 0, stand in a plane; only their words are unpacked."""
        before = self.ranks[plane] if bit else 64 * np.arange(self.ranks.shape[1]) - self.ranks[plane]
        word = np.searchsorted(before, numbers, side="right") - 1
        bits = np.unpackbits(self.words[plane, word].view(np.uint8), bitorder="little").reshape(-1, 64) == bit
        return 64 * word + (np.cumsum(bits, axis=1, dtype=np.uint8) > (numbers - before[word])[:, None]).argmax(axis=1)

    def decode(self) -> np.ndarray:
        """The whole sequence."""
        ids = np.zeros(self.n, np.uint16)
        for plane in range(BITS - 1, -1, -1):
            ones = np.unpackbits(self.planes[plane], count=self.n, bitorder="little").astype(bool)
            above, zeros = np.empty_like(ids), self.zeros[plane]
            if zeros:
                np.place(above, ~ones, ids[:zeros])
            if zeros < self.n:
                np.place(above, ones, ids[zeros:])
            ids = above | ones.astype(np.uint16) << (BITS - 1 - plane)
        return ids


def write_tokens(docs: DataFrame, path: str, tokenizer: str) -> None:
    """Encode docs (doc_id, text) in ascending order of doc_id into a new Parquet folder at path.

    Each file is a shard of consecutive ids. A row of it is a block of whole documents: shard, block, doc_ids, n_tokens
    (with the end id) and the bit planes of the block's wavelet matrix. A null text counts as empty, null ids come first,
    repeated rows are all stored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        shard = TaskContext.get().partitionId()
        for block, batch in enumerate(bounded(batches, "text")):
            ids, counts = encode_texts(batch["text"], tokenizer)
            yield pa.record_batch({
                "shard": pa.array([shard], pa.int32()), "block": pa.array([block], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch["doc_id"]),
                "n_tokens": pa.array([counts], pa.list_(pa.int64())),
                "planes": pa.array([WaveletMatrix.of(ids).planes.tobytes()], pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.xxhash64("text"))
    rows.mapInArrow(run, f"shard int, block int, doc_ids array<{kind}>, n_tokens array<long>, planes binary").write.option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it) and tokens (array<int>, with the end id) from a folder of write_tokens."""
    return spark.read.parquet(path).transform(_numbered).mapInArrow(
        lambda batches: _documents(batches, lambda ids: ("tokens", pa.array([ids.astype(np.int32)], pa.list_(pa.int32())))),
        "doc_id long, start long, n_tokens long, tokens array<int>").drop("n_tokens")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers) from a folder of write_tokens."""
    from zlib import crc32
    return spark.read.parquet(path).transform(_numbered).mapInArrow(
        lambda batches: _documents(batches, lambda ids: ("ids_crc32", pa.array([crc32(ids.astype("<u4").tobytes())], pa.int64()))),
        "doc_id long, start long, n_tokens long, ids_crc32 long")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """doc_id and place (from 0, within the document) of every occurrence of a token in a folder of write_tokens.

    Looked up in the stored bit planes: a block without the token is left after its ranks, and none is decoded.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ends = np.cumsum(batch["n_tokens"][i].values.to_numpy())
                places = np.array(WaveletMatrix(int(ends[-1]), np.frombuffer(batch["planes"][i].as_buffer(), np.uint8)).locate(token), np.int64)
                doc = np.searchsorted(ends, places, side="right")
                yield pa.record_batch({"doc_id": batch["doc_ids"][i].values.take(pa.array(doc)), "place": places - np.r_[0, ends][doc]})

    blocks = spark.read.parquet(path).select("doc_ids", "n_tokens", "planes")
    return blocks.mapInArrow(run, f"doc_id {blocks.schema['doc_ids'].dataType.elementType.simpleString()}, place long")


def _numbered(blocks: DataFrame) -> DataFrame:
    """With start, the ids before each block: sums over a shard's blocks, and over one row for each shard."""
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.select("shard", "block", F.element_at("doc_ids", 1).alias("first_id"), size.alias("size"))
    shards = sizes.groupBy("shard").agg(F.min("first_id").alias("first_id"), F.sum("size").alias("total"))
    before = Window.orderBy(F.asc_nulls_first("first_id"), "shard").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    starts = sizes.withColumn("inside", F.coalesce(F.sum("size").over(within), F.lit(0))).join(shards, "shard").select(
        "shard", "block", (F.col("before") + F.col("inside")).alias("start"))
    return blocks.join(F.broadcast(starts), ["shard", "block"])  # a few bytes for megabytes of tokens


def _documents(batches: Iterator[pa.RecordBatch], column) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            counts = batch["n_tokens"][i].values.to_numpy()
            ends = np.cumsum(counts)
            ids = WaveletMatrix(int(ends[-1]), np.frombuffer(batch["planes"][i].as_buffer(), np.uint8)).decode()
            columns = [column(ids[a:b]) for a, b in zip(ends - counts, ends)]
            yield pa.record_batch({"doc_id": batch["doc_ids"][i].values.cast(pa.int64()), "start": batch["start"][i].as_py() + ends - counts,
                                   "n_tokens": counts, columns[0][0]: pa.concat_arrays([c for _, c in columns])})
