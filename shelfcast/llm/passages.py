"""Passages of many words that earlier documents hold too: seeds shared between documents, extended to both sides, and removed."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded, coded
from shelfcast.session import new_work_dir

LENGTH = 50  # words of a passage
SEED_WORDS = 16  # words of a seed


def string_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """64-bit hash of the n words from each place on, given each word's own."""
    def join(hashes: np.ndarray, by: int) -> np.ndarray:
        both = (hashes[:-by] * np.uint64(0x9E3779B97F4A7C15) ^ hashes[by:]) * np.uint64(0xBF58476D1CE4E5B9) + np.uint64(by)
        return both ^ both >> np.uint64(29)

    if len(words) < n:
        return words[:0]
    size = 1
    while size * 2 <= n:
        words, size = join(words, size), size * 2
    return join(words, n - size) if n > size else words


def worded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The words of all texts, one text after the other: each one's hash, how many each text has, and the words."""
    lists = pc.ascii_split_whitespace(texts)
    codes, row, distinct = coded(lists)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    words = lists.flatten()
    return hashes[codes], np.bincount(row, minlength=len(texts)), words.filter(pc.greater(pc.binary_length(words), 0))


def seeds(hashes: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Winnowed seeds as (row, start, count, seed, context): `count` passages from word `start` on share the seed.

    A passage's seed is the string of SEED_WORDS words in it with the smallest hash, so equal passages have equal seeds.
    The context is the hash of all words of the `count` passages.
    """
    grams, width = string_hashes(hashes, SEED_WORDS), length - SEED_WORDS + 1
    begin = np.cumsum(sizes) - sizes
    many = np.maximum(sizes - length + 1, 0)
    row = np.repeat(np.arange(len(sizes)), many)
    place = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + begin[row]
    if not len(place):
        return row, row, row, row, row
    least, span = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams)).astype(np.uint64), 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    at = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (row[1:] != row[:-1])])
    count = np.diff(np.r_[first, len(row)])
    passages = string_hashes(hashes, length)
    ends = passages[place[first]], passages[place[first] + count - 1]  # these two passages hold all the words
    context = (ends[0] * np.uint64(0x94D049BB133111EB) ^ ends[1]) * np.uint64(0x9E3779B97F4A7C15) + count.astype(np.uint64)
    return row[first], place[first] - begin[row[first]], count, grams[at[first]].view(np.int64), context.view(np.int64)


def back(rows: DataFrame, found: DataFrame, *keys: str) -> DataFrame:
    """rows joined to found by keys. Inverting the first one has both sides dealt anew, and only then does Spark split a common key."""
    found = found.withColumnsRenamed({k: f"its_{k}" for k in keys}).withColumn("inverse", F.bitwise_not(f"its_{keys[0]}"))
    same = F.bitwise_not(keys[0]) == F.col("inverse")
    for k in keys[1:]:
        same &= F.col(k) == F.col(f"its_{k}")
    return rows.join(found, same).drop("inverse", *(f"its_{k}" for k in keys))


def remove_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, n_words, repeats (array of start, length) and kept for each row of docs (doc_id, text).

    A word goes if `length` consecutive words over it also stand, in this order, in a document with a smaller doc_id (a
    whole number), as the documents are, not as they become. repeats holds the maximal stretches of such words, kept the
    other words joined by single spaces. Words are what ASCII white space divides. A null text counts as empty. Rows of one
    doc_id don't take from each other, and equal rows are treated alike. Rows with a null id stay whole and take nothing from others.

    Documents are joined on winnowed seeds. A seed that several share is extended to both sides, as far as the passages
    reach that it stands for. Where an earlier document has the same words over this whole reach, all of it is a repeat.
    What is left are the first holders of each such context. If a seed has several, as at the edges of a repeated
    passage, each way to extend it to `length` words is looked up among those of the other contexts. So a passage in very many
    documents costs each of them the same few rows, not a comparison with every other one.
    """
    if length <= SEED_WORDS:
        raise ValueError(f"passages need more than {SEED_WORDS} words")
    spark = docs.sparkSession
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    with_id = rows.where("doc_id is not null").withColumn("doc_id", F.col("doc_id").cast("long"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hashes, sizes, _ = worded(batch["text"])
            row, start, count, seed, context = seeds(hashes, sizes, length)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(row)), "text_key": batch["text_key"].take(pa.array(row)),
                                   "start": pa.array(start, pa.int32()), "count": pa.array(count, pa.int32()), "seed": seed, "context": context})

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            hashes, sizes, _ = worded(batch["text"])
            passages, begin = string_hashes(hashes, length), np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["contexts"]).to_numpy())
            start, count, seed = (batch["contexts"].flatten().field(i).to_numpy() for i in range(3))
            row, start, seed = (np.repeat(x, count) for x in (row, start, seed))
            start = start + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            yield pa.record_batch({"doc_id": batch["doc_id"].take(pa.array(row)), "text_key": batch["text_key"].take(pa.array(row)),
                                   "start": pa.array(start, pa.int32()), "seed": seed, "passage": passages[begin[row] + start].view(np.int64)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            _, sizes, words = worded(batch["text"])
            row = np.repeat(np.arange(batch.num_rows), pc.fill_null(pc.list_value_length(batch["gone"]), 0).to_numpy())
            start, count = (batch["gone"].flatten().field(i).to_numpy() for i in range(2))
            begin = np.cumsum(sizes) - sizes
            edge = np.zeros(len(words) + 1, np.int64)
            np.add.at(edge, begin[row] + start, 1)
            np.add.at(edge, begin[row] + start + count + length - 1, -1)
            gone, owner = np.cumsum(edge)[:-1] > 0, np.repeat(np.arange(batch.num_rows), sizes)
            new = np.r_[True, (owner[1:] != owner[:-1]) | (gone[1:] != gone[:-1])][:len(gone)]
            first = np.flatnonzero(new)
            long = np.diff(np.r_[first, len(gone)])[gone[first]]
            first = first[gone[first]]
            parts = [pa.array(first - begin[owner[first]], pa.int32()), pa.array(long, pa.int32())]
            listed = lambda its, values: pa.ListArray.from_arrays(
                pa.array(np.r_[0, np.cumsum(np.bincount(its, minlength=batch.num_rows))], pa.int32()), values)
            yield pa.record_batch({"doc_id": batch["doc_id"], "n_words": pa.array(sizes, pa.int64()),
                                   "repeats": listed(owner[first], pa.StructArray.from_arrays(parts, names=["start", "length"])),
                                   "kept": pc.binary_join(listed(owner[~gone], words.filter(pa.array(~gone))), " ")})

    path = new_work_dir(spark, "passages")
    with_id.mapInArrow(find, "doc_id long, text_key long, start int, count int, seed long, context long").write.parquet(f"{path}/seeds")
    found = spark.read.parquet(f"{path}/seeds")
    common = found.groupBy("seed").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"),
                                       (F.min("context") < F.max("context")).alias("varied")).where("least < most")
    back(found, common.select("seed", "varied"), "seed").write.parquet(f"{path}/shared")
    shared = spark.read.parquet(f"{path}/shared")
    first = shared.groupBy("seed", "context").agg(F.min("doc_id").alias("first_id"))
    held = back(shared, first, "context", "seed")
    later = held.where("doc_id > first_id")
    contexts = held.where("varied and doc_id = first_id").groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("start", "count", "seed")).alias("contexts"))
    with_id.join(contexts, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "contexts").mapInArrow(
        extend, "doc_id long, text_key long, start int, seed long, passage long").write.parquet(f"{path}/extended")
    extended = spark.read.parquet(f"{path}/extended")
    owners = extended.groupBy("passage", "seed").agg(F.min("doc_id").alias("owner"), F.max("doc_id").alias("last")).where("owner < last")
    edges = back(extended, owners.drop("last"), "passage", "seed").where("doc_id > owner")
    gone = (later.select("doc_id", "text_key", "start", "count").union(edges.select("doc_id", "text_key", "start", F.lit(1)))
            .groupBy(F.col("doc_id").alias("its_id"), F.col("text_key").alias("its_key")).agg(F.collect_list(F.struct("start", "count")).alias("gone")))
    return rows.join(gone, (F.col("doc_id") == F.col("its_id")) & (F.col("text_key") == F.col("its_key")), "left").select("doc_id", "text", "gone").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, repeats array<struct<start: int, length: int>>, kept string")
