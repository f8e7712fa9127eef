"""Passages that repeat, byte for byte, what a document with a smaller id holds: found by suffix sorting, and removed."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.batches import bounded
from shelfcast.session import stored

PASSAGE = 50  # bytes
GRAM = 16  # bytes of an anchor
SORTED_BYTES = 8 << 20  # text that is suffix-sorted at once
ANCHOR_RUNS = SORTED_BYTES // (2 * PASSAGE - GRAM)  # of one anchor; their text is at most what is sorted at once
SENT_RUNS = 1 << 15  # runs whose text is put together at once


def eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte highest; zeros follow the end."""
    x = np.concatenate([data, np.zeros(PASSAGE + 14, np.uint8)]).astype(np.uint64)
    for n in (1, 2, 4):
        x = x[:-n] << np.uint64(8 * n) | x[n:]
    return x


def anchored(texts: pa.Array) -> tuple[np.ndarray, ...]:
    """Runs of passages by their anchor: (row, start in the text, number of passages, anchor), and the batch's bytes and row starts.

    A passage's anchor is, of the strings of GRAM bytes in it, the one with the smallest hash. So equal passages have equal
    anchors, wherever they stand, and neighbouring passages mostly share one.
    """
    blob = pc.cast(pc.fill_null(texts, ""), pa.binary()).to_pylist()
    data, sizes = np.frombuffer(b"".join(blob), np.uint8), np.fromiter(map(len, blob), np.int64, len(blob))
    begin = np.cumsum(sizes) - sizes
    words = eights(data)
    grams = (words[:len(data)] * np.uint64(0x9E3779B97F4A7C15) ^ words[8:len(data) + 8]) * np.uint64(0xBF58476D1CE4E5B9)
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0x94D049BB133111EB)
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(data)).astype(np.uint64)
    width, span = PASSAGE - GRAM + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]) if len(least) > span else least[:0], span * 2
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:]) if len(least) > width - span else least[:0]
    many = np.maximum(sizes - PASSAGE + 1, 0)
    row = np.repeat(np.arange(len(blob)), many)
    place = np.arange(len(row)) + np.repeat(begin - np.cumsum(many) + many, many)
    anchor = (least[place] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])][:len(row)])
    return row[first], place[first] - begin[row[first]], np.diff(np.r_[first, len(row)]), grams[anchor[first]].view(np.int64), data, begin


def single_passages(runs: tuple[np.ndarray, ...], large: np.ndarray, data: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, ...]:
    """runs (row, start, number of passages, anchor) with the large ones cut into their passages.

    The anchor of such a passage is mixed with all of its bytes: equal passages still have equal anchors, others don't.
    """
    times = np.where(large, runs[2], 1)
    row, start, count, anchor, large = (np.repeat(x, times) for x in (*runs, large))
    start = start + np.arange(len(row)) - np.repeat(np.cumsum(times) - times, times)
    words, at, mixed = eights(data), (begin[row] + start)[large], anchor[large].view(np.uint64)
    for place in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
        mixed = (mixed ^ words[at + place]) * np.uint64(0xBF58476D1CE4E5B9)
        mixed ^= mixed >> np.uint64(29)
    anchor[large] = mixed.view(np.int64)
    return row, start, np.where(large, 1, count), anchor


def suffix_order(words: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """places in the order of the suffixes there, as far as PASSAGE bytes decide it, and which of them differ from the one before.

    Only suffixes that hold a passage are asked for. Those that tie are sorted on by their next four bytes.
    """
    order = places[np.argsort(words[places])]
    key = words[order]
    new = np.r_[True, key[1:] != key[:-1]][:len(order)]
    for at in (*range(8, PASSAGE - 4, 4), PASSAGE - 4):
        tied = np.flatnonzero(~new | ~np.r_[new[1:], True])
        if not len(tied):
            break
        key = np.cumsum(new[tied]).astype(np.uint64) << np.uint64(32) | words[order[tied] + at] >> np.uint64(32)
        within = np.argsort(key)
        order[tied], key = order[tied[within]], key[within]
        new[tied] = np.r_[True, key[1:] != key[:-1]]
    return order, new


def first_owners(contexts: list[bytes], owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each passage of each context in turn, the smallest owner of a context that holds the same passage; and the passages of each."""
    sizes = np.fromiter(map(len, contexts), np.int64, len(contexts))
    count = sizes - PASSAGE + 1
    its = np.repeat(np.arange(len(contexts)), count)
    passage = np.arange(len(its))
    shift = np.cumsum(sizes) - sizes - np.cumsum(count) + count
    order, new = suffix_order(eights(np.frombuffer(b"".join(contexts), np.uint8)), passage + shift[its])
    starts = np.flatnonzero(new)
    its_context = np.repeat(np.arange(len(contexts)), sizes)[order]
    found = np.empty(len(its), owners.dtype)
    found[order - shift[its_context]] = np.repeat(np.minimum.reduceat(owners[its_context], starts), np.diff(np.r_[starts, len(order)]))
    return found, count


def unpacked(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """start, number of passages and mark of runs that are sent as one number each: start * 128 + number * 2 + mark."""
    return spans >> 7, spans >> 1 & 63, (spans & 1).astype(bool)


def context_hashes(data: np.ndarray, at: np.ndarray, count: np.ndarray) -> np.ndarray:
    """64-bit hash of all bytes of the `count` passages from each place on: of the first and the last one, which hold them all."""
    words = eights(data)
    words = (words ^ words >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(29)
    mixed = count.astype(np.uint64)
    for first in (at, at + count - 1):
        for place in (*range(0, PASSAGE - 8, 8), PASSAGE - 8):
            mixed = (mixed ^ words[first + place]) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def remove_repeats(docs: DataFrame, anchor_runs: int = ANCHOR_RUNS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans, kept (binary): every text less the passages that an earlier document holds.

    A byte goes if a string of PASSAGE bytes over it also starts in a document with a smaller doc_id (a whole number), as
    the documents are, not as they become. A null text counts as empty. Rows of one doc_id don't take from each other, and
    equal rows are treated alike. Rows with a null id stay whole and take nothing from others.

    Passages are grouped by anchor. Anchors of a single document need no more. Neighbouring passages with one anchor are
    compared as a whole first: where an earlier document has the same ones, all of them go. Only where documents differ
    around an anchor, the text of the first document with each variant is taken, and those of an anchor are suffix-sorted together.
    Anchors with more than anchor_runs variants are split by the bytes of each passage, so that no task holds all the text around one.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # neither key is ever null, so that both joins below read the same shuffled texts
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), "text_key": F.hash("text", F.isnull("doc_id"))})

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            row, start, count, anchor, data, begin = anchored(batch["text"])
            bucket = (anchor.view(np.uint64) >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16 if buckets < 1 << 16 else np.uint32), kind="stable")
            first = np.flatnonzero(np.diff(bucket[order], prepend=buckets))
            ends, its = pa.array(np.r_[first, len(order)], pa.int32()), pa.array(row[order])
            parts = {"ids": batch["id"].take(its), "text_keys": batch["text_key"].take(its), "starts": pa.array(start[order], pa.int32()),
                     "counts": pa.array(count[order], pa.int8()), "anchors": pa.array(anchor.astype(np.int32)[order]),
                     "contexts": pa.array(context_hashes(data, begin[row] + start, count)[order])}
            yield pa.record_batch({"bucket": pa.array(bucket[order][first], pa.int32())} | {k: pa.ListArray.from_arrays(ends, x) for k, x in parts.items()})

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            blob = pc.cast(batch["text"], pa.binary()).to_pylist()
            data, sizes = np.frombuffer(b"".join(blob), np.uint8), np.fromiter(map(len, blob), np.int64, len(blob))
            begin = np.cumsum(sizes) - sizes
            row = np.repeat(np.arange(batch.num_rows), pc.list_value_length(batch["open"]).to_numpy())
            start, count, large = unpacked(batch["open"].flatten().to_numpy())
            row, start, count, anchor = single_passages((row, start, count, batch["anchors"].flatten().to_numpy()), large, data, begin)
            for first in range(0, len(row), SENT_RUNS):
                part = slice(first, first + SENT_RUNS)
                size, at, its = count[part] + PASSAGE - 1, (begin[row] + start)[part], pa.array(row[part])
                flat = data[np.repeat(at - np.cumsum(size) + size, size) + np.arange(size.sum())]
                text = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.py_buffer(flat)])
                yield pa.record_batch({"id": batch["id"].take(its), "text_key": batch["text_key"].take(its),
                                       "start": pa.array(start[part], pa.int32()), "anchor": anchor[part], "context": text})

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:  # sorted by anchor; a block ends where an anchor does
            held, size = [*held, batch], size + batch["context"].nbytes
            if size >= SORTED_BYTES:
                table = pa.Table.from_batches(held).combine_chunks()
                cut = int(np.searchsorted(table["anchor"].to_numpy(), table["anchor"][-1].as_py()))
                if cut:
                    yield sort(table.slice(0, cut))
                    held = table.slice(cut).combine_chunks().to_batches()
                    size = sum(b["context"].nbytes for b in held)
        if held:
            yield sort(pa.Table.from_batches(held))

    def sort(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        ids = table["id"].to_numpy()
        owner, sizes = first_owners(table["context"].to_pylist(), ids)
        its = np.repeat(np.arange(len(ids)), sizes)
        gone = np.flatnonzero(owner < ids[its])
        first = np.flatnonzero(np.r_[True, (np.diff(gone) != 1) | (np.diff(its[gone]) != 0)][:len(gone)])
        count, gone = np.diff(np.r_[first, len(gone)]), gone[first]
        start = table["start"].to_numpy()[its[gone]] + gone - (np.cumsum(sizes) - sizes)[its[gone]]
        keys = table.select(["id", "text_key"]).take(pa.array(its[gone])).combine_chunks()
        return pa.record_batch({"id": pa.array(keys["id"].to_numpy()), "text_key": pa.array(keys["text_key"].to_numpy()),
                                "span": pa.array(start.astype(np.int64) * 128 + count * 2)})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            out = []
            for text, *found in zip(batch["text"].to_pylist(), batch["gone"], batch["edges"]):
                data = np.frombuffer(text.encode(), np.uint8)
                edge = np.zeros(len(data) + 1, np.int64)
                for spans in (x.values for x in found if x.is_valid):
                    start, count, _ = unpacked(spans.to_numpy())
                    np.add.at(edge, start, 1)
                    np.add.at(edge, start + count + PASSAGE - 1, -1)
                removed = np.cumsum(edge)[:-1] > 0
                out.append((len(data), int(removed.sum()), int((removed & ~np.r_[False, removed[:-1]]).sum()) if len(data) else 0, data[~removed].tobytes()))
            sizes, removed, spans, kept = zip(*out)
            yield pa.record_batch([batch["doc_id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                                  names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    # Anchors are sent as arrays, one for each bucket and batch of texts, which takes half the room of single rows.
    packed = rows.where("doc_id is not null").mapInArrow(anchors, "bucket int, ids array<long>, text_keys array<int>, starts array<int>, "
                                                         "counts array<tinyint>, anchors array<int>, contexts array<long>").repartitionById(buckets, "bucket")
    found = packed.select("bucket", F.inline(F.arrays_zip("ids", "text_keys", "starts", "counts", "anchors", "contexts")).alias(
        "id", "text_key", "start", "count", "anchor", "context"))
    same, alike = Window.partitionBy("anchor", "bucket", "context"), Window.partitionBy("anchor", "bucket")
    found = found.withColumn("first_id", F.min("id").over(same)).withColumns({
        "is_varied": F.min("context").over(alike) < F.max("context").over(alike), "is_shared": F.min("id").over(alike) < F.max("id").over(alike),
        "is_large": F.count_if(F.col("id") == F.col("first_id")).over(alike) > anchor_runs}).where("is_shared and (is_varied or id > first_id)")
    span = F.col("start").cast("long") * 128 + F.col("count").cast("int") * 2
    is_first = F.col("id") == F.col("first_id")
    shared = stored(found.groupBy("id", "text_key").agg(
        F.collect_list(F.when(~is_first, span)).alias("gone"), F.collect_list(F.when(is_first, span + F.col("is_large").cast("int"))).alias("open"),
        F.collect_list(F.when(is_first, F.shiftleft(F.col("bucket").cast("long"), 32) + F.col("anchor"))).alias("anchors")))
    around = rows.join(shared.where(F.size("open") > 0).select("id", "text_key", "open", "anchors"), ["id", "text_key"]).select(
        "doc_id", "text", "id", "text_key", "open", "anchors").mapInArrow(contexts, "id long, text_key int, start int, anchor long, context binary")
    edges = around.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(repeated, "id long, text_key int, span long")
    edges = edges.groupBy("id", "text_key").agg(F.collect_list("span").alias("edges"))
    return rows.join(shared.select("id", "text_key", "gone"), ["id", "text_key"], "left").join(edges, ["id", "text_key"], "left").select(
        "doc_id", "text", "gone", "edges").mapInArrow(
        cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary")
