"""Exact nearest vectors by integer inner product, with MaxScore pruning."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors of one shard, and queries of one block: what a task holds at once.
SHARD_ROWS, BLOCK_ROWS = 8192, 1024
STEP = 8  # terms read between two looks at the bounds


def search_shard(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(row of the query, ids, scores) of the k best vectors of a shard for each query; ties go to smaller ids.

    Each component is a term whose postings are its values in the shard. Its bound is the most that it can add to any
    vector's score. A query's terms are read from the largest bound down. The first ones are essential: they are summed
    for all vectors, until the bounds of the rest, the non-essential terms, can't lift every vector above the k-th best
    score found so far. From then on only vectors that still can reach that score are probed.
    """
    posts = np.ascontiguousarray(vectors.T)
    most, least = posts.max(1), posts.min(1)
    for row, query in enumerate(queries):
        bounds = np.maximum(query * most, query * least)
        order = np.argsort(-bounds, kind="stable")
        rest = np.r_[np.cumsum(bounds[order][::-1])[::-1], 0]  # what the terms from here on add at most
        alive = np.flatnonzero(ids != own[row])
        sums, threshold = np.zeros(len(alive), vectors.dtype), -np.inf
        for at in range(0, len(order), STEP):
            terms = order[at:at + STEP]
            if len(alive) > len(ids) // 4:
                sums = sums + (query[terms] @ posts[terms])[alive]
            else:
                sums = sums + vectors[alive[:, None], terms] @ query[terms]
            if len(alive) > k:
                leading = alive[np.argpartition(-sums, k - 1)[:k]]
                threshold = max(threshold, (vectors[leading] @ query).min())  # the k-th best score is no lower
                kept = sums + rest[min(at + STEP, len(order))] >= threshold
                alive, sums = alive[kept], sums[kept]
        chosen = np.lexsort((ids[alive], -sums))[:k]
        yield row, ids[alive[chosen]], sums[chosen]


def packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """name (a number for each pack), ids and values: about size rows of (vec_id, values) packed into arrays by a hash of the id."""
    packs = -(-rows.count() // size)
    return (rows.groupBy((F.pmod(F.xxhash64("vec_id"), F.lit(max(packs, 1)))).alias(name))
            .agg(F.collect_list(F.struct("vec_id", "values")).alias("rows")))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id, score of each query's k highest inner products with the other vectors.

    vectors and queries have vec_id and values (array<double> of whole numbers). A query meets every vector but those of
    its own id; ties go to the smaller id. Rows with a null id or a null, NaN or infinite component take no part; a
    missing component counts as 0. Fewer than k vectors give fewer rows. Repeated rows of queries are searched once,
    repeated vectors each count. Scores are exact below 2^53, the whole numbers that a double holds.

    Queries are packed into blocks, vectors into shards; each pair of a block and a shard is searched by itself, and
    the best of each shard are merged.
    """
    sound = F.col("vec_id").isNotNull() & F.col("values").isNotNull() & ~F.exists(
        "values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    shards = packed(vectors.select("vec_id", "values").where(sound), SHARD_ROWS, "shard")
    blocks = packed(queries.select("vec_id", "values").where(sound).dropDuplicates(["vec_id"]), BLOCK_ROWS, "block").checkpoint()
    spread = shards.select("shard", F.col("rows").alias("vectors"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(blocks.count(), 1) - 1).cast("long"))).alias("block"))

    def matrix(rows: pa.StructArray, width: int) -> np.ndarray:
        lists, out = rows.field("values"), np.zeros((len(rows), width))
        lengths = lists.value_lengths().to_numpy()
        out[np.repeat(np.arange(len(rows)), lengths), np.concatenate([np.arange(n) for n in lengths] or [[]]).astype(int)] = lists.flatten().to_numpy()
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found, asked = batch["vectors"][i].values, batch["queries"][i].values
                width = max(rows.field("values").value_lengths().to_numpy().max() for rows in (found, asked))
                own = asked.field("vec_id").to_numpy()
                hits = list(search_shard(matrix(asked, width), matrix(found, width), found.field("vec_id").to_numpy(), own, k))
                yield pa.record_batch({
                    "query_id": np.repeat(own, [len(ids) for _, ids, _ in hits]),
                    "vec_id": np.concatenate([ids for _, ids, _ in hits]),
                    "score": np.concatenate([scores for _, _, scores in hits]).astype(np.int64)})

    best = spread.join(blocks.withColumnRenamed("rows", "queries"), "block").select("vectors", "queries").mapInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
