"""The tree of common beginnings of conversations: which share their first turns, and what storing those once would save."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.session import new_work_dir

BRANCH = 1_000  # conversations of a branch that one task holds
TOP_NODES = 1_000_000  # nodes above the branches at most; they are broadcast
BLOCK = 1 << 17  # nodes of whole branches that a task rolls up at once

_NODE = "high long, low long, up_high long, up_low long, depth int, conv_id long, n_convs long"
_ROLLED = _NODE + ", parent_conv_id long, n_children long, n_leaves long, saved_tokens long"


def preorder(parent: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's place when every node is followed by its whole subtree, and the subtree's size. Tops have parent -1."""
    by_depth = np.argsort(depth, kind="stable")
    levels = np.split(by_depth, np.flatnonzero(np.diff(depth[by_depth])) + 1) if len(depth) else []
    size = np.ones(len(parent), np.int64)
    for level in reversed(levels):
        inner = level[parent[level] >= 0]
        np.add.at(size, parent[inner], size[inner])
    place = np.zeros(len(parent), np.int64)
    tops = np.flatnonzero(parent < 0)
    place[tops] = np.cumsum(size[tops]) - size[tops]
    for level in levels:
        level = level[parent[level] >= 0]
        level = level[np.argsort(parent[level], kind="stable")]
        if len(level):
            before = np.cumsum(size[level]) - size[level]
            first = np.r_[True, np.diff(parent[level]) != 0]
            place[level] = place[parent[level]] + 1 + before - np.repeat(before[first], np.diff(np.r_[np.flatnonzero(first), len(level)]))
    return place, size


def subtree_totals(parent: np.ndarray, depth: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of weights (a row per node) over each node's subtree, by centroid decomposition of the forest.

    Each round takes from every component its centroid, the lowest node over at least half of it, adds the total of the
    component's part below to all nodes from there up to the component's top, and splits the component there. No part
    has more than half of the nodes, so n nodes need about log2 n rounds, however deep the trees are.
    """
    place, size = preorder(parent, depth)
    node = np.argsort(place)
    up, end, weights = parent[node], (place + size)[node], weights[node]
    up = np.where(up < 0, -1, place[up])
    size, totals = size[node], np.zeros_like(weights)
    # A component is named after its top's place. In this order a subtree is a range, and a top stands first.
    component = np.maximum.accumulate(np.where(up < 0, np.arange(len(up)), 0)) if len(up) else up
    live, centroid = np.arange(len(up)), np.zeros(len(up), np.int64)
    while len(live):
        heavy = live[2 * size[live] >= size[component[live]]]  # a path down from each top; of repeated indexes the last one stays
        centroid[component[heavy]] = heavy
        tops = live[component[live] == live]
        middle = centroid[tops]
        its = centroid[component[live]]
        below = live[(live >= its) & (live < end[its])]
        part = np.zeros_like(totals)
        np.add.at(part, component[below], weights[below])
        at, top, total, gone = middle, tops, part[tops], size[middle].copy()
        while len(at):
            totals[at] += total
            size[at] -= gone
            on = at != top
            at, top, total, gone = up[at[on]], top[on], total[on], gone[on]
        is_middle = np.zeros(len(up) + 1, bool)
        is_middle[middle] = True
        inner = below[~is_middle[below]]
        inner = inner[np.argsort(component[inner], kind="stable")]
        child = np.maximum.accumulate(np.where(is_middle[up[inner]], np.arange(len(inner)), 0))
        component[inner] = inner[child]  # the centroid's children are the new tops
        live = live[~is_middle[live]]
    return totals[place]


def whole_groups(batches: Iterator[pa.RecordBatch], columns: list[str], rows: float) -> Iterator[pa.Table]:
    """Sorted batches as tables of about `rows` rows that end where the columns change."""
    held, size = [], 0
    for batch in batches:
        held, size = [*held, batch], size + batch.num_rows
        if size >= rows:
            table = pa.Table.from_batches(held).combine_chunks()
            same = np.logical_and.reduce([table[c].to_numpy() == table[c][-1].as_py() for c in columns])
            cut = int(np.argmax(same))
            if cut:
                yield table.slice(0, cut).combine_chunks()
            held, size = table.slice(cut).combine_chunks().to_batches(), size - cut
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def keys(table: pa.Table, high: str, low: str) -> pa.Array:
    both = np.stack([table[high].to_numpy(), table[low].to_numpy()], axis=1)
    return pa.Array.from_buffers(pa.binary(16), len(both), [None, pa.py_buffer(np.ascontiguousarray(both))])


def rolled_up(table: pa.Table) -> pa.RecordBatch:
    """Nodes of whole subtrees with their children counted and leaves and savings summed up; see _ROLLED.

    own_children, own_leaves and own_saved are what each node brings along itself.
    """
    parent = pc.fill_null(pc.index_in(keys(table, "up_high", "up_low"), value_set=keys(table, "high", "low")), -1).to_numpy().astype(np.int64)
    depth = table["depth"].to_numpy()
    parent[depth == 0] = -1
    inner = np.flatnonzero(parent >= 0)
    children = table["own_children"].to_numpy() + np.bincount(parent[inner], minlength=len(parent))
    weights = np.stack([table["own_leaves"].to_numpy() + (children == 0), table["own_saved"].to_numpy()], axis=1)
    totals = subtree_totals(parent, depth, weights)
    known = pa.array(parent, mask=parent < 0)
    out = {c.split()[0]: table[c.split()[0]].combine_chunks() for c in _NODE.split(", ")}
    out |= {"parent_conv_id": out["conv_id"].take(known), "n_children": pa.array(children), "n_leaves": pa.array(totals[:, 0]), "saved_tokens": pa.array(totals[:, 1])}
    return pa.RecordBatch.from_pydict(out)


def prefix_nodes(turns: DataFrame, ids: DataFrame | None = None, branch: int = BRANCH) -> DataFrame:
    """One row for each distinct beginning of the conversations in turns (conv_id, turn, role, text), the empty one included.

    conv_id is the smallest id of a conversation that begins so, depth the number of turns, parent_conv_id the id of the
    beginning that is one turn shorter (null at depth 0), n_convs how many conversations begin so, n_children how many
    beginnings are one turn longer, n_leaves how many below (or here) are continued by none, saved_tokens the bytes of
    text that storing each shared turn once would save from here on, and ends_sha256 the SHA-256 of the ids, in order and
    joined by commas, of the conversations that end here.

    Turns are ordered by turn (nulls first), then role and text; a null role or text counts as empty. ids (conv_id) adds
    conversations without turns. Rows with a null conv_id are left out; ids are whole numbers.

    A beginning is known by a 128-bit hash of its turns. Branches of at most `branch` conversations are rolled up in
    one task each, many branches at a time. What lies above them, a bounded number of nodes, is rolled up last, from the
    branches' totals. So a first turn that most conversations share is split among many tasks.
    """
    path = new_work_dir(turns.sparkSession, "prefix_tree")
    turns = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ids = (turns if ids is None else turns.select("conv_id").union(ids.select(F.col("conv_id").cast("long")))).select("conv_id").where("conv_id is not null").distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashed = turns.select("conv_id", "turn", "role", "text", F.row_number().over(order).alias("depth"), F.lead(F.lit(False), 1, True).over(order).alias("is_last"))
    own = [F.xxhash64(F.lit(i), "depth", "role", "text") for i in (1, 2)]
    hashed = hashed.withColumns({"own_high": own[0], "own_low": own[1]}).withColumns(
        {"high": F.bit_xor("own_high").over(running), "low": F.bit_xor("own_low").over(running)})
    hashed.select("conv_id", "depth", "is_last", "high", "low", F.col("high").bitwiseXOR(F.col("own_high")).alias("up_high"),
                  F.col("low").bitwiseXOR(F.col("own_low")).alias("up_low"), F.octet_length("text").alias("bytes")).write.parquet(f"{path}/turns")
    hashed = turns.sparkSession.read.parquet(f"{path}/turns")
    branch = max(branch, hashed.count() // TOP_NODES)

    one = [F.any_value(c).alias(c) for c in ("up_high", "up_low", "depth", "bytes")]
    facts = [*one, F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    saved = ((F.col("n_convs") - 1) * F.col("bytes")).alias("own_saved")
    node = [c.split()[0] for c in _NODE.split(", ")]
    shared = hashed.groupBy("high", "low").agg(*facts).where(F.col("n_convs") > branch).select(*node, saved).checkpoint()

    is_shared = shared.select("high", "low", F.lit(True).alias("is_shared"))
    path_down = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    first = F.first(F.when(F.col("is_shared").isNull(), F.struct("high", "low")), ignorenulls=True).over(path_down)
    below = hashed.join(F.broadcast(is_shared), ["high", "low"], "left").withColumn("branch", first).where("is_shared is null")
    below = below.select("*", F.col("branch.high").alias("branch_high"), F.col("branch.low").alias("branch_low")).repartition("branch_high", "branch_low")
    nothing = [F.lit(0).cast("long").alias(c) for c in ("own_children", "own_leaves")]
    below = below.groupBy("branch_high", "branch_low", "high", "low").agg(*facts).select("branch_high", "branch_low", *node, saved, *nothing)

    def roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["branch_high", "branch_low"], BLOCK):
            yield rolled_up(table)

    def roll_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(rolled_up, whole_groups(batches, [], float("inf")))

    below.sortWithinPartitions("branch_high", "branch_low").mapInArrow(roll, _ROLLED).write.parquet(f"{path}/branches")
    below = turns.sparkSession.read.parquet(f"{path}/branches")
    root = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*(F.lit(0).cast("long").alias(c) for c in node[:4]), F.lit(0).alias("depth"), "conv_id", "n_convs", F.lit(0).cast("long").alias("own_saved"))
    joined = below.where("parent_conv_id is null").groupBy(F.col("up_high").alias("high"), F.col("up_low").alias("low")).agg(
        F.count("*").alias("own_children"), F.sum("n_leaves").alias("own_leaves"), F.sum("saved_tokens").alias("branches_saved"))
    top = shared.union(root).join(joined, ["high", "low"], "left").na.fill(0, ["own_children", "own_leaves", "branches_saved"])
    top = top.select(*node, (F.col("own_saved") + F.col("branches_saved")).alias("own_saved"), "own_children", "own_leaves")
    top = top.repartition(1).mapInArrow(roll_all, _ROLLED).checkpoint()
    parents = top.select(F.col("high").alias("up_high"), F.col("low").alias("up_low"), F.col("conv_id").alias("top_conv_id"))
    below = below.join(F.broadcast(parents), ["up_high", "up_low"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))

    with_turns = hashed.where("is_last").select("high", "low", "conv_id")
    no_turns = ids.join(with_turns, "conv_id", "left_anti").select(F.lit(0).cast("long"), F.lit(0).cast("long"), "conv_id")
    ends = with_turns.union(no_turns).repartition("high", "low").sortWithinPartitions("high", "low", "conv_id").mapInArrow(
        end_digests, "high long, low long, ends_sha256 string")
    columns = ["high", "low", "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    nodes = below.select(*columns).union(top.select(*columns)).join(ends, ["high", "low"], "left").drop("high", "low")
    return nodes.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))


def end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each key's ids, which arrive in order; only one digest is held, however many ids it covers."""
    key, digest = None, None
    for batch in batches:
        done = []
        for high, low, conv_id in zip(*(batch[c].to_pylist() for c in ("high", "low", "conv_id"))):
            if (high, low) == key:
                digest.update(b",%d" % conv_id)
                continue
            if key:
                done.append((*key, digest.hexdigest()))
            key, digest = (high, low), hashlib.sha256(b"%d" % conv_id)
        yield digests(done)
    if key:
        yield digests([(*key, digest.hexdigest())])


def digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
