"""Conversations that start alike, as a trie of their turns.

A node is a sequence of turns that at least one conversation starts with.  Packing each node's last turn once
instead of once a conversation saves work in training; the trie says how much, and where conversations part.

Each conversation becomes a row of turn columns, and one ROLLUP over these columns aggregates all its prefixes.
A conversation with more turns than columns goes on in further rows (blocks).  A block is keyed by the node that
the block before it ends at, so blocks of any depth are rolled up in the same pass.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import materialize

TURNS = 8
"""Turn columns in a block."""

_IDS_TOGETHER = 1 << 16
_HEAVY_SHARE = 1000

_COLUMNS = [f"t{i}" for i in range(TURNS)]
_ROOT = "named_struct('x', 0L, 'y', 0L)"

PREFIXES_SQL = f"""
SELECT block, start, {", ".join(_COLUMNS)}, {TURNS} - bit_count(grouping_id()) AS level,
       min(conv_id) AS conv_id, count(*) AS n_convs, max(n_turns) AS longest, sum(leaves) AS leaves, sum(saved) AS saved
FROM {{blocks}}
GROUP BY block, start, ROLLUP ({", ".join(_COLUMNS)})
HAVING level = size(array_compact(array({", ".join(_COLUMNS)}))) AND (level > 0 OR block = 0)
"""
"""All prefixes that end within a block.  A level beyond a conversation's last turn is no prefix, and level 0 of a later block is the last of the one before."""


def _join(node: str, *steps: Column) -> Column:
    """The node reached from (or left by) some steps; a step may be NULL."""
    axes = {axis: F.col(node)[axis] for axis in ("x", "y")}
    for step in steps:
        axes = {axis: value.bitwiseXOR(F.coalesce(step[axis], F.lit(0))) for axis, value in axes.items()}
    return F.struct(*[value.alias(axis) for axis, value in axes.items()])


def conversation_blocks(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for every ``TURNS`` turns of a conversation: ``block``, ``start`` (the node it continues), turn columns and ``n_turns`` in all.

    A turn column holds the 128-bit fingerprint of a turn at its place, and the turn's size.  A node is named by the exclusive
    or of its turns' fingerprints, which a running aggregate gives without holding a conversation in memory.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", content.alias("content"), F.octet_length(text).cast("long").alias("size"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "content")
    placed = rows.withColumn("place", F.row_number().over(order) - 1)
    marked = placed.withColumn("x", F.xxhash64("place", "content")).withColumn("y", F.xxhash64("content", "place"))
    running = order.rowsBetween(Window.unboundedPreceding, -1)
    before = F.struct(*[F.coalesce(F.bit_xor(axis).over(running), F.lit(0).cast("long")).alias(axis) for axis in ("x", "y")])
    linked = marked.select(
        "conv_id",
        F.expr(f"place div {TURNS}").alias("block"),
        (F.col("place") % TURNS).alias("slot"),
        F.struct("x", "y", "size").alias("step"),
        before.alias("before"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"),
    )
    columns = [F.max(F.when(F.col("slot") == i, F.col("step"))).alias(name) for i, name in enumerate(_COLUMNS)]
    start = F.max(F.when(F.col("slot") == 0, F.col("before"))).alias("start")
    blocks = linked.groupBy("conv_id", "block").agg(start, *columns, F.max("n_turns").alias("n_turns"))
    if conversations is None:
        return blocks
    silent = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct().join(turns.select("conv_id"), "conv_id", "left_anti")
    nothing = [F.lit(None).cast(blocks.schema[name].dataType).alias(name) for name in _COLUMNS]
    return blocks.unionByName(silent.select("conv_id", F.lit(0).cast("long").alias("block"), F.expr(_ROOT).alias("start"), *nothing, F.lit(0).cast("long").alias("n_turns")))


def _end() -> Column:
    """The node that a block's turns lead to."""
    return _join("start", *map(F.col, _COLUMNS))


def _prefixes(blocks: DataFrame) -> DataFrame:
    """Nodes with their members rolled up; ``above`` is the parent's name."""
    found = blocks.sparkSession.sql(PREFIXES_SQL, blocks=blocks)
    last = F.coalesce(*map(F.col, reversed(_COLUMNS)))
    named = found.withColumn("node", _end()).withColumn("depth", F.col("block") * TURNS + F.col("level"))
    own = F.when(F.col("depth") > 0, (F.col("n_convs") - 1) * last["size"]).otherwise(0)
    return named.select(
        "node",
        F.when(F.col("depth") > 0, _join("node", last)).alias("above"),
        "depth",
        "conv_id",
        "n_convs",
        (F.col("longest") == F.col("depth")).cast("long").alias("own_leaf"),
        own.alias("own_saved"),
        "leaves",
        "saved",
    )


def _with_parents(branches: DataFrame, parents: DataFrame, nodes: int) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of over a thousandth of all nodes, of which there are under a thousand, are sent to their children instead."""
    parents = parents.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"), "parts")
    heavy = F.broadcast(parents.where(F.col("parts") * _HEAVY_SHARE > nodes).drop("parts"))
    light = parents.where(F.col("parts") * _HEAVY_SHARE <= nodes).drop("parts")
    return branches.join(heavy, "above").unionByName(branches.join(heavy, "above", "left_anti").join(light, "above"))


def prefix_trie(blocks: DataFrame) -> DataFrame:
    """The nodes of the trie over :func:`conversation_blocks`, including the textless root at depth 0.

    A node is named ``node`` and has its ``depth``; ``conv_id``, its smallest member; ``parent_conv_id``, that of its parent; ``n_convs``,
    members, repeated conversations counted each; ``n_children``; ``n_leaves``, nodes without children in its subtree; and ``saved_bytes``:
    what packing every node of its subtree once saves.  Without conversations there are no nodes.

    Of the conversations through a node, the smallest owns it.  All that another member owns lies below the node, so the sum over a subtree is the sum of
    what its members own, less what the owner has above it: two values per conversation, whatever the shape of the trie.
    """
    none = F.lit(0).cast("long")
    owned = _prefixes(blocks.withColumns({"leaves": none, "saved": none})).groupBy("conv_id").agg(F.sum("own_leaf").alias("leaves"), F.sum("own_saved").alias("saved"))
    weighed = blocks.join(owned, "conv_id", "left").fillna(0, ["leaves", "saved"])
    path = Window.partitionBy("conv_id").orderBy("depth")
    higher = path.rowsBetween(Window.unboundedPreceding, -1)
    nodes = materialize(
        _prefixes(weighed).select(
            "node",
            "above",
            "depth",
            "conv_id",
            "n_convs",
            (F.col("leaves") - F.coalesce(F.sum("own_leaf").over(higher), none)).alias("n_leaves"),
            (F.col("saved") - F.coalesce(F.sum("own_saved").over(higher), none)).alias("saved_bytes"),
            F.lag("depth").over(path).isNull().alias("branch"),
            F.lead("depth").over(path).isNotNull().cast("long").alias("goes_on"),
        )
    )
    branches = nodes.where("branch AND depth > 0")
    parts = branches.groupBy(F.col("above").alias("node")).agg(F.count(F.lit(1)).alias("parts"))
    nodes = nodes.join(parts, "node", "left").fillna(0, ["parts"])
    branches = nodes.where("branch AND depth > 0")
    linked = nodes.where("NOT branch").withColumn("parent_conv_id", F.col("conv_id"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast(nodes.schema["conv_id"].dataType))
    every = root.unionByName(linked).unionByName(_with_parents(branches, nodes.where("parts > 0"), nodes.count()))
    return every.select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", (F.col("parts") + F.col("goes_on")).alias("n_children"), "n_leaves", "saved_bytes"
    )


def endings(blocks: DataFrame) -> DataFrame:
    """The ``node`` that each conversation ends at, as (node, conv_id)."""
    last = blocks.where(f"n_turns <= (block + 1) * {TURNS}")
    return last.select(_end().alias("node"), "conv_id")


def ending_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids, joined by commas, of the conversations that end at each node.

    A third of all conversations may be the same.  Ids are joined in bounded pieces before they
    are brought together, and a task then streams through a node's pieces.
    """
    pieces = ends.groupBy("node", F.floor(F.col("conv_id") / _IDS_TOGETHER).alias("piece")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    in_order = pieces.select("node.x", "node.y", "piece", "ids").repartition("x", "y").sortWithinPartitions("x", "y", "piece")
    digests = in_order.select("x", "y", "ids").mapInArrow(_digest, "x long, y long, ends_sha256 string")
    return digests.select(F.struct("x", "y").alias("node"), "ends_sha256")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    node, state = None, hashlib.sha256()
    for batch in batches:
        done: list[tuple[int, int, str]] = []
        for x, y, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (x, y) == node:
                state.update(b",")
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (x, y), hashlib.sha256()
            state.update(ids.encode())
        yield _digest_rows(done)
    if node:
        yield _digest_rows([(*node, state.hexdigest())])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    x, y, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest, pa.string())], ["x", "y", "ends_sha256"])


def trie_summary(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix trie of ``turns`` with a digest of the conversations that end there.

    ``turns`` has a row per turn: ``conv_id`` (a whole number), ``turn`` (its order, NULL first), ``role`` and ``text``.  A NULL role or text is empty,
    equal turn numbers get an order that only their content decides, repeated rows are turns of their own, and rows without an id belong to no conversation.
    ``conversations`` names those that may have no turns; they end at the root.
    """
    blocks = materialize(conversation_blocks(turns.select("conv_id", "turn", "role", "text"), conversations))
    nodes = prefix_trie(blocks).join(ending_digests(endings(blocks)), "node", "left")
    return nodes.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
