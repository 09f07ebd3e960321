"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node is a distinct sequence of first turns; the root has none. Conversations
are cut into blocks of a fixed number of turns and grouped by all turns up to
each block's end, one block after the other. Inside a block that has no
siblings every turn has the members of the whole block. Only where siblings
diverge are single turns grouped too, and there one conversation stands for all
that share its block. An opening that most conversations share is counted
before rows are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from heatwatch.llm.common import text_or_empty, written

# Turns of a block.
BLOCK_TURNS = 4

# Span of conversation ids that are joined to one text before they are hashed.
_ID_SPAN = 1 << 14

# What names a node: its depth, and 128 bits that stand for its turns.
_NODE = ["depth", "a", "b"]


def turn_paths(turns: DataFrame) -> DataFrame:
    """One row per turn with the node that it leads to.

    Columns: conv_id; depth, a, b (the node); up_a, up_b (the node before the
    turn); size (bytes of the text); before (bytes of all earlier texts); block;
    top_a, top_b (the node before the block); ends_block; ends_all. Turns are
    hashed with their place, so the exclusive or of the hashes stands for the
    sequence. Numbers are sorted here, not texts.
    """
    role, text = text_or_empty("role"), text_or_empty("text")
    hashed = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), text, role).alias("y"),
        F.octet_length(text).cast("long").alias("size"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "x", "y")
    own = (
        hashed.withColumn("depth", F.row_number().over(order).cast("long"))
        .withColumns({"own_a": F.xxhash64("depth", "x", "y"), "own_b": F.xxhash64("y", "x", "depth")})
        .withColumn("block", F.call_function("div", F.col("depth") - 1, F.lit(BLOCK_TURNS)))
    )
    along = Window.partitionBy("conv_id").orderBy("depth")
    upto = along.rowsBetween(Window.unboundedPreceding, 0)
    paths = own.select(
        "conv_id",
        "depth",
        F.bit_xor("own_a").over(upto).alias("a"),
        F.bit_xor("own_b").over(upto).alias("b"),
        "own_a",
        "own_b",
        "size",
        (F.sum("size").over(upto) - F.col("size")).alias("before"),
        "block",
        F.lead("depth").over(along).isNull().alias("ends_all"),
    ).withColumns({"up_a": F.col("a").bitwiseXOR(F.col("own_a")), "up_b": F.col("b").bitwiseXOR(F.col("own_b"))})
    in_block = Window.partitionBy("conv_id", "block").orderBy("depth")
    return paths.drop("own_a", "own_b").withColumns(
        {
            "top_a": F.first("up_a").over(in_block),
            "top_b": F.first("up_b").over(in_block),
            "ends_block": F.col("ends_all") | (F.col("depth") % BLOCK_TURNS == 0),
        }
    )


def _grouped_blocks(paths: DataFrame) -> DataFrame:
    """Distinct blocks: depth, a, b (the node at their end), block, conv_id (smallest member), n_convs, alone.

    ``alone`` is true if no other block follows the same turns.
    """
    blocks = (
        paths.where("ends_block")
        .groupBy(*_NODE, "block", "top_a", "top_b")
        .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"))
    )
    blocks = written(blocks, "trie-blocks")
    lone = blocks.groupBy("block", "top_a", "top_b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"))
    lone = lone.where("n = 1").select("conv_id", "block", F.lit(True).alias("found"))
    return blocks.join(lone, ["conv_id", "block"], "left").select(*_NODE, "block", "conv_id", "n_convs", F.col("found").isNotNull().alias("alone"))


def _refined(paths: DataFrame, blocks: DataFrame, *sums: str) -> DataFrame:
    """Every node below the root with the sums of ``sums`` over its members, from the sums of each distinct block."""
    own = ["up_a", "up_b", "size", "before"]
    turns = paths.select("conv_id", "block", *_NODE, *own).join(blocks.select("conv_id", "block", "alone", *sums), ["conv_id", "block"])
    split = turns.where("NOT alone").groupBy(*_NODE)
    split = split.agg(F.min("conv_id").alias("conv_id"), *[F.min(c).alias(c) for c in own], *[F.sum(c).alias(c) for c in sums])
    return turns.where("alone").select(*_NODE, "conv_id", *own, *sums).unionByName(split)


def conversation_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``turns`` (conv_id, turn, role, text), and the node where each conversation ends.

    Nodes have depth, a and b (their name), up_a and up_b (with depth - 1 their
    parent's), conv_id (the smallest member), n_convs (members), n_children,
    n_leaves (childless nodes in the subtree, itself included) and saved_bytes
    (bytes of text that the subtree stores once instead of once for each
    member). Ends have conv_id, depth, a and b.

    Turns are ordered by ``turn``, NULL first, and equal ones by their content's
    hash. NULL roles and texts are empty. Rows with a NULL conv_id belong to no
    conversation. ``conv_ids`` may name conversations without turns; they end
    at the root. Without any conversation there are no nodes.
    """
    paths = written(turn_paths(turns), "trie-turns")
    last = paths.where("ends_all").select("conv_id", *_NODE, (F.col("before") + F.col("size")).alias("total"))
    if conv_ids is not None:
        every = conv_ids.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id IS NOT NULL").distinct()
        empty = every.join(last.select("conv_id"), "conv_id", "left_anti")
        last = last.unionByName(empty.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in (*_NODE, "total")]))

    blocks = written(_grouped_blocks(paths), "trie-siblings")
    nodes = _refined(paths, blocks, "n_convs")
    children = nodes.groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count(F.lit(1)).alias("n_children")
    )
    nodes = written(nodes.join(children, _NODE, "left").fillna(0, ["n_children"]), "trie-nodes")

    # From some depth on, a conversation is the smallest member of all nodes on its path. What lies
    # above is stored already, under a smaller conversation.
    first = nodes.groupBy("conv_id").agg(F.min("before").alias("stored"), F.max((F.col("n_children") == 0).cast("long")).alias("leaf"))
    convs = last.join(first, "conv_id", "left").select(
        "conv_id", *_NODE, F.coalesce("stored", "total").alias("stored"), F.coalesce("leaf", F.lit(0)).alias("leaf")
    )
    convs = written(convs, "trie-conversations")
    sums = [F.sum("stored").alias("stored"), F.sum("leaf").alias("n_leaves")]
    by_block = paths.where("ends_block").select("conv_id", *_NODE).join(convs.select("conv_id", "stored", "leaf"), "conv_id")
    by_block = blocks.drop("n_convs").join(by_block.groupBy(*_NODE).agg(*sums), _NODE)
    over_members = _refined(paths, by_block, "stored", "n_leaves").select(*_NODE, "stored", "n_leaves")

    # All members but the smallest have the turns before the node stored elsewhere too; these bytes are not the subtree's.
    smallest = first.select("conv_id", F.col("stored").alias("own"))
    below = (
        nodes.join(over_members, _NODE)
        .join(smallest, "conv_id")
        .withColumn("saved_bytes", F.col("stored") - F.col("own") - (F.col("n_convs") - 1) * F.col("before"))
    )
    root = (
        convs.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *sums)
        .where("n_convs > 0")
        .crossJoin(nodes.where("depth = 1").agg(F.count(F.lit(1)).alias("n_children")))  # one row each
        .select(
            *[F.lit(0).cast("long").alias(c) for c in _NODE],
            *[F.lit(None).cast("long").alias(c) for c in ("up_a", "up_b")],
            "conv_id",
            "n_convs",
            "n_children",
            F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            F.col("stored").alias("saved_bytes"),
        )
    )
    return written(root.unionByName(below.select(root.columns)), "trie"), convs.select("conv_id", *_NODE)


def hashed_ends(ends: DataFrame) -> DataFrame:
    """For each node where conversations end: its name and ends_sha256, the digest of their ascending ids, comma-joined.

    Ids are joined in spans of bounded size, so a node where very many
    conversations end is never held whole.
    """
    span = F.call_function("div", F.col("conv_id"), F.lit(_ID_SPAN))
    joined = ends.groupBy(*_NODE, span.alias("span")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(rows: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*rows, strict=True)] if rows else [[], [], [], []]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [*_NODE, "ends_sha256"])

        node, digest = None, None
        for batch in batches:
            done = []
            for *here, ids in zip(*[batch[c].to_pylist() for c in (*_NODE, "ids")], strict=True):
                if here == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = here, hashlib.sha256(ids.encode())
            yield result(done)
        if node:
            yield result([(*node, digest.hexdigest())])

    return joined.repartition(*_NODE).sortWithinPartitions(*_NODE, "span").mapInArrow(digests, "depth LONG, a LONG, b LONG, ends_sha256 STRING")


def describe_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row per node with its parent, its members and a digest of those that end there.

    Nodes are named by their smallest member and depth. See ``conversation_trie``
    for the input and ``hashed_ends`` for the digest.
    """
    nodes, ends = conversation_trie(turns, conv_ids)
    digests = hashed_ends(ends)
    nothing = hashlib.sha256(b"").hexdigest()
    # Most nodes may share one parent; adaptive execution splits such a join.
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(digests, _NODE, "left")
        .join(parents, ["depth", "up_a", "up_b"], "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            F.col("saved_bytes").alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )
