"""What conversations share: a trie of their common openings, with totals for each node's subtree.

A node is a distinct sequence of first turns. It is named by its depth and two 64-bit sums of hashes
of its turns with their places, which a window adds up along each conversation.

Subtree totals are rolled up in bands of ``BAND`` levels. A node adds its own values to its ancestors
within its band only. The totals of band roots are then completed by the same rollup on the trie of
band roots, whose depth is ``BAND`` times less, and each is added to the ancestors in the band above.
So a row is repeated at most ``BAND`` times in a round, and the rounds grow with the logarithm of the depth.

Conversations are put in order by windows, which stream and spill; the conversations that end at a
node are hashed while they stream by. No group is held in memory.

Defined results for odd rows: null roles and texts are empty; turns under one number are ordered by role
and text, those without a number come first; repeated turns count as turns; rows with a null
conversation id take no part; a conversation without turns is a member of the root alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rightsflow.sources.staging import stage

BAND = 16
NODE = "struct<depth:long,one:decimal(38,0),two:decimal(38,0)>"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text``: the turns of each conversation, numbered from 1."""
    rows = turns.where("conv_id is not null").select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    return rows.withColumn("place", F.row_number().over(order)).drop("turn")


def paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, node, parent, chars, is_end``: the nodes that each conversation passes, from the root."""
    hashed = [F.xxhash64(F.lit(seed), "place", "role", "text").cast("decimal(38,0)").alias(name) for seed, name in ((1, "one"), (2, "two"))]
    zero = F.lit(0).cast("decimal(38,0)")
    roots = conversations.where("conv_id is not null").select("conv_id").distinct().select("conv_id", F.lit(0).alias("place"), zero.alias("one"), zero.alias("two"), F.lit(0).alias("chars"))
    steps = roots.union(turns.select("conv_id", "place", *hashed, F.length("text").alias("chars")))
    so_far = Window.partitionBy("conv_id").orderBy("place")
    node = F.struct(F.col("place").cast("long").alias("depth"), *[F.sum(c).over(so_far).alias(c) for c in ("one", "two")]).cast(NODE)
    return steps.withColumn("node", node).select("conv_id", "node", F.lag("node").over(so_far).alias("parent"), F.col("chars").cast("long"),
                                                 F.lead("place").over(so_far).isNull().alias("is_end"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the hash of the ascending ids of conversations that end there, joined by commas."""

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, sha = None, None
        for batch in batches:
            done = []
            for key, ids in batch.groupby("name", sort=False)["conv_id"]:
                text = ",".join(map(str, ids)).encode()
                if key == name:
                    sha.update(b"," + text)
                    continue
                if name is not None:
                    done.append((name, sha.hexdigest()))
                name, sha = key, hashlib.sha256(text)
            yield pd.DataFrame(done, columns=["name", "ends_sha256"])
        if name is not None:
            yield pd.DataFrame([(name, sha.hexdigest())], columns=["name", "ends_sha256"])

    rows = ends.select(node_name("node").alias("name"), "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return rows.mapInPandas(digest, "name string, ends_sha256 string")


def node_name(node: str) -> Column:
    return F.concat_ws(":", *[F.col(f"{node}.{part}").cast("string") for part in ("depth", "one", "two")])


def subtree_sums(steps: DataFrame, values: DataFrame, names: list[str], step: int = 1, band: int = BAND) -> DataFrame:
    """``node`` and the sums of ``names`` over each node's subtree.

    ``steps`` holds the nodes that each conversation passes, ``values`` one row for each node. Both have only
    the depths that are multiples of ``step``.
    """
    before = Window.partitionBy("conv_id").orderBy("node.depth").rowsBetween(-band, -1)
    level = F.col("node.depth") / step
    is_root = level % band == 0
    above = steps.withColumn("above", F.collect_list("node").over(before)).withColumn(
        "above", F.when(is_root, F.col("above")).otherwise(F.slice("above", -(level % band).cast("int"), (level % band).cast("int"))))
    # The way from the root is a node's own, so any conversation that passes it tells it.
    linked = stage(values.join(above.groupBy("node").agg(F.first("above").alias("above")), "node"), "trie_band")
    sums = [F.sum(n).alias(n) for n in names]
    within = linked.where(~is_root).select(F.explode("above").alias("node"), *names).union(linked.select("node", *names)).groupBy("node").agg(*sums)
    if linked.where(is_root & (level > 0)).isEmpty():
        return within
    within = stage(within, "trie_band_sums")
    complete = subtree_sums(steps.where(is_root), within.where(is_root), names, step * band, band)
    below = complete.join(linked.where(is_root).select("node", "above"), "node").select(F.explode("above").alias("node"), *names)
    return within.union(below).groupBy("node").agg(*sums)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """One row for each distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, place, role, text`` (see ``in_order``); ``conversations`` may name more ``conv_id``
    without turns. A node's ``conv_id`` is the smallest of its ``n_convs`` members; ``saved_tokens`` counts the
    characters that its subtree would not repeat if shared turns were stored once.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    steps = stage(paths(turns, ids), "trie_paths")
    nodes = steps.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("parent").alias("parent"), F.first("chars").alias("chars"))
    nodes = stage(nodes, "trie_nodes")
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(children, "node", "left").fillna(0, ["n_children"])
    values = nodes.select("node", F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    sums = subtree_sums(steps.select("conv_id", "node"), values, ["n_leaves", "saved_tokens"], band=band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums, "node").join(parents, "parent", "left").withColumn("name", node_name("node"))
            .join(digest_ends(steps.where("is_end")), "name", "left")
            .select("conv_id", "node.depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
