"""A Merkle manifest of a data set: one root digest, and for every row the proof that it belongs to it.

The rows of a group, in key order, are the leaves of a tree in which every 16
consecutive nodes become one; the groups' roots are the leaves of one more tree.
A superblock is what lies below one node three levels up.  Superblocks are
first reduced to their top nodes, of which there are 4096 times fewer, and the
same is done with those until each tree has one.  Then a superblock's leaves
and the outer nodes on its way to the root are cogrouped, and one function call
per superblock reduces it, completes the proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharedcare.operators.ranking import rank_within_groups
from sharedcare.session import join_group_values, stored_table

#: Nodes that become one, and levels within a superblock.
FAN, LEVELS = 16, 3


def row_digest(*columns: Column) -> Column:
    """SHA-256 (lowercase hex) of a row's values, each with its length in bytes so that no two rows read the same."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def digest_of(nodes: str) -> str:
    return sha256(nodes.encode()).hexdigest()


def reduced(nodes: list[str], size: int, most: int) -> list[list[str]]:
    """A superblock's nodes and the up to ``most`` levels above them, in a tree that has ``size`` such nodes."""
    levels = [nodes]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([digest_of("".join(below[i : i + FAN])) for i in range(0, len(below), FAN)])
        size = -(-size // FAN)
    return levels


def folded(node: str, places: list[int], siblings: list[str]) -> str:
    """The root that follows from a node and its proof: on each level its place and its siblings, joined."""
    for place, others in zip(places, siblings, strict=True):
        at = place * len(node)
        node = digest_of(others[:at] + node + others[at:])
    return node



def _superblock_tops(nodes: DataFrame) -> DataFrame:
    """Each superblock's top node; ``place`` and ``size`` count superblocks."""
    most = LEVELS

    def top(block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        last = block.iloc[:1][["tree", "superblock"]].rename(columns={"superblock": "place"})
        return last.assign(node=reduced(block.sort_values("place")["node"].tolist(), size, most)[-1][0], size=-(-size // FAN**most))

    tree = nodes.schema["tree"].dataType.simpleString()
    blocks = nodes.select("tree", "place", "node", "size", F.floor(F.col("place") / FAN**LEVELS).alias("superblock"))
    return stored_table(blocks.groupBy("tree", "superblock").applyInPandas(top, f"tree {tree}, place long, node string, size long"), "superblock-tops")


def _outer_nodes(nodes: DataFrame) -> DataFrame:
    """For every superblock of ``nodes`` the way from its top node to the root of its tree."""
    tops = _superblock_tops(nodes)
    if tops.where("size > 1").isEmpty():
        none = lambda kind: F.array().cast(f"array<{kind}>")
        return tops.select("tree", "place", F.col("node").alias("subroot"), F.col("node").alias("root"), none("int").alias("places"), none("string").alias("siblings"))
    return with_proofs(tops, _outer_nodes(tops)).select("tree", "place", "subroot", "root", "places", "siblings")


def with_proofs(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """``nodes`` with ``subroot``, ``root``, the proof (``places``, ``siblings``) and ``folded_root``.

    ``folded_root`` follows from the node in ``presented``, if there is one, and the proof.
    """
    most = LEVELS

    def finish(block: pd.DataFrame, way: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place", ignore_index=True)
        up = way.iloc[0]
        levels = reduced(block["node"].tolist(), int(block["size"].iloc[0]), most)[:-1]
        others = [[("".join(run[:i] + run[i + 1 :])) for s in range(0, len(level), FAN) for run in [level[s : s + FAN]] for i in range(len(run))] for level in levels]
        outer_places, outer_siblings = list(up["places"]), list(up["siblings"])
        places = [[i // FAN**k % FAN for k in range(len(levels))] + outer_places for i in range(len(block))]
        siblings = [[level[i // FAN**k] for k, level in enumerate(others)] + outer_siblings for i in range(len(block))]
        presented = block["presented" if "presented" in block else "node"]
        return block.drop(columns="superblock").assign(
            subroot=up["subroot"], root=up["root"], places=places, siblings=siblings,
            folded_root=[folded(*x) for x in zip(presented, places, siblings, strict=True)],
        )

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
    added = "subroot string, root string, places array<int>, siblings array<string>, folded_root string"
    blocks = nodes.withColumn("superblock", F.floor(F.col("place") / FAN**LEVELS))
    return blocks.groupBy("tree", "superblock").cogroup(outer.groupBy("tree", "place")).applyInPandas(finish, f"{columns}, {added}")


def merkle_manifest(rows: DataFrame, leaf: Column, presented: Column | None = None, key: str = "doc_id", group: str = "source") -> DataFrame:
    """``key``, ``leaf``, ``subroot``, ``root``, ``places``, ``siblings``, ``folded_root`` and ``verified`` of every row.

    ``leaf`` is the digest of a row (see ``row_digest``) and ``presented`` that of
    a copy to check against the manifest, by default the row itself.  The leaves
    of a ``group`` follow the key, null first and equal keys by digest; a null
    group is a group like any other and comes first.  ``folded_root`` follows
    from the presented digest and the proof, and ``verified`` says whether it is
    the root.  Repeated rows are leaves each.  An empty table has no root.
    """
    leaves = rows.select(F.struct(F.col(group).alias("group")).alias("tree"), F.col(key).alias("key"), leaf.alias("node"), (leaf if presented is None else presented).alias("presented"))
    order = [F.col("key").asc_nulls_first(), F.col("node"), F.col("presented")]
    leaves = _numbered(leaves, order, "manifest-leaves")
    outer = stored_table(_outer_nodes(leaves), "superblock-proofs")
    subroots = outer.where("place = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("of"), F.col("subroot").alias("node"))
    subroots = _numbered(subroots, [F.col("of")], "manifest-groups")
    last = with_proofs(subroots, _outer_nodes(subroots)).select(
        F.col("of").alias("tree"), F.col("root").alias("whole"), F.col("places").alias("_places"), F.col("siblings").alias("_siblings")
    )
    outer = join_group_values(outer, last, "tree").select(
        "tree", "place", "subroot", F.col("whole").alias("root"), F.concat("places", "_places").alias("places"), F.concat("siblings", "_siblings").alias("siblings")
    )
    return with_proofs(leaves, outer).select(
        F.col("key").alias(key), F.col("node").alias("leaf"), "subroot", "root", "places", "siblings", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def _numbered(nodes: DataFrame, order: list[Column], purpose: str) -> DataFrame:
    """``nodes`` with their ``place`` in their tree, from 0, and the ``size`` of the tree."""
    placed = rank_within_groups(nodes, ("tree",), order, rank="place", purpose=purpose, rank_type="long")
    placed = stored_table(placed.withColumn("place", F.col("place") - 1), purpose)
    return stored_table(join_group_values(placed, placed.groupBy("tree").agg(F.count("*").alias("size")), "tree"), purpose)
