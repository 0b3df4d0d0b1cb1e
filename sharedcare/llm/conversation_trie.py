"""The prefix trie of a chat log, built from its deepest nodes upwards.

Conversations that begin alike share nodes.  The trie is peeled: from the
greatest depth on, conversations that end there join the nodes that survive
from below, nodes with the same turns become one, and their last turn is
stripped so that they meet again one step higher.  Each step adds up what lies
below a node, so every node is found and summed up in the same pass.

Conversations that share a beginning with few others are peeled in one task,
many beginnings at a time.  Beginnings that a crowd shares are few and lie at
the top; they are peeled by Spark jobs, one per depth.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sharedcare.session import stored_table

#: Different conversations that may continue a beginning for it to be peeled in one task.
CROWD = 2_000
#: Turns that a task peels at once; a larger beginning is peeled alone.
TURNS_AT_ONCE = 200_000

_NODE = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: hashes of the turns so far (``a``, ``b``) and of those before (``pa``, ``pb``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = turns.where(F.col("conv_id").isNotNull()).select(
        "conv_id", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = said.withColumns({"depth": F.row_number().over(order), "last": F.lead("x").over(order).isNull()})
    # 128 bits, so that different beginnings do not meet by chance.
    placed = placed.withColumns({"x": F.xxhash64("depth", "x", "y"), "y": F.xxhash64("y", "x", "depth")})
    placed = placed.withColumns({"a": F.bit_xor("x").over(so_far), "b": F.bit_xor("y").over(so_far)})
    before = {"pa": F.col("a").bitwiseXOR(F.col("x")), "pb": F.col("b").bitwiseXOR(F.col("y"))}
    return placed.withColumns(before).select("conv_id", "depth", "last", "words", "a", "b", "pa", "pb")


def _endings(members: DataFrame) -> DataFrame:
    """Conversations with the same turns as one row: smallest ``conv_id``, ``copies`` and the digest of all their ids.

    The digest of a list has to be made in order, so ids of one ending stream through one task.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, copies, digest = None, None, 0, None
        for batch in batches:
            a, b, ids = (batch.column(i).to_numpy() for i in range(3))
            cuts = [0, *(np.flatnonzero((a[1:] != a[:-1]) | (b[1:] != b[:-1])) + 1).tolist(), len(a)] if len(a) else [0]
            out = []
            for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
                joined = ",".join(map(str, ids[start:stop].tolist()))
                if key == (a[start], b[start]):
                    digest.update(f",{joined}".encode())
                    copies += stop - start
                    continue
                if key:
                    out.append((*key, first, copies, digest.hexdigest()))
                key, first, copies, digest = (a[start], b[start]), ids[start], stop - start, sha256(joined.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)
        if key:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*key, first, copies, digest.hexdigest())], names)

    names = ["a", "b", "conv_id", "copies", "ends_sha256"]
    in_order = members.select("a", "b", F.col("conv_id").cast("long")).repartition("a", "b").sortWithinPartitions("a", "b", "conv_id")
    return in_order.mapInArrow(digests, "a long, b long, conv_id long, copies long, ends_sha256 string")


def whole_groups(batches: Iterator[pa.RecordBatch], by: str, rows: int) -> Iterator[pa.Table]:
    """Sorted rows in tables of about ``rows`` that hold every value of ``by`` wholly."""
    held: list[pa.RecordBatch] = []
    n, enough = 0, rows
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= enough:
            table = pa.Table.from_batches(held)
            values = table[by].to_numpy()
            cut = int(np.searchsorted(values, values[-1]))
            if cut:
                yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), n - cut
            enough = max(rows, 2 * n)
    if n:
        yield pa.Table.from_batches(held)


def peel(rows: pa.Table) -> pa.Table:
    """The nodes of whole beginnings, from rows of ``prefixes`` with ``copies``, ``ends_sha256``, ``top`` and ``above``."""
    conv, depth, last, words, a, b, pa_, pb, copies, top, above = (
        rows[c].to_numpy() for c in ("conv_id", "depth", "last", "words", "a", "b", "pa", "pb", "copies", "top", "above")
    )
    order = np.lexsort((conv, depth))
    sorted_depth = depth[order]
    none = np.zeros(0, dtype=np.int64)
    # What survives from below: its stripped turns, and per node members, smallest member, leaves, saved words and number.
    below = {k: none for k in ("a", "b", "n", "conv", "leaves", "saved", "node")}
    found: list[dict[str, np.ndarray]] = []
    parents: list[np.ndarray] = []
    numbered = 0
    for d in range(int(depth.max()), int(depth.min()) - 1, -1):
        here = order[np.searchsorted(sorted_depth, d) : np.searchsorted(sorted_depth, d, side="right")]
        ended = here[last[here]]
        keys = np.column_stack([np.concatenate([a[ended], below["a"]]), np.concatenate([b[ended], below["b"]])])
        _, first, node = np.unique(keys, axis=0, return_index=True, return_inverse=True)
        node = node.reshape(-1)

        def total(of_ended: np.ndarray, of_below: np.ndarray) -> np.ndarray:
            out = np.zeros(len(first), dtype=np.int64)
            np.add.at(out, node, np.concatenate([of_ended, of_below]))
            return out

        zeros = np.zeros(len(ended), dtype=np.int64)
        n, children = total(copies[ended], below["n"]), total(zeros, np.ones(len(below["n"]), dtype=np.int64))
        smallest = np.full(len(first), np.iinfo(np.int64).max)
        np.minimum.at(smallest, node, np.concatenate([conv[ended], below["conv"]]))
        ending = np.full(len(first), -1)
        ending[node[: len(ended)]] = ended
        # The smallest member's own row knows the last turn.
        row = here[np.searchsorted(conv[here], smallest)]
        leaves = np.maximum(total(zeros, below["leaves"]), 1)
        saved = total(zeros, below["saved"]) + (n - 1) * words[row]
        parents.append(np.stack([below["node"], smallest[node[len(ended) :]]]))
        number = numbered + np.arange(len(first))
        numbered += len(first)
        found.append({"conv_id": smallest, "depth": depth[row], "parent_conv_id": above[row], "n_convs": n, "n_children": children,
                      "n_leaves": leaves, "saved_tokens": saved, "ending": ending, "top": top[row], "pa": pa_[row], "pb": pb[row]})
        on = ~top[row]
        below = {"a": pa_[row][on], "b": pb[row][on], "n": n[on], "conv": smallest[on], "leaves": leaves[on], "saved": saved[on], "node": number[on]}
    nodes = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
    child, parent = np.concatenate(parents, axis=1)
    nodes["parent_conv_id"][child] = parent
    ending = nodes.pop("ending")
    digests = rows["ends_sha256"].combine_chunks().take(pa.array(ending, mask=ending < 0))
    return pa.table({**nodes, "ends_sha256": digests})


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, crowd: int = CROWD) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (depth 0) on.

    ``turns`` has an integer ``conv_id``, and ``turn``, ``role`` and ``text``;
    other columns are ignored.  ``conversations`` may name more ``conv_id``, for
    those without a turn.  Columns of a node:

    * ``conv_id``: its smallest member, a member being a conversation that starts so; ``depth``; ``parent_conv_id``
    * ``n_convs``, ``n_children``, ``n_leaves``: members, next nodes, and nodes without a next one at or below it
    * ``saved_tokens``: words that need not be stored or read again if each node is kept once, at or below it
    * ``ends_sha256``: digest of the ids, ascending, of the members that end there

    Turns follow their number, null first; turns with the same number follow a
    hash of what is said, and repeated rows are turns each.  A null role or text
    is empty.  Rows without ``conv_id`` are left out.  Without any conversation
    there is no node.
    """
    steps = stored_table(prefixes(turns.select(F.col("conv_id").cast("long"), "turn", "role", "text")), "conversation-prefixes")
    ends = steps.where("last").select("a", "b", "conv_id")
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
        nothing = F.lit(0).cast("long")
        ends = ends.unionByName(named.join(ends, "conv_id", "left_anti").select(nothing.alias("a"), nothing.alias("b"), "conv_id"))
    endings = stored_table(_endings(ends), "conversation-endings")
    turnless = F.when((F.col("a") == 0) & (F.col("b") == 0), F.col("ends_sha256"))
    root = endings.agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.max(turnless).alias("ends")).first()

    different = stored_table(steps.join(endings.select("conv_id", "copies", "ends_sha256"), "conv_id"), "different-conversations")
    shared = different.groupBy("a", "b").agg(
        F.count("*").alias("continued"), F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n_convs"), F.max(F.when(F.col("last"), F.col("ends_sha256"))).alias("ends_sha256"),
        *(F.first(c).alias(c) for c in ("depth", "words", "pa", "pb")),
    )
    crowded = stored_table(shared.where(F.col("continued") > crowd).drop("continued"), "crowded-beginnings")

    # Every conversation is cut after its last crowded beginning.
    whole = Window.partitionBy("conv_id")
    flagged = different.join(crowded.select("a", "b", F.col("conv_id").alias("leader")), ["a", "b"], "left")
    cut = F.max(F.when(F.col("leader").isNotNull(), F.struct("depth", "leader"))).over(whole)
    apart = flagged.withColumn("cut", cut).where("leader is null").withColumns({
        "top": F.col("depth") == F.coalesce("cut.depth", F.lit(0)) + 1, "above": F.coalesce("cut.leader", F.lit(root["conv_id"]).cast("long")),
    })
    apart = apart.withColumn("beginning", F.max(F.when(F.col("top"), F.col("a"))).over(whole)).drop("cut", "leader")

    def peel_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "beginning", TURNS_AT_ONCE):
            yield from peel(rows).select(columns).to_batches()

    node = _NODE
    columns = [*(c.split()[0] for c in node.split(", ")), "pa", "pb", "top"]
    apart = apart.repartition("beginning").sortWithinPartitions("beginning")
    nodes = stored_table(apart.mapInArrow(peel_all, f"{node}, pa long, pb long, top boolean"), "conversation-nodes")

    stripped = lambda level: level.select(F.col("pa").alias("a"), F.col("pb").alias("b"), "depth", "n_leaves", "saved_tokens")
    sums = [F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("below")]
    tops, peeled, survivors = stripped(nodes.where("top")), [nodes], None
    leaders = crowded.select(F.col("a").alias("pa"), F.col("b").alias("pb"), F.col("conv_id").alias("parent_conv_id"))
    crowded = crowded.join(leaders, ["pa", "pb"], "left").fillna({"parent_conv_id": root["conv_id"] or 0})
    for depth in range(crowded.agg(F.max("depth")).first()[0] or 0, -1, -1):
        alive = tops.where(F.col("depth") == depth + 1)
        alive = alive if survivors is None else alive.unionByName(survivors)
        if depth:
            level = crowded.where(F.col("depth") == depth).join(alive.groupBy("a", "b").agg(*sums), ["a", "b"], "left")
        else:
            known = {"conv_id": root["conv_id"], "depth": 0, "parent_conv_id": None, "n_convs": root["n_convs"], "words": 0, "ends_sha256": root["ends"]}
            kinds = {"depth": "int", "ends_sha256": "string"}
            level = alive.agg(*sums).select("*", *(F.lit(v).cast(kinds.get(c, "long")).alias(c) for c, v in known.items())).where("n_convs > 0")
        level = level.withColumns({
            "n_children": F.coalesce("n_children", F.lit(0)), "n_leaves": F.greatest("n_leaves", F.lit(1)),
            "saved_tokens": F.coalesce("below", F.lit(0)) + (F.col("n_convs") - 1) * F.col("words"),
        })
        level = stored_table(level, "crowded-nodes")
        peeled.append(level)
        survivors = stripped(level) if depth else None
    out = [c.split()[0] for c in node.split(", ")]
    together = peeled[0].select(out)
    for level in peeled[1:]:
        together = together.unionByName(level.select(out))
    return together.withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
