"""A Merkle manifest of a data set, with a proof for every row.

Every row is a leaf: a digest of its values. The leaves of each source, in the order of
``doc_id``, are the lowest level of a tree; every :data:`ARITY` consecutive nodes (fewer at
the end) are hashed to one node above, until a single one remains, the source's subroot.
The subroots, in the order of their sources (NULL first), are the leaves of one more tree,
whose top is the root of the whole data set.

A row's proof is the siblings on its way to the root. Proofs are made for slices of
neighbouring leaves at once (an "octopus" multiproof): a slice finds out which nodes its
proofs need and cannot be derived from its own leaves, fetches each of these once, derives
the nodes that its proofs share, and writes the single proofs from them. So a slice fetches
a few nodes a level, however many leaves it has.

Digests are lower-case hexadecimal SHA-256 strings. A column that is NULL counts as ``-``;
other values are preceded by their length, so that no two rows look alike. Rows that repeat
a ``doc_id`` are leaves of their own, ordered by digest; rows without an id come first. An
empty table gives no rows. Other columns of the table play no part.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtext.workspace import materialize

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
#: Levels that are built in one step: a group holds ``ARITY ** LEVELS`` nodes.
LEVELS = 4
#: Neighbouring leaves whose proofs are made together.
SLICE_LEAVES = 8_000
#: The tree over the subroots; the trees of sources are numbered from 0.
TOP = -1

PROOF = "array<struct<left: string, right: string>>"


def leaf_digest(**values: Column) -> Column:
    """Digest of a row's values in the given order, each with its length in bytes."""
    texts = [v.cast("string") for v in values.values()]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, run: F.sha2(F.concat(run["left"], node, run["right"]), 256))


def proof_digests(proof: Column) -> Column:
    """All sibling digests of a proof in one string, from the leaf up and from left to right."""
    return F.array_join(F.transform(proof, lambda run: F.concat(run["left"], run["right"])), "")


def _numbered(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``place``: the number of each row from 0 in the given order.

    Rows are sorted over all tasks; the only thing that is gathered is the number of rows
    in each partition.
    """
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("at", F.monotonically_increasing_id()), name)
    part, inside = F.shiftright("at", 33), F.col("at").bitwiseAND(F.lit((1 << 33) - 1))
    before, total = [], 0
    for r in rows.groupBy(part.alias("part")).count().orderBy("part").collect():
        before.append((r["part"], total))
        total += r["count"]
    offsets = rows.sparkSession.createDataFrame(before, "part bigint, before bigint")
    placed = rows.withColumn("part", part).join(F.broadcast(offsets), "part")
    return placed.withColumn("place", F.col("before") + inside).drop("at", "part", "before")


def _height(leaves: Column) -> Column:
    """Levels above the leaves until one node remains."""
    powers = F.array(*[F.lit(ARITY**i).cast("bigint") for i in range(40)])
    return F.size(F.filter(powers, lambda p: p < leaves))


def _hashed_runs(below: Column) -> Column:
    """Digest of every run of consecutive nodes."""
    firsts = F.sequence(F.lit(1), F.size(below), F.lit(ARITY))
    return F.transform(firsts, lambda k: F.sha2(F.array_join(F.slice(below, k, ARITY), ""), 256))


def _placed(up: int) -> Column:
    """The nodes of a group that are ``up`` levels above its members, with their places in the tree."""
    level, first = F.col("level") + up, F.col("group") * ARITY ** (LEVELS - up)
    nodes = F.ceil(F.col("nodes") / ARITY**up)
    return F.transform(
        f"l{up}", lambda d, k: F.struct(level.alias("level"), (first + k).alias("pos"), d.alias("digest"), nodes.alias("nodes"))
    )


def _levels_above(nodes: DataFrame) -> DataFrame:
    """Nodes of the next :data:`LEVELS` levels above ``tree, level, pos, digest, nodes``.

    ``nodes`` is the number of nodes on a level of the tree. Groups are aligned, so a level
    inside one never needs a node of another.
    """
    width = ARITY**LEVELS
    groups = nodes.where("nodes > 1").groupBy("tree", "level", "nodes", F.floor(F.col("pos") / width).alias("group"))
    rows = groups.agg(F.sort_array(F.collect_list(F.struct("pos", "digest"))).alias("members"))
    rows = rows.withColumn("l0", F.col("members.digest"))
    for i in range(1, LEVELS + 1):
        rows = rows.withColumn(f"l{i}", _hashed_runs(F.col(f"l{i - 1}")))
    made = [_placed(i) for i in range(1, LEVELS + 1)]
    rows = rows.select("tree", (F.col("level") + _height(F.col("nodes"))).alias("top"), F.explode(F.concat(*made)).alias("node"))
    return rows.where("node.level <= top").select("tree", "node.*")


def _tree(leaves: DataFrame, most: int) -> DataFrame:
    """All nodes ``tree, level, pos, digest, nodes`` above and with the leaves ``tree, pos, digest, nodes``.

    ``most`` is the number of leaves of the largest tree.
    """
    newest = leaves.select("tree", F.lit(0).alias("level"), "pos", "digest", "nodes")
    every, level = newest, 0
    while most > 1:
        made = materialize(_levels_above(newest), "tree-levels")
        every, level, most = every.union(made), level + LEVELS, -(-most // ARITY**LEVELS)
        newest = made.where(F.col("level") == level)
    return every


def _paths(tree: np.ndarray, pos: np.ndarray, nodes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """For each level, the families that the proofs of the given leaves go through.

    A level has ``(tree, parent, nodes, family of each leaf's ancestor, place in it)``; leaves
    whose tree has ended get the family -1. ``nodes`` counts the level's nodes in the tree.
    """
    levels = []
    while (nodes > 1).any():
        open_ = np.flatnonzero(nodes > 1)
        keys, first, family = np.unique(np.stack([tree[open_], pos[open_] // ARITY]), axis=1, return_index=True, return_inverse=True)
        of, at = np.full(len(pos), -1), np.zeros(len(pos), np.int64)
        of[open_], at[open_] = family.ravel(), pos[open_] % ARITY
        levels.append((keys[0], keys[1], nodes[open_][first], of, at))
        pos, nodes = np.where(nodes > 1, pos // ARITY, pos), np.where(nodes > 1, -(-nodes // ARITY), nodes)
    return levels


def _slice_trees(leaves: pa.Table) -> tuple[list[tuple[np.ndarray, ...]], np.ndarray, list[tuple[np.ndarray, ...]]]:
    """Paths from a slice's leaves to their subroots, its trees, and paths from these to the root."""
    tree, pos, nodes, trees = (leaves.column(c).to_numpy() for c in ("tree", "pos", "nodes", "trees"))
    own = np.unique(tree)
    return _paths(tree, pos, nodes), own, _paths(np.full(len(own), TOP), own, np.full(len(own), trees[0]))


def _missing_nodes(leaves: pa.Table) -> pa.Table:
    """The nodes that the proofs of a slice need and that cannot be derived from its leaves."""
    lower, own, upper = _slice_trees(leaves)
    found: list[tuple[int, int, int]] = []
    known = set(zip(leaves.column("tree").to_pylist(), leaves.column("pos").to_pylist()))
    for levels, known in ((lower, known), (upper, {(TOP, int(t)) for t in own})):
        for level, (tree, parent, nodes, _, _) in enumerate(levels):
            families = list(zip(tree.tolist(), parent.tolist(), nodes.tolist()))
            for t, p, n in families:
                found += [(t, level, c) for c in range(ARITY * p, min(ARITY * p + ARITY, n)) if (t, c) not in known]
            known = {(t, p) for t, p, _ in families}
    columns = list(zip(*found)) or [(), (), ()]
    number = pa.array([leaves.column("slice")[0].as_py()] * len(found), pa.int64())
    return pa.table([number, *(pa.array(c, pa.int64()) for c in columns)], ["slice", "tree", "level", "pos"])


def _expand(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """Write each leaf's proof from the slice's own leaves and the nodes fetched for it."""
    lower, own, upper = _slice_trees(leaves)
    others = {k: d for *k, d in zip(*(fetched.column(c).to_pylist() for c in ("tree", "level", "pos", "digest"))) for k in [tuple(k)]}
    left: list[str] = []
    right: list[str] = []

    def climb(levels: list[tuple[np.ndarray, ...]], known: dict[tuple[int, int], str]) -> tuple[list[np.ndarray], dict[tuple[int, int], str]]:
        """Where each leaf's siblings are in ``left`` and ``right``, and the digests of the last nodes."""
        refs, tops = [], dict(known)
        for level, (tree, parent, nodes, of, at) in enumerate(levels):
            above, start = {}, len(left)
            for t, p, n in zip(tree.tolist(), parent.tolist(), nodes.tolist()):
                run = [known.get((t, c)) or others[t, level, c] for c in range(ARITY * p, min(ARITY * p + ARITY, n))]
                above[t, p] = hashlib.sha256("".join(run).encode()).hexdigest()
                for i in range(ARITY):
                    left.append("".join(run[:i]))
                    right.append("".join(run[i + 1 :]))
            refs.append(np.where(of < 0, -1, start + ARITY * of + at))
            tops.update(above)
            known = above
        return refs, tops

    keys = zip(leaves.column("tree").to_pylist(), leaves.column("pos").to_pylist())
    refs, tops = climb(lower, dict(zip(keys, leaves.column("digest").to_pylist())))
    subroots = {int(t): tops[int(t), 0] for t in own}
    top_refs, tops = climb(upper, {(TOP, t): d for t, d in subroots.items()})
    row = np.searchsorted(own, leaves.column("tree").to_numpy())
    steps = np.stack([*refs, *(r[row] for r in top_refs), np.full(len(row), -1)], axis=1)
    used = steps[steps >= 0]
    ends = np.append(0, np.cumsum((steps >= 0).sum(axis=1))).astype(np.int32)
    runs = pa.StructArray.from_arrays([pa.array(x, pa.string()).take(pa.array(used)) for x in (left, right)], ["left", "right"])
    subroot = pa.array([subroots[t] for t in leaves.column("tree").to_pylist()], pa.string())
    root = pa.array([tops[TOP, 0]] * len(row), pa.string())
    kept = leaves.select(["doc_id", "digest", "changed"]).rename_columns(["doc_id", "leaf", "changed"])
    for name, column in (("subroot", subroot), ("root", root), ("proof", pa.ListArray.from_arrays(ends, runs))):
        kept = kept.append_column(name, column)
    return kept


def dataset_proofs(docs: DataFrame, changed_text: Column | None = None, slice_leaves: int = SLICE_LEAVES) -> DataFrame:
    """``doc_id, leaf, changed, subroot, root, proof`` for every row of ``docs``.

    ``proof`` has the siblings before and after the row's own node on each level.
    ``changed`` is the digest that the row would have with ``changed_text`` as its text, to
    try whether the proof finds out.
    """
    values = {c: F.col(c) for c in LEAF_COLUMNS}
    changed = leaf_digest(**values | {"text": F.col("text") if changed_text is None else changed_text})
    leaves = docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), leaf_digest(**values).alias("digest"), changed.alias("changed"))
    leaves = _numbered(materialize(leaves, "leaf-digests"), ["source", "doc_id", "digest"], "ordered-leaves")
    sources = leaves.groupBy("source").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("nodes"))
    sources = materialize(_numbered(sources, ["source"], "ordered-sources").withColumnRenamed("place", "tree"), "sources")
    trees, most = sources.agg(F.count(F.lit(1)), F.max("nodes")).first()
    placed = leaves.alias("l").join(sources.alias("s"), F.col("l.source").eqNullSafe(F.col("s.source"))).select(
        F.floor(F.col("place") / slice_leaves).alias("slice"), "tree", (F.col("place") - F.col("first")).alias("pos"), "nodes",
        F.lit(trees).alias("trees"), "doc_id", "digest", "changed",
    )
    placed = materialize(placed, "placed-leaves")
    nodes = _tree(placed.select("tree", "pos", "digest", "nodes"), most or 0)
    subroots = nodes.where("nodes = 1").select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("pos"), "digest", F.lit(trees).alias("nodes"))
    every = nodes.union(_tree(subroots, trees)).select("tree", "level", "pos", "digest")
    missing = placed.select("slice", "tree", "pos", "nodes", "trees").groupBy("slice")
    missing = missing.applyInArrow(_missing_nodes, "slice bigint, tree bigint, level bigint, pos bigint")
    fetched = missing.join(every, ["tree", "level", "pos"])
    fetched = materialize(fetched.select("slice", "tree", "level", "pos", "digest"), "fetched-nodes")
    schema = f"doc_id bigint, leaf string, changed string, subroot string, root string, proof {PROOF}"
    return placed.groupBy("slice").cogroup(fetched.groupBy("slice")).applyInArrow(_expand, schema)
