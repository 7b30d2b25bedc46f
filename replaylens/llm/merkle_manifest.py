"""A Merkle tree over a dataset, with a proof for every row.

Each row's digest is a leaf. The leaves of one tree stand in key order; every
``FANOUT`` neighbours become one node until a single one remains. The roots of
all trees are the leaves of a tree of their own, whose root stands for the
dataset. A row's proof holds what stands beside its ancestors on each level, so
one row can be checked against the root without the others.

How the work is spread: ``BLOCK`` leaves in a row form an aligned block, whose
subtree is computed in one place. Blocks then exchange roots as in a
butterfly network. In each round every block meets one block from each
neighbouring subtree, learns their roots and hashes the common ancestor itself. After
the last round each block knows all its upper siblings and the root, so nothing
has to be passed down again.

Only built-in functions run on the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replaylens.session import materialize

FANOUT, LEVELS = 8, 3
BLOCK = FANOUT ** LEVELS

_PROOF = "array<struct<before: string, after: string>>"


def digest(*columns: str | Column) -> Column:
    """SHA-256 over values with their lengths, so that no two rows of different values are hashed alike."""
    def framed(c: str | Column) -> Column:
        text = (F.col(f"`{c}`") if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[framed(c) for c in columns]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with a proof; it equals the manifest's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda h, p: F.sha2(F.concat(p["before"], h, p["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda p: F.concat(p["before"], p["after"])), ""), 256)


def _positions(leaves: DataFrame) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree by key from 0 on, and ``n``, the tree's leaves.

    Rows are sorted across partitions; a row's place is its place in its partition
    plus what earlier partitions hold of its tree.
    """
    tasks = int(leaves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["tree", "key", "leaf"]
    row = F.monotonically_increasing_id()
    placed = materialize(leaves.repartitionByRange(tasks, *order).sortWithinPartitions(*order).select(
        "*", F.shiftright(row, 33).alias("part"), row.alias("row")), "leaves")
    # At most one row for each partition and each tree.
    held = placed.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("held"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    held = held.select(F.col("tree").alias("of"), F.col("part").alias("in"), (F.coalesce(F.sum("held").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                       F.sum("held").over(Window.partitionBy("tree")).alias("n"))
    return placed.join(held, placed["tree"].eqNullSafe(held["of"]) & (placed["part"] == held["in"])).select(
        "tree", "leaf", "item", (F.col("row") + F.col("shift")).alias("at"), "n")


def _parents(nodes: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")),
                       lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, FANOUT), ""), 256))


def _beside(nodes: Column, at: Column) -> Column:
    """What stands before and after a node in its run."""
    place = at % FANOUT
    return F.struct(F.array_join(F.slice(nodes, at - place + 1, place), "").alias("before"),
                    F.array_join(F.slice(nodes, at + 2, FANOUT - 1 - place), "").alias("after"))


def _blocks(placed: DataFrame) -> DataFrame:
    """(tree, n, block, levels, items): the nodes of each block's subtree by level, its root last."""
    blocks = placed.groupBy("tree", "n", F.floor(F.col("at") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "leaf", "item"))).alias("items"))
    blocks = blocks.withColumn("level0", F.col("items.leaf"))
    for k in range(LEVELS):  # a tree that has come down to one node stays as it is
        blocks = blocks.withColumn(f"level{k + 1}", F.when(F.col("n") > FANOUT ** k, _parents(F.col(f"level{k}"))).otherwise(F.col(f"level{k}")))
    return blocks.select("tree", "n", "block", F.array(*[f"level{k}" for k in range(LEVELS + 1)]).alias("levels"), F.col("items.item").alias("items"))


def _exchange(tops: DataFrame, width: int) -> DataFrame:
    """One round: subtrees of ``width`` blocks each learn the roots beside theirs and hash the next ancestor.

    A block meets those at its own place in the neighbouring subtrees. The last
    subtree of a tree may have fewer blocks, which then stand in for the missing places.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    node, place = F.floor(F.col("block") / width), F.col("block") % width
    held = F.least(F.lit(width), blocks - node * width)
    meets = tops.select("*", node.alias("node"), F.explode(F.sequence(place, F.lit(width - 1).cast("long"), held)).alias("place"))
    met = F.array_sort(F.collect_list(F.struct("node", "root")).over(Window.partitionBy("tree", F.floor(F.col("node") / FANOUT), "place")))
    own = meets.withColumn("met", met).where(F.col("place") == F.col("block") % width).withColumn("met", F.col("met.root"))
    grows = blocks > width
    return own.select(
        "tree", "n", "block", F.when(grows, F.sha2(F.array_join("met", ""), 256)).otherwise(F.col("root")).alias("root"),
        F.when(grows, F.concat("proof", F.array(_beside(F.col("met"), (F.col("node") % FANOUT).cast("int"))))).otherwise(F.col("proof")).alias("proof"))


def _grow(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The blocks of all trees of ``leaves`` (tree, key, leaf, item), and the root and upper proof of each block."""
    blocks = materialize(_blocks(_positions(leaves)), "blocks")
    tops = blocks.select("tree", "n", "block", F.col("levels")[LEVELS][0].alias("root"), F.array().cast(_PROOF).alias("proof"))
    most, width = blocks.agg(F.max("n")).first()[0] or 0, 1
    while width * BLOCK < most:
        tops = materialize(_exchange(tops, width), "roots")
        width *= FANOUT
    return blocks, tops.withColumnRenamed("proof", "upper")


def _prove(blocks: DataFrame, tops: DataFrame, roots: tuple[str, ...] = ("root",)) -> DataFrame:
    """(item, leaf, roots..., proof) for each leaf: its siblings within the block, then the block's."""
    tops = tops.select(F.col("tree").alias("of"), F.col("block").alias("top"), *roots, "upper")
    joined = blocks.join(tops, blocks["tree"].eqNullSafe(tops["of"]) & (blocks["block"] == tops["top"]))

    def row(item: Column, at: Column) -> Column:
        lower = [F.when(F.col("n") > FANOUT ** k, _beside(F.col("levels")[k], F.floor(at / FANOUT ** k).cast("int"))) for k in range(LEVELS)]
        return F.struct(item.alias("item"), F.get(F.col("levels")[0], at).alias("leaf"), F.array_compact(F.array(*lower)).alias("lower"))

    return joined.select(*roots, "upper", F.inline(F.transform("items", row))).select("item", "leaf", *roots, F.concat("lower", "upper").alias("proof"))


def manifest(docs: DataFrame, columns: list[str], tree: str = "lang", key: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """(key, keep..., leaf, subroot, root, proof) for each row of ``docs``.

    ``columns`` are what a row's digest covers. Rows with one value of ``tree`` form a
    tree in the order of ``key``, and ``subroot`` is its root. The trees are joined in the
    order of their values. Null values come first in both, as values like any other. Rows with
    equal keys stand in the order of their digests, and repeated rows are leaves of their own. ``keep`` names
    columns to carry along. An empty table gives no rows.
    """
    item = F.struct(*[F.col(f"`{c}`") for c in (key, *keep)])
    blocks, tops = _grow(docs.select(F.col(f"`{tree}`").alias("tree"), F.col(f"`{key}`").alias("key"), digest(*columns).alias("leaf"), item.alias("item")))
    subroots = tops.where("block = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"), F.struct("tree").alias("item"))
    whole = _prove(*_grow(subroots)).select(F.col("item.tree").alias("of"), "root", F.col("proof").alias("above"))
    tops = tops.withColumnRenamed("root", "subroot").join(whole, F.col("tree").eqNullSafe(F.col("of"))).withColumn("upper", F.concat("upper", "above"))
    return _prove(blocks, tops, ("subroot", "root")).select("item.*", "leaf", "subroot", "root", "proof")
