"""A manifest that proves every row of a table against one root digest.

The rows of each group form a Merkle tree in order, and the roots of the groups form one more.
Rows are packed into aligned blocks, each a whole subtree. The blocks of a tree then exchange
roots like a butterfly: in every round each meets one holder of every neighbouring subtree and
hashes their common ancestor itself. So each block ends with the root and its own upper proof,
and nothing has to be passed down again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasador.functions.expressions import computed
from tasador.llm.components import stored

#: Most leaves of a block, which one task hashes at once.
BLOCK_LEAVES = 4096


def row_digest(*values: Column) -> Column:
    """Lowercase hex SHA-256 of values, each as its UTF-8 length, a colon and its text; null as ``-``."""
    texts = [value.cast("string") for value in values]
    sized = [F.concat(F.octet_length(text).cast("string"), F.lit(":"), text) for text in texts]
    return F.sha2(F.concat(*(F.coalesce(text, F.lit("-")) for text in sized)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; another one than the manifest's if the row changed."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step.before, node, step.after), 256))


def siblings_digest(proof: Column) -> Column:
    """One digest of all siblings in a proof, from the leaf's level up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step.before, step.after)), ""), 256)


def levels_above(nodes: Column, fanout: int) -> Column:
    """How many levels of parents a number of nodes has before one is left."""
    powers = [fanout**i for i in range(63) if fanout**i < 2**63]
    return F.size(F.filter(F.array(*map(F.lit, powers)), lambda power: power < nodes))


def packed(leaves: DataFrame, fanout: int) -> DataFrame:
    """Rows tree, block, total, leaves: the leaves of each tree in order, in aligned blocks.

    ``leaves`` has tree, place (their order in it), node (their digest) and row (what goes along).
    """
    order = ["tree", "place", "node"]
    ranges = stored(leaves, "leaves").repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    ranges = ranges.withColumn("part", F.shiftright("at", 33))
    sizes = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("size"))
    whole = Window.partitionBy("tree")
    before = F.sum("size").over(whole.orderBy("part")) - F.col("size")
    shifts = stored(
        sizes.select(
            F.col("tree").alias("of"), F.col("part").alias("in"),
            (before - F.col("first")).alias("shift"), F.sum("size").over(whole).alias("total"),
        ),
        "leaf-ranges",
    )
    placed = ranges.join(shifts, F.col("tree").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in")))
    at = F.col("at") + F.col("shift")
    leaf = F.struct(at.alias("at"), "node", "row")
    blocks = placed.groupBy("tree", F.floor(at / block_size(fanout)).alias("block"), "total")
    return stored(blocks.agg(F.array_sort(F.collect_list(leaf)).alias("leaves")), "leaf-blocks")


def block_size(fanout: int) -> int:
    """The largest power of the fanout that a block may hold."""
    size = fanout
    while size * fanout <= BLOCK_LEAVES:
        size *= fanout
    return size


def subtrees(blocks: DataFrame, fanout: int) -> DataFrame:
    """Adds nodes: the digests of every level of each block's own subtree, leaves first."""

    def parents(nodes: Column) -> Column:
        runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / fanout).cast("int"))
        return F.transform(runs, lambda run: F.sha2(F.array_join(F.slice(nodes, run * fanout + 1, fanout), ""), 256))

    height = levels_above(F.least("total", F.lit(block_size(fanout))), fanout)
    levels = F.aggregate(
        F.slice(F.sequence(F.lit(1), F.lit(63)), 1, height),
        F.array(F.col("leaves.node")),
        lambda levels, _: F.concat(levels, F.array(parents(F.element_at(levels, -1)))),
    )
    return computed(blocks, {"nodes": levels})


def upper_proofs(blocks: DataFrame, fanout: int) -> DataFrame:
    """Rows tree, block, node, steps: the tree's root and the proof from each block up to it.

    In round r the blocks of ``fanout`` neighbouring subtrees of fanout^r blocks meet in groups
    with one block of each. The last subtree may have fewer blocks than its neighbours: they
    stand in for the missing ones, so that every group is complete.
    """
    size = block_size(fanout)
    most = blocks.agg(F.max("total")).first()[0] or 0
    step = "array<struct<before:string,after:string>>"
    held = subtrees(blocks, fanout).select(
        "tree", "block", F.ceil(F.col("total") / size).alias("blocks"),
        F.element_at("nodes", -1)[0].alias("node"), F.array().cast(step).alias("steps"),
    )
    span = 1
    while span * size < most:
        subtree = F.floor(F.col("block") / span)
        holders = F.least(F.lit(span), F.col("blocks") - subtree * span)
        seat = F.col("block") % span
        sent = held.withColumns({"subtree": subtree, "seat": F.explode(F.sequence(seat, F.lit(span - 1).cast("long"), holders))})
        group = Window.partitionBy("tree", F.floor(F.col("block") / (span * fanout)), "seat")
        met = sent.withColumn("met", F.array_sort(F.collect_list(F.struct("subtree", "node")).over(group)))
        met = met.where(F.col("seat") == seat)

        def beside(kept) -> Column:
            return F.array_join(F.filter("met", kept)["node"], "")

        before, after = beside(lambda n: n.subtree < F.col("subtree")), beside(lambda n: n.subtree > F.col("subtree"))
        met = computed(met, {"step": F.struct(before.alias("before"), after.alias("after"))})
        joined = F.sha2(F.concat("step.before", "node", "step.after"), 256)
        more = F.col("blocks") > span  # a finished tree stays as it is
        held = met.select(
            "tree", "block", "blocks", F.when(more, joined).otherwise(F.col("node")).alias("node"),
            F.when(more, F.concat("steps", F.array("step"))).otherwise(F.col("steps")).alias("steps"),
        )
        span *= fanout
    return stored(held.drop("blocks"), "upper-proofs")


def proven(blocks: DataFrame, upper: DataFrame, fanout: int) -> DataFrame:
    """Rows tree, row, node, top, proof: each leaf with its tree's root and its proof up to it."""

    def steps(levels: Column, at: Column) -> Column:
        def one(nodes: Column, level: Column) -> Column:
            own = F.floor(at / F.pow(F.lit(fanout), level)).cast("int")
            first = own - own % fanout
            return F.struct(
                F.array_join(F.slice(nodes, first + 1, own - first), "").alias("before"),
                F.array_join(F.slice(nodes, own + 2, first + fanout - 1 - own), "").alias("after"),
            )

        return F.transform(F.slice(levels, 1, F.size(levels) - 1), one)

    upper = upper.select(F.col("tree").alias("of"), F.col("block").alias("in"), F.col("node").alias("top"), "steps")
    joined = blocks.join(upper, F.col("tree").eqNullSafe(F.col("of")) & (F.col("block") == F.col("in")))
    leaves = F.transform(
        "leaves",
        lambda leaf, at: F.struct(leaf.row.alias("row"), leaf.node.alias("node"), steps(F.col("nodes"), at).alias("lower")),
    )
    rows = subtrees(joined, fanout).select("tree", "top", "steps", F.explode(leaves).alias("leaf"))
    return rows.select("tree", "leaf.row", "leaf.node", "top", F.concat("leaf.lower", "steps").alias("proof"))


def merkle_manifest(
    rows: DataFrame, leaf_column: str, group_column: str, order_column: str, fanout: int = 2
) -> DataFrame:
    """Adds subroot (the root of the row's group), root (of all groups) and proof to every row.

    Leaves ascend by ``order_column`` within their group, groups by their value; null comes first.
    While a level has several nodes, every ``fanout`` consecutive ones become one: the digest of
    their hex texts joined. The last run may be shorter, even one node. A proof lists for each
    level the siblings before and after the own node, as joined hex texts; ``folded_root`` follows
    it. Rows that are equal in group, order and leaf may swap their proofs. A null leaf counts as
    an empty text. Columns named subroot, root or proof are replaced; an empty table stays empty.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "proof")]
    leaves = rows.select(
        F.col(group_column).alias("tree"), F.col(order_column).alias("place"),
        F.coalesce(leaf_column, F.lit("")).alias("node"), F.struct(*kept).alias("row"),
    )
    blocks = packed(leaves, fanout)
    upper = upper_proofs(blocks, fanout)
    roots = upper.where("block = 0").select(
        F.lit(0).alias("tree"), F.col("tree").alias("place"), "node", F.struct(F.col("tree").alias("group")).alias("row")
    )
    groups = packed(roots, fanout)
    tops = proven(groups, upper_proofs(groups, fanout), fanout).select(
        F.col("row.group").alias("group"), F.col("top").alias("root"), F.col("proof").alias("last_steps")
    )
    tops = stored(tops, "group-proofs")
    upper = upper.join(tops, F.col("tree").eqNullSafe(F.col("group"))).select(
        "tree", "block", F.struct(F.col("node").alias("subroot"), "root").alias("node"),
        F.concat("steps", "last_steps").alias("steps"),
    )
    return proven(blocks, upper, fanout).select("row.*", "top.subroot", "top.root", "proof")
