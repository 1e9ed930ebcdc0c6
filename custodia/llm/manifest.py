"""Hash trees over a dataset, with a proof for every document.

The documents of each language form a tree in ascending ``doc_id`` order, and the trees' tops form
one more. Conditional aggregates spread the nodes below one ancestor into slot columns. Joining
neighbouring columns and hashing them gives the parents; the columns beside a node's own are its
siblings. One such pivot covers several levels, so a tree of a billion documents takes eight.

Digests are lowercase hexadecimal text, and a parent hashes its children's digests in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.work import stored

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
LEVELS = 4  # tree levels that one pivot covers, with 2**LEVELS slot columns
SLOTS = 1 << LEVELS
PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Hash of the parts in order; null parts count as absent."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(*fields: str) -> Column:
    """Hash of a row: each field as its UTF-8 length, a colon and its value, or ``-`` if null."""
    return digest(*[F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
                    for value in (F.col(f).cast("string") for f in fields)])


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``position`` (from 0, by ``order``) and ``size`` to the nodes of each ``tree``.

    Rows are dealt over tasks by range, so one large tree is spread over many.
    """
    parts = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "ordered-nodes")
    counts = parts.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    tree = Window.partitionBy("tree")
    before = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(tree).alias("size"))
    return parts.join(starts, ["tree", "part"]).withColumn("position", F.col("row") + F.col("shift")).drop(
        "part", "row", "shift")


def proofs(nodes: DataFrame, payload: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Add ``root`` and ``path`` to nodes with tree, position, size and digest; keep ``payload``.

    The second result is the root of each tree. ``path`` lists, from the node's own level up, the siblings left and right of its ancestors.
    ``size`` is the number of nodes in the tree, so a tree of one node is its own root.
    """
    slot = F.struct("digest", *([payload] if payload else []))
    blocks = stored(nodes.withColumn("slot", slot).groupBy("tree", F.shiftright("position", LEVELS).alias("block")).agg(
        F.max("size").alias("size"),
        *[F.expr(f"max(if(position % {SLOTS} = {i}, slot, null)) as slot_{i}") for i in range(SLOTS)]), "tree-blocks")

    # Columns node_<level>_<i>: the digests below the block's top, level by level. A tree ends
    # where one node is left; that node is carried to the top unchanged.
    tops = blocks.selectExpr("*", *[f"slot_{i}.digest as node_0_{i}" for i in range(SLOTS)])
    for level in range(LEVELS):
        tops = tops.selectExpr("*", *[
            f"if({left} is null or size <= {1 << level}, {left}, sha2(concat_ws('', {left}, {right}), 256)) "
            f"as node_{level + 1}_{i}"
            for i, left, right in ((i, f"node_{level}_{2 * i}", f"node_{level}_{2 * i + 1}") for i in range(SLOTS >> level + 1))])
    top = F.col(f"node_{LEVELS}_0")
    if blocks.filter(F.col("size") > SLOTS).isEmpty():
        rows = tops.select("*", top.alias("root"), F.array().cast(PATH).alias("above"))
        roots = rows.select("tree", "root")
    else:
        above, roots = proofs(tops.select("tree", F.col("block").alias("position"),
                                   F.ceil(F.col("size") / SLOTS).cast("long").alias("size"), top.alias("digest")))
        rows = tops.join(above.select("tree", F.col("position").alias("block"), "root", F.col("path").alias("above")),
                         ["tree", "block"])
    found = rows.selectExpr("tree", "root", "above", "inline(array({}))".format(", ".join(
        f"named_struct('slot', slot_{i}, 'position', block * {SLOTS} + {i}, 'own', {siblings(i)})" for i in range(SLOTS))))
    return found.filter("slot is not null").select(
        "tree", "position", "slot.*", "root", F.concat("own", "above").alias("path")), roots


def siblings(slot: int) -> str:
    """SQL for what stands left and right of the ancestors of a slot, up to the block's or tree's top."""
    steps = []
    for level in range(LEVELS):
        at = slot >> level
        beside = f"coalesce(node_{level}_{at ^ 1}, '')"
        left, right = (beside, "''") if at & 1 else ("''", beside)
        steps.append(f"if(size > {1 << level}, named_struct('left', {left}, 'right', {right}), null)")
    return f"array_compact(array({', '.join(steps)}))"


def folded(node: Column, path: Column) -> Column:
    """The root that a digest gives with the siblings of ``path``; null for a null digest."""
    return F.when(node.isNotNull(), F.aggregate(path, node, lambda below, step: digest(step["left"], below, step["right"])))


def manifest(docs: DataFrame, received: DataFrame | None = None) -> DataFrame:
    """Hash every document, build the trees and check what was received against them.

    Returns a row per document: doc_id, leaf, subroot (of its language), root (of all), path
    (siblings on the way to the root, each with what stands left and right), received (leaf of the
    row that ``received`` holds for this doc_id; without that table the own leaf) and
    folded_root, which equals ``root`` only for an unchanged document.

    Nulls are hashed as such, and a null language forms its own tree. Rows that share a doc_id
    follow by their hashes; if several of them were received, the greatest hash is checked. A
    document that wasn't received has a null folded_root. An empty table gives no rows. Other
    columns are ignored.
    """
    # Null first, then by the bytes of the name.
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    leaves = docs.select("doc_id", tree.alias("tree"), leaf(*FIELDS).alias("digest"))
    if received is None:
        leaves = leaves.withColumn("received", F.col("digest"))
    else:
        arrived = received.select("doc_id", leaf(*FIELDS).alias("received")).groupBy(
            F.col("doc_id").alias("id")).agg(F.max("received").alias("received"))
        leaves = leaves.join(arrived, F.col("doc_id").eqNullSafe(F.col("id")), "left").drop("id")
    # Hashes are stored first: dealing by range reads its input twice.
    nodes = numbered(stored(leaves, "leaves"), "doc_id", "digest").select(
        "tree", "position", "size", "digest", F.struct("doc_id", "received").alias("document"))
    below, subroots = proofs(nodes, "document")
    tops = stored(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("digest")),
                  "subroots")
    above = proofs(numbered(tops, "name"), "name")[0].select(
        F.col("name").alias("tree"), F.col("root").alias("top"), F.col("path").alias("beyond"))
    path = F.concat("path", "beyond")
    return below.join(above, "tree").select(
        "document.doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("top").alias("root"),
        path.alias("path"), "document.received", folded(F.col("document.received"), path).alias("folded_root"))


def path_digest(path: Column) -> Column:
    """Hash of all siblings of a path, from the document up and from left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
