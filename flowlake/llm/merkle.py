"""A hash tree over the rows of a table: one root for all, a proof for each row, and versions for changed rows."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlake.llm.frames import stage, stage_dir

#: Levels, and with them leaves, of an aligned block, which one task holds as a tree.
BLOCK_LEVELS = 10
BLOCK = 1 << BLOCK_LEVELS

RAISED = """tree string, place bigint, size bigint, changed string, label string, digest string,
            path array<struct<left: string, right: string>>, top string, changed_top string"""


class Node(NamedTuple):
    """An unchangeable node. A new version of a tree refers to the nodes of the old one that it shares."""

    digest: str
    left: Node | None = None
    right: Node | None = None


def joined(left: Node, right: Node | None) -> Node:
    """The parent of one or two nodes."""
    return Node(sha256((left.digest + (right.digest if right else "")).encode()).hexdigest(), left, right)


def tree_of(digests: Sequence[str], levels: int) -> Node:
    """The root ``levels`` levels above the leaves."""
    nodes = [Node(d) for d in digests]
    for _ in range(levels):
        nodes = [joined(nodes[i], nodes[i + 1] if i + 1 < len(nodes) else None) for i in range(0, len(nodes), 2)]
    return nodes[0]


def replaced(root: Node, place: int, digest: str, levels: int) -> Node:
    """A version of the tree with another leaf: its ancestors are copied, all other nodes shared."""
    if not levels:
        return Node(digest)
    if place >> (levels - 1) & 1:
        return joined(root.left, replaced(root.right, place, digest, levels - 1))
    return joined(replaced(root.left, place, digest, levels - 1), root.right)


def siblings(root: Node, place: int, levels: int) -> list[dict[str, str]]:
    """What stands left and right of the path from a leaf to the root, level by level from the leaf."""
    path = []
    for level in reversed(range(levels)):
        if place >> level & 1:
            path.append({"left": root.left.digest, "right": ""})
            root = root.right
        else:
            path.append({"left": "", "right": root.right.digest if root.right else ""})
            root = root.left
    return path[::-1]


def raise_block(_: tuple, block: pa.Table) -> pa.Table:
    """Each leaf of a block with its path, the block's root and, for a changed leaf, the root of its version."""
    block = block.sort_by("place")
    size, digests = block["size"][0].as_py(), block["digest"].to_pylist()
    levels = BLOCK_LEVELS if size > BLOCK else (size - 1).bit_length()
    root = tree_of(digests, levels)
    changed = [replaced(root, i, d, levels).digest if d else None for i, d in enumerate(block["changed"].to_pylist())]
    columns = [block[c].combine_chunks() for c in ("tree", "place", "size", "changed", "label", "digest")]
    path = pa.array([siblings(root, i, levels) for i in range(len(digests))],
                    pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())])))
    return pa.Table.from_arrays([*columns, path, pa.array([root.digest] * len(digests)),
                                 pa.array(changed, pa.string())],
                                names=["tree", "place", "size", "changed", "label", "digest", "path", "top", "changed_top"])


def numbered(leaves: DataFrame, folder: str) -> DataFrame:
    """``leaves`` (tree, label, digest, changed, order) plus ``place`` in the tree from 0, and the tree's ``size``.

    The leaves are sorted by ranges; each range counts its own rows and starts
    where those before it end. So the largest tree is numbered by many tasks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, place = None, 0
        for batch in batches:
            places = []
            for tree in batch.column("tree").to_pylist():
                place = place + 1 if tree == last else 0
                last = tree
                places.append(place)
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], batch.column("part"), pa.array(places, pa.int64())],
                                             names=["tree", "label", "digest", "changed", "part", "offset"])

    ranged = (leaves.repartitionByRange("tree", "order", "digest").sortWithinPartitions("tree", "order", "digest")
              .select("tree", "label", "digest", "changed", F.spark_partition_id().alias("part")))
    counted = stage(ranged.mapInArrow(count, "tree string, label string, digest string, changed string, "
                                             "part int, offset bigint"), folder, "counted")
    # One row for each tree and range that it reaches into.
    parts = counted.groupBy("tree", "part").count()
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("tree", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"),
                          F.sum("count").over(whole).alias("size"))
    return counted.join(starts, ["tree", "part"]).select(
        "tree", (F.col("start") + F.col("offset")).alias("place"), "size", "changed", "label", "digest")


def raised(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes`` with their whole path to the root of their tree (``path``, ``top``), and their version's part of it.

    Blocks of aligned leaves become trees of their own, whose roots are the
    leaves of the next round; a round has a thousandth of the rows of the one
    before. ``changed_top`` is the root of a changed leaf's version inside its
    own block; ``above`` is the rest of the path, which all versions share.
    """
    blocks = nodes.groupBy("tree", (F.col("place") / BLOCK).cast("long").alias("block"))
    held = stage(blocks.applyInArrow(raise_block, RAISED), folder, "raised")
    if (held.agg(F.max("size")).first()[0] or 0) <= BLOCK:
        return held.withColumn("above", F.expr("slice(path, 1, 0)"))
    upper = held.where(F.col("place") % BLOCK == 0).select(
        "tree", (F.col("place") / BLOCK).cast("long").alias("place"),
        F.ceil(F.col("size") / BLOCK).alias("size"), F.lit(None).cast("string").alias("changed"),
        F.lit(None).cast("string").alias("label"), F.col("top").alias("digest"))
    above = raised(upper, f"{folder}/upper").select(
        "tree", F.col("place").alias("block"), F.concat("path", "above").alias("above"), F.col("top").alias("whole_top"))
    return (held.withColumn("block", (F.col("place") / BLOCK).cast("long")).join(above, ["tree", "block"])
            .drop("block", "top").withColumnRenamed("whole_top", "top"))


def field_text(value: Column) -> Column:
    """A value as the hash takes it: its length in bytes, a colon and the value, or a dash for null."""
    written = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(written).cast("string"), F.lit(":"), written), F.lit("-"))


def row_hash(fields: Sequence[Column]) -> Column:
    """The SHA-256 of a row's fields, in lowercase hex."""
    return F.sha2(F.concat(*map(field_text, fields)).cast("binary"), 256)


def folded(start: Column, path: Column) -> Column:
    """The root that a digest and the siblings on its path lead to."""
    return F.aggregate(path, start, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]).cast("binary"), 256))


def build_manifest(rows: DataFrame, fields: Sequence[str], key: str = "doc_id", tree: str = "lang",
                   received: Mapping[str, str] | None = None) -> DataFrame:
    """The hash tree of a table: (``key``, leaf, subroot, root, proof_sha256, folded_root, verified).

    A row's leaf is the hash of its ``fields``. The leaves of each ``tree``
    value stand by ascending key; every two make their parent, a single last
    one its own, up to a subroot. The subroots, nulls first, make the root in
    the same way. ``proof_sha256`` is the hash of all siblings on the way up.

    ``received`` names, for some fields, a column with the value as it was
    received. A row that differs there is a changed leaf: it gets a version of
    the tree that copies its ancestors and shares all else. ``folded_root`` is
    that version's root, or for other rows the root that leaf and siblings
    lead to; ``verified`` says whether it is the table's root.

    Null keys come first; rows with equal keys stand by their hash. Nulls in
    fields count as such, also against the empty text. Repeated rows are
    leaves like others, an empty table gives no rows, and other columns are
    ignored.
    """
    folder = stage_dir(rows.sparkSession, "manifest")
    received = received or {}
    differs = F.lit(False)
    for name, other in received.items():
        differs = differs | ~F.col(name).eqNullSafe(F.col(other))
    # A leading sign keeps the null tree apart from the empty one, and first.
    leaves = stage(rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("order"), row_hash([F.col(f) for f in fields]).alias("digest"),
        F.when(differs, row_hash([F.col(received.get(f, f)) for f in fields])).alias("changed")), folder, "leaves")
    # The key goes through the tree as text and comes back as what it was.
    placed = numbered(leaves.withColumn("label", F.col("order").cast("string")), f"{folder}/leaves_in_order")
    within = raised(placed, f"{folder}/trees")
    subroots = within.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("label"), F.col("tree").alias("order"),
        F.col("top").alias("digest"), F.lit(None).cast("string").alias("changed"))
    roots = raised(numbered(subroots, f"{folder}/roots_in_order"), f"{folder}/roots").select(
        F.col("label").alias("tree"), F.concat("path", "above").alias("last"), F.col("top").alias("root"))
    proved = within.join(roots, "tree").select(
        F.col("label").cast(rows.schema[key].dataType).alias(key), F.col("digest").alias("leaf"),
        F.col("top").alias("subroot"), "root", F.concat("path", "above", "last").alias("path"),
        folded(F.coalesce("changed_top", folded(F.col("digest"), F.col("path"))),
               F.concat("above", "last")).alias("folded_root"))
    all_siblings = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    return proved.select(key, "leaf", "subroot", "root", F.sha2(all_siblings.cast("binary"), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
