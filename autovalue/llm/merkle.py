"""Merkle manifests of datasets, with proofs for single rows.

Rows are hashed to leaves.  The leaves of a group, in order, form a tree with
three children a node, and the groups' roots form the tree above, whose root
stands for the whole dataset.

The manifest is a table of records, each found by the digest it proves: the
digest of a page's top node and the nodes six levels below it, at most 729.
Equal pages are stored once.  Building the tree folds pages until each tree
has one node left.

A proof starts at the root.  The digits of a leaf's rank in base three say
which child to follow; the children left aside are kept.  Requests for leaves
under one page travel together, so a page is opened once however many leaves
are asked for.  Reversed, the path runs from the leaf to the root, and
``folded`` recomputes the root from a leaf and its path.

No group is ever held by one task: leaves are ranked over range partitions and
dealt to pages of bounded size.  Rows with equal ids follow in the order of
their leaves.  Nulls are hashed as ``-``.  A tree of one leaf has that leaf as
its root and empty paths; an empty dataset has no root (null) and no proofs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autovalue.llm.storage import stored
from autovalue.operators.ranking import ranked

CHILDREN = 3
PAGE_LEVELS = 6
PAGE = CHILDREN ** PAGE_LEVELS
PATH = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[Column | str]) -> Column:
    """SHA-256, in lowercase hex, of the values in order, each with its length in bytes; null is ``-``."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def group_key(column: str) -> Column:
    """A text key without nulls that keeps the order of a column's UTF-8 bytes, null first."""
    return F.coalesce(F.concat(F.lit("+"), F.col(column).cast("string")), F.lit(""))


def parents(nodes: Column) -> Column:
    """The nodes above a level: every three consecutive digests hashed together."""
    runs = F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / CHILDREN).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.concat_ws("", F.slice(nodes, i * CHILDREN + 1, CHILDREN)), 256))


def levels(page: DataFrame) -> DataFrame:
    """Add ``level0`` to ``level6``: the page's nodes, folded up to its top."""
    page = page.withColumn("level0", F.col("children"))
    for k in range(PAGE_LEVELS):
        below = F.col(f"level{k}")
        page = page.withColumn(f"level{k + 1}", F.when(F.col("height") > k, parents(below)).otherwise(below))
    return page


@dataclass
class Forest:
    """Trees over ranked leaves: the records of each page level, and every tree's root."""

    records: list[DataFrame]      # lowest first: digest, children, height
    roots: DataFrame              # tree, size, digest


def grow(leaves: DataFrame) -> Forest:
    """Fold the leaves (tree, rank, size, digest) of every tree to its root."""
    nodes, records, roots = leaves.select("tree", "rank", "size", "digest", F.col("size").alias("left")), [], []
    while True:
        pages = nodes.groupBy("tree", "size", "left", F.floor(F.col("rank") / PAGE).alias("rank")).agg(
            F.array_sort(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
        # A tree of one page is folded until one node is left; every page of a larger tree, as often as the others.
        height = reduce(Column.__add__, [(F.size("children") > CHILDREN ** k).cast("int") for k in range(PAGE_LEVELS)])
        pages = pages.withColumn("height", F.when(F.col("left") > PAGE, PAGE_LEVELS).otherwise(height))
        pages = stored(levels(pages).select("tree", "size", "left", "rank", "children", "height",
                                            F.get(f"level{PAGE_LEVELS}", F.lit(0)).alias("digest")), "pages")
        records.append(stored(pages.select("digest", "children", "height").dropDuplicates(["digest"]), "records"))
        nodes = pages.select("tree", "rank", "size", "digest", F.ceil(F.col("left") / PAGE).alias("left"))
        roots.append(nodes.filter("left = 1").select("tree", "size", "digest"))
        nodes = nodes.filter("left > 1")
        if nodes.isEmpty():
            return Forest(records, stored(reduce(DataFrame.unionByName, roots), "roots"))


def descend(forest: Forest, entries: DataFrame, requests: DataFrame) -> DataFrame:
    """Find requested leaves (tree, rank) from their trees' roots.

    ``entries`` has tree, size, digest and the path so far, root first.  Adds
    to each request ``digest``, the leaf that the manifest holds, ``top``, its
    tree's root, and the extended ``path``.
    """
    opened = None                 # nodes reached from above: tree, rank, digest, top, path
    for k in range(len(forest.records) - 1, -1, -1):
        # Trees with their top at this level join here.
        own = entries.filter(F.col("size").between(PAGE ** k + 1 if k else 1, PAGE ** (k + 1))).select(
            "tree", F.lit(0).cast("long").alias("rank"), "digest", F.col("digest").alias("top"), "path")
        opened = own if opened is None else opened.unionByName(own)
        wanted = requests if k == 0 else requests.select("tree", F.floor(F.col("rank") / PAGE ** k).alias("rank")).distinct()
        grouped = wanted.groupBy("tree", F.floor(F.col("rank") / PAGE).alias("page")).agg(
            F.collect_list(F.struct(*wanted.columns)).alias("requests"))
        pages = opened.withColumnRenamed("rank", "page").join(grouped, ["tree", "page"]).join(forest.records[k], "digest")
        opened = levels(pages).select(F.inline(F.transform("requests", one_path(wanted.columns))))
        if k:
            opened = stored(opened, "opened")
    return opened


def one_path(columns: Sequence[str]):
    """For one request of an opened page: its own columns, the node it asks for and the extended path."""

    def follow(request: Column) -> Column:
        place = (request["rank"] % PAGE).cast("int")
        steps = []
        for k in range(PAGE_LEVELS - 1, -1, -1):
            node = F.floor(place / CHILDREN ** k).cast("int")
            digit, level = node % CHILDREN, F.col(f"level{k}")
            steps.append(F.when(F.col("height") > k, F.struct(
                F.concat_ws("", F.slice(level, node - digit + 1, digit)).alias("left"),
                F.concat_ws("", F.slice(level, node + 2, CHILDREN - 1 - digit)).alias("right"))))
        return F.struct(*[request[c].alias(c) for c in columns], F.get("level0", place).alias("digest"), F.col("top").alias("top"),
                        F.concat("path", F.filter(F.array(*steps), lambda s: s.isNotNull())).alias("path"))

    return follow


@dataclass
class Manifest:
    """Leaves with their places, the trees of all groups and the tree above them."""

    leaves: DataFrame             # row, tree, rank, size, digest
    groups: Forest
    top: Forest
    roots: DataFrame              # a row for each group: tree, leaves, digest, rank, size

    def root(self) -> str | None:
        """The digest of the whole dataset."""
        found = self.top.roots.first()
        return found and found["digest"]


def build_manifest(rows: DataFrame, digest: Column, group: str, order: str, keep: Sequence[Column | str] = ()) -> Manifest:
    """Build the trees of all groups, with leaves ``digest`` in ascending order of the column ``order``.

    Each leaf's ``row`` holds the columns ``keep``, or else the one of the order.
    """
    hashed = stored(rows.select(F.struct(*(keep or [order])).alias("row"), group_key(group).alias("tree"),
                                F.col(order).alias("id"), digest.alias("digest")), "hashed")
    leaves = stored(ranked(hashed, [F.col("id").asc(), F.col("digest").asc()], ["tree"]).drop("id"), "leaves")
    groups = grow(leaves)
    roots = stored(ranked(groups.roots.withColumnRenamed("size", "leaves"), [F.col("tree").asc()]), "subroots")
    return Manifest(leaves, groups, grow(roots.select(F.lit("").alias("tree"), "rank", "size", "digest")), roots)


def proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """Prove leaves of the manifest.

    ``requests`` has tree and rank, each pair once, and any other columns.
    Returns them with ``digest``, ``subroot`` and ``proof``: from the leaf to
    the root, the digests left and right of the path.
    """
    groups = manifest.roots.join(requests.select("tree").distinct(), "tree", "left_semi").select(
        F.lit("").alias("tree"), "rank", F.col("tree").alias("group"), "leaves")
    found = descend(manifest.top, manifest.top.roots.withColumn("path", F.array().cast(PATH)), groups)
    entries = stored(found.select(F.col("group").alias("tree"), F.col("leaves").alias("size"), "digest", "path"), "entries")
    return descend(manifest.groups, entries, requests).withColumnRenamed("top", "subroot").withColumn(
        "proof", F.reverse("path")).drop("path")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda h, s: F.sha2(F.concat(s["left"], h, s["right"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all digests in a proof, from leaf to root and left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat(s["left"], s["right"])), ""), 256)
