"""A Merkle manifest of a table: one digest for all rows, and a proof for each of them.

Rows are leaves. Within a group they stand in key order, and every run of 16
neighbours becomes one parent, level by level, until a group has one node. The
groups' nodes are joined in the same way. Inner nodes are stored with a link to
their parent, and a recursive query climbs from every row to the top: it puts
the row's present digest in its place among its siblings and digests them anew,
so a changed row ends in another top digest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boxsift.llm.tables import written
from boxsift.operators.sequence import with_positions

#: neighbours that become one parent
RUN = 16
#: characters of a digest, and levels that each of the two trees can have
DIGEST, LEVELS = 64, 32


def digest_of(*columns: str | Column) -> Column:
    """The digest of a row's values: each as its UTF-8 length, a colon and the text; null as ``-``."""
    def field(value: str | Column) -> Column:
        text = (F.col(value) if isinstance(value, str) else value).cast("string")
        return F.when(text.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*map(field, columns)), 256)


@dataclass
class Manifest:
    """``leaves``: the rows with their place and parent. ``nodes``: every inner node with its children's
    digests, its parent and its slot there. ``groups``: each group's top digest. ``root``: the digest of
    all, or None for an empty table."""

    leaves: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: str | None


def _node(level: int) -> Column:
    """The id of the node of ``level`` above the row at ``place``, unique in both trees."""
    width = RUN ** (level % LEVELS)
    return (F.col("start") + F.floor(F.col("place") / RUN) * RUN * width) * (2 * LEVELS) + level + 1


def _levels(bottom: DataFrame, base: int) -> list[DataFrame]:
    """All levels above ``bottom``; each has ``(node, start, place, peers, digest, children)``.

    ``place`` counts a group's nodes on one level and ``peers`` is how many they are.
    """
    levels, level = [], base
    rows = bottom
    while not (rows := rows.where("peers > 1")).isEmpty():
        runs = rows.groupBy("start", _node(level).alias("node"), F.floor(F.col("place") / RUN).alias("above"), F.ceil(F.col("peers") / RUN).alias("peers")) \
            .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "digest"))), lambda c: c["digest"]), "").alias("children"))
        rows = written(runs.select("node", "start", F.col("above").alias("place"), "peers", F.sha2("children", 256).alias("digest"), "children"), "level")
        levels.append(rows)
        level += 1
    return levels


def _linked(rows: DataFrame, level: int) -> DataFrame:
    """Add the parent that a node has in its own tree, null at the top, and the slot in it."""
    return rows.withColumn("parent", F.when(F.col("peers") > 1, _node(level))).withColumn("slot", (F.col("place") % RUN).cast("int"))


def build_manifest(docs: DataFrame, leaf: Column, altered: Column | None = None, group: str = "source", key: str = "doc_id") -> Manifest:
    """Build the tree over all rows of ``docs``, whose digest is ``leaf``.

    Groups stand in byte order, null first, and so do rows in a group by key;
    rows that repeat a key are ordered by digest, and equal rows are leaves of
    their own. ``altered`` is a second digest to check later, null where a row
    is as it was. An empty table has no root.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(key).alias("key"), leaf.alias("digest"),
                       (F.lit(None).cast("string") if altered is None else altered).alias("altered"))
    order = [F.col("group").asc_nulls_first(), F.col("key").asc_nulls_first(), F.col("digest")]
    placed = with_positions(rows, order, pos_col="at")
    sizes = written(placed.groupBy(F.col("group").alias("name")).agg(F.min("at").alias("start"), F.count("*").alias("peers")), "groups")
    leaves = written(placed.join(sizes, F.col("group").eqNullSafe(F.col("name"))).withColumn("place", F.col("at") - F.col("start")).drop("name"), "leaves")
    own = _levels(leaves, 0)

    tops = leaves.where("peers = 1").select("start", "digest")
    for level in own:
        tops = tops.union(level.where("peers = 1").select("start", "digest"))
    tops = written(with_positions(tops, ["start"], pos_col="place"), "tops")
    count = tops.count()
    bottom = tops.select(F.lit(0).cast("long").alias("start"), F.col("start").alias("group_start"), "place", F.lit(count).alias("peers"), "digest")
    upper = _levels(bottom, LEVELS)

    over = _linked(bottom, LEVELS).select("group_start", F.col("parent").alias("over"), F.col("slot").alias("over_slot"))

    def joined(nodes: DataFrame, level: int) -> DataFrame:
        """Nodes whose group's tree ends with them hang below the groups' tree."""
        linked = _linked(nodes, level).join(over, F.col("start") == F.col("group_start"))
        top = F.col("peers") == 1
        return linked.withColumn("parent", F.when(top, F.col("over")).otherwise(F.col("parent"))) \
            .withColumn("slot", F.when(top, F.col("over_slot")).otherwise(F.col("slot"))).drop("group_start", "over", "over_slot")

    nodes = leaves.sparkSession.createDataFrame([], "node long, parent long, slot int, children string")
    for i, level in enumerate(own):
        nodes = nodes.union(joined(level, i + 1).select("node", "parent", "slot", "children"))
    for i, level in enumerate(upper):
        nodes = nodes.union(_linked(level, LEVELS + i + 1).select("node", "parent", "slot", "children"))
    top = (upper[-1] if upper else tops).select("digest").first()
    groups = tops.join(sizes, "start").select("start", F.col("name").alias("group"), F.col("digest").alias("subroot"))
    return Manifest(joined(leaves, 0), written(nodes, "nodes"), groups, top and top["digest"])


_OWN = f"{DIGEST} * {{slot}} + 1"  # where a child's digest begins among its siblings
_CLIMB = f"""
WITH RECURSIVE climb(at, folded, siblings, parent, slot, step) MAX RECURSION LEVEL {2 * LEVELS} AS (
    SELECT at, coalesce(altered, digest), IF(place % {RUN} = 0, '', NULL), parent, slot, 0 FROM {{leaves}}
  UNION ALL
    SELECT c.at,
           sha2(overlay(n.children PLACING c.folded FROM {_OWN.format(slot="c.slot")}), 256),
           IF(c.step = 0, c.siblings, concat(c.siblings, overlay(n.children PLACING '' FROM {_OWN.format(slot="c.slot")} FOR {DIGEST}))),
           n.parent, n.slot, c.step + 1
    FROM climb c JOIN {{nodes}} n ON n.node = c.parent)
SELECT at, folded, siblings FROM climb WHERE parent IS NULL LIMIT ALL
"""


def prove_rows(manifest: Manifest) -> DataFrame:
    """``(key, group, leaf, subroot, root, proof, folded_root, verified)`` of every row.

    ``proof`` digests all siblings on the way up, ``folded_root`` is the top
    digest that follows from the row as it is now, and ``verified`` says whether
    that is the root. The siblings above a run are the same for all its rows,
    so only its first row gathers them on the climb.
    """
    if manifest.root is None:
        return manifest.leaves.select("key", "group", F.col("digest").alias("leaf"), *[F.lit("").alias(c) for c in ("subroot", "root", "proof", "folded_root")],
                                      F.lit(True).alias("verified"))
    leaves, spark = manifest.leaves, manifest.leaves.sparkSession
    climbed = written(spark.sql(_CLIMB, leaves=leaves, nodes=manifest.nodes), "climbed")
    above = (climbed.where("siblings is not null").join(leaves.select("at", "parent"), "at")
             .join(manifest.nodes.select(F.col("node").alias("parent"), "children"), "parent", "left")
             .select(F.col("at").alias("first"), "siblings", F.coalesce("children", F.lit("")).alias("children")))
    rows = (leaves.join(climbed.select("at", "folded"), "at").withColumn("first", F.col("at") - F.col("place") % RUN)
            .join(above, "first").join(manifest.groups.select("start", "subroot"), "start"))
    others = F.expr(f"overlay(children PLACING '' FROM {_OWN.format(slot='coalesce(slot, 0)')} FOR {DIGEST})")
    root = F.lit(manifest.root)
    return rows.select("key", "group", F.col("digest").alias("leaf"), "subroot", root.alias("root"), F.sha2(F.concat(others, "siblings"), 256).alias("proof"),
                       F.col("folded").alias("folded_root"), (F.col("folded") == root).alias("verified"))
