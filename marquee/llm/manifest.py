"""A hash tree over a table, which proves that single rows are still those it was built from.

Every row is a leaf. The leaves of each group (a source, say) form a tree of
their own in the order of their ids, up to the group's root; the roots of the
groups, in the order of the groups, form one more tree up to the root of the
table. Sixteen consecutive nodes share a parent, whose hash covers theirs.

The built tree is a table of nodes that know their parents. A recursive query
climbs it from the leaves. Leaves with one parent share everything above it, so
they climb together: one row holds the hashes of up to sixteen of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import written
from marquee.operators.kernels import join_groups

CHILDREN = 16
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"
#: The number of the tree over the groups' roots; those of the groups count from 0.
TOP = -1
PLACE = "struct<tree: long, level: int, place: long>"
NODES = f"node {PLACE}, parent {PLACE}, slot int, children array<string>"

CLIMB = """
WITH RECURSIVE climb AS (
    SELECT run, parent, slot, folded, '' AS above FROM {runs}
    UNION ALL
    SELECT
        run, node.parent, node.slot,
        transform(folded, h -> sha2(concat(
            array_join(slice(children, 1, climb.slot), ''), h, array_join(slice(children, climb.slot + 2, 16), '')), 256)),
        concat(above, array_join(slice(children, 1, climb.slot), ''), array_join(slice(children, climb.slot + 2, 16), ''))
    FROM climb JOIN {nodes} AS node ON climb.parent = node.node
)
SELECT run, folded, above FROM climb WHERE parent IS NULL
"""


def row_hash(columns: Sequence[Column]) -> Column:
    """The hash of a row: each value with its length in bytes before it, so that no two rows read alike; null is ``-``."""
    told = (c.cast("string") for c in columns)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in told)), 256)


def ranked(rows: DataFrame, group: str, order: Sequence[str], name: str) -> DataFrame:
    """Write ``rows`` with their ``place`` from 0 in the order of ``order`` in each ``group``, and the group's ``size``.

    Rows are dealt out by ranges of group and order, so a group that holds
    most rows spreads over many tasks.
    """
    dealt = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    rows = written(dealt.withColumn("_row", F.monotonically_increasing_id()), name).withColumn("_part", F.shiftright("_row", 33))
    parts = rows.groupBy(group, "_part").agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        group, "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("_rows").over(whole).alias("size"),
    )
    return join_groups(rows, starts, [group, "_part"]).withColumn("place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


@dataclass
class Manifest:
    """The hashed rows ``leaves``, the inner ``nodes`` with the hashes of their ``children``, the table's ``root`` and its number of groups."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    groups: int


def _links(groups: int) -> dict[str, Column]:
    """Where a row ``(tree, level, place, size)`` hangs: on its tree's next level, or with its tree's root on the top tree."""
    ends = F.col("size") == 1
    if groups == 1:
        above = F.lit(None)
    else:
        above = F.when(F.col("tree") != TOP, _node(F.lit(TOP), F.lit(1), F.floor(F.col("tree") / CHILDREN)))
    return {
        "parent": F.when(ends, above).otherwise(_node(F.col("tree"), F.col("level") + 1, F.floor(F.col("place") / CHILDREN))),
        "slot": F.pmod(F.when(ends, F.col("tree")).otherwise(F.col("place")), F.lit(CHILDREN)).cast("int"),
    }


def _node(tree: Column, level: Column, place: Column) -> Column:
    return F.struct(tree.cast("long").alias("tree"), level.cast("int").alias("level"), place.cast("long").alias("place"))


def _levels(rows: DataFrame, groups: int) -> list[DataFrame]:
    """All levels of inner nodes above ``rows (tree, level, place, size, digest)``, each written."""
    found = []
    while (rows := rows.filter("size > 1")).head(1):
        runs = rows.groupBy("tree", "level", "size", F.floor(F.col("place") / CHILDREN).alias("place")).agg(
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"))
        up = runs.select(
            "tree", (F.col("level") + 1).alias("level"), "place", F.ceil(F.col("size") / CHILDREN).alias("size"),
            F.sha2(F.array_join("children", ""), 256).alias("digest"), "children")
        rows = written(up.withColumns(_links(groups)), "manifest_nodes")
        found.append(rows)
    return found


def build(rows: DataFrame, group: str, key: str, columns: Sequence[str]) -> Manifest:
    """The hash tree over ``columns`` of all ``rows``.

    Groups follow each other in the order of their bytes, null first, and so
    do rows by ``key``. Rows that share a key are ordered by their hashes. An
    empty table has no root.
    """
    hashed = rows.select(F.col(key).alias("id"), F.col(group).alias("group"), row_hash([F.col(c) for c in columns]).alias("leaf"))
    hashed = written(hashed, "manifest_hashes")
    trees = ranked(hashed.select("group").distinct().withColumn("all", F.lit(0)), "all", ["group"], "manifest_groups")
    groups = trees.count()
    leaves = join_groups(ranked(hashed, "group", ["id", "leaf"], "manifest_leaves"), trees.select("group", F.col("place").alias("tree")), ["group"])
    leaves = written(leaves, "manifest_leaves")

    ground = leaves.select("tree", F.lit(0).alias("level"), "place", "size", F.col("leaf").alias("digest"))
    inner = _levels(ground, groups)
    roots = ground.filter("size = 1")
    for level in inner:
        roots = roots.unionByName(level.filter("size = 1").select(ground.columns))
    roots = written(roots, "manifest_roots")
    top = _levels(roots.select(F.lit(TOP).alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("place"), F.lit(groups).alias("size"), "digest"), groups)
    last = (top[-1] if top else roots).first()
    nodes = leaves.sparkSession.createDataFrame([], NODES)
    for level in inner + top:
        nodes = nodes.unionByName(level.select(_node(F.col("tree"), F.col("level"), F.col("place")).alias("node"), "parent", "slot", "children"))
    leaves = leaves.join(roots.select("tree", F.col("digest").alias("group_root")), "tree")
    return Manifest(leaves, written(nodes, "manifest_nodes"), last and last["digest"], groups)


def verify(manifest: Manifest, present: DataFrame) -> DataFrame:
    """Fold each row's present hash with its siblings in the manifest, and compare the outcome with the root.

    ``present`` has ``id`` and ``leaf``, the hash of the row as it is now.
    Rows that share an id meet in the order of their hashes. A row that is
    gone counts as an empty hash, and a new one has no result. Returns ``id,
    leaf, group_root, root, proof_sha256`` (the digest of all siblings from
    the leaf to the root), ``folded_root`` and ``verified``.
    """
    spark = manifest.nodes.sparkSession
    copy = F.row_number().over(Window.partitionBy("id").orderBy("leaf")).alias("copy")
    now = present.select("id", copy, F.col("leaf").alias("now"))
    leaves = join_groups(manifest.leaves.select("*", copy), now, ["id", "copy"], "left").withColumn("level", F.lit(0))
    leaves = leaves.withColumns(_links(manifest.groups))

    alone = F.col("size") == 1
    run = F.when(alone, _node(F.col("tree"), F.lit(0), F.lit(0))).otherwise(F.col("parent"))
    member = F.struct("place", "id", "leaf", F.coalesce("now", F.lit("")).alias("now"))
    runs = leaves.groupBy(run.alias("run"), "group_root").agg(
        F.sort_array(F.collect_list(member)).alias("members"), F.first(F.when(alone, F.struct("parent", "slot"))).alias("_alone"))
    before = lambda i: F.array_join(F.slice("members.leaf", F.lit(1), i), "")
    after = lambda i: F.array_join(F.slice("members.leaf", i + 2, F.lit(CHILDREN)), "")
    hashed = F.transform("members", lambda m, i: F.sha2(F.concat(before(i), m["now"], after(i)), 256))
    single = F.col("run.level") == 0
    runs = runs.withColumns({
        "folded": F.when(single, F.col("members.now")).otherwise(hashed),
        "beside": F.transform("members", lambda m, i: F.concat(before(i), after(i))),
    })
    links = manifest.nodes.select(F.col("node").alias("run"), "parent", "slot")
    runs = written(runs.join(links, "run", "left").withColumns({
        "parent": F.when(single, F.col("_alone.parent")).otherwise(F.col("parent")),
        "slot": F.when(single, F.col("_alone.slot")).otherwise(F.col("slot")),
    }).drop("_alone"), "manifest_runs")

    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")
    try:
        tops = written(spark.sql(CLIMB, runs=runs.select("run", "parent", "slot", "folded"), nodes=manifest.nodes), "manifest_climbs")
    finally:
        spark.conf.set(ROW_LIMIT, limit)

    each = F.inline(F.arrays_zip("members", "beside", tops["folded"]))
    found = runs.drop("folded").join(tops, "run").select("group_root", "above", each)
    return found.select(
        "members.id", "members.leaf", "group_root", F.lit(manifest.root).alias("root"),
        F.sha2(F.concat("beside", "above"), 256).alias("proof_sha256"), F.col("folded").alias("folded_root"),
        (F.col("folded") == F.lit(manifest.root)).alias("verified"),
    )
