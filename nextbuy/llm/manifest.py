"""Merkle manifests: proofs that rows belong to a table as it was recorded.

Every row is a leaf. The leaves of a group (a source, say) form a tree of their own,
and the roots of these trees, in the order of the groups, form the tree above them.
A node carries the interval of leaf ranks that it covers. Nodes find their parents by
a join on the interval's place at the next level, and a node's siblings are what is
left of the parent's interval without its own. A row's path to the root therefore
comes down the tree, shared by all rows below a node until the last level, and no
task ever sees a whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nextbuy.sources.storage import cut

PATH = "array<struct<left:string,right:string>>"


def row_digest(*values: Column | str) -> Column:
    """SHA-256 (lower-case hex) of a row's values, each as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(F.transform(nodes, lambda n: n["digest"]), "")


def _numbered(rows: DataFrame, group: str, *order: str) -> tuple[DataFrame, int]:
    """Leaves with ``tree`` (a number per group, in the groups' order) and their interval ``lo``, ``hi`` of ranks.

    Also the size of the largest group. Rows are sorted in ranges; only counts per range and group are summed up.
    """
    sort = [group, *order]
    ranges = rows.repartitionByRange(*sort).sortWithinPartitions(*sort)
    placed = cut(ranges.withColumn("place", F.monotonically_increasing_id()), "merkle-leaves")
    part = F.shiftright("place", 33)
    counts = placed.groupBy(F.col(group).alias("group"), part.alias("part")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")
    )
    whole = Window.partitionBy("group")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = cut(
        counts.select(
            "group",
            "part",
            F.min("first").over(whole).alias("tree"),
            F.sum("rows").over(whole).alias("size"),
            (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        ),
        "merkle-ranges",
    )
    lo = F.col("place") + F.col("shift")
    leaves = placed.join(parts, placed[group].eqNullSafe(parts["group"]) & (part == parts["part"])).select(
        "tree", "size", lo.alias("lo"), (lo + 1).alias("hi"), *rows.columns
    )
    return leaves, parts.agg(F.max("size")).first()[0] or 0


def _levels(leaves: DataFrame, most: int, arity: int) -> list[DataFrame]:
    """The nodes of every level, leaves first. A tree ends at the level where one node covers all its leaves."""
    levels, width = [leaves], 1
    while width < most:
        place = F.expr(f"lo div {width * arity}").alias("place")
        children = F.sort_array(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children")
        families = levels[-1].where(F.col("size") > width).groupBy("tree", "size", place).agg(children)
        nodes = families.select(
            "tree",
            "size",
            F.col("children")[0]["lo"].alias("lo"),
            F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(_joined(F.col("children")), 256).alias("digest"),
            "children",
        )
        levels.append(cut(nodes, "merkle-level"))
        width *= arity
    return levels


def _roots(levels: list[DataFrame], arity: int) -> DataFrame:
    """(tree, digest) of the node that covers each whole tree."""
    ends = [nodes.where(F.col("size") <= arity**k).select("tree", "digest") for k, nodes in enumerate(levels)]
    out = ends[0]
    for end in ends[1:]:
        out = out.unionByName(end)
    return out


def _with_paths(levels: list[DataFrame], arity: int, above: DataFrame) -> DataFrame:
    """Leaves with ``path``, from their siblings up to the root, and the other columns of ``above`` (tree, path, ...)."""
    extra = [c for c in above.columns if c not in ("tree", "path")]
    found = None
    for k in reversed(range(len(levels))):
        width, nodes = arity**k, levels[k]
        here = nodes.where(F.col("size") <= width).join(above, "tree").select(*nodes.columns, "path", *extra)
        if found is not None:
            n, p = nodes.where(F.col("size") > width).alias("n"), found.alias("p")
            place = [F.expr(f"{side}.lo div {width * arity}") for side in "np"]
            inside = (F.col("p.lo") <= F.col("n.lo")) & (F.col("n.hi") <= F.col("p.hi"))
            siblings = F.struct(
                _joined(F.filter("p.children", lambda c: c["hi"] <= F.col("n.lo"))).alias("left"),
                _joined(F.filter("p.children", lambda c: c["lo"] >= F.col("n.hi"))).alias("right"),
            )
            below = n.join(p, (F.col("n.tree") == F.col("p.tree")) & (place[0] == place[1]) & inside).select(
                "n.*", F.concat(F.array(siblings), "p.path").cast(PATH).alias("path"), *[f"p.{c}" for c in extra]
            )
            here = here.unionByName(below)
        found = here
    return found


def membership_proofs(
    docs: DataFrame,
    content: Sequence[str],
    id_col: str = "doc_id",
    group_col: str = "source",
    keep: Sequence[str] = (),
    arity: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: id, ``keep`` columns, ``leaf``, ``subroot`` of its group, ``root`` and ``path``.

    ``leaf`` is the digest of the ``content`` columns. Leaves stand in the order of ids (null first, equal ids by
    digest), groups in the order of their names (null first). ``arity`` neighbours make a node; the last ones may be
    fewer. ``path`` lists, level by level, the digests left and right of the row's own. An empty table gives no rows.
    """
    read = docs.select(
        docs[group_col].alias("group_name"),
        docs[id_col].alias("row_id"),
        row_digest(*[docs[c] for c in content]).alias("digest"),
        F.struct(F.lit(0).alias("_"), *[docs[c] for c in keep]).alias("kept"),
    )
    leaves, most = _numbered(cut(read, "merkle-digests"), "group_name", "row_id", "digest")
    levels = _levels(leaves, most, arity)
    subroots = _roots(levels, arity).select(F.lit(0).alias("all"), F.col("tree").alias("group_tree"), "digest")
    tops, groups = _numbered(cut(subroots, "merkle-subroots"), "all", "group_tree")
    upper = _levels(tops, groups, arity)
    end = _roots(upper, arity).first()
    root = None if end is None else end["digest"]
    start = tops.select("tree").distinct().withColumn("path", F.array().cast(PATH))
    above = cut(
        _with_paths(upper, arity, start).select(F.col("group_tree").alias("tree"), "path", F.col("digest").alias("subroot")),
        "merkle-upper-paths",
    )
    return _with_paths(levels, arity, above).select(
        F.col("row_id").alias(id_col),
        *[F.col("kept")[c].alias(c) for c in keep],
        F.col("digest").alias("leaf"),
        "subroot",
        F.lit(root).cast("string").alias("root"),
        "path",
    )


def path_digest(path: Column | str) -> Column:
    """SHA-256 of all digests on a path, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf leads to. It equals the manifest's root only if the leaf is the recorded one."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))
