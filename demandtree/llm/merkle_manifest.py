"""A Merkle manifest of a dataset: one digest that vouches for every row, and proofs for single rows.

The manifest is a content-addressed graph.  A record maps the digest of a node
to the digests of its children, up to ``FANOUT`` of them; the rows' digests are
the leaves.  Each group of rows has a tree of its own, and the groups' roots are
the leaves of the tree above them.

A proof is found from the root.  A request for leaves descends record by record;
the digits of a leaf's rank choose the child, and the children not chosen are
collected.  Read backwards, these segments lead from the leaf up to the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtree.llm.tables import stored

FANOUT = 16
#: Siblings on either side of the path through one record.
SEGMENT = "array<struct<left: string, right: string>>"


@dataclass(frozen=True)
class Manifest:
    """``leaves`` are the rows with group_at and rank; ``groups`` hold group_at, n_leaves and subroot.

    ``records`` of the groups' trees, and of the tree over the groups, hold one
    digest and its children a row, by height above the leaves.
    """

    leaves: DataFrame
    groups: DataFrame
    group_records: list[DataFrame]
    top_records: list[DataFrame]

    def root(self) -> DataFrame:
        """One row with the root digest; none for an empty dataset."""
        if self.top_records:
            return self.top_records[-1].select(F.col("digest").alias("root"))
        return self.groups.select(F.col("subroot").alias("root"))


def encoded(*columns: Column) -> Column:
    """Each value as ``length:value`` in UTF-8, or ``-`` for null, so that no two rows read alike."""
    parts = []
    for column in columns:
        text = column.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.concat(*parts)


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def ranked(rows: DataFrame, *order: str) -> DataFrame:
    """``rows`` with ``rank``, their place from 0 within ``group``; no task sees more than its range of a group.

    Rows are cut into sorted ranges over all groups; counts per range give the
    ranks at which its groups go on.
    """
    ranges = stored(rows.repartitionByRange("group", *order).withColumn("range", F.spark_partition_id()), "ranges")
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("group", "range").agg(F.count("*").alias("n")).select(
        F.col("group").alias("of"), F.col("range").alias("in"), F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("range", "group").orderBy(*order)) - 1
    return (ranges.withColumn("place", place).join(starts, (F.col("range") == F.col("in")) & F.col("group").eqNullSafe(F.col("of")))
            .withColumn("rank", F.col("start") + F.col("place")).drop("range", "place", "of", "in", "start"))


def build_trees(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """The root of each tree and the records by height, of ``nodes`` (tree, n, rank, digest); ``n`` counts a tree's nodes.

    While a tree has several nodes, every ``FANOUT`` consecutive ones become the
    children of one; a single node is the root.
    """
    roots, records = nodes.filter("n = 1"), []
    while not (nodes := nodes.filter("n > 1")).isEmpty():
        runs = nodes.groupBy("tree", "n", F.floor(F.col("rank") / FANOUT).alias("run")).agg(
            F.sort_array(F.collect_list(F.struct("rank", "digest"))).getField("digest").alias("children"))
        above = stored(runs.select("tree", F.ceil(F.col("n") / FANOUT).alias("n"), F.col("run").alias("rank"),
                                   digest(F.array_join("children", "")).alias("digest"), "children"), "tree-nodes")
        # Equal nodes have equal children and share one record.
        records.append(stored(above.select("digest", "children").dropDuplicates(["digest"]), "tree-records"))
        nodes = above.drop("children")
        roots = roots.union(nodes.filter("n = 1"))
    return roots.select("tree", F.col("digest").alias("root")), records


def build_manifest(rows: DataFrame) -> Manifest:
    """The manifest of ``rows`` (group, order, leaf, and any others), whose digests are in ``leaf``.

    Within a group, leaves ascend by ``order``, then by digest; null comes first.
    Groups ascend likewise.  Repeated rows are leaves of their own.
    """
    leaves = stored(ranked(rows, "order", "leaf"), "leaves")
    sizes = leaves.groupBy("group").agg(F.count("*").alias("n_leaves")).select("n_leaves", F.col("group").alias("order"), F.lit(0).alias("group"))
    groups = stored(ranked(sizes, "order").select(F.col("order").alias("of"), F.col("rank").alias("group_at"), "n_leaves"), "groups")
    placed = stored(leaves.join(groups, F.col("group").eqNullSafe(F.col("of"))).drop("of"), "placed-leaves")
    subroots, group_records = build_trees(placed.select(F.col("group_at").alias("tree"), F.col("n_leaves").alias("n"), "rank", F.col("leaf").alias("digest")))
    groups = stored(groups.join(subroots, F.col("group_at") == F.col("tree"))
                    .select("group_at", "n_leaves", F.col("root").alias("subroot")), "subroots")
    tops = groups.select(F.lit(0).alias("tree"), groups.agg(F.count("*")).scalar().alias("n"), F.col("group_at").alias("rank"), F.col("subroot").alias("digest"))
    return Manifest(placed, groups, group_records, build_trees(tops)[1])


def _digit(rank: Column, height: int) -> Column:
    return (F.floor(rank / FANOUT**height) % FANOUT).cast("int")


def _segment(children: Column, chosen: Column) -> Column:
    joined = lambda start, n: F.array_join(F.slice(children, start, n), "")
    return F.struct(joined(F.lit(1), chosen).alias("left"), joined(chosen + 2, F.lit(FANOUT)).alias("right"))


def _descend(requests: DataFrame, records: DataFrame, digit: Column) -> DataFrame:
    """``requests`` one record further: ``at`` becomes the chosen child, and its siblings are added to ``path``."""
    found = requests.join(records, requests["at"] == records["digest"]).withColumn("digit", digit)
    return found.withColumns({"path": F.concat("path", F.array(_segment(F.col("children"), F.col("digit")))),
                              "at": F.get("children", F.col("digit"))}).drop("digest", "children", "digit")


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """All leaves of the manifest, or the rows ``wanted`` of them, with ``root`` and ``path``: siblings from the leaf to the root.

    Leaves under the same last record share one request until they part.
    """
    leaves = (manifest.leaves if wanted is None else wanted).withColumn("run", F.floor(F.col("rank") / FANOUT))
    requests = leaves.select("group_at", "n_leaves", "run").distinct().withColumn("root", manifest.root().scalar())
    requests = requests.withColumns({"at": F.col("root"), "path": F.array().cast(SEGMENT)})
    for height in reversed(range(len(manifest.top_records))):
        requests = _descend(requests, manifest.top_records[height], _digit(F.col("group_at"), height))
    # Trees differ in height: a request waits at its subroot until the records reach down to it.
    for height in reversed(range(1, len(manifest.group_records))):
        high = F.col("n_leaves") > FANOUT**height
        below = _descend(requests.filter(high), manifest.group_records[height], _digit(F.col("run"), height - 1))
        requests = below.unionByName(requests.filter(~high))
    if not manifest.group_records:
        proven = leaves.join(requests.drop("n_leaves"), ["group_at", "run"])
    else:
        last = manifest.group_records[0]
        runs = requests.join(last, (requests["at"] == last["digest"]) & (F.col("n_leaves") > 1), "left").drop("n_leaves", "digest")
        proven = leaves.join(runs, ["group_at", "run"])
        proven = proven.withColumn("path", F.when(F.col("n_leaves") > 1, F.concat("path", F.array(
            _segment(F.col("children"), _digit(F.col("rank"), 0))))).otherwise(F.col("path"))).drop("children")
    return proven.withColumn("path", F.reverse("path")).drop("run", "at")


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf digest and its path lead to."""
    return F.aggregate(path, leaf, lambda below, step: digest(F.concat(step["left"], below, step["right"])))


def proof_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf to the root."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def verify_rows(table: DataFrame, columns: dict[str, Column], group: str, order: str, received: dict[str, Column] | None = None) -> DataFrame:
    """Per row of ``table``: order, leaf, subroot, root, proof_sha256, folded_root, verified.

    A leaf vouches for ``columns``.  ``received`` replaces some of them by their
    values in a copy that is to be checked against the manifest: ``folded_root``
    is what the copy's leaf and the original siblings lead to, and ``verified``
    says whether that is the root.  Null and empty values differ, repeated rows
    are checked one by one, and an empty table gives no rows.
    """
    copy = columns | (received or {})
    rows = table.select(table[group].alias("group"), table[order].alias("order"), digest(encoded(*columns.values())).alias("leaf"),
                        digest(encoded(*copy.values())).alias("copy_leaf"))
    manifest = build_manifest(rows)
    subroots = manifest.groups.select("group_at", "subroot")
    folded = fold(F.col("copy_leaf"), F.col("path"))
    return (prove(manifest).select("group_at", "order", "leaf", "root", proof_digest(F.col("path")).alias("proof_sha256"), folded.alias("folded_root"))
            .join(subroots, "group_at")
            .select("order", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))
