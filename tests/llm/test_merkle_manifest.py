"""Merkle manifests against a plain recomputation on small invented rows."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from demandtree.llm.merkle_manifest import build_manifest, prove, verify_rows

SCHEMA = "id long, source string, text string, root string, rank string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_h(*levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def _siblings(levels, at):
    for level in levels[:-1]:
        run = level[at // 16 * 16:at // 16 * 16 + 16]
        yield run[:at % 16], run[at % 16 + 1:]
        at //= 16


def _brute(rows, altered):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        groups[source].sort(key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r)))
        trees[source] = _levels([_leaf(r) for r in groups[source]])
    top = _levels([trees[s][-1][0] for s in order])
    out = []
    for at, source in enumerate(order):
        for place, row in enumerate(groups[source]):
            path = [*_siblings(trees[source], place), *_siblings(top, at)]
            found = _leaf(altered(row))
            for left, right in path:
                found = _h(*left, found, *right)
            out.append((row[0], _leaf(row), trees[source][-1][0], top[-1][0], _h(*[x for pair in path for side in pair for x in side]),
                        found, found == top[-1][0]))
    return out


def _rows(sizes):
    return [(i, source, None if i % 7 == 0 else "" if i % 11 == 0 else f"Text {i} \u00e9" * (i % 5), "a clashing", "column")
            for source, n in sizes.items() for i in range(n)]


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 5}, {"web": 300, "b": 1, None: 17, "": 16, "\u00e9": 2},
                                   {f"s{i}": 1 + i % 3 for i in range(40)}])
def test_equals_plain_recomputation(spark, sizes):
    rows = _rows(sizes)
    rows += rows[-1:] * 20 + [(None, "a", "no id", None, None)]
    columns = {name: F.col(name) for name in ("id", "source", "text")}
    found = verify_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), columns, "source", "id",
                        {"text": F.when(F.col("id") % 3 == 0, F.upper("text")).otherwise(F.col("text"))})
    want = _brute(rows, lambda r: (*r[:2], r[2].upper() if r[0] is not None and r[0] % 3 == 0 and r[2] is not None else r[2]))
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)


def test_empty_table_and_chosen_rows(spark):
    columns = {"id": F.col("id"), "text": F.col("text")}
    assert verify_rows(spark.createDataFrame([], SCHEMA), columns, "source", "id").collect() == []
    rows = spark.range(500).select(F.lit("a").alias("group"), F.col("id").alias("order"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    manifest = build_manifest(rows)
    proven = prove(manifest, manifest.leaves.filter("order in (3, 499)")).collect()
    assert sorted(r["order"] for r in proven) == [3, 499]
    for row in proven:
        found = row.leaf
        for left, right in row.path:
            found = _h(left, found, right)
        assert found == row.root == manifest.root().first().root
