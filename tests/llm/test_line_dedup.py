"""Dropped lines against a plain restatement."""

import random
import string
from collections import defaultdict

from pyspark.sql import functions as F

from demandtree.llm.line_dedup import KEY, LineRuns, _sorted_scans, drop_repeated_lines

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(docs):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(list)
    for doc_id, text in docs:
        for line in {key(line) for line in (text or "").split("\n")}:
            holders[line].append(-1 if doc_id is None else doc_id)
    out = []
    for doc_id, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 20 or len(holders[key(line)]) < 3
                or max(holders[key(line)]) == (-1 if doc_id is None else doc_id)]
        out.append((doc_id, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=str)


def run(spark, docs):
    frame = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, n_lines int")
    return sorted([(r.doc.doc_id, r.n_lines, r.n_dropped, r.kept_text)
                   for r in drop_repeated_lines(frame).collect()], key=str)


def test_random_documents(spark):
    rng = random.Random(1)
    pool = [f"A shared line number {i} of some length" for i in range(12)] + ["short", "", "  \t", "É" * 20, "x" * 50_000]
    docs = [(i, "\n".join(rng.choice([str.upper, str, lambda s: f" {s}\r"])(rng.choice(pool)) for _ in range(rng.randrange(6))))
            for i in range(60)]
    docs += [(None, pool[0]), (61, None), (62, ""), docs[5], docs[5], (7, pool[1])]
    assert run(spark, docs) == expected(docs)


def test_no_documents(spark):
    assert run(spark, []) == []


def test_text_ids(spark):
    line = "the same line in all of them"
    docs = spark.createDataFrame([(name, line) for name in ("a", "b9", "b10")], "doc_id string, text string")
    assert {r.doc.doc_id: r.n_dropped for r in drop_repeated_lines(docs).collect()} == {"a": 1, "b9": 0, "b10": 1}


def test_a_later_crawl_builds_on_stored_runs(spark, tmp_path):
    rng = random.Random(2)
    pool = [f"A shared line number {i} of some length" for i in range(40)]
    docs = [(i, "\n".join(rng.sample(pool, 3))) for i in range(60)]
    crawls = [docs[20:40], docs[:20], docs[40:]]
    for n, crawl in enumerate(crawls, 1):
        frame = spark.createDataFrame(crawl, "doc_id long, text string")
        got = {r.doc.doc_id: r.kept_text for r in drop_repeated_lines(frame, history=str(tmp_path)).collect()}
        seen = {i: kept for i, _, _, kept in expected([doc for part in crawls[:n] for doc in part])}
        assert got == {i: seen[i] for i, _ in crawl}


def test_stored_runs_are_joined_in_place(spark, tmp_path):
    lines = spark.range(5000).select(F.xxhash64("id").alias("hash1"), F.xxhash64("id", "id").alias("hash2"), F.lit(1).alias("doc_id"))
    runs = LineRuns(spark, str(tmp_path), 1)
    runs.add(lines)
    (run,) = runs._runs()
    with _sorted_scans(spark):
        plan = run.hint("merge").join(run.withColumnRenamed("top_doc", "other"), KEY)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan and "Sort [" not in plan
