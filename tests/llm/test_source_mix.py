"""Targets and quotas against plain restatements, and the words taken."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from demandtree.llm.source_mix import apportion, mix_sources, mixed_documents


def targets(sizes, weights=(5, 2, 1)):
    """Share, stop the full ones, share the excess again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    got, open_, left = {}, set(order), 1.5 * sum(sizes.values())
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > 2 * sizes[s]}
        if not full:
            return got | {s: rate * weight[s] for s in open_}
        for s in full:
            got[s] = 2.0 * sizes[s]
            left -= got[s]
        open_ -= full
    return got


def sample(rng, n=1500):
    return [(i, " ".join(["w"] * rng.randrange(0, 200)), rng.choice(["a", "a", "a", "b", "É", "c", "d", None])) for i in range(n)]


def test_mix(spark):
    docs = sample(random.Random(2)) + [(5000, None, "a"), (5001, "w " * 20_000, "zz"), (None, "a b c", "b")]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, source string, size int")
    rows = mix_sources(frame).collect()
    sizes, taken = defaultdict(int), defaultdict(int)
    for row in rows:
        sizes[row.source] += row["size"]
        taken[row.source] += row.taken
        assert 0 <= row.taken <= 2 * row["size"]
    assert len(rows) == len(docs)
    wanted = targets(sizes)
    for row in rows:
        assert row.source_size == sizes[row.source] and abs(row.target - wanted[row.source]) < 1e-6
    for source, words in wanted.items():
        assert abs(taken[source] - words) < 0.02 * words + 20
    assert sorted(rows, key=str) == sorted(mix_sources(frame.repartition(7)).collect(), key=str)
    whole = mixed_documents(frame)
    assert whole.columns == frame.columns and 1.3 < sum(len(r.text.split()) for r in whole.collect()) / sum(sizes.values()) < 1.6


def test_highest_quotients(spark):
    votes = {1: 53_000.0, 2: 24_000.0, 3: 23_000.0}
    frame = spark.createDataFrame([(0, k, v) for k, v in votes.items()], "shard int, source_key long, wanted double")
    quotients = sorted(((v / (2 * s + 1), k) for k, v in votes.items() for s in range(21)), reverse=True)[:21]
    block = sum(votes.values()) / 21
    for row in apportion(frame, 7).collect():
        assert round(row.quota / block) == sum(k == row.source_key for _, k in quotients)


def test_sources_of_a_shard_get_whole_blocks(spark):
    docs = [(i, "w " * 50, "aab"[i % 3]) for i in range(3000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    found = {r.source: r for r in mix_sources(frame, shards=1, blocks=10).groupBy("source").agg(
        F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    block = sum(r.target for r in found.values()) / 20
    for r in found.values():
        assert abs(r.taken / block - round(r.taken / block)) < 0.001 and abs(r.taken - r.target) <= block


def test_single_words_by_highest_quotients(spark):
    rng = random.Random(4)
    votes = [(shard, k, rng.choice([0.0, 0.4, 1.0, 7.5, rng.random() * 10 ** rng.randrange(5)])) for shard in range(12) for k in range(9)]
    granted = {(r.shard, r.source_key): r.quota for r in apportion(spark.createDataFrame(votes, "shard int, source_key long, wanted double")).collect()}
    for shard in range(12):
        wanted = {k: v for s, k, v in votes if s == shard}
        n = max(1, round(sum(wanted.values())))
        quotients = sorted(((-v / (2 * s + 1), k) for k, v in wanted.items() if v for s in range(int(2 * v) + 10)))[:n]
        for k in wanted:
            assert round(granted[shard, k] * n / sum(wanted.values())) == sum(k == key for _, key in quotients)


def test_small_sources_stay_in_the_mix(spark):
    docs = [(i, "w " * 20_000, "ab"[i % 2]) for i in range(200)] + [(1000 + i, "v v v", "small") for i in range(40)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    small = mix_sources(frame).filter("source = 'small'").collect()
    assert {r.target for r in small} == {240.0} and abs(sum(r.taken for r in small) - 240) <= 8
    assert mixed_documents(frame).filter("source = 'small'").count() >= 76


def test_no_documents(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(frame).collect() == [] and mixed_documents(frame).collect() == []
