"""Shard sizes, slots and checksums."""

import random
import zlib
from collections import defaultdict

from demandtree.llm.kd_sharding import shard_documents


def test_even_shards(spark):
    rng = random.Random(8)
    docs = [(i, "é" * rng.randrange(300), rng.choice("aaaaab"), None if i % 7 else "x", 1) for i in range(6000)]
    docs += [(6000, None, None, None, 1), (None, "a", "a", "en", 1), docs[5], docs[5]]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, size int")
    rows = shard_documents(frame, 24).collect()
    assert len(rows) == len(docs)
    sizes, slots = defaultdict(int), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row["size"]
        slots[row.shard].append(row.slot)
    assert set(sizes) == set(range(24)) and max(sizes.values()) < 1.02 * min(sizes.values()) + 1200
    assert all(sorted(found) == list(range(len(found))) for found in slots.values())
    texts = {d[0]: d[1] for d in docs}
    assert all(r["size"] == len((texts[r.doc_id] or "").encode()) + 8
               and r.text_crc32 == zlib.crc32((texts[r.doc_id] or "").encode()) for r in rows)


def test_few_rows(spark):
    frame = spark.createDataFrame([(1, "a"), (1, "a")], "doc_id long, text string")
    assert sorted(r.slot for r in shard_documents(frame, 4).collect()) == [0, 1]
    assert shard_documents(frame.limit(0), 4).collect() == []


def test_documents_alike_in_metadata_stay_together(spark):
    docs = [(i, "x" * 100, "ab"[i % 2], "en") for i in range(2000)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, lang string")
    shards = defaultdict(set)
    for row in shard_documents(frame, 2).collect():
        shards[row.shard].add("ab"[row.doc_id % 2])
    assert sorted(map(sorted, shards.values())) == [["a"], ["b"]]
