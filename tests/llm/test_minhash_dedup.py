"""Near-duplicate components against all pairs."""

import random
from itertools import combinations

from demandtree.llm import minhash_dedup
from demandtree.llm.minhash_dedup import near_duplicates
from demandtree.llm.tables import stored


def brute(docs, size):
    def shingled(text):
        words = (text or "").split()
        return {tuple(words[i:i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()
    sets = [shingled(text) for _, text in docs]
    root = list(range(len(docs)))
    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in combinations(range(len(docs)), 2):
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
            root[find(j)] = find(i)
    least = {}
    for i, (doc_id, _) in enumerate(docs):
        least[find(i)] = min(least.get(find(i), doc_id), doc_id)
    return sorted((doc_id, len(sets[i]), least[find(i)], least[find(i)] == doc_id) for i, (doc_id, _) in enumerate(docs))


def run(spark, docs, size):
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, bands int")
    return sorted(tuple(r) for r in near_duplicates(frame, shingle_words=size).collect())


def test_groups_of_near_copies(spark):
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    docs = []
    for i in range(150):  # copies that drift apart, so that some are linked through others only
        base[rng.randrange(150)] = f"v{i}"
        docs.append((i, " ".join(base)))
    for i in range(150, 260):
        docs.append((i, " ".join(f"w{rng.randrange(500)}" for _ in range(rng.randrange(1, 60)))))
    docs += [(260, None), (261, ""), (262, " \n"), (263, "one"), (264, "one"), (265, docs[3][1]), (266, "word " * 40_000)]
    rng.shuffle(docs)
    assert run(spark, docs, 2) == brute(docs, 2)
    assert run(spark, docs, 5) == brute(docs, 5)


def test_missing_ids_and_no_rows(spark):
    assert run(spark, [], 5) == []
    frame = spark.createDataFrame([(None, "a b c"), (None, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicates(frame).collect()] == [(None, 1, None, True)] * 2


def test_only_texts_that_share_a_bucket_are_compared(spark, monkeypatch):
    tables = {}
    def keep(df, name):
        tables[name] = stored(df, name)
        return tables[name]
    monkeypatch.setattr(minhash_dedup, "stored", keep)
    rng = random.Random(8)
    docs = [(i, " ".join(f"w{rng.randrange(10**6)}" for _ in range(60))) for i in range(50)]
    docs += [(50, docs[7][1] + " end"), (51, docs[9][1])]
    assert run(spark, docs, 2) == brute(docs, 2)
    assert {row.id for row in tables["compared-texts"].collect()} == {7, 50}
    assert set(tables["band-members"].columns) == {"id", "bucket"}


def test_rows_that_share_an_id_are_one_document(spark):
    one, two = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    docs = [(1, one), (1, two), (1, two), (1, None), (2, one + " end"), (3, two + " end"), (4, two), (5, "other words")]
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = sorted((r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(frame, shingle_words=2).collect())
    assert found == [(1, 0, 1, True), (1, 59, 1, True), (1, 59, 1, True), (1, 59, 1, True), (2, 60, 1, False),
                     (3, 60, 1, False), (4, 59, 1, False), (5, 1, 5, True)]
