"""Spelling variants against brute force on small invented words."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from demandtree.llm.spelling_variants import letter_runs, near_words, spelling_variants


def _near(a, b):
    """Whether one inserted, deleted or replaced letter turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def _words(seed=3):
    rng = random.Random(seed)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(120)}
    words |= {"aaaaaa", "aaaaaaa", "aaaaaaaa", "baaaaaa", "aaaaaab", "lonely"}
    long = "".join(rng.choice("abc") for _ in range(65))
    words |= {long[:64], long, long + "c", "b" + long, long[:30] + "x" + long[31:], long[:64] + "ab", long * 40, long * 40 + "a"}
    return sorted(words)


def test_near_words_equal_brute_force(spark):
    words = _words()
    found = sorted(map(tuple, near_words(spark.createDataFrame([(w,) for w in words], "word string")).collect()))
    assert found == sorted((a, b) for a in words for b in words if _near(a, b))


def test_forms_and_roots_equal_brute_force(spark):
    rng = random.Random(4)
    words = {w: rng.choice([1, 4, 5, 6, 25, 30, 130, 700]) for w in _words(5)[:90]} | {"tiny": 50, "number": 5, "numbers": 25, "numberss": 125}
    uses = [(w, "clashing") for w, n in words.items() for _ in range(n)] + [(None, None)] * 9
    rng.shuffle(uses)
    kept = {w: n for w, n in words.items() if n >= 5 and len(w) >= 6}
    forms = {}
    for w, n in kept.items():
        best = min(((-kept[x], x) for x in kept if _near(w, x)), default=(0, None))
        forms[w] = best[1] if -best[0] >= 5 * n else None
    want = []
    for w, n in kept.items():
        root = w
        while forms[root]:
            root = forms[root]
        want.append((w, forms[w], root, n, sum(_near(w, x) for x in kept), kept.get(forms[w])))
    assert ("number", "numbers", "numberss", 5, 1, 25) in want
    found = spelling_variants(spark.createDataFrame(uses, "word string, n string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    assert spelling_variants(spark.createDataFrame([("number",)] * 7, "word string")).collect() == [("number", None, "number", 7, 0, None)]


def test_runs_of_letters(spark):
    texts = [("NUMBER numb3r Études-abcdefĀghijkl short",), (None,), ("",)]
    got = spark.createDataFrame(texts, "text string").select(letter_runs(F.col("text"), 6)).collect()
    assert [r[0] for r in got] == [["number", "Études", "abcdef", "ghijkl"], [], []]
