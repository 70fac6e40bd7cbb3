"""Quality counts against a plain restatement, and the verdict on odd texts."""

import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from demandtree.llm.quality_rules import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def judged(spark, texts):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    out = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, kept string"))
    return {row.doc.doc_id: row for row in out.collect()}


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet="ab# \n\t ", max_size=120), min_size=1, max_size=30))
def test_counts_match_plain_python(spark, texts):
    for i, row in judged(spark, texts).items():
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == counts(texts[i])


def test_odd_texts(spark):
    clean = " ".join(f"the river{i} ran" for i in range(20))
    long_text = " ".join(f"the word{i}" for i in range(30_000))
    rows = judged(spark, [None, "", clean, clean + "\n" + clean, "*** ".join("abcdefghijklmnopqrstuvwxyz"), long_text])
    assert [rows[i].kept for i in range(6)] == [False, False, True, False, False, True]
    assert rows[3].base_failed and rows[3].n_repeat_words == 120
    assert rows[2].doc.kept == "x"


def test_empty_table(spark):
    assert judged(spark, [])  == {}
