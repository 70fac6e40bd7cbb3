"""Each stage of the corpus pipeline on odd rows: nulls, empty, very long and repeated texts, clashing columns."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, kept_text string, size int, token_ids string"
FACTS = ("The river rises in spring because snow melts in the hills, and farmers who live near the banks have learned to "
         "move their animals to the higher fields before the first warm week of the year comes around again")
OTHER = ("She opened the small shop on a quiet street with the money that her aunt had left, and it was soon known for "
         "bread that people from all over the town would come to buy early in the morning")
JUNK = "$$$ ### *** " * 40
LONG = "\n".join(f"In the year {i} the people of the village number {i * 7} built a bridge and it was the {i}th of its kind" for i in range(4000))
SHARED = "This long line stands in each of the three notes"
NOTES = [f"{SHARED}\n{letter} note that is about the {topic} and what it was to the people of that time"
         for letter, topic in zip("ABC", ("harbour", "railway", "market"))]


def rows():
    texts = [FACTS, FACTS + " indeed", OTHER, OTHER, LONG, JUNK, "", None, *NOTES]
    docs = [(i, "ab"[i % 2], "en", len(text or ""), text, "x", 1, "y") for i, text in enumerate(texts)]
    return docs + [docs[2], (None, None, None, None, OTHER + " null", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA)


def applied(spark, name, docs):
    return dict(corpus_pipeline.STAGES)[name](spark, docs, "")


def test_quality_drops_junk_and_keeps_prose(spark, docs):
    out = applied(spark, "quality", docs)
    assert out.schema == docs.schema
    texts = [r.text for r in out.collect()]
    assert not {JUNK, "", None} & set(texts)
    assert texts.count(OTHER) == 3 and {FACTS, LONG} <= set(texts)


def test_lines_stay_in_the_last_document_only(spark, docs):
    out = applied(spark, "lines", docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r for r in out.collect() if r.doc_id is not None}
    assert [SHARED in got[i].text for i in (8, 9, 10)] == [False, False, True]
    assert got[4].text == LONG and got[7].text == "" and got[8].n_chars == len(got[8].text)
    assert out.count() == docs.count()


def test_one_of_each_group_of_near_copies_stays(spark, docs):
    out = applied(spark, "near_copies", docs)
    assert out.columns == docs.columns
    ids = [r.doc_id for r in out.collect()]
    assert 0 in ids and 1 not in ids  # near copies
    assert 2 in ids and 3 not in ids  # equal texts
    assert {4, 5, 6, 7, 8, 9, 10} <= set(ids)


def test_mix_repeats_whole_documents(spark, docs):
    out = applied(spark, "mix", docs)
    assert out.columns == docs.columns
    known = {(r.doc_id, r.text) for r in docs.collect()}
    assert {(r.doc_id, r.text) for r in out.collect()} <= known
    assert out.filter("text IS NULL OR text = ''").count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no model file")
def test_tokens_replace_a_column_of_that_name(spark, docs):
    out = applied(spark, "tokens", docs)
    assert sorted(out.columns) == sorted(docs.columns)
    for r in out.collect():
        assert r.token_ids is None if r.text is None else bool(r.token_ids) == bool(r.text)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no model file")
def test_run(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/some/documents.parquet")
    docs.limit(0).write.parquet(f"{tmp_path}/none/documents.parquet")
    kept = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()}
    assert {5, 6, 7} & kept == set() and {4, 10} <= kept
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").collect() == []
