"""The corpus pipeline: from raw documents to tokens, one written table per stage.

Each stage takes (spark, docs, folder of input tables) and returns the documents
that the next one works on; the last adds their tokens.  Extra columns pass
through all stages, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.llm.line_dedup import drop_repeated_lines
from demandtree.llm.minhash_dedup import near_duplicates
from demandtree.llm.quality_rules import judge_quality
from demandtree.llm.queries import model_file
from demandtree.llm.sentencepiece_codec import encode_texts
from demandtree.llm.source_mix import mixed_documents
from demandtree.llm.tables import stored


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules, repeated rows included; null and empty texts don't."""
    return judge_quality(docs).filter("kept").select("doc.*")


def lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that a later document repeats; null texts become empty, and no row is dropped."""
    cleaned = drop_repeated_lines(docs).select("doc.*", F.col("kept_text").alias("__kept_text"))
    return cleaned.withColumns({"text": F.col("__kept_text"), "n_chars": F.char_length("__kept_text").cast("long")}).drop("__kept_text")


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id.

    Texts without words are copies of nothing.  Rows that repeat the kept id stay.
    """
    kept = near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["doc_id"]), "left_semi")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the sources' target proportions; one taken twice comes twice, and one without words never."""
    return mixed_documents(docs)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their piece ids as ``token_ids``: null for a null text, none for an empty one."""
    return encode_texts(docs, model_file())


STAGES = [("quality", quality), ("lines", lines), ("near_copies", near_copies), ("mix", mix), ("tokens", tokens)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, folder)
