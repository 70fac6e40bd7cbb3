"""Jobs over the corpus tables; each takes (spark, folder of input tables)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.llm.embedding_dedup import similar_embeddings
from demandtree.llm.kd_sharding import shard_documents
from demandtree.llm.line_dedup import drop_repeated_lines
from demandtree.llm.minhash_dedup import near_duplicates
from demandtree.llm.nearest_neighbours import nearest_neighbours
from demandtree.llm.quality_rules import judge_quality
from demandtree.llm.secret_scan import find_secrets, secret_report
from demandtree.llm.sentencepiece_codec import decode_tokens, encode_texts
from demandtree.llm.source_mix import mix_sources
from demandtree.llm.url_rules import UrlRule, judge_urls
from demandtree.llm.warc_archive import archived_pages

URL_RULES = (
    UrlRule("org", "/", "allow"),
    UrlRule("example.org", "/es/", "block"),
    UrlRule("example.org", "/en/1", "block"),
    UrlRule("com", "/fr/", "allow"),
    UrlRule("com", "/de/", "block"),
)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def model_file() -> str:
    """The piece model in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts and the quality verdict of every document."""
    return (judge_quality(_table(spark, folder, "documents"))
            .select("doc.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because other documents hold them, and a digest of what stays."""
    return (drop_repeated_lines(_table(spark, folder, "documents"))
            .select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document, by word pairs."""
    return near_duplicates(_table(spark, folder, "documents"), shingle_words=2)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the training mix takes from every document."""
    return mix_sources(_table(spark, folder, "documents")).drop("text_key")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and the text that they decode to."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = encode_texts(docs, model_file()).drop("text")
    return decode_tokens(encoded, model_file()).select("doc_id", F.size("token_ids").alias("n_tokens"), "token_ids", "decoded")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding among those with its label."""
    return similar_embeddings(_table(spark, folder, "embeddings"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    return nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its WARC record reads after a round trip."""
    return archived_pages(_table(spark, folder, "pages"))


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The URL rule that decides on every page."""
    return judge_urls(_table(spark, folder, "pages"), URL_RULES)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, by kind, with all their spans."""
    return secret_report(find_secrets(_table(spark, folder, "documents")))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, for 24 shards of near equal size."""
    return (shard_documents(_table(spark, folder, "documents"), 24)
            .withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")})
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
