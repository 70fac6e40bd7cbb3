"""Web archives: writing WARC files, and reading them with verified record boundaries.

A record starts with a version line, but a payload may hold the same bytes.
Reading tasks therefore cut their file blocks at every version line and emit
candidates only: where a piece starts, and where its header says that the next
record starts.  Pointer jumping from the start of each file keeps the candidates
that the chain of records reaches; all other pieces belong to payloads.  Only
sizes and digests of the pieces are kept for this; the records are then read
from the archives again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demandtree.llm.tables import stored
from demandtree.llm.texts import let
from demandtree.session import new_run_folder, ship_package

VERSION = "WARC/1.0\r\n"
LINE, GAP = "\r\n", "\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
PIECE = ["file", "digest"]


def write_archives(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", html: str = "html",
                   min_bytes: int = 100) -> None:
    """One record per row of ``pages`` in uncompressed WARC files under ``folder``.

    Of rows with equal payloads of ``min_bytes`` or more, the one with the
    smallest key is written in full and the others as revisits of it.  Rows
    without a key are always written in full.  A null page is an empty payload.
    """
    payload = F.coalesce(pages[html], F.lit(""))
    rows = pages.select(pages[key].alias("key"), F.regexp_replace(F.coalesce(pages[url], F.lit("")), r"\s", "%20").alias("url"),
                        payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    large = rows.filter(F.octet_length("payload") >= min_bytes).select("key", "digest")
    # Written first: a join that shares its shuffle with an aggregation can't be split at a hot payload.
    first = stored(large.groupBy("digest").agg(F.min("key").alias("refers_to"), F.max("key").alias("last"))
                   .filter("refers_to < last").drop("last"), "first-copies")
    revisits = stored(large.join(first, "digest").filter("key <> refers_to").distinct(), "revisits")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    urn = lambda value: F.concat(F.lit("<urn:page:"), F.coalesce(value.cast("string"), F.lit("")), F.lit(">"))
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}"),
                    line("Content-Length", F.octet_length("payload").cast("string")), F.lit(LINE))
    block = F.concat(http, F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(VERSION), line("WARC-Type", F.when(again, "revisit").otherwise("response")), line("WARC-Record-ID", urn(F.col("key"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(again, F.concat(line("WARC-Refers-To", urn(F.col("refers_to"))), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit(LINE), block)
    rows.join(revisits, ["key", "digest"], "left").select(record.alias("value")).write.option("lineSep", GAP).text(folder)


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds ``at``, each piece's place in its file block; a block's pieces come in order."""
    now, at = None, 0
    for batch in batches:
        places = []
        for *block, size in zip(*(batch.column(name).to_pylist() for name in ("file", "block", "size"))):
            if block != now:
                now, at = block, 0
            places.append(at)
            at += size + len(VERSION)
        yield batch.append_column("at", pa.array(places, pa.int64()))


def _head(piece: Column) -> Column:
    return F.substring_index(piece, GAP, 1)


def _rest(piece: Column, head: Column, end: int = 0) -> Column:
    """What follows ``head`` and an empty line, without the last ``end`` characters."""
    return piece.substr(F.char_length(head) + len(GAP) + 1, F.greatest(F.char_length(piece) - F.char_length(head) - len(GAP) - end, F.lit(0)))


def _field(head: Column, name: str) -> Column:
    return F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1)


def reached_from_start(candidates: DataFrame) -> DataFrame:
    """The (file, position) that following ``next`` from each file's first record reaches.

    Every round doubles the length of the jumps, so a chain of n records takes
    log2(n) rounds.
    """
    jumps = candidates.select("file", "position", "next")
    reached = candidates.filter(F.col("position") == len(VERSION)).select("file", "position")
    while True:
        further = reached.join(jumps, ["file", "position"]).select("file", F.col("next").alias("position"))
        reached = stored(reached.union(further), "reached")
        longer = jumps.alias("a").join(jumps.alias("b"), (F.col("a.file") == F.col("b.file")) & (F.col("a.next") == F.col("b.position")))
        jumps = stored(longer.select("a.file", "a.position", "b.next"), "jumps")
        if jumps.isEmpty():
            return reached


def _located(lines: DataFrame) -> DataFrame:
    """file, digest, size, position and next of every piece; ``next`` is where its header says that another record starts."""
    head = _head(F.col("value"))
    sized = lines.select("file", F.col("_metadata.file_block_start").alias("block"), "digest", F.octet_length("value").cast("long").alias("size"),
                         F.octet_length(head).alias("head"), _field(head, "Content-Length").alias("length"))
    pieces = stored(sized.mapInArrow(_placed, "file long, block long, digest string, size long, head int, length string, at long"), "pieces")
    blocks = pieces.groupBy("file", "block").agg(F.sum(F.col("size") + len(VERSION)).alias("bytes"))
    in_file = Window.partitionBy("file")
    earlier = in_file.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocks.select("file", "block", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("base"), F.sum("bytes").over(in_file).alias("file_bytes"))
    # Payloads may hold any number as a length.  One that fits into the file leads forward, so that every chain ends.
    length = F.expr("try_cast(length as long)")
    position = F.col("base") + F.col("at")
    follows = position + F.col("head") + length + 2 * len(GAP) + len(VERSION)
    return stored(pieces.join(bases, ["file", "block"]).select(
        *PIECE, "size", position.alias("position"), F.when((length >= 0) & (length <= F.col("file_bytes")), follows).alias("next")), "candidates")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record of the WARC files in ``folder``: type, record_id, refers_to, url, digest, length, payload.

    ``digest`` and ``length`` describe the full payload, also for a revisit,
    whose own payload is empty.  Bytes outside the chain of records are ignored.
    A record whose own length is missing, negative or beyond the end of its file
    ends the chain there.
    """
    ship_package(spark)
    lines = (spark.read.option("lineSep", VERSION).text(folder)
             .select("value", "_metadata", F.xxhash64("_metadata.file_path").alias("file"), F.sha2("value", 256).alias("digest")))
    placed = _located(lines)
    reached = reached_from_start(placed.filter("next is not null")).withColumn("real", F.lit(True))
    so_far = Window.partitionBy("file").orderBy("position")
    last = lambda name: F.last(F.when(F.col("real"), F.col(name)), ignorenulls=True).over(so_far)
    whole = F.coalesce(F.col("real") & (F.col("position") + F.col("size") + len(VERSION) == F.col("next")), F.lit(False))
    owned = stored(placed.join(reached, ["file", "position"], "left").withColumn("real", F.col("real") & F.col("next").isNotNull())
                   .select(*PIECE, "position", whole.alias("whole"), F.when(F.col("position") < last("next"), last("position")).alias("owner")), "owners")
    # Nearly every piece is a whole record.  Only the others, and pieces that read like one of them, are put in their places.
    parts = stored(owned.filter("not whole").select(*PIECE).distinct().withColumn("part", F.lit(True)), "parts")
    again = lines.select(*PIECE, F.col("value").alias("piece")).join(parts, PIECE, "left")
    contents = again.filter("part").select(*PIECE, "piece").dropDuplicates(PIECE)
    together = (owned.filter("owner is not null").join(parts, PIECE).join(contents, PIECE).groupBy("file", "owner")
                .agg(F.sort_array(F.collect_list(F.struct("position", "piece"))).alias("all"))
                .select(F.array_join(F.transform("all", lambda part: part["piece"]), VERSION).alias("piece")))
    records = again.filter("part is null").select("piece").union(together)
    def parsed(piece: Column) -> Column:
        top = _head(piece)
        return let(F.struct(top.alias("top"), _rest(piece, top, len(GAP)).alias("block")), lambda r: let(
            F.struct(r["top"].alias("top"), r["block"].alias("block"), _head(r["block"]).alias("http")), lambda r: F.struct(
                _field(r["top"], "WARC-Type").alias("type"), _field(r["top"], "WARC-Record-ID").alias("record_id"),
                F.nullif(_field(r["top"], "WARC-Refers-To"), F.lit("")).alias("refers_to"), _field(r["top"], "WARC-Target-URI").alias("url"),
                F.regexp_replace(_field(r["top"], "WARC-Payload-Digest"), "^sha256:", "").alias("digest"),
                _field(r["http"], "Content-Length").cast("long").alias("length"), _rest(r["block"], r["http"]).alias("payload"))))
    return records.select(parsed(F.col("piece")).alias("r")).select("r.*")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Per row of ``pages``, after writing and reading back: page_id, payload_bytes, payload_digest, record_type, refers_to.

    A full record's length and digest are taken from the payload as read.
    """
    folder = f"{new_run_folder(pages.sparkSession, 'archives')}/warc"
    write_archives(pages, folder)
    page = lambda urn: F.nullif(F.regexp_extract(urn, r"<urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    full = F.col("type") == "response"
    return read_archives(pages.sparkSession, folder).select(
        page(F.col("record_id")).alias("page_id"),
        F.when(full, F.octet_length("payload")).otherwise(F.col("length")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha2("payload", 256)).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"), page(F.col("refers_to")).alias("refers_to"))
