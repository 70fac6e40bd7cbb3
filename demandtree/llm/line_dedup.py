"""Line deduplication over levelled sorted runs of line hashes.

Documents arrive in batches.  Each batch is reduced to one row per line hash,
merge-anti-joined with the runs written so far (a line already known from
enough documents, one of them later, adds nothing) and added as a run of its
own.  When a level is full, its runs are merged into one run of the next level.
The merged runs then say which lines repeat and which document keeps them.

Runs are bucketed and sorted by hash, so that joins read them in order without
moving or sorting them again, and a later crawl can go on with stored runs.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandtree.llm.tables import stored
from demandtree.llm.texts import let, lower_ascii
from demandtree.session import new_run_folder

KEY = ["hash1", "hash2"]
STRIPPED = " \t\n\x0b\x0c\r"
#: Lets a plan rely on the order within a bucket.
SORTED_SCANS = "spark.sql.legacy.bucketedTableScan.outputOrdering"


@contextmanager
def _sorted_scans(spark: SparkSession) -> Iterator[None]:
    before = spark.conf.get(SORTED_SCANS)
    spark.conf.set(SORTED_SCANS, "true")
    try:
        yield
    finally:
        spark.conf.set(SORTED_SCANS, before)


class LineRuns:
    """Runs of (line hash, documents counted, highest document id) in ``folder``, by level.

    A folder that holds runs is continued; its documents must not come again.
    """

    def __init__(self, spark: SparkSession, folder: str, min_docs: int, fanout: int = 3):
        self.spark, self.folder, self.min_docs, self.fanout = spark, folder, min_docs, fanout
        self.levels: list[list[DataFrame]] = [[]]
        self.places: list[list[tuple[str, int, str]]] = [[]]
        try:
            states = spark.read.parquet(f"{folder}/state")
        except AnalysisException:  # a new folder
            self.version = 0
            return
        self.version = states.agg(F.max("version")).first()[0]
        for row in states.filter(F.col("version") == self.version).orderBy("level", "place").collect():
            self._keep(row.level, row.path, row.buckets, row.columns)

    def add(self, lines: DataFrame) -> None:
        """Count one batch of first occurrences."""
        batch = lines.groupBy(*KEY).agg(F.count("*").alias("n_docs"), F.max("doc_id").alias("top_doc"))
        for run in self._runs():
            known = run.filter(F.col("n_docs") >= self.min_docs).withColumnRenamed("top_doc", "_top")
            same = reduce(Column.__and__, [batch[name] == known[name] for name in KEY])
            batch = batch.join(known, same & (known["_top"] >= batch["top_doc"]), "left_anti")
        self._write(0, batch)
        for level in range(len(self.levels)):
            if len(self.levels[level]) == self.fanout:
                self._write(level + 1, self._merged(self.places[level]))
                self.levels[level], self.places[level] = [], []
        self.version += 1
        rows = [(self.version, level, place, *run) for level, runs in enumerate(self.places) for place, run in enumerate(runs)]
        state = self.spark.createDataFrame(rows, "version int, level int, place int, path string, buckets int, columns string")
        state.coalesce(1).write.mode("append").parquet(f"{self.folder}/state")

    def repeated(self) -> DataFrame:
        """Hashes of lines found in at least ``min_docs`` documents, with the highest of those."""
        return self._merged([run for level in self.places for run in level]).filter(F.col("n_docs") >= self.min_docs).select(*KEY, "top_doc")

    def _runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def _merged(self, runs: list[tuple[str, int, str]]) -> DataFrame:
        # Read as plain files: a union of bucketed tables would be taken for one table with their buckets.
        return (self.spark.read.schema(runs[0][2]).parquet(*[path for path, _, _ in runs]).groupBy(*KEY)
                .agg(F.sum("n_docs").alias("n_docs"), F.max("top_doc").alias("top_doc")))

    def _write(self, level: int, run: DataFrame) -> None:
        path, buckets = f"{self.folder}/run-{uuid.uuid4().hex}", int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        name = f"line_run_{uuid.uuid4().hex}"
        with _sorted_scans(self.spark):
            run.write.bucketBy(buckets, *KEY).sortBy(*KEY).option("path", path).saveAsTable(name)
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in run.schema)
        self._keep(level, path, buckets, columns, name)

    def _keep(self, level: int, path: str, buckets: int, columns: str, name: str | None = None) -> None:
        """Add a written run to its level, under a table name that tells its buckets."""
        if name is None:
            name, keys = f"line_run_{uuid.uuid4().hex}", ", ".join(KEY)
            self.spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({keys}) SORTED BY ({keys}) "
                           f"INTO {buckets} BUCKETS LOCATION '{path}'")
        while len(self.levels) <= level:
            self.levels.append([])
            self.places.append([])
        self.levels[level].append(self.spark.table(name))
        self.places[level].append((path, buckets, columns))


def _line_keys(text: Column, min_chars: int) -> Column:
    """Two independent hashes and the position of each long enough line, marking first occurrences."""
    keys = F.transform(F.split(text, "\n"),
                       lambda line, at: F.struct(lower_ascii(F.btrim(line, F.lit(STRIPPED))).alias("key"), at.alias("at")))
    hashed = F.transform(F.filter(keys, lambda line: F.char_length(line["key"]) >= min_chars),
                         lambda line: F.struct(F.xxhash64(line["key"]).alias("hash1"),
                                               F.xxhash64(F.lit("line"), line["key"]).alias("hash2"), line["at"].alias("at")))
    def marked(rows: Column) -> Column:
        def first(row: Column, i: Column) -> Column:
            before = F.get(rows, F.greatest(i - 1, F.lit(0)))
            return (i == 0) | (before["hash1"] != row["hash1"]) | (before["hash2"] != row["hash2"])
        return F.transform(rows, lambda row, i: F.struct(row["hash1"].alias("hash1"), row["hash2"].alias("hash2"),
                                                         row["at"].alias("at"), first(row, i).alias("first")))
    return let(F.sort_array(hashed), marked)


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_docs: int = 3,
                        min_chars: int = 20, batches: int = 4, history: str | None = None) -> DataFrame:
    """``docs`` as struct column ``doc``, with ``n_lines``, ``n_dropped`` and ``kept_text``.

    Lines are compared without surrounding white space and with A-Z in lower
    case.  A line of ``min_chars`` or more that occurs in ``min_docs`` or more
    rows of ``docs`` stays only in the row with the highest id, where all its
    occurrences stay; rows sharing that id all keep it.  A null text is one
    empty line and becomes empty.  A null id ranks below all others.  Ids may be
    numbers or texts.  With ``history``, a folder for the runs, the documents of
    earlier calls with that folder count too.
    """
    text_key = lambda value: F.xxhash64(F.coalesce(value, F.lit("")))
    lines = stored(
        docs.select(docs[doc_id].alias("doc_id"), text_key(docs[text]).alias("text_key"),
                    F.inline(_line_keys(F.coalesce(docs[text], F.lit("")), min_chars))), "line-hashes")
    runs = LineRuns(docs.sparkSession, history or new_run_folder(docs.sparkSession, "line-runs"), min_docs)
    for batch in range(batches):
        runs.add(lines.filter(F.col("first") & (F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch)))
    # Written first: a join that shares its shuffle with an aggregation can't be split at a hot line.
    repeated = stored(runs.repeated(), "repeated-lines")
    drops = stored(
        lines.join(repeated, KEY).filter(~F.col("doc_id").eqNullSafe(F.col("top_doc")))
        .groupBy("doc_id", "text_key").agg(F.collect_list("at").alias("dropped")), "line-drops")
    whole = docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("doc"),
                        docs[doc_id].alias("own_id"), F.coalesce(docs[text], F.lit("")).alias("own_text"))
    joined = whole.join(drops, F.col("own_id").eqNullSafe(drops["doc_id"])
                        & (text_key(F.col("own_text")) == drops["text_key"]), "left")
    rows = F.split("own_text", "\n")
    kept = let(rows, lambda row: F.array_join(
        F.transform(F.array_except(F.sequence(F.lit(0), F.size(row) - 1), F.col("dropped")),
                    lambda at: F.get(row, at)), "\n"))
    return joined.select(
        "doc", F.size(rows).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.array_distinct("dropped")), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.col("own_text")).otherwise(kept).alias("kept_text"))
