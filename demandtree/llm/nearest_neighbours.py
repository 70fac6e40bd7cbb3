"""Exact nearest neighbours by largest inner product, as a join of matrix blocks.

Queries and candidates are dealt into blocks, and each task multiplies one block
of each.  The product of their int8 codes gives every inner product to within a
known error; only pairs that may still be among a query's nearest are computed
again from the original vectors.  Each task returns a short sorted list per
query, and heaps merge these lists.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandtree.llm.tables import stored
from demandtree.session import ship_package

#: Side of the smallest full block.  Number and size of the blocks both grow with the root of the rows.
BLOCK_ROWS = 1024
#: Blocks stay below this many rows, whatever their number.
MOST_ROWS = 2**17
#: Inner products held at once by a task.
PRODUCTS = 2**22
#: Pairs computed again at once.
PAIRS = 2**15
LEVELS = 127


def n_blocks(rows: int) -> int:
    """Blocks to deal ``rows`` vectors into."""
    return max(1, round((rows / BLOCK_ROWS) ** 0.5), -(-rows // MOST_ROWS))


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Codes from -127 to 127, their scale, the length of each vector and the length of its rounding error."""
    scale = np.abs(vectors).max(axis=1) / LEVELS
    scale[scale == 0] = 1  # so small that dividing it gives zero: all of the vector is rounding error
    codes = np.clip(np.rint(vectors / scale[:, None]), -LEVELS, LEVELS).astype(np.int8)
    lost = np.linalg.norm(vectors - codes * scale[:, None], axis=1)
    return codes, scale, np.linalg.norm(vectors, axis=1), lost


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(place of the query, place of the candidate, inner product) of each query's ``k`` nearest, nearest first.

    A candidate with the query's own id is passed over; ties go to the smaller id.
    """
    codes, scale, length, lost = quantised(vectors)
    # Sums of int8 products stay below 2^24 for up to 1040 components, where float32 holds them exactly.
    kind = np.float32 if vectors.shape[1] <= 2**24 // LEVELS**2 else np.float64
    columns, found, step = codes.astype(kind).T, [], max(1, PRODUCTS // len(ids))
    for start in range(0, len(queries), step):
        part, own = queries[start:start + step], query_ids[start:start + step]
        q_codes, q_scale, q_length, q_lost = quantised(part)
        about = (q_codes.astype(kind) @ columns) * q_scale[:, None] * scale
        # |q.c - q'.c'| <= |q - q'| |c| + |q'| |c - c'|, and a little for rounding in floating point.
        off = q_lost[:, None] * length + (q_length + q_lost)[:, None] * lost + 1e-6 * q_length[:, None] * length
        same = own[:, None] == ids
        low = np.where(same, -np.inf, about - off)
        least = np.partition(low, -k, axis=1)[:, -k, None] if k < len(ids) else -np.inf
        row, column = np.nonzero((about + off >= least) & ~same)
        score = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", part[row[at:at + PAIRS]], vectors[column[at:at + PAIRS]])
                                               for at in range(0, len(row), PAIRS))])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        found.append((row[place < k] + start, column[place < k], score[place < k]))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _block_product(k: int, schema: pa.Schema):
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return schema.empty_table()
        q_ids, ids = (side.column("id").to_numpy() for side in (queries, candidates))
        query, place, score = nearest_in_block(q_ids, _matrix(queries.column("vector")), ids, _matrix(candidates.column("vector")), k)
        starts = np.searchsorted(query, np.arange(len(q_ids) + 1)).astype(np.int32)
        lists = (pa.ListArray.from_arrays(pa.array(starts), pa.array(values)) for values in (ids[place], score))
        return pa.table([pa.array(q_ids), *lists], schema=schema)
    return run


def _merge(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, scores = [], []
            for lists in batch.column(1).to_pylist():
                ranked = heapq.merge(*(zip((-x for x in one["scores"]), one["ids"]) for one in lists))
                best = list(islice(ranked, k))
                scores.append([-x for x, _ in best])
                ids.append([i for _, i in best])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.list_(pa.int64())), pa.array(scores, pa.list_(pa.float64()))],
                                             ["query_id", "ids", "scores"])
    return run


def nearest_neighbours(table: DataFrame, is_query: Column, vec_id: str = "vec_id", embedding: str = "embedding",
                       k: int = 20) -> DataFrame:
    """The ``k`` rows nearest to each row for which ``is_query`` holds: query_id, rank, vec_id, score.

    Every other row is a candidate.  Nearness is the inner product in double
    precision, which must not overflow; ties go to the smaller id.  With fewer
    candidates, all of them are returned.  Vectors of different length are not
    compared.  Null, empty and zero vectors, those with a null or non-finite
    number and rows without id take no part.  Ids are whole numbers; of rows
    that share an id, the one with the smallest vector counts.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(table[vec_id].cast("long").alias("id"), table[embedding].alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.filter(~broken & F.exists("vector", lambda x: x != 0) & F.col("id").isNotNull())
    vectors = stored(sound.groupBy("id").agg(F.min(F.struct("vector", "asks")).alias("row"))
                     .select("id", "row.*", F.size("row.vector").alias("size")), "vectors")
    # Of equal vectors only the first k + 1 can be among the k nearest; Spark drops the others before they are shuffled.
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    candidates = stored(vectors.withColumn("copy", copy).filter(F.col("copy") <= k + 1).select("id", "vector", "size"), "candidates")
    queries = vectors.filter("asks").select("id", "vector", "size")
    across, down = n_blocks(candidates.count()), n_blocks(queries.count())
    block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    q = queries.select("id", "vector", "size", block(down).alias("down"), every(across).alias("across")).groupBy("size", "down", "across")
    c = candidates.select("id", "vector", "size", block(across).alias("across"), every(down).alias("down")).groupBy("size", "down", "across")
    schema = pa.schema([("query_id", pa.int64()), ("ids", pa.list_(pa.int64())), ("scores", pa.list_(pa.float64()))])
    fields = "query_id long, ids array<long>, scores array<double>"
    lists = q.cogroup(c).applyInArrow(_block_product(k, schema), fields)
    merged = (lists.groupBy("query_id").agg(F.collect_list(F.struct("ids", "scores")).alias("lists"))
              .mapInArrow(_merge(k), fields))
    return (merged.select("query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("at", "one"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), F.col("one.ids").alias("vec_id"), F.col("one.scores").alias("score")))
