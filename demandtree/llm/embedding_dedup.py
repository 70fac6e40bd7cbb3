"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation is learned that balances the bits of the vectors' signs.  The 64-bit
codes are cut into parts, one hash table each; vectors that agree in a part up
to one bit are candidates, and the original vectors decide.  Codes up to 7 bits
apart always meet in a table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandtree.llm.graph import connected_components
from demandtree.llm.tables import stored
from demandtree.session import ship_package

BITS = 64
TABLES = 4
PART = BITS // TABLES
#: Candidates whose codes differ in more bits are not compared; at a cosine of 0.98 about 4 differ.
MOST_DIFFERENT = 14
#: The rotation is learned on at most this many vectors, drawn by a hash of their ids.
SAMPLE = 10_000
STEPS = 40


def learn_rotation(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Mean and projection to ``BITS`` balanced directions; short vectors get several rotations."""
    mean, size = vectors.mean(axis=0), vectors.shape[1]
    centred = vectors - mean
    _, directions = np.linalg.eigh(centred.T @ centred)
    directions = directions[:, ::-1][:, :BITS]
    low, rng, found = centred @ directions, np.random.default_rng(7), []
    for _ in range(-(-BITS // size)):
        rotation, _ = np.linalg.qr(rng.normal(size=(low.shape[1],) * 2))
        for _ in range(STEPS):
            left, _, right = np.linalg.svd(np.sign(low @ rotation).T @ low)
            rotation = (left @ right).T
        found.append(directions @ rotation)
    return mean, np.concatenate(found, axis=1)[:, :BITS]


def _unit(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    # Scaled first, so that very small and very large components keep their share.
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=0)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _codes(models: dict[int, tuple[np.ndarray, np.ndarray]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, codes = batch.column(2).value_lengths().to_numpy(), np.zeros(batch.num_rows, np.int64)
            for size in np.unique(sizes).tolist():
                rows = np.nonzero(sizes == size)[0]
                vectors = _unit(batch.column(2).take(pa.array(rows)), size)
                if size not in models:  # too rare for the sample
                    models[size] = (np.zeros(size), np.random.default_rng(size).normal(size=(size, BITS)))
                mean, projection = models[size]
                bits = (vectors - mean) @ projection > 0
                codes[rows] = np.packbits(bits, axis=1).view(">i8").astype(np.int64)[:, 0]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(codes)], ["id", "place", "code"])
    return run


def _close(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, sizes = np.zeros(batch.num_rows, bool), batch.column(2).value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                rows = np.nonzero(sizes == size)[0]
                one, two = (_unit(batch.column(i).take(pa.array(rows)), size) for i in (2, 3))
                keep[rows] = (one * two).sum(axis=1) >= least
            yield batch.select([0, 1]).filter(pa.array(keep))
    return run


def similar_embeddings(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", label: str = "label",
                       least: float = 0.98) -> DataFrame:
    """Per row of ``table``: vec_id, n_links, component_id, kept.

    Rows are linked when their labels are equal and their cosine is ``least`` or
    more.  ``n_links`` counts the other rows linked directly, ``component_id``
    is the smallest id reached, and the row with that id is kept.  A vector that
    is null, empty or zero or holds a null or non-finite number links with
    nothing, and so does a row without label or id.  Rows that share an id but
    not the vector are compared like any others.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(table[vec_id].alias("id"), table[label].alias("label"), table[embedding].alias("vector"))
    broken = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    sound = rows.filter(~broken & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull())
    # Equal vectors are one place, however many rows hold them.
    places = stored(sound.groupBy("label", "vector").agg(F.min("id").alias("first_id"), F.count("*").alias("n_rows"))
                    .withColumns({"size": F.size("vector"), "place": F.monotonically_increasing_id()}), "distinct-vectors")
    sample: dict[int, list] = {}
    for row in places.orderBy(F.xxhash64("first_id"), "first_id", "vector").limit(SAMPLE).select("vector").collect():
        sample.setdefault(len(row.vector), []).append(row.vector)
    units = {size: _unit(pa.array(found, pa.list_(pa.float64())), size) for size, found in sample.items()}
    models = {size: learn_rotation(found) for size, found in units.items() if len(found) >= min(size, 100)}
    codes = stored(places.select("place", F.xxhash64("label", "size").alias("part"), "vector")
                   .mapInArrow(_codes(models), "place long, part long, code long"), "codes")
    table_part = lambda i: F.shiftrightunsigned("code", PART * i).bitwiseAND(F.lit(2**PART - 1))
    entries = codes.select("*", F.posexplode(F.array(*[table_part(i) for i in range(TABLES)])).alias("table", "key"))
    flips = F.array(F.lit(0), *[F.lit(1 << i) for i in range(PART)]).cast("array<long>")
    probes = entries.select("place", "part", "code", "table", F.explode(F.transform(flips, lambda bit: F.col("key").bitwiseXOR(bit))).alias("key"))
    # The planner sizes both sides before they are multiplied, so it must not choose to broadcast one.
    a, b = entries.alias("a"), probes.hint("merge").alias("b")
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("part", "table", "key")]
    near = F.bit_count(F.col("a.code").bitwiseXOR(F.col("b.code"))) <= MOST_DIFFERENT
    pairs = a.join(b, same[0] & same[1] & same[2] & near & (F.col("a.place") < F.col("b.place"))).select(
        F.col("a.place").alias("a"), F.col("b.place").alias("b"), F.col("a.part").alias("part")).distinct()
    vectors = places.select(F.xxhash64("label", "size").alias("part"), "place", "vector")
    side = lambda name: vectors.select("part", F.col("place").alias(name), F.col("vector").alias(f"vector_{name}"))
    links = stored(pairs.join(side("a"), ["part", "a"]).join(side("b"), ["part", "b"]).select("a", "b", "vector_a", "vector_b")
                   .mapInArrow(_close(least), "a long, b long"), "links")
    both = links.union(links.select("b", "a"))
    others = (both.join(places.select(F.col("place").alias("b"), "n_rows"), "b").groupBy("a").agg(F.sum("n_rows").alias("others")))
    linked = stored(places.select("place", "first_id").join(connected_components(links), F.col("place") == F.col("id")), "linked")
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("smallest"))
    components = linked.join(smallest, "component").select(F.col("place").alias("member"), "smallest")
    of_place = (places.join(others, places["place"] == others["a"], "left")
                .join(components, F.col("place") == F.col("member"), "left")
                .select("label", "vector", (F.col("n_rows") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                        F.coalesce("smallest", "first_id").alias("component_id")))
    out = rows.withColumn("label", F.when(F.col("id").isNotNull(), F.col("label"))).join(of_place, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
