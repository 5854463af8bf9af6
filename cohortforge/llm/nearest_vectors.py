"""Approximate nearest neighbours by cross-polytope hashing.

A table turns every vector by a fast pseudo-random rotation (signs flipped at random,
then a Hadamard transform, three times over) and files it under the signed axis nearest
to it.  A query looks into the cells of several nearest axes in every table, and the
candidates found are ranked by their exact inner products.

Vectors are hashed by direction after one more coordinate has brought those of similar
length to one length, so among them the nearest direction is the largest inner product.
Where all have one length that coordinate is zero and left out; else the longest vectors
are also compared with every query.  A query that finds too few is compared with all.

Equal vectors are filed once with as many of their smallest ids as any answer can need.
Vectors are dealt into parts and queries into blocks, each pair of which is searched
apart table by table, so no crowded cell meets in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TABLES = 16
# Share of a table's cells a query looks into.
PROBED = 0.1
# Vectors and queries that one task searches at a time.
PART = 32_768
BLOCK = 16_384
SEED = 11
# Vectors are levelled with others of up to so many times their length.
BAND = 1.1
# Longest vectors of a width that every query is compared with where lengths differ.  Spark cuts
# ranked rows before it shuffles them only up to 1,000 (spark.sql.optimizer.windowGroupLimitThreshold).
LONGEST = 1000


def _rotate(x: np.ndarray, table: int) -> np.ndarray:
    """Pseudo-random rotation of the rows of ``x``, whose width is a power of two."""
    size = x.shape[1]
    signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        x = x * flip
        step = 1
        while step < size:
            x = x.reshape(len(x), -1, 2, step)
            x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], axis=2)
            step *= 2
        x = x.reshape(len(x), size) / np.sqrt(size)
    return x


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _cells(x: np.ndarray, longest: float, level: bool, queries: bool) -> Iterator[np.ndarray]:
    """For each table the cells of every row: one for filing, the nearest few for a query.

    ``level`` says that vectors differ in length and need the coordinate that levels them.
    """
    length = np.linalg.norm(x, axis=1, keepdims=True)
    top = longest
    if level:
        top = longest * BAND ** -np.floor(np.log(longest / length) / np.log(BAND))
    x = x / (length if queries else top)
    if level:
        rest = np.zeros_like(length) if queries else np.sqrt(np.maximum(1 - (length / top) ** 2, 0))
        x = np.concatenate([x, rest], axis=1)
    size = 1 << (x.shape[1] - 1).bit_length()
    padded = np.zeros((len(x), size))
    padded[:, :x.shape[1]] = x
    for table in range(TABLES):
        turned = _rotate(padded, table)
        sides = np.concatenate([-turned, turned], axis=1)
        count = max(1, round(PROBED * 2 * size)) if queries else 1
        yield np.argpartition(sides, count - 1, axis=1)[:, :count] if count > 1 else sides.argmin(axis=1)[:, None]


def _file(longest: float, level: bool, queries: bool):
    """A function that turns (id, vector) batches into one row per table with the cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            width = np.diff(batch.column("vector").offsets.to_numpy())
            for size in np.unique(width):
                some = batch.filter(pa.array(width == size))
                for table, found in enumerate(_cells(_matrix(some.column("vector")), longest, level, queries)):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), size, np.int32)), pa.array(np.full(len(some), table, np.int32)),
                         pa.array(found.astype(np.int32).tolist(), pa.list_(pa.int32())), some.column("id"),
                         some.column("vector")], ["width", "table", "cells", "id", "vector"])
    return run


def _search(k: int):
    """A function that finds the ``k`` best vectors of a part for every query of a block."""
    def run(filed: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query", "id", "score"]
        if not len(filed) or not len(asked):
            return pa.table([pa.array([], pa.int64()), pa.array([], pa.int64()), pa.array([], pa.float64())], names)
        filed, asked = filed.combine_chunks(), asked.combine_chunks()
        x, q = (_matrix(t.column("vector").combine_chunks()) for t in (filed, asked))
        ids = filed.column("id").to_numpy()
        cell = np.array(filed.column("cells").combine_chunks().flatten())
        probes = np.array(asked.column("cells").combine_chunks().flatten()).reshape(len(q), -1)
        found = []
        for c in np.unique(cell):
            here, who = np.flatnonzero(cell == c), np.flatnonzero((probes == c).any(axis=1))
            for some in np.array_split(who, len(who) * len(here) // 4_000_000 + 1):
                scores = q[some] @ x[here].T
                if len(here) > k:
                    # A little slack, as products of equal worth may differ in their last bits.
                    least = np.partition(scores, len(here) - k, axis=1)[:, len(here) - k]
                    a, b = np.nonzero(scores >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
                else:
                    a, b = np.nonzero(np.ones_like(scores, bool))
                found.append(np.stack([some[a], here[b]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), int)
        score = np.concatenate([(q[a[i:i + 100_000]] * x[b[i:i + 100_000]]).sum(axis=1) for i in range(0, len(a) or 1, 100_000)])
        order = np.lexsort([ids[b], -score, a])
        a, b, score = a[order], b[order], score[order]
        first = np.searchsorted(a, a)
        best = np.arange(len(a)) - first < k
        return pa.table([asked.column("id").to_numpy()[a[best]], ids[b[best]], score[best]], names)
    return run


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products found for each query.

    Both tables hold ``vec_id`` and ``embedding``.  Returns ``query_id``, ``rank`` (from 1),
    ``vec_id`` and ``score`` (in double precision); ties go to the smaller id and a query
    never finds its own id.  Vectors that are null, empty or zero, or hold null or
    non-finite components, take no part, nor do rows without an id; only vectors of one
    width are compared.  Repeated rows count once.
    """
    def sound(df: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.select("vec_id", "embedding").where(
            F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda v: v != 0)).distinct()

    by_id = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = (sound(vectors).withColumn("nth", F.row_number().over(by_id)).where(F.col("nth") <= k + 1)
                .groupBy(F.col("embedding").alias("vector")).agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
                .select(F.get("ids", F.lit(0)).alias("id"), "vector", "ids")).checkpoint()
    asked = sound(queries).select(F.col("vec_id").alias("query_id"), F.col("embedding").alias("vector"))
    leads = asked.groupBy("vector").agg(F.min("query_id").alias("id"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, v: a + v.cast("double") * v.cast("double")))
    total, longest, shortest = distinct.agg(F.count("*"), F.max(length), F.min(length)).first()
    longest = longest or 1.0
    level = (shortest or longest) < 0.999 * longest
    parts, blocks = total // PART + 1, leads.count() // BLOCK + 1
    schema = "width int, table int, cells array<int>, id long, vector array<float>"

    def filed(df: DataFrame, is_query: bool) -> DataFrame:
        return (df.select("id", F.col("vector").cast("array<float>").alias("vector"))
                .mapInArrow(_file(longest, level, is_query), schema))

    def in_one_cell(df: DataFrame) -> DataFrame:
        return df.select(F.size("vector").alias("width"), F.lit(TABLES).alias("table"), F.array(F.lit(0)).alias("cells"),
                         "id", F.col("vector").cast("array<float>").alias("vector"))

    def dealt(df: DataFrame, own: str, own_count: int, other: str, other_count: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_count)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_count - 1)).cast("array<long>")))
                .groupBy("width", "table", "part", "block"))

    def search(some: DataFrame, wanted: DataFrame) -> DataFrame:
        return (dealt(some, "part", parts, "block", blocks).cogroup(dealt(wanted, "block", blocks, "part", parts))
                .applyInArrow(_search(k + 1), "query long, id long, score double"))

    some, wanted = filed(distinct, False), filed(leads, True)
    if level:
        by_length = Window.partitionBy(F.size("vector")).orderBy(F.desc(length), "id")
        long = distinct.withColumn("nth", F.row_number().over(by_length)).where(F.col("nth") <= LONGEST)
        some, wanted = some.unionByName(in_one_cell(long)), wanted.unionByName(in_one_cell(leads))
    found = search(some, wanted).distinct().checkpoint()
    enough = found.groupBy("query").agg(F.count("*").alias("n")).where(F.col("n") > k)
    few = leads.join(enough, leads["id"] == enough["query"], "left_anti")
    if not few.isEmpty():
        found = found.unionByName(search(in_one_cell(distinct), in_one_cell(few))).distinct()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    found = found.withColumn("nth", F.row_number().over(best)).where(F.col("nth") <= k + 1).drop("nth")
    answers = (asked.join(leads, "vector").select("query_id", F.col("id").alias("query"))
               .join(found, "query").join(distinct.select("id", "ids"), "id")
               .select("query_id", "score", F.explode("ids").alias("vec_id")).where("vec_id <> query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (answers.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
