"""A manifest of a dataset: one digest for all rows, and short proofs for single rows.

The rows of each source are the leaves of a tree in which every three neighbours have a
parent, the digest of theirs; the roots of the sources are the leaves of one more tree.

A tree is built in segments of equal, aligned size.  A builder reads the leaves of its
segment in order and appends each node to a log as soon as it is complete, children before
parents.  The last node of a segment is its root and a leaf of the segments above it, so
even a source that holds most rows is built by many tasks.  The place of a node in its log
follows from the sizes of the subtrees before it; siblings are read there, without links.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ARITY = 3
# Levels and leaves of a segment: 6,561 leaves make a log of 315 kB.
LEVELS = 8

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# A segment's first leaf, its number of leaves, the levels above them, whether it is a whole tree, and its log.
SEGMENTS = "tree string, segment long, first long, leaves long, levels int, whole boolean, nodes binary"
PATHS = "tree string, place long, path string"
PROOFS = "doc_id long, source string, leaf string, subroot string, siblings string, folded_root string"


def combined(digests: list[str]) -> str:
    """The digest of a node from those of its children, all as lowercase hex."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def row_digest(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: per field its length in bytes, a colon and its value; a hyphen for null."""
    def part(name: str) -> Column:
        value = F.col(f"`{name}`").cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value), F.lit(":"), value))
    return F.sha2(F.concat(*[part(name) for name in fields]), 256)


def levels_of(n: int) -> int:
    """How many levels lie above ``n`` leaves of a segment or a whole tree."""
    levels = 0
    while n > 1:
        n, levels = -(-n // ARITY), levels + 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes over some leaves, each written when it is complete."""
    log: list[str] = []
    waiting: list[list[str]] = [[] for _ in range(levels + 1)]

    def write(digest: str, level: int) -> None:
        log.append(digest)
        waiting[level].append(digest)
        if len(waiting[level]) == ARITY and level < levels:
            close(level)

    def close(level: int) -> None:
        children, waiting[level] = waiting[level], []
        write(combined(children), level + 1)

    for leaf in leaves:
        write(leaf, 0)
    for level in range(levels):
        if waiting[level]:
            close(level)
    return log


def log_places(n: int, levels: int, level: int) -> np.ndarray:
    """Where the log over ``n`` leaves holds the nodes of one level.

    Before a node come its subtree, all complete subtrees left of it, and the parents over those.
    """
    i = np.arange(-(-n // ARITY ** level))
    below = sum(np.minimum(-(-n // ARITY ** k), (i + 1) * ARITY ** (level - k)) for k in range(level + 1))
    return below - 1 + sum(i // ARITY ** (k - level) for k in range(level + 1, levels + 1))


def sibling_paths(log: str, n: int, levels: int, above: str) -> list[str]:
    """For each leaf of a segment the digests of all siblings on its way to the root, level by level.

    ``log`` holds the nodes as hex; ``above`` is the path that goes on from the segment's root.
    """
    paths = [above]
    for level in reversed(range(levels)):
        nodes = [log[64 * k:64 * k + 64] for k in log_places(n, levels, level).tolist()]
        paths = ["".join(nodes[i - i % ARITY:i] + nodes[i + 1:i - i % ARITY + ARITY]) + paths[i // ARITY]
                 for i in range(len(nodes))]
    return paths


def fold(leaf: str, siblings: str, trees: list[tuple[int, int]]) -> str:
    """The root that a leaf and its siblings lead to; ``trees`` has the leaf's place and the number of leaves in each."""
    digest, at = leaf, 0
    for place, n in trees:
        while n > 1:
            left, run = place % ARITY, min(ARITY, n - place + place % ARITY)
            middle, end = at + 64 * left, at + 64 * (run - 1)
            digest = hashlib.sha256((siblings[at:middle] + digest + siblings[middle:end]).encode()).hexdigest()
            at, place, n = end, place // ARITY, -(-n // ARITY)
    return digest


def _numbered(rows: DataFrame, order: list[str], levels: int) -> DataFrame:
    """Add ``place`` (from 0, in order), ``n`` (number of rows) and ``segment`` within each ``tree``.

    Rows are sorted over all tasks; only the counts of each task and tree are summed up.
    """
    by = [F.col("tree").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in order]]
    rows = (rows.repartitionByRange(*by).sortWithinPartitions(*by)
            .withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()).checkpoint())
    tree = Window.partitionBy("_tree")
    parts = (rows.groupBy(F.col("tree").alias("_tree"), F.col("part").alias("_part"))
             .agg(F.count("*").alias("size"), F.min("at").alias("first"))
             .withColumn("n", F.sum("size").over(tree))
             .withColumn("before", F.sum("size").over(tree.orderBy("_part")) - F.col("size")))
    return (rows.join(parts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("part") == F.col("_part")))
            .withColumn("place", F.col("at") - F.col("first") + F.col("before"))
            .withColumn("segment", F.floor(F.col("place") / ARITY ** levels))
            .drop("_tree", "_part", "part", "at", "size", "first", "before"))


def _grow(leaves: DataFrame, folder: str, levels: int) -> DataFrame:
    """Write the segments over ``leaves`` (tree, segment, place, n, digest), tier by tier; return (tree, digest) of all roots."""
    size = ARITY ** levels

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        head = rows.slice(0, 1).to_pylist()[0]
        whole = head["n"] <= size
        height = levels_of(head["n"]) if whole else levels
        log = bytes.fromhex("".join(completion_log(rows.column("digest").to_pylist(), height)))
        return pa.table({"tree": pa.array([head["tree"]], pa.string()), "segment": [head["segment"]], "first": [head["place"]],
                         "leaves": [len(rows)], "levels": pa.array([height], pa.int32()), "whole": [whole], "nodes": [log]})

    spark, tier, roots = leaves.sparkSession, 0, []
    while True:
        path = f"{folder}/tier={tier}"
        (leaves.select("tree", "segment", "place", "n", "digest").groupBy("tree", "segment")
         .applyInArrow(build, SEGMENTS).write.parquet(path))
        segments = spark.read.parquet(path).select("tree", "segment", "whole", F.lower(F.hex(F.substring("nodes", -32, 32))).alias("digest"))
        roots.append(segments.where("whole").select("tree", "digest"))
        inner = segments.where("NOT whole")
        if inner.isEmpty():
            return reduce(DataFrame.unionByName, roots)
        counts = inner.groupBy(F.col("tree").alias("_tree")).agg(F.count("*").alias("n"))
        leaves = (inner.join(counts, F.col("tree").eqNullSafe(F.col("_tree"))).withColumnRenamed("segment", "place")
                  .withColumn("segment", F.floor(F.col("place") / size)))
        tier += 1


def write_manifest(docs: DataFrame, folder: str, fields: tuple[str, ...] = FIELDS, levels: int = LEVELS) -> None:
    """Write the manifest of ``docs`` (doc_id, source and ``fields``) to a new folder on shared storage.

    Within a source, leaves stand in order of doc_id, then digest, so repeated rows are leaves
    of their own; nulls come first.  The folder gets the tables ``rows`` (a leaf's document,
    source, digest and place), ``log`` (the trees of the sources), ``sources`` (their roots in
    order) and ``top`` (the tree over those).  Columns outside ``fields`` play no part.
    ``levels`` sets how many leaves a task combines; it does not change any digest.
    """
    spark = docs.sparkSession
    (docs.select(F.col("source").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), row_digest(fields).alias("digest"))
     .write.parquet(f"{folder}/unordered"))
    _numbered(spark.read.parquet(f"{folder}/unordered"), ["doc_id", "digest"], levels).write.parquet(f"{folder}/rows")
    roots = _grow(spark.read.parquet(f"{folder}/rows"), f"{folder}/log", levels)
    sources = _numbered(roots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), ["source"], levels)
    sources.write.parquet(f"{folder}/sources")
    root = _grow(spark.read.parquet(f"{folder}/sources"), f"{folder}/top", levels)
    root.select(F.col("digest").alias("root")).write.parquet(f"{folder}/root")


def _segment_paths(row: dict) -> list[str]:
    return sibling_paths(row["nodes"].hex(), row["leaves"], row["levels"], row["above"])


def _paths_of_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(tree, place, path) of every leaf under some segments with a path ``above``."""
    for batch in batches:
        for row in batch.to_pylist():
            paths = _segment_paths(row)
            yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(paths), pa.string()),
                                              pa.array(range(row["first"], row["first"] + len(paths)), pa.int64()),
                                              pa.array(paths, pa.string())], ["tree", "place", "path"])


def _with_paths_above(log: DataFrame, tops: DataFrame) -> DataFrame:
    """The lowest segments of all trees, each with the path ``above`` its root.

    ``tops`` has (top_tree, top_path): the path that goes on from the root of each tree.
    """
    above = None
    for tier in range(log.agg(F.max("tier")).first()[0] or 0, -1, -1):
        segments = log.where(F.col("tier") == tier).drop("tier")
        whole = segments.where("whole").join(tops, F.col("tree").eqNullSafe(F.col("top_tree")))
        out = whole.select(*segments.columns, F.col("top_path").alias("above"))
        if above is not None:
            higher = above.select(F.col("tree").alias("up_tree"), F.col("place").alias("up_place"), F.col("path").alias("above"))
            inner = segments.where("NOT whole").join(
                higher, F.col("tree").eqNullSafe(F.col("up_tree")) & (F.col("segment") == F.col("up_place")))
            out = out.unionByName(inner.select(*segments.columns, "above"))
        above = out.mapInArrow(_paths_of_leaves, PATHS) if tier else out
    return above


def _prove(rows: pa.Table, segments: pa.Table) -> pa.Table:
    """Proofs for the leaves of one segment, folded with the digests of the rows as received."""
    segment = segments.to_pylist()[0]
    paths = _segment_paths(segment)
    out = []
    for row in rows.to_pylist():
        siblings = paths[row["place"] - segment["first"]]
        trees = [(row["place"], row["n"]), (segment["source_place"], segment["sources"])]
        root = fold(row["received"], siblings, trees) if row["received"] else None
        out.append((row["doc_id"], row["tree"], row["digest"], segment["subroot"], siblings, root))
    types = [pa.int64()] + [pa.string()] * 5
    return pa.table([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                    ["doc_id", "source", "leaf", "subroot", "siblings", "folded_root"])


def verify_rows(received: DataFrame, folder: str, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Check a received copy of a dataset, row by row, against the manifest in ``folder``.

    Returns one row per leaf of the manifest: ``doc_id``, ``source``, ``leaf``, ``subroot`` (of
    its source), ``root``, ``siblings`` (the proof: digests level by level up to the root, left
    to right), ``folded_root`` (what the received row and the siblings lead to) and ``verified``
    (whether that is the root).  Received rows are found by source and doc_id.  A row that is
    missing has a null ``folded_root`` and is not verified.  Where several received rows share
    an id, the one with the least digest is checked.  A manifest without rows gives none.
    """
    spark = received.sparkSession
    log = spark.read.schema(f"{SEGMENTS}, tier int").parquet(f"{folder}/log")
    top = spark.read.schema(f"{SEGMENTS}, tier int").parquet(f"{folder}/top")
    sources, root = spark.read.parquet(f"{folder}/sources"), spark.read.parquet(f"{folder}/root").first()

    whole = spark.createDataFrame([("", "")], "top_tree string, top_path string")
    from_top = _with_paths_above(top, whole).mapInArrow(_paths_of_leaves, PATHS).select("place", "path")
    tops = (sources.join(from_top, "place").select(
        F.col("source").alias("top_tree"), F.col("path").alias("top_path"), F.col("digest").alias("subroot"),
        F.col("place").alias("source_place"), F.col("n").alias("sources"))).checkpoint()
    segments = _with_paths_above(log, tops).join(tops.drop("top_path"), F.col("tree").eqNullSafe(F.col("top_tree"))).drop("top_tree")

    copies = (received.select(F.col("source").alias("_source"), F.col("doc_id").cast("long").alias("_id"), row_digest(fields).alias("received"))
              .groupBy("_source", "_id").agg(F.min("received").alias("received")))
    rows = (spark.read.parquet(f"{folder}/rows")
            .join(copies, F.col("tree").eqNullSafe(F.col("_source")) & F.col("doc_id").eqNullSafe(F.col("_id")), "left")
            .select("tree", "segment", "place", "n", "doc_id", "digest", "received"))
    proofs = rows.groupBy("tree", "segment").cogroup(segments.groupBy("tree", "segment")).applyInArrow(_prove, PROOFS)
    root = F.lit(root["root"] if root else None).cast("string")
    return proofs.select("doc_id", "source", "leaf", "subroot", root.alias("root"), "siblings", "folded_root",
                         F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified"))
