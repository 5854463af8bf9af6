"""Mixing documents of several sources to target weights by weighted fair queueing.

Every source offers its documents in a shuffled order, over and over up to a limit.
A document's virtual finish time is the number of words its source has offered up to
its end, divided by the source's target.  Taking documents in order of that time
serves all sources at their target rates; the mix ends where the total budget is
spent.

Running sums never gather a source, or the whole queue, in one task: rows fall into
about as many slices as a slice has rows, slice totals are summed first, and only
then the rows within each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.text_measures import words_of

# Weights given to sources in name order, repeating.
WEIGHTS = (5, 2, 1)
# No document is taken more often than this.
MAX_REPEATS = 3


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS, share: float = 1.0) -> DataFrame:
    """``source``, ``source_size`` and ``target``, one row per source of (source, size) rows.

    Sources are weighed in code point order of their names, null last.  The targets
    share ``share`` of all sizes by weight; a source stops at ``max_repeats`` times its
    size and its excess is shared anew among the others.  Sources fill up in order of
    size per weight, so one pass over the sources in that order finds which are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    totals = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                 (F.row_number().over(by_name) - 1) % len(weights) + 1))
              .withColumn("limit", F.col("source_size") * F.lit(float(max_repeats))))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # What each unit of weight gets if exactly the sources before this one are full.
    rate = ((F.sum("source_size").over(everything) * F.lit(share)
             - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
    full = F.col("limit") <= F.col("rate") * F.col("weight")
    level = F.max(F.when(~full, F.col("rate"))).over(everything)
    return (totals.withColumn("rate", rate).withColumn("level", level)
            .select("source", "source_size",
                    F.when(full, F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target")))


def _finish_times(max_repeats: int) -> Column:
    """Virtual finish time of each repeat of a document; null where the source has no words."""
    return F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda n: F.try_divide(
        n * F.col("source_size") + F.col("offered"), F.col("target")))


def fair_mix(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), weights: tuple[int, ...] = WEIGHTS,
             max_repeats: int = MAX_REPEATS, share: float = 1.0, seed: int = 7) -> DataFrame:
    """How often the mix takes every document of ``docs`` (doc_id, source, text and more).

    Returns ``keep``, ``size`` (words; null text: 0), ``source_size``, ``target`` (its
    source's), ``copies`` and ``taken`` (size times copies), one row per input row.  The
    order within a source is a seeded hash of id and text, so reruns agree; among repeated
    rows any may come first, with the same outcome.  Texts without words cost nothing and
    stay in the mix once.  An empty table gives an empty result.
    """
    rows = docs.select(*[F.col(f"`{c}`").alias(f"_keep_{i}") for i, c in enumerate(keep)],
                       F.col("source"), F.size(words_of(F.col("text"))).cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text").alias("place"))
    # A few numbers per document, kept on shared storage for the passes that plan the mix.
    numbers = rows.select("source", "size", "place").checkpoint()
    slices = int(numbers.count() ** 0.5) + 1

    def queued(df: DataFrame) -> DataFrame:
        """Add what the source has offered up to each document's end, and the source's target."""
        within = Window.partitionBy("source", "slice").orderBy("place")
        return (df.withColumn("slice", F.pmod("place", F.lit(slices)))
                .withColumn("offered", F.sum("size").over(within))
                .join(starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("slice") == F.col("_slice")))
                .withColumn("offered", F.col("offered") + F.col("start")))

    earlier = Window.partitionBy("_source").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(numbers, weights, max_repeats, share)
    starts = (numbers.groupBy(F.col("source").alias("_source"), F.pmod("place", F.lit(slices)).alias("_slice"))
              .agg(F.sum("size").alias("total"))
              .withColumn("start", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
              .join(targets, F.col("_source").eqNullSafe(F.col("source")))
              .select("_source", "_slice", "start", "source_size", "target")).checkpoint()
    cut = _closing_time(queued(numbers), targets, slices, max_repeats)
    copies = F.when(F.col("size") == 0, 1).otherwise(
        F.size(F.filter(_finish_times(max_repeats), lambda t: t <= F.lit(cut))))
    return (queued(rows).withColumn("copies", copies)
            .select(*[F.col(f"_keep_{i}").alias(c) for i, c in enumerate(keep)], "size", "source_size",
                    "target", "copies", (F.col("size") * F.col("copies")).alias("taken")))


def _closing_time(queue: DataFrame, targets: DataFrame, slices: int, max_repeats: int) -> float:
    """The latest virtual time up to which all documents fit into the total budget.

    At time 1 every source has offered its target, so the budget ends close to it.  Time is
    cut into equal slices; only the slice in which the budget runs out is put in order.
    """
    budget = targets.agg(F.sum("target")).first()[0] or 0.0
    times = (queue.where("size > 0").select("size", F.explode(_finish_times(max_repeats)).alias("finish"))
             .where("finish < 2").withColumn("tick", F.floor(F.col("finish") * slices)))
    so_far = F.sum("size").over(Window.orderBy("tick"))
    spent = (times.groupBy("tick").agg(F.sum("size").alias("size")).withColumn("so_far", so_far)
             .where(F.col("so_far") > budget).orderBy("tick").first())
    if spent is None:
        return 2.0
    left = budget - (spent["so_far"] - spent["size"])
    # Documents with equal finish times are peers: all of them fit or none does.
    fits = (times.where(F.col("tick") == spent["tick"])
            .withColumn("so_far", F.sum("size").over(Window.orderBy("finish")))
            .where(F.col("so_far") <= left).agg(F.max("finish")).first()[0])
    return fits if fits is not None else spent["tick"] / slices - 1e-12


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The documents of the mix, columns unchanged, each as often as the mix takes it."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "source", "text")
    mixed = fair_mix(row, keep=("row",), **settings)
    return (mixed.where("copies > 0").withColumn("nth", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("row.*"))
