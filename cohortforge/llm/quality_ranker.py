"""Scoring text quality from preferences between documents.

Documents labelled good are preferred to documents labelled poor.  The Bradley-Terry
model gives every document a score, linear in measurements of its text, such that the
logistic function of a score difference is the chance that one is preferred; it is
fitted by logistic loss on feature differences, without an intercept.  The cut lies at
the quantile of the scores that matches the share of poor documents, and scores are
shifted so that it comes out at CUT.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.llm.sampling import first_by_hash
from cohortforge.llm.text_measures import with_measures

CUT = 0.3
# Labelled documents of each kind that preferences are drawn from, and pairs per poor document.
SAMPLE_PER_LABEL = 4_000
PAIRS = 4


def _share(part: Column | str, whole: Column | str) -> Column:
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    return F.least(part / F.greatest(whole, F.lit(1)), F.lit(1.0))


def features() -> Column:
    """Numbers from 0 to 1 that describe a measured text."""
    return F.array(_share("n_symbols", "n_words"), _share("n_upper", "word_chars"),
                   _share("n_repeat_words", "n_words"), F.sqrt(_share("n_repeat_words", "n_words")),
                   _share("n_dup_lines", "n_lines"), _share("n_distinct_words", "n_words"),
                   _share(F.log1p("n_words"), F.lit(12)), _share(_share("word_chars", "n_words"), F.lit(20)))


def measured(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every document, from one pass over the whole texts."""
    return with_measures(docs.select("doc_id", "text")).select("doc_id", features().alias("features"))


def raw_score(weights: list[float]) -> Column:
    """The Bradley-Terry score of a row of ``features``."""
    return sum((F.get("features", F.lit(i)) * w for i, w in enumerate(weights)), F.lit(0.0))


def _sample(labelled: DataFrame, good: int, total: int, limit: int) -> DataFrame:
    """Numbered documents of one label, of which there are ``total``: the first by a hash of the id, up to the limit."""
    chosen = first_by_hash(labelled.where(F.col("good") == good), limit, total, "doc_id")
    order = Window.orderBy(F.xxhash64("doc_id"), "doc_id")  # over ``limit`` rows at most
    return chosen.select("features", (F.row_number().over(order) - 1).alias("n"))


def fit_scores(labelled: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> tuple[list[float], float]:
    """Weights and cut of the score, from rows of ``doc_id``, ``features`` and ``good`` (0 or 1).

    Every sampled poor document is set against PAIRS sampled good ones, every other pair the
    other way round.  At most ``per_label`` documents of each label are sampled; repeated rows
    count as often as they occur.  If only one label occurs there is nothing to prefer: all
    documents then get that label.  Without labels all score CUT.
    """
    shares = labelled.agg(F.avg(1.0 - F.col("good")), F.count_if(F.col("good") == 1), F.count_if(F.col("good") == 0)).first()
    if shares[0] is None:
        return [], 0.0
    if shares[0] in (0.0, 1.0):
        return [], 60.0 * shares[0] - 30.0
    n_good = min(shares[1], per_label)
    poor = _sample(labelled, 0, shares[2], per_label).withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(PAIRS - 1))))
    pairs = (poor.withColumn("n", F.pmod(F.col("n") * PAIRS + F.col("turn"), F.lit(n_good)))
             .join(_sample(labelled, 1, shares[1], per_label).select("n", F.col("features").alias("better")), "n")
             .withColumn("sign", F.when(F.col("turn") % 2 == 0, 1.0).otherwise(-1.0)))
    rows = pairs.select((F.col("sign") > 0).cast("double").alias("label"), "sign", F.zip_with(
        "better", "features", lambda a, b: a - b).alias("gap")).select(
        "label", array_to_vector(F.transform("gap", lambda v: v * F.col("sign"))).alias("difference")).persist()
    model = LogisticRegression(featuresCol="difference", fitIntercept=False, regParam=1e-3, maxIter=100).fit(rows)
    rows.unpersist()
    weights = [float(w) for w in model.coefficients]
    return weights, labelled.agg(F.percentile_approx(raw_score(weights), F.lit(shares[0]), F.lit(10_000))).first()[0]


def score(df: DataFrame, weights: list[float], cut: float) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) and ``predicted`` (1 from CUT on)."""
    shifted = raw_score(weights) - F.lit(cut) + math.log(CUT / (1 - CUT))
    # A document exactly at the cut must not fall below it through rounding.
    out = df.withColumn("score", F.round(1 / (1 + F.exp(-F.greatest(F.least(shifted, F.lit(30.0)), F.lit(-30.0)))), 12))
    return out.withColumn("predicted", (F.col("score") >= CUT).cast("int"))
