"""Finding licence notices in texts, paragraph by paragraph.

A multinomial logistic regression over pairs of neighbouring words, made sparse by its
penalty, tells licence families apart and from other text.  It learns from notices in many
wordings and, as other text, from sentences that only mention a licence and from all paragraphs
of the documents.  A family is proposed only above a probability that held-out paragraphs of other
text practically never reach; it counts if the paragraph also holds the family's name or most
of one of its notices.  A notice may be wrapped over several lines: lines are judged alone and
joined with those that follow.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.llm.text_measures import where_measured

# Licence family -> wordings of its notice.
NOTICES: dict[str, list[str]] = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "you may not use this file except in compliance with the License"],
    "bsd": ["Released under the BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
# Licence family -> its names, of two words or more.
NAMES: dict[str, list[str]] = {
    "apache-2.0": ["Apache License", "Apache 2.0", "Apache Software License"],
    "bsd": ["BSD License", "BSD 3-Clause", "BSD 2-Clause"],
    "cc-by": ["CC BY 4.0", "CC BY 3.0", "Creative Commons Attribution 4.0"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "gpl": ["GNU General Public License", "GNU GPL", "GPL version 3"],
    "mit": ["MIT License", "MIT/X11 License"],
    "mpl-2.0": ["Mozilla Public License", "MPL 2.0"],
}
# Sentences that put a text under a licence, and those that only mention one, as does its name alone.
GRANTS = ["Licensed under the {}.", "Released under the {}.", "Licensed under {}.", "This work is licensed under the {}.",
          "This software is distributed under the terms of the {}.", "The source code is available under the {}.",
          "You may use, copy and share this file under the terms of the {}.", "Published under a {}.",
          "This project is covered by the {}, see the file LICENSE."]
MENTIONS = ["{}", "The {} was discussed at the meeting.", "She wrote a long article about the {} last year.",
            "Many people compare the {} with others.", "What is the {} and who wrote it?",
            "The history of the {} is told in this book.", "He prefers the {} to any other."]
UNKNOWN = "unknown"
# Weight of all other paragraphs together in training, against that of all wordings.
OTHER_WEIGHT = 1.0
# Share of other paragraphs above the cut.
FALSE_SHARE = 0.0005
# Share of a notice's word pairs that a paragraph without a name must hold.
CONFIRMED = 0.7


@dataclass(frozen=True)
class LicenceModel:
    stages: PipelineModel
    families: list[str]
    cut: float
    # Word pair -> how much it can add to each family's log-odds against other text, and the log-odds without any.
    gains: dict[str, list[float]]
    start: list[float]


def _words(text: Column) -> Column:
    """Lower-case words of letters and digits; marks between them only separate, and licence is license."""
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), "licence", "license"), r"[^\p{L}\p{N}]+"), "")


def _paragraphs(docs: DataFrame) -> DataFrame:
    """(doc_id, paragraph, words) of every line with two words or more; paragraphs count from 0."""
    return (docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "line"))
            .select("doc_id", "paragraph", _words(F.col("line")).alias("words")).where(F.size("words") > 1))


def _pairs(text: str) -> list[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower().replace("licence", "license")).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _share(templates: list[str]) -> Column:
    """The largest share of a template's word pairs found in the column ``pairs``."""
    shares = [F.size(F.array_intersect("pairs", F.lit(_pairs(t)))) / float(len(_pairs(t))) for t in templates]
    return F.greatest(*shares, F.lit(0.0))


def _coverage(family: str) -> Column:
    """How much of a notice of the family ``pairs`` holds; 1 where it holds one of its names."""
    return F.when(_share(NAMES[family]) == 1, 1.0).otherwise(_share(NOTICES[family]))


def _wordings() -> list[tuple[str, str]]:
    """(family, text) of all notices, and of all names in the sentences that grant a licence."""
    return ([(f, n) for f, ns in NOTICES.items() for n in ns]
            + [(f, g.format(n)) for f, ns in NAMES.items() for n in ns for g in GRANTS])


def _can_pass(model: LicenceModel) -> Column:
    """Whether some passage of a text with these ``pairs`` could reach the model's cut.

    Pairs that speak for a family are all counted and those against it are not, so no passage
    of the text scores higher.
    """
    gains = F.create_map(*[F.lit(x) for item in model.gains.items() for x in item])
    best = F.aggregate("pairs", F.lit(model.start), lambda total, pair: F.zip_with(
        total, F.element_at(gains, pair), lambda x, y: x + y))
    return F.array_max(best) >= math.log(model.cut / (1 - model.cut))


def _passages(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """(doc_id, text_no, first, last, paragraph, words) of lines, alone and joined with following ones.

    Only texts of which some passage can reach the model's cut are taken apart.  ``first`` and
    ``last`` count lines with words, ``paragraph`` all lines.  Lines are joined as long as
    those between the first and the last could all belong to one notice.
    """
    longest = max(len(_pairs(text)) for _, text in _wordings()) + 1
    known = F.lit(sorted(model.gains))
    texts = docs.select("doc_id", "text", _words(F.coalesce("text", F.lit(""))).alias("words"))
    whole = NGram(n=2, inputCol="words", outputCol="all_pairs").transform(texts)
    held = whole.select("doc_id", "text", F.array_intersect("all_pairs", known).alias("pairs"))
    some = where_measured(where_measured(held, F.size("pairs") > 0), _can_pass(model))
    lines = F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("paragraph"), _words(x).alias("words")))
    split = (some.select("doc_id", F.monotonically_increasing_id().alias("text_no"), F.explode(F.array(lines)).alias("lines"))
             .select("doc_id", "text_no", F.explode(F.array(F.filter("lines", lambda x: F.size(x["words"]) > 0))).alias("lines")))
    starts = split.select("doc_id", "text_no", F.posexplode(F.transform(
        "lines", lambda x, i: F.slice("lines", i + 1, longest))).alias("first", "next"))
    joined = starts.select("doc_id", "text_no", "first", "next", F.explode(F.sequence(F.lit(1), F.size("next"))).alias("n"))
    between = F.aggregate(F.slice("next", 2, F.greatest(F.col("n") - 2, F.lit(0))), F.lit(0), lambda a, x: a + F.size(x["words"]))
    return (joined.where(between <= longest - 2)
            .select("doc_id", "text_no", "first", (F.col("first") + F.col("n") - 1).alias("last"),
                    F.get("next", F.lit(0))["paragraph"].alias("paragraph"),
                    F.flatten(F.transform(F.slice("next", 1, F.col("n")), lambda x: x["words"])).alias("words"))
            .where(F.size("words") > 1))


def _once(hits: DataFrame) -> DataFrame:
    """The hits of every text without those that overlap a better one.

    Lines that are notices alone all stay.  Of overlapping joined lines those that cover
    most of a notice stay, and the fewest of these.
    """
    hit = F.struct("first", "last", "paragraph", "family", "probability", "coverage")
    texts = hits.groupBy("text_no").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(hit)).alias("hits"))
    alone = texts.withColumn("alone", F.filter("hits", lambda h: h["first"] == h["last"]))
    wrapped = F.filter("hits", lambda h: (h["first"] < h["last"]) & ~F.exists(
        "alone", lambda a: a["first"].between(h["first"], h["last"])))

    def add(kept, h):
        before = F.get(kept, F.size(kept) - 1)
        rank = lambda x: F.struct(x["coverage"].alias("coverage"), (x["first"] - x["last"]).alias("fewest"))
        return (F.when((F.size(kept) == 0) | (before["last"] < h["first"]), F.concat(kept, F.array(h)))
                .when(rank(h) > rank(before), F.concat(F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(0))), F.array(h)))
                .otherwise(kept))

    kept = F.aggregate(wrapped, F.filter("hits", lambda h: F.lit(False)), add)
    return (alone.select("doc_id", F.explode(F.concat("alone", kept)).alias("hit"))
            .select("doc_id", "hit.paragraph", "hit.family", "hit.probability", "hit.coverage"))


def _other_paragraphs(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(pairs, held_out, paragraphs): how many paragraphs hold exactly these pairs of the vocabulary.

    Texts that hold a name or notice are left out.  Most paragraphs hold no pair at all, so
    the counts stay small however many texts there are.
    """
    known = F.lit(vocabulary)
    pairs = NGram(n=2, inputCol="words", outputCol="all_pairs")
    whole = pairs.transform(docs.select("doc_id", "text", _words(F.coalesce("text", F.lit(""))).alias("words")))
    held = whole.select("doc_id", "text", F.array_intersect("all_pairs", known).alias("pairs"))
    clean = where_measured(held, (F.size("pairs") == 0) | (F.greatest(*[_coverage(f) for f in NOTICES]) < CONFIRMED))
    return (pairs.transform(_paragraphs(clean))
            .select(F.array_sort(F.array_intersect("all_pairs", known)).alias("pairs"),
                    (F.pmod(F.xxhash64("words"), F.lit(2)) == 0).alias("held_out"))
            .groupBy("pairs", "held_out").agg(F.count(F.lit(1)).alias("paragraphs")))


def fit_licences(spark: SparkSession, docs: DataFrame) -> LicenceModel:
    """Learn the families from their wordings, and other text from all paragraphs of ``docs``.

    Each wording is used whole and with each of its words left out.  Texts that hold a name or
    notice are left out of the other text.  Half of the other paragraphs, by a hash of their
    words, are kept from the fit, and the cut comes from these alone.
    """
    families = [UNKNOWN, *NOTICES]
    texts = _wordings() + [(UNKNOWN, m.format(n)) for ns in NAMES.values() for n in ns for m in MENTIONS]
    whole = (spark.createDataFrame([(float(families.index(f)), t) for f, t in texts], "label double, line string").coalesce(1)
             .select("label", _words(F.col("line")).alias("words")))
    short = whole.select("label", F.explode(F.transform("words", lambda w, i: F.filter(
        "words", lambda x, j: j != i))).alias("words"))
    # Without words of their own, mentions teach that a name alone is no notice, whatever is said about it.
    vocabulary = sorted({p for _, t in _wordings() for p in _pairs(t)})
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    counts = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="pairs", outputCol="features")
    counts.setBinary(True)
    wordings = counts.transform(ngram.transform(whole.unionByName(short))).select("label", "features", F.lit(1.0).alias("weight"))
    other = _other_paragraphs(docs, vocabulary).persist()
    seen = other.where("not held_out").agg(F.sum("paragraphs")).first()[0] or 1
    share = OTHER_WEIGHT * wordings.count() / seen
    rows = wordings.unionByName(counts.transform(other.where("not held_out")).select(
        F.lit(0.0).alias("label"), "features", (F.col("paragraphs") * share).alias("weight"))).coalesce(2)  # one sparse row per set of pairs
    model = LogisticRegression(family="multinomial", elasticNetParam=1.0, regParam=1e-4, maxIter=60, weightCol="weight").fit(rows)
    best = F.array_max(F.slice(_probabilities(), 2, len(NOTICES)))
    cut = (model.transform(counts.transform(other.where("held_out")))
           .agg(F.percentile(best, 1 - FALSE_SHARE, F.col("paragraphs"))).first()[0])
    other.unpersist()
    weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
    gains = (weights[1:] - weights[0]).clip(min=0)
    return LicenceModel(PipelineModel([ngram, counts, model]), families, min(max(cut or 0.0, 0.5), 0.99),
                        {p: gains[:, i].tolist() for i, p in enumerate(vocabulary) if gains[:, i].any()},
                        (bias[1:] - bias[0]).tolist())


def _probabilities() -> Column:
    return vector_to_array("probability")


def find_licences(docs: DataFrame, model: LicenceModel) -> DataFrame:
    """One row per paragraph of ``docs`` (doc_id, text) that is a licence notice.

    Returns ``doc_id``, ``paragraph`` (number of its first line from 0), ``family``, ``probability`` and
    ``coverage``, the share of the closest notice of that family found in the paragraph (1 where
    it holds the family's name).  Texts that are null, empty or hold no notice have no row, and
    an empty table gives none; whole texts are scanned however long, repeated rows one by one.
    """
    place = ["doc_id", "text_no", "first", "last", "paragraph"]
    judged = model.stages.transform(_passages(docs, model)).select(*place, "pairs", "prediction", "probability")
    scored = (where_measured(judged, "prediction > 0")
              .withColumn("probability", F.array_max(_probabilities())).where(F.col("probability") > model.cut)
              .withColumn("family", F.get(F.lit(model.families), F.col("prediction").cast("int"))))
    coverage = F.coalesce(*[F.when(F.col("family") == f, _coverage(f)) for f in NOTICES])
    return _once(scored.select(*place, "family", "probability", coverage.alias("coverage"))
                 .where(F.col("coverage") >= CONFIRMED))
