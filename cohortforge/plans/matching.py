"""Running match specifications that users write as files.

A specification is a JSON object of feed columns, each with a method and a file of terms,
one per line:

    {"Diagnosis_Name": {"Method": "pattern", "Path": "t2d_names.txt"},
     "EMPI": {"Method": "exact", "Path": "cohort_ids.txt"}}

Short term lists become literal predicates that reach the scan.  Long exact lists, such as
the patient ids of a cohort, are joined as tables: their length does not matter, they can
stand on either side of AND and OR, and they never pass through the driver.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions.concepts import (LOGICS, METHODS, PATIENT_COLUMN, Concept, date_window, require_columns,
                                            trimmed_terms)

# Exact lists up to this length are compiled into the query; longer ones are joined.
MAX_LITERAL_TERMS = 1_000


@dataclass(frozen=True)
class ColumnMatch:
    """One entry of a specification: a feed column, a method and its terms (column ``term``)."""

    column: str
    method: str
    terms: DataFrame

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(f"column {self.column}: method must be one of {METHODS}, not {self.method!r}")


def read_match_spec(spark: SparkSession, spec_file: str) -> list[ColumnMatch]:
    """Read a specification and its term files from any storage Spark reads.

    Terms lose outer white space; empty lines are skipped.  A relative term path starts
    at the specification's own folder.
    """
    content = "\n".join(r["value"] for r in spark.read.text(spec_file, wholetext=True).collect())
    spec = json.loads(content)
    if not isinstance(spec, dict) or not spec:
        raise ValueError(f"{spec_file}: a match specification is a JSON object with at least one column")
    home = spec_file.rstrip("/").rpartition("/")[0]
    out = []
    for column, entry in spec.items():
        missing = {"Method", "Path"} - set(entry)
        if missing:
            raise ValueError(f"{spec_file}: column {column} lacks {sorted(missing)}")
        path = entry["Path"]
        if home and not path.startswith("/") and ":" not in path.split("/")[0]:
            path = f"{home}/{path}"
        out.append(ColumnMatch(column, entry["Method"], trimmed_terms(spark.read.text(path).toDF("term"))))
    return out


def match_spec(feed: DataFrame, spec: list[ColumnMatch], logic: str = "AND", date_column: str | None = None,
               start: str | None = None, end: str | None = None, columns: list[str] | None = None,
               tag: str | None = None) -> DataFrame:
    """The rows of ``feed`` that match a specification, repeats kept.

    ``logic`` combines the columns with AND or OR.  ``date_column`` is read by the date
    rule; ``start`` and ``end`` bound it inclusively, the whole end day too, and a row with
    an unreadable date is out only where a bound is given.  ``columns`` selects the output
    columns, and ``tag`` adds a column of ones under that name.
    """
    if logic not in LOGICS:
        raise ValueError(f"logic must be one of {LOGICS}, not {logic!r}")
    if not spec:
        raise ValueError("a match specification needs at least one column")
    require_columns(feed, [*(m.column for m in spec), *([date_column] if date_column else []), *(columns or [])], "feed")

    literal, listed = [], []
    for m in spec:
        terms = None if m.column == PATIENT_COLUMN and m.method == "exact" else _short_list(m)
        if terms is None:
            listed.append(m)
        else:
            literal.append(Concept(m.column, "", m.column, m.method, terms))
    rows = feed
    if logic == "AND":
        for concept in literal:
            rows = rows.where(concept.filter())
        for m in listed:
            rows = rows.join(_keys(m, "_listed"), F.col(f"`{m.column}`") == F.col("_listed"), "left_semi")
    else:
        found = [concept.predicate() for concept in literal]
        for i, m in enumerate(listed):
            # An outer join with distinct terms asks whether a row's value is listed, and keeps every row once.
            rows = rows.join(_keys(m, f"_listed_{i}"), F.col(f"`{m.column}`") == F.col(f"_listed_{i}"), "left")
            found.append(F.col(f"_listed_{i}").isNotNull())
        rows = rows.where(reduce(lambda a, b: a | b, found)).select(*[F.col(f"`{c}`") for c in feed.columns])
    if date_column:
        rows = date_window(rows, date_column, start, end)
    if columns:
        rows = rows.select(*[F.col(f"`{c}`") for c in columns])
    return rows.withColumn(tag, F.lit(1)) if tag else rows


def _short_list(m: ColumnMatch) -> tuple[str, ...] | None:
    """The terms to compile into the query; None for an exact list that is too long for that.

    Patterns cannot be joined by value, so all of them are compiled.
    """
    terms = m.terms.distinct()
    if m.method == "exact":
        found = terms.take(MAX_LITERAL_TERMS + 1)
        if len(found) > MAX_LITERAL_TERMS:
            return None
    else:
        found = terms.collect()
    return tuple(sorted(r["term"] for r in found))


def _keys(m: ColumnMatch, name: str) -> DataFrame:
    return m.terms.select(F.col("term").alias(name)).distinct()
