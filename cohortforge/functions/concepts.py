"""Concept matching: select feed rows by term lists.

A concept names a feed, one of its columns, a method and a list of terms.
``exact`` keeps rows whose field equals a term (case-sensitive, field
untrimmed); ``pattern`` keeps rows whose field contains a match of a term, read
as a regular expression that must begin and end at Unicode word boundaries,
ignoring case.  Each term is bounded on its own, so alternatives inside one
term stay inside its boundaries.  NULL and '' fields never match.

Term lists are study configuration (tens to hundreds of hand-written terms),
so they are brought to the driver once and compiled into literal predicates
that Catalyst can push into the scan and code-generate: ``isin`` becomes a
hash-set lookup and the pattern list one precompiled regular expression.  Lists
of patient ids, terms on the patient key, are never concepts: they are joined as
tables (``patient_ids``).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The feed column whose terms are patient ids: lists as long as a cohort, joined and never
# brought to the driver (see ``patient_ids``).  All other terms are a study's vocabulary.
PATIENT_COLUMN = "EMPI"

METHODS = ("exact", "pattern")
LOGICS = ("AND", "OR")


def trimmed_terms(terms: DataFrame) -> DataFrame:
    """Rows whose ``term`` holds more than white space, with outer white space removed."""
    return terms.withColumn("term", F.regexp_replace("term", r"(?U)^\s+|\s+$", "")).where(F.col("term") != "")


def concept_term_table(concept_terms: DataFrame) -> DataFrame:
    """Clean term lists: one row per (concept, column_name, term).

    Terms lose leading and trailing white space; empty terms are skipped; case
    is kept, so 'ATORVASTATIN' and 'atorvastatin' stay two rows.  ``line_no`` is
    the smallest line among the rows collapsed into one.
    """
    return (trimmed_terms(concept_terms)
            .groupBy("concept", "column_name", "term")
            .agg(F.min("feed").alias("feed"), F.min("method").alias("method"),
                 F.min("line_no").cast("int").alias("line_no"))
            .select("concept", "feed", "column_name", "method", "term", "line_no"))


def patient_ids(concept_terms: DataFrame, concept: str) -> DataFrame:
    """The ids of a concept that lists patients, as a column ``EMPI`` to join feeds with."""
    return (concept_term_table(concept_terms)
            .where((F.col("concept") == concept) & (F.col("column_name") == PATIENT_COLUMN))
            .select(F.col("term").alias(PATIENT_COLUMN)).distinct())


@dataclass(frozen=True)
class Concept:
    """One match specification: a feed column, a method and its terms."""

    name: str
    feed: str
    column: str
    method: str
    terms: tuple[str, ...]

    def __post_init__(self):
        if self.method not in METHODS:
            raise ValueError(f"concept {self.name}: unknown method {self.method!r}")

    def regex(self) -> str:
        """The pattern terms as one case-insensitive, Unicode-aware expression."""
        return "(?iU)" + "|".join(rf"\b(?:{t})\b" for t in self.terms)

    def filter(self, column: Column | str | None = None) -> Column:
        """Row filter for ``where``: NULL counts as no match.

        Kept free of ``coalesce`` so exact concepts push into the Parquet scan.
        """
        if column is None:
            column = self.column
        if isinstance(column, str):
            return _named_filter(self, column)
        return self._build_filter(column)

    def _build_filter(self, c: Column) -> Column:
        if not self.terms:
            return F.lit(False)
        present = c.isNotNull() & (c != "")
        if self.method == "exact":
            return present & c.isin(list(self.terms))
        return present & c.rlike(self.regex())

    def predicate(self, column: Column | str | None = None) -> Column:
        """Boolean column, never NULL: does the row match this concept?"""
        return F.coalesce(self.filter(column), F.lit(False))


@lru_cache(maxsize=1024)
def _named_filter(concept: Concept, column: str) -> Column:
    """A concept's filter on a named column, built once (see ``rules._by_name``)."""
    return concept._build_filter(F.col(column))


class ConceptCatalog:
    """All concepts of a term table, keyed by name."""

    def __init__(self, concepts: dict[str, Concept]):
        self._concepts = concepts

    @classmethod
    def from_terms(cls, concept_terms: DataFrame) -> "ConceptCatalog":
        """Load the raw term table (cleaned with ``concept_term_table``)."""
        table = concept_term_table(concept_terms).where(F.col("column_name") != PATIENT_COLUMN)
        rows = (table.select("concept", "feed", "column_name", "method", "term", "line_no").collect())
        grouped: dict[str, list] = {}
        for r in rows:
            grouped.setdefault(r["concept"], []).append(r)
        concepts = {}
        for name, items in grouped.items():
            items.sort(key=lambda r: (r["line_no"], r["term"]))
            first = items[0]
            columns = {r["column_name"] for r in items}
            if len(columns) != 1:
                raise ValueError(f"concept {name} names several columns: {sorted(columns)}")
            concepts[name] = Concept(name, first["feed"], first["column_name"], first["method"],
                                     tuple(r["term"] for r in items))
        return cls(concepts)

    def __getitem__(self, name: str) -> Concept:
        try:
            return self._concepts[name]
        except KeyError:
            raise KeyError(f"unknown concept {name!r}") from None

    def __contains__(self, name: str) -> bool:
        return name in self._concepts

    def names(self, feed: str | None = None) -> list[str]:
        """Concept names, sorted, optionally only those of one feed."""
        return sorted(n for n, c in self._concepts.items() if feed is None or c.feed == feed)


def require_columns(df: DataFrame, columns, what: str = "feed") -> None:
    """Raise when a column a specification names is absent from the feed."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{what} lacks column(s) {missing}; it has {df.columns}")


def spec_predicate(df: DataFrame, concepts: list[Concept], logic: str = "AND") -> Column:
    """Combine per-column concept matches with AND or OR.

    Every concept must name a column of ``df`` and ``logic`` must be AND or OR;
    anything else raises instead of silently matching nothing.
    """
    if logic not in LOGICS:
        raise ValueError(f"logic must be one of {LOGICS}, not {logic!r}")
    if not concepts:
        raise ValueError("a match specification needs at least one concept")
    require_columns(df, [c.column for c in concepts], "feed")
    preds = [c.predicate() for c in concepts]
    op = (lambda a, b: a & b) if logic == "AND" else (lambda a, b: a | b)
    return reduce(op, preds)


def match_concept(df: DataFrame, concepts: list[Concept] | Concept, tag: str,
                  logic: str = "AND") -> DataFrame:
    """Rows matching a specification, all columns unchanged, plus ``tag`` = 1."""
    if isinstance(concepts, Concept):
        concepts = [concepts]
    pred = spec_predicate(df, concepts, logic)
    return df.where(pred).withColumn(tag, F.lit(1))


def tag_concepts(df: DataFrame, concepts: list[Concept], any_name: str | None = None) -> DataFrame:
    """Add one boolean column per concept in a single pass over ``df``.

    Concepts may overlap (a statin is also a lipid drug), so a row can carry
    several true tags; ``any_name`` adds their disjunction.
    """
    require_columns(df, {c.column for c in concepts}, "feed")
    tagged = df.withColumns({c.name: c.predicate() for c in concepts})
    if any_name:
        tagged = tagged.withColumn(
            any_name, reduce(lambda a, b: a | b, [F.col(c.name) for c in concepts], F.lit(False)))
    return tagged


def any_concept_filter(concepts: list[Concept]) -> Column:
    """A row filter that keeps rows matching at least one of ``concepts``.

    Applied before tagging, so exact concepts reach the Parquet scan as an
    ``IN`` predicate and skip row groups that cannot match.
    """
    return reduce(lambda a, b: a | b, [c.filter() for c in concepts])


def date_window(df: DataFrame, date_column: str, start: str | None = None, end: str | None = None,
                whole_end_day: bool = True) -> DataFrame:
    """Read ``date_column`` by the date rule and keep the rows from ``start`` to ``end``, both inclusive.

    Bounds are 'yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss'; with ``whole_end_day`` a date-only end
    covers that whole day.  Rows with an unreadable date fall outside any bound.
    """
    from cohortforge.functions.rules import parse_event_date

    require_columns(df, [date_column], "feed")
    out = df.withColumn(date_column, parse_event_date(date_column))
    d = F.col(date_column)
    if start is not None:
        out = out.where(d >= F.lit(start).cast("timestamp_ntz"))
    if end is not None and whole_end_day and len(end.strip()) == 10:
        return out.where(d < F.date_add(F.to_date(F.lit(end)), 1).cast("timestamp_ntz"))
    return out if end is None else out.where(d <= F.lit(end).cast("timestamp_ntz"))


def select_matched(df: DataFrame, concepts: list[Concept] | Concept, tag: str,
                   logic: str = "AND", date_column: str | None = None,
                   start: str | None = None, end: str | None = None,
                   whole_end_day: bool = True, columns: list[str] | None = None) -> DataFrame:
    """The shared matcher: rows matching a specification, optionally in a date window.

    ``date_column`` is parsed by the date rule into a timestamp.  ``start``
    and ``end`` ('yyyy-MM-dd' or 'yyyy-MM-dd HH:mm:ss') bound it inclusively;
    with ``whole_end_day`` a date-only end covers that whole day, otherwise
    it stops at midnight starting the day, as the original matcher did.
    Rows with an unreadable date fall outside any window.  ``columns``
    selects and orders the output columns; the tag column ``tag`` = 1 is
    appended last.
    """
    if isinstance(concepts, Concept):
        concepts = [concepts]
    out = df.where(spec_predicate(df, concepts, logic))
    if date_column is not None:
        out = date_window(out, date_column, start, end, whole_end_day)
    if columns:
        require_columns(out, columns, "feed")
        out = out.select(*columns)
    return out.withColumn(tag, F.lit(1))
