"""The shared value rules written as DuckDB SQL fragments.

The plan modules state the expected result of many jobs as DuckDB statements
over views named after the tables; the test suite runs both and compares.
These builders keep the date, number and matching rules identical in both
dialects.  Regular expressions run on RE2 here and on Java in Spark; terms are
plain enough that both read them alike.
"""

from __future__ import annotations

from cohortforge.functions.rules import NUMBER_PATTERN

_NUM = NUMBER_PATTERN.strip("^$")
_DATE = r"(\d{1,2}/\d{1,2}/\d{4}|\d{4}-\d{1,2}-\d{1,2})( \d{1,2}:\d{2}(:\d{2}| AM| PM)?)?"

# Clean term table and compiled patterns, as common table expressions.
TERMS_CTE = r"""
ct AS (
  SELECT concept, column_name, t AS term, min(feed) AS feed, min(method) AS method,
         CAST(min(line_no) AS INTEGER) AS line_no
  FROM (SELECT *, regexp_replace(term, '^\s+|\s+$', '', 'g') AS t FROM concept_terms)
  WHERE t <> ''
  GROUP BY concept, column_name, t
),
pat AS (
  SELECT concept, '(?i)' || string_agg('\b(?:' || term || ')\b', '|') AS rx FROM ct GROUP BY concept
)"""


def number(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '{_NUM}') THEN TRY_CAST({x} AS DOUBLE) END)"


def clean(x: str) -> str:
    return number(f"regexp_replace({x}, '[%a-zA-Z]', '', 'g')")


def date(x: str) -> str:
    p = f"string_split_regex({x}, '[/ :-]')"
    iso = f"(substr({x}, 5, 1) = '-')"
    y = f"TRY_CAST(CASE WHEN {iso} THEN {p}[1] ELSE {p}[3] END AS INTEGER)"
    m = f"TRY_CAST(CASE WHEN {iso} THEN {p}[2] ELSE {p}[1] END AS INTEGER)"
    d = f"TRY_CAST(CASE WHEN {iso} THEN {p}[3] ELSE {p}[2] END AS INTEGER)"
    h = f"coalesce(TRY_CAST({p}[4] AS INTEGER), 0)"
    mi = f"coalesce(TRY_CAST({p}[5] AS INTEGER), 0)"
    six = f"{p}[6]"
    ampm = f"(CASE WHEN {six} IN ('AM', 'PM') THEN {six} END)"
    s = f"(CASE WHEN regexp_full_match({six}, '\\d{{2}}') THEN TRY_CAST({six} AS INTEGER) ELSE 0 END)"
    h24 = (f"(CASE WHEN {ampm} = 'PM' THEN (CASE WHEN {h} = 12 THEN 12 ELSE {h} + 12 END) "
           f"WHEN {ampm} = 'AM' THEN (CASE WHEN {h} = 12 THEN 0 ELSE {h} END) ELSE {h} END)")
    hour_ok = f"(CASE WHEN {ampm} IS NOT NULL THEN {h} BETWEEN 1 AND 12 ELSE {h} <= 23 END)"
    return (f"(CASE WHEN regexp_full_match({x}, '{_DATE}') AND {hour_ok} AND {mi} <= 59 "
            f"AND {s} <= 59 THEN try(make_timestamp({y}, {m}, {d}, {h24}, {mi}, {s})) END)")


def blank(x: str) -> str:
    return f"(CASE WHEN {x} <> '' THEN {x} END)"


def exact(col: str, concept: str) -> str:
    return (f"coalesce({col} <> '' AND {col} IN (SELECT term FROM ct WHERE concept = '{concept}'),"
            f" false)")


def pattern(col: str, concept: str) -> str:
    return (f"coalesce({col} <> '' AND regexp_matches({col}, "
            f"(SELECT rx FROM pat WHERE concept = '{concept}')), false)")


def period_2003(ts: str) -> str:
    return f"(CASE WHEN {ts} IS NULL OR year({ts}) < 2003 THEN 1 ELSE CAST(floor((year({ts}) - 1999) / 2) AS INTEGER) END)"


def period_year(y: str) -> str:
    return f"CAST(greatest(1, ceil(({y} - 2000) / 2)) AS INTEGER)"


def whole_days(a: str, b: str) -> str:
    return f"date_sub('day', {a}, {b})"
