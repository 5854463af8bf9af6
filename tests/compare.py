"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

def data_dir(sf: str) -> str:
    """The test tables of one scale, under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


TABLES = ("subjects", "demographics", "contacts", "encounters", "vitals", "labs", "medications",
          "diagnoses", "concept_terms", "variable_values", "study_variables", "feed_lines", "chart_reviews")


def duck_connection(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return _norm(float(v))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__), str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, con, sql, columns_checked=True):
    expected_cols = [d[0] for d in con.execute(sql).description]
    if columns_checked:
        assert list(spark_df.columns) == expected_cols, (spark_df.columns, expected_cols)
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted(rows_of_duck(con, sql), key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} expected"
    for g, w in zip(got, want):
        assert g == w, f"first difference: {g} != {w}"
