"""Generic operators: latest row per key, periods wide to long, diagnosis evidence."""

from cohortforge.operators.latest import latest_per_key
from cohortforge.operators.periods import unpivot_periods


def test_latest_per_key_prefers_dated_then_latest(spark):
    df = spark.createDataFrame([("1", None, "f1", 9, "undated"), ("1", "2019-01-01", "f1", 1, "old"),
                                ("1", "2020-01-01", "f1", 2, "new"), ("1", "2020-01-01", "f2", 1, "resent"),
                                ("2", None, "f1", 3, "only")],
                               "EMPI string, d string, src_file string, src_line int, name string")
    got = {r.EMPI: r.name for r in latest_per_key(df, ["EMPI"], ["d", "src_file", "src_line"]).collect()}
    assert got == {"1": "resent", "2": "only"}
    plain = {r.EMPI: r.name for r in
             latest_per_key(df, ["EMPI"], ["d", "src_file", "src_line"], prefer_present=False).collect()}
    assert plain["1"] == "resent"


def test_unpivot_periods_keeps_nulls(spark):
    wide = spark.createDataFrame([("p", 1.0, None, 2.0)], "EMPI string, Period_1 double, Period_2 double, Period_10 double")
    got = sorted(tuple(r) for r in unpivot_periods(wide).collect())
    assert got == [("p", 1, 1.0), ("p", 2, None), ("p", 10, 2.0)]
