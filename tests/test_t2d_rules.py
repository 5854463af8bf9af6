"""Type 2 diabetes status rules on hand-worked cases (one patient, one period each)."""

import pytest

from cohortforge.operators.periods import carry_forward_max, densify
from cohortforge.plans import t2d

from .fixtures import catalog, dia, frames, lab, med, vital

# (evidence, default (T2Dcase, code), as written (T2Dcase, code)); all events in 2010 (period 5).
CASES = {
    "t2d dx, t2d then t1d order": (
        dict(dias=[dia("1", "03/01/2010", "Type 2 diabetes mellitus")],
             meds=[med("1", "03/02/2010", "Metformin 500 mg"), med("1", "04/02/2010", "Insulin glargine")]),
        (2.0, 8), (2.0, 8)),
    "two LMR t2d dx, t1d order": (
        dict(dias=[dia("1", "03/01/2010", "Type 2 diabetes", "LMR"),
                   dia("1", "05/01/2010", "type 2 diabetes", "lmr", line=2)],
             meds=[med("1", "03/02/2010", "INSULIN ASPART")]),
        (2.0, 8), (1.5, 3)),
    "t2d dx, HbA1c 6.5%": (
        dict(dias=[dia("1", "03/01/2010", "Type 2 diabetes")],
             vitals=[vital("1", "03/01/2010", "Hemoglobin A1c", "6.5%")]),
        (2.0, 8), (2.0, 8)),
    "t2d order, HbA1c 7.0": (
        dict(meds=[med("1", "03/02/2010", "metformin")],
             labs=[lab("1", "03/01/2010 08:00", "HbA1c", "7.0")]),
        (2.0, 8), (1.5, 1)),
    "HbA1c 5.7 only": (dict(labs=[lab("1", "2010-03-01 08:00:00", "HbA1c", "5.7")]), (1.0, 8), (1.5, 1)),
    "HbA1c 5.0 only": (dict(labs=[lab("1", "3/1/2010 08:00", "HbA1c", "5.0")]), (0.0, 8), (1.5, 6)),
    "t2d dx, t2d order, HbA1c 7.0": (
        dict(dias=[dia("1", "03/01/2010", "Type 2 diabetes")],
             meds=[med("1", "03/02/2010", "Metformin")],
             vitals=[vital("1", "03/01/2010", "Hemoglobin A1c", "7.0")]),
        (1.5, 1), (1.5, 1)),
    "t1d dx then t2d dx": (
        dict(dias=[dia("1", "03/01/2010", "Type 1 diabetes"),
                   dia("1", "05/01/2010", "Type 2 diabetes", line=2)]),
        (1.5, 2), (1.5, 2)),
}


def _classified(spark, evidence, as_written):
    v, lb, m, d, _ = frames(spark, **evidence)
    events = t2d.diabetes_events(v, lb, m, d, catalog(spark))
    cohort = spark.createDataFrame([("1", "S1")], "EMPI string, Subject_Id string")
    feats = t2d.t2d_period_features(events, cohort, as_written=as_written)
    return t2d.classify(feats, as_written).select("period", "T2Dcase", "suspicious_unknown").collect()


@pytest.mark.parametrize("name", sorted(CASES))
def test_status_default_and_as_written(spark, name):
    evidence, default, as_written = CASES[name]
    got = _classified(spark, evidence, False)
    assert [(r.period, r.T2Dcase, r.suspicious_unknown) for r in got] == [(5, *default)]
    got = _classified(spark, evidence, True)
    assert [(r.period, r.T2Dcase, r.suspicious_unknown) for r in got] == [(5, *as_written)]


def test_emergency_and_aspartame_orders_are_not_t1d(spark):
    v, lb, m, d, _ = frames(spark, meds=[
        med("1", "03/02/2010", "Insulin lispro", clinic="EMERGENCY"),
        med("1", "03/02/2010", "Aspartame sweetener aspart", line=2),
        med("1", "03/03/2010", "Insulin lispro", clinic="Emergency Dept", line=3),
        med("1", None, "Insulin lispro", line=4)])
    events = t2d.diabetes_events(v, lb, m, d, catalog(spark))
    cohort = spark.createDataFrame([("1", "S1")], "EMPI string, Subject_Id string")
    rows = t2d.t2d_period_features(events, cohort).orderBy("period").collect()
    # Only the order at the 'Emergency Dept' clinic counts; the undated one adds a period-1 row.
    assert [(r.period, r.T1DRx_count) for r in rows] == [(1, 0), (5, 1)]


def test_carry_forward_example(spark):
    panel = spark.createDataFrame([("p", 2, 1.0), ("p", 4, 0.0), ("p", 5, 1.5), ("p", 7, 2.0),
                                   ("p", 11, 0.0)], "EMPI string, period int, T2Dcase double")
    out = carry_forward_max(densify(panel), "T2Dcase", "rT2Dcase").orderBy("period").collect()
    assert [r.rT2Dcase for r in out] == [None, 1, 1, 1, 1.5, 1.5, 2, 2, 2, 2, None]
    assert [r.period for r in out] == list(range(1, 12))


def test_cohort_rows_are_unique_and_never_decrease(spark):
    v, lb, m, d, _ = frames(spark, labs=[lab("1", "03/01/2004 08:00", "HbA1c", "5.8"),
                                         lab("1", "03/01/2012 08:00", "HbA1c", "5.0", line=2),
                                         lab("2", "03/01/2020 08:00", "HbA1c", "7.0", line=3)])
    events = t2d.diabetes_events(v, lb, m, d, catalog(spark))
    cohort = spark.createDataFrame([("1", "S1"), ("2", "S2"), ("3", "S3")], "EMPI string, Subject_Id string")
    rows = t2d.t2d_longitudinal_cohort(t2d.t2d_period_features(events, cohort)).collect()
    keys = [(r.EMPI, r.period) for r in rows]
    assert len(keys) == len(set(keys)) == 20
    for empi in ("1", "2"):
        seq = [r.rT2Dcase for r in sorted(rows, key=lambda r: r.period) if r.EMPI == empi]
        known = [x for x in seq if x is not None]
        assert known == sorted(known)
    assert not [r for r in rows if r.EMPI == "3"]
