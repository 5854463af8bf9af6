"""Risk factors, matched controls, drug eras and releases against brute force on made-up patients."""

import datetime
import random
from collections import Counter

import numpy as np
import pytest

from cohortforge.functions.concepts import Concept
from cohortforge.plans import epidemiology, timeline
from cohortforge.sources.tables import FEED_COLUMNS

SURVIVAL = "EMPI string, baseline_year int, start_period int, stop_period int, periods int, event int, age_at_baseline int"
EVENTS = ("EMPI string, Date timestamp_ntz, day int, feed string, item string, result string, "
          "src_file string, src_line long")


def _likelihood(rows, b):
    score = rows[:, 2:] @ b
    return sum(s - np.log(np.exp(score[rows[:, 0] >= p]).sum()) for (p, e), s in zip(rows[:, :2], score) if e)


def test_hazard_ratios_are_where_the_likelihood_peaks(spark):
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(60, 9, 400), rng.integers(0, 2, 400), rng.normal(28, 4, 400), rng.normal(100, 15, 400)])
    periods = np.clip(rng.exponential(6 * np.exp(-0.03 * (x[:, 0] - 60) - 0.1 * (x[:, 2] - 28))), 0, 9).astype(int)
    rows = np.column_stack([periods, rng.random(400) < 0.6, x])
    frame = spark.createDataFrame([(int(r[0]), int(r[1]), *map(float, r[2:])) for r in rows],
                                  "periods int, event int, age double, female double, bmi double, glucose double")
    got = epidemiology.hazard_ratios(spark, frame).collect()
    b, error = np.array([r["coefficient"] for r in got]), np.array([r["std_error"] for r in got])
    assert got[0]["patients"] == 400 and got[0]["events"] == int(rows[:, 1].sum())
    # Curvature by differences gives the errors, and no small move improves the likelihood.
    steps, best = np.diag(error * 0.05), _likelihood(rows, b)
    assert all(_likelihood(rows, b + s * d) < best for s in steps for d in (1, -1))
    curve = np.array([[(_likelihood(rows, b + s + t) - _likelihood(rows, b + s - t) - _likelihood(rows, b - s + t)
                        + _likelihood(rows, b - s - t)) / (4 * s.max() * t.max()) for t in steps] for s in steps])
    assert np.allclose(np.sqrt(np.diag(np.linalg.inv(-curve))), error, rtol=0.01)


@pytest.mark.parametrize("bmi", [lambda i: 30.0 if i < 5 else 20.0 + i % 3, lambda i: 25.0])
def test_hazard_ratios_without_a_single_maximum_are_null(spark, bmi):
    # The first five patients are the only cases: their BMI separates them, or no BMI differs.
    rows = [(3, int(i < 5), 50.0 + i * 7 % 11, float(i % 2), bmi(i), 90.0 + i * 5 % 13) for i in range(60)]
    frame = spark.createDataFrame(rows, "periods int, event int, age double, female double, bmi double, glucose double")
    got = epidemiology.hazard_ratios(spark, frame).collect()
    assert [r["covariate"] for r in got] == list(epidemiology.COVARIATES)
    assert all(r["coefficient"] is None and r["hazard_ratio"] is None and r["events"] == 5 for r in got)


def test_controls_are_eligible_different_and_evenly_drawn(spark):
    rng = random.Random(8)
    people, genders = [], []
    for i in range(500):
        start = rng.randint(1, 4)
        stop = rng.randint(start, 8)
        event = int(stop > start and rng.random() < 0.5)
        people.append((f"p{i}", 2010, start, stop, stop - start, event, None if i % 50 == 0 else rng.randint(50, 60)))
        genders.append((f"p{i}", rng.choice(["Female", "MALE", "male", None if i % 9 else "other"])))
    demographics = spark.createDataFrame(genders, "EMPI string, Gender string")
    survival = spark.createDataFrame(people, SURVIVAL)
    got = epidemiology.matched_controls(survival, demographics).collect()
    sex = {p: (g or "").lower() for p, g in genders}
    eligible = {}
    for case in people:
        if case[5] and sex[case[0]] in ("male", "female"):
            eligible[case[0]] = {
                o[0] for o in people if o[0] != case[0] and sex[o[0]] == sex[case[0]] and None not in (o[6], case[6])
                and abs(o[6] - case[6]) <= 2 and o[2] < case[3] and (o[3] > case[3] or (o[3] == case[3] and not o[5]))}
    drawn = {}
    for r in got:
        assert r["eligible"] == len(eligible[r["case_EMPI"]])
        drawn.setdefault(r["case_EMPI"], []).append((r["draw"], r["control_EMPI"]))
    assert drawn.keys() == eligible.keys()
    for case, picks in drawn.items():
        some = {c for _, c in picks}
        assert sorted(d for d, _ in picks) == list(range(1, len(picks) + 1))
        assert (some <= eligible[case] and len(some) == len(picks) == min(4, len(eligible[case]))) or (
            picks == [(1, None)] and not eligible[case])
    assert sorted(got, key=str) == sorted(epidemiology.matched_controls(survival, demographics).collect(), key=str)
    # Many cases with the same ten eligible patients draw each about equally often.
    same = [(f"c{i}", 2010, 1, 5, 4, 1, 50) for i in range(2000)] + [(f"e{i}", 2010, 1, 5, 4, 0, 50) for i in range(10)]
    sexes = spark.createDataFrame([(p[0], "male") for p in same], "EMPI string, Gender string")
    counts = Counter(r["control_EMPI"] for r in epidemiology.matched_controls(spark.createDataFrame(same, SURVIVAL), sexes).collect())
    assert len(counts) == 10 and max(abs(n - 800) for n in counts.values()) < 120


def test_eras_split_after_a_year_and_combined_tablets_count_twice(spark):
    orders = [("a", d, "Metformin 500 mg") for d in ("2010-01-01", "2011-01-01", "2012-01-02", "2012-01-02")]
    orders += [("a", "2010-06-01", "glyburide-METFORMIN tab"), ("a", None, "metformin"), ("b", "2010-06-01", "aspirin")]
    drugs = Concept("rx", "Med", "Medication", "pattern", ("metformin", "Metformin", "Glyburide"))
    got = timeline.drug_eras(spark.createDataFrame(orders, "EMPI string, Medication_Date string, Medication string"), drugs)
    day = datetime.date
    assert sorted(map(tuple, got.collect())) == [
        ("a", "glyburide", 1, day(2010, 6, 1), day(2010, 6, 1), 1, 1),
        ("a", "metformin", 1, day(2010, 1, 1), day(2011, 1, 1), 3, 1),
        ("a", "metformin", 2, day(2012, 1, 2), day(2012, 1, 2), 1, 0)]


def test_release_hides_patients_and_rare_texts(spark):
    # Patients, texts and the secret are made up for the test.
    when = datetime.datetime(2015, 3, 1, 8, 30)
    rows = [(f"{i:09}", when, 0, "Phy", "BMI", "positive" if i < 10 else "24.5", "f", i) for i in range(30)]
    rows += [("000000001", None, None, "Dia", "Rare disease", None, "f", 40), ("000000002", when, 0, "Phy", "000000003", "n/a", "f", 41),
             ("999999999", when, 0, "Phy", "BMI", "20", "f", 42)]
    events = spark.createDataFrame(rows, EVENTS)
    subjects = spark.createDataFrame([(f"{i:09}",) for i in range(30)] * 2, "EMPI string")
    born = spark.createDataFrame([("000000001", "1/2/1910"), ("000000002", "1/2/2020"), ("000000003", "1/2/1960")],
                                 "EMPI string, Date_of_Birth string")
    key = timeline.release_key(subjects, "made-up secret")
    codes = {r["EMPI"]: r for r in key.collect()}
    assert len(codes) == len({r["person"] for r in codes.values()}) == 30
    assert all(1 <= abs(r["shift"]) <= 365 for r in codes.values()) and len({r["shift"] for r in codes.values()}) > 15
    assert codes["000000001"]["person"] != timeline.release_key(subjects, "another").where("EMPI = '000000001'").first()["person"]
    out = timeline.deidentified_release(events, key, born)
    got = out.collect()
    assert out.columns == list(timeline.RELEASE_COLUMNS) and len(got) == 32
    by_person = {}
    for r in got:
        by_person.setdefault(r["person"], []).append(r)
    assert {r["item"] for r in got} == {"BMI", None} and {r["result"] for r in got} == {"24.5", None}
    first, second, third = (by_person[codes[f"{i:09}"]["person"]] for i in (1, 2, 3))
    assert {r["age"] for r in first} == {90, None} and {r["age"] for r in second} == {None} and third[0]["age"] == 55
    assert third[0]["Date"] == when + datetime.timedelta(days=codes["000000003"]["shift"])
    assert [tuple(r) for r in timeline.ids_in_texts(events, key).collect()] == [("Phy", "item", "000000003", 1)]


def test_timeline_groups_the_rows_of_a_feed_once(spark):
    # Patients and readings are made up for the test.
    reading = {"Date": "1/2/2015", "Concept_Name": "BMI", "Result": "24"}
    rows = [(f"{i % 12:09}", *map(reading.get, FEED_COLUMNS["Phy"][1:]), "f", i) for i in range(24)]
    vitals = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in FEED_COLUMNS["Phy"]) + ", src_file string, src_line long")
    visits = spark.createDataFrame([("000000000", "1/1/2015", None, "Clinic", None, None, "f", 1)],
                                   ", ".join(f"{c} string" for c in FEED_COLUMNS["Enc"]) + ", src_file string, src_line long")
    events = timeline.patient_timeline({"Phy": vitals, "Enc": visits})
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Aggregate [" in line and "Provider" in line for line in plan.splitlines()) == 1
    got = events.collect()
    assert len(got) == 13 and [r["day"] for r in got if r["EMPI"] == "000000000" and r["feed"] == "Phy"] == [1]


def test_release_brings_common_texts_to_the_events(spark):
    # Patients are made up for the test.
    when = datetime.datetime(2015, 3, 1)
    events = spark.createDataFrame([(f"{i:09}", when, 0, "Phy", "BMI", "high", "f", i) for i in range(12)], EVENTS)
    out = timeline.deidentified_release(events, timeline.release_key(events, "made-up secret"),
                                        spark.createDataFrame([], "EMPI string, Date_of_Birth string"))
    assert out._jdf.queryExecution().optimizedPlan().toString().count("strategy=broadcast") == 2
    assert [(r["item"], r["result"]) for r in out.collect()] == [("BMI", "high")] * 12
