"""Concept matching: exact and pattern methods, logic, term cleaning and validation."""

import pytest

from cohortforge.functions.concepts import (Concept, ConceptCatalog, concept_term_table,
                                            match_concept, spec_predicate, tag_concepts)

TERMS_SCHEMA = "concept string, feed string, column_name string, method string, term string, line_no int"


def _terms(spark):
    rows = [("bmi", "Phy", "Concept_Name", "exact", "BMI", 1),
            ("bmi", "Phy", "Concept_Name", "exact", " BMI ", 2),
            ("bmi", "Phy", "Concept_Name", "exact", "", 3),
            ("t1", "Med", "Medication", "pattern", "aspart", 1),
            ("t1", "Med", "Medication", "pattern", "insulin", 2),
            ("t1", "Med", "Medication", "pattern", " INSULIN ", 3),
            ("t1", "Med", "Medication", "pattern", "   ", 4),
            ("alt", "Med", "Medication", "pattern", "glar|lispro", 1)]
    return spark.createDataFrame(rows, TERMS_SCHEMA)


def test_term_table_cleans_and_collapses(spark):
    rows = {(r.concept, r.term): r.line_no for r in concept_term_table(_terms(spark)).collect()}
    assert rows == {("bmi", "BMI"): 1, ("t1", "aspart"): 1, ("t1", "insulin"): 2,
                    ("t1", "INSULIN"): 3, ("alt", "glar|lispro"): 1}


def test_exact_is_case_sensitive_and_untrimmed(spark):
    cat = ConceptCatalog.from_terms(_terms(spark))
    df = spark.createDataFrame([("BMI",), ("bmi",), ("BMI ",), ("",), (None,)], "Concept_Name string")
    got = [r[0] for r in df.select(cat["bmi"].predicate()).collect()]
    assert got == [True, False, False, False, False]


def test_pattern_word_boundaries_and_case(spark):
    cat = ConceptCatalog.from_terms(_terms(spark))
    df = spark.createDataFrame([("INSULIN ASPART 100 UNIT/ML",), ("Aspartame sweetener packet",),
                                ("insulin glargine",), ("Glargine-lispro",), ("",), (None,),
                                ("Glarlispro",)], "Medication string")
    t1 = [r[0] for r in df.select(cat["t1"].predicate()).collect()]
    alt = [r[0] for r in df.select(cat["alt"].predicate()).collect()]
    assert t1 == [True, False, True, False, False, False, False]
    # Each term is bounded as a whole, alternatives inside it included.
    assert alt == [False, False, False, True, False, False, False]


def test_and_rows_are_subset_of_or_rows(spark):
    a = Concept("a", "Dia", "Diagnosis_Name", "pattern", ("renal failure",))
    b = Concept("b", "Dia", "Code", "exact", ("N18.3",))
    df = spark.createDataFrame([("Renal failure", "N18.3"), ("Renal failure", "X"), ("Other", "N18.3"),
                                ("Other", "X"), (None, None)], "Diagnosis_Name string, Code string")
    and_rows = set(match_concept(df, [a, b], "t", "AND").collect())
    or_rows = set(match_concept(df, [a, b], "t", "OR").collect())
    assert len(and_rows) == 1 and len(or_rows) == 3 and and_rows <= or_rows


def test_spec_validation(spark):
    df = spark.createDataFrame([("x",)], "Code string")
    a = Concept("a", "Dia", "Diagnosis_Name", "pattern", ("x",))
    with pytest.raises(ValueError):
        spec_predicate(df, [a])
    with pytest.raises(ValueError):
        spec_predicate(df, [Concept("b", "Dia", "Code", "exact", ("x",))], logic="XOR")
    with pytest.raises(ValueError):
        Concept("c", "Dia", "Code", "fuzzy", ("x",))


def test_tag_concepts_overlap(spark):
    statin = Concept("statin", "Med", "Medication", "pattern", ("atorvastatin",))
    lipid = Concept("lipid", "Med", "Medication", "pattern", ("atorvastatin", "ezetimibe"))
    df = spark.createDataFrame([("Atorvastatin 20 mg",), ("Ezetimibe 10 mg",), ("Aspirin",)],
                               "Medication string")
    got = [tuple(r) for r in tag_concepts(df, [statin, lipid], "any").select("statin", "lipid", "any")
           .collect()]
    assert got == [(True, True, True), (False, True, True), (False, False, False)]


def test_select_matched_window_columns_and_tag(spark):
    from cohortforge.functions.concepts import select_matched
    bmi = Concept("bmi", "Phy", "Concept_Name", "exact", ("BMI",))
    df = spark.createDataFrame([("1", "BMI", "12/31/2018 08:00", "22"), ("2", "BMI", "12/31/2018", "23"),
                                ("3", "BMI", "1/1/2018", "24"), ("4", "BMI", "12/31/2017 23:59", "25"),
                                ("5", "BMI", "see note", "26"), ("6", "Pulse", "6/1/2018", "70")],
                               "EMPI string, Concept_Name string, Date string, Result string")
    whole = select_matched(df, bmi, "BMI_Phy", date_column="Date", start="2018-01-01",
                           end="2018-12-31", columns=["EMPI", "Date", "Result"])
    assert whole.columns == ["EMPI", "Date", "Result", "BMI_Phy"]
    assert sorted(r.EMPI for r in whole.collect()) == ["1", "2", "3"]
    midnight = select_matched(df, bmi, "BMI_Phy", date_column="Date", start="2018-01-01",
                              end="2018-12-31", whole_end_day=False)
    assert sorted(r.EMPI for r in midnight.collect()) == ["2", "3"]
    assert select_matched(df, bmi, "t").count() == 5
