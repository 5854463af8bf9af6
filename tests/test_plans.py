"""Physical plan checks: native expressions only, no all-pairs joins, one scan per feed."""

import contextlib
import io
import re

import pytest

from cohortforge import jobs

from .compare import data_dir, rows_of_spark

PLANNED = ["phenotype_table", "t2d_longitudinal_cohort", "feed_profile", "measurement_extract_hba1c",
           "trajectory_wide", "tag_concepts", "ckd_stages", "medication_exposure",
           "merge_lab_corrections", "dedupe_feed_rows", "review_sample", "last_clinical_record"]


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLANNED)
def test_native_plan_without_all_pairs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan, node


def test_phenotype_table_reads_each_feed_once(spark):
    plan = _plan(jobs.phenotype_table(spark, data_dir("sf0.01")))
    scans = re.findall(r"Location: InMemoryFileIndex \[[^\]]*/(\w+)\.parquet\]", plan)
    for table in ("vitals", "labs", "medications", "diagnoses", "demographics", "subjects"):
        assert scans.count(table) == 1, (table, scans)


def test_exact_concepts_reach_the_scan(spark):
    plan = _plan(jobs.measurement_extract_bmi(spark, data_dir("sf0.01")))
    assert re.search(r"PushedFilters: \[[^\]]*Concept_Name", plan)


@pytest.mark.parametrize("name", ["t2d_longitudinal_cohort", "phenotype_table", "feed_profile"])
def test_results_do_not_depend_on_partitioning(spark, name):
    folder = data_dir("sf0.001")
    got = []
    for n in ("3", "11"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            got.append(sorted(rows_of_spark(getattr(jobs, name)(spark, folder)), key=str))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert got[0] == got[1]
