"""Command-line runs write what the jobs compute."""

import os

from cohortforge import cli, jobs

from .compare import data_dir, rows_of_spark


def test_t2d_cohort_csv_sorted_with_header(spark, scratch_dir):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "t2d")
    cli.main(["t2d-cohort", "--tables", folder, "--out", out], spark=spark)
    back = spark.read.option("header", "true").csv(out)
    assert back.columns == jobs.t2d_longitudinal_cohort(spark, folder).columns
    keys = [(r.EMPI, int(r.period)) for r in back.select("EMPI", "period").collect()]
    assert len(keys) == jobs.t2d_longitudinal_cohort(spark, folder).count()
    assert keys == sorted(keys)


def test_phenotype_csv_without_header_and_cohort_list(spark, scratch_dir):
    folder = data_dir("sf0.001")
    ids = os.path.join(scratch_dir, "ids.txt")
    first = sorted(r.EMPI for r in spark.read.parquet(f"{folder}/subjects.parquet").collect())[:5]
    with open(ids, "w") as f:
        f.write("\n".join(first) + "\n")
    out = os.path.join(scratch_dir, "pheno")
    cli.main(["phenotype-table", "--tables", folder, "--out", out, "--cohort", ids], spark=spark)
    back = spark.read.csv(out)
    assert len(back.columns) == 26
    assert sorted(r[0] for r in back.select("_c0").collect()) == sorted(set(first))


def test_visit_cohort_chain_writes_ids_then_uses_them(spark, scratch_dir):
    folder = data_dir("sf0.001")
    ids, out = os.path.join(scratch_dir, "ids"), os.path.join(scratch_dir, "cohort")
    cli.main(["visit-cohort-t2d", "--tables", folder, "--ids-out", ids, "--out", out], spark=spark)
    expected = jobs.visit_cohort_t2d(spark, folder)
    back = spark.read.option("header", "true").csv(out)
    assert back.count() == expected.count()
    assert {r.value for r in spark.read.text(ids).collect()} >= {r.EMPI for r in back.collect()}
    assert sorted(rows_of_spark(expected.select("EMPI").distinct())) == \
        sorted(rows_of_spark(back.select("EMPI").distinct()))


def _out(scratch, name):
    return os.path.join(scratch, name)


def test_every_command_writes_its_outputs(spark, scratch_dir):
    folder = data_dir("sf0.001")
    def o(name):
        return _out(scratch_dir, name)
    runs = [
        (["measurement-extract", "--out-bmi", o("bmi"), "--out-hba1c", o("a1c"),
          "--out-glucose", o("glu")], ["bmi", "a1c", "glu"]),
        (["trajectory-wide", "--out", o("traj"), "--run-date", "2027-01-10"], ["traj_2027-01-10.csv"]),
        (["variable-summaries", "--out-summary", o("vsum"), "--out-baseline", o("vbase")],
         ["vsum", "vbase"]),
        (["demographic-roster", "--out", o("roster")], ["roster"]),
        (["contact-last-visit", "--out", o("contacts"), "--listed-only"], ["contacts"]),
        (["visit-cohorts", "--out-all", o("ids1"), "--out-repeat", o("ids2")], ["ids1", "ids2"]),
        (["stage-extract", "--out", o("staged"), "--quarantine", o("quar")], ["staged", "quar"]),
        (["typed-feeds", "--out", o("typed")], ["typed/vitals_typed", "typed/labs_typed"]),
        (["dedupe-vitals", "--out", o("dedupe")], ["dedupe"]),
        (["lab-corrections", "--store", o("labs_current"), "--version", "1"], ["labs_current"]),
        (["term-files", "--items-out", o("items"), "--aliases-out", o("aliases")], ["items", "aliases"]),
        (["renal-match-table", "--name", "renal_rows_cli", "--path", o("renal")], ["renal"]),
    ]
    for args, outputs in runs:
        cli.main([args[0], "--tables", folder, *args[1:]], spark=spark)
        for name in outputs:
            assert os.path.isdir(o(name)), (args[0], name)
    assert spark.table("renal_rows_cli").count() >= 0
    # Existing outputs are refused unless --overwrite is given.
    import pytest
    with pytest.raises(Exception):
        cli.main(["demographic-roster", "--tables", folder, "--out", o("roster")], spark=spark)
    cli.main(["demographic-roster", "--tables", folder, "--out", o("roster"), "--overwrite"], spark=spark)
