"""Match specifications read from files.  All feeds, ids and terms here are made up for the tests."""

import json
import os

import pytest
from pyspark.sql import functions as F

from cohortforge import cli
from cohortforge.plans import matching

from .fixtures import DIA, dia


def write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
        f.write(text)
    return os.path.join(folder, name)


@pytest.fixture()
def feed(spark):
    rows = [dia(f"{i:09d}", "01/02/2015", "Type 2 diabetes" if i % 3 == 0 else "Asthma", line=i) for i in range(2000)]
    rows += [rows[3], dia("", "2015-01-02", "TYPE 2 DIABETES mellitus"), dia("000000006", "not a date", None, code="E11")]
    return spark.createDataFrame(rows, DIA)


@pytest.mark.parametrize("logic", ["AND", "OR"])
def test_id_lists_of_any_length_combine_with_terms(spark, scratch_dir, feed, logic):
    ids = {f"{i:09d}" for i in range(0, 120_000, 2)}
    write(scratch_dir, "ids.txt", "\n".join([" " + i for i in sorted(ids)] + ["", "000000000"]))
    write(scratch_dir, "names.txt", "\n type 2 diabetes \n")
    spec_file = write(scratch_dir, "spec.json", json.dumps({
        "EMPI": {"Method": "exact", "Path": "ids.txt"}, "Diagnosis_Name": {"Method": "pattern", "Path": f"{scratch_dir}/names.txt"}}))
    matched = matching.match_spec(feed, matching.read_match_spec(spark, spec_file), logic=logic, tag="t2d")
    combine = all if logic == "AND" else any
    want = [(r["EMPI"], r["Diagnosis_Name"], r["src_line"]) for r in feed.collect()
            if combine([r["EMPI"] in ids, "type 2 diabetes" in (r["Diagnosis_Name"] or "").lower()])]
    got = [(r["EMPI"], r["Diagnosis_Name"], r["src_line"]) for r in matched.collect()]
    assert sorted(got, key=str) == sorted(want, key=str) and len(got) > 300
    assert matched.columns == [*feed.columns, "t2d"]


def test_short_and_long_exact_lists_agree(spark, feed, monkeypatch):
    terms = spark.createDataFrame([("Asthma",), ("asthma",), ("Gout",)], "term string")
    spec = [matching.ColumnMatch("Diagnosis_Name", "exact", terms), matching.ColumnMatch("Code", "exact", terms.select(F.lit("E11").alias("term")))]
    short = {logic: sorted(matching.match_spec(feed, spec, logic).collect(), key=str) for logic in ("AND", "OR")}
    monkeypatch.setattr(matching, "MAX_LITERAL_TERMS", 0)
    for logic, rows in short.items():
        assert sorted(matching.match_spec(feed, spec, logic).collect(), key=str) == rows
    assert len(short["OR"]) == feed.where("Diagnosis_Name = 'Asthma'").count() + 1 and short["AND"] == []


def test_windows_include_the_whole_last_day_and_drop_undated_rows_only_then(spark, feed):
    spec = [matching.ColumnMatch("EMPI", "exact", spark.createDataFrame([("000000006",)], "term string"))]
    assert matching.match_spec(feed, spec, date_column="Date").count() == 2
    assert matching.match_spec(feed, spec, date_column="Date", end="2015-01-02").count() == 1
    assert matching.match_spec(feed, spec, date_column="Date", start="2015-01-03").count() == 0


def test_wrong_specifications_are_refused(spark, scratch_dir, feed):
    terms = spark.createDataFrame([("x",)], "term string")
    with pytest.raises(ValueError, match="lacks column"):
        matching.match_spec(feed, [matching.ColumnMatch("Diagnosis", "exact", terms)])
    with pytest.raises(ValueError, match="logic"):
        matching.match_spec(feed, [matching.ColumnMatch("Code", "exact", terms)], logic="XOR")
    with pytest.raises(ValueError, match="method"):
        matching.ColumnMatch("Code", "fuzzy", terms)
    for content in ("[]", '{"Code": {"Method": "exact"}}'):
        with pytest.raises(ValueError):
            matching.read_match_spec(spark, write(scratch_dir, "bad.json", content))


def test_match_command_writes_csv_and_a_named_table(spark, scratch_dir, feed):
    feed.write.parquet(f"{scratch_dir}/diagnoses.parquet")
    write(scratch_dir, "codes.txt", "E11\n")
    spec = write(scratch_dir, "spec.json", json.dumps({"Code": {"Method": "exact", "Path": "codes.txt"}}))
    cli.main(["match", "--tables", scratch_dir, "--feed", "Dia", "--spec", spec, "--columns", "EMPI,Code", "--tag", "e11",
              "--out", f"{scratch_dir}/out", "--name", "e11_rows"], spark=spark)
    assert [tuple(r) for r in spark.table("e11_rows").collect()] == [("000000006", "E11", 1)]
    assert spark.read.option("header", "true").csv(f"{scratch_dir}/out").columns == ["EMPI", "Code", "e11"]
