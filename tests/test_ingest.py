"""Raw extract files become tables that jobs read.  All rows here are made up for the test."""

import os

import pytest

from cohortforge import cli
from cohortforge.sources.tables import Tables


def _write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_manifest_to_table_with_quarantine(spark, scratch_dir):
    first = _write(scratch_dir, "dia_1.txt", ["EMPI|Date|Diagnosis_Name|Code", "000000001|01/02/2018| Asthma |",
                                              "EMPI|Date|Diagnosis_Name|Code", "000000002|short"])
    second = _write(scratch_dir, "dia_2.txt", ["Diagnosis_Name|EMPI|Date", 'Type 2 "diabetes"|000000003|2019-01-01'])
    manifest = _write(scratch_dir, "dia.manifest", [first, "", second])
    tables, bad = os.path.join(scratch_dir, "tables"), os.path.join(scratch_dir, "bad")
    cli.main(["ingest", "--tables", tables, "--manifest", f"Dia={manifest}", "--quarantine", bad], spark=spark)
    rows = Tables(spark, tables).diagnoses.orderBy("EMPI").collect()
    assert [(r["EMPI"], r["Diagnosis_Name"], r["Code"], os.path.basename(r["src_file"]), r["src_line"]) for r in rows] == [
        ("000000001", " Asthma ", None, "dia_1.txt", 2), ("000000003", 'Type 2 "diabetes"', None, "dia_2.txt", 2)]
    left = spark.read.parquet(f"{bad}/diagnoses").collect()
    assert [(r["src_line"], r["reason"]) for r in left] == [(4, "field count")]
    items = os.path.join(scratch_dir, "items")
    cli.main(["item-list", "--tables", tables, "--feed", "Dia", "--column", "Diagnosis_Name", "--out", items], spark=spark)
    assert {r["value"] for r in spark.read.text(items).collect()} == {" Asthma ", 'Type 2 "diabetes"'}


def test_header_without_a_needed_column_fails(spark, scratch_dir):
    manifest = _write(scratch_dir, "m", [_write(scratch_dir, "x.txt", ["EMPI|Date", "1|2019-01-01"])])
    with pytest.raises(ValueError, match="lacks one of"):
        cli.main(["ingest", "--tables", f"{scratch_dir}/t", "--manifest", f"Dia={manifest}",
                  "--quarantine", f"{scratch_dir}/q"], spark=spark)
