"""Command line: run a study job and write its outputs.

    python -m cohortforge.cli t2d-cohort --tables /data/extract --out /results/t2d
    spark-submit --py-files cohortforge.zip cohortforge/cli.py t2d-cohort --tables ... --out ...

Every command reads the tables of one extract folder (one Parquet table per
feed); ``--table NAME=PATH`` points any table somewhere else (for example the
term lists or a different cohort), and ``--cohort PATH`` restricts the study
to the patient ids listed one per line in a text file.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from cohortforge import jobs
from cohortforge.functions.concepts import concept_term_table
from cohortforge.plans import incremental, models, phenotypes, staging, studies, t2d
from cohortforge.plans.matching import match_spec, read_match_spec
from cohortforge.session import build_session
from cohortforge.sources import sinks
from cohortforge.sources.extracts import file_catalog, ingest_feeds, read_manifest, scan_variable_files, study_tables
from cohortforge.sources.tables import FEED_TABLES, Tables


class _Writer:
    """The sinks with the run's write mode (fail if an output exists, or overwrite)."""

    def __init__(self):
        self.mode = sinks.DEFAULT_MODE

    def write_csv(self, *args, **kwargs):
        sinks.write_csv(*args, mode=self.mode, **kwargs)

    def write_term_list(self, *args, **kwargs):
        sinks.write_term_list(*args, mode=self.mode, **kwargs)

    def write_table(self, *args, **kwargs):
        sinks.write_table(*args, mode=self.mode, **kwargs)


_w = _Writer()


class _Tables(Tables):
    """Tables of one folder with per-table path overrides and an optional cohort list."""

    def __init__(self, spark, folder, overrides, cohort_path):
        super().__init__(spark, folder)
        self.overrides = overrides
        self.cohort_path = cohort_path

    def table(self, name):
        if name in self.overrides:
            return self.spark.read.parquet(self.overrides[name])
        return super().table(name)

    @property
    def subjects(self):
        subjects = super().subjects
        if self.cohort_path:
            ids = self.spark.read.text(self.cohort_path).select(F.trim("value").alias("EMPI"))
            subjects = subjects.join(ids, "EMPI", "left_semi")
        return subjects


def _cmd_t2d(t, a):
    features = t2d.t2d_period_features(
        t2d.diabetes_events(t.vitals, t.labs, t.medications, t.diagnoses, t.concepts),
        t2d.cohort_members(t.subjects), as_written=a.as_written)
    out = t2d.t2d_longitudinal_cohort(features, as_written=a.as_written)
    _w.write_csv(out, a.out, header=True, sort_by=["EMPI", "period"])


def _cmd_visit_t2d(t, a):
    visited = studies.visit_cohorts(t.encounters, t.concepts["listed_clinics"])
    _w.write_term_list(visited, "EMPI", a.ids_out)
    ids = t.spark.read.text(a.ids_out).select(F.col("value").alias("EMPI"))
    cohort = t2d.cohort_members(t.subjects).join(ids, "EMPI", "left_semi")
    features = t2d.t2d_period_features(
        t2d.diabetes_events(t.vitals, t.labs, t.medications, t.diagnoses, t.concepts), cohort)
    _w.write_csv(t2d.t2d_longitudinal_cohort(features), a.out, header=True,
                    sort_by=["EMPI", "period"])


def _cmd_phenotypes(t, a):
    build = phenotypes.phenotype_table_as_written if a.as_written else phenotypes.phenotype_table
    out = build(t.subjects, t.demographics, t.vitals, t.labs, t.medications, t.diagnoses, t.concepts)
    _w.write_csv(out.select(*phenotypes.PHENOTYPE_COLUMNS), a.out, header=False)


def _cmd_refresh(t, a):
    store = incremental.PhenotypeStore(t.spark, a.store)
    feeds = {c: t.feed(c) for c in incremental.PHENOTYPE_FEEDS}
    incremental.refresh_phenotypes(t.spark, store, t.subjects, t.demographics, feeds, t.concepts,
                                   max_batches=a.max_batches)


def _cmd_visit_cohorts(t, a):
    cohorts = studies.visit_cohorts(t.encounters, t.concepts["listed_clinics"])
    _w.write_term_list(cohorts, "EMPI", a.out_all)
    _w.write_term_list(cohorts.where("repeat"), "EMPI", a.out_repeat)


def _cmd_extract(t, a):
    end = studies.MEASUREMENT_END_AS_WRITTEN if a.as_written else studies.MEASUREMENT_END_EXCLUSIVE
    c = t.concepts
    vitals, labs = staging.read_typed_feeds(t.spark, a.typed) if a.typed else (t.vitals, t.labs)
    bmi = studies.measurement_extract_phy(t.subjects, vitals, c["bmi_phy"], end=end,
                                          end_inclusive=a.as_written)
    _w.write_csv(bmi, a.out_bmi, header=True)
    for out, phy, lab in ((a.out_hba1c, "hba1c_phy", "hba1c_lab"),
                          (a.out_glucose, "glucose_phy", "glucose_lab")):
        _w.write_csv(studies.measurement_extract_combined(t.subjects, vitals, labs, c[phy], c[lab],
                                                          end=end, end_inclusive=a.as_written),
                     out, header=True)


def _cmd_trajectory(t, a):
    path = sinks.dated_path(a.out, a.run_date)
    _w.write_csv(studies.trajectory_wide(t.vitals), path, header=True, sort_by=["EMPI"])


def _cmd_variables(t, a):
    summary = studies.variable_period_summary(t.variable_values)
    summary.write.mode(_w.mode).partitionBy("label").options(header=True, **sinks.CSV_OPTIONS).csv(a.out_summary)
    base = studies.baseline_year(t.variable_values)
    base.write.mode(_w.mode).partitionBy("label").options(header=True, **sinks.CSV_OPTIONS).csv(a.out_baseline)


def _cmd_roster(t, a):
    _w.write_csv(studies.demographic_roster(t.subjects, t.contacts, t.demographics),
                    a.out, header=True)


def _cmd_contacts(t, a):
    clinics = t.concepts["listed_clinics"] if a.listed_only else None
    _w.write_csv(studies.contact_last_visit(t.subjects, t.contacts, t.encounters, clinics),
                    a.out, header=True)


def _cmd_stage(t, a):
    staged, quarantine = staging.stage_extract_lines(t.feed_lines)
    _w.write_table(staged, a.out)
    _w.write_table(quarantine, a.quarantine)


def _cmd_ingest(t, a):
    ingest_feeds(t.spark, dict(item.split("=", 1) for item in a.manifest), t.folder, a.quarantine, mode=_w.mode)


def _cmd_match(t, a):
    rows = match_spec(t.feed(a.feed), read_match_spec(t.spark, a.spec), logic=a.logic, date_column=a.date_column,
                      start=a.start, end=a.end, columns=a.columns.split(",") if a.columns else None, tag=a.tag)
    if a.out:
        _w.write_csv(rows, a.out, header=True)
    if a.name:
        sinks.replace_table(rows, a.name)


def _cmd_list_files(t, a):
    files = file_catalog(t.spark, a.root, a.contains)
    _w.write_csv(files, f"{a.out}_details", header=True)
    _w.write_term_list(files, "path", a.out)


def _cmd_load_variables(t, a):
    loaded = scan_variable_files(t.spark, read_manifest(t.spark, a.files), a.root)
    for name, rows in study_tables(loaded).items():
        _w.write_table(rows, f"{t.folder}/{name}.parquet")


def _cmd_items(t, a):
    _w.write_term_list(staging.item_catalog(t.feed(a.feed), a.column), "item", a.out)


def _cmd_typed(t, a):
    staging.write_by_year(staging.vitals_typed(t.vitals), f"{a.out}/vitals_typed", mode=_w.mode)
    staging.write_by_year(staging.labs_typed(t.labs), f"{a.out}/labs_typed", mode=_w.mode)


def _cmd_dedupe(t, a):
    _w.write_table(staging.dedupe_feed_rows(t.vitals), a.out)


def _cmd_corrections(t, a):
    # All delivered rows are kept beside the results: an accession's current result depends on
    # every row it ever had, not just on those of the latest delivery.
    rows = f"{a.store.rstrip('/')}_rows"
    t.labs.write.mode("overwrite").parquet(f"{rows}/delivery={a.version}")
    delivered = t.labs.select("Accession").distinct()
    touched = t.spark.read.parquet(rows).drop("delivery").join(delivered, "Accession", "left_semi")
    sinks.KeyedTable(t.spark, a.store, ["Accession"]).upsert(
        staging.merge_lab_corrections(touched), version=a.version)


def _cmd_terms(t, a):
    _w.write_term_list(staging.item_catalog(t.vitals), "item", a.items_out)
    aliases = studies.clinic_aliases(concept_term_table(t.concept_terms))
    _w.write_term_list(aliases, "alias", a.aliases_out)


def _cmd_match_table(t, a):
    spec = [t.concepts["renal_dx_name"], t.concepts["renal_dx_code"]]
    rows = jobs.match_concept(t.diagnoses, spec, "renal_dx", logic=a.logic)
    sinks.replace_table(rows, a.name, a.path)


def _cmd_classifier(t, a):
    features = t2d.t2d_period_features(
        t2d.diabetes_events(t.vitals, t.labs, t.medications, t.diagnoses, t.concepts),
        t2d.cohort_members(t.subjects))
    scores = models.t2d_status_classifier(t2d.t2d_longitudinal_cohort(features), t.chart_reviews,
                                          model_path=a.model)
    _w.write_csv(scores, a.out, header=True)


COMMANDS = {
    "t2d-cohort": (_cmd_t2d, ["out"], ["as-written"]),
    "visit-cohort-t2d": (_cmd_visit_t2d, ["ids-out", "out"], []),
    "phenotype-table": (_cmd_phenotypes, ["out"], ["as-written"]),
    "refresh-phenotypes": (_cmd_refresh, ["store"], []),
    "visit-cohorts": (_cmd_visit_cohorts, ["out-all", "out-repeat"], []),
    "measurement-extract": (_cmd_extract, ["out-bmi", "out-hba1c", "out-glucose"], ["as-written"]),
    "trajectory-wide": (_cmd_trajectory, ["out", "run-date"], []),
    "variable-summaries": (_cmd_variables, ["out-summary", "out-baseline"], []),
    "demographic-roster": (_cmd_roster, ["out"], []),
    "contact-last-visit": (_cmd_contacts, ["out"], ["listed-only"]),
    "stage-extract": (_cmd_stage, ["out", "quarantine"], []),
    "ingest": (_cmd_ingest, ["quarantine"], []),
    "match": (_cmd_match, ["spec"], []),
    "list-files": (_cmd_list_files, ["root", "out"], []),
    "load-variables": (_cmd_load_variables, ["files", "root"], []),
    "item-list": (_cmd_items, ["feed", "column", "out"], []),
    "typed-feeds": (_cmd_typed, ["out"], []),
    "dedupe-vitals": (_cmd_dedupe, ["out"], []),
    "lab-corrections": (_cmd_corrections, ["store"], []),
    "term-files": (_cmd_terms, ["items-out", "aliases-out"], []),
    "renal-match-table": (_cmd_match_table, ["name", "path"], []),
    "t2d-classifier": (_cmd_classifier, ["out", "model"], []),
}


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="cohortforge", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)
    for name, (_, required, flags) in COMMANDS.items():
        s = sub.add_parser(name)
        s.add_argument("--tables", required=True, help="folder with one Parquet table per feed")
        s.add_argument("--table", action="append", default=[], metavar="NAME=PATH",
                       help="read table NAME from PATH instead")
        s.add_argument("--cohort", help="text file of patient ids, one per line")
        s.add_argument("--overwrite", action="store_true", help="replace outputs that exist")
        for opt in required:
            s.add_argument(f"--{opt}", required=True)
        for flag in flags:
            s.add_argument(f"--{flag}", action="store_true")
        if name == "ingest":
            s.add_argument("--manifest", action="append", required=True, metavar="FEED=PATH",
                           help="file listing the extract files of a feed (Phy, Lab, Med, Dia or Enc), "
                                "whose table is written to the --tables folder")
        if name == "measurement-extract":
            s.add_argument("--typed", help="folder of the typed-feeds command: only the window's years are read")
        if name == "match":
            s.add_argument("--feed", required=True, choices=tuple(FEED_TABLES))
            s.add_argument("--logic", default="AND", choices=("AND", "OR"))
            s.add_argument("--date-column", help="time column to read; --start and --end bound it inclusively")
            s.add_argument("--start", help="first day, yyyy-MM-dd")
            s.add_argument("--end", help="last day, included whole")
            s.add_argument("--columns", help="output columns, separated by commas")
            s.add_argument("--tag", help="name of an added column of ones")
            s.add_argument("--out", help="folder for the matches as CSV")
            s.add_argument("--name", help="SQL name that then shows the matches")
        if name == "list-files":
            s.add_argument("--contains", help="text that a file's path below the root must hold")
        if name == "refresh-phenotypes":
            s.add_argument("--max-batches", type=int)
        if name == "lab-corrections":
            s.add_argument("--version", type=int, required=True)
        if name == "renal-match-table":
            s.add_argument("--logic", default="OR", choices=("AND", "OR"))
    return p


def main(argv=None, spark: SparkSession | None = None) -> None:
    args = parser().parse_args(argv)
    if args.command == "match" and not (args.out or args.name):
        raise SystemExit("match: give --out, --name or both")
    _w.mode = "overwrite" if args.overwrite else sinks.DEFAULT_MODE
    spark = spark or build_session(app_name=f"cohortforge {args.command}")
    overrides = dict(item.split("=", 1) for item in args.table)
    tables = _Tables(spark, args.tables, overrides, args.cohort)
    COMMANDS[args.command][0](tables, args)


if __name__ == "__main__":
    main(sys.argv[1:])

