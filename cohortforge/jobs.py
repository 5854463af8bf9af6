"""Entry functions: each takes (spark, tables_folder) and returns the job's DataFrame.

``tables_folder`` holds one Parquet table per feed (see ``sources.tables``).
The functions only plan, except where a job's purpose is to write (the
renal match table, the incremental store, the fitted classifier); nothing is
collected to the driver.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.concepts import concept_term_table as _term_table
from cohortforge.functions.concepts import match_concept
from cohortforge.functions.concepts import tag_concepts as _tag
from cohortforge.functions.rules import period_from_year
from cohortforge.plans import (audits, epidemiology, incremental, models, outcomes, phenotypes, staging, studies, t2d,
                               timeline)
from cohortforge.session import run_dir
from cohortforge.sources.extracts import file_catalog, relative_path
from cohortforge.sources.sinks import replace_table
from cohortforge.sources.tables import FEED_TABLES, Tables

# ---------------------------------------------------------------- staging


def concept_term_table(spark: SparkSession, folder: str) -> DataFrame:
    """Term lists of all match specifications as one clean table."""
    return _term_table(Tables(spark, folder).concept_terms)


def vitals_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The vitals feed with parsed dates and numeric results."""
    return staging.vitals_typed(Tables(spark, folder).vitals)


def labs_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The lab feed with parsed collection times and numeric results."""
    return staging.labs_typed(Tables(spark, folder).labs)


def dedupe_feed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Vitals collapsed to one row per distinct record, with its first delivery."""
    return staging.dedupe_feed_rows(Tables(spark, folder).vitals)


def merge_lab_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """One current result per lab accession, corrections applied."""
    return staging.merge_lab_corrections(Tables(spark, folder).labs)


def item_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct concept names of the vitals feed, for writing term lists."""
    return staging.item_catalog(Tables(spark, folder).vitals)


def stage_vitals_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Raw vitals extract lines staged by each file's header (quarantine dropped)."""
    staged, _ = staging.stage_extract_lines(Tables(spark, folder).feed_lines)
    return staged


# ---------------------------------------------------------------- concept matching


def concept_match(spark: SparkSession, folder: str) -> DataFrame:
    """Medication orders matching the type 1 diabetes drug concept, tagged."""
    t = Tables(spark, folder)
    return match_concept(t.medications, t.concepts["t1d_rx"], "t1d_rx")


def concept_match_table(spark: SparkSession, folder: str, table: str = "renal_dx_rows") -> DataFrame:
    """Diagnoses matching renal failure by name or code (OR logic), as a named table.

    The matched rows replace what the SQL name ``table`` showed before (see
    ``replace_table``), and are returned.
    """
    t = Tables(spark, folder)
    spec = [t.concepts["renal_dx_name"], t.concepts["renal_dx_code"]]
    rows = match_concept(t.diagnoses, spec, "renal_dx", logic="OR")
    replace_table(rows, table)
    return spark.table(table)


def tag_concepts(spark: SparkSession, folder: str) -> DataFrame:
    """Every vitals row with one boolean per vitals concept, in one pass."""
    t = Tables(spark, folder)
    concepts = [t.concepts[n] for n in t.concepts.names("Phy")]
    tagged = _tag(t.vitals, concepts, any_name="any_concept")
    order = ["bmi_phy", "weight_phy", "hba1c_phy", "glucose_phy", "creatinine_phy", "egfr_phy",
             "microalb_phy", "hdl_phy", "trig_phy"]
    names = [n for n in order if n in t.concepts] + [c.name for c in concepts if c.name not in order]
    return tagged.select("EMPI", "Concept_Name", "src_file", "src_line", *names, "any_concept")


# ---------------------------------------------------------------- studies


def trajectory_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Wide BMI trajectory: five statistics per two-year period, one row per patient."""
    return studies.trajectory_wide(Tables(spark, folder).vitals)


def bmi_stats_long(spark: SparkSession, folder: str) -> DataFrame:
    """BMI statistics per patient, period and statistic, in long form."""
    return studies.bmi_stats_long(Tables(spark, folder).vitals)


def demographic_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Study roster with record numbers, insurance and demographics."""
    t = Tables(spark, folder)
    return studies.demographic_roster(t.subjects, t.contacts, t.demographics)


def contact_last_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Postal address and latest visit per patient."""
    t = Tables(spark, folder)
    return studies.contact_last_visit(t.subjects, t.contacts, t.encounters)


def contact_last_clinic_visit(spark: SparkSession, folder: str) -> DataFrame:
    """Postal address and latest listed-clinic visit per patient."""
    t = Tables(spark, folder)
    return studies.contact_last_visit(t.subjects, t.contacts, t.encounters,
                                      clinics=t.concepts["listed_clinics"])


def multiple_record_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Patients whose roster carries several rows or record numbers."""
    return studies.multiple_record_numbers(Tables(spark, folder).subjects)


def visit_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Patients with one or more, and two or more, listed-clinic visits."""
    t = Tables(spark, folder)
    return studies.visit_cohorts(t.encounters, t.concepts["listed_clinics"])


def clinic_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Listed clinic labels expanded to label, name and code aliases."""
    return studies.clinic_aliases(_term_table(Tables(spark, folder).concept_terms))


def measurement_extract_bmi(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort's raw 2018 BMI readings, whole last day included."""
    t = Tables(spark, folder)
    return studies.measurement_extract_phy(t.subjects, t.vitals, t.concepts["bmi_phy"])


def measurement_extract_bmi_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The original 2018 BMI extract, its window ending at midnight of 31 December."""
    t = Tables(spark, folder)
    return studies.measurement_extract_phy(t.subjects, t.vitals, t.concepts["bmi_phy"],
                                           end=studies.MEASUREMENT_END_AS_WRITTEN,
                                           end_inclusive=True)


def measurement_extract_hba1c(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort's raw 2018 HbA1c results from vitals and labs."""
    t = Tables(spark, folder)
    return studies.measurement_extract_combined(t.subjects, t.vitals, t.labs,
                                                t.concepts["hba1c_phy"], t.concepts["hba1c_lab"])


def measurement_extract_glucose(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort's raw 2018 glucose results from vitals and labs."""
    t = Tables(spark, folder)
    return studies.measurement_extract_combined(t.subjects, t.vitals, t.labs,
                                                t.concepts["glucose_phy"], t.concepts["glucose_lab"])


def labelled_variable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Glucose and HbA1c variable extract rows, labelled by file name."""
    return studies.labelled_variables(Tables(spark, folder).variable_values, ("Gluc", "A1c"))


def variable_period_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-variable statistics per patient and two-year period."""
    return studies.variable_period_summary(Tables(spark, folder).variable_values)


def baseline_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per variable and patient, the year nearest the patient's anchor date."""
    return studies.baseline_year(Tables(spark, folder).variable_values)


# ---------------------------------------------------------------- type 2 diabetes


def _t2d_events(t: Tables) -> DataFrame:
    return t2d.diabetes_events(t.vitals, t.labs, t.medications, t.diagnoses, t.concepts)


def _t2d_features(t: Tables, cohort: DataFrame | None = None, as_written: bool = False) -> DataFrame:
    if cohort is None:
        cohort = t2d.cohort_members(t.subjects)
    return t2d.t2d_period_features(_t2d_events(t), cohort, as_written=as_written)


def _t2d_cohort_rows(t: Tables) -> DataFrame:
    return t2d.t2d_longitudinal_cohort(_t2d_features(t))


def t2d_period_features(spark: SparkSession, folder: str) -> DataFrame:
    """Diabetes evidence per cohort patient and two-year period."""
    return _t2d_features(Tables(spark, folder))


def t2d_case_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based status per cohort patient-period before recoding."""
    return t2d.t2d_rule_status(_t2d_features(Tables(spark, folder)))


def t2d_suspicious_unknown(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded status and first suspicious reason per cohort patient-period."""
    return t2d.t2d_suspicious(_t2d_features(Tables(spark, folder)))


def t2d_longitudinal_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """The longitudinal T2D cohort on a dense period grid with carried-forward status."""
    return _t2d_cohort_rows(Tables(spark, folder))


def t2d_longitudinal_cohort_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The longitudinal T2D cohort with the original code's known defects."""
    t = Tables(spark, folder)
    return t2d.t2d_longitudinal_cohort(_t2d_features(t, as_written=True), as_written=True)


def visit_cohort_t2d(spark: SparkSession, folder: str) -> DataFrame:
    """The longitudinal T2D cohort restricted to patients with a listed-clinic visit."""
    t = Tables(spark, folder)
    visited = studies.visit_cohorts(t.encounters, t.concepts["listed_clinics"]).select("EMPI")
    cohort = t2d.cohort_members(t.subjects).join(visited, "EMPI", "left_semi")
    return t2d.t2d_longitudinal_cohort(_t2d_features(t, cohort))


def t2d_status_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded status per period side by side, one row per cohort patient."""
    return t2d.t2d_status_wide(_t2d_features(Tables(spark, folder)))


def t2d_status_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort rows per status before and after carrying forward."""
    return t2d.t2d_status_frequencies(_t2d_cohort_rows(Tables(spark, folder)))


def t2d_period_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort patients with a status per period, before and after carrying forward."""
    return t2d.t2d_period_coverage(_t2d_cohort_rows(Tables(spark, folder)))


def cohort_period_prevalence(spark: SparkSession, folder: str) -> DataFrame:
    """Patients by carried-forward status and T2D prevalence per period."""
    return t2d.cohort_period_prevalence(_t2d_cohort_rows(Tables(spark, folder)))


def diabetes_first_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest diabetes order and diagnosis dates per patient."""
    return t2d.diabetes_first_dates(_t2d_events(Tables(spark, folder)))


def hba1c_readings(spark: SparkSession, folder: str) -> DataFrame:
    """HbA1c results from vitals and labs as one typed series."""
    t = Tables(spark, folder)
    return t2d.hba1c_readings(t.vitals, t.labs, t.concepts)


def incident_prevalent_t2d(spark: SparkSession, folder: str) -> DataFrame:
    """Incident or prevalent T2D per cohort patient relative to the glucose baseline year."""
    t = Tables(spark, folder)
    return t2d.incident_prevalent(_t2d_cohort_rows(t), studies.baseline_year(t.variable_values))


def case_before_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort patients whose first T2D evidence precedes their glucose baseline year."""
    t = Tables(spark, folder)
    first = t2d.first_t2d_evidence(t.vitals, t.labs, t.medications, t.diagnoses, t.concepts)
    return t2d.case_before_baseline(t.subjects, first, studies.baseline_year(t.variable_values))


def cohort_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Roster patients left after each cohort-building step."""
    t = Tables(spark, folder)
    visited = studies.visit_cohorts(t.encounters, t.concepts["listed_clinics"])
    return t2d.cohort_attrition(t.subjects, _t2d_events(t), visited,
                                studies.baseline_year(t.variable_values), _t2d_cohort_rows(t))


def review_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Stratified, reproducible chart-review sample of unreviewed cohort patients."""
    t = Tables(spark, folder)
    return t2d.review_sample(_t2d_cohort_rows(t), t.chart_reviews)


def rule_validation_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based T2D phenotype against chart review: confusion counts and rates."""
    t = Tables(spark, folder)
    return t2d.rule_validation_metrics(_t2d_cohort_rows(t), t.chart_reviews, t.subjects)


# ---------------------------------------------------------------- outcomes


def questionnaire_variable_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of questionnaire, demographic and last-record variables per patient and period."""
    return studies.questionnaire_variable_summary(Tables(spark, folder).study_variables)


def t2d_status_spells(spark: SparkSession, folder: str) -> DataFrame:
    """When each carried-forward status of a cohort patient began and how long it lasted."""
    return outcomes.t2d_status_spells(_t2d_cohort_rows(Tables(spark, folder)))


def t2d_time_to_event(spark: SparkSession, folder: str) -> DataFrame:
    """Survival table of new type 2 diabetes from the glucose baseline."""
    t = Tables(spark, folder)
    return outcomes.t2d_time_to_event(t.subjects, t.demographics, _t2d_cohort_rows(t),
                                      studies.baseline_year(t.variable_values), audits.last_clinical_record(t))


def hba1c_treatment_response(spark: SparkSession, folder: str) -> DataFrame:
    """HbA1c before and after each cohort patient's first type 2 diabetes drug order."""
    t = Tables(spark, folder)
    return outcomes.hba1c_treatment_response(t.subjects, t.medications,
                                             t2d.hba1c_readings(t.vitals, t.labs, t.concepts), t.concepts)


def study_analysis_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Status, variables, demographics and baseline per cohort patient and period."""
    t = Tables(spark, folder)
    return outcomes.study_analysis_panel(
        t.subjects, t.demographics, _t2d_cohort_rows(t), studies.baseline_year(t.variable_values),
        studies.variable_period_summary(t.variable_values), studies.questionnaire_variable_summary(t.study_variables))


def baseline_characteristics(spark: SparkSession, folder: str) -> DataFrame:
    """The cohort at its glucose baseline by diabetes status: the study's first results table."""
    return epidemiology.baseline_characteristics(study_analysis_panel(spark, folder))


def diagnosis_associations(spark: SparkSession, folder: str) -> DataFrame:
    """Every diagnosis's association with type 2 diabetes, adjusted for gender and birth decade."""
    t = Tables(spark, folder)
    return epidemiology.diagnosis_associations(t.diagnoses, t.demographics, _t2d_cohort_rows(t))


def t2d_risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Hazard ratios of age, sex, BMI and glucose at baseline for new type 2 diabetes."""
    t = Tables(spark, folder)
    return epidemiology.hazard_ratios(spark, epidemiology.risk_table(
        t2d_time_to_event(spark, folder), t.demographics, studies.variable_period_summary(t.variable_values),
        studies.bmi_stats_long(t.vitals)))


def t2d_matched_controls(spark: SparkSession, folder: str) -> DataFrame:
    """Up to four random comparable patients for every new type 2 diabetes case."""
    return epidemiology.matched_controls(t2d_time_to_event(spark, folder), Tables(spark, folder).demographics)


# ---------------------------------------------------------------- timelines


def patient_timeline(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """All events of the five feeds once, as a table with one partition per year.

    The table is written to ``path``, by default a new folder on the shared storage.
    """
    t = Tables(spark, folder)
    path = path or f"{run_dir(spark, 'timeline')}/events"
    staging.write_by_year(timeline.patient_timeline({code: t.feed(code) for code in FEED_TABLES}), path)
    return spark.read.parquet(path).select(*timeline.TIMELINE_COLUMNS)


def deidentified_release(spark: SparkSession, folder: str, secret: str | None = None, path: str | None = None) -> DataFrame:
    """The cohort's timeline for sharing: coded patients, moved dates, capped ages, no rare texts.

    Runs with the same ``secret`` give the same codes and dates; without one a new random secret
    serves this run alone.  ``key``, which leads from codes back to patients, and ``found_ids``,
    the texts that are patient ids, are written under ``path`` and must never be shared.
    """
    t = Tables(spark, folder)
    path = path or run_dir(spark, "release-key")
    timeline.release_key(t.subjects, secret or secrets.token_hex(32)).write.parquet(f"{path}/key")
    key, events = spark.read.parquet(f"{path}/key"), patient_timeline(spark, folder)
    timeline.ids_in_texts(events, key).write.parquet(f"{path}/found_ids")
    return timeline.deidentified_release(events, key, t.demographics)


def diabetes_drug_eras(spark: SparkSession, folder: str) -> DataFrame:
    """Continuous treatment periods per patient and diabetes drug."""
    t = Tables(spark, folder)
    return timeline.drug_eras(t.medications, t.concepts["diabetes_rx"])


# ---------------------------------------------------------------- phenotypes


def diagnosis_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Renal-failure and end-stage renal diagnoses per patient, by name and by code."""
    t = Tables(spark, folder)
    return phenotypes.diagnosis_evidence(t.diagnoses, t.concepts)


def obesity_phenotype(spark: SparkSession, folder: str) -> DataFrame:
    """Obesity and morbid obesity per patient from peak weight and BMI."""
    t = Tables(spark, folder)
    return phenotypes.obesity_phenotype(t.vitals, t.labs, t.concepts)


def lab_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Per patient highest HbA1c and microalbumin, highest and lowest HDL and triglycerides."""
    t = Tables(spark, folder)
    return phenotypes.lab_extremes(t.vitals, t.labs, t.concepts)


def medication_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Ever and current use of five drug classes, with the latest drug names."""
    t = Tables(spark, folder)
    return phenotypes.medication_exposure(t.medications, t.concepts)


def egfr_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One kidney-function value per creatinine or eGFR reading."""
    t = Tables(spark, folder)
    return phenotypes.egfr_readings(t.vitals, t.labs, t.demographics, t.concepts)


def low_egfr_spans(spark: SparkSession, folder: str) -> DataFrame:
    """How long eGFR stays below 60, 45, 30 and 15 per patient."""
    t = Tables(spark, folder)
    return phenotypes.low_egfr_spans(t.vitals, t.labs, t.demographics, t.concepts)


def ckd_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Chronic kidney disease stages per patient."""
    t = Tables(spark, folder)
    return phenotypes.ckd_stages(t.vitals, t.labs, t.demographics, t.diagnoses, t.concepts)


def egfr_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly eGFR change per patient, by least squares."""
    t = Tables(spark, folder)
    return phenotypes.egfr_slope(t.vitals, t.labs, t.demographics, t.concepts)


def phenotype_table(spark: SparkSession, folder: str) -> DataFrame:
    """The 26-column phenotype table, one row per cohort patient."""
    t = Tables(spark, folder)
    return phenotypes.phenotype_table(t.subjects, t.demographics, t.vitals, t.labs,
                                      t.medications, t.diagnoses, t.concepts)


def phenotype_table_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """The phenotype table with the original code's known defects."""
    t = Tables(spark, folder)
    return phenotypes.phenotype_table_as_written(t.subjects, t.demographics, t.vitals, t.labs,
                                                 t.medications, t.diagnoses, t.concepts)


# ---------------------------------------------------------------- audits


def feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct patients per feed and per concept match."""
    return audits.feed_profile(Tables(spark, folder))


def feed_item_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct items of every feed's matchable columns, with their use and matching concepts."""
    return audits.feed_item_lists(Tables(spark, folder))


def delivery_file_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, patients, last line and covered dates per delivered extract file."""
    return audits.delivery_file_catalog(Tables(spark, folder))


def extract_file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Path, size and time of every file of an extract folder, without reading any."""
    return file_catalog(spark, folder).withColumn("path", relative_path(F.col("path"), folder))


def result_parse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric, censored, other and empty results per measurement concept."""
    t = Tables(spark, folder)
    return audits.result_parse_audit(t.vitals, t.labs, t.concepts)


def unparsed_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Missing and unreadable event dates per feed and date column."""
    return audits.unparsed_dates(Tables(spark, folder))


def last_clinical_record(spark: SparkSession, folder: str) -> DataFrame:
    """First and last dated record per patient across all event feeds."""
    return audits.last_clinical_record(Tables(spark, folder))


def approx_patients_by_concept_year(spark: SparkSession, folder: str) -> DataFrame:
    """Matched rows and estimated distinct patients per concept and year."""
    t = Tables(spark, folder)
    return audits.approx_patients_by_concept_year(t.vitals, t.labs, t.concepts)


def approx_lab_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated 5th, 50th and 95th percentiles of lab results per group and year."""
    return audits.approx_lab_percentiles(staging.labs_typed(Tables(spark, folder).labs))


# ---------------------------------------------------------------- expected results of the matching jobs

CONCEPT_MATCH_SQL = f"""
WITH {_d.TERMS_CTE}
SELECT *, 1 AS t1d_rx FROM medications WHERE {_d.pattern('Medication', 't1d_rx')}
"""

CONCEPT_MATCH_TABLE_SQL = f"""
WITH {_d.TERMS_CTE}
SELECT *, 1 AS renal_dx FROM diagnoses
WHERE {_d.pattern('Diagnosis_Name', 'renal_dx_name')} OR {_d.exact('Code', 'renal_dx_code')}
"""

_PHY_TAGS = ("bmi_phy", "weight_phy", "hba1c_phy", "glucose_phy", "creatinine_phy", "egfr_phy",
             "microalb_phy", "hdl_phy", "trig_phy")

TAG_CONCEPTS_SQL = f"""
WITH {_d.TERMS_CTE}
SELECT EMPI, Concept_Name, src_file, src_line,
  {", ".join(f"{_d.exact('Concept_Name', c)} AS {c}" for c in _PHY_TAGS)},
  {" OR ".join(_d.exact('Concept_Name', c) for c in _PHY_TAGS)} AS any_concept
FROM vitals
"""


# ---------------------------------------------------------------- incremental refresh


def incremental_phenotype_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every delivered file in order to a fresh phenotype store; return the stored table."""
    t = Tables(spark, folder)
    store = incremental.PhenotypeStore(spark, run_dir(spark, "phenotype-store"))
    feeds = {code: t.feed(code) for code in incremental.PHENOTYPE_FEEDS}
    out = incremental.refresh_phenotypes(spark, store, t.subjects, t.demographics, feeds, t.concepts)
    return out.select(*phenotypes.PHENOTYPE_COLUMNS)


# ---------------------------------------------------------------- models


def bmi_trajectory_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Three k-means groups of patients by BMI period means of 2017-2020."""
    return models.bmi_trajectory_groups(studies.trajectory_wide(Tables(spark, folder).vitals))


def t2d_status_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Chart-review T2D probability per cohort patient; the fitted model is saved."""
    t = Tables(spark, folder)
    path = f"{run_dir(spark, 'models')}/t2d_status_classifier"
    return models.t2d_status_classifier(_t2d_cohort_rows(t), t.chart_reviews, model_path=path)


def _period_means(readings: DataFrame) -> DataFrame:
    return (readings.groupBy("EMPI", "period").agg(F.avg("value").alias("y"))
            .select("EMPI", F.col("period").alias("t"), "y"))


def trajectory_latent_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Latent BMI and HbA1c trajectory classes from a group-based trajectory model."""
    t = Tables(spark, folder)
    bmi = _period_means(studies.bmi_readings(t.vitals))
    a1c = t2d.hba1c_readings(t.vitals, t.labs, t.concepts).where(F.col("year") >= 2000) \
        .select("EMPI", period_from_year("year").alias("period"), "value")
    return models.trajectory_latent_classes({"BMI": bmi, "HbA1c": _period_means(a1c)})
