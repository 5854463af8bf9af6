"""Study tables: rosters, visit cohorts, measurement extracts, trajectories, baselines.

Each job takes DataFrames and returns a DataFrame; writing is left to the
sinks.  Per-patient statistics are computed with one grouped aggregation over
conditional expressions (one shuffle with partial aggregation), never with a
pivot that aggregates twice or a window over a patient's raw rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.concepts import Concept
from cohortforge.functions.rules import (blank_to_null, label_from_path, parse_event_date,
                                         parse_number, period_from_year)
from cohortforge.plans.staging import YEAR

# Statistics of a BMI trajectory, in output order within a period.
TRAJECTORY_STATS = ("Max", "Mean", "Min", "Nobs", "SD")
TRAJECTORY_PERIODS = tuple(range(1, 12))

MEASUREMENT_START = "2018-01-01 00:00:00"
MEASUREMENT_END_EXCLUSIVE = "2019-01-01 00:00:00"
# The original extract's window ended at midnight starting the last day, inclusive.
MEASUREMENT_END_AS_WRITTEN = "2018-12-31 00:00:00"

PHY_EXTRACT_COLUMNS = ("EMPI", "Subject_Id", "Date", "Concept_Name", "Code_Type", "Result",
                       "Units", "Clinic", "Inpatient_Outpatient", "Encounter_number",
                       "DataSource")
COMBINED_EXTRACT_COLUMNS = ("EMPI", "Subject_Id", "Date", "Concept_Name", "Code_Type",
                            "Group_Id", "Test_Id", "Test_Description", "Test_Status",
                            "Abnormal_Flag", "Specimen_Type", "Correction_Flag", "Clinic",
                            "Result", "Units", "Result_Text", "Reference_Range",
                            "Encounter_number", "Inpatient_Outpatient", "DataSource")


# ---------------------------------------------------------------- trajectories

def bmi_readings(vitals: DataFrame, concept_name: str = "BMI") -> DataFrame:
    """BMI readings from 2000 on: (EMPI, period, value), undated rows out."""
    date = parse_event_date("Date")
    return (vitals.where(F.col("Concept_Name") == concept_name)
            .select("EMPI", F.year(date).alias("year"), parse_number("Result").alias("value"))
            .where(F.col("year") >= 2000)
            .select("EMPI", period_from_year("year").alias("period"), "value"))


def _stat_columns(value, in_period):
    v = F.when(in_period, F.col(value))
    n = F.count(F.when(in_period, F.lit(1)))
    return {
        "Max": F.max(v),
        "Mean": F.avg(v),
        "Min": F.min(v),
        "Nobs": F.when(n > 0, n.cast("double")),
        "SD": F.stddev_samp(v),
    }


def trajectory_wide(vitals: DataFrame, periods=TRAJECTORY_PERIODS) -> DataFrame:
    """One row per patient: Period_<n>_<Max|Mean|Min|Nobs|SD> for each period.

    Mean, SD (sample), Min and Max use non-null values; Nobs counts readings,
    null values included.  All five are NULL for a period without readings.
    """
    readings = bmi_readings(vitals)
    aggs = []
    for p in periods:
        stats = _stat_columns("value", F.col("period") == p)
        aggs += [stats[s].cast("double").alias(f"Period_{p}_{s}") for s in TRAJECTORY_STATS]
    return readings.groupBy("EMPI").agg(*aggs)


def bmi_stats_long(vitals: DataFrame) -> DataFrame:
    """Per patient, period and statistic, one row: (EMPI, period, period_name, Attr, Result)."""
    readings = bmi_readings(vitals)
    per = readings.groupBy("EMPI", "period").agg(
        F.avg("value").alias("Mean"), F.stddev_samp("value").alias("SD"),
        F.min("value").alias("Min"), F.max("value").alias("Max"),
        F.count(F.lit(1)).cast("double").alias("Nobs"))
    long = per.unpivot(["EMPI", "period"], ["Mean", "SD", "Min", "Max", "Nobs"], "Attr", "Result")
    return long.select("EMPI", "period", F.concat(F.lit("Period_"), F.col("period")).alias("period_name"),
                       "Attr", F.col("Result").cast("double").alias("Result"))


# ---------------------------------------------------------------- rosters

def _per_patient(*parts: DataFrame) -> DataFrame:
    """Combine sources that hold at most one row per patient into one row per patient.

    Each part contributes its own columns; a union and one grouped ``max``
    (one shuffle, already partitioned by patient afterwards) replaces a chain
    of full outer joins, each of which would shuffle the previous join's output.
    """
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part, allowMissingColumns=True)
    cols = [c for c in union.columns if c != "EMPI"]
    return union.groupBy("EMPI").agg(*[F.max(c).alias(c) for c in cols])


def demographic_roster(subjects: DataFrame, contacts: DataFrame, demographics: DataFrame) -> DataFrame:
    """Study roster: subject ids, record numbers, insurance and demographics.

    Full outer combination on EMPI, so a patient found in any source appears;
    a patient with two subjects rows appears twice.  Contacts and
    demographics hold one row per patient and are combined first.
    """
    b = blank_to_null
    s = subjects.select("EMPI", b("Subject_Id").alias("Subject_Id"), b("MGH_MRN").alias("MGH_MRN"))
    insurance = ("Insurance_1", "Insurance_2", "Insurance_3")
    c = contacts.select("EMPI", *[b(x).alias(x) for x in insurance])
    dem_cols = [x for x in demographics.columns if x not in ("EMPI", "Age")]
    d = demographics.select("EMPI", *[b(x).alias(x) for x in dem_cols])
    return (s.join(_per_patient(c, d), "EMPI", "full")
            .select("EMPI", "Subject_Id", "MGH_MRN", *insurance, *dem_cols))


ADDRESS_COLUMNS = ("Address1", "Address2", "City", "State", "Zip", "Country")


def contact_last_visit(subjects: DataFrame, contacts: DataFrame, encounters: DataFrame,
                       clinics: Concept | None = None) -> DataFrame:
    """Postal address and latest visit time per patient.

    With ``clinics`` only visits matching that concept count.  Patients in
    subjects, contacts or (counted) encounters all appear; a patient with two
    subjects rows gives two identical rows.
    """
    visits = encounters
    if clinics is not None:
        visits = visits.where(clinics.filter("Clinic_Name"))
    last = visits.select("EMPI", parse_event_date("Admit_Date").alias("last_visit_date"))
    c = contacts.select("EMPI", *[blank_to_null(x).alias(x) for x in ADDRESS_COLUMNS])
    return (subjects.select("EMPI").join(_per_patient(c, last), "EMPI", "full")
            .select("EMPI", *ADDRESS_COLUMNS, "last_visit_date"))


def multiple_record_numbers(subjects: DataFrame) -> DataFrame:
    """Patients with two or more roster rows, with their record-number counts."""
    mrn = F.when(F.col("MGH_MRN") != "", F.col("MGH_MRN"))
    return (subjects.groupBy("EMPI")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(mrn).alias("record_numbers"),
                 F.count_distinct("Subject_Id").alias("subject_ids"))
            .where(F.col("rows") >= 2))


# ---------------------------------------------------------------- visit cohorts

def visit_cohorts(encounters: DataFrame, clinics: Concept) -> DataFrame:
    """Patients with listed-clinic visits: ``visits`` counts listed rows, ``repeat`` is >= 2."""
    return (encounters.where(clinics.filter("Clinic_Name"))
            .groupBy("EMPI").agg(F.count(F.lit(1)).alias("visits"))
            .withColumn("repeat", F.col("visits") >= 2))


def clinic_aliases(term_table: DataFrame, concept: str = "listed_clinics") -> DataFrame:
    """Aliases of listed clinic labels: the label, its name and its code.

    A label with a '(' later closed by ')' also gives the text before its first
    '(' (outer white space removed) and the first parenthesised code with its
    parentheses; other labels give only themselves.
    """
    labels = term_table.where(F.col("concept") == concept).select(F.col("term").alias("label"))
    code = F.regexp_extract("label", r"\([^)]*\)", 0)
    has_code = code != ""
    name = F.regexp_replace(F.substring_index("label", "(", 1), r"(?U)^\s+|\s+$", "")
    aliases = F.array_compact(F.array(
        F.struct(F.lit("label").alias("kind"), F.col("label").alias("alias")),
        F.when(has_code, F.struct(F.lit("name").alias("kind"), name.alias("alias"))),
        F.when(has_code, F.struct(F.lit("code").alias("kind"), code.alias("alias")))))
    return (labels.select("label", F.explode(aliases).alias("a"))
            .select("label", "a.kind", "a.alias"))


# ---------------------------------------------------------------- measurement extracts

def _in_window(feed: DataFrame, date_column: str, start: str, end: str, end_inclusive: bool) -> DataFrame:
    """The rows of a feed in a time window, with their parsed date as ``_date``.

    Text dates are parsed.  A typed feed has its dates parsed already; if it is stored by year,
    only the window's years are read.
    """
    typed = dict(feed.dtypes)[date_column] == "timestamp_ntz"
    if YEAR in feed.columns:
        last = datetime.fromisoformat(end) - (timedelta(0) if end_inclusive else timedelta.resolution)
        feed = feed.where(F.col(YEAR).between(datetime.fromisoformat(start).year, last.year))
    rows = feed.withColumn("_date", F.col(date_column) if typed else parse_event_date(date_column))
    lo, hi = F.lit(start).cast("timestamp_ntz"), F.lit(end).cast("timestamp_ntz")
    return rows.where((F.col("_date") >= lo) & ((F.col("_date") <= hi) if end_inclusive else (F.col("_date") < hi)))


def _cohort_pairs(subjects: DataFrame) -> DataFrame:
    return subjects.select("EMPI", "Subject_Id").distinct()


def _attach_cohort(cohort: DataFrame, readings: DataFrame, columns) -> DataFrame:
    """Every cohort pair with each of its patient's readings, or once with NULLs.

    Written as readings joined to the cohort plus the members without
    readings, instead of one left join from the cohort: a patient with a
    large share of the readings then sits on a side adaptive execution may
    split, and the anti join only needs each patient's id once.
    """
    matched = readings.join(cohort, "EMPI", "inner")
    without = cohort.join(readings.select("EMPI").distinct(), "EMPI", "left_anti")
    return matched.unionByName(without, allowMissingColumns=True).select(*columns)


def measurement_extract_phy(subjects: DataFrame, vitals: DataFrame, concept: Concept,
                            start: str = MEASUREMENT_START,
                            end: str = MEASUREMENT_END_EXCLUSIVE,
                            end_inclusive: bool = False) -> DataFrame:
    """A cohort's raw readings of one vitals concept in a date window.

    Cohort members without readings appear once with NULL reading columns;
    patients outside the cohort never appear.
    """
    b = blank_to_null
    readings = (_in_window(vitals.where(concept.filter()), "Date", start, end, end_inclusive)
                .select("EMPI", F.col("_date").alias("Date"),
                        *[b(c).alias(c) for c in PHY_EXTRACT_COLUMNS[3:10]],
                        F.lit("Phy").alias("DataSource")))
    return _attach_cohort(_cohort_pairs(subjects), readings, PHY_EXTRACT_COLUMNS)


def measurement_extract_combined(subjects: DataFrame, vitals: DataFrame, labs: DataFrame,
                                 phy: Concept, lab: Concept,
                                 start: str = MEASUREMENT_START,
                                 end: str = MEASUREMENT_END_EXCLUSIVE,
                                 end_inclusive: bool = False) -> DataFrame:
    """A cohort's raw readings of one measure from vitals and labs in one layout."""
    b = blank_to_null
    lab_only = ("Group_Id", "Test_Id", "Test_Description", "Test_Status", "Abnormal_Flag",
                "Specimen_Type", "Correction_Flag", "Result_Text", "Reference_Range")
    null = F.lit(None).cast("string")
    vit = (_in_window(vitals.where(phy.filter()), "Date", start, end, end_inclusive)
           .select("EMPI", F.col("_date").alias("Date"), b("Concept_Name").alias("Concept_Name"),
                   b("Code_Type").alias("Code_Type"),
                   *[null.alias(c) for c in lab_only],
                   *[b(c).alias(c) for c in ("Clinic", "Result", "Units", "Encounter_number",
                                             "Inpatient_Outpatient")],
                   F.lit("Phy").alias("DataSource")))
    lb = (_in_window(labs.where(lab.filter()), "Seq_Date_Time", start, end, end_inclusive)
          .select("EMPI", F.col("_date").alias("Date"), null.alias("Concept_Name"), null.alias("Code_Type"),
                  *[b(c).alias(c) for c in lab_only],
                  b("Clinic").alias("Clinic"), b("Result").alias("Result"),
                  b("Reference_Units").alias("Units"),
                  b("Encounter_number").alias("Encounter_number"),
                  b("Inpatient_Outpatient").alias("Inpatient_Outpatient"),
                  F.lit("Lab").alias("DataSource")))
    readings = vit.unionByName(lb)
    return _attach_cohort(_cohort_pairs(subjects), readings, COMBINED_EXTRACT_COLUMNS)


# ---------------------------------------------------------------- per-variable extracts

# Extract files summarised beside the clinical variables: a text their paths contain.
STUDY_VARIABLE_PATHS = ("/survey/", "Dob_gluc_bsl", "Dod_gluc_bsl", "LastClinical_gluc_bsl")


def labelled_variables(variable_values: DataFrame, substrings=None) -> DataFrame:
    """Per-variable extract rows labelled by file name, EMPI as decimal text.

    With ``substrings`` only rows whose path contains one of them (case-sensitive)
    are kept.
    """
    df = variable_values
    if substrings:
        df = df.where(reduce(lambda a, b: a | b, [F.col("path").contains(s) for s in substrings]))
    return df.select(label_from_path("path").alias("label"), "path",
                     F.col("EMPI").cast("string").alias("EMPI"),
                     F.col("Dt_yr").cast("int").alias("Dt_yr"),
                     F.col("Dt_diff").cast("double").alias("Dt_diff"),
                     F.col("ResultVal").cast("double").alias("ResultVal"))


def variable_period_summary(variable_values: DataFrame) -> DataFrame:
    """Mean, SD, max, exact median and row count per variable, patient and period (from 2000)."""
    rows = labelled_variables(variable_values).where(F.col("Dt_yr") >= 2000)
    return (rows.withColumn("period", period_from_year("Dt_yr"))
            .groupBy("label", "EMPI", "period")
            .agg(F.avg("ResultVal").alias("mean"), F.stddev_samp("ResultVal").alias("sd"),
                 F.max("ResultVal").alias("max"), F.median("ResultVal").alias("median"),
                 F.count(F.lit(1)).alias("nobs")))


def questionnaire_variable_summary(study_variables: DataFrame) -> DataFrame:
    """The period summary of questionnaire, demographic and last-record variables.

    Answers are text; those that are no number count as rows without a value.
    """
    wanted = reduce(lambda a, b: a | b, [F.col("path").contains(s) for s in STUDY_VARIABLE_PATHS])
    return variable_period_summary(
        study_variables.where(wanted).withColumn("ResultVal", parse_number("ResultVal")))


def baseline_year(variable_values: DataFrame) -> DataFrame:
    """Per variable and patient, the year of the measurement nearest the anchor.

    Rows from 2000 with a value and an offset; the smallest absolute offset
    wins and the earlier year breaks ties.  One ``min`` over a struct per
    group: partial, skew-proof, no window over a patient's rows.
    """
    rows = (labelled_variables(variable_values)
            .where((F.col("Dt_yr") >= 2000) & F.col("ResultVal").isNotNull()
                   & F.col("Dt_diff").isNotNull()))
    best = F.min(F.struct(F.abs("Dt_diff").alias("d"), F.col("Dt_yr").alias("y")))
    return rows.groupBy("label", "EMPI").agg(best["y"].alias("Dt_yr"))


# ---------------------------------------------------------------- expected results in DuckDB SQL
# Independent statements of what the jobs above return, over views named after
# the tables; the test suite compares them with the Spark results.


_BMI_ROWS = f"""
bmi AS (
  SELECT EMPI, {_d.period_year('year(d)')} AS period, v
  FROM (SELECT EMPI, {_d.date('Date')} AS d, {_d.number('Result')} AS v
        FROM vitals WHERE Concept_Name = 'BMI')
  WHERE year(d) >= 2000
)"""


def _trajectory_columns():
    cols = []
    for p in TRAJECTORY_PERIODS:
        f = f"FILTER (WHERE period = {p})"
        cols += [f"max(v) {f} AS Period_{p}_Max", f"avg(v) {f} AS Period_{p}_Mean",
                 f"min(v) {f} AS Period_{p}_Min",
                 f"CAST(CASE WHEN count(*) {f} > 0 THEN count(*) {f} END AS DOUBLE) AS Period_{p}_Nobs",
                 f"stddev_samp(v) {f} AS Period_{p}_SD"]
    return ",\n  ".join(cols)


TRAJECTORY_WIDE_SQL = f"""
WITH {_BMI_ROWS}
SELECT EMPI,
  {_trajectory_columns()}
FROM bmi GROUP BY EMPI
"""

BMI_STATS_LONG_SQL = f"""
WITH {_BMI_ROWS},
s AS (SELECT EMPI, period, avg(v) AS Mean, stddev_samp(v) AS SD, min(v) AS Min, max(v) AS Max,
             CAST(count(*) AS DOUBLE) AS Nobs FROM bmi GROUP BY EMPI, period)
SELECT EMPI, period, 'Period_' || period AS period_name, Attr, Result FROM (
  SELECT EMPI, period, 'Mean' AS Attr, Mean AS Result FROM s
  UNION ALL SELECT EMPI, period, 'SD', SD FROM s
  UNION ALL SELECT EMPI, period, 'Min', Min FROM s
  UNION ALL SELECT EMPI, period, 'Max', Max FROM s
  UNION ALL SELECT EMPI, period, 'Nobs', Nobs FROM s)
"""

DEMOGRAPHIC_ROSTER_SQL = f"""
SELECT coalesce(s.EMPI, c.EMPI, d.EMPI) AS EMPI, {_d.blank('s.Subject_Id')} AS Subject_Id,
  {_d.blank('s.MGH_MRN')} AS MGH_MRN, {_d.blank('c.Insurance_1')} AS Insurance_1,
  {_d.blank('c.Insurance_2')} AS Insurance_2, {_d.blank('c.Insurance_3')} AS Insurance_3,
  {_d.blank('d.Gender')} AS Gender, {_d.blank('d.Date_of_Birth')} AS Date_of_Birth,
  {_d.blank('d.Language')} AS Language, {_d.blank('d.Race')} AS Race,
  {_d.blank('d.Marital_status')} AS Marital_status, {_d.blank('d.Religion')} AS Religion,
  {_d.blank('d.Is_a_veteran')} AS Is_a_veteran, {_d.blank('d.Vital_status')} AS Vital_status,
  {_d.blank('d.Date_Of_Death')} AS Date_Of_Death
FROM subjects s FULL JOIN contacts c ON s.EMPI = c.EMPI
FULL JOIN demographics d ON coalesce(s.EMPI, c.EMPI) = d.EMPI
"""


def _contact_sql(visit_filter: str) -> str:
    addr = ", ".join(f"{_d.blank('c.' + a)} AS {a}" for a in ADDRESS_COLUMNS)
    return f"""
WITH {_d.TERMS_CTE},
v AS (SELECT EMPI, max({_d.date('Admit_Date')}) AS last_visit_date FROM encounters
      WHERE {visit_filter} GROUP BY EMPI)
SELECT coalesce(s.EMPI, c.EMPI, v.EMPI) AS EMPI, {addr}, v.last_visit_date
FROM (SELECT EMPI FROM subjects) s FULL JOIN contacts c ON s.EMPI = c.EMPI
FULL JOIN v ON coalesce(s.EMPI, c.EMPI) = v.EMPI
"""


CONTACT_LAST_VISIT_SQL = _contact_sql("true")
CONTACT_LAST_CLINIC_VISIT_SQL = _contact_sql(_d.exact("Clinic_Name", "listed_clinics"))

MULTIPLE_RECORD_NUMBERS_SQL = """
SELECT EMPI, count(*) AS rows,
  count(DISTINCT CASE WHEN MGH_MRN <> '' THEN MGH_MRN END) AS record_numbers,
  count(DISTINCT Subject_Id) AS subject_ids
FROM subjects GROUP BY EMPI HAVING count(*) >= 2
"""

VISIT_COHORTS_SQL = f"""
WITH {_d.TERMS_CTE}
SELECT EMPI, count(*) AS visits, count(*) >= 2 AS "repeat"
FROM encounters WHERE {_d.exact('Clinic_Name', 'listed_clinics')} GROUP BY EMPI
"""

CLINIC_ALIASES_SQL = f"""
WITH {_d.TERMS_CTE},
l AS (SELECT term AS label FROM ct WHERE concept = 'listed_clinics')
SELECT label, 'label' AS kind, label AS alias FROM l
UNION ALL
SELECT label, 'name', regexp_replace(split_part(label, '(', 1), '^\\s+|\\s+$', '', 'g') FROM l
WHERE regexp_matches(label, '\\([^)]*\\)')
UNION ALL
SELECT label, 'code', regexp_extract(label, '\\([^)]*\\)', 0) FROM l
WHERE regexp_matches(label, '\\([^)]*\\)')
"""


def _extract_phy_sql(concept: str, end: str, inclusive: bool) -> str:
    hi = f"<= TIMESTAMP '{end}'" if inclusive else f"< TIMESTAMP '{end}'"
    return f"""
WITH {_d.TERMS_CTE},
r AS (SELECT EMPI, d AS Date, {_d.blank('Concept_Name')} AS Concept_Name,
        {_d.blank('Code_Type')} AS Code_Type, {_d.blank('Result')} AS Result,
        {_d.blank('Units')} AS Units, {_d.blank('Clinic')} AS Clinic,
        {_d.blank('Inpatient_Outpatient')} AS Inpatient_Outpatient,
        {_d.blank('Encounter_number')} AS Encounter_number, 'Phy' AS DataSource
      FROM (SELECT *, {_d.date('Date')} AS d FROM vitals WHERE {_d.exact('Concept_Name', concept)})
      WHERE d >= TIMESTAMP '{MEASUREMENT_START}' AND d {hi})
SELECT c.EMPI, c.Subject_Id, r.Date, r.Concept_Name, r.Code_Type, r.Result, r.Units, r.Clinic,
       r.Inpatient_Outpatient, r.Encounter_number, r.DataSource
FROM (SELECT DISTINCT EMPI, Subject_Id FROM subjects) c LEFT JOIN r ON c.EMPI = r.EMPI
"""


MEASUREMENT_EXTRACT_BMI_SQL = _extract_phy_sql("bmi_phy", MEASUREMENT_END_EXCLUSIVE, False)
MEASUREMENT_EXTRACT_BMI_AS_WRITTEN_SQL = _extract_phy_sql("bmi_phy", MEASUREMENT_END_AS_WRITTEN, True)


def _extract_combined_sql(phy: str, lab: str) -> str:
    b = _d.blank
    win = (f"d >= TIMESTAMP '{MEASUREMENT_START}' AND d < TIMESTAMP '{MEASUREMENT_END_EXCLUSIVE}'")
    return f"""
WITH {_d.TERMS_CTE},
r AS (
  SELECT EMPI, d AS Date, {b('Concept_Name')} AS Concept_Name, {b('Code_Type')} AS Code_Type,
    NULL AS Group_Id, NULL AS Test_Id, NULL AS Test_Description, NULL AS Test_Status,
    NULL AS Abnormal_Flag, NULL AS Specimen_Type, NULL AS Correction_Flag, {b('Clinic')} AS Clinic,
    {b('Result')} AS Result, {b('Units')} AS Units, NULL AS Result_Text, NULL AS Reference_Range,
    {b('Encounter_number')} AS Encounter_number, {b('Inpatient_Outpatient')} AS Inpatient_Outpatient,
    'Phy' AS DataSource
  FROM (SELECT *, {_d.date('Date')} AS d FROM vitals WHERE {_d.exact('Concept_Name', phy)}) WHERE {win}
  UNION ALL
  SELECT EMPI, d, NULL, NULL, {b('Group_Id')}, {b('Test_Id')}, {b('Test_Description')},
    {b('Test_Status')}, {b('Abnormal_Flag')}, {b('Specimen_Type')}, {b('Correction_Flag')},
    {b('Clinic')}, {b('Result')}, {b('Reference_Units')}, {b('Result_Text')}, {b('Reference_Range')},
    {b('Encounter_number')}, {b('Inpatient_Outpatient')}, 'Lab'
  FROM (SELECT *, {_d.date('Seq_Date_Time')} AS d FROM labs WHERE {_d.exact('Group_Id', lab)})
  WHERE {win})
SELECT c.EMPI, c.Subject_Id, r.* EXCLUDE (EMPI)
FROM (SELECT DISTINCT EMPI, Subject_Id FROM subjects) c LEFT JOIN r ON c.EMPI = r.EMPI
"""


MEASUREMENT_EXTRACT_HBA1C_SQL = _extract_combined_sql("hba1c_phy", "hba1c_lab")
MEASUREMENT_EXTRACT_GLUCOSE_SQL = _extract_combined_sql("glucose_phy", "glucose_lab")

_LABELLED = """
SELECT split_part(regexp_replace(path, '^.*/', ''), '_', 1) AS label, path,
       CAST(EMPI AS VARCHAR) AS EMPI, CAST(Dt_yr AS INTEGER) AS Dt_yr,
       CAST(Dt_diff AS DOUBLE) AS Dt_diff, CAST(ResultVal AS DOUBLE) AS ResultVal
FROM variable_values"""

LABELLED_VARIABLE_ROWS_SQL = _LABELLED + "\nWHERE contains(path, 'Gluc') OR contains(path, 'A1c')\n"

VARIABLE_PERIOD_SUMMARY_SQL = f"""
SELECT label, EMPI, {_d.period_year('Dt_yr')} AS period, avg(ResultVal) AS mean,
       stddev_samp(ResultVal) AS sd, max(ResultVal) AS max,
       CAST(median(ResultVal) AS DOUBLE) AS median, count(*) AS nobs
FROM ({_LABELLED}) WHERE Dt_yr >= 2000 GROUP BY ALL
"""

QUESTIONNAIRE_SUMMARY_SQL = f"""
SELECT split_part(regexp_replace(path, '^.*/', ''), '_', 1) AS label, CAST(EMPI AS VARCHAR) AS EMPI,
  {_d.period_year('Dt_yr')} AS period, avg(v) AS mean, stddev_samp(v) AS sd, max(v) AS max,
  CAST(median(v) AS DOUBLE) AS median, count(*) AS nobs
FROM (SELECT *, {_d.number('ResultVal')} AS v FROM study_variables
      WHERE {" OR ".join(f"contains(path, '{p}')" for p in STUDY_VARIABLE_PATHS)})
WHERE Dt_yr >= 2000 GROUP BY ALL
"""

BASELINE_YEAR_SQL = f"""
WITH r AS (SELECT * FROM ({_LABELLED})
           WHERE Dt_yr >= 2000 AND ResultVal IS NOT NULL AND Dt_diff IS NOT NULL),
m AS (SELECT label, EMPI, min(abs(Dt_diff)) AS md FROM r GROUP BY ALL)
SELECT r.label, r.EMPI, min(r.Dt_yr) AS Dt_yr FROM r JOIN m ON r.label = m.label AND r.EMPI = m.EMPI
WHERE abs(r.Dt_diff) = m.md GROUP BY r.label, r.EMPI
"""
