"""Outcome tables built on the longitudinal cohort: status spells, survival, treatment response.

All of them start from one row per patient and period, or from readings already
combined per patient and day, so their joins by patient stay small.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.concepts import ConceptCatalog
from cohortforge.functions.rules import (blank_to_null, parse_event_date, patient_key, period_from_2003,
                                         period_from_year)
from cohortforge.plans import audits, studies, t2d

# Days after the first order from which a reading counts as the response.
RESPONSE_DAYS = 90
# Variables of the analysis panel, by the summary that holds them.
CLINICAL_VARIABLES = ("Gluc", "A1c", "BMI", "SBP", "LDL")
SURVEY_VARIABLES = ("Smoking", "Alcohol", "Exercise", "Sleep", "Fruit")


def t2d_status_spells(cohort_rows: DataFrame) -> DataFrame:
    """One row per unbroken run of a patient's periods with one carried-forward status.

    The status never falls, so all periods with one status adjoin.
    """
    spells = (cohort_rows.where(F.col("rT2Dcase").isNotNull())
              .groupBy("EMPI", F.col("rT2Dcase").alias("status"))
              .agg(F.min("period").alias("first_period"), F.max("period").alias("last_period"),
                   F.count(F.lit(1)).cast("int").alias("periods")))
    in_order = Window.partitionBy("EMPI").orderBy("status")
    return spells.select("EMPI", F.row_number().over(in_order).alias("spell"), "status", "first_period",
                         "last_period", "periods", F.lag("status").over(in_order).alias("previous_status"))


def _baseline(baselines: DataFrame, label: str) -> DataFrame:
    return (baselines.where(F.col("label") == label)
            .select(patient_key("EMPI").alias("EMPI"), F.col("Dt_yr").cast("int").alias("baseline_year")))


def t2d_time_to_event(subjects: DataFrame, demographics: DataFrame, cohort_rows: DataFrame,
                      baselines: DataFrame, last_records: DataFrame, label: str = "Gluc") -> DataFrame:
    """Periods from each patient's baseline to the onset of T2D, or to the end of follow-up.

    Follow-up ends with the last clinical record or death, whichever comes first.
    Patients with T2D at baseline, and those not followed up to it, are left out.
    """
    onset = cohort_rows.where(F.col("rT2Dcase") == 2).groupBy("EMPI").agg(F.min("period").alias("onset"))
    person = demographics.select("EMPI", parse_event_date("Date_Of_Death").alias("death"),
                                 F.year(parse_event_date("Date_of_Birth")).alias("birth_year"))
    joined = (subjects.select("EMPI").distinct().join(_baseline(baselines, label), "EMPI")
              .join(onset, "EMPI", "left").join(last_records.select("EMPI", "last_record"), "EMPI", "left")
              .join(person, "EMPI", "left").withColumn("end_date", F.least("last_record", "death"))
              .where(F.col("end_date").isNotNull()))
    start = period_from_2003(F.make_date("baseline_year", F.lit(1), F.lit(1)))
    followed = (joined.withColumns({"start_period": start, "end_period": period_from_2003("end_date")})
                .where((F.col("end_period") >= F.col("start_period"))
                       & (F.col("onset").isNull() | (F.col("onset") > F.col("start_period"))))
                .withColumn("event", F.coalesce(F.col("onset") <= F.col("end_period"), F.lit(False)).cast("int"))
                .withColumn("stop_period", F.when(F.col("event") == 1, F.col("onset")).otherwise(F.col("end_period"))))
    return followed.select(
        "EMPI", "baseline_year", F.col("start_period").cast("int"), F.col("stop_period").cast("int"),
        (F.col("stop_period") - F.col("start_period")).cast("int").alias("periods"), "event",
        (F.col("baseline_year") - F.col("birth_year")).cast("int").alias("age_at_baseline"))


def hba1c_treatment_response(subjects: DataFrame, medications: DataFrame, readings: DataFrame,
                             concepts: ConceptCatalog) -> DataFrame:
    """HbA1c before and after each cohort patient's first T2D drug order.

    ``readings`` are ``hba1c_readings`` rows; a day's value is the mean over its
    readings.  ``before`` is the latest day up to the order, ``after`` the
    earliest at least ``RESPONSE_DAYS`` later.  ``drug`` is the matching term in
    lower case, the first in character order where several match that day.
    """
    drugs = concepts["t2d_rx"]
    names = [F.when(replace(drugs, terms=(term,)).predicate(), F.lit(term.lower()))
             for term in sorted(drugs.terms, key=str.lower)]
    first = (medications.where(drugs.filter())
             .select("EMPI", F.to_date(parse_event_date("Medication_Date")).alias("start"),
                     F.coalesce(*names).alias("drug"))
             .where(F.col("start").isNotNull()).groupBy("EMPI").agg(F.min(F.struct("start", "drug")).alias("first"))
             .select("EMPI", "first.*").join(subjects.select("EMPI"), "EMPI", "left_semi"))
    days = (readings.where(F.col("value").isNotNull() & F.col("Date").isNotNull())
            .groupBy("EMPI", F.to_date("Date").alias("day")).agg(F.avg("value").alias("value")))
    reading = F.struct("day", "value")
    response = first.join(days, "EMPI", "left").groupBy("EMPI", "start", "drug").agg(
        F.max(F.when(F.col("day") <= F.col("start"), reading)).alias("b"),
        F.min(F.when(F.date_diff("day", "start") >= RESPONSE_DAYS, reading)).alias("a"))
    return response.select("EMPI", "start", "drug", F.col("b.day").alias("before_date"), F.col("b.value").alias("before"),
                           F.col("a.day").alias("after_date"), F.col("a.value").alias("after"))


def study_analysis_panel(subjects: DataFrame, demographics: DataFrame, cohort_rows: DataFrame,
                         baselines: DataFrame, clinical: DataFrame, survey: DataFrame,
                         label: str = "Gluc") -> DataFrame:
    """Status, variables, demographics and baseline for every patient and period of the cohort.

    ``clinical`` and ``survey`` are the period summaries of the clinical and the
    questionnaire variables.  Whatever is missing is NULL; no row is lost or repeated.
    """
    means = (clinical.where(F.col("label").isin(*CLINICAL_VARIABLES))
             .unionByName(survey.where(F.col("label").isin(*SURVEY_VARIABLES)))
             .groupBy(patient_key("EMPI").alias("EMPI"), "period")
             .agg(*[F.max(F.when(F.col("label") == v, F.col("mean"))).alias(f"{v}_mean")
                    for v in CLINICAL_VARIABLES + SURVEY_VARIABLES]))
    person = demographics.select("EMPI", blank_to_null("Gender").alias("Gender"), blank_to_null("Race").alias("Race"),
                                 F.year(parse_event_date("Date_of_Birth")).alias("birth_year"))
    return (cohort_rows.select("EMPI", "period", F.col("rT2Dcase").alias("status"))
            .join(t2d.cohort_members(subjects), "EMPI", "left").join(person, "EMPI", "left")
            .join(_baseline(baselines, label), "EMPI", "left").join(means, ["EMPI", "period"], "left")
            .select("EMPI", "period", "Subject_Id", "status", "Gender", "Race", "baseline_year",
                    (F.col("period") - period_from_year("baseline_year")).cast("int").alias("periods_since_baseline"),
                    (F.col("baseline_year") - F.col("birth_year")).cast("int").alias("age_at_baseline"),
                    *[f"{v}_mean" for v in CLINICAL_VARIABLES + SURVEY_VARIABLES]))


# ---------------------------------------------------------------- expected results in DuckDB SQL
# Independent statements of what the jobs above return, over views named after
# the tables; the test suite compares them with the Spark results.

T2D_STATUS_SPELLS_SQL = f"""
WITH r AS (SELECT EMPI, period, rT2Dcase AS s, lag(rT2Dcase) OVER (PARTITION BY EMPI ORDER BY period) AS p
           FROM ({t2d.T2D_LONGITUDINAL_COHORT_SQL}) WHERE rT2Dcase IS NOT NULL),
n AS (SELECT *, sum(CASE WHEN s IS DISTINCT FROM p THEN 1 ELSE 0 END) OVER (PARTITION BY EMPI ORDER BY period) AS k FROM r)
SELECT EMPI, CAST(k AS INTEGER) AS spell, min(s) AS status, min(period) AS first_period, max(period) AS last_period,
  CAST(count(*) AS INTEGER) AS periods, first(p ORDER BY period) AS previous_status
FROM n GROUP BY EMPI, k
"""

_BASELINE_SQL = f"""SELECT lpad(EMPI, 9, '0') AS EMPI, CAST(Dt_yr AS INTEGER) AS baseline_year
  FROM ({studies.BASELINE_YEAR_SQL}) WHERE label = 'Gluc'"""

T2D_TIME_TO_EVENT_SQL = f"""
WITH b AS ({_BASELINE_SQL}),
o AS (SELECT EMPI, min(period) AS onset FROM ({t2d.T2D_LONGITUDINAL_COHORT_SQL}) WHERE rT2Dcase = 2 GROUP BY EMPI),
l AS (SELECT EMPI, last_record FROM ({audits.LAST_CLINICAL_RECORD_SQL})),
d AS (SELECT EMPI, {_d.date('Date_Of_Death')} AS death, year({_d.date('Date_of_Birth')}) AS born FROM demographics),
j AS (SELECT s.EMPI, baseline_year, onset, born, least(last_record, death) AS stop,
        {_d.period_2003("make_date(baseline_year, 1, 1)")} AS start_period
      FROM (SELECT DISTINCT EMPI FROM subjects) s JOIN b ON s.EMPI = b.EMPI LEFT JOIN o ON s.EMPI = o.EMPI
      LEFT JOIN l ON s.EMPI = l.EMPI LEFT JOIN d ON s.EMPI = d.EMPI),
k AS (SELECT *, {_d.period_2003('stop')} AS end_period FROM j WHERE stop IS NOT NULL)
SELECT EMPI, baseline_year, start_period,
  CASE WHEN onset <= end_period THEN onset ELSE end_period END AS stop_period,
  CASE WHEN onset <= end_period THEN onset ELSE end_period END - start_period AS periods,
  CASE WHEN onset <= end_period THEN 1 ELSE 0 END AS event, baseline_year - born AS age_at_baseline
FROM k WHERE end_period >= start_period AND (onset IS NULL OR onset > start_period)
"""

HBA1C_TREATMENT_RESPONSE_SQL = rf"""
WITH {_d.TERMS_CTE},
o AS (SELECT EMPI, CAST({_d.date('Medication_Date')} AS DATE) AS start, lower(term) AS drug
      FROM medications JOIN ct ON concept = 't2d_rx' AND regexp_matches(Medication, '(?i)\b(?:' || term || ')\b')
      WHERE EMPI IN (SELECT EMPI FROM subjects)),
f AS (SELECT EMPI, start, min(drug) AS drug FROM o
      WHERE start = (SELECT min(start) FROM o x WHERE x.EMPI = o.EMPI) GROUP BY EMPI, start),
days AS (SELECT EMPI, CAST(Date AS DATE) AS day, avg(value) AS v FROM ({t2d.HBA1C_READINGS_SQL})
         WHERE value IS NOT NULL AND Date IS NOT NULL GROUP BY ALL)
SELECT f.EMPI, f.start, f.drug,
  max(day) FILTER (WHERE day <= start) AS before_date, arg_max(v, day) FILTER (WHERE day <= start) AS before,
  min(day) FILTER (WHERE day >= start + 90) AS after_date, arg_min(v, day) FILTER (WHERE day >= start + 90) AS after
FROM f LEFT JOIN days ON f.EMPI = days.EMPI GROUP BY f.EMPI, f.start, f.drug
"""


def _means_sql(summary: str, labels: tuple[str, ...]) -> str:
    columns = ", ".join(f"max(mean) FILTER (WHERE label = '{v}') AS {v}_mean" for v in labels)
    return f"SELECT lpad(EMPI, 9, '0') AS EMPI, period, {columns} FROM ({summary}) GROUP BY ALL"


STUDY_ANALYSIS_PANEL_SQL = f"""
SELECT c.EMPI, c.period, s.Subject_Id, c.rT2Dcase AS status, {_d.blank('d.Gender')} AS Gender, {_d.blank('d.Race')} AS Race,
  b.baseline_year,
  CASE WHEN b.baseline_year IS NOT NULL THEN c.period - {_d.period_year('b.baseline_year')} END AS periods_since_baseline,
  b.baseline_year - year({_d.date('d.Date_of_Birth')}) AS age_at_baseline,
  {", ".join(f"v.{x}_mean" for x in CLINICAL_VARIABLES)}, {", ".join(f"q.{x}_mean" for x in SURVEY_VARIABLES)}
FROM ({t2d.T2D_LONGITUDINAL_COHORT_SQL}) c
LEFT JOIN (SELECT EMPI, min(Subject_Id) AS Subject_Id FROM subjects GROUP BY EMPI) s ON c.EMPI = s.EMPI
LEFT JOIN demographics d ON c.EMPI = d.EMPI LEFT JOIN ({_BASELINE_SQL}) b ON c.EMPI = b.EMPI
LEFT JOIN ({_means_sql(studies.VARIABLE_PERIOD_SUMMARY_SQL, CLINICAL_VARIABLES)}) v ON c.EMPI = v.EMPI AND c.period = v.period
LEFT JOIN ({_means_sql(studies.QUESTIONNAIRE_SUMMARY_SQL, SURVEY_VARIABLES)}) q ON c.EMPI = q.EMPI AND c.period = q.period
"""
