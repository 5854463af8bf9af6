"""Comparisons across the cohort: baseline table, comorbidities, risk factors and matched controls.

All of them start from one row per patient, or from a patient's distinct diagnoses, and
reduce these by partial aggregations; only sums as small as the study's design (periods,
covariates) reach the driver.  Rows per patient that several steps read are checkpointed,
as deriving them reads all feeds.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.rules import parse_event_date, patient_key
from cohortforge.plans import outcomes, t2d

MEASURES = ("age_at_baseline", *(f"{v}_mean" for v in outcomes.CLINICAL_VARIABLES + outcomes.SURVEY_VARIABLES))
CATEGORIES = ("Gender", "Race")
COVARIATES = ("age", "female", "bmi", "glucose")
CONTROLS = 4
SEED = 20240101
# Years by which the births of a case and a control may differ.
BIRTH_YEARS = 2


def baseline_characteristics(panel: DataFrame) -> DataFrame:
    """Counts, shares, means and spread at baseline per diabetes status, and for all patients.

    ``panel`` is the analysis panel.  A number has one row per group with a null ``level``, a
    category one per level.  Medians are exact.
    """
    name = F.coalesce(F.col("status").cast("string"), F.lit("none"))
    groups = F.array(F.lit("all"), F.regexp_replace(name, r"\.0$", ""))
    people = (panel.where(F.col("periods_since_baseline") == 0)
              .select(F.explode(groups).alias("group"), *[F.col(m).cast("double").alias(m) for m in MEASURES],
                      *[F.coalesce(F.trim(F.lower(c)), F.lit("")).alias(c) for c in CATEGORIES])).checkpoint()
    sizes = people.groupBy("group").agg(F.count(F.lit(1)).alias("patients"))
    value, no_number = F.col("value"), F.lit(None).cast("double")
    numbers = (people.unpivot(["group"], list(MEASURES), "characteristic", "value").groupBy("group", "characteristic")
               .agg(F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("sd"),
                    F.median(value).alias("median")).withColumn("level", F.lit(None).cast("string")))
    levels = (people.unpivot(["group"], list(CATEGORIES), "characteristic", "level")
              .groupBy("group", "characteristic", "level").agg(F.count(F.lit(1)).alias("n"))
              .withColumns({"mean": no_number, "sd": no_number, "median": no_number}))
    return (numbers.unionByName(levels).join(sizes, "group")
            .select(F.col("group").alias("status"), "characteristic", "level", "patients", "n",
                    (F.col("n") / F.col("patients")).alias("share"), "mean", "sd", "median"))


def diagnosis_associations(diagnoses: DataFrame, demographics: DataFrame, cohort_rows: DataFrame) -> DataFrame:
    """The association of every diagnosis with type 2 diabetes, by the Mantel-Haenszel method.

    Strata are gender and decade of birth; unknown ones are strata of their own.  A patient's
    repeated diagnoses are collapsed first.  Strata where nobody has a diagnosis add nothing
    to its sums, so only those found with it are joined.
    """
    person = demographics.select("EMPI", F.lower("Gender").alias("gender"),
                                 F.floor(F.year(parse_event_date("Date_of_Birth")) / 10).cast("int").alias("decade"))
    patients = (cohort_rows.groupBy("EMPI").agg(F.max(F.coalesce(F.col("rT2Dcase") == 2, F.lit(False))).alias("t2d"))
                .join(person, "EMPI", "left")
                .select("EMPI", "t2d", F.struct(F.coalesce("gender", F.lit("")).alias("gender"),
                                                F.coalesce("decade", F.lit(-1)).alias("decade")).alias("stratum"))).checkpoint()
    with_t2d = F.sum(F.col("t2d").cast("long"))
    strata = patients.groupBy("stratum").agg(F.count(F.lit(1)).cast("double").alias("n"),
                                             with_t2d.cast("double").alias("cases"))
    named = (diagnoses.select("EMPI", F.trim(F.lower("Diagnosis_Name")).alias("diagnosis"))
             .where(F.col("diagnosis") != "").distinct())
    found = (named.join(patients, "EMPI").groupBy("diagnosis", "stratum")
             .agg(with_t2d.alias("a"), F.count(F.lit(1)).alias("had")).join(strata, "stratum"))
    a, had, n, cases = (F.col(c) for c in ("a", "had", "n", "cases"))
    b, c = had - a, cases - a
    d = n - cases - b
    spread = F.when(n > 1, had * (n - had) * cases * (n - cases) / (n * n * (n - 1)))
    sums = found.groupBy("diagnosis").agg(
        F.sum(a).alias("with_t2d"), F.sum(b).alias("without_t2d"), F.sum(a * d / n).alias("for"),
        F.sum(b * c / n).alias("against"), F.sum(F.when(n > 1, a - had * cases / n)).alias("excess"),
        F.sum(spread).alias("spread"))
    return sums.select("diagnosis", "with_t2d", "without_t2d", F.try_divide("for", "against").alias("odds_ratio"),
                       F.try_divide(F.col("excess") * F.col("excess"), F.col("spread")).alias("chi2"))


def risk_table(survival: DataFrame, demographics: DataFrame, clinical: DataFrame, bmi: DataFrame) -> DataFrame:
    """(periods, event, age, female, bmi, glucose) of the survival table's patients with all four known.

    ``clinical`` is the period summary of the clinical variables, ``bmi`` the long BMI statistics.
    """
    sex = F.lower("Gender")
    female = demographics.select("EMPI", F.when(sex == "female", 1.0).when(sex == "male", 0.0).alias("female"))
    glucose = (clinical.where(F.col("label") == "Gluc")
               .select(patient_key("EMPI").alias("EMPI"), F.col("period").alias("start_period"), F.col("mean").alias("glucose")))
    means = bmi.where((F.col("Attr") == "Mean") & F.col("Result").isNotNull()).select("EMPI", "period", "Result")
    latest = (survival.select("EMPI", "start_period").join(means, "EMPI").where(F.col("period") <= F.col("start_period"))
              .groupBy("EMPI").agg(F.max_by("Result", "period").alias("bmi")))
    return (survival.join(female, "EMPI").join(glucose, ["EMPI", "start_period"]).join(latest, "EMPI")
            .select("periods", "event", F.col("age_at_baseline").cast("double").alias("age"), "female", "bmi", "glucose")
            .dropna())


def _risk_sums(rows: DataFrame, x: list[Column], b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood, gradient and information at ``b``, from one sum per number of periods."""
    k = len(x)
    weight = F.exp(sum((v * float(c) for v, c in zip(x, b)), F.lit(0.0)))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    sums = (rows.select("periods", "event", *[v.alias(f"x{i}") for i, v in enumerate(x)], weight.alias("w"))
            .groupBy("periods").agg(F.sum("event"), *[F.sum(F.col("event") * F.col(f"x{i}")) for i in range(k)], F.sum("w"),
                                    *[F.sum(F.col("w") * F.col(f"x{i}")) for i in range(k)],
                                    *[F.sum(F.col("w") * F.col(f"x{i}") * F.col(f"x{j}")) for i, j in pairs]).collect())
    table = np.array(sorted(sums, reverse=True), float)
    events, moved = table[:, 1], table[:, 2:2 + k]
    at_risk = np.cumsum(table[:, 2 + k:], axis=0)
    mean = at_risk[:, 1:1 + k] / at_risk[:, :1]
    second = np.zeros((len(table), k, k))
    for place, (i, j) in enumerate(pairs):
        second[:, i, j] = second[:, j, i] = at_risk[:, 1 + k + place] / at_risk[:, 0]
    information = np.einsum("t,tij->ij", events, second - mean[:, :, None] * mean[:, None, :])
    return (float(moved.sum(axis=0) @ b - events @ np.log(at_risk[:, 0])),
            (moved - events[:, None] * mean).sum(axis=0), information)


def hazard_ratios(spark: SparkSession, rows: DataFrame, covariates: tuple[str, ...] = COVARIATES,
                  steps: int = 40) -> DataFrame:
    """Proportional-hazards regression of ``event`` after ``periods`` on the covariates.

    Newton's method on standardised covariates; each step is one aggregation by number of
    periods, so the driver sees a row per period only.  Without a single finite maximum
    (no events, a constant covariate, or one that separates the cases) the estimates are null.
    """
    rows = rows.persist()
    stats = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("event"), F.lit(0)), *[F.avg(c) for c in covariates],
                     *[F.stddev_pop(c) for c in covariates]).first()
    patients, events, k = stats[0], stats[1], len(covariates)
    found = None
    if events and all(stats[2 + k:]):
        mean, scale = np.array(stats[2:2 + k]), np.array(stats[2 + k:])
        x = [(F.col(c) - float(m)) / float(s) for c, m, s in zip(covariates, mean, scale)]
        b = np.zeros(k)
        value, slope, information = _risk_sums(rows, x, b)
        for _ in range(steps):
            # The information vanishes along a direction in which the likelihood never peaks.
            if np.linalg.eigvalsh(information)[0] < 1e-7 * events:
                break
            step = np.linalg.solve(information, slope)
            if slope @ step < 1e-9:
                found = b / scale, np.sqrt(np.diag(np.linalg.inv(information))) / scale
                break
            tried = _risk_sums(rows, x, b + step)
            while not tried[0] >= value - 1e-9 * abs(value) and np.abs(step).max() > 1e-9:
                step = step / 2
                tried = _risk_sums(rows, x, b + step)
            b, (value, slope, information) = b + step, tried
    rows.unpersist()
    lines = [(c, *((float(found[0][i]), float(found[1][i]), float(np.exp(found[0][i]))) if found else (None,) * 3),
              patients, events) for i, c in enumerate(covariates)]
    return spark.createDataFrame(lines, "covariate string, coefficient double, std_error double, hazard_ratio double, "
                                        "patients bigint, events bigint")


def matched_controls(survival: DataFrame, demographics: DataFrame, controls: int = CONTROLS, seed: int = SEED) -> DataFrame:
    """Up to ``controls`` random patients per new case, comparable and free of diabetes at that time.

    Patients are numbered within gender, birth year and each period they are at risk in.  A
    case draws different numbers among those of its neighbouring birth years and looks up who
    they are, so cases are never paired with all who are eligible.
    """
    gender = F.lower("Gender")
    people = (survival.join(demographics.select("EMPI", gender.alias("gender")).where(gender.isin("female", "male")), "EMPI")
              .select("EMPI", "gender", (F.col("baseline_year") - F.col("age_at_baseline")).alias("born"),
                      "start_period", "stop_period", "event")).checkpoint()
    first, last = F.col("start_period") + 1, F.col("stop_period") - F.col("event")
    at_risk = (people.where(F.col("born").isNotNull() & (first <= last))
               .select("EMPI", "gender", "born", F.explode(F.sequence(first, last)).alias("at")))
    group = ["gender", "born", "at"]
    numbered = at_risk.withColumn("nth", F.row_number().over(Window.partitionBy(*group).orderBy("EMPI")) - 1)
    cases = people.where(F.col("event") == 1).select(F.col("EMPI").alias("case_EMPI"), "gender", F.col("born").alias("case_born"),
                                                     F.col("stop_period").alias("at"))
    near = F.explode(F.sequence(F.col("case_born") - BIRTH_YEARS, F.col("case_born") + BIRTH_YEARS))
    kinds = (cases.where(F.col("case_born").isNotNull()).select("gender", "case_born", "at").distinct()
             .withColumn("born", near).join(at_risk.groupBy(*group).agg(F.count(F.lit(1)).alias("n")), group)
             .groupBy("gender", "case_born", "at")
             .agg(F.sum("n").alias("eligible"), F.array_sort(F.collect_list(F.struct("born", "n"))).alias("years")))
    asked = (cases.join(kinds, ["gender", "case_born", "at"], "left")
             .withColumn("eligible", F.coalesce("eligible", F.lit(0)).cast("bigint")))

    def draw(drawn: Column, top: Column) -> Column:
        # A number up to ``top``, or ``top`` itself where that one is taken: all sets are equally likely.
        number = F.pmod(F.xxhash64("case_EMPI", F.lit(seed), top), top + 1)
        return F.concat(drawn, F.array(F.when(F.array_contains(drawn, number), top).otherwise(number)))

    tops = F.when(F.col("eligible") > 0, F.sequence(F.greatest(F.col("eligible") - controls, F.lit(0)), F.col("eligible") - 1))
    picks = asked.withColumn("picks", F.aggregate(tops, F.array().cast("array<bigint>"), draw))
    one = picks.select("case_EMPI", "gender", "at", "eligible", "years", F.posexplode_outer("picks").alias("place", "pick"))

    def walk(left: Column, year: Column) -> Column:
        here = left["born"].isNull() & (left["nth"] < year["n"])
        return F.struct(F.when(here, year["born"]).otherwise(left["born"]).alias("born"),
                        F.when(here | left["born"].isNotNull(), left["nth"]).otherwise(left["nth"] - year["n"]).alias("nth"))

    spot = F.aggregate("years", F.struct(F.lit(None).cast("int").alias("born"), F.col("pick").alias("nth")), walk)
    return (one.withColumn("spot", spot).select("*", "spot.born", "spot.nth").join(numbered, [*group, "nth"], "left")
            .select("case_EMPI", (F.coalesce("place", F.lit(0)) + 1).alias("draw"), F.col("EMPI").alias("control_EMPI"),
                    F.col("at").alias("stop_period"), "eligible"))


# ---------------------------------------------------------------- expected results in DuckDB SQL

_NUMBER_SQL = " UNION ALL ".join(
    f"SELECT g, '{m}' AS characteristic, CAST(NULL AS VARCHAR) AS level, count(*) AS patients, count({m}) AS n, "
    f"avg({m}) AS mean, stddev_samp({m}) AS sd, median({m}) AS median FROM p GROUP BY g" for m in MEASURES)
_LEVEL_SQL = " UNION ALL ".join(
    f"SELECT g, '{c}', coalesce(trim(lower({c})), ''), max(size), count(*), NULL, NULL, NULL FROM p GROUP BY ALL"
    for c in CATEGORIES)

BASELINE_CHARACTERISTICS_SQL = f"""
WITH b AS (SELECT * FROM ({outcomes.STUDY_ANALYSIS_PANEL_SQL}) WHERE periods_since_baseline = 0),
g AS (SELECT 'all' AS g, * FROM b UNION ALL
      SELECT CASE status WHEN 0 THEN '0' WHEN 1 THEN '1' WHEN 1.5 THEN '1.5' WHEN 2 THEN '2' ELSE 'none' END, * FROM b),
p AS (SELECT *, count(*) OVER (PARTITION BY g) AS size FROM g)
SELECT g AS status, characteristic, level, patients, n, n / patients AS share, mean, sd, median
FROM ({_NUMBER_SQL} UNION ALL {_LEVEL_SQL})
"""

DIAGNOSIS_ASSOCIATIONS_SQL = f"""
WITH p AS (SELECT c.EMPI, coalesce(c.t, false) AS t, {_d.blank('lower(Gender)')} AS g, year({_d.date('Date_of_Birth')}) // 10 AS y
           FROM (SELECT EMPI, bool_or(rT2Dcase = 2) AS t FROM ({t2d.T2D_LONGITUDINAL_COHORT_SQL}) GROUP BY EMPI) c
           LEFT JOIN demographics d ON c.EMPI = d.EMPI),
x AS (SELECT DISTINCT EMPI, trim(lower(Diagnosis_Name)) AS diagnosis FROM diagnoses WHERE trim(Diagnosis_Name) <> ''),
names AS (SELECT DISTINCT diagnosis FROM x JOIN p USING (EMPI)),
s AS (SELECT n.diagnosis, g, y, CAST(count(*) AS DOUBLE) AS n, count(*) FILTER (WHERE t AND x.EMPI IS NOT NULL) AS a,
        count(*) FILTER (WHERE NOT t AND x.EMPI IS NOT NULL) AS b, count(*) FILTER (WHERE t AND x.EMPI IS NULL) AS c,
        count(*) FILTER (WHERE NOT t AND x.EMPI IS NULL) AS d
      FROM names n CROSS JOIN p LEFT JOIN x ON x.EMPI = p.EMPI AND x.diagnosis = n.diagnosis GROUP BY ALL)
SELECT diagnosis, CAST(sum(a) AS BIGINT) AS with_t2d, CAST(sum(b) AS BIGINT) AS without_t2d,
  sum(a * d / n) / nullif(sum(b * c / n), 0) AS odds_ratio,
  pow(sum(a - (a + b) * (a + c) / n) FILTER (WHERE n > 1), 2)
    / nullif(sum((a + b) * (c + d) * (a + c) * (b + d) / (n * n * (n - 1))) FILTER (WHERE n > 1), 0) AS chi2
FROM s GROUP BY diagnosis
"""
