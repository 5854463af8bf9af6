"""Longitudinal type 2 diabetes (T2D) cohort.

Evidence comes from four feeds: HbA1c results (vitals and labs), type 1 and
type 2 drug orders, and type 1 and type 2 diagnoses.  The plan:

1. ``diabetes_events``: one scan per feed, rows tagged by kind, unioned into a
   long (EMPI, kind, date, value, physician) table.
2. ``t2d_period_features``: one grouped aggregation per patient and two-year
   period (partial aggregation, so a patient with a tenth of all rows is
   combined on the map side), then the patient-wide first dates with a window
   over the patient's aggregated periods (at most a dozen rows each).
3. ``classify``: the ordered evidence rules and the suspicious-unknown codes,
   as native ``when`` chains.
4. ``t2d_longitudinal_cohort``: periods 1-10 densified and status carried
   forward with a running maximum.

``as_written=True`` reproduces the original study code's known defects for
comparison with earlier published results: the physician count that never
counts, first-evidence flags missing (and read as true) in periods without
orders or diagnoses, and patients outside the cohort kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.concepts import ConceptCatalog
from cohortforge.functions.rules import clean_result, parse_event_date, patient_key, period_from_2003
from cohortforge.operators.periods import carry_forward_max, densify

FEATURE_COLUMNS = ("EMPI", "Subject_Id", "period", "HbA1c_max", "HbA1c_mean", "HbA1c_std",
                   "HbA1c_count", "hba1c_flg", "T1DRx_count", "T2DRx_count", "T1DRxDt_min",
                   "T2DRxDt_min", "Rxout", "T1DDx_count", "T2DDx_count", "PhyscnDia_sum",
                   "physcn_flg", "T1DDxDt_min", "T2DDxDt_min", "Dxout")
COHORT_COLUMNS = FEATURE_COLUMNS + ("T2Dcase", "suspicious_unknown", "rT2Dcase")

# HbA1c bands (percent): diabetes at 6.5 or more, prediabetes from 5.7.
HBA1C_DIABETES = 6.5
HBA1C_PREDIABETES = 5.7
# Diagnosis code systems whose T2D entries count as physician diagnoses.
PHYSICIAN_CODE_TYPES = ("LMR", "ONCALL")
# Grid of the carried-forward status.
FIRST_PERIOD, LAST_PERIOD = 1, 10


def diabetes_events(vitals: DataFrame, labs: DataFrame, medications: DataFrame,
                    diagnoses: DataFrame, concepts: ConceptCatalog) -> DataFrame:
    """Long evidence table: (EMPI, kind, date, value, physician).

    Kinds: a1c (value = cleaned result), t1d_rx (without emergency-clinic
    orders and aspartame products), t2d_rx, t1d_dx, t2d_dx (physician = code
    type LMR or ONCALL).  Every feed is scanned once; a row matching two kinds
    yields two events.
    """
    null_d = F.lit(None).cast("double")
    null_b = F.lit(None).cast("boolean")
    a1c_phy = (vitals.where(concepts["hba1c_phy"].filter())
               .select("EMPI", F.lit("a1c").alias("kind"), parse_event_date("Date").alias("date"),
                       clean_result("Result").alias("value"), null_b.alias("physician")))
    a1c_lab = (labs.where(concepts["hba1c_lab"].filter())
               .select("EMPI", F.lit("a1c").alias("kind"),
                       parse_event_date("Seq_Date_Time").alias("date"),
                       clean_result("Result").alias("value"), null_b.alias("physician")))
    t1 = concepts["t1d_rx"]
    t2 = concepts["t2d_rx"]
    excluded = (F.coalesce(F.lower("Clinic") == "emergency", F.lit(False))
                | F.coalesce(F.lower("Medication").contains("aspartame"), F.lit(False)))
    rx_kinds = F.array_compact(F.array(F.when(t1.predicate() & ~excluded, F.lit("t1d_rx")),
                                       F.when(t2.predicate(), F.lit("t2d_rx"))))
    orders = (medications.where(t1.filter() | t2.filter())
              .select("EMPI", F.explode(rx_kinds).alias("kind"),
                      parse_event_date("Medication_Date").alias("date"),
                      null_d.alias("value"), null_b.alias("physician")))
    d1 = concepts["t1d_dx"]
    d2 = concepts["t2d_dx"]
    dx_kinds = F.array_compact(F.array(F.when(d1.predicate(), F.lit("t1d_dx")),
                                       F.when(d2.predicate(), F.lit("t2d_dx"))))
    physician = F.coalesce(F.upper("Code_Type").isin(*PHYSICIAN_CODE_TYPES), F.lit(False))
    dxs = (diagnoses.where(d1.filter() | d2.filter())
           .select("EMPI", F.explode(dx_kinds).alias("kind"),
                   parse_event_date("Date").alias("date"), null_d.alias("value"),
                   physician.alias("physician")))
    return a1c_phy.unionByName(a1c_lab).unionByName(orders).unionByName(dxs)


def cohort_members(subjects: DataFrame) -> DataFrame:
    """One row per cohort patient with the smallest of their subject ids."""
    return subjects.groupBy("EMPI").agg(F.min("Subject_Id").alias("Subject_Id"))


def hba1c_band(max_col) -> F.Column:
    return (F.when(max_col >= HBA1C_DIABETES, 2).when(max_col >= HBA1C_PREDIABETES, 1)
            .when(max_col.isNotNull(), 0).otherwise(-9))


def t2d_period_features(events: DataFrame, cohort: DataFrame | None,
                        as_written: bool = False) -> DataFrame:
    """Per cohort patient and period: HbA1c statistics, counts, first dates, order flags.

    ``cohort`` holds (EMPI, Subject_Id), one row per patient; only its patients
    appear.  Undated events and years before 2003 fall in period 1; counts
    count dated events only.  With ``as_written`` every patient with events
    appears, Subject_Id filled where the cohort has one.
    """
    kind = F.col("kind")
    date = F.col("date")
    dated = date.isNotNull()
    a1c = F.when(kind == "a1c", F.col("value"))

    def n(k):
        return F.count_if((kind == k) & dated)

    def first(k):
        return F.min(F.when(kind == k, date))

    per = (events.withColumn("period", period_from_2003("date"))
           .groupBy("EMPI", "period")
           .agg(F.max(a1c).alias("HbA1c_max"), F.avg(a1c).alias("HbA1c_mean"),
                F.stddev_samp(a1c).alias("HbA1c_std"), F.count(a1c).alias("HbA1c_count"),
                n("t1d_rx").alias("T1DRx_count"), n("t2d_rx").alias("T2DRx_count"),
                n("t1d_dx").alias("T1DDx_count"), n("t2d_dx").alias("T2DDx_count"),
                F.count_if((kind == "t2d_dx") & F.col("physician")).alias("_physician"),
                F.max((kind == "a1c").cast("int")).alias("_a1c_rows"),
                F.max((kind == "t2d_dx").cast("int")).alias("_t2d_dx_rows"),
                F.max(kind.isin("t1d_rx", "t2d_rx").cast("int")).alias("_rx_rows"),
                F.max(kind.isin("t1d_dx", "t2d_dx").cast("int")).alias("_dx_rows"),
                first("t1d_rx").alias("_t1rx"), first("t2d_rx").alias("_t2rx"),
                first("t1d_dx").alias("_t1dx"), first("t2d_dx").alias("_t2dx")))
    if cohort is not None:
        # The original kept patients outside the cohort through an outer merge.
        per = per.join(cohort, "EMPI", "left" if as_written else "inner")
    else:
        per = per.withColumn("Subject_Id", F.lit(None).cast("string"))
    w = Window.partitionBy("EMPI")
    per = per.withColumns({
        "T1DRxDt_min": F.min("_t1rx").over(w), "T2DRxDt_min": F.min("_t2rx").over(w),
        "T1DDxDt_min": F.min("_t1dx").over(w), "T2DDxDt_min": F.min("_t2dx").over(w)})
    rx_out = F.coalesce(F.col("T1DRxDt_min") < F.col("T2DRxDt_min"), F.lit(False))
    dx_out = F.coalesce(F.col("T1DDxDt_min") < F.col("T2DDxDt_min"), F.lit(False))
    if as_written:
        # The original merged HbA1c, order and diagnosis summaries per period, so
        # the count, first dates and flags exist only where the period has such
        # rows (elsewhere missing), and its physician indicator compared a
        # method object, never a string.
        rows = {"HbA1c_count": "_a1c_rows", "T1DRxDt_min": "_rx_rows", "T2DRxDt_min": "_rx_rows",
                "T1DDxDt_min": "_dx_rows", "T2DDxDt_min": "_dx_rows"}
        per = per.withColumns({c: F.when(F.col(r) == 1, F.col(c)) for c, r in rows.items()})
        rx_out = F.when(F.col("_rx_rows") == 1, rx_out)
        dx_out = F.when(F.col("_dx_rows") == 1, dx_out)
        physician_sum = F.when(F.col("_t2d_dx_rows") == 1, F.lit(0).cast("bigint"))
        physician_flag = F.lit(False)
    else:
        physician_sum = F.col("_physician")
        physician_flag = F.col("_physician") >= 2
    return per.select(
        "EMPI", "Subject_Id", F.col("period").cast("int").alias("period"),
        "HbA1c_max", "HbA1c_mean", "HbA1c_std", "HbA1c_count",
        hba1c_band(F.col("HbA1c_max")).cast("int").alias("hba1c_flg"),
        "T1DRx_count", "T2DRx_count", "T1DRxDt_min", "T2DRxDt_min", rx_out.alias("Rxout"),
        "T1DDx_count", "T2DDx_count", physician_sum.alias("PhyscnDia_sum"),
        physician_flag.alias("physcn_flg"), "T1DDxDt_min", "T2DDxDt_min", dx_out.alias("Dxout"))


def case_rules(as_written: bool = False) -> F.Column:
    """T2Dcase by the ordered evidence rules: 2 T2D, 1 prediabetes, 0 unknown.

    Every rule needs Dxout false.  T2D when: a T2D diagnosis with T1D and T2D
    orders and Rxout false; a T2D diagnosis with T1D orders, no T2D orders and
    the physician flag; a T2D diagnosis alone with HbA1c band 2; or no T2D
    diagnosis, T2D orders and band 2.  Prediabetes: no diagnosis or orders and
    band 1.  A missing flag (only ``as_written``) reads as true.
    """
    c = F.col
    dx_out = F.coalesce(c("Dxout"), F.lit(True)) if as_written else c("Dxout")
    rx_out = F.coalesce(c("Rxout"), F.lit(True)) if as_written else c("Rxout")
    t2dx, t1rx, t2rx = c("T2DDx_count"), c("T1DRx_count"), c("T2DRx_count")
    band = c("hba1c_flg")
    t2d = (((t2dx > 0) & (t1rx > 0) & (t2rx > 0) & ~rx_out)
           | ((t2dx > 0) & (t1rx > 0) & (t2rx == 0) & c("physcn_flg"))
           | ((t2dx > 0) & (t1rx == 0) & (t2rx == 0) & (band == 2))
           | ((t2dx == 0) & (t2rx > 0) & (band == 2)))
    pre = (t2dx == 0) & (t1rx == 0) & (t2rx == 0) & (band == 1)
    return (F.when(~dx_out & t2d, F.lit(2.0)).when(~dx_out & pre, F.lit(1.0))
            .otherwise(F.lit(0.0)))


def suspicious_code(case: F.Column, as_written: bool = False) -> F.Column:
    """First reason an unknown (0) period looks suspicious, 1-7, else 8."""
    c = F.col
    dx_out = F.coalesce(c("Dxout"), F.lit(True)) if as_written else c("Dxout")
    rx_out = F.coalesce(c("Rxout"), F.lit(True)) if as_written else c("Rxout")
    unknown = case == 0
    return (F.when(unknown & (c("hba1c_flg") > 0), 1)
            .when(unknown & (c("T1DDx_count") > 0), 2)
            .when(unknown & (c("T2DDx_count") > 0), 3)
            .when(unknown & (c("T1DRx_count") > 0), 4)
            .when(unknown & (c("T2DRx_count") > 0), 5)
            .when(unknown & dx_out, 6)
            .when(unknown & rx_out, 7)
            .otherwise(8))


def classify(features: DataFrame, as_written: bool = False) -> DataFrame:
    """Add T2Dcase (recoded: suspicious unknowns become 1.5) and suspicious_unknown."""
    rule = case_rules(as_written)
    code = suspicious_code(F.col("_rule"), as_written)
    return (features.withColumn("_rule", rule)
            .withColumn("suspicious_unknown", code.cast("int"))
            .withColumn("T2Dcase", F.when((F.col("_rule") == 0) & (F.col("suspicious_unknown") < 8),
                                          F.lit(1.5)).otherwise(F.col("_rule")))
            .drop("_rule"))


def t2d_rule_status(features: DataFrame) -> DataFrame:
    """Rule result before recoding, per patient-period."""
    return features.select("EMPI", "period", case_rules().alias("T2Dcase"))


def t2d_suspicious(features: DataFrame) -> DataFrame:
    """Recoded status and reason code per patient-period."""
    return classify(features).select("EMPI", "period", "T2Dcase", "suspicious_unknown")


def t2d_longitudinal_cohort(features: DataFrame, as_written: bool = False) -> DataFrame:
    """Features, status and reason on a dense period grid with status carried forward.

    Every patient gets periods 1-10; added rows hold only EMPI, period and
    rT2Dcase, the running maximum of T2Dcase (0 < 1 < 1.5 < 2, NULLs
    skipped), NULL before the first status and above period 10.
    """
    classified = classify(features, as_written)
    dense = densify(classified, FIRST_PERIOD, LAST_PERIOD)
    return carry_forward_max(dense, "T2Dcase", "rT2Dcase", FIRST_PERIOD, LAST_PERIOD).select(
        *COHORT_COLUMNS)


def t2d_status_wide(features: DataFrame, periods=range(1, 12)) -> DataFrame:
    """One row per patient: recoded T2Dcase of each period side by side."""
    classified = classify(features)
    return classified.groupBy("EMPI").agg(
        *[F.max(F.when(F.col("period") == p, F.col("T2Dcase"))).alias(f"Period_{p}")
          for p in periods])


def t2d_status_frequencies(cohort_rows: DataFrame) -> DataFrame:
    """Rows per status before (T2Dcase) and after (rT2Dcase) carrying forward."""
    pairs = F.array(F.struct(F.lit("T2Dcase").alias("measure"), F.col("T2Dcase").alias("status")),
                    F.struct(F.lit("rT2Dcase").alias("measure"), F.col("rT2Dcase").alias("status")))
    return (cohort_rows.select(F.explode(pairs).alias("p")).select("p.measure", "p.status")
            .where(F.col("status").isNotNull())
            .groupBy("measure", "status").agg(F.count(F.lit(1)).alias("rows"))
            .orderBy("measure", F.desc("rows"), "status"))


def t2d_period_coverage(cohort_rows: DataFrame) -> DataFrame:
    """Per period, rows with a status before and after carrying forward."""
    return (cohort_rows.groupBy("period")
            .agg(F.count("T2Dcase").alias("T2Dcase_rows"), F.count("rT2Dcase").alias("rT2Dcase_rows")))


def cohort_period_prevalence(cohort_rows: DataFrame) -> DataFrame:
    """Per period 1-10: patients by carried-forward status and T2D prevalence."""
    r = F.col("rT2Dcase")
    return (cohort_rows.where(F.col("period").between(FIRST_PERIOD, LAST_PERIOD))
            .groupBy("period")
            .agg(F.count(F.lit(1)).alias("patients"), F.count_if(r == 2).alias("t2d"),
                 F.count_if(r == 1.5).alias("suspicious"), F.count_if(r == 1).alias("pre"),
                 F.count_if(r == 0).alias("unknown"), F.count_if(r.isNull()).alias("missing"))
            .withColumn("prevalence", F.col("t2d") / F.col("patients")))


def diabetes_first_dates(events: DataFrame) -> DataFrame:
    """Earliest T1D/T2D order and diagnosis dates per patient and which came first."""
    dated = events.where(F.col("date").isNotNull() & (F.col("kind") != "a1c"))

    def first(k):
        return F.min(F.when(F.col("kind") == k, F.col("date")))

    out = dated.groupBy("EMPI").agg(first("t1d_rx").alias("T1DRxDt_min"),
                                    first("t2d_rx").alias("T2DRxDt_min"),
                                    first("t1d_dx").alias("T1DDxDt_min"),
                                    first("t2d_dx").alias("T2DDxDt_min"))
    return out.select(
        "EMPI", "T1DRxDt_min", "T2DRxDt_min",
        F.coalesce(F.col("T1DRxDt_min") < F.col("T2DRxDt_min"), F.lit(False)).alias("Rxout"),
        "T1DDxDt_min", "T2DDxDt_min",
        F.coalesce(F.col("T1DDxDt_min") < F.col("T2DDxDt_min"), F.lit(False)).alias("Dxout"))


def hba1c_readings(vitals: DataFrame, labs: DataFrame, concepts: ConceptCatalog) -> DataFrame:
    """HbA1c results of both sources as one typed series with source labels."""
    def part(df, concept, date_col, units_col, source):
        date = parse_event_date(date_col)
        return df.where(concepts[concept].filter()).select(
            "EMPI", date.alias("Date"), F.year(date).alias("year"), "Result",
            clean_result("Result").alias("value"),
            F.when(F.col(units_col) != "", F.col(units_col)).alias("Units"),
            F.lit(source).alias("DataSource"), "src_file", "src_line")
    return (part(vitals, "hba1c_phy", "Date", "Units", "Phy")
            .unionByName(part(labs, "hba1c_lab", "Seq_Date_Time", "Reference_Units", "Lab")))


def incident_prevalent(cohort_rows: DataFrame, baselines: DataFrame, label: str = "Gluc") -> DataFrame:
    """Incident or prevalent type 2 diabetes relative to each patient's baseline.

    The onset period is the first period with carried-forward status 2; the
    baseline is the patient's ``label`` baseline year (from ``baseline_year``,
    whose ids lost their leading zeros and are padded back to nine digits)
    put in the cohort's periods.  Onset at or before the baseline period is
    prevalent, after it incident; 'no_t2d' without onset, 'no_baseline'
    without a baseline.  One row per patient of the longitudinal cohort.
    """
    onset = cohort_rows.groupBy("EMPI").agg(
        F.min(F.when(F.col("rT2Dcase") == 2, F.col("period"))).alias("onset_period"))
    base = (baselines.where(F.col("label") == label)
            .select(patient_key("EMPI").alias("EMPI"), F.col("Dt_yr").alias("baseline_year")))
    year = F.col("baseline_year")
    base_period = F.when(year < 2003, 1).otherwise(F.floor((year - 1999) / 2)).cast("int")
    joined = onset.join(base, "EMPI", "left").withColumn("baseline_period", base_period)
    status = (F.when(year.isNull(), "no_baseline").when(F.col("onset_period").isNull(), "no_t2d")
              .when(F.col("onset_period") <= F.col("baseline_period"), "prevalent")
              .otherwise("incident"))
    return joined.select("EMPI", year.cast("int").alias("baseline_year"), "baseline_period",
                         F.col("onset_period").cast("int"), status.alias("status"))


def first_t2d_evidence(vitals: DataFrame, labs: DataFrame, medications: DataFrame,
                       diagnoses: DataFrame, concepts: ConceptCatalog,
                       a1c_threshold: float = HBA1C_DIABETES) -> DataFrame:
    """Earliest dated T2D evidence per patient: diagnosis, order or HbA1c >= 6.5.

    On a date shared by several kinds, a diagnosis wins over an order and an
    order over an HbA1c result.
    """
    events = diabetes_events(vitals, labs, medications, diagnoses, concepts)
    rank = (F.when(F.col("kind") == "t2d_dx", 0).when(F.col("kind") == "t2d_rx", 1)
            .when((F.col("kind") == "a1c") & (F.col("value") >= a1c_threshold), 2))
    evidence = events.where(F.col("date").isNotNull()).withColumn("rank", rank) \
        .where(F.col("rank").isNotNull())
    first = evidence.groupBy("EMPI").agg(F.min(F.struct("date", "rank")).alias("_f"),
                                         F.count(F.lit(1)).alias("evidence_rows"))
    kinds = F.array(F.lit("dx"), F.lit("rx"), F.lit("a1c"))
    return first.select("EMPI", F.col("_f.date").alias("first_date"),
                        F.element_at(kinds, F.col("_f.rank") + 1).alias("first_kind"),
                        "evidence_rows")


def case_before_baseline(cohort: DataFrame, first_evidence: DataFrame, baselines: DataFrame,
                         label: str = "Gluc") -> DataFrame:
    """Cohort patients whose earliest T2D evidence falls in a year before their baseline year."""
    base = (baselines.where(F.col("label") == label)
            .select(patient_key("EMPI").alias("EMPI"), F.col("Dt_yr").alias("baseline_year")))
    return (first_evidence.join(cohort.select("EMPI").distinct(), "EMPI", "left_semi")
            .join(base, "EMPI", "inner")
            .where(F.year("first_date") < F.col("baseline_year"))
            .select("EMPI", "first_date", "first_kind", F.col("baseline_year").cast("int")))


def cohort_attrition(subjects: DataFrame, events: DataFrame, visited: DataFrame,
                     baselines: DataFrame, cohort_rows: DataFrame,
                     label: str = "Gluc") -> DataFrame:
    """Distinct roster patients left after each cohort-building step, in order.

    Steps: on the roster; with any diabetes evidence event; with a
    listed-clinic visit; with a baseline year of ``label``; with T2D
    (carried-forward status 2) in some period.  Each step keeps the patients
    of the previous one.  Every input is reduced to (patient, step) marks,
    combined in one grouped aggregation and counted in one pass.
    """
    steps = ("roster", "any_event", "listed_visit", "baseline", "t2d")
    marks = [subjects.select("EMPI", F.lit(0).alias("s")),
             events.select("EMPI", F.lit(1).alias("s")),
             visited.select("EMPI", F.lit(2).alias("s")),
             baselines.where(F.col("label") == label)
             .select(patient_key("EMPI").alias("EMPI"), F.lit(3).alias("s")),
             cohort_rows.where(F.col("rT2Dcase") == 2).select("EMPI", F.lit(4).alias("s"))]
    union = marks[0]
    for m in marks[1:]:
        union = union.unionByName(m)
    per = union.groupBy("EMPI").agg(*[F.max(F.col("s") == i).alias(f"m{i}") for i in range(len(steps))])
    kept = []
    cond = F.lit(True)
    for i in range(len(steps)):
        cond = cond & F.col(f"m{i}")
        kept.append(F.count_if(cond).alias(f"k{i}"))
    counts = per.agg(*kept)
    rows = F.array(*[F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("name"),
                              F.col(f"k{i}").alias("patients")) for i, name in enumerate(steps)])
    return counts.select(F.explode(rows).alias("r")).select("r.step", "r.name", "r.patients")


def review_sample(cohort_rows: DataFrame, chart_reviews: DataFrame, m: int = 25,
                  seed: int = 20240101) -> DataFrame:
    """A reproducible stratified sample of unreviewed patients for chart review.

    Stratum: the patient's largest rT2Dcase ('0', '1', '1.5', '2') or 'none'.
    Each patient gets a seeded hash as a random key and the ``m`` smallest
    keys of a stratum are drawn: every candidate is equally likely and the
    same seed and input give the same rows.  Spark applies the top-``m`` limit
    per partition before the shuffle, so a huge stratum never lands whole in
    one task.
    """
    best = cohort_rows.groupBy("EMPI").agg(F.max("rT2Dcase").alias("best"))
    candidates = best.join(chart_reviews.select("EMPI"), "EMPI", "left_anti")
    b = F.col("best")
    stratum = (F.when(b.isNull(), "none").when(b == 0, "0").when(b == 1, "1")
               .when(b == 1.5, "1.5").when(b == 2, "2").otherwise(b.cast("string")))
    key = F.xxhash64(F.col("EMPI"), F.lit(seed))
    w = Window.partitionBy("stratum").orderBy("_key", "EMPI")
    return (candidates.select("EMPI", stratum.alias("stratum"), key.alias("_key"))
            .withColumn("draw", F.row_number().over(w))
            .where(F.col("draw") <= m)
            .select("EMPI", "stratum", F.col("draw").cast("int").alias("draw")))


def rule_validation_metrics(cohort_rows: DataFrame, chart_reviews: DataFrame,
                            subjects: DataFrame) -> DataFrame:
    """Confusion counts, PPV, sensitivity and specificity of rT2Dcase = 2 against review."""
    reviewed = (chart_reviews.join(subjects.select("EMPI"), "EMPI", "left_semi")
                .where(F.col("Diabetes_Status") != "Unable to determine")
                .select("EMPI", (F.col("Diabetes_Status") == "Type 2 diabetes").alias("label")))
    rule = cohort_rows.groupBy("EMPI").agg(F.max(F.col("rT2Dcase") == 2).alias("rule"))
    scored = reviewed.join(rule, "EMPI", "left").withColumn("rule", F.coalesce("rule", F.lit(False)))
    lab, rul = F.col("label"), F.col("rule")
    m = scored.agg(F.count(F.lit(1)).alias("reviewed"), F.count_if(lab & rul).alias("tp"),
                   F.count_if(~lab & rul).alias("fp"), F.count_if(lab & ~rul).alias("fn"),
                   F.count_if(~lab & ~rul).alias("tn"))

    def ratio(a, b):
        return F.when(b > 0, a / b)

    c = F.col
    return m.select("reviewed", "tp", "fp", "fn", "tn",
                    ratio(c("tp"), c("tp") + c("fp")).alias("ppv"),
                    ratio(c("tp"), c("tp") + c("fn")).alias("sensitivity"),
                    ratio(c("tn"), c("tn") + c("fp")).alias("specificity"))


# ---------------------------------------------------------------- expected results in DuckDB SQL
# Independent statements of what the jobs above return, over views named after
# the tables; the test suite compares them with the Spark results.

_EVENTS_CTE = f"""
ev AS (
  SELECT EMPI, 'a1c' AS kind, {_d.date('Date')} AS d, {_d.clean('Result')} AS v, NULL::BOOLEAN AS phys
  FROM vitals WHERE {_d.exact('Concept_Name', 'hba1c_phy')}
  UNION ALL
  SELECT EMPI, 'a1c', {_d.date('Seq_Date_Time')}, {_d.clean('Result')}, NULL
  FROM labs WHERE {_d.exact('Group_Id', 'hba1c_lab')}
  UNION ALL
  SELECT EMPI, 't1d_rx', {_d.date('Medication_Date')}, NULL, NULL FROM medications
  WHERE {_d.pattern('Medication', 't1d_rx')} AND NOT coalesce(lower(Clinic) = 'emergency', false)
    AND NOT coalesce(contains(lower(Medication), 'aspartame'), false)
  UNION ALL
  SELECT EMPI, 't2d_rx', {_d.date('Medication_Date')}, NULL, NULL FROM medications
  WHERE {_d.pattern('Medication', 't2d_rx')}
  UNION ALL
  SELECT EMPI, 't1d_dx', {_d.date('Date')}, NULL, NULL FROM diagnoses
  WHERE {_d.pattern('Diagnosis_Name', 't1d_dx')}
  UNION ALL
  SELECT EMPI, 't2d_dx', {_d.date('Date')}, NULL, coalesce(upper(Code_Type) IN ('LMR', 'ONCALL'), false)
  FROM diagnoses WHERE {_d.pattern('Diagnosis_Name', 't2d_dx')}
)"""

_FEATURES_CTE = f"""
coh AS (SELECT EMPI, min(Subject_Id) AS Subject_Id FROM subjects GROUP BY EMPI),
per AS (
  SELECT EMPI, {_d.period_2003('d')} AS period,
    max(v) FILTER (WHERE kind = 'a1c') AS HbA1c_max, avg(v) FILTER (WHERE kind = 'a1c') AS HbA1c_mean,
    stddev_samp(v) FILTER (WHERE kind = 'a1c') AS HbA1c_std,
    count(v) FILTER (WHERE kind = 'a1c') AS HbA1c_count,
    count(*) FILTER (WHERE kind = 't1d_rx' AND d IS NOT NULL) AS T1DRx_count,
    count(*) FILTER (WHERE kind = 't2d_rx' AND d IS NOT NULL) AS T2DRx_count,
    count(*) FILTER (WHERE kind = 't1d_dx' AND d IS NOT NULL) AS T1DDx_count,
    count(*) FILTER (WHERE kind = 't2d_dx' AND d IS NOT NULL) AS T2DDx_count,
    count(*) FILTER (WHERE kind = 't2d_dx' AND phys) AS PhyscnDia_sum
  FROM ev GROUP BY ALL),
firsts AS (
  SELECT EMPI, min(d) FILTER (WHERE kind = 't1d_rx') AS T1DRxDt_min,
    min(d) FILTER (WHERE kind = 't2d_rx') AS T2DRxDt_min,
    min(d) FILTER (WHERE kind = 't1d_dx') AS T1DDxDt_min,
    min(d) FILTER (WHERE kind = 't2d_dx') AS T2DDxDt_min
  FROM ev GROUP BY EMPI),
feat AS (
  SELECT per.EMPI, coh.Subject_Id, CAST(per.period AS INTEGER) AS period, HbA1c_max, HbA1c_mean,
    HbA1c_std, HbA1c_count,
    CAST(CASE WHEN HbA1c_max >= 6.5 THEN 2 WHEN HbA1c_max >= 5.7 THEN 1
              WHEN HbA1c_max IS NOT NULL THEN 0 ELSE -9 END AS INTEGER) AS hba1c_flg,
    T1DRx_count, T2DRx_count, T1DRxDt_min, T2DRxDt_min,
    coalesce(T1DRxDt_min < T2DRxDt_min, false) AS Rxout,
    T1DDx_count, T2DDx_count, PhyscnDia_sum, PhyscnDia_sum >= 2 AS physcn_flg,
    T1DDxDt_min, T2DDxDt_min, coalesce(T1DDxDt_min < T2DDxDt_min, false) AS Dxout
  FROM per JOIN coh ON per.EMPI = coh.EMPI JOIN firsts ON per.EMPI = firsts.EMPI)"""

T2D_PERIOD_FEATURES_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}
SELECT * FROM feat
"""

_CLASSIFIED_CTE = """
rules AS (
  SELECT *, CASE
    WHEN NOT Dxout AND ((T2DDx_count > 0 AND T1DRx_count > 0 AND T2DRx_count > 0 AND NOT Rxout)
      OR (T2DDx_count > 0 AND T1DRx_count > 0 AND T2DRx_count = 0 AND physcn_flg)
      OR (T2DDx_count > 0 AND T1DRx_count = 0 AND T2DRx_count = 0 AND hba1c_flg = 2)
      OR (T2DDx_count = 0 AND T2DRx_count > 0 AND hba1c_flg = 2)) THEN 2.0
    WHEN NOT Dxout AND T2DDx_count = 0 AND T1DRx_count = 0 AND T2DRx_count = 0 AND hba1c_flg = 1
      THEN 1.0
    ELSE 0.0 END AS rule FROM feat),
coded AS (
  SELECT *, CAST(CASE WHEN rule <> 0 THEN 8 WHEN hba1c_flg > 0 THEN 1 WHEN T1DDx_count > 0 THEN 2
    WHEN T2DDx_count > 0 THEN 3 WHEN T1DRx_count > 0 THEN 4 WHEN T2DRx_count > 0 THEN 5
    WHEN Dxout THEN 6 WHEN Rxout THEN 7 ELSE 8 END AS INTEGER) AS suspicious_unknown FROM rules),
cls AS (
  SELECT * EXCLUDE (rule, suspicious_unknown),
    CAST(CASE WHEN rule = 0 AND suspicious_unknown < 8 THEN 1.5 ELSE rule END AS DOUBLE) AS T2Dcase,
    suspicious_unknown FROM coded)"""

T2D_CASE_RULES_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}
SELECT EMPI, period, CAST(rule AS DOUBLE) AS T2Dcase FROM rules
"""

T2D_SUSPICIOUS_UNKNOWN_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}
SELECT EMPI, period, T2Dcase, suspicious_unknown FROM cls
"""

_COHORT_CTE = """
grid AS (SELECT EMPI, CAST(unnest(range(1, 11)) AS INTEGER) AS period FROM (SELECT DISTINCT EMPI FROM cls)),
dense AS (SELECT * FROM cls FULL JOIN grid USING (EMPI, period)),
cohort AS (
  SELECT EMPI, Subject_Id, period, HbA1c_max, HbA1c_mean, HbA1c_std, HbA1c_count, hba1c_flg,
    T1DRx_count, T2DRx_count, T1DRxDt_min, T2DRxDt_min, Rxout, T1DDx_count, T2DDx_count,
    PhyscnDia_sum, physcn_flg, T1DDxDt_min, T2DDxDt_min, Dxout, T2Dcase, suspicious_unknown,
    CASE WHEN period BETWEEN 1 AND 10 THEN
      max(CASE WHEN period BETWEEN 1 AND 10 THEN T2Dcase END) OVER (PARTITION BY EMPI ORDER BY period
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) END AS rT2Dcase
  FROM dense)"""

T2D_LONGITUDINAL_COHORT_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE}
SELECT * FROM cohort
"""

T2D_STATUS_WIDE_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}
SELECT EMPI, {", ".join(f"max(T2Dcase) FILTER (WHERE period = {p}) AS Period_{p}" for p in range(1, 12))}
FROM cls GROUP BY EMPI
"""

T2D_PERIOD_COVERAGE_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE}
SELECT period, count(T2Dcase) AS T2Dcase_rows, count(rT2Dcase) AS rT2Dcase_rows
FROM cohort GROUP BY period
"""

T2D_STATUS_FREQUENCIES_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE}
SELECT * FROM (
  SELECT 'T2Dcase' AS measure, T2Dcase AS status, count(*) AS rows FROM cohort
  WHERE T2Dcase IS NOT NULL GROUP BY T2Dcase
  UNION ALL
  SELECT 'rT2Dcase', rT2Dcase, count(*) FROM cohort WHERE rT2Dcase IS NOT NULL GROUP BY rT2Dcase)
ORDER BY measure, rows DESC, status
"""

COHORT_PERIOD_PREVALENCE_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE}
SELECT period, count(DISTINCT EMPI) AS patients,
  count(*) FILTER (WHERE rT2Dcase = 2) AS t2d, count(*) FILTER (WHERE rT2Dcase = 1.5) AS suspicious,
  count(*) FILTER (WHERE rT2Dcase = 1) AS pre, count(*) FILTER (WHERE rT2Dcase = 0) AS unknown,
  count(*) FILTER (WHERE rT2Dcase IS NULL) AS missing,
  count(*) FILTER (WHERE rT2Dcase = 2) / count(DISTINCT EMPI) AS prevalence
FROM cohort WHERE period BETWEEN 1 AND 10 GROUP BY period
"""

VISIT_COHORT_T2D_SQL = (T2D_LONGITUDINAL_COHORT_SQL
                        .replace("coh AS (SELECT EMPI, min(Subject_Id) AS Subject_Id FROM subjects GROUP BY EMPI)",
                                 "coh AS (SELECT EMPI, min(Subject_Id) AS Subject_Id FROM subjects "
                                 "WHERE EMPI IN (SELECT EMPI FROM encounters WHERE "
                                 + _d.exact("Clinic_Name", "listed_clinics") + ") GROUP BY EMPI)"))

DIABETES_FIRST_DATES_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE},
f AS (SELECT EMPI, min(d) FILTER (WHERE kind = 't1d_rx') AS T1DRxDt_min,
        min(d) FILTER (WHERE kind = 't2d_rx') AS T2DRxDt_min,
        min(d) FILTER (WHERE kind = 't1d_dx') AS T1DDxDt_min,
        min(d) FILTER (WHERE kind = 't2d_dx') AS T2DDxDt_min
      FROM ev WHERE d IS NOT NULL AND kind <> 'a1c' GROUP BY EMPI)
SELECT EMPI, T1DRxDt_min, T2DRxDt_min, coalesce(T1DRxDt_min < T2DRxDt_min, false) AS Rxout,
  T1DDxDt_min, T2DDxDt_min, coalesce(T1DDxDt_min < T2DDxDt_min, false) AS Dxout FROM f
"""

HBA1C_READINGS_SQL = f"""
WITH {_d.TERMS_CTE}
SELECT EMPI, {_d.date('Date')} AS Date, CAST(year({_d.date('Date')}) AS INTEGER) AS year, Result,
  {_d.clean('Result')} AS value, {_d.blank('Units')} AS Units, 'Phy' AS DataSource, src_file, src_line
FROM vitals WHERE {_d.exact('Concept_Name', 'hba1c_phy')}
UNION ALL
SELECT EMPI, {_d.date('Seq_Date_Time')}, CAST(year({_d.date('Seq_Date_Time')}) AS INTEGER), Result,
  {_d.clean('Result')}, {_d.blank('Reference_Units')}, 'Lab', src_file, src_line
FROM labs WHERE {_d.exact('Group_Id', 'hba1c_lab')}
"""

RULE_VALIDATION_METRICS_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE},
rv AS (SELECT EMPI, Diabetes_Status = 'Type 2 diabetes' AS label FROM chart_reviews
       WHERE EMPI IN (SELECT EMPI FROM subjects) AND Diabetes_Status <> 'Unable to determine'),
rp AS (SELECT EMPI, bool_or(rT2Dcase = 2) AS rule FROM cohort GROUP BY EMPI),
s AS (SELECT rv.label, coalesce(rp.rule, false) AS rule FROM rv LEFT JOIN rp ON rv.EMPI = rp.EMPI),
m AS (SELECT count(*) AS reviewed, count(*) FILTER (WHERE label AND rule) AS tp,
        count(*) FILTER (WHERE NOT label AND rule) AS fp, count(*) FILTER (WHERE label AND NOT rule) AS fn,
        count(*) FILTER (WHERE NOT label AND NOT rule) AS tn FROM s)
SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS ppv,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS sensitivity,
  CASE WHEN tn + fp > 0 THEN tn / (tn + fp) END AS specificity FROM m
"""

INCIDENT_PREVALENT_T2D_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE},
onset AS (SELECT EMPI, min(period) FILTER (WHERE rT2Dcase = 2) AS onset_period FROM cohort GROUP BY EMPI),
v AS (SELECT lpad(CAST(EMPI AS VARCHAR), 9, '0') AS EMPI, Dt_yr, Dt_diff FROM variable_values
      WHERE split_part(regexp_replace(path, '^.*/', ''), '_', 1) = 'Gluc' AND Dt_yr >= 2000
        AND ResultVal IS NOT NULL AND Dt_diff IS NOT NULL),
m AS (SELECT EMPI, min(abs(Dt_diff)) AS md FROM v GROUP BY EMPI),
b AS (SELECT v.EMPI, min(v.Dt_yr) AS baseline_year FROM v JOIN m ON v.EMPI = m.EMPI
      WHERE abs(v.Dt_diff) = m.md GROUP BY v.EMPI)
SELECT onset.EMPI, CAST(b.baseline_year AS INTEGER) AS baseline_year,
  CAST(CASE WHEN b.baseline_year < 2003 THEN 1 ELSE floor((b.baseline_year - 1999) / 2) END AS INTEGER)
    AS baseline_period,
  CAST(onset_period AS INTEGER) AS onset_period,
  CASE WHEN b.baseline_year IS NULL THEN 'no_baseline' WHEN onset_period IS NULL THEN 'no_t2d'
       WHEN onset_period <= CASE WHEN b.baseline_year < 2003 THEN 1
                                 ELSE floor((b.baseline_year - 1999) / 2) END THEN 'prevalent'
       ELSE 'incident' END AS status
FROM onset LEFT JOIN b ON onset.EMPI = b.EMPI
"""

_GLUC_BASELINE_CTE = """
v AS (SELECT lpad(CAST(EMPI AS VARCHAR), 9, '0') AS EMPI, Dt_yr, Dt_diff FROM variable_values
      WHERE split_part(regexp_replace(path, '^.*/', ''), '_', 1) = 'Gluc' AND Dt_yr >= 2000
        AND ResultVal IS NOT NULL AND Dt_diff IS NOT NULL),
m AS (SELECT EMPI, min(abs(Dt_diff)) AS md FROM v GROUP BY EMPI),
b AS (SELECT v.EMPI, min(v.Dt_yr) AS baseline_year FROM v JOIN m ON v.EMPI = m.EMPI
      WHERE abs(v.Dt_diff) = m.md GROUP BY v.EMPI)"""

CASE_BEFORE_BASELINE_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_GLUC_BASELINE_CTE},
e AS (SELECT EMPI, d, CASE WHEN kind = 't2d_dx' THEN 0 WHEN kind = 't2d_rx' THEN 1
                          WHEN kind = 'a1c' AND v >= 6.5 THEN 2 END AS r FROM ev WHERE d IS NOT NULL),
e2 AS (SELECT * FROM e WHERE r IS NOT NULL),
f AS (SELECT EMPI, min(d) AS first_date FROM e2 GROUP BY EMPI),
fk AS (SELECT f.EMPI, f.first_date, min(e2.r) AS r FROM f JOIN e2 ON f.EMPI = e2.EMPI AND e2.d = f.first_date
       GROUP BY f.EMPI, f.first_date)
SELECT fk.EMPI, fk.first_date, CASE fk.r WHEN 0 THEN 'dx' WHEN 1 THEN 'rx' ELSE 'a1c' END AS first_kind,
  CAST(b.baseline_year AS INTEGER) AS baseline_year
FROM fk JOIN b ON fk.EMPI = b.EMPI
WHERE fk.EMPI IN (SELECT EMPI FROM subjects) AND year(fk.first_date) < b.baseline_year
"""

COHORT_ATTRITION_SQL = f"""
WITH {_d.TERMS_CTE}, {_EVENTS_CTE}, {_FEATURES_CTE}, {_CLASSIFIED_CTE}, {_COHORT_CTE}, {_GLUC_BASELINE_CTE},
r AS (SELECT DISTINCT EMPI FROM subjects),
s2 AS (SELECT EMPI FROM r WHERE EMPI IN (SELECT EMPI FROM ev)),
s3 AS (SELECT EMPI FROM s2 WHERE EMPI IN (SELECT EMPI FROM encounters WHERE {_d.exact('Clinic_Name', 'listed_clinics')})),
s4 AS (SELECT EMPI FROM s3 WHERE EMPI IN (SELECT EMPI FROM b)),
s5 AS (SELECT EMPI FROM s4 WHERE EMPI IN (SELECT EMPI FROM cohort WHERE rT2Dcase = 2))
SELECT 1 AS step, 'roster' AS name, count(*) AS patients FROM r
UNION ALL SELECT 2, 'any_event', count(*) FROM s2
UNION ALL SELECT 3, 'listed_visit', count(*) FROM s3
UNION ALL SELECT 4, 'baseline', count(*) FROM s4
UNION ALL SELECT 5, 't2d', count(*) FROM s5
"""
