"""Statistical models over patient trajectories and evidence.

* ``bmi_trajectory_groups``: k-means (k = 3) of recent BMI period means with
  Spark ML, best of several seeded k-means|| starts, then Lloyd steps until the
  assignment is a fixed point (each centre the mean of its members, each
  patient at its nearest centre).
* ``t2d_status_classifier``: logistic regression of chart-reviewed T2D status
  on pooled per-patient evidence; reviewed patients are scored out of fold, all
  others by the model fitted on every label, which is saved for reuse.
* ``trajectory_latent_classes``: a group-based trajectory model, a finite
  mixture of quadratic curves over the two-year periods fitted by EM.  Each
  patient is reduced once to the sufficient statistics of a least-squares fit
  (13 numbers), so every EM iteration is one pass over one row per patient
  and only the K class curves travel to the driver.

Only model parameters (a few dozen numbers) are brought to the driver.
"""

from __future__ import annotations

import math

from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KMEANS_SEEDS = tuple(range(1, 11))
# Independent fits (seeds, folds, measures) run as concurrent Spark jobs.
PARALLEL_FITS = 6


def _parallel(fn, items):
    """Run independent fits as concurrent Spark jobs from a small thread pool."""
    items = list(items)
    if len(items) <= 1:
        return [fn(x) for x in items]
    session = SparkSession.getActiveSession()
    target = inheritable_thread_target(session)(fn) if session is not None else fn
    with ThreadPool(min(PARALLEL_FITS, len(items))) as pool:
        return pool.map(target, items)


# Patients per partition of the per-patient statistics the EM passes over.
PATIENTS_PER_PARTITION = 100_000


def _sized(stats: DataFrame) -> DataFrame:
    """Persist per-patient statistics in partitions sized to the patient count.

    Every EM iteration is a pass over this table, so a few well-filled
    partitions beat many small tasks; a million patients still spread over ten.
    """
    patients = stats.count()
    parts = max(1, -(-patients // PATIENTS_PER_PARTITION))
    return stats.repartition(parts).persist()


# ---------------------------------------------------------------- k-means of BMI trajectories


def _nearest(centres: list[tuple[float, float]], x: str, y: str):
    dist = [(F.col(x) - cx) * (F.col(x) - cx) + (F.col(y) - cy) * (F.col(y) - cy)
            for cx, cy in centres]
    best = F.least(*dist) if len(dist) > 1 else dist[0]
    grp = F.lit(None).cast("int")
    for j in reversed(range(len(dist))):
        grp = F.when(dist[j] == best, F.lit(j)).otherwise(grp)
    return grp


def kmeans_groups(points: DataFrame, x: str, y: str, k: int = 3, seeds=KMEANS_SEEDS) -> DataFrame:
    """Cluster (x, y) points into ``k`` groups; returns points with grp and its centre."""
    n_distinct = points.select(x, y).distinct().limit(k).count()
    k = min(k, n_distinct)
    if k == 0:
        return points.select("*", F.lit(None).cast("int").alias("grp"),
                             F.lit(None).cast("double").alias("c_x"),
                             F.lit(None).cast("double").alias("c_y"))
    # Iterative fits reread their input many times: keep the (small, one row per
    # patient) points in memory; a lost block is recomputed from its lineage.
    points = _sized(points)
    vec = VectorAssembler(inputCols=[x, y], outputCol="_features").transform(points).persist()

    def fit(seed):
        model = KMeans(k=k, seed=seed, maxIter=40, tol=0.0, initMode="k-means||",
                       featuresCol="_features").fit(vec)
        return model.summary.trainingCost, [tuple(float(v) for v in c) for c in model.clusterCenters()]
    centres = min(_parallel(fit, seeds), key=lambda r: r[0])[1]
    # Lloyd steps until no patient changes group: centres become exact member means.
    while True:
        assigned = points.withColumn("grp", _nearest(centres, x, y))
        means = {r["grp"]: (r["mx"], r["my"]) for r in assigned.groupBy("grp")
                 .agg(F.avg(x).alias("mx"), F.avg(y).alias("my")).collect()}
        new = [means.get(j, centres[j]) for j in range(k)]
        moved = points.where(_nearest(new, x, y) != _nearest(centres, x, y)).limit(1).count()
        centres = new
        if not moved:
            break
    out = points.withColumn("grp", _nearest(centres, x, y))
    cx = F.element_at(F.array(*[F.lit(c[0]) for c in centres]), F.col("grp") + 1)
    cy = F.element_at(F.array(*[F.lit(c[1]) for c in centres]), F.col("grp") + 1)
    return out.withColumn("c_x", cx).withColumn("c_y", cy)


def bmi_trajectory_groups(trajectory: DataFrame, k: int = 3) -> DataFrame:
    """Three groups of patients by (Period_9_Mean, Period_10_Mean) BMI."""
    pts = trajectory.where(F.col("Period_9_Mean").isNotNull() & F.col("Period_10_Mean").isNotNull()) \
        .select("EMPI", "Period_9_Mean", "Period_10_Mean")
    out = kmeans_groups(pts, "Period_9_Mean", "Period_10_Mean", k)
    return out.select("EMPI", F.col("grp").cast("int"), F.col("c_x").alias("c9"),
                      F.col("c_y").alias("c10"))


# ---------------------------------------------------------------- T2D status classifier

CLASSIFIER_FEATURES = ("a1c_max", "has_a1c", "a1c_count", "t1d_rx", "t2d_rx", "t1d_dx", "t2d_dx",
                       "physician_dx", "rx_out", "dx_out", "status", "has_status")
POSITIVE_STATUS = "Type 2 diabetes"
UNUSABLE_STATUS = "Unable to determine"
FOLDS = 5


def pooled_evidence(cohort_rows: DataFrame) -> DataFrame:
    """One row per patient of the longitudinal cohort with its evidence pooled over periods."""
    def log_sum(c):
        return F.log1p(F.coalesce(F.sum(c), F.lit(0)).cast("double"))
    p = cohort_rows.groupBy("EMPI").agg(
        F.max("HbA1c_max").alias("_a1c"), log_sum("HbA1c_count").alias("a1c_count"),
        log_sum("T1DRx_count").alias("t1d_rx"), log_sum("T2DRx_count").alias("t2d_rx"),
        log_sum("T1DDx_count").alias("t1d_dx"), log_sum("T2DDx_count").alias("t2d_dx"),
        log_sum("PhyscnDia_sum").alias("physician_dx"),
        F.max(F.col("Rxout").cast("double")).alias("_rx_out"),
        F.max(F.col("Dxout").cast("double")).alias("_dx_out"),
        F.max("rT2Dcase").alias("_status"))
    return p.select(
        "EMPI", F.coalesce("_a1c", F.lit(0.0)).alias("a1c_max"),
        F.col("_a1c").isNotNull().cast("double").alias("has_a1c"),
        "a1c_count", "t1d_rx", "t2d_rx", "t1d_dx", "t2d_dx", "physician_dx",
        F.coalesce("_rx_out", F.lit(0.0)).alias("rx_out"),
        F.coalesce("_dx_out", F.lit(0.0)).alias("dx_out"),
        F.coalesce("_status", F.lit(-1.0)).alias("status"),
        F.col("_status").isNotNull().cast("double").alias("has_status"),
        F.col("_a1c").alias("hba1c_max_raw"))


def t2d_status_classifier(cohort_rows: DataFrame, chart_reviews: DataFrame,
                          model_path: str | None = None, reg: float = 0.05) -> DataFrame:
    """Probability of chart-reviewed T2D for every cohort patient.

    Reviewed patients with a usable label are scored by a model fitted on the
    other folds (folds by patient hash), so no score comes from a model that
    saw its label; everyone else by the model fitted on all labels, which is
    written to ``model_path`` when given.  Where all labels agree the same holds;
    without any label every score is 0 and no model is written.
    """
    features = pooled_evidence(cohort_rows)
    labels = (chart_reviews.where(F.col("Diabetes_Status") != UNUSABLE_STATUS)
              .select("EMPI", (F.col("Diabetes_Status") == POSITIVE_STATUS).cast("double")
                      .alias("label")))
    data = (features.join(labels, "EMPI", "left")
            .withColumn("fold", F.pmod(F.xxhash64("EMPI"), F.lit(FOLDS)).cast("int")))
    data = VectorAssembler(inputCols=list(CLASSIFIER_FEATURES), outputCol="features") \
        .transform(_sized(data))
    labelled = data.where(F.col("label").isNotNull()).persist()
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                            elasticNetParam=0.0, standardization=True, maxIter=100)

    def p_of(df):
        return df.select("EMPI", vector_to_array("probability")[1].alias("p_t2d"))

    def fit(fold):
        if fold is None:
            rest = data.where(F.col("label").isNull())
            if labelled.isEmpty():
                return rest.select("EMPI", F.lit(0.0).alias("p_t2d"))
            full = lr.fit(labelled)
            if model_path:
                full.write().overwrite().save(model_path)
            return p_of(full.transform(rest))
        train = labelled.where(F.col("fold") != fold)
        test = labelled.where(F.col("fold") == fold)
        if train.select("label").distinct().count() < 2:
            # The other folds agree on one label, or have none: their share of positives is the score.
            share = train.agg(F.avg("label")).first()[0] or 0.0
            return test.select("EMPI", F.lit(float(share)).alias("p_t2d"))
        return p_of(lr.fit(train).transform(test))
    parts = _parallel(fit, [None, *range(FOLDS)])
    scored = parts[0]
    for part in parts[1:]:
        scored = scored.unionByName(part)
    return scored.select("EMPI", F.col("p_t2d").cast("double"),
                         (F.col("p_t2d") >= 0.5).alias("predicted"))


# ---------------------------------------------------------------- group-based trajectory model

GBTM_CLASSES = 3
# Class counts compared by BIC when the number of classes is not given.
GBTM_CANDIDATES = (2, 3, 4)
GBTM_TOLERANCE = 1e-5
_MIN_VARIANCE = 1e-6


def _design(t):
    return [F.lit(1.0), t, t * t]


def trajectory_statistics(points: DataFrame) -> DataFrame:
    """Per patient, least-squares sufficient statistics of y on (1, t, t^2).

    ``points`` holds (EMPI, t, y).  Returns n, S[i][j] = sum x_i x_j,
    b[i] = sum x_i y and yy = sum y^2: everything the EM needs from a patient.
    """
    t = F.col("t").cast("double")
    x = _design(t)
    y = F.col("y")
    aggs = [F.count(F.lit(1)).cast("double").alias("n"), F.sum(y * y).alias("yy")]
    for i in range(3):
        aggs.append(F.sum(x[i] * y).alias(f"b{i}"))
        for j in range(i, 3):
            aggs.append(F.sum(x[i] * x[j]).alias(f"s{i}{j}"))
    return points.where(F.col("y").isNotNull() & F.col("t").isNotNull()) \
        .groupBy("EMPI").agg(*aggs)


def _num(x: float) -> str:
    return repr(float(x))


def _sse_sql(beta) -> str:
    """SQL: a patient's sum of squared residuals under curve ``beta``, from its statistics."""
    quad = " + ".join(f"{_num(beta[i] * beta[j])} * s{min(i, j)}{max(i, j)}"
                      for i in range(3) for j in range(3))
    lin = " + ".join(f"{_num(beta[i])} * b{i}" for i in range(3))
    return f"(yy - 2 * ({lin}) + {quad})"


def _posteriors(stats: DataFrame, params):
    """Per-patient class log-likelihoods and posterior weights w0..w(k-1).

    The expressions are written as SQL text so each iteration costs a few
    calls to the JVM, whatever the number of classes.
    """
    ll = [f"({_num(math.log(max(w, 1e-300)))} - 0.5 * n * {_num(math.log(2 * math.pi * v))}"
          f" - {_sse_sql(b)} / {_num(2 * v)})" for b, v, w in params]
    k = len(ll)
    step1 = stats.selectExpr("*", *[f"{e} AS _l{j}" for j, e in enumerate(ll)])
    top = f"greatest({', '.join(f'_l{j}' for j in range(k))})" if k > 1 else "_l0"
    step2 = step1.selectExpr("*", f"{top} AS _top")
    total = " + ".join(f"exp(_l{j} - _top)" for j in range(k))
    step3 = step2.selectExpr("*", f"({total}) AS _tot")
    return step3.selectExpr("*", "_top + ln(_tot) AS _ll",
                            *[f"exp(_l{j} - _top) / _tot AS w{j}" for j in range(k)])


def _m_step(post: DataFrame, k: int):
    aggs = ["sum(_ll) AS ll"]
    for j in range(k):
        aggs += [f"sum(w{j}) AS p{j}", f"sum(w{j} * n) AS n{j}", f"sum(w{j} * yy) AS yy{j}"]
        for i in range(3):
            aggs.append(f"sum(w{j} * b{i}) AS b{i}_{j}")
            for m in range(i, 3):
                aggs.append(f"sum(w{j} * s{i}{m}) AS s{i}{m}_{j}")
    r = post.selectExpr(*aggs).first()
    patients = sum(r[f"p{j}"] for j in range(k))
    params = []
    for j in range(k):
        s = np.zeros((3, 3))
        for i in range(3):
            for m in range(i, 3):
                s[i, m] = s[m, i] = r[f"s{i}{m}_{j}"]
        b = np.array([r[f"b{i}_{j}"] for i in range(3)])
        beta = np.linalg.lstsq(s + 1e-9 * np.eye(3), b, rcond=None)[0]
        sse = r[f"yy{j}"] - 2 * beta @ b + beta @ s @ beta
        var = max(sse / max(r[f"n{j}"], 1e-12), _MIN_VARIANCE)
        params.append((beta.tolist(), float(var), float(r[f"p{j}"] / max(patients, 1e-12))))
    return params, r["ll"]


def fit_trajectory_classes(points: DataFrame, k: int = GBTM_CLASSES,
                           stats: DataFrame | None = None) -> tuple[DataFrame, list, float]:
    """EM fit of a k-class quadratic trajectory mixture.

    Returns the per-patient posteriors, the class curves (beta, variance,
    weight) and the model's log-likelihood.
    """
    if stats is None:
        stats = _sized(trajectory_statistics(points))
    level = F.col("b0") / F.col("n")
    cuts = stats.select(F.percentile_approx(level, [(j + 1) / k for j in range(k - 1)], 1000)
                        .alias("q")).first()["q"] if k > 1 else []
    # Start from level terciles: each patient fully in the class of its mean level.
    start = F.lit(k - 1)
    for j in reversed(range(k - 1)):
        start = F.when(level <= cuts[j], F.lit(j)).otherwise(start)
    init = stats.select("*", *[(start == j).cast("double").alias(f"w{j}") for j in range(k)],
                        F.lit(0.0).alias("_ll"))
    params, _ = _m_step(init, k)
    previous = None
    ll = float("-inf")
    while True:
        params, ll = _m_step(_posteriors(stats, params), k)
        if previous is not None and abs(ll - previous) <= GBTM_TOLERANCE * max(1.0, abs(previous)):
            break
        previous = ll
    # Order classes by their curve at the middle period, lowest first.
    mid = 6.0
    order = sorted(range(k), key=lambda j: params[j][0][0] + params[j][0][1] * mid
                   + params[j][0][2] * mid * mid)
    params = [params[j] for j in order]
    post = _posteriors(stats, params)
    return post, params, float(ll)


def _bic(ll: float, k: int, patients: int) -> float:
    """Bayesian information criterion of a k-class model (curves, variances, weights)."""
    free = k * 4 + (k - 1)
    return -2.0 * ll + free * math.log(max(patients, 1))


def _select_by_bic(fits, patients):
    """The (k, posteriors, params, loglik) fit with the lowest BIC."""
    return min(fits, key=lambda f: _bic(f[3], f[0], patients))


def trajectory_latent_classes(points_by_measure: dict[str, DataFrame],
                              k: int | None = None) -> DataFrame:
    """Latent trajectory class and its posterior probability per patient and measure.

    With ``k`` unset the number of classes is chosen per measure by BIC among
    ``GBTM_CANDIDATES``; ``classes`` reports the count used.
    """
    prepared = {}
    for measure, points in points_by_measure.items():
        stats = _sized(trajectory_statistics(points))
        patients = stats.count()
        ks = [k] if k is not None else \
            ([c for c in GBTM_CANDIDATES if c <= max(patients, 1)] or [1])
        prepared[measure] = (points, stats, patients, ks)
    # Every (measure, class count) fit is an independent sequence of small jobs.
    jobs = [(m, c) for m, (_, _, _, ks) in prepared.items() for c in ks]
    results = _parallel(lambda job: (job[0], job[1], *fit_trajectory_classes(
        prepared[job[0]][0], job[1], stats=prepared[job[0]][1])), jobs)
    fits = []
    for measure, (_, _, patients, _) in prepared.items():
        mine = [(c, post, params, ll) for m, c, post, params, ll in results if m == measure]
        chosen, post, params, _ = _select_by_bic(mine, patients)
        fits.append((measure, chosen, post, params))
    out = None
    for measure, chosen, post, params in fits:
        ws = [F.col(f"w{j}") for j in range(len(params))]
        best = F.greatest(*ws) if len(ws) > 1 else ws[0]
        cls = F.lit(None).cast("int")
        for j in reversed(range(len(ws))):
            cls = F.when(ws[j] == best, F.lit(j)).otherwise(cls)
        part = post.select("EMPI", F.lit(measure).alias("measure"),
                           F.col("n").cast("int").alias("periods"), F.lit(chosen).alias("classes"),
                           cls.alias("trajectory_class"), best.alias("probability"))
        out = part if out is None else out.unionByName(part)
    return out
