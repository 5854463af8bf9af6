"""Models, samples and sketches checked against brute force or held-out labels."""

from itertools import product

import numpy as np
from pyspark.sql import functions as F

from cohortforge import jobs
from cohortforge.plans import models, studies

from .compare import data_dir


def _kmeans_pp_cost(x, k, rng):
    c = [x[rng.integers(len(x))]]
    for _ in range(k - 1):
        d = np.min([((x - ci) ** 2).sum(1) for ci in c], 0)
        c.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(c)
    for _ in range(500):
        a = np.argmin(((x[:, None, :] - c[None]) ** 2).sum(2), 1)
        nc = np.array([x[a == j].mean(0) if (a == j).any() else c[j] for j in range(k)])
        if np.allclose(nc, c):
            break
        c = nc
    return ((x - c[a]) ** 2).sum()


def test_bmi_groups_are_a_good_fixed_point(spark):
    folder = data_dir("sf0.01")
    groups = jobs.bmi_trajectory_groups(spark, folder).toPandas()
    wide = studies.trajectory_wide(spark.read.parquet(f"{folder}/vitals.parquet")) \
        .select("EMPI", "Period_9_Mean", "Period_10_Mean").toPandas()
    m = groups.merge(wide, on="EMPI")
    x = m[["Period_9_Mean", "Period_10_Mean"]].to_numpy()
    assert sorted(m.grp.unique()) == [0, 1, 2]
    means = m.groupby("grp")[["Period_9_Mean", "Period_10_Mean"]].mean()
    centres = m.groupby("grp")[["c9", "c10"]].first()
    assert np.allclose(means.to_numpy(), centres.to_numpy())
    dists = np.stack([((x - centres.loc[g].to_numpy()) ** 2).sum(1) for g in sorted(centres.index)], 1)
    own = ((x - m[["c9", "c10"]].to_numpy()) ** 2).sum(1)
    assert np.all(own <= dists.min(1) + 1e-9)
    best = min(_kmeans_pp_cost(x, 3, np.random.default_rng(s)) for s in range(10))
    assert own.sum() <= 1.05 * best


def _auc(y, s):
    pos, neg = s[y == 1], s[y == 0]
    return np.mean([(a > b) + 0.5 * (a == b) for a, b in product(pos, neg)])


def test_classifier_beats_hba1c_alone_out_of_fold(spark):
    folder = data_dir("sf0.01")
    scores = jobs.t2d_status_classifier(spark, folder).toPandas()
    reviews = spark.read.parquet(f"{folder}/chart_reviews.parquet") \
        .where(F.col("Diabetes_Status") != "Unable to determine").toPandas()
    reviews["y"] = (reviews.Diabetes_Status == "Type 2 diabetes").astype(int)
    a1c = jobs.t2d_longitudinal_cohort(spark, folder).groupBy("EMPI") \
        .agg(F.max("HbA1c_max").alias("a1c")).toPandas()
    d = reviews.merge(scores, on="EMPI").merge(a1c, on="EMPI", how="left")
    y = d.y.to_numpy()
    assert _auc(y, d.p_t2d.to_numpy()) >= _auc(y, d.a1c.fillna(-1e9).to_numpy()) - 0.02
    assert (d.predicted == (d.y == 1)).mean() >= max(y.mean(), 1 - y.mean())
    assert scores.EMPI.is_unique and scores.p_t2d.between(0, 1).all()


def test_latent_classes_recover_planted_groups(spark):
    # Two invented groups of patients: flat curves near 25 and rising curves from 30.
    rng = np.random.default_rng(7)
    rows, truth = [], {}
    for i in range(60):
        rising = i % 2 == 1
        truth[f"p{i}"] = int(rising)
        for t in range(1, 11):
            y = (30 + 1.5 * t) if rising else 25.0
            rows.append((f"p{i}", t, float(y + rng.normal(0, 0.5))))
    points = spark.createDataFrame(rows, "EMPI string, t int, y double")
    out = models.trajectory_latent_classes({"BMI": points}, k=2).toPandas()
    got = {r.EMPI: r.trajectory_class for r in out.itertuples()}
    assert got == truth
    assert (out.probability > 0.99).all()


def test_review_sample_is_stratified_and_reproducible(spark):
    folder = data_dir("sf0.01")
    a = jobs.review_sample(spark, folder).toPandas()
    b = jobs.review_sample(spark, folder).toPandas()
    assert a.sort_values("EMPI").reset_index(drop=True).equals(b.sort_values("EMPI").reset_index(drop=True))
    cohort = jobs.t2d_longitudinal_cohort(spark, folder).groupBy("EMPI") \
        .agg(F.max("rT2Dcase").alias("best")).toPandas()
    reviewed = set(spark.read.parquet(f"{folder}/chart_reviews.parquet").toPandas().EMPI)
    cand = cohort[~cohort.EMPI.isin(reviewed)]
    sizes = cand.best.map(lambda v: "none" if v != v else {0: "0", 1: "1", 1.5: "1.5", 2: "2"}[v]) \
        .value_counts()
    got = a.groupby("stratum").size()
    for stratum, n in sizes.items():
        assert got.get(stratum, 0) == min(25, n)
    assert a.EMPI.is_unique and not set(a.EMPI) & reviewed
    for _, g in a.groupby("stratum"):
        assert sorted(g.draw) == list(range(1, len(g) + 1))


def test_approximate_counts_and_percentiles(spark):
    folder = data_dir("sf0.01")
    est = jobs.approx_patients_by_concept_year(spark, folder).toPandas()
    labs = jobs.labs_typed(spark, folder).where(F.col("Result_num").isNotNull() & F.col("Date").isNotNull()) \
        .select("Group_Id", F.year("Date").alias("year"), "Result_num").toPandas()
    from cohortforge.sources.tables import Tables
    t = Tables(spark, folder)
    exact = {}
    for code, df, col in (("Phy", t.vitals, "Date"), ("Lab", t.labs, "Seq_Date_Time")):
        for name in t.concepts.names(code):
            from cohortforge.functions.rules import parse_event_date
            rows = df.where(t.concepts[name].filter()).select(
                "EMPI", F.year(parse_event_date(col)).alias("year")).where("year IS NOT NULL") \
                .groupBy("year").agg(F.count_distinct("EMPI").alias("n"), F.count("*").alias("r")).collect()
            for r in rows:
                exact[(name, r.year)] = (r.n, r.r)
    assert len(est) == len(exact)
    for r in est.itertuples():
        n, rows = exact[(r.concept, r.year)]
        assert r.rows == rows and abs(r.patients_est - n) <= 0.1 * n
    pct = jobs.approx_lab_percentiles(spark, folder).toPandas()
    for r in pct.itertuples():
        g = labs[(labs.Group_Id == r.Group_Id) & (labs.year == r.year)] if r.Group_Id is not None \
            else labs[labs.Group_Id.isna() & (labs.year == r.year)]
        v = g.Result_num.to_numpy()
        assert len(v) == r.n
        for q, est_q in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert (v <= est_q).sum() >= (q - 0.01) * len(v)
            assert (v >= est_q).sum() >= (1 - q - 0.01) * len(v)


def test_classifier_with_one_label_or_none(spark, scratch_dir):
    """Made-up patients whose reviews all agree, then without any review."""
    from pyspark.ml.classification import LogisticRegressionModel

    cohort = spark.createDataFrame(
        [(f"{i:09d}", 7.0 + i % 3, 1, 0, 1, 0, 1, 1, 0, 0, 2.0) for i in range(40)],
        "EMPI string, HbA1c_max double, HbA1c_count int, T1DRx_count int, T2DRx_count int, T1DDx_count int, "
        "T2DDx_count int, PhyscnDia_sum int, Rxout int, Dxout int, rT2Dcase double")
    reviews = cohort.where("EMPI < '000000020'").selectExpr("EMPI", "'Type 2 diabetes' AS Diabetes_Status")
    path = f"{scratch_dir}/model"
    rows = models.t2d_status_classifier(cohort, reviews, model_path=path).collect()
    assert len(rows) == 40 and all(r["p_t2d"] == 1.0 and r["predicted"] for r in rows)
    assert LogisticRegressionModel.load(path).numFeatures == len(models.CLASSIFIER_FEATURES)
    # A single reviewed patient is scored by a model without any label, not by their own.
    one = models.t2d_status_classifier(cohort, reviews.limit(1)).collect()
    assert sorted(r["p_t2d"] for r in one)[:2] == [0.0, 1.0]
    assert {r["p_t2d"] for r in models.t2d_status_classifier(cohort, reviews.limit(0)).collect()} == {0.0}
