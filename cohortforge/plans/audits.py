"""Audits of delivered feeds: profiles, file catalogues, parse failures, follow-up.

Each audit reads a feed once.  Per-concept counts tag rows with every concept
they match and explode only the matches, so a feed with many concepts is still
scanned once; distinct patient counts aggregate by (group, patient) first and
then by group, two partial aggregations instead of one that holds every
patient id of a group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.concepts import ConceptCatalog
from cohortforge.functions.rules import NUMBER_PATTERN, is_blank, parse_event_date
from cohortforge.sources.tables import EVENT_DATE_COLUMNS, FEED_ORDER, FEED_TABLES, ITEM_COLUMNS, Tables

# Date columns audited per feed, in report order.
AUDITED_DATE_COLUMNS = (("Phy", "Date"), ("Lab", "Seq_Date_Time"), ("Med", "Medication_Date"),
                        ("Dia", "Date"), ("Enc", "Admit_Date"), ("Enc", "Discharge_Date"))

# Relative standard deviation of the approximate distinct counts: at 2% an
# estimate falls outside 10% of the truth with negligible probability.
APPROX_DISTINCT_RSD = 0.02
# Percentile sketch accuracy: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def _concept_labels(df: DataFrame, concepts) -> F.Column:
    """Array of the names of the concepts a row matches."""
    return F.array_compact(F.array(*[F.when(c.predicate(), F.lit(c.name)) for c in concepts]))


def _distinct_patients(rows: DataFrame, keys: list[str]) -> DataFrame:
    """rows and distinct EMPI per ``keys`` in two partial aggregations."""
    return (rows.groupBy(*keys, "EMPI").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*keys).agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("patients")))


def feed_profile(tables: Tables) -> DataFrame:
    """Rows and distinct patients per feed and per concept match, and whether rows exceed patients.

    Every concept of the term table gets a row, with zero counts when it
    matches nothing.
    """
    concepts = tables.concepts
    parts = []
    for code in FEED_ORDER:
        feed_concepts = [concepts[n] for n in concepts.names(code)]
        df = tables.feed(code)
        # One label per row for the whole feed (NULL concept), plus one per match.
        labels = F.concat(F.array(F.lit(None).cast("string")), _concept_labels(df, feed_concepts))
        parts.append(df.select(F.lit(code).alias("feed"), "EMPI",
                               F.explode(labels).alias("concept")))
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    counts = _distinct_patients(rows, ["feed", "concept"])
    spark = tables.spark
    listed = [(code, None) for code in FEED_ORDER] + [
        (concepts[n].feed, n) for n in concepts.names() if concepts[n].feed in FEED_ORDER]
    keys = spark.createDataFrame(listed, "feed string, concept string")
    joined = keys.join(counts, [keys.feed == counts.feed,
                                keys.concept.eqNullSafe(counts.concept)], "left")
    n_rows = F.coalesce(counts.rows, F.lit(0)).cast("bigint")
    n_patients = F.coalesce(counts.patients, F.lit(0)).cast("bigint")
    return joined.select(keys.feed, keys.concept, n_rows.alias("rows"),
                         n_patients.alias("patients"), (n_rows > n_patients).alias("multiple"))


def _event_rows(tables: Tables, extra=()) -> DataFrame:
    parts = []
    for code in FEED_ORDER:
        df = tables.feed(code)
        parts.append(df.select(F.lit(code).alias("feed"), "EMPI", "src_file", "src_line",
                               parse_event_date(EVENT_DATE_COLUMNS[code]).alias("date"), *extra))
    return reduce(lambda a, b: a.unionByName(b), parts)


def delivery_file_catalog(tables: Tables) -> DataFrame:
    """Per delivered file: rows, patients, last line, covered event dates and undated rows."""
    rows = _event_rows(tables)
    per_patient = (rows.groupBy("feed", "src_file", "EMPI")
                   .agg(F.count(F.lit(1)).alias("_n"), F.max("src_line").alias("_max_line"),
                        F.min("date").alias("_first"), F.max("date").alias("_last"),
                        F.count_if(F.col("date").isNull()).alias("_undated")))
    return (per_patient.groupBy("feed", "src_file")
            .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("patients"),
                 F.max("_max_line").alias("max_line"), F.min("_first").alias("first_date"),
                 F.max("_last").alias("last_date"), F.sum("_undated").cast("bigint").alias("undated")))


def result_parse_audit(vitals: DataFrame, labs: DataFrame, concepts: ConceptCatalog) -> DataFrame:
    """Per measurement concept: results that are numeric, censored, other text or empty.

    A concept that matches nothing has a row of zeros.
    """
    parts = []
    for code, df in (("Phy", vitals), ("Lab", labs)):
        feed_concepts = [concepts[n] for n in concepts.names(code)]
        if not feed_concepts:
            continue
        keep = reduce(lambda a, b: a | b, [c.filter() for c in feed_concepts])
        parts.append(df.where(keep).select("Result", F.explode(_concept_labels(df, feed_concepts))
                                           .alias("concept")))
    rows = reduce(lambda a, b: a.unionByName(b), parts)
    r = F.col("Result")
    numeric = F.coalesce(r.rlike(NUMBER_PATTERN), F.lit(False))
    empty = is_blank(r)
    censored = ~numeric & ~empty & F.coalesce(F.ltrim(r).rlike(r"^\s*[<>]"), F.lit(False))
    counts = (rows.groupBy("concept")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if(numeric).alias("numeric"),
                   F.count_if(censored).alias("censored"), F.count_if(empty).alias("empty"),
                   F.count_if(~numeric & ~censored & ~empty).alias("other")))
    names = sorted({*concepts.names("Phy"), *concepts.names("Lab")})
    listed = vitals.sparkSession.createDataFrame([(n,) for n in names], "concept string")
    return listed.join(counts, "concept", "left").fillna(0)


def unparsed_dates(tables: Tables) -> DataFrame:
    """Per feed and date column: missing, unreadable and parsed values (one scan per feed)."""
    parts = []
    for code in FEED_ORDER:
        columns = [c for f, c in AUDITED_DATE_COLUMNS if f == code]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for column in columns:
            v = F.col(column)
            missing = is_blank(v)
            parsed = parse_event_date(v).isNotNull()
            aggs += [F.count_if(missing).alias(f"{column}__missing"),
                     F.count_if(~missing & ~parsed).alias(f"{column}__unreadable"),
                     F.count_if(parsed).alias(f"{column}__parsed")]
        one = tables.feed(code).agg(*aggs)
        per_column = F.array(*[F.struct(F.lit(column).alias("column_name"),
                                        F.col(f"{column}__missing").alias("missing"),
                                        F.col(f"{column}__unreadable").alias("unreadable"),
                                        F.col(f"{column}__parsed").alias("parsed"))
                               for column in columns])
        parts.append(one.select(F.lit(code).alias("feed"), "rows", F.explode(per_column).alias("c"))
                     .select("feed", "c.column_name", "rows", "c.missing", "c.unreadable",
                             "c.parsed"))
    return reduce(lambda a, b: a.unionByName(b), parts)


def last_clinical_record(tables: Tables) -> DataFrame:
    """First and last dated record per patient over all event feeds, and the feed of the last."""
    rank = F.create_map(*[x for i, c in enumerate(FEED_ORDER) for x in (F.lit(c), F.lit(i))])
    rows = _event_rows(tables).where(F.col("date").isNotNull())
    # Latest date wins; among feeds at that date the first in feed order wins.
    last = F.max(F.struct(F.col("date").alias("d"), (-rank[F.col("feed")]).alias("r"),
                          F.col("feed").alias("f")))
    per = rows.groupBy("EMPI").agg(F.min("date").alias("first_record"), last.alias("_last"),
                                   F.count(F.lit(1)).alias("records"))
    return per.select("EMPI", "first_record", F.col("_last.d").alias("last_record"),
                      F.col("_last.f").alias("last_feed"), "records")


def feed_item_lists(tables: Tables) -> DataFrame:
    """Distinct texts of every feed's matchable columns, with their use and matching concepts.

    ``concepts`` counts the concepts of that feed and column that match the text;
    0 shows an item no term list covers.
    """
    parts = []
    for feed, columns in ITEM_COLUMNS.items():
        fields = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("item")) for c in columns])
        items = (tables.feed(feed).select("EMPI", F.explode(fields).alias("field")).select("EMPI", "field.*")
                 .where(F.col("item") != "").groupBy("column_name", "item")
                 .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("EMPI").alias("patients")))
        named = [tables.concepts[n] for n in tables.concepts.names(feed)]
        matches = [((F.col("column_name") == c.column) & c.predicate("item")).cast("long") for c in named]
        parts.append(items.select(F.lit(feed).alias("feed"), "column_name", "item", "rows", "patients",
                                  sum(matches, F.lit(0).cast("long")).alias("concepts")))
    return reduce(lambda a, b: a.unionByName(b), parts)


def approx_patients_by_concept_year(vitals: DataFrame, labs: DataFrame,
                                    concepts: ConceptCatalog) -> DataFrame:
    """Per measurement concept and year: exact matched rows, estimated distinct patients.

    The estimate is a HyperLogLog++ sketch, merged partially per task, so its
    memory stays fixed however many patients a concept has.
    """
    parts = []
    for code, df, date_col in (("Phy", vitals, "Date"), ("Lab", labs, "Seq_Date_Time")):
        feed_concepts = [concepts[n] for n in concepts.names(code)]
        if not feed_concepts:
            continue
        keep = reduce(lambda a, b: a | b, [c.filter() for c in feed_concepts])
        parts.append(df.where(keep).select(
            "EMPI", F.year(parse_event_date(date_col)).alias("year"),
            F.explode(_concept_labels(df, feed_concepts)).alias("concept")))
    rows = reduce(lambda a, b: a.unionByName(b), parts).where(F.col("year").isNotNull())
    return (rows.groupBy("concept", "year")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("EMPI", APPROX_DISTINCT_RSD).cast("double")
                 .alias("patients_est")))


def approx_lab_percentiles(labs_typed: DataFrame) -> DataFrame:
    """Estimated 5th, 50th and 95th percentiles of numeric lab results per group and year."""
    v = labs_typed.where(F.col("Result_num").isNotNull() & F.col("Date").isNotNull()) \
        .select("Group_Id", F.year("Date").alias("year"), "Result_num")
    q = F.percentile_approx("Result_num", [0.05, 0.5, 0.95], PERCENTILE_ACCURACY)
    return (v.groupBy("Group_Id", "year")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("Group_Id", "year", "n", F.col("_q")[0].alias("p05"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95")))


# ---------------------------------------------------------------- expected results in DuckDB SQL
# Independent statements of what the jobs above return, over views named after
# the tables; the test suite compares them with the Spark results.

_FEEDS_SQL = (("Phy", "vitals", "Date"), ("Lab", "labs", "Seq_Date_Time"),
              ("Med", "medications", "Medication_Date"), ("Dia", "diagnoses", "Date"),
              ("Enc", "encounters", "Admit_Date"))

_EVENTS_SQL = " UNION ALL ".join(
    f"SELECT '{code}' AS feed, EMPI, src_file, src_line, {_d.date(col)} AS d FROM {table}"
    for code, table, col in _FEEDS_SQL)

DELIVERY_FILE_CATALOG_SQL = f"""
SELECT feed, src_file, count(*) AS rows, count(DISTINCT EMPI) AS patients, max(src_line) AS max_line,
       min(d) AS first_date, max(d) AS last_date, count(*) FILTER (WHERE d IS NULL) AS undated
FROM ({_EVENTS_SQL}) GROUP BY feed, src_file
"""

FEED_ITEM_LISTS_SQL = rf"""
WITH {_d.TERMS_CTE},
i AS ({" UNION ALL ".join(f"SELECT '{f}' AS feed, '{c}' AS column_name, {c} AS item, EMPI FROM {FEED_TABLES[f]}"
                          for f, columns in ITEM_COLUMNS.items() for c in columns)}),
g AS (SELECT feed, column_name, item, count(*) AS rows, count(DISTINCT EMPI) AS patients
      FROM i WHERE item <> '' GROUP BY ALL),
m AS (SELECT g.feed, g.column_name, item, count(DISTINCT concept) AS concepts
      FROM g JOIN ct ON ct.feed = g.feed AND ct.column_name = g.column_name
        AND CASE WHEN method = 'exact' THEN term = item ELSE regexp_matches(item, '(?i)\b(?:' || term || ')\b') END
      GROUP BY ALL)
SELECT g.*, coalesce(m.concepts, 0) AS concepts
FROM g LEFT JOIN m ON g.feed = m.feed AND g.column_name = m.column_name AND g.item = m.item
"""

LAST_CLINICAL_RECORD_SQL = f"""
WITH e AS (SELECT *, CASE feed WHEN 'Phy' THEN 0 WHEN 'Lab' THEN 1 WHEN 'Med' THEN 2
                             WHEN 'Dia' THEN 3 ELSE 4 END AS r
           FROM ({_EVENTS_SQL}) WHERE d IS NOT NULL),
m AS (SELECT EMPI, min(d) AS first_record, max(d) AS last_record, count(*) AS records
      FROM e GROUP BY EMPI)
SELECT m.EMPI, m.first_record, m.last_record,
  (SELECT feed FROM e WHERE e.EMPI = m.EMPI AND e.d = m.last_record ORDER BY r LIMIT 1) AS last_feed,
  m.records
FROM m
"""


def _unparsed(code, table, col):
    blank = f"({col} IS NULL OR regexp_full_match({col}, '\\s*'))"
    parsed = f"({_d.date(col)} IS NOT NULL)"
    return (f"SELECT '{code}' AS feed, '{col}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {blank}) AS missing, "
            f"count(*) FILTER (WHERE NOT {blank} AND NOT {parsed}) AS unreadable, "
            f"count(*) FILTER (WHERE {parsed}) AS parsed FROM {table}")


UNPARSED_DATES_SQL = " UNION ALL ".join(
    [_unparsed(c, t, col) for c, t, col in _FEEDS_SQL]
    + [_unparsed("Enc", "encounters", "Discharge_Date")])


def _matches_sql(table, code, col):
    """(concept, row) pairs of a feed's exact and pattern concepts, repeats kept."""
    return f"""
  SELECT t.concept, x.* FROM {table} x JOIN ct t
    ON t.feed = '{code}' AND t.method = 'exact' AND x.{col} <> '' AND x.{col} = t.term
  UNION ALL
  SELECT p.concept, x.* FROM {table} x JOIN (
      SELECT pat.concept, pat.rx FROM pat JOIN (SELECT DISTINCT concept, feed, method FROM ct) c
      ON pat.concept = c.concept WHERE c.feed = '{code}' AND c.method = 'pattern') p
    ON x.{col} <> '' AND regexp_matches(x.{col}, p.rx)"""


RESULT_PARSE_AUDIT_SQL = f"""
WITH {_d.TERMS_CTE},
r AS (SELECT concept, Result FROM ({_matches_sql('vitals', 'Phy', 'Concept_Name')})
      UNION ALL SELECT concept, Result FROM ({_matches_sql('labs', 'Lab', 'Group_Id')})),
c AS (SELECT concept, coalesce(regexp_full_match(Result, '{_d._NUM}'), false) AS num,
        (Result IS NULL OR regexp_full_match(Result, '\\s*')) AS emp,
        coalesce(regexp_matches(Result, '^\\s*[<>]'), false) AS cen FROM r)
SELECT concept, count(emp) AS rows, count(*) FILTER (WHERE num) AS numeric,
  count(*) FILTER (WHERE NOT num AND NOT emp AND cen) AS censored,
  count(*) FILTER (WHERE emp) AS empty,
  count(*) FILTER (WHERE NOT num AND NOT emp AND NOT cen) AS other
FROM (SELECT DISTINCT concept FROM ct WHERE feed IN ('Phy', 'Lab')) LEFT JOIN c USING (concept) GROUP BY concept
"""

_FEED_MATCH_COLUMNS = (("Phy", "vitals", "Concept_Name"), ("Lab", "labs", "Group_Id"),
                       ("Med", "medications", "Medication"), ("Enc", "encounters", "Clinic_Name"))

FEED_PROFILE_SQL = f"""
WITH {_d.TERMS_CTE},
m AS ({" UNION ALL ".join(f"SELECT '{c}' AS feed, concept, EMPI FROM ({_matches_sql(t, c, col)})" for c, t, col in _FEED_MATCH_COLUMNS)}
      UNION ALL SELECT 'Dia', concept, EMPI FROM (
        SELECT t.concept, x.EMPI FROM diagnoses x JOIN ct t ON t.feed = 'Dia' AND t.method = 'exact'
          AND x.Code <> '' AND x.Code = t.term AND t.column_name = 'Code'
        UNION ALL
        SELECT p.concept, x.EMPI FROM diagnoses x JOIN (
          SELECT pat.concept, pat.rx FROM pat JOIN (SELECT DISTINCT concept, feed, method, column_name FROM ct) c
          ON pat.concept = c.concept WHERE c.feed = 'Dia' AND c.method = 'pattern'
          AND c.column_name = 'Diagnosis_Name') p
        ON x.Diagnosis_Name <> '' AND regexp_matches(x.Diagnosis_Name, p.rx))),
whole AS ({" UNION ALL ".join(f"SELECT '{c}' AS feed, NULL AS concept, count(*) AS rows, count(DISTINCT EMPI) AS patients FROM {t}" for c, t, _ in _FEEDS_SQL)}),
keyed AS (SELECT DISTINCT feed, concept FROM ct),
per AS (SELECT k.feed, k.concept, count(m.EMPI) AS rows, count(DISTINCT m.EMPI) AS patients
        FROM keyed k LEFT JOIN m ON k.feed = m.feed AND k.concept = m.concept GROUP BY k.feed, k.concept)
SELECT feed, concept, rows, patients, rows > patients AS multiple FROM whole
UNION ALL SELECT feed, concept, rows, patients, rows > patients FROM per
"""
