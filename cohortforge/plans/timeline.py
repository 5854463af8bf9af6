"""One clean timeline of every patient's record, and what is derived from it.

The timeline collapses repeated deliveries and applies lab corrections, so jobs that
follow patients over time need not do so themselves.  Its release for sharing codes
patients, moves dates, caps ages and leaves out texts that few patients have.
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Iterator
from dataclasses import replace

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortforge.functions import duck_rules as _d
from cohortforge.functions.concepts import Concept
from cohortforge.functions.rules import blank_to_null, parse_event_date
from cohortforge.operators.sizing import broadcast_if_small
from cohortforge.plans import staging
from cohortforge.sources.tables import EVENT_DATE_COLUMNS, FEED_COLUMNS, FEED_TABLES, ITEM_COLUMNS

TIMELINE_COLUMNS = ("EMPI", "Date", "day", "feed", "item", "result", "src_file", "src_line")
RELEASE_COLUMNS = ("person", "Date", "day", "age", "feed", "item", "result")
# Patients that must share a text before a release shows it.
MIN_PATIENTS = 11
# Ages above this one are released as this one.
MAX_AGE = 90
# Columns that decide which lab results are current, and those that the timeline shows of them.
LAB_COLUMNS = ("Accession", "Correction_Flag", "EMPI", "Seq_Date_Time", "Group_Id", "Result", "src_file", "src_line")
# Largest number of texts shared by many patients that are broadcast to a release's events.
MAX_BROADCAST_TEXTS = 200_000
# Days without an order after which a drug's next order starts a new era.
ERA_GAP_DAYS = 365


def patient_timeline(feeds: dict[str, DataFrame]) -> DataFrame:
    """Every event of the feeds once, with the days since the patient's first dated event.

    ``feeds`` maps feed codes to tables.  Labs give the current result per accession; rows of
    the other feeds that differ only in their delivery are one event.  Undated events are
    kept, with a null ``day``.  First days are found by a grouped aggregation and joined
    back, so a patient with very many events needs no task of their own.  Repeated
    deliveries do not change them, so they are taken from the feeds as delivered.
    """
    feeds = {code: staging.merge_lab_corrections(rows.select(*LAB_COLUMNS)) if code == "Lab" else rows
             for code, rows in feeds.items()}
    events = staging.feed_events({code: rows if code == "Lab" else staging.dedupe_feed_rows(rows) for code, rows in feeds.items()})
    first = staging.feed_events(feeds).groupBy("EMPI").agg(F.min("Date").alias("first"))
    return (events.join(first, "EMPI", "left")
            .withColumns({"day": F.date_diff("Date", "first"), "item": blank_to_null("item"),
                          "result": blank_to_null("result")})
            .select(*TIMELINE_COLUMNS))


def release_key(subjects: DataFrame, secret: str) -> DataFrame:
    """The code and the date shift (1 to 365 days either way) of every patient: (EMPI, person, shift).

    Both come from a keyed hash, so they stay the same for one secret and tell nothing without
    it.  The hash is taken in Python because a secret written into a query would show in
    plans and event logs.
    """
    key = secret.encode()

    def digest(purpose: str, patient: str) -> str:
        return hmac.new(key, f"{purpose}:{patient}".encode(), hashlib.sha256).hexdigest()

    def shift(patient: str) -> int:
        step = int(digest("shift", patient), 16) % 730
        return step - 365 if step < 365 else step - 364

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"EMPI": batch["EMPI"], "person": [digest("person", p) for p in batch["EMPI"]],
                                "shift": [shift(p) for p in batch["EMPI"]]})

    patients = subjects.select("EMPI").where(F.col("EMPI").isNotNull()).distinct()
    return patients.mapInPandas(code, "EMPI string, person string, shift int")


def _common(rows: DataFrame, keys: list[str], least: int, name: str) -> DataFrame:
    """The values of ``keys`` that at least so many different patients have, with a true column ``name``."""
    common = (rows.select(*keys, "EMPI").distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("patients"))
              .where(F.col("patients") >= least).select(*keys, F.lit(True).alias(name)))
    return broadcast_if_small(common.checkpoint(), MAX_BROADCAST_TEXTS)


def deidentified_release(timeline: DataFrame, key: DataFrame, demographics: DataFrame,
                         least: int = MIN_PATIENTS) -> DataFrame:
    """The timeline of the patients in ``key`` without what could tell who they are.

    An item of a feed, and a result that holds a letter, is null unless ``least`` patients of
    the release have exactly that text.  Ages are whole years at the true date, at most
    ``MAX_AGE``; unknown and negative ones are null.  Codes are joined last, so that events
    move between tasks without them.
    """
    born = demographics.select("EMPI", F.year(parse_event_date("Date_of_Birth")).alias("born"))
    rows = timeline.join(key.select("EMPI"), "EMPI", "left_semi")
    wordy = F.col("result").rlike(r"\p{L}")
    items = _common(rows.where(F.col("item").isNotNull()), ["feed", "item"], least, "known_item")
    results = _common(rows.where(wordy), ["result"], least, "known_result")
    age = F.year("Date") - F.col("born")
    return (timeline.join(items, ["feed", "item"], "left").join(results, "result", "left")
            .join(key.join(born, "EMPI", "left"), "EMPI")
            .select("person", (F.col("Date") + F.make_dt_interval("shift")).alias("Date"), "day",
                    F.when(age >= 0, F.least(age, F.lit(MAX_AGE))).cast("int").alias("age"), "feed",
                    F.when(F.col("known_item"), F.col("item")).alias("item"),
                    F.when(F.col("known_result") | ~wordy, F.col("result")).alias("result")))


def ids_in_texts(timeline: DataFrame, key: DataFrame) -> DataFrame:
    """Items and results of the timeline that are patient ids: (feed, field, text, rows)."""
    texts = timeline.select("feed", F.explode(F.create_map(
        F.lit("item"), F.col("item"), F.lit("result"), F.col("result"))).alias("field", "text"))
    counts = texts.where(F.col("text").isNotNull()).groupBy("feed", "field", "text").agg(F.count(F.lit(1)).alias("rows"))
    return counts.join(key.select(F.col("EMPI").alias("text")), "text", "left_semi").select("feed", "field", "text", "rows")


def drug_eras(medications: DataFrame, drugs: Concept, gap: int = ERA_GAP_DAYS) -> DataFrame:
    """Unbroken periods of orders per patient and drug.

    Every different term of ``drugs``, in lower case, is a drug, and an order belongs to each
    that it matches.  Undated orders are left out.  A patient's order days are made distinct
    before they are put in order, so repeated rows cost nothing there.
    """
    names = [F.when(replace(drugs, terms=(term,)).predicate(), F.lit(term))
             for term in sorted({t.lower() for t in drugs.terms})]
    days = (medications.where(drugs.filter())
            .select("EMPI", F.to_date(parse_event_date("Medication_Date")).alias("day"),
                    F.explode(F.array_compact(F.array(*names))).alias("drug"))
            .where(F.col("day").isNotNull()).distinct())
    in_order = Window.partitionBy("EMPI", "drug").orderBy("day")
    starts = F.coalesce(F.date_diff("day", F.lag("day").over(in_order)) > gap, F.lit(True)).cast("int")
    eras = (days.withColumn("starts", starts).withColumn("era", F.sum("starts").over(in_order).cast("int"))
            .groupBy("EMPI", "drug", "era")
            .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("order_days")))
    # A patient has few eras: one per drug and gap at most.
    everything = eras.groupBy("EMPI").agg(F.collect_list(F.struct("drug", "era", "first_day", "last_day", "order_days"))
                                          .alias("eras"))
    one = everything.select("EMPI", "eras", F.explode("eras").alias("e")).select("EMPI", "eras", "e.*")
    beside = F.filter("eras", lambda o: (o["drug"] != F.col("drug")) & (o["first_day"] <= F.col("last_day"))
                      & (o["last_day"] >= F.col("first_day")))
    return one.select("EMPI", "drug", "era", "first_day", "last_day", "order_days",
                      F.size(F.array_distinct(F.transform(beside, lambda o: o["drug"]))).alias("other_drugs"))


# ---------------------------------------------------------------- expected results in DuckDB SQL


def _events_sql(code: str) -> str:
    result = _d.blank("Result") if "Result" in FEED_COLUMNS[code] else "CAST(NULL AS VARCHAR)"
    if code == "Lab":
        rows = f"({staging.MERGE_LAB_CORRECTIONS_SQL})"
    else:
        content = ", ".join(FEED_COLUMNS[code])
        rows = (f"(SELECT * FROM {FEED_TABLES[code]} QUALIFY row_number() OVER "
                f"(PARTITION BY {content} ORDER BY src_file, src_line) = 1)")
    return (f"SELECT EMPI, {_d.date(EVENT_DATE_COLUMNS[code])} AS Date, '{code}' AS feed, "
            f"{_d.blank(ITEM_COLUMNS[code][0])} AS item, {result} AS result, src_file, src_line FROM {rows}")


PATIENT_TIMELINE_SQL = f"""
WITH e AS ({" UNION ALL ".join(_events_sql(code) for code in FEED_TABLES)})
SELECT EMPI, Date, CAST(date_diff('day', min(Date) OVER (PARTITION BY EMPI), Date) AS INTEGER) AS day, feed, item, result,
  src_file, src_line
FROM e
"""

DIABETES_DRUG_ERAS_SQL = rf"""
WITH {_d.TERMS_CTE},
o AS (SELECT DISTINCT EMPI, lower(term) AS drug, CAST({_d.date('Medication_Date')} AS DATE) AS day
      FROM medications JOIN ct ON concept = 'diabetes_rx' AND regexp_matches(Medication, '(?i)\b(?:' || term || ')\b')
      WHERE {_d.date('Medication_Date')} IS NOT NULL),
s AS (SELECT *, CASE WHEN day - lag(day) OVER w <= {ERA_GAP_DAYS} THEN 0 ELSE 1 END AS starts FROM o
      WINDOW w AS (PARTITION BY EMPI, drug ORDER BY day)),
n AS (SELECT *, CAST(sum(starts) OVER (PARTITION BY EMPI, drug ORDER BY day) AS INTEGER) AS era FROM s),
e AS (SELECT EMPI, drug, era, min(day) AS first_day, max(day) AS last_day, count(*) AS order_days FROM n GROUP BY ALL)
SELECT e.*, (SELECT CAST(count(DISTINCT x.drug) AS INTEGER) FROM e x WHERE x.EMPI = e.EMPI AND x.drug <> e.drug
             AND x.first_day <= e.last_day AND x.last_day >= e.first_day) AS other_drugs
FROM e
"""
