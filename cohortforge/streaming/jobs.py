"""Structured Streaming jobs: the incremental versions of the feed jobs.

Delivered extract files land in a folder; each stream reads them with the file
source (``max_files`` per micro-batch, or all, in arrival order), keeps its aggregation
state in the checkpoint, and writes every micro-batch through ``foreachBatch``
into a :class:`~cohortforge.sources.sinks.KeyedTable` or an append table under a
version named by the batch id.  A restarted query replays an unfinished batch
with the same id, which overwrites the same slice, so nothing is lost or
counted twice.  No watermark is set where late rows must still count: state is
kept per key (patient, patient-period or accession), so it grows with the
number of keys, never with the number of rows.

Every ``start_*`` function returns the running :class:`StreamingQuery`; pass
``available_now=True`` to process what has landed and stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortforge.functions.concepts import Concept, ConceptCatalog
from cohortforge.functions.kidney import egfr_from_creatinine
from cohortforge.functions.rules import clean_result, parse_event_date, parse_number, period_from_2003
from cohortforge.plans import staging
from cohortforge.plans.t2d import hba1c_band
from cohortforge.sources.sinks import KeyedTable

LATE_ALLOWANCE_DAYS = 30
EGFR_ALERT_THRESHOLD = 60
ALERT_SPAN_DAYS = 30
# Evidence kinds of the first-T2D tracker, in tie-break order.
EVIDENCE_KINDS = ("dx", "rx", "a1c")


def read_landing(spark: SparkSession, path: str, schema, max_files: int | None = 1) -> DataFrame:
    """A stream over Parquet extract files landing under ``path`` (one folder per delivery).

    A micro-batch takes ``max_files`` files, or all that have landed when it is
    None.  Every micro-batch costs some seconds however small it is, so a long
    backlog is best taken at once.
    """
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path.rstrip('/')}/*/*.parquet")


def _start(df: DataFrame, handler, checkpoint: str, mode: str, available_now: bool,
           name: str | None = None) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).foreachBatch(handler)
              .option("checkpointLocation", checkpoint))
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_done(query: StreamingQuery) -> None:
    """Block until an available-now query has drained its input."""
    query.awaitTermination()


def _keyed_upsert(table: KeyedTable, shape):
    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(shape(batch), version=batch_id)
    return handle


# ---------------------------------------------------------------- visit cohorts


def start_visit_cohorts(encounters: DataFrame, clinics: Concept, table: KeyedTable,
                        checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep the listed-clinic visit counts per patient current as encounters arrive."""
    counts = (encounters.where(clinics.filter("Clinic_Name"))
              .groupBy("EMPI").agg(F.count(F.lit(1)).alias("visits")))

    def shape(b):
        return b.withColumn("repeat", F.col("visits") >= 2)
    return _start(counts, _keyed_upsert(table, shape), checkpoint, "update", available_now)


# ---------------------------------------------------------------- HbA1c statistics


def hba1c_stream(vitals: DataFrame, labs: DataFrame, concepts: ConceptCatalog) -> DataFrame:
    """HbA1c values of both feeds as (EMPI, period, value); undated rows in period 1."""
    v = vitals.where(concepts["hba1c_phy"].filter()).select(
        "EMPI", period_from_2003(parse_event_date("Date")).alias("period"),
        clean_result("Result").alias("value"))
    lb = labs.where(concepts["hba1c_lab"].filter()).select(
        "EMPI", period_from_2003(parse_event_date("Seq_Date_Time")).alias("period"),
        clean_result("Result").alias("value"))
    return v.unionByName(lb)


def start_hba1c_period_stats(vitals: DataFrame, labs: DataFrame, concepts: ConceptCatalog,
                             table: KeyedTable, checkpoint: str,
                             available_now: bool = False) -> StreamingQuery:
    """Running HbA1c max, mean, SD and count per patient and period; late rows still count."""
    stats = (hba1c_stream(vitals, labs, concepts).groupBy("EMPI", "period")
             .agg(F.max("value").alias("HbA1c_max"), F.avg("value").alias("HbA1c_mean"),
                  F.stddev_samp("value").alias("HbA1c_std"), F.count("value").alias("HbA1c_count")))

    def shape(b):
        return b.withColumn("hba1c_flg", hba1c_band(F.col("HbA1c_max")).cast("int"))
    return _start(stats, _keyed_upsert(table, shape), checkpoint, "update", available_now)


# ---------------------------------------------------------------- first T2D evidence


def t2d_evidence_stream(vitals: DataFrame, labs: DataFrame, medications: DataFrame,
                        diagnoses: DataFrame, concepts: ConceptCatalog,
                        a1c_threshold: float = 6.5) -> DataFrame:
    """Dated evidence rows (EMPI, date, rank); rank orders dx < rx < a1c on ties."""
    dx = diagnoses.where(concepts["t2d_dx"].filter()).select(
        "EMPI", parse_event_date("Date").alias("date"), F.lit(0).alias("rank"))
    rx = medications.where(concepts["t2d_rx"].filter()).select(
        "EMPI", parse_event_date("Medication_Date").alias("date"), F.lit(1).alias("rank"))
    a1 = (vitals.where(concepts["hba1c_phy"].filter())
          .select("EMPI", parse_event_date("Date").alias("date"), clean_result("Result").alias("v")))
    a2 = (labs.where(concepts["hba1c_lab"].filter())
          .select("EMPI", parse_event_date("Seq_Date_Time").alias("date"),
                  clean_result("Result").alias("v")))
    a1c = a1.unionByName(a2).where(F.col("v") >= a1c_threshold).select("EMPI", "date",
                                                                          F.lit(2).alias("rank"))
    return dx.unionByName(rx).unionByName(a1c).where(F.col("date").isNotNull())


def start_first_t2d_evidence(evidence: DataFrame, table: KeyedTable, checkpoint: str,
                             available_now: bool = False,
                             changes_path: str | None = None) -> StreamingQuery:
    """Earliest T2D evidence per patient; an older late row moves it back.

    With ``changes_path`` every micro-batch also writes, as slice
    ``batch_id=N``, the patients whose first evidence date or kind changed
    (new patients included), compared with the table as it stood before that
    batch, so a replayed batch writes the same changes.
    """
    first = (evidence.groupBy("EMPI")
             .agg(F.min(F.struct("date", "rank")).alias("_first"),
                  F.count(F.lit(1)).alias("evidence_rows")))
    kinds = F.array(*[F.lit(k) for k in EVIDENCE_KINDS])

    def shape(b):
        return b.select("EMPI", F.col("_first.date").alias("first_date"),
                        F.element_at(kinds, F.col("_first.rank") + 1).alias("first_kind"),
                        "evidence_rows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.upsert(shape(batch), version=batch_id)
        if changes_path:
            # Read back what was written: using the batch twice would run its whole aggregation twice.
            before = table.current(before=batch_id).select(
                "EMPI", F.col("first_date").alias("_d"), F.col("first_kind").alias("_k"))
            changed = (table.written(batch_id).join(before, "EMPI", "left")
                       .where(~F.col("first_date").eqNullSafe(F.col("_d"))
                              | ~F.col("first_kind").eqNullSafe(F.col("_k")))
                       .drop("_d", "_k"))
            changed.write.mode("overwrite").parquet(f"{changes_path}/batch_id={batch_id}")
    return _start(first, handle, checkpoint, "update", available_now)


# ---------------------------------------------------------------- current lab results


def start_lab_current_results(labs: DataFrame, table: KeyedTable, checkpoint: str,
                              available_now: bool = False) -> StreamingQuery:
    """Current result per accession; a correction replaces its original whenever it arrives.

    The table itself is the memory of the stream: every micro-batch is merged with the rows
    its accessions had before it, so no copy of all results is held in the executors.  The
    table also keeps each accession's distinct result texts (``result_texts``), which
    ``versions`` counts.  A micro-batch reads the table once, so long backlogs are best taken
    in few batches.
    """
    cols = [c for c in labs.columns if c != "Accession"]
    is_c = F.coalesce(F.col("Correction_Flag") == "C", F.lit(False))
    order = F.struct(is_c.alias("c"), F.col("src_file"), F.col("src_line"))
    # NULL is one result text; a control character stands for it in the set.
    text = F.coalesce(F.col("Result"), F.lit("\u0000"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = (batch.groupBy("Accession")
                .agg(F.max_by(F.struct(order.alias("order"), *cols), order).alias("_row"),
                     F.collect_set(text).alias("result_texts")))
        if table.exists():
            before = table.current(before=batch_id).select(
                F.col("Accession").alias("_key"), F.struct(order.alias("order"), *cols).alias("_old"),
                F.col("result_texts").alias("_texts"))
            newer = F.col("_old").isNull() | (F.col("_row.order") >= F.col("_old.order"))
            rows = (rows.join(before, F.col("Accession").eqNullSafe(F.col("_key")), "left")
                    .select("Accession", F.when(newer, F.col("_row")).otherwise(F.col("_old")).alias("_row"),
                            F.when(F.col("_texts").isNull(), F.col("result_texts"))
                            .otherwise(F.array_union("_texts", "result_texts")).alias("result_texts")))
        # A correction wins over all originals, so the current row tells whether there was one.
        table.upsert(rows.select("Accession", *[F.col("_row")[c].alias(c) for c in cols],
                                 F.size("result_texts").cast("bigint").alias("versions"),
                                 F.col("_row.order.c").alias("corrected"), "result_texts"), version=batch_id)
    return _start(labs, handle, checkpoint, "append", available_now)


# ---------------------------------------------------------------- kidney alerts


def egfr_stream(vitals: DataFrame, labs: DataFrame, demographics: DataFrame,
                concepts: ConceptCatalog) -> DataFrame:
    """(EMPI, Date, eGFR) per streamed creatinine or eGFR reading.

    Creatinine readings get their estimate through a stream-static join to
    demographics (one row per patient).
    """
    def part(df, cre, egfr, date_col):
        c, e = concepts[cre].predicate(), concepts[egfr].predicate()
        kinds = F.array_compact(F.array(F.when(e, F.lit("eGFR")), F.when(c, F.lit("creatinine"))))
        return (df.where(concepts[cre].filter() | concepts[egfr].filter())
                .select("EMPI", parse_event_date(date_col).alias("Date"),
                        parse_number("Result").alias("value"), F.explode(kinds).alias("kind")))
    rows = (part(vitals, "creatinine_phy", "egfr_phy", "Date")
            .unionByName(part(labs, "creatinine_lab", "egfr_lab", "Seq_Date_Time")))
    demo = demographics.select("EMPI", F.col("Gender").alias("_g"), F.col("Race").alias("_r"),
                               parse_number("Age").alias("_a"))
    joined = rows.join(demo, "EMPI", "left")
    calc = egfr_from_creatinine(F.col("value"), F.col("_g"), F.col("_r"), F.col("_a"))
    return joined.select("EMPI", "Date", F.when(F.col("kind") == "eGFR", F.col("value"))
                         .otherwise(calc).alias("eGFR"))


_DAY_MICROS = 86_400_000_000
ALERT_OUTPUT = "EMPI string, first_low timestamp_ntz, alert_date timestamp_ntz, low_readings long"
ALERT_STATE = "dates array<long>, low_readings long"


def _alert_update(key, batches, state):
    """Per-patient alert state: low-reading times (epoch microseconds) that can still matter.

    The first low reading f is the minimum; the alert is the earliest low
    reading at least 30 days after f.  A new reading can only move both
    earlier, so readings after the current alert can never become the alert
    and are dropped: the state holds the readings of at most 30 days after f,
    plus the alert, however long the patient's history.
    """
    import numpy as np
    import pandas as pd

    if state.exists:
        dates, count = state.get
        kept = set(dates)
    else:
        kept, count = set(), 0
    span = ALERT_SPAN_DAYS * _DAY_MICROS

    def prune(values):
        if not values:
            return values, None, None
        first = min(values)
        later = [d for d in values if d - first >= span]
        alert = min(later) if later else None
        if alert is not None:
            values = {d for d in values if d <= alert}
        return values, first, alert

    for pdf in batches:
        count += len(pdf)
        stamps = pdf["Date"].dropna()
        if len(stamps):
            kept.update(int(x) for x in stamps.values.astype("datetime64[us]").astype(np.int64))
            kept, _, _ = prune(kept)
    kept, first, alert = prune(kept)
    state.update((sorted(kept), int(count)))
    if alert is not None:
        def ts(micros):
            return pd.Timestamp(np.datetime64(micros, "us"))
        yield pd.DataFrame({"EMPI": [key[0]], "first_low": [ts(first)], "alert_date": [ts(alert)],
                            "low_readings": [int(count)]})


def start_ckd_alerts(readings: DataFrame, table: KeyedTable, checkpoint: str,
                     available_now: bool = False) -> StreamingQuery:
    """Alert once eGFR below 60 has persisted 30 whole days.

    A custom stateful operator per patient (``applyInPandasWithState``): the
    state is the low readings that can still become the alert (see
    ``_alert_update``) and the count of low readings.  The alert is recomputed
    whenever readings arrive, so a late reading moves both dates; rows of one
    patient reach the operator in Arrow batches, so even a patient with a
    large share of the readings is processed in bounded memory.
    """
    from pyspark.sql.streaming.state import GroupStateTimeout

    low = readings.where(F.col("eGFR") < EGFR_ALERT_THRESHOLD).select("EMPI", "Date")
    alerts = low.groupBy("EMPI").applyInPandasWithState(
        _alert_update, ALERT_OUTPUT, ALERT_STATE, "update", GroupStateTimeout.NoTimeout)

    def shape(b):
        return b
    return _start(alerts, _keyed_upsert(table, shape), checkpoint, "update", available_now)


# ---------------------------------------------------------------- late-row monitor


def start_late_row_monitor(vitals: DataFrame, table: KeyedTable, checkpoint: str,
                           available_now: bool = False) -> StreamingQuery:
    """Per delivered vitals file: rows, undated rows, and rows older than the watermark.

    The watermark of a file is the latest event date of all earlier files
    minus 30 days.  Earlier files' latest dates are read back from the output
    table, one row per file, so the stream keeps no state of its own.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        # Files are read once: all that follows needs only how often each date occurs in each file.
        days = (batch.groupBy("src_file", parse_event_date("Date").alias("d"))
                .agg(F.count(F.lit(1)).alias("n")).persist())
        stats = days.groupBy("src_file").agg(F.sum("n").alias("rows"),
                                             F.sum(F.when(F.col("d").isNull(), F.col("n")).otherwise(0)).alias("undated"),
                                             F.max("d").alias("max_date"))
        files = stats.select("src_file", "max_date")
        if table.exists():
            files = table.current(before=batch_id).select("src_file", "max_date").join(
                stats.select("src_file"), "src_file", "left_anti").unionByName(files)
        # One row per delivered file: ordering the whole catalogue is cheap.
        w = Window.orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
        marks = files.withColumn("watermark", F.max("max_date").over(w)
                                 - F.expr(f"INTERVAL {LATE_ALLOWANCE_DAYS} DAYS"))
        marks = F.broadcast(marks.join(stats.select("src_file"), "src_file", "left_semi")
                            .select("src_file", "watermark"))
        late = (days.join(marks, "src_file").groupBy("src_file")
                .agg(F.sum(F.when(F.col("d") < F.col("watermark"), F.col("n")).otherwise(0)).alias("late"),
                     F.first("watermark").alias("watermark")))
        out = stats.join(late, "src_file").select("src_file", "rows", "undated", "late",
                                                   "watermark", "max_date")
        table.upsert(out, version=batch_id)
        days.unpersist()
    return _start(vitals, handle, checkpoint, "append", available_now)


# ---------------------------------------------------------------- staging raw files


def start_stage_extract_files(lines: DataFrame, staged_path: str, quarantine_path: str,
                              checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Stage raw extract files as they land; bad lines go to a quarantine table.

    Every file arrives whole within one micro-batch (one file per batch), so
    its header travels with its lines.  A file whose header lacks a required
    field is quarantined whole.  Each batch writes the slice ``batch_id=N`` of
    both tables; a replayed batch overwrites its own slice.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        staged, quarantine = staging.stage_extract_lines(batch, validate=False,
                                                         bad_header="quarantine")
        staged.write.mode("overwrite").parquet(f"{staged_path}/batch_id={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}")
    return _start(lines, handle, checkpoint, "append", available_now)


def read_appended(spark: SparkSession, path: str) -> DataFrame:
    """The rows of an append table written by batch slices, without the slice column."""
    return spark.read.parquet(path).drop("batch_id")
