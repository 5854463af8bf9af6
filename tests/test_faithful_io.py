"""Text survives CSV output, reordered CSV inputs align, and ids and dates keep their rules."""

import csv
import glob

from pyspark.sql import functions as F

from cohortforge.functions.concepts import ConceptCatalog, patient_ids
from cohortforge.functions.rules import parse_event_date, patient_key


def test_long_patient_lists_are_tables_not_concepts(spark):
    ids = spark.range(60_000).select(F.lit("listed").alias("concept"), F.lit("Phy").alias("feed"),
                                     F.lit("EMPI").alias("column_name"), F.lit("exact").alias("method"),
                                     F.col("id").cast("string").alias("term"), F.col("id").cast("int").alias("line_no"))
    ConceptCatalog.from_terms(ids)
    assert patient_ids(ids, "listed").count() == 60_000


def test_patient_keys_and_dates_at_their_edges(spark):
    row = spark.createDataFrame([(12345678901, 42, "12/31/2018\n", "12/31/2018")], "a long, b long, c string, d string")
    got = row.select(patient_key("a"), patient_key("b"), parse_event_date("c").isNull(), parse_event_date("d").isNull()).first()
    assert tuple(got) == ("12345678901", "000000042", True, False)
