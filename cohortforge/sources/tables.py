"""Loading the clinical tables of one extract.

An extract is a folder holding one Parquet table per feed.  Feed codes follow
the record system's naming: Phy (vitals and findings), Lab, Med, Dia and Enc.
Every feed column is text as delivered, plus the delivery columns ``src_file``
and ``src_line`` that say which extract file and line a row came from.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from cohortforge.functions.concepts import ConceptCatalog

# Feed code -> table name.
FEED_TABLES = {"Phy": "vitals", "Lab": "labs", "Med": "medications",
               "Dia": "diagnoses", "Enc": "encounters"}

# Feed code -> the column holding the event date of a row.
EVENT_DATE_COLUMNS = {"Phy": "Date", "Lab": "Seq_Date_Time", "Med": "Medication_Date",
                      "Dia": "Date", "Enc": "Admit_Date"}

# Feed code -> the columns that term lists match.
ITEM_COLUMNS = {"Phy": ("Concept_Name",), "Lab": ("Group_Id", "Test_Description"), "Med": ("Medication",),
                "Dia": ("Diagnosis_Name", "Code"), "Enc": ("Clinic_Name",)}

# Feed code -> the text columns of its table, as delivered.
FEED_COLUMNS = {
    "Phy": ("EMPI", "Date", "Concept_Name", "Code_Type", "Code", "Result", "Units", "Provider", "Clinic",
            "Hospital", "Inpatient_Outpatient", "Encounter_number"),
    "Lab": ("EMPI", "Seq_Date_Time", "Group_Id", "Test_Id", "Test_Description", "Result", "Result_Text",
            "Abnormal_Flag", "Reference_Units", "Reference_Range", "Specimen_Type", "Correction_Flag",
            "Test_Status", "Clinic", "Inpatient_Outpatient", "Encounter_number", "Accession"),
    "Med": ("EMPI", "Medication_Date", "Medication", "Code_Type", "Code", "Quantity", "Clinic",
            "Inpatient_Outpatient", "Encounter_number"),
    "Dia": ("EMPI", "Date", "Diagnosis_Name", "Code_Type", "Code", "Diagnosis_Flag", "Provider", "Clinic",
            "Inpatient_Outpatient", "Encounter_number"),
    "Enc": ("EMPI", "Admit_Date", "Discharge_Date", "Clinic_Name", "Inpatient_Outpatient", "Encounter_number"),
}

# The order feeds are listed in reports, also used to break ties between feeds.
FEED_ORDER = ("Phy", "Lab", "Med", "Dia", "Enc")

# Loaded term catalogues, keyed by application and the term table's files, so
# jobs of one application read a term table once; rewritten files reload.
_CATALOGS: dict[tuple, ConceptCatalog] = {}


class Tables:
    """Lazy access to the tables of one extract folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def feed(self, code: str) -> DataFrame:
        return self.table(FEED_TABLES[code])

    @property
    def subjects(self) -> DataFrame:
        return self.table("subjects")

    @property
    def demographics(self) -> DataFrame:
        return self.table("demographics")

    @property
    def contacts(self) -> DataFrame:
        return self.table("contacts")

    @property
    def encounters(self) -> DataFrame:
        return self.table("encounters")

    @property
    def vitals(self) -> DataFrame:
        return self.table("vitals")

    @property
    def labs(self) -> DataFrame:
        return self.table("labs")

    @property
    def medications(self) -> DataFrame:
        return self.table("medications")

    @property
    def diagnoses(self) -> DataFrame:
        return self.table("diagnoses")

    @property
    def concept_terms(self) -> DataFrame:
        return self.table("concept_terms")

    @property
    def variable_values(self) -> DataFrame:
        return self.table("variable_values")

    @property
    def study_variables(self) -> DataFrame:
        return self.table("study_variables")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def chart_reviews(self) -> DataFrame:
        return self.table("chart_reviews")

    @cached_property
    def concepts(self) -> ConceptCatalog:
        terms = self.concept_terms
        key = (self.spark.sparkContext.applicationId, tuple(sorted(terms.inputFiles())))
        if key not in _CATALOGS:
            _CATALOGS[key] = ConceptCatalog.from_terms(terms)
        return _CATALOGS[key]
