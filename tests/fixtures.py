"""Small invented feeds and term lists for rule tests.

Every patient, order, diagnosis and result here is made up for the tests.
"""

from cohortforge.functions.concepts import ConceptCatalog

TERMS_SCHEMA = "concept string, feed string, column_name string, method string, term string, line_no int"
TERMS = [
    ("hba1c_phy", "Phy", "Concept_Name", "exact", "Hemoglobin A1c", 1),
    ("hba1c_lab", "Lab", "Group_Id", "exact", "HbA1c", 1),
    ("weight_phy", "Phy", "Concept_Name", "exact", "Weight", 1),
    ("bmi_phy", "Phy", "Concept_Name", "exact", "BMI", 1),
    ("creatinine_phy", "Phy", "Concept_Name", "exact", "Creatinine", 1),
    ("creatinine_lab", "Lab", "Group_Id", "exact", "Creatinine", 1),
    ("egfr_phy", "Phy", "Concept_Name", "exact", "eGFR", 1),
    ("egfr_lab", "Lab", "Group_Id", "exact", "eGFR", 1),
    ("t1d_rx", "Med", "Medication", "pattern", "insulin", 1),
    ("t1d_rx", "Med", "Medication", "pattern", "aspart", 2),
    ("t2d_rx", "Med", "Medication", "pattern", "metformin", 1),
    ("t1d_dx", "Dia", "Diagnosis_Name", "pattern", "type 1 diabetes", 1),
    ("t2d_dx", "Dia", "Diagnosis_Name", "pattern", "type 2 diabetes", 1),
    ("statin_rx", "Med", "Medication", "pattern", "atorvastatin", 1),
    ("lipid_rx", "Med", "Medication", "pattern", "atorvastatin", 1),
    ("lipid_rx", "Med", "Medication", "pattern", "ezetimibe", 2),
    ("diabetes_rx", "Med", "Medication", "pattern", "metformin", 1),
    ("diabetes_rx", "Med", "Medication", "pattern", "insulin", 2),
    ("insulin_rx", "Med", "Medication", "pattern", "insulin", 1),
    ("oral_dm_rx", "Med", "Medication", "pattern", "metformin", 1),
    ("renal_dx_name", "Dia", "Diagnosis_Name", "pattern", "renal failure", 1),
    ("renal_dx_code", "Dia", "Code", "exact", "N18.3", 1),
    ("esrd_dx_name", "Dia", "Diagnosis_Name", "pattern", "end stage renal", 1),
    ("esrd_dx_code", "Dia", "Code", "exact", "N18.6", 1),
]

VITALS = ("EMPI string, Date string, Concept_Name string, Code_Type string, Code string, "
          "Result string, Units string, Provider string, Clinic string, Hospital string, "
          "Inpatient_Outpatient string, Encounter_number string, src_file string, src_line bigint")
LABS = ("EMPI string, Seq_Date_Time string, Group_Id string, Test_Id string, Test_Description string, "
        "Result string, Result_Text string, Abnormal_Flag string, Reference_Units string, "
        "Reference_Range string, Specimen_Type string, Correction_Flag string, Test_Status string, "
        "Clinic string, Inpatient_Outpatient string, Encounter_number string, Accession string, "
        "src_file string, src_line bigint")
MEDS = ("EMPI string, Medication_Date string, Medication string, Code_Type string, Code string, "
        "Quantity string, Clinic string, Inpatient_Outpatient string, Encounter_number string, "
        "src_file string, src_line bigint")
DIA = ("EMPI string, Date string, Diagnosis_Name string, Code_Type string, Code string, "
       "Diagnosis_Flag string, Provider string, Clinic string, Inpatient_Outpatient string, "
       "Encounter_number string, src_file string, src_line bigint")
DEMO = ("EMPI string, Gender string, Date_of_Birth string, Age string, Language string, Race string, "
        "Marital_status string, Religion string, Is_a_veteran string, Vital_status string, "
        "Date_Of_Death string")


def catalog(spark):
    return ConceptCatalog.from_terms(spark.createDataFrame(TERMS, TERMS_SCHEMA))


def vital(empi, date, concept, result, units=None, line=1):
    return (empi, date, concept, "EPIC", None, result, units, None, None, None, "Outpatient", None,
            "Phy_00.txt", line)


def lab(empi, date, group, result, line=1, accession=None, flag="", units=None):
    return (empi, date, group, None, None, result, None, None, units, None, None, flag, "F", None,
            None, None, accession or f"A{line}", "Lab_00.txt", line)


def med(empi, date, medication, clinic=None, setting="Outpatient", line=1, src="Med_00.txt"):
    return (empi, date, medication, "RX", None, "1", clinic, setting, None, src, line)


def dia(empi, date, name, code_type="ICD10", code=None, line=1):
    return (empi, date, name, code_type, code, None, None, None, None, None, "Dia_00.txt", line)


def demo(empi, gender, age, race):
    return (empi, gender, None, age, None, race, None, None, None, "Alive", "")


def frames(spark, vitals=(), labs=(), meds=(), dias=(), demos=()):
    return (spark.createDataFrame(list(vitals), VITALS), spark.createDataFrame(list(labs), LABS),
            spark.createDataFrame(list(meds), MEDS), spark.createDataFrame(list(dias), DIA),
            spark.createDataFrame(list(demos), DEMO))
