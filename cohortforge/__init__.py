"""cohortforge: research cohorts and phenotype tables from hospital record extracts, on Spark.

The library turns pipe-delimited health-record feeds (vitals, labs, medications,
diagnoses, encounters, demographics, contacts and the study roster) into study
tables: concept matches, typed feeds, per-patient phenotypes, a longitudinal
type 2 diabetes cohort and smaller study extracts.  Every job is a composition of
DataFrame operations that Catalyst plans; nothing is collected to the driver
except bounded configuration such as term lists.

Layout:
  functions/  Column builders: date and number rules, concept predicates, eGFR.
  sources/    Table loading, raw pipe-delimited extracts, sinks.
  operators/  Reusable DataFrame operators (periods, carry-forward, profiles).
  plans/      The study jobs, DataFrame in, DataFrame out.
  streaming/  Structured Streaming versions of the incremental jobs.
  jobs.py     Entry functions taking (spark, tables_folder).
"""

__version__ = "0.1.0"
