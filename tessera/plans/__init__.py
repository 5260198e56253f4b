"""Jobs: each function takes a SparkSession and the folder holding the input
tables, and returns the job's result as a DataFrame.  Jobs that must keep
outputs (quarantine tables, assignments, models) write them under the
session's work folder (see :mod:`tessera.session`)."""
