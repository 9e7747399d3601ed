"""Runnable jobs.  Each takes a SparkSession and the folder holding the
Parquet tables (``<folder>/<table>.parquet``) and returns a DataFrame.
Jobs that write files take an output folder, defaulting to a fresh folder
under the session's shared checkpoint folder."""
