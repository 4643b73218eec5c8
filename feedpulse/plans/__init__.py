"""End-to-end jobs: each takes a SparkSession and the folder holding the stored tables.

Every job reads the tables it needs from that folder (one Parquet dataset per
table: ``<folder>/<name>.parquet``) and returns the result as a DataFrame.
Jobs that write (tables, streams) write under the session's checkpoint folder
and return what they read back.
"""
