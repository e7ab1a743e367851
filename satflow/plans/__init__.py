"""Jobs: the operators wired to the ledger dumps and to stored tables.

Every job takes the Spark session and the folder holding the dumps (one
Parquet dataset per table) and returns a DataFrame; jobs that store tables
take an output folder, which defaults to a fresh folder under the session's
``spark.checkpoint.dir``.
"""
