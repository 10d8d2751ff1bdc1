"""Jobs: each function reads the tables of a folder and returns its result.

Every job takes ``(spark, source)``, where ``source`` is the folder holding
the tables as ``<name>.parquet``.  Where a job's result can be stated as
plain SQL, the SQL sits beside it as a constant named ``<JOB>_SQL``; it runs
in DuckDB over the same tables and serves as an independent check.
"""
