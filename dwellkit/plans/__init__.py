"""Table-level jobs: each reads the tables it needs from a folder and runs operators.

Every job takes ``(spark, source_dir)``: the folder holding the Parquet
tables by name.  Jobs that write tables put them in a fresh folder below
the shared ``spark.checkpoint.dir`` and return what they wrote.
"""
