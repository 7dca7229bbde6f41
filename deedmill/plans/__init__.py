"""Batch jobs. Each takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write output take their output paths as additional arguments. An omitted path defaults to
a new directory under ``spark.checkpoint.dir``. Where a job can be expressed in plain SQL, ``sql/``
contains a reference query with the job's name, and the tests check the job's result against it.
"""
