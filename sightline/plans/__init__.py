"""The warehouse's jobs, composed from sources, functions and operators.

Each module offers DataFrame-level functions (tables in, table out) and job
functions ``*_job(spark, data_dir, ...)`` that read the stored tables of a data
folder, run the work, publish to a table store when the job publishes, and
return the result as a DataFrame.
"""
