"""Built-in jobs. Each is a function of `(spark, data_dir)` that returns a DataFrame.

A job reads its inputs from the Parquet tables in `data_dir` and composes the library's operators.
Jobs that write tables also take an `output_dir`; rerunning a job with the same directory resumes
it. If `output_dir` is omitted, they write to a new directory under `spark.checkpoint.dir`.
"""
