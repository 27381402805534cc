"""Named jobs: each reads the raw feeds below a base folder and returns the
job's result as a DataFrame.  Signature: ``job(spark, base_dir)``."""
