"""End-to-end jobs: each reads the input tables of one folder and returns a DataFrame.

Every job function has the signature ``(spark, base_dir) -> DataFrame``,
where ``base_dir`` holds the input tables as ``<name>.parquet``.
"""
