"""Jobs: each reads the tables of a data folder, composes operators and
returns the result as a DataFrame (after writing its report, where it has one).

Every job takes ``(spark, data_dir)``; ``data_dir`` holds one Parquet table
per input, named as in :mod:`tessera.sources.tables`.
"""
