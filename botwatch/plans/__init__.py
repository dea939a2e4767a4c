"""Jobs: each reads the tables of a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir)``, where ``data_dir``
holds one Parquet file per table (``event_store.parquet`` and so on).
"""
