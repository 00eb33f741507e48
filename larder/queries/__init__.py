"""Predefined queries. Each takes a SparkSession and a data folder, and returns a DataFrame.

The folder holds the Parquet tables listed in ``larder.queries.inputs``. Queries that run a job write their
tables to a new folder under ``spark.checkpoint.dir``; to choose the output folder or the settings, call the job
in ``larder.plans`` or ``larder.streaming`` directly.
"""
