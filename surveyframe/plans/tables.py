"""Loading the landed tables of one landing folder.

Every job takes the folder that holds ``<table>.parquet`` for each landed
table.  Reads are lazy parquet scans, so projections and filters of the
jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The landed table ``name`` under ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def export_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(export_jobs, export_records, export_archives)``."""
    return (
        table(spark, folder, "export_jobs"),
        table(spark, folder, "export_records"),
        table(spark, folder, "export_archives"),
    )
