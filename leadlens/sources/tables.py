"""Table readers.

Tables are parquet folders or files named ``<name>.parquet`` inside a data
folder.  Readers stay lazy so that Catalyst prunes columns and pushes
filters into the scan of whatever the caller selects later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def read_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed visit table (one row per visit, session and lead)."""
    return read_table(spark, data_dir, "visits")


def read_lead_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """New leads to score: the visit columns without the outcome."""
    return read_table(spark, data_dir, "lead_batch")


def read_visit_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The untyped text delivery of visits."""
    return read_table(spark, data_dir, "visit_text")


def read_whatif(spark: SparkSession, data_dir: str) -> DataFrame:
    """What-if scenarios for the engagement model."""
    return read_table(spark, data_dir, "whatif_inputs")


def read_category_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected levels per category dimension, in business order."""
    return read_table(spark, data_dir, "category_levels")
