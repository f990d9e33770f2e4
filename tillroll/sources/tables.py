"""Reading the stored tables of a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schema import LINE_COLUMNS, LINE_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def conform_lines(df: DataFrame) -> DataFrame:
    """Select the eight line columns in order, cast to the line schema."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in LINE_SCHEMA.fields])


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """The stored invoice-line table at ``path`` (Parquet), in the line schema.

    Column pruning and filters of later operators reach this scan.
    """
    return conform_lines(spark.read.parquet(path))


def read_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_lines(spark, table_path(data_dir, "invoice_lines"))


__all__ = ["LINE_COLUMNS", "conform_lines", "read_invoice_lines", "read_table", "scan_lines", "table_path"]
