"""Readers for raw exports: text-only Parquet tables and bronze CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {"header": "true", "sep": ";", "encoding": "ISO-8859-1", "escape": '"'}


def export_path(root: str, domain: str) -> str:
    """Location of one domain's export below an export root."""
    return f"{root.rstrip('/')}/{domain}.parquet"


def read_export(spark: SparkSession, root: str, domain: str) -> DataFrame:
    """One domain's raw export, every column text, exactly as exported."""
    return spark.read.parquet(export_path(root, domain))


def read_bronze(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Bronze CSV files: `;`-separated Latin-1 with a header, all columns text.

    A quote inside a quoted field is doubled; a backslash is an ordinary character.

    Empty fields are NULL, short rows are padded with NULL and extra fields
    dropped.  Callers may pass further reader options (quote, escape, ...).
    """
    return spark.read.options(**{**CSV_OPTIONS, **options}).csv(path)
