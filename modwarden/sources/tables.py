"""Stored input tables, read with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from modwarden.schemas import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet", schema: StructType | None = None
) -> DataFrame:
    """Read one of the stored inputs (``comment_messages``, ``search_responses``,
    ``thread_pages``, ``lexicon_terms``, ``review_labels``) from ``data_dir``.

    The schema is always given, never inferred; Parquet then reads only the
    columns a query uses and pushes filters to the scan.  ``schema`` may name
    a subset of the nested fields (see ``modwarden.schemas``) so that array
    columns are read only as deep as a job needs.
    """
    reader = spark.read.format(fmt)
    chosen = schema or TABLE_SCHEMAS.get(name)
    if chosen is not None:
        reader = reader.schema(chosen)
    return reader.load(table_path(data_dir, name))
