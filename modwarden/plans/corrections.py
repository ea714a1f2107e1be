"""Result tables corrected by moderators' decisions.

Both tables are written by one job into a new version of their folder, so a message moves from one
to the other in a single step.  A version counts once its job is complete; readers take the newest
one, and a job that dies halfway leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from modwarden.operators.routing import FLAGGED_TABLE, NORMAL_TABLE, project_results
from modwarden.schemas import RESULT_FIELDS, RESULT_ROW
from modwarden.session import subfolders

VERSIONED_ROW = T.StructType([*RESULT_ROW.fields, T.StructField("table_name", T.StringType())])


def decide(moderated: DataFrame, review_labels: DataFrame, flagged: str = FLAGGED_TABLE, normal: str = NORMAL_TABLE) -> DataFrame:
    """``moderated`` with ``review_label``, ``final_label``, the ``table_name`` it asks for, and whether that is new.

    ``review_labels`` has one decision per message; those about other messages have no effect.
    """
    final = F.coalesce("review_label", "sentiment")
    decided = moderated.drop("table_name", "review_label").join(review_labels, "message_id", "left").withColumn("final_label", final)
    table = lambda label: F.when(label.eqNullSafe("hate"), flagged).otherwise(normal)
    return decided.withColumn("table_name", table(F.col("final_label"))).withColumn(
        "moved", F.col("table_name") != table(F.col("sentiment")))


def _fingerprint(rows: DataFrame) -> tuple:
    """Equal for tables with the same rows, in whatever order."""
    return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64(*VERSIONED_ROW.names).cast("decimal(38,0)"))).first())


def _versions(spark: SparkSession, folder: str) -> list[int]:
    return sorted(int(name.removeprefix("version=")) for name in subfolders(spark, folder))


def read_version(spark: SparkSession, folder: str, version: int | None = None) -> DataFrame:
    """Both tables of the newest version, or of another one: the result columns and ``table_name``."""
    chosen = _versions(spark, folder)[-1] if version is None else version
    return spark.read.schema(VERSIONED_ROW).parquet(f"{folder}/version={chosen}")


def read_corrected_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the corrected tables as it stands: the eight result columns."""
    return read_version(spark, folder).where(F.col("table_name") == name).select(*RESULT_FIELDS)


def apply_decisions(decided: DataFrame, folder: str) -> int:
    """Write both tables of the rows of :func:`decide` under ``folder``; returns the version that holds them.

    The ``sentiment`` of a table row is the final label.  If the newest version has the same rows
    already, nothing is written.
    """
    spark = decided.sparkSession
    rows = project_results(decided.withColumn("sentiment", F.col("final_label")), keep=["table_name"]).select(*VERSIONED_ROW.names)
    versions = _versions(spark, folder)
    if versions and _fingerprint(rows) == _fingerprint(read_version(spark, folder, versions[-1])):
        return versions[-1]
    version = versions[-1] + 1 if versions else 0
    rows.write.mode("overwrite").partitionBy("table_name").parquet(f"{folder}/version={version}")
    return version
