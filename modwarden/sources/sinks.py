"""Result tables written so that a replayed batch replaces itself.

Each write names a batch; the table is partitioned by ``batch_id`` and a
write overwrites only its own partition.  A job restarted after a
failure therefore rewrites the same batch instead of appending it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from modwarden.schemas import RESULT_FIELDS


def write_batch(df: DataFrame, table: str, batch_id: str | int, fmt: str = "parquet") -> None:
    """Write ``df`` as batch ``batch_id`` of ``table``, replacing an earlier write of that batch.

    A batch without rows is written too: it replaces earlier rows and can be read back.
    """
    df.write.mode("overwrite").format(fmt).save(f"{table}/batch_id={batch_id}")


def append_result_table(results: DataFrame, table: str, batch_id: str | int, fmt: str = "parquet") -> None:
    """Append moderated rows to a result table with exactly the eight result columns."""
    write_batch(results.select(*RESULT_FIELDS), table, batch_id, fmt)


def read_result_table(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """All batches of a result table, eight columns."""
    return spark.read.format(fmt).load(table).select(*RESULT_FIELDS)
