"""Topics: the input topic of comment messages and the alert topic.

A topic is a folder of JSON-lines files by default (one UTF-8 message per
line), or any Spark source/sink format such as Kafka when its connector
is deployed; pass ``fmt`` and ``options``.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.schemas import ALERT_MESSAGE, COMMENT_MESSAGES, QUEUE_RECORDS


def append_messages(values: DataFrame, topic: str, fmt: str = "text", options: dict | None = None,
                    key: str | None = None) -> None:
    """Append the ``value`` column, one message per line or record; nothing present is changed.

    ``key`` names the column that tells messages apart.  A queue gets it as the record's key, in
    text form, and so does a folder of stored queue records (any file format but ``text``).
    """
    if fmt == "text":
        return values.select(F.col("value").cast("string").alias("value")).write.mode("append").options(**(options or {})).text(topic)
    records = values.select((F.col(key) if key else F.lit(None)).cast("string").cast("binary").alias("key"),
                            F.col("value").cast("binary").alias("value"))
    if fmt == "kafka":
        return records.write.format(fmt).options(**(options or {})).option("topic", topic).save()
    stored = records.select(
        "key", "value", F.lit(posixpath.basename(topic.rstrip("/"))).alias("topic"), F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"))
    stored.write.mode("append").format(fmt).options(**(options or {})).save(topic)


def read_messages(spark: SparkSession, topic: str, fmt: str = "text", options: dict | None = None) -> DataFrame:
    """Batch read of a topic folder: one ``value`` row per message."""
    return spark.read.format(fmt).options(**(options or {})).load(topic)


def read_queue(spark: SparkSession, topic: str, fmt: str = "kafka", options: dict | None = None) -> DataFrame:
    """The records of a queue topic as a stream, or those of a folder of stored records in another format."""
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return reader.option("subscribe", topic).load()
    return reader.schema(QUEUE_RECORDS).load(topic)


def record_id(records: DataFrame) -> Column:
    """What tells the messages of a topic apart: their key or, without one, their place in the topic.

    Where records have no key column at all, the place is a number with the partition in its upper 16 bits.
    """
    if "key" not in records.columns:
        return F.shiftleft(F.col("partition").cast("bigint"), 47) + F.col("offset")
    return F.coalesce(F.col("key").cast("string"), F.concat_ws("/", F.lit(""), "partition", "offset"))


def queue_messages(records: DataFrame) -> DataFrame:
    """Queue records as ``message_id, publish_time, data``; records with equal keys are one message."""
    return records.select(record_id(records).alias("message_id"), F.col("timestamp").alias("publish_time"),
                          F.col("value").alias("data"))


def read_comment_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The input topic as an unbounded stream of raw ``message_id, publish_time, data`` rows.

    Nothing is decoded, filtered or deduplicated here.  ``glob`` picks the
    message files inside ``path``; ``max_files_per_trigger`` or
    ``max_bytes_per_trigger`` bounds each micro-batch (for Kafka pass
    ``maxOffsetsPerTrigger`` in ``options``).
    """
    if fmt == "kafka":
        return queue_messages(read_queue(spark, path, fmt, options))
    reader = spark.readStream.format(fmt).options(**(options or {}))
    reader = reader.schema(COMMENT_MESSAGES)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    return reader.load(path)


def read_flagged_stream(spark: SparkSession, topic: str, max_files_per_trigger: int | None = None,
                        fmt: str = "text", options: dict | None = None) -> DataFrame:
    """The alert topic as a typed stream of flagged results (time kept as the original string).

    Unknown members are ignored and JSON null gives null.
    """
    reader = spark.readStream.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        return parse_alerts(reader.option("subscribe", topic).load())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return parse_alerts(reader.load(topic))


def keyed_alerts(records: DataFrame) -> DataFrame:
    """``message_id`` and the typed result of each record of an alert topic."""
    alert = F.from_json(F.col("value").cast("string"), ALERT_MESSAGE)
    return records.select(record_id(records).alias("message_id"), "timestamp", alert.alias("m")).select(
        "message_id", F.col("timestamp").alias("sent_at"), "m.*")


def parse_alerts(records: DataFrame) -> DataFrame:
    """The ``value`` of each record, text or binary, as a typed result."""
    return records.select(F.from_json(F.col("value").cast("string"), ALERT_MESSAGE).alias("m")).select("m.*")
