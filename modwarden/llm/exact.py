"""Exact duplicates by an extendible-hash index on shared files.

Texts are addressed by the leading bits of a 64-bit hash.  The directory starts with one bucket
and doubles until no bucket holds more keys than its capacity, or until its finest slots are
reached, from where on keys simply chain.  Equal texts are merged by their bytes, first within
each input partition, so a text with very many copies is one entry long before it meets its
bucket.  Each task writes the buckets of one key range; different texts that share a hash form a
chain there.  Every document then looks its text up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modwarden.session import temporary_dir

#: The directory has at most 2 ** SLOT_BITS slots, which bounds what the driver holds.
SLOT_BITS = 12
BUCKET_KEYS = 100_000


def build_directory(slot_keys: dict[int, int], bucket_keys: int = BUCKET_KEYS, slot_bits: int = SLOT_BITS) -> list[int]:
    """The bucket, named by its first slot, of each of the ``2 ** slot_bits`` slots."""
    depth, overfull = 0, [0]
    buckets = [0] * (1 << slot_bits)
    while overfull and depth < slot_bits:
        depth += 1
        width, split = 1 << (slot_bits - depth), []
        for first in overfull:
            if sum(slot_keys.get(s, 0) for s in range(first, first + 2 * width)) > bucket_keys:
                buckets[first + width:first + 2 * width] = [first + width] * width
                split += [first, first + width]
        overfull = split
    return buckets


def exact_duplicates(docs: DataFrame, bucket_keys: int = BUCKET_KEYS,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document.

    Texts are equal if their bytes are; null counts as empty.  Of equal texts the row with the
    largest id is kept; rows that share that id are all kept.  An empty table gives an empty
    result.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    key, digest = F.xxhash64("text").alias("key"), F.sha2("text", 256).alias("digest")
    slot = F.shiftrightunsigned("key", 64 - SLOT_BITS).cast("int")
    entries = f"{temporary_dir(spark, 'text-index')}/entries"
    (texts.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
     .select(key, digest, "keep_id", "group_size").write.parquet(entries))

    merged = spark.read.parquet(entries)
    slot_keys = {r.slot: r["count"] for r in merged.groupBy(slot.alias("slot")).count().collect()}
    directory = F.lit(build_directory(slot_keys, bucket_keys))
    bucket: Column = F.get(directory, slot).alias("bucket")
    index = f"{temporary_dir(spark, 'text-index')}/buckets"
    (merged.select(bucket, "key", F.struct("digest", "keep_id", "group_size").alias("entry"))
     .repartitionByRange("bucket").groupBy("bucket", "key").agg(F.collect_list("entry").alias("chain"))
     .write.partitionBy("bucket").parquet(index))

    chains = spark.read.schema("key long, chain array<struct<digest:string,keep_id:{0},group_size:long>>, bucket int".format(
        texts.schema["doc_id"].dataType.simpleString())).parquet(index)
    wanted = texts.select("doc_id", key, digest).withColumn("bucket", bucket)
    entry = F.filter("chain", lambda e: e["digest"] == F.col("digest"))[0]
    return wanted.join(chains, ["bucket", "key"]).select("doc_id", entry.alias("e"), "digest").select(
        "doc_id", "e.keep_id", "e.group_size", F.col("doc_id").eqNullSafe(F.col("e.keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))
