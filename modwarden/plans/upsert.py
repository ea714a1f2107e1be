"""A comments table kept current by merging crawled pages, keyed by comment_id.

Layout under the table folder:

* ``snapshots/v=N`` -- the table after merge N;
* ``ledger/v=N``    -- the page_ids merge N consumed; writing it commits N.

A merge reads only pages not yet in the ledger, so merging the same
pages again changes nothing, and a newer fetch of a comment replaces the
older version.  A merge that dies before its ledger entry leaves an
uncommitted snapshot that the next merge overwrites.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.operators.threads import flatten_comment_threads

COLUMNS = ["comment_id", "thread_id", "video_id", "is_reply", "text", "user_id",
           "published_at", "like_count", "fetched_at", "versions"]
_VERSION_FIELDS = ["fetched_at", "page_id", "thread_id", "video_id", "is_reply", "text", "user_id",
                   "published_at", "like_count"]


def comment_versions(pages: DataFrame) -> DataFrame:
    """Every top-level comment and kept reply of every page row that has a comment id."""
    flat = flatten_comment_threads(pages, extra=["fetched_at"], with_ids=True)
    return flat.where(F.col("comment_id").isNotNull()).select(
        "comment_id", "thread_id", "video_id", (F.col("reply_pos") > 0).alias("is_reply"), "text",
        "user_id", F.col("timestamp").alias("published_at"), "like_count", "fetched_at", "page_id",
    )


def _latest(versions: DataFrame) -> DataFrame:
    """One row per comment_id: the newest version (fetched_at, then page_id) and the page rows seen."""
    return versions.groupBy("comment_id").agg(
        F.max(F.struct(*_VERSION_FIELDS)).alias("k"),
        F.countDistinct("page_id").alias("versions"),
    )


def _committed(spark: SparkSession, table: str) -> int | None:
    """The newest committed version; None if there is no table yet.  Any other error is raised."""
    try:
        row = spark.read.parquet(f"{table}/ledger").agg(F.max("v")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return None if row is None or row[0] is None else int(row[0])


def merge_pages(spark: SparkSession, pages: DataFrame, table: str) -> int | None:
    """Merge stored pages into the comments table at ``table``; returns the committed version."""
    current = _committed(spark, table)
    if current is not None:
        seen = spark.read.parquet(f"{table}/ledger").select("page_id")
        pages = pages.join(seen, "page_id", "left_anti")
        if pages.select("page_id").isEmpty():
            return current
    incoming = _latest(comment_versions(pages))
    page_ids = pages.select("page_id").distinct()
    if current is None:
        merged = incoming
    else:
        old = spark.read.parquet(f"{table}/snapshots/v={current}")
        old = old.select("comment_id", F.struct(*_VERSION_FIELDS).alias("k"), "versions")
        o, n = old.alias("o"), incoming.alias("n")
        merged = o.join(n, "comment_id", "full_outer").select(
            "comment_id",
            F.greatest(F.col("o.k"), F.col("n.k")).alias("k"),
            (F.coalesce(F.col("o.versions"), F.lit(0)) + F.coalesce(F.col("n.versions"), F.lit(0))).alias("versions"),
        )
    version = 0 if current is None else current + 1
    merged.select("comment_id", "k.*", "versions").write.mode("overwrite").parquet(
        f"{table}/snapshots/v={version}"
    )
    page_ids.withColumn("v", F.lit(version)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("v").parquet(f"{table}/ledger")
    return version


def read_comments(spark: SparkSession, table: str) -> DataFrame:
    """The committed comments table."""
    v = _committed(spark, table)
    if v is None:
        return spark.createDataFrame([], "comment_id string")
    return spark.read.parquet(f"{table}/snapshots/v={v}").select(*COLUMNS)
