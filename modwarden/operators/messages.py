"""Topic messages <-> comment records.

:func:`decode_comments` turns raw payloads into typed comment rows and
gives every message it cannot accept a reason, so a bad payload is
quarantined instead of failing the micro-batch it arrives in (and every
replay of it).  :func:`encode_records` is the inverse used for the alert
topic; members the decoder did not know travel in ``extras`` and are
merged back.

Both are plain column expressions over Spark's variant type: no Python
runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modwarden.schemas import COMMENT_FIELDS, RESULT_FIELDS

REJECT_REASONS = ["bad_utf8", "bad_json", "not_object", "no_text"]


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work at least one partition per core.

    A large topic arrives in many splits and passes through untouched; a
    source that Spark cannot split (one file with one row group) is
    distributed round-robin so that decoding and cleaning do not run in a
    single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


# Up to this many repeated message ids (8 bytes each) are broadcast to split the
# topic into single and repeated deliveries; beyond it the whole topic is deduplicated.
MAX_BROADCAST_REPEATED_IDS = 2_000_000


def unique_deliveries(messages: DataFrame, max_broadcast_ids: int = MAX_BROADCAST_REPEATED_IDS) -> DataFrame:
    """One row per message_id (repeated deliveries of a message are identical rows).

    Only message ids cross a shuffle to find the repeated ones (a
    map-side-combined count over one 8-byte column).  When their number is
    within ``max_broadcast_ids`` they are broadcast: messages delivered
    once pass through without any shuffle, and only the repeated rows are
    deduplicated -- so however hot one repeated id is, its copies are
    combined inside each task first.  Beyond the bound every row is
    deduplicated with one hash aggregate.
    """
    rows = spread(messages.select("message_id", "publish_time", "data"))
    repeated = rows.groupBy("message_id").count().where(F.col("count") > 1).select("message_id")
    if repeated.count() > max_broadcast_ids:
        return rows.distinct()
    ids = F.broadcast(repeated)
    once = rows.join(ids, "message_id", "left_anti")
    again = rows.join(ids, "message_id", "left_semi").distinct()
    return once.unionByName(again)


def _string_member(members: Column, name: str) -> Column:
    value = F.try_element_at(members, F.lit(name))
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def _single_value(text: Column) -> Column:
    """``array<variant>`` of the payload's JSON value and its digest; anything else if it isn't one value.

    Spark's JSON parser stops after the first complete value.  The payload is therefore parsed as
    the first of two array elements, the second being a digest of the payload, which text that
    ends the array early or adds elements cannot put in its place.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',"'), F.sha2(text, 256), F.lit('"]'))
    return F.try_parse_json(wrapped).try_cast("array<variant>")


def decode_comments(messages: DataFrame, dedupe: bool = True) -> DataFrame:
    """Decode ``message_id, publish_time, data`` into comment records.

    Output: message_id, publish_time, the six comment fields (each the
    member's string exactly, null when missing or not a string), extras
    (every other member as JSON text) and error -- null for accepted
    messages, else the first failed check: 'bad_utf8', 'bad_json',
    'not_object' or 'no_text'.  Rejected rows carry only message_id,
    publish_time and error.
    """
    src = unique_deliveries(messages) if dedupe else messages
    text = F.col("data").cast("string")
    utf8 = F.is_valid_utf8(text)
    # An object may repeat a member name; its last value counts.
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = src.select("message_id", "publish_time", utf8.alias("_utf8"), F.when(utf8, F.sha2(text, 256)).alias("_digest"),
                        F.when(utf8, _single_value(text)).alias("_pair"))
    single = (F.size("_pair") == 2) & (F.get("_pair", F.lit(1)).try_cast("string") == F.col("_digest"))
    staged = parsed.select("message_id", "publish_time", "_utf8", F.coalesce(single, F.lit(False)).alias("_single"),
                           F.get("_pair", F.lit(0)).try_cast("map<string,variant>").alias("_m"))
    m = F.col("_m")
    error = (
        F.when(~F.col("_utf8"), "bad_utf8")
        .when(~F.col("_single"), "bad_json")
        .when(m.isNull(), "not_object")
        .when(~F.coalesce(F.schema_of_variant(F.try_element_at(m, F.lit("text"))) == "STRING", F.lit(False)),
              "no_text")
    )
    # The reason is computed once in its own projection; every field then tests the column.
    checked = staged.withColumn("error", error)
    ok = F.col("error").isNull()
    known = F.array(*[F.lit(f) for f in COMMENT_FIELDS])
    extras = F.transform_values(
        F.map_filter(m, lambda k, v: ~F.array_contains(known, k)), lambda k, v: F.to_json(v)
    )
    return checked.select(
        "message_id", "publish_time",
        *[F.when(ok, _string_member(m, f)).alias(f) for f in COMMENT_FIELDS],
        F.when(ok, extras).alias("extras"),
        "error",
    )


def accepted(decoded: DataFrame) -> DataFrame:
    """Messages that decoded into a comment."""
    return decoded.where(F.col("error").isNull())


def rejected(decoded: DataFrame) -> DataFrame:
    """The quarantine: messages that did not decode, with their reason."""
    return decoded.where(F.col("error").isNotNull()).select("message_id", "publish_time", "error")


def encode_value(extras_col: str | None = "extras", timestamp_col: str = "timestamp") -> Column:
    """JSON text of one moderated comment.

    Members: the original timestamp string, the six comment fields, score
    and sentiment, plus every extras member with its original value; the
    computed score and sentiment win over same-named extras.  Nulls are
    written as JSON null.
    """
    pairs = []
    for f in RESULT_FIELDS:
        source = timestamp_col if f == "timestamp" else f
        pairs += [F.lit(f), F.col(source).cast("variant")]
    fields = F.create_map(*pairs)
    if extras_col is None:
        return F.to_json(fields)
    names = F.array(*[F.lit(f) for f in RESULT_FIELDS])
    carried = F.transform_values(
        F.map_filter(F.coalesce(F.col(extras_col), F.create_map().cast("map<string,string>")),
                     lambda k, v: ~F.array_contains(names, k)),
        lambda k, v: F.parse_json(v),
    )
    return F.to_json(F.map_concat(carried, fields))


def encode_records(moderated: DataFrame, key: str = "message_id") -> DataFrame:
    """``key, value``: one JSON message per moderated comment (see :func:`encode_value`).

    ``moderated`` carries the decoded string ``timestamp``, the other comment
    fields, ``score``, ``sentiment`` and ``extras``.
    """
    extras = "extras" if "extras" in moderated.columns else None
    return moderated.select(key, encode_value(extras).alias("value"))


def encode_comments(comments: DataFrame, keys: list[str]) -> DataFrame:
    """``keys..., value``: the six comment fields as one JSON message, nulls kept."""
    pairs = []
    for f in COMMENT_FIELDS:
        pairs += [F.lit(f), F.col(f).cast("variant")]
    return comments.select(*keys, F.to_json(F.create_map(*pairs)).alias("value"))
