"""Accounts that act together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from modwarden.functions.charclass import WS
from modwarden.operators.components import connected_components
from modwarden.session import cut_lineage

MIN_WORDS = 3  # shorter texts ("so funny") are posted by many people independently


def coordinated_accounts(cleaned: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Groups of accounts that post the same texts, directly or through a chain of other accounts.

    ``cleaned`` has one row per message with ``user_id`` and ``clean_text``; rows without an account and
    texts under ``min_words`` words are ignored.  Returns ``user_id, group_id`` (the group's smallest
    user_id), ``accounts`` (its size), and the account's ``shared_texts`` and ``messages`` with them.

    An account is linked only to the smallest account with the same text, so a text that a million
    accounts post gives a million links, not one for each pair.
    """
    words = F.size(F.filter(F.split("clean_text", f"[{WS}]+"), lambda w: w != ""))
    posts = cut_lineage(cleaned.where(F.col("user_id").isNotNull() & (words >= min_words))
                        .groupBy("clean_text", "user_id").agg(F.count("*").alias("messages")))
    # Written out, so that the join shuffles both sides and a text with very many accounts can be split.
    texts = cut_lineage(posts.groupBy("clean_text").agg(F.min("user_id").alias("first"), F.max("user_id").alias("last"))
                        .where("first <> last").drop("last"))
    shared = cut_lineage(posts.join(texts, "clean_text").groupBy("user_id", "first").agg(
        F.count("*").alias("shared_texts"), F.sum("messages").alias("messages")))
    groups = connected_components(shared, "user_id", "first").select(F.col("node").alias("user_id"), F.col("root").alias("group_id"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("accounts"))
    totals = shared.groupBy("user_id").agg(F.sum("shared_texts").alias("shared_texts"), F.sum("messages").alias("messages"))
    return totals.join(groups, "user_id").join(sizes, "group_id").select(
        "user_id", "group_id", "accounts", "shared_texts", "messages")
