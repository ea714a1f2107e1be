"""Comment moderation on Spark.

Decode raw topic messages, clean comment text with native Spark
expressions, score sentiment with a lexicon (or a pluggable scorer),
label each comment against a threshold and route it to the flagged
table, the alert topic or the normal table -- in batch and with
Structured Streaming.  The same transforms also flatten stored search
responses and comment-thread pages into tables.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
