"""Ready-to-run jobs over a folder of stored tables.

Every function takes ``(spark, data_dir)``, reads the tables it needs
from ``data_dir`` (``comment_messages``, ``search_responses``,
``thread_pages``, ``lexicon_terms``, ``review_labels``, one Parquet file
or folder each) and returns a DataFrame.  Jobs that write sinks or run a
stream put their output in a fresh folder under the session's
``spark.checkpoint.dir`` and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modwarden.functions import text
from modwarden.functions.timestamps import parse_comment_time
from modwarden.operators import accounts, classifier, crawl, messages, near_copies, reviews, routing, search, threads
from modwarden.operators.routing import HATE_THRESHOLD, split_routes
from modwarden.operators.scoring import term_occurrences
from modwarden.plans import corrections, harvest, moderation, reports, upsert
from modwarden.plans.moderation import ModerationSinks
from modwarden.schemas import COMMENT_FIELDS, REVIEW_LABELS, SEARCH_RESPONSES_HITS, THREAD_PAGES_COMMENTS, THREAD_PAGES_INDEX
from modwarden.session import shared_dir, temporary_dir
from modwarden.sources import topics
from modwarden.sources.sinks import write_batch
from modwarden.sources.tables import read_table, table_path
from modwarden.streaming import alert_reviews, bursts
from modwarden.streaming import moderate as live


def _messages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "comment_messages")


def _scorer(spark, data_dir):
    return moderation.lexicon_scorer(read_table(spark, data_dir, "lexicon_terms"))


def _accepted(spark, data_dir) -> DataFrame:
    return messages.accepted(messages.decode_comments(_messages(spark, data_dir)))


def _staged(scored: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of the accepted messages, written once and read back.

    A filter on scored rows would be inlined into the scan and score every comment twice; on the
    written copy it is a scan predicate.  The copy goes when the session ends.
    """
    folder = f"{temporary_dir(scored.sparkSession, 'scored')}/rows"
    scored.select(*columns, "error").write.parquet(folder)
    return messages.accepted(scored.sparkSession.read.parquet(folder)).drop("error")


def _scored(spark, data_dir, reviewed_only: bool = False) -> DataFrame:
    """Every message cleaned, scored and labelled, rejects included (with null text and score).

    ``reviewed_only`` keeps messages with a review, before any payload is decoded.
    """
    raw = _messages(spark, data_dir)
    if reviewed_only:
        raw = raw.join(read_table(spark, data_dir, "review_labels").select("message_id"), "message_id", "left_semi")
    return moderation.score_comments(messages.decode_comments(raw), _scorer(spark, data_dir), keep_rejects=True)


def _results(spark, data_dir) -> DataFrame:
    """What reports count of the moderation job's rows: whose comment, where, when, and its label."""
    scored = _scored(spark, data_dir).withColumn("timestamp", parse_comment_time("timestamp"))
    return _staged(scored, ["message_id", "user_id", "video_id", "timestamp", "score", "sentiment"])


def _step(name: str):
    fn = text.STEPS[name]

    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return _accepted(spark, data_dir).select("message_id", "text", fn(F.col("text")).alias("out"))

    job.__name__ = name
    job.__doc__ = f"Accepted messages with ``out`` = {name}(text)."
    return job


# -- text cleaning, one step at a time -------------------------------------------------------

trim_whitespace = _step("trim_whitespace")
drop_break_and_hash_chars = _step("drop_break_and_hash_chars")
ampersand_to_space = _step("ampersand_to_space")
collapse_whitespace = _step("collapse_whitespace")
strip_html_tags = _step("strip_html_tags")
remove_mentions_and_urls = _step("remove_mentions_and_urls")
remove_punctuation = _step("remove_punctuation")
drop_numeric_tokens = _step("drop_numeric_tokens")
remove_emoji = _step("remove_emoji")
lowercase_and_trim = _step("lowercase_and_trim")
expand_short_forms = _step("expand_short_forms")


def clean_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with their cleaned text, as the moderation job scores it."""
    return moderation.clean_comments(_accepted(spark, data_dir)).select("message_id", "text", "clean_text")


# -- messages, scoring, labels ---------------------------------------------------------------

def decode_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded, or rejected with its reason.

    The decoded rows are written once; the quarantine (rejects with their
    reason) is written from that copy, and the copy is returned.
    """
    root = shared_dir(spark, "decoded")
    messages.decode_comments(_messages(spark, data_dir)).write.parquet(f"{root}/decoded")
    decoded = spark.read.parquet(f"{root}/decoded")
    write_batch(messages.rejected(decoded), f"{root}/rejects", "backlog")
    return decoded


def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score of each accepted message's cleaned text."""
    cleaned = moderation.clean_comments(_accepted(spark, data_dir))
    return _scorer(spark, data_dir)(cleaned).select("message_id", "clean_text", "hits", "s", "score")


def project_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderated messages in the eight-column result shape, keyed by message_id."""
    return _project(_staged(_scored(spark, data_dir), ["message_id", *COMMENT_FIELDS, "score", "sentiment"]))


def _project(scored: DataFrame) -> DataFrame:
    return routing.project_results(scored, keep=["message_id"])


def encode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each moderated message as the JSON text sent on the alert topic."""
    columns = ["message_id", *COMMENT_FIELDS, "extras", "score", "sentiment"]
    return messages.encode_records(_staged(_scored(spark, data_dir), columns))


def _moderated_into_sinks(spark: SparkSession, data_dir: str, purpose: str):
    """Run the batch job into fresh sinks; returns (sinks, staged rows read back)."""
    sinks = ModerationSinks.under(shared_dir(spark, purpose))
    moderation.moderate_batch(_messages(spark, data_dir), _scorer(spark, data_dir), sinks)
    return sinks, moderation.read_staged(spark, sinks)


def moderate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the stored backlog into all sinks; returns the routed result rows."""
    sinks, staged = _moderated_into_sinks(spark, data_dir, "moderate_batch")
    return moderation.routed_results(staged.drop("table_name"), sinks.flagged_name, sinks.normal_name)


def publish_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the backlog, appending every hate comment as JSON to the alert topic;
    returns message_id and value of each alert."""
    _, staged = _moderated_into_sinks(spark, data_dir, "publish_flagged")
    flagged, _ = split_routes(staged)
    return messages.encode_records(flagged)


def append_flagged_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the backlog into the tables; returns the flagged table's rows with message_id."""
    _, staged = _moderated_into_sinks(spark, data_dir, "append_flagged")
    return _project(split_routes(staged)[0])


def append_normal_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the backlog into the tables; returns the normal table's rows (failed scores
    included) with message_id."""
    _, staged = _moderated_into_sinks(spark, data_dir, "append_normal")
    return _project(split_routes(staged)[1])


# -- reports over moderated comments ---------------------------------------------------------

def flagged_share_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_share_by_video(_results(spark, data_dir))


def flagged_share_by_author_and_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flagged_share_by_author_and_video(_results(spark, data_dir))


def top_flagged_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_flagged_authors(_results(spark, data_dir))


def user_flag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.user_flag_history(_results(spark, data_dir))


def flag_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.flag_counts_by_hour(_results(spark, data_dir))


def approx_distinct_commenters_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.approx_distinct_commenters_per_video(_results(spark, data_dir))


def score_quantiles_per_video(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.score_quantiles_per_video(_results(spark, data_dir))


def publish_lag_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.publish_lag_by_day(messages.decode_comments(_messages(spark, data_dir)))


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_deliveries(_messages(spark, data_dir))


def republished_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.republished_comments(_messages(spark, data_dir))


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.reject_reason_counts(messages.decode_comments(_messages(spark, data_dir)))


def repeated_comment_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.repeated_comment_texts(_staged(_scored(spark, data_dir), ["user_id", "clean_text"]))


def scorer_coverage_by_script(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = moderation.clean_comments(messages.decode_comments(_messages(spark, data_dir)))
    return reports.scorer_coverage_by_script(_staged(_scorer(spark, data_dir)(cleaned), ["text", "clean_text", "hits", "score"]))


def coordinated_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = moderation.clean_comments(messages.decode_comments(_messages(spark, data_dir)))
    return accounts.coordinated_accounts(_staged(cleaned, ["user_id", "clean_text"]))


def lexicon_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active lexicon term: messages containing it and total occurrences (zeros listed)."""
    scorer = _scorer(spark, data_dir)
    # A rejected message has no text and so no term; nothing needs filtering.
    cleaned = moderation.clean_comments(messages.decode_comments(_messages(spark, data_dir)))
    hits = (
        term_occurrences(scorer, cleaned, "message_id")
        .groupBy("term")
        .agg(F.count("*").alias("messages"), F.sum("occurrences").alias("occurrences"))
    )
    return scorer.lexicon.join(hits, "term", "left").select(
        "term", "weight",
        F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
        F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"),
    )


# -- reviews ---------------------------------------------------------------------------------

def _review_labels(spark, data_dir) -> DataFrame:
    return reviews.resolve_review_labels(read_table(spark, data_dir, "review_labels"))


def _reviewed(spark, data_dir) -> DataFrame:
    return _staged(_scored(spark, data_dir, reviewed_only=True), ["message_id", "score", "sentiment"])


def scorer_agreement_with_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.scorer_agreement(_reviewed(spark, data_dir), _review_labels(spark, data_dir))


def suggest_lexicon_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = _review_labels(spark, data_dir)
    reviewed = _messages(spark, data_dir).join(labels.select("message_id"), "message_id", "left_semi")
    # A rejected message has no text and so no word; nothing needs filtering.
    cleaned = moderation.clean_comments(messages.decode_comments(reviewed))
    return reviews.suggest_lexicon_terms(cleaned, labels, _scorer(spark, data_dir).lexicon)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.threshold_sweep(_reviewed(spark, data_dir), _review_labels(spark, data_dir))


def _hate_classifier(spark, data_dir):
    """Trained on the reviewed messages; no other payload is decoded."""
    labels = _review_labels(spark, data_dir)
    reviewed = _messages(spark, data_dir).join(labels.select("message_id"), "message_id", "left_semi")
    return classifier.train_hate_classifier(messages.accepted(messages.decode_comments(reviewed)), labels)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unreviewed accepted messages about which a classifier trained on the reviews is least certain.

    Its score is 1 - 2p for a chance p of hate: 0 where both labels are equally likely.  Messages
    with p from 0.4 to 0.6 are listed; those with the smallest ``distance`` should be reviewed first.
    """
    labels = read_table(spark, data_dir, "review_labels")
    open_messages = _messages(spark, data_dir).join(labels.select("message_id"), "message_id", "left_anti")
    scored = moderation.score_comments(messages.decode_comments(open_messages), classifier.classifier_scorer(
        _hate_classifier(spark, data_dir)), threshold=0.0, keep_rejects=True)
    staged = _staged(scored, ["message_id", "user_id", "video_id", "score", "sentiment"])
    return reviews.review_queue(staged, labels, threshold=0.0, margin=0.2)


def reviewer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per moderator: valid decisions and how often they match the final label."""
    return reviews.reviewer_agreement(read_table(spark, data_dir, "review_labels"))


def review_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    return reviews.review_disagreements(read_table(spark, data_dir, "review_labels"))


def train_hate_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reviewed messages (ids mod 5 held out), save the model, score every accepted message."""
    model = _hate_classifier(spark, data_dir)
    model.write().overwrite().save(shared_dir(spark, "hate_classifier"))
    decoded = messages.decode_comments(_messages(spark, data_dir))
    return _staged(classifier.predict_hate(model, decoded, keep=["error"]), ["message_id", "p_hate", "predicted"])


def missed_hate_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _staged(_scored(spark, data_dir), ["message_id", "clean_text", "sentiment"])
    return near_copies.missed_hate_copies(labelled, _review_labels(spark, data_dir))


def apply_review_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the backlog, then move every message whose review contradicts its label to the other table."""
    _, staged = _moderated_into_sinks(spark, data_dir, "review_decisions")
    decided = corrections.decide(staged, _review_labels(spark, data_dir))
    corrections.apply_decisions(decided, shared_dir(spark, "corrected_tables"))
    return decided.select("message_id", "sentiment", "review_label", "final_label", "table_name", "moved")


# -- search responses ------------------------------------------------------------------------

def _responses(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "search_responses", schema=SEARCH_RESPONSES_HITS)


def read_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.read_search_results(_responses(spark, data_dir)).drop("fetched_at")


def split_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    hits = search.read_search_results(_responses(spark, data_dir))
    return search.split_search_results(hits).drop("fetched_at")


def count_search_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.count_search_kinds(_responses(spark, data_dir))


def take_top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.take_top_videos(_responses(spark, data_dir)).drop("fetched_at")


def search_kinds_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_kinds_by_keyword(_responses(spark, data_dir))


def search_video_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    return search.search_video_rankings(_responses(spark, data_dir))


def videos_to_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top search videos no stored crawl names yet."""
    top = search.take_top_videos(_responses(spark, data_dir)).where(F.col("video_id").isNotNull())
    crawled = _pages(spark, data_dir).select("video_id").distinct()
    return (
        top.join(crawled, "video_id", "left_anti")
        .groupBy("video_id")
        .agg(F.countDistinct("search_id").alias("searches"), F.min("fetched_at").alias("first_chosen"))
    )


def flagged_share_by_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalised keyword: its top videos and how hostile their moderated comments are.

    Comments are first counted per video (one row per video, however hot),
    and only those counts are joined to the keywords.
    """
    top = search.take_top_videos(_responses(spark, data_dir)).where(F.col("video_id").isNotNull())
    kw_videos = top.select(text.normalize_keyword("keyword").alias("keyword"), "video_id").distinct()
    per_video = _results(spark, data_dir).groupBy("video_id").agg(
        F.count("*").alias("comments"),
        F.count_if(F.col("sentiment") == "hate").cast("bigint").alias("hate"),
    )
    agg = (
        kw_videos.join(per_video, "video_id", "left")
        .groupBy("keyword")
        .agg(F.count("*").alias("videos"),
             F.coalesce(F.sum("comments"), F.lit(0)).cast("bigint").alias("comments"),
             F.coalesce(F.sum("hate"), F.lit(0)).cast("bigint").alias("hate"))
    )
    return agg.withColumn(
        "hate_share", F.when(F.col("comments") > 0, F.col("hate").cast("double") / F.col("comments"))
    )


# -- thread pages ----------------------------------------------------------------------------

def _pages(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "thread_pages", schema=THREAD_PAGES_COMMENTS)


def _page_index(spark, data_dir) -> DataFrame:
    return read_table(spark, data_dir, "thread_pages", schema=THREAD_PAGES_INDEX)


def fetch_comment_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.fetch_comment_pages(_page_index(spark, data_dir))


def extract_top_level_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.extract_top_level_comments(_pages(spark, data_dir))


def extract_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.extract_replies(_pages(spark, data_dir))


def flatten_comment_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    return threads.flatten_comment_threads(_pages(spark, data_dir))


def publish_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every flattened comment as a JSON message to a new input-topic folder."""
    keys = ["page_id", "thread_pos", "reply_pos"]
    encoded = harvest.comment_messages(threads.flatten_comment_threads(_pages(spark, data_dir)), keys)
    topics.append_messages(encoded, shared_dir(spark, "comment_topic"))
    return encoded


def harvest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top videos of every search -> latest crawl -> reached pages -> comments, published as JSON."""
    rows = harvest.harvest_comments(_responses(spark, data_dir), _pages(spark, data_dir),
                                    index=_page_index(spark, data_dir))
    staged = shared_dir(spark, "harvest")
    rows.write.parquet(f"{staged}/comments")
    out = spark.read.parquet(f"{staged}/comments")
    topics.append_messages(harvest.comment_messages(out, harvest.HARVEST_KEYS), f"{staged}/topic")
    return out


def crawl_chain_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.crawl_chain_status(_pages(spark, data_dir), _page_index(spark, data_dir))


def thread_flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.thread_flag_summary(_pages(spark, data_dir), _scorer(spark, data_dir),
                                       index=_page_index(spark, data_dir))


def targeted_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return harvest.targeted_accounts(harvest.latest_moderated_comments(
        _pages(spark, data_dir), _scorer(spark, data_dir), index=_page_index(spark, data_dir)))


def moderate_harvested_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate crawled comments straight from the pages; hate rows and the rest go to two tables."""
    rows = harvest.moderate_harvested_threads(_pages(spark, data_dir), _scorer(spark, data_dir),
                                              index=_page_index(spark, data_dir))
    root = shared_dir(spark, "harvested")
    rows.write.parquet(f"{root}/all")
    out = spark.read.parquet(f"{root}/all")
    flagged, rest = split_routes(out)
    write_batch(flagged, f"{root}/hate_comments", "backfill")
    write_batch(rest, f"{root}/normal_comments", "backfill")
    return out


def hate_share_top_vs_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = harvest.moderate_harvested_threads(_pages(spark, data_dir), _scorer(spark, data_dir),
                                              index=_page_index(spark, data_dir))
    return harvest.hate_share_top_vs_replies(rows)


def upsert_crawled_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all stored pages into a new comments table keyed by comment_id; returns the table."""
    table = shared_dir(spark, "comments_table")
    upsert.merge_pages(spark, _pages(spark, data_dir), table)
    return upsert.read_comments(spark, table)


# -- streaming -------------------------------------------------------------------------------

_ONCE = {"availableNow": True}
#: Each batch costs some seconds besides its rows, so a topic of many small files is read in few batches.
BATCH_BYTES = 256 << 20


def _stream_path(data_dir: str, name: str) -> str:
    """A stored table as a stream's source.

    As a pattern, the path names a single file as well as a folder of part files; the brackets
    make it one without letting it match a neighbour with a longer name.
    """
    return f"{table_path(data_dir, name)[:-1]}[t]"


def message_stream(spark, data_dir, max_bytes_per_trigger: int | None = None) -> DataFrame:
    return topics.read_comment_stream(spark, _stream_path(data_dir, "comment_messages"),
                                      max_bytes_per_trigger=max_bytes_per_trigger)


def read_comment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the input topic unchanged into a table (exactly once) and return that table."""
    root = shared_dir(spark, "comment_stream")
    q = (
        message_stream(spark, data_dir, max_bytes_per_trigger=BATCH_BYTES)
        .writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**_ONCE).start(f"{root}/messages")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/messages")


def moderate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moderation stream over the stored topic until caught up; returns the routed rows."""
    root = shared_dir(spark, "moderate_stream")
    sinks = ModerationSinks.under(root)
    q = live.moderate_stream(message_stream(spark, data_dir), _scorer(spark, data_dir), sinks,
                             f"{root}/checkpoint", HATE_THRESHOLD, trigger=_ONCE)
    q.awaitTermination()
    staged = moderation.read_staged(spark, sinks).drop("table_name")
    return moderation.routed_results(staged, sinks.flagged_name, sinks.normal_name)


def stream_flag_counts_by_video_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    root = shared_dir(spark, "flag_counts")
    q = live.flag_counts_by_video_hour_stream(message_stream(spark, data_dir), _scorer(spark, data_dir),
                                              f"{root}/counts", f"{root}/checkpoint", trigger=_ONCE)
    q.awaitTermination()
    return live.read_flag_counts(spark, f"{root}/counts")


def hate_bursts_by_video_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hate comments on one video, each less than an hour after the one before, kept up to date by a stream."""
    root = shared_dir(spark, "hate_bursts")
    q = bursts.hate_bursts_stream(message_stream(spark, data_dir), _scorer(spark, data_dir),
                                  root, f"{root}/checkpoint", trigger=_ONCE)
    q.awaitTermination()
    return bursts.read_bursts(spark, root)


def alert_review_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments and reviews read as streams until caught up; returns every hate alert with its reviews so far."""
    root = shared_dir(spark, "alert_reviews")
    labels = spark.readStream.schema(REVIEW_LABELS).parquet(_stream_path(data_dir, "review_labels"))
    for q in alert_reviews.alert_status_streams(message_stream(spark, data_dir), labels, _scorer(spark, data_dir),
                                                root, f"{root}/checkpoint", trigger=_ONCE):
        q.awaitTermination()
    return alert_reviews.read_alert_status(spark, root)


def moderation_latency_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the moderation stream until caught up; returns its ledger of rows, rejects and delays by batch."""
    root = shared_dir(spark, "moderation_latency")
    q = live.moderate_stream(message_stream(spark, data_dir, max_bytes_per_trigger=BATCH_BYTES), _scorer(spark, data_dir),
                             ModerationSinks.under(root), f"{root}/checkpoint", trigger=_ONCE, ledger=f"{root}/ledger")
    q.awaitTermination()
    return live.read_ledger(spark, f"{root}/ledger")


def read_flagged_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moderate the stored messages (which publishes the alert topic), then consume the
    alert topic as a typed stream with its own checkpoint."""
    sinks, _ = _moderated_into_sinks(spark, data_dir, "alert_consumer")
    root = shared_dir(spark, "alert_consumer")
    q = (
        topics.read_flagged_stream(spark, sinks.alert_topic)
        .writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**_ONCE).start(f"{root}/alerts")
    )
    q.awaitTermination()
    return spark.read.parquet(f"{root}/alerts")


def alert_counts_by_video_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live alert counts per video, kept by two stateful streams over the alert topic."""
    sinks, _ = _moderated_into_sinks(spark, data_dir, "alert_counts")
    root = shared_dir(spark, "alert_counts")
    alerts = topics.read_flagged_stream(spark, sinks.alert_topic)
    for q in live.alert_counts_by_video_stream(alerts, f"{root}/counts", f"{root}/checkpoint", trigger=_ONCE):
        q.awaitTermination()
    return live.read_alert_counts(spark, f"{root}/counts")
