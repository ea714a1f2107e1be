"""Command-line entry points.

    python -m modwarden.cli moderate-batch  --input MESSAGES --lexicon TERMS --out ROOT [--threshold -0.6]
    python -m modwarden.cli moderate-stream --topic PATH --lexicon TERMS --out ROOT --checkpoint PATH
    python -m modwarden.cli harvest         --data DIR --topic PATH
    python -m modwarden.cli harvest-service --searches TABLE --client MODULE:FACTORY --topic PATH --out FOLDER
    python -m modwarden.cli collect-alerts  --alerts TOPIC --option kafka.bootstrap.servers=HOST --out TABLE --checkpoint PATH
    python -m modwarden.cli alert-counts    --alerts PATH --out ROOT --checkpoint PATH

Table names, the alert topic and the quarantine folder default to folders
under ``--out`` and can each be named explicitly.
"""

from __future__ import annotations

import argparse
import importlib

from modwarden.operators.routing import FLAGGED_TABLE, HATE_THRESHOLD, NORMAL_TABLE
from modwarden.plans import harvest, moderation
from modwarden.plans.moderation import ModerationSinks
from modwarden.schemas import COMMENT_MESSAGES, LEXICON_TERMS, SEARCH_RESPONSES_HITS, THREAD_PAGES_COMMENTS
from modwarden.session import build_session
from modwarden.sources import topics
from modwarden.sources.tables import read_table
from modwarden.streaming import moderate as live


def _options(pairs: list[str]) -> dict[str, str]:
    return dict(pair.split("=", 1) for pair in pairs)


def _sinks(args) -> ModerationSinks:
    sinks = ModerationSinks.under(args.out)
    for field in ("flagged_table", "normal_table", "alert_topic", "rejects", "staging"):
        value = getattr(args, field, None)
        if value:
            setattr(sinks, field, value)
    sinks.flagged_name = args.flagged_name
    sinks.normal_name = args.normal_name
    sinks.alert_format, sinks.alert_options = args.alert_format, _options(args.alert_option)
    return sinks


def _common(p: argparse.ArgumentParser) -> None:
    p.add_argument("--out", required=True, help="root folder of the result tables and topics")
    p.add_argument("--lexicon", required=True, help="lexicon_terms table (Parquet)")
    p.add_argument("--threshold", type=float, default=HATE_THRESHOLD)
    p.add_argument("--flagged-table", dest="flagged_table")
    p.add_argument("--normal-table", dest="normal_table")
    p.add_argument("--alert-topic", dest="alert_topic")
    p.add_argument("--rejects")
    p.add_argument("--staging")
    p.add_argument("--flagged-name", dest="flagged_name", default=FLAGGED_TABLE)
    p.add_argument("--normal-name", dest="normal_name", default=NORMAL_TABLE)
    p.add_argument("--alert-format", default="text", help="format of the alert topic, e.g. kafka")
    p.add_argument("--alert-option", action="append", default=[], help="alert topic option key=value (repeatable)")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="modwarden", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)

    b = sub.add_parser("moderate-batch", help="moderate a stored backlog of topic messages once")
    b.add_argument("--input", required=True, help="comment_messages table (Parquet)")
    b.add_argument("--batch-id", default="backlog", help="rerunning the same id replaces its rows")
    _common(b)

    s = sub.add_parser("moderate-stream", help="moderate the input topic continuously")
    s.add_argument("--topic", required=True, help="input topic folder (or Kafka topic with --format kafka)")
    s.add_argument("--format", default="parquet")
    s.add_argument("--glob", help="file pattern inside the topic folder")
    s.add_argument("--option", action="append", default=[], help="source option key=value (repeatable)")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--max-files-per-trigger", type=int)
    s.add_argument("--trigger-seconds", type=int, default=30)
    s.add_argument("--once", action="store_true", help="process what is available, then stop")
    s.add_argument("--ledger", help="table of rows, rejects and delays by batch")
    s.add_argument("--dedupe-horizon", help="publish-time span of the duplicate-delivery state, e.g. '7 days'")
    _common(s)

    h = sub.add_parser("harvest", help="publish comments of the top videos of stored searches")
    h.add_argument("--data", required=True, help="folder with search_responses and thread_pages")
    h.add_argument("--topic", required=True, help="input topic folder to append to")
    h.add_argument("--top", type=int, default=10)

    w = sub.add_parser("harvest-service", help="crawl the top videos of stored searches from the live comment service")
    w.add_argument("--searches", required=True, help="search_responses table (Parquet)")
    w.add_argument("--client", required=True, help="module:factory; the factory returns fetch(video_id, token) -> (page_json, next_token)")
    w.add_argument("--topic", required=True, help="input topic to append to")
    w.add_argument("--format", default="text")
    w.add_argument("--option", action="append", default=[], help="topic option key=value (repeatable)")
    w.add_argument("--out", required=True, help="new folder for the service's answers and the report")
    w.add_argument("--top", type=int, default=10)
    w.add_argument("--requests-at-once", type=int, default=harvest.REQUESTS_AT_ONCE)

    a = sub.add_parser("alert-counts", help="keep live alert counts per video from the alert topic")
    a.add_argument("--alerts", required=True)
    a.add_argument("--out", required=True)
    a.add_argument("--checkpoint", required=True)
    a.add_argument("--once", action="store_true")

    c = sub.add_parser("collect-alerts", help="consume the alert queue into a table, each message once")
    c.add_argument("--alerts", required=True, help="alert topic")
    c.add_argument("--format", default="kafka")
    c.add_argument("--option", action="append", default=[], help="source option key=value (repeatable)")
    c.add_argument("--out", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--resend-horizon", help="how long sent alerts are remembered, e.g. '1 day'")
    c.add_argument("--once", action="store_true")
    return parser


def main(argv: list[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = build_session(f"modwarden-{args.command}")
    if args.command == "moderate-batch":
        messages = spark.read.schema(COMMENT_MESSAGES).parquet(args.input)
        scorer = moderation.lexicon_scorer(spark.read.schema(LEXICON_TERMS).parquet(args.lexicon))
        moderation.moderate_batch(messages, scorer, _sinks(args), args.batch_id, args.threshold)
    elif args.command == "moderate-stream":
        stream = topics.read_comment_stream(spark, args.topic, fmt=args.format, glob=args.glob,
                                            max_files_per_trigger=args.max_files_per_trigger, options=_options(args.option))
        scorer = moderation.lexicon_scorer(spark.read.schema(LEXICON_TERMS).parquet(args.lexicon))
        trigger = {"availableNow": True} if args.once else {"processingTime": f"{args.trigger_seconds} seconds"}
        q = live.moderate_stream(stream, scorer, _sinks(args), args.checkpoint, args.threshold,
                                 trigger=trigger, dedupe_horizon=args.dedupe_horizon, ledger=args.ledger)
        q.awaitTermination()
    elif args.command == "harvest":
        rows = harvest.harvest_comments(
            read_table(spark, args.data, "search_responses", schema=SEARCH_RESPONSES_HITS),
            read_table(spark, args.data, "thread_pages", schema=THREAD_PAGES_COMMENTS), args.top)
        topics.append_messages(harvest.comment_messages(rows, harvest.HARVEST_KEYS), args.topic)
    elif args.command == "harvest-service":
        module, factory = args.client.split(":")
        responses = spark.read.schema(SEARCH_RESPONSES_HITS).parquet(args.searches)
        harvest.harvest_from_service(responses, getattr(importlib.import_module(module), factory), args.out, args.topic, args.top,
                                     args.requests_at_once, args.format, _options(args.option)).write.parquet(f"{args.out}/report")
    elif args.command == "collect-alerts":
        records = topics.read_queue(spark, args.alerts, args.format, _options(args.option))
        live.collect_alerts_stream(records, args.out, args.checkpoint, {"availableNow": True} if args.once else None,
                                   args.resend_horizon).awaitTermination()
    elif args.command == "alert-counts":
        alerts = topics.read_flagged_stream(spark, args.alerts)
        trigger = {"availableNow": True} if args.once else None
        for q in live.alert_counts_by_video_stream(alerts, f"{args.out}/counts", args.checkpoint, trigger):
            q.awaitTermination()


if __name__ == "__main__":
    main()
