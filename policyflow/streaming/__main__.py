"""Run the topic jobs from a shell.

    python -m policyflow.streaming publish TABLES_DIR --servers HOST:9092 --topic NAME
    python -m policyflow.streaming reports --servers HOST:9092 --topic NAME \\
        --out OUT_DIR --checkpoint CHECKPOINT_DIR [--every "10 seconds"] [--skip-failed] [--show]

``publish`` reads every export file of TABLES_DIR by header name and sends one
JSON message per record. ``reports`` subscribes to the topic from its earliest
records and writes the per-batch payment, insurer, advisor and amount reports
until stopped; with ``--every`` omitted it processes what is available and
exits. Without ``--servers`` both use a folder topic at ``--folder``.
"""

from __future__ import annotations

import argparse

from policyflow.plans.batch_jobs import publish_job
from policyflow.session import build_session
from policyflow.sources import tables
from policyflow.sources.topic import DEFAULT_TOPIC, TopicConfig
from policyflow.streaming.jobs import run_batch_reports


def _topic(args: argparse.Namespace) -> TopicConfig:
    if args.servers:
        return TopicConfig(transport="kafka", servers=args.servers, topic=args.topic)
    if not args.folder:
        raise SystemExit("give --servers for Kafka or --folder for a folder topic")
    return TopicConfig(transport="folder", path=args.folder, topic=args.topic)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="policyflow.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("publish", "reports"):
        p = sub.add_parser(name)
        p.add_argument("--servers", help="Kafka bootstrap servers")
        p.add_argument("--folder", help="folder topic, when not using Kafka")
        p.add_argument("--topic", default=DEFAULT_TOPIC)
        p.add_argument("--master", default=None)
    sub.choices["publish"].add_argument("tables_dir")
    reports = sub.choices["reports"]
    reports.add_argument("--out", required=True)
    reports.add_argument("--checkpoint", required=True)
    reports.add_argument("--every", help="processing-time trigger, e.g. '10 seconds'")
    reports.add_argument("--skip-failed", action="store_true", help="log and skip a failing batch")
    reports.add_argument("--show", action="store_true", help="print each batch's reports")
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"policyflow-{args.command}", master=args.master)
    topic = _topic(args)
    if args.command == "publish":
        sent = publish_job(tables.policy_export_lines(spark, args.tables_dir), topic)
        print(f"published {sent.count()} messages to {args.topic}")
        return
    trigger = {"processingTime": args.every} if args.every else None
    query = run_batch_reports(spark, topic, args.out, args.checkpoint, trigger=trigger,
                              on_error="skip" if args.skip_failed else "fail", show=args.show)
    if args.every:
        query.awaitTermination()


if __name__ == "__main__":
    main()
