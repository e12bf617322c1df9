"""Command line for the main jobs, for use with spark-submit or python -m.

    spark-submit --py-files flowtally.zip -m flowtally traffic <tables> <out> <quarantine>
    python -m flowtally backfill <tables> <indexes> <quarantine>
    python -m flowtally word-count <text folder> <out>
    python -m flowtally report <name> <tables> <out>
    python -m flowtally stream <indexes> <quarantine> <checkpoint> --bootstrap host:9092 --lookup <parquet>

``<tables>`` is a folder holding the input tables as ``<name>.parquet``.
The session comes from the environment (master, checkpoint folder and
other settings as given to spark-submit); recommended settings are added
where unset.
"""

from __future__ import annotations

import argparse

from flowtally.plans import analytics, documents, logs, messages, people, security, trips
from flowtally.session import create_session

REPORT_MODULES = (documents, messages, logs, analytics, people, security, trips)


def _report(name: str):
    for module in REPORT_MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and not name.endswith("_job"):
            return fn
    raise SystemExit(f"unknown report {name!r}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="flowtally")
    sub = parser.add_subparsers(dest="command", required=True)
    p = sub.add_parser("traffic", help="bytes per address, saved as (ip,bytes) text")
    p.add_argument("tables"), p.add_argument("out"), p.add_argument("quarantine")
    p.add_argument("--hosts", default="198.51.100.180,198.51.100.181")
    p.add_argument("--interfaces", default="25,26,49,50")
    p.add_argument("--partitions", type=int, default=36)
    p = sub.add_parser("backfill", help="enrich all stored messages into the daily indexes")
    p.add_argument("tables"), p.add_argument("indexes"), p.add_argument("quarantine")
    p = sub.add_parser("word-count", help="token counts of text files, saved as (word,n) text")
    p.add_argument("lines"), p.add_argument("out")
    p.add_argument("--partitions", type=int, default=2)
    p = sub.add_parser("stream", help="run the enrichment stream until stopped")
    p.add_argument("indexes"), p.add_argument("quarantine"), p.add_argument("checkpoint")
    p.add_argument("--bootstrap", help="Kafka bootstrap servers; without it --messages is read as a file stream")
    p.add_argument("--topics", default="flow-export-east,flow-export-west")
    p.add_argument("--messages", help="folder of Parquet message files to stream instead of Kafka")
    p.add_argument("--lookup", help="Parquet lookup table (ip, pdb), reloaded every micro-batch")
    p.add_argument("--jdbc-url"), p.add_argument("--jdbc-table", default="ip_port_pdb")
    p.add_argument("--jdbc-parts", type=int, default=1, help="tasks that read the JDBC table side by side")
    p.add_argument("--jdbc-option", action="append", default=[], help="key=value, repeatable")
    p.add_argument("--interval", default="1 second")
    p = sub.add_parser("report", help="run a named report and save it as Parquet")
    p.add_argument("name"), p.add_argument("tables"), p.add_argument("out")
    args = parser.parse_args(argv)

    spark = create_session(f"flowtally-{args.command}")
    if args.command == "traffic":
        hosts = [h for h in args.hosts.split(",") if h]
        interfaces = [int(i) for i in args.interfaces.split(",") if i]
        documents.traffic_by_ip_job(spark, args.tables, args.out, args.quarantine, hosts, interfaces,
                                    args.partitions)
    elif args.command == "backfill":
        counts = {}
        messages.flow_enrichment_backfill_job(spark, args.tables, args.indexes, args.quarantine, counts=counts)
        print(f"{counts['documents']} documents stored, {counts['rejects']} messages rejected")
    elif args.command == "stream":
        _run_stream(spark, args)
    elif args.command == "word-count":
        logs.word_count_job(spark, args.lines, args.out, args.partitions)
    else:
        _report(args.name)(spark, args.tables).write.mode("errorifexists").parquet(args.out)


def _run_stream(spark, args) -> None:
    from flowtally.schemas import MESSAGE_SCHEMA
    from flowtally.sources.messages import parse_topics, read_dimension
    from flowtally.streaming.jobs import enrichment_stream
    from flowtally.streaming.sources import read_topics, stream_files

    if args.bootstrap:
        messages = read_topics(spark, args.bootstrap, args.topics)
    elif args.messages:
        messages = stream_files(spark, args.messages, MESSAGE_SCHEMA)
        messages = messages.where(messages.topic.isin(parse_topics(args.topics)))
    else:
        raise SystemExit("give --bootstrap or --messages")
    if args.jdbc_url:
        options = dict(o.split("=", 1) for o in args.jdbc_option)

        def lookup():
            return read_dimension(spark, args.jdbc_url, args.jdbc_table, args.jdbc_parts, **options)
    elif args.lookup:
        def lookup():
            return spark.read.parquet(args.lookup).select("ip", "pdb")
    else:
        raise SystemExit("give --lookup or --jdbc-url")
    query = enrichment_stream(messages, lookup, args.indexes, args.quarantine, args.checkpoint,
                              trigger={"processingTime": args.interval})
    query.awaitTermination()


if __name__ == "__main__":
    main()
