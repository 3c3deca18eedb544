"""Command-line launcher for the long-running detectors.

    python -m botsieve stream-combined SETTINGS_FILE
    python -m botsieve stream-combined --topic T --servers S --checkpoint DIR --ttl 600 --alerts TARGET
    python -m botsieve stream-combined --messages LANDING_DIR --checkpoint DIR --alerts TARGET --available-now
    python -m botsieve stream-combined --spool SPOOL_DIR --checkpoint DIR --alerts TARGET
    python -m botsieve per-batch-reasons --topic T --servers S --checkpoint DIR --alerts TARGET
    python -m botsieve report JOB --tables TABLES_DIR --out PATH     (any table-level job; see --list)

With ``--servers`` the topic is read from Kafka (the spark-sql-kafka
connector must be on the classpath); with ``--messages`` it is read from
Parquet message files landed in a folder; with ``--spool`` from the log files
of a spool directory, each read once.  Alerts go to ``--alerts``, a
Parquet folder, with write time and expiry.
"""

from __future__ import annotations

import argparse
from dataclasses import replace

from botsieve.config import StreamSettings


def table_jobs() -> dict:
    """Every table-level job, ``(spark, tables_dir) -> DataFrame``, by name."""
    import inspect

    from botsieve.plans import alert_table, bots, bursts, chains, clock_faults, decoding, detection, ingest, reach, streams, traffic, weekly, windows

    jobs = {}
    for module in (alert_table, bots, bursts, chains, clock_faults, decoding, detection, ingest, reach, streams, traffic, weekly, windows):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def run_report(argv) -> None:
    """``report JOB --tables DIR --out PATH``: run one table-level job and write its result."""
    parser = argparse.ArgumentParser(prog="botsieve report")
    parser.add_argument("job", nargs="?")
    parser.add_argument("--tables")
    parser.add_argument("--out")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = table_jobs()
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.tables or not args.out:
        parser.error("--tables and --out are required")
    from botsieve.session import build_session

    spark = build_session(f"botsieve-{args.job}")
    jobs[args.job](spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)


def parse_args(argv=None) -> tuple[str, StreamSettings, argparse.Namespace]:
    """Job name and settings from the command line, a settings file filling what is not given."""
    parser = argparse.ArgumentParser(prog="botsieve")
    parser.add_argument("job", choices=["stream-combined", "stream-reasons", "per-batch-combined", "per-batch-reasons"])
    parser.add_argument("settings", nargs="?", help="key=value settings file")
    parser.add_argument("--topic")
    parser.add_argument("--servers")
    parser.add_argument("--checkpoint")
    parser.add_argument("--ttl", type=int)
    parser.add_argument("--alerts")
    parser.add_argument("--starting-offsets")
    parser.add_argument("--messages", help="folder of landed Parquet messages, instead of Kafka")
    parser.add_argument("--spool", help="spool directory of JSON log files, instead of Kafka")
    parser.add_argument("--available-now", action="store_true", help="stop once the available input is consumed")
    args = parser.parse_args(argv)
    settings = StreamSettings.from_file(args.settings) if args.settings else StreamSettings()
    overrides = {
        "topic": args.topic,
        "servers": args.servers,
        "checkpoint_dir": args.checkpoint,
        "ttl_seconds": args.ttl,
        "alert_table": args.alerts,
        "starting_offsets": args.starting_offsets,
    }
    settings = replace(settings, **{k: v for k, v in overrides.items() if v is not None})
    if not settings.checkpoint_dir:
        parser.error("a checkpoint directory is required")
    if not settings.alert_table:
        parser.error("an alert table target is required")
    return args.job, settings, args


def start(spark, job: str, settings: StreamSettings, messages: str | None = None, available_now: bool = False,
          spool: str | None = None):
    """Start ``job`` and return its streaming query.

    Actions come from ``spool`` (a directory of log files, each read once),
    ``messages`` (landed Parquet messages) or, by default, Kafka.
    """
    from botsieve.config import COMBINED_PER_BATCH, REASONS_PER_BATCH
    from botsieve.operators.detectors import detect_combined, detect_reasons
    from botsieve.sources.spool import decode_lines, stream_spool_directory
    from botsieve.sources.topic import decode_messages, kafka_messages, stream_messages
    from botsieve.streaming import start_alert_stream, start_per_batch, stateful_combined, stateful_reasons

    if spool:
        actions = decode_lines(stream_spool_directory(spark, spool), keep=())
    elif messages:
        actions = decode_messages(stream_messages(spark, messages, settings.topic))
    else:
        actions = decode_messages(kafka_messages(spark, settings.servers, settings.topic, settings.starting_offsets))
    trigger = {"availableNow": True} if available_now else None
    name = f"botsieve-{job}"
    if job == "stream-combined":
        alerts = stateful_combined(actions).select("ip", "date")
        return start_alert_stream(alerts, settings.alert_table, settings.checkpoint_dir, settings.ttl_seconds,
                                  query_name=name, trigger=trigger)
    if job == "stream-reasons":
        alerts = stateful_reasons(actions, REASONS_PER_BATCH.with_(watermark_seconds=1))
        return start_alert_stream(alerts, settings.alert_table, settings.checkpoint_dir, None,
                                  query_name=name, trigger=trigger)

    if job == "per-batch-reasons":
        def detect(batch):
            fired = detect_reasons(batch, REASONS_PER_BATCH)
            return fired.select("ip", "reason", fired["window_end"].alias("datets"))
    else:
        def detect(batch):
            flagged = detect_combined(batch, COMBINED_PER_BATCH)
            return flagged.select("ip", flagged["window_start"].alias("datets"))

    return start_per_batch(actions, detect, settings.alert_table, settings.checkpoint_dir,
                           query_name=name, trigger=trigger)


def main(argv=None) -> None:
    """Start the chosen detector and block until it stops, or run one table-level report."""
    import sys

    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "report":
        run_report(argv[1:])
        return
    from botsieve.session import build_session

    job, settings, args = parse_args(argv)
    spark = build_session(f"botsieve-{job}")
    start(spark, job, settings, args.messages, args.available_now, args.spool).awaitTermination()


if __name__ == "__main__":
    main()
