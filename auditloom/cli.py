"""Audit trails, watchlist alerts and investigations over security logs."""

import inspect
import logging
import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from auditloom import schemas
from auditloom.operators import audit, envelope
from auditloom.operators.processing import MONITORING_VALUE
from auditloom.operators.rules import DEFAULT_SENSOR, RuleMatcher, build_rule_catalog
from auditloom.plans.index import JOBS, TOPICS
from auditloom.session import get_session
from auditloom.sinks.database import DEFAULT_CONNECTIONS, Database
from auditloom.sinks.versioned import VersionedTable, publish
from auditloom.sources import spool
from auditloom.sources.rule_files import RuleFileError, RuleRevisions, read_rules
from auditloom.sources.tables import EVENT_FORMATS, read_events, stream_events
from auditloom.streaming import alerts, feed, incidents, logins, monitoring
from auditloom.streaming.job import ALERT_INTERVAL, StreamJob
from auditloom.warehouse.audit_tables import AuditDatabase, AuditTables, audit_table
from auditloom.warehouse.column_sizes import column_types
from auditloom.warehouse.compaction import compact
from auditloom.warehouse.spool_load import SpoolBackfill
from auditloom.warehouse.word_index import InvertedIndex

PASSWORD_ENV_VAR = "AUDITLOOM_DB_PASSWORD"


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


_OPTIONS = {
    "source": {"required": True, "help": "file or folder of raw events"},
    "format": {
        "choices": EVENT_FORMATS,
        "default": "parquet",
        "help": "format of the event files",
    },
    "output": {"required": True, "help": "folder for the job's outputs and checkpoint"},
    "interval": {"help": "time between micro-batches, such as '5 seconds'"},
    "drain": {
        "action": "store_true",
        "help": "stop once the present input is processed",
    },
    "files-per-batch": {"type": int, "help": "most files to take in one micro-batch"},
    "rules": {"required": True, "help": "YAML rule file or Parquet rule table"},
    "rule-files": {"required": True, "help": "Parquet table of rule-file revisions"},
    "sensor": {
        "default": DEFAULT_SENSOR,
        "help": "use the rules meant for this sensor",
    },
    "value": {"default": MONITORING_VALUE, "help": "header value that marks an alert"},
    "whole-body": {
        "action": "store_true",
        "help": "a term must equal the whole message",
    },
    "no-parse": {
        "action": "store_true",
        "help": "extract nothing; every event meets the rules",
    },
    "logins": {"required": True, "help": "folder of the login audit table"},
    "commands": {"required": True, "help": "folder of the command audit table"},
    "spool": {"required": True, "help": "folder of landed JSON-lines files"},
    "url": {"required": True, "help": "JDBC address of the database"},
    "user": {"help": f"database user; the password is taken from ${PASSWORD_ENV_VAR}"},
    "connections": {
        "type": int,
        "default": DEFAULT_CONNECTIONS,
        "help": "most to open at once",
    },
    "column-types": {
        "help": "the 'columns' folder that the job audit_database_schema wrote"
    },
    "table": {"required": True, "help": "folder of an audit table"},
    "cutoff": {
        "required": True,
        "type": _instant,
        "help": "archive rows sent before this time",
    },
    "index": {
        "required": True,
        "help": "the 'index' folder that the job log_search_index wrote",
    },
    "quiet": {
        "action": "store_true",
        "help": "store the screens without printing them",
    },
    "show": {"type": int, "default": 10, "help": "number of rows to print"},
}


def _catalog(spark: SparkSession, options: Namespace) -> DataFrame:
    return build_rule_catalog(read_rules(spark, options.rules), options.sensor)


def _revisions(spark: SparkSession, options: Namespace) -> RuleRevisions:
    rule_files = spark.read.schema(schemas.RULE_FILES).parquet(options.rule_files)
    return RuleRevisions(rule_files, options.sensor)


def _database(options: Namespace) -> Database:
    password = os.environ.get(PASSWORD_ENV_VAR)
    return Database(options.url, options.user, password, options.connections)


def _column_types(spark: SparkSession, options: Namespace) -> dict | None:
    path = options.column_types
    return column_types(VersionedTable(spark, path).read()) if path else None


class _Argument(NamedTuple):
    """The CLI options and factory used to build one constructor argument of a streaming job."""

    options: tuple[str, ...]
    make: Callable[[SparkSession, Namespace], object]


_ARGUMENTS = {
    "spark": _Argument((), lambda spark, _: spark),
    "folder": _Argument(("output",), lambda _, options: options.output),
    "value": _Argument(("value",), lambda _, options: options.value),
    "parse": _Argument(("no-parse",), lambda _, options: not options.no_parse),
    "whole_body": _Argument(("whole-body",), lambda _, options: options.whole_body),
    "show": _Argument(("show",), lambda _, options: options.show),
    "quiet": _Argument(("quiet",), lambda _, options: options.quiet),
    "database": _Argument(
        ("url", "user", "connections"), lambda _, options: _database(options)
    ),
    "column_types": _Argument(("column-types",), _column_types),
    "catalog": _Argument(("rules", "sensor"), _catalog),
    "revisions": _Argument(("rule-files", "sensor"), _revisions),
    "matcher": _Argument(
        ("rules", "sensor", "whole-body"),
        lambda spark, options: RuleMatcher(
            _catalog(spark, options), options.whole_body
        ),
    ),
    "tables": _Argument(
        ("logins", "commands"),
        lambda spark, options: AuditTables(spark, options.logins, options.commands),
    ),
    "history": _Argument(
        ("logins",),
        lambda spark, options: audit_table(spark, "login", options.logins).read(),
    ),
}

STREAMS: dict[str, type[StreamJob]] = {
    "alerts": alerts.MonitoringAlerts,
    "console": monitoring.AlertConsole,
    "probes": alerts.ProbeWatch,
    "probe-latency": monitoring.ProbeLatency,
    "revision-tags": alerts.RevisionTags,
    "audit": feed.AuditFeed,
    "audit-database": feed.DatabaseFeed,
    "archive": feed.EventArchive,
    "counts": feed.BatchCounts,
    "dump": feed.EventDump,
    "failure-windows": logins.FailureWindows,
    "open-sessions": logins.OpenSessions,
    "command-logins": logins.CommandLogins,
    "last-logins": logins.LastLogins,
    "incidents": incidents.AlertIncidents,
    "throttle": incidents.AlertThrottle,
    "heartbeats": incidents.MissedHeartbeats,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("auditloom").setLevel(logging.INFO)
    try:
        options.command(options)
    except RuleFileError as error:
        raise SystemExit(f"auditloom: {error}") from error


def _list(_: Namespace) -> None:
    """List the jobs that run over a data folder."""
    for topic in TOPICS:
        print(f"\n{_get_doc_summary(topic)}")
        for name, job in JOBS.items():
            if job.__module__ == topic.__name__:
                print(f"  {name:27}{_get_doc_summary(job)}")


def _run(options: Namespace) -> None:
    """Run one job over a data folder."""
    job = JOBS[options.job]
    job_params = inspect.signature(job).parameters
    if options.cutoff and "cutoff" not in job_params:
        raise SystemExit(f"auditloom: {options.job} takes no cutoff")
    optional_args = {"output": options.output, "cutoff": options.cutoff}
    kwargs = {
        name: value
        for name, value in optional_args.items()
        if value and name in job_params
    }
    result = job(get_session(), options.data, **kwargs)
    if options.output:
        result = publish(result, f"{options.output}/result")
    result.show(options.show, truncate=60)


def _watch(options: Namespace) -> None:
    """Stream events from a folder; rerun with the same output to resume from the checkpoint."""
    spark = get_session()
    job = _build_stream_job(options.job, spark, options)
    events = stream_events(
        spark, options.source, options.format, options.files_per_batch
    )
    if options.drain:
        job.drain(events)
    else:
        job.start(events, options.interval).awaitTermination()


def _preview(options: Namespace) -> None:
    """Print the first events of each micro-batch."""
    events = stream_events(get_session(), options.source, options.format)
    writer = feed.build_console_writer(feed.format_event_lines(events), options.show)
    trigger = (
        {"availableNow": True} if options.drain else {"processingTime": ALERT_INTERVAL}
    )
    writer.trigger(**trigger).start().awaitTermination()


def _backfill(options: Namespace) -> None:
    """Ingest new files from a spool folder into both audit tables."""
    spark = get_session()
    _build_stream_job(SpoolBackfill, spark, options).drain(
        spool.stream_lines(spark, options.spool)
    )


def _load_database(options: Namespace) -> None:
    """Insert the audit rows of stored events into a relational database."""
    spark = get_session()
    audit_db = AuditDatabase(spark, _database(options), _column_types(spark, options))
    events = read_events(spark, options.source, options.format)
    audit_db.add(audit.build_audit_rows(envelope.decode(events)))
    audit_db.contents().orderBy("audit_table", "day").show(options.show, truncate=False)


def _compact(options: Namespace) -> None:
    """Compact and deduplicate an audit table, archiving rows older than the cutoff."""
    summary = compact(get_session(), options.table, options.cutoff)
    summary.orderBy("tier", "day").show(options.show, truncate=False)


def _search(options: Namespace) -> None:
    """List the latest events that contain all the given words."""
    matches = InvertedIndex(get_session(), options.index).find(" ".join(options.words))
    matches.orderBy("received_at", "event_id", ascending=False).show(
        options.show, truncate=False
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="auditloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str,
        handler: object,
        options: Sequence[str],
        parent=subparsers,
        **defaults,
    ):
        help_text = _get_doc_summary(handler)
        subparser = parent.add_parser(
            name,
            help=help_text,
            description=help_text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        subparser.set_defaults(**{"command": handler} | defaults)
        return subparser

    add_command("list", _list, [])
    run_parser = add_command("run", _run, ["show"])
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'auditloom list'"
    )
    run_parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    run_parser.add_argument(
        "--output", help="folder for the job's tables and its whole result"
    )
    run_parser.add_argument(
        "--cutoff", type=_instant, help="where a job divides old rows from new"
    )

    watch_subparsers = add_command("watch", _watch, []).add_subparsers(required=True)
    stream_options = ["source", "format", "interval", "drain", "files-per-batch"]
    for name, job in STREAMS.items():
        add_command(
            name,
            job,
            stream_options + _get_job_options(job),
            watch_subparsers,
            command=_watch,
            job=job,
        )

    add_command("preview", _preview, ["source", "format", "drain", "show"])
    add_command("backfill", _backfill, ["spool", *_get_job_options(SpoolBackfill)])
    database_options = ["url", "user", "connections", "column-types"]
    add_command(
        "load-database", _load_database, ["source", "format", *database_options, "show"]
    )
    add_command("compact", _compact, ["table", "cutoff", "show"])
    add_command("search", _search, ["index", "show"]).add_argument(
        "words", nargs="+", metavar="WORD"
    )
    return parser


def _get_job_arguments(job_cls: type[StreamJob]) -> dict[str, _Argument]:
    """Return the constructor arguments that the CLI provides; the others keep their defaults."""
    job_params = inspect.signature(job_cls).parameters
    return {name: arg for name, arg in _ARGUMENTS.items() if name in job_params}


def _get_job_options(job_cls: type[StreamJob]) -> list[str]:
    return [
        option for arg in _get_job_arguments(job_cls).values() for option in arg.options
    ]


def _build_stream_job(
    job_cls: type[StreamJob], spark: SparkSession, options: Namespace
) -> StreamJob:
    return job_cls(
        **{
            name: arg.make(spark, options)
            for name, arg in _get_job_arguments(job_cls).items()
        }
    )


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0].replace("``", "")
