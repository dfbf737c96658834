"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from thumbtrace import schemas
from thumbtrace.functions.times import current_time
from thumbtrace.operators.purging import preview_purge
from thumbtrace.plans import provision, publish, purge, repair
from thumbtrace.plans.ingest import IngestJob
from thumbtrace.queries.catalog import all_queries
from thumbtrace.queries.dataset import AS_OF_CONF_KEY
from thumbtrace.reports.traffic import daily_counters
from thumbtrace.session import build_session
from thumbtrace.settings import (
    LINKER_TRIGGER_SECONDS,
    POLICY_MODES,
    STREAM_BACKLOG_LIMITS,
    SWEEP_BACKLOG_LIMITS,
    WARN,
    NO_BACKLOG_LIMITS,
    BacklogLimits,
    IdValidationPolicies,
    PurgeRule,
    RateLimits,
)
from thumbtrace.sources.inputs import (
    read_input,
    read_traces,
    stream_input,
    stream_traces,
)
from thumbtrace.sources.ledger import QuotaStateStore
from thumbtrace.sources.tables import FeedbackTable, OutcomeTable
from thumbtrace.streaming.intake import start_ingest
from thumbtrace.streaming.linker import StreamingLinker

Arguments = argparse.Namespace

_LOCATION_HELP = {
    "feedback": "folder of the feedback table",
    "index": "folder of the trace index",
    "outcomes": "folder of the table with the answer to each request",
    "traces": "the trace log: a Parquet path, or a catalog table",
    "archive": "an older trace log: a Parquet path, or a catalog table",
    "requests": "the requests: a path, or a catalog table",
    "checkpoint": "folder in which the stream keeps its progress",
    "table": "folder of the feedback table, the trace index or an outcomes table",
    "output": "folder to write the result to",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Exit with a message and code 2 on invalid settings or missing tables."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("thumbtrace").setLevel(logging.INFO)
    try:
        args.job(build_session(f"thumbtrace {args.command}", dict(args.conf)), args)
    except (ValueError, FileNotFoundError, FileExistsError) as exc:
        parser.exit(2, f"thumbtrace {args.command}: {exc}\n")


def run_provision(spark: SparkSession, args: Arguments) -> None:
    """Create the feedback table and trace index if missing, and optionally register them in the catalog."""
    tables = provision.create_tables(spark, args.feedback, args.index)
    for table, source in zip(tables, (args.adopt_feedback, args.adopt_index)):
        if source:
            table.adopt(source)
    provision.register_tables(
        spark, args.feedback, args.index, args.feedback_name, args.index_name
    )


def run_ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest a batch of requests, recording their outcomes and storing deduplicated payloads linked to traces."""
    _build_ingest_job(spark, args).run(
        read_input(spark, args.requests, _request_schema(args), args.format)
    )


def run_ingest_stream(spark: SparkSession, args: Arguments) -> None:
    """Ingest requests continuously as their files arrive."""
    requests = stream_input(
        spark, args.requests, _request_schema(args), args.format, args.files_per_batch
    )
    job = _build_ingest_job(spark, args)
    start_ingest(
        requests, job, args.checkpoint, args.trigger_seconds, args.fixed_traces
    ).awaitTermination()


def run_counters(spark: SparkSession, args: Arguments) -> None:
    """Print service counters from the stored outcomes: date, counter, daily count and running total."""
    for row in sorted(
        daily_counters(OutcomeTable(spark, args.outcomes).require().read()).collect()
    ):
        print(*row)


def run_link_stream(spark: SparkSession, args: Arguments) -> None:
    """Index traces continuously and link pending feedback to them."""
    backlog_limits = BacklogLimits(args.lookback_hours, args.max_rows)
    table_paths = args.feedback, args.index
    linker = StreamingLinker(
        spark,
        *table_paths,
        args.checkpoint,
        args.query_version,
        backlog_limits,
        args.journal,
        args.now,
    )
    traces = stream_traces(spark, args.traces, args.files_per_batch)
    linker.start(traces, args.trigger_seconds).awaitTermination()


def run_sweep(spark: SparkSession, args: Arguments) -> None:
    """Link recent unmatched feedback to the trace index."""
    backlog_limits = BacklogLimits(args.lookback_hours, args.max_rows)
    if args.until_stable:
        sweep_results = repair.sweep_until_stable(
            spark, args.feedback, args.index, backlog_limits, args.now
        )
        sweep_results.groupBy("sweep_no", "starved").count().orderBy(
            "sweep_no", "starved"
        ).show()
    else:
        repair.sweep(
            spark, args.feedback, args.index, backlog_limits, args.now, args.journal
        )


def run_index(spark: SparkSession, args: Arguments) -> None:
    """Merge a trace log into the trace index."""
    repair.index_traces(read_traces(spark, args.traces), args.index)


def run_rebuild_index(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the trace index from the archive and trace log, then link unmatched feedback regardless of age."""
    repair.rebuild_index(
        read_traces(spark, args.archive), read_traces(spark, args.traces), args.index
    )
    repair.sweep(spark, args.feedback, args.index, NO_BACKLOG_LIMITS)


def run_purge(spark: SparkSession, args: Arguments) -> None:
    """Delete feedback that matches all of the given conditions."""
    rule = PurgeRule(args.retention_days, args.tracking_id, args.user_id, args.pims)
    matched_count = purge.purge(
        spark, args.feedback, rule, args.dry_run, args.now, args.journal
    )
    print(f"{'would delete' if args.dry_run else 'deleted'} {matched_count} rows")
    if args.outcomes:
        matched_count = purge.purge_rejected_payloads(
            spark, args.outcomes, rule, args.dry_run, args.now, args.journal
        )
        print(f"and {matched_count} rejected payloads")


def run_purge_queue(spark: SparkSession, args: Arguments) -> None:
    """Process a queue of purge requests, recording which request deleted each row."""
    requests = read_input(spark, args.requests, schemas.PURGE_REQUESTS_SCHEMA)
    if args.dry_run:
        matches = preview_purge(
            _read_feedback(spark, args), requests, args.now or current_time()
        )
        matches.write.parquet(f"{args.output}/preview")
    else:
        purge.process_purge_queue(
            requests, args.feedback, args.output, args.now, args.journal
        )


def run_compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the feedback table and trace index, and list the superseded paths."""
    for location in provision.compact_tables(spark, args.feedback, args.index):
        print(location)


def run_superseded(spark: SparkSession, args: Arguments) -> None:
    """List a table's superseded paths for manual cleanup."""
    # FeedbackTable works for any table: listing only checks directory names, and it covers every directory type.
    table = FeedbackTable(spark, args.table).require()
    for location in (
        table.superseded() + QuotaStateStore(spark, args.table).superseded()
    ):
        print(location)


def run_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish linked feedback joined to its model call as plain Parquet, and print the output path."""
    print(
        publish.publish_rated_calls(
            _read_feedback(spark, args), read_traces(spark, args.traces), args.output
        )
    )


def run_export(spark: SparkSession, args: Arguments) -> None:
    """Export the feedback table as plain Parquet partitioned by ingest date, and print the output path."""
    print(publish.DailyExport(_read_feedback(spark, args), args.output).location)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a report or dry-run a job against a directory of tables, without modifying them."""
    spark.conf.set(AS_OF_CONF_KEY, (args.now or current_time()).isoformat())
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `job` to its handler function."""
    parser = argparse.ArgumentParser(
        "thumbtrace", description="Store feedback on model responses, linked to traces."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, job: Callable, *locations: str, **options
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=getdoc(job), description=getdoc(job), **options
        )
        subparser.set_defaults(job=job)
        for location in locations:
            subparser.add_argument(
                f"--{location}", required=True, help=_LOCATION_HELP[location]
            )
        subparser.add_argument(
            "--conf",
            type=spark_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        return subparser

    provision_parser = add_command("provision", run_provision, "feedback", "index")
    for table in ("feedback", "index"):
        provision_parser.add_argument(
            f"--adopt-{table}",
            metavar="PATH",
            help="Parquet rows to start from, not copied",
        )
        provision_parser.add_argument(
            f"--{table}-name",
            metavar="NAME",
            help="catalog view that shows the current rows",
        )

    _add_ingest_options(
        add_command("ingest", run_ingest, "requests", "feedback", "outcomes")
    )
    ingest_stream_parser = add_command(
        "ingest-stream",
        run_ingest_stream,
        "requests",
        "feedback",
        "outcomes",
        "checkpoint",
    )
    _add_ingest_options(ingest_stream_parser)
    _add_trigger_options(ingest_stream_parser)
    ingest_stream_parser.add_argument(
        "--fixed-traces",
        action="store_true",
        help="the trace log does not change; read it only once",
    )
    add_command("counters", run_counters, "outcomes")

    link_parser = add_command(
        "link-stream", run_link_stream, "traces", "feedback", "index", "checkpoint"
    )
    link_parser.add_argument(
        "--query-version",
        default=StreamingLinker.query_version,
        help="a new one reads the traces afresh",
    )
    _add_trigger_options(link_parser)
    _add_backlog_options(link_parser, STREAM_BACKLOG_LIMITS)

    sweep_parser = add_command("sweep", run_sweep, "feedback", "index")
    sweep_parser.add_argument(
        "--until-stable",
        action="store_true",
        help="repeat until nothing more is linked",
    )
    _add_backlog_options(sweep_parser, SWEEP_BACKLOG_LIMITS)

    add_command("index", run_index, "traces", "index")
    add_command(
        "rebuild-index", run_rebuild_index, "archive", "traces", "index", "feedback"
    )

    purge_parser = add_command("purge", run_purge, "feedback")
    purge_parser.add_argument(
        "--outcomes",
        help="outcomes table whose rejected payloads the purge is to reach too",
    )
    purge_parser.add_argument(
        "--retention-days",
        type=int,
        help="only rows ingested more than so many days ago",
    )
    for column in ("tracking-id", "user-id", "pims"):
        purge_parser.add_argument(
            f"--{column}", help="only rows with exactly this value"
        )
    for command_parser in (
        purge_parser,
        add_command("purge-queue", run_purge_queue, "requests", "feedback", "output"),
    ):
        command_parser.add_argument(
            "--dry-run", action="store_true", help="count the rows and delete nothing"
        )
        _add_run_options(command_parser)

    add_command("compact", run_compact, "feedback", "index")
    add_command("superseded", run_superseded, "table")
    add_command("publish", run_publish, "feedback", "traces", "output")
    add_command("export", run_export, "feedback", "output")

    query_help = "\n".join(
        f"{name}\n    {getdoc(query).splitlines()[0]}"
        for name, query in all_queries().items()
    )
    query_parser = add_command(
        "query",
        run_query,
        epilog=query_help,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of the queries below"
    )
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    query_parser.add_argument(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    )
    _add_clock_option(query_parser)
    return parser


def spark_setting(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE` into a key-value pair."""
    key, value = text.split("=", 1)
    return key, value


def _add_ingest_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--traces",
        help=f"{_LOCATION_HELP['traces']}; without it feedback is stored unlinked",
    )
    parser.add_argument(
        "--format", default="parquet", help="file format of the requests (%(default)s)"
    )
    parser.add_argument(
        "--typed",
        action="store_true",
        help="requests have the payload columns and no JSON body",
    )
    _add_journal_option(parser)

    rate_limit_group = parser.add_argument_group("rate limits")
    rate_limit_group.add_argument(
        "--no-quotas", action="store_true", help="apply none, as for a backfill"
    )
    rate_limit_group.add_argument(
        "--window-seconds",
        type=int,
        default=RateLimits.window_seconds,
        help="(%(default)s)",
    )
    for tier, limit in RateLimits().limits.items():
        rate_limit_group.add_argument(
            f"--per-{tier}",
            type=int,
            default=limit,
            help="requests per window (%(default)s)",
        )

    policy_group = parser.add_argument_group(
        "id policies", "A check is made only if its setting is given."
    )
    for id_type in ("trace", "tracking"):
        policy_group.add_argument(
            f"--{id_type}-mode",
            choices=POLICY_MODES,
            default=WARN,
            help="(%(default)s)",
        )
        policy_group.add_argument(
            f"--{id_type}-pattern",
            help=f"Java regular expression for the start of a {id_type} id",
        )
    policy_group.add_argument(
        "--trace-max-age-seconds", type=int, help="how old a claimed trace may be"
    )
    policy_group.add_argument(
        "--uniqueness-seconds",
        type=int,
        help="how long a sender must wait to rate again",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="work off a backlog of files in batches of this size",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger-seconds",
        type=int,
        default=LINKER_TRIGGER_SECONDS,
        help="(%(default)s)",
    )
    once_help = "handle what has arrived, then stop"
    trigger_group.add_argument(
        "--once",
        dest="trigger_seconds",
        action="store_const",
        const=None,
        help=once_help,
    )


def _add_backlog_options(
    parser: argparse.ArgumentParser, defaults: BacklogLimits
) -> None:
    parser.add_argument(
        "--lookback-hours",
        type=int,
        default=defaults.lookback_hours,
        help="(%(default)s)",
    )
    parser.add_argument(
        "--max-rows",
        type=int,
        default=defaults.max_rows,
        help="rows per pass (%(default)s)",
    )
    _add_run_options(parser)


def _add_clock_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="ISO time to use in place of the clock",
    )


def _add_run_options(parser: argparse.ArgumentParser) -> None:
    _add_clock_option(parser)
    _add_journal_option(parser)


def _add_journal_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--journal", help="folder in which to keep the job's log records as JSON"
    )


def _build_ingest_job(spark: SparkSession, args: Arguments) -> IngestJob:
    rate_limits = (
        None
        if args.no_quotas
        else RateLimits(args.window_seconds, args.per_ip, args.per_token, args.per_user)
    )
    policies = IdValidationPolicies(
        **{setting: getattr(args, setting) for setting in vars(IdValidationPolicies())}
    )
    return IngestJob(
        spark,
        args.feedback,
        args.outcomes,
        args.traces,
        rate_limits,
        policies,
        args.journal,
    )


def _request_schema(args: Arguments) -> StructType:
    return schemas.SUBMISSIONS_SCHEMA if args.typed else schemas.RAW_REQUESTS_SCHEMA


def _read_feedback(spark: SparkSession, args: Arguments) -> DataFrame:
    return FeedbackTable(spark, args.feedback).require().read()
