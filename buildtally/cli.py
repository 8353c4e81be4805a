"""Collect CI builds into a history, and report how often jobs fail and how long they take."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from buildtally.errors import BuildtallyError
from buildtally.jobs.archive import sync_archive, import_history_files
from buildtally.jobs.collector import Collector
from buildtally.jobs.refresh import refresh
from buildtally.jobs.single_job import REPORTED, run_job
from buildtally.operators.frames import summarize, sum_exprs
from buildtally.operators.records import GATED_BUILDS, RecordRules
from buildtally.operators.timeseries import DEFAULT_RANGE_HOURS
from buildtally.plans.catalog import QUERIES, Query
from buildtally.plans.defaults import AS_OF
from buildtally.session import get_or_create_session
from buildtally.sinks.batches import read_committed_table
from buildtally.sinks.history_files import HistoryFiles
from buildtally.sinks.history_table import HistoryTable
from buildtally.sinks.report_store import ReportStore, get_sort_columns
from buildtally.sources.tables import (
    HISTORY_FILES,
    read_earlier_history,
    read_history_lines,
)
from buildtally.streaming.collection import LiveRefresh
from buildtally.streaming.landing import read_landing_stream
from buildtally.streaming.live_job import REFRESH_INTERVAL

log = logging.getLogger("buildtally")

_OPTION_PARSERS = {
    int: int,
    int | None: int,
    date: date.fromisoformat,
    datetime | None: datetime.fromisoformat,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.ERROR if args.quiet else logging.INFO)
    try:
        args.command(args)
    except BuildtallyError as error:
        log.error("%s", error)
        return 1
    return 0


def _refresh(args: argparse.Namespace) -> None:
    """Collect new builds and replace the reports of all configured jobs."""
    rules = _rules(args)
    as_of = args.as_of or rules.now()
    outcomes = refresh(
        get_or_create_session(),
        args.input_dir,
        args.output_dir,
        as_of,
        rules,
        args.job,
        args.mixed,
    )
    summarize(outcomes, ["status"], jobs="count(*)", builds_added="sum(added)").orderBy(
        "status"
    ).show()


def _run(args: argparse.Namespace) -> None:
    """Collect one job's new builds into its JSON-lines history and replace its report."""
    folders = args.input_dir, args.output_dir
    status = run_job(
        get_or_create_session(),
        *folders,
        args.job,
        args.as_of,
        args.range_hours,
        _rules(args),
    )
    if status != REPORTED:
        raise BuildtallyError(f"the job {args.job!r} was not reported: {status}")


def _watch(args: argparse.Namespace) -> None:
    """Keep a history and its reports current from raw answers that land in a folder."""
    spark = get_or_create_session()
    job = LiveRefresh(
        spark, args.output_dir, range_hours=args.range_hours, rules=_rules(args)
    )
    answers = read_landing_stream(spark, args.landing_dir, "detail_responses")
    job.start(answers, every=None if args.once else args.every).awaitTermination()


def _report(args: argparse.Namespace) -> None:
    """Print one job's published report."""
    store = ReportStore(get_or_create_session(), f"{args.output_dir}/reports")
    tables = store.read("header", "summary", "job_stats", "agent_stats", job=args.job)
    if tables["header"].isEmpty():
        raise BuildtallyError(
            f"{args.output_dir} has no report of the job {args.job!r}"
        )
    for name, table in tables.items():
        print(name)
        table.orderBy("job", *get_sort_columns(name)).drop("job").show(
            args.rows, truncate=False
        )


def _import(args: argparse.Namespace) -> None:
    """Add the builds in a folder of <job>.json files to a history."""
    spark = get_or_create_session()
    history = HistoryTable(
        spark, f"{args.output_dir}/history", read_earlier_history(spark, args.files_dir)
    )
    audit_dir = f"{args.output_dir}/import_audit"
    import_history_files(history, read_history_lines(spark, args.files_dir), audit_dir)
    summarize(
        read_committed_table(spark, audit_dir, "counts"),
        [],
        **sum_exprs("stored", "added"),
    ).show()
    if invalid := read_committed_table(spark, audit_dir, "invalid_lines").count():
        log.warning("%d invalid lines were set aside in %s", invalid, audit_dir)


def _archive(args: argparse.Namespace) -> None:
    """Bring an archive by day up to date with a history, writing only the days that its new records touch."""
    sync_archive(get_or_create_session(), args.input_dir, args.archive_dir)


def _compact(args: argparse.Namespace) -> None:
    """Merge the batches that frequent runs have left in a history and its reports."""
    spark = get_or_create_session()
    history = HistoryTable(spark, f"{args.output_dir}/history")
    for output in (
        history,
        Collector(history),
        ReportStore(spark, f"{args.output_dir}/reports"),
    ):
        output.compact()
    if (files := HistoryFiles(spark, f"{args.output_dir}/{HISTORY_FILES}")).exists():
        files.compact()


def _query(args: argparse.Namespace) -> None:
    """Run one of the ready-made queries."""
    query = QUERIES[args.name]
    options = {option.name: getattr(args, option.name) for option in query.options}
    now = RecordRules(
        time_zone=options.get("time_zone") or GATED_BUILDS.time_zone
    ).now()
    for option in query.options:
        if option.annotation is datetime and options[option.name] is None:
            options[option.name] = (
                now
                if option.name == "as_of"
                else option.default + (now.date() - AS_OF.date())
            )
    result = query.run(get_or_create_session(), args.input_dir, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=False)


def _rules(args: argparse.Namespace) -> RecordRules:
    return RecordRules(
        action_index=None if args.all_triggers else GATED_BUILDS.action_index,
        keep_manual=args.all_triggers,
        carry_project=args.carry_project,
        time_zone=args.time_zone,
        url_prefix=args.url_prefix,
    )


def _time_zone(name: str) -> str:
    try:
        return ZoneInfo(name).key
    except ZoneInfoNotFoundError:
        raise argparse.ArgumentTypeError(f"unknown time zone {name!r}") from None


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="buildtally", description=__doc__)
    parser.add_argument("--quiet", action="store_true", help="log only errors")
    parser.add_argument(
        "--rows",
        type=int,
        default=50,
        help="how many rows of a table to print (%(default)s)",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(handler, *positionals: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        added.set_defaults(command=handler)
        for name in positionals:
            added.add_argument(name)
        return added

    refresh_command = command(_refresh, "input_dir", "output_dir")
    refresh_command.add_argument("--job", help="refresh only this job")
    refresh_command.add_argument(
        "--mixed",
        action="store_true",
        help="read both forms of answers and of histories",
    )
    run = command(_run, "input_dir", "output_dir", "job")
    for batch in (refresh_command, run):
        batch.add_argument(
            "--as-of",
            type=datetime.fromisoformat,
            help="the end of the report range (now)",
        )
        batch.add_argument(
            "--carry-project",
            action="store_true",
            help="fill a missing project from the build before",
        )

    watch = command(_watch, "landing_dir", "output_dir")
    watch.add_argument(
        "--every",
        default=REFRESH_INTERVAL,
        help="the time between refreshes (%(default)s)",
    )
    watch.add_argument(
        "--once", action="store_true", help="stop when what has landed is processed"
    )
    watch.set_defaults(carry_project=False)

    for ranged in (run, watch):
        ranged.add_argument(
            "--range-hours",
            type=int,
            default=DEFAULT_RANGE_HOURS,
            help="the range (%(default)s)",
        )
    for collector in (refresh_command, run, watch):
        _add_rule_options(collector)

    command(_report, "output_dir", "job")
    command(_import, "files_dir", "output_dir")
    command(_archive, "input_dir", "archive_dir")
    command(_compact, "output_dir")

    names = command(_query).add_subparsers(required=True, dest="name", metavar="NAME")
    for name, query in QUERIES.items():
        _add_query_options(
            names.add_parser(name, help=query.purpose, description=query.purpose), query
        )
    return parser


def _add_rule_options(parser: argparse.ArgumentParser) -> None:
    rules = parser.add_argument_group("how builds are read")
    rules.add_argument(
        "--time-zone",
        type=_time_zone,
        default="UTC",
        help="the clock of stored times (%(default)s)",
    )
    rules.add_argument(
        "--url-prefix",
        default=GATED_BUILDS.url_prefix,
        help="the start of review links (%(default)s)",
    )
    rules.add_argument(
        "--all-triggers",
        action="store_true",
        help="keep manual builds and search all actions",
    )


def _add_query_options(parser: argparse.ArgumentParser, query: Query) -> None:
    parser.add_argument("input_dir")
    parser.add_argument(
        "--save",
        metavar="PATH",
        help="write the result as Parquet instead of printing it",
    )
    for option in query.options:
        flag = f"--{option.name.replace('_', '-')}"
        if option.annotation is bool:
            parser.add_argument(flag, action="store_true")
        elif option.annotation is datetime:
            days = (AS_OF.date() - option.default.date()).days
            parser.add_argument(
                flag,
                type=datetime.fromisoformat,
                help=f"({days} days ago)" if days else "(now)",
            )
        else:
            read = (
                _time_zone
                if option.name == "time_zone"
                else _OPTION_PARSERS.get(option.annotation, str)
            )
            parser.add_argument(
                flag, type=read, default=option.default, help="(%(default)s)"
            )
