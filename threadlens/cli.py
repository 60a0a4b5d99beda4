"""Command-line interface to load, clean and export tables and run reports, jobs, streams or SQL."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from threadlens.catalog import find_jobs
from threadlens.functions.forum import Periods
from threadlens.ingest.cleaning import clean_site
from threadlens.ingest.full_report import ReportMismatchError, report_order, run_report
from threadlens.ingest.layout import bucket_site
from threadlens.ingest.loader import LoadedExport, load_export
from threadlens.ingest.publish import publish_tables
from threadlens.ingest.subjects import export_subjects
from threadlens.operators.compare import IncomparableColumns, diff_rows
from threadlens.operators.sql import run_sql
from threadlens.plans.deliveries import find_column_gaps, run_delivery_report
from threadlens.plans.report import DEFAULT_SETTINGS, ReportSettings
from threadlens.schemas import SITE_TABLES
from threadlens.session import build_session
from threadlens.sources.csv_files import write_csv
from threadlens.sources.tables import read_table, read_tables
from threadlens.streaming import comments, posts, votes, yearly
from threadlens.streaming.feeds import StreamConfig

# Maps each streaming job to its update function and the static tables it needs.
_STREAMS = {
    "posts_per_year": (yearly.update_posts_per_year, ()),
    "top_badges": (yearly.update_top_badges, ()),
    "period_ranking": (votes.update_period_ranking, ("posts",)),
    "vote_tables": (votes.update_vote_tables, ()),
    "bursts": (votes.update_bursts, ()),
    "score_leaders": (comments.update_score_leaders, ("posts", "users")),
    "sessions": (comments.update_sessions, ()),
    "view_totals": (posts.update_view_totals, ("posts",)),
    "quick_answers": (posts.update_quick_answers, ()),
}

_MAX_ROWS_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    logging.basicConfig(format="%(message)s")
    logging.getLogger("threadlens").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.command(options)


def _list(_: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in find_jobs().items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run(options: argparse.Namespace) -> None:
    """Run a named job on a directory of tables."""
    jobs = find_jobs()
    if options.job not in jobs:
        raise SystemExit(
            f"there is no job {options.job}; the list command shows them all"
        )
    _output_result(jobs[options.job](build_session(), options.data_dir), options)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL query file against a directory of tables."""
    spark = build_session()
    tables = {
        name: read_table(spark, options.data_dir, name) for name in options.tables
    }
    _output_result(
        run_sql(Path(options.query_file).read_text(encoding="utf-8"), tables), options
    )


def _diff(options: argparse.Namespace) -> None:
    """Find the rows whose occurrence counts differ between two Parquet tables."""
    left_df, right_df = map(build_session().read.parquet, (options.left, options.right))
    try:
        _output_result(diff_rows(left_df, right_df, coerce=options.coerce), options)
    except IncomparableColumns as exc:
        raise SystemExit(str(exc)) from exc


def _load(options: argparse.Namespace) -> None:
    """Incrementally load an export's new files into typed tables."""
    _show(
        load_export(build_session(), options.export_dir, options.output_dir).summary()
    )


def _recover(options: argparse.Namespace) -> None:
    """Recover quarantined records that are only missing trailing fields."""
    loaded_export = LoadedExport(build_session(), options.loaded_dir)
    loaded_export.recover_short_records()
    _show(loaded_export.summary())


def _publish(options: argparse.Namespace) -> None:
    """Publish a loaded export to a new directory of tables and show the excluded ids."""
    _show(
        publish_tables(
            LoadedExport(build_session(), options.loaded_dir), options.data_dir
        )
    )


def _inspect(options: argparse.Namespace) -> None:
    """Show columns missing from any table file and optionally run the unaffected analyses."""
    spark = build_session()
    _show(find_column_gaps(spark, options.data_dir))
    if options.report:
        _show(run_delivery_report(spark, options.data_dir, options.report))


def _clean(options: argparse.Namespace) -> None:
    """Publish a copy of the tables with unique ids and no broken references."""
    audit_df = clean_site(
        build_session(), options.data_dir, options.output_dir
    ).account()
    _show(
        audit_df.groupBy("table_name", "outcome")
        .count()
        .orderBy("table_name", "outcome")
    )


def _export(options: argparse.Namespace) -> None:
    """Export the questions with the given tags and all of their related records."""
    counts = export_subjects(
        build_session(), options.tags, options.data_dir, options.export_dir
    )
    for table, record_count in counts.items():
        print(f"{table:12}{record_count}")


def _bucket(options: argparse.Namespace) -> None:
    """Copy the tables to a new directory, bucketed and sorted by post or user."""
    bucket_site(build_session(), options.data_dir, options.output_dir, options.buckets)


def _report(options: argparse.Namespace) -> None:
    """Load an export, run the five report analyses and write their results."""
    settings = ReportSettings(
        top_users=options.top_users,
        top_questions=options.top_questions,
        top_posts=options.top_posts,
        vote_types=tuple(options.vote_types),
        periods=Periods(tuple(options.during), tuple(options.after)),
    )
    dirs = options.export_dir, options.output_dir
    try:
        results = run_report(build_session(), *dirs, settings, options.check)
    except ReportMismatchError as exc:
        raise SystemExit(str(exc)) from exc
    for name, df in results.items():
        print(name)
        _show(df.orderBy(*report_order(df.columns)))


def _stream(options: argparse.Namespace) -> None:
    """Process a stream's new input since the last run and update its stored result."""
    update_fn, static_tables = _STREAMS[options.job]
    if static_tables and not options.data_dir:
        raise SystemExit(
            f"{options.job} needs --data-dir for {' and '.join(static_tables)}"
        )
    spark = build_session()
    stream_config = StreamConfig(spark, options.input_dir, options.output_dir)
    _show(
        update_fn(stream_config, *read_tables(spark, options.data_dir, *static_tables))
    )


def _show(df: DataFrame) -> None:
    df.show(_MAX_ROWS_SHOWN, truncate=60)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if not options.output:
        _show(df)
    elif options.format == "csv":
        write_csv(df, options.output)
    else:
        df.write.parquet(options.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="threadlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    add_command("list", _list)
    add_command("load", _load, "export_dir", "output_dir")
    add_command("recover", _recover, "loaded_dir")
    add_command("publish", _publish, "loaded_dir", "data_dir")
    add_command("inspect", _inspect, "data_dir").add_argument(
        "--report", help="a new folder for them"
    )
    add_command("clean", _clean, "data_dir", "output_dir")
    add_command("export", _export, "data_dir", "export_dir").add_argument(
        "tags", nargs="+"
    )
    add_command("bucket", _bucket, "data_dir", "output_dir").add_argument(
        "--buckets", type=int
    )

    report_parser = add_command("report", _report, "export_dir", "output_dir")
    report_parser.add_argument(
        "--top-users", type=int, default=DEFAULT_SETTINGS.top_users
    )
    report_parser.add_argument(
        "--top-questions", type=int, default=DEFAULT_SETTINGS.top_questions
    )
    report_parser.add_argument(
        "--top-posts", type=int, default=DEFAULT_SETTINGS.top_posts
    )
    report_parser.add_argument(
        "--vote-types", type=int, nargs="+", default=DEFAULT_SETTINGS.vote_types
    )
    report_parser.add_argument(
        "--during", type=int, nargs="+", default=DEFAULT_SETTINGS.periods.during
    )
    report_parser.add_argument(
        "--after", type=int, nargs="*", default=DEFAULT_SETTINGS.periods.after
    )
    report_parser.add_argument(
        "--check", action="store_true", help="confirm with SQL before publishing"
    )

    run_parser = add_command("run", _run, "job", "data_dir")
    sql_parser = add_command("sql", _sql, "query_file", "data_dir")
    sql_parser.add_argument("--tables", nargs="+", default=SITE_TABLES)
    diff_parser = add_command("diff", _diff, "left", "right")
    diff_parser.add_argument(
        "--coerce", action="store_true", help="compare numbers of any type by value"
    )
    for command_parser in (run_parser, sql_parser, diff_parser):
        command_parser.add_argument(
            "--output", help="a new folder for the result, instead of showing it"
        )
        command_parser.add_argument(
            "--format", choices=["parquet", "csv"], default="parquet"
        )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("input_dir")
    stream_parser.add_argument("output_dir")
    stream_parser.add_argument(
        "--data-dir", help="the folder of the tables that the feed is joined with"
    )
    return parser
