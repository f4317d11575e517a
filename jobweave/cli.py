"""Command-line interface with one subcommand per job."""

import inspect
import json
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobweave.jobs import catalog, load, merge, refresh, upkeep
from jobweave.operators.frames import row_counts
from jobweave.plans.mediator import Request, execute_request
from jobweave.plans.views import VIEWS
from jobweave.queries import all_queries
from jobweave.schemas import INTEGRATED_TABLES
from jobweave.session import build_session
from jobweave.sources.delivery import SourceFileReader, Layout
from jobweave.sources.tables import read_table, stream_table, make_table_reader
from jobweave.store import Store
from jobweave.streaming import monitors, tables, views
from jobweave.streaming.sink import drain

# Streams that only require a single input table and the store.
_SIMPLE_STREAMS = {
    "load-events": (tables.load_events, "event_files"),
    "apply-changes": (tables.apply_changes, "offre_changes"),
    "count-log-entries": (monitors.count_log_entries, "trigger_log"),
    "count-hourly-changes": (monitors.count_hourly_changes, "offre_changes"),
    "announce-companies": (monitors.announce_companies, "offres"),
    "track-company-reach": (monitors.track_company_reach, "offres"),
}
STREAMS = (
    *_SIMPLE_STREAMS,
    "load-offers",
    "refresh-on-change",
    "alert-seekers",
    "pair-offers-and-events",
    *views.PER_OFFER_VIEWS,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(build_session(), options)


def _load(spark: SparkSession, options: Namespace) -> None:
    """Load the source files, overwriting the tables and views."""
    reader = _open_delivery(spark, options)
    store = _open_store(spark, options)
    if options.only:
        load.load_tables(reader, store, options.only, options.on_duplicate)
    else:
        load.integrate_sources(reader, store, options.run_date, options.on_duplicate)
    _catalog(spark, options)


def _upsert(spark: SparkSession, options: Namespace) -> None:
    """Upsert incoming offers, log the changes and update the company table."""
    store = _open_store(spark, options)
    merge.upsert_offers(_open_delivery(spark, options), store)
    store.read(merge.MERGE_REPORT).groupBy("status").count().show()


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery of all four sources into the tables, and rebuild the views."""
    reader = _open_delivery(spark, options)
    store = _open_store(spark, options)
    print(merge.merge_delivery_and_refresh(reader, store, options.run_date))


def _publish_jobs(spark: SparkSession, options: Namespace) -> None:
    """Publish the deduplicated job catalog, using living costs from the input folder."""
    living_costs = read_table(spark, options.input, "living_costs")
    catalog.publish_job_catalog(_open_store(spark, options), living_costs).groupBy(
        "disputed"
    ).count().show()


def _query_sources(spark: SparkSession, options: Namespace) -> None:
    """Show offers with recent events by querying the source files directly."""
    load.query_sources_directly(_open_delivery(spark, options), options.run_date)


def _apply_changes(spark: SparkSession, options: Namespace) -> None:
    """Apply a change feed to the offers, companies and change log, and rebuild the views."""
    feed = read_table(spark, options.input, "offre_changes")
    print(
        upkeep.apply_changes_and_refresh(
            feed, _open_store(spark, options), options.run_date
        )
    )


def _refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild all views or a selected subset."""
    refresh.refresh_views(
        _open_store(spark, options), options.run_date, options.only or VIEWS
    )


def _check_and_refresh(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the views if the change log contains new offer changes."""
    print(refresh.check_and_refresh(_open_store(spark, options), options.run_date))


def _query_view(spark: SparkSession, options: Namespace) -> None:
    """Query a view using a JSON request."""
    table_reader = make_table_reader(spark, options.input)
    _write_or_show(
        execute_request(options.request, table_reader, options.run_date), options
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the tables and published views of a store."""
    refresh.register_store(_open_store(spark, options))
    _write_or_show(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named read-only query over a data folder or a store."""
    query = all_queries()[options.name]
    if "run_date" in inspect.signature(query).parameters:
        query = partial(query, run_date=options.run_date)
    _write_or_show(query(spark, options.input), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream input into a store, resuming from the last checkpoint."""
    writer = _build_stream_writer(spark, options)
    if options.every:
        writer.trigger(processingTime=options.every).start().awaitTermination()
    else:
        drain(writer)


def _catalog(spark: SparkSession, options: Namespace) -> None:
    """List a store's tables and views with their row counts."""
    snapshot = _open_store(spark, options).snapshot()
    print(f"version {snapshot.version}")
    if names := snapshot.names():
        row_counts({name: snapshot.read(name) for name in names}).show(
            len(names), truncate=False
        )


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact fragmented tables and list the store's unused folders."""
    with _open_store(spark, options).update() as update:
        for name in options.tables:
            update.compact(name)
    print(*update.unused_folders(), sep="\n")


def _build_stream_writer(spark: SparkSession, options: Namespace) -> DataStreamWriter:
    store = _open_store(spark, options)
    name = options.name
    run_date = options.run_date
    read_stream = partial(
        stream_table, spark, options.input, files_per_batch=options.files_per_batch
    )
    if name in _SIMPLE_STREAMS:
        job, table = _SIMPLE_STREAMS[name]
        return job(read_stream(table), store)
    if name == "load-offers":
        return tables.load_offers(
            read_stream("board_files"), read_stream("agency_files"), store
        )
    if name == "refresh-on-change":
        return tables.refresh_on_change(read_stream("offre_changes"), store, run_date)
    if name == "alert-seekers":
        seekers = read_table(spark, options.input, "seekers")
        return monitors.alert_seekers(read_stream("offre_changes"), seekers, store)
    if name == "pair-offers-and-events":
        offers = read_stream("offres")
        events = read_stream("networking")
        return views.pair_offers_and_events(
            offers, events, store, "live_event_pairs", run_date
        )
    return views.append_view_rows(
        read_stream("offres"), store, name, f"live_{name}", run_date
    )


def _open_delivery(spark: SparkSession, options: Namespace) -> SourceFileReader:
    return SourceFileReader(spark, options.input, options.layout)


def _open_store(spark: SparkSession, options: Namespace) -> Store:
    return Store(spark, options.store, options.seed)


def _write_or_show(rows: DataFrame, options: Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=False)


def _parse_request(text: str) -> Request:
    try:
        return Request.from_mapping(dict(json.loads(text)))
    except (TypeError, ValueError) as error:
        raise ArgumentTypeError(str(error)) from error


def _build_parser() -> ArgumentParser:
    input_args, layout_args, store_args, date_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    input_args.add_argument("--input", required=True, help="data folder to read")
    layout_group = layout_args.add_mutually_exclusive_group()
    layout_args.set_defaults(layout=Layout.TABLES)
    add_layout_flag = partial(
        layout_group.add_argument, action="store_const", dest="layout"
    )
    add_layout_flag(
        "--loose", const=Layout.FILES, help="the input holds JSON and CSV files"
    )
    add_layout_flag(
        "--lines",
        const=Layout.LINES,
        help="the same, of any size, with a record on each line",
    )
    store_args.add_argument("--store", required=True, help="root of the store")
    store_args.add_argument(
        "--seed", help="data folder with the tables that a new store starts from"
    )
    date_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="yyyy-mm-dd; else today",
    )
    output_args.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    output_args.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    parser = ArgumentParser(
        prog="jobweave", description="Job-market data integration on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        return subparser

    load_parser = add_command(
        "load", _load, input_args, layout_args, store_args, date_args
    )
    load_parser.add_argument(
        "--only", nargs="+", choices=INTEGRATED_TABLES, help="skips the views"
    )
    load_parser.add_argument(
        "--on-duplicate",
        choices=list(map(str, load.OnDuplicate)),
        default=load.OnDuplicate.REPORT,
    )
    add_command("upsert", _upsert, input_args, layout_args, store_args)
    add_command("merge", _merge, input_args, layout_args, store_args, date_args)
    add_command("publish-jobs", _publish_jobs, input_args, store_args)
    add_command("direct", _query_sources, input_args, layout_args, date_args)
    add_command("apply-changes", _apply_changes, input_args, store_args, date_args)
    add_command("refresh", _refresh, store_args, date_args).add_argument(
        "--only", nargs="+", choices=VIEWS
    )
    add_command("check", _check_and_refresh, store_args, date_args)
    add_command("ask", _query_view, input_args, date_args, output_args).add_argument(
        "request", type=_parse_request
    )
    add_command("sql", _sql, store_args, output_args).add_argument("statement")
    add_command("query", _query, input_args, date_args, output_args).add_argument(
        "name", choices=all_queries()
    )
    stream_parser = add_command("stream", _stream, input_args, store_args, date_args)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help="keep running, with a batch every, say, '1 minute'"
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    add_command("catalog", _catalog, store_args)
    add_command("compact", _compact, store_args).add_argument("tables", nargs="*")
    return parser
