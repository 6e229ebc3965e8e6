"""Command-line interface: ``python -m macroloom COMMAND``. Only parses arguments and prints."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from macroloom import schemas
from macroloom.models.var.data import VarSettings
from macroloom.operators import constraints, coverage, extracts
from macroloom.plans import accounts, routines, views
from macroloom.plans.intake import QUARANTINE_TABLES, load_batches
from macroloom.plans.modelling import run_backtest, run_var_study
from macroloom.plans.refresh import refresh_features
from macroloom.plans.sync import SyncRun, build_default_requests
from macroloom.queries.inputs import read_statements
from macroloom.queries.registry import QUERIES
from macroloom.session import get_session
from macroloom.settings import (
    HISTORY_START,
    RESEARCH_DATABASE,
    RESEARCH_SERIES,
    DateRange,
)
from macroloom.sources.database import DatabaseSource, import_table
from macroloom.sources.files import export_csv, publish_parquet, read_table
from macroloom.sources.folders import VersionedFolder, Folder, resolve_current_version
from macroloom.sources.scratch import small_tasks
from macroloom.sources.service import FetchSettings, HttpService, fetch_series
from macroloom.sources.store import Store
from macroloom.streaming import activity, feed_monitors, loads, pairing
from macroloom.streaming.runner import COMPACT_AFTER, read_inbox, run_available_now
from macroloom.streaming.views import publish_monitor_views

# Read secrets from environment variables to keep them out of process lists and shell history.
API_KEY_ENV_VAR = "MACROLOOM_API_KEY"
JDBC_URL_ENV_VAR = "MACROLOOM_JDBC_URL"

# Streaming job name -> (job function, source table, whether the job takes a date range).
_STREAMS = {
    "responses": (loads.load_responses, schemas.API_RESPONSES, True),
    "feed": (loads.load_feed, schemas.OBSERVATION_FEED, True),
    "feed-and-features": (loads.load_feed_and_features, schemas.OBSERVATION_FEED, True),
    "month-ends": (feed_monitors.track_month_ends, schemas.OBSERVATION_FEED, True),
    "revisions": (feed_monitors.track_revisions, schemas.OBSERVATION_FEED, True),
    "load-counts": (feed_monitors.track_loads, schemas.OBSERVATION_FEED, True),
    "pairs": (pairing.track_pairs, schemas.API_RESPONSES, False),
    "activity": (activity.track_activity, schemas.CONNECTION_LOG, False),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("macroloom").setLevel(logging.INFO)
    args.run(get_session(args.master), args)


def _fetch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch the requested series from the API and land the raw responses."""
    settings = FetchSettings(
        os.environ.get(API_KEY_ENV_VAR), _get_date_range(args), args.timeout
    )
    service = HttpService(args.url, args.fetchers, args.pause)
    landing_folder = Folder(spark, args.output)
    responses_df = fetch_series(
        _read_requests(spark, args), service, settings, landing_folder
    )
    _show(responses_df.groupBy("outcome").count(), args)
    print(f"Landed in {VersionedFolder(landing_folder).current().path}")


def _import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import the long-format observations table from a relational database into a folder."""
    if JDBC_URL_ENV_VAR not in os.environ:
        raise SystemExit(f"set {JDBC_URL_ENV_VAR} to the database's JDBC address")
    source = DatabaseSource(os.environ[JDBC_URL_ENV_VAR], args.table, args.query)
    folder = Folder(spark, args.output)
    imported_df = import_table(
        source, schemas.RAW_OBSERVATIONS.ddl, "obs_id", folder, args.pieces
    )
    print(
        f"Imported {imported_df.count()} rows into {VersionedFolder(folder).current().path}"
    )


def _adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Initialize a store from the Parquet tables in a data folder, without copying them."""
    store = _store(spark, args, may_be_new=True)
    store.adopt(args.data_dir)
    store.create_tables()


def _sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the requested series from landed API responses into the store."""
    store = _store(spark, args, may_be_new=True)
    sync_run = SyncRun.prepare(
        store, *_read_sync_inputs(spark, args), _get_date_range(args)
    )
    sync_run.commit(args.run_time, args.stop_at_failure)
    _show(sync_run.progress().orderBy("request_id"), args)
    if args.stop_at_failure:
        print("Stopped at:")
        _show(sync_run.stops().orderBy("panel_id"), args)


def _resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Resume the store's latest sync, quarantining failed requests."""
    sync_run = SyncRun.latest(_store(spark, args))
    sync_run.commit(args.run_time)
    _show(sync_run.progress().orderBy("request_id"), args)


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a store from scratch: create tables, sync, publish views and compute all features."""
    store = _store(spark, args, may_be_new=True)
    sync_run = routines.bootstrap_store(
        store, *_read_sync_inputs(spark, args), _get_date_range(args), args.run_time
    )
    _show(sync_run.report().orderBy("request_id"), args)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the stored features, incrementally by default."""
    n_rows = refresh_features(_store(spark, args), args.run_time, args.full_refresh)
    print(f"Upserted {n_rows} feature rows")


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a feed into the store, then refresh the features incrementally."""
    feed = _read(spark, args.feed, schemas.OBSERVATION_FEED)
    counts = routines.run_scheduled_update(
        _store(spark, args), feed, _get_date_range(args), args.run_time
    )
    print(
        f"Submitted {counts.n_observations} observations and {counts.n_features} feature rows;"
        f" quarantined {counts.n_quarantined} feed rows"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a feed into the store, applying each batch atomically."""
    feed = _read(spark, args.feed, schemas.OBSERVATION_FEED)
    counts = load_batches(_store(spark, args), feed, _get_date_range(args))
    print(
        f"Submitted {counts.n_submitted} observations; refused {counts.n_quarantined} batches"
    )


def _usage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a data folder's accounts, statement statistics and connection log into the store."""
    store = _store(spark, args, may_be_new=True)
    read = partial(read_table, spark, args.data_dir)
    accounts.load_accounts(store, read(schemas.DB_ROLES), read(schemas.DB_DATABASES))
    accounts.load_usage(
        store, read(schemas.STATEMENT_STATS), read(schemas.CONNECTION_LOG)
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the Parquet files that land in a folder."""
    job, table, takes_date_range = _STREAMS[args.job]
    stream = read_inbox(Folder(spark, args.inbox), table.ddl)
    store = Store(Folder(spark, args.store), COMPACT_AFTER)
    # A stream can run past the day it starts, so the range is open-ended unless --end is given.
    date_range = DateRange(args.start, args.end or date.max)
    writer = job(stream, store, date_range) if takes_date_range else job(stream, store)
    with small_tasks(spark):
        if args.every:
            writer.trigger(processingTime=args.every).start().awaitTermination()
        else:
            run_available_now(writer)


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show table row counts, then the row count and date range of each series."""
    store = _store(spark, args)
    catalog = store.catalog.read()
    observations = store.observations.read()
    print(f"{catalog.count()} catalog rows, {observations.count()} observations")
    _show(coverage.compute_series_coverage(observations), args)
    if args.constraints:
        report = constraints.build_constraint_report(
            catalog, observations, store.features.read()
        )
        _show(report.filter("n_violations > 0"), args)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the main tables' pending batches and list the superseded files that can be expired."""
    for table in map(_store(spark, args).table, schemas.MAIN_TABLES):
        table.compact()
        for path in table.superseded():
            print(path)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show stored observations filtered by series, date range, or both."""
    matched_df = extracts.lookup_observations(
        _store(spark, args).observations.read(), args.series, _get_date_range(args)
    )
    _show(matched_df.orderBy(*schemas.OBSERVATION_KEY), args)


def _pivot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Preview the selected series as columns, by raw observation date."""
    pivot_df = extracts.date_pivot(_store(spark, args).observations.read(), args.series)
    _show(extracts.preview_latest_dates(pivot_df).orderBy("panel_id", "obs_date"), args)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the monthly features view as CSV."""
    views.publish_research_views(_store(spark, args))
    view = spark.table("monthly_features_view")
    print(
        f"Exported to {export_csv(view, Folder(spark, args.output), schemas.MONTH_KEY).path}"
    )


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement over the store's tables and views."""
    store = _store(spark, args)
    views.publish_tables(store, [*schemas.MAIN_TABLES, *QUARANTINE_TABLES])
    publish_monitor_views(store)
    views.publish_research_views(store)
    if args.usage_dir:
        views.publish_usage_views(read_statements(spark, args.usage_dir, args.database))
    else:
        accounts.publish_account_views(store, args.database)
    _show(spark.sql(args.statement), args)


def _var(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit a vector autoregression per panel, and save its summary and forecast."""
    settings = VarSettings(args.start_month, args.max_lag, args.horizon)
    observations = _store(spark, args).observations.read()
    output = Folder(spark, args.output)
    study = run_var_study(observations, settings, output / "models")
    for field in fields(study):
        print(field.name)
        _show(publish_parquet(getattr(study, field.name), output / field.name), args)
    if args.backtest:
        print("backtest")
        _show(run_backtest(observations, settings, output / "backtest"), args)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a data folder without modifying the folder."""
    result = QUERIES[args.name](spark, args.data_dir)
    _show(
        publish_parquet(result, Folder(spark, args.output)) if args.output else result,
        args,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="macroloom", description="A macroeconomic research store"
    )
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="rows to print per table"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *argument_adders: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_arguments in argument_adders:
            add_arguments(subparser)
        return subparser

    fetch_parser = add_command(
        "fetch",
        _fetch,
        _add_output_argument,
        _add_requests_argument,
        _add_date_range_arguments,
    )
    fetch_parser.add_argument(
        "--url", required=True, help=f"the service; its key is ${API_KEY_ENV_VAR}"
    )
    fetch_parser.add_argument(
        "--timeout", type=float, default=FetchSettings.timeout_seconds
    )
    fetch_parser.add_argument(
        "--fetchers", type=int, default=4, help="calls in flight at a time"
    )
    fetch_parser.add_argument(
        "--pause", type=float, default=0, help="seconds between a fetcher's calls"
    )

    import_parser = add_command("import", _import, _add_output_argument)
    import_parser.add_argument(
        "--table", help=f"a table or view of the database ${JDBC_URL_ENV_VAR}"
    )
    import_parser.add_argument("--query", help="a query instead of a table")
    import_parser.add_argument("--pieces", type=int, default=8)

    add_command("adopt", _adopt, _add_store_argument).add_argument("data_dir")

    write_options = (_add_store_argument, _add_run_time_argument)
    add_command("bootstrap", _bootstrap, *write_options, _add_sync_arguments)
    sync_parser = add_command("sync", _sync, *write_options, _add_sync_arguments)
    sync_parser.add_argument(
        "--stop-at-failure", action="store_true", help="per panel; see resume"
    )
    add_command("resume", _resume, *write_options)
    add_command("features", _features, *write_options).add_argument(
        "--full-refresh", action="store_true"
    )
    add_command(
        "update", _update, *write_options, _add_date_range_arguments
    ).add_argument("feed", help="Parquet rows")
    load_parser = add_command(
        "load", _load, _add_store_argument, _add_date_range_arguments
    )
    load_parser.add_argument("feed", help="Parquet rows")
    add_command("usage", _usage, _add_store_argument).add_argument("data_dir")

    stream_parser = add_command(
        "stream", _stream, _add_store_argument, _add_date_range_arguments
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument("inbox")
    stream_parser.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )

    add_command("check", _check, _add_store_argument).add_argument(
        "--constraints", action="store_true"
    )
    add_command("compact", _compact, _add_store_argument)
    add_command(
        "lookup", _lookup, _add_store_argument, _add_date_range_arguments
    ).add_argument("series", nargs="*")
    pivot_parser = add_command("pivot", _pivot, _add_store_argument)
    pivot_parser.add_argument("series", nargs="*", default=RESEARCH_SERIES)
    add_command("export", _export, _add_store_argument, _add_output_argument)

    sql_parser = add_command("sql", _sql, _add_store_argument)
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--usage-dir", help="a data folder to take the usage views from instead"
    )
    sql_parser.add_argument("--database", default=RESEARCH_DATABASE)

    var_parser = add_command("var", _var, _add_store_argument, _add_output_argument)
    var_parser.add_argument(
        "--start-month", type=date.fromisoformat, default=VarSettings.start_month
    )
    var_parser.add_argument("--max-lag", type=int, default=VarSettings.max_lag)
    var_parser.add_argument("--horizon", type=int, default=VarSettings.horizon)
    var_parser.add_argument("--backtest", action="store_true")

    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}: {q.__doc__.splitlines()[0]}" for name, q in QUERIES.items()
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of those listed below"
    )
    query_parser.add_argument("data_dir")
    query_parser.add_argument(
        "--output", help="a folder to publish the whole result in"
    )
    return parser


def _add_store_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("store", help="the store's folder")


def _add_output_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("output", help="the folder to publish in")


def _add_run_time_argument(parser: argparse.ArgumentParser) -> None:
    now = datetime.now(UTC)
    parser.add_argument(
        "--run-time", type=_parse_timestamp, default=now, help="default: now"
    )


def _add_date_range_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--start", type=date.fromisoformat, default=HISTORY_START)
    parser.add_argument(
        "--end", type=date.fromisoformat, help="default: today; open for a stream"
    )


def _add_requests_argument(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--requests", help="Parquet list of series; default: the 18 listed ones"
    )


def _add_sync_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "responses", help="Parquet answers of the service, as fetch lands them"
    )
    _add_requests_argument(parser)
    _add_date_range_arguments(parser)


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_date_range(args: argparse.Namespace) -> DateRange:
    return DateRange(args.start, args.end or date.today())


def _store(
    spark: SparkSession, args: argparse.Namespace, may_be_new: bool = False
) -> Store:
    folder = Folder(spark, args.store)
    if not may_be_new and not folder.exists():
        raise SystemExit(
            f"there is no store at {args.store}; start one with bootstrap or adopt"
        )
    return Store(folder)


def _read(spark: SparkSession, path: str, table: schemas.Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(
        resolve_current_version(Folder(spark, path)).path
    )


def _read_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.requests:
        return _read(spark, args.requests, schemas.SYNC_REQUESTS)
    return build_default_requests(spark)


def _read_sync_inputs(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[DataFrame, DataFrame]:
    return _read_requests(spark, args), _read(
        spark, args.responses, schemas.API_RESPONSES
    )


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.show, truncate=False)
