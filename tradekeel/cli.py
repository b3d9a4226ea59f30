"""Run the warehouse's jobs, streams and queries from a shell or a scheduler."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Sequence
from datetime import date, datetime, timezone
from decimal import Decimal
from functools import partial
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from tradekeel import schemas
from tradekeel.catalog import discover_queries
from tradekeel.ingest.deliveries import get_latest_per_file
from tradekeel.monitor.assistant import decide_by_model
from tradekeel.monitor.issues import with_daily_source_file
from tradekeel.monitor.policy import decide_by_policy
from tradekeel.monitor.replies import decide_by_replies
from tradekeel.plans import incremental, marts, monitoring, quantities, repairs
from tradekeel.plans.daily import daily_run
from tradekeel.plans.migration import import_warehouse
from tradekeel.plans.price_ingest import ingest_landed_prices, ingest_price_payloads
from tradekeel.plans.quarantine import quarantine_outliers, release_quarantine
from tradekeel.plans.setup import init_warehouse
from tradekeel.plans.trade_ingest import ingest_trade_files, reload_trade_files
from tradekeel.quality.batches import Thresholds
from tradekeel.quality.queries import check_live_schemas
from tradekeel.session import build_session
from tradekeel.sources.csv_export import export_daily_csv
from tradekeel.sources.jdbc import Database
from tradekeel.sources.landing import Landing
from tradekeel.sources.snapshot import Snapshot
from tradekeel.sources.trade_files import inspect_deliveries
from tradekeel.sources.warehouse import Warehouse
from tradekeel.streaming import incidents, prices, trades

_TABLES = {table.name: table for table in schemas.WAREHOUSE_TABLES}
_PRICE_STREAMS = {
    "hourly-prices": prices.start_hourly_prices,
    "price-outages": prices.start_price_outages,
}
_DATASET_STREAMS = {
    "trade-dedupe": (trades.start_trade_dedupe, schemas.TRADES),
    "trade-valuation": (trades.start_trade_valuation, schemas.TRADES),
    "net-positions": (trades.start_net_positions, schemas.TRADES),
    "incident-triage": (incidents.start_incident_triage, schemas.CHECK_RESULTS),
}


def init(spark: SparkSession, args: Namespace) -> None:
    """Create the warehouse's missing tables and registry rows."""
    init_warehouse(spark, args.warehouse, args.run_time)


def register(spark: SparkSession, args: Namespace) -> None:
    """Write landing receipts for new or changed CSV files in a directory or a daily export."""
    Landing(spark, args.landing).register_files(args.folder, args.multiline)


def ingest_prices(spark: SparkSession, args: Namespace) -> None:
    """Ingest and validate price payloads from the landing zone."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    if args.hour:
        payloads_df = landing.read(schemas.PRICE_PAYLOADS)
        ingest_price_payloads(warehouse, payloads_df, args.run_time, args.hour)
    else:
        ingest_landed_prices(warehouse, landing, args.run_time)


def ingest_trades(spark: SparkSession, args: Namespace) -> None:
    """Ingest and validate trade files from the landing zone."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    ingest_trade_files(
        warehouse, landing, args.run_time, args.batch_date, _build_thresholds(args)
    )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Reload and revalidate previously ingested trade files."""
    warehouse = Warehouse(spark, args.warehouse)
    landing = Landing(spark, args.landing)
    reload_trade_files(
        warehouse, landing, args.run_time, args.batch_date, _build_thresholds(args)
    )


def check_schema(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare live table schemas with the schema registry."""
    return check_live_schemas(spark, args.warehouse, args.tables)


def monitor(spark: SparkSession, args: Namespace) -> None:
    """Triage open incidents by policy, stored replies or a model, then fix, audit and alert."""
    warehouse = Warehouse(spark, args.warehouse)
    decider = _build_decider(spark, args, args.by_date)
    monitoring.run_monitor(
        warehouse, args.run_time, decider, args.batch_date, not args.brief, args.by_date
    )


def transform(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Rebuild the marts and show the column assertions."""
    warehouse = Warehouse(spark, args.warehouse)
    marts.build_marts(warehouse, args.run_time, args.steps)
    return warehouse.read(schemas.ASSERTION_RESULTS) if "tests" in args.steps else None


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh both marts."""
    incremental.refresh_marts(Warehouse(spark, args.warehouse), args.run_time)


def daily(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run both ingestion jobs, the monitor and the transform, and show the column assertions."""
    warehouse = daily_run(
        spark, args.landing, args.warehouse, args.run_time, _build_decider(spark, args)
    )
    return warehouse.read(schemas.ASSERTION_RESULTS)


def dedupe(spark: SparkSession, args: Namespace) -> DataFrame:
    """Deduplicate trades within each source file and show the number removed per file."""
    with Warehouse(spark, args.warehouse).transaction() as txn:
        return repairs.remove_duplicates(txn)


def feedback(spark: SparkSession, args: Namespace) -> DataFrame:
    """Record feedback from a directory's action_feedback.parquet and undo rejected deletions."""
    warehouse = Warehouse(spark, args.warehouse)
    feedback_df = Snapshot(spark, args.folder).read(schemas.FEEDBACK)
    monitoring.record_verdicts(warehouse, feedback_df)
    return repairs.undo_rejected_fixes(warehouse, feedback_df)


def fix_quantities(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repair quantities like '0.4 ETH' if approved in a directory's action_feedback.parquet."""
    warehouse = Warehouse(spark, args.warehouse)
    feedback_df = Snapshot(spark, args.folder).read(schemas.FEEDBACK)
    quantities.apply_approved_quantities(warehouse, feedback_df)
    return warehouse.read(schemas.REPAIRED_QUANTITIES)


def unfix_quantities(spark: SparkSession, args: Namespace) -> None:
    """Undo quantity repairs for one file or for all files."""
    quantities.undo_quantity_repairs(Warehouse(spark, args.warehouse), args.file)


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine or release outlier ticks, restate the marts and show the quarantined ticks."""
    warehouse = Warehouse(spark, args.warehouse)
    operation = release_quarantine if args.release else quarantine_outliers
    operation(warehouse, args.run_time)
    return warehouse.read(schemas.QUARANTINED_PRICES)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a stream. Trade ingest and price streams read a landing zone; others read a snapshot."""
    if args.stream in _DATASET_STREAMS:
        start_stream, table = _DATASET_STREAMS[args.stream]
        source = Snapshot(spark, args.folder).stream(table)
    elif args.stream in _PRICE_STREAMS:
        start_stream = _PRICE_STREAMS[args.stream]
        source = Landing(spark, args.folder).stream(schemas.PRICE_PAYLOADS)
    else:
        start_stream = trades.start_trade_ingest
        source = Landing(spark, args.folder)
    start_stream(
        source, Warehouse(spark, args.warehouse), args.every
    ).awaitTermination()


def export(spark: SparkSession, args: Namespace) -> None:
    """Export all trades to a directory as daily CSV files and print the output path."""
    print(
        export_daily_csv(
            Warehouse(spark, args.warehouse).read(schemas.TRADES), args.folder
        )
    )


def migrate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a full or incremental import of the raw and monitoring tables over JDBC."""
    options = dict(option.split("=", 1) for option in args.option)
    return import_warehouse(
        Warehouse(spark, args.warehouse), Database(spark, args.url, options)
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table by rewriting it without its superseded rows."""
    Warehouse(spark, args.warehouse).compact(_TABLES[args.table])


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL on the staging views and tables (e.g. raw.trades is exposed as raw_trades)."""
    version = Warehouse(spark, args.warehouse).current()
    tables = {
        name.replace(".", "_"): version.read(table) for name, table in _TABLES.items()
    }
    for name, df in (tables | marts.build_staging_models(version)).items():
        df.createOrReplaceTempView(name)
    return spark.sql(args.statement)


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query against a snapshot or warehouse directory without modifying it."""
    return discover_queries()[args.query](spark, args.folder)


def _build_thresholds(args: Namespace) -> Thresholds:
    return Thresholds(
        args.duplicates_fail_above, args.volume_fail_below, args.volume_warn_below
    )


def _build_decider(
    spark: SparkSession, args: Namespace, by_date: bool = False
) -> monitoring.Decider:
    def triage_with_model(issues_df: DataFrame) -> DataFrame:
        version = Warehouse(spark, args.warehouse).current()
        results_df = version.read(schemas.CHECK_RESULTS)
        receipts_df = get_latest_per_file(
            Landing(spark, args.landing).read(schemas.RECEIPTS)
        )
        return decide_by_model(
            issues_df,
            with_daily_source_file(results_df, "checked_at") if by_date else results_df,
            version.read(schemas.TRADES),
            inspect_deliveries(receipts_df),
            version.read(schemas.REGISTRY),
            args.model,
        )

    if args.replies:
        replies_df = spark.read.schema(schemas.REPLIES.ddl).parquet(args.replies)
        if by_date:
            replies_df = with_daily_source_file(replies_df, "batch_date")
        return partial(decide_by_replies, replies=replies_df)
    return triage_with_model if args.model else decide_by_policy


_THRESHOLD_OPTIONS = "--duplicates-fail-above --volume-fail-below --volume-warn-below"
_COMMANDS = {
    init: "warehouse --run-time",
    register: "landing folder --multiline",
    ingest_prices: "warehouse landing --run-time --hour",
    ingest_trades: f"warehouse landing --run-time --batch-date {_THRESHOLD_OPTIONS}",
    reload: f"warehouse landing --run-time --batch-date {_THRESHOLD_OPTIONS}",
    check_schema: "warehouse --tables",
    monitor: "warehouse landing --run-time --batch-date --replies --model --by-date --brief",
    transform: "warehouse --run-time --steps",
    refresh: "warehouse --run-time",
    daily: "warehouse landing --run-time --replies --model",
    dedupe: "warehouse",
    feedback: "warehouse folder",
    fix_quantities: "warehouse folder",
    unfix_quantities: "warehouse --file",
    quarantine: "warehouse --run-time --release",
    stream: "warehouse stream folder --every",
    export: "warehouse folder",
    migrate: "warehouse url --option",
    compact: "warehouse table",
    sql: "warehouse statement",
    query: "query folder",
}


def _build_parser() -> argparse.ArgumentParser:
    queries = discover_queries()
    argument_specs = {
        "warehouse": dict(help="the warehouse's folder"),
        "landing": dict(help="the landing folder"),
        "folder": dict(),
        "statement": dict(),
        "url": dict(help="a JDBC URL"),
        "table": dict(choices=_TABLES, metavar="table", help="such as raw.trades"),
        "query": dict(
            choices=queries, metavar="query", help="one of those listed below"
        ),
        "stream": dict(choices=["trade-ingest", *_PRICE_STREAMS, *_DATASET_STREAMS]),
        "--run-time": dict(
            type=datetime.fromisoformat,
            default=datetime.now(timezone.utc),
            help="the UTC time to stamp results with (default: now)",
        ),
        "--hour": dict(
            type=datetime.fromisoformat, help="only fetches of this clock hour"
        ),
        "--batch-date": dict(
            type=date.fromisoformat, help="only files of this trading day"
        ),
        "--replies": dict(
            help="decide by the assistant replies in this Parquet dataset"
        ),
        "--model": dict(
            type=resolve_name, help="decide by module:function, from prompt to reply"
        ),
        "--by-date": dict(
            action="store_true", help="one incident per day, for logs without files"
        ),
        "--brief": dict(
            action="store_true", help="audit each fix once, not once per issue"
        ),
        "--multiline": dict(
            action="store_true", help="quoted fields may hold line breaks"
        ),
        "--duplicates-fail-above": dict(
            type=Decimal, default=Thresholds.duplicates_fail_above
        ),
        "--volume-fail-below": dict(type=Decimal, default=Thresholds.volume_fail_below),
        "--volume-warn-below": dict(type=Decimal, default=Thresholds.volume_warn_below),
        "--tables": dict(
            nargs="+", default=[schemas.TRADES.name], help="(default: raw.trades)"
        ),
        "--file": dict(help="only the trade file of this name"),
        "--release": dict(action="store_true", help="put all quarantined ticks back"),
        "--steps": dict(nargs="+", choices=marts.STEPS, default=marts.STEPS),
        "--every": dict(help="keep running at this interval, such as '1 minute'"),
        "--option": dict(
            action="append", default=[], help="a JDBC option as name=value"
        ),
        "--master": dict(help="the Spark master, unless spark-submit names one"),
        "--output": dict(
            help="write the result to this new Parquet folder instead of showing it"
        ),
        "--show": dict(type=int, default=50, help="how many result rows to show"),
    }
    parser = argparse.ArgumentParser(prog="tradekeel", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, argument_names in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for name in (*argument_names.split(), "--master", "--output", "--show"):
            subparser.add_argument(name, **argument_specs[name])
    subparsers.choices["query"].epilog = "\n".join(
        f"{name}\n    {inspect.getdoc(function)}" for name, function in queries.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tradekeel").setLevel(logging.INFO)
    result_df = args.command(spark or build_session(args.master), args)
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)
