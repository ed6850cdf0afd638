"""The command line. Each command is a thin call into the library, for a scheduler to run."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark import schemas
from tillmark.analytics.quality import audit_files
from tillmark.analytics.roi import daily_report, daily_roas
from tillmark.mockdata.generators import mock_marketing, mock_transactions
from tillmark.plans import (
    incremental,
    loads,
    predictions,
    refresh,
    retention,
    star_schema,
    winners,
)
from tillmark.queries import TOPICS, get_all_queries, get_topic_queries
from tillmark.session import build_session
from tillmark.sources.exports import CsvExport
from tillmark.sources.landing import DeliveryMissing, read_lines
from tillmark.sources.tables import TableNotFound
from tillmark.sources.warehouse import (
    CLEANED_ORDERS,
    RAW_MARKETING,
    RAW_TRANSACTIONS,
    Warehouse,
)
from tillmark.streaming import feeds, ingest, orders
from tillmark.streaming.runtime import read_parquet_stream

# Each streaming job with the schemas of the inboxes that it reads.
_STREAM_JOBS = {
    "orders": (orders.maintain_orders, [schemas.TRANSACTION_FEED_SCHEMA]),
    "report": (
        orders.maintain_report,
        [schemas.TRANSACTION_FEED_SCHEMA, schemas.MARKETING_FEED_SCHEMA],
    ),
    "campaign-months": (
        feeds.maintain_campaign_months,
        [schemas.MARKETING_FEED_SCHEMA],
    ),
    "resends": (feeds.drop_resends, [schemas.TRANSACTION_FEED_SCHEMA]),
    "feed-quality": (feeds.watch_feed_quality, [schemas.TRANSACTION_FEED_SCHEMA]),
    "plan-scores": (feeds.score_plans, [schemas.SPEND_PLANS_SCHEMA]),
}
_DELIVERIES = {
    d.feed: d for d in (schemas.TRANSACTIONS_SOURCE, schemas.MARKETING_SOURCE)
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A failure ends the process with a status other than 0."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillmark").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (DeliveryMissing, loads.LoadRefused, TableNotFound) as error:
        raise SystemExit(f"tillmark: {error}") from error


def _refresh(arguments: argparse.Namespace) -> None:
    """Load both deliveries and rebuild staging and the daily report."""
    warehouse = _open_warehouse(arguments)
    job = (
        predictions.landing_to_predictions
        if arguments.predict
        else refresh.daily_refresh
    )
    job(
        warehouse,
        arguments.transactions,
        arguments.marketing,
        run_id=arguments.run_id,
        report=daily_roas if arguments.without_cpa else daily_report,
        retry_delay=arguments.retry_delay,
    )
    refresh.control_totals(warehouse).show()


def _audit(arguments: argparse.Namespace) -> None:
    """Check the files of a delivery without loading them."""
    lines = read_lines(build_session(), arguments.landing)
    _show_or_export(
        audit_files(lines, _DELIVERIES[arguments.feed]).orderBy("loadable"), arguments
    )


def _salvage(arguments: argparse.Namespace) -> None:
    """Load the sound records of faulty deliveries, quarantine the rest and rebuild the report."""
    warehouse = _open_warehouse(arguments)
    folders = {d: getattr(arguments, feed) for feed, d in _DELIVERIES.items()}
    lines = {
        delivery: read_lines(warehouse.spark, folder)
        for delivery, folder in folders.items()
    }
    loads.load_with_quarantine(warehouse, lines)
    refresh.rebuild_staging(warehouse, strict=False)
    refresh.rebuild_gold(warehouse, strict=False)
    warehouse.read(loads.QUARANTINE).groupBy("feed", "reason").count().show()


def _rebuild(arguments: argparse.Namespace) -> None:
    """Rebuild staging and the daily report from the raw tables, with what has been appended."""
    warehouse = _open_warehouse(arguments)
    refresh.rebuild_staging_from_dated(warehouse)
    refresh.rebuild_gold(warehouse, strict=False)


def _merge(arguments: argparse.Namespace) -> None:
    """Merge one batch of each feed into staging and update the days of the report it touches."""
    warehouse = _open_warehouse(arguments)
    if arguments.start_from_raw:
        raw_tables = map(warehouse.read, (RAW_TRANSACTIONS, RAW_MARKETING))
        incremental.initialize_report(warehouse, *raw_tables)
    incremental.merge_into_report(
        warehouse,
        warehouse.spark.read.schema(schemas.TRANSACTION_FEED_SCHEMA).parquet(
            arguments.transactions
        ),
        warehouse.spark.read.schema(schemas.MARKETING_FEED_SCHEMA).parquet(
            arguments.marketing
        ),
    )


def _stream(arguments: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in its inboxes."""
    job, inbox_schemas = _STREAM_JOBS[arguments.job]
    if len(arguments.inbox) != len(inbox_schemas):
        raise SystemExit(
            f"the job {arguments.job} reads {len(inbox_schemas)} inbox folders"
        )
    warehouse = _open_warehouse(arguments)
    inboxes = zip(arguments.inbox, inbox_schemas, strict=True)
    streams = [
        read_parquet_stream(warehouse.spark, folder, schema)
        for folder, schema in inboxes
    ]
    query = job(warehouse, *streams, interval=arguments.every)
    if arguments.every:
        # A job may consist of several queries, and the failure of any must end the process.
        warehouse.spark.streams.awaitAnyTermination()
    else:
        query.awaitTermination()


def _watch(arguments: argparse.Namespace) -> None:
    """Append CSV files to a raw table as they land, quarantining faulty records."""
    warehouse = _open_warehouse(arguments)
    delivery = _DELIVERIES[arguments.feed]
    ingest.ingest_files(
        warehouse, arguments.landing, delivery, arguments.every
    ).awaitTermination()


def _score(arguments: argparse.Namespace) -> None:
    """Predict the return of planned days with the stored model."""
    warehouse = _open_warehouse(arguments)
    plans = warehouse.spark.read.schema(schemas.SPEND_PLANS_SCHEMA).parquet(
        arguments.plans
    )
    predictions.predict_plans(warehouse, plans)


def _tables(arguments: argparse.Namespace) -> None:
    """List the tables of a warehouse, and optionally keep them registered in Spark's catalog."""
    warehouse = _open_warehouse(arguments)
    if arguments.register is not None:
        warehouse.register(arguments.register)
    warehouse.listing().show(len(warehouse.table_names()), truncate=False)


def _show(arguments: argparse.Namespace) -> None:
    """Print or export one table."""
    _show_or_export(_open_warehouse(arguments).read(arguments.table), arguments)


def _star(arguments: argparse.Namespace) -> None:
    """Publish the cleaned orders as facts without addresses, and customers with lasting keys."""
    star_schema.load_star_schema(_open_warehouse(arguments))


def _purge(arguments: argparse.Namespace) -> None:
    """Erase the addresses of inactive customers, and print the old folders that still hold them."""
    print(
        *retention.purge_addresses(_open_warehouse(arguments), arguments.active_since),
        sep="\n",
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Rewrite a table for the fastest reading, and print the folders that it no longer uses."""
    warehouse = _open_warehouse(arguments)
    table = warehouse.table(arguments.table)
    if table.name == CLEANED_ORDERS and winners.RANK in table.current().struct.names:
        winners.compact_versions(table)
    else:
        table.compact()
    print(*table.unused_folders(), sep="\n")


def _queries(arguments: argparse.Namespace) -> None:
    """List the ready-made queries, or describe one."""
    if arguments.name:
        print(inspect.getdoc(get_all_queries()[arguments.name]))
        return
    for topic in TOPICS:
        print(topic)
        for name, query in get_topic_queries(topic).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(arguments: argparse.Namespace) -> None:
    """Run a ready-made query on an extract."""
    _show_or_export(
        get_all_queries()[arguments.name](build_session(), arguments.extract), arguments
    )


def _mock(arguments: argparse.Namespace) -> None:
    """Write invented landing files, and print the two folders that hold them."""
    spark = build_session()
    when = (arguments.end_date, arguments.seed)
    deliveries = {
        "transactions": mock_transactions(spark, arguments.orders, *when),
        "marketing": mock_marketing(spark, arguments.campaigns_per_day, *when),
    }
    for feed, rows in deliveries.items():
        print(_export(spark, f"{arguments.output}/{feed}", rows))


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _show_or_export(rows: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.export:
        print(_export(rows.sparkSession, arguments.export, rows))
    else:
        rows.show(arguments.rows, truncate=False)


def _export(spark: SparkSession, location: str, rows: DataFrame) -> str:
    return CsvExport(spark, location).replace(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tillmark", description="Sales and advertising analytics."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(function, *positionals: str, **choices) -> argparse.ArgumentParser:
        summary = inspect.getdoc(function)
        sub = commands.add_parser(
            function.__name__[1:], help=summary, description=summary
        )
        sub.set_defaults(command=function)
        for name in positionals:
            sub.add_argument(name, choices=choices.get(name), metavar=name)
        return sub

    daily = command(_refresh, "warehouse", "transactions", "marketing")
    daily.add_argument("--run-id", help="give the id of a stopped run to finish it")
    daily.add_argument(
        "--predict", action="store_true", help="also train the model and predict"
    )
    daily.add_argument(
        "--without-cpa", action="store_true", help="write the short report"
    )
    daily.add_argument(
        "--retry-delay", type=float, default=300, help="seconds (default: 300)"
    )

    audit = command(_audit, "feed", "landing", feed=_DELIVERIES)
    command(_salvage, "warehouse", "transactions", "marketing")
    command(_rebuild, "warehouse")

    merge = command(_merge, "warehouse", "transactions", "marketing")
    merge.add_argument(
        "--start-from-raw", action="store_true", help="needed after a rebuild"
    )

    stream = command(_stream, "warehouse", "job", job=_STREAM_JOBS)
    stream.add_argument("inbox", nargs="+")
    watch = command(_watch, "warehouse", "feed", "landing", feed=_DELIVERIES)
    for streaming in (stream, watch):
        streaming.add_argument(
            "--every", help="keep running at this interval, such as '1 minute'"
        )

    command(_score, "warehouse", "plans")
    tables = command(_tables, "warehouse")
    tables.add_argument("--register", nargs="?", const="", metavar="PREFIX")
    show = command(_show, "warehouse", "table")
    command(_compact, "warehouse", "table")
    command(_star, "warehouse")
    command(_purge, "warehouse").add_argument("active_since", type=date.fromisoformat)

    command(_queries).add_argument(
        "name", nargs="?", choices=get_all_queries(), metavar="name"
    )
    query = command(_query, "name", "extract", name=get_all_queries())
    for printing in (audit, show, query):
        printing.add_argument(
            "--rows", type=int, default=20, help="how many rows to print"
        )
        printing.add_argument(
            "--export", metavar="LOCATION", help="write all rows as CSV instead"
        )

    mock = command(_mock, "output")
    mock.add_argument("--orders", type=int, default=1_000)
    mock.add_argument("--campaigns-per-day", type=int, default=1)
    mock.add_argument("--end-date", type=date.fromisoformat, default=date.today())
    mock.add_argument("--seed", type=int, default=0)
    return parser
