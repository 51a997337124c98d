"""Run warehouse jobs from a shell or a scheduler. Failed jobs exit with a non-zero status."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.checks import row_counts, verify_star
from starloom.plans.monthly import load_monthly_sales
from starloom.plans.nightly import (
    get_landing_folder,
    load_extract,
    load_in_place,
    run_nightly_load,
)
from starloom.plans.order_merge import MergedStar
from starloom.plans.refresh import ensure_star, rebuild_star, reset_star
from starloom.plans.releases import StarReleases
from starloom.registry import get_all_queries
from starloom.runtime.retry import with_retries
from starloom.runtime.scratch import scratch_scope
from starloom.runtime.session import build_session
from starloom.schemas import ORDER_FEED, RAW_ORDERS
from starloom.sources.deliveries import land_files
from starloom.sources.raw_table import RAW_TABLE, declare_raw_table
from starloom.sources.warehouse import Warehouse
from starloom.streaming.category_sales import DailyCategorySales
from starloom.streaming.feed_health import FeedHealth
from starloom.streaming.ingest import ExtractIngest
from starloom.streaming.order_totals import OrderTotals
from starloom.streaming.replay import read_parquet_stream, text_stream
from starloom.streaming.sellers import SellerAddresses
from starloom.streaming.sessions import BuyerSessions
from starloom.streaming.star import StreamingStar

# Streaming job name -> (job class, Parquet input schema). A schema of None means the job reads text files.
_STREAMS = {
    "ingest": (ExtractIngest, None),
    "star": (StreamingStar, RAW_ORDERS),
    "sellers": (SellerAddresses, ORDER_FEED),
    "order-totals": (OrderTotals, ORDER_FEED),
    "category-sales": (DailyCategorySales, ORDER_FEED),
    "sessions": (BuyerSessions, ORDER_FEED),
    "feed-health": (FeedHealth, ORDER_FEED),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    spark = build_session(f"starloom {args.command}")
    with_retries(lambda: args.run(spark, args), args.retries, args.retry_delay)


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Land an extract or read it in place, then rebuild and verify the star schema."""
    if args.raw_folder:
        if args.source:
            land_files(spark, args.source, args.raw_folder)
        _print_counts(
            load_in_place(spark, args.raw_folder, args.database, args.location)
        )
    elif args.source:
        _print_counts(
            run_nightly_load(spark, args.source, args.database, args.location)
        )
    else:
        raise SystemExit("nightly needs --source, --raw-folder or both")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from the landed extract or from raw orders in Parquet."""
    warehouse = _warehouse(spark, args)
    if args.raw:
        _print_counts(
            dict(rebuild_star(warehouse, _read_raw_orders(spark, args)).collect())
        )
    else:
        _print_counts(load_extract(warehouse, get_landing_folder(warehouse)))


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Build a new release of the star schema and atomically switch readers to it."""
    releases = StarReleases(spark, args.database, args.location)
    print(f"published release {releases.publish(_read_raw_orders(spark, args))}")


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Load a full extract into a star schema with stable keys, or upsert a feed of new and updated orders."""
    star = MergedStar(_warehouse(spark, args))
    if args.raw:
        star.load(_read_raw_orders(spark, args))
    else:
        batch_id, path = args.feed
        star.merge(spark.read.schema(ORDER_FEED).parquet(path), int(batch_id))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Load sales by month, optionally reloading only from a given month onward."""
    load_monthly_sales(
        _warehouse(spark, args), _read_raw_orders(spark, args), args.from_month
    )


def _create_raw_table(spark: SparkSession, args: Namespace) -> None:
    """Create the raw table over the landed files and print its row count."""
    warehouse = _warehouse(spark, args)
    declare_raw_table(warehouse, args.raw_folder or get_landing_folder(warehouse))
    _print_counts({RAW_TABLE: warehouse.read(RAW_TABLE).count()})


def _create_tables(spark: SparkSession, args: Namespace) -> None:
    """Create any missing star schema tables and list the tables in the database."""
    warehouse = _warehouse(spark, args)
    ensure_star(warehouse)
    print(*warehouse.table_names(), sep="\n")


def _reset_tables(spark: SparkSession, args: Namespace) -> None:
    """Drop the star schema tables and their data, recreate them empty, and list the tables in the database."""
    warehouse = _warehouse(spark, args)
    reset_star(warehouse)
    print(*warehouse.table_names(), sep="\n")


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Fail on the first empty star schema table; otherwise print the row counts."""
    warehouse = _warehouse(spark, args)
    verify_star(warehouse)
    _print_counts(dict(row_counts(warehouse).collect()))


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on files arriving in an input directory."""
    job_cls, schema = _STREAMS[args.job]
    job = job_cls(_warehouse(spark, args))
    stream_df = (
        text_stream(spark, args.inbox)
        if schema is None
        else read_parquet_stream(spark, args.inbox, schema)
    )
    if args.every:
        job.writer(stream_df).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        job.catch_up(stream_df)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a registered query against a data directory."""
    with scratch_scope(spark):
        result_df = get_all_queries()[args.name](spark, args.data)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show()


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse.open(spark, args.database, args.location)


def _read_raw_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(RAW_ORDERS).parquet(args.raw)


def _print_counts(counts: dict[str, int]) -> None:
    for table, count in counts.items():
        print(f"{table}\t{count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, needs_warehouse: bool = True, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--retries",
            type=int,
            default=0,
            help="how often to run the job again if it fails",
        )
        subparser.add_argument(
            "--retry-delay", type=float, default=300, metavar="SECONDS"
        )
        if needs_warehouse:
            subparser.add_argument("--database", required=True)
            subparser.add_argument(
                "--location", required=True, help="the folder that holds the database"
            )
        return subparser

    raw_help = "Parquet files with the extract's columns"
    folder_help = "a folder of text files to read where they lie, in place of the database's own landing folder"
    nightly = add_command("nightly", _run_nightly)
    nightly.add_argument(
        "--source",
        help="the delivered file or folder; into --raw-folder it lands unchanged, by name",
    )
    nightly.add_argument("--raw-folder", help=folder_help)
    add_command("refresh", _refresh).add_argument("--raw", help=raw_help)
    add_command("publish", _publish).add_argument("--raw", required=True, help=raw_help)
    add_command("declare-raw", _create_raw_table).add_argument(
        "--raw-folder", help=folder_help
    )
    add_command("create", _create_tables)
    add_command("reset", _reset_tables)
    add_command("verify", _verify)

    merge = add_command("merge", _merge).add_mutually_exclusive_group(required=True)
    merge.add_argument("--raw", help=raw_help)
    merge.add_argument(
        "--feed",
        nargs=2,
        metavar=("BATCH", "PATH"),
        help="a number from 1 up, and Parquet messages",
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("--raw", required=True, help=raw_help)
    backfill.add_argument("--from-month", type=int, metavar="YYYYMM")

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument(
        "--inbox", required=True, help="the folder in which files arrive"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch every '5 minutes' or so",
    )

    queries = get_all_queries()
    epilog = "\n".join(
        f"{name:29}{inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in queries.items()
    )
    query = add_command(
        "query",
        _run_query,
        False,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    query.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a few rows are shown",
    )
    return parser
