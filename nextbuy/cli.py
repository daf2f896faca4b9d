"""Run the recommendation jobs from a shell or a scheduler. A failed job exits with an error."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from nextbuy.functions.times import as_day, as_time, parse_day_range
from nextbuy.jobs import (
    candidate_log,
    corrections,
    database,
    erasure,
    maintenance,
    model,
    publishing,
)
from nextbuy.operators.carts import lookup_lists
from nextbuy.operators.namesakes import infer_cold_start_neighbours
from nextbuy.operators.ranking import (
    build_list_versions,
    recommend,
    recommend_for_customers,
)
from nextbuy.plans.catalog import get_named_queries
from nextbuy.rules import ACTIVE_STATUS, MAIN_SITE_ID, Ranking
from nextbuy.schemas import TABLES
from nextbuy.session import build_session
from nextbuy.sources.database import WAREHOUSE_JDBC_CONF_PREFIX, Database
from nextbuy.sources.list_files import stream_list_files
from nextbuy.sources.scratch import temporary_results
from nextbuy.sources.shop import Shop
from nextbuy.sources.stored import StoredTable, store
from nextbuy.sources.warehouse import Warehouse
from nextbuy.streaming.orders import OrdersToLists
from nextbuy.streaming.serving import ListFilesToServing, LogToServing

CommandHandler = Callable[[Shop, Namespace], None]

_ARGUMENTS = {
    "begin": {"type": as_day, "help": "first run day, YYYY-MM-DD"},
    "end": {"type": as_day, "help": "day after the last run day"},
    "--begin": {"type": as_day, "help": "first run day (default: the earliest)"},
    "--end": {"type": as_day, "help": "day after the last run day (default: no limit)"},
    "day": {"type": as_day, "help": "YYYY-MM-DD"},
    "start": {"type": as_time, "help": "first time to delete, 'YYYY-MM-DD HH:MM:SS'"},
    "stop": {"type": as_time, "help": "first time to keep again"},
    "column": {"help": "the time column"},
    "customer": {"type": int, "help": "customer id"},
    "product": {"type": int, "help": "product id"},
    "exports": {"help": "folder for the exported lists"},
    "files": {"help": "a list file or a folder of them"},
    "input": {"choices": list(TABLES), "help": "the input table"},
    "location": {"help": "location of the stored table"},
    "name": {
        "choices": list(get_named_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "target": {"help": "name of the database table"},
    "--log": {"required": True, "help": "location of the stored candidate log"},
    "--serving": {"required": True, "help": "location of the stored serving table"},
    "--history": {"required": True, "help": "location of the stored list history"},
    "--originals": {
        "required": True,
        "help": "the serving rows from before the history began",
    },
    "as_of": {"type": as_time, "help": "the time to go back to, 'YYYY-MM-DD HH:MM:SS'"},
    "customers": {"help": "Parquet with one column of customer ids"},
    "--quarantine": {
        "required": True,
        "help": "location of the table for rejected rows",
    },
    "--at": {
        "type": as_time,
        "help": "the run's time, 'YYYY-MM-DD HH:MM:SS' (default: now)",
    },
    "--state": {
        "required": True,
        "help": "where the stream keeps its progress and tables",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop)"
    },
    "--in-customer-order": {
        "action": "store_true",
        "help": "sort the output by customer",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on a malformed line and change nothing",
    },
    "--mode": {"choices": ["replace", "append"], "default": "replace"},
    "--site": {"type": int, "default": MAIN_SITE_ID},
    "--status": {"type": int, "default": ACTIVE_STATUS},
    "--output": {
        "help": "write the whole result to this new folder instead of showing its start"
    },
}
_COMMANDS: dict[CommandHandler, Sequence[str]] = {}


def _register_command(*arguments: str) -> Callable[[CommandHandler], CommandHandler]:
    def register(command: CommandHandler) -> CommandHandler:
        _COMMANDS[command] = arguments
        return command

    return register


@_register_command("input", "location")
def copy_table(shop: Shop, args: Namespace) -> None:
    """Create a versioned table from an input table."""
    maintenance.copy_table(shop, args.input, args.location)


@_register_command("--serving")
def create_serving(shop: Shop, args: Namespace) -> None:
    """Create an empty serving table."""
    publishing.create_serving(shop.spark, args.serving)


@_register_command("exports", "--log", "--serving", "--at")
def nightly(shop: Shop, args: Namespace) -> None:
    """Generate, export and publish the nightly batch; retry a failed run with the same --at."""
    publishing.run_night(
        shop, args.at, args.log, args.exports, args.serving, args.ranking
    )


@_register_command("--log", "--at", "--in-customer-order")
def generate(shop: Shop, args: Namespace) -> None:
    """Append the candidates for yesterday's orders to the log."""
    candidate_log.generate_candidates(
        shop, args.log, args.at, args.ranking, args.in_customer_order
    )


@_register_command("--log", "--begin", "--end")
def backfill(shop: Shop, args: Namespace) -> None:
    """Rebuild the log for a range of run days."""
    candidate_log.backfill(shop, args.log, args.begin, args.end, args.ranking)


@_register_command("day", "--log")
def rerun_day(shop: Shop, args: Namespace) -> None:
    """Overwrite one run day of the log with a new batch."""
    candidate_log.rerun_day(shop, args.log, args.day, args.ranking)


@_register_command("--log")
def compact_log(shop: Shop, args: Namespace) -> None:
    """Compact the log to each customer's latest batch."""
    candidate_log.compact(shop.spark, args.log)


@_register_command("begin", "end", "exports", "--in-customer-order")
def export(shop: Shop, args: Namespace) -> None:
    """Export the lists for a range of run days as text."""
    day_range = (args.begin, args.end)
    publishing.export_lists(
        shop, *day_range, args.exports, args.ranking, args.in_customer_order
    )


@_register_command("begin", "end", "exports", "--serving", "--at")
def publish(shop: Shop, args: Namespace) -> None:
    """Export the lists for a range of run days and upsert them into the serving table."""
    day_range = (args.begin, args.end)
    publishing.publish(
        shop, *day_range, args.exports, args.serving, args.at, args.ranking
    )


@_register_command("--serving")
def catch_up(shop: Shop, args: Namespace) -> None:
    """Publish all pending run days."""
    publishing.catch_up(shop, args.serving, args.ranking)


@_register_command("files", "--serving", "--quarantine", "--at", "--strict")
def load_files(shop: Shop, args: Namespace) -> None:
    """Replay saved list files into the serving table."""
    locations = (args.serving, args.quarantine)
    publishing.load_lists(shop.spark, args.files, *locations, args.at, args.strict)


@_register_command("--serving")
def clean_serving(shop: Shop, args: Namespace) -> None:
    """Remove malformed, delisted and duplicate ids from the served lists."""
    maintenance.clean_serving(shop, args.serving)


@_register_command("--serving", "--quarantine")
def deduplicate_serving(shop: Shop, args: Namespace) -> None:
    """Deduplicate the serving table by site and user."""
    maintenance.deduplicate_serving(shop.spark, args.serving, args.quarantine)


@_register_command("--log", "--serving", "--at")
def withdraw_rejected(shop: Shop, args: Namespace) -> None:
    """Remove the candidates of rejected orders and republish the affected customers' lists."""
    corrections.remove_rejected_orders(
        shop, args.log, args.serving, args.at, args.ranking
    )


@_register_command("--history")
def build_history(shop: Shop, args: Namespace) -> None:
    """Store every version of every customer's list."""
    store(build_list_versions(shop.table("candidate_log"), args.ranking), args.history)


@_register_command("as_of", "--history", "--serving", "--originals", "--at")
def restore_serving(shop: Shop, args: Namespace) -> None:
    """Restore the served lists to an earlier point in time."""
    locations = (args.history, args.serving, args.originals)
    corrections.restore_serving(shop.spark, args.as_of, args.at, *locations)


@_register_command("customers", "--output")
def erase_customers(shop: Shop, args: Namespace) -> None:
    """Erase customers from the stored orders, log, list lines and serving table (see --table)."""
    locations = {name: shop.location(name) for name in erasure.RECEIPT_COLUMNS}
    _write_or_show(
        erasure.erase_customers(shop.spark.read.parquet(args.customers), locations),
        args.output,
    )


@_register_command("location", "column", "start", "stop")
def delete_range(shop: Shop, args: Namespace) -> None:
    """Delete the rows of a versioned table that fall in a time range."""
    maintenance.delete_time_range(
        shop.spark, args.location, args.column, args.start, args.stop
    )


@_register_command("location")
def build_model(shop: Shop, args: Namespace) -> None:
    """Train a next-purchase model on the order history."""
    model.build_model(shop, args.location)


@_register_command("location")
def build_bought_together(shop: Shop, args: Namespace) -> None:
    """Build the bought-together table from the order history."""
    model.build_bought_together(shop, args.location)


@_register_command("location")
def borrow_neighbours(shop: Shop, args: Namespace) -> None:
    """Infer neighbours for cold-start products from the product with the most similar name."""
    tables = shop.table("products"), shop.table("item_model")
    store(infer_cold_start_neighbours(*tables, args.ranking.neighbours), args.location)


@_register_command("day", "location")
def merge_day(shop: Shop, args: Namespace) -> None:
    """Merge one order day's transitions into the stored pair counts."""
    model.merge_day(shop, args.location, args.day)


@_register_command("--quarantine")
def check_model(shop: Shop, args: Namespace) -> None:
    """Count and quarantine the model rows that fail validation."""
    _write_or_show(model.validate_model(shop, args.quarantine))


@_register_command("begin", "end", "target", "--at")
def publish_to_database(shop: Shop, args: Namespace) -> None:
    """Upsert the lists for a range of run days into a database table in one transaction."""
    recommendations = recommend(
        shop.log_days(*parse_day_range(args.begin, args.end)), args.ranking
    )
    database.publish_lists(
        Database.from_settings(shop.spark), args.target, recommendations, args.at
    )


@_register_command("files", "target", "--quarantine", "--at", "--strict")
def replay_to_database(shop: Shop, args: Namespace) -> None:
    """Replay saved list files into a database table in one transaction."""
    target = (Database.from_settings(shop.spark), args.target)
    database.replay_lists(*target, args.files, args.quarantine, args.at, args.strict)


@_register_command("begin", "end", "exports", "target", "--at")
def nightly_between_databases(shop: Shop, args: Namespace) -> None:
    """Append a nightly batch to the warehouse log; publish a day range to the serving database."""
    warehouse = _create_warehouse(shop)
    target = (Database.from_settings(shop.spark), args.target)
    day_range = (args.begin, args.end)
    database.run_night(
        warehouse, args.at, *day_range, args.exports, *target, args.ranking
    )


@_register_command("location", "--begin", "--end")
def extract_purchases(shop: Shop, args: Namespace) -> None:
    """Extract and store the eligible purchase lines from the warehouse orders."""
    database.extract_purchases(
        _create_warehouse(shop), args.location, args.begin, args.end
    )


@_register_command("target", "--mode")
def write_neighbours(shop: Shop, args: Namespace) -> None:
    """Write each product's most frequent next products to a database table."""
    item_model = shop.table("item_model")
    limit = args.ranking.neighbours
    target_db = Database.from_settings(shop.spark)
    database.write_neighbours(target_db, args.target, item_model, args.mode, limit)


@_register_command("--serving", "--state", "--every")
def follow_log(shop: Shop, args: Namespace) -> None:
    """Stream new candidate batches from the log to the serving table."""
    stream = LogToServing(shop.spark, args.state, args.serving, ranking=args.ranking)
    stream.start(shop.stream("candidate_log"), every=args.every).awaitTermination()


@_register_command("exports", "--serving", "--state", "--every")
def follow_files(shop: Shop, args: Namespace) -> None:
    """Load list files into the serving table as they arrive in a folder."""
    stream = ListFilesToServing(shop.spark, args.state, args.serving)
    stream.start(
        stream_list_files(shop.spark, args.exports), every=args.every
    ).awaitTermination()


@_register_command("--state", "--every")
def follow_orders(shop: Shop, args: Namespace) -> None:
    """Refresh each customer's list as their orders arrive."""
    stream = OrdersToLists(shop, args.state, args.ranking)
    stream.start(shop.stream("shop_orders"), every=args.every).awaitTermination()
    _write_or_show(stream.result())


@_register_command("customer")
def rank(shop: Shop, args: Namespace) -> None:
    """Show one customer's current list."""
    _write_or_show(
        recommend_for_customers(
            shop.table("candidate_log"), args.customer, args.ranking
        )
    )


@_register_command("product", "--site", "--status")
def lookup(shop: Shop, args: Namespace) -> None:
    """Show one product's bought-together list."""
    _write_or_show(
        lookup_lists(
            shop.table("bought_together"), args.product, args.site, args.status
        )
    )


@_register_command("name", "--output")
def query(shop: Shop, args: Namespace) -> None:
    """Run a named query on the tables in --data."""
    _write_or_show(get_named_queries()[args.name](shop.spark, args.data), args.output)


@_register_command("location")
def list_superseded(shop: Shop, args: Namespace) -> None:
    """List the data folders that a versioned table no longer references."""
    for folder in StoredTable(shop.spark, args.location).superseded_folders():
        print(folder)


def build_parser() -> ArgumentParser:
    """Build the argument parser for the shared options and all subcommands."""
    parser = ArgumentParser(prog="nextbuy", description=__doc__)
    key_value_opts = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument(
        "--data", help="folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument(
        "--table", help="location of an input table kept elsewhere", **key_value_opts
    )
    parser.add_argument("--conf", help="a Spark setting", **key_value_opts)
    parser.add_argument(
        "--from-warehouse",
        action="store_true",
        help="read inputs from the warehouse database",
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit supplies it"
    )
    parser.add_argument("--neighbours", type=int, default=Ranking.neighbours)
    parser.add_argument("--full-support", type=int, default=Ranking.full_support)
    parser.add_argument("--list-size", type=int, default=Ranking.list_size)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        help_text = command.__doc__
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.set_defaults(
            command=command, at=datetime.now().replace(microsecond=0)
        )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Validate the arguments, then start Spark and run the command."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if unknown_tables := dict(args.table).keys() - TABLES.keys():
        parser.error(f"unknown table: {', '.join(sorted(unknown_tables))}")
    args.ranking = Ranking(args.neighbours, args.full_support, args.list_size)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("nextbuy").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    shop = Shop(spark, args.data, dict(args.table))
    with temporary_results(spark):
        args.command(_create_warehouse(shop) if args.from_warehouse else shop, args)


def _create_warehouse(shop: Shop) -> Warehouse:
    source_db = Database.from_settings(shop.spark, WAREHOUSE_JDBC_CONF_PREFIX)
    return Warehouse(shop.spark, locations=shop.locations, database=source_db)


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _write_or_show(df: DataFrame, output_path: str | None = None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)
