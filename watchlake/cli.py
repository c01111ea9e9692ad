"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from watchlake.features import queries as feature_queries
from watchlake.models import queries as model_queries
from watchlake.plans import (
    bronze,
    bronze_inferred,
    compaction,
    daily_run,
    erasure,
    gold,
    registration,
    repairs,
    silver,
    warehouse,
)
from watchlake.plans import queries as job_queries
from watchlake.quality import parity
from watchlake.quality import queries as quality_queries
from watchlake.recommend import queries as recommend_queries
from watchlake.reports import queries as report_queries
from watchlake.session import build_session, get_local_settings
from watchlake.sources import landing
from watchlake.sources.lake import Lake
from watchlake.streaming import queries as stream_queries
from watchlake.streaming.layers import LandingToGold

_QUERY_MODULES = (
    job_queries,
    feature_queries,
    quality_queries,
    report_queries,
    recommend_queries,
    model_queries,
    stream_queries,
)

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchlake").setLevel(logging.INFO)
    settings = get_local_settings(options.cores) if options.cores else None
    return (
        options.run(build_session(f"watchlake {options.command}", settings), options)
        or 0
    )


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions that run on a data directory, keyed by name."""
    return {
        name: query_fn
        for module in _QUERY_MODULES
        for name, query_fn in inspect.getmembers(module, inspect.isfunction)
        if query_fn.__module__ == module.__name__ and not name.startswith("_")
    }


def _open_lake(spark: SparkSession, options: Options) -> Lake:
    return Lake(spark, options.lake, options.user_buckets)


def _bronze(spark: SparkSession, options: Options) -> int:
    """Ingest new JSON files into bronze; exit with 1 if no rows were ingested."""
    result = bronze.ingest(_open_lake(spark, options), options.landing)
    print(result)
    return 0 if result.rows else 1


def _silver(spark: SparkSession, options: Options) -> None:
    """Load new bronze rows into silver."""
    job = silver.append_new if options.append else silver.merge_new
    print(job(_open_lake(spark, options)))


def _gold(spark: SparkSession, options: Options) -> None:
    """Rebuild the daily user features from silver."""
    job = gold.refresh if options.incremental else gold.rebuild
    print(job(_open_lake(spark, options)))


def _run(spark: SparkSession, options: Options) -> None:
    """Run bronze, silver and gold in order, retrying a failed stage once."""
    lake = _open_lake(spark, options)
    print(
        daily_run.run_all(
            lake, options.landing, options.retry_delay, options.incremental
        )
    )


def _preview(spark: SparkSession, options: Options) -> None:
    """Show the first twenty gold rows."""
    gold.preview(_open_lake(spark, options).gold.read()).show(truncate=False)


def _recover(spark: SparkSession, options: Options) -> None:
    """Backfill silver with events skipped by its watermark."""
    print(
        f"Recovered {repairs.recover_missed_events(_open_lake(spark, options)).count()} events"
    )


def _remove_repeats(spark: SparkSession, options: Options) -> None:
    """Deduplicate silver events and rewrite the table partitioned by event date."""
    print(repairs.remove_repeats(_open_lake(spark, options)))


def _roll_back(spark: SparkSession, options: Options) -> None:
    """Roll back one day's ingestion runs from silver and gold."""
    lake = _open_lake(spark, options)
    repairs.roll_back(lake, repairs.get_run_ids_for_day(lake, options.day)).orderBy(
        "event_date"
    ).show(1000)


def _register(spark: SparkSession, options: Options) -> None:
    """Copy the lake's layers into named catalog tables."""
    lake = _open_lake(spark, options)
    catalog_root = f"{lake.root}/catalog"
    registration.register_layers(
        lake.bronze.read(), lake.silver(), catalog_root, options.prefix
    )
    registration.layer_totals(spark, options.prefix).show()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact small files in the silver table."""
    print(compaction.compact(_open_lake(spark, options)))


def _erase(spark: SparkSession, options: Options) -> int:
    """Erase users from the lake and landing files; exit with 1 if residual data remains."""
    requests_df = spark.read.parquet(options.requests)
    result = erasure.erase_users(
        _open_lake(spark, options), options.landing, requests_df
    )
    print(result)
    return 1 if result.leftovers else 0


def _infer(spark: SparkSession, options: Options) -> None:
    """Append new JSON files to a separate bronze table using schema inference."""
    table = bronze_inferred.InferredBronze(
        spark, f"{options.lake}/bronze/inferred_events"
    )
    print(table.ingest(options.landing))
    table.read().printSchema()


def _parity(spark: SparkSession, options: Options) -> None:
    """Run the lake and warehouse pipelines on new JSON files and compare their features."""
    tables = warehouse.Warehouse(spark, options.lake)
    result = parity.check_parity(_open_lake(spark, options), tables, options.landing)
    print(f"Compared {result.compared} rows; differences: {result.counts}")
    result.differences.show(truncate=False)


def _warehouse(spark: SparkSession, options: Options) -> None:
    """Load new JSON files into typed catalog tables and preview the feature view."""
    tables = warehouse.Warehouse(spark, options.lake, options.prefix)
    gold.preview(warehouse.run_all(tables, options.landing)).show(truncate=False)


def _stream(spark: SparkSession, options: Options) -> None:
    """Stream incoming JSON files through bronze, silver and gold."""
    job = LandingToGold(spark, options.lake, options.listing, options.user_buckets)
    job.start(
        landing.stream_lines(spark, options.landing), options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: Options) -> None:
    """Run a query on a lake or a directory of Parquet tables."""
    query_fn = available_queries()[options.query]
    parameter_names = list(inspect.signature(query_fn).parameters)[1:]
    result_df = query_fn(
        spark, **{name: getattr(options, name) for name in parameter_names}
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("watchlake", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, tuned for so many cores"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    bucket_kwargs = {
        "type": int,
        "default": Lake.user_buckets,
        "help": "parts of gold for a refresh",
    }

    def add_job(name: str, handler: Callable, reads_files: bool = False) -> Callable:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--lake", required=True, help="root folder of the tables"
        )
        subparser.add_argument("--user-buckets", **bucket_kwargs)
        if reads_files:
            subparser.add_argument(
                "--landing", required=True, help="folder of JSON files"
            )
        return subparser.add_argument

    prefix_kwargs = {"default": "", "help": "text in front of the namespaces' names"}
    incremental_kwargs = {
        "action": "store_true",
        "help": "refresh gold only for users with new events",
    }
    add_job("bronze", _bronze, reads_files=True)
    add_option = add_job("silver", _silver)
    add_option(
        "--append", action="store_true", help="do not merge with the stored events"
    )
    add_option = add_job("gold", _gold)
    add_option("--incremental", **incremental_kwargs)
    add_option = add_job("run", _run, reads_files=True)
    add_option("--incremental", **incremental_kwargs)
    add_option(
        "--retry-delay", type=float, default=600, help="seconds before the second try"
    )
    add_job("preview", _preview)
    add_job("recover", _recover)
    add_job("remove-repeats", _remove_repeats)
    add_option = add_job("roll-back", _roll_back)
    add_option(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="the day of the faulty runs",
    )
    add_job("compact", _compact)
    add_option = add_job("erase", _erase, reads_files=True)
    add_option(
        "--requests",
        required=True,
        help="Parquet table with the user_id of each request",
    )
    add_option = add_job("register", _register)
    add_option("--prefix", **prefix_kwargs)
    add_job("infer", _infer, reads_files=True)
    add_option = add_job("warehouse", _warehouse, reads_files=True)
    add_option("--prefix", **prefix_kwargs | {"default": warehouse.Warehouse.prefix})
    add_job("parity", _parity, reads_files=True)
    add_option = add_job("stream", _stream, reads_files=True)
    add_option(
        "--listing",
        help="Parquet table of file_name and arrived_at, to order files by arrival",
    )
    add_option(
        "--every",
        help='polling interval such as "1 hour"; without it, catch up and stop',
    )

    query_parser = commands.add_parser(
        "query", help=_query.__doc__, description=_query.__doc__
    )
    query_parser.set_defaults(run=_query)
    query_commands = query_parser.add_subparsers(
        dest="query", required=True, metavar="QUERY"
    )
    for name, query_fn in available_queries().items():
        description = inspect.getdoc(query_fn)
        subparser = query_commands.add_parser(
            name, help=description.split("\n")[0], description=description
        )
        _add_query_options(subparser, query_fn)
    return parser


def _add_query_options(parser: argparse.ArgumentParser, query_fn: Callable) -> None:
    """Add the common query arguments and a CLI option for each optional query parameter."""
    parser.add_argument(
        "data_dir", help="a lake, or a folder with one <table>.parquet per table"
    )
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    for parameter in list(inspect.signature(query_fn).parameters.values())[2:]:
        default = parameter.default
        parse_value = (
            type(default).fromisoformat if isinstance(default, date | datetime) else str
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(
            flag, type=parse_value, default=default, help=f"default: {default}"
        )
