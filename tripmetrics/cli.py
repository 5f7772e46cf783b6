"""Command-line interface with one subcommand per job and one option per job parameter."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
import pprint
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tripmetrics.plans import (
    chain,
    corrections,
    history,
    inspection,
    learning,
    screening,
    serving,
    stages,
)
from tripmetrics.plans.report import JobReport, report
from tripmetrics.queries.catalog import discover_queries
from tripmetrics.session import get_session
from tripmetrics.sources import files
from tripmetrics.sources.layers import write_layer
from tripmetrics.streaming import accounts, totals, trips
from tripmetrics.streaming.feed import FileStreamSource

_ROWS_SHOWN = 50
_WIDEST_VALUE = 120

# Options that can be set by environment variable, to keep store passwords off the command line.
_VARIABLES = {"store": "TRIPMETRICS_STORE", "database": "TRIPMETRICS_DATABASE"}


def run_query(
    spark: SparkSession, name: str, data: str, output: str | None = None
) -> DataFrame | JobReport:
    """Run a named query on a directory of source tables; show the result or write it as Parquet."""
    queries = discover_queries()
    if name not in queries:
        raise ValueError(f"unknown query {name!r}; choose from {', '.join(queries)}")
    if output is None:
        return queries[name](spark, data)
    files.require_disjoint_paths(spark, output, data)
    row_count = write_layer(queries[name](spark, data), output)
    return report(name, row_count, row_count)


COMMANDS: dict[str, Callable] = {
    "chain": chain.run_chain,
    "chain-status": chain.chain_status,
    "ingest": stages.ingest,
    "clean": stages.clean,
    "enrich": stages.enrich,
    "analyse": stages.analyse,
    "publish": stages.publish,
    "refine": stages.refine,
    "sample": screening.sample,
    "quarantine": screening.quarantine,
    "review-zones": screening.review_zones,
    "inspect": inspection.inspect_layer,
    "compare-gold": inspection.compare_gold,
    "aggregate-shapes": serving.aggregate_shapes,
    "collection-totals": serving.collection_totals,
    "overview": serving.overview,
    "dashboard": serving.serve_dashboard,
    "reconcile": serving.reconcile,
    "publish-location-days": serving.publish_location_days,
    "load-delivery": history.load_delivery,
    "backfill": history.backfill,
    "daily-totals": history.daily_totals,
    "gold-history": history.build_gold_history,
    "rezone": history.rezone,
    "compact": history.compact,
    "upsert": corrections.upsert,
    "refresh-revenue": corrections.refresh_revenue,
    "train": learning.train,
    "score": learning.score,
    "stream-enrich": trips.enrich_arrivals,
    "stream-distinct": trips.drop_redeliveries,
    "stream-current-gold": trips.keep_gold_current,
    "stream-hourly-demand": totals.keep_hourly_demand,
    "stream-sliding-revenue": totals.keep_sliding_revenue,
    "stream-top-zones": totals.keep_top_zones_published,
    "stream-sessions": accounts.keep_sessions,
    "stream-refunds": accounts.alert_on_refunds,
    "query": run_query,
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from each job's signature and docstring."""
    parser = argparse.ArgumentParser(
        prog="tripmetrics", description="Taxi trip analytics jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in COMMANDS.items():
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        type_hints = typing.get_type_hints(job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter, type_hints[parameter.name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job and print its result."""
    arguments = vars(build_parser().parse_args(argv))
    job = COMMANDS[arguments.pop("command")]
    if "feed" in arguments:
        source_options = ("feed", "files_per_batch", "poll_interval", "schema")
        arguments["feed"] = FileStreamSource(*map(arguments.pop, source_options))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tripmetrics").setLevel(logging.INFO)

    result = job(get_session(), **arguments)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(_ROWS_SHOWN, truncate=_WIDEST_VALUE)
    else:
        pprint.pprint(result, sort_dicts=False)


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, kind: type
) -> None:
    option = f"--{parameter.name.replace('_', '-')}"
    if kind is FileStreamSource:
        parser.add_argument(
            option, required=True, help="folder in which Parquet files land"
        )
        parser.add_argument(
            "--files-per-batch", type=int, default=FileStreamSource.files_per_batch
        )
        parser.add_argument("--poll-interval", help="keep running, as in '1 minute'")
        parser.add_argument(
            "--schema", help="the files' columns as DDL, if not the usual ones"
        )
    elif value := os.environ.get(_VARIABLES.get(parameter.name, "")):
        parser.add_argument(
            option, default=value, help=f"default: ${_VARIABLES[parameter.name]}"
        )
    elif kind is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(
            option, required=True, nargs="+" if kind == Sequence[str] else None
        )
    else:
        arg_type = kind if kind in (int, float) else str
        parser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )
