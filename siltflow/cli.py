"""Command-line interface, run with ``python -m siltflow`` locally or ``spark-submit`` on a cluster."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from siltflow.models.repos import (
    CURSOR,
    DEFAULT_MARTS,
    FEED_REPOS,
    LISTED_REPOS,
    REPOS,
    STAGED_REPOS,
)
from siltflow.operators.cursors import cursor_values
from siltflow.plans.elt import MODES, Source, run_elt
from siltflow.plans.lines import ingest_json_folder
from siltflow.plans.resource import read_saved_cursors
from siltflow.plans.upkeep import compact_raw_tables, compact_control_tables
from siltflow.session import build_session
from siltflow.sources.client import RestApi
from siltflow.sources.deliveries import live_api, saved_pages, typed_records
from siltflow.storage.lake import Lake


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command against a data lake."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is _run_pipeline:
        if not (args.api_url or args.pages or args.feed or args.skip_ingest):
            parser.error(
                "run needs one of --api-url, --pages and --feed, or --skip-ingest"
            )
        if args.stop_early and not args.api_url:
            parser.error("--stop-early needs --api-url")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("siltflow").setLevel(logging.INFO)
    args.command(Lake(build_session(), args.lake), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="siltflow", description="Incremental ELT on PySpark.")
    parser.add_argument(
        "--lake", required=True, help="the lake's root folder, on shared storage"
    )
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="ingest repositories, restage them and rebuild the marts"
    )
    run_parser.set_defaults(command=_run_pipeline)
    source_group = run_parser.add_mutually_exclusive_group()
    source_group.add_argument("--api-url", help="base URL of the code host's REST API")
    source_group.add_argument("--pages", help="Parquet table of saved API responses")
    source_group.add_argument("--feed", help="Parquet table of typed records")
    run_parser.add_argument(
        "--org", action="append", help="repeatable; default: all that are known"
    )
    run_parser.add_argument(
        "--lookback-days", type=int, default=7, help="the marts' window; default: 7"
    )
    run_parser.add_argument(
        "--as-of", help="ISO time that the window counts back from; default: now"
    )
    run_parser.add_argument(
        "--mode", choices=MODES, default="merge", help="default: merge"
    )
    run_parser.add_argument(
        "--skip-ingest", action="store_true", help="only rebuild staging and marts"
    )
    run_parser.add_argument(
        "--token-variable", default=RestApi.token_variable, help="default: %(default)s"
    )
    run_parser.add_argument(
        "--stop-early", action="store_true", help="end each listing at its cursor"
    )

    ingest_parser = subparsers.add_parser(
        "ingest-json", help="land JSON-lines files of unknown shape"
    )
    ingest_parser.set_defaults(command=_ingest_json)
    ingest_parser.add_argument(
        "folder", help="the files, optionally in subfolders named run_no=<n>"
    )
    ingest_parser.add_argument(
        "--table", required=True, help="name of the raw root table"
    )
    ingest_parser.add_argument(
        "--key", default="id", help="integer field that every record needs; default: id"
    )

    show_parser = subparsers.add_parser("show", help="print the first rows of a mart")
    show_parser.set_defaults(command=_show_mart)
    show_parser.add_argument("mart")
    show_parser.add_argument("--rows", type=int, default=20, help="default: 20")

    compact_parser = subparsers.add_parser(
        "compact", help="keep only each repository's newest raw row"
    )
    compact_parser.set_defaults(command=_compact)
    superseded_parser = subparsers.add_parser(
        "superseded", help="print the folders that no table reads any more"
    )
    superseded_parser.set_defaults(command=_print_superseded)
    return parser


def _run_pipeline(lake: Lake, args: Namespace) -> None:
    run_elt(
        lake,
        [_build_source(lake, args)],
        DEFAULT_MARTS,
        orgs=args.org,
        lookback_days=args.lookback_days,
        as_of=args.as_of,
        skip_ingest=args.skip_ingest,
        mode=args.mode,
    )


def _build_source(lake: Lake, args: Namespace) -> Source:
    spark = lake.spark
    if args.skip_ingest:
        return Source(REPOS, STAGED_REPOS)
    if args.feed:
        return Source(
            FEED_REPOS, STAGED_REPOS, typed_records(spark.read.parquet(args.feed))
        )
    if args.pages:
        return Source(
            LISTED_REPOS, STAGED_REPOS, saved_pages(spark.read.parquet(args.pages))
        )
    cursors = cursor_values(read_saved_cursors(lake, REPOS), CURSOR)
    api = RestApi(args.api_url, token_variable=args.token_variable)
    extract = live_api(spark, api, cursors=cursors, stop_early=args.stop_early)
    return Source(LISTED_REPOS, STAGED_REPOS, extract)


def _ingest_json(lake: Lake, args: Namespace) -> None:
    ingest_json_folder(lake, args.table, args.folder, args.key)


def _show_mart(lake: Lake, args: Namespace) -> None:
    lake.mart(args.mart).read().show(args.rows, truncate=False)


def _compact(lake: Lake, args: Namespace) -> None:
    compact_raw_tables(lake, REPOS)
    compact_control_tables(lake, REPOS)


def _print_superseded(lake: Lake, args: Namespace) -> None:
    for folder in lake.superseded():
        print(folder)
