"""Command-line interface: `python -m relist JOB --KEY value ...` (or `--KEY=value`).

Each job prints its result as one line of JSON. The exit code is 0 on success or a no-op,
1 if a safety check refused the job, and 2 for invalid arguments.
"""

from __future__ import annotations

import json
import logging
import re
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from relist.model import SEGMENT_PREFIX, STATE, TRANSFER_STEPS, Country, segment_name
from relist.operators import scopes
from relist.operators.documents import LISTING_UPDATED
from relist.operators.keys import KeyLayout
from relist.operators.scopes import FULL_SCOPE, Scope
from relist.plans import (
    deletion,
    deliveries,
    ingestion,
    publishing,
    transfer,
    validation,
)
from relist.plans.run import Locations, MissingLocationError, Outcome, Result, Run
from relist.session import build_session
from relist.sources.exports import read_export_files
from relist.sources.keyed_table import KeyedTable
from relist.sources.reports import write_reports
from relist.streaming import catalog, monitoring, search
from relist.streaming.feed import ChangeFeed
from relist.tables import PROGRESS_LOG, RUN_SCOPES

# Streaming tables may start empty and only receive small updates, so use many small buckets.
STREAM_BUCKETS = 256

_TARGETS = ("catalog", "lookup", "search")
_SOURCES = ("source_listings", "source_references")
_SCOPE_OPTIONS = ("listing_ids", "client_ids", "scope", "listing_scope", "client_scope")
_CATALOG_TARGETS = ("catalog_table", "lookup_table")

# Locations required by each mode of the search job. Unknown modes fall back to 'migrate'.
_REQUIRED_OPTIONS_BY_MODE = {
    "migrate": (*_SOURCES, *_CATALOG_TARGETS, "report_dir"),
    "validate": ("source_listings", "catalog_table", "report_dir"),
    "search": ("source_listings", "search_table"),
    "search-media": ("source_listings", "search_table"),
    "search-resync": ("source_listings", "search_table"),
    "search-validate": ("source_listings", "search_table", "report_dir"),
    "search-delete": ("search_table",),
    "delete": ("search_table",),
}

_STREAM_TABLES = {
    "catalog": catalog.SYNCED_CATALOG,
    "search-fields": search.SEARCH_FIELDS,
    "tombstones": search.OPEN_TOMBSTONES,
    "stale-documents": monitoring.STALE_DOCUMENTS,
    "change-rates": monitoring.CHANGE_RATES,
}


def _parse_bool(text: str) -> bool:
    return text.strip().lower() in ("true", "1", "yes")


def _parse_list(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


def _parse_key_layout(text: str) -> KeyLayout:
    hash_key, range_key = _parse_list(text)
    return KeyLayout(hash_key, range_key)


def _parse_mode(text: str) -> str:
    mode = text.strip().lower()
    return mode if mode in _REQUIRED_OPTIONS_BY_MODE else "migrate"


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _add_option(parser: ArgumentParser, name: str, description: str, **kwargs) -> None:
    parser.add_argument(
        f"--{name.upper()}", dest=name, metavar="..", help=description, **kwargs
    )


def _switch(parser: ArgumentParser, name: str, description: str) -> None:
    _add_option(
        parser,
        name,
        f"true, 1 or yes to {description}",
        type=_parse_bool,
        default=False,
    )


def _add_job(
    subparsers, name: str, start: Callable[[Run, Namespace], Result]
) -> ArgumentParser:
    summary = start.__doc__.splitlines()[0]
    parser = subparsers.add_parser(
        name, help=summary, description=start.__doc__, allow_abbrev=False
    )
    parser.set_defaults(start=start)
    _add_option(
        parser,
        "country",
        "country code, in any case",
        type=Country.parse,
        required=True,
    )
    _add_option(
        parser,
        "run_time",
        "ISO 8601 time to write; now by default",
        type=_parse_timestamp,
    )
    _switch(
        parser,
        "typed_source",
        "read a source of the older layout, with struct payloads",
    )
    _add_option(
        parser,
        "catalog_key",
        "key columns that the catalog declares, like PK,SK",
        type=_parse_key_layout,
    )
    _add_option(
        parser,
        "lookup_key",
        "key columns that the lookup table declares",
        type=_parse_key_layout,
    )
    _add_option(
        parser, "buckets", "key buckets of the tables that are created", type=int
    )
    for location in fields(Locations):
        _add_option(
            parser, location.name, location.metadata["description"], type=str.strip
        )
    return parser


def _add_scope_options(parser: ArgumentParser) -> None:
    _add_option(parser, "listing_ids", "comma-separated listing ids", type=_parse_list)
    _add_option(parser, "client_ids", "comma-separated client ids", type=_parse_list)
    _add_option(
        parser,
        "scope_table",
        "Parquet table of stored id lists, for lists of any length",
    )
    _add_option(parser, "scope", "stored scope to take both kinds of id from")
    _add_option(parser, "listing_scope", "stored scope to take the listing ids from")
    _add_option(parser, "client_scope", "stored scope to take the client ids from")
    _switch(
        parser, "allow_empty_scope", "let LISTING_SCOPE or CLIENT_SCOPE match nothing"
    )


def _add_transfer_options(parser: ArgumentParser) -> None:
    _add_scope_options(parser)
    _switch(parser, "run_all", "migrate the whole country even if ids are given")
    _switch(parser, "only_state", "work on nothing but the STATE segment")
    _add_option(
        parser,
        "segments",
        "work on these segments only, like PRICE,STATE",
        type=_parse_list,
    )


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="relist", description=__doc__, allow_abbrev=False)
    subparsers = parser.add_subparsers(dest="job", required=True)

    job = _add_job(subparsers, "catalog", _run_catalog_job)
    _add_transfer_options(job)
    _switch(
        job,
        "clean_first",
        "remove what the targets hold for the scope while migrating it",
    )
    _switch(job, "delete_only", "delete the scope instead of migrating it")
    _switch(
        job,
        "delete_all",
        "let DELETE_ONLY delete the whole country, whatever ids are given",
    )
    _add_option(
        job, "resume_log", "Parquet progress log of a stopped run of the same scope"
    )

    job = _add_job(subparsers, "search", _run_search_job)
    _add_transfer_options(job)
    _add_option(
        job,
        "mode",
        " | ".join(_REQUIRED_OPTIONS_BY_MODE),
        type=_parse_mode,
        required=True,
    )
    _add_option(
        job, "tombstone_status", "event name of tombstones", default=LISTING_UPDATED
    )

    job = _add_job(subparsers, "offboard", _run_offboard_job)
    _add_scope_options(job)
    _add_option(
        job, "tombstone_status", "event name of tombstones", default=LISTING_UPDATED
    )

    job = _add_job(subparsers, "export", _run_export_job)
    _add_option(job, "export_dir", "folder of export text files", required=True)
    _add_option(
        job,
        "lines_table",
        "folder for the decoded items and the quarantine",
        required=True,
    )

    job = _add_job(subparsers, "items", _run_items_job)
    _add_option(
        job,
        "output_dir",
        "folder that receives the text files of each run",
        required=True,
    )

    job = _add_job(subparsers, "deliver", _run_deliver_job)
    _add_option(job, "target", " | ".join(_TARGETS), choices=_TARGETS, required=True)
    _add_option(
        job, "hash_key", "what the receiving store calls its hash key", required=True
    )
    _add_option(job, "range_key", "what it calls its range key, if it has one")
    _add_option(job, "output_dir", "new folder for the Parquet files", required=True)

    job = _add_job(subparsers, "stream", _run_stream_job)
    _add_option(
        job,
        "keep",
        " | ".join(_STREAM_TABLES),
        choices=list(_STREAM_TABLES),
        required=True,
    )
    _add_option(job, "table", "folder of the table to keep up to date", required=True)
    _add_option(
        job, "feed", "folder into which Parquet files of changes arrive", required=True
    )
    _add_option(
        job,
        "checkpoint",
        "shared folder in which the stream keeps its place",
        required=True,
    )
    _add_option(job, "interval", "time between batches; without it, catch up and end")
    job.set_defaults(buckets=STREAM_BUCKETS)
    return parser


def _require(run: Run, *names: str) -> None:
    """Fail fast if any of the named locations is not configured."""
    for name in names:
        run.locations.of(name)


def _resolve_scope(spark: SparkSession, args: Namespace) -> Scope:
    """Resolve each id type by precedence: explicit ids, LISTING_SCOPE or CLIENT_SCOPE, SCOPE."""

    def validate_ids(ids_df: DataFrame, name: str) -> DataFrame:
        if not args.allow_empty_scope and ids_df.isEmpty():
            raise scopes.UnknownScopeError(
                f"no scope is named {name!r} and has a {ids_df.columns[0]}"
            )
        return ids_df

    candidates = [Scope.of(spark, args.listing_ids or (), args.client_ids or ())]
    if args.scope or args.listing_scope or args.client_scope:
        if not args.scope_table:
            raise MissingLocationError("a stored scope needs SCOPE_TABLE")
        scopes_df = RUN_SCOPES.read(spark, args.scope_table)
        if name := args.listing_scope:
            candidates.append(
                Scope(
                    listing_ids=validate_ids(scopes.listing_ids(scopes_df, name), name)
                )
            )
        if name := args.client_scope:
            candidates.append(
                Scope(client_ids=validate_ids(scopes.client_ids(scopes_df, name), name))
            )
        if args.scope:
            candidates.append(Scope.stored(scopes_df, args.scope))
    return Scope(
        next(
            (
                scope.listing_ids
                for scope in candidates
                if scope.listing_ids is not None
            ),
            None,
        ),
        next(
            (scope.client_ids for scope in candidates if scope.client_ids is not None),
            None,
        ),
    )


def _has_scope_options(args: Namespace) -> bool:
    """Return whether any scope option was passed, even if it yields no usable ids."""
    return any(getattr(args, name) is not None for name in _SCOPE_OPTIONS)


def _resolve_segments(args: Namespace) -> list[str] | None:
    names = [STATE] if args.only_state else args.segments
    return (
        None
        if names is None
        else [SEGMENT_PREFIX + segment_name(name) for name in names]
    )


def _resolve_scope_and_steps(run: Run, args: Namespace) -> tuple[Scope, Sequence[str]]:
    scope = FULL_SCOPE if args.run_all else _resolve_scope(run.spark, args)
    segments = _resolve_segments(args)
    return scope, (
        TRANSFER_STEPS if segments is None else list(map(segment_name, segments))
    )


def _run_catalog_job(run: Run, args: Namespace) -> Result:
    """Migrate a country to the catalog, or delete from it.

    DELETE_ONLY takes precedence over CLEAN_FIRST and requires ids unless DELETE_ALL is set.
    CLEAN_FIRST is refused if a scope is specified but contains no ids.
    """
    _require(run, *_CATALOG_TARGETS)
    if args.delete_only:
        return _run_delete(run, args)
    _require(run, *_SOURCES)
    scope, steps = _resolve_scope_and_steps(run, args)
    if (
        args.clean_first
        and scope.is_everything
        and _has_scope_options(args)
        and not args.run_all
    ):
        return Result(Outcome.REFUSED)
    if args.resume_log:
        scope = transfer.get_unfinished_scope(
            run, scope, PROGRESS_LOG.read(run.spark, args.resume_log)
        )
    return transfer.migrate(run, scope, steps, args.clean_first)


def _run_delete(run: Run, args: Namespace) -> Result:
    segments = _resolve_segments(args)
    if args.delete_all:
        return deletion.delete_country(run, segments)
    if segments is None:
        return deletion.delete_listings(run, _resolve_scope(run.spark, args))
    return deletion.delete_segments(run, _resolve_scope(run.spark, args), segments)


def _run_search_job(run: Run, args: Namespace) -> Result:
    """Publish to search, delete from it, validate or migrate, depending on MODE.

    The `delete` mode purges the whole country and is refused if a scope is specified. The
    `search-delete` mode is refused if a scope is specified but contains no ids.
    """
    _require(run, *_REQUIRED_OPTIONS_BY_MODE[args.mode])
    if args.mode == "migrate":
        return transfer.migrate_and_validate(run, *_resolve_scope_and_steps(run, args))
    if args.mode == "delete":
        is_scoped = _has_scope_options(args)
        return (
            Result(Outcome.REFUSED) if is_scoped else deletion.purge_search_country(run)
        )
    scope = _resolve_scope(run.spark, args)
    if args.mode == "search-delete":
        if scope.is_everything and _has_scope_options(args):
            return Result(Outcome.REFUSED)
        return deletion.withdraw_from_search(run, scope, args.tombstone_status)
    scoped_jobs = {
        "validate": validation.validate_catalog,
        "search": publishing.publish_listings,
        "search-media": publishing.publish_media,
        "search-resync": publishing.resync,
        "search-validate": validation.validate_search,
    }
    return scoped_jobs[args.mode](run, scope)


def _run_offboard_job(run: Run, args: Namespace) -> Result:
    """Remove agencies from the catalog, the lookup table and search, and report on each."""
    _require(run, "source_listings", *_CATALOG_TARGETS, "search_table", "report_dir")
    client_ids = _resolve_scope(run.spark, args).client_ids
    if client_ids is None:
        return Result(Outcome.REFUSED)
    result = deletion.offboard(run, client_ids, args.tombstone_status)
    if result.outcome is Outcome.REFUSED:
        return result
    report_dir = run.new_report("offboarding")
    write_reports(run.spark, report_dir, {"accounts": result.details})
    return replace(result, report=report_dir)


def _run_export_job(run: Run, args: Namespace) -> Result:
    """Ingest raw export files and, if CATALOG_TABLE is set, migrate them."""
    lines_df = read_export_files(run.spark, args.export_dir)
    if run.locations.catalog_table:
        return ingestion.migrate_export(run, lines_df, args.lines_table)
    return ingestion.ingest(lines_df, args.lines_table)


def _run_items_job(run: Run, args: Namespace) -> Result:
    """Export the country's catalog as text files of typed items for a key-value store import."""
    return deliveries.deliver_items(run, args.output_dir)


def _run_deliver_job(run: Run, args: Namespace) -> Result:
    """Export a full target table as plain Parquet, using the destination store's key names."""
    layout = KeyLayout(args.hash_key, args.range_key)
    row_count = deliveries.export_with_key_layout(
        getattr(run, args.target), layout, args.output_dir
    )
    return Result(Outcome.LOADED, {"rows": row_count})


def _run_stream_job(run: Run, args: Namespace) -> Result:
    """Consume the change feed and incrementally update one table."""
    feed = ChangeFeed(run.spark, args.feed, args.checkpoint, args.interval)
    seed = run.locations.catalog_seed if args.keep == "catalog" else None
    table = KeyedTable(
        run.spark, _STREAM_TABLES[args.keep], args.table, seed, run.buckets
    )
    match args.keep:
        case "catalog":
            query = catalog.sync_catalog(feed, table, run.country, run.states)
        case "search-fields":
            query = search.sync_search_fields(feed, run.history, table, run.states)
        case "tombstones":
            query = search.sync_tombstones(feed, table, run.country)
        case "stale-documents":
            query = monitoring.track_stale_documents(
                feed, run.search, table, run.country
            )
        case _:
            query = monitoring.track_change_rates(feed, table)
    query.awaitTermination()
    return Result(Outcome.LOADED)


def run_job(spark: SparkSession, args: Namespace) -> Result:
    """Run the job specified by the parsed arguments."""
    locations = Locations(
        **{field.name: getattr(args, field.name) for field in fields(Locations)}
    )
    run_time = args.run_time or datetime.now(UTC)
    layout_args = (args.typed_source, args.catalog_key, args.lookup_key, args.buckets)
    return args.start(Run(spark, args.country, locations, run_time, *layout_args), args)


def _parse_args(parser: ArgumentParser, argv: Sequence[str]) -> Namespace:
    """Parse the arguments. A trailing option without a value falls back to its default."""
    if not (argv and re.fullmatch("--[A-Z_]+", argv[-1])):
        return parser.parse_args(argv)
    name = argv[-1].removeprefix("--").lower()
    # Pass a scope option as empty instead of dropping it, so a missing value can't widen a delete.
    args = parser.parse_args([*argv, ""] if name in _SCOPE_OPTIONS else argv[:-1])
    return args if name in args else parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    parser = build_parser()
    args = _parse_args(parser, sys.argv[1:] if argv is None else argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s %(message)s")
    logging.getLogger("relist").setLevel(logging.INFO)
    try:
        result = run_job(build_session(f"relist {args.job} {args.country.code}"), args)
    except (MissingLocationError, scopes.UnknownScopeError) as error:
        parser.error(str(error))
    print(json.dumps(result.summary()))
    return 1 if result.outcome is Outcome.REFUSED else 0
