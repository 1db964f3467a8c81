"""The command line: manage feeds, load them, refresh the models and run ready-made jobs."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import SparkSession

from feedhouse.functions.clock import utc_now
from feedhouse.ingest.backfill import backfill
from feedhouse.ingest.export import export_snapshot
from feedhouse.ingest.loader import run_feeds
from feedhouse.ingest.loads import Outcome
from feedhouse.ingest.preview import preview_feeds
from feedhouse.ingest.registry import FeedRegistry, InvalidFeed
from feedhouse.models.refresh import model_row_counts, refresh_models, refresh_since
from feedhouse.operators.tracking import Mode
from feedhouse.plans.index import all_jobs
from feedhouse.session import session_builder
from feedhouse.sources.feeds import Feed, feed_named
from feedhouse.sources.folders import FolderStage
from feedhouse.storage.updates import RepeatedKey, compact
from feedhouse.storage.warehouse import Warehouse
from feedhouse.streaming.loading import POLL_INTERVAL, follow_all_feeds, retry_damaged

_SHOWN_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if it logged a failed load, else 0."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedhouse").setLevel(logging.INFO)
    try:
        outcomes = args.command(args) or []
    except (FileNotFoundError, InvalidFeed, RepeatedKey) as error:
        raise SystemExit(str(error)) from error
    for outcome in outcomes:
        print(outcome)
    return int(any(outcome.error for outcome in outcomes))


def _add_feeds(args: argparse.Namespace) -> None:
    """Add the feeds that a JSON file lists to the control tables."""
    registry = FeedRegistry(_warehouse(args))
    for definition in json.loads(args.file.read_text(encoding="utf-8")):
        print(f"{definition['name']} is feed {registry.add(**definition)}")


def _pause(args: argparse.Namespace) -> None:
    """Leave a feed out of the coming runs."""
    warehouse = _warehouse(args)
    FeedRegistry(warehouse).set_active(_feed(warehouse, args.feed).id, False)


def _resume(args: argparse.Namespace) -> None:
    """Take a paused feed back into the runs."""
    warehouse = _warehouse(args)
    FeedRegistry(warehouse).set_active(_feed(warehouse, args.feed).id, True)


def _files(args: argparse.Namespace) -> None:
    """List the files in the stages."""
    _stage(args).files().drop("uri").orderBy("stage_name", "file_path").show(
        args.rows, truncate=False
    )


def _ingest(args: argparse.Namespace) -> list[Outcome]:
    """Load all files of every active feed."""
    warehouse = _warehouse(args)
    with_history = {_feed(warehouse, name) for name in args.history}
    feeds = [
        feed.loaded_as(Mode.HISTORY) if feed in with_history else feed
        for feed in FeedRegistry(warehouse).scheduled_feeds()
    ]
    if not feeds:
        raise SystemExit(f"There are no active feeds in {warehouse.folder}.")
    if args.dry_run:
        preview_feeds(warehouse, _stage(args), feeds).show(len(feeds))
        return []
    return run_feeds(warehouse, _stage(args), args.at or utc_now(), feeds)


def _follow(args: argparse.Namespace) -> None:
    """Load each file once, as it arrives, until stopped."""
    every = None if args.once else POLL_INTERVAL
    follow_all_feeds(_warehouse(args), _stage(args), every).awaitTermination()


def _retry(args: argparse.Namespace) -> list[Outcome]:
    """Run again the loads of `follow` that failed on a damaged or missing file."""
    return retry_damaged(_warehouse(args), _stage(args))


def _backfill(args: argparse.Namespace) -> list[Outcome]:
    """Replay a feed's files with one load per day on which some arrived."""
    warehouse = _warehouse(args)
    feed = _feed(warehouse, args.feed)
    feed = feed.loaded_as(Mode.HISTORY) if args.history else feed
    if feed.problem:
        raise SystemExit(feed.problem.value)
    return backfill(warehouse, _stage(args), feed, reread=args.reread, until=utc_now())


def _models(args: argparse.Namespace) -> None:
    """Refresh the dimensions, the facts and the report view."""
    warehouse = _warehouse(args)
    if args.since:
        refresh_since(warehouse, args.since)
    else:
        refresh_models(warehouse)
    model_row_counts(warehouse).show(truncate=False)


def _show(args: argparse.Namespace) -> None:
    """Show rows of a table."""
    _warehouse(args).destination(args.table).read().show(args.rows)


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a table's many small files into few large ones."""
    compact(_warehouse(args).destination(args.table), args.order_by)


def _unused(args: argparse.Namespace) -> None:
    """List the folders that a table no longer needs, provided that no job is using it."""
    print(*_warehouse(args).destination(args.table).unused_folders(), sep="\n")


def _snapshot(args: argparse.Namespace) -> None:
    """Copy the control tables, raw tables and staged files into a snapshot for the jobs."""
    export_snapshot(_warehouse(args), _stage(args), args.folder)


def _jobs(_: argparse.Namespace) -> None:
    """List the ready-made jobs."""
    for name, job in all_jobs().items():
        print(f"{name:32}{job.__doc__.splitlines()[0]}")


def _run(args: argparse.Namespace) -> None:
    """Run a ready-made job on a snapshot."""
    result = all_jobs()[args.job](_session(), args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows)


def _session() -> SparkSession:
    return session_builder().getOrCreate()


def _warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(_session(), args.warehouse, args.env)


def _stage(args: argparse.Namespace) -> FolderStage:
    return FolderStage(
        _session(), dict(args.stage), multiline=not args.single_line_records
    )


def _feed(warehouse: Warehouse, name: str) -> Feed:
    feed = feed_named(FeedRegistry(warehouse).feeds(), name)
    if feed is None:
        raise SystemExit(f"There is no feed named {name}.")
    return feed


def _utc_time(text: str) -> datetime:
    time = datetime.fromisoformat(text)
    return time.astimezone(timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def _stage_folder(text: str) -> tuple[str, str]:
    name, _, folder = text.partition("=")
    if not name or not folder:
        raise argparse.ArgumentTypeError("expected NAME=URI")
    return name, folder


def _parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument(
        "--warehouse", required=True, metavar="URI", help="root folder of the tables"
    )
    warehouse.add_argument(
        "--env", default="dev", help="environment (default: %(default)s)"
    )

    table = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    table.add_argument("table", metavar="LAYER.TABLE")

    stages = argparse.ArgumentParser(add_help=False)
    stages.add_argument(
        "--stage",
        required=True,
        action="append",
        type=_stage_folder,
        metavar="NAME=URI",
    )
    stages.add_argument(
        "--single-line-records",
        action="store_true",
        help="no quoted field holds a line feed, so large quoted files may be split",
    )

    shown = argparse.ArgumentParser(add_help=False)
    shown.add_argument(
        "--rows",
        type=int,
        default=_SHOWN_ROWS,
        help="rows to show (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="feedhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = function.__name__.strip("_").replace("_", "-")
        summary = function.__doc__
        added = commands.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        added.set_defaults(command=function)
        return added

    command(_add_feeds, warehouse).add_argument("file", type=Path)
    for function in (_pause, _resume):
        command(function, warehouse).add_argument("feed")
    command(_files, stages, shown)

    ingest = command(_ingest, warehouse, stages)
    ingest.add_argument(
        "--at", type=_utc_time, help="the run's time; repeat it to resume"
    )
    ingest.add_argument(
        "--dry-run", action="store_true", help="only count what would change"
    )
    ingest.add_argument(
        "--history", action="append", default=[], metavar="FEED", help="load as type 2"
    )

    follow = command(_follow, warehouse, stages)
    follow.add_argument(
        "--once", action="store_true", help="stop when all closed intervals are loaded"
    )
    command(_retry, warehouse, stages)

    catch_up = command(_backfill, warehouse, stages)
    catch_up.add_argument("feed")
    catch_up.add_argument("--history", action="store_true", help="load as type 2")
    catch_up.add_argument(
        "--reread", action="store_true", help="let each load see earlier days too"
    )

    models = command(_models, warehouse)
    models.add_argument(
        "--since", type=_utc_time, help="take only what loads changed from then"
    )
    command(_show, table, shown)
    command(_compact, table).add_argument(
        "--order-by", nargs="+", default=[], metavar="COLUMN"
    )
    command(_unused, table)

    command(_snapshot, warehouse, stages).add_argument("folder")
    command(_jobs)
    run = command(_run, shown)
    run.add_argument("job", choices=all_jobs(), metavar="JOB")
    run.add_argument("snapshot")
    run.add_argument(
        "--output",
        metavar="URI",
        help="write the result as Parquet instead of showing it",
    )
    return parser
