"""Command-line interface. Run with `python -m musterline COMMAND` or through `spark-submit`."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from musterline.functions.times import HOUR
from musterline.jobs.cache import FatalLookupError
from musterline.jobs.state import initialize_state
from musterline.jobs.tracker import publish_gauges, rebuild
from musterline.operators.events import Subscription
from musterline.operators.refresh import CACHE_TTL
from musterline.plans.catalog import QUERIES
from musterline.session import build_session
from musterline.sources.schemas import STATE_TABLES
from musterline.sources.store import Store
from musterline.sources.tables import FORMATS, FolderSource
from musterline.sources.text import Publisher
from musterline.streaming.fetcher import FetcherConfig, compute_request_yields
from musterline.streaming.tracker import start_tracker

_PATH_OPTION_HELP = {
    "frames": "where the feed's frames land",
    "responses": "where the directory's responses land",
    "state": "the folder of the store",
    "output": "the folder for the gauge text",
    "data": "a folder that holds the input tables as NAME.parquet",
}
_TRACKER_PATH_OPTIONS = ("frames", "responses", "state", "output")


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(options)
    except (FatalLookupError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"musterline: {error}\n")


def _cmd_setup(options: Namespace) -> None:
    """Create the state tables, empty or from a folder of saved tables."""
    spark, saved_tables = build_session(), {}
    if options.saved:
        source = FolderSource(spark, options.saved, options.format)
        saved_tables = source.read_all(*filter(source.holds, STATE_TABLES))
        if not saved_tables:
            raise FileNotFoundError(f"no state tables in {options.saved}")
    initialize_state(Store(spark, options.state), saved_tables)


def _cmd_track(options: Namespace) -> None:
    """Follow the raw feed, keep the state current and publish the gauges."""
    if (options.calls or options.strict) and not options.ask_fetcher:
        raise ValueError("--calls and --strict need --ask-fetcher")
    fetcher_config = FetcherConfig(calls=options.calls, strict=options.strict)
    start_tracker(
        build_session(),
        **_get_tracker_kwargs(options),
        subscription=Subscription(
            options.characters, options.worlds, options.event_names
        ),
        fetcher=fetcher_config if options.ask_fetcher else None,
        forget_presence=options.forget_presence,
        files_per_batch=options.files_per_batch,
        every=options.every,
    ).awaitTermination()


def _cmd_rebuild(options: Namespace) -> None:
    """Rebuild the state from the raw archives and publish the gauges."""
    rebuild(build_session(), **_get_tracker_kwargs(options))


def _cmd_scrape(options: Namespace) -> None:
    """Publish the gauges of the current state and print their folder."""
    spark = build_session()
    store = Store(spark, options.state)
    publisher = Publisher(spark, options.output)
    if not store.version:
        raise FileNotFoundError(f"no state at {options.state}")
    publish_gauges(store, publisher)
    print(publisher.latest())


def _cmd_query(options: Namespace) -> None:
    """Run a ready-made query, and save its result or show the first rows."""
    query = QUERIES[options.name]
    kwargs = {
        name: value for name in ("state", "output") if (value := getattr(options, name))
    }
    if unsupported := kwargs.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{options.name} takes no --{min(unsupported)}")
    _save_or_show(query(build_session(), options.data, **kwargs), options)


def _cmd_table(options: Namespace) -> None:
    """Save or show one table of the state, such as a quarantine or the lookup requests."""
    store = Store(build_session(), options.state)
    tables = store.tables()
    if options.name not in tables:
        raise ValueError(f"no table {options.name}; the state holds {sorted(tables)}")
    _save_or_show(store.read(tables[options.name]), options)


def _cmd_yields(options: Namespace) -> None:
    """Save or show what became of each request to the fetcher, and how many ids it found."""
    _save_or_show(
        compute_request_yields(Store(build_session(), options.state)), options
    )


def _cmd_superseded(options: Namespace) -> None:
    """Print the folders of the state that its current version no longer uses."""
    for folder in Store(build_session(), options.state).superseded():
        print(folder)


def _cmd_list(options: Namespace) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _save_or_show(result: DataFrame, options: Namespace) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _get_tracker_kwargs(options: Namespace) -> dict:
    paths = {name: getattr(options, name) for name in _TRACKER_PATH_OPTIONS}
    return paths | {"fmt": options.format, "ttl": timedelta(hours=options.ttl_hours)}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="musterline", description="Presence analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], None], *path_options: str
    ) -> ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(run=handler)
        for option in path_options:
            sub.add_argument(
                f"--{option}", required=True, help=_PATH_OPTION_HELP[option]
            )
        return sub

    setup = add_command("setup", _cmd_setup, "state")
    setup.add_argument(
        "--from", dest="saved", help="a folder with tables to load, as NAME.FORMAT"
    )

    stream = add_command("track", _cmd_track, *_TRACKER_PATH_OPTIONS)
    stream.add_argument(
        "--every", help='keep running at this interval, such as "30 seconds"'
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most frame files per micro-batch"
    )
    stream.add_argument(
        "--ask-fetcher", action="store_true", help="write requests for due ids"
    )
    stream.add_argument(
        "--calls", help="where the fetcher lands its calls, with their errors"
    )
    stream.add_argument("--strict", action="store_true", help="stop at a fatal call")
    stream.add_argument(
        "--forget-presence", action="store_true", help="resume with nobody online"
    )
    for name in ("characters", "worlds", "event-names"):
        stream.add_argument(
            f"--{name}", nargs="+", default=(), help="follow only these"
        )

    batch = add_command("rebuild", _cmd_rebuild, *_TRACKER_PATH_OPTIONS)
    for sub in (stream, batch):
        sub.add_argument(
            "--ttl-hours", type=float, default=CACHE_TTL / HOUR, help="cache lifetime"
        )
    for sub in (setup, stream, batch):
        sub.add_argument(
            "--format", choices=FORMATS, default="parquet", help="of the input files"
        )

    add_command("scrape", _cmd_scrape, "state", "output")

    query = add_command("query", _cmd_query, "data")
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="as shown by the list command"
    )
    for name in ("state", "output"):
        query.add_argument(
            f"--{name}", help=f"{_PATH_OPTION_HELP[name]}, for queries that write one"
        )

    table = add_command("table", _cmd_table, "state")
    table.add_argument("name", metavar="NAME", help="the table's name")
    for sub in (query, table, add_command("yields", _cmd_yields, "state")):
        sub.add_argument("--save", help="a new folder for the result, as Parquet")

    add_command("superseded", _cmd_superseded, "state")
    add_command("list", _cmd_list)
    return parser
