"""Index a blockchain's message feed, build the exchange's marts, and run reports on them."""

import argparse
import inspect
import logging
import sys
import time
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dexloom.catalog import QUERIES
from dexloom.config import DAY, MARKET, Market
from dexloom.plans import catalog_views, ingest, lookups, maintenance, marts, views
from dexloom.session import build_session
from dexloom.sources import scratch, store
from dexloom.sources.queues import open_decode_queue, read_feed, stream_feed
from dexloom.sources.services import CallPolicy, HttpClient
from dexloom.sources.tables import Tables
from dexloom.sources.warehouse import Warehouse
from dexloom.streaming import feed_health, indexing, reserves, trading

Options = argparse.Namespace


def parse_epoch_seconds(text: str) -> int:
    """Parse a Unix timestamp, an ISO 8601 string (UTC by default) or `now` into epoch seconds."""
    if text == "now":
        return int(time.time())
    if text.isdigit():
        return int(text)
    parsed = datetime.fromisoformat(text)
    return int(parsed.replace(tzinfo=parsed.tzinfo or UTC).timestamp())


def _required_option(help_text: str, **kwargs) -> dict:
    return {"required": True, "help": help_text, **kwargs}


_OPTIONS = {
    "--warehouse": _required_option("root folder of the stored tables"),
    "--seed": {"help": "on first use: data folder with earlier tables to continue"},
    "--lookups": {"help": "on first use: data folder where the services' answers land"},
    "--repeats-keep-time": {
        "action": "store_true",
        "help": "a repeated message has the same time, so look for it on its own day only",
    },
    "--data": _required_option(
        "a warehouse, or a folder with one <table>.parquet per table"
    ),
    "--table": _required_option(
        "folder of a table that is updated by key, such as dex_pair"
    ),
    "--feed": _required_option(
        "a queue folder or <name>.parquet; for streams also kafka://servers/topic"
    ),
    "--target": _required_option("a queue folder or kafka://servers/topic"),
    "--queue": _required_option("the decode queue: a folder or kafka://servers/topic"),
    "--checkpoint": _required_option("folder from which the stream resumes"),
    "--interval": {"help": 'keep running, with a batch every so often, say "1 minute"'},
    "--start": {
        "type": parse_epoch_seconds,
        "help": "leave out older messages; default: the first run",
    },
    "--per-batch": {
        "type": int,
        "help": "most files, or records of a topic, in one batch",
    },
    "--build-time": {
        "type": parse_epoch_seconds,
        "help": "default: the last scheduled build",
    },
    "--first": _required_option("first build time", type=parse_epoch_seconds),
    "--last": _required_option("last build time", type=parse_epoch_seconds),
    "--since": {
        "type": parse_epoch_seconds,
        "help": "start of the period, for queries that have one",
    },
    "--until": {
        "type": parse_epoch_seconds,
        "help": "its end, and the build time of a single build",
    },
    "--native-token": {
        "default": MARKET.native_token,
        "help": "address of the unit of account",
    },
    "--only": {"nargs": "+", "type": ingest.Target, "choices": list(ingest.Target)},
    "--database": _required_option("the catalog's database that holds the views"),
    "--archive": _required_option("root folder of the archive"),
    "--day": {"help": "only this yyyy-MM-dd day, or `unknown`"},
    "--state": _required_option("folder of the stream's own tables and checkpoint"),
    "--output": {
        "help": "new folder for the result as Parquet; default: print its first rows"
    },
    "--payload-url": _required_option(
        "URL of a decoded message, with {key} for its id"
    ),
    "--token-url": _required_option("GraphQL endpoint for token metadata"),
    "--pool-url": _required_option(
        "URL of a pool's tokens, with {key} for its address"
    ),
    "--tasks": {
        "type": int,
        "default": CallPolicy.tasks,
        "help": "tasks that call at once",
    },
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "see `dexloom list`",
    },
    "statement": {"help": "Spark SQL over the tables and the six views"},
}
_STORE_OPTIONS = ("--warehouse", "--seed", "--lookups", "--repeats-keep-time")
_BUILD_OPTIONS = ("--build-time", "--native-token")
_RANGE_OPTIONS = ("--first", "--last", "--native-token")
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--per-batch")
_SERVICE_OPTIONS = ("--payload-url", "--token-url", "--pool-url", "--tasks")
_WATCH_OPTIONS = ("--data", "--state", "--interval", "--per-batch")

_PARSER = argparse.ArgumentParser(prog="dexloom", description=__doc__)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="command")
_COMMANDS.add_parser(
    "list", help="Name the queries that `query` can run."
).set_defaults(run=None)


def _command(name: str, *options: str) -> Callable:
    def register(handler: Callable[[SparkSession, Options], None]) -> Callable:
        parser = _COMMANDS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in options:
            parser.add_argument(option, **_OPTIONS[option])
        parser.set_defaults(run=handler)
        return handler

    return register


def _warehouse(spark: SparkSession, options: Options) -> Warehouse:
    source_dirs = (options.seed, options.lookups)
    return Warehouse.open(
        spark, options.warehouse, *source_dirs, options.repeats_keep_time
    )


def _get_market(options: Options) -> Market:
    return Market(native_token=options.native_token)


def _resolve_build(options: Options) -> tuple[int, Market]:
    market = _get_market(options)
    now = int(time.time())
    return options.build_time or now - now % market.build_seconds, market


def _resolve_build_range(options: Options) -> tuple[range, Market]:
    return _get_market(options).builds(options.first, options.last), _get_market(
        options
    )


def _read_feed_stream(spark: SparkSession, options: Options) -> DataFrame:
    return stream_feed(spark, options.feed, options.per_batch)


def _configure_services(options: Options) -> tuple[HttpClient, CallPolicy]:
    client = HttpClient(options.payload_url, options.token_url, options.pool_url)
    return client, CallPolicy(tasks=options.tasks)


def _write_or_show(df: DataFrame, options: Options) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


@_command("publish", "--feed", "--target", "--start", *_STREAM_OPTIONS)
def _publish(spark: SparkSession, options: Options) -> None:
    """Publish the landed feed to the message queue."""
    source = _read_feed_stream(spark, options)
    indexing.start_publisher(
        source, options.target, options.start, options.checkpoint, options.interval
    ).awaitTermination()


@_command("index", "--feed", "--queue", *_STORE_OPTIONS, *_STREAM_OPTIONS)
def _index(spark: SparkSession, options: Options) -> None:
    """Store the queue's messages, and route the emitted ones to the decode queue."""
    source = _read_feed_stream(spark, options)
    queue = open_decode_queue(spark, options.queue)
    indexing.start_indexer(
        source, _warehouse(spark, options), queue, options.checkpoint, options.interval
    ).awaitTermination()


@_command("route", "--feed", "--queue", *_STREAM_OPTIONS)
def _route(spark: SparkSession, options: Options) -> None:
    """Route emitted messages to a decode queue without storing them."""
    source = _read_feed_stream(spark, options)
    queue = open_decode_queue(spark, options.queue)
    indexing.start_router(
        source, queue, options.checkpoint, options.interval
    ).awaitTermination()


@_command("decode", "--queue", *_STORE_OPTIONS, *_STREAM_OPTIONS)
def _decode(spark: SparkSession, options: Options) -> None:
    """Decode queued messages into events, swaps, syncs, tokens and pairs."""
    deliveries = open_decode_queue(spark, options.queue, options.per_batch).stream()
    indexing.start_decoder(
        deliveries, _warehouse(spark, options), options.checkpoint, options.interval
    ).awaitTermination()


@_command("retry-pending", *_STORE_OPTIONS)
def _retry_pending(spark: SparkSession, options: Options) -> None:
    """Decode the messages whose payloads have landed since the decoder last ran."""
    indexing.retry_pending(_warehouse(spark, options))


@_command("ingest", "--feed", "--only", *_STORE_OPTIONS)
def _ingest(spark: SparkSession, options: Options) -> None:
    """Index and decode a landed feed as one batch."""
    targets = options.only or ingest.ALL_TARGETS
    ingest.ingest(_warehouse(spark, options), read_feed(spark, options.feed), targets)


@_command("fetch", "--feed", *_SERVICE_OPTIONS, *_STORE_OPTIONS)
def _fetch(spark: SparkSession, options: Options) -> None:
    """Fetch a landed feed's missing lookup data from the remote services."""
    records = read_feed(spark, options.feed)
    calls = lookups.fetch_missing(
        _warehouse(spark, options), records, *_configure_services(options)
    )
    calls.groupBy("service", "status").count().show()


@_command("fetch-pending", *_SERVICE_OPTIONS, *_STORE_OPTIONS)
def _fetch_pending(spark: SparkSession, options: Options) -> None:
    """Fetch the streaming decoder's pending lookups from the remote services."""
    calls = lookups.fetch_pending(
        _warehouse(spark, options), *_configure_services(options)
    )
    calls.groupBy("service", "status").count().show()


@_command("recover", *_SERVICE_OPTIONS, *_STORE_OPTIONS)
def _recover(spark: SparkSession, options: Options) -> None:
    """Fetch and store events for stored messages that the decoder missed."""
    recovered = lookups.recover_missed(
        _warehouse(spark, options), *_configure_services(options)
    )
    recovered.groupBy("outcome").count().show()


@_command("rating", *_BUILD_OPTIONS, *_STORE_OPTIONS)
def _rating(spark: SparkSession, options: Options) -> None:
    """Publish one build of the token rating."""
    marts.build_rating(_warehouse(spark, options), *_resolve_build(options))


@_command("tvl", *_BUILD_OPTIONS, *_STORE_OPTIONS)
def _tvl(spark: SparkSession, options: Options) -> None:
    """Publish one snapshot of total value locked (TVL)."""
    marts.build_value_locked(_warehouse(spark, options), *_resolve_build(options))


@_command("refresh", *_BUILD_OPTIONS, *_STORE_OPTIONS)
def _refresh(spark: SparkSession, options: Options) -> None:
    """Publish the rating and then the TVL snapshot."""
    marts.refresh(_warehouse(spark, options), *_resolve_build(options))


@_command("feed-to-rating", "--feed", *_BUILD_OPTIONS, *_STORE_OPTIONS)
def _feed_to_rating(spark: SparkSession, options: Options) -> None:
    """Ingest a landed feed's swaps and tokens, then publish the rating."""
    records = read_feed(spark, options.feed)
    marts.ingest_and_rate(_warehouse(spark, options), records, *_resolve_build(options))


@_command("feed-to-tvl", "--feed", *_BUILD_OPTIONS, *_STORE_OPTIONS)
def _feed_to_tvl(spark: SparkSession, options: Options) -> None:
    """Ingest an entire landed feed, then refresh both marts."""
    records = read_feed(spark, options.feed)
    marts.ingest_and_refresh(
        _warehouse(spark, options), records, *_resolve_build(options)
    )


@_command("backfill-rating", *_RANGE_OPTIONS, *_STORE_OPTIONS)
def _backfill_rating(spark: SparkSession, options: Options) -> None:
    """Backfill the rating for a range of build times."""
    marts.backfill_ratings(_warehouse(spark, options), *_resolve_build_range(options))


@_command("backfill-tvl", *_RANGE_OPTIONS, *_STORE_OPTIONS)
def _backfill_tvl(spark: SparkSession, options: Options) -> None:
    """Backfill TVL snapshots for a range of build times."""
    marts.backfill_value_locked(
        _warehouse(spark, options), *_resolve_build_range(options)
    )


@_command("publish-views", "--database", "--native-token", *_STORE_OPTIONS)
def _publish_views(spark: SparkSession, options: Options) -> None:
    """Persist the four views over stored tables in the catalog for use by other sessions."""
    catalog_views.publish_views(
        _warehouse(spark, options), options.database, _get_market(options)
    )


@_command("archive", "--data", "--archive", "--day", "--output")
def _archive(spark: SparkSession, options: Options) -> None:
    """Archive the fact tables, partitioned by event day."""
    tables = Tables(spark, options.data)
    _write_or_show(
        maintenance.archive_facts(tables, options.archive, options.day), options
    )


@_command("repair-pairs", *_STORE_OPTIONS, "--output")
def _repair_pairs(spark: SparkSession, options: Options) -> None:
    """Restore the latest sync for pools overwritten by a late-arriving sync."""
    _write_or_show(maintenance.repair_pairs(_warehouse(spark, options)), options)


@_command("token-history", *_STORE_OPTIONS)
def _token_history(spark: SparkSession, options: Options) -> None:
    """Merge the landed token lookup responses into the token metadata history."""
    warehouse = _warehouse(spark, options)
    maintenance.merge_token_versions(warehouse, warehouse.token_answers.read())


@_command("superseded", "--table")
def _list_superseded(spark: SparkSession, options: Options) -> None:
    """List the table directories superseded by a newer full snapshot."""
    for directory in store.superseded(spark, options.table):
        print(directory)


@_command("watch-rating", "--first", "--native-token", *_WATCH_OPTIONS)
def _watch_rating(spark: SparkSession, options: Options) -> None:
    """Publish ratings from a stream of swaps as each build time passes."""
    tables = Tables(spark, options.data)
    market = _get_market(options)
    builds = market.builds(options.first, sys.maxsize)
    publisher = trading.RatingPublisher(tables, options.state, builds, market)
    swaps = tables.stream("exchange_event", options.per_batch)
    publisher.start(swaps, options.interval).awaitTermination()


@_command("watch-volume", "--native-token", *_WATCH_OPTIONS)
def _watch_volume(spark: SparkSession, options: Options) -> None:
    """Track each token's volume over a sliding 24-hour window."""
    tracker = trading.SlidingVolume(spark, options.state, _get_market(options))
    swaps = Tables(spark, options.data).stream("exchange_event", options.per_batch)
    tracker.start(swaps, options.interval).awaitTermination()


@_command("watch-sessions", *_WATCH_OPTIONS)
def _watch_sessions(spark: SparkSession, options: Options) -> None:
    """Track each trader's sessions."""
    swaps = Tables(spark, options.data).stream("exchange_event", options.per_batch)
    trading.SessionTracker(spark, options.state).start(
        swaps, options.interval
    ).awaitTermination()


@_command("watch-pools", *_WATCH_OPTIONS)
def _watch_pools(spark: SparkSession, options: Options) -> None:
    """Track each pool's latest reserves."""
    tables = Tables(spark, options.data)
    tracker = reserves.PoolStateTracker(tables, options.state)
    syncs = tables.stream("sync_event", options.per_batch)
    tracker.start(syncs, options.interval).awaitTermination()


@_command("watch-drops", *_WATCH_OPTIONS)
def _watch_drops(spark: SparkSession, options: Options) -> None:
    """Record alerts for pools that lose more than half of their reserves."""
    tables = Tables(spark, options.data)
    monitor = reserves.ReserveDropMonitor(tables, options.state)
    syncs = tables.stream("sync_event", options.per_batch)
    monitor.start(syncs, options.interval).awaitTermination()


@_command("watch-lag", "--feed", "--state", "--interval", "--per-batch")
def _watch_lag(spark: SparkSession, options: Options) -> None:
    """Track metrics for feed lag, late records and duplicates."""
    monitor = feed_health.LagMonitor(spark, options.state)
    monitor.start(
        _read_feed_stream(spark, options), options.interval
    ).awaitTermination()


@_command("watch-payloads", "--feed", *_WATCH_OPTIONS)
def _watch_payloads(spark: SparkSession, options: Options) -> None:
    """Match routed messages with payloads, regardless of arrival order."""
    payloads = Tables(spark, options.data).stream("decoded_payloads", options.per_batch)
    matcher = feed_health.PayloadMatcher(spark, options.state)
    matcher.start(
        _read_feed_stream(spark, options), payloads, options.interval
    ).awaitTermination()


@_command("sql", "statement", "--data", *_BUILD_OPTIONS, "--output")
def _sql(spark: SparkSession, options: Options) -> None:
    """Run SQL over the exchange's tables, marts and views."""
    views.register_tables(spark, options.data)
    views.register_views(spark, options.data, *_resolve_build(options))
    _write_or_show(spark.sql(options.statement), options)


@_command("query", "name", "--data", "--since", "--until", "--native-token", "--output")
def _query(spark: SparkSession, options: Options) -> None:
    """Run a named query."""
    query = QUERIES[options.name]
    market = _get_market(options)
    kwargs = {"market": market}
    if options.since or options.until:
        end = options.until or parse_epoch_seconds("now")
        start = options.since or end - DAY
        kwargs |= {"build_time": end, "start": start, "end": end, "cutoff": end - DAY}
        kwargs["builds"] = market.builds(start + 1, end)
    accepted_params = kwargs.keys() & inspect.signature(query).parameters.keys()
    _write_or_show(
        query(spark, options.data, **{name: kwargs[name] for name in accepted_params}),
        options,
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _PARSER.parse_args(argv)
    if options.run is None:
        for name, query in sorted(QUERIES.items()):
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig()
    logging.getLogger("dexloom").setLevel(logging.INFO)
    spark = build_session()
    with scratch.scope(spark):
        options.run(spark, options)
