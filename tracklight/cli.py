"""The command line: one command per job, and any ready-made query by name.

Wherever a command takes a table or a sink, it takes a Parquet path or ``jdbc:<table>``, a table of the database
in the ``spark.tracklight.jdbc.*`` settings. A topic is a folder or ``kafka://<brokers>/<name>``.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tracklight.jobs.backlog import BacklogReplay, repair_proximity
from tracklight.jobs.database import publish_tables
from tracklight.jobs.dimensions import load_zones
from tracklight.jobs.facts import (
    backfill_history,
    load_scored_facts,
    rescore_zones,
    upgrade_schema,
)
from tracklight.jobs.schedule import (
    GTFS_MANIFEST,
    load_schedule_folders,
    load_single_schedule,
)
from tracklight.operators.messages import union_feeds
from tracklight.plans.catalog import all_queries
from tracklight.rules import DEFAULT_RULES, ScoringRules
from tracklight.session import RECOMMENDED_SETTINGS
from tracklight.sources.addresses import open_mirror, open_sink, open_table, open_topic
from tracklight.sources.database import Database
from tracklight.sources.fact_table import FactTable
from tracklight.sources.sinks import DatabaseSink, ValidatingSink, Sink
from tracklight.streaming.ingest import SNAPSHOT_SCHEMA, FeedPublisher, StagingStream
from tracklight.streaming.job import DEFAULT_TRIGGER, AVAILABLE_NOW_TRIGGER
from tracklight.streaming.tracker import LiveTrackerStream

log = logging.getLogger(__name__)

# How often a waiting backlog is offered to the sink while no messages come in.
_IDLE_REPLAY_SECONDS = 10

_ARGUMENTS = {
    "archive": "table of polled feed snapshots",
    "backlog": "table of JSON backlog records",
    "data": "folder of input tables, each named <table>.parquet",
    "destination": "folder for the output tables",
    "facts": "folder of a fact table that score, backfill, upgrade or track wrote",
    "folder": "folder for the job's checkpoint and state; a restart resumes from it",
    "sink": "where rows are delivered: a folder, jdbc:<table>, or facts:<folder> for a fact table",
    "source": "folder to read",
    "staging": "table of staging rows with seq and arrived_at",
    "stops": "table with stop_id, stop_lat and stop_lon",
    "topic": "a folder or kafka://<brokers>/<name>",
    "zones": "table with zone_id, zone_name, multiplier and wkt",
}


def load_schedule(spark: SparkSession, args: Namespace) -> None:
    """Load <source>/<publisher>/<release number>/*.txt into the dimension tables."""
    manifest = dict(args.manifest) or GTFS_MANIFEST
    report = load_schedule_folders(
        spark, args.source, args.destination, manifest, dict(args.schema)
    )
    report.groupBy("table_name", "status").count().orderBy("table_name", "status").show(
        3 * len(manifest)
    )
    if args.publish:
        publish_tables(
            spark, args.destination, manifest.values(), Database.from_settings(spark)
        )


def load_gtfs(spark: SparkSession, args: Namespace) -> None:
    """Load one publisher's folder of CSV files, of any size, into the dimension tables."""
    manifest = dict(args.manifest) or GTFS_MANIFEST
    loaded = load_single_schedule(
        spark, args.source, args.destination, manifest, dict(args.schema)
    )
    if args.publish:
        publish_tables(spark, args.destination, loaded, Database.from_settings(spark))


def import_zones(spark: SparkSession, args: Namespace) -> None:
    """Add the distinct, readable zones to the zone table and quarantine the others."""
    load_zones(open_table(spark, args.zones), args.destination)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Decode feed snapshots as they land in some folders, and publish one message per vehicle."""
    feeds = [
        spark.readStream.schema(SNAPSHOT_SCHEMA).parquet(source)
        for source in args.source
    ]
    job = FeedPublisher(spark, args.folder, open_topic(args.topic))
    job.start(union_feeds(*feeds), args.trigger).awaitTermination()
    log.info("published %d messages", job.published)


def stage(spark: SparkSession, args: Namespace) -> None:
    """Consume the topic, fill in missing coordinates and deliver staging rows, through outages of the sink."""
    with _open_staging_sink(spark, args) as sink:
        _consume(
            StagingStream(spark, args.folder, open_table(spark, args.stops), sink), args
        )


def track(spark: SparkSession, args: Namespace) -> None:
    """Run the whole live application: consume, locate, validate, score, deliver and serve the tracker."""
    stops = open_table(spark, args.stops)
    zones = open_table(spark, args.zones)
    sink = open_sink(spark, args.sink)
    mirror = args.tracker and open_mirror(spark, args.tracker)
    _consume(
        LiveTrackerStream(
            spark,
            args.folder,
            stops,
            zones,
            sink,
            _build_scoring_rules(args),
            mirror,
            args.expire_sink,
        ),
        args,
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Score a table of staging rows and add the new ones to the fact table."""
    load_scored_facts(
        open_table(spark, args.staging),
        open_table(spark, args.zones),
        args.destination,
        _build_scoring_rules(args),
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the scored history from archived feed snapshots."""
    archive, stops, zones = (
        open_table(spark, address) for address in (args.archive, args.stops, args.zones)
    )
    backfill_history(
        archive, stops, zones, args.destination, _build_scoring_rules(args)
    )


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Bring the scores of stored facts in line with the present zones."""
    changed = rescore_zones(FactTable(spark, args.facts), open_table(spark, args.zones))
    log.info("rescored %d facts", changed.count())


def repair(spark: SparkSession, args: Namespace) -> None:
    """Add to the counts of stored facts the neighbours that sat in a backlog."""
    repaired = repair_proximity(
        FactTable(spark, args.facts),
        open_table(spark, args.backlog),
        _build_scoring_rules(args),
    )
    log.info("repaired %d facts", repaired.count())


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files of a fact table into few files per day."""
    print(
        "{} files before, {} after".format(
            *FactTable(spark, args.facts).compact(args.rows_per_file)
        )
    )


def upgrade(spark: SparkSession, args: Namespace) -> None:
    """Write facts stored under older layouts as one table in the current layout."""
    upgrade_schema(spark, args.source, args.destination)


def replay(spark: SparkSession, args: Namespace) -> None:
    """Deliver the pending records of a backlog: in one write, or oldest first in bounded writes."""
    with _open_staging_sink(spark, args) as sink:
        job = BacklogReplay(spark, args.folder, sink)
        records = open_table(spark, args.backlog)
        replayed = (
            job.in_bulk(records)
            if args.rows_per_write is None
            else job.in_order(records, args.rows_per_write)
        )
    print(f"replayed {replayed} records")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and show its first rows or write all of them."""
    result = all_queries()[args.name](spark, args.data)
    if args.output is None:
        result.show()
    else:
        result.write.parquet(args.output)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tracklight", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *required: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in required:
            options.add_argument(f"--{name}", required=True, help=_ARGUMENTS[name])
        return options

    for run in (load_schedule, load_gtfs):
        _add_schedule_options(command(run, "source", "destination"))
    command(import_zones, "zones", "destination")
    publishing = _add_trigger_options(command(publish, "topic", "folder"))
    publishing.add_argument(
        "--source",
        required=True,
        nargs="+",
        help="folders in which feed snapshots land",
    )
    staging = _add_trigger_options(command(stage, "topic", "stops", "sink", "folder"))
    tracking = _add_trigger_options(
        command(track, "topic", "stops", "zones", "sink", "folder")
    )
    for options in (staging, tracking):
        options.add_argument(
            "--batch-limit",
            type=int,
            help="most Kafka messages, or files, in one micro-batch",
        )
    _add_scoring_options(tracking)
    tracking.add_argument(
        "--tracker",
        help="a folder or jdbc:<table> to hold one row per train, for a map client",
    )
    tracking.add_argument(
        "--expire-sink",
        action="store_true",
        help="delete expired facts from a database sink",
    )
    _add_scoring_options(command(score, "staging", "zones", "destination"))
    _add_scoring_options(command(backfill, "archive", "stops", "zones", "destination"))
    command(rescore, "facts", "zones")
    _add_scoring_options(command(repair, "facts", "backlog"))
    command(compact, "facts").add_argument(
        "--rows-per-file", type=int, default=5_000_000, help="the target file size"
    )
    command(upgrade, "destination").add_argument(
        "--source", required=True, nargs="+", help="folders of old facts"
    )
    command(replay, "backlog", "sink", "folder").add_argument(
        "--rows-per-write", type=int, help="keep the queue order"
    )
    querying = command(query, "data")
    querying.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument("--output", help="new folder for the result, as Parquet")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tracklight").setLevel(logging.INFO)
    args.run(
        SparkSession.builder.appName("tracklight")
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate(),
        args,
    )


def _add_schedule_options(options: ArgumentParser) -> None:
    pairs = {"type": lambda pair: pair.split("=", 1), "action": "append", "default": []}
    options.add_argument(
        "--manifest",
        metavar="FILE=TABLE",
        help="in place of the six GTFS files",
        **pairs,
    )
    options.add_argument(
        "--schema", metavar="TABLE=DDL", help="in place of inferred types", **pairs
    )
    options.add_argument(
        "--publish", action="store_true", help="also replace the tables in the database"
    )


def _add_trigger_options(options: ArgumentParser) -> ArgumentParser:
    options.add_argument(
        "--trigger",
        default=DEFAULT_TRIGGER,
        help=f"an interval, or '{AVAILABLE_NOW_TRIGGER}' to run once",
    )
    return options


def _add_scoring_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--radius", type=float, default=DEFAULT_RULES.radius, help="in planar degrees"
    )
    options.add_argument(
        "--lookback",
        type=int,
        default=DEFAULT_RULES.lookback_seconds,
        help="in seconds",
    )
    options.add_argument(
        "--retention",
        type=int,
        default=DEFAULT_RULES.retention_seconds,
        help="in seconds",
    )


def _build_scoring_rules(args: Namespace) -> ScoringRules:
    return ScoringRules(args.radius, args.lookback, args.retention)


@contextmanager
def _open_staging_sink(spark: SparkSession, args: Namespace) -> Iterator[Sink]:
    """A database table gets only the staging rows that it can hold; the others are kept in the job's folder."""
    sink = open_sink(spark, args.sink)
    if not isinstance(sink, DatabaseSink):
        yield sink
        return
    screened = ValidatingSink(spark, sink, args.folder)
    yield screened
    log.info(
        "this job has stored %(stored)d rows and set %(set_aside)d aside",
        screened.counts(),
    )


def _consume(job: StagingStream | LiveTrackerStream, args: Namespace) -> None:
    reported: set[str] = set()

    def report_leftovers() -> None:
        for path in sorted({folder.path for folder in job.leftovers()} - reported):
            log.warning(
                "%s is no longer needed, but stays since an earlier run wrote it", path
            )
            reported.add(path)

    running = job.start(
        open_topic(args.topic, args.batch_limit).subscribe(job.spark), args.trigger
    )
    while not running.awaitTermination(_IDLE_REPLAY_SECONDS):
        job.retry_sinks()
        report_leftovers()
    job.retry_sinks()
    job.delivery.finish()
    report_leftovers()
    log.info("the stream has ended with %s", job.delivery.depth())
