"""Run the stages of the meter data flow, the jobs around them, or any report."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.times import CADENCE_SECONDS
from meterline.plans import loading, maintenance, replay, settlement, stages
from meterline.plans.ledger import EnergyLedger
from meterline.plans.publishing import PublicationStore
from meterline.plans.recheck import RuleCheckedStore
from meterline.plans.refresh import CheckedStore, read_refreshed
from meterline.plans.retention import TieredStore
from meterline.queries.catalog import QUERIES
from meterline.session import build_session
from meterline.sources import csv_export
from meterline.sources.raw import RawTable
from meterline.sources.table import Table, read_stored
from meterline.sources.topic import read_kafka_stream, read_file_stream
from meterline.streaming import monitors, readings
from meterline.streaming.cleaning import StreamCleaner
from meterline.streaming.ingest import start_archive, start_ingest

# The streaming jobs that need nothing but the topic and keep a single table.
STREAMING_JOBS = {
    "distinct-readings": readings.start_distinct_readings,
    "latest-reading": readings.start_latest_reading,
    "minute-totals": readings.start_minute_totals,
    "net-export": readings.start_net_export,
    "online-sessions": monitors.start_online_sessions,
    "silence-alerts": monitors.start_silence_alerts,
    "topic-throughput": monitors.start_topic_throughput,
}

# The jobs whose tables hold each load's changes, and the functions that read them with the changes combined.
READERS = {
    "minute-totals": readings.read_minute_totals,
    "net-export": readings.read_net_export,
    "online-sessions": monitors.read_online_sessions,
    "silence-alerts": monitors.read_silence_alerts,
    "topic-throughput": monitors.read_topic_throughput,
    "stream-failures": monitors.read_failure_alerts,
    "refresh": read_refreshed,
    "upsert": lambda spark, path: maintenance.ReadingStore(spark, path).read(),
    "recheck": lambda spark, path: RuleCheckedStore(spark, path).checked(),
    "restate": lambda spark, path: EnergyLedger(spark, path).balances(),
}

LOADERS = {"json": loading.load_json_folder, "csv": loading.load_csv_folder}


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """All four stages, from the topic to checked readings."""
    stages.run_all_stages(
        _read_source_records(spark, args),
        args.base,
        _read_optional_table(spark, args.rules),
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 1: append the topic to the raw table."""
    start_ingest(
        _read_source_records(spark, args),
        args.raw,
        args.checkpoint,
        args.log,
        every=args.every,
    ).awaitTermination()


def process(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 2: parse all raw records into the flat table."""
    stages.run_processing(
        spark, args.raw, args.flat, args.log, quoted_numbers=args.quoted_numbers
    )


def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 3: fill gaps and impute missing values."""
    stages.run_cleaning(spark, args.flat, args.cleaned, args.cadence)


def check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage 4: label every reading with the outcome of its checks."""
    stages.run_checking(
        spark, args.readings, args.checked, _read_optional_table(spark, args.rules)
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the topic to an archive, byte for byte."""
    start_archive(
        _read_source_records(spark, args),
        args.archive,
        args.checkpoint,
        every=args.every,
    ).awaitTermination()


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the raw table's new batches into few files, with each record once."""
    maintenance.compact_raw_table(spark, args.raw)


def list_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of a table whose rows have been replaced, for a retention job to remove."""
    for folder in (
        *Table(spark, args.table).unused_folders(),
        *RawTable(spark, args.table).unused_folders(),
    ):
        print(folder)


def process_new(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add only the new raw records to a flat table."""
    maintenance.process_new_records(spark, args.raw, args.flat)


def refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a load of records into cleaned and checked tables that begin with a history of readings."""
    store = CheckedStore(spark, args.base, read_stored(spark, args.rules))
    store.load_history(read_stored(spark, args.history))
    store.apply(read_stored(spark, args.records))


def upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a load of records into a store with one value per series and time."""
    store = maintenance.ReadingStore(spark, args.store)
    store.load(read_stored(spark, args.history))
    store.merge(read_stored(spark, args.records))


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Close the holes in a stored copy of a history of readings from a table of uploads."""
    store = Table(spark, args.store)
    store.append(read_stored(spark, args.history), batch=0)
    maintenance.backfill(store, read_stored(spark, args.uploads))


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean and check flat readings, publish the sound hours of each series and hold back the others."""
    PublicationStore(spark, args.base).publish(
        read_stored(spark, args.readings), read_stored(spark, args.rules)
    )


def recheck(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a history of readings checked against the given rules, and list the verdicts that they change."""
    store = RuleCheckedStore(spark, args.base)
    rules = read_stored(spark, args.rules)
    store.check(read_stored(spark, args.history), rules)
    store.apply_rules(rules)


def restate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append to a ledger how a load of records changes the quarter-hour energy of a history of readings."""
    ledger = EnergyLedger(spark, args.base)
    ledger.open(read_stored(spark, args.history))
    ledger.apply(read_stored(spark, args.records))


def retire(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace the readings of a store that are older than a cutoff by quarter-hour summaries."""
    store = TieredStore(spark, args.store, args.summaries)
    if args.add:
        store.add(read_stored(spark, args.add), args.load)
    store.retire(args.cutoff)


def settle(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate and merge the topic, the store and uploaded read-outs into quarter-hour energy."""
    tables = (
        read_stored(spark, path)
        for path in (args.records, args.readings, args.uploads, args.rules)
    )
    settlement.settle_energy(*tables, args.base)


def replay_readings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write flat readings as a folder of records that the ingest can follow."""
    replay.replay(
        read_stored(spark, args.readings), args.output, partitions=args.partitions
    )


def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split raw records into complete readings and a quarantine."""
    loading.quarantine(read_stored(spark, args.raw), args.accepted, args.quarantine)


def store_by_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store flat readings with real timestamps, replacing only their own days."""
    loading.store_by_day(read_stored(spark, args.readings), args.table, args.load)


def load_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of JSON or CSV read-outs into a typed table."""
    LOADERS[args.format](spark, args.files, args.readings, args.rejected)


def export_csv(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write flat readings as CSV files."""
    csv_export.export_csv(read_stored(spark, args.readings), args.output)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep one of the live tables current."""
    STREAMING_JOBS[args.job](
        _read_source_records(spark, args), args.table, args.checkpoint, every=args.every
    ).awaitTermination()


def stream_check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check records as they arrive, into a table of passed and one of failed readings."""
    records = _read_source_records(spark, args)
    rules = read_stored(spark, args.rules)
    running = readings.start_checking(
        records, rules, args.passed, args.failed, args.checkpoint, every=args.every
    )
    running.awaitTermination()


def stream_failures(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep alerts for the meters whose records often fail their checks."""
    records = _read_source_records(spark, args)
    rules = read_stored(spark, args.rules)
    monitors.start_failure_alerts(
        records, rules, args.table, args.checkpoint, every=args.every
    ).awaitTermination()


def stream_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fill gaps as records arrive."""
    cleaner = StreamCleaner(spark, args.base)
    cleaner.start(_read_source_records(spark, args), args.every).awaitTermination()
    cleaner.finish()


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the schema and the first rows of a stored table."""
    _preview(READERS.get(args.of, read_stored)(spark, args.table))


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a folder of the fleet's tables."""
    rows = QUERIES[args.name](spark, args.data)
    if args.output:
        rows.write.parquet(args.output)
    else:
        print(inspect.getdoc(QUERIES[args.name]))
        _preview(rows)


def _read_source_records(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.brokers:
        return read_kafka_stream(
            spark, args.brokers, args.topic, **dict(args.kafka_option)
        )
    return read_file_stream(spark, args.records, args.files_per_batch)


def _read_optional_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    return read_stored(spark, path) if path else None


def _preview(rows: DataFrame) -> None:
    rows.printSchema()
    rows.show(truncate=False)


def _build_source_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    origin = options.add_mutually_exclusive_group(required=True)
    origin.add_argument("--brokers", help="Kafka bootstrap servers")
    origin.add_argument(
        "--records",
        metavar="FOLDER",
        help="Parquet files of records, instead of a broker",
    )
    options.add_argument("--topic", default="meter-values")
    options.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
    )
    options.add_argument(
        "--files-per-batch",
        type=int,
        help="with --records; by default all new files are one batch",
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        action: Callable, folders: str, *shared: argparse.ArgumentParser, **options
    ) -> argparse.ArgumentParser:
        name = action.__name__.replace("_", "-")
        purpose = action.__doc__
        command = commands.add_parser(
            name, help=purpose, description=purpose, parents=shared, **options
        )
        for folder in folders.split():
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        command.set_defaults(action=action)
        return command

    topic = _build_source_parser()
    rules = argparse.ArgumentParser(add_help=False)
    rules.add_argument(
        "--rules",
        metavar="FOLDER",
        help="table of range rules; without it the built-in limits apply",
    )
    trigger = argparse.ArgumentParser(add_help=False)
    trigger.add_argument(
        "--every", help='keep running at this interval, such as "10 seconds"'
    )

    add(run, "base", topic, rules)
    add(ingest, "raw checkpoint log", topic, trigger)
    add(process, "raw flat log").add_argument(
        "--quoted-numbers", action="store_true", help='read "1.5" as a number'
    )
    add(clean, "flat cleaned").add_argument(
        "--cadence", type=int, default=CADENCE_SECONDS, help="seconds between readings"
    )
    add(check, "readings checked", rules)
    add(archive, "archive checkpoint", topic, trigger)
    add(compact, "raw")
    add(list_unused, "table")
    add(process_new, "raw flat")
    add(refresh, "base history records rules")
    add(upsert, "store history records")
    add(backfill, "store history uploads")
    add(quarantine, "raw accepted quarantine")
    add(store_by_day, "readings table").add_argument(
        "--load", help="name under which rows without a time are filed"
    )
    add(publish, "readings rules base")
    add(recheck, "base history rules")
    add(restate, "base history records")
    add(settle, "records readings uploads rules base")
    add(replay_readings, "readings output").add_argument(
        "--partitions", type=int, default=replay.NUM_PARTITIONS
    )
    retiring = add(retire, "store summaries")
    retiring.add_argument("--cutoff", type=int, required=True, help="in epoch seconds")
    retiring.add_argument(
        "--add", metavar="FOLDER", help="flat readings to add to the store first"
    )
    retiring.add_argument(
        "--load",
        type=int,
        help="their number, so that a repeated run does not add them twice",
    )
    add(load_files, "files readings rejected").add_argument("format", choices=LOADERS)
    add(export_csv, "readings output")
    add(stream, "table checkpoint", topic, trigger).add_argument(
        "job", choices=STREAMING_JOBS
    )
    add(stream_check, "rules passed failed checkpoint", topic, trigger)
    add(stream_failures, "rules table checkpoint", topic, trigger)
    add(stream_clean, "base", topic, trigger)
    add(show, "table").add_argument(
        "--of", choices=READERS, help="the job that keeps it, to combine its changes"
    )

    names = "\n".join(
        f"  {name:28}{inspect.getdoc(function).splitlines()[0]}"
        for name, function in QUERIES.items()
    )
    named = add(
        query,
        "data",
        epilog=f"queries:\n{names}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    named.add_argument("name", choices=QUERIES, metavar="NAME")
    named.add_argument(
        "--output",
        metavar="FOLDER",
        help="new Parquet folder for the result; without it, a preview",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.action(SparkSession.getActiveSession() or build_session(), args)
