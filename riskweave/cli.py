"""Run streaming jobs, reports and batch jobs by name."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskweave.catalog import BATCH_JOBS, REPORTS, STREAM_JOBS, Query
from riskweave.plans.decoding import register_risk_view, register_store_views
from riskweave.plans.delivery import reconcile_deliveries
from riskweave.session import build_session
from riskweave.sources.recording import Recording
from riskweave.sources.topics import KAFKA_SCHEME, KafkaTopic, open_topic
from riskweave.storage.files import OwnFolder
from riskweave.storage.table import Table
from riskweave.storage.workspace import scratch
from riskweave.streaming.feeds import CORE_FEEDS, SqlFeed
from riskweave.streaming.job import (
    DEFAULT_LATENESS,
    AppendJob,
    Inputs,
    StreamJob,
    run_concurrently,
)
from riskweave.streaming.recorder import create_recorders
from riskweave.streaming.sinks import Sink, open_sink

_ADDRESS_HELP = "kafka://host:port/topic or a folder"


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command line."""
    options = _build_parser().parse_args(arguments)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    pairs = {"type": _pair, "action": "append", "default": []}
    kafka, topics, job, running, recorded, query, shown = (
        argparse.ArgumentParser(add_help=False) for _ in range(7)
    )
    kafka.add_argument(
        "--kafka-option", metavar="NAME=VALUE", help="passed to the connector", **pairs
    )
    topics.add_argument("--risk", help=f"the risk topic: {_ADDRESS_HELP}")
    topics.add_argument("--store", help=f"the store's change topic: {_ADDRESS_HELP}")
    topics.add_argument(
        "--files-per-batch", type=int, help="the rate limit for topics in folders"
    )
    job.add_argument("--export", help="the Parquet table of exported customers")
    job.add_argument(
        "--folder", required=True, help="where each job keeps its progress and tables"
    )
    job.add_argument(
        "--sink",
        metavar="JOB=ADDRESS",
        help=f"console[:rows|:all], {_ADDRESS_HELP}",
        **pairs,
    )
    job.add_argument(
        "--lateness-hours", type=_hours, default=DEFAULT_LATENESS, help="default: 240"
    )
    job.add_argument(
        "--event-shares",
        type=int,
        help="a join's shares per account; by default more on more tasks",
    )
    job.add_argument(
        "--busy-account",
        action="append",
        default=[],
        help="an email to divide among all join tasks",
    )
    running.add_argument(
        "--interval-seconds", type=int, default=0, help="the least time between batches"
    )
    running.add_argument(
        "--until-drained", action="store_true", help="end when the input is used up"
    )
    recorded.add_argument(
        "--data-dir", required=True, help="the folder of recorded tables"
    )
    query.add_argument(
        "--set",
        metavar="NAME=VALUE",
        help="a parameter: an ISO date or time, hours, a number",
        **pairs,
    )
    shown.add_argument(
        "--save-to",
        help="write the result to this new Parquet folder, not to the console",
    )

    parser = argparse.ArgumentParser(prog="riskweave", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable[[argparse.Namespace], None], *shared: argparse.ArgumentParser
    ):
        added = commands.add_parser(
            command.__name__.lstrip("_"), help=command.__doc__, parents=shared
        )
        added.set_defaults(command=command)
        return added

    add(_list)
    stream = add(_stream, topics, kafka, job, running)
    stream.add_argument(
        "jobs",
        nargs="*",
        type=_job_kind,
        help="job names; by default the three core feeds",
    )
    stream.add_argument(
        "--finish",
        action="store_true",
        help="the input is over for good: deliver what is held back",
    )
    watch = add(_watch, topics, kafka, running)
    watch.add_argument("statement")
    watch.add_argument(
        "--output-mode", choices=["append", "update", "complete"], default="append"
    )
    add(_result, topics, kafka, job, shown).add_argument("job", type=_job_kind)
    add(_record, topics, kafka, recorded, running)
    add(_report, recorded, query, shown).add_argument(
        "name", choices=REPORTS, metavar="name"
    )
    add(_sql, recorded, shown).add_argument("statement")
    batch = add(_batch, recorded, query, shown)
    batch.add_argument("name", choices=BATCH_JOBS, metavar="name")
    batch.add_argument("--folder", required=True, help="where the job keeps its tables")
    add(_audit, recorded, kafka, shown).add_argument(
        "results", help=f"the result feed's sink: {_ADDRESS_HELP}"
    )
    add(_table, shown).add_argument("path")
    add(_superseded).add_argument("path")
    return parser


def _job_kind(name: str) -> type[StreamJob]:
    if name not in STREAM_JOBS:
        raise argparse.ArgumentTypeError(
            f"no job is named {name!r}; see 'riskweave list'"
        )
    return STREAM_JOBS[name]


def _pair(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} lacks an equals sign")
    return name, value


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_query_params(query: Query, options: argparse.Namespace) -> dict[str, Any]:
    """The values given with ``--set``, each read as the type of the parameter's default."""
    readers = {
        int: int,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        timedelta: _hours,
    }
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(query).parameters.items()
    }
    known = {
        name: readers[type(default)]
        for name, default in defaults.items()
        if type(default) in readers
    }
    if unknown := dict(options.set).keys() - known.keys():
        raise SystemExit(
            f"{options.name} has no parameter {min(unknown)!r}; it has: {', '.join(known) or 'none'}"
        )
    return {name: known[name](text) for name, text in options.set}


def _list(_options: argparse.Namespace) -> None:
    """Say what can be run."""
    for command, runnables in {
        "stream": STREAM_JOBS,
        "report": REPORTS,
        "batch": BATCH_JOBS,
    }.items():
        for name, runnable in runnables.items():
            print(f"{command} {name}: {inspect.getdoc(runnable).splitlines()[0]}")


def _stream(options: argparse.Namespace) -> None:
    """Run streaming jobs side by side until stopped."""
    kinds = options.jobs or list(CORE_FEEDS)
    with _spark_session(*(kind.name for kind in kinds)) as spark:
        jobs = _build_jobs(spark, kinds, options)
        if options.finish:
            for job in jobs:
                job.finish()
        else:
            _run_jobs(jobs, options)


def _watch(options: argparse.Namespace) -> None:
    """Print the result of a SQL statement over the live topics; the views are those of the sql command."""
    with _spark_session("watch") as spark:
        _run_jobs(
            [
                SqlFeed(
                    spark,
                    _build_inputs(options),
                    options.statement,
                    options.output_mode,
                )
            ],
            options,
        )


def _result(options: argparse.Namespace) -> None:
    """Show what a stopped streaming job has produced; give the options it ran with."""
    with _spark_session(options.job.name) as spark:
        (job,) = _build_jobs(spark, [options.job], options)
        _output_result(job.result(), options)


def _record(options: argparse.Namespace) -> None:
    """Copy both topics into a recording, for the reports and batch jobs to read."""
    with _spark_session("record") as spark:
        _run_jobs(
            create_recorders(
                _build_inputs(options), Recording(spark, options.data_dir)
            ),
            options,
        )


def _report(options: argparse.Namespace) -> None:
    """Compute a report from a recording."""
    report = REPORTS[options.name]
    parameters = _parse_query_params(report, options)
    with _spark_session(options.name) as spark:
        _output_result(report(spark, options.data_dir, **parameters), options)


def _sql(options: argparse.Namespace) -> None:
    """Query a recording through the views CustomerRisk, SortedSetChanges and CustomerRecords."""
    with _spark_session("sql") as spark:
        recording = Recording(spark, options.data_dir)
        register_risk_view(recording.risk)
        register_store_views(recording.store)
        _output_result(spark.sql(options.statement), options)


def _batch(options: argparse.Namespace) -> None:
    """Run a job that keeps tables, from a recording."""
    job = BATCH_JOBS[options.name]
    parameters = _parse_query_params(job, options)
    with _spark_session(options.name) as spark:
        _output_result(
            job(spark, options.data_dir, options.folder, **parameters), options
        )


def _audit(options: argparse.Namespace) -> None:
    """List the customers whose published results differ from what a recording calls for."""
    with _spark_session("audit") as spark:
        if options.results.startswith(KAFKA_SCHEME):
            messages = KafkaTopic.at(
                options.results, dict(options.kafka_option)
            ).backlog(spark)
            published = messages.withColumnsRenamed(
                {"msg_key": "key", "msg_value": "value"}
            )
        else:
            published = spark.read.parquet(options.results)
        recording = Recording(spark, options.data_dir)
        balance = reconcile_deliveries(published, recording.risk, recording.store)
        _output_result(balance.filter("missing > 0 OR surplus > 0"), options)


def _table(options: argparse.Namespace) -> None:
    """Show a table that a job keeps."""
    with _spark_session("table") as spark:
        versioned = Table.exists(spark, options.path)
        _output_result(
            (
                Table.open(spark, options.path).read()
                if versioned
                else spark.read.parquet(options.path)
            ),
            options,
        )


def _superseded(options: argparse.Namespace) -> None:
    """List the folders that are no longer part of a table or output and may be erased."""
    with _spark_session("superseded") as spark:
        for folder in Table(spark, options.path, StructType()).superseded_folders():
            print(folder)


@contextmanager
def _spark_session(*work: str) -> Iterator[SparkSession]:
    spark = build_session(" ".join(["riskweave", *work]))
    with scratch(spark):
        yield spark


def _build_inputs(options: argparse.Namespace, **more: Any) -> Inputs:
    risk, store = (
        address
        and open_topic(address, dict(options.kafka_option), options.files_per_batch)
        for address in (options.risk, options.store)
    )
    return Inputs(risk, store, **more)


def _build_jobs(
    spark: SparkSession, kinds: Sequence[type[StreamJob]], options: argparse.Namespace
) -> list[StreamJob]:
    def sink_of(name: str, address: str) -> Sink:
        transcript = OwnFolder(spark, f"{options.folder}/{name}", "transcript").path
        return open_sink(address, dict(options.kafka_option), transcript)

    sinks = {name: {"sink": sink_of(name, address)} for name, address in options.sink}
    if misplaced := sinks.keys() - {
        kind.name for kind in kinds if issubclass(kind, AppendJob)
    }:
        raise SystemExit(
            f"--sink names no chosen job that appends to a sink: {', '.join(sorted(misplaced))}"
        )
    shares = {
        "event_shares": options.event_shares,
        "busy_accounts": options.busy_account,
    }
    inputs = _build_inputs(
        options, export=options.export, lateness=options.lateness_hours, **shares
    )
    return [
        kind(spark, inputs, f"{options.folder}/{kind.name}", **sinks.get(kind.name, {}))
        for kind in kinds
    ]


def _run_jobs(jobs: Sequence[StreamJob], options: argparse.Namespace) -> None:
    run_concurrently(
        jobs, options.until_drained, timedelta(seconds=options.interval_seconds)
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.save_to:
        result.write.parquet(options.save_to)
    else:
        result.show(truncate=False)
