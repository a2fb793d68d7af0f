"""CLI with one subcommand per job. A job's scalar parameters and the detector settings are exposed as options."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import SparkSession

from thermowatch.catalog import TABLE_JOBS
from thermowatch.functions.clock import HOUR
from thermowatch.plans.ingest.archive import alert_on_archive
from thermowatch.plans.traces.folder import (
    load_trace_folder,
    replay_folder_by_manifest,
    replay_trace_folder,
    report_trace_folder,
)
from thermowatch.session import get_session
from thermowatch.settings import Settings
from thermowatch.sources.stored import write_table
from thermowatch.sources.tables import read_table
from thermowatch.streaming import (
    alerts,
    backfill,
    causes,
    compaction,
    episodes,
    feed,
    silence,
    tables,
)
from thermowatch.streaming.job import END_OF_TIME, KAFKA, TEXT, Endpoint, StreamJob

FOLDER_JOBS = {
    "load_traces": load_trace_folder,
    "replay_traces": replay_trace_folder,
    "replay_opening_report": report_trace_folder,
    "replay_manifest_folder": replay_folder_by_manifest,
    "archive_alerts": alert_on_archive,
}

STREAM_JOBS = {
    "live_alerts": alerts.run_live_alerts,
    "live_profiled_alerts": alerts.run_profiled_alerts,
    "live_quiet_topic": alerts.run_quiet_topic,
    "live_alert_causes": causes.run_alert_causes,
    "live_late_readings": alerts.run_late_readings,
    "live_episodes": episodes.run_live_episodes,
    "live_status_changes": episodes.run_status_changes,
    "stream_feed_health": feed.run_feed_health,
    "stream_ingest_once": feed.run_ingest_once,
    "stream_silent_senders": silence.run_silent_senders,
    "stream_revised_verdicts": tables.run_revised_verdicts,
    "stream_latest_readings": tables.run_latest_readings,
    "stream_ambient_gap": tables.run_ambient_gap,
}

# These jobs operate on the output folder of a streaming job.
MAINTENANCE_JOBS = {
    "backfill_late_readings": backfill.backfill_verdicts,
    "compact_alert_log": compaction.compact_alerts,
}

# Maps streaming job parameters to the static tables passed to them.
_STATIC_TABLES = {
    "profiles": "device_profiles",
    "devices": "devices",
    "history": "readings",
    "notes": "incident_notes",
}
# Maps folder job parameters that take a Parquet lookup table to a description of its contents.
_LOOKUP_TABLES = {
    "manifest": "the device_id of each trace_id",
    "profiles": "the settings of each device_id",
    "setpoints": "a setpoint for single values of trace_id",
}
_ADDRESS_HELP = "a Parquet FOLDER, text:FOLDER or kafka://SERVERS/TOPIC"
_PATH_PARAMETERS = ("data_dir", "folder", "output")
_OPTION_TYPES = {int: int, float: float, str: str, int | None: int, bool: bool}


def _get_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    return dict(inspect.signature(job).parameters)


def _get_options(job: Callable) -> list[inspect.Parameter]:
    return [
        p
        for p in _get_parameters(job).values()
        if p.name not in _PATH_PARAMETERS and p.annotation in _OPTION_TYPES
    ]


def _build_kwargs(job: Callable, args: argparse.Namespace) -> dict:
    kwargs = {option.name: getattr(args, option.name) for option in _get_options(job)}
    if "settings" in _get_parameters(job):
        kwargs["settings"] = Settings(
            **{field.name: getattr(args, field.name) for field in fields(Settings)}
        )
    return kwargs


def _run_table_job(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> None:
    if "output" in _get_parameters(job):
        job(spark, args.tables, output=args.output, **_build_kwargs(job, args))
    else:
        write_table(
            job(spark, args.tables, **_build_kwargs(job, args)), args.output, args.name
        )


def _run_folder_job(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> None:
    lookup_dfs = {
        name: spark.read.parquet(path)
        for name in _LOOKUP_TABLES
        if (path := getattr(args, name, None))
    }
    job(spark, args.folder, args.output, **lookup_dfs, **_build_kwargs(job, args))


def parse_endpoint(
    address: str, topic_option: str, options: Sequence[str] = ()
) -> Endpoint:
    """Parse an address and any extra NAME=VALUE options into an `Endpoint`."""
    extra_options = dict(option.split("=", 1) for option in options)
    if address.startswith(f"{KAFKA}://"):
        servers, _, topic = address.removeprefix(f"{KAFKA}://").partition("/")
        return Endpoint(
            KAFKA,
            {"kafka.bootstrap.servers": servers, topic_option: topic, **extra_options},
        )
    if address.startswith(f"{TEXT}:"):
        return Endpoint(
            TEXT, {"path": address.removeprefix(f"{TEXT}:"), **extra_options}
        )
    return Endpoint.folder(address, **extra_options)


def _run_stream_job(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> None:
    source = parse_endpoint(args.source, "subscribe", args.source_option)
    sink = parse_endpoint(args.sink, "topic", args.sink_option) if args.sink else None
    timing_args = (
        args.every,
        args.disorder_seconds,
        args.source_time,
        args.idle_seconds,
        args.subscriber_seconds,
    )
    stream_job = StreamJob(
        spark, source, args.output, args.checkpoint, sink, *timing_args
    )
    static_params = _STATIC_TABLES.keys() & _get_parameters(job).keys()
    static_dfs = {
        name: read_table(spark, args.tables, _STATIC_TABLES[name])
        for name in static_params
    }
    job(stream_job, **static_dfs, **_build_kwargs(job, args))


def _run_maintenance_job(
    spark: SparkSession, job: Callable, args: argparse.Namespace
) -> None:
    sink_kwargs = (
        {"sink": parse_endpoint(args.sink, "topic", args.sink_option)}
        if getattr(args, "sink", None)
        else {}
    )
    job(spark, args.output, **sink_kwargs, **_build_kwargs(job, args))


def _add_sink_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--sink",
        help=f"where to publish: {_ADDRESS_HELP}; by default a table in the output folder",
    )
    parser.add_argument(
        "--sink-option", action="append", default=[], metavar="NAME=VALUE"
    )


def _add_stream_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--source", required=True, help=_ADDRESS_HELP)
    parser.add_argument(
        "--source-option", action="append", default=[], metavar="NAME=VALUE"
    )
    _add_sink_arguments(parser)
    parser.add_argument(
        "--checkpoint",
        required=True,
        help="the folder from which a stopped job resumes",
    )
    parser.add_argument(
        "--every",
        type=float,
        metavar="SECONDS",
        help="keep running; by default stop when caught up",
    )
    parser.add_argument(
        "--disorder-seconds",
        type=int,
        default=0,
        help="how far the source may be out of order",
    )
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--source-time",
        type=int,
        help="the epoch second before which every message has arrived",
    )
    group.add_argument(
        "--finish",
        action="store_const",
        const=END_OF_TIME,
        dest="source_time",
        help="none will follow",
    )
    group.add_argument(
        "--idle-seconds",
        type=float,
        help="with --every, let a quiet source's time trail ours by this",
    )
    parser.add_argument(
        "--subscriber-seconds",
        type=float,
        default=HOUR,
        help="wait so long to merge a finished day",
    )
    if _STATIC_TABLES.keys() & _get_parameters(job).keys():
        parser.add_argument(
            "--tables", required=True, help="the folder of the tables that stand still"
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        prog="thermowatch", description="Temperature analytics for incubator fleets."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="JOB")

    def add_job(name: str, job: Callable, runner: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job, run=runner)
        subparser.add_argument(
            "--output",
            required=True,
            help="the folder in which the job keeps its tables",
        )
        option_specs = [
            (option.name, _OPTION_TYPES[option.annotation], option.default)
            for option in _get_options(job)
        ]
        if "settings" in _get_parameters(job):
            option_specs += [
                (field.name, field.type, field.default) for field in fields(Settings)
            ]
        for option_name, option_type, default in option_specs:
            flag = f"--{option_name.replace('_', '-')}"
            if option_type is bool:
                subparser.add_argument(
                    flag, action=argparse.BooleanOptionalAction, default=default
                )
            elif default is inspect.Parameter.empty:
                subparser.add_argument(flag, type=option_type, required=True)
            else:
                subparser.add_argument(
                    flag, type=option_type, default=default, help=f"default: {default}"
                )
        return subparser

    for name, job in STREAM_JOBS.items():
        _add_stream_arguments(add_job(name, job, _run_stream_job), job)
    for name, job in MAINTENANCE_JOBS.items():
        subparser = add_job(name, job, _run_maintenance_job)
        if "sink" in _get_parameters(job):
            _add_sink_arguments(subparser)
    for name, job in FOLDER_JOBS.items():
        subparser = add_job(name, job, _run_folder_job)
        subparser.add_argument(
            "--folder", required=True, help="the folder of input files"
        )
        for lookup in (
            parameter
            for parameter in _get_parameters(job).values()
            if parameter.name in _LOOKUP_TABLES
        ):
            help_text = f"a Parquet table with {_LOOKUP_TABLES[lookup.name]}"
            subparser.add_argument(
                f"--{lookup.name}",
                required=lookup.default is lookup.empty,
                help=help_text,
            )
    for name, job in TABLE_JOBS.items():
        add_job(name, job, _run_table_job).add_argument(
            "--tables", required=True, help="the folder of input tables"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("thermowatch").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or get_session(), args.job, args)
