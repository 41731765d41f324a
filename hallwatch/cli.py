"""Temperature and humidity alerting for building sensors.

Run it as `python -m hallwatch COMMAND` or `spark-submit hallwatch/__main__.py COMMAND`. A topic is
`kafka://host:port/name`, a Parquet capture whose path ends in `.parquet`, or a directory of JSON Lines files.
"""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from inspect import getdoc

from pyspark.sql import DataFrame, SparkSession

from hallwatch.catalog import all_jobs
from hallwatch.functions.codec import decode_valid_alerts
from hallwatch.functions.times import SECONDS_PER_DAY
from hallwatch.operators.windows import (
    DEFAULT_WINDOW_CONFIG,
    WINDOW_COLUMNS,
    WindowConfig,
)
from hallwatch.plans.retention import expire_readings
from hallwatch.plans.site_alerts import open_alert_table, backfill
from hallwatch.session import RETAINED_COMMITS, PARSE_TASKS, build_session
from hallwatch.sinks.folders import read_appended
from hallwatch.sinks.listing import LOGGER
from hallwatch.sources.tables import read_table
from hallwatch.sources.topics import SaslCredentials, Source, open_sink, open_source
from hallwatch.streaming import stores
from hallwatch.streaming.alerting import (
    SENSOR_ALERT_SCHEMA,
    AlertJob,
    load_rules,
    start_sensor_alerts,
)
from hallwatch.streaming.batches import MAX_MESSAGES_PER_BATCH, drain_in_batches
from hallwatch.streaming.decoding import quarantined, start_validation
from hallwatch.streaming.evidence import AlertEvidenceJob
from hallwatch.streaming.hysteresis import HeatAlarmJob
from hallwatch.streaming.idle import IdleFlusher
from hallwatch.streaming.inspection import ALERT_INSPECTOR, READING_INSPECTOR
from hallwatch.streaming.room_incidents import RoomIncidentJob
from hallwatch.streaming.runs import RunConfig, await_all, drain_to_dataframe
from hallwatch.streaming.silence import (
    silences,
    open_session_table,
    start_silence_monitor,
)

PASSWORD_ENV_VAR = "HALLWATCH_KAFKA_PASSWORD"
_INSPECTORS = {"readings": READING_INSPECTOR, "alerts": ALERT_INSPECTOR}
# Maps each command to the reader for its output table.
_TABLE_READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "backfill": lambda spark, path: open_alert_table(spark, path).read(),
    "validate": quarantined,
    "archive": lambda spark, path: stores.open_archive_table(spark, path).read(),
    "latest-state": lambda spark, path: stores.read_latest_readings(
        stores.open_latest_state_table(spark, path)
    ),
    "alert-store": lambda spark, path: stores.read_stored_alerts(
        stores.open_alert_store_table(spark, path)
    ),
    "room-board": lambda spark, path: stores.room_board(
        stores.open_room_dashboard_table(spark, path)
    ),
    "sensor-alerts": lambda spark, path: read_appended(
        spark, path, SENSOR_ALERT_SCHEMA
    ),
    "silences": lambda spark, path: silences(open_session_table(spark, path)),
    "heat-alarms": lambda spark, path: HeatAlarmJob(spark, path).read(),
    "room-incidents": lambda spark, path: RoomIncidentJob(spark, path).read(),
    "evidence": lambda spark, path: AlertEvidenceJob(spark, path).read(),
}

_OPTIONS = {
    "kind": {"choices": _INSPECTORS, "help": "what the topic carries"},
    "writer": {"choices": _TABLE_READERS, "help": "the command that wrote the table"},
    "job": {
        "choices": all_jobs(),
        "metavar": "JOB",
        "help": "a name from `hallwatch list`",
    },
    "--source": {"required": True, "help": "the topic to read"},
    "--alerts": {"required": True, "help": "the alert topic to read"},
    "--sink": {"required": True, "help": "the topic to publish to"},
    "--batch-cap": {
        "type": int,
        "help": "most records (Kafka) or files (folders) per batch",
    },
    "--message-cap": {
        "type": int,
        "default": MAX_MESSAGES_PER_BATCH,
        "help": "most messages per batch (%(default)s)",
    },
    "--parse-tasks": {
        "type": int,
        "help": "parse on so many tasks, if the topic has too few partitions or files",
    },
    "--kafka-option": {
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "for the connector; may be repeated",
    },
    "--username": {"help": f"SASL user; the password is read from ${PASSWORD_ENV_VAR}"},
    "--mechanism": {
        "default": SaslCredentials.mechanism,
        "help": "SASL mechanism (%(default)s)",
    },
    "--protocol": {
        "default": SaslCredentials.protocol,
        "help": "security protocol (%(default)s)",
    },
    "--checkpoint": {
        "required": True,
        "help": "shared folder from which the next run resumes",
    },
    "--every": {
        "type": float,
        "help": "keep running, with a batch every so many seconds",
    },
    "--flush-after": {
        "type": float,
        "help": "keep running, and close open windows after so many quiet seconds",
    },
    "--rules": {"required": True, "help": "CSV rule file with header"},
    "--window": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.size,
        "help": "window length in seconds (%(default)s)",
    },
    "--slide": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.slide,
        "help": "seconds between windows (%(default)s)",
    },
    "--delay": {
        "type": int,
        "default": DEFAULT_WINDOW_CONFIG.delay,
        "help": "watermark delay in seconds (%(default)s)",
    },
    "--period": {
        "type": int,
        "help": "make a batch of every so many seconds of broker time",
    },
    "--quiet": {
        "action": "store_true",
        "help": "do not list readings, windows and alerts",
    },
    "--data": {"required": True, "help": "folder of site tables"},
    "--table": {"required": True, "help": "the table's folder"},
    "--keep-commits": {
        "type": int,
        "help": "remove this run's own folders so many commits after they are superseded",
    },
    "--keep": {
        "type": int,
        "default": SECONDS_PER_DAY,
        "help": "seconds for which all readings are kept (%(default)s)",
    },
    "--output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    },
}
_CONNECTION_OPTIONS = (
    "--username",
    "--mechanism",
    "--protocol",
    "--kafka-option",
    "--parse-tasks",
)
_SOURCE_OPTIONS = ("--source", "--batch-cap", *_CONNECTION_OPTIONS)
_STREAMING_OPTIONS = (*_SOURCE_OPTIONS, "--checkpoint", "--every")
_TABLE_SINK_OPTIONS = (*_STREAMING_OPTIONS, "--table", "--keep-commits")
_WINDOW_OPTIONS = ("--window", "--slide", "--delay")
_SESSION_OPTIONS = {"parse_tasks": PARSE_TASKS, "keep_commits": RETAINED_COMMITS}


def _get_credentials(options: Namespace) -> SaslCredentials | None:
    if not options.username:
        return None
    if PASSWORD_ENV_VAR not in os.environ:
        raise SystemExit(
            f"--username needs the password in the environment variable {PASSWORD_ENV_VAR}"
        )
    return SaslCredentials(
        options.username,
        os.environ[PASSWORD_ENV_VAR],
        options.mechanism,
        options.protocol,
    )


def _parse_kafka_options(options: Namespace) -> dict[str, str]:
    if not all("=" in option for option in options.kafka_option or ()):
        raise SystemExit("--kafka-option takes KEY=VALUE")
    return dict(option.split("=", 1) for option in options.kafka_option or ())


def _build_source(
    options: Namespace, address: str | None = None, skip_lost: bool = False
) -> Source:
    batch_cap = getattr(options, "batch_cap", None)
    return open_source(
        address or options.source,
        _get_credentials(options),
        batch_cap,
        skip_lost,
        _parse_kafka_options(options),
    )


def _build_run_config(options: Namespace) -> RunConfig:
    return RunConfig(options.checkpoint, options.every)


def _windowing(options: Namespace) -> WindowConfig:
    return WindowConfig(options.window, options.slide, options.delay)


def _run_alert(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the rules on site-wide windows of the sensor topic and publish one alert per window and matching rule."""
    source_and_sink = _build_source(options, skip_lost=True), open_sink(
        options.sink, _get_credentials(options), _parse_kafka_options(options)
    )
    reporter = None if options.quiet else print
    alert_job = AlertJob(
        *source_and_sink,
        load_rules(spark, options.rules),
        _windowing(options),
        reporter,
    )
    if options.flush_after is None:
        await_all(alert_job.start(spark, _build_run_config(options)))
    else:
        IdleFlusher(spark, alert_job, _build_run_config(options)).run_forever(
            options.flush_after
        )


def _run_inspect(spark: SparkSession, options: Namespace) -> None:
    """Print the message count and earliest messages of each micro-batch of a topic."""
    await_all(
        _INSPECTORS[options.kind].start(
            spark, _build_source(options), RunConfig.fresh(spark), print, options.period
        )
    )


def _run_batches(spark: SparkSession, options: Namespace) -> None:
    """Drain the sensor topic with a limit on messages per micro-batch, and report the batches that ran."""
    _write_or_show(
        drain_in_batches(spark, _build_source(options), options.message_cap).orderBy(
            "batch_no"
        ),
        options,
    )


def _run_backfill(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the alert table from the reading archive, overwriting its contents."""
    readings = read_table(spark, options.data, "readings")
    alerts = backfill(
        readings, load_rules(spark, options.rules), options.table, _windowing(options)
    )
    print(f"{alerts.count()} alerts in {options.table}")


def _run_validate(spark: SparkSession, options: Namespace) -> None:
    """Write valid sensor messages as typed readings, and quarantine invalid ones with a rejection reason."""
    await_all(
        start_validation(
            spark, _build_source(options), options.table, _build_run_config(options)
        )
    )


def _run_archive(spark: SparkSession, options: Namespace) -> None:
    """Insert readings from the sensor topic into the archive table, skipping those already archived."""
    archive = stores.open_archive_table(spark, options.table)
    await_all(
        stores.start_archiving(
            spark, _build_source(options), archive, _build_run_config(options)
        )
    )


def _run_expire(spark: SparkSession, options: Namespace) -> None:
    """Delete expired readings from the archive table, except those in the window of a published alert."""
    alert_windows = drain_to_dataframe(
        decode_valid_alerts(
            _build_source(options, options.alerts).stream(spark)
        ).select(*WINDOW_COLUMNS)
    )
    expire_readings(
        stores.open_archive_table(spark, options.table), alert_windows, options.keep
    )


def _run_latest_state(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table with the latest reading for each sensor."""
    table = stores.open_latest_state_table(spark, options.table)
    await_all(
        stores.start_latest_state(
            spark, _build_source(options), table, _build_run_config(options)
        )
    )


def _run_alert_store(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table with one current row per alert on the alert topic."""
    table = stores.open_alert_store_table(spark, options.table)
    await_all(
        stores.start_alert_store(
            spark, _build_source(options), table, _build_run_config(options)
        )
    )


def _run_room_board(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of sliding-window averages per room, updated as readings arrive."""
    sensors = read_table(spark, options.data, "sensors")
    table = stores.open_room_dashboard_table(spark, options.table)
    await_all(
        stores.start_room_dashboard(
            spark,
            _build_source(options),
            sensors,
            table,
            _build_run_config(options),
            _windowing(options),
        )
    )


def _run_sensor_alerts(spark: SparkSession, options: Namespace) -> None:
    """Evaluate the rules on per-sensor windows and append the alerts to a directory."""
    source = _build_source(options, skip_lost=True)
    rules = load_rules(spark, options.rules)
    run_config = RunConfig(options.checkpoint, options.every, large_state=True)
    await_all(
        start_sensor_alerts(
            spark, source, rules, options.table, run_config, _windowing(options)
        )
    )


def _run_silences(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of when each sensor stopped and resumed reporting."""
    await_all(
        start_silence_monitor(
            spark,
            _build_source(options),
            open_session_table(spark, options.table),
            _build_run_config(options),
        )
    )


def _run_heat_alarms(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of per-sensor heat alarms, raised at 40 degrees and cleared at 38."""
    await_all(
        HeatAlarmJob(spark, options.table).start(
            _build_source(options), _build_run_config(options)
        )
    )


def _run_room_incidents(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table with one row per room incident, and quarantine invalid messages."""
    inputs = (
        _build_source(options),
        read_table(spark, options.data, "sensors"),
        load_rules(spark, options.rules),
    )
    run_config = RunConfig(options.checkpoint, options.every, large_state=True)
    RoomIncidentJob(spark, options.table).follow(
        *inputs, run_config, _windowing(options)
    )


def _run_evidence(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table with the range of raw readings underlying each published alert."""
    alert_source = _build_source(options, options.alerts)
    await_all(
        AlertEvidenceJob(spark, options.table).start(
            alert_source, _build_source(options), _build_run_config(options)
        )
    )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run a registered job on a directory of site tables."""
    logging.basicConfig(format="%(message)s")
    LOGGER.setLevel(logging.INFO)
    _write_or_show(all_jobs()[options.job](spark, options.data), options)


def _run_show(spark: SparkSession, options: Namespace) -> None:
    """Read the current rows of another command's output table; for `validate`, read the quarantine."""
    _write_or_show(_TABLE_READERS[options.writer](spark, options.table), options)


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(truncate=False)


_COMMANDS = {
    "alert": (
        _run_alert,
        (
            *_STREAMING_OPTIONS,
            "--sink",
            "--rules",
            *_WINDOW_OPTIONS,
            "--flush-after",
            "--quiet",
        ),
    ),
    "inspect": (_run_inspect, ("kind", *_SOURCE_OPTIONS, "--period")),
    "batches": (
        _run_batches,
        ("--source", "--message-cap", *_CONNECTION_OPTIONS, "--output"),
    ),
    "backfill": (_run_backfill, ("--data", "--rules", "--table", *_WINDOW_OPTIONS)),
    "validate": (_run_validate, _TABLE_SINK_OPTIONS),
    "archive": (_run_archive, _TABLE_SINK_OPTIONS),
    "expire": (_run_expire, ("--table", "--alerts", "--keep", *_CONNECTION_OPTIONS)),
    "latest-state": (_run_latest_state, _TABLE_SINK_OPTIONS),
    "alert-store": (_run_alert_store, _TABLE_SINK_OPTIONS),
    "room-board": (_run_room_board, (*_TABLE_SINK_OPTIONS, "--data", *_WINDOW_OPTIONS)),
    "sensor-alerts": (
        _run_sensor_alerts,
        (*_TABLE_SINK_OPTIONS, "--rules", *_WINDOW_OPTIONS),
    ),
    "silences": (_run_silences, _TABLE_SINK_OPTIONS),
    "heat-alarms": (_run_heat_alarms, _TABLE_SINK_OPTIONS),
    "room-incidents": (
        _run_room_incidents,
        (*_TABLE_SINK_OPTIONS, "--data", "--rules", *_WINDOW_OPTIONS),
    ),
    "evidence": (_run_evidence, (*_TABLE_SINK_OPTIONS, "--alerts")),
    "show": (_run_show, ("writer", "--table", "--output")),
    "run": (_run_job, ("job", "--data", "--output")),
}


def _get_docstring_summary(function: Callable) -> str:
    return getdoc(function).splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="hallwatch", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, flags) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(action=handler)
        for flag in flags:
            subparser.add_argument(flag, **_OPTIONS[flag])
    subparsers.add_parser("list", help="List the jobs that `run` offers.")
    subparsers.add_parser(
        "describe", help="Say what a job is for and returns."
    ).add_argument("job", **_OPTIONS["job"])
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, function in all_jobs().items():
            print(f"{name:26} {_get_docstring_summary(function)}")
    elif options.command == "describe":
        print(getdoc(all_jobs()[options.job]))
    else:
        spark = spark or build_session()
        for name, setting in _SESSION_OPTIONS.items():
            if getattr(options, name, None) is not None:
                spark.conf.set(setting.key, getattr(options, name))
        options.action(spark, options)
