"""Builders for small site tables used in tests. All readings, rules and malformed payloads are synthetic."""

import json
import math
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from hallwatch.sources.tables import MESSAGE_SCHEMA, SCHEMAS, table_path

MIDNIGHT = datetime(2024, 1, 1, tzinfo=UTC)
UNBOUNDED = -999
NAN = math.nan

RULE_HEADER = (
    "id,humidity_min,humidity_max,temperature_min,temperature_max,code,message"
)
BASIC_RULES = [
    (1, 0, 40, UNBOUNDED, UNBOUNDED, 101, "The air's dry"),
    (2, 60, 100, UNBOUNDED, UNBOUNDED, 102, "wet"),
    (3, UNBOUNDED, UNBOUNDED, -300, 30, 103, "cold"),
    (4, UNBOUNDED, UNBOUNDED, 40, 300, 104, "hot"),
]

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DOUBLE": pa.float64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}
_MALFORMED_PAYLOADS = [
    None,
    "",
    "junk",
    "[1, 2]",
    '[{"sensor_id": 1}]',
    '{"sensor_id": 1, "tem',
    "{}",
    "17",
    "null",
]


def at(seconds: float) -> datetime:
    return MIDNIGHT + timedelta(seconds=seconds)


def reading(
    sensor_id: object,
    seconds: float,
    temperature: float | None = 35,
    humidity: float | None = 50,
) -> str:
    """Build the JSON payload for a reading taken `seconds` after `MIDNIGHT`."""
    timestamp = (
        at(seconds).isoformat() if seconds % 1 else f"{at(seconds):%Y-%m-%d %H:%M:%S}"
    )
    return json.dumps(
        {
            "sensor_id": sensor_id,
            "timestamp": timestamp,
            "temperature": temperature,
            "humidity": humidity,
        }
    )


def alert(code: object, start: float, duration: float = 60, **fields: object) -> str:
    """Build the JSON payload for an alert whose window starts `start` seconds after `MIDNIGHT`."""
    window = {"start": at(start).isoformat(), "end": at(start + duration).isoformat()}
    return json.dumps({"window": window, "code": code, **fields})


def _to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame via Arrow. Unlike one created from a list, it can be read without Python workers."""
    return spark.createDataFrame(_to_arrow_table(rows, schema))


def write_site_tables(directory: Path, **tables: Iterable[Sequence]) -> str:
    """Write all site tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            table_path(str(directory), name),
        )
    return str(directory)


class TopicFeed:
    """A file-backed topic that tests append to, with one Parquet file per batch of messages."""

    def __init__(self, directory: Path):
        directory.mkdir()
        self.path = str(directory)
        self._deliveries = self._offset = 0

    def deliver(self, messages: Sequence[Sequence]) -> None:
        pq.write_table(
            _to_arrow_table(messages, MESSAGE_SCHEMA),
            f"{self.path}/{self._deliveries:04d}.parquet",
        )
        self._deliveries += 1
        self._offset += len(messages)

    def send(self, *payloads: str | None) -> None:
        self.deliver(
            [
                (0, offset, at(offset), payload)
                for offset, payload in enumerate(payloads, self._offset)
            ]
        )


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate site data around `MIDNIGHT` with nulls, NaNs, ties, duplicates and one hot key per table."""
    rng = Random(seed)
    samples = _generate_samples(rng)
    return {
        "readings": [
            (
                3 * index,
                sensor_id,
                None if event_time is None else at(event_time),
                temperature,
                humidity,
                at(arrival_time),
            )
            for index, (
                sensor_id,
                event_time,
                temperature,
                humidity,
                arrival_time,
            ) in enumerate(samples)
        ],
        "sensor_messages": _generate_sensor_messages(rng, samples),
        "alert_messages": _generate_alert_messages(rng),
        "alert_rules": [
            *BASIC_RULES,
            BASIC_RULES[3],
            (4, 45, UNBOUNDED, 39, UNBOUNDED, 104, 'Hot, "humid"\\ and\tschwül'),
            (None, 50, 50, UNBOUNDED, UNBOUNDED, 9, None),
            (6, None, 40, UNBOUNDED, UNBOUNDED, 205, "never"),
            (7, 70, 20, UNBOUNDED, UNBOUNDED, 206, "inverted"),
            (8, UNBOUNDED, 55, 36, 38, None, " padded "),
        ],
        "rule_file_lines": _generate_rule_file_lines(rng),
        "room_rule_changes": _generate_room_rule_changes(rng),
        "sensors": [
            *(
                (str(sensor_id), 1 + sensor_id // 5, 1, "probe")
                for sensor_id in range(1, 9)
            ),
            ("9", None, 1, None),
            ("", 3, None, " Probe"),
            ("é", 3, 2, "probe"),
            ("never-sends", 1, 1, "probe"),
        ],
        "sensor_reviews": [
            (
                review_id,
                rng.choice("1112345x"),
                at(start),
                at(start + 300),
                rng.choice([True, False, False, None]),
            )
            for review_id, start in enumerate(rng.choices(range(-900, 900, 100), k=60))
        ],
    }


def _generate_samples(rng: Random) -> list[tuple]:
    """Generate (sensor_id, event_time, temperature, humidity, arrival_time) tuples, with times in seconds after `MIDNIGHT`."""
    samples = []
    for sensor_id in ["1", "1", "1", *"23456789", "01", "", "é", None]:
        event_time = -900 + rng.randrange(60)
        temperature = rng.choice([31, 38, 38.5, 39])
        humidity = 48
        while event_time < 900:
            temperature += (
                0 if sensor_id == "3" and event_time < 0 else rng.randint(-6, 6) / 16
            )
            humidity += rng.randint(-40, 40) / 16
            measurements = [temperature, humidity]
            if rng.random() < 0.05:
                measurements[rng.randrange(2)] = rng.choice(
                    [None, None, NAN, -999, 850, 47.5, 0, 100]
                )
            lag = rng.choice([0, 0, 0, 1, 2.5, 10, 11, -40, 400, 4_000])
            samples += [
                (sensor_id, event_time, *measurements, event_time + lag)
            ] * rng.choice([1] * 9 + [2])
            event_time += rng.choice([10] * 12 + [0, 0.25, 30, 60, 61, 200])
    samples += [("1", 120, rng.choice([41, 41, 41, 37.5]), 60, 121) for _ in range(300)]
    samples += [("1", 300, 40, 55, 300)] * 100
    before_epoch = -MIDNIGHT.timestamp() - 45.5
    samples += [
        ("2", before_epoch, -0.0625, 30, 5),
        ("2", before_epoch + 50, None, None, 6),
        ("4", 2_000, NAN, 9, 7),
    ]
    samples += [("5", None, 35, 50, 8), (None, None, None, None, 9)]
    rng.shuffle(samples)
    return samples


def _to_topic_messages(
    rng: Random, events: Iterable[tuple[float, str | None]]
) -> list[tuple]:
    """Convert (broker_time, payload) pairs to topic messages with partition skew and occasional offset gaps."""
    offsets, messages = {0: 5, 1: 0, 7: 2**40}, []
    for broker_time, payload in sorted(events, key=lambda event: event[0]):
        partition = rng.choice([0, 0, 0, 1, 7])
        offsets[partition] += rng.choice([1] * 30 + [2, 9])
        messages.append((partition, offsets[partition], at(broker_time), payload))
    return messages


def _generate_sensor_messages(rng: Random, samples: Sequence[tuple]) -> list[tuple]:
    valid_events = [
        (arrival_time, reading(*fields))
        for *fields, arrival_time in samples
        if fields[1] is not None
    ]
    invalid_date_payloads = [
        '{"sensor_id": 5, "timestamp": "2024-02-30 00:00:00", "temperature": "hot", "extra": {"a": [null]}}'
    ]
    return _to_topic_messages(
        rng,
        valid_events
        + [
            (rng.randint(-900, 900), payload)
            for payload in _MALFORMED_PAYLOADS + invalid_date_payloads
        ],
    )


def _generate_alert_messages(rng: Random) -> list[tuple]:
    events = [(0, payload) for payload in _MALFORMED_PAYLOADS] + [
        (200, alert("104", 90, t_avg=40.5))
    ] * 150
    for _ in range(400):
        start = 30 * rng.randint(-90, 90) + rng.choice([0] * 12 + [7, 0.5])
        fields = {
            "t_avg": rng.choice([None, NAN, 29.9, 40.0, 41.3]),
            "h_avg": rng.choice([None, 40.0, 50.0, 61.2]),
            "message": rng.choice([None, "hot", "Hot", "wet"]),
        }
        code = rng.choice(["104", "104", "104", 104, "102", "9", "0104", "", None])
        payload = alert(
            code, start, rng.choice([60] * 15 + [0, -60, 45, 900]), **fields
        )
        events.append((start + rng.choice([50, 71.5, 75, 90_000]), payload))
    return _to_topic_messages(rng, events)


def _generate_bounds(rng: Random) -> list[int | None]:
    humidity_bounds = [
        rng.choice([UNBOUNDED, 0, 40, 45, 50]),
        rng.choice([UNBOUNDED, 45, 50, 60, 100]),
    ]
    temperature_bounds = [
        rng.choice([UNBOUNDED, -2_000, 30, 38, 40]),
        rng.choice([UNBOUNDED, 38, 39, 45, 10**18 - 1]),
    ]
    return [
        None if rng.random() < 0.02 else bound
        for bound in humidity_bounds + temperature_bounds
    ]


def _generate_rule_file_lines(rng: Random) -> list[tuple]:
    invalid_lines = [
        None,
        "",
        "\r",
        "# note",
        RULE_HEADER,
        "1,2,3",
        "1,0,4,1.5,2,3,x",
        '1,0,4,1,2,3,"x',
        "1,0,4,1,2,3,a,b",
    ]
    rows = []
    for file_id, rule_count in ((1, 90), (2, 12), (5, 0)):
        lines = (
            invalid_lines
            + ["1,-999,-999,-999,-999,1,any\r"] * 2
            + ["2,0,40,30,38,7,twin"] * (rule_count // 4)
        )
        for rule_id in range(rule_count):
            fields = [
                rule_id,
                *_generate_bounds(rng),
                rng.choice([None, 7, 8]),
                rng.choice(["", "é", '"a, ""b"""']),
            ]
            lines.append(
                ",".join("" if field is None else str(field) for field in fields)
            )
        rng.shuffle(lines)
        rows += [
            (file_id, line_no, line)
            for line_no, line in enumerate([RULE_HEADER, *lines], 1)
        ]
    return rows


def _generate_room_rule_changes(rng: Random) -> list[tuple]:
    changes = []
    for change_id in range(150):
        metadata = (
            rng.choice([1, 1, 1, *range(1, 9)]),
            change_id,
            at(rng.choice([-(10**7), *range(-900, 900, 45)])),
        )
        rule_fields = (
            rng.choice([1, 1, 2, 3, 99, None]),
            *_generate_bounds(rng),
            rng.choice([None, 7, 8]),
            "room",
        )
        change = (
            (*metadata, True, *[None] * len(rule_fields))
            if rng.random() < 0.2
            else (*metadata, False, *rule_fields)
        )
        changes += [change] * rng.choice([1, 1, 1, 3])
    rng.shuffle(changes)
    return changes
