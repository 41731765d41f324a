"""Tests for payload encoding and decoding. The malformed payloads are synthetic."""

from pyspark.sql import functions as F

from hallwatch.functions.codec import (
    ALERT_COLUMNS,
    READING_COLUMNS,
    encode_alert_payload,
    parse_payload_fields,
    encode_reading_payload,
    rejection_reason,
    with_alert,
    with_reading,
)
from hallwatch.plans.site_alerts import ALERT_SCHEMA
from tests.comparing import get_query_plan, collect_sorted
from tests.sites import NAN, at, frame, reading

NULL_READING = (None, None, None, None)
EXPECTED_READINGS = {
    reading(17, 5, 30.1, 40): ("17", at(5), 30.1, 40),
    '{"sensor_id": " 017", "timestamp": "2024-01-01T00:00:05.123Z"}': (
        " 017",
        at(5.123),
        None,
        None,
    ),
    '{"timestamp": "2024-01-01T02:00:05+02:00", "temperature": 1e2}': (
        None,
        at(5),
        100,
        None,
    ),
    '{"timestamp": 1704067205, "temperature": NaN, "humidity": "NaN"}': (
        None,
        at(5),
        "NaN",
        "NaN",
    ),
    '{"timestamp": "2024-02-30 00:00:00", "temperature": 30}': (None, None, 30, None),
    '{"temperature": "hot", "board": {"temperature": 9}, "humidity": 3}': (
        None,
        None,
        None,
        3,
    ),
    '{"temperature": {"value": 1}, "humidity": "47.5", "sensor_id": 2}': (
        "2",
        None,
        None,
        None,
    ),
    '{"temperature": [1, 2], "humidity": "Infinity", "sensor_id": 2}': (
        "2",
        None,
        None,
        None,
    ),
    '\n{ "Temperature": 5,\n"humidity" : 6 }\n': (None, None, None, 6),
    '{"sensor_id": 1, "board": {"rev": 1}': NULL_READING,
    '{"sensor_id": 1} and more': NULL_READING,
    '{"sensor_id": 1}{"sensor_id": 2}': NULL_READING,
    "{'sensor_id': 1}": NULL_READING,
    '[{"sensor_id": 1}]': NULL_READING,
    '{"sensor_id": 1, "timestamp": "2025-03-12 18:00:05", "temperature": 45}, "humidity": 50': NULL_READING,
    '[1], "body": {"sensor_id": 9}': NULL_READING,
    '{"sensor_id": 1}, {"sensor_id": 2}': NULL_READING,
    '{"sensor_id": 1}, {"seal": true}]': NULL_READING,
    '{"sensor_id": 1}]': NULL_READING,
    '{"sensor_id": 1},': NULL_READING,
    '{"sensor_id": 1, "temperature": }': NULL_READING,
    '{"sensor_id": 1, "temperature": hot}': NULL_READING,
    '{"sensor_id": 1, "temperature": 4 "humidity": 5}': NULL_READING,
    '{"sensor_id": 1, "timestamp": "2024-01-01 00:0': NULL_READING,
    '{"sensor_id": 1, "timestamp": 1741802405000000}': ("1", None, None, None),
    '{"sensor_id": -1, "timestamp": 99999999999999999999}': ("-1", None, None, None),
    '{"sensor_id": 99999999999999999999, "timestamp": "18:00:05"}': (
        "99999999999999999999",
        None,
        None,
        None,
    ),
    '{"sensor_id": "true", "timestamp": "2024"}': ("true", None, None, None),
    '{"sensor_id": true, "timestamp": true, "humidity": 1}': (None, None, None, 1),
    '{"sensor_id": [1], "timestamp": 1704067205.5, "humidity": 2}': (
        None,
        None,
        None,
        2,
    ),
    '{"sensor_id": {"a":1}, "timestamp": {"a":1}, "humidity": 3}': (
        None,
        None,
        None,
        3,
    ),
    '{"sensor_id": null, "timestamp": null, "humidity": 4}': (None, None, None, 4),
    '{"sensor_id": 1.5, "timestamp": NaN, "humidity": 5}': (None, None, None, 5),
    "not json": NULL_READING,
    "": NULL_READING,
    None: NULL_READING,
}
EXPECTED_REJECTION_REASONS = {
    None: "empty",
    "": "empty",
    " ": "not_object",
    "null": "not_object",
    "[]": "not_object",
    '{"sensor_id": 1, "timestamp": "2025-03-12 18:00:05", "temperature": 45}, "humidity": 50': "not_object",
    '[1], "body": {"sensor_id": 9}': "not_object",
    "{}": "no_sensor_id",
    '{"sensor_id": true}': "no_sensor_id",
    '{"sensor_id": 1, "timestamp": 1741802405000000}': "no_event_time",
    '{"sensor_id": 1, "timestamp": "18:00:05"}': "no_event_time",
    '{"sensor_id": 1, "timestamp": "unset"}': "no_event_time",
    reading(1, 0, None, None): "no_measure",
    reading(1, 0, NAN, None): "out_of_range",
    reading(1, 0, None, 100.5): "out_of_range",
    reading(1, 0, -300, 100): None,
    reading(1, 0, 20, None): None,
}


def messages(spark, payloads):
    return frame(spark, [(payload,) for payload in payloads], "payload STRING")


def test_invalid_fields_and_malformed_payloads_decode_to_null(spark):
    decoded_df = with_reading(messages(spark, EXPECTED_READINGS)).select(
        "payload", *READING_COLUMNS
    )
    assert {
        payload: tuple(fields) for payload, *fields in collect_sorted(decoded_df)
    } == EXPECTED_READINGS


def test_decodes_utf8_binary_payloads(spark):
    raw_df = frame(
        spark, [('{"sensor_id": "Küche"}'.encode(),), (b"\xff\xfe",)], "payload BINARY"
    )
    assert collect_sorted(with_reading(raw_df).select("sensor_id")) == [
        (None,),
        ("Küche",),
    ]


def test_rejection_reason_is_first_failed_check(spark):
    assert (
        dict(
            collect_sorted(
                with_reading(messages(spark, EXPECTED_REJECTION_REASONS)).select(
                    "payload", rejection_reason()
                )
            )
        )
        == EXPECTED_REJECTION_REASONS
    )


def test_filters_do_not_reparse_payload(spark):
    filtered_df = with_reading(messages(spark, EXPECTED_READINGS)).filter(
        "sensor_id IS NOT NULL AND temperature > 0"
    )
    assert get_query_plan(filtered_df).count("from_json") == 1


def test_alerts_encode_to_exact_wire_format_and_round_trip(spark):
    rows = [
        (at(0), at(60), 40.0, NAN, "7", 'é "x"\\\n'),
        (at(0), at(60), 12345678.9, None, None, None),
    ]
    alerts_df = frame(spark, rows, ALERT_SCHEMA)
    encoded_df = alerts_df.select(encode_alert_payload().alias("payload"))
    window_prefix = '{"window":{"start":"2024-01-01T00:00:00.000Z","end":"2024-01-01T00:01:00.000Z"}'
    assert collect_sorted(encoded_df) == [
        (window_prefix + ',"t_avg":12345678.9}',),
        (
            window_prefix
            + r',"t_avg":40.0,"h_avg":"NaN","code":"7","message":"é \"x\"\\\n"}',
        ),
    ]
    assert collect_sorted(
        with_alert(encoded_df).select(*ALERT_COLUMNS)
    ) == collect_sorted(alerts_df)


def test_invalid_window_bound_preserves_other_alert_fields(spark):
    payloads = [
        '{"window": {"start": "soon", "end": 1704067260}, "code": 510}',
        '{"window": 5, "t_avg": 1.5}',
    ]
    assert collect_sorted(
        with_alert(messages(spark, payloads)).select(*ALERT_COLUMNS)
    ) == [
        (None, None, 1.5, None, None, None),
        (None, at(60), None, None, "510", None),
    ]


def test_alert_text_fields_accept_only_strings_and_integers_from_single_json_object(
    spark,
):
    payloads = [
        '{"code":"1"}, "message": "x"',
        '{"code": true, "message": {"a":1}}',
        '{"code": 7, "message": 8}',
    ]
    assert collect_sorted(
        with_alert(messages(spark, payloads)).select("code", "message")
    ) == [(None, None)] * 2 + [("7", "8")]


def test_parse_payload_fields_requires_single_json_object(spark):
    payloads = [
        '{"a": 1}, "b": 2',
        '[1], "body": {"c": 9}',
        '{"d": 1}, {"e": 2}',
        '{"f": null}',
    ]
    assert collect_sorted(
        messages(spark, payloads).select(F.explode(F.map_keys(parse_payload_fields())))
    ) == [("f",)]


def test_readings_round_trip_with_microsecond_precision(spark):
    rows = [("007", at(0.000001), 0.1 + 0.2, NAN), NULL_READING]
    readings_df = frame(spark, rows, "a STRING, b TIMESTAMP, c DOUBLE, d DOUBLE").toDF(
        *READING_COLUMNS
    )
    encoded_df = readings_df.select(
        F.encode(encode_reading_payload(), "UTF-8").alias("payload")
    )
    assert collect_sorted(
        with_reading(encoded_df).select(*READING_COLUMNS)
    ) == collect_sorted(readings_df)
