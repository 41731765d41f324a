"""Tests for topic URI parsing and the options passed to Spark's Kafka connector. All hosts and credentials are fake."""

import pytest

from hallwatch.sources.topics import (
    CapturedTopic,
    SaslCredentials,
    FolderTopic,
    KafkaTopic,
    kafka_records_to_messages,
    open_sink,
    open_source,
)
from tests.comparing import collect_sorted
from tests.connector import RECORD_SCHEMA
from tests.sites import at, frame

CREDENTIALS = SaslCredentials("someone", 'made"up\\', protocol="SASL_PLAINTEXT")


def test_uri_determines_topic_type():
    assert open_source("kafka://a.invalid:1,b.invalid:2/sensors") == KafkaTopic(
        "a.invalid:1,b.invalid:2", "sensors"
    )
    assert open_source("captures/march.parquet/", batch_cap=2) == CapturedTopic(
        "captures/march.parquet/", 2
    )
    assert open_source("lines") == open_sink("lines") == FolderTopic("lines")
    with pytest.raises(ValueError, match="topic"):
        open_sink("kafka://a.invalid:1")


def test_kafka_source_reads_from_earliest_offset_with_credentials_and_batch_limit():
    assert open_source(
        "kafka://a.invalid:1/sensors", CREDENTIALS, batch_cap=50, skip_lost=True
    ).read_options() == {
        "subscribe": "sensors",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "50",
        "kafka.bootstrap.servers": "a.invalid:1",
        "kafka.security.protocol": "SASL_PLAINTEXT",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": (
            "org.apache.kafka.common.security.plain.PlainLoginModule required"
            r' username="someone" password="made\"up\\";'
        ),
    }


def test_kafka_source_fails_on_data_loss_by_default():
    assert (
        open_source("kafka://a.invalid:1/sensors").read_options()["failOnDataLoss"]
        == "true"
    )


def test_kafka_sink_omits_reader_options():
    options = open_sink("kafka://a.invalid:1/alerts").write_options()
    assert options == {"topic": "alerts", "kafka.bootstrap.servers": "a.invalid:1"}


def test_extra_options_are_passed_to_connector():
    uri = "kafka://a.invalid:1/alerts"
    extra_options = {"kafka.ssl.truststore.location": "/made/up.jks"}
    assert (
        open_source(uri, options=extra_options).read_options().items()
        > extra_options.items()
    )
    assert (
        open_sink(uri, options=extra_options).write_options().items()
        > extra_options.items()
    )


def test_repr_omits_password():
    assert "made" not in repr(open_source("kafka://a.invalid:1/sensors", CREDENTIALS))


def test_kafka_records_are_converted_to_messages(spark):
    records_df = frame(
        spark, [(None, "é".encode(), "sensors", 3, 41, at(0))], RECORD_SCHEMA
    )
    assert collect_sorted(kafka_records_to_messages(records_df)) == [
        (3, 41, at(0), "é")
    ]
