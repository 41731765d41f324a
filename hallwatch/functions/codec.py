"""JSON encoding and decoding for the sensor and alert topics.

Decoding never raises and never drops a message. An unparseable field becomes null without affecting
the other fields, and a payload that is not exactly one JSON object yields null for every field.
"""

from collections.abc import Callable, Mapping
from math import inf
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.measures import is_out_of_range
from hallwatch.functions.times import EPOCH_SECONDS_RANGE

# The alert message schema and the sensor message fields, using their wire-format names.
ALERT_TYPE = (
    "STRUCT<window: STRUCT<start: TIMESTAMP, end: TIMESTAMP>,"
    " t_avg: DOUBLE, h_avg: DOUBLE, code: STRING, message: STRING>"
)
READING_FIELDS = ("sensor_id", "timestamp", "temperature", "humidity")
# Read strings and timestamps as VARIANT, since Spark would coerce any value to a string and many to a timestamp.
_RAW_READING_FIELDS = (
    "sensor_id: VARIANT, timestamp: VARIANT, temperature: DOUBLE, humidity: DOUBLE"
)
_RAW_ALERT_FIELDS = "window: STRUCT<start: VARIANT, end: VARIANT>, t_avg: DOUBLE, h_avg: DOUBLE, code: VARIANT, message: VARIANT"

READING_COLUMNS = ("sensor_id", "event_time", "temperature", "humidity")
ALERT_COLUMNS = ("window_start", "window_end", "t_avg", "h_avg", "code", "message")

_READ_OPTIONS = {"timeZone": "UTC", "allowSingleQuotes": "false"}
_WRITE_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "true"}
_DATETIME_PATTERN = r"\A\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d+)?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"
# A random field name that producers cannot guess. It never appears in the output.
_SENTINEL_FIELD = f"seal_{uuid4().hex}"


def _parse_with_sentinel(data_type: str) -> Column:
    """Parse `payload` (string or UTF-8 bytes) wrapped in a JSON array that ends with a sentinel object.

    `from_json` alone ignores trailing characters and cannot distinguish `{}` from malformed input. The sentinel
    is parsed as the second element only if the payload is exactly one JSON value, and a payload cannot spoof it.
    """
    wrapped_payload = F.concat(
        F.lit("["),
        F.col("payload").cast("string"),
        F.lit(f',{{"{_SENTINEL_FIELD}":true}}]'),
    )
    return F.from_json(wrapped_payload, f"ARRAY<{data_type}>", _READ_OPTIONS)


def _extract_body(parsed: Column) -> Column:
    return F.when(F.get(parsed, 1)[_SENTINEL_FIELD].isNotNull(), F.get(parsed, 0))


def parse_payload_fields() -> Column:
    """Parse the top-level fields of `payload` into a map of variants, or null unless it is exactly one JSON object."""
    return F.transform(
        F.array(_parse_with_sentinel("MAP<STRING, VARIANT>")), _extract_body
    )[0]


def _variant_to_token(value: Column) -> Column:
    return F.struct(
        F.schema_of_variant(value).alias("kind"), value.try_cast("string").alias("text")
    )


def _name(token: Column) -> Column:
    """Return a string or integer token as a string, or null for any other type."""
    return F.when(
        token["kind"].isin("STRING", "BIGINT") | token["kind"].endswith(",0)"),
        token["text"],
    )


def _parse_timestamp(token: Column) -> Column:
    """Parse a datetime string (UTC unless it has an offset) or integer epoch seconds within the years 0 to 9999."""
    text = token["text"]
    seconds = token["text"].try_cast("bigint")
    is_epoch = (token["kind"] == "BIGINT") & seconds.between(*EPOCH_SECONDS_RANGE)
    return (
        F.when(
            text.rlike(rf"{_DATETIME_PATTERN}\z"),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
        .when(
            text.rlike(rf"{_DATETIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"),
            text.try_cast("timestamp"),
        )
        .when(is_epoch, F.timestamp_seconds(seconds))
    )


def _parse_measure(value: Column) -> Column:
    """Replace infinite values with null, since Spark accepts the literal `Infinity` as a number."""
    return F.when(F.abs(value) != inf, value)


def _extract_reading_values(body: Column) -> list[Column]:
    return [
        _variant_to_token(body["sensor_id"]),
        _variant_to_token(body["timestamp"]),
        body["temperature"],
        body["humidity"],
    ]


def _extract_alert_values(body: Column) -> list[Column]:
    window_bounds = _variant_to_token(body["window"]["start"]), _variant_to_token(
        body["window"]["end"]
    )
    return [
        *window_bounds,
        body["t_avg"],
        body["h_avg"],
        _variant_to_token(body["code"]),
        _variant_to_token(body["message"]),
    ]


def _with_decoded_fields(
    messages: DataFrame,
    raw_fields: str,
    extract_values: Callable[[Column], list[Column]],
    parsers: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Parse the payload, extract its raw values, and convert each to a column with its entry in `parsers`."""
    body = _extract_body(F.col("_parsed"))
    raw_columns = {
        f"_raw_{name}": value
        for name, value in zip(parsers, extract_values(body), strict=True)
    }
    fields = (
        parse(F.col(f"_raw_{name}")).alias(name) for name, parse in parsers.items()
    )
    # The generators (`explode`, `inline`) ensure the payload and each field are parsed only once. With plain
    # projections, predicate pushdown would duplicate the parsing expressions in every filter.
    return (
        messages.withColumn(
            "_parsed",
            F.explode(
                F.array(
                    _parse_with_sentinel(
                        f"STRUCT<{raw_fields}, {_SENTINEL_FIELD}: BOOLEAN>"
                    )
                )
            ),
        )
        .withColumns(raw_columns)
        .select(
            "*",
            F.inline(F.array(F.struct(*fields, body.isNotNull().alias("is_object")))),
        )
        .drop("_parsed", *raw_columns)
    )


def with_reading(messages: DataFrame) -> DataFrame:
    """Decode `payload` into `READING_COLUMNS`, plus an `is_object` flag for whether it is a JSON object."""
    parsers = dict(
        zip(
            READING_COLUMNS,
            (_name, _parse_timestamp, _parse_measure, _parse_measure),
            strict=True,
        )
    )
    return _with_decoded_fields(
        messages, _RAW_READING_FIELDS, _extract_reading_values, parsers
    )


def with_alert(messages: DataFrame) -> DataFrame:
    """Decode `payload` into `ALERT_COLUMNS`."""
    parsers = dict(
        zip(
            ALERT_COLUMNS,
            (
                _parse_timestamp,
                _parse_timestamp,
                _parse_measure,
                _parse_measure,
                _name,
                _name,
            ),
            strict=True,
        )
    )
    return _with_decoded_fields(
        messages, _RAW_ALERT_FIELDS, _extract_alert_values, parsers
    ).drop("is_object")


def rejection_reason() -> Column:
    """Return the first validation failure of a message decoded by `with_reading`, or null if it is valid."""
    return (
        F.when(F.zeroifnull(F.octet_length("payload")) == 0, "empty")
        .when(~F.col("is_object"), "not_object")
        .when(F.isnull("sensor_id"), "no_sensor_id")
        .when(F.isnull("event_time"), "no_event_time")
        .when(F.isnull("temperature") & F.isnull("humidity"), "no_measure")
        .when(is_out_of_range(), "out_of_range")
    )


def decode_valid_alerts(messages: DataFrame) -> DataFrame:
    """Decode alert messages and keep those with a code and a window that starts before it ends."""
    return with_alert(messages).filter(
        F.isnotnull("code") & (F.col("window_start") < F.col("window_end"))
    )


def encode_reading_payload() -> Column:
    """Serialize `READING_COLUMNS` as a JSON sensor message with microsecond precision. Null fields are omitted."""
    fields = (
        F.col(column).alias(field)
        for column, field in zip(READING_COLUMNS, READING_FIELDS, strict=True)
    )
    return F.to_json(
        F.struct(*fields),
        {**_WRITE_OPTIONS, "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"},
    )


def _format_one_decimal(name: str) -> list[Column]:
    # Large doubles serialize in scientific notation, decimals do not. NaN cannot be cast to decimal and
    # stays a double. At most one of the two fields is non-null, so at most one is written.
    decimal_value = F.col(name).try_cast("DECIMAL(38, 1)")
    return [
        decimal_value.alias(name),
        F.when(decimal_value.isNull(), F.col(name)).alias(name),
    ]


def encode_alert_payload() -> Column:
    """Serialize `ALERT_COLUMNS` as a compact JSON message with a nested window. Null fields are omitted."""
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    fields = [
        window.alias("window"),
        *_format_one_decimal("t_avg"),
        *_format_one_decimal("h_avg"),
        "code",
        "message",
    ]
    return F.to_json(F.struct(*fields), _WRITE_OPTIONS)
