"""Health reports for the raw topics: offset gaps, schema drift, undecodable payloads and heavy hitters."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.codec import (
    READING_FIELDS,
    parse_payload_fields,
    rejection_reason,
    with_reading,
)
from hallwatch.functions.times import SECONDS_PER_HOUR, period_start
from hallwatch.operators.ordered import OrderedRows, WindowFrame, nearest_non_null
from hallwatch.operators.skew import SkewAwareLookup
from hallwatch.sources.tables import read_messages, read_table
from hallwatch.storage import materialize

_PARTITION_KEY = ("topic", "partition_id")
_OFFSETS_PER_BLOCK = 128
# Maps each non-numeric variant type to its JSON type.
_JSON_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "OBJECT": "object",
    "ARRAY": "array",
}
# A frequent-items sketch has a maximum error of 3.5 * rows / counters, so this keeps it within 10% of the target share.
_COUNTERS_PER_SHARE = 35


def _find_contiguous_runs(messages: DataFrame) -> DataFrame:
    """Return runs of consecutive offsets: one row per gap-free block, and one row per message in blocks with gaps."""
    offset = F.col("msg_offset")
    block_key = [*_PARTITION_KEY, "block"]
    messages = messages.withColumn("block", offset - F.pmod(offset, _OFFSETS_PER_BLOCK))
    blocks = materialize(
        messages.groupBy(*block_key).agg(
            F.min(offset).alias("first_offset"),
            F.max(offset).alias("last_offset"),
            F.min_by("broker_time", offset).alias("first_time"),
            F.max_by("broker_time", offset).alias("last_time"),
            (F.count("*") <= F.max(offset) - F.min(offset)).alias("has_hole"),
        )
    )
    gap_block_messages = SkewAwareLookup(
        blocks.filter("has_hole").select(*block_key), block_key
    ).join(messages, how="left_semi")
    contiguous_blocks = blocks.filter("NOT has_hole").drop("block", "has_hole")
    return contiguous_blocks.union(
        gap_block_messages.select(
            *_PARTITION_KEY, offset, offset, "broker_time", "broker_time"
        ).toDF(*contiguous_blocks.columns)
    )


def find_missing_offsets(topics: Mapping[str, DataFrame]) -> DataFrame:
    """Find each range of missing offsets between two messages in a partition, with the broker times on either side.

    Assumes offsets are unique within a partition. Gaps are rare, so nearly all messages are aggregated map-side
    into blocks and never sorted.
    """
    topic_dfs = [
        messages.drop("payload").withColumn("topic", F.lit(name))
        for name, messages in topics.items()
    ]
    runs = materialize(_find_contiguous_runs(reduce(DataFrame.unionByName, topic_dfs)))
    return (
        OrderedRows.of(runs, _PARTITION_KEY, ["first_offset"])
        .scan(
            offset_before=nearest_non_null("last_offset", WindowFrame.BEFORE),
            time_before=nearest_non_null("last_time", WindowFrame.BEFORE),
        )
        .result()
        .filter("offset_before + 1 < first_offset")
        .selectExpr(
            *_PARTITION_KEY,
            "offset_before + 1 AS first_missing",
            "first_offset - 1 AS last_missing",
            "first_offset - offset_before - 1 AS missing_count",
            "time_before",
            "first_time AS time_after",
        )
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Return message counts and first and last seen times per top-level field and JSON type, for object payloads."""
    fields = F.explode(parse_payload_fields()).alias("field_name", "value")
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_types = F.create_map(
        *(F.lit(name) for pair in _JSON_TYPES.items() for name in pair)
    )
    return (
        messages.select("broker_time", fields)
        .groupBy(
            "field_name",
            F.coalesce(
                F.try_element_at(json_types, variant_type), F.lit("number")
            ).alias("json_type"),
            F.col("field_name").isin(*READING_FIELDS).alias("in_schema"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.min("broker_time").alias("first_seen"),
            F.max("broker_time").alias("last_seen"),
        )
    )


def count_message_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages and payload bytes per broker hour, partition and outcome (`good` or the rejection reason)."""
    return (
        with_reading(messages)
        .groupBy(
            period_start("broker_time", SECONDS_PER_HOUR).alias("hour_start"),
            "partition_id",
            F.coalesce(rejection_reason(), F.lit("good")).alias("outcome"),
        )
        .agg(
            F.count("*").alias("message_count"),
            F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
        )
    )


def find_heavy_hitter_sensors(
    messages: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Return every sensor that sent at least `min_share` of an hour's messages, and none below half that share.

    Each input partition emits one frequent-items sketch per hour, regardless of sensor cardinality.
    """
    cutoff = 0.75 * min_share
    sketch = F.expr(
        f"approx_top_k(sensor_id, {int(2 / min_share)}, {int(_COUNTERS_PER_SHARE / min_share)})"
    )
    return (
        with_reading(messages)
        .filter("sensor_id IS NOT NULL")
        .groupBy(period_start("broker_time", SECONDS_PER_HOUR).alias("hour_start"))
        .agg(F.count("*").alias("hour_total"), sketch.alias("frequent"))
        .select(
            "hour_start",
            "hour_total",
            F.inline("frequent").alias("sensor_id", "message_estimate"),
        )
        .filter(F.col("message_estimate") >= cutoff * F.col("hour_total"))
        .select("hour_start", "sensor_id", "hour_total", "message_estimate")
    )


@job
def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report messages missing from the sensor and alert topics, since the alert job silently skips them.

    Returns one row per range of missing offsets in a partition, with the broker times on either side.
    """
    topic_tables = {"sensors": "sensor_messages", "alerts": "alert_messages"}
    return find_missing_offsets(
        {
            topic: read_table(spark, data_dir, table)
            for topic, table in topic_tables.items()
        }
    )


@job
def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload fields to detect schema drift, since new firmware may rename fields or change their types.

    Returns one row per top-level field and JSON type, with its message count, when it was first and last seen, and
    whether the field is in the decoder's schema.
    """
    return profile_payload_fields(read_messages(spark, data_dir, "sensor_messages"))


@job
def decode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid sensor messages per hour and partition, to locate bad payloads.

    Returns one row per hour, partition and outcome, which is `good` or the validation rejection reason.
    """
    return count_message_outcomes(read_messages(spark, data_dir, "sensor_messages"))


@job
def approx_chatty_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that send enough messages to bias the site-wide average.

    Returns one row per broker hour and sensor with roughly 2 percent or more of that hour's messages, with an
    estimated count.
    """
    return find_heavy_hitter_sensors(read_messages(spark, data_dir, "sensor_messages"))
