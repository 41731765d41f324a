"""Schemas and readers for the site tables, each stored as a `<name>.parquet` file or directory in the data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hallwatch.session import PARSE_TASKS

MESSAGE_SCHEMA = (
    "partition_id BIGINT, msg_offset BIGINT, broker_time TIMESTAMP, payload STRING"
)
# Sort key that defines the delivery order of a topic's messages.
DELIVERY_ORDER = ("broker_time", "partition_id", "msg_offset")
RULE_SCHEMA = (
    "humidity_min BIGINT, humidity_max BIGINT, temperature_min BIGINT, temperature_max BIGINT,"
    " code BIGINT, message STRING"
)

SCHEMAS = {
    "readings": (
        "reading_id BIGINT, sensor_id STRING, event_time TIMESTAMP,"
        " temperature DOUBLE, humidity DOUBLE, arrived_at TIMESTAMP"
    ),
    "sensor_messages": MESSAGE_SCHEMA,
    "alert_messages": MESSAGE_SCHEMA,
    "alert_rules": f"rule_id BIGINT, {RULE_SCHEMA}",
    "rule_file_lines": "file_id BIGINT, line_no BIGINT, line_text STRING",
    "room_rule_changes": (
        f"rule_id BIGINT, change_id BIGINT, changed_at TIMESTAMP, removed BOOLEAN, room_id BIGINT, {RULE_SCHEMA}"
    ),
    "sensors": "sensor_id STRING, room_id BIGINT, floor_id BIGINT, model_name STRING",
    "sensor_reviews": (
        "review_id BIGINT, sensor_id STRING, period_start TIMESTAMP, period_end TIMESTAMP, faulty BOOLEAN"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a site table with an explicit schema, so no files are opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def repartition_for_parsing(messages_df: DataFrame) -> DataFrame:
    """Repartition the messages into `spark.hallwatch.parseTasks` partitions, if configured."""
    num_partitions = PARSE_TASKS.of(messages_df.sparkSession)
    return (
        messages_df.repartition(num_partitions, "partition_id", "msg_offset")
        if num_partitions
        else messages_df
    )


def read_messages(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured topic and repartition it for payload parsing, if configured."""
    return repartition_for_parsing(read_table(spark, data_dir, name))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
