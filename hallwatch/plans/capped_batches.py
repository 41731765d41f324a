"""Audit how a limit on records per micro-batch affects the watermark.

Batch boundaries determine which readings are late. The only state carried between batches is the watermark, which
is a running maximum, so all batches can be audited in parallel.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.codec import with_reading
from hallwatch.functions.times import add_seconds
from hallwatch.operators.ordered import OrderedRows, WindowFrame, running_max, row_count
from hallwatch.operators.windows import DEFAULT_WINDOW_CONFIG
from hallwatch.sources.tables import DELIVERY_ORDER, read_messages
from hallwatch.storage import materialize

# Default maximum number of records per micro-batch.
MAX_BATCH_SIZE = 50


def audit_batches(
    messages: DataFrame,
    batch_size: int = MAX_BATCH_SIZE,
    watermark_delay: int = DEFAULT_WINDOW_CONFIG.delay,
) -> DataFrame:
    """Return each batch's size, event-time range, watermark and number of late readings."""
    decoded = materialize(with_reading(messages).select(*DELIVERY_ORDER, "event_time"))
    numbered = (
        OrderedRows.of(decoded, [], DELIVERY_ORDER)
        .scan(position=row_count(WindowFrame.BEFORE))
        .result()
    )
    batches = numbered.groupBy(
        F.expr(f"position DIV {batch_size}").alias("batch_no")
    ).agg(
        F.count("*").alias("message_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.collect_list("event_time").alias("times"),
    )
    ordered = OrderedRows.of(materialize(batches), [], ["batch_no"])
    watermarked = ordered.scan(
        watermark_time=running_max(
            add_seconds("last_event", -watermark_delay), WindowFrame.BEFORE
        )
    ).result()
    late_times = F.filter("times", lambda time: time < F.col("watermark_time"))
    return watermarked.withColumn("late_count", F.size(late_times).cast("bigint")).drop(
        "times"
    )


@job
def capped_batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate watermark progress when the sensor topic is read in micro-batches of 50 records.

    Returns one row per batch, with its size, event-time range, starting watermark and number of late readings.
    """
    return audit_batches(read_messages(spark, data_dir, "sensor_messages"))
