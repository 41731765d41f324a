"""Expire old readings from the archive, retaining those within a published alert's window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hallwatch.catalog import job
from hallwatch.functions.codec import decode_valid_alerts
from hallwatch.functions.times import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    SECONDS_PER_MINUTE,
    period_start,
)
from hallwatch.operators.intervals import BucketedIntervals, interval_join
from hallwatch.operators.ordered import OrderedRows
from hallwatch.operators.spans import with_chain_number
from hallwatch.operators.windows import WINDOW_COLUMNS
from hallwatch.session import overridden
from hallwatch.sinks.table import Table
from hallwatch.sources.tables import read_messages
from hallwatch.storage import materialize
from hallwatch.streaming.stores import create_archive_copy

_SPAN_COLUMNS = ("span_start", "span_end")
_SPAN_BUCKET_SECONDS = 10 * SECONDS_PER_MINUTE
# Each data file holds one day, so a task rewriting a few days can use concurrent writers instead of sorting its rows.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": 4}


def merge_alert_spans(alerts: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent alert windows into disjoint time spans."""
    windows = OrderedRows.of(
        materialize(alerts.select(*WINDOW_COLUMNS).distinct()), [], WINDOW_COLUMNS
    )
    grouped = with_chain_number(windows, *WINDOW_COLUMNS).groupBy("chain_no")
    return grouped.agg(
        F.min("window_start").alias("span_start"), F.max("window_end").alias("span_end")
    ).drop("chain_no")


def expire_readings(
    archive: Table, alerts: DataFrame, retention_seconds: int = SECONDS_PER_DAY
) -> None:
    """Delete readings that arrived over `retention_seconds` before the latest arrival and are in no alert window.

    A single scan of the event and arrival times finds both the latest arrival and the day partitions with expired
    readings. Only those partitions are reread and overwritten, in one commit, so a rerun writes nothing.
    """
    spans = materialize(merge_alert_spans(alerts))
    bucketed_spans = BucketedIntervals(spans, _SPAN_COLUMNS, _SPAN_BUCKET_SECONDS)
    arrived_at = F.col("arrived_at")
    in_alert_window = F.col("is_evidence")

    def with_alert_flag(readings: DataFrame) -> DataFrame:
        return interval_join(
            readings,
            spans,
            "event_time",
            _SPAN_COLUMNS,
            _SPAN_BUCKET_SECONDS,
            flag="is_evidence",
            filed=bucketed_spans,
        )

    daily_arrivals = materialize(
        with_alert_flag(archive.read().select("reading_id", "event_time", "arrived_at"))
        .groupBy(period_start("event_time", SECONDS_PER_DAY).alias("event_time"))
        .agg(
            F.max(arrived_at).alias("last"),
            F.min(F.when(~in_alert_window, arrived_at)).alias("first_dispensable"),
        )
    )
    (latest_arrival_micros,) = daily_arrivals.agg(F.unix_micros(F.max("last"))).first()
    if latest_arrival_micros is None:
        return
    cutoff = F.timestamp_micros(
        F.lit(latest_arrival_micros - retention_seconds * MICROS_PER_SECOND)
    )
    if affected_partitions := archive.partitions_of(
        daily_arrivals.filter(F.col("first_dispensable") < cutoff)
    ):
        # A null `arrived_at` fails both comparisons, so such a reading is dropped when its partition is rewritten.
        is_retained = (arrived_at >= cutoff) | ((arrived_at < cutoff) & in_alert_window)
        with overridden(alerts.sparkSession, _UNSORTED_WRITE_CONF):
            archive.overwrite(
                with_alert_flag(archive.read(affected_partitions)).filter(is_retained),
                affected_partitions,
            )


@job
def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one-day retention to a copy of the archive, also keeping the readings needed to audit published alerts.

    Returns the retained readings unchanged. The retention period is measured back from the archive's latest arrival.
    """
    archive = create_archive_copy(spark, data_dir)
    expire_readings(
        archive, decode_valid_alerts(read_messages(spark, data_dir, "alert_messages"))
    )
    return archive.read()
