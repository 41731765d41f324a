"""Topic inspectors that count the messages in each batch and list the earliest ones."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hallwatch.catalog import job
from hallwatch.functions.codec import (
    ALERT_COLUMNS,
    READING_COLUMNS,
    with_alert,
    with_reading,
)
from hallwatch.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_index,
    utc_day,
)
from hallwatch.operators.latest import smallest_n
from hallwatch.sinks.folders import LoadId, append_idempotent, read_appended
from hallwatch.sinks.listing import Reporter, to_json_line, log_report
from hallwatch.sources.tables import MESSAGE_SCHEMA, create_empty_df
from hallwatch.sources.topics import Source, open_alert_topic, sensor_topic
from hallwatch.storage import materialize, new_scratch_path
from hallwatch.streaming.runs import RunConfig

_POSITION_COLUMNS = ("partition_id", "msg_offset")


@dataclass(frozen=True)
class TopicInspector:
    """Lists the first `limit` decoded messages of each batch, sorted by `order` with nulls first."""

    decode: Callable[[DataFrame], DataFrame]
    columns: Sequence[str]
    order: Sequence[str]
    limit: int

    def start(
        self,
        spark: SparkSession,
        source: Source,
        run: RunConfig,
        reporter: Reporter = log_report,
        period_seconds: int | None = None,
        path: str | None = None,
    ) -> StreamingQuery:
        """Report each batch's message count and listing, and write them to `path` if given.

        A batch is one micro-batch or, if `period_seconds` is set, the messages in one period of broker time.
        """

        def inspect_batch(messages: DataFrame, load_id: LoadId) -> None:
            batch_key = (
                period_index("broker_time", period_seconds)
                if period_seconds
                else F.lit(load_id.number)
            )
            listings = materialize(self._listings(messages, batch_key))
            self._report(listings, period_seconds, reporter)
            if path:
                append_idempotent(listings, path, load_id)

        return run.each_batch(source.stream(spark), inspect_batch)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the listings stored at `path`, merging periods that span several micro-batches."""
        schema = self._listings(create_empty_df(spark, MESSAGE_SCHEMA), F.lit(0)).schema
        count_agg = F.sum(F.when(F.col("list_position") == 1, F.col("batch_rows")))
        return self._first(read_appended(spark, path, schema), count_agg)

    def _listings(self, messages: DataFrame, batch_key: Column) -> DataFrame:
        return self._first(
            self.decode(messages).withColumn("batch", batch_key.cast("bigint")),
            F.count("*"),
        )

    def _first(self, df: DataFrame, count_agg: Column) -> DataFrame:
        """Compute each batch's count and first rows in one pass. A partition shuffles at most `limit` entries per batch."""
        entry = F.struct(
            *dict.fromkeys([*self.order, *_POSITION_COLUMNS, *self.columns])
        )
        batches = df.groupBy("batch").agg(
            count_agg.alias("batch_rows"), smallest_n(entry, self.limit).alias("first")
        )
        exploded = batches.select(
            "batch", "batch_rows", F.posexplode_outer("first").alias("place", "entry")
        )
        fields = (f"entry.{name}" for name in (*self.columns, *_POSITION_COLUMNS))
        return exploded.select(
            "batch", (F.col("place") + 1).alias("list_position"), "batch_rows", *fields
        )

    def _report(
        self, listings: DataFrame, period_seconds: int | None, reporter: Reporter
    ) -> None:
        label = F.col("batch")
        if period_seconds:
            label = F.timestamp_add(
                "SECOND",
                label * period_seconds,
                F.lit("1970-01-01").cast("timestamp_ntz"),
            )
        title = F.format_string(
            "Batch %s: %d messages", label.cast("string"), "batch_rows"
        )
        # A backlog may span any number of periods, so fetch the listings to the driver one partition at a time.
        lines = listings.orderBy("batch", "list_position").select(
            title, to_json_line(self.columns)
        )
        for heading, group in groupby(lines.toLocalIterator(), key=itemgetter(0)):
            reporter("\n".join([heading, *(line for _, line in group)]))


READING_INSPECTOR = TopicInspector(with_reading, READING_COLUMNS, ["event_time"], 30)
ALERT_INSPECTOR = TopicInspector(
    with_alert, ALERT_COLUMNS, ["window_start", "window_end"], 20
)


def _inspect_periods(
    spark: SparkSession, inspector: TopicInspector, source: Source, period_seconds: int
) -> DataFrame:
    path = new_scratch_path(spark, "listings")
    inspector.start(
        spark, source, RunConfig.fresh(spark), period_seconds=period_seconds, path=path
    ).awaitTermination()
    listings = inspector.read(spark, path).drop(*_POSITION_COLUMNS)
    return listings.withColumn(
        "batch", F.timestamp_seconds(F.col("batch") * period_seconds)
    )


@job
def inspect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sensor topic's messages per hour and list each hour's 30 earliest readings.

    Hours are based on broker time. Readings with a null event time sort first to make malformed payloads easy to spot.
    """
    listings = _inspect_periods(
        spark, READING_INSPECTOR, sensor_topic(data_dir), SECONDS_PER_HOUR
    )
    return listings.withColumnRenamed("batch", "batch_hour")


@job
def inspect_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alert topic's messages per day and list each day's 20 alerts with the earliest windows.

    Days are based on broker time. Alerts with a null window sort first to make malformed payloads easy to spot.
    """
    listings = _inspect_periods(
        spark, ALERT_INSPECTOR, open_alert_topic(data_dir), SECONDS_PER_DAY
    )
    return listings.withColumn("batch", utc_day("batch")).withColumnRenamed(
        "batch", "batch_day"
    )
