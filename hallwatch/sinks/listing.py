"""Row previews for monitoring a running job."""

import logging
from collections.abc import Callable, Sequence
from threading import Condition
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

from hallwatch.operators.latest import smallest_n

Reporter = Callable[[str], None]

LOGGER = logging.getLogger("hallwatch")
log_report: Reporter = LOGGER.info

_JSON_OPTIONS = {"timeZone": "UTC", "ignoreNullFields": "false"}
_FINAL_LISTING_TIMEOUT_SECONDS = 30


def to_json_line(columns: Sequence[str]) -> Column:
    """Serialize the columns as one line of JSON, keeping null fields and without truncating strings."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS)


def report_first_rows(
    rows: DataFrame,
    order_by: Sequence[str],
    limit: int,
    line_col: Column,
    title: str,
    report: Reporter,
) -> bool:
    """Report `line_col` for the first `limit` rows by `order_by`, under `title`. Return whether there were any rows."""
    lines = [
        text
        for (text,) in rows.orderBy(*order_by).limit(limit).select(line_col).collect()
    ]
    if lines:
        report("\n".join([title, *lines]))
    return bool(lines)


class StreamListing(StreamingQueryListener):
    """Reports the first rows of each micro-batch at an intermediate step of a stream, without a separate query.

    Build downstream transformations on the `rows` attribute. Each task keeps its first `limit` rows in a heap, and
    Spark delivers the overall first rows as an observed metric in the batch's progress event.
    """

    def __init__(
        self,
        rows: DataFrame,
        order_by: Sequence[str],
        limit: int,
        label: str,
        report: Reporter,
    ):
        self._name = f"listing_{uuid4().hex}"
        self._what = label
        self._report = report
        self._streams = rows.sparkSession.streams
        self._ended_runs = set()
        self._news = Condition()
        entry = F.struct(F.struct(*order_by).alias("order"), F.struct("*").alias("row"))
        lines = F.transform(
            smallest_n(entry, limit), lambda x: F.to_json(x["row"], _JSON_OPTIONS)
        )
        self.rows = rows.observe(self._name, F.array_join(lines, "\n").alias("lines"))

    def start(
        self, start_query: Callable[[DataFrame], StreamingQuery]
    ) -> StreamingQuery:
        """Start a query on `rows`. Stopping the query blocks until its last batch has been reported."""
        self._streams.addListener(self)
        return _QueryWithListing(start_query(self.rows), self)

    def finish(self, query: StreamingQuery) -> None:
        with self._news:
            self._news.wait_for(
                lambda: query.runId in self._ended_runs, _FINAL_LISTING_TIMEOUT_SECONDS
            )
        self._streams.removeListener(self)

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        metrics = event.progress.observedMetrics.get(self._name)
        if metrics and metrics["lines"]:
            self._report(
                f"{self._what} of batch {event.progress.batchId}:\n{metrics['lines']}"
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._news:
            self._ended_runs.add(str(event.runId))
            self._news.notify_all()


class _QueryWithListing(StreamingQuery):
    def __init__(self, query: StreamingQuery, listing: StreamListing):
        super().__init__(query._jsq)
        self._listing = listing

    def stop(self) -> None:
        super().stop()
        self._listing.finish(self)
