"""Group overlapping, adjacent or nearby time spans into chains (gaps and islands)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hallwatch.functions.times import add_seconds
from hallwatch.operators.ordered import OrderedRows, WindowFrame, running_max, total


def with_chain_number(
    spans: OrderedRows, start_col: str, end_col: str, gap_seconds: int = 0
) -> DataFrame:
    """Add `chain_no`, numbered from 1 within each key, to spans ordered by start time.

    A span starts a new chain if it begins more than `gap_seconds` after all earlier spans have ended.
    For those spans, `previous_end` is the end of the previous chain; otherwise it is null.
    """
    is_chain_start = (
        F.col(start_col) > add_seconds("previous_end", gap_seconds)
    ) | F.isnull("previous_end")
    return (
        spans.scan(previous_end=running_max(end_col, WindowFrame.BEFORE))
        .scan(chain_no=total(is_chain_start.cast("int"), WindowFrame.UP_TO))
        .result()
        .withColumn("previous_end", F.when(is_chain_start, F.col("previous_end")))
    )
