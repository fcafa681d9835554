"""Delivery quality of line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iterlytics.functions.edges import long_reject_reason
from iterlytics.functions.hours import MICROS_PER_HOUR, MICROS_PER_MINUTE, micros_between
from iterlytics.operators.parse import classify_edge_lines


def is_late(arrived: str = "arrived_at", observed: str = "event_time", hours: int = 1) -> F.Column:
    """True when the line landed more than `hours` after it was observed."""
    return micros_between(F.col(arrived), F.col(observed)) > F.lit(hours * MICROS_PER_HOUR)


def delay_minutes(arrived: str = "arrived_at", observed: str = "event_time") -> F.Column:
    """Whole minutes between observation and arrival, rounded down."""
    return F.floor(micros_between(F.col(arrived), F.col(observed)) / F.lit(MICROS_PER_MINUTE)).cast(
        "bigint"
    )


def line_quality_by_file(lines: DataFrame, id_type: str = "long") -> DataFrame:
    """Per file: lines, valid_lines, invalid_lines, late_lines, first_event, last_arrival."""
    return classified_quality_by_file(classify_edge_lines(lines, id_type))


def classified_quality_by_file(classified: DataFrame) -> DataFrame:
    """The same for lines that already have `valid`. A line without an arrival time is not late."""
    return classified.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("valid"), 1)).alias("valid_lines"),
        F.count(F.when(~F.col("valid"), 1)).alias("invalid_lines"),
        F.count(F.when(is_late(), 1)).alias("late_lines"),
        F.min("event_time").alias("first_event"),
        F.max("arrived_at").alias("last_arrival"),
    )


def rejects_by_reason(lines: DataFrame, value: str = "value", by: str = "file") -> DataFrame:
    """(file, reason, lines): the unreadable link lines of each file counted per reject reason.

    Reasons are those of `long_reject_reason`. The counts are partially aggregated map-side,
    so a file or reason holding most lines moves as one row per task.
    """
    reason = long_reject_reason(value)
    return (
        lines.select(by, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy(by, "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )

